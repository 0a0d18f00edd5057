"""Near-duplicate documents by SimHash fingerprints.

A fingerprint of 64 bits summarises the word shingles of a text; near copies differ in few bits.
To find fingerprints within two bits without comparing all pairs, each is cut into two halves.  Of
two such fingerprints one half differs in at most one bit, so every half is indexed once for each of
its bits with that bit deleted: equal entries give the candidates, which are then verified.

A crowded index entry (many near copies of one text) is not compared pair by pair.  Its fingerprints
are indexed again by every value at most one bit away from them.  Two fingerprints within two bits
share such a value, and all that share one are within two bits of each other, so linking each to the
smallest of them finds the same groups with few links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.llm.common import connected_components, read_table, stored, text_slices

MAX_BITS = 2
CROWDED = 32
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text; 0 when it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only ASCII case and white space
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, text_hash`` (signed 64-bit numbers) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in rows["text"]), np.uint64, rows.num_rows)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(found.view(np.int64)), rows["text_hash"]],
                                             ["doc_id", "fingerprint", "text_hash"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, fingerprint long, text_hash long")


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that join all pairs within ``max_bits`` differing bits.

    Pairs from crowded index entries are given by way of the smallest fingerprint they share a neighbour
    with, so every pair is connected, but not always by a link of its own.
    """
    if not 1 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 1 or {MAX_BITS}")
    # An entry: the half's bits without bit i (31 bits), i (5 bits) and which half (1 bit).
    entries = distinct.selectExpr("fingerprint", """explode(flatten(transform(array(0, 1), h -> transform(sequence(0, 31), i ->
        (shiftrightunsigned(fingerprint, 32 * h) & 4294967295L & ~shiftleft(1L, i)) | shiftleft(cast(32 * h + i AS BIGINT), 32)
    )))) AS entry""")
    size = F.count("*").over(Window.partitionBy("entry"))
    shared = stored(entries.withColumn("size", size).where("size > 1"))
    small = shared.where(F.col("size") <= CROWDED)
    left = small.select("entry", F.col("fingerprint").alias("a"))
    right = small.select("entry", F.col("fingerprint").alias("b"))
    near = left.join(right, "entry").where(f"a < b AND bit_count(a ^ b) <= {max_bits}").select("a", "b")
    crowded = shared.where(F.col("size") > CROWDED).select("fingerprint").distinct()
    if max_bits == 1:
        value = "transform(sequence(0, 63), i -> struct(i AS bit, fingerprint & ~shiftleft(1L, i) AS value))"
    else:
        value = "concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))"
    around = crowded.selectExpr("fingerprint AS a", f"explode({value}) AS entry")
    first = around.groupBy("entry").agg(F.min("a").alias("b"), F.count("*").alias("size")).where("size > 1")
    return near.unionAll(around.join(first, "entry").where("a <> b").select("a", "b")).distinct()


def fingerprint_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, first_id, component``: the smallest doc_id of each fingerprint, and the group that links lead to."""
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row: documents linked by fingerprints within ``max_bits`` bits.

    ``component_id`` is the smallest doc_id that links lead to, the row's own included.  Null texts
    count as empty; texts without a word have fingerprint 0 and are linked like any other; a text
    shorter than a shingle is one shingle.  Repeated rows each give a row; a null doc_id gets the
    component of its copies, null if it has none with an id.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle))
    members = fingerprint_groups(prints, max_bits)
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = members.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id; columns stay as they are.

    Rows without a doc_id come last.  Among different texts with the same doc_id the text's hash decides; of
    repeated rows one stays.
    """
    prints = stored(fingerprints(docs, shingle))
    rows = prints.join(fingerprint_groups(prints, max_bits), "fingerprint")
    first = rows.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("row")).select(
        F.col("row.doc_id").alias("first_id"), F.col("row.text_hash").alias("first_hash"))
    same = docs["doc_id"].cast("long").eqNullSafe(first["first_id"]) & (F.xxhash64(docs["text"]) == first["first_hash"])
    return docs.join(first.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
