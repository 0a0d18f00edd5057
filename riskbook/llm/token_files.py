"""Token ids of documents in ORC files.

Ids are integer lists, which ORC packs by run length within stripes.  Documents lie in ascending order
of doc_id over all files, and each file has row indexes and Bloom filters on doc_id: a reader of a few
documents skips the stripes and row groups without them, and a reader of all takes stripes in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskbook.llm.chunks import ChunkIds, id_lists, texts_of, with_end
from riskbook.llm.common import new_folder, read_table

END = 2
ORC_OPTIONS = {"orc.stripe.size": str(32 << 20), "orc.row.index.stride": "1000", "orc.bloom.filter.columns": "doc_id",
               "orc.bloom.filter.fpp": "0.01", "compression": "zstd"}

#: White space as Unicode defines it.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Letters up to a mark that no token joins with them, a whole word, or white space up to the space before a word.
CHUNK = re.compile(f" ?[{_LETTER}]+(?=[.,{_BLANK}]|$)| ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")


class ByteModel:
    """A byte-level BPE tokenizer that never joins a word with the space after it."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.chunk_ids = ChunkIds(self.encode_chunks)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum()), sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by END, and the n + 1 offsets of the texts.

        A text that holds the string of a special token is encoded whole, as that string cuts it too.
        """
        chunks = [[t] if self.special.search(t) else CHUNK.findall(t) for t in texts]
        return with_end(*self.chunk_ids.look_up(chunks), END)


_models: dict[str, ByteModel] = {}


def loaded(model: str) -> ByteModel:
    """The tokenizer, read once for each Python process."""
    if model not in _models:
        _models.clear()
        _models[model] = ByteModel(model)
    return _models[model]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None) -> None:
    """Write ``doc_id, n_tokens, ids`` of every row of ``doc_id, text`` to ORC files in ascending order of doc_id.

    A null or empty text gives the end id alone.  Rows without a doc_id come first; repeated rows are
    written as often as they occur.  Other columns are ignored.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded(model.value)
        for doc_id, texts in texts_of(batches):
            ids, offsets = tokenizer.encode(texts)
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(np.diff(offsets)), id_lists(ids, offsets)],
                                             ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "doc_id long, n_tokens long, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored rows, or those of some documents, for which only the row groups that may hold them are read."""
    rows = spark.read.schema("doc_id long, n_tokens long, ids array<int>").orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored row; ``start`` counts the ids of all rows before it.

    Files hold ranges of doc_id, so running totals stay within a file and add the total of the files before.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ends = rows["ids"].offsets.to_numpy()
            ids = rows["ids"].values.to_numpy().astype("<u4")
            crc = np.fromiter((zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])), np.int64, rows.num_rows)
            yield pa.RecordBatch.from_arrays([rows["file"], rows["doc_id"], pa.array(np.diff(ends), pa.int64()), pa.array(crc)],
                                             ["file", "doc_id", "n_tokens", "ids_crc32"])

    stored_rows = read_tokens(spark, path).withColumn("file", F.col("_metadata.file_name"))
    rows = stored_rows.select("file", "doc_id", "ids").mapInArrow(run, "file string, doc_id long, n_tokens long, ids_crc32 long")
    files = stored_rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return rows.join(files, "file").select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Position, number and checksum of the token ids of every document, from the files written for them."""
    path = new_folder(spark)
    write_tokens(read_table(spark, sf_dir, "documents"), path)
    return token_positions(spark, path)
