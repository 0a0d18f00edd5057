"""Cross-entropy difference: how much more a text reads like a target corpus than like the background.

Two language models of equal form share one vocabulary, all words and marks of the corpus.  One is
counted on the target documents, the other on all others; each foretells a word from the one before it.
A text's score is the mean over its words of the target model's loss less the background model's, so
the lowest scores are the texts most like the target.

The counts are a table that grows with the corpus and never leaves Spark.  Documents are scored in
blocks: each block asks for every word and pair it holds once, and gets only these counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import read_table, stored, text_slices

#: Weight of a word's own share beside the counts of the pairs with the word before it.
SMOOTHING = 8.0
BLOCK_BYTES = 4 << 20
FEW_LABELS = 500_000
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Marks, and letters of scripts that put no space between words, are words of their own.
ALONE = r"([^\pL\pM\pN\s]|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: An odd number, so that different pairs of word hashes give different sums as a rule.
MIX = np.int64(0x1E3779B97F4A7C15)

SCORES = pa.schema([("doc_id", pa.int64()), ("n_symbols", pa.int64()), ("target_loss", pa.float64()),
                    ("background_loss", pa.float64()), ("difference", pa.float64())])


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of the pairs they end, the place of the word before each, and each text's number of words.

    A text's end is a word too and comes before its first one.  A text without words has no end.
    """
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("").cast(pa.large_string())), ALONE, r" \1 ")
    spaced = pc.utf8_trim_whitespace(spaced)
    filled = pc.binary_length(spaced).to_numpy() > 0
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    lists = pc.utf8_split_whitespace(pc.binary_join_element_wise(spaced, empty, space))  # the end is the empty word
    codes = lists.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, codes.dictionary.to_pylist()), np.uint64, len(codes.dictionary)).view(np.int64)
    size = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    word = hashes[codes.indices.to_numpy(zero_copy_only=False)]
    word, size = word[np.repeat(filled, size)], np.where(filled, size, 0)
    ends = np.cumsum(size)[filled]
    before = np.arange(-1, len(word) - 1)
    before[ends - size[filled]] = ends - 1
    return word, word[before] * MIX + word, before, size


def kept(df: DataFrame) -> DataFrame:
    """``stored``, but Spark deletes the job's shuffle files at its end; they are larger than the table."""
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP_CONF)
    conf.set(CLEANUP_CONF, "true")
    try:
        return stored(df)
    finally:
        conf.set(CLEANUP_CONF, before)


def in_blocks(docs: DataFrame) -> DataFrame:
    """``doc_id, text, is_target`` of all rows, written to the store with the ``block`` of each.

    ``is_target`` is null if ``docs`` has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        for rows in text_slices(batches, "text"):
            yield rows.append_column("block", pa.repeat(pa.scalar(block), rows.num_rows))
            size += rows["text"].nbytes
            if size >= BLOCK_BYTES:
                block, size = block + 1, 0

    marks = F.coalesce("is_target", F.lit(False)) if "is_target" in docs.columns else F.lit(None).cast("boolean")
    doc_id = F.col("doc_id").cast("long") if "doc_id" in docs.columns else F.lit(None).cast("long")
    return kept(docs.select(doc_id.alias("doc_id"), F.col("text").cast("string"), marks.alias("is_target")).mapInArrow(
        run, "doc_id long, text string, is_target boolean, block long"))


def of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of one block after another."""
    held, block = [], None
    for batch in batches:
        ids = batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        for start, stop in zip(cuts, cuts[1:]):
            if start == stop:
                continue
            if held and ids[start] != block:
                yield block, pa.Table.from_batches(held).combine_chunks()
                held = []
            block = int(ids[start])
            held.append(batch.slice(start, stop - start))
    if held:
        yield block, pa.Table.from_batches(held).combine_chunks()


def counted(rows: pa.Table) -> Iterator[tuple[bool, np.ndarray, np.ndarray, np.ndarray]]:
    """Whether they are words, the different grams in order, and how often each is in rows with and without ``is_target``."""
    word, pair, _, size = grams(pa.concat_arrays(rows["text"].chunks))
    target = np.repeat(rows["is_target"].fill_null(False).to_numpy(), size)
    for is_word, keys in ((True, word), (False, pair)):
        gram, place = np.unique(keys, return_inverse=True)
        total, own = np.bincount(place, minlength=len(gram)), np.bincount(place[target], minlength=len(gram))
        yield is_word, gram, own, total - own


def block_grams(blocks: DataFrame) -> DataFrame:
    """``block, gram, is_word, target, background``: how often each word and pair occurs in a block's rows with and without ``is_target``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in of_blocks(batches):
            for is_word, *columns in counted(rows):
                for at in range(0, len(columns[0]), 1 << 17):
                    gram, target, background = (pa.array(c[at:at + (1 << 17)]) for c in columns)
                    yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(block), len(gram)), gram, pa.repeat(pa.scalar(is_word), len(gram)),
                                                      target, background], ["block", "gram", "is_word", "target", "background"])

    return blocks.select("text", "is_target", "block").mapInArrow(
        run, "block long, gram long, is_word boolean, target long, background long")


def count_grams(docs: DataFrame) -> DataFrame:
    """``gram, is_word, target, background``: how often each word and pair occurs in the rows with and without ``is_target``."""
    return block_grams(in_blocks(docs)).groupBy("gram", "is_word").agg(
        F.sum("target").alias("target"), F.sum("background").alias("background"))


def pack(numbers: np.ndarray) -> bytes:
    """Integers compressed by their bytes' places, as most of their high bytes are zero."""
    return zstandard.compress(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def shared_counts(blocks: DataFrame) -> DataFrame:
    """The corpus's counts of what each block holds, for blocks that are the whole corpus.

    Each block sends its different grams as packed arrays, one for each range of hashes, and gets the counts back in the
    same order: ``block, part, is_word, target, background``.  There are as many ranges as blocks, so a range holds about as
    much as a block, and the most common gram comes once a block.  ``words`` has a range's number of different words and
    how often they occur in the target and the background, on its first row.
    """
    parts = max(1, blocks.select("block").distinct().count())
    edges = np.array([-(1 << 63) + (i << 64) // parts for i in range(1, parts)], np.int64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in of_blocks(batches):
            for is_word, *columns in counted(rows):
                cuts = [0, *np.searchsorted(columns[0], edges).tolist(), len(columns[0])]
                kept_parts = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
                gram, *both = ([c[cuts[i]:cuts[i + 1]] for i in kept_parts] for c in columns)
                steps = [np.diff(g, prepend=0) for g in gram]  # sorted hashes take fewer bytes as steps
                packed = [pa.array(map(pack, x), pa.binary()) for x in (steps, *both)]
                n = len(kept_parts)
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(block), n), pa.array(kept_parts, pa.int32()), pa.repeat(pa.scalar(is_word), n), *packed],
                                                 ["block", "part", "is_word", "gram", "target", "background"])

    def answer(asked: pa.Table) -> pa.Table:
        answers = []
        for is_word in (True, False):
            own = asked.filter(pc.equal(asked["is_word"], is_word))
            if not own.num_rows:
                continue
            steps, *sides = (list(map(unpack, own[c].to_pylist())) for c in ("gram", "target", "background"))
            distinct, place = np.unique(np.concatenate([np.cumsum(x) for x in steps]), return_inverse=True)
            totals = [np.bincount(place, np.concatenate(x), len(distinct)).astype(np.int64) for x in sides]
            places = np.split(place, np.cumsum([len(x) for x in steps[:-1]]))
            packed = [pa.array([pack(t[x]) for x in places], pa.binary()) for t in totals]
            words = [[len(distinct), *(int(t.sum()) for t in totals)] if is_word else None] + [None] * (own.num_rows - 1)
            answers.append(pa.table([own["block"], own["part"], own["is_word"], *packed, pa.array(words, pa.list_(pa.int64()))],
                                    ["block", "part", "is_word", "target", "background", "words"]))
        return pa.concat_tables(answers)

    asked = blocks.select("text", "is_target", "block").mapInArrow(
        ask, "block long, part int, is_word boolean, gram binary, target binary, background binary")
    return asked.groupBy("part").applyInArrow(
        answer, "block long, part int, is_word boolean, target binary, background binary, words array<long>")


Table = tuple[np.ndarray, np.ndarray]


def table_of_rows(keys: np.ndarray, known: pa.Table) -> Table:
    """Grams in order and their counts on both sides, from a row for each gram."""
    gram, *both = (known[c].to_numpy() for c in ("gram", "target", "background"))
    order = np.argsort(gram)
    return gram[order], np.stack([column[order] for column in both])


def table_of_parts(keys: np.ndarray, known: pa.Table) -> Table:
    """The same from packed counts of all different ``keys`` in order."""
    known = known.sort_by("part")
    return np.unique(keys), np.stack([
        np.concatenate([np.zeros(0, np.int64), *map(unpack, known[c].to_pylist())]) for c in ("target", "background")])


def block_scores(blocks: DataFrame, known: DataFrame, sums: Sequence[int | None], table_of: Callable[[np.ndarray, pa.Table], Table]) -> DataFrame:
    """Scores of all rows of ``blocks``, see ``cross_entropy_difference``.

    ``known`` has the corpus's counts of what each block holds, in the form that ``table_of`` takes.  ``sums`` are the number of
    different words of the corpus and how often they occur in the target and the background.
    """
    vocabulary, words = (sums[0] or 0) + 1, np.array([sums[1] or 0, sums[2] or 0])  # one more for words not in it

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        parts = [(part, grams(part["text"])) for part in text_slices(rows.to_batches(), "text")]
        tables = []
        for k, is_word in enumerate((True, False)):
            keys = np.concatenate([found[k] for _, found in parts])
            gram, both = table_of(keys, known.filter(pc.equal(known["is_word"], is_word)))
            # A last row without counts is what unknown grams find.
            tables.append((gram, np.concatenate([both, np.zeros((2, 1), both.dtype)], axis=1)))
        return pa.Table.from_batches([scored(part, found, tables) for part, found in parts], SCORES)

    def scored(rows: pa.RecordBatch, found: tuple[np.ndarray, ...], tables: list[Table]) -> pa.RecordBatch:
        word, pair, before, size = found
        text = np.repeat(np.arange(len(size)), size)
        own_side = rows["is_target"].cast(pa.int8()).fill_null(-1).to_numpy(zero_copy_only=False)

        def elsewhere(keys: np.ndarray, gram: np.ndarray, both: np.ndarray) -> np.ndarray:
            """Counts of each key in the target and the background, without those of its own text."""
            distinct, place = np.unique(keys, return_inverse=True)
            at = np.searchsorted(gram, distinct)
            at[np.append(gram, 0)[at] != distinct] = len(gram)
            _, again, times = np.unique(text * len(distinct) + place, return_inverse=True, return_counts=True)
            own = times[again] * (own_side[text] == np.array([[1], [0]]))
            return np.maximum(both[:, at[place]] - own, 0)

        single, double = (elsewhere(keys, *table) for keys, table in zip((word, pair), tables))
        mean = np.zeros((2, len(size)))
        for k in (0, 1):
            total = words[k] - size * (own_side == 1 - k)
            share = (single[k] + 1) / (total[text] + vocabulary)
            share = (double[k] + SMOOTHING * share) / (single[k][before] + SMOOTHING)
            mean[k] = np.bincount(text, -np.log(share), len(size)) / np.maximum(size, 1)
        return pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, (size, mean[0], mean[1], mean[0] - mean[1]))], schema=SCORES)

    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, "doc_id long, n_symbols long, target_loss double, background_loss double, difference double")


def cross_entropy_difference(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id, n_symbols, target_loss, background_loss, difference`` of every row of ``doc_id, text``.

    Losses are means per symbol in nats; symbols are words, marks and the text's end.  A null or empty text
    has no symbol and a difference of 0.  If the target or the background has no text, its model gives every
    word an even share.  With a column ``is_target``, rows count as part of ``counts``, and each is scored
    by the counts of all others: else its own words would mark it as target or background.
    """
    blocks, counts = in_blocks(docs), kept(counts)
    held = block_grams(blocks).select("block", "gram", "is_word")
    known = held.join(counts.hint("merge"), ["gram", "is_word"]).select("block", "gram", "is_word", "target", "background")
    sums = counts.where("is_word").agg(F.count("*"), F.sum("target"), F.sum("background")).first()
    return block_scores(blocks, known, sums, table_of_rows)


def mark_target(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, is_target`` of all documents; the target are those labelled good and not toxic.

    Up to ``FEW_LABELS`` ids go to every task, which saves a shuffle of all texts.
    """
    good = labels.where("quality = 1 AND toxic = 0").select("doc_id").distinct().withColumn("is_target", F.lit(True))
    if good.count() <= FEW_LABELS:
        good = F.broadcast(good)
    return docs.select("doc_id", "text").join(good, "doc_id", "left").select("doc_id", "text", "is_target")


def likeness_to_good_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-entropy difference of every document between the labelled good ones and all others."""
    blocks = in_blocks(mark_target(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")))
    known = kept(shared_counts(blocks))
    sums = known.agg(*[F.sum(F.col("words")[i]) for i in range(3)]).first()
    return block_scores(blocks, known.drop("words"), sums, table_of_parts)
