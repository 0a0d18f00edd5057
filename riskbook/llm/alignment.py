"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens are byte ranges.  All ranges of both tokenizers are sorted by their start, and the furthest end so far is
carried along: where a token starts at that end, both tokenizers have cut, and a new group begins.  Tokens of one
group are linked with each other.

How many documents hold a pair of linked ids is counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm import pieces
from riskbook.llm.bpe_automaton import Encoder, TokenAutomaton, compiled
from riskbook.llm.chunks import REMEMBERED, texts_of
from riskbook.llm.common import read_table, stored

#: Groups with more links than this are paired by their different ids.
MANY_LINKS = 64
#: Pairs of ids that are sent to every task at most.
FREQUENT = 100_000
#: White space as Unicode defines it.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and the word after it, up to a space or line end; other white space joins two words.
PART = f"[{BLANK}]*[^{BLANK}]+(?:(?![ \n])[{BLANK}]+[^{BLANK}]+)*(?:(?![ \n])[{BLANK}]+\\Z)?|[{BLANK}]+"


def token_groups(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of A and of B, numbered from 0 by place; sizes are in bytes and cover the same text."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([a_ends - a_sizes, b_ends - b_sizes])
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.cumsum(np.concatenate([[True], starts[order[1:]] >= furthest[:-1]])[:len(ends)]) - 1
    return group[:len(a_ends)], group[len(a_ends):]


def ranges(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each size, one after another."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def linked_pairs(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, groups: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group, id of A, id of B and number of links, for the pairs of ids in each group; a pair can come more than once."""
    n_a, n_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    first_b = np.cumsum(n_b) - n_b
    small = n_a * n_b <= MANY_LINKS
    left = np.flatnonzero(small[a_group])
    partners = n_b[a_group[left]]
    right = np.repeat(first_b[a_group[left]], partners) + ranges(partners)
    left = np.repeat(left, partners)
    found = [(a_group[left], a[left], b[right], np.ones(len(left), np.int64))]
    first_a = np.cumsum(n_a) - n_a
    for g in np.flatnonzero(~small):
        a_ids, a_times = np.unique(a[first_a[g]:first_a[g] + n_a[g]], return_counts=True)
        b_ids, b_times = np.unique(b[first_b[g]:first_b[g] + n_b[g]], return_counts=True)
        times = np.outer(a_times, b_times).ravel()
        found.append((np.full(len(times), g), np.repeat(a_ids, len(b_ids)), np.tile(b_ids, len(a_ids)), times))
    return tuple(map(np.concatenate, zip(*found)))


class Aligner:
    """Aligns the tokens of texts, once for each different part that no token reaches across."""

    def __init__(self, encoder: Encoder, model: pieces.PieceModel):
        self.encoder, self.model = encoder, model
        self.labels = encoder.automaton.label, model.text
        self.sizes = [np.fromiter(map(len, x), np.int64, len(x)) for x in self.labels]
        self.ids = len(self.sizes[1])
        # Both tokenizers cut where a space or line end follows a word, unless a piece of the second reaches across.
        across = re.compile(r"\S[ \n]")
        reached = any(across.search(x.decode("utf-8", "replace")) for x in model.text if x != pieces.UNKNOWN)
        self.part = re.compile("(?s:.+)" if reached else PART)
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = defaultdict()
        self.place.default_factory = self.place.__len__
        #: Of each part: whether both tokenizers spell it, its groups in writing, and numbers of tokens, groups and pairs.
        self.exact, self.written, self.counts = np.zeros(0, bool), [], np.zeros((4, 0), np.int64)
        #: Linked pairs of all parts, and how often each is linked.
        self.pair, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, parts: list[str]) -> None:
        """Encode and align new parts, all at once."""
        n, (a, a_sizes) = len(parts), self.encoder.encode_chunks(parts)
        a_at = np.concatenate([[0], np.cumsum(a_sizes)])
        b, b_sizes = self.model.encode_words([x.replace(" ", pieces.SPACE) for x in parts])
        b_at = np.concatenate([[0], np.cumsum(b_sizes)])
        spelled = [[b"".join(map(labels.__getitem__, ids[i:j])) for i, j in zip(at[:-1], at[1:])]
                   for labels, ids, at in ((self.labels[0], a.tolist(), a_at.tolist()), (self.labels[1], b.tolist(), b_at.tolist()))]
        exact = np.array([x.encode() == y == z for x, y, z in zip(parts, *spelled)], bool)
        a, b = a[np.repeat(exact, a_sizes)], b[np.repeat(exact, b_sizes)]
        n_a, n_b = a_sizes * exact, b_sizes * exact
        a_group, b_group = token_groups(self.sizes[0][a], self.sizes[1][b])
        groups = int(a_group[-1]) + 1 if len(a) else 0
        part_of = np.zeros(groups, np.int64)
        part_of[a_group] = np.repeat(np.arange(n), n_a)
        group, a_id, b_id, times = linked_pairs(a, b, a_group, b_group, groups)
        order = np.argsort(group, kind="stable")
        self.exact = np.concatenate([self.exact, exact])
        self.written += written_groups(a, b, a_group, b_group, n_a + n_b)
        self.counts = np.concatenate([self.counts, [n_a, n_b, np.bincount(part_of, minlength=n),
                                                    np.bincount(part_of[group], minlength=n)]], axis=1)
        self.pair = np.concatenate([self.pair, (a_id * self.ids + b_id)[order]])
        self.times = np.concatenate([self.times, times[order]])

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Numbers of tokens of A and B, of groups and of links, digest of the groups, and linked pairs of each text."""
        if len(self.place) > REMEMBERED:
            self.forget()
        n, parts = len(texts), [self.part.findall(f" {t}") if t else [] for t in texts]
        sizes, known = np.fromiter(map(len, parts), np.int64, n), len(self.place)
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(parts)), np.int64, sizes.sum())
        if len(self.place) > known:
            self.learn(list(islice(self.place, known, None)))
        text = np.repeat(np.arange(n), sizes)
        exact = np.bincount(text, ~self.exact[at], n) == 0
        at, text = at[exact[text]], text[exact[text]]
        ends = np.searchsorted(text, np.arange(n + 1)).tolist()
        places = at.tolist()
        digests = [hashlib.sha256("".join(map(self.written.__getitem__, places[i:j]))[:-1].encode()).hexdigest() if j > i else ""
                   for i, j in zip(ends[:-1], ends[1:])]
        n_a, n_b, n_groups, n_pairs = self.counts[:, at]
        first = (np.cumsum(self.counts[3]) - self.counts[3])[at]
        of = np.repeat(first, n_pairs) + ranges(n_pairs)
        space = len(self.sizes[0]) * self.ids
        key = np.repeat(text, n_pairs) * space + self.pair[of]
        order = np.argsort(key, kind="stable")
        key, times = key[order], self.times[of[order]]
        start = np.flatnonzero(np.diff(key, prepend=-1))
        holder, pair = np.divmod(key[start], space)
        times = np.add.reduceat(times, start) if len(start) else start
        pairs = pa.StructArray.from_arrays([pa.array(pair // self.ids, pa.int32()), pa.array(pair % self.ids, pa.int32()), pa.array(times)],
                                           ["a", "b", "links"])
        total = [np.bincount(i, x, n).astype(np.int64) for i, x in ((text, n_a), (text, n_b), (text, n_groups), (holder, times))]
        return [*map(pa.array, total), pa.array(digests, pa.string()),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(holder, np.arange(n + 1)), pa.int32()), pairs)]


def written_groups(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, sizes: np.ndarray) -> list[str]:
    """The groups of each part as ``a1,a2|b1;a3|b2,b3;``; ``sizes`` are the parts' numbers of tokens."""
    words = []
    for ids, group, mark in ((a, a_group, "|"), (b, b_group, ";")):
        last = (np.diff(group, append=-1) != 0).tolist()
        words += [f"{i}{mark if end else ','}" for i, end in zip(ids.tolist(), last)]
    order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable").tolist()
    words = list(map(words.__getitem__, order))
    ends = np.cumsum(sizes).tolist()
    return ["".join(words[i:j]) for i, j in zip([0, *ends[:-1]], ends)]


_aligners: dict[tuple[str, bytes], Aligner] = {}


def aligner_of(automaton: TokenAutomaton, model: bytes) -> Aligner:
    """The aligner of two vocabularies, kept for all tasks of a Python process."""
    key = automaton.name, model
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(Encoder(automaton, special=False), pieces.PieceModel(model))
    return _aligners[key]


def aligned(docs: DataFrame, tokenizer_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Tokens of a byte-level BPE vocabulary (A) aligned with those of a SentencePiece model (B), for ``doc_id, text``.

    Returns of every row ``doc_id``, the numbers of tokens, groups and links, a digest of the groups, and ``pairs``: the
    linked ids ``a, b`` with their number of links.  A null or empty text, and one that either tokenizer changes, has no
    tokens.  Strings of special tokens are plain text.  Repeated rows each give a row; other columns are ignored.
    """
    with open(piece_file or pieces.default_model(), "rb") as f:
        models = docs.sparkSession.sparkContext.broadcast((compiled(tokenizer_file), f.read()))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(*models.value)
        for doc_id, texts in texts_of(batches):
            yield pa.RecordBatch.from_arrays([doc_id, *aligner.align(texts)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "pairs array<struct<a: int, b: int, links: long>>")


def with_pair_counts(rows: DataFrame) -> DataFrame:
    """Add to rows of :func:`aligned` how common their links are in the corpus.

    A pair's count is the number of rows that hold it.  ``count_sum`` adds up the counts of all links, and ``n_best``
    counts the links whose count is the highest of their id of A.

    Pairs that hold more than one in ``FREQUENT`` of all entries are at most ``FREQUENT`` pairs, so they go to every task.
    The others are too rare to crowd a task, and are joined by a shuffle.
    """
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    entries = rows.select("row", F.inline("pairs"))
    counts = stored(entries.groupBy("a", "b").agg(F.count("*").alias("n")))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    counts = counts.join(highest, "a").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = F.broadcast(counts.where(F.col("n") * FREQUENT > total))
    rare = counts.where(F.col("n") * FREQUENT <= total)
    found = entries.join(frequent, ["a", "b"]).unionAll(
        entries.join(frequent.select("a", "b"), ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    sums = found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("links") * F.col("n")).alias("count_sum"))
    return rows.join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def document_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how common its links are."""
    return with_pair_counts(aligned(read_table(spark, sf_dir, "documents"))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
