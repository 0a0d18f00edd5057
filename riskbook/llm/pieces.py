"""Encoding and decoding with a SentencePiece BPE vocabulary, many words at a time.

The characters of all words lie in one flat array.  In each round every word finds its best pair of
neighbours and merges the leftmost such pair, all words at once; words without a pair leave the
array.  The ids equal those of the sentencepiece library, which serves here to read the model.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.chunks import ChunkIds, id_lists, texts_of, with_end
from riskbook.llm.common import read_table

SPACE = "▁"
#: What an unknown piece decodes to.
UNKNOWN = " ⁇ ".encode()
#: Longer words would need very many rounds and are merged one pair at a time instead.
LONG_WORD = 200
NONE = np.iinfo(np.int32).max


class PieceModel:
    """A BPE vocabulary with byte fallback, a space before each text and no other change to it."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = " ﬁ  a\n"
        if sp.decode(sp.encode(probe)) != probe or sp.piece_to_id("<0x00>") == sp.unk_id():
            raise ValueError("only BPE models that keep texts as they are and fall back to bytes are supported")
        self.size, self.end = sp.get_piece_size(), sp.eos_id()
        pieces = [sp.id_to_piece(i) for i in range(self.size)]
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i) for i in range(self.size)]
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        score = {p: sp.get_score(i) for p, i in ids.items()}
        #: A character without a piece is the number size + code point.
        self.symbol = self.size + np.arange(0x110000)
        for p, i in ids.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        ranks = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        symbol_of = lambda p: int(self.symbol[ord(p)]) if len(p) == 1 else ids.get(p)
        self.pairs = {}
        for p, i in ids.items():
            for cut in range(1, len(p)):
                a, b = symbol_of(p[:cut]), symbol_of(p[cut:])
                if a is not None and b is not None:
                    self.pairs[a << 21 | b] = ranks[score[p]], i
        self.keys = np.array(sorted(self.pairs), np.int64)
        self.ranks, self.merged = np.array([self.pairs[k] for k in self.keys.tolist()], np.int64).T
        # No piece holds a space after another character or a line end, so no merge reaches across these.
        inner = [p for p in ids if "\n" in p or re.search(f"[^{SPACE}]{SPACE}", p)]
        self.chunk = re.compile(f"(?s:.+)" if inner else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.text = [b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.text[sp.unk_id()] = UNKNOWN
        for byte, i in enumerate(self.byte_ids):
            self.text[i] = bytes([byte])
        self.chunk_ids = ChunkIds(self.encode_words)

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, NONE where it makes no piece, and the merged piece."""
        key = left << 21 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE), self.merged[at]

    def merge(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words until no pair is left; ``word`` numbers each symbol's word."""
        ended = []
        rank, piece = np.full(len(symbol), NONE), np.zeros(len(symbol), np.int64)
        changed = np.flatnonzero(word[1:] == word[:-1])
        while len(symbol):
            rank[changed], piece[changed] = self.rank(symbol[changed], symbol[changed + 1])
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            going = best < NONE
            if not going.all():
                ended.append((symbol[~going], word[~going]))
                symbol, word, rank, piece, best = (x[going] for x in (symbol, word, rank, piece, best))
            at = np.flatnonzero(rank == best)
            at = at[np.diff(word[at], prepend=-1) != 0]
            symbol[at] = piece[at]
            rank[at] = NONE
            kept = np.ones(len(symbol), bool)
            kept[at + 1] = False
            symbol, word, rank, piece = (x[kept] for x in (symbol, word, rank, piece))
            at = at - np.arange(len(at))
            near = np.concatenate([at, at - 1])
            near = near[(near >= 0) & (near < len(word) - 1)]
            changed = near[word[near] == word[near + 1]]
        if not ended:
            return symbol, word
        symbol, word = (np.concatenate(x) for x in zip(*ended))
        order = np.argsort(word, kind="stable")
        return symbol[order], word[order]

    def merge_long(self, symbol: list[int]) -> list[int]:
        """Merge one long word pair by pair, best first and leftmost among equals."""
        after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
        waiting = [(found[0], i, found[1], a, b) for i, (a, b) in enumerate(zip(symbol, symbol[1:]))
                   if (found := self.pairs.get(a << 21 | b))]
        heapify(waiting)
        while waiting:
            _, i, piece, a, b = heappop(waiting)
            j = after[i]
            if symbol[i] != a or j >= len(symbol) or symbol[j] != b:
                continue
            symbol[i], symbol[j], after[i] = piece, -1, after[j]
            if after[i] < len(symbol):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(symbol) and (found := self.pairs.get(symbol[left] << 21 | symbol[right])):
                    heappush(waiting, (found[0], left, found[1], symbol[left], symbol[right]))
        return [s for s in symbol if s >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and each word's number of ids."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbol = self.symbol[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        word = np.repeat(np.arange(len(words)), lengths)
        long = np.flatnonzero(lengths > LONG_WORD)
        short = lengths[word] <= LONG_WORD
        parts = [self.merge(symbol[short], word[short])]
        for i in long:
            merged = self.merge_long(symbol[word == i].tolist())
            parts.append((np.array(merged), np.full(len(merged), i)))
        symbol, word = (np.concatenate(x) for x in zip(*parts))
        if len(long):
            order = np.argsort(word, kind="stable")
            symbol, word = symbol[order], word[order]
        bare = symbol >= self.size
        if bare.any():  # characters without a piece become their bytes
            code = symbol[bare] - self.size
            width = np.ones(len(symbol), np.int64)
            width[bare] += (code > 0x7F).astype(int) + (code > 0x7FF) + (code > 0xFFFF)
            text = code.astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
            symbol, word, bare = (np.repeat(x, width) for x in (symbol, word, bare))
            symbol[bare] = self.byte_ids[np.frombuffer(text, np.uint8)]
        return symbol.astype(np.int32), np.bincount(word, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end id, and the n + 1 offsets of the texts."""
        chunks = [self.chunk.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        return with_end(*self.chunk_ids.look_up(chunks), self.end)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        texts = []
        for start, stop in zip(offsets[:-1], offsets[1:]):
            text = b"".join(map(self.text.__getitem__, ids[start:stop].tolist()))
            texts.append(text.removeprefix(b" ").decode("utf-8", "replace"))
        return texts


_models: dict[bytes, PieceModel] = {}


def loaded(model: bytes) -> PieceModel:
    """The model, read once for each Python process."""
    if model not in _models:
        _models.clear()
        _models[model] = PieceModel(model)
    return _models[model]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` of every row of ``doc_id, text``: the ids with an end id, and the text they decode to.

    A null or empty text gives the end id alone.  Repeated rows each give a row; other columns are ignored.
    """
    with open(model_file or default_model(), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model.value)
        for doc_id, texts in texts_of(batches):
            ids, offsets = pieces.encode(texts)
            yield pa.RecordBatch.from_arrays([doc_id, id_lists(ids, offsets), pa.array(pieces.decode(ids, offsets), pa.string())],
                                             ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of ids of every document, and digests of its ids and of the text decoded from them."""
    return encoded(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id", "CAST(size(ids) AS LONG) AS n_tokens", "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256")
