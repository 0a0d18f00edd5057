"""Encoding and decoding with a byte-level BPE vocabulary compiled into an automaton over its tokens.

The automaton reads tokens and accepts exactly the sequences that BPE produces.  It starts with one state
in which every byte may follow every other.  Each merge of ``a`` and ``b`` then changes it by a small
gadget: after ``a`` the arc ``b`` goes, and a new arc for the merged token leads from where ``a`` starts to
where ``b`` ends.  A state is split when other tokens lead to it too.

Every string has one accepted spelling, so encoding a word means following the arcs that spell it, and
decoding means writing out the arcs' labels.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.chunks import ChunkIds, id_lists, texts_of
from riskbook.llm.common import read_table
from riskbook.llm.token_files import CHUNK

#: Words as the vocabulary's tokenizer splits them: endings, letters, numbers, other marks, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_letters() -> dict[str, int]:
    """The letter that a vocabulary file writes for each byte: printable Latin-1 characters stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """The compiled vocabulary of a tokenizer file.

    ``arcs`` has a row of bits for every state.  The arc of a token t leads to the state whose row starts at
    ``rows[t]``, and bit ``kind[t]`` of a row says whether the arc starts there.  Tokens with equal rules share rows
    and bits, which keeps the table small.
    """

    def __init__(self, tokenizer: str):
        self.name = hashlib.sha256(tokenizer.encode()).hexdigest()
        facts = json.loads(tokenizer)
        model, byte_of = facts["model"], byte_letters()
        if model["type"] != "BPE" or facts["normalizer"] or facts["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("only byte-level BPE vocabularies that keep texts as they are are supported")
        self.special = {t["content"]: t["id"] for t in facts["added_tokens"]}
        label = {i: bytes(map(byte_of.__getitem__, token)) for token, i in model["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.compile([tuple(model["vocab"][t] for t in (a, b, a + b)) for a, b in merges], max(label) + 1)
        self.labels = ahocorasick.Automaton()
        for i, text in label.items():
            self.labels.add_word(text.decode("latin-1"), (len(text), i, self.kind[i] >> 3, 1 << (self.kind[i] & 7)))
        self.labels.make_automaton()
        label |= {i: text.encode() for text, i in self.special.items()}
        self.label = [label.get(i, b"") for i in range(max(label) + 1)]

    def compile(self, merges: list[tuple[int, int, int]], tokens: int) -> None:
        """Apply the gadget of every merge (left, right, merged token) in order."""
        if len({c for _, _, c in merges}) < len(merges):
            raise ValueError("a token with two merges is not supported")
        state, kind = [0] * tokens, [0] * tokens
        sharing_state, sharing_kind = [256 + 1], [256]  # all bytes, and the start
        arcs = np.full((1 << 10, 1 << 7), 255, np.uint8)
        for a, b, merged in merges:
            state[merged] = state[b]
            sharing_state[state[b]] += 1
            if sharing_state[state[a]] > 1:
                if len(sharing_state) == len(arcs):
                    arcs = np.concatenate([arcs, np.zeros_like(arcs)])
                arcs[len(sharing_state)] = arcs[state[a]]
                sharing_state[state[a]] -= 1
                state[a] = len(sharing_state)
                sharing_state.append(1)
            if sharing_kind[kind[b]] > 1:
                new = len(sharing_kind)
                if new == 8 * arcs.shape[1]:
                    arcs = np.concatenate([arcs, np.zeros_like(arcs)], axis=1)
                old = arcs[:len(sharing_state), kind[b] >> 3] >> (kind[b] & 7) & 1
                arcs[:len(sharing_state), new >> 3] &= 255 - (1 << (new & 7))
                arcs[:len(sharing_state), new >> 3] |= old << (new & 7)
                sharing_kind[kind[b]] -= 1
                kind[b] = new
                sharing_kind.append(1)
            arcs[state[a], kind[b] >> 3] &= 255 - (1 << (kind[b] & 7))
            kind[merged] = kind[a]
            sharing_kind[kind[a]] += 1
        arcs = arcs[:len(sharing_state), :(len(sharing_kind) + 7) >> 3]
        self.width, self.arcs = arcs.shape[1], arcs.tobytes()
        self.rows, self.kind = [s * self.width for s in state], kind

    def spell(self, word: bytes) -> list[int]:
        """The tokens on the path that spells a word.

        Exactly one arc leads to each place of the word from the places before it, so one pass over the tokens that
        occur in the word finds the path to every place.
        """
        arcs, rows = self.arcs, self.rows
        row, last = [0] * (len(word) + 1), [0] * (len(word) + 1)
        for end, (size, token, column, bit) in self.labels.iter(word.decode("latin-1")):
            if arcs[row[end + 1 - size] + column] & bit:
                last[end + 1], row[end + 1] = token, rows[token]
        path, at = [], len(word)
        while at:
            path.append(last[at])
            at -= len(self.label[last[at]])
        return path[::-1]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The labels of each text's tokens; bytes that are no text become replacement characters."""
        return [b"".join(map(self.label.__getitem__, ids[a:b].tolist())).decode("utf-8", "replace")
                for a, b in zip(offsets[:-1], offsets[1:])]


class Encoder:
    """Encodes texts with an automaton and remembers the ids of the words that it has met.

    ``special`` says whether the strings of special tokens in a text stand for these tokens.
    """

    def __init__(self, automaton: TokenAutomaton, special: bool = True):
        self.automaton = automaton
        self.special = automaton.special if special else {}
        self.cut = re.compile(f"({'|'.join(map(re.escape, self.special))})" if self.special else r"(?!)")
        self.chunk_ids = ChunkIds(self.encode_chunks)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for text in chunks:
            if text in self.special:
                ids.append([self.special[text]])
            else:
                words = [text] if text.removeprefix(" ").isalpha() else WORD.findall(text)
                ids.append([i for w in words for i in self.automaton.spell(w.encode())])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum()), sizes

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that no token reaches across."""
        if not self.cut.search(text):
            return CHUNK.findall(text)
        return [c for part in self.cut.split(text) for c in ([part] if part in self.special else CHUNK.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the n + 1 offsets of the texts."""
        return self.chunk_ids.look_up([self.chunks(t) for t in texts])


def compiled(tokenizer_file: str | None = None) -> TokenAutomaton:
    """The automaton of a tokenizer file."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return TokenAutomaton(f.read())


_encoders: dict[tuple[str, bool], Encoder] = {}


def encoder_of(automaton: TokenAutomaton, special: bool = True) -> Encoder:
    """The automaton's encoder, kept for all tasks of a Python process."""
    key = automaton.name, special
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(automaton, special)
    return _encoders[key]


def encoded(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` of every row of ``doc_id, text``: the token ids, and the text they decode to.

    A null or empty text has no ids and decodes to the empty text.  Repeated rows each give a row; other columns
    are ignored, whatever their names.  The automaton's size depends on the vocabulary alone.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(compiled(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(automaton.value)
        for doc_id, texts in texts_of(batches):
            ids, offsets = encoder.encode(texts)
            decoded = encoder.automaton.decode(ids, offsets)
            yield pa.RecordBatch.from_arrays([doc_id, id_lists(ids, offsets), pa.array(decoded, pa.string())],
                                             ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of ids of every document, and digests of its ids and of the text decoded from them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ends = rows["ids"].offsets.to_numpy()
            ids = rows["ids"].values.to_numpy().astype("<u4")
            digests = [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(np.diff(ends), pa.int64()), pa.array(digests, pa.string()),
                                              rows["decoded"]], ["doc_id", "n_tokens", "ids_sha256", "decoded"])

    rows = encoded(read_table(spark, sf_dir, "documents")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded string")
    return rows.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
