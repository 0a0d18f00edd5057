"""Token ids of text chunks, encoded once for each distinct chunk.

Tokenizers treat the words of a text one by one, and most words come back again and again.  So texts
are cut where no token can reach across, each new chunk is encoded, and the ids are put together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from riskbook.llm.common import text_slices

#: Chunks that a task remembers before it starts anew.
REMEMBERED = 200_000
SLICE_BYTES = 2 << 20


class _Places(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        return place


class ChunkIds:
    """Remembers the ids of chunks.  ``encode`` turns a list of chunks into all their ids and each one's number of ids."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.place = _Places()
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def look_up(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each given as its chunks, and the n + 1 offsets of the texts."""
        if len(self.place) > REMEMBERED:
            self.forget()
        known, counts = len(self.place), np.fromiter(map(len, texts), np.int64, len(texts))
        at = np.fromiter(map(self.place.__getitem__, chain.from_iterable(texts)), np.int64, counts.sum())
        if len(self.place) > known:
            ids, sizes = self.encode(list(islice(self.place, known, None)))
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        ends = np.concatenate([[0], np.cumsum(self.sizes[at])])
        first = np.cumsum(self.sizes) - self.sizes
        ids = self.ids[np.repeat(first[at] - ends[:-1], self.sizes[at]) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]


def with_end(ids: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with the id ``end`` after each."""
    return np.insert(ids, offsets[1:], end), offsets + np.arange(len(offsets))


def id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of runs of rows; a null text is empty."""
    for rows in text_slices(batches, "text", SLICE_BYTES):
        yield rows["doc_id"], rows["text"].fill_null("").to_pylist()
