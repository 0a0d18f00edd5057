"""Text quality by a small convolutional network over bytes, written in numpy.

Every byte has a learned vector.  Learned filters look at chunks of eight bytes that start every four
bytes, so the chunks overlap and together cover the whole text.  Each filter's largest response
anywhere in the text enters a logistic unit, which gives the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm.common import read_table, text_slices, utf8

STRIDE = 4
DIMS = 8
FILTERS = 16
#: Labelled texts that the network is fitted on, chosen by a hash of their id.
TRAIN_ROWS = 4000
#: Of a longer text the fit sees this many passages of this many characters, evenly spread, which bounds its memory.  The
#: whole text is scored.
PASSAGES, PASSAGE = 10, 2000
EPOCHS = 12
KEEP = 0.7


@dataclass
class Network:
    """Byte vectors (256 x DIMS), filters (2 blocks of STRIDE bytes x FILTERS), their bias and the logistic unit."""

    bytes_: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.bytes_, self.filters, self.weights, self.bias


def blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts padded with zero bytes to whole blocks and one block more; the blocks and where each text's begin."""
    lengths = np.diff(offsets)
    count = np.maximum(-(-lengths // STRIDE), 1) + 1
    starts = np.concatenate([[0], np.cumsum(count)])
    padded = np.zeros(starts[-1] * STRIDE, np.uint8)
    padded[np.arange(len(data)) + np.repeat(starts[:-1] * STRIDE - offsets[:-1], lengths)] = data
    return padded.reshape(-1, STRIDE), starts


def responses(net: Network, block: np.ndarray) -> np.ndarray:
    """Response of each filter to the chunk that begins at each block but the last."""
    x = net.bytes_[block].reshape(len(block), -1)
    half = x.shape[1]
    return x[:-1] @ net.filters[:half] + x[1:] @ net.filters[half:]


def pooled(net: Network, block: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Largest response of each filter in each text."""
    y = responses(net, block)
    y[starts[1:-1] - 1] = -np.inf  # chunks that reach into the next text
    return np.maximum.reduceat(y, starts[:-1], axis=0)


def probability(net: Network, top: np.ndarray) -> np.ndarray:
    z = np.tanh(top) @ net.weights + net.bias
    return 1 / (1 + np.exp(-z.astype(np.float64)))


def fit(texts: list[str | None], good: list[int], seed: int = 0) -> Network | float:
    """Fit a network by gradient descent; with labels of one kind or none, the likely share of good ones instead.

    Only the chunk with the largest response of a filter passes a gradient on, so a step back costs
    little whatever the length of the texts.
    """
    good = np.asarray(good, np.float32)
    if not 0 < good.sum() < len(good):
        return float((good.sum() + 1) / (len(good) + 2))
    rng = np.random.default_rng(seed)
    net = Network(*(rng.normal(0, s, n).astype(np.float32) for s, n in (
        (0.5, (256, DIMS)), (0.15, (2 * STRIDE * DIMS, FILTERS)), (0.3, FILTERS), (0, 1))))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parts()]
    data, offsets = utf8(pa.array(texts, pa.string()))
    block, starts = blocks(data, offsets)
    share, step = good.mean(), 0
    weight = np.where(good == 1, 0.5 / share, 0.5 / (1 - share))  # both kinds count alike
    for epoch in range(EPOCHS):
        order = rng.permutation(len(good))
        for at in range(0, len(order), 32):
            rows = order[at:at + 32]
            slope = [np.zeros_like(p) for p in net.parts()]
            chunk, top = [], []
            for r in rows:
                y = responses(net, block[starts[r]:starts[r + 1]])
                chunk.append(starts[r] + y.argmax(0))
                top.append(y.max(0))
            chunk, top = np.array(chunk), np.tanh(np.array(top))
            error = (1 / (1 + np.exp(-(top @ net.weights + net.bias))) - good[rows]) * weight[rows] / len(rows)
            slope[2], slope[3] = error @ top, error.sum(keepdims=True)
            back = error[:, None] * net.weights * (1 - top ** 2)
            window = np.concatenate([block[chunk], block[chunk + 1]], 2)  # rows x filters x bytes
            x = net.bytes_[window].reshape(*chunk.shape, -1)
            slope[1] = np.einsum("rf,rfi->if", back, x)
            np.add.at(slope[0], window, (back[:, :, None] * net.filters.T).reshape(*window.shape, DIMS))
            step += 1
            rate = 0.01 * (1 - epoch / EPOCHS)
            for p, g, (m, v) in zip(net.parts(), slope, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    # Back from evenly weighted kinds to their share among the labels.
    net.bias += np.log(share / (1 - share))
    return net


def fit_on(docs: DataFrame, labels: DataFrame) -> Network | float:
    """Fit on at most TRAIN_ROWS rows of ``labels`` (``doc_id, quality``) and their texts."""
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    passages = f"transform(sequence(0, {PASSAGES - 1}), i -> substring(text, 1 + i * (char_length(text) - {PASSAGE}) div {PASSAGES - 1}, {PASSAGE}))"
    seen = F.expr(f"IF(char_length(text) > {PASSAGES * PASSAGE}, array_join({passages}, ' '), text)").alias("text")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", seen, "quality").toPandas().sort_values(["doc_id", "text"], kind="stable")
    return fit(rows["text"].tolist(), rows["quality"].tolist())


def score_of(text: Column, net: Network | float) -> Column:
    """The probability that the whole text is good; a null text counts as empty."""

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            scores = [np.zeros(0)]
            for rows in text_slices(iter([pa.RecordBatch.from_arrays([part], ["text"])]), "text", 1 << 20):
                if isinstance(net, float):
                    scores.append(np.full(rows.num_rows, net))
                else:
                    scores.append(probability(net, pooled(net, *blocks(*utf8(rows["text"])))))
            yield pa.array(np.concatenate(scores))

    return F.arrow_udf(run, "double")(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least KEEP, with all their columns.

    Null texts count as empty and are scored too; repeated rows are kept or rejected together.  With labels of one kind or
    none there is nothing to tell documents apart by, and all of them stay.
    """
    net = fit_on(docs, labels.where(~held_out(F.col("doc_id"))))
    if isinstance(net, float):
        return docs
    return docs.where(score_of(F.col("text"), net) >= KEEP)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    net = fit_on(docs, labels.where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_of(F.col("text"), net).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= KEEP).cast("int"))
