"""Helpers shared by the text operators: tables, text batches and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.session import ensure_checkpoint_dir, store_dir

SLICE_BYTES = 4 << 20
BATCH_ROWS = 1000
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the input folder.

    Rows reach Python in batches of ``BATCH_ROWS``, so that a batch of very long texts stays small.
    """
    spark.conf.set(BATCH_CONF, str(BATCH_ROWS))
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python so many rows at once in the jobs that run inside, for rows that hold much data."""
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_CONF, before)


def new_folder(spark: SparkSession) -> str:
    """Path of a folder of its own inside the shared store."""
    return f"{store_dir(spark)}/tables/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared store and read it back, which cuts its lineage.

    Unlike ``checkpoint()`` this computes the rows once, and later steps read only the columns they need.
    """
    folder = new_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of whole rows with about ``limit`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).fill_null("").cast(pa.large_binary())
        ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset:][: len(lengths) + 1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, one after another, and the n + 1 offsets of the texts.

    A null text counts as empty.
    """
    packed = pa.concat_arrays([column.fill_null("").cast(pa.large_binary())])
    offsets = np.frombuffer(packed.buffers()[1], np.int64)[packed.offset:][: len(packed) + 1]
    data = packed.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``: ids), where ``component`` is the smallest id reachable.

    Alternates large-star and small-star steps, which need a number of steps that grows with the
    logarithm of the largest component.  A star's centre can have very many links, so each step
    aggregates the smallest neighbour before the shuffle and joins it back instead of using a window.
    """
    ensure_checkpoint_dir(links.sparkSession, f"{store_dir(links.sparkSession)}/checkpoints")
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.unionAll(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select("b", "b").distinct())
        before = now
