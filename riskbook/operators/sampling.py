"""Reproducible splits, folds and samples driven by a seeded hash of the row key.

The hash of (seed, key) orders the rows; exact ranks within each group come from the
bucketed running counts of :mod:`riskbook.operators.order_stats`, so no window runs over a
whole class in one task and the result never depends on partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions.columns import stable_hash
from riskbook.operators.order_stats import BUCKET_ROWS, running_sums

SLICE_BITS = 14


def hash_rank(df: DataFrame, key: str, seed: int, by: Sequence[str] = (), rows: int | None = None) -> DataFrame:
    """Add ``_rank`` (1-based) of each row within ``by`` in (hash(seed, key), key) order.

    Hashes spread evenly, so their leading bits give buckets of equal size without a look at the data.
    """
    bits = max(6, ((df.count() if rows is None else rows) // BUCKET_ROWS).bit_length())
    hashed = df.withColumn("_h", stable_hash(seed, key)).withColumn("_one", F.lit(1))
    ranked = running_sums(hashed, list(by), ["_h", key], ["_one"], bucket=F.shiftright("_h", 64 - bits))
    return ranked.withColumnRenamed("cum__one", "_rank").drop("_h", "_one")


def holdout_split(df: DataFrame, key: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """(key, SPLIT): exactly ceil(test_share * n) rows are "test"; unstratified."""
    n = df.count()
    n_test = math.ceil(round(test_share * n, 9))
    ranked = hash_rank(df.select(key), key, seed, rows=n)
    return ranked.select(key, F.when(F.col("_rank") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("SPLIT"))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """(key, FOLD): within each label value fold sizes differ by at most one."""
    ranked = hash_rank(df.select(key, label), key, seed, by=[label])
    return ranked.select(key, ((F.col("_rank") - 1) % k).cast("int").alias("FOLD"))


def row_sample(df: DataFrame, key: str, size: int = 85000, seed: int = 42) -> DataFrame:
    """Exactly min(size, n) distinct rows, chosen by the smallest seeded hashes.

    Rows are counted by the hash's leading bits.  Whole slices are kept while they fit; only the
    slice in which the sample ends is ranked, a small part of the rows.
    """
    h = stable_hash(seed, key)
    part = F.shiftright(h, 64 - SLICE_BITS)
    left = size
    for r in sorted(df.groupBy(part.alias("part")).count().collect()):
        if r["count"] > left:
            order = Window.partitionBy(part).orderBy(h, F.col(key))
            last = df.where(part == r["part"]).withColumn("_rank", F.row_number().over(order))
            return df.where(part < r["part"]).unionByName(last.where(F.col("_rank") <= left).drop("_rank"))
        left -= r["count"]
    return df
