"""Sinks: books, analytical tables, versioned models and date-partitioned score tables."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet dataset is at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_book(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a book as Parquet, replacing the previous version.

    Output is written in parallel; ``single_file`` funnels it into one task and is meant
    only for small hand-offs.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_scores(df: DataFrame, path: str, date_col: str = "DATA_SCORE") -> None:
    """Write scores partitioned by scoring date; a rerun replaces only its own dates."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))


def as_date(value) -> dt.date:
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
