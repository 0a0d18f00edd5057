"""Feature selection: null share, variance and correlation filters, and screening.

Every filter computes its statistics in one aggregate over all columns, so the number of
Spark jobs does not grow with the number of columns.  Only per-column statistics (a row
per column, or a columns x columns correlation matrix) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.operators.books import quote_ident

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def null_share_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: PC_<i> = 100 * NULL count / rows, rounded half up to 2 decimals, per column.

    Plain SQL text keeps planning fast for tables with hundreds of columns.
    """
    return df.selectExpr(*[
        f"CAST(round(CAST(100D * (count(1) - count({quote_ident(c)})) / count(1) AS DECIMAL(38, 9)), 2) AS DOUBLE) AS pc_{i}"
        for i, c in enumerate(columns)])


def null_shares(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Null percentage of every column, from a single aggregate."""
    columns = list(columns)
    if not columns:
        return {}
    row = null_share_row(df, columns).collect()[0]
    return {c: row[f"pc_{i}"] for i, c in enumerate(columns)}


def null_rate_filter(df: DataFrame, cutoff: float = 70.0, inclusive: bool = False) -> DataFrame:
    """(FEATURE, PC_NULOS, DROPPED): a column is dropped when its rounded null % exceeds the cut-off."""
    spark = df.sparkSession
    shares = null_shares(df, df.columns)
    rows = [(c, pct, bool(pct is not None and (pct >= cutoff if inclusive else pct > cutoff)))
            for c, pct in shares.items()]
    return spark.createDataFrame(rows, "FEATURE string, PC_NULOS double, DROPPED boolean")


def variance_table(df: DataFrame, columns: Sequence[str], minimum: float = 0.1) -> DataFrame:
    """(FEATURE, VARIANCE, KEPT): sample variance of each column; NULL variance keeps the column."""
    spark = df.sparkSession
    row = df.agg(*[F.var_samp(F.col(c).cast("double")).alias(f"v_{i}") for i, c in enumerate(columns)]).collect()[0]
    out = []
    for i, c in enumerate(columns):
        v = row[f"v_{i}"]
        if v is not None and math.isnan(v):
            v = None
        out.append((c, v, not (v is not None and v < minimum)))
    return spark.createDataFrame(out, "FEATURE string, VARIANCE double, KEPT boolean")


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Pearson r of every pair over rows where both are non-NULL; NaN when undefined.

    One aggregate of ``corr`` expressions (Spark skips a row when either side is NULL).
    """
    columns = list(columns)
    k = len(columns)
    mat = np.full((k, k), np.nan)
    exprs = []
    for i in range(k):
        for j in range(i):
            exprs.append(F.corr(F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")).alias(f"r_{i}_{j}"))
    if exprs:
        row = df.agg(*exprs).collect()[0]
        for i in range(k):
            for j in range(i):
                v = row[f"r_{i}_{j}"]
                mat[i, j] = mat[j, i] = np.nan if v is None else v
    return mat


def dense_correlations(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Pearson matrix of complete (no NULL) columns through MLlib: one distributed pass."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    columns = list(columns)
    if len(columns) < 2:
        return np.full((len(columns), len(columns)), np.nan)
    vec = VectorAssembler(inputCols=columns, outputCol="_features", handleInvalid="keep").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in columns]))
    mat = Correlation.corr(vec, "_features", "pearson").collect()[0][0].toArray()
    # A constant column has no correlation.
    return np.where(np.isfinite(mat), mat, np.nan)


def correlation_walk(columns: Sequence[str], corr: np.ndarray, threshold: float = 0.5):
    """Walk columns in order; drop one when |r| with any earlier column, kept or dropped, exceeds
    the threshold.  Returns (name, position, max |r| with earlier columns, dropped) per column."""
    out = []
    for i, c in enumerate(columns):
        prev = np.abs(corr[i, :i]) if i else np.array([])
        prev = prev[~np.isnan(prev)]
        max_r = float(prev.max()) if prev.size else None
        out.append((c, i + 1, max_r, bool(max_r is not None and max_r > threshold)))
    return out


def correlation_filter(df: DataFrame, columns: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """(FEATURE, POSITION, MAX_ABS_R, DROPPED) with pairwise-complete correlations."""
    rows = correlation_walk(columns, pairwise_correlations(df, columns), threshold)
    return df.sparkSession.createDataFrame(rows, "FEATURE string, POSITION int, MAX_ABS_R double, DROPPED boolean")


def kept_list_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "FEATURE string, POSITION int")
