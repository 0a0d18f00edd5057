"""Binning: quantile and equal-width cut points, and one-feature Gini tree bins.

Fitted cut points are small (columns x bins), so they come to the driver and are applied
as plain column expressions: applying a binning never shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskbook.operators.books import quote_ident
from riskbook.operators.order_stats import exact_quantiles, melt, running_sums


def double_sql(v: float) -> str:
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"{float(v)!r}D"


def bin_sql(column_sql: str, inner: Sequence[float]) -> str:
    """Number of inner edges strictly below the value; NULL stays NULL."""
    if not inner:
        return f"CASE WHEN {column_sql} IS NULL THEN CAST(NULL AS INT) ELSE 0 END"
    arr = ", ".join(double_sql(e) for e in inner)
    return (f"CASE WHEN {column_sql} IS NULL THEN CAST(NULL AS INT) "
            f"ELSE CAST(size(filter(array({arr}), e -> e < {column_sql})) AS INT) END")


def bin_column(column: str, inner: Sequence[float]) -> Column:
    return F.expr(bin_sql(f"CAST({quote_ident(column)} AS DOUBLE)", inner))


def inner_of(edges: Sequence[float]) -> list[float]:
    """Distinct sorted edges without the outer two."""
    distinct = sorted(set(edges))
    return distinct[1:-1] if len(distinct) > 2 else []


def quantile_edges(df: DataFrame, columns: Sequence[str], bins: int = 10) -> dict[str, list[float]]:
    """Exact 0, 1/bins, ..., 1 quantiles of every column (NULLs ignored), interpolated."""
    long = melt(df, [], columns)
    q = exact_quantiles(long, ["FEATURE"], "VALUE", [(i, bins) for i in range(bins + 1)])
    out: dict[str, list[float]] = {c: [] for c in columns}
    for r in q.select("FEATURE", "Q_INDEX", "QUANTILE").collect():
        out[r["FEATURE"]].append((r["Q_INDEX"], r["QUANTILE"]))
    return {c: [v for _, v in sorted(vals)] for c, vals in out.items()}


def min_max(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{i}") for i, c in enumerate(columns)],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{i}") for i, c in enumerate(columns)]).collect()[0]
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(columns)}


def equal_width_inner(lo: float | None, hi: float | None, bins: int) -> list[float]:
    """Inner edges ``lo + i * (hi - lo) / bins`` of [lo, hi]."""
    if lo is None:
        return []
    step = (hi - lo) / bins
    return [lo + i * step for i in range(1, bins)]


def quantile_binning(df: DataFrame, key: str, columns: Sequence[str], bins: int = 10,
                     prefix: str = "BIN_") -> tuple[DataFrame, dict[str, list[float]]]:
    """Quantile bins of every column (right-closed, tied edges merged) and the fitted inner edges."""
    edges = {c: inner_of(e) for c, e in quantile_edges(df, columns, bins).items()}
    return df.select(key, *[bin_column(c, edges[c]).alias(prefix + c) for c in columns]), edges


def equal_width_binning(df: DataFrame, key: str, columns: Sequence[str], bins: int = 10,
                        prefix: str = "BIN_") -> tuple[DataFrame, dict[str, list[float]]]:
    ranges = min_max(df, columns)
    edges = {c: equal_width_inner(*ranges[c], bins) for c in columns}
    return df.select(key, *[bin_column(c, edges[c]).alias(prefix + c) for c in columns]), edges


# ---- one-feature Gini tree, grown best-first --------------------------------------------

def _impurity(n, n1):
    """rows * Gini impurity = n - (n1^2 + n0^2) / n, as a column expression."""
    n = n.cast("double")
    n1 = n1.cast("double")
    n0 = n - n1
    return F.when(n > 0, n - (n1 * n1 + n0 * n0) / n).otherwise(F.lit(0.0))


_TREE_SCHEMA = "FEATURE string, BIN int, MIN_VALUE double, MAX_VALUE double, UPPER_BOUND double, EVENT_RATE double, VOLUME long"


@dataclass
class _Leaf:
    """Values above ``low`` up to ``high`` with ``n`` rows and ``n1`` events, after ``before`` rows and ``before1`` events."""

    low: float
    high: float
    n: int
    n1: int
    before: int = 0
    before1: int = 0


def tree_bins_of(df: DataFrame, columns: Sequence[str], y: str, n_leaves: int = 4) -> DataFrame:
    """Bins of every column from a one-feature Gini tree each, grown best-first to ``n_leaves`` leaves.

    All trees grow together: counts per distinct value and their exact running totals are made once in long form, and
    each round finds the next split of every tree in one aggregate.  Only the splits, a row per column, come
    to the driver.  Gain ties go to the lower threshold; pure leaves are never split.
    Returns (FEATURE, BIN, MIN_VALUE, MAX_VALUE, UPPER_BOUND, EVENT_RATE, VOLUME); a column without values has no bins.
    """
    spark = df.sparkSession
    counts = melt(df, [y], columns, value="x").where(F.col("x").isNotNull()).groupBy("FEATURE", "x").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(y).cast("long")).alias("n1"))
    cum = running_sums(counts, ["FEATURE"], ["x"], ["n", "n1"]).persist()
    try:
        totals = cum.groupBy("FEATURE").agg(F.sum("n").alias("n"), F.sum("n1").alias("n1"), F.max("x").alias("high")).collect()
        trees = {r["FEATURE"]: [_Leaf(-math.inf, r["high"], r["n"], r["n1"])] for r in totals}
        for _ in range(n_leaves - 1):
            splits = _best_splits(cum, trees)
            for feature, s in splits.items():
                leaf = trees[feature][s["leaf"]]
                trees[feature][s["leaf"]:s["leaf"] + 1] = [
                    _Leaf(leaf.low, s["x"], s["ln"], s["ln1"], leaf.before, leaf.before1),
                    _Leaf(s["x"], leaf.high, leaf.n - s["ln"], leaf.n1 - s["ln1"], leaf.before + s["ln"], leaf.before1 + s["ln1"])]
            if not splits:
                break
        leaves = [(feature, i, leaf.low, leaf.high, leaf.n1 / leaf.n, leaf.n) for feature, tree in trees.items() for i, leaf in enumerate(tree)]
        table = F.broadcast(spark.createDataFrame(leaves, "FEATURE string, BIN int, low double, high double, rate double, volume long"))
        inside = (cum["FEATURE"] == table["FEATURE"]) & (F.col("x") > F.col("low")) & (F.col("x") <= F.col("high"))
        lowest = cum.join(table, inside).groupBy(table["FEATURE"], "BIN").agg(F.min("x").alias("x")).collect()
    finally:
        cum.unpersist()
    first = {(r["FEATURE"], r["BIN"]): r["x"] for r in lowest}
    return spark.createDataFrame([(f, i, first[f, i], high, math.inf if i == len(trees[f]) - 1 else high, rate, n)
                                  for f, i, _, high, rate, n in leaves], _TREE_SCHEMA)


def _best_splits(cum: DataFrame, trees: dict[str, list[_Leaf]]) -> dict[str, Row]:
    """The best split of each tree that has one: leaf, value, and the rows and events left of it."""
    open_leaves = [(f, i, *astuple(leaf)) for f, tree in trees.items() for i, leaf in enumerate(tree) if 0 < leaf.n1 < leaf.n]
    if not open_leaves:
        return {}
    leaves = F.broadcast(cum.sparkSession.createDataFrame(
        open_leaves, "f string, leaf int, low double, high double, rows long, events long, before long, before1 long"))
    inside = (F.col("FEATURE") == F.col("f")) & (F.col("x") > F.col("low")) & (F.col("x") < F.col("high"))
    left_n, left_n1 = F.col("cum_n") - F.col("before"), F.col("cum_n1") - F.col("before1")
    rows, events = F.col("rows"), F.col("events")
    gain = _impurity(rows, events) - _impurity(left_n, left_n1) - _impurity(rows - left_n, events - left_n1)
    best = F.max(F.struct(F.round(gain, 9).alias("g"), (-F.col("x")).alias("neg_x"), "leaf", "x", left_n.cast("long").alias("ln"),
                          left_n1.cast("long").alias("ln1")))
    return {r["FEATURE"]: r["s"] for r in cum.join(leaves, inside).groupBy("FEATURE").agg(best.alias("s")).collect()}


def tree_bins(df: DataFrame, x: str, y: str, n_leaves: int = 4) -> DataFrame:
    """The bins of one column; see :func:`tree_bins_of`."""
    return tree_bins_of(df, [x], y, n_leaves).drop("FEATURE")


def apply_tree_bins(df: DataFrame, x: str, bin_table: DataFrame, key: str, prefix: str = "TFT_") -> DataFrame:
    """Bin = number of finite upper bounds strictly below x; NULL stays NULL."""
    bounds = sorted(r["UPPER_BOUND"] for r in bin_table.select("UPPER_BOUND").collect()
                    if r["UPPER_BOUND"] is not None and math.isfinite(r["UPPER_BOUND"]))
    return df.select(key, bin_column(x, bounds).alias(prefix + x))


def approx_quantile_edges(df: DataFrame, columns: Sequence[str], bins: int = 10, accuracy: int = 10000) -> DataFrame:
    """(FEATURE, Q, EDGE): approximate 1/bins ... (bins-1)/bins quantiles of every column.

    One pass of mergeable Greenwald-Khanna summaries per column; each edge is a value of the
    column whose rank is within ``n / accuracy`` of the exact rank, with no sort of the data.
    """
    long = melt(df, [], columns).where(F.col("VALUE").isNotNull())
    probs = [q / bins for q in range(1, bins)]
    edges = long.groupBy("FEATURE").agg(F.percentile_approx("VALUE", probs, accuracy).alias("_e"))
    return edges.select("FEATURE", F.posexplode("_e").alias("_i", "EDGE")).select(
        "FEATURE", (F.col("_i") + 1).cast("int").alias("Q"), "EDGE")
