"""Exact running totals and exact quantiles that scale.

A window ordered over a whole table (or a whole feature) runs in a single task.  Instead:

1. rows are partitioned by ranges of their group and ordering keys, as many as the data need;
2. running sums are computed within each part of a group in parallel;
3. a small table of the parts' totals, summed in order, gives each part's offset.

The ranges only balance the work: the result is exact whatever they are.  Exact
quantiles (linear interpolation between order statistics, position ``p * (n - 1)``) are
then a lookup of two ranks in the running counts of the distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a task should sort at most.
BUCKET_ROWS = 1_000_000


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var: str = "FEATURE",
         value: str = "VALUE", cast: str = "double") -> DataFrame:
    """Long form (ids..., var, value) of ``values``; one narrow projection, no shuffle."""
    return df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in values]).unpivot(
        list(ids), list(values), var, value)


def with_group_totals(df: DataFrame, by: Sequence[str], *aggs: Column) -> DataFrame:
    """Attach per-group aggregates to every row: a grouped aggregate joined back on ``by``.

    Unlike a window partitioned by ``by``, the work spreads over tasks however large one group
    is; the aggregate side is one row per group and is broadcast when small.
    """
    by = list(by)
    if not by:
        totals = df.agg(*aggs)
        row = totals.first()
        return df.withColumns({f.name: F.lit(row[f.name]).cast(f.dataType) for f in totals.schema})
    return df.join(df.groupBy(*by).agg(*aggs), by)


def running_sums(df: DataFrame, by: Sequence[str], order_cols: Sequence[str], sum_cols: Sequence[str],
                 prefix: str = "cum_", bucket: Column | None = None) -> DataFrame:
    """Add inclusive running sums ``prefix + c`` of ``sum_cols`` in ``order_cols`` order within ``by``.

    Ordering columns can have any type that sorts.  ``bucket`` can give a number that never decreases along the order
    and cuts it into parts of a good size; otherwise Spark finds ranges.  Ties in the full ordering are summed in
    an arbitrary order, so callers aggregate to distinct keys first.  Groups are classes, splits or features: their
    parts' totals are few rows, which go to every task.
    """
    by = list(by)
    if bucket is None:
        from riskbook.session import store_dir
        store_dir(df.sparkSession)  # the parts are written once, to the shared checkpoint folder
        keyed = df.repartitionByRange(*by, *order_cols).withColumn("_bucket", F.spark_partition_id()).checkpoint()
    else:
        keyed = df.withColumn("_bucket", bucket)
    w = (Window.partitionBy(*by, "_bucket").orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = keyed.select("*", *[F.sum(c).over(w).alias(f"_w_{c}") for c in sum_cols])
    totals = keyed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    wo = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket", *[
        F.coalesce(F.sum(f"_t_{c}").over(wo), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    return within.join(F.broadcast(offsets), by + ["_bucket"]).select(
        *df.columns, *[(F.col(f"_w_{c}") + F.col(f"_o_{c}")).alias(prefix + c) for c in sum_cols])


def _as_fraction(p) -> Fraction:
    if isinstance(p, tuple):
        return Fraction(p[0], p[1])
    return Fraction(p).limit_denominator(10**6)


def exact_quantiles(df: DataFrame, by: Sequence[str], value_col: str, probs: Sequence) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, linearly interpolated between order statistics.

    ``probs`` are floats or ``(numerator, denominator)`` pairs; ranks are computed with integer
    arithmetic so that a position like ``0.3 * 10`` lands exactly on an order statistic.
    Returns ``(by..., Q_INDEX, QUANTILE, N)``; groups without values give no rows.
    """
    by = list(by)
    fracs = [_as_fraction(p) for p in probs]
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*by, value_col).agg(F.count(F.lit(1)).alias("_n")))
    # The input is read once: later steps reuse the distinct-value counts from the checkpoint folder.
    from riskbook.session import store_dir
    store_dir(df.sparkSession)
    counts = counts.checkpoint()
    ranked = running_sums(counts, by, [value_col], ["_n"])
    if by:
        ranked = ranked.join(F.broadcast(counts.groupBy(*by).agg(F.sum("_n").alias("_total"))), by)
    else:
        ranked = ranked.withColumn("_total", F.lit(counts.agg(F.sum("_n")).first()[0]).cast("long"))
    n1 = F.col("_total") - F.lit(1)
    requests = []
    for j, fr in enumerate(fracs):
        num, den = fr.numerator, fr.denominator
        scaled = n1 * F.lit(num)
        lo = F.floor(scaled / F.lit(den)).cast("long")
        rem = scaled - lo * F.lit(den)
        frac = rem.cast("double") / F.lit(float(den))
        hi = lo + F.when(rem > 0, F.lit(1)).otherwise(F.lit(0))
        requests.append(F.struct(F.lit(j).alias("j"), F.lit(0).alias("k"), (lo + 1).alias("r"), frac.alias("f")))
        requests.append(F.struct(F.lit(j).alias("j"), F.lit(1).alias("k"), (hi + 1).alias("r"), frac.alias("f")))
    hits = ranked.withColumn("_req", F.array(*requests)).select(
        *by, "_total", value_col,
        F.explode(F.filter("_req", lambda x: (x["r"] > F.col("cum__n") - F.col("_n")) & (x["r"] <= F.col("cum__n"))))
        .alias("_hit"))
    grouped = hits.groupBy(*by, F.col("_hit.j").alias("Q_INDEX")).agg(
        F.max(F.when(F.col("_hit.k") == 0, F.col(value_col))).alias("_lo"),
        F.max(F.when(F.col("_hit.k") == 1, F.col(value_col))).alias("_hi"),
        F.max("_hit.f").alias("_f"), F.max("_total").alias("N"))
    q = F.when(F.col("_f") == 0, F.col("_lo").cast("double")).otherwise(
        F.col("_lo").cast("double") + (F.col("_hi").cast("double") - F.col("_lo").cast("double")) * F.col("_f"))
    return grouped.select(*by, "Q_INDEX", q.alias("QUANTILE"), "N")


def inner_edges(edges: Column) -> Column:
    """Distinct edges without the outer two: the cut points of a binning."""
    d = F.array_distinct(edges)
    return F.when(F.size(d) <= 2, F.array().cast("array<double>")).otherwise(
        F.slice(d, 2, F.size(d) - 2))
