"""Weight of evidence, information value and log-odds linearity.

"Event" is TARGET = 1, so a positive WoE marks a riskier bin.  Numeric features are cut
into quantile bins fitted on their non-NULL rows; string features use each raw value.
All features go through one long-form aggregate of (FEATURE, BIN) class counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbook.functions.columns import round_half_up
from riskbook.operators.binning import bin_sql, equal_width_inner, inner_of, min_max, quantile_edges
from riskbook.operators.books import quote_ident, sql_literal
from riskbook.operators.order_stats import melt, running_sums, with_group_totals
from riskbook.operators.selection import numeric_columns, string_columns

EPS = 1e-6


def feature_bins(df: DataFrame, edges: dict[str, Sequence[float]], strings: Sequence[str], *ids: Column) -> DataFrame:
    """(ids, FEATURE, BIN STRING) for every feature value: numbers by their inner edges, strings as they are, NULL as NULL."""
    parts = []
    for c, inner in edges.items():
        parts.append(f"{sql_literal(c)}, CAST({bin_sql('CAST(' + quote_ident(c) + ' AS DOUBLE)', inner)} AS STRING)")
    for c in strings:
        parts.append(f"{sql_literal(c)}, CAST({quote_ident(c)} AS STRING)")
    return df.select(*ids, F.expr(f"stack({len(parts)}, {', '.join(parts)}) AS (FEATURE, BIN)"))


def binned_long(df: DataFrame, target: str, numeric: Sequence[str], strings: Sequence[str],
                bins: int = 10) -> DataFrame:
    """(FEATURE, BIN STRING, y) for every non-NULL feature value."""
    edges = {c: inner_of(e) for c, e in quantile_edges(df, numeric, bins).items()} if numeric else {}
    return feature_bins(df, edges, strings, F.col(target).alias("_y")).where(F.col("BIN").isNotNull())


def bin_counts(long: DataFrame) -> DataFrame:
    """(FEATURE, BIN, EVENTS, NON_EVENTS) plus the feature's class totals."""
    counts = long.groupBy("FEATURE", "BIN").agg(
        F.sum(F.col("_y").cast("long")).alias("EVENTS"),
        (F.count(F.lit(1)) - F.sum(F.col("_y").cast("long"))).alias("NON_EVENTS"))
    return with_group_totals(counts, ["FEATURE"], F.sum("EVENTS").alias("_t1"), F.sum("NON_EVENTS").alias("_t0"))


def woe_table(df: DataFrame, target: str, numeric: Sequence[str], strings: Sequence[str], bins: int = 10) -> DataFrame:
    """(FEATURE, BIN, EVENTS, NON_EVENTS, WOE, IV_PART) for every bin of every feature."""
    c = bin_counts(binned_long(df, target, numeric, strings, bins))
    p1 = F.coalesce(F.try_divide(F.col("EVENTS").cast("double"), F.col("_t1")), F.lit(0.0))
    p0 = F.coalesce(F.try_divide(F.col("NON_EVENTS").cast("double"), F.col("_t0")), F.lit(0.0))
    p1 = F.when(p1 == 0, F.lit(EPS)).otherwise(p1)
    p0 = F.when(p0 == 0, F.lit(EPS)).otherwise(p0)
    woe = F.log(p1 / p0)
    return c.select("FEATURE", "BIN", F.col("EVENTS").cast("long").alias("EVENTS"),
                    F.col("NON_EVENTS").cast("long").alias("NON_EVENTS"),
                    woe.alias("WOE"), ((p1 - p0) * woe).alias("IV_PART"))


def distribution_shift(train: DataFrame, new: DataFrame, exclude: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """(FEATURE, PSI, NULL_SHARE_TRAIN, NULL_SHARE_TEST) of every feature that both tables have.

    Numbers fall into quantile bins of the training table, strings and NULLs are bins of their own, so values that only one
    table has count too.  PSI is 0 when all bins hold equal shares.
    """
    numeric = [c for c in numeric_columns(train, exclude) if c in numeric_columns(new)]
    strings = [c for c in string_columns(train, exclude) if c in string_columns(new)]
    edges = {c: inner_of(e) for c, e in quantile_edges(train, numeric, bins).items()} if numeric else {}
    both = [feature_bins(df, edges, strings, F.lit(side).alias("side")) for df, side in ((train, 0), (new, 1))]
    counts = both[0].unionAll(both[1]).groupBy("FEATURE", "BIN").agg(*[F.count_if(F.col("side") == i).alias(f"n{i}") for i in (0, 1)])
    counts = with_group_totals(counts, ["FEATURE"], F.sum("n0").alias("rows0"), F.sum("n1").alias("rows1"))
    share = [F.coalesce(F.try_divide(F.col(f"n{i}").cast("double"), F.col(f"rows{i}")), F.lit(0.0)) for i in (0, 1)]
    a, b = (F.when(x == 0, F.lit(EPS)).otherwise(x) for x in share)
    missing = [F.coalesce(F.max(F.when(F.col("BIN").isNull(), x)), F.lit(0.0)) for x in share]
    return counts.groupBy("FEATURE").agg(F.sum((b - a) * F.log(b / a)).alias("PSI"), missing[0].alias("NULL_SHARE_TRAIN"),
                                         missing[1].alias("NULL_SHARE_TEST"))


def iv_power(iv) -> F.Column:
    return (F.when(iv < 0.02, "useless").when(iv < 0.1, "weak").when(iv < 0.3, "moderate").otherwise("strong"))


def iv_ranking(woe: DataFrame) -> DataFrame:
    """(FEATURE, IV, POWER) ordered by IV descending, then name."""
    iv = woe.groupBy("FEATURE").agg(F.sum("IV_PART").alias("IV"))
    return iv.select("FEATURE", "IV", iv_power(F.col("IV")).alias("POWER")).orderBy(F.desc("IV"), "FEATURE")


def iv_bivariate_report(df: DataFrame, target: str, numeric: Sequence[str], strings: Sequence[str],
                        bins: int = 10) -> DataFrame:
    """Per-bin bivariate table with every step rounded to 2 decimals before the next uses it."""
    c = bin_counts(binned_long(df, target, numeric, strings, bins))
    r = round_half_up
    total = F.col("T1") + F.col("T0")
    rows = F.col("_t1") + F.col("_t0")
    t = c.select("FEATURE", "BIN", F.col("EVENTS").cast("long").alias("T1"), F.col("NON_EVENTS").cast("long").alias("T0"),
                 "_t1", "_t0")
    t = t.select("*", total.alias("TOTAL"), r(F.lit(100.0) * total / rows, 2).alias("PCT_FREQ"),
                 r(F.coalesce(F.try_divide(F.lit(100.0) * F.col("T1"), F.col("_t1")), F.lit(0.0)), 2).alias("PCT_T1"),
                 r(F.coalesce(F.try_divide(F.lit(100.0) * F.col("T0"), F.col("_t0")), F.lit(0.0)), 2).alias("_pt0"))
    t = t.withColumn("PCT_T0", F.when(F.col("_pt0") == 0, F.lit(0.01)).otherwise(F.col("_pt0")))
    t = t.withColumn("RATE_T1", r(F.lit(100.0) * F.col("T1") / F.col("TOTAL"), 2))
    t = t.withColumn("_odds", r(F.col("PCT_T1") / F.col("PCT_T0"), 2))
    t = t.withColumn("ODDS", F.when(F.col("_odds") == 0, F.lit(0.01)).otherwise(F.col("_odds")))
    t = t.withColumn("LN_ODDS", r(F.log(F.col("ODDS")), 2))
    iv = r((F.col("PCT_T1") / 100 - F.col("PCT_T0") / 100) * F.col("LN_ODDS"), 2)
    t = t.withColumn("IV", F.when(F.col("ODDS") == 0.01, F.lit(0.0)).otherwise(iv))
    return t.select("FEATURE", "BIN", "T1", "T0", "TOTAL", "PCT_FREQ", "PCT_T1", "PCT_T0", "RATE_T1",
                    "ODDS", "LN_ODDS", "IV")


def iv_by_label(df: DataFrame, category: str, target: str, count_col: str,
                yes: str = "Sim", no: str = "Não") -> DataFrame:
    """IV pivot of a category against a yes/no label built from ``target``; counts non-NULL ``count_col``."""
    label = F.when(F.col(target) == 1, F.lit(yes)).otherwise(F.lit(no))
    counted = F.col(count_col).isNotNull()
    base = df.where(F.col(category).isNotNull()).groupBy(F.col(category).alias("CATEGORY")).agg(
        F.count(F.when((label == yes) & counted, 1)).alias("SIM"),
        F.count(F.when((label == no) & counted, 1)).alias("NAO"))
    return _label_pivot(base, ["CATEGORY"], [])


def iv_by_label_binned(df: DataFrame, columns: Sequence[str], target: str, bins: int = 10) -> DataFrame:
    """The pivot of :func:`iv_by_label` for numbers in equal-width bins, each column with its own totals.

    ``LOWER`` and ``UPPER`` are a bin's edges; NULLs and empty bins are left out.
    """
    limits = {c: x for c, x in min_max(df, columns).items() if x[0] is not None}
    edges = {c: equal_width_inner(*x, bins) for c, x in limits.items()}
    counts = feature_bins(df, edges, [], F.col(target).alias("_y")).where(F.col("BIN").isNotNull()).groupBy(
        "FEATURE", F.col("BIN").cast("int").alias("BIN")).agg(F.count_if(F.col("_y") == 1).alias("SIM"), F.count_if(~F.col("_y").eqNullSafe(1)).alias("NAO"))
    spans = F.broadcast(df.sparkSession.createDataFrame([(c, float(lo), float(hi)) for c, (lo, hi) in limits.items()], "FEATURE string, lo double, hi double"))
    edge = lambda k: F.col("lo") + k * (F.col("hi") - F.col("lo")) / bins
    counts = counts.join(spans, "FEATURE").select("FEATURE", "BIN", edge(F.col("BIN")).alias("LOWER"), edge(F.col("BIN") + 1).alias("UPPER"), "SIM", "NAO")
    return _label_pivot(counts, ["FEATURE", "BIN", "LOWER", "UPPER"], ["FEATURE"])


def _label_pivot(counts: DataFrame, ids: list[str], by: list[str]) -> DataFrame:
    """Shares, ratio, WoE and IV of rows with ``SIM`` and ``NAO`` counts, within each group of ``by``."""
    t = with_group_totals(counts, by, F.sum("SIM").alias("_ts"), F.sum("NAO").alias("_tn"))
    t = t.select(*ids, "SIM", "NAO",
                 round_half_up(F.coalesce(F.try_divide(F.lit(100.0) * F.col("SIM"), F.col("_ts")), F.lit(0.0)), 2).alias("PCT_SIM"),
                 round_half_up(F.coalesce(F.try_divide(F.lit(100.0) * F.col("NAO"), F.col("_tn")), F.lit(0.0)), 2).alias("PCT_NAO"),
                 round_half_up(F.try_divide(F.lit(100.0) * F.col("SIM"), F.col("SIM") + F.col("NAO")), 2).alias("PCT_FREQ_LINHA"))
    ratio = F.when(F.col("PCT_NAO") == 0, F.lit(None).cast("double")).otherwise(F.col("PCT_SIM") / F.col("PCT_NAO"))
    t = t.withColumn("RATIO", ratio)
    t = t.withColumn("WOE", F.when((F.col("RATIO").isNull()) | (F.col("RATIO") == 0), F.lit(None).cast("double"))
                     .otherwise(F.log(F.col("RATIO"))))
    t = t.withColumn("IV", F.coalesce((F.col("PCT_SIM") / 100 - F.col("PCT_NAO") / 100) * F.col("WOE"), F.lit(0.0)))
    return t


# ---- log-odds linearity ---------------------------------------------------------------------

def _value_counts(df: DataFrame, target: str, numeric: Sequence[str], strings: Sequence[str]) -> DataFrame:
    """(FEATURE, X, n, events): numeric values as they are, strings as their 1-based code-point rank."""
    parts = []
    if numeric:
        nl = melt(df, [target], numeric, "FEATURE", "X").where(F.col("X").isNotNull())
        parts.append(nl.groupBy("FEATURE", "X").agg(F.count(F.lit(1)).alias("n"),
                                                   F.sum(F.col(target).cast("long")).alias("ev")))
    if strings:
        sl = melt(df, [target], strings, "FEATURE", "S", cast="string").where(F.col("S").isNotNull())
        sc = sl.groupBy("FEATURE", "S").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(target).cast("long")).alias("ev"))
        # Code-point rank of each distinct value: a running count in the order of the strings.
        ranked = running_sums(sc.withColumn("_one", F.lit(1)), ["FEATURE"], ["S"], ["_one"])
        parts.append(ranked.select("FEATURE", F.col("cum__one").cast("double").alias("X"), "n", "ev"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def logodds_linearity(df: DataFrame, target: str, numeric: Sequence[str], strings: Sequence[str] = (),
                      threshold: float = 0.85, clip: bool = False, max_bins: int = 10) -> DataFrame:
    """R^2 of bin log-odds on bin mean x, per feature, in min(max_bins, distinct) equal-width bins.

    ``clip=False`` drops pure bins and skips constant columns; ``clip=True`` clips rates to
    [1e-6, 1 - 1e-6] and skips columns with fewer than 2 non-empty bins.
    """
    vc = _value_counts(df, target, numeric, strings)
    vc = with_group_totals(vc, ["FEATURE"], F.min("X").alias("_lo"), F.max("X").alias("_hi"),
                           F.count(F.lit(1)).alias("_distinct"))
    nb = F.least(F.col("_distinct"), F.lit(max_bins))
    step = (F.col("_hi") - F.col("_lo")) / nb.cast("double")
    edges = F.transform(F.sequence(F.lit(1), F.greatest(nb - 1, F.lit(1))), lambda i: F.col("_lo") + i.cast("double") * step)
    bin_ = F.when(nb <= 1, F.lit(0)).otherwise(F.size(F.filter(edges, lambda e: e < F.col("X"))))
    if not clip:
        vc = vc.where(F.col("_distinct") > 1)
    bins = vc.groupBy("FEATURE", bin_.alias("BIN")).agg(
        (F.sum(F.col("X") * F.col("n")) / F.sum("n")).alias("mx"),
        (F.sum("ev") / F.sum("n")).alias("rate"))
    if clip:
        rate = F.least(F.greatest(F.col("rate"), F.lit(1e-6)), F.lit(1 - 1e-6))
    else:
        bins = bins.where((F.col("rate") > 0) & (F.col("rate") < 1))
        rate = F.col("rate")
    bins = bins.select("FEATURE", "mx", F.log(rate / (1 - rate)).alias("ly"))
    stats = bins.groupBy("FEATURE").agg(F.count(F.lit(1)).cast("int").alias("N_BINS"), F.corr("mx", "ly").alias("_r"))
    if clip:
        stats = stats.where(F.col("N_BINS") >= 2)
    r2 = F.when(F.col("N_BINS") < 2, F.lit(None).cast("double")).otherwise(
        F.nanvl(F.col("_r") * F.col("_r"), F.lit(None).cast("double")))
    out = stats.select("FEATURE", "N_BINS", r2.alias("R2"))
    if not clip:
        # Columns whose every bin was pure still get a row with no bins.
        kept = vc.select("FEATURE").distinct()
        out = kept.join(out, "FEATURE", "left").select(
            "FEATURE", F.coalesce("N_BINS", F.lit(0)).alias("N_BINS"), "R2")
    return out.withColumn("DECISION", F.when(F.col("R2") > threshold, "continuous").otherwise("bin")).orderBy("FEATURE")
