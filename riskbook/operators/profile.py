"""Profiling and exploration: shapes, column metadata, frequencies, histograms, box plots,
densities and event rates.

Analyses over many columns unpivot them once into long form (FEATURE, VALUE) and run a
single grouped aggregate, so the number of jobs does not depend on the number of columns.
Where a chart was drawn, the result is the table behind the chart.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.functions.columns import round_half_up
from riskbook.operators.order_stats import exact_quantiles, melt, with_group_totals
from riskbook.operators.selection import numeric_columns, string_columns
from riskbook.sources.tables import ID_COLUMNS, TARGET

INT_TYPES = {"tinyint": (-(2**7), 2**7 - 1), "smallint": (-(2**15), 2**15 - 1),
             "int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


# ---- shapes and metadata --------------------------------------------------------------

def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """(TABLE_NAME, N_ROWS, N_COLUMNS, N_KEYS): N_KEYS counts distinct non-NULL first-column values."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        parts.append(df.agg(F.lit(name).alias("TABLE_NAME"), F.count(F.lit(1)).alias("N_ROWS"),
                            F.lit(len(df.columns)).alias("N_COLUMNS"),
                            F.count_distinct(first).alias("N_KEYS")))
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_role(name: str) -> str:
    if name in ID_COLUMNS:
        return "ID"
    if name == TARGET:
        return "Target"
    return "Explicativa"


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString().lower()


def _distinct_key(df: DataFrame, column: str):
    """The value as text for distinct counting; -0.0 and 0.0 count as one."""
    field = df.schema[column]
    c = F.col(column)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = c + F.lit(0.0)
    return c.cast("string")


def column_metadata(tables: dict[str, DataFrame], approximate: bool = False,
                    exact_below: int = 1000, lg_k: int = 14) -> DataFrame:
    """Per table and column: role, NULL count and share, distinct non-NULL count and type.

    Exact profiles unpivot the columns of all tables into (TABLE, FEATURE, VALUE), one such table per kind of
    value; NULL counts and distinct counts both come from it.
    With ``approximate`` the distinct counts come from mergeable HLL sketches (2^lg_k buckets,
    about 0.8% relative error at 14) in one pass per table, so no value is shuffled; columns
    whose estimate is near or below ``exact_below`` are then counted exactly.
    """
    spark = next(iter(tables.values())).sparkSession
    types = {(t, f.name): _type_name(f.dataType) for t, df in tables.items() for f in df.schema.fields}
    if approximate:
        stats = {}
        small = []
        for name, df in tables.items():
            n = F.count(F.lit(1))
            row = df.agg(n.alias("n"), *[(n - F.count(F.col(c))).alias(f"z_{i}") for i, c in enumerate(df.columns)],
                         *[F.hll_sketch_estimate(F.hll_sketch_agg(_distinct_key(df, c), lg_k)).alias(f"d_{i}")
                           for i, c in enumerate(df.columns)]).collect()[0]
            for i, c in enumerate(df.columns):
                stats[(name, c)] = (row["n"], row[f"z_{i}"], row[f"d_{i}"])
                if row[f"d_{i}"] < exact_below * 1.5:
                    small.append((name, c))
        if small:
            exact = _exact_profile({t: tables[t].select(*[c for tt, c in small if tt == t])
                                    for t in {t for t, _ in small}})
            for r in exact.collect():
                rows_, nulls, _ = stats[(r["TABLE_NAME"], r["FEATURE"])]
                stats[(r["TABLE_NAME"], r["FEATURE"])] = (rows_, nulls, r["CARDINALIDADE"])
        data = [(t, c, rows_, nulls, card) for (t, c), (rows_, nulls, card) in stats.items()]
        prof = spark.createDataFrame(data, "TABLE_NAME string, FEATURE string, _rows long, QT_NULOS long, CARDINALIDADE long")
    else:
        prof = _exact_profile(tables)
    type_df = spark.createDataFrame([(t, c, v) for (t, c), v in types.items()],
                                    "TABLE_NAME string, FEATURE string, TIPO_FEATURE string")
    role = (F.when(F.col("FEATURE").isin(*ID_COLUMNS), F.lit("ID"))
            .when(F.col("FEATURE") == TARGET, F.lit("Target")).otherwise(F.lit("Explicativa")))
    return prof.join(type_df, ["TABLE_NAME", "FEATURE"]).select(
        "TABLE_NAME", "FEATURE", role.alias("USO_FEATURE"), F.col("QT_NULOS").cast("long").alias("QT_NULOS"),
        round_half_up(F.lit(100.0) * F.col("QT_NULOS") / F.col("_rows"), 2).alias("PC_NULOS"),
        F.col("CARDINALIDADE").cast("long").alias("CARDINALIDADE"), "TIPO_FEATURE").orderBy(
        F.desc("PC_NULOS"), "TABLE_NAME", "FEATURE")


def _exact_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(TABLE_NAME, FEATURE, _rows, QT_NULOS, CARDINALIDADE) of every column.

    Values keep their type.  Integers are counted as bits: those that differ in their last six bits only share one 64-bit
    word, so a dense id column shuffles one row for 64 ids.  Numbers and strings are counted per distinct value.
    """
    kinds: dict[str, DataFrame] = {}
    for name, df in tables.items():
        columns: dict[str, list[str]] = {}
        for f in df.schema.fields:
            kind = ("bigint" if isinstance(f.dataType, T.IntegralType) else
                    "double" if isinstance(f.dataType, T.FractionalType) and not isinstance(f.dataType, T.DecimalType) else "string")
            columns.setdefault(kind, []).append(f.name)
        for kind, names in columns.items():
            part = melt(df.select(*names), [], names, "FEATURE", "VALUE", cast=kind).select(
                F.lit(name).alias("TABLE_NAME"), "FEATURE", "VALUE")
            kinds[kind] = kinds[kind].unionByName(part) if kind in kinds else part
    value, rows = F.col("VALUE"), F.count(F.lit(1)).alias("n")
    counted = []
    for kind, long in kinds.items():
        if kind == "bigint":
            bit = F.expr("shiftleft(1L, CAST(VALUE & 63 AS INT))")
            groups = long.groupBy("TABLE_NAME", "FEATURE", F.shiftright(value, 6).alias("VALUE")).agg(
                rows, F.bit_count(F.bit_or(bit)).alias("distinct"))
        else:
            groups = long.groupBy("TABLE_NAME", "FEATURE", "VALUE").agg(rows, F.lit(1).alias("distinct"))
        counted.append(groups.groupBy("TABLE_NAME", "FEATURE").agg(
            F.sum("n").alias("_rows"), F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("QT_NULOS"),
            F.coalesce(F.sum(F.when(value.isNotNull(), F.col("distinct"))), F.lit(0)).alias("CARDINALIDADE")))
    return _union(counted)


def type_narrowing(tables: dict[str, DataFrame]) -> DataFrame:
    """Narrowest integer type whose range strictly contains each integer column's min and max."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for name, df in tables.items():
        cols = [f for f in df.schema.fields if isinstance(f.dataType, (T.IntegerType, T.LongType))]
        if not cols:
            continue
        stats = df.agg(*[F.min(f.name).cast("long").alias(f"lo_{i}") for i, f in enumerate(cols)],
                       *[F.max(f.name).cast("long").alias(f"hi_{i}") for i, f in enumerate(cols)]).collect()[0]
        for i, f in enumerate(cols):
            lo, hi = stats[f"lo_{i}"], stats[f"hi_{i}"]
            source = _type_name(f.dataType)
            if lo is None:
                narrow = source
            else:
                narrow = next(t for t, (tmin, tmax) in INT_TYPES.items() if lo > tmin and hi < tmax)
            rows.append((name, f.name, source, narrow, lo, hi))
    return spark.createDataFrame(rows, "TABLE_NAME string, FEATURE string, SOURCE_TYPE string, "
                                       "NARROW_TYPE string, MIN_VALUE long, MAX_VALUE long")


def narrow_types(df: DataFrame, plan: DataFrame, table_name: str) -> DataFrame:
    """Cast integer columns to the types chosen by :func:`type_narrowing` for ``table_name``."""
    chosen = {r["FEATURE"]: r["NARROW_TYPE"] for r in
              plan.where(F.col("TABLE_NAME") == table_name).select("FEATURE", "NARROW_TYPE").collect()}
    return df.select(*[F.col(c).cast(chosen[c]).alias(c) if c in chosen else F.col(c) for c in df.columns])


# ---- categorical profiles ---------------------------------------------------------------

def volume_share(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Rows and rounded share per raw value of ``column``; NULL is its own group."""
    counts = df.groupBy(F.col(column).alias("VALUE")).agg(F.count(F.lit(1)).alias("VOLUME"))
    counts = with_group_totals(counts, [], F.sum("VOLUME").alias("_total"))
    return counts.select(F.lit(table_name).alias("TABLE_NAME"), F.lit(column).alias("COLUMN_NAME"), "VALUE",
                         "VOLUME", round_half_up(F.lit(100.0) * F.col("VOLUME") / F.col("_total"), 2).alias("VOL_PERCENT"))


def category_combination_counts(df: DataFrame, a: str, b: str, total_label: str = "Total") -> DataFrame:
    """Counts and shares of (a, b) combinations, NULLs excluded, plus a grand-total row."""
    base = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    sets = base.groupingSets([[a, b], []], a, b).agg(F.count(F.lit(1)).alias("Count"),
                                                      F.grouping_id().alias("_gid"))
    is_total = F.col("_gid") > 0
    sets = with_group_totals(sets, [], F.max(F.when(F.col("_gid") > 0, F.col("Count"))).alias("_grand"))
    grand = F.col("_grand")
    return sets.select(
        F.when(is_total, F.lit(total_label)).otherwise(F.col(a)).alias(a),
        F.when(is_total, F.lit(None).cast("string")).otherwise(F.col(b)).alias(b),
        "Count", (F.lit(100.0) * F.col("Count") / grand).alias("Percentage"),
        is_total.alias("_is_total")).orderBy("_is_total", F.desc("Count"), a, b).drop("_is_total")


def categorical_frequencies(df: DataFrame, columns: Sequence[str] | None = None, max_levels: int = 30) -> DataFrame:
    """Frequencies of every string column with at most ``max_levels`` distinct non-NULL values."""
    columns = list(columns or string_columns(df))
    long = melt(df, [], columns, "FEATURE", "VALUE", cast="string").where(F.col("VALUE").isNotNull())
    counts = long.groupBy("FEATURE", "VALUE").agg(F.count(F.lit(1)).alias("COUNT"))
    return (with_group_totals(counts, ["FEATURE"], F.count(F.lit(1)).alias("_levels"), F.sum("COUNT").alias("_rows"))
            .where(F.col("_levels") <= max_levels)
            .select("FEATURE", "VALUE", "COUNT", round_half_up(F.lit(100.0) * F.col("COUNT") / F.col("_rows"), 2).alias("PERCENT")))


def category_target_shares(df: DataFrame, target: str = TARGET, columns: Sequence[str] | None = None) -> DataFrame:
    """Share of each outcome class within every value of every string column."""
    columns = list(columns or string_columns(df))
    long = melt(df, [target], columns, "FEATURE", "VALUE", cast="string").where(F.col("VALUE").isNotNull())
    counts = long.groupBy("FEATURE", "VALUE", target).agg(F.count(F.lit(1)).alias("COUNT"))
    counts = with_group_totals(counts, ["FEATURE", "VALUE"], F.sum("COUNT").alias("_per_value"))
    return counts.select("FEATURE", "VALUE", F.col(target).alias("TARGET"), "COUNT",
                         round_half_up(F.lit(100.0) * F.col("COUNT") / F.col("_per_value"), 2).alias("SHARE"))


def event_rate_by_value(df: DataFrame, target: str = TARGET, max_levels: int = 20,
                        columns: Sequence[str] | None = None) -> DataFrame:
    """Event rate (4 dp) and volume per value of every string column with few levels."""
    columns = list(columns or string_columns(df))
    long = melt(df, [target], columns, "FEATURE", "VALUE", cast="string").where(F.col("VALUE").isNotNull())
    stats = long.groupBy("FEATURE", "VALUE").agg(F.avg(target).alias("_rate"), F.count(F.lit(1)).alias("VOLUME"))
    return (with_group_totals(stats, ["FEATURE"], F.count(F.lit(1)).alias("_levels")).where(F.col("_levels") <= max_levels)
            .select("FEATURE", "VALUE", round_half_up("_rate", 4).alias("EVENT_RATE"), "VOLUME")
            .orderBy("FEATURE", F.desc("EVENT_RATE"), "VALUE"))


def event_rate_by_vintage(df: DataFrame, vintage: str = "SAFRA", target: str = TARGET) -> DataFrame:
    return (df.groupBy(F.col(vintage).cast("string").alias(vintage))
            .agg(F.avg(target).alias("EVENT_RATE"), F.count(F.lit(1)).alias("VOLUME")).orderBy(vintage))


def event_rate_by_vintage_category(df: DataFrame, category: str, vintage: str = "SAFRA", target: str = TARGET,
                                   category_alias: str = "CATEGORY") -> DataFrame:
    """Event rate and volume per vintage and category, with the category's share of its vintage."""
    stats = df.groupBy(F.col(vintage).cast("string").alias(vintage), F.col(category).alias(category_alias)).agg(
        F.avg(target).alias("EVENT_RATE"), F.count(F.lit(1)).alias("VOLUME"))
    stats = with_group_totals(stats, [vintage], F.sum("VOLUME").alias("VINTAGE_VOLUME"))
    return stats.select(vintage, category_alias, "EVENT_RATE", "VOLUME", "VINTAGE_VOLUME",
                        (F.col("VOLUME") / F.col("VINTAGE_VOLUME")).alias("VOLUME_SHARE")).orderBy(vintage, category_alias)


# ---- numeric profiles ---------------------------------------------------------------------

def _equal_width_bins(long: DataFrame, by: Sequence[str], bins: int, extra: Sequence[str] = ()) -> DataFrame:
    """Histogram of ``VALUE`` in ``bins`` left-closed equal-width bins (the last one closed) spanning
    each ``by`` group's range, counted per ``by + extra`` group, empty bins included.  A constant
    group spans [v - 0.5, v + 0.5].  ``_n`` is the row count of the ``by + extra`` group."""
    by, extra = list(by), list(extra)
    long = long.where(F.col("VALUE").isNotNull())
    ranges = long.groupBy(*by).agg(F.min("VALUE").alias("_a"), F.max("VALUE").alias("_b"))
    ranges = ranges.select(
        *by,
        F.when(F.col("_a") == F.col("_b"), F.col("_a") - 0.5).otherwise(F.col("_a")).alias("_lo"),
        F.when(F.col("_a") == F.col("_b"), F.col("_b") + 0.5).otherwise(F.col("_b")).alias("_hi"))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= bins, F.col("_hi")).otherwise(i.cast("double") * step + F.col("_lo"))

    x = F.col("VALUE")
    raw = F.floor((x - F.col("_lo")) * (F.lit(float(bins)) / (F.col("_hi") - F.col("_lo")))).cast("int")
    idx0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    # Correct the float estimate against the exact edges, as a histogram with explicit edges does.
    idx1 = F.when(x < edge(idx0), idx0 - 1).otherwise(idx0)
    idx = F.when((idx1 < bins - 1) & (x >= edge(idx1 + 1)), idx1 + 1).otherwise(idx1)
    counted = long.join(ranges, by).groupBy(*by, *extra, idx.alias("BIN")).agg(F.count(F.lit(1)).alias("COUNT"))
    groups = long.groupBy(*by, *extra).agg(F.count(F.lit(1)).alias("_n"))
    grid = groups.join(ranges, by).select(*by, *extra, "_n", "_lo", "_hi",
                                          F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("BIN"))
    b = F.col("BIN")
    return (grid.join(counted, by + extra + ["BIN"], "left")
            .select(*by, *extra, "BIN", edge(b).alias("LOWER"), edge(b + 1).alias("UPPER"),
                    F.coalesce(F.col("COUNT"), F.lit(0)).cast("long").alias("COUNT"), "_n"))


def numeric_histograms(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    long = melt(df, [], columns)
    return _equal_width_bins(long, ["FEATURE"], bins).drop("_n").orderBy("FEATURE", "BIN")


def density_histogram(scores: DataFrame, by: Sequence[str], bins: int = 50, extra: Sequence[str] = ()) -> DataFrame:
    """Histogram density per ``by + extra`` group on the bins of the ``by`` group's range:
    COUNT / (rows of the group * bin width)."""
    h = _equal_width_bins(scores, by, bins, extra)
    return h.select(*by, *extra, "BIN", "LOWER", "UPPER", "COUNT",
                    (F.col("COUNT") / (F.col("_n") * (F.col("UPPER") - F.col("LOWER")))).alias("DENSITY"))


def numeric_box_stats(df: DataFrame, columns: Sequence[str], target: str = TARGET) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per column and class."""
    long = melt(df, [target], columns).where(F.col("VALUE").isNotNull()).withColumnRenamed(target, "TARGET")
    q = exact_quantiles(long, ["FEATURE", "TARGET"], "VALUE", [(1, 4), (1, 2), (3, 4)])
    quart = q.groupBy("FEATURE", "TARGET").agg(
        *[F.max(F.when(F.col("Q_INDEX") == j, F.col("QUANTILE"))).alias(n) for j, n in enumerate(("Q1", "MEDIAN", "Q3"))])
    quart = quart.withColumn("IQR", F.col("Q3") - F.col("Q1")).withColumns({
        "_lo": F.col("Q1") - 1.5 * F.col("IQR"), "_hi": F.col("Q3") + 1.5 * F.col("IQR")})
    x = F.col("VALUE")
    stats = long.join(quart.select("FEATURE", "TARGET", "_lo", "_hi"), ["FEATURE", "TARGET"]).groupBy("FEATURE", "TARGET").agg(
        F.count(F.lit(1)).alias("N"),
        F.min(F.when(x >= F.col("_lo"), x)).alias("WHISKER_LOW"),
        F.max(F.when(x <= F.col("_hi"), x)).alias("WHISKER_HIGH"),
        F.count(F.when((x < F.col("_lo")) | (x > F.col("_hi")), 1)).alias("N_OUTLIERS"))
    return stats.join(quart, ["FEATURE", "TARGET"]).select(
        "FEATURE", F.col("TARGET").cast("int").alias("TARGET"), "N", "Q1", "MEDIAN", "Q3", "IQR",
        "WHISKER_LOW", "WHISKER_HIGH", "N_OUTLIERS")


def kernel_density(df: DataFrame, columns: Sequence[str], target: str = TARGET, points: int = 200) -> DataFrame:
    """Gaussian kernel density per column and class on a grid of ``points`` points.

    Bandwidth ``s * n^(-1/5)`` (Scott); the grid spans min - 3h to max + 3h.  Values are first
    counted per distinct value; one aggregate then sums the kernels at all grid points, so no rows
    are added and a task sends on one row per group.
    """
    long = melt(df, [target], columns).where(F.col("VALUE").isNotNull()).withColumnRenamed(target, "TARGET")
    by = ["FEATURE", "TARGET"]
    params = long.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("VALUE").alias("_s"),
                                   F.min("VALUE").alias("_min"), F.max("VALUE").alias("_max"))
    params = params.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    params = params.withColumns({"_start": F.col("_min") - 3 * F.col("_h"), "_stop": F.col("_max") + 3 * F.col("_h")})

    def grid_x(p):
        return F.col("_start") + p.cast("double") * ((F.col("_stop") - F.col("_start")) / F.lit(float(points - 1)))

    values = long.groupBy(*by, "VALUE").agg(F.count(F.lit(1)).alias("_w"))
    facts = ["_h", "_n", "_start", "_stop"]
    u = [(grid_x(F.lit(p)) - F.col("VALUE")) / F.col("_h") for p in range(points)]
    sums = F.array(*[F.sum(F.col("_w") * F.exp(-0.5 * x * x)) / F.lit(math.sqrt(2 * math.pi)) for x in u])
    dens = values.join(params, by).groupBy(*by, *facts).agg(sums.alias("_sums")).select(
        *by, *facts, F.posexplode("_sums").alias("POINT", "_k"))
    return dens.select("FEATURE", F.col("TARGET").cast("int").alias("TARGET"), F.col("POINT").cast("int").alias("POINT"),
                       grid_x(F.col("POINT")).alias("X"), (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("DENSITY"))


def applicant_numeric_columns(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=("SK_ID_CURR", TARGET))


def tables_in(spark: SparkSession, source_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    from riskbook.sources.tables import read_table
    return {n: read_table(spark, source_dir, n) for n in names}


def apply_grouping(df: DataFrame, mapping: DataFrame, column: str, prefix: str = "TFB_") -> DataFrame:
    """Replace ``column`` by its merged category from a saved (original, grouped) mapping.

    Values absent from the mapping keep their original value.
    """
    grouped = f"{prefix}{column}"
    m = mapping.select(F.col(column).alias("_orig"), F.col(grouped).alias("_grp")).dropDuplicates(["_orig"])
    joined = df.join(m, df[column] == m["_orig"], "left")
    return joined.withColumn(grouped, F.coalesce(F.col("_grp"), F.col(column))).drop("_orig", "_grp", column)
