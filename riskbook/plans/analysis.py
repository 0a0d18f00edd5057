"""Analysis jobs over the credit tables: profiling, binning, WoE/IV and score evaluation.

Each job takes the session and the folder holding the input tables and returns a
DataFrame.  Evaluation jobs use a reference score table built from the applicant table:
the external score ``EXT_SOURCE_2`` read as P(event) = ``round(1 - EXT_SOURCE_2, 2)``,
split into a test part (``SK_ID_CURR mod 10 < 3``) and a training part.  Rounding to two
decimals makes ties common, which is exactly what the rank measures must handle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions.columns import round_half_up
from riskbook.operators import binning, metrics, prep, profile, woe
from riskbook.operators.books import quote_ident, sql_literal
from riskbook.operators.selection import numeric_columns, string_columns
from riskbook.session import dataset_store
from riskbook.sources.store import write_book
from riskbook.sources.tables import CREDIT_TABLES, TARGET, read_table

KEY = "SK_ID_CURR"


def applicants(spark: SparkSession, source_dir: str, which: str = "train") -> DataFrame:
    return read_table(spark, source_dir, f"application_{which}")


def applicant_numeric(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=(KEY, TARGET))


def applicant_features(df: DataFrame) -> tuple[list[str], list[str]]:
    return applicant_numeric(df), string_columns(df, exclude=(KEY, TARGET))


def reference_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """(SK_ID_CURR, SPLIT, y, s, SAFRA) for applicants with an external score."""
    app = applicants(spark, source_dir)
    return app.where(F.col("EXT_SOURCE_2").isNotNull()).select(
        KEY, F.when(F.col(KEY) % 10 < 3, F.lit("test")).otherwise(F.lit("train")).alias("SPLIT"),
        F.col(TARGET).alias("y"), round_half_up(1 - F.col("EXT_SOURCE_2"), 2).alias("s"),
        F.col("SAFRA").cast("string").alias("SAFRA"))


# ---- profiling -------------------------------------------------------------------------

def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.table_shape(profile.tables_in(spark, source_dir, CREDIT_TABLES))


def column_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.column_metadata(profile.tables_in(spark, source_dir, CREDIT_TABLES))


def approx_column_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.column_metadata(profile.tables_in(spark, source_dir, CREDIT_TABLES), approximate=True)


def normalised_types(spark: SparkSession, tables: dict[str, DataFrame], store: str) -> DataFrame:
    """Write tables with one integer type per kind, and return the types and non-NULL values of their columns."""
    parts = []
    for name, table in tables.items():
        path = f"{store}/{name}"
        write_book(prep.normalise_types(table), path)
        written = spark.read.parquet(path)
        counts = written.agg(*[F.count(F.col(quote_ident(c))).alias(f"c{i}") for i, c in enumerate(written.columns)])
        before, after = dict(table.dtypes), dict(written.dtypes)
        facts = ", ".join(f"{sql_literal(c)}, {sql_literal(before[c])}, {sql_literal(after[c])}, c{i}" for i, c in enumerate(written.columns))
        parts.append(counts.select(F.lit(name.lower()).alias("TABLE_NAME"), F.expr(
            f"stack({len(before)}, {facts}) AS (FEATURE, SOURCE_TYPE, STANDARD_TYPE, N_VALUES)")))
    return reduce(DataFrame.unionByName, parts)


def type_narrowing(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.type_narrowing(profile.tables_in(spark, source_dir, CREDIT_TABLES))


def category_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised contract statuses of the monthly tables, with raw spellings and rows."""
    from riskbook.functions.columns import normalize_label
    parts = []
    for name in ("pos_cash_balance", "credit_card_balance"):
        df = read_table(spark, source_dir, name).where(F.col("NAME_CONTRACT_STATUS").isNotNull())
        raw = df.groupBy("NAME_CONTRACT_STATUS").agg(F.count(F.lit(1)).alias("n"))
        parts.append(raw.groupBy(normalize_label("NAME_CONTRACT_STATUS").alias("STATUS_NORM")).agg(
            F.count(F.lit(1)).cast("int").alias("N_RAW"), F.sum("n").alias("N_ROWS"))
            .select(F.lit(name).alias("TABLE_NAME"), "STATUS_NORM", "N_RAW", "N_ROWS"))
    return parts[0].unionByName(parts[1]).orderBy("TABLE_NAME", "STATUS_NORM")


def category_volume_share(spark: SparkSession, source_dir: str) -> DataFrame:
    bb, bureau = read_table(spark, source_dir, "bureau_balance"), read_table(spark, source_dir, "bureau")
    parts = [profile.volume_share(bb, "STATUS", "bureau_balance"),
             profile.volume_share(bureau, "CREDIT_ACTIVE", "bureau"),
             profile.volume_share(bureau, "CREDIT_CURRENCY", "bureau")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("TABLE_NAME", "COLUMN_NAME", F.desc("VOLUME"), "VALUE")


def category_combination_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    prev = read_table(spark, source_dir, "previous_application")
    return profile.category_combination_counts(prev, "NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS")


def categorical_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    prev = read_table(spark, source_dir, "previous_application")
    return profile.categorical_frequencies(prev, max_levels=30).orderBy("FEATURE", F.desc("COUNT"), "VALUE")


def numeric_histograms(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir)
    return profile.numeric_histograms(app, applicant_numeric(app), bins=30)


def numeric_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir)
    return profile.numeric_box_stats(app, applicant_numeric(app))


DENSITY_COLUMNS = ("EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH", "AMT_CREDIT")


def numeric_density_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.kernel_density(applicants(spark, source_dir), DENSITY_COLUMNS, points=200)


def category_target_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.category_target_shares(applicants(spark, source_dir))


def event_rate_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.event_rate_by_value(applicants(spark, source_dir), max_levels=20)


def event_rate_by_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.event_rate_by_vintage(applicants(spark, source_dir))


def event_rate_by_vintage_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.event_rate_by_vintage_category(applicants(spark, source_dir), "NAME_INCOME_TYPE")


# Rare income types merged into one group before vintage monitoring.
INCOME_TYPE_GROUPS = {"Unemployed": "Other", "Student": "Other", "Businessman": "Other", "Maternity leave": "Other"}


def category_grouping_by_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge sparse income types, recompute vintage rates and save the mapping for scoring."""
    app = applicants(spark, source_dir)
    mapping = F.create_map(*[F.lit(x) for kv in INCOME_TYPE_GROUPS.items() for x in kv])
    grouped = app.withColumn("TFB_NAME_INCOME_TYPE", F.coalesce(mapping[F.col("NAME_INCOME_TYPE")], F.col("NAME_INCOME_TYPE")))
    write_book(grouped.select("NAME_INCOME_TYPE", "TFB_NAME_INCOME_TYPE").where(F.col("NAME_INCOME_TYPE").isNotNull()).distinct(),
               f"{dataset_store(spark, source_dir)}/fitted/grouping_NAME_INCOME_TYPE")
    return profile.event_rate_by_vintage_category(grouped, "TFB_NAME_INCOME_TYPE", category_alias="TFB_NAME_INCOME_TYPE")


# ---- binning and WoE ----------------------------------------------------------------------

def quantile_binning(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir)
    return binning.quantile_binning(app, KEY, applicant_numeric(app), bins=10)[0]


def equal_width_binning(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir)
    return binning.equal_width_binning(app, KEY, applicant_numeric(app), bins=10)[0]


def approx_quantile_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate decile edges of every numeric instalment column, without exact sorts."""
    inst = read_table(spark, source_dir, "installments_payments")
    columns = numeric_columns(inst, exclude=("SK_ID_PREV", "SK_ID_CURR"))
    return binning.approx_quantile_edges(inst, columns, bins=10).orderBy("FEATURE", "Q")


def tree_bin_path(spark: SparkSession, source_dir: str, column: str) -> str:
    return f"{dataset_store(spark, source_dir)}/fitted/tree_bins_{column}"


def tree_binning(spark: SparkSession, source_dir: str, column: str = "EXT_SOURCE_2", leaves: int = 4) -> DataFrame:
    """Fit the tree bins of ``column`` on the training applicants and save the bin table."""
    table = binning.tree_bins(applicants(spark, source_dir), column, TARGET, leaves)
    path = tree_bin_path(spark, source_dir, column)
    write_book(table, path, single_file=True)
    return spark.read.parquet(path)


def apply_tree_bins(spark: SparkSession, source_dir: str, column: str = "EXT_SOURCE_2") -> DataFrame:
    table = tree_binning(spark, source_dir, column)
    return binning.apply_tree_bins(applicants(spark, source_dir, "test"), column, table, KEY)


def woe_iv_per_feature(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir)
    return woe.woe_table(app, TARGET, *applicant_features(app))


def iv_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir)
    return woe.iv_ranking(woe.woe_table(app, TARGET, *applicant_features(app)))


def iv_bivariate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir)
    return woe.iv_bivariate_report(app, TARGET, *applicant_features(app))


def iv_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return woe.iv_by_label(applicants(spark, source_dir), "NAME_INCOME_TYPE", TARGET, KEY)


def iv_by_label_binned(spark: SparkSession, source_dir: str) -> DataFrame:
    """How defaulters spread over ten equal-width bins of every numeric applicant column."""
    app = applicants(spark, source_dir)
    return woe.iv_by_label_binned(app, applicant_numeric(app), TARGET).orderBy("FEATURE", "BIN")


def feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which features of the applicants to be scored are distributed differently from the training applicants, most shifted first."""
    from riskbook.plans.abt import load_abt
    found = woe.distribution_shift(load_abt(spark, source_dir, "train"), load_abt(spark, source_dir, "test"), exclude=(KEY, TARGET))
    path = f"{dataset_store(spark, source_dir)}/metrics/feature_drift"
    write_book(found, path, single_file=True)
    return spark.read.parquet(path).orderBy(F.desc("PSI"), "FEATURE")


def logodds_linearity_r2(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir)
    return woe.logodds_linearity(app, TARGET, applicant_numeric(app), clip=False)


def logodds_linearity_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir)
    num, strs = applicant_features(app)
    return woe.logodds_linearity(app, TARGET, num, strs, clip=True)


def abt_iv_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which applicant and credit-history features best separate defaulters: IV over the ABT."""
    from riskbook.plans.abt import load_abt
    abt = load_abt(spark, source_dir, "train")
    return woe.iv_ranking(woe.woe_table(abt, TARGET, *applicant_features(abt)))


# ---- score evaluation -------------------------------------------------------------------------

def confusion_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.confusion(reference_scores(spark, source_dir), "y", "s", ["SPLIT"]).orderBy("SPLIT")


def roc_auc_gini(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.auc_ks(reference_scores(spark, source_dir), "y", "s", ["SPLIT"]).select("SPLIT", "AUC", "GINI").orderBy("SPLIT")


def ks_statistic(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.auc_ks(reference_scores(spark, source_dir), "y", "s", ["SPLIT"]).select("SPLIT", "KS").orderBy("SPLIT")


def roc_curve_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.roc_points(reference_scores(spark, source_dir), "y", "s", ["SPLIT"]).orderBy("SPLIT", "THRESHOLD")


def precision_recall_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.pr_points(reference_scores(spark, source_dir), "y", "s", ["SPLIT"]).orderBy("SPLIT", "THRESHOLD")


def normalized_gini(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.normalized_gini(reference_scores(spark, source_dir), "y", "s", ["SPLIT"]).orderBy("SPLIT")


def probability_metric_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.probability_report(reference_scores(spark, source_dir), "y", "s", ["SPLIT"]).orderBy("SPLIT")


def calibration_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.calibration(reference_scores(spark, source_dir), "y", "s", ["SPLIT"]).orderBy("SPLIT", "BIN")


def score_density_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifty-bin score density per class, on bins spanning each split's score range."""
    sc = reference_scores(spark, source_dir).select("SPLIT", F.col("y").alias("TARGET"), F.col("s").alias("VALUE"))
    d = profile.density_histogram(sc, ["SPLIT"], 50, extra=["TARGET"])
    return d.select("SPLIT", F.col("TARGET").cast("int").alias("TARGET"), F.col("BIN").cast("int").alias("BIN"),
                    "LOWER", "UPPER", "COUNT", "DENSITY").orderBy("SPLIT", "TARGET", "BIN")


def gains_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return metrics.gains(reference_scores(spark, source_dir), "y", "s", ["SPLIT"]).orderBy("SPLIT", "BAND")


def _split_metrics(spark: SparkSession, source_dir: str, quantile_bands: bool) -> DataFrame:
    sc = reference_scores(spark, source_dir)
    g = metrics.gains(sc, "y", "s", ["SPLIT"], quantile_bands=quantile_bands)
    m = metrics.auc_ks(sc, "y", "s", ["SPLIT"]).select("SPLIT", "KS", "AUC", "GINI")
    return g.join(m, "SPLIT").orderBy("SPLIT", "BAND")


def split_metrics_quantile_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return _split_metrics(spark, source_dir, True)


def split_metrics_equal_width_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return _split_metrics(spark, source_dir, False)


def classifier_split_metrics(spark: SparkSession, source_dir: str, model_name: str = "ext_source_2") -> DataFrame:
    """Accuracy, precision, recall, AUC, Gini and KS per split, written as a metrics table."""
    sc = reference_scores(spark, source_dir)
    c = metrics.confusion(sc, "y", "s", ["SPLIT"])
    r = metrics.auc_ks(sc, "y", "s", ["SPLIT"])
    out = c.join(r, "SPLIT").select(F.lit(model_name).alias("MODEL"), "SPLIT", "ACCURACY", "PRECISION", "RECALL",
                                    "AUC", "GINI", "KS")
    path = f"{dataset_store(spark, source_dir)}/metrics/{model_name}"
    write_book(out, path, single_file=True)
    return spark.read.parquet(path).orderBy("SPLIT")


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Several candidate scores on the test split, best AUC first."""
    app = applicants(spark, source_dir).where(
        F.col("EXT_SOURCE_2").isNotNull() & F.col("EXT_SOURCE_3").isNotNull() & (F.col(KEY) % 10 < 3))
    candidates = {"m_ext2": 1 - F.col("EXT_SOURCE_2"), "m_ext3": 1 - F.col("EXT_SOURCE_3"),
                  "m_mean": 1 - (F.col("EXT_SOURCE_2") + F.col("EXT_SOURCE_3")) / 2}
    stacked = None
    for name, expr in candidates.items():
        part = app.select(F.lit(name).alias("MODEL"), F.col(TARGET).alias("y"), round_half_up(expr, 2).alias("s"))
        stacked = part if stacked is None else stacked.unionByName(part)
    c = metrics.confusion(stacked, "y", "s", ["MODEL"])
    r = metrics.auc_ks(stacked, "y", "s", ["MODEL"])
    return c.join(r, "MODEL").select("MODEL", "ACCURACY", "PRECISION", "RECALL", "F1", "AUC", "GINI", "KS").orderBy(
        F.desc("AUC"), "MODEL")


def ks_gini_by_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    sc = reference_scores(spark, source_dir)
    r = metrics.auc_ks(sc, "y", "s", ["SAFRA"])
    return r.select("SAFRA", (F.col("KS") * 100).alias("KS"), (F.col("GINI") * 100).alias("GINI"),
                    F.col("N_ROWS").alias("VOLUME")).orderBy("SAFRA")


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir).where(F.col("AMT_ANNUITY").isNotNull()).select(
        F.when(F.col(KEY) % 10 < 3, F.lit("test")).otherwise(F.lit("train")).alias("SPLIT"),
        F.col("AMT_ANNUITY").alias("y"), round_half_up(F.col("AMT_CREDIT") / 20, 2).alias("f"))
    return metrics.regression_report(app, "y", "f", ["SPLIT"]).orderBy("SPLIT")


def train_test_gains_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    g = metrics.gains(reference_scores(spark, source_dir), "y", "s", ["SPLIT"])
    tr = g.where(F.col("SPLIT") == "train").select("BAND", *[F.col(c).alias(c + "_TRAIN") for c in ("EVENT_RATE", "VOLUME", "BAD_SHARE")])
    te = g.where(F.col("SPLIT") == "test").select("BAND", *[F.col(c).alias(c + "_TEST") for c in ("EVENT_RATE", "VOLUME", "BAD_SHARE")])
    return tr.join(te, "BAND").withColumn("RATE_DIFF", F.col("EVENT_RATE_TEST") - F.col("EVENT_RATE_TRAIN")).orderBy("BAND")


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------
# Each constant states what the job of the same name returns; tests compare the two.

_SCORES_SQL = """
    SELECT SK_ID_CURR, CASE WHEN SK_ID_CURR % 10 < 3 THEN 'test' ELSE 'train' END AS SPLIT,
           TARGET AS y, round(CAST(1 - EXT_SOURCE_2 AS DECIMAL(38, 9)), 2)::DOUBLE AS s, CAST(SAFRA AS VARCHAR) AS SAFRA
    FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL"""

TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TABLE_NAME, count(*) AS N_ROWS, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS N_COLUMNS, count(DISTINCT {k}) AS N_KEYS FROM {t}"
    for t, k in [("application_train", "SK_ID_CURR"), ("application_test", "SK_ID_CURR"), ("bureau", "SK_ID_CURR"),
                 ("bureau_balance", "SK_ID_BUREAU"), ("previous_application", "SK_ID_PREV"),
                 ("pos_cash_balance", "SK_ID_PREV"), ("credit_card_balance", "SK_ID_PREV"),
                 ("installments_payments", "SK_ID_PREV")])

EVENT_RATE_BY_VINTAGE_SQL = """
SELECT CAST(SAFRA AS VARCHAR) AS SAFRA, avg(TARGET) AS EVENT_RATE, count(*) AS VOLUME
FROM application_train GROUP BY 1 ORDER BY 1"""

EVENT_RATE_BY_VINTAGE_CATEGORY_SQL = """
SELECT SAFRA, CATEGORY, EVENT_RATE, VOLUME, sum(VOLUME) OVER (PARTITION BY SAFRA) AS VINTAGE_VOLUME,
       VOLUME / sum(VOLUME) OVER (PARTITION BY SAFRA) AS VOLUME_SHARE
FROM (SELECT CAST(SAFRA AS VARCHAR) AS SAFRA, NAME_INCOME_TYPE AS CATEGORY, avg(TARGET) AS EVENT_RATE,
             count(*) AS VOLUME FROM application_train GROUP BY 1, 2)"""

CATEGORY_VOLUME_SHARE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TABLE_NAME, '{c}' AS COLUMN_NAME, {c} AS VALUE, count(*) AS VOLUME, "
    f"round(CAST(100.0 * count(*) / (SELECT count(*) FROM {t}) AS DECIMAL(38, 9)), 2)::DOUBLE AS VOL_PERCENT "
    f"FROM {t} GROUP BY {c}"
    for t, c in [("bureau_balance", "STATUS"), ("bureau", "CREDIT_ACTIVE"), ("bureau", "CREDIT_CURRENCY")])

CATEGORY_COMBINATION_COUNTS_SQL = """
WITH c AS (SELECT NAME_CONTRACT_TYPE, NAME_CONTRACT_STATUS, count(*) AS Count FROM previous_application
           WHERE NAME_CONTRACT_TYPE IS NOT NULL AND NAME_CONTRACT_STATUS IS NOT NULL GROUP BY 1, 2)
SELECT NAME_CONTRACT_TYPE, NAME_CONTRACT_STATUS, Count, 100.0 * Count / (SELECT sum(Count) FROM c) AS Percentage FROM c
UNION ALL SELECT 'Total', NULL, sum(Count), 100.0 FROM c"""

_PREVIOUS_STRINGS = ["NAME_CONTRACT_TYPE", "WEEKDAY_APPR_PROCESS_START", "NAME_CASH_LOAN_PURPOSE", "NAME_CONTRACT_STATUS",
                     "NAME_PAYMENT_TYPE", "CODE_REJECT_REASON", "NAME_TYPE_SUITE", "NAME_CLIENT_TYPE",
                     "NAME_GOODS_CATEGORY", "NAME_PORTFOLIO", "NAME_PRODUCT_TYPE", "CHANNEL_TYPE",
                     "NAME_SELLER_INDUSTRY", "NAME_YIELD_GROUP", "PRODUCT_COMBINATION"]
CATEGORICAL_FREQUENCIES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS FEATURE, {c} AS VALUE FROM previous_application WHERE {c} IS NOT NULL"
    for c in _PREVIOUS_STRINGS) + """), c AS (SELECT FEATURE, VALUE, count(*) AS COUNT FROM v GROUP BY 1, 2)
SELECT FEATURE, VALUE, COUNT, round(CAST(100.0 * COUNT / sum(COUNT) OVER (PARTITION BY FEATURE) AS DECIMAL(38, 9)), 2)::DOUBLE
       AS PERCENT FROM c QUALIFY count(*) OVER (PARTITION BY FEATURE) <= 30"""

_APPLICANT_STRINGS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
                      "OCCUPATION_TYPE", "ORGANIZATION_TYPE"]
_APPLICANT_STRING_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS FEATURE, {c} AS VALUE, TARGET FROM application_train WHERE {c} IS NOT NULL"
    for c in _APPLICANT_STRINGS)

CATEGORY_TARGET_SHARES_SQL = f"""
WITH c AS (SELECT FEATURE, VALUE, TARGET, count(*) AS COUNT FROM ({_APPLICANT_STRING_ROWS}) GROUP BY 1, 2, 3)
SELECT FEATURE, VALUE, TARGET, COUNT,
       round(CAST(100.0 * COUNT / sum(COUNT) OVER (PARTITION BY FEATURE, VALUE) AS DECIMAL(38, 9)), 2)::DOUBLE AS SHARE
FROM c"""

EVENT_RATE_BY_VALUE_SQL = f"""
WITH c AS (SELECT FEATURE, VALUE, avg(TARGET) AS r, count(*) AS VOLUME FROM ({_APPLICANT_STRING_ROWS}) GROUP BY 1, 2)
SELECT FEATURE, VALUE, round(CAST(r AS DECIMAL(38, 9)), 4)::DOUBLE AS EVENT_RATE, VOLUME FROM c
QUALIFY count(*) OVER (PARTITION BY FEATURE) <= 20 ORDER BY FEATURE, EVENT_RATE DESC, VALUE"""

CONFUSION_METRICS_SQL = f"""
WITH c AS (SELECT SPLIT, count(*) FILTER (WHERE y = 1 AND s > 0.5) AS TP, count(*) FILTER (WHERE y <> 1 AND s > 0.5) AS FP,
                  count(*) FILTER (WHERE y <> 1 AND s <= 0.5) AS TN, count(*) FILTER (WHERE y = 1 AND s <= 0.5) AS FN
           FROM ({_SCORES_SQL}) GROUP BY SPLIT),
m AS (SELECT *, (TP + TN) / (TP + FP + TN + FN) AS ACCURACY,
             CASE WHEN TP + FP = 0 THEN 0 ELSE TP / (TP + FP) END AS PRECISION,
             CASE WHEN TP + FN = 0 THEN 0 ELSE TP / (TP + FN) END AS RECALL FROM c)
SELECT *, CASE WHEN PRECISION + RECALL = 0 THEN 0 ELSE 2 * PRECISION * RECALL / (PRECISION + RECALL) END AS F1
FROM m ORDER BY SPLIT"""

_PER_SCORE_SQL = f"""
WITH d AS (SELECT SPLIT, s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
           FROM ({_SCORES_SQL}) GROUP BY SPLIT, s),
w AS (SELECT *, sum(pos) OVER (PARTITION BY SPLIT ORDER BY s) AS cum_pos, sum(neg) OVER (PARTITION BY SPLIT ORDER BY s) AS cum_neg,
             sum(pos) OVER (PARTITION BY SPLIT) AS P, sum(neg) OVER (PARTITION BY SPLIT) AS N FROM d)"""

ROC_AUC_GINI_SQL = _PER_SCORE_SQL + """
SELECT SPLIT, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (cum_neg - neg) + 0.5 * pos * neg) / (max(P) * max(N)) END AS AUC,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN 2 * sum(pos * (cum_neg - neg) + 0.5 * pos * neg) / (max(P) * max(N)) - 1 END AS GINI
FROM w GROUP BY SPLIT ORDER BY SPLIT"""

KS_STATISTIC_SQL = _PER_SCORE_SQL + """
SELECT SPLIT, CASE WHEN max(P) > 0 AND max(N) > 0 THEN max(abs(cum_pos / P - cum_neg / N)) END AS KS
FROM w GROUP BY SPLIT ORDER BY SPLIT"""

ROC_CURVE_POINTS_SQL = _PER_SCORE_SQL + """
SELECT SPLIT, s AS THRESHOLD, CASE WHEN P > 0 THEN (P - cum_pos + pos) / P END AS TPR,
       CASE WHEN N > 0 THEN (N - cum_neg + neg) / N END AS FPR FROM w ORDER BY SPLIT, THRESHOLD"""

PRECISION_RECALL_CURVE_SQL = _PER_SCORE_SQL + """
SELECT SPLIT, s AS THRESHOLD, (P - cum_pos + pos) / (P - cum_pos + pos + N - cum_neg + neg) AS PRECISION,
       CASE WHEN P > 0 THEN (P - cum_pos + pos) / P END AS RECALL FROM w ORDER BY SPLIT, THRESHOLD"""

CALIBRATION_TABLE_SQL = f"""
SELECT SPLIT, len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda e: e <= s))::INTEGER AS BIN, avg(s) AS MEAN_SCORE, avg(y) AS EVENT_RATE, count(*) AS N
FROM ({_SCORES_SQL}) GROUP BY 1, 2 ORDER BY 1, 2"""

KS_GINI_BY_VINTAGE_SQL = f"""
WITH d AS (SELECT SAFRA, s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
           FROM ({_SCORES_SQL}) GROUP BY SAFRA, s),
w AS (SELECT *, sum(pos) OVER (PARTITION BY SAFRA ORDER BY s) AS cum_pos, sum(neg) OVER (PARTITION BY SAFRA ORDER BY s) AS cum_neg,
             sum(pos) OVER (PARTITION BY SAFRA) AS P, sum(neg) OVER (PARTITION BY SAFRA) AS N FROM d)
SELECT SAFRA, CASE WHEN max(P) > 0 AND max(N) > 0 THEN 100 * max(abs(cum_pos / P - cum_neg / N)) END AS KS,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN 100 * (2 * sum(pos * (cum_neg - neg) + 0.5 * pos * neg) / (max(P) * max(N)) - 1) END AS GINI,
       sum(pos + neg) AS VOLUME
FROM w GROUP BY SAFRA ORDER BY SAFRA"""

REGRESSION_METRICS_SQL = """
WITH d AS (SELECT CASE WHEN SK_ID_CURR % 10 < 3 THEN 'test' ELSE 'train' END AS SPLIT, AMT_ANNUITY AS y,
                  round(CAST(AMT_CREDIT / 20 AS DECIMAL(38, 9)), 2)::DOUBLE AS f FROM application_train WHERE AMT_ANNUITY IS NOT NULL)
SELECT SPLIT, CASE WHEN var_pop(y) * count(*) <> 0 THEN 1 - sum((y - f) ^ 2) / (var_pop(y) * count(*)) END AS R2,
       avg(abs(y - f)) AS MAE, avg((y - f) ^ 2) AS MSE, sqrt(avg((y - f) ^ 2)) AS RMSE,
       100 * avg(abs(y - f) / abs(y)) FILTER (WHERE y <> 0) AS MAPE
FROM d GROUP BY SPLIT ORDER BY SPLIT"""

GAINS_TABLE_SQL = f"""
WITH d AS (SELECT SPLIT, y, 1 - s AS g FROM ({_SCORES_SQL})),
q AS (SELECT SPLIT, list_distinct(quantile_cont(g, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e FROM d GROUP BY SPLIT),
i AS (SELECT SPLIT, list_slice(list_sort(e), 2, len(e) - 1) AS inner_edges FROM q),
b AS (SELECT d.SPLIT, y, g, len(list_filter(inner_edges, lambda x: x < g)) AS BAND FROM d JOIN i USING (SPLIT))
SELECT SPLIT, BAND::INTEGER AS BAND, 1000 * min(g) AS SCORE_MIN, 1000 * max(g) AS SCORE_MAX, avg(y) AS EVENT_RATE,
       count(*) AS VOLUME, count(*) FILTER (WHERE y = 1) AS BADS,
       count(*) FILTER (WHERE y = 1) / sum(count(*) FILTER (WHERE y = 1)) OVER (PARTITION BY SPLIT) AS BAD_SHARE
FROM b GROUP BY SPLIT, BAND ORDER BY SPLIT, BAND"""

IV_BY_LABEL_SQL = """
WITH c AS (SELECT NAME_INCOME_TYPE AS CATEGORY, count(SK_ID_CURR) FILTER (WHERE TARGET = 1) AS SIM,
                  count(SK_ID_CURR) FILTER (WHERE TARGET IS DISTINCT FROM 1) AS NAO
           FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL GROUP BY 1),
p AS (SELECT *, round(CAST(100.0 * SIM / sum(SIM) OVER () AS DECIMAL(38, 9)), 2)::DOUBLE AS PCT_SIM,
             round(CAST(100.0 * NAO / sum(NAO) OVER () AS DECIMAL(38, 9)), 2)::DOUBLE AS PCT_NAO,
             round(CAST(100.0 * SIM / (SIM + NAO) AS DECIMAL(38, 9)), 2)::DOUBLE AS PCT_FREQ_LINHA FROM c),
r AS (SELECT *, CASE WHEN PCT_NAO = 0 THEN NULL ELSE PCT_SIM / PCT_NAO END AS RATIO FROM p),
w AS (SELECT *, CASE WHEN RATIO IS NULL OR RATIO = 0 THEN NULL ELSE ln(RATIO) END AS WOE FROM r)
SELECT CATEGORY, SIM, NAO, PCT_SIM, PCT_NAO, PCT_FREQ_LINHA, RATIO, WOE,
       coalesce((PCT_SIM / 100 - PCT_NAO / 100) * WOE, 0) AS IV FROM w"""

_NUMERIC_APPLICANT = ["SAFRA", "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
                      "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_LAST_PHONE_CHANGE", "EXT_SOURCE_2",
                      "EXT_SOURCE_3", "YEARS_BEGINEXPLUATATION_MEDI", "OWN_CAR_AGE", "REGION_RATING_CLIENT"]
_NUMERIC_LONG = (
    "(SELECT SK_ID_CURR, TARGET, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC_APPLICANT)
    + " FROM application_train) UNPIVOT (VALUE FOR FEATURE IN (" + ", ".join(_NUMERIC_APPLICANT) + "))")
_DECILES = "[0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]"


def _wide_bins(edges_cte: str) -> str:
    return (f"WITH l AS (SELECT SK_ID_CURR, FEATURE, VALUE FROM {_NUMERIC_LONG}), {edges_cte}, "
            "b AS (SELECT SK_ID_CURR, FEATURE, len(list_filter(inner_edges, lambda x: x < VALUE))::INTEGER AS BIN "
            "FROM l JOIN e USING (FEATURE)) "
            "SELECT a.SK_ID_CURR, " + ", ".join(f"max(CASE WHEN FEATURE = '{c}' THEN BIN END) AS BIN_{c}"
                                                for c in _NUMERIC_APPLICANT)
            + " FROM application_train a LEFT JOIN b USING (SK_ID_CURR) GROUP BY a.SK_ID_CURR")


QUANTILE_BINNING_SQL = _wide_bins(
    f"q AS (SELECT FEATURE, list_sort(list_distinct(quantile_cont(VALUE, {_DECILES}))) AS d FROM l GROUP BY FEATURE), "
    "e AS (SELECT FEATURE, CASE WHEN len(d) <= 2 THEN []::DOUBLE[] ELSE list_slice(d, 2, len(d) - 1) END AS inner_edges FROM q)")

EQUAL_WIDTH_BINNING_SQL = _wide_bins(
    "q AS (SELECT FEATURE, min(VALUE) AS lo, max(VALUE) AS hi FROM l GROUP BY FEATURE), "
    "e AS (SELECT FEATURE, [lo + i * ((hi - lo) / 10.0) FOR i IN range(1, 10)] AS inner_edges FROM q)")

_BINNED_FEATURES_SQL = (
    f"WITH l AS (SELECT SK_ID_CURR, TARGET, FEATURE, VALUE FROM {_NUMERIC_LONG}), "
    f"q AS (SELECT FEATURE, list_sort(list_distinct(quantile_cont(VALUE, {_DECILES}))) AS d FROM l GROUP BY FEATURE), "
    "e AS (SELECT FEATURE, CASE WHEN len(d) <= 2 THEN []::DOUBLE[] ELSE list_slice(d, 2, len(d) - 1) END AS inner_edges FROM q), "
    "nb AS (SELECT FEATURE, CAST(len(list_filter(inner_edges, lambda x: x < VALUE)) AS VARCHAR) AS BIN, TARGET "
    "FROM l JOIN e USING (FEATURE)), "
    "sb AS (" + " UNION ALL ".join(f"SELECT '{c}' AS FEATURE, {c} AS BIN, TARGET FROM application_train WHERE {c} IS NOT NULL"
                                   for c in _APPLICANT_STRINGS) + "), "
    "c AS (SELECT FEATURE, BIN, sum(TARGET) AS EVENTS, count(*) - sum(TARGET) AS NON_EVENTS "
    "FROM (SELECT * FROM nb UNION ALL SELECT * FROM sb) GROUP BY FEATURE, BIN), "
    "p AS (SELECT *, CASE WHEN EVENTS = 0 THEN 1e-6 ELSE EVENTS / sum(EVENTS) OVER (PARTITION BY FEATURE) END AS p1, "
    "CASE WHEN NON_EVENTS = 0 THEN 1e-6 ELSE NON_EVENTS / sum(NON_EVENTS) OVER (PARTITION BY FEATURE) END AS p0 FROM c)")

WOE_IV_PER_FEATURE_SQL = _BINNED_FEATURES_SQL + """
SELECT FEATURE, BIN, EVENTS::BIGINT AS EVENTS, NON_EVENTS::BIGINT AS NON_EVENTS, ln(p1 / p0) AS WOE,
       (p1 - p0) * ln(p1 / p0) AS IV_PART FROM p"""

IV_RANKING_SQL = _BINNED_FEATURES_SQL + """
SELECT FEATURE, sum((p1 - p0) * ln(p1 / p0)) AS IV,
       CASE WHEN sum((p1 - p0) * ln(p1 / p0)) < 0.02 THEN 'useless' WHEN sum((p1 - p0) * ln(p1 / p0)) < 0.1 THEN 'weak'
            WHEN sum((p1 - p0) * ln(p1 / p0)) < 0.3 THEN 'moderate' ELSE 'strong' END AS POWER
FROM p GROUP BY FEATURE ORDER BY IV DESC, FEATURE"""

NUMERIC_BOX_STATS_SQL = f"""
WITH l AS (SELECT TARGET, FEATURE, VALUE FROM {_NUMERIC_LONG}),
q AS (SELECT FEATURE, TARGET, count(*) AS N, quantile_cont(VALUE, 0.25) AS Q1, quantile_cont(VALUE, 0.5) AS MEDIAN,
             quantile_cont(VALUE, 0.75) AS Q3 FROM l GROUP BY FEATURE, TARGET),
f AS (SELECT *, Q3 - Q1 AS IQR, Q1 - 1.5 * (Q3 - Q1) AS lo, Q3 + 1.5 * (Q3 - Q1) AS hi FROM q)
SELECT f.FEATURE, f.TARGET, f.N, Q1, MEDIAN, Q3, IQR, min(VALUE) FILTER (WHERE VALUE >= lo) AS WHISKER_LOW,
       max(VALUE) FILTER (WHERE VALUE <= hi) AS WHISKER_HIGH, count(*) FILTER (WHERE VALUE < lo OR VALUE > hi) AS N_OUTLIERS
FROM f JOIN l USING (FEATURE, TARGET)
GROUP BY f.FEATURE, f.TARGET, f.N, Q1, MEDIAN, Q3, IQR"""

# Integer columns of the eight tables with their stored types, for the narrowing reference.
_INTEGER_COLUMNS = [
    ("application_train", "SK_ID_CURR", "bigint"), ("application_train", "TARGET", "int"),
    ("application_train", "SAFRA", "int"), ("application_train", "CNT_CHILDREN", "int"),
    ("application_train", "DAYS_BIRTH", "int"), ("application_train", "DAYS_EMPLOYED", "int"),
    ("application_train", "REGION_RATING_CLIENT", "int"),
    ("application_test", "SK_ID_CURR", "bigint"), ("application_test", "SAFRA", "int"),
    ("application_test", "CNT_CHILDREN", "int"), ("application_test", "DAYS_BIRTH", "int"),
    ("application_test", "DAYS_EMPLOYED", "int"), ("application_test", "REGION_RATING_CLIENT", "int"),
    ("bureau", "SK_ID_CURR", "bigint"), ("bureau", "SK_ID_BUREAU", "bigint"), ("bureau", "DAYS_CREDIT", "int"),
    ("bureau", "CREDIT_DAY_OVERDUE", "int"), ("bureau", "CNT_CREDIT_PROLONG", "int"),
    ("bureau", "DAYS_CREDIT_UPDATE", "int"),
    ("bureau_balance", "SK_ID_BUREAU", "bigint"), ("bureau_balance", "MONTHS_BALANCE", "int"),
    ("previous_application", "SK_ID_PREV", "bigint"), ("previous_application", "SK_ID_CURR", "bigint"),
    ("previous_application", "DAYS_DECISION", "int"), ("previous_application", "SELLERPLACE_AREA", "int"),
    ("pos_cash_balance", "SK_ID_PREV", "bigint"), ("pos_cash_balance", "SK_ID_CURR", "bigint"),
    ("pos_cash_balance", "MONTHS_BALANCE", "int"), ("pos_cash_balance", "SK_DPD", "int"),
    ("pos_cash_balance", "SK_DPD_DEF", "int"),
    ("credit_card_balance", "SK_ID_PREV", "bigint"), ("credit_card_balance", "SK_ID_CURR", "bigint"),
    ("credit_card_balance", "MONTHS_BALANCE", "int"), ("credit_card_balance", "AMT_CREDIT_LIMIT_ACTUAL", "int"),
    ("credit_card_balance", "CNT_DRAWINGS_CURRENT", "int"), ("credit_card_balance", "SK_DPD", "int"),
    ("credit_card_balance", "SK_DPD_DEF", "int"),
    ("installments_payments", "SK_ID_PREV", "bigint"), ("installments_payments", "SK_ID_CURR", "bigint"),
    ("installments_payments", "NUM_INSTALMENT_VERSION", "int"), ("installments_payments", "NUM_INSTALMENT_NUMBER", "int"),
]

TYPE_NARROWING_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TABLE_NAME, '{c}' AS FEATURE, '{k}' AS SOURCE_TYPE, "
    f"CASE WHEN min({c}) IS NULL THEN '{k}' WHEN min({c}) > -128 AND max({c}) < 127 THEN 'tinyint' "
    f"WHEN min({c}) > -32768 AND max({c}) < 32767 THEN 'smallint' "
    f"WHEN min({c}) > -2147483648 AND max({c}) < 2147483647 THEN 'int' ELSE 'bigint' END AS NARROW_TYPE, "
    f"CAST(min({c}) AS BIGINT) AS MIN_VALUE, CAST(max({c}) AS BIGINT) AS MAX_VALUE FROM {t}"
    for t, c, k in _INTEGER_COLUMNS)

# Unicode white space: tab to carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line and paragraph separators, narrow no-break, medium math and ideographic space.
_WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CATEGORY_DOMAIN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TABLE_NAME, upper(regexp_replace(NAME_CONTRACT_STATUS, '{_WHITE_SPACE_CLASS}', '_', 'g')) AS STATUS_NORM, "
    f"count(DISTINCT NAME_CONTRACT_STATUS)::INTEGER AS N_RAW, count(*) AS N_ROWS FROM {t} "
    f"WHERE NAME_CONTRACT_STATUS IS NOT NULL GROUP BY 2"
    for t in ("pos_cash_balance", "credit_card_balance"))
