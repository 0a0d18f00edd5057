"""Preparation jobs: feature filters and screening, splits and samples, and fitted column
transforms (fit on the training applicants, apply to the applicants to be scored).

Fitted state is saved under the dataset's store folder so that scoring jobs reuse it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import prep, sampling, selection
from riskbook.operators.books import quote_ident, sql_literal
from riskbook.plans.analysis import KEY, applicant_features, applicant_numeric, applicants
from riskbook.session import dataset_store, store_dir
from riskbook.sources.store import write_book
from riskbook.sources.tables import TARGET, read_table, table_path

SEED = 42
NULL_CUTOFF = 70.0
CORRELATION_THRESHOLD = 0.5
MIN_VARIANCE = 0.1
SAMPLE_SIZE = 85000
# DAYS_EMPLOYED = 365243 marks applicants who are not employed (pensioners).
SENTINELS = {"DAYS_EMPLOYED": [365243]}
ONE_HOT_COLUMNS = ("NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE")
# Education levels from lowest to highest.
EDUCATION_ORDER = ("Lower secondary", "Secondary / secondary special", "Incomplete higher", "Higher education",
                   "Academic degree")


def fitted_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{dataset_store(spark, source_dir)}/fitted/{name}"


def save_fitted(model, spark: SparkSession, source_dir: str, name: str) -> None:
    model.write().overwrite().save(fitted_path(spark, source_dir, name))


# ---- filters --------------------------------------------------------------------------------

def null_rate_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return selection.null_rate_filter(read_table(spark, source_dir, "bureau"), NULL_CUTOFF, inclusive=False)


def variance_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir)
    return selection.variance_table(app, applicant_numeric(app), MIN_VARIANCE)


def correlation_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir)
    return selection.correlation_filter(app, applicant_numeric(app), CORRELATION_THRESHOLD)


def screen_features(df: DataFrame, target: str = TARGET, key: str = KEY, cutoff: float = NULL_CUTOFF,
                    threshold: float = CORRELATION_THRESHOLD, min_variance: float | None = None) -> list[str]:
    """Null cut-off, mean/mode filling, smoothed target encoding of strings, an optional variance
    filter and the correlation walk.  Columns are walked numbers first, then strings, each by
    rounded null percent descending and name; a column correlated above ``threshold`` with any earlier one,
    kept or dropped, is dropped.  Returns the kept names in walk order."""
    store_dir(df.sparkSession)  # the checkpoint below needs the shared checkpoint folder
    features = [c for c in df.columns if c not in (key, target)]
    rounded = {c: pct or 0.0 for c, pct in selection.null_shares(df, features).items()}
    kept = [c for c in features if rounded[c] <= cutoff]
    numeric = [c for c in selection.numeric_columns(df) if c in kept]
    strings = [c for c in selection.string_columns(df) if c in kept]
    fill = prep.fit_mean_imputer(df, numeric).then(prep.fit_mode_imputer(df, strings))
    filled = fill.transform(df.select(target, *numeric, *strings))
    # The encoded table is read several times; without the checkpoint each time would join the encodings again.
    filled = prep.fit_smoothed_target_encoders(filled, {c: c for c in strings}, target).transform(filled).checkpoint()
    order = sorted(numeric, key=lambda c: (-rounded[c], c)) + sorted(strings, key=lambda c: (-rounded[c], c))
    if min_variance is not None and order:
        var = {r["FEATURE"]: r["KEPT"] for r in selection.variance_table(filled, order, min_variance).collect()}
        order = [c for c in order if var[c]]
    if len(order) < 2:
        return order
    corr = selection.dense_correlations(filled, order)
    walk = selection.correlation_walk(order, corr, threshold)
    return [name for name, _, _, dropped in walk if not dropped]


def feature_screening(spark: SparkSession, source_dir: str) -> DataFrame:
    from riskbook.plans.abt import load_abt
    kept = screen_features(load_abt(spark, source_dir, "train"))
    out = selection.kept_list_frame(spark, kept)
    write_book(out, fitted_path(spark, source_dir, "screened_features"), single_file=True)
    return spark.read.parquet(fitted_path(spark, source_dir, "screened_features"))


def feature_screening_sampled(spark: SparkSession, source_dir: str) -> DataFrame:
    from riskbook.plans.abt import load_abt
    abt = load_abt(spark, source_dir, "train")
    sample = sampling.row_sample(abt, KEY, SAMPLE_SIZE, SEED)
    ids_path = fitted_path(spark, source_dir, "screening_sample_ids")
    write_book(sample.select(KEY), ids_path)
    ids = spark.read.parquet(ids_path)
    sampled = abt.join(ids, KEY, "left_semi")
    kept = screen_features(sampled, min_variance=MIN_VARIANCE)
    out = selection.kept_list_frame(spark, kept)
    write_book(out, fitted_path(spark, source_dir, "screened_features_sampled"), single_file=True)
    return spark.read.parquet(fitted_path(spark, source_dir, "screened_features_sampled"))


#: Starts of the names of temporary columns and of minima, which tree models do without.
LEFT_OUT = ("var_", "QT_MIN_")


def kept_features(table: DataFrame, screened: Sequence[str], prefixes: Sequence[str] = LEFT_OUT) -> prep.ColumnTransformModel:
    """A fitted step that leaves only the ids and the screened features that begin with none of the prefixes."""
    kept = {KEY, TARGET, *[c for c in screened if not c.startswith(tuple(prefixes))]}
    return prep.drop_columns([c for c in table.columns if c not in kept])


def modelling_table(spark: SparkSession, source_dir: str, prefixes: Sequence[str] = LEFT_OUT) -> DataFrame:
    """The table that tree models train on, in long form; it is written with a column per feature.

    The dropped columns are saved under ``modelling_columns``, so the same ones can be left out of applicants to be scored.
    """
    from riskbook.plans.abt import abt_long, load_abt
    abt = load_abt(spark, source_dir, "train")
    screened = [r["FEATURE"] for r in feature_screening(spark, source_dir).orderBy("POSITION").collect()]
    columns = kept_features(abt, screened, prefixes)
    save_fitted(columns, spark, source_dir, "modelling_columns")
    path = fitted_path(spark, source_dir, "modelling_table")
    write_book(columns.transform(abt), path)
    return abt_long(spark.read.parquet(path), (KEY, TARGET))


# ---- splits and samples --------------------------------------------------------------------

def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampling.holdout_split(applicants(spark, source_dir), KEY, 0.3, SEED)


def stratified_folds(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampling.stratified_folds(applicants(spark, source_dir), KEY, TARGET, 5, SEED)


def row_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampling.row_sample(applicants(spark, source_dir), KEY, SAMPLE_SIZE, SEED)


def rename_features(df: DataFrame, keep: Sequence[str] = (TARGET,), prefix: str = "VAR_") -> tuple[DataFrame, DataFrame]:
    """Rename every column except ``keep`` to VAR_1..VAR_n in column order; returns the renamed
    table and the (ORIGINAL_NAME, NEW_NAME, POSITION) table."""
    names = [c for c in df.columns if c not in keep]
    mapping = {c: f"{prefix}{i + 1}" for i, c in enumerate(names)}
    renamed = df.withColumnsRenamed(mapping)
    table = df.sparkSession.createDataFrame([(c, mapping[c], i + 1) for i, c in enumerate(names)],
                                            "ORIGINAL_NAME string, NEW_NAME string, POSITION int")
    return renamed, table


def renamed_path(spark: SparkSession, source_dir: str) -> str:
    return f"{dataset_store(spark, source_dir)}/renamed/application_train"


def feature_renaming(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the training applicants with short column names and return the name table.

    The columns are those that the stored table has, whatever this library declares.
    """
    renamed, names = rename_features(spark.read.parquet(table_path(source_dir, "application_train")))
    write_book(renamed, renamed_path(spark, source_dir))
    return names


# ---- fitted transforms ------------------------------------------------------------------------

def _fit_apply(spark, source_dir, name, fit, columns_out):
    train, test = applicants(spark, source_dir), applicants(spark, source_dir, "test")
    model = fit(train)
    save_fitted(model, spark, source_dir, name)
    return model.transform(test).select(KEY, *columns_out)


def mean_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = applicant_numeric(applicants(spark, source_dir))
    return _fit_apply(spark, source_dir, "mean_imputer", lambda t: prep.fit_mean_imputer(t, cols, SENTINELS), cols)


def median_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = applicant_numeric(applicants(spark, source_dir))
    return _fit_apply(spark, source_dir, "median_imputer", lambda t: prep.fit_median_imputer(t, cols), cols)


def mode_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = applicant_features(applicants(spark, source_dir))[1]
    return _fit_apply(spark, source_dir, "mode_imputer", lambda t: prep.fit_mode_imputer(t, cols), cols)


def standard_scaling(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = applicant_numeric(applicants(spark, source_dir))
    return _fit_apply(spark, source_dir, "standard_scaler", lambda t: prep.fit_standard_scaler(t, cols), cols)


def robust_scaling(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = applicant_numeric(applicants(spark, source_dir))
    return _fit_apply(spark, source_dir, "robust_scaler", lambda t: prep.fit_robust_scaler(t, cols), cols)


def _one_hot_long(spark: SparkSession, source_dir: str, drop_first: bool, name: str) -> DataFrame:
    """Fit levels on training applicants, encode the applicants to be scored, in long form."""
    train, test = applicants(spark, source_dir), applicants(spark, source_dir, "test")
    model = prep.fit_one_hot(train, ONE_HOT_COLUMNS, drop_first=drop_first)
    save_fitted(model, spark, source_dir, name)
    pairs = [(s["col"], lv) for s in model.get_steps() for lv in s["levels"]]
    if not pairs:
        return spark.createDataFrame([], "SK_ID_CURR long, FEATURE string, LEVEL string, VALUE int")
    # Levels are compared here, not read from the wide columns, whose names clash when levels differ only in case.
    stacked = ", ".join(f"{sql_literal(c)}, {sql_literal(lv)}, CAST(coalesce({quote_ident(c)} = {sql_literal(lv)}, false) AS INT)"
                        for c, lv in pairs)
    return test.select(F.col(KEY), F.expr(f"stack({len(pairs)}, {stacked}) AS (FEATURE, LEVEL, VALUE)"))


def one_hot_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one_hot_long(spark, source_dir, False, "one_hot")


def one_hot_drop_first(spark: SparkSession, source_dir: str) -> DataFrame:
    return _one_hot_long(spark, source_dir, True, "one_hot_drop_first")


def ordinal_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Education level as its position in the given order; an unknown value fails the job."""
    model = prep.ordinal_encoder("NAME_EDUCATION_TYPE", EDUCATION_ORDER)
    out = model.transform(applicants(spark, source_dir, "test")).select(KEY, "NAME_EDUCATION_TYPE_ORD")
    path = fitted_path(spark, source_dir, "education_ordinal")
    # Writing runs the check: a value outside the order fails the job before anything is returned.
    write_book(out, path)
    return spark.read.parquet(path)


def target_encoding_smoothed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fit_apply(spark, source_dir, "organization_target_encoder",
                      lambda t: prep.fit_smoothed_target_encoders(t, {"ORGANIZATION_TYPE": "ORGANIZATION_TYPE_TE"}, TARGET),
                      ["ORGANIZATION_TYPE_TE"])


def target_encoding_crossfit(spark: SparkSession, source_dir: str) -> DataFrame:
    train = applicants(spark, source_dir)
    folds = sampling.stratified_folds(train, KEY, TARGET, 5, SEED)
    rows = train.select(KEY, TARGET, "ORGANIZATION_TYPE").join(folds, KEY)
    enc = prep.crossfit_target_encoding(rows, "ORGANIZATION_TYPE", TARGET, "FOLD", "ORGANIZATION_TYPE_TE")
    return enc.select(KEY, "FOLD", "ORGANIZATION_TYPE_TE")


def column_preprocessing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the tree path's column preparation on the training ABT and describe each column's route."""
    from riskbook.plans.modelling import fit_preparation, training_frame
    train, _ = training_frame(spark, source_dir)
    prepared = fit_preparation(train)
    save_fitted(prepared.model, spark, source_dir, "column_preparation")
    return spark.createDataFrame(prepared.routes, "FEATURE string, ROUTE string, OUTPUTS string")



# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------

_NUMERIC = ["SAFRA", "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH",
            "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_LAST_PHONE_CHANGE", "EXT_SOURCE_2", "EXT_SOURCE_3",
            "YEARS_BEGINEXPLUATATION_MEDI", "OWN_CAR_AGE", "REGION_RATING_CLIENT"]
_BUREAU_COLUMNS = ["SK_ID_CURR", "SK_ID_BUREAU", "CREDIT_ACTIVE", "CREDIT_CURRENCY", "DAYS_CREDIT", "CREDIT_DAY_OVERDUE",
                   "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "AMT_CREDIT_MAX_OVERDUE", "CNT_CREDIT_PROLONG",
                   "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE",
                   "CREDIT_TYPE", "DAYS_CREDIT_UPDATE", "AMT_ANNUITY"]

NULL_RATE_FILTER_SQL = "WITH p AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS FEATURE, round(CAST(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS DECIMAL(38, 9)), 2)::DOUBLE"
    f" AS PC_NULOS FROM bureau" for c in _BUREAU_COLUMNS) + ") SELECT FEATURE, PC_NULOS, PC_NULOS > 70 AS DROPPED FROM p"

VARIANCE_FILTER_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS FEATURE, var_samp({c}) AS VARIANCE, NOT coalesce(var_samp({c}) < 0.1, false) AS KEPT "
    f"FROM application_train" for c in _NUMERIC)

MEAN_IMPUTATION_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    (f"coalesce(CASE WHEN {c} = 365243 THEN NULL ELSE {c} END::DOUBLE, "
     f"(SELECT avg(CASE WHEN {c} = 365243 THEN NULL ELSE {c} END) FROM application_train)) AS {c}")
    if c == "DAYS_EMPLOYED" else f"coalesce({c}::DOUBLE, (SELECT avg({c}) FROM application_train)) AS {c}"
    for c in _NUMERIC) + " FROM application_test"

MEDIAN_IMPUTATION_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"coalesce({c}::DOUBLE, (SELECT quantile_cont({c}, 0.5) FROM application_train)) AS {c}" for c in _NUMERIC
) + " FROM application_test"

STANDARD_SCALING_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    f"({c} - (SELECT avg({c}) FROM application_train)) / (SELECT CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 "
    f"ELSE stddev_pop({c}) END FROM application_train) AS {c}" for c in _NUMERIC) + " FROM application_test"

TARGET_ENCODING_SMOOTHED_SQL = """
WITH p AS (SELECT avg(TARGET) AS p FROM application_train),
l AS (SELECT ORGANIZATION_TYPE, count(*) AS n, avg(TARGET) AS m FROM application_train
      WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY 1),
e AS (SELECT ORGANIZATION_TYPE, (1 / (1 + exp(-(n - 20) / 10))) * m + (1 - 1 / (1 + exp(-(n - 20) / 10))) * p AS te
      FROM l, p)
SELECT t.SK_ID_CURR, coalesce(e.te, (SELECT p FROM p)) AS ORGANIZATION_TYPE_TE
FROM application_test t LEFT JOIN e USING (ORGANIZATION_TYPE)"""
