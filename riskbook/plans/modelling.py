"""Model training jobs: the tree-model path, the logistic scorecard and their building blocks.

Both paths fit everything on the training split only (70/30 seeded hold-out of the training
ABT), save the whole fitted preparation together with the classifier as one
``PipelineModel``, and register it under an increasing version number so that scoring
jobs pick the latest one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import metrics, models, prep, sampling, woe
from riskbook.operators.binning import tree_bins_of
from riskbook.operators.books import quote_ident
from riskbook.operators.selection import kept_list_frame, numeric_columns, string_columns
from riskbook.plans.analysis import KEY, applicants
from riskbook.plans.preparation import SEED, screen_features
from riskbook.session import dataset_store, derived_store, store_dir
from riskbook.sources.store import exists
from riskbook.sources.tables import TARGET

MODEL_NAME = "credit_default"
SCORECARD_NAME = "credit_scorecard"
LOW_CARDINALITY = 20
ROWS_PER_TASK = 100_000
#: A level needs so many events and non-events for a coefficient of its own.
LEVEL_ROWS = 5
NOT_FEATURES = (KEY, TARGET, "SAFRA", "SPLIT", "FOLD")


# ---- data ------------------------------------------------------------------------------------

def training_frame(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training ABT split 70/30 by a seeded hash of the applicant id; written once, as every fit reads it many times."""
    from riskbook.plans.abt import load_abt
    path = f"{derived_store(spark, source_dir)}/abt/split_train"
    if not exists(spark, path):
        abt = load_abt(spark, source_dir, "train")
        split = sampling.holdout_split(abt.select(KEY), KEY, 0.3, SEED)
        abt.join(split, KEY).write.mode("overwrite").partitionBy("SPLIT").parquet(path)
    both = spark.read.parquet(path)
    return both.where(F.col("SPLIT") == "train").drop("SPLIT"), both.where(F.col("SPLIT") == "test").drop("SPLIT")


def training_features(spark: SparkSession, source_dir: str) -> list[str]:
    """Columns of the training split that pass the screening, which the tree path and the scorecard start from."""
    path = f"{derived_store(spark, source_dir)}/abt/split_train_features"
    if not exists(spark, path):
        kept = screen_features(training_frame(spark, source_dir)[0])
        kept_list_frame(spark, kept).coalesce(1).write.mode("overwrite").parquet(path)
    return [r["FEATURE"] for r in spark.read.parquet(path).orderBy("POSITION").collect()]


def ordered_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows in a fixed order and in few parts, so that a fit gives the same model again and small fits make few tasks."""
    return df.repartition(1 + df.count() // ROWS_PER_TASK, key).sortWithinPartitions(key)


@dataclass
class Prepared:
    model: prep.ColumnTransformModel
    train_features: DataFrame
    features: list[str]
    routes: list[tuple[str, str, str]]


def fit_preparation(train: DataFrame, key: str = KEY, target: str = TARGET, seed: int = SEED) -> Prepared:
    """Route columns: numbers to median filling and robust scaling; strings with fewer than 20
    levels to mode filling and one-hot; other strings to mode filling and target encoding.

    Training rows get cross-fitted (5-fold) encodings, so no row is encoded with its own label;
    the saved model encodes new rows with the blend fitted on all training rows.
    """
    numeric = [c for c in numeric_columns(train) if c not in NOT_FEATURES]
    strings = [c for c in string_columns(train) if c not in NOT_FEATURES]
    levels = {}
    if strings:
        row = train.agg(*[F.count_distinct(c).alias(f"d_{i}") for i, c in enumerate(strings)]).collect()[0]
        levels = {c: row[f"d_{i}"] for i, c in enumerate(strings)}
    low = [c for c in strings if levels[c] < LOW_CARDINALITY]
    high = [c for c in strings if levels[c] >= LOW_CARDINALITY]
    fill = prep.fit_robust_scaler(train, numeric).then(prep.fit_mode_imputer(train, strings))
    filled = fill.transform(train)
    onehot = prep.fit_one_hot(filled, low, keep_input=False, plain_names=True)
    model = fill.then(prep.fit_blended_target_encoders(filled, {c: f"{c}_TE" for c in high}, target)).then(onehot)
    folds = sampling.stratified_folds(train, key, target, 5, seed)
    train_f = filled.join(folds, key)
    for c in high:
        train_f = prep.crossfit_target_encoding(train_f, c, target, "FOLD", f"{c}_TE")
    train_f = onehot.transform(train_f)
    names = {s["col"]: prep.level_names(s) for s in onehot.get_steps()}
    features = numeric + [f"{c}_TE" for c in high] + [name for c in low for name in names[c]]
    routes = ([(c, "median_fill+robust_scale", c) for c in numeric]
              + [(c, "mode_fill+target_encoding", f"{c}_TE") for c in high]
              + [(c, "mode_fill+one_hot", ",".join(names[c])) for c in low])
    return Prepared(model, train_f, features, routes)


# ---- model registry ----------------------------------------------------------------------

def registry_path(spark: SparkSession, source_dir: str) -> str:
    return f"{dataset_store(spark, source_dir)}/models/registry"


def register_model(spark: SparkSession, source_dir: str, pipeline: PipelineModel, features: list[str],
                   inputs: list[str], name: str = MODEL_NAME, test_auc: float | None = None) -> int:
    """Save the pipeline as the next version and append it to the registry table."""
    reg = registry_path(spark, source_dir)
    version = 1
    if exists(spark, reg):
        top = spark.read.parquet(reg).where(F.col("MODEL_NAME") == name).agg(F.max("VERSION")).collect()[0][0]
        version = (top or 0) + 1
    path = f"{dataset_store(spark, source_dir)}/models/{name}/v{version}"
    pipeline.write().overwrite().save(path)
    row = [(name, version, path, json.dumps(features), json.dumps(inputs), dt.datetime.now(dt.timezone.utc).isoformat(),
            test_auc)]
    spark.createDataFrame(row, "MODEL_NAME string, VERSION int, PATH string, FEATURES string, INPUTS string, "
                               "CREATED_AT string, TEST_AUC double").coalesce(1).write.mode("append").parquet(reg)
    return version


def latest_model(spark: SparkSession, source_dir: str, name: str = MODEL_NAME):
    """(version, PipelineModel, frozen input columns) of the highest registered version, or None."""
    reg = registry_path(spark, source_dir)
    if not exists(spark, reg):
        return None
    rows = spark.read.parquet(reg).where(F.col("MODEL_NAME") == name).orderBy(F.desc("VERSION")).limit(1).collect()
    if not rows:
        return None
    r = rows[0]
    return r["VERSION"], PipelineModel.load(r["PATH"]), json.loads(r["INPUTS"])


# ---- evaluation helpers ------------------------------------------------------------------

def split_metrics(scored: DataFrame, model_name: str, by: str = "SPLIT") -> DataFrame:
    store_dir(scored.sparkSession)  # a model scores each row once, to the shared checkpoint folder, for all measures
    scored = scored.select(by, TARGET, "P_EVENT").checkpoint()
    c = metrics.confusion(scored, TARGET, "P_EVENT", [by])
    r = metrics.auc_ks(scored, TARGET, "P_EVENT", [by])
    return c.join(r, by).select(F.lit(model_name).alias("MODEL"), F.col(by).alias("SPLIT"), "ACCURACY", "PRECISION",
                                "RECALL", "F1", "AUC", "GINI", "KS")


def _prepared_splits(spark: SparkSession, source_dir: str) -> tuple[Prepared, DataFrame, DataFrame, list[str]]:
    """The preparation fitted on the training split, and what it gives: the training rows to fit on (with folds and
    cross-fitted encodings), the rows of both splits as the saved preparation gives them, and the input columns.

    Scores are taken from the second table, so scoring an applicant again later gives the same score.
    Both are in the store: every later fit starts from a plain scan, and a later job on the same
    input tables reuses them.  The feature list is written last and marks a complete set.
    """
    base = f"{derived_store(spark, source_dir)}/prepared"
    if not exists(spark, f"{base}/features"):
        train, test = training_frame(spark, source_dir)
        kept = training_features(spark, source_dir)
        prepared = fit_preparation(train.select(KEY, TARGET, *kept))
        prepared.model.write().overwrite().save(f"{base}/model")
        rows = prepared.train_features.select(KEY, TARGET, "FOLD", *prepared.features)
        ordered_rows(rows).write.mode("overwrite").parquet(f"{base}/train")
        both = train.withColumn("SPLIT", F.lit("train")).unionByName(test.withColumn("SPLIT", F.lit("test")))
        (prep.ColumnTransformModel.load(f"{base}/model").transform(both.select(KEY, TARGET, "SPLIT", *kept))
         .select(KEY, TARGET, "SPLIT", *prepared.features).write.mode("overwrite").parquet(f"{base}/applied"))
        spark.createDataFrame([(json.dumps(prepared.features), json.dumps(kept))], "FEATURES string, INPUTS string") \
            .coalesce(1).write.mode("overwrite").parquet(f"{base}/features")
    meta = spark.read.parquet(f"{base}/features").collect()[0]
    train_f = spark.read.parquet(f"{base}/train").persist()
    prepared = Prepared(prep.ColumnTransformModel.load(f"{base}/model"), train_f, json.loads(meta["FEATURES"]), [])
    return prepared, train_f, spark.read.parquet(f"{base}/applied"), json.loads(meta["INPUTS"])


def _fit_and_score(train_f, applied, features, kind, **params):
    model = models.fit_classifier(train_f, TARGET, features, kind, **params)
    return model, models.score_with(model, applied, features).select(KEY, TARGET, "SPLIT", "P_EVENT")


def _single_model(spark: SparkSession, source_dir: str, kind: str, **params) -> DataFrame:
    prepared, train_f, applied, _ = _prepared_splits(spark, source_dir)
    try:
        _, scored = _fit_and_score(train_f, applied, prepared.features, kind, **params)
        return split_metrics(scored, kind).orderBy("SPLIT")
    finally:
        train_f.unpersist()


def decision_tree_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gini tree of depth at most 7 with at least 3 rows per leaf; metrics per split."""
    return _single_model(spark, source_dir, "decision_tree")


def random_forest_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """100 trees of depth at most 7; metrics per split."""
    return _single_model(spark, source_dir, "random_forest")


def _selection(spark: SparkSession, source_dir: str, train_f: DataFrame, features: list[str], ratio: float) -> DataFrame:
    """The forest's importances of the prepared features, made once for the same data."""
    path = f"{derived_store(spark, source_dir)}/selected/{ratio}"
    if not exists(spark, path):
        rows = models.forest_importance_selection(train_f, TARGET, features, ratio=ratio)
        spark.createDataFrame(rows, "FEATURE string, IMPORTANCE double, KEPT boolean").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _selected(spark: SparkSession, source_dir: str, train_f: DataFrame, features: list[str], ratio: float = 0.06) -> list[str]:
    rows = _selection(spark, source_dir, train_f, features, ratio).where("KEPT").orderBy(F.desc("IMPORTANCE"), "FEATURE").collect()
    return [r["FEATURE"] for r in rows] or features


def forest_importance_selection(spark: SparkSession, source_dir: str, ratio: float = 0.06) -> DataFrame:
    prepared, train_f, _, _ = _prepared_splits(spark, source_dir)
    try:
        return _selection(spark, source_dir, train_f, prepared.features, ratio)
    finally:
        train_f.unpersist()


def balanced_forest_top_k(spark: SparkSession, source_dir: str, k: int = 30) -> DataFrame:
    prepared, train_f, _, _ = _prepared_splits(spark, source_dir)
    try:
        rows = models.balanced_forest_top_k(train_f, TARGET, prepared.features, k=k)
    finally:
        train_f.unpersist()
    return spark.createDataFrame(rows, "FEATURE string, IMPORTANCE double, RANK int, KEPT boolean")


def searched_parameters(spark: SparkSession, source_dir: str, train_f: DataFrame, features: list[str], trials: int = 50,
                        time_budget: float = 800.0, patience: int = 10) -> DataFrame:
    """The trials of a seeded search of boosted-tree parameters by held-out AUC on the training split.

    A search that has been made with the same data, features and limits is read from the store.
    """
    name = hashlib.sha1(json.dumps([sorted(features), trials, time_budget, patience]).encode()).hexdigest()[:12]
    path = f"{derived_store(spark, source_dir)}/searches/{name}"
    if not exists(spark, path):
        found = models.halving_search(train_f, TARGET, features, "FOLD", trials, time_budget, patience, SEED)
        rows = [(t.number, t.round, t.auc, json.dumps(t.params, sort_keys=True), i == 0) for i, t in enumerate(found)]
        spark.createDataFrame(rows, "TRIAL int, ROUND int, MEAN_CV_AUC double, PARAMS string, BEST boolean").coalesce(1).write.mode(
            "overwrite").parquet(path)
    return spark.read.parquet(path)


def best_parameters(searched: DataFrame) -> dict:
    """Parameters of the best trial, ready for a fit; defaults when no trial has a result."""
    best = searched.where("BEST").orderBy("TRIAL").first()
    return json.loads(best["PARAMS"]) if best else {}


def hyperparameter_search(spark: SparkSession, source_dir: str, **limits) -> DataFrame:
    """The trials of the boosted-tree search over the selected features; ``limits`` as in searched_parameters."""
    prepared, train_f, _, _ = _prepared_splits(spark, source_dir)
    try:
        return searched_parameters(spark, source_dir, train_f, _selected(spark, source_dir, train_f, prepared.features), **limits)
    finally:
        train_f.unpersist()


def boosted_tree_model(spark: SparkSession, source_dir: str, **limits) -> DataFrame:
    """Boosted trees of depth 7 with a class weight, and their refit with the searched parameters; metrics per split."""
    prepared, train_f, applied, _ = _prepared_splits(spark, source_dir)
    try:
        chosen = _selected(spark, source_dir, train_f, prepared.features)
        _, first = _fit_and_score(train_f, applied, chosen, "gradient_boosting", balanced=True, maxDepth=7)
        best = best_parameters(searched_parameters(spark, source_dir, train_f, chosen, **limits))
        _, tuned = _fit_and_score(train_f, applied, chosen, "gradient_boosting", **best)
        return split_metrics(first, "gradient_boosting").unionByName(split_metrics(tuned, "tuned_boosting")).orderBy("MODEL", "SPLIT")
    finally:
        train_f.unpersist()


def permutation_importance(spark: SparkSession, source_dir: str, repeats: int = 5) -> DataFrame:
    """Mean drop of test average precision when each feature is shuffled, for a boosted-tree model."""
    prepared, train_f, applied, _ = _prepared_splits(spark, source_dir)
    try:
        model = models.fit_classifier(train_f, TARGET, prepared.features, "gradient_boosting", balanced=True)
        return models.permutation_importance(model, applied.where("SPLIT = 'test'"), KEY, TARGET, prepared.features, repeats, SEED)
    finally:
        train_f.unpersist()


def tree_model_training(spark: SparkSession, source_dir: str, ratio: float = 0.06, **limits) -> DataFrame:
    """Hold-out split, column preparation, forest selection, four candidate models, tuned boosted
    trees, split metrics, and a saved, versioned pipeline.  Returns the candidates' test metrics
    and the final model's metrics per split."""
    prepared, train_f, applied, kept = _prepared_splits(spark, source_dir)
    try:
        chosen = _selected(spark, source_dir, train_f, prepared.features, ratio)

        def candidate(kind: str) -> DataFrame:
            _, scored = _fit_and_score(train_f, applied, chosen, kind, **({"balanced": True} if "boosting" in kind else {}))
            return scored.where(F.col("SPLIT") == "test").withColumn("MODEL", F.lit(kind))

        with ThreadPool(4) as pool:  # the fits are independent Spark jobs
            candidates = reduce(DataFrame.unionByName, pool.map(
                candidate, ["decision_tree", "random_forest", "gradient_boosting", "sampled_boosting"], chunksize=1))
        board = split_metrics(candidates, "", "MODEL").select(F.col("SPLIT").alias("MODEL"), F.lit("test").alias("SPLIT"), "ACCURACY", "PRECISION",
                                                              "RECALL", "F1", "AUC", "GINI", "KS")
        best = best_parameters(searched_parameters(spark, source_dir, train_f, chosen, **limits))
        final, scored = _fit_and_score(train_f, applied, chosen, "gradient_boosting", **best)
        final_metrics = split_metrics(scored, "tuned_boosting")
        test_auc = final_metrics.where(F.col("SPLIT") == "test").select("AUC").collect()[0][0]
        pipeline = PipelineModel(stages=[prepared.model,
                                         VectorAssembler(inputCols=chosen, outputCol=models.FEATURES, handleInvalid="keep"),
                                         final])
        version = register_model(spark, source_dir, pipeline, chosen, kept, test_auc=test_auc)
        out = board.unionByName(final_metrics).withColumn("VERSION", F.lit(version))
        path = f"{dataset_store(spark, source_dir)}/metrics/tree_model_v{version}"
        out.coalesce(1).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).orderBy("MODEL", "SPLIT")
    finally:
        train_f.unpersist()


LATEST_VINTAGES = 6


def vintage_metrics(abt: DataFrame, latest: int = LATEST_VINTAGES) -> DataFrame:
    """How well boosted trees that learn from all but the ``latest`` vintages tell events apart in each vintage.

    Screening, preparation and trees see the older vintages alone, so nothing of the newest ones can change the model.
    """
    vintages = sorted(r[0] for r in abt.select("SAFRA").distinct().collect())
    if len(vintages) <= latest:
        raise ValueError(f"{len(vintages)} vintages are too few to hold out the latest {latest}")
    first = vintages[-latest]
    train = abt.where(F.col("SAFRA") < first).drop("SAFRA")
    prepared = fit_preparation(train.select(KEY, TARGET, *screen_features(train)))
    rows = ordered_rows(prepared.train_features.select(KEY, TARGET, *prepared.features)).persist()
    try:
        model = models.fit_classifier(rows, TARGET, prepared.features, "gradient_boosting", balanced=True, maxDepth=7, minInstancesPerNode=3)
    finally:
        rows.unpersist()
    scored = models.score_with(model, prepared.model.transform(abt), prepared.features).select("SAFRA", TARGET, "P_EVENT").checkpoint()
    volume = scored.groupBy("SAFRA").agg(F.count(F.lit(1)).alias("VOLUME"), F.avg(TARGET).alias("EVENT_RATE"))
    period = F.when(F.col("SAFRA") >= first, "out_of_time").otherwise("train")
    return volume.join(metrics.auc_ks(scored, TARGET, "P_EVENT", ["SAFRA"]), "SAFRA").select(
        "SAFRA", period.alias("PERIOD"), "VOLUME", "EVENT_RATE", "AUC", "GINI", "KS").orderBy("SAFRA")


def out_of_time_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure a model of the older application vintages on the newest ones."""
    from riskbook.plans.abt import load_abt
    return vintage_metrics(load_abt(spark, source_dir, "train"))


def train_default_model(spark: SparkSession, source_dir: str) -> int:
    """Fit the preparation and class-weighted boosted trees with default settings and register
    them: the model scoring jobs use when none has been trained yet."""
    prepared, train_f, applied, kept = _prepared_splits(spark, source_dir)
    try:
        final, scored = _fit_and_score(train_f, applied, prepared.features, "gradient_boosting", balanced=True)
        test_auc = split_metrics(scored.where(F.col("SPLIT") == "test"), "gradient_boosting").select("AUC").collect()[0][0]
        pipeline = PipelineModel(stages=[prepared.model,
                                         VectorAssembler(inputCols=prepared.features, outputCol=models.FEATURES,
                                                         handleInvalid="keep"),
                                         final])
        return register_model(spark, source_dir, pipeline, prepared.features, kept, test_auc=test_auc)
    finally:
        train_f.unpersist()


def ensure_model(spark: SparkSession, source_dir: str, name: str = MODEL_NAME):
    """The latest registered model of that name, training one when none exists."""
    if latest_model(spark, source_dir, name) is None:
        (scorecard_training if name == SCORECARD_NAME else train_default_model)(spark, source_dir)
    return latest_model(spark, source_dir, name)


# ---- logistic scorecard ------------------------------------------------------------------------

SCORECARD_FIT_FEATURES = ("EXT_SOURCE_2", "EXT_SOURCE_3", "AGE_YEARS", "CREDIT_INCOME")
REFIT_FEATURES = ("CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH",
                  "DAYS_REGISTRATION", "DAYS_LAST_PHONE_CHANGE", "EXT_SOURCE_2", "EXT_SOURCE_3", "REGION_RATING_CLIENT")


def logistic_scorecard_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir).where(
        F.col("EXT_SOURCE_2").isNotNull() & F.col("EXT_SOURCE_3").isNotNull() & F.col("AMT_INCOME_TOTAL").isNotNull()
        & (F.col("AMT_INCOME_TOTAL") > 0))
    data = app.select(TARGET, "EXT_SOURCE_2", "EXT_SOURCE_3", (-F.col("DAYS_BIRTH") / 365.25).alias("AGE_YEARS"),
                      (F.col("AMT_CREDIT") / F.col("AMT_INCOME_TOTAL")).alias("CREDIT_INCOME"))
    return models.logistic_terms(data, TARGET, SCORECARD_FIT_FEATURES)


def significance_refit(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir).dropna(subset=list(REFIT_FEATURES))
    return models.significance_refit(app, TARGET, REFIT_FEATURES, p_max=0.05, k=23)


# Fixed scorecard of the scoring example: intercept and coefficients of the two external scores.
LOGIT_INTERCEPT = -0.5
LOGIT_COEFFICIENTS = {"EXT_SOURCE_2": -3.0, "EXT_SOURCE_3": -2.0}


def logit_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    app = applicants(spark, source_dir).where(F.col("EXT_SOURCE_2").isNotNull() & F.col("EXT_SOURCE_3").isNotNull())
    return models.logit_score(app, LOGIT_INTERCEPT, LOGIT_COEFFICIENTS).select(KEY, TARGET, "Score_1", "Score_0")


def model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluation report of a logistic model on applicant data, as one long table
    (SECTION, SPLIT, NAME, VALUE): base rate, importances, confusion measures, AUC, Gini, KS,
    ROC and precision-recall points and the event rate per score decile."""
    app = applicants(spark, source_dir).where(F.col("EXT_SOURCE_2").isNotNull() & F.col("EXT_SOURCE_3").isNotNull())
    split = sampling.holdout_split(app.select(KEY), KEY, 0.3, SEED)
    data = app.join(split, KEY).select(KEY, TARGET, "SPLIT", "EXT_SOURCE_2", "EXT_SOURCE_3")
    feats = ["EXT_SOURCE_2", "EXT_SOURCE_3"]
    terms = models.logistic_terms(data.where(F.col("SPLIT") == "train"), TARGET, feats).collect()
    beta = {r["FEATURE"]: r["BETA"] for r in terms}
    scored = models.logit_score(data, beta["const"], {f: beta[f] for f in feats}, digits=6).withColumnRenamed("Score_1", "P_EVENT")
    sections = [
        data.groupBy("SPLIT").agg(F.avg(TARGET).alias("VALUE")).select(F.lit("base_rate").alias("SECTION"), "SPLIT",
                                                                       F.lit("event_rate").alias("NAME"), "VALUE"),
        spark.createDataFrame([("importance", "train", f, abs(beta[f])) for f in feats], "SECTION string, SPLIT string, NAME string, VALUE double"),
    ]
    sm = split_metrics(scored, "logit")
    for m in ("ACCURACY", "PRECISION", "RECALL", "F1", "AUC", "GINI", "KS"):
        sections.append(sm.select(F.lit("metrics").alias("SECTION"), "SPLIT", F.lit(m).alias("NAME"), F.col(m).alias("VALUE")))
    roc = metrics.roc_points(scored, TARGET, "P_EVENT", ["SPLIT"])
    sections.append(roc.select(F.lit("roc_tpr").alias("SECTION"), "SPLIT", F.col("THRESHOLD").cast("string").alias("NAME"), F.col("TPR").alias("VALUE")))
    sections.append(roc.select(F.lit("roc_fpr").alias("SECTION"), "SPLIT", F.col("THRESHOLD").cast("string").alias("NAME"), F.col("FPR").alias("VALUE")))
    pr = metrics.pr_points(scored, TARGET, "P_EVENT", ["SPLIT"])
    sections.append(pr.select(F.lit("precision").alias("SECTION"), "SPLIT", F.col("THRESHOLD").cast("string").alias("NAME"), F.col("PRECISION").alias("VALUE")))
    g = metrics.gains(scored, TARGET, "P_EVENT", ["SPLIT"])
    sections.append(g.select(F.lit("decile_event_rate").alias("SECTION"), "SPLIT", F.col("BAND").cast("string").alias("NAME"), F.col("EVENT_RATE").alias("VALUE")))
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


def fit_scorecard(train: DataFrame, top_k: int = 30, p_max: float = 0.05, k: int = 23
                  ) -> tuple[prep.ColumnTransformModel, list[tuple], list[str]]:
    """Select numbers (balanced forest), impute, test log-odds linearity, tree-bin the columns that fail it,
    one-hot encode dropping the first level, fit, prune by significance and refit.

    Strings with many levels are target-encoded instead, so the number of terms doesn't grow with the levels.

    Returns the whole scorecard as one model that adds ``probability``, its terms (name, coefficient,
    p-value, Wald statistic) and its input columns.
    """
    numeric = [c for c in numeric_columns(train) if c not in NOT_FEATURES]
    strings = [c for c in string_columns(train) if c not in NOT_FEATURES]
    fill = prep.fit_mean_imputer(train, numeric).then(prep.fit_mode_imputer(train, strings))
    filled = fill.transform(train).persist()
    try:
        ranked = models.balanced_forest_top_k(filled, TARGET, numeric, k=top_k)
        chosen = [f for f, _, _, keep in ranked if keep]
        lin = {r["FEATURE"]: r["DECISION"] for r in woe.logodds_linearity(filled, TARGET, chosen, clip=True).collect()}
        to_bin = [c for c in chosen if lin.get(c) == "bin"]
        bounds: dict[str, list[float]] = {c: [] for c in to_bin}
        for r in tree_bins_of(filled, to_bin, TARGET, n_leaves=4).where("UPPER_BOUND < double('Infinity')").collect() if to_bin else []:
            bounds[r["FEATURE"]].append(r["UPPER_BOUND"])
        levels = filled.agg(*[F.count_distinct(F.col(quote_ident(c))).alias(c) for c in strings]).first().asDict() if strings else {}
        many = [c for c in strings if levels[c] >= LOW_CARDINALITY]
        few = [c for c in strings if c not in many]
        steps = [{"op": "bins", "col": c, "inner": sorted(bounds[c]), "out": f"TFT_{c}"} for c in to_bin]
        cats = [f"TFT_{c}" for c in to_bin] + few
        steps += [{"op": "cast", "col": c, "type": "string", "out": f"{c}__s"} for c in cats]
        binner = prep.steps_model(steps).then(prep.fit_smoothed_target_encoders(filled, {c: f"{c}_TE" for c in many}, TARGET))
        binned = binner.transform(filled)
        onehot = prep.fit_one_hot(binned, [f"{c}__s" for c in cats], drop_first=True, plain_names=True)
        encoded = onehot.transform(binned)
        if many:  # no row of the fit is encoded with its own label
            encoded = encoded.drop(*[f"{c}_TE" for c in many]).join(sampling.stratified_folds(filled, KEY, TARGET, 5, SEED), KEY)
            for c in many:
                encoded = prep.crossfit_target_encoding(encoded, c, TARGET, "FOLD", f"{c}_TE")
        dummies = [name for s in onehot.get_steps() for name in prep.level_names(s)]
        continuous = [c for c in chosen if c not in to_bin] + [f"{c}_TE" for c in many]
        # The fits go over these rows many times, so only the candidate terms are kept, in few parts.
        encoded = encoded.select(TARGET, *continuous, *dummies).repartition(1 + filled.count() // models.FIT_ROWS).persist()
        # A level with hardly any row of one class separates the data and leaves the fit without usable standard errors.
        rows = encoded.agg(*[F.sum(F.col(d) * (F.col(TARGET) == y).cast("int")).alias(f"{d}_{y}") for d in dummies for y in (0, 1)]).first() if dummies else {}
        dummies = [d for d in dummies if min(rows[f"{d}_0"], rows[f"{d}_1"]) >= LEVEL_ROWS]
        terms = models.significance_refit(encoded, TARGET, continuous + dummies, p_max=p_max, k=k, at_least=1).collect()
        encoded.unpersist()
    finally:
        filled.unpersist()
    terms = [(r["FEATURE"], r["BETA"], r["P_VALUE"], r["WALD"]) for r in terms]
    weights = {name: beta for name, beta, _, _ in terms}
    logit = prep.steps_model([{"op": "logit", "intercept": weights.pop("const", 0.0), "weights": weights, "out": "probability"}])
    inputs = chosen + strings
    fill = prep.steps_model([s for s in fill.get_steps() if s["col"] in inputs])
    return fill.then(binner).then(onehot).then(logit), terms, inputs


def scorecard_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the scorecard on the screened columns of the training split, measure it on both splits and register it.

    Returns its terms with the AUC of each split.
    """
    train, test = training_frame(spark, source_dir)
    kept = set(training_features(spark, source_dir))
    model, terms, inputs = fit_scorecard(train.select(KEY, TARGET, *[c for c in train.columns if c in kept]))
    both = train.withColumn("SPLIT", F.lit("train")).unionByName(test.withColumn("SPLIT", F.lit("test")))
    scored = model.transform(both.select(KEY, TARGET, "SPLIT", *inputs)).select(
        KEY, TARGET, "SPLIT", vector_to_array("probability")[1].alias("P_EVENT"))
    measured = split_metrics(scored, "scorecard")
    auc = {r["SPLIT"]: r["AUC"] for r in measured.collect()}
    version = register_model(spark, source_dir, PipelineModel(stages=[model]), [name for name, *_ in terms], inputs,
                             SCORECARD_NAME, auc.get("test"))
    path = f"{dataset_store(spark, source_dir)}/metrics/{SCORECARD_NAME}_v{version}"
    rows = spark.createDataFrame(terms, "FEATURE string, BETA double, P_VALUE double, WALD double")
    rows = rows.withColumns({f"AUC_{s.upper()}": F.lit(auc.get(s)).cast("double") for s in ("train", "test")})
    rows.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy(F.desc("WALD"), "FEATURE")


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------

LOGIT_SCORING_SQL = """
SELECT SK_ID_CURR, TARGET,
       round(CAST(1 / (1 + exp(-(-0.5 - 3.0 * EXT_SOURCE_2 - 2.0 * EXT_SOURCE_3))) AS DECIMAL(38, 12)), 4)::DOUBLE AS Score_1,
       1 - round(CAST(1 / (1 + exp(-(-0.5 - 3.0 * EXT_SOURCE_2 - 2.0 * EXT_SOURCE_3))) AS DECIMAL(38, 12)), 4)::DOUBLE AS Score_0
FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL AND EXT_SOURCE_3 IS NOT NULL"""
