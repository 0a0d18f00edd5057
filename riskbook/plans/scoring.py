"""Batch scoring: apply the latest saved pipeline to the scoring ABT and write the scores
partitioned by scoring date.  One scan, one projection and one write; no shuffle."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.plans.abt import load_abt, with_columns
from riskbook.plans.modelling import MODEL_NAME, SCORECARD_NAME, ensure_model
from riskbook.functions.columns import round_half_up
from riskbook.operators.prep import ColumnTransformModel, level_names, steps_model
from riskbook.session import dataset_store
from riskbook.sources.store import as_date, write_scores

KEY = "SK_ID_CURR"


def scores_path(spark: SparkSession, source_dir: str, model_name: str = MODEL_NAME) -> str:
    return f"{dataset_store(spark, source_dir)}/scores/{model_name}"


def check_inputs(df: DataFrame, inputs: list[str]) -> None:
    missing = [c for c in inputs if c not in df.columns]
    if missing:
        raise ValueError(f"frozen feature columns missing from the scoring table: {missing}")


def score_frame(pipeline, inputs: list[str], df: DataFrame, run_date: dt.date) -> DataFrame:
    """(SK_ID_CURR, SCORE, DATA_SCORE): P(TARGET = 1) from the saved pipeline.

    The input columns frozen at fit time must all be present; extra columns are ignored.
    """
    check_inputs(df, inputs)
    scored = pipeline.transform(df.select(KEY, *inputs))
    return scored.select(KEY, vector_to_array(F.col("probability"))[1].alias("SCORE"),
                         F.lit(run_date).cast("date").alias("DATA_SCORE"))


def batch_scoring(spark: SparkSession, source_dir: str, run_date=None, model_name: str = MODEL_NAME) -> DataFrame:
    """Score every applicant of the scoring ABT with the highest version of a model (the tree model or the
    scorecard); a rerun for the same date replaces only that date's partition."""
    run_date = as_date(run_date)
    _, pipeline, inputs = ensure_model(spark, source_dir, model_name)
    abt = with_columns(spark, source_dir, load_abt(spark, source_dir, "test"), inputs)
    out = scores_path(spark, source_dir, model_name)
    write_scores(score_frame(pipeline, inputs, abt, run_date), out)
    return spark.read.parquet(out).where(F.col("DATA_SCORE") == F.lit(run_date)).select(KEY, "SCORE", "DATA_SCORE")


def scorecard_scoring(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    """(SK_ID_CURR, SCORE_1, SCORE_0, DATA_SCORE) of every new applicant by the latest scorecard, to 4 decimals.

    The scores are written by date; a rerun replaces only its own date.
    """
    run_date = as_date(run_date)
    _, pipeline, inputs = ensure_model(spark, source_dir, SCORECARD_NAME)
    abt = with_columns(spark, source_dir, load_abt(spark, source_dir, "test"), inputs)
    event = round_half_up("SCORE", 4, snap=12)
    scores = score_frame(pipeline, inputs, abt, run_date).select(KEY, event.alias("SCORE_1"), F.round(1 - event, 4).alias("SCORE_0"), "DATA_SCORE")
    out = f"{scores_path(spark, source_dir, SCORECARD_NAME)}_rounded"
    write_scores(scores, out)
    return spark.read.parquet(out).where(F.col("DATA_SCORE") == F.lit(run_date)).select(KEY, "SCORE_1", "SCORE_0", "DATA_SCORE")


def feature_parts(scorecard: ColumnTransformModel, df: DataFrame) -> tuple[DataFrame, list[str]]:
    """(SK_ID_CURR, PARTS) and the features of a scorecard: for each feature, the sum of coefficient times term over its terms.

    A term belongs to the input column that it was made from, by way of bins and levels.
    """
    *steps, logit = scorecard.get_steps()
    made_from: dict[str, str] = {}
    for step in steps:
        if step["op"] != "drop":
            source = made_from.get(step["col"], step["col"])
            made_from |= {name: source for name in (level_names(step) if step["op"] == "onehot" else [step.get("out", step["col"])])}
    terms: dict[str, list[str]] = {}
    for term in logit["weights"]:
        terms.setdefault(made_from.get(term, term), []).append(term)
    features = sorted(terms)
    parts = [sum((F.lit(logit["weights"][t]) * F.col(f"`{t}`") for t in terms[f]), F.lit(0.0)) for f in features]
    return steps_model(steps, scorecard.encodings).transform(df).select(KEY, F.array(*parts).alias("PARTS")), features


def score_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each feature of the latest scorecard raises or lowers every new applicant's risk, strongest reason first.

    A contribution is the applicant's part of the log-odds less the training applicants' mean part.
    """
    _, pipeline, inputs = ensure_model(spark, source_dir, SCORECARD_NAME)
    parts = []
    for which in ("train", "test"):
        abt = with_columns(spark, source_dir, load_abt(spark, source_dir, which), inputs)
        check_inputs(abt, inputs)
        rows, features = feature_parts(pipeline.stages[0], abt.select(KEY, *inputs))
        parts.append(rows)
    usual = parts[0].agg(*[F.avg(F.col("PARTS")[i]).alias(f"m{i}") for i in range(len(features))]).first()
    reasons = F.array(*[F.struct((F.lit(usual[i]) - F.col("PARTS")[i]).alias("less"), F.lit(f).alias("FEATURE")) for i, f in enumerate(features)])
    return parts[1].select(KEY, F.posexplode(F.array_sort(reasons)).alias("place", "reason")).select(
        KEY, "reason.FEATURE", (-F.col("reason.less")).alias("CONTRIBUTION"), (F.col("place") + 1).cast("int").alias("REASON"))
