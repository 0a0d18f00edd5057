"""Scoring covers the applicants that are there, whatever was scored before."""

import math
import os
import shutil

import pytest

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskbook.operators import models
from riskbook.plans import modelling, scoring
from riskbook.sources.tables import CREDIT_TABLES
from riskbook.streaming.scoring import stream_application_scoring


@pytest.fixture
def data(spark, sf001, tmp_path):
    for name in CREDIT_TABLES:
        if name != "application_test":
            shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_new_applicants_and_new_dates_are_scored(spark, sf001, data):
    applicants = spark.read.parquet(f"{sf001}/application_test.parquet")
    table = f"{data}/application_test.parquet"
    applicants.where("SK_ID_CURR % 2 = 0").write.parquet(table)
    first = scoring.batch_scoring(spark, data, "2024-01-01")
    assert first.count() == stream_application_scoring(spark, data, "2024-01-01").count() == applicants.where("SK_ID_CURR % 2 = 0").count()

    applicants.where("SK_ID_CURR % 2 <> 0").write.mode("append").parquet(table)
    batch = {r.SK_ID_CURR: r.SCORE for r in scoring.batch_scoring(spark, data, "2024-01-02").collect()}
    stream = {r.SK_ID_CURR: r.SCORE for r in stream_application_scoring(spark, data, "2024-01-02").collect()}
    assert batch == stream and set(batch) == {r[0] for r in applicants.select("SK_ID_CURR").collect()}


def test_training_rows_scored_again_get_their_training_scores(spark, sf001):
    prepared, train, applied, inputs = modelling._prepared_splits(spark, sf001)
    model, scored = modelling._fit_and_score(train, applied, prepared.features, "decision_tree")
    first = {r.SK_ID_CURR: r.P_EVENT for r in scored.where("SPLIT = 'train'").collect()}
    assembler = modelling.VectorAssembler(inputCols=prepared.features, outputCol=modelling.models.FEATURES, handleInvalid="keep")
    pipeline = PipelineModel(stages=[prepared.model, assembler, model])
    raw, _ = modelling.training_frame(spark, sf001)
    again = {r.SK_ID_CURR: r.SCORE for r in scoring.score_frame(pipeline, inputs, raw, None).collect()}
    assert again == first


def test_new_applicants_are_scored_with_a_registered_scorecard(spark, tmp_path):
    # Made-up applicants whose default depends on one number and one category.
    rows = spark.range(4000).select(
        F.col("id").alias("SK_ID_CURR"), F.when(F.col("id") % 50 > 0, F.randn(1)).alias("debt"), F.randn(2).alias("noise"),
        F.element_at(F.array(F.lit("own"), F.lit("re`nt.ed"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("home"))
    risk = F.coalesce("debt", F.lit(0.0)) * 1.5 + F.when(F.col("home") == "own", -1.0).otherwise(0.5)
    train = rows.withColumn("TARGET", (F.rand(3) < 1 / (1 + F.exp(-risk))).cast("int"))
    model, terms, inputs = modelling.fit_scorecard(train, top_k=2)
    version = modelling.register_model(spark, str(tmp_path), PipelineModel(stages=[model]), [t[0] for t in terms], inputs,
                                       modelling.SCORECARD_NAME)
    found, pipeline, inputs = modelling.latest_model(spark, str(tmp_path), modelling.SCORECARD_NAME)
    assert found == version == 1 and modelling.latest_model(spark, str(tmp_path)) is None
    new = spark.createDataFrame([(1, 2.0, 0.0, "own"), (2, -2.0, 0.0, "own"), (3, 2.0, 0.0, "re`nt.ed"), (4, None, None, "new")],
                                "SK_ID_CURR long, debt double, noise double, home string")
    scores = {r.SK_ID_CURR: r.SCORE for r in scoring.score_frame(pipeline, inputs, new, None).collect()}
    assert scores[2] < 0.2 and scores[2] < scores[1] < scores[3] and scores[3] > 0.8 and 0 < scores[4] < 1

    parts, features = scoring.feature_parts(pipeline.stages[0], new)
    log_odds = {i: math.log(p / (1 - p)) for i, p in scores.items()}
    total = {r.SK_ID_CURR: sum(r.PARTS) for r in parts.collect()}
    assert set(features) <= {"debt", "noise", "home"}
    assert all(total[i] - total[1] == pytest.approx(log_odds[i] - log_odds[1]) for i in total)


def test_scorecard_fit_goes_over_few_parts_of_the_candidate_terms(spark, monkeypatch):
    rows = [(i, int(i * 7919 % 101 < 30 + 30 * (i % 2)), float(i % 2), float(i % 7), f"level {i % 30}") for i in range(600)]
    train = spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, debt double, noise double, home string")
    seen, fit = [], models.significance_refit

    def spy(df, label, terms, **limits):
        seen.append((set(df.columns) == {label, *terms}, df.rdd.getNumPartitions()))
        return fit(df, label, terms, **limits)

    monkeypatch.setattr(models, "significance_refit", spy)
    modelling.fit_scorecard(train, top_k=2)
    assert seen == [(True, 1)]
