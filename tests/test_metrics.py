"""Evaluation measures on the hand-worked case and against brute force."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from riskbook.operators import metrics

CASE = [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)]


def test_rank_measures_on_the_worked_case(spark):
    df = spark.createDataFrame(CASE, "s double, y int")
    r = metrics.auc_ks(df, "y", "s").collect()[0]
    assert math.isclose(r["AUC"], 0.875) and math.isclose(r["GINI"], 0.75) and math.isclose(r["KS"], 0.5)
    p = metrics.probability_report(df, "y", "s").collect()[0]
    assert math.isclose(p["AVG_PRECISION"], 5 / 6) and math.isclose(p["BRIER"], 0.13)


def test_one_class_gives_null(spark):
    df = spark.createDataFrame([(0.2, 0), (0.4, 0)], "s double, y int")
    r = metrics.auc_ks(df, "y", "s").collect()[0]
    assert r["AUC"] is None and r["KS"] is None


def test_auc_matches_pair_counting_and_is_order_free(spark):
    rnd = random.Random(4)
    rows = [(round(rnd.random(), 1), int(rnd.random() < 0.3), g) for g in ("a", "b") for _ in range(300)]
    df = spark.createDataFrame(rows, "s double, y int, g string")
    got = {r["g"]: r["AUC"] for r in metrics.auc_ks(df.repartition(5), "y", "s", ["g"]).collect()}
    for g in ("a", "b"):
        pos = [s for s, y, gg in rows if gg == g and y == 1]
        neg = [s for s, y, gg in rows if gg == g and y == 0]
        want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert math.isclose(got[g], want)


def test_normalized_gini_of_a_perfect_order_is_one(spark):
    df = spark.createDataFrame([(float(i), int(i > 5)) for i in range(10)], "s double, y int")
    assert math.isclose(metrics.normalized_gini(df, "y", "s").collect()[0]["NORMALIZED_GINI"], 1.0)


def test_gains_bands_keep_ties_together(spark):
    df = spark.createDataFrame([(s, int(s > 0.5)) for s in [0.1] * 5 + [0.9] * 5], "s double, y int")
    g = metrics.gains(df, "y", "s").collect()
    assert sorted(r["VOLUME"] for r in g) == [5, 5]
    assert np.isclose(sum(r["BAD_SHARE"] for r in g), 1.0)


def test_probability_report_and_normalized_gini_match_row_by_row_sums(spark):
    rnd = random.Random(7)
    rows = [(round(rnd.random(), 1), int(rnd.random() < 0.4), g) for g in ("a", "b") for _ in range(200)]
    df = spark.createDataFrame(rows + [(None, 1, "a"), (0.0, 0, "b"), (1.0, 1, "b")], "s double, y int, g string")
    report = {r["g"]: r for r in metrics.probability_report(df, "y", "s", ["g"]).collect()}
    ginis = {r["g"]: r["NORMALIZED_GINI"] for r in metrics.normalized_gini(df, "y", "s", ["g"]).collect()}
    for g in ("a", "b"):
        own = [(r["s"], r["y"]) for r in df.collect() if r["g"] == g and r["s"] is not None]
        s, y = np.array(own).T
        q = np.clip(s, 1e-15, 1 - 1e-15)
        assert math.isclose(report[g]["BRIER"], ((s - y) ** 2).mean())
        assert math.isclose(report[g]["LOG_LOSS"], -(y * np.log(q) + (1 - y) * np.log(1 - q)).mean())
        assert math.isclose(report[g]["AUC"], metrics.auc_ks(df.where(df.g == g), "y", "s").first()["AUC"])

        def area(order):
            means = {v: y[order == v].mean() for v in order}  # tied rows share their mean
            ranked = np.array([means[v] for v in sorted(order, reverse=True)])
            return (ranked.cumsum() / y.sum() - np.arange(1, len(y) + 1) / len(y)).sum() / len(y)

        assert math.isclose(ginis[g], area(s) / area(y))


def test_a_model_scores_each_row_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(i):
        calls.add(1)
        return None if i % 10 == 0 else i / 100

    df = spark.range(100).select((F.col("id") % 2).alias("y"), score("id").alias("p"))
    assert metrics.auc_ks(df, "y", "p").first()["N_ROWS"] == 90
    assert calls.value == 100
