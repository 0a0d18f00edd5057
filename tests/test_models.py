"""Logistic fits against a NumPy Newton solver, and tree models on planted signal."""

import math
import random

import numpy as np
import pytest

from riskbook.operators import metrics, models
from riskbook.operators.sampling import hash_rank


def _planted(spark, n=3000, seed=9):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b, noise = rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 1)
        p = 1 / (1 + math.exp(-(-1.0 + 1.2 * a - 0.8 * b)))
        rows.append((i, a, b, noise, int(rnd.random() < p)))
    return rows, spark.createDataFrame(rows, "id long, a double, b double, noise double, y int")


def test_logistic_terms_match_newton(spark):
    rows, df = _planted(spark)
    terms = {r["FEATURE"]: r for r in models.logistic_terms(df, "y", ["a", "b"]).collect()}
    x = np.array([[1.0, r[1], r[2]] for r in rows])
    y = np.array([r[4] for r in rows], dtype=float)
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        h = x.T @ (x * (p * (1 - p))[:, None])
        beta = beta + np.linalg.solve(h, x.T @ (y - p))
    se = np.sqrt(np.diag(np.linalg.inv(h)))
    for name, b, s in zip(["const", "a", "b"], beta, se):
        assert math.isclose(terms[name]["BETA"], b, rel_tol=1e-5)
        assert math.isclose(terms[name]["WALD"], (b / s) ** 2, rel_tol=1e-4)


def test_columns_that_together_separate_a_few_rows_leave_the_other_terms_alone(spark):
    rows, _ = _planted(spark)
    # "c" and "d" differ in eight rows only, which are all without the event.
    few = [r[0] for r in rows if not r[4]][:8]
    df = spark.createDataFrame([(r[1], int(r[0] % 3 == 0), int((r[0] % 3 == 0) or r[0] in few), r[4]) for r in rows], "a double, c int, d int, y int")
    terms = {r["FEATURE"]: r for r in models.logistic_terms(df, "y", ["a", "c", "d"]).collect()}
    kept = {r["FEATURE"]: r for r in models.logistic_terms(df.where("c = d"), "y", ["a", "c"]).collect()}
    assert math.isclose(terms["a"]["BETA"], kept["a"]["BETA"], rel_tol=1e-6) and math.isclose(terms["a"]["WALD"], kept["a"]["WALD"], rel_tol=1e-4)
    assert min(terms["c"]["P_VALUE"], terms["d"]["P_VALUE"]) > 0.9


def test_separated_classes_have_no_standard_errors(spark):
    df = spark.range(100).selectExpr("CAST(id AS DOUBLE) AS x", "CAST(id >= 50 AS INT) AS y")
    with pytest.raises(ValueError):
        models.logistic_terms(df, "y", ["x"])


def test_collinear_column_is_left_out(spark):
    _, df = _planted(spark, 500)
    df = df.selectExpr("*", "2 * a AS a2")
    assert models.independent_columns(df, ["a", "a2", "b"]) == ["a", "b"]


def test_boosted_trees_recover_planted_signal(spark):
    _, df = _planted(spark)
    model = models.fit_classifier(df, "y", ["a", "b", "noise"], "gradient_boosting", maxDepth=3, maxIter=20, balanced=True)
    scored = models.score_with(model, df, ["a", "b", "noise"])
    assert metrics.auc_ks(scored, "y", "P_EVENT").collect()[0]["AUC"] > 0.75
    imp = dict(models.importances(model, ["a", "b", "noise"]))
    assert imp["a"] > imp["noise"] and imp["b"] > imp["noise"]


def test_a_constant_column_is_dropped_whatever_its_size(spark):
    df = spark.range(1000).selectExpr("123456.789 AS c", "1e6D + rand(1) AS x", "CAST(id % 7 AS DOUBLE) AS y", "3 * (1e6D + rand(1)) - 2 AS z")
    assert models.independent_columns(df, ["c", "x", "y", "z"]) == ["x", "y"]


def test_the_search_sends_the_best_trials_on_to_all_folds(spark):
    _, df = _planted(spark, 600)
    found = models.halving_search(df.withColumn("FOLD", df.id % 3), "y", ["a", "b", "noise"], "FOLD", trials=8,
                                  space=models.SearchSpace(trees=(2, 4), depth=(1, 3), leaf=(5, 20)))
    assert [t.round for t in found] == [2, 1] + [0] * 6 and found[0].auc > 0.6


def test_trees_scored_one_by_one_give_the_score_of_the_model(spark):
    _, df = _planted(spark, 800)
    features = ["a", "b", "noise"]
    model = models.fit_classifier(df, "y", features, "gradient_boosting", maxDepth=4, maxIter=5)
    rows = models.score_with(model, df, features).collect()
    trees = models.BoostedTrees(model)
    got = trees.probability(trees.scores(np.array([[r[f] for f in features] for r in rows]), range(5)))
    assert np.allclose(got, [r["P_EVENT"] for r in rows], atol=1e-12)


def test_permuting_a_feature_costs_what_it_is_worth(spark):
    _, df = _planted(spark, 1500)
    df = df.selectExpr("*", "0D AS constant")
    features = ["a", "constant", "b"]
    model = models.fit_classifier(df, "y", features, "gradient_boosting", maxDepth=2, maxIter=4)
    found = models.permutation_importance(model, df, "id", "y", features, repeats=2).collect()
    assert [r["FEATURE"] for r in found] == ["a", "b", "constant"]
    scored = models.score_with(model, df, features)
    whole = metrics.probability_report(scored, "y", "P_EVENT").first()["AVG_PRECISION"]
    assert all(math.isclose(r["BASELINE_AVG_PRECISION"], whole) for r in found)
    assert found[0]["MEAN_DROP"] > found[1]["MEAN_DROP"] > 0.02 and found[2]["MEAN_DROP"] == 0

    # The same permutations, with every row scored by the whole model.
    drops = []
    for rep in range(2):
        own = hash_rank(df, "id", 0).drop("a")
        other = hash_rank(df, "id", 42 + rep + 1).select("_rank", "a")
        again = models.score_with(model, own.join(other, "_rank"), features)
        drops.append(whole - metrics.probability_report(again, "y", "P_EVENT").first()["AVG_PRECISION"])
    assert math.isclose(found[0]["MEAN_DROP"], sum(drops) / 2, abs_tol=1e-9)


def test_refit_keeps_significant_terms_and_at_most_the_strongest(spark):
    _, df = _planted(spark)
    for limit, kept in ((23, ["a", "b"]), (1, ["a"])):
        got = models.significance_refit(df, "y", ["noise", "b", "a"], p_max=1e-6, k=limit).collect()
        want = models.logistic_terms(df, "y", kept).collect()
        assert [r["FEATURE"] for r in got] == [r["FEATURE"] for r in want] and set(kept) < {r["FEATURE"] for r in got}
        assert np.allclose([r["BETA"] for r in got], [r["BETA"] for r in want])
    with pytest.raises(ValueError):
        models.significance_refit(df, "y", ["noise"], p_max=1e-6)
