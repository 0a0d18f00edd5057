"""Model fitting on Spark MLlib: logistic regression with Wald statistics, tree models,
importance-based selection, permutation importance and a seeded parameter search.

Features travel as named double columns together with the id and the label; a
``VectorAssembler`` packs them just before a fit.  Only model-sized results (coefficients,
importances, per-trial metrics) reach the driver.
"""

from __future__ import annotations

import math
import random
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.functions.columns import round_half_up
from riskbook.operators import metrics
from riskbook.operators.sampling import hash_rank
from riskbook.session import store_dir

FEATURES = "_features"


def assemble(df: DataFrame, features: Sequence[str], out: str = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def event_probability(predictions: DataFrame, out: str = "P_EVENT") -> DataFrame:
    return predictions.withColumn(out, vector_to_array(F.col("probability"))[1])


# ---- logistic regression -------------------------------------------------------------------

def independent_columns(df: DataFrame, columns: Sequence[str], tol: float = 1e-8) -> list[str]:
    """Columns in order, skipping any that is constant or a linear combination of earlier ones
    (with the intercept).  Variances and correlations come from two MLlib passes; the rank test runs
    on the driver on that columns x columns matrix."""
    from pyspark.ml.stat import Summarizer

    from riskbook.operators.selection import dense_correlations
    columns = list(columns)
    if not columns:
        return []
    facts = assemble(df, columns).select(Summarizer.metrics("mean", "variance").summary(F.col(FEATURES)).alias("s")).first()["s"]
    varies = facts["variance"].toArray() > 1e-18 * facts["mean"].toArray() ** 2
    corr = dense_correlations(df, columns) if len(columns) > 1 else np.eye(1)
    kept: list[int] = []
    for i in np.flatnonzero(varies):
        if kept:
            own = corr[kept, i]
            coef = np.linalg.lstsq(corr[np.ix_(kept, kept)], own, rcond=None)[0]
            if 1 - own @ coef <= tol:
                continue
        kept.append(int(i))
    return [columns[i] for i in kept]


#: Rows that a task of a logistic fit gets; each task sends one matrix to the driver.
FIT_ROWS = 50_000
#: A logistic fit ends when a step's squared length, in standard errors, is below this.
LAST_STEP = 1e-10


def _logistic_sums(data: DataFrame, beta: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Negative log-likelihood, gradient and information matrix at ``beta`` (intercept last) for standardised columns."""
    k = len(beta)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss, gradient, information = 0.0, np.zeros(k), np.zeros((k, k))
        for rows in batches:
            if len(rows):
                x = np.column_stack([(np.stack(rows["x"]) - mean) / scale, np.ones(len(rows))])
                y, z = rows["y"].to_numpy(), x @ beta
                p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
                loss += float((np.logaddexp(0, z) - y * z).sum())
                gradient += x.T @ (y - p)
                information += x.T @ (x * (p * (1 - p))[:, None])
        yield pd.DataFrame({"sums": [np.concatenate([[loss], gradient, information.ravel()])]})

    total = np.sum([r["sums"] for r in data.mapInPandas(sums, "sums array<double>").collect()], axis=0)
    return total[0], total[1:k + 1], total[k + 1:].reshape(k, k)


def logistic_terms(df: DataFrame, label: str, features: Sequence[str], intercept_name: str = "const") -> DataFrame:
    """Unpenalised maximum-likelihood logit with an intercept, by Newton steps; each step is one pass over the rows.

    One row per term: FEATURE, BETA, P_VALUE (two-sided normal), WALD = (BETA / SE)^2, with SE
    from the inverse information matrix; ordered by WALD descending.

    Some columns together may mark rows of one class only.  Their coefficients have no finite best value, so the fit ends when
    a further step would no longer matter.  Their standard errors are then very large, and the other terms are as they should be.
    """
    features = independent_columns(df, features)
    data = df.select(F.col(label).cast("double").alias("y"), F.array(*[F.col(c).cast("double") for c in features]).cast("array<double>").alias("x"))
    x = [F.col("x")[i] for i in range(len(features))]
    rows, *facts = data.agg(F.count(F.lit(1)), *[F.avg(v) for v in x], *[F.stddev_pop(v) for v in x]).first()
    mean, scale = np.array(facts, float).reshape(2, -1)
    data = data.repartition(1 + rows // FIT_ROWS).persist()
    beta, step, last = np.zeros(len(features) + 1), np.zeros(len(features) + 1), math.inf
    try:
        for _ in range(100):
            loss, gradient, information = _logistic_sums(data, beta, mean, scale)
            if loss > last * (1 + 1e-9):  # the step went too far
                step = step / 2
                beta = beta - step
                continue
            last, step = loss, np.linalg.solve(information, gradient)
            beta = beta + step
            if gradient @ step < LAST_STEP:
                break
        covariance = np.linalg.inv(information)
    except np.linalg.LinAlgError as exc:
        raise ValueError("the logistic fit has no standard errors: the design is singular") from exc
    finally:
        data.unpersist()
    if not last > 1e-6:
        raise ValueError("the logistic fit has no standard errors: the classes are separated")
    back = np.diag([*(1 / scale), 1.0])  # from standardised columns to the given ones
    back[-1, :-1] = -mean / scale
    betas, se = back @ beta, np.sqrt(np.diag(back @ covariance @ back.T))
    terms = [(name, float(b), math.erfc(abs(b / s) / math.sqrt(2)), float((b / s) ** 2)) for name, b, s in zip([*features, intercept_name], betas, se)]
    out = df.sparkSession.createDataFrame(terms, "FEATURE string, BETA double, P_VALUE double, WALD double")
    return out.orderBy(F.desc("WALD"), "FEATURE")


def significance_refit(df: DataFrame, label: str, features: Sequence[str], p_max: float = 0.05, k: int = 23,
                       intercept_name: str = "const", at_least: int = 0) -> DataFrame:
    """Fit, keep terms with p <= p_max (intercept excluded), at most the k largest Wald, refit once.

    ``at_least`` terms are kept, the strongest, even if they are not significant.
    """
    first = logistic_terms(df, label, features, intercept_name).collect()
    ranked = sorted((r for r in first if r["FEATURE"] != intercept_name and r["P_VALUE"] is not None),
                    key=lambda r: (-r["WALD"], r["FEATURE"]))
    kept = [r for i, r in enumerate(ranked) if r["P_VALUE"] <= p_max or i < at_least][:k]
    chosen = [c for c in features if c in {r["FEATURE"] for r in kept}]
    if not chosen:
        raise ValueError("no term is significant; nothing to refit")
    return logistic_terms(df, label, chosen, intercept_name)


def logit_score(df: DataFrame, intercept: float, coefficients: dict[str, float], digits: int = 4) -> DataFrame:
    """Score_1 = sigmoid(intercept + sum beta * x) rounded; Score_0 = 1 - Score_1."""
    z = F.lit(float(intercept))
    for c, b in coefficients.items():
        z = z + F.lit(float(b)) * F.col(c)
    s1 = round_half_up(1 / (1 + F.exp(-z)), digits, snap=12)
    return df.withColumn("Score_1", s1).withColumn("Score_0", 1 - F.col("Score_1"))


# ---- tree models ------------------------------------------------------------------------------

def class_weights(df: DataFrame, label: str, out: str = "_w", positive_weight: float | None = None) -> DataFrame:
    """Balanced weights n / (2 n_class), or a fixed weight for the event class."""
    if positive_weight is not None:
        return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0)))
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    mapping = F.create_map(*[e for k, v in counts.items() for e in (F.lit(k), F.lit(n / (len(counts) * v)))])
    return df.withColumn(out, mapping[F.col(label)])


def make_classifier(kind: str, label: str, weight_col: str | None = None, seed: int = 42, **params):
    common = dict(featuresCol=FEATURES, labelCol=label, seed=seed)
    if weight_col:
        common["weightCol"] = weight_col
    if kind == "decision_tree":
        return DecisionTreeClassifier(**{**common, "maxDepth": 7, "minInstancesPerNode": 3, "impurity": "gini", **params})
    if kind == "random_forest":
        return RandomForestClassifier(**{**common, "numTrees": 100, "maxDepth": 7, "minInstancesPerNode": 3, **params})
    if kind == "gradient_boosting":
        return GBTClassifier(**{**common, "maxDepth": 7, "maxIter": 20, **params})
    if kind == "sampled_boosting":
        return GBTClassifier(**{**common, "maxDepth": 7, "maxIter": 20, "subsamplingRate": 0.8,
                                "featureSubsetStrategy": "0.8", **params})
    raise ValueError(kind)


def fit_classifier(df: DataFrame, label: str, features: Sequence[str], kind: str, positive_weight: float | None = None,
                   **params):
    data = assemble(df, features).withColumn(label, F.col(label).cast("double"))
    balanced = params.pop("balanced", False)
    weight = None
    if positive_weight is not None or balanced:
        data = class_weights(data, label, positive_weight=positive_weight)
        weight = "_w"
    return make_classifier(kind, label, weight, **params).fit(data)


def importances(model, features: Sequence[str]) -> list[tuple[str, float]]:
    imp = model.featureImportances.toArray()
    return sorted(zip(features, map(float, imp)), key=lambda t: (-t[1], t[0]))


def forest_importance_selection(df: DataFrame, label: str, features: Sequence[str], ratio: float = 0.06,
                                depth: int = 5, trees: int = 100, seed: int = 42):
    """Keep features whose depth-limited forest importance exceeds ``ratio`` x the largest."""
    model = fit_classifier(df, label, features, "random_forest", maxDepth=depth, numTrees=trees, seed=seed,
                           minInstancesPerNode=1)
    imp = importances(model, features)
    top = imp[0][1] if imp else 0.0
    return [(f, v, v > ratio * top) for f, v in imp]


def balanced_forest_top_k(df: DataFrame, label: str, features: Sequence[str], k: int = 30, trees: int = 50,
                          depth: int = 3, seed: int = 42):
    """Rank by the importance of a class-balanced forest; keep the top k."""
    data = class_weights(assemble(df, features).withColumn(label, F.col(label).cast("double")), label)
    model = RandomForestClassifier(featuresCol=FEATURES, labelCol=label, weightCol="_w", numTrees=trees,
                                   maxDepth=depth, seed=seed).fit(data)
    imp = importances(model, features)
    return [(f, v, i + 1, i < k) for i, (f, v) in enumerate(imp)]


def score_with(model, df: DataFrame, features: Sequence[str], out: str = "P_EVENT") -> DataFrame:
    return event_probability(model.transform(assemble(df, features)), out).drop(FEATURES, "rawPrediction",
                                                                              "probability", "prediction")


class BoostedTrees:
    """The trees of a boosted MLlib model as arrays, so that each tree can be scored by itself inside a task."""

    def __init__(self, model):
        self.weights = np.array(model.treeWeights)
        self.trees = []
        for tree in model.trees:
            nodes: list[list] = []
            waiting = [(tree._call_java("rootNode"), None, 0)]
            while waiting:
                node, parent, side = waiting.pop()
                if parent is not None:
                    nodes[parent][side] = len(nodes)
                if node.subtreeDepth():
                    split = node.split()
                    waiting += [(node.leftChild(), len(nodes), 2), (node.rightChild(), len(nodes), 3)]
                    nodes.append([split.featureIndex(), split.threshold(), 0, 0, 0.0])
                else:
                    nodes.append([-1, 0.0, 0, 0, node.prediction()])
            feature, threshold, left, right, value = map(np.array, zip(*nodes))
            self.trees.append((feature, threshold, np.stack([right, left]), value))

    def users(self, feature: int) -> list[int]:
        """The trees that split on a feature."""
        return [t for t, tree in enumerate(self.trees) if (tree[0] == feature).any()]

    def scores(self, x: np.ndarray, trees: Sequence[int]) -> np.ndarray:
        """One column of leaf values for each of the given trees."""
        out, rows = np.empty((len(x), len(trees))), np.arange(len(x))
        for column, t in enumerate(trees):
            feature, threshold, children, value = self.trees[t]
            at = np.zeros(len(x), int)
            while (inner := feature[at] >= 0).any():
                low = x[rows, feature[at]] <= threshold[at]
                at = np.where(inner, children[low.astype(int), at], at)
            out[:, column] = value[at]
        return out

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * (scores * self.weights).sum(1)))


def permutation_importance(model, df: DataFrame, key: str, label: str, features: Sequence[str],
                           repeats: int = 5, seed: int = 42) -> DataFrame:
    """Mean drop of average precision when one feature's values are permuted among the rows, for a boosted-tree model.

    A permutation pairs the i-th row in key order with the i-th row in seeded-hash order (exact ranks, computed in
    parallel).  Every tree's score is kept per row.  For a permuted feature only the trees that split on it are scored
    again, so rows are copied once for each repeat, not for each feature.  A feature that no tree uses can't change a
    score: its drop is 0.
    """
    boosted = BoostedTrees(model)
    used = {j: trees for j in range(len(features)) if (trees := boosted.users(j))}
    every = range(len(boosted.trees))
    store_dir(df.sparkSession)  # checkpoints below go to the shared checkpoint folder

    def score_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                trees = boosted.scores(np.stack(rows["x"]), every)
                yield rows.assign(trees=list(trees), p=boosted.probability(trees))

    def score_permuted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            x, other, trees = (np.stack(rows[c]) for c in ("x", "other", "trees"))
            for j, users in used.items():
                own, x[:, j] = x[:, j].copy(), other[:, j]
                changed = trees.copy()
                changed[:, users] = boosted.scores(x, users)
                x[:, j] = own
                yield pd.DataFrame({"FEATURE": features[j], "REPEAT": rows["REPEAT"], "y": rows["y"], "p": boosted.probability(changed)})

    rows = df.select(F.col(key).alias("id"), F.col(label).cast("double").alias("y"),
                     F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(math.nan)) for f in features]).alias("x"))
    n = rows.count()
    base = hash_rank(rows, "id", seed=0, rows=n).select("_rank", "y", "x").mapInPandas(
        score_trees, "_rank long, y double, x array<double>, trees array<double>, p double").checkpoint()
    baseline = metrics.probability_report(base, "y", "p").first()["AVG_PRECISION"]
    permuted = reduce(DataFrame.unionByName, [
        hash_rank(rows.select("id", F.col("x").alias("other")), "id", seed=seed + rep + 1, rows=n).select(
            "_rank", "other", F.lit(rep).alias("REPEAT")) for rep in range(repeats)])
    scored = base.select("_rank", "y", "x", "trees").join(permuted, "_rank").mapInPandas(
        score_permuted, "FEATURE string, REPEAT int, y double, p double")
    drop = F.lit(baseline) - F.col("AVG_PRECISION")
    out = metrics.probability_report(scored, "y", "p", ["FEATURE", "REPEAT"]).groupBy("FEATURE").agg(
        F.avg(drop).alias("MEAN_DROP"), F.stddev_pop(drop).alias("STD_DROP"))
    idle = df.sparkSession.createDataFrame([(f, 0.0, 0.0) for j, f in enumerate(features) if j not in used],
                                           "FEATURE string, MEAN_DROP double, STD_DROP double")
    return out.unionByName(idle).withColumn("BASELINE_AVG_PRECISION", F.lit(baseline)).orderBy(F.desc("MEAN_DROP"), "FEATURE")


# ---- parameter search ------------------------------------------------------------------------

@dataclass
class SearchSpace:
    """Ranges of the boosted-tree search: trees, learning rate (log scale), depth, leaf size,
    event-class weight, row sampling and column sampling."""

    trees: tuple[int, int] = (5, 40)
    rate: tuple[float, float] = (0.01, 0.5)
    depth: tuple[int, int] = (3, 10)
    leaf: tuple[int, int] = (10, 100)
    positive_weight: tuple[float, float] = (0.5, 10.0)
    row_sample: tuple[float, float] = (0.5, 1.0)
    column_sample: tuple[float, float] = (0.5, 1.0)

    def draw(self, rng: random.Random) -> dict:
        return {
            "maxIter": rng.randint(*self.trees),
            "stepSize": math.exp(rng.uniform(math.log(self.rate[0]), math.log(self.rate[1]))),
            "maxDepth": rng.randint(*self.depth),
            "minInstancesPerNode": rng.randint(*self.leaf),
            "positive_weight": rng.uniform(*self.positive_weight),
            "subsamplingRate": rng.uniform(*self.row_sample),
            "featureSubsetStrategy": f"{rng.uniform(*self.column_sample):.3f}",
        }


@dataclass
class Trial:
    """Parameters with their mean held-out AUC in the last round that they took part in."""

    number: int
    params: dict
    round: int = 0
    auc: float = float("-inf")


#: Share of a trial's trees, and number of folds held out in turn, in each round; None means all folds.
ROUNDS = ((1 / 8, 1), (1 / 4, 2), (1.0, None))
#: One in so many trials goes on to the next round.
KEPT = 4
#: Models that are fitted at the same time.
TOGETHER = 8


def held_out_aucs(df: DataFrame, label: str, features: Sequence[str], fold_col: str, folds: Sequence[int], trials: Sequence[Trial],
                  trees: float) -> dict[int, float]:
    """Mean AUC of each trial with a share of its trees: every given fold is scored by a model fitted on the other folds."""

    def scores(job: tuple[Trial, int]) -> DataFrame:
        trial, fold = job
        params = trial.params | {"maxIter": max(2, round(trial.params["maxIter"] * trees))}
        model = fit_classifier(df.where(F.col(fold_col) != fold), label, features, "gradient_boosting", **params)
        held_out = score_with(model, df.where(F.col(fold_col) == fold), features)
        return held_out.select(F.lit(trial.number).alias("TRIAL"), F.lit(fold).alias("FOLD"), label, "P_EVENT")

    with ThreadPool(TOGETHER) as pool:  # the fits are independent Spark jobs
        scored = reduce(DataFrame.unionByName, pool.map(scores, [(t, f) for t in trials for f in folds], chunksize=1))
    aucs = metrics.auc_ks(scored, label, "P_EVENT", ["TRIAL", "FOLD"]).groupBy("TRIAL").agg(F.avg("AUC").alias("AUC"))
    return {r["TRIAL"]: r["AUC"] for r in aucs.collect() if r["AUC"] is not None}


def halving_search(df: DataFrame, label: str, features: Sequence[str], fold_col: str, trials: int = 50, time_budget: float = 800.0,
                   patience: int = 10, seed: int = 42, space: SearchSpace | None = None) -> list[Trial]:
    """Seeded random search of boosted-tree parameters for the best held-out AUC, best trial first.

    All trials start with few trees and one held-out fold.  Only the best of each round go on to more trees and folds, and
    the last round takes all of both.  No more trials are drawn after ``trials``, or after ``patience`` of them
    without a better one; no round or draw starts after ``time_budget`` seconds.
    """
    rng, space, start = random.Random(seed), space or SearchSpace(), time.monotonic()
    folds = sorted(r[0] for r in df.select(fold_col).distinct().collect())
    drawn: list[Trial] = []
    best, stale = float("-inf"), 0
    while len(drawn) < trials and stale < patience and (not drawn or time.monotonic() - start < time_budget):
        new = [Trial(len(drawn) + i, space.draw(rng)) for i in range(min(TOGETHER, trials - len(drawn)))]
        aucs = held_out_aucs(df, label, features, fold_col, folds[:ROUNDS[0][1]], new, ROUNDS[0][0])
        for trial in new:
            trial.auc = aucs.get(trial.number, trial.auc)
            best, stale = (trial.auc, 0) if trial.auc > best else (best, stale + 1)
        drawn += new
    order = sorted(drawn, key=lambda t: (-t.auc, t.number))
    for number, (trees, held_out) in enumerate(ROUNDS[1:], 1):
        if time.monotonic() - start > time_budget:
            break
        going = order[:math.ceil(len(drawn) / KEPT ** number)]
        aucs = held_out_aucs(df, label, features, fold_col, folds[:held_out], going, trees)
        for trial in going:
            trial.round, trial.auc = number, aucs.get(trial.number, float("-inf"))
        order = sorted(drawn, key=lambda t: (-t.round, -t.auc, t.number))
    return order
