"""Model evaluation: confusion measures, ROC/AUC, KS, precision-recall, calibration, gains.

Every measure takes ``(df, label, score, by)`` so that split, model and vintage are plain
grouping keys and one job evaluates them all.  Rank-based measures first count classes per
distinct score, then take exact running totals in score order (see
:mod:`riskbook.operators.order_stats`): tied scores always move together, so results never
depend on row order, and no window ever runs over a whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.operators.order_stats import exact_quantiles, inner_edges, running_sums, with_group_totals
from riskbook.session import store_dir


def _join(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join on the grouping keys; with no keys both sides are single groups joined on a constant."""
    if by:
        return a.join(b, list(by))
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")


def _div0(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, label: str, score: str, by: Sequence[str] = (), cutoff: float = 0.5) -> DataFrame:
    """TP, FP, TN, FN, accuracy, precision, recall and F1 with ``score > cutoff`` as an event."""
    y, pred = F.col(label) == 1, F.col(score) > F.lit(cutoff)
    c = df.groupBy(*by).agg(
        F.count(F.when(y & pred, 1)).alias("TP"), F.count(F.when(~y & pred, 1)).alias("FP"),
        F.count(F.when(~y & ~pred, 1)).alias("TN"), F.count(F.when(y & ~pred, 1)).alias("FN"))
    tp, fp, tn, fn = (F.col(n) for n in ("TP", "FP", "TN", "FN"))
    precision, recall = _div0(tp, tp + fp), _div0(tp, tp + fn)
    return c.select(*by, "TP", "FP", "TN", "FN", _div0(tp + tn, tp + fp + tn + fn).alias("ACCURACY"),
                    precision.alias("PRECISION"), recall.alias("RECALL"),
                    _div0(2 * precision * recall, precision + recall).alias("F1"))


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., s, pos, neg) per distinct score, with exact inclusive running totals and class totals."""
    by = list(by)
    counts = df.groupBy(*by, F.col(score).cast("double").alias("s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"), F.count(F.when(F.col(label) != 1, 1)).alias("neg"))
    # The input is read once: later steps reuse the distinct-score counts from the checkpoint folder.  NULL scores are left out
    # afterwards, as a filter on the input would make a model score each row twice.
    store_dir(df.sparkSession)
    counts = counts.checkpoint().where(F.col("s").isNotNull())
    cum = running_sums(counts, by, ["s"], ["pos", "neg"])
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")) if by else \
        counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return _join(cum, totals, by)


def auc_ks(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., AUC, GINI, KS, N_ROWS): ties count one half; KS = max |F1(t) - F0(t)| over distinct t."""
    c = score_counts(df, label, score, by)
    both = (F.col("P") > 0) & (F.col("N") > 0)
    pairs = F.col("pos").cast("double") * (F.col("cum_neg") - F.col("neg")) + 0.5 * F.col("pos") * F.col("neg")
    gap = F.abs(F.col("cum_pos") / F.col("P") - F.col("cum_neg") / F.col("N"))
    agg = c.groupBy(*by).agg(F.sum(pairs).alias("_pairs"), F.max(F.when(both, gap)).alias("_ks"),
                             F.max("P").alias("P"), F.max("N").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_pairs") / (F.col("P").cast("double") * F.col("N")))
    return agg.select(*by, auc.alias("AUC"), (2 * auc - 1).alias("GINI"), F.col("_ks").alias("KS"),
                      (F.col("P") + F.col("N")).alias("N_ROWS"))


def roc_points(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """TPR and FPR of ``score >= t`` at every distinct score t."""
    c = score_counts(df, label, score, by)
    tpr = F.try_divide((F.col("P") - F.col("cum_pos") + F.col("pos")).cast("double"), F.col("P"))
    fpr = F.try_divide((F.col("N") - F.col("cum_neg") + F.col("neg")).cast("double"), F.col("N"))
    return c.select(*by, F.col("s").alias("THRESHOLD"), tpr.alias("TPR"), fpr.alias("FPR"))


def pr_points(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall of ``score >= t`` at every distinct score t."""
    c = score_counts(df, label, score, by)
    tp = F.col("P") - F.col("cum_pos") + F.col("pos")
    ge = tp + F.col("N") - F.col("cum_neg") + F.col("neg")
    return c.select(*by, F.col("s").alias("THRESHOLD"), F.try_divide(tp.cast("double"), ge).alias("PRECISION"),
                    F.try_divide(tp.cast("double"), F.col("P")).alias("RECALL"))


def probability_report(df: DataFrame, label: str, score: str, by: Sequence[str] = (), eps: float = 1e-15) -> DataFrame:
    """AUC, Brier score, average precision (sum of recall steps times precision) and log loss of 0/1 labels.

    All four come from one table of class counts per distinct score, so the rows are read and shuffled once.
    Rows without a score or a label take no part; a group with one class only has no AUC.
    """
    by = list(by)
    c = score_counts(df, label, score, by)
    s, pos, neg, P, N = (F.col(name) for name in ("s", "pos", "neg", "P", "N"))
    tp = P - F.col("cum_pos") + pos
    ge = tp + N - F.col("cum_neg") + neg
    q = F.least(F.greatest(s, F.lit(eps)), F.lit(1 - eps))
    sums = c.groupBy(*by).agg(
        F.sum(pos.cast("double") * (F.col("cum_neg") - neg) + 0.5 * pos * neg).alias("_pairs"),
        F.sum(pos * (1 - s) * (1 - s) + neg * s * s).alias("_squares"),
        F.sum(F.when(pos > 0, (pos / P) * (tp / ge))).alias("AVG_PRECISION"),
        (-F.sum(pos * F.log(q) + neg * F.log(1 - q))).alias("_losses"), F.max("P").alias("P"), F.max("N").alias("N"))
    return sums.select(*by, F.try_divide(F.col("_pairs"), P.cast("double") * N).alias("AUC"),
                       F.try_divide(F.col("_squares"), P + N).alias("BRIER"), "AVG_PRECISION",
                       F.try_divide(F.col("_losses"), P + N).alias("LOG_LOSS"))


def calibration(df: DataFrame, label: str, score: str, by: Sequence[str] = (), bins: int = 10) -> DataFrame:
    """Mean score and event rate in ``bins`` equal bins of [0, 1]; the last also holds 1."""
    cuts = F.array(*[F.lit(k / bins) for k in range(1, bins)])
    s = F.col(score).cast("double")
    b = F.size(F.filter(cuts, lambda e: e <= s))
    return (df.where(s.isNotNull()).groupBy(*by, b.cast("int").alias("BIN"))
            .agg(F.avg(s).alias("MEAN_SCORE"), F.avg(F.col(label).cast("double")).alias("EVENT_RATE"),
                 F.count(F.lit(1)).alias("N")))


def gains(df: DataFrame, label: str, score: str, by: Sequence[str] = (), bands: int = 10,
          quantile_bands: bool = True) -> DataFrame:
    """Bands of g = 1 - score (P(non-event)); band 0 is the riskiest.

    Quantile bands use exact interpolated quantiles with repeated edges merged; equal-width
    bands split [min g, max g].  A band is the number of inner edges strictly below g, so
    tied scores share a band.
    """
    by = list(by)
    g = (F.lit(1.0) - F.col(score).cast("double")).alias("_g")
    base = df.where(F.col(score).isNotNull()).select(*by, F.col(label).alias("_y"), g)
    if quantile_bands:
        q = exact_quantiles(base, by, "_g", [(i, bands) for i in range(bands + 1)])
        arr = F.transform(F.array_sort(F.collect_list(F.struct("Q_INDEX", "QUANTILE"))), lambda t: t["QUANTILE"])
        edges = (q.groupBy(*by).agg(arr.alias("_e")) if by else q.agg(arr.alias("_e")))
        edges = edges.select(*by, inner_edges(F.col("_e")).alias("_inner"))
    else:
        mm = base.groupBy(*by).agg(F.min("_g").alias("_lo"), F.max("_g").alias("_hi"))
        step = (F.col("_hi") - F.col("_lo")) / F.lit(float(bands))
        edges = mm.select(*by, F.when(F.col("_lo") == F.col("_hi"), F.array().cast("array<double>")).otherwise(
            F.array(*[F.col("_lo") + F.lit(float(i)) * step for i in range(1, bands)])).alias("_inner"))
    joined = _join(base, edges, by)
    band = F.size(F.filter("_inner", lambda e: e < F.col("_g"))).cast("int")
    t = joined.groupBy(*by, band.alias("BAND")).agg(
        (F.min("_g") * 1000).alias("SCORE_MIN"), (F.max("_g") * 1000).alias("SCORE_MAX"),
        F.avg(F.col("_y").cast("double")).alias("EVENT_RATE"), F.count(F.lit(1)).alias("VOLUME"),
        F.count(F.when(F.col("_y") == 1, 1)).alias("BADS"))
    t = with_group_totals(t, by, F.sum("BADS").alias("_total_bads"))
    return t.select(*by, "BAND", "SCORE_MIN", "SCORE_MAX", "EVENT_RATE", "VOLUME", "BADS",
                    F.try_divide(F.col("BADS").cast("double"), F.col("_total_bads")).alias("BAD_SHARE"))


def normalized_gini(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """Lorenz area of the predicted order over that of the ideal order; ties averaged.

    For a tie group of m rows with sum S after i0 rows and cumulative C0, the rows add
    (m*C0 + S*(m+1)/2) / Cn - (m*i0 + m*(m+1)/2) / n to the sum that is divided by n.
    """
    by = list(by)
    p, a = F.col(predicted).cast("double"), F.col(actual).cast("double")
    counts = df.where(p.isNotNull()).groupBy(*by, p.alias("_p"), a.alias("_y")).agg(F.count(F.lit(1)).alias("_rows"))
    # Both orders are made from the same counts and summed in the same jobs.
    orders = F.explode(F.array(*[F.struct(F.lit(name).alias("order"), (-F.col(c)).alias("k"))
                                 for name, c in (("predicted", "_p"), ("ideal", "_y"))]))
    groups = counts.select(*by, "_y", "_rows", orders.alias("_o")).groupBy(
        *by, F.col("_o.order").alias("_order"), F.col("_o.k").alias("_k")).agg(
        F.sum("_rows").alias("m"), F.sum(F.col("_y") * F.col("_rows")).alias("S"))
    cum = running_sums(groups, [*by, "_order"], ["_k"], ["m", "S"])
    m, S = F.col("m").cast("double"), F.col("S")
    i0, c0 = F.col("cum_m") - F.col("m"), F.col("cum_S") - F.col("S")
    areas = cum.groupBy(*by, "_order").agg(
        F.sum(m * c0 + S * (m + 1) / 2).alias("_a"), F.sum(m * i0 + m * (m + 1) / 2).alias("_b"),
        F.sum("m").alias("_n"), F.sum("S").alias("_cn"))
    area = F.when(F.col("_cn") != 0, (F.col("_a") / F.col("_cn") - F.col("_b") / F.col("_n")) / F.col("_n"))
    both = areas.groupBy(*by).agg(*[F.max(F.when(F.col("_order") == name, area)).alias(name) for name in ("predicted", "ideal")])
    return both.select(*by, F.when(F.col("ideal") != 0, F.col("predicted") / F.col("ideal")).alias("NORMALIZED_GINI"))


def regression_report(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """R^2, MAE, MSE, RMSE and MAPE % (over rows with a non-zero actual)."""
    y, f = F.col(actual).cast("double"), F.col(predicted).cast("double")
    e = y - f
    a = df.groupBy(*by).agg(
        F.sum(e * e).alias("_sse"), F.avg(F.abs(e)).alias("MAE"), F.avg(e * e).alias("MSE"),
        F.var_pop(y).alias("_vy"), F.count(F.lit(1)).alias("_n"),
        (100 * F.avg(F.when(y != 0, F.abs(e) / F.abs(y)))).alias("MAPE"))
    sst = F.col("_vy") * F.col("_n")
    return a.select(*by, F.when(sst != 0, 1 - F.col("_sse") / sst).alias("R2"), "MAE", "MSE",
                    F.sqrt("MSE").alias("RMSE"), "MAPE")
