"""Exact running totals and quantiles against NumPy, whatever the partitioning."""

import numpy as np
import pandas as pd
import pytest

from riskbook.operators.order_stats import exact_quantiles, running_sums


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_quantiles_match_numpy_linear(spark, partitions):
    rng = np.random.default_rng(3)
    # Made-up values: a group with many ties, a tiny group, and a single-value group.
    pdf = pd.DataFrame({"g": ["a"] * 500 + ["b"] * 4 + ["c"],
                        "v": np.concatenate([rng.integers(0, 40, 500), [1, 2, 3, 10], [5]]).astype(float)})
    df = spark.createDataFrame(pdf).repartition(partitions)
    probs = [(i, 10) for i in range(11)] + [(1, 4), (3, 4)]
    got = exact_quantiles(df, ["g"], "v", probs).toPandas()
    for g, grp in pdf.groupby("g"):
        want = np.quantile(grp.v.values, [a / b for a, b in probs])
        have = got[got.g == g].sort_values("Q_INDEX").QUANTILE.values
        np.testing.assert_allclose(have, want, rtol=0, atol=1e-12)


def test_running_sums_are_exact_and_independent_of_partitioning(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 2000), "k": rng.permutation(2000).astype(float),
                        "x": rng.integers(0, 5, 2000)})
    for parts in (1, 9):
        out = running_sums(spark.createDataFrame(pdf).repartition(parts), ["g"], ["k"], ["x"]).toPandas()
        for g, grp in out.groupby("g"):
            grp = grp.sort_values("k")
            assert (grp.cum_x.values == np.cumsum(grp.x.values)).all()


def test_running_sums_follow_the_order_of_strings(spark):
    # Made-up names that share their first letters.
    names = [f"XNA group {i:03d}" for i in range(300)]
    df = spark.createDataFrame([(n, 1) for n in names], "k string, x int").repartition(7)
    out = running_sums(df, [], ["k"], ["x"]).collect()
    assert {r["k"]: r["cum_x"] for r in out} == {n: i + 1 for i, n in enumerate(names)}
