"""Quantile, equal-width and tree bins on the hand-worked cases."""

import math

from riskbook.operators.binning import apply_tree_bins, equal_width_binning, quantile_binning, quantile_edges, tree_bins


def test_quantile_bins_are_right_closed_with_interpolated_edges(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "id long, x double")
    assert quantile_edges(df, ["x"], 2)["x"] == [1.0, 2.5, 10.0]
    binned, _ = quantile_binning(df, "id", ["x"], 2)
    assert [r["BIN_x"] for r in binned.orderBy("id").collect()] == [0, 0, 1, 1]


def test_equal_width_bins_and_nulls(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 5.0), (2, 10.0), (3, None)], "id long, x double")
    binned, _ = equal_width_binning(df, "id", ["x"], 2)
    assert [r["BIN_x"] for r in binned.orderBy("id").collect()] == [0, 0, 1, None]


def test_constant_column_is_one_bin(spark):
    df = spark.createDataFrame([(i, 4.0) for i in range(5)], "id long, x double")
    assert {r["BIN_x"] for r in quantile_binning(df, "id", ["x"], 10)[0].collect()} == {0}


def test_tree_bins_and_their_application(spark):
    df = spark.createDataFrame([(i, float(i), y) for i, y in zip(range(1, 5), [0, 0, 1, 1])], "id long, x double, y int")
    table = tree_bins(df, "x", "y", n_leaves=2)
    bounds = [r["UPPER_BOUND"] for r in table.orderBy("BIN").collect()]
    assert bounds[0] == 2.0 and math.isinf(bounds[1])
    applied = apply_tree_bins(df, "x", table, "id")
    assert [r["TFT_x"] for r in applied.orderBy("id").collect()] == [0, 0, 1, 1]


def test_tree_bins_match_brute_force_best_first(spark):
    import random
    rnd = random.Random(11)
    # Made-up scores with a noisy step in the event rate.
    rows = [(i, round(rnd.random(), 2), int(rnd.random() < (0.7 if i % 3 == 0 else 0.2))) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, x double, y int")
    got = [(r["MIN_VALUE"], r["MAX_VALUE"], r["VOLUME"]) for r in tree_bins(df, "x", "y", 4).orderBy("BIN").collect()]

    def imp(n, n1):
        return 0.0 if n == 0 else n - (n1 * n1 + (n - n1) ** 2) / n

    leaves = [sorted((x, y) for _, x, y in rows)]
    while len(leaves) < 4:
        best = None
        for li, leaf in enumerate(leaves):
            n, n1 = len(leaf), sum(y for _, y in leaf)
            if n1 in (0, n):
                continue
            xs = sorted({x for x, _ in leaf})
            for cut in xs[:-1]:
                left = [(x, y) for x, y in leaf if x <= cut]
                gain = imp(n, n1) - imp(len(left), sum(y for _, y in left)) - imp(n - len(left), n1 - sum(y for _, y in left))
                key = (round(gain, 9), -cut)
                if best is None or key > best[0]:
                    best = (key, li, cut)
        if best is None:
            break
        _, li, cut = best
        leaf = leaves[li]
        leaves[li:li + 1] = [[p for p in leaf if p[0] <= cut], [p for p in leaf if p[0] > cut]]
    want = [(leaf[0][0], leaf[-1][0], len(leaf)) for leaf in leaves]
    assert got == want


def test_approximate_edges_are_values_within_the_rank_bound(spark):
    import random
    from riskbook.operators.binning import approx_quantile_edges
    rnd = random.Random(8)
    # Made-up payment amounts with repeats.
    values = [float(rnd.randint(0, 500)) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(values)
    n = len(values)
    for r in approx_quantile_edges(df, ["x"]).collect():
        assert r["EDGE"] in set(values)
        target = math.ceil(r["Q"] / 10 * n)
        lo = ordered.index(r["EDGE"]) + 1
        hi = n - ordered[::-1].index(r["EDGE"])
        assert lo - math.ceil(0.001 * n) <= target <= hi + math.ceil(0.001 * n)
