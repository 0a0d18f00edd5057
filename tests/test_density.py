"""Kernel densities against the formula, on hand-built values."""

import math
import statistics

from riskbook.operators.profile import kernel_density


def test_density_is_the_mean_kernel_on_the_grid(spark):
    values = {0: [1.0, 2.0, 2.0, 5.0], 1: [3.0, 3.0], None: []}  # a class without spread gives no curve
    df = spark.createDataFrame([(t, v) for t, own in values.items() for v in own] + [(0, None)], "TARGET int, x double")
    rows = sorted(kernel_density(df, ["x"]).collect(), key=lambda r: r.POINT)
    own = values[0]
    h = statistics.stdev(own) * len(own) ** -0.2
    assert [(r.FEATURE, r.TARGET, r.POINT) for r in rows] == [("x", 0, p) for p in range(200)]
    for r in rows:
        x = 1 - 3 * h + r.POINT * (4 + 6 * h) / 199
        want = sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in own) / math.sqrt(2 * math.pi) / len(own) / h
        assert math.isclose(r.X, x, abs_tol=1e-9) and math.isclose(r.DENSITY, want, rel_tol=1e-9)
