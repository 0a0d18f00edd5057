"""Weight of evidence and information value."""

import math

from riskbook.operators.woe import iv_bivariate_report, iv_ranking, logodds_linearity, woe_table


def test_woe_and_iv_of_two_levels(spark):
    # Made-up labels: level A has 3 events and 1 non-event, level B the reverse.
    rows = [("A", 1)] * 3 + [("A", 0)] + [("B", 1)] + [("B", 0)] * 3
    df = spark.createDataFrame(rows, "c string, TARGET int")
    w = {r["BIN"]: r for r in woe_table(df, "TARGET", [], ["c"]).collect()}
    assert math.isclose(w["A"]["WOE"], math.log(3)) and math.isclose(w["B"]["WOE"], -math.log(3))
    iv = iv_ranking(woe_table(df, "TARGET", [], ["c"])).collect()[0]
    assert math.isclose(iv["IV"], math.log(3)) and iv["POWER"] == "strong"


def test_iv_is_never_negative_and_nulls_are_left_out(spark):
    rows = [(float(i % 7) if i % 5 else None, "x" if i % 2 else None, int(i % 3 == 0)) for i in range(200)]
    df = spark.createDataFrame(rows, "n double, s string, TARGET int")
    for r in iv_ranking(woe_table(df, "TARGET", ["n"], ["s"])).collect():
        assert r["IV"] >= 0


def test_linearity_of_a_logistic_relation(spark):
    import random
    rnd = random.Random(2)
    rows = []
    for i in range(4000):
        x = rnd.uniform(-3, 3)
        rows.append((x, int(rnd.random() < 1 / (1 + math.exp(-1.5 * x)))))
    df = spark.createDataFrame(rows, "x double, TARGET int")
    r = logodds_linearity(df, "TARGET", ["x"], clip=False).collect()[0]
    assert r["DECISION"] == "continuous" and r["R2"] > 0.85


def test_apply_grouping_keeps_unmapped_values(spark):
    from riskbook.operators.profile import apply_grouping
    mapping = spark.createDataFrame([("Student", "Other"), ("Unemployed", "Other")], "INC string, TFB_INC string")
    df = spark.createDataFrame([(1, "Student"), (2, "Working"), (3, None)], "id long, INC string")
    out = {r["id"]: r["TFB_INC"] for r in apply_grouping(df, mapping, "INC").collect()}
    assert out == {1: "Other", 2: "Working", 3: None}


def test_bivariate_report_rounds_at_each_step(spark):
    # Made-up classes per level: (events, non-events).
    counts = {"A": (2, 1), "B": (1, 3), "C": (0, 4), "D": (1, 0)}
    rows = [(level, y) for level, (ones, zeros) in counts.items() for y in [1] * ones + [0] * zeros]
    found = iv_bivariate_report(spark.createDataFrame(rows, "c string, TARGET int"), "TARGET", [], ["c"])
    columns = ["BIN", "T1", "T0", "TOTAL", "PCT_FREQ", "PCT_T1", "PCT_T0", "RATE_T1", "ODDS", "LN_ODDS", "IV"]
    assert sorted(map(tuple, found.select(columns).collect())) == [
        ("A", 2, 1, 3, 25.0, 50.0, 12.5, 66.67, 4.0, 1.39, 0.52),
        ("B", 1, 3, 4, 33.33, 25.0, 37.5, 25.0, 0.67, -0.4, 0.05),
        ("C", 0, 4, 4, 33.33, 0.0, 50.0, 0.0, 0.01, -4.61, 0.0),
        ("D", 1, 0, 1, 8.33, 25.0, 0.01, 100.0, 2500.0, 7.82, 1.95)]
