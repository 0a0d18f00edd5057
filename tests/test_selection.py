"""Null, variance and correlation filters."""

from riskbook.operators import selection


def test_null_cut_off_is_exclusive_unless_asked(spark):
    df = spark.createDataFrame([(None if i < 7 else 1.0,) for i in range(10)], "x double")
    assert selection.null_rate_filter(df, 70, inclusive=False).collect()[0]["DROPPED"] is False
    assert selection.null_rate_filter(df, 70, inclusive=True).collect()[0]["DROPPED"] is True


def test_correlation_walk_counts_dropped_columns(spark):
    # Made-up columns: a ~ b and b ~ c strongly, a and c weakly.
    rows = [(float(a), float(a + b), float(b)) for a in range(-5, 6) for b in (-5, 5)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = {r["FEATURE"]: r["DROPPED"] for r in selection.correlation_filter(df, ["a", "b", "c"], 0.5).collect()}
    assert out == {"a": False, "b": True, "c": True}


def test_variance_filter_keeps_undefined_variance(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, None)], "a double, b double")
    out = {r["FEATURE"]: r["KEPT"] for r in selection.variance_table(df, ["a", "b"], 0.1).collect()}
    assert out == {"a": False, "b": True}


def test_null_shares_take_any_column_name(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (2.0, "x")], "`a.b` double, `c``d` string")
    assert selection.null_shares(df, df.columns) == {"a.b": 33.33, "c`d": 66.67}
