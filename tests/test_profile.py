"""Column profiles and histograms against values worked out by hand."""

import pytest

from riskbook.operators import profile


@pytest.mark.parametrize("approximate", [False, True])
def test_column_metadata(spark, approximate):
    loans = spark.createDataFrame([(1, 0, 0.0, "a"), (2, 1, -0.0, "A"), (2, 1, None, "a "), (3, None, None, None)],
                                  "SK_ID_CURR long, TARGET int, x double, s string")
    other = spark.createDataFrame([(None,), (None,), (5,)], "SK_ID_PREV int")
    got = [tuple(r) for r in profile.column_metadata({"loans": loans, "other": other}, approximate).collect()]
    assert got == [
        ("other", "SK_ID_PREV", "ID", 2, 66.67, 1, "int"),
        ("loans", "x", "Explicativa", 2, 50.0, 1, "double"),
        ("loans", "TARGET", "Target", 1, 25.0, 2, "int"),
        ("loans", "s", "Explicativa", 1, 25.0, 3, "string"),
        ("loans", "SK_ID_CURR", "ID", 0, 0.0, 3, "bigint"),
    ]


def test_numeric_histograms_put_the_largest_value_in_the_last_bin(spark):
    df = spark.createDataFrame([(0.0, 1), (1.0, 1), (2.0, 2), (4.0, 5), (None, 3)], "a double, b int")
    got = [tuple(r) for r in profile.numeric_histograms(df, ["a", "b"], bins=2).collect()]
    assert got == [("a", 0, 0.0, 2.0, 2), ("a", 1, 2.0, 4.0, 2), ("b", 0, 1.0, 3.0, 3), ("b", 1, 3.0, 5.0, 2)]


def test_distinct_integers_are_counted_at_any_distance(spark):
    values = [0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), 5, 5, None]
    df = spark.createDataFrame([(v, None if v is None else v % 7) for v in values], "big long, small int")
    got = {r["FEATURE"]: (r["CARDINALIDADE"], r["QT_NULOS"]) for r in profile.column_metadata({"t": df}).collect()}
    assert got == {"big": (10, 1), "small": (len({v % 7 for v in values if v is not None}), 1)}
