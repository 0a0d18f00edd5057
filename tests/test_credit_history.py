"""Jobs over the credit-history tables, on hand-worked rows."""

import math

import pytest
from pyspark.sql import functions as F

from riskbook.operators import books, prep, woe
from riskbook.operators.books import build_book
from riskbook.plans import credit_history, preparation

PAYMENT = "SK_ID_CURR long, SK_ID_PREV long, NUM_INSTALMENT_VERSION int, NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT double, " \
          "DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double"


def test_instalments_paid_in_parts_are_one_instalment(spark):
    rows = [
        (1, 10, 1, 1, -30.0, -35.0, 100.0, 60.0), (1, 10, 1, 1, -30.0, -20.0, 100.0, 30.0),  # 10 days late, 10 short
        (1, 10, 1, 1, -30.0, -20.0, 100.0, 30.0),  # the same payment again
        (1, 10, 1, 2, -100.0, None, 50.0, None),  # never paid
        (1, 10, 1, 3, -10.0, 5.0, 40.0, 40.0),  # paid after the application
        (1, 10, 1, 4, 20.0, None, 70.0, None),  # due after the application
        (2, 11, 1, 1, 5.0, None, 70.0, None)]
    book = build_book(credit_history.paid_instalments(spark.createDataFrame(rows, PAYMENT)), credit_history.PAYMENT_BEHAVIOUR)
    one, two = book.orderBy("SK_ID_CURR").collect()
    assert (one.QT_TT_INSTALMENT_U3M_PAYMENT, one.QT_TT_LATE_U3M_PAYMENT, one.QT_MAX_DAYS_LATE_U3M_PAYMENT, one.VL_TOT_SHORTFALL_U3M_PAYMENT) == (2, 1, 10.0, 50.0)
    assert (one.QT_TT_INSTALMENT_U6M_PAYMENT, one.VL_TOT_SHORTFALL_U6M_PAYMENT) == (3, 100.0)
    assert (two.QT_TT_INSTALMENT_U12M_PAYMENT, two.QT_MAX_DAYS_LATE_U12M_PAYMENT, two.VL_TOT_SHORTFALL_U12M_PAYMENT) == (0, None, None)


def test_instalments_are_found_in_parts_that_follow_the_number_of_payments(spark, monkeypatch):
    monkeypatch.setattr(books, "TASK_BYTES", 16 * 4 * 8 * 100)  # 100 payments of eight columns
    rows = [(i // 4, i // 2, 1, i % 2, -30.0 - i % 5, -30.0, 5.0, 5.0) for i in range(1000)]
    payments = spark.createDataFrame(rows, PAYMENT)
    found = credit_history.paid_instalments(payments)
    assert found.rdd.getNumPartitions() == 11 and found.count() == 1000


def test_rows_fail_each_check_for_themselves(spark):
    rows = spark.createDataFrame([(1, -1, None), (1, -1, None), (1, 2, "a"), (9, 3, "a"), (None, -1, "a")], "id long, month int, note string")
    parents = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    found = credit_history.failed_checks(rows, "month", "id", parents).collect()
    assert sorted((r.id or 0, r.month, *r.FAILED) for r in found) == sorted([
        (1, -1), (1, -1, "repeated"), (1, 2, "after_application"), (9, 3, "after_application", "no_parent"), (0, -1, "no_parent")])


def test_audited_tables_keep_every_row_once(spark, sf001):
    credit_history.history_audit(spark, sf001)
    parts = [credit_history.audited_rows(spark, sf001, "bureau_balance", passed) for passed in (True, False)]
    source = spark.read.parquet(f"{sf001}/bureau_balance.parquet")
    both = parts[0].unionAll(parts[1].drop("FAILED"))
    assert sorted(map(tuple, both.select(source.columns).collect())) == sorted(map(tuple, source.collect()))


def test_gaps_and_contradictions_make_no_arrears_step(spark):
    rows = [(1, -3, "0"), (1, -2, "1"), (1, -2, "1"), (1, -1, "1"), (1, 1, "2"), (2, -5, "0"), (2, -3, "1"), (3, -2, "0"), (3, -1, "0"), (3, -1, "C"), (3, 0, "C")]
    steps = credit_history.arrears_steps(spark.createDataFrame(rows, "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string"))
    assert sorted(map(tuple, steps.collect())) == [(1, "0", "1"), (1, "1", "1")]


def test_equal_tables_have_no_shift_and_new_values_count(spark):
    train = spark.createDataFrame([(i, float(i), "a" if i % 2 else None) for i in range(100)], "id long, x double, s string")
    same = {r.FEATURE: r for r in woe.distribution_shift(train, train, exclude=["id"]).collect()}
    assert set(same) == {"x", "s"} and all(abs(r.PSI) < 1e-12 for r in same.values()) and same["s"].NULL_SHARE_TEST == 0.5
    other = train.withColumn("s", F.when(F.col("id") % 2 == 1, "b"))
    psi = {r.FEATURE: r.PSI for r in woe.distribution_shift(train, other, exclude=["id"]).collect()}
    assert psi["s"] == pytest.approx(2 * (0.5 - 1e-6) * math.log(0.5 / 1e-6)) and abs(psi["x"]) < 1e-12


def test_numbers_in_bins_against_a_label(spark):
    df = spark.createDataFrame([(0.0, 1), (1.0, 0), (2.0, 0), (10.0, 1), (None, 1)], "x double, y int")
    low, high = woe.iv_by_label_binned(df, ["x"], "y", bins=5).orderBy("BIN").collect()
    assert (low.BIN, low.LOWER, low.UPPER, low.SIM, low.NAO, low.PCT_SIM, low.PCT_NAO, low.RATIO) == (0, 0.0, 2.0, 1, 2, 50.0, 100.0, 0.5)
    assert (high.BIN, high.LOWER, high.UPPER, high.SIM, high.NAO, high.RATIO, high.WOE, high.IV) == (4, 8.0, 10.0, 1, 0, None, None, 0.0)


def test_dropped_columns_stay_dropped_when_scoring(spark):
    table = spark.createDataFrame([(1, 0, 1, 2, 3, 4)], "SK_ID_CURR long, TARGET int, var_a int, VAR_1 int, QT_MIN_x int, y int")
    columns = preparation.kept_features(table, ["VAR_1", "var_a", "QT_MIN_x"])
    assert columns.transform(table).columns == ["SK_ID_CURR", "TARGET", "VAR_1"]
    assert columns.transform(table.drop("TARGET", "y")).columns == ["SK_ID_CURR", "VAR_1"]


def test_types_are_normalised_without_a_list_of_columns(spark):
    table = spark.sql("SELECT CAST(1 AS TINYINT) AS a, CAST(NULL AS SMALLINT) AS `b.c`, 3 AS d, 4L AS e, 5D AS f, 'x' AS g")
    once = prep.normalise_types(table)
    assert [t for _, t in once.dtypes] == ["int", "int", "int", "bigint", "double", "string"] and once.columns == table.columns
    assert tuple(once.first()) == tuple(table.first()) and prep.normalise_types(once).schema == once.schema


def test_screening_orders_columns_by_rounded_percent(spark):
    # Made-up columns: b has one null more than a, which vanishes in rounding, so a comes first and b, its copy, is dropped.
    n = 40_000
    rows = spark.range(n).selectExpr("id AS SK_ID_CURR", "CAST(id % 3 = 0 AS INT) AS TARGET", "IF(id < 100, NULL, sin(id)) AS a",
                                     "IF(id < 101, NULL, sin(id)) AS b")
    assert preparation.screen_features(rows) == ["a"]


def test_rows_are_not_shuffled_again_to_find_those_without_parents(spark):
    rows = spark.range(1000).selectExpr("id % 100 AS id", "CAST(-id % 7 AS INT) AS month")
    found = credit_history.failed_checks(rows, "month", "id", spark.range(90).toDF("id"))
    assert found.where("array_contains(FAILED, 'no_parent')").count() == 100
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count(" Exchange ") == 1
