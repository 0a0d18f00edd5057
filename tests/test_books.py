"""Feature books on small made-up histories."""

import math

from pyspark.sql import functions as F

from riskbook.operators import books
from riskbook.operators.books import BookSpec, book_long, build_book, by_name_rule, spread_by_key
from riskbook.plans import book_specs as specs
from riskbook.plans import feature_store

# Made-up rows: one contract with payments 90, 91 and 361 days before its application,
# a second contract whose only row is outside every window.
ROWS = [(1, 10, -90.0, 10.0), (1, 10, -91.0, 20.0), (1, 10, -361.0, 40.0), (2, 20, -400.0, 5.0)]
SPEC = BookSpec(key="SK_ID_PREV", measures=("AMT",),
                conditions=specs.windows("DAYS", specs.DAY_WINDOWS_3),
                aggregates=by_name_rule([], (("VL_TOT", "sum"), ("VL_MED", "avg"), ("QT_TT", "count"))),
                suffix="T")


def _book(spark):
    df = spark.createDataFrame(ROWS, "SK_ID_PREV long, SK_ID_CURR long, DAYS double, AMT double")
    return {r["SK_ID_PREV"]: r for r in build_book(df, SPEC).collect()}


def test_look_back_windows_are_inclusive_with_no_upper_bound(spark):
    b = _book(spark)[1]
    assert b["VL_TOT_AMT_U3M_T"] == 10.0
    assert b["VL_TOT_AMT_U6M_T"] == 30.0 and b["VL_MED_AMT_U6M_T"] == 15.0
    assert b["VL_TOT_AMT_U12M_T"] == 30.0


def test_key_with_only_old_rows_is_present_with_null_sums_and_zero_counts(spark):
    b = _book(spark)[2]
    assert b["VL_TOT_AMT_U12M_T"] is None and b["VL_MED_AMT_U3M_T"] is None
    assert b["QT_TT_AMT_U3M_T"] == 0


def test_bureau_balance_status_counts_every_row_in_the_window(spark):
    # Made-up monthly statuses C, 0, 0 of one bureau credit, all within three months.
    df = spark.createDataFrame([(7, -1, "C"), (7, -2, "0"), (7, 0, "0")],
                               "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    b = build_book(df, specs.BUREAU_BALANCE).collect()[0]
    assert b["QT_TT_STATUS_C_U3M_BUREAU_BL"] == 3
    assert b["QT_MED_STATUS_C_U3M_BUREAU_BL"] == 0.33
    assert b["QT_MAX_STATUS_C_U3M_BUREAU_BL"] == 1 and b["QT_MIN_STATUS_C_U3M_BUREAU_BL"] == 0
    assert len([c for c in build_book(df, specs.BUREAU_BALANCE).columns if c != "SK_ID_BUREAU"]) == 64


def test_bureau_book_has_154_features_and_ignores_stray_white_space(spark):
    # Made-up credits: one closed, one "Closed" with a trailing no-break space that must not match.
    rows = [(1, 11, "Closed", "currency 1", -10, 0, 5.0, None, None, 0, 100.0, 10.0, None, 0.0, "Consumer", -5, None),
            (1, 12, "Closed ", "currency 1", -20, 0, 6.0, None, None, 0, 300.0, 20.0, None, 0.0, "Consumer", -6, None)]
    from riskbook.sources.tables import SCHEMAS
    df = spark.createDataFrame(rows, SCHEMAS["bureau"])
    book = build_book(df, specs.BUREAU)
    assert len(book.columns) - 1 == 154
    r = book.collect()[0]
    assert r["VL_TOT_AMT_CREDIT_SUM_CRED_ACT_CLD_BUREAU"] == 100.0
    assert r["VL_TOT_AMT_CREDIT_SUM_U3M_BUREAU"] == 400.0


def test_half_cent_means_round_up(spark):
    # Made-up amounts whose mean is exactly half a cent.
    df = spark.createDataFrame([(1, 0.0, 170941.54), (1, 0.0, 170941.55)], "SK_ID_PREV long, DAYS double, AMT double")
    spec = BookSpec(key="SK_ID_PREV", measures=("AMT",), conditions=(("ALL", "DAYS >= -1"),),
                    aggregates=lambda m: (("VL_MED", "avg"),), suffix="T")
    assert build_book(df, spec).collect()[0]["VL_MED_AMT_ALL_T"] == 170941.55


def test_long_form_keeps_every_key_feature_pair(spark):
    df = spark.createDataFrame(ROWS, "SK_ID_PREV long, SK_ID_CURR long, DAYS double, AMT double")
    long = book_long(build_book(df, SPEC), "SK_ID_PREV")
    assert long.count() == 2 * 9
    nulls = long.where(F.col("VALUE").isNull()).count()
    assert nulls == 6 + 0 and not math.isnan(nulls)


def test_csv_export_reads_with_the_declared_schema_and_narrowing(spark, tmp_path):
    from riskbook.operators.profile import narrow_types, type_narrowing
    from riskbook.sources.tables import read_csv_table
    path = tmp_path / "bb.csv"
    # Made-up monthly statuses of two bureau credits.
    path.write_text("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n5,-1,C\n6,-40,0\n")
    df = read_csv_table(spark, str(path), "bureau_balance")
    assert df.dtypes == [("SK_ID_BUREAU", "bigint"), ("MONTHS_BALANCE", "int"), ("STATUS", "string")]
    plan = type_narrowing({"bureau_balance": df})
    assert {r["FEATURE"]: r["NARROW_TYPE"] for r in plan.collect()} == {"SK_ID_BUREAU": "tinyint", "MONTHS_BALANCE": "tinyint"}
    assert narrow_types(df, plan, "bureau_balance").dtypes[0] == ("SK_ID_BUREAU", "tinyint")


def test_all_features_are_rounded_by_one_expression(spark):
    df = spark.createDataFrame([(1, -1.0, 0.125, 7.0), (1, -100.0, 0.01, None)], "ID long, DAYS double, A double, B double")
    spec = BookSpec(key="ID", measures=("A", "B"), conditions=specs.windows("DAYS", specs.DAY_WINDOWS_3),
                    aggregates=by_name_rule([], (("TOT", "sum"), ("QT", "count"))), suffix="T")
    book = build_book(df, spec)
    assert book._jdf.queryExecution().analyzed().toString().count("round(") == 1
    assert book.columns == ["ID", *spec.feature_names()]
    row = book.first()
    assert (row["TOT_A_U3M_T"], row["TOT_A_U6M_T"], row["QT_A_U6M_T"]) == (0.13, 0.14, 2)
    assert (row["TOT_B_U3M_T"], row["QT_B_U12M_T"]) == (7.0, 1)


def test_parts_of_a_wide_book_grow_with_its_rows_and_hold_whole_keys(spark, monkeypatch):
    monkeypatch.setattr(books, "TASK_BYTES", 16 * 10 * 100)  # 100 rows of ten values
    df = spark.range(1000).select((F.col("id") % 200).alias("k"))
    spread = spread_by_key(df, ["k"], 10)
    assert spread.rdd.getNumPartitions() == 11
    assert spread.groupBy("k", F.spark_partition_id()).count().count() == 200


def test_status_book_spreads_its_rows_before_it_aggregates(spark):
    # Made-up statuses; two spellings have the same normalised form.
    df = spark.createDataFrame([(1, -1, "On hold", 2.0), (1, -2, "On\u00a0hold", 4.0), (1, -1, "It's", 9.0), (2, -1, None, 5.0)],
                               "SK_ID_PREV long, MONTHS_BALANCE int, NAME_CONTRACT_STATUS string, AMT double")
    spec = BookSpec(key="SK_ID_PREV", measures=("AMT",), conditions=specs.windows("MONTHS_BALANCE", specs.MONTH_WINDOWS_3),
                    aggregates=by_name_rule([], (("VL_TOT", "sum"),)), suffix="T")
    book = feature_store.build_status_book(df, spec)
    rows = {r["SK_ID_PREV"]: r for r in book.collect()}
    assert rows[1]["VL_TOT_AMT_U3M_ON_HOLD_T"] == 6.0 and rows[1]["VL_TOT_AMT_U3M_IT'S_T"] == 9.0
    assert rows[2]["VL_TOT_AMT_U3M_T"] == 5.0 and rows[2]["VL_TOT_AMT_U3M_ON_HOLD_T"] is None
    assert book._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1


def test_only_applications_inside_a_window_are_joined_to_contract_books(spark):
    prev = spark.createDataFrame([(1, 7, -10), (2, 7, -1000), (3, 8, None)], "SK_ID_PREV long, SK_ID_CURR long, DAYS_DECISION int")
    book = spark.createDataFrame([(1, 5.0), (2, 6.0), (3, 7.0)], "SK_ID_PREV long, VL_MED_X double")
    joined = feature_store.attach_contract_books(prev, [book], specs.previous_application_spec(("VL_MED_X",)))
    assert {r["SK_ID_PREV"]: r["VL_MED_X"] for r in joined.collect()} == {1: 5.0, 2: None, 3: None}


def test_wide_books_are_joined_in_parts_that_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(books, "TASK_BYTES", 16 * 5 * 100)  # 100 rows of the five columns below
    parent = spark.range(1000).withColumnRenamed("id", "k")
    children = [spark.range(0, 1000, 2).selectExpr("id AS k", f"id AS v{i}") for i in range(2)]
    joined = books.attach_books(parent, children, "k")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.rdd.getNumPartitions() == 11
    assert joined.count() == 1000 and joined.where("v0 = k AND v1 = k").count() == 500
