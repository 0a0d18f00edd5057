"""Jobs over the credit-history tables themselves: an audit of their rows, how instalments were paid, how arrears
move from month to month, and how loans of each opening month turn out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions.columns import round_half_up
from riskbook.operators.books import BookSpec, build_book, by_name_rule, spread_by_key
from riskbook.plans.feature_store import book_path
from riskbook.session import derived_store, store_dir
from riskbook.sources.store import write_book
from riskbook.sources.tables import read_table

APPLICANT = "SK_ID_CURR"

# ---- audit -----------------------------------------------------------------------------------

#: The column that dates each history table's rows relative to the application.
DATED_BY = {"bureau": "DAYS_CREDIT", "bureau_balance": "MONTHS_BALANCE", "previous_application": "DAYS_DECISION",
            "pos_cash_balance": "MONTHS_BALANCE", "credit_card_balance": "MONTHS_BALANCE",
            "installments_payments": "DAYS_INSTALMENT"}
#: The id that leads to a row's parent, and the tables that hold the parents.
PARENTS = {"bureau": (APPLICANT, ("application_train", "application_test")), "bureau_balance": ("SK_ID_BUREAU", ("bureau",)),
           "previous_application": (APPLICANT, ("application_train", "application_test")),
           "pos_cash_balance": ("SK_ID_PREV", ("previous_application",)),
           "credit_card_balance": ("SK_ID_PREV", ("previous_application",)),
           "installments_payments": ("SK_ID_PREV", ("previous_application",))}
CHECKS = ("repeated", "after_application", "no_parent")


def failed_checks(rows: DataFrame, dated_by: str, parent_id: str, parents: DataFrame) -> DataFrame:
    """Every row with ``FAILED``, the list of checks that it fails; all but one of equal rows are repeated.

    Equal rows are first counted, so each is checked once.  Ids are compared before rows are: one id can hold
    a large part of a table, but counts once among the ids without a parent.  These ids are written first: there are
    few of them as a rule, and once Spark knows that, it sends them to the rows instead of shuffling all rows again.
    """
    columns = rows.columns
    spark = rows.sparkSession
    path = f"{store_dir(spark)}/orphans/{uuid.uuid4().hex}"
    rows.select(parent_id).distinct().join(parents.select(parent_id).distinct(), parent_id, "left_anti").write.parquet(path)
    orphans = spark.read.parquet(path)
    counted = spread_by_key(rows, columns, 4 * len(columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    marked = counted.join(orphans.select(F.col(parent_id).alias("_orphan")), F.col(parent_id).eqNullSafe(F.col("_orphan")), "left")
    no_parent = F.col("_orphan").isNotNull() | F.col(parent_id).isNull()
    copies = marked.select("*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    failed = F.array_compact(F.array(F.when(F.col("_copy") > 1, "repeated"), F.when(F.col(dated_by) > 0, "after_application"),
                                     F.when(no_parent, "no_parent")))
    return copies.select(*columns, failed.alias("FAILED"))


def audit_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{derived_store(spark, source_dir)}/audit/{name}"


def audited_rows(spark: SparkSession, source_dir: str, name: str, passed: bool = True) -> DataFrame:
    """Rows of a history table that passed the audit, or else the quarantined ones with the checks they fail."""
    rows = spark.read.parquet(audit_path(spark, source_dir, name)).where(F.col("PASSED") == passed).drop("PASSED")
    return rows.drop("FAILED") if passed else rows


def history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and percentage of each history table's rows that fail each check.

    Each table is written once, split into rows that passed and quarantined rows; see :func:`audited_rows`.
    """
    counts = []
    for name, dated_by in DATED_BY.items():
        parent_id, tables = PARENTS[name]
        parents = read_table(spark, source_dir, tables[0]).select(parent_id)
        for other in tables[1:]:
            parents = parents.unionAll(read_table(spark, source_dir, other).select(parent_id))
        path = audit_path(spark, source_dir, name)
        rows = failed_checks(read_table(spark, source_dir, name), dated_by, parent_id, parents)
        rows.withColumn("PASSED", F.size("FAILED") == 0).write.mode("overwrite").partitionBy("PASSED").parquet(path)
        written = spark.read.schema("FAILED array<string>").parquet(path)
        found = written.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.array_contains("FAILED", c)).alias(c) for c in CHECKS])
        counts.append(found.unpivot(["rows"], list(CHECKS), "CHECK_NAME", "N_ROWS").withColumn("TABLE_NAME", F.lit(name)))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    share = F.coalesce(F.try_divide(F.lit(100.0) * F.col("N_ROWS"), F.col("rows")), F.lit(0.0))
    return out.select("TABLE_NAME", "CHECK_NAME", "N_ROWS", round_half_up(share, 2).alias("PC_ROWS"))


# ---- payment behaviour --------------------------------------------------------------------------

PAYMENT_BEHAVIOUR = BookSpec(
    key=APPLICANT,
    measures=("INSTALMENT", "LATE", "DAYS_LATE", "SHORTFALL"),
    conditions=tuple((label, f"DAYS_INSTALMENT BETWEEN {-days} AND 0") for label, days in (("U3M", 90), ("U6M", 180), ("U12M", 360))),
    aggregates=by_name_rule([(lambda m: m == "DAYS_LATE", [("QT_MAX", "max")]), (lambda m: m == "SHORTFALL", [("VL_TOT", "sum")])],
                            default=[("QT_TT", "count")]),
    suffix="PAYMENT",
    measure_exprs={"INSTALMENT": "1", "LATE": "CASE WHEN DAYS_LATE > 0 THEN 1 END"})


def paid_instalments(payments: DataFrame) -> DataFrame:
    """One row per instalment, which can be paid in parts: ``DAYS_LATE`` of the last part and ``SHORTFALL``.

    Equal rows count once.  Payments after the application, and those without an amount, are none.  All parts of an
    instalment meet in one shuffle, which also finds the equal rows.
    """
    instalment = [APPLICANT, "SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT"]
    paid = (F.col("DAYS_ENTRY_PAYMENT") <= 0) & F.col("AMT_PAYMENT").isNotNull()
    parts = spread_by_key(payments, instalment, 4 * len(payments.columns)).distinct().groupBy(*instalment).agg(
        F.max("AMT_INSTALMENT").alias("due"), F.sum(F.when(paid, F.col("AMT_PAYMENT"))).alias("paid"),
        F.max(F.when(paid, F.col("DAYS_ENTRY_PAYMENT"))).alias("last"))
    late = F.when(F.col("last").isNotNull(), F.greatest(F.col("last") - F.col("DAYS_INSTALMENT"), F.lit(0.0)))
    return parts.select(*instalment, late.alias("DAYS_LATE"),
                        F.greatest(F.col("due") - F.coalesce("paid", F.lit(0.0)), F.lit(0.0)).alias("SHORTFALL"))


def payment_behaviour_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late and how incompletely each applicant's instalments of the last 3, 6 and 12 months were paid."""
    book = build_book(paid_instalments(read_table(spark, source_dir, "installments_payments")), PAYMENT_BEHAVIOUR)
    names = [f"{measure}_{label}_PAYMENT" for label, _ in PAYMENT_BEHAVIOUR.conditions
             for measure in ("QT_TT_INSTALMENT", "QT_TT_LATE", "QT_MAX_DAYS_LATE", "VL_TOT_SHORTFALL")]
    path = book_path(spark, source_dir, "payment_behaviour_book")
    write_book(book.select(APPLICANT, *names), path)
    return spark.read.parquet(path)


# ---- arrears and vintages --------------------------------------------------------------------------

def arrears_steps(balance: DataFrame) -> DataFrame:
    """``SK_ID_BUREAU, FROM_STATUS, TO_STATUS``: each credit's statuses in two consecutive months up to the application.

    A month with two different statuses says nothing and is left out.
    """
    months = balance.where("MONTHS_BALANCE <= 0").repartition("SK_ID_BUREAU").groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(
        F.min("STATUS").alias("FROM_STATUS"), F.max("STATUS").alias("other")).where("FROM_STATUS = other")
    next_month = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    steps = months.select("SK_ID_BUREAU", "MONTHS_BALANCE", "FROM_STATUS", F.lead("FROM_STATUS").over(next_month).alias("TO_STATUS"),
                          F.lead("MONTHS_BALANCE").over(next_month).alias("next"))
    return steps.where("next = MONTHS_BALANCE + 1").select("SK_ID_BUREAU", "FROM_STATUS", "TO_STATUS")


def arrears_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often credits of each type move from one arrears status to another within a month."""
    types = read_table(spark, source_dir, "bureau").groupBy("SK_ID_BUREAU").agg(F.min("CREDIT_TYPE").alias("CREDIT_TYPE"))
    steps = arrears_steps(read_table(spark, source_dir, "bureau_balance")).join(types, "SK_ID_BUREAU", "left").groupBy(
        "CREDIT_TYPE", "FROM_STATUS", "TO_STATUS").agg(F.count(F.lit(1)).alias("STEPS"))
    start = Window.partitionBy("CREDIT_TYPE", "FROM_STATUS")
    return steps.withColumn("SHARE", F.col("STEPS") / F.sum("STEPS").over(start)).orderBy("CREDIT_TYPE", "FROM_STATUS", "TO_STATUS")


def loan_vintage_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each opening month's loans that have ever been in arrears, by months on book.

    Loans are counted by opening month, age and first month in arrears before their months on book are spread out, so only
    that small table grows with the number of months.
    """
    loan = [APPLICANT, "SK_ID_PREV"]
    loans = read_table(spark, source_dir, "pos_cash_balance").where("MONTHS_BALANCE <= 0").groupBy(*loan).agg(
        F.min("MONTHS_BALANCE").alias("opened"), F.min(F.when(F.col("SK_DPD_DEF") > 0, F.col("MONTHS_BALANCE"))).alias("late"))
    for which in ("train", "test"):
        applicants = read_table(spark, source_dir, f"application_{which}").select(APPLICANT, F.col("SAFRA").alias(which))
        loans = loans.join(applicants, APPLICANT, "left")
    month = "coalesce(train, test) div 100 * 12 + coalesce(train, test) % 100 - 1 + opened"
    kinds = loans.where("coalesce(train, test) IS NOT NULL").selectExpr(
        f"{month} AS month", "-opened AS age", "late - opened AS late_after").groupBy("month", "age", "late_after").agg(
        F.count(F.lit(1)).alias("n"))
    spread = kinds.select("*", F.explode(F.sequence(F.lit(0), "age")).alias("MONTHS_ON_BOOK"))
    curves = spread.groupBy(F.expr("CAST(month div 12 * 100 + month % 12 + 1 AS INT)").alias("COHORT"), "MONTHS_ON_BOOK").agg(
        F.sum("n").alias("LOANS"), F.sum(F.expr("IF(late_after <= MONTHS_ON_BOOK, n, 0)")).alias("LATE_LOANS"))
    return curves.withColumn("LATE_SHARE", F.col("LATE_LOANS") / F.col("LOANS")).orderBy("COHORT", "MONTHS_ON_BOOK")


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------------------

HISTORY_AUDIT_SQL = "WITH p AS (SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test), c AS (" + " UNION ALL ".join(
    f"""SELECT '{table}' AS TABLE_NAME, count(*) AS n, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated,
        count(*) FILTER (WHERE {dated} > 0) AS after_application, count(*) FILTER (WHERE {key} NOT IN (SELECT {key} FROM {parent})) AS no_parent
        FROM {table}""" for table, dated, key, parent in [
        ("bureau", "DAYS_CREDIT", "SK_ID_CURR", "p"), ("bureau_balance", "MONTHS_BALANCE", "SK_ID_BUREAU", "bureau"),
        ("previous_application", "DAYS_DECISION", "SK_ID_CURR", "p"),
        ("pos_cash_balance", "MONTHS_BALANCE", "SK_ID_PREV", "previous_application"),
        ("credit_card_balance", "MONTHS_BALANCE", "SK_ID_PREV", "previous_application"),
        ("installments_payments", "DAYS_INSTALMENT", "SK_ID_PREV", "previous_application")]) + """)
SELECT TABLE_NAME, CHECK_NAME, N_ROWS, round(CAST(100.0 * N_ROWS / n AS DECIMAL(38, 9)), 2)::DOUBLE AS PC_ROWS
FROM c UNPIVOT (N_ROWS FOR CHECK_NAME IN (repeated, after_application, no_parent))"""

PAYMENT_BEHAVIOUR_BOOK_SQL = """WITH i AS (
    SELECT SK_ID_CURR, DAYS_INSTALMENT AS d, greatest(max(AMT_INSTALMENT) - coalesce(sum(AMT_PAYMENT) FILTER (WHERE DAYS_ENTRY_PAYMENT <= 0), 0), 0) AS short,
           max(DAYS_ENTRY_PAYMENT) FILTER (WHERE DAYS_ENTRY_PAYMENT <= 0 AND AMT_PAYMENT IS NOT NULL) - DAYS_INSTALMENT AS late
    FROM (SELECT DISTINCT * FROM installments_payments) GROUP BY SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT)
SELECT SK_ID_CURR, """ + ", ".join(
    f"""count(*) FILTER (WHERE d BETWEEN {-n} AND 0) AS QT_TT_INSTALMENT_{w}_PAYMENT,
        count(*) FILTER (WHERE d BETWEEN {-n} AND 0 AND late > 0) AS QT_TT_LATE_{w}_PAYMENT,
        max(CASE WHEN late < 0 THEN 0 ELSE late END) FILTER (WHERE d BETWEEN {-n} AND 0) AS QT_MAX_DAYS_LATE_{w}_PAYMENT,
        round(CAST(sum(short) FILTER (WHERE d BETWEEN {-n} AND 0) AS DECIMAL(38, 9)), 2)::DOUBLE AS VL_TOT_SHORTFALL_{w}_PAYMENT"""
    for w, n in [("U3M", 90), ("U6M", 180), ("U12M", 360)]) + " FROM i GROUP BY SK_ID_CURR"

ARREARS_ROLL_RATES_SQL = """WITH m AS (
    SELECT SK_ID_BUREAU, MONTHS_BALANCE AS month, min(STATUS) AS s FROM bureau_balance WHERE MONTHS_BALANCE <= 0
    GROUP BY 1, 2 HAVING count(DISTINCT STATUS) = 1),
t AS (SELECT DISTINCT SK_ID_BUREAU, CREDIT_TYPE FROM bureau),
n AS (SELECT CREDIT_TYPE, a.s AS FROM_STATUS, b.s AS TO_STATUS, count(*) AS STEPS
      FROM m a JOIN m b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.month = a.month + 1 LEFT JOIN t ON t.SK_ID_BUREAU = a.SK_ID_BUREAU GROUP BY ALL)
SELECT *, STEPS / sum(STEPS) OVER (PARTITION BY CREDIT_TYPE, FROM_STATUS) AS SHARE FROM n"""

LOAN_VINTAGE_CURVES_SQL = """WITH a AS (
    SELECT SK_ID_CURR, SAFRA FROM application_train
    UNION ALL SELECT SK_ID_CURR, SAFRA FROM application_test WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application_train)),
r AS (SELECT SK_ID_CURR, SK_ID_PREV, MONTHS_BALANCE AS m, SK_DPD_DEF > 0 AS late FROM pos_cash_balance WHERE MONTHS_BALANCE <= 0),
l AS (SELECT SK_ID_CURR, SK_ID_PREV, min(m) AS b, min(m) FILTER (WHERE late) AS first_late FROM r GROUP BY 1, 2),
c AS (SELECT CAST(strftime(make_date(CAST(SAFRA // 100 AS INT), CAST(SAFRA % 100 AS INT), 1) + to_months(CAST(b AS INT)), '%Y%m') AS INT) AS COHORT, b, first_late
      FROM l JOIN a USING (SK_ID_CURR)),
k AS (SELECT COHORT, unnest(range(0, max(-b) + 1)) AS k FROM c GROUP BY COHORT)
SELECT COHORT, CAST(k AS INT) AS MONTHS_ON_BOOK, count(*) AS LOANS, count(*) FILTER (WHERE first_late <= b + k) AS LATE_LOANS,
       count(*) FILTER (WHERE first_late <= b + k) / count(*) AS LATE_SHARE
FROM c JOIN k USING (COHORT) WHERE b + k <= 0 GROUP BY 1, 2"""
