"""Feature-store jobs: roll the credit history tables up into books and write them.

Books live under the dataset's store folder (see :mod:`riskbook.session`), one Parquet
folder each, replaced on every run.  Jobs that depend on another book build it first when
it is missing.  The returned DataFrames are read back from the written books, so callers
start from a short lineage.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.functions.columns import normalize_label
from riskbook.operators.books import BookSpec, attach_books, book_long, build_book, quote_ident, spread_by_key, sql_literal
from riskbook.operators.selection import null_shares
from riskbook.plans import book_specs as specs
from riskbook.session import derived_store
from riskbook.sources.store import exists, write_book
from riskbook.sources.tables import read_table

NULL_CUTOFF = 70.0


def book_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{derived_store(spark, source_dir)}/books/{name}"


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_book(df, path)
    return spark.read.parquet(path)


def load_book(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    path = book_path(spark, source_dir, name)
    if not exists(spark, path):
        BUILDERS[name](spark, source_dir)
    return spark.read.parquet(path)


def _wide_book(df: DataFrame, spec: BookSpec, segments: Sequence[tuple[str, str]] = (), rows: int | None = None) -> DataFrame:
    """A book with many features of keys that have few rows each."""
    return build_book(spread_by_key(df, [spec.key], len(spec.feature_names()) * (1 + len(segments)), rows), spec, segments)


# ---- contract-level books -------------------------------------------------------------

def build_bureau_balance_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly bureau status history rolled up per bureau credit: 64 status features."""
    bb = read_table(spark, source_dir, "bureau_balance")
    book = _wide_book(bb, specs.BUREAU_BALANCE)
    return _write_and_read(spark, book, book_path(spark, source_dir, "bureau_balance_book"))


def build_bureau_book(spark: SparkSession, source_dir: str, child_measures: tuple[str, ...] = ()) -> DataFrame:
    """Bureau credits rolled up per applicant: 154 look-back and category features.

    The bureau-balance book is attached per credit first (built when missing).  Only the
    child-book columns named in ``child_measures`` are joined: by default none is aggregated,
    so the attach is planned away and the join costs nothing.
    """
    bureau = read_table(spark, source_dir, "bureau")
    child = load_book(spark, source_dir, "bureau_balance_book")
    spec = specs.BUREAU
    if child_measures:
        bureau = attach_books(bureau, [child.select("SK_ID_BUREAU", *child_measures)], "SK_ID_BUREAU")
        spec = spec.with_measures(child_measures)
    book = _wide_book(bureau, spec)
    return _write_and_read(spark, book, book_path(spark, source_dir, "bureau_book"))


def build_pos_cash_book(spark: SparkSession, source_dir: str) -> DataFrame:
    pos = read_table(spark, source_dir, "pos_cash_balance")
    book = _wide_book(pos, specs.POS_CASH)
    return _write_and_read(spark, book, book_path(spark, source_dir, "pos_cash_book"))


def build_credit_card_book(spark: SparkSession, source_dir: str) -> DataFrame:
    cc = read_table(spark, source_dir, "credit_card_balance")
    book = _wide_book(cc, specs.CREDIT_CARD)
    return _write_and_read(spark, book, book_path(spark, source_dir, "credit_card_book"))


def build_installments_book(spark: SparkSession, source_dir: str) -> DataFrame:
    inst = read_table(spark, source_dir, "installments_payments")
    book = _wide_book(inst, specs.INSTALLMENTS)
    return _write_and_read(spark, book, book_path(spark, source_dir, "installments_book"))


# ---- per-status books -------------------------------------------------------------------

def _status_labels(df: DataFrame, column: str) -> DataFrame:
    """(value, label): every status value with its normalised form, which is made once for each value, not for each row."""
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct().select("value", normalize_label("value").alias("label"))


def status_domain(df: DataFrame, column: str = "NAME_CONTRACT_STATUS") -> list[str]:
    """Distinct normalised status values, sorted; the list names per-status columns."""
    return sorted({r["label"] for r in _status_labels(df, column).collect()})


def build_status_book(df: DataFrame, spec, column: str = "NAME_CONTRACT_STATUS") -> DataFrame:
    """Base features plus the same features within each normalised status, from one aggregate."""
    values: dict[str, list[str]] = {}
    for r in _status_labels(df, column).collect():
        values.setdefault(r["label"], []).append(sql_literal(r["value"]))
    segments = [(label, f"{quote_ident(column)} IN ({', '.join(sorted(values[label]))})") for label in sorted(values)]
    return _wide_book(df, spec, segments)


def build_pos_cash_status_book(spark: SparkSession, source_dir: str) -> DataFrame:
    pos = read_table(spark, source_dir, "pos_cash_balance")
    book = build_status_book(pos, specs.POS_CASH)
    return _write_and_read(spark, book, book_path(spark, source_dir, "pos_cash_status_book"))


def build_credit_card_status_book(spark: SparkSession, source_dir: str) -> DataFrame:
    cc = read_table(spark, source_dir, "credit_card_balance")
    book = build_status_book(cc, specs.CREDIT_CARD)
    return _write_and_read(spark, book, book_path(spark, source_dir, "credit_card_status_book"))


# ---- applicant-level book from earlier applications --------------------------------------

def attach_contract_books(prev: DataFrame, books: Sequence[DataFrame], spec: BookSpec) -> DataFrame:
    """Earlier applications with their contract books.

    Those outside all windows only say that the applicant has a row in the book, so they go without the join.
    """
    counted = F.coalesce(F.expr(" OR ".join(f"({condition})" for _, condition in spec.conditions)), F.lit(False))
    return attach_books(prev.where(counted), books, "SK_ID_PREV").unionByName(prev.where(~counted), allowMissingColumns=True)


def build_previous_application_book(spark: SparkSession, source_dir: str,
                                    cutoff: float = NULL_CUTOFF) -> DataFrame:
    """Attach the three contract books to earlier applications and roll them up per applicant.

    Writes the full book and a null-screened copy that drops every feature whose null share
    over the book's rows, in percent rounded to 2 decimals, is ``cutoff`` or more.
    """
    prev = read_table(spark, source_dir, "previous_application")
    books = [load_book(spark, source_dir, n) for n in ("pos_cash_book", "credit_card_book", "installments_book")]
    book_features = tuple(c for b in books for c in b.columns if c != "SK_ID_PREV")
    spec = specs.previous_application_spec(book_features)
    joined = attach_contract_books(prev, books, spec)
    book = _wide_book(joined, spec, rows=prev.count())
    full = _write_and_read(spark, book, book_path(spark, source_dir, "previous_application_book"))
    shares = null_shares(full, [c for c in full.columns if c != "SK_ID_CURR"])
    dropped = {name for name, pct in shares.items() if pct is not None and pct >= cutoff}
    screened = full.select(*[c for c in full.columns if c not in dropped])
    write_book(screened, book_path(spark, source_dir, "previous_application_book_screened"))
    return full


BUILDERS = {
    "bureau_balance_book": build_bureau_balance_book,
    "bureau_book": build_bureau_book,
    "pos_cash_book": build_pos_cash_book,
    "credit_card_book": build_credit_card_book,
    "installments_book": build_installments_book,
    "pos_cash_status_book": build_pos_cash_status_book,
    "credit_card_status_book": build_credit_card_status_book,
    "previous_application_book": build_previous_application_book,
    "previous_application_book_screened": build_previous_application_book,
}


# ---- query entry points ------------------------------------------------------------------

def bureau_balance_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long form (SK_ID_BUREAU, FEATURE, VALUE) of the freshly written bureau-balance book."""
    return book_long(build_bureau_balance_book(spark, source_dir), "SK_ID_BUREAU")


def bureau_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long form (SK_ID_CURR, FEATURE, VALUE) of the freshly written bureau book."""
    return book_long(build_bureau_book(spark, source_dir), "SK_ID_CURR")


def pos_cash_book(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_pos_cash_book(spark, source_dir)


def credit_card_book(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_credit_card_book(spark, source_dir)


def installments_book(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_installments_book(spark, source_dir)


def pos_cash_status_book(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_pos_cash_status_book(spark, source_dir)


def credit_card_status_book(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_credit_card_status_book(spark, source_dir)


def previous_application_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long form (SK_ID_CURR, FEATURE, VALUE) of the full previous-application book."""
    return book_long(build_previous_application_book(spark, source_dir), "SK_ID_CURR")


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------
# Written out independently of the book specs: each constant states what the job returns.

def _round2(expr: str) -> str:
    return f"round(CAST({expr} AS DECIMAL(38, 9)), 2)::DOUBLE"


def _windowed(measures, windows, offset, aggs, suffix, types=None):
    cols = []
    for m, tags in measures:
        for label, h in windows:
            for tag, agg in tags:
                value = f"{agg}(CASE WHEN {offset} >= {-h} THEN {m} END)"
                rounded = f"round({value})" if (types or {}).get(m) == "int" and agg == "sum" else _round2(value)
                cols.append(f"{rounded} AS {tag}_{m}_{label}_{suffix}")
    return ", ".join(cols)


_M3 = [("U3M", 3), ("U6M", 6), ("U12M", 12)]
_D3 = [("U3M", 90), ("U6M", 180), ("U12M", 360)]

_INT_MEASURES = {m: "int" for m in ("SK_DPD", "SK_DPD_DEF", "AMT_CREDIT_LIMIT_ACTUAL", "CNT_DRAWINGS_CURRENT")}
_POS_CASH_MEASURES = [
    ("CNT_INSTALMENT", [("VL_MED", "avg")]), ("CNT_INSTALMENT_FUTURE", [("VL_MED", "avg")]),
    ("SK_DPD", [("QT_TOT", "sum"), ("QT_MED", "avg")]), ("SK_DPD_DEF", [("QT_TOT", "sum"), ("QT_MED", "avg")])]
_CREDIT_CARD_MEASURES = [
    (m, [(("QT" if "DPD" in m else "VL") + "_TOT", "sum"), (("QT" if "DPD" in m else "VL") + "_MED", "avg")])
    for m in ["AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_CURRENT", "AMT_DRAWINGS_ATM_CURRENT",
              "AMT_PAYMENT_CURRENT", "AMT_TOTAL_RECEIVABLE", "CNT_DRAWINGS_CURRENT", "SK_DPD", "SK_DPD_DEF"]]

POS_CASH_BOOK_SQL = (f"SELECT SK_ID_PREV, {_windowed(_POS_CASH_MEASURES, _M3, 'MONTHS_BALANCE', None, 'POS_CASH', _INT_MEASURES)} "
                     "FROM pos_cash_balance GROUP BY SK_ID_PREV")

CREDIT_CARD_BOOK_SQL = (
    f"SELECT SK_ID_PREV, {_windowed(_CREDIT_CARD_MEASURES, _M3, 'MONTHS_BALANCE', None, 'CRED_CARD', _INT_MEASURES)} "
    "FROM credit_card_balance GROUP BY SK_ID_PREV")

# The normalised statuses of a monthly table, no-break spaces included; they name the columns of its per-status book.
STATUS_SQL = r"upper(regexp_replace(NAME_CONTRACT_STATUS, '[\s\x{A0}]', '_', 'g'))"


def _status_book_sql(table: str, measures, suffix: str, statuses: list[str]) -> str:
    sets = [("MONTHS_BALANCE", suffix)] + [
        (f"CASE WHEN {STATUS_SQL} = '{status}' THEN MONTHS_BALANCE END", f"{status}_{suffix}") for status in statuses]
    columns = ", ".join(_windowed(measures, _M3, offset, None, name, _INT_MEASURES) for offset, name in sets)
    return f"SELECT SK_ID_PREV, {columns} FROM {table} GROUP BY SK_ID_PREV"


def pos_cash_status_book_sql(statuses: list[str]) -> str:
    return _status_book_sql("pos_cash_balance", _POS_CASH_MEASURES, "POS_CASH", statuses)


def credit_card_status_book_sql(statuses: list[str]) -> str:
    return _status_book_sql("credit_card_balance", _CREDIT_CARD_MEASURES, "CRED_CARD", statuses)


INSTALLMENTS_BOOK_SQL = "SELECT SK_ID_PREV, " + _windowed(
    [("DAYS_INSTALMENT", [("QT_MAX", "max"), ("QT_MIN", "min")]), ("DAYS_ENTRY_PAYMENT", [("QT_MAX", "max"), ("QT_MIN", "min")]),
     ("AMT_INSTALMENT", [("VL_TOT", "sum"), ("VL_MED", "avg")]), ("AMT_PAYMENT", [("VL_TOT", "sum"), ("VL_MED", "avg")])],
    _D3, "DAYS_INSTALMENT", None, "INSTALLMENTS") + " FROM installments_payments GROUP BY SK_ID_PREV"

def _long_sql(key: str, table: str, features: list[tuple[str, str]]) -> str:
    """Long form (key, FEATURE, VALUE DOUBLE) of a grouped aggregate, every pair present."""
    cols = ", ".join(f"CAST({expr} AS DOUBLE) AS {name}" for name, expr in features)
    names = ", ".join(name for name, _ in features)
    return (f"WITH w AS (SELECT {key}, {cols} FROM {table} GROUP BY {key}) "
            f"SELECT {key}, FEATURE, VALUE FROM w UNPIVOT INCLUDE NULLS (VALUE FOR FEATURE IN ({names}))")


BUREAU_BALANCE_BOOK_SQL = _long_sql("SK_ID_BUREAU", "bureau_balance", [
    item
    for st in ["C", "0", "X", "1"] for lb, h in [("U3M", 3), ("U6M", 6), ("U9M", 9), ("U12M", 12)]
    for item in [
        (f"QT_TT_STATUS_{st}_{lb}_BUREAU_BL", f"count(CASE WHEN MONTHS_BALANCE >= {-h} THEN 1 END)"),
        (f"QT_MED_STATUS_{st}_{lb}_BUREAU_BL",
         _round2(f"avg(CASE WHEN MONTHS_BALANCE >= {-h} THEN CASE WHEN STATUS = '{st}' THEN 1 ELSE 0 END END)")),
        (f"QT_MAX_STATUS_{st}_{lb}_BUREAU_BL",
         f"max(CASE WHEN MONTHS_BALANCE >= {-h} THEN CASE WHEN STATUS = '{st}' THEN 1 ELSE 0 END END)"),
        (f"QT_MIN_STATUS_{st}_{lb}_BUREAU_BL",
         f"min(CASE WHEN MONTHS_BALANCE >= {-h} THEN CASE WHEN STATUS = '{st}' THEN 1 ELSE 0 END END)"),
    ]])

BUREAU_BOOK_SQL = _long_sql("SK_ID_CURR", "bureau", [
    item
    for m in ["CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "AMT_CREDIT_MAX_OVERDUE",
              "CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT",
              "AMT_CREDIT_SUM_OVERDUE", "DAYS_CREDIT_UPDATE", "AMT_ANNUITY"]
    for lb, cond in [("U3M", "DAYS_CREDIT >= -90"), ("U6M", "DAYS_CREDIT >= -180"), ("U9M", "DAYS_CREDIT >= -270"),
                     ("U12M", "DAYS_CREDIT >= -360"), ("CRED_ACT_CLD", "upper(CREDIT_ACTIVE) = 'CLOSED'"),
                     ("CRED_ACT_ACT", "upper(CREDIT_ACTIVE) = 'ACTIVE'"),
                     ("CRED_CURR_1", "upper(CREDIT_CURRENCY) = 'CURRENCY 1'")]
    for item in ([(f"QT_MAX_{m}_{lb}_BUREAU", _round2(f"max(CASE WHEN {cond} THEN {m} END)")),
                  (f"QT_MIN_{m}_{lb}_BUREAU", _round2(f"min(CASE WHEN {cond} THEN {m} END)"))] if "DAY" in m else
                 [(f"VL_TOT_{m}_{lb}_BUREAU", _round2(f"sum(CASE WHEN {cond} THEN {m} END)")),
                  (f"VL_MED_{m}_{lb}_BUREAU", _round2(f"avg(CASE WHEN {cond} THEN {m} END)"))])])

_CONTRACT_BOOKS = (POS_CASH_BOOK_SQL, CREDIT_CARD_BOOK_SQL, INSTALLMENTS_BOOK_SQL)

PREVIOUS_APPLICATION_BOOK_SQL = _long_sql(
    "SK_ID_CURR", "(SELECT * FROM previous_application " + " ".join(
        f"LEFT JOIN ({sql}) AS book_{i} USING (SK_ID_PREV)" for i, sql in enumerate(_CONTRACT_BOOKS)) + ")", [
        (f"{tag}_{m}_{lb}_PREV_APP", _round2(f"{agg}(CASE WHEN DAYS_DECISION >= {-h} THEN {m} END)"))
        for m in ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_GOODS_PRICE", "DAYS_FIRST_DUE", "DAYS_TERMINATION",
                  *(name for sql in _CONTRACT_BOOKS for name in re.findall(r"AS ((?:QT|VL)_\w+)", sql))]
        for tag, agg in [("QT_MAX", "max") if "DPD" in m or "DAY" in m else ("VL_MED", "avg")]
        for lb, h in _D3])
