"""The credit feature books as specs: keys, look-back windows, measures and naming rules."""

from __future__ import annotations

from riskbook.operators.books import BookSpec, by_name_rule, equals_sql, indicator_sql, look_back_sql

# Look-back windows in months and days, labelled "last k months".
MONTH_WINDOWS_4 = (("U3M", 3), ("U6M", 6), ("U9M", 9), ("U12M", 12))
MONTH_WINDOWS_3 = (("U3M", 3), ("U6M", 6), ("U12M", 12))
DAY_WINDOWS_4 = (("U3M", 90), ("U6M", 180), ("U9M", 270), ("U12M", 360))
DAY_WINDOWS_3 = (("U3M", 90), ("U6M", 180), ("U12M", 360))


def windows(offset_col: str, spec) -> tuple:
    return tuple((label, look_back_sql(offset_col, h)) for label, h in spec)


# Bureau-balance statuses turned into indicators: closed, no arrears, unknown, 1 month late.
BUREAU_BALANCE_STATUSES = ("C", "0", "X", "1")

BUREAU_BALANCE = BookSpec(
    key="SK_ID_BUREAU",
    measures=tuple(f"STATUS_{s}" for s in BUREAU_BALANCE_STATUSES),
    measure_exprs={f"STATUS_{s}": indicator_sql(equals_sql("STATUS", s)) for s in BUREAU_BALANCE_STATUSES},
    conditions=windows("MONTHS_BALANCE", MONTH_WINDOWS_4),
    aggregates=lambda m: (("QT_TT", "count"), ("QT_MED", "avg"), ("QT_MAX", "max"), ("QT_MIN", "min")),
    suffix="BUREAU_BL",
)

# Bureau measures: day offsets take max/min, amounts and counts take sum/mean.
BUREAU_MEASURES = (
    "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "AMT_CREDIT_MAX_OVERDUE",
    "CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT",
    "AMT_CREDIT_SUM_OVERDUE", "DAYS_CREDIT_UPDATE", "AMT_ANNUITY",
)

BUREAU = BookSpec(
    key="SK_ID_CURR",
    measures=BUREAU_MEASURES,
    conditions=windows("DAYS_CREDIT", DAY_WINDOWS_4) + (
        ("CRED_ACT_CLD", equals_sql("upper(CREDIT_ACTIVE)", "CLOSED")),
        ("CRED_ACT_ACT", equals_sql("upper(CREDIT_ACTIVE)", "ACTIVE")),
        ("CRED_CURR_1", equals_sql("upper(CREDIT_CURRENCY)", "CURRENCY 1")),
    ),
    aggregates=by_name_rule([(lambda m: "DAY" in m, (("QT_MAX", "max"), ("QT_MIN", "min")))],
                            (("VL_TOT", "sum"), ("VL_MED", "avg"))),
    suffix="BUREAU",
)

POS_CASH = BookSpec(
    key="SK_ID_PREV",
    measures=("CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "SK_DPD", "SK_DPD_DEF"),
    conditions=windows("MONTHS_BALANCE", MONTH_WINDOWS_3),
    aggregates=by_name_rule([(lambda m: "DPD" in m, (("QT_TOT", "sum"), ("QT_MED", "avg")))],
                            (("VL_MED", "avg"),)),
    suffix="POS_CASH",
)

CREDIT_CARD_MEASURES = (
    "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_CURRENT", "AMT_DRAWINGS_ATM_CURRENT",
    "AMT_PAYMENT_CURRENT", "AMT_TOTAL_RECEIVABLE", "CNT_DRAWINGS_CURRENT", "SK_DPD", "SK_DPD_DEF",
)

CREDIT_CARD = BookSpec(
    key="SK_ID_PREV",
    measures=CREDIT_CARD_MEASURES,
    conditions=windows("MONTHS_BALANCE", MONTH_WINDOWS_3),
    aggregates=by_name_rule([(lambda m: "DPD" in m, (("QT_TOT", "sum"), ("QT_MED", "avg")))],
                            (("VL_TOT", "sum"), ("VL_MED", "avg"))),
    suffix="CRED_CARD",
)

INSTALLMENTS = BookSpec(
    key="SK_ID_PREV",
    measures=("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"),
    conditions=windows("DAYS_INSTALMENT", DAY_WINDOWS_3),
    aggregates=by_name_rule([(lambda m: "DAYS" in m, (("QT_MAX", "max"), ("QT_MIN", "min")))],
                            (("VL_TOT", "sum"), ("VL_MED", "avg"))),
    suffix="INSTALLMENTS",
)

# Contract columns of earlier applications rolled up per applicant with the contract books.
PREVIOUS_CONTRACT_MEASURES = (
    "AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_GOODS_PRICE", "DAYS_FIRST_DUE", "DAYS_TERMINATION",
)


def previous_application_spec(book_features: tuple[str, ...]) -> BookSpec:
    return BookSpec(
        key="SK_ID_CURR",
        measures=PREVIOUS_CONTRACT_MEASURES + tuple(book_features),
        conditions=windows("DAYS_DECISION", DAY_WINDOWS_3),
        aggregates=by_name_rule([(lambda m: "DPD" in m or "DAY" in m, (("QT_MAX", "max"),))],
                                (("VL_MED", "avg"),)),
        suffix="PREV_APP",
    )
