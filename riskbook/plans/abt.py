"""Analytical base table: each applicant with its bureau and previous-application features.

The books are one row per ``SK_ID_CURR``, so the two left joins keep the application row
count; both facts are checked before the table is written.  The same screened
previous-application book serves the training and the scoring table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.operators.books import attach_books, quote_ident, sql_literal
from riskbook.plans.feature_store import BUREAU_BOOK_SQL, PREVIOUS_APPLICATION_BOOK_SQL, book_path, load_book
from riskbook.session import derived_store
from riskbook.sources.store import write_book
from riskbook.sources.tables import read_table

KEY = "SK_ID_CURR"


def check_unique_key(df: DataFrame, key: str, what: str) -> None:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("k")).collect()[0]
    if row["n"] != row["k"]:
        raise ValueError(f"{what} has {row['n']} rows but {row['k']} distinct {key}")


def abt_path(spark: SparkSession, source_dir: str, which: str) -> str:
    return f"{derived_store(spark, source_dir)}/abt/application_{which}"


def build_abt(spark: SparkSession, source_dir: str, which: str = "train") -> DataFrame:
    """Write the wide ABT (one column per feature) for ``which`` in {train, test}; return it."""
    apps = read_table(spark, source_dir, f"application_{which}")
    bureau = load_book(spark, source_dir, "bureau_book")
    previous = load_book(spark, source_dir, "previous_application_book_screened")
    check_unique_key(bureau, KEY, "bureau_book")
    check_unique_key(previous, KEY, "previous_application_book_screened")
    n_apps = apps.count()
    path = abt_path(spark, source_dir, which)
    write_book(attach_books(apps, [bureau, previous], KEY, n_apps), path)
    written = spark.read.parquet(path)
    n_abt = written.count()
    if n_apps != n_abt:
        raise ValueError(f"the ABT has {n_abt} rows for {n_apps} applications")
    return written


def load_abt(spark: SparkSession, source_dir: str, which: str = "train") -> DataFrame:
    from riskbook.sources.store import exists
    path = abt_path(spark, source_dir, which)
    if not exists(spark, path):
        return build_abt(spark, source_dir, which)
    return spark.read.parquet(path)


def with_columns(spark: SparkSession, source_dir: str, table: DataFrame, columns: list[str]) -> DataFrame:
    """``table`` with those of ``columns`` that screening has since dropped, from the full previous-application book.

    A saved model keeps its columns; which ones pass the screening can change with the data.
    """
    if all(c in table.columns for c in columns):
        return table
    full = load_book(spark, source_dir, "previous_application_book")
    return table.join(full.select(KEY, *[c for c in columns if c in full.columns and c not in table.columns]), KEY, "left")


def abt_long(abt: DataFrame, ids: Sequence[str] = (KEY,)) -> DataFrame:
    """(ids, FEATURE, NUM_VALUE, TEXT_VALUE): numbers in NUM_VALUE, text in TEXT_VALUE."""
    parts = []
    for f in abt.schema.fields:
        if f.name in ids:
            continue
        ident = quote_ident(f.name)
        if isinstance(f.dataType, T.StringType):
            parts.append(f"{sql_literal(f.name)}, CAST(NULL AS DOUBLE), {ident}")
        else:
            parts.append(f"{sql_literal(f.name)}, CAST({ident} AS DOUBLE), CAST(NULL AS STRING)")
    return abt.select(*ids, F.expr(f"stack({len(parts)}, {', '.join(parts)}) AS (FEATURE, NUM_VALUE, TEXT_VALUE)"))


def application_abt_train(spark: SparkSession, source_dir: str) -> DataFrame:
    return abt_long(build_abt(spark, source_dir, "train"))


def application_abt_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return abt_long(build_abt(spark, source_dir, "test"))


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------

_NUMBERS = ["SAFRA", "CNT_CHILDREN", "DAYS_BIRTH", "DAYS_EMPLOYED", "REGION_RATING_CLIENT", "AMT_INCOME_TOTAL", "AMT_CREDIT",
            "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_REGISTRATION", "DAYS_LAST_PHONE_CHANGE", "EXT_SOURCE_2", "EXT_SOURCE_3",
            "YEARS_BEGINEXPLUATATION_MEDI", "OWN_CAR_AGE"]
_TEXTS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE",
          "ORGANIZATION_TYPE"]


def _abt_sql(table: str, numbers: list[str]) -> str:
    """Application columns as they are, and every history feature that is known for enough applicants."""
    return f"""
        WITH bureau_features AS ({BUREAU_BOOK_SQL}), previous_features AS ({PREVIOUS_APPLICATION_BOOK_SQL}),
        kept AS (
            SELECT DISTINCT FEATURE FROM bureau_features
            UNION ALL
            SELECT FEATURE FROM previous_features GROUP BY FEATURE
            HAVING round(100.0 * count(*) FILTER (WHERE VALUE IS NULL) / count(*), 2) < 70),
        history AS (FROM bureau_features UNION ALL FROM previous_features)
        SELECT a.SK_ID_CURR, kept.FEATURE, VALUE AS NUM_VALUE, NULL::VARCHAR AS TEXT_VALUE
        FROM {table} AS a CROSS JOIN kept
        LEFT JOIN history ON history.SK_ID_CURR = a.SK_ID_CURR AND history.FEATURE = kept.FEATURE
        UNION ALL
        SELECT SK_ID_CURR, FEATURE, NUM_VALUE, NULL
        FROM (SELECT SK_ID_CURR, {", ".join(f"{c}::DOUBLE AS {c}" for c in numbers)} FROM {table})
        UNPIVOT INCLUDE NULLS (NUM_VALUE FOR FEATURE IN ({", ".join(numbers)}))
        UNION ALL
        SELECT SK_ID_CURR, FEATURE, NULL, TEXT_VALUE
        FROM (SELECT SK_ID_CURR, {", ".join(_TEXTS)} FROM {table})
        UNPIVOT INCLUDE NULLS (TEXT_VALUE FOR FEATURE IN ({", ".join(_TEXTS)}))"""


APPLICATION_ABT_TRAIN_SQL = _abt_sql("application_train", ["TARGET", *_NUMBERS])
APPLICATION_ABT_TEST_SQL = _abt_sql("application_test", _NUMBERS)

__all__ = ["build_abt", "load_abt", "abt_long", "application_abt_train", "application_abt_test", "book_path"]
