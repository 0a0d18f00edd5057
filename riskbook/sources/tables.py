"""Input tables of the credit-risk jobs, read with declared schemas.

Each table is one Parquet file (or folder) named after the table inside a source folder,
or a CSV export with a header row.  Reading with a declared schema avoids inference passes
over the data and pins the column types every job relies on.  Floating NaN is turned into
NULL on entry, because the analyses treat NaN as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


_APPLICATION_COLUMNS = [
    ("SK_ID_CURR", L), ("TARGET", I), ("SAFRA", I), ("NAME_CONTRACT_TYPE", S), ("CODE_GENDER", S),
    ("FLAG_OWN_CAR", S), ("CNT_CHILDREN", I), ("AMT_INCOME_TOTAL", D), ("AMT_CREDIT", D),
    ("AMT_ANNUITY", D), ("AMT_GOODS_PRICE", D), ("NAME_INCOME_TYPE", S), ("NAME_EDUCATION_TYPE", S),
    ("OCCUPATION_TYPE", S), ("ORGANIZATION_TYPE", S), ("DAYS_BIRTH", I), ("DAYS_EMPLOYED", I),
    ("DAYS_REGISTRATION", D), ("DAYS_LAST_PHONE_CHANGE", D), ("EXT_SOURCE_2", D), ("EXT_SOURCE_3", D),
    ("YEARS_BEGINEXPLUATATION_MEDI", D), ("OWN_CAR_AGE", D), ("REGION_RATING_CLIENT", I),
]

SCHEMAS: dict[str, T.StructType] = {
    "application_train": _schema(*_APPLICATION_COLUMNS),
    "application_test": _schema(*[c for c in _APPLICATION_COLUMNS if c[0] != "TARGET"]),
    "bureau": _schema(
        ("SK_ID_CURR", L), ("SK_ID_BUREAU", L), ("CREDIT_ACTIVE", S), ("CREDIT_CURRENCY", S),
        ("DAYS_CREDIT", I), ("CREDIT_DAY_OVERDUE", I), ("DAYS_CREDIT_ENDDATE", D), ("DAYS_ENDDATE_FACT", D),
        ("AMT_CREDIT_MAX_OVERDUE", D), ("CNT_CREDIT_PROLONG", I), ("AMT_CREDIT_SUM", D),
        ("AMT_CREDIT_SUM_DEBT", D), ("AMT_CREDIT_SUM_LIMIT", D), ("AMT_CREDIT_SUM_OVERDUE", D),
        ("CREDIT_TYPE", S), ("DAYS_CREDIT_UPDATE", I), ("AMT_ANNUITY", D)),
    "bureau_balance": _schema(("SK_ID_BUREAU", L), ("MONTHS_BALANCE", I), ("STATUS", S)),
    "previous_application": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NAME_CONTRACT_TYPE", S), ("AMT_ANNUITY", D),
        ("AMT_APPLICATION", D), ("AMT_CREDIT", D), ("AMT_GOODS_PRICE", D), ("WEEKDAY_APPR_PROCESS_START", S),
        ("NAME_CASH_LOAN_PURPOSE", S), ("NAME_CONTRACT_STATUS", S), ("DAYS_DECISION", I),
        ("NAME_PAYMENT_TYPE", S), ("CODE_REJECT_REASON", S), ("NAME_TYPE_SUITE", S), ("NAME_CLIENT_TYPE", S),
        ("NAME_GOODS_CATEGORY", S), ("NAME_PORTFOLIO", S), ("NAME_PRODUCT_TYPE", S), ("CHANNEL_TYPE", S),
        ("SELLERPLACE_AREA", I), ("NAME_SELLER_INDUSTRY", S), ("CNT_PAYMENT", D), ("NAME_YIELD_GROUP", S),
        ("PRODUCT_COMBINATION", S), ("DAYS_FIRST_DUE", D), ("DAYS_TERMINATION", D)),
    "pos_cash_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", I), ("CNT_INSTALMENT", D),
        ("CNT_INSTALMENT_FUTURE", D), ("NAME_CONTRACT_STATUS", S), ("SK_DPD", I), ("SK_DPD_DEF", I)),
    "credit_card_balance": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("MONTHS_BALANCE", I), ("AMT_BALANCE", D),
        ("AMT_CREDIT_LIMIT_ACTUAL", I), ("AMT_DRAWINGS_CURRENT", D), ("AMT_DRAWINGS_ATM_CURRENT", D),
        ("AMT_PAYMENT_CURRENT", D), ("AMT_TOTAL_RECEIVABLE", D), ("CNT_DRAWINGS_CURRENT", I),
        ("NAME_CONTRACT_STATUS", S), ("SK_DPD", I), ("SK_DPD_DEF", I)),
    "installments_payments": _schema(
        ("SK_ID_PREV", L), ("SK_ID_CURR", L), ("NUM_INSTALMENT_VERSION", I), ("NUM_INSTALMENT_NUMBER", I),
        ("DAYS_INSTALMENT", D), ("DAYS_ENTRY_PAYMENT", D), ("AMT_INSTALMENT", D), ("AMT_PAYMENT", D)),
}

CREDIT_TABLES = list(SCHEMAS)

# Id columns of the data model: never features.
ID_COLUMNS = ("SK_ID_CURR", "SK_ID_PREV", "SK_ID_BUREAU")
TARGET = "TARGET"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL so that every analysis treats it as missing."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one credit table from Parquet with its declared schema."""
    schema = SCHEMAS[name]
    return nan_to_null(spark.read.schema(schema).parquet(table_path(source_dir, name)))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV export (header row) with the declared schema of ``name``."""
    return nan_to_null(spark.read.schema(SCHEMAS[name]).option("header", True).csv(path))


def read_tables(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in (names or CREDIT_TABLES)}


#: A batch of a stream takes files up to this size together: each batch has a fixed cost, however small its files are.
BATCH_BYTES = 1 << 30


def read_table_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one credit table as a stream of its files, in file order; batches are limited by size, or by files when a number is given.

    A table stored as a folder of part files streams that folder; a table stored as a single
    file streams its parent folder with a file-name filter.
    """
    path = table_path(source_dir, name)
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(SCHEMAS[name]).option(*limit)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    else:
        stream = reader.parquet(path)
    return nan_to_null(stream)
