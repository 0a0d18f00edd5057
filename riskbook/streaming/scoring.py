"""Score applications as they arrive on a stream.

New applications are left-joined to the current (static) bureau and screened
previous-application books, exactly as the scoring ABT is built, scored with the model
version that is highest when the job starts, and appended to a Parquet table partitioned by
scoring date.  Each date has a checkpoint of its own, so every applicant is scored for every date.
The file sink and the checkpoint make the output exactly-once: a restart neither drops nor repeats
an applicant.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators.books import attach_books
from riskbook.plans.abt import with_columns
from riskbook.plans.feature_store import load_book
from riskbook.plans.modelling import ensure_model
from riskbook.session import dataset_store
from riskbook.sources.store import as_date
from riskbook.sources.tables import read_table, read_table_stream

KEY = "SK_ID_CURR"


def stream_application_scoring(spark: SparkSession, source_dir: str, run_date=None) -> DataFrame:
    run_date = as_date(run_date)
    version, pipeline, inputs = ensure_model(spark, source_dir)
    base = f"{dataset_store(spark, source_dir)}/stream/application_scores/v{version}/{run_date}"
    bureau = load_book(spark, source_dir, "bureau_book")
    previous = load_book(spark, source_dir, "previous_application_book_screened")
    apps = read_table_stream(spark, source_dir, "application_test")
    rows = read_table(spark, source_dir, "application_test").count()
    enriched = with_columns(spark, source_dir, attach_books(apps, [bureau, previous], KEY, rows), inputs)
    missing = [c for c in inputs if c not in enriched.columns]
    if missing:
        raise ValueError(f"frozen feature columns missing from the stream: {missing}")
    scored = pipeline.transform(enriched.select(KEY, *inputs)).select(
        KEY, vector_to_array(F.col("probability"))[1].alias("SCORE"), F.lit(run_date).cast("date").alias("DATA_SCORE"))
    query = (scored.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{base}/_checkpoint").option("path", f"{base}/scores")
             .partitionBy("DATA_SCORE").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{base}/scores").where(F.col("DATA_SCORE") == F.lit(run_date))
