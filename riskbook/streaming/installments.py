"""Keep the instalments book current while payment rows arrive on a stream.

Every stored row holds a contract's features and the running sums, counts, minima and maxima that
they come from.  Each micro-batch rolls up its own payments in one aggregate, adds the running values of the
contracts that it touches, and writes only those rows.  ``foreachBatch`` then records the batch id; a batch id
already recorded is skipped, a batch that was cut short starts from the batches before it, and the checkpoint
restores the offsets, so a restart neither drops nor double-counts a row.

The current book is each contract's row from the latest batch that touched it.  So that readers
need not go through ever more batches, every ``WHOLE_EVERY``-th batch also writes the whole book,
and reading starts from the last such copy.  Once the whole table has been read, the current book
equals the batch book.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators.books import FRACTIONAL, BookSpec, quote_ident, round_columns
from riskbook.plans.book_specs import INSTALLMENTS
from riskbook.session import dataset_store
from riskbook.sources.store import exists
from riskbook.sources.tables import read_table_stream

WHOLE_EVERY = 32
RUNNING = "_running"


def _paths(spark: SparkSession, source_dir: str) -> dict[str, str]:
    base = f"{dataset_store(spark, source_dir)}/stream/installments_running"
    return {"checkpoint": f"{base}/_checkpoint", "changes": f"{base}/changes", "whole": f"{base}/whole",
            "commits": f"{base}/commits"}


def last_batch(spark: SparkSession, commits: str) -> int:
    """Highest recorded batch id, -1 before the first; batches are recorded in order."""
    if not exists(spark, commits):
        return -1
    return spark.read.parquet(commits).agg(F.max("BATCH_ID")).collect()[0][0]


def book_after(spark: SparkSession, source_dir: str, batch_id: int, key: str = "SK_ID_PREV") -> DataFrame:
    """The book once ``batch_id`` has been written: every contract's latest row."""
    p = _paths(spark, source_dir)
    start = batch_id // WHOLE_EVERY * WHOLE_EVERY  # the first batch after the last whole copy
    parts = [f"{p['changes']}/batch={i}" for i in range(start, batch_id + 1)]
    parts = [spark.read.parquet(path).withColumn("_batch", F.lit(i)) for i, path in enumerate(parts, start)]
    if start:
        parts.append(spark.read.parquet(f"{p['whole']}/batch={start - 1}").withColumn("_batch", F.lit(start - 1)))
    rows = reduce(DataFrame.unionByName, parts)
    latest = rows.groupBy(key).agg(F.max("_batch").alias("_batch"))
    return rows.join(latest, [key, "_batch"], "left_semi").drop("_batch")


def current_book(spark: SparkSession, source_dir: str) -> DataFrame | None:
    last = last_batch(spark, _paths(spark, source_dir)["commits"])
    return None if last < 0 else book_after(spark, source_dir, last).drop(RUNNING)


def merged_features(payments: DataFrame, before: DataFrame | None, spec: BookSpec = INSTALLMENTS) -> DataFrame:
    """Features, with their running values, of every contract that has new ``payments``; ``before`` holds the stored rows.

    A mean is kept as a sum and a count, so that all running values can be merged.
    """
    def parts(agg: str) -> tuple[str, ...]:
        return ("sum", "count") if agg == "avg" else (agg,)

    fractional = frozenset(f.name for f in payments.schema.fields if isinstance(f.dataType, FRACTIONAL))
    features = [(name, agg, rounded) for (name, _, rounded), agg in zip(
        spec.features(fractional=fractional), [agg for m in spec.measures for _ in spec.conditions for _, agg in spec.aggregates(m)])]
    running = replace(spec, aggregates=lambda m: [(tag, part) for tag, agg in spec.aggregates(m) for part in parts(agg)])
    names = [(f"{name}_{part}", part) for name, agg, _ in features for part in parts(agg)]
    rows = payments.groupBy(spec.key).agg(*[F.expr(sql).alias(name) for (name, _), (_, sql, _) in zip(names, running.features())])
    if before is not None:
        stored = before.join(rows.select(spec.key), spec.key, "left_semi").select(spec.key, f"{RUNNING}.*")
        rows = rows.unionByName(stored).groupBy(spec.key).agg(
            *[F.expr(f"{'sum' if part == 'count' else part}({quote_ident(name)})").alias(name) for name, part in names])
    book = rows.select(spec.key, *[
        (F.try_divide(f"{name}_sum", f"{name}_count") if agg == "avg" else F.col(f"{name}_{agg}")).alias(name) for name, agg, _ in features],
        F.struct(*[name for name, _ in names]).alias(RUNNING))
    return round_columns(book, [name for name, _, rounded in features if rounded], spec.digits)


def add_payments(spark: SparkSession, source_dir: str, payments: DataFrame, batch_id: int) -> None:
    """Bring the book up to date with a batch of payments; a repeated batch id changes nothing."""
    last = last_batch(spark, _paths(spark, source_dir)["commits"])
    if batch_id > last:
        add_to_book(spark, source_dir, merged_features(payments, book_after(spark, source_dir, last) if last >= 0 else None), batch_id)


def add_to_book(spark: SparkSession, source_dir: str, changed: DataFrame, batch_id: int) -> None:
    """Store the changed contracts' rows of a batch; a repeated batch id changes nothing."""
    p = _paths(spark, source_dir)
    if batch_id <= last_batch(spark, p["commits"]):
        return
    changed.write.mode("overwrite").parquet(f"{p['changes']}/batch={batch_id}")
    if (batch_id + 1) % WHOLE_EVERY == 0:
        book_after(spark, source_dir, batch_id).write.mode("overwrite").parquet(f"{p['whole']}/batch={batch_id}")
    spark.createDataFrame([(batch_id,)], "BATCH_ID long").coalesce(1).write.mode("append").parquet(p["commits"])


def run_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every payment row available now, then stop; safe to rerun after any failure."""
    p = _paths(spark, source_dir)
    rows = read_table_stream(spark, source_dir, "installments_payments", max_files_per_trigger)
    query = (rows.writeStream
             .option("checkpointLocation", p["checkpoint"])
             .foreachBatch(lambda df, batch_id: add_payments(spark, source_dir, df, batch_id))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_installments_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the stream to the end of the available input and return the stored book."""
    run_stream(spark, source_dir)
    book = current_book(spark, source_dir)
    if book is None:
        raise RuntimeError("the stream committed no batch")
    return book
