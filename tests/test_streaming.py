"""The streamed instalments book equals the batch book, across restarts."""

import os
import tempfile

from riskbook.operators.books import attach_books, build_book
from riskbook.plans.book_specs import INSTALLMENTS
from riskbook.sources.tables import SCHEMAS
from riskbook.streaming import installments


def test_stream_with_restart_equals_batch(spark):
    # Made-up payments of three contracts, with an exact repeat and a late row in the second file.
    first = [(1, 9, 1, 1, -30.0, -29.0, 100.0, 100.0), (2, 9, 1, 1, -400.0, -399.0, 50.0, None)]
    second = [(1, 9, 1, 2, -60.0, -58.0, 100.0, 90.0), (1, 9, 1, 2, -60.0, -58.0, 100.0, 90.0),
              (3, 8, 1, 1, 10.0, None, 20.0, 20.0), (2, 9, 1, 2, -100.0, -100.0, 50.0, 50.0)]
    source = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    table = os.path.join(source, "installments_payments.parquet")
    schema = SCHEMAS["installments_payments"]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(table)
    installments.run_stream(spark, source)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(table)
    installments.run_stream(spark, source)
    installments.run_stream(spark, source)
    got = installments.current_book(spark, source)
    want = build_book(spark.createDataFrame(first + second, schema), INSTALLMENTS)
    assert got.count() == 3
    assert got.exceptAll(want.select(got.columns)).count() == 0
    assert want.select(got.columns).exceptAll(got).count() == 0


def test_latest_rows_are_read_across_whole_copies_of_the_book(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(installments, "WHOLE_EVERY", 2)
    source, want = str(tmp_path), {}
    for batch in range(5):
        changed = {batch: batch, 0: 10 * batch}  # a new contract, and one that changes in every batch
        want |= changed
        rows = spark.createDataFrame(list(changed.items()), "SK_ID_PREV long, QT long")
        installments.add_to_book(spark, source, rows, batch)
        installments.add_to_book(spark, source, rows.withColumn("QT", rows.QT + 1), batch)  # a repeat is ignored
        assert sorted(map(tuple, installments.current_book(spark, source).collect())) == sorted(want.items())


def test_small_files_share_a_batch(spark, tmp_path):
    rows = spark.range(40).selectExpr("id % 7 AS SK_ID_PREV", "id AS SK_ID_CURR", "1 AS NUM_INSTALMENT_VERSION", "CAST(id AS INT) AS NUM_INSTALMENT_NUMBER",
                                      "-10D AS DAYS_INSTALMENT", "-9D AS DAYS_ENTRY_PAYMENT", "5D AS AMT_INSTALMENT", "5D AS AMT_PAYMENT")
    rows.repartition(5).write.parquet(str(tmp_path / "installments_payments.parquet"))
    assert installments.stream_installments_book(spark, str(tmp_path)).count() == 7
    assert installments.last_batch(spark, installments._paths(spark, str(tmp_path))["commits"]) == 0


def test_a_batch_cut_short_counts_its_payments_once(spark, tmp_path):
    # Made-up payments of two contracts.
    schema = SCHEMAS["installments_payments"]
    batches = [[(1, 9, 1, 1, -30.0, -29.0, 100.0, 100.0), (2, 9, 1, 1, -20.0, None, 50.0, None)],
               [(1, 9, 1, 2, -60.0, -58.0, 101.0, 90.0), (1, 9, 1, 2, -60.0, -58.0, 101.0, 90.0)]]
    first, second = [spark.createDataFrame(rows, schema) for rows in batches]
    source = str(tmp_path)
    installments.add_payments(spark, source, first, 0)
    # The second batch wrote its rows, but stopped before it recorded its id.
    written = installments.merged_features(second, installments.book_after(spark, source, 0))
    written.write.parquet(f"{installments._paths(spark, source)['changes']}/batch=1")
    for _ in range(2):
        installments.add_payments(spark, source, second, 1)
    got, want = installments.current_book(spark, source), build_book(first.unionAll(second), INSTALLMENTS)
    assert got.schema.names == want.schema.names
    assert sorted(got.collect()) == sorted(want.collect())


def test_the_stream_keeps_no_state_outside_the_book(spark, tmp_path):
    rows = spark.createDataFrame([(1, 9, 1, 1, -30.0, -29.0, 100.0, 100.0)], SCHEMAS["installments_payments"])
    rows.write.parquet(str(tmp_path / "installments_payments.parquet"))
    assert installments.stream_installments_book(spark, str(tmp_path)).count() == 1
    assert not os.path.exists(f"{installments._paths(spark, str(tmp_path))['checkpoint']}/state")


def test_streamed_rows_are_joined_with_books_that_are_not_sent_to_every_task(spark, tmp_path, capsys):
    spark.range(10).write.parquet(str(tmp_path / "rows"))
    stream = spark.readStream.schema("id long").parquet(str(tmp_path / "rows"))
    book = spark.range(0, 10, 2).selectExpr("id", "id AS value")
    query = attach_books(stream, [book], "id", 10).writeStream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(
        availableNow=True).start(str(tmp_path / "joined"), format="parquet")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    joined = spark.read.parquet(str(tmp_path / "joined"))
    assert joined.count() == 10 and joined.where("value = id").count() == 5
