"""Seeded splits, folds and samples."""

import math

from pyspark.sql import functions as F

from riskbook.operators import sampling


def _people(spark, n=1000, parts=1):
    # Made-up applicants: one in ten defaults.
    return spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(n)], "id long, y int").repartition(parts)


def test_folds_are_balanced_per_class_and_reproducible(spark):
    a = sampling.stratified_folds(_people(spark), "id", "y", 5, seed=7)
    b = sampling.stratified_folds(_people(spark, parts=6), "id", "y", 5, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = a.join(_people(spark), "id").groupBy("y", "FOLD").count().collect()
    for y in (0, 1):
        counts = [r["count"] for r in sizes if r["y"] == y]
        assert max(counts) - min(counts) <= 1
    c = sampling.stratified_folds(_people(spark), "id", "y", 5, seed=8)
    assert sorted(a.collect()) != sorted(c.collect())


def test_holdout_takes_exactly_the_ceiling(spark):
    s = sampling.holdout_split(_people(spark, 1001), "id", 0.3, seed=1)
    assert s.where(F.col("SPLIT") == "test").count() == math.ceil(0.3 * 1001)


def test_row_sample_size_and_stability(spark):
    a = sampling.row_sample(_people(spark), "id", 85, seed=3).collect()
    b = sampling.row_sample(_people(spark, parts=4), "id", 85, seed=3).collect()
    assert len(a) == 85 and len({r["id"] for r in a}) == 85 and sorted(a) == sorted(b)
    assert sampling.row_sample(_people(spark, 50), "id", 85, seed=3).count() == 50


def test_ranks_and_samples_need_no_cross_join_and_no_single_task(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = sampling.hash_rank(df, "k", 1)
        sample = sampling.row_sample(df, "k", 1234, 1)
        for plan in (ranked, sample):
            text = plan._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" not in text and "TakeOrdered" not in text and "NestedLoop" not in text
        ranks = {r["k"]: r["_rank"] for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(ranks.values()) == list(range(1, 5001))
    assert {r["k"] for r in sample.collect()} == {k for k, rank in ranks.items() if rank <= 1234}
