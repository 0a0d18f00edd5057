"""Fitted imputation, encoding and scaling: fit on one table, apply to another."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskbook.operators import prep


def test_mode_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,)], "c string")
    assert prep.fit_mode_imputer(df, ["c"]).get_steps()[0]["value"] == "a"


def test_unseen_level_gives_all_zeros(spark):
    train = spark.createDataFrame([("a",), ("b",)], "c string")
    test = spark.createDataFrame([("c",), (None,)], "c string")
    out = prep.fit_one_hot(train, ["c"]).transform(test).collect()
    assert all(r["c_a"] == 0 and r["c_b"] == 0 for r in out)


def test_missing_input_column_is_an_error(spark):
    model = prep.fit_one_hot(spark.createDataFrame([("a",)], "c string"), ["c"])
    with pytest.raises(ValueError):
        model.transform(spark.createDataFrame([(1,)], "d int"))


def test_unknown_ordinal_value_fails_the_job(spark):
    model = prep.ordinal_encoder("e", ["low", "high"])
    ok = model.transform(spark.createDataFrame([("high",), (None,)], "e string")).collect()
    assert [r["e_ORD"] for r in ok] == [1, None]
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([("other",)], "e string")).collect()


def test_sentinel_mean_fill_and_saved_round_trip(spark, tmp_path):
    train = spark.createDataFrame([(1.0,), (3.0,), (365243.0,), (None,)], "d double")
    model = prep.fit_mean_imputer(train, ["d"], {"d": [365243]})
    path = str(tmp_path / "m")
    PipelineModel(stages=[model]).write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    test = spark.createDataFrame([(None,), (365243.0,), (5.0,)], "d double")
    assert [r["d"] for r in loaded.transform(test).collect()] == [2.0, 2.0, 5.0]


def test_robust_and_standard_scaling(spark):
    train = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, None]], "x double")
    r = prep.fit_robust_scaler(train, ["x"]).transform(spark.createDataFrame([(None,), (4.0,)], "x double")).collect()
    # Filled training values 1, 2, 3, 4, 2.5: median 2.5, quartiles 2 and 3.
    assert [row["x"] for row in r] == [0.0, 1.5]
    s = prep.fit_standard_scaler(train, ["x"]).transform(spark.createDataFrame([(2.5,)], "x double")).collect()
    assert s[0]["x"] == 0.0


def test_crossfit_encoding_never_uses_the_rows_own_fold(spark):
    rows = [(i, "k" if i % 2 else "m", int(i % 3 == 0), i % 5) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, c string, y int, f int")
    out = {r["id"]: r["te"] for r in prep.crossfit_target_encoding(df, "c", "y", "f", "te").collect()}
    for i, c, y, f in rows[:10]:
        others = [(cc, yy) for _, cc, yy, ff in rows if ff != f]
        p = sum(yy for _, yy in others) / len(others)
        v = sum((yy - p) ** 2 for _, yy in others) / len(others)
        lvl = [yy for cc, yy in others if cc == c]
        n, m = len(lvl), sum(lvl) / len(lvl)
        s = sum((yy - m) ** 2 for yy in lvl) / n
        w = n * v / (n * v + s)
        assert math.isclose(out[i], w * m + (1 - w) * p, rel_tol=1e-9)
    assert F is not None


def test_target_encodings_of_many_columns_survive_saving(spark, tmp_path):
    rows = [("abc"[i % 3] if i % 5 else None, i % 40 // 20, int(i % 4 == 0)) for i in range(120)]
    df = spark.createDataFrame(rows, "a string, b int, y int")
    model = prep.fit_smoothed_target_encoders(df, {"a": "a", "b": "b_te"}, "y").then(
        prep.fit_blended_target_encoders(df, {"b": "b_blend"}, "y"))
    model.write().save(str(tmp_path / "model"))
    new = spark.createDataFrame([("a", 0, 1), ("c", 1, 2), ("new", 7, 3), (None, None, 4)], "a string, b int, id int")
    got = prep.ColumnTransformModel.load(str(tmp_path / "model")).transform(new)
    assert got.columns == ["a", "b", "id", "b_te", "b_blend"]
    p = sum(y for *_, y in rows) / len(rows)
    v = p * (1 - p)

    def smoothed(column, value):
        ys = [r[2] for r in rows if r[column] == value and value is not None]
        w = 1 / (1 + math.exp(-(len(ys) - 20) / 10))
        return w * sum(ys) / len(ys) + (1 - w) * p if ys else p

    def blended(value):
        ys = [r[2] for r in rows if r[1] == value]
        if not ys:
            return p
        m = sum(ys) / len(ys)
        w = len(ys) * v / (len(ys) * v + m * (1 - m))
        return w * m + (1 - w) * p

    for r, (a, b, _) in zip(got.orderBy("id").collect(), new.orderBy("id").collect()):
        for found, wanted in ((r.a, smoothed(0, a)), (r.b_te, smoothed(1, b)), (r.b_blend, blended(b))):
            assert math.isclose(found, wanted, rel_tol=1e-12)


def test_one_hot_long_form_keeps_levels_that_differ_only_in_case(spark, sf001, tmp_path):
    from riskbook.plans import preparation
    for which in ("train", "test"):
        table = spark.read.parquet(f"{sf001}/application_{which}.parquet")
        table.selectExpr("* EXCEPT (CODE_GENDER)", "if(SK_ID_CURR % 2 = 0, 'f', 'F') AS CODE_GENDER").write.parquet(
            str(tmp_path / f"application_{which}.parquet"))
    rows = preparation.one_hot_encoding(spark, str(tmp_path)).where("FEATURE = 'CODE_GENDER'").collect()
    assert {(r.LEVEL, r.VALUE, r.SK_ID_CURR % 2) for r in rows} == {("f", 1, 0), ("F", 0, 0), ("f", 0, 1), ("F", 1, 1)}


def test_renamed_table_is_written_beside_its_names(spark, sf001):
    from riskbook.plans import preparation
    names = {r.NEW_NAME: r.ORIGINAL_NAME for r in preparation.feature_renaming(spark, sf001).collect()}
    renamed = spark.read.parquet(preparation.renamed_path(spark, sf001))
    source = spark.read.parquet(f"{sf001}/application_train.parquet")
    assert [names.get(c, c) for c in renamed.columns] == source.columns and renamed.count() == source.count()


def test_encodings_of_several_columns_share_one_projection(spark):
    df = spark.createDataFrame([("a", "x", 1), ("b", "y", 0), ("a", None, 0)], "c string, d string, y int")
    out = prep.fit_smoothed_target_encoders(df, {"c": "c", "d": "d_TE"}, "y").transform(df)
    assert out.columns == ["c", "d", "y", "d_TE"]
    # One projection for each table of encodings, and one for the rows.
    assert out._jdf.queryExecution().analyzed().toString().count("Project [") == 3
    assert next(r["d_TE"] for r in out.collect() if r["d"] is None) == pytest.approx(1 / 3)
