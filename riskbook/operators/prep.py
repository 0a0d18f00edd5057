"""Fit-on-train, apply-anywhere column preparation: imputation, encoding and scaling.

Fitting runs Spark aggregates over the training rows and keeps only small per-column state
(a mean, a median, a level list).  That state lives in a :class:`ColumnTransformModel`, an MLlib
``Model`` that applies its steps as plain column expressions, works on streaming DataFrames, and
saves and loads inside a ``PipelineModel``.

Target encodings have a row per level, and a column can have millions of levels.  They stay in a
Parquet table that is joined to the rows, and never pass through the driver.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.operators.books import quote_ident
from riskbook.operators.order_stats import exact_quantiles, melt
from riskbook.session import store_dir

MISSING_CATEGORY = "VERIFICAR"


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.instance.encodings is not None:
            self.instance.encodings.write.parquet(f"{path}/encodings")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> ColumnTransformModel:
        model = super().load(path)
        if any(step["op"] == "lookup" for step in model.get_steps()):
            model.encodings = self.sparkSession.read.parquet(f"{path}/encodings")
        return model


class ColumnTransformModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a list of fitted column steps, each a small JSON object.

    Steps: ``fill`` (sentinel to NULL, then a fill value), ``scale`` ((x - center) / scale),
    ``onehot`` (0/1 column per level), ``lookup`` (value to number by a join with ``encodings``,
    with a default), ``ordinal`` (position in a given order; unknown values fail the job),
    ``bins`` (number of inner edges below x), ``cast``, ``drop`` and ``logit`` (the class probabilities of
    a logistic model, as a vector).

    ``encodings`` has the columns ENCODER, FEATURE, VALUE and ENCODED.
    """

    steps = Param(Params._dummy(), "steps", "JSON list of fitted column steps", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, steps: str = "[]"):
        super().__init__()
        self.encodings: DataFrame | None = None
        self._setDefault(steps="[]")
        self._set(**self._input_kwargs)

    def write(self) -> _Writer:
        return _Writer(self)

    @classmethod
    def read(cls) -> _Reader:
        return _Reader(cls)

    def get_steps(self) -> list[dict]:
        return json.loads(self.getOrDefault(self.steps))

    def then(self, other: ColumnTransformModel) -> ColumnTransformModel:
        tables = [m.encodings for m in (self, other) if m.encodings is not None]
        return steps_model(self.get_steps() + other.get_steps(), reduce(DataFrame.unionByName, tables) if tables else None)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = _columns(dataset)
        for number, step in enumerate(self.get_steps()):
            if step["op"] == "lookup":
                dataset = self._look_up(dataset, cols, step, number)
            else:
                cols.update(_apply_step(step, cols))
            for name in step.get("drop", []):
                cols.pop(name, None)
        return dataset.select(*[x.alias(c) for c, x in cols.items()])

    def _look_up(self, dataset: DataFrame, cols: dict[str, Column], step: dict, number: int) -> DataFrame:
        """Join the encodings of one column and add its output to ``cols``; Spark broadcasts them when the table is small.

        The other columns stay as they are until all steps are applied, so a wide table is projected once, not for each join.
        """
        if step["col"] not in cols:
            raise ValueError(f"input column {step['col']} is missing")
        level, encoded = f"_level_{number}", f"_encoded_{number}"
        table = self.encodings.where((F.col("ENCODER") == step["encoder"]) & (F.col("FEATURE") == step["col"])).select(
            F.col("VALUE").alias(level), F.col("ENCODED").alias(encoded))
        joined = dataset.join(table, cols[step["col"]].cast("string") == F.col(level), "left")
        cols[step["out"]] = F.coalesce(encoded, _lit_double(step["default"]))
        return joined


def _columns(dataset: DataFrame) -> dict[str, Column]:
    return {c: F.col(quote_ident(c)) for c in dataset.columns}


def _lit_double(v):
    if v is None:
        return F.lit(None).cast("double")
    return F.lit(float(v))


def _apply_step(step: dict, cols: dict[str, Column]) -> list[tuple[str, Column]]:
    if step["op"] == "drop":
        return []
    if step["op"] == "logit":
        z = sum((_lit_double(b) * cols[c] for c, b in step["weights"].items()), _lit_double(step["intercept"]))
        p = 1 / (1 + F.exp(-z))
        return [(step["out"], array_to_vector(F.array(1 - p, p)))]
    c = step["col"]
    if c not in cols:
        raise ValueError(f"input column {c} is missing")
    x = cols[c]
    op = step["op"]
    out = step.get("out", c)
    if op == "fill":
        if step.get("numeric", True):
            v = x.cast("double")
            for s in step.get("sentinels", []):
                v = F.when(v == F.lit(float(s)), F.lit(None).cast("double")).otherwise(v)
            return [(out, F.coalesce(v, _lit_double(step["value"])))]
        return [(out, F.coalesce(x, F.lit(step["value"]).cast("string")))]
    if op == "scale":
        return [(out, (x.cast("double") - _lit_double(step["center"])) / _lit_double(step["scale"]))]
    if op == "cast":
        return [(out, x.cast(step["type"]))]
    if op == "onehot":
        return [(name, F.coalesce((x == F.lit(lv)).cast("int"), F.lit(0))) for name, lv in zip(level_names(step), step["levels"])]
    if op == "ordinal":
        order = F.array(*[F.lit(v) for v in step["order"]])
        pos = F.array_position(order, x).cast("int") - 1
        fail = F.raise_error(F.concat(F.lit(f"unknown value in {c}: "), x.cast("string")))
        return [(out, F.when(x.isNull(), F.lit(None).cast("int")).when(pos >= 0, pos).otherwise(fail.cast("int")))]
    if op == "bins":
        inner = step["inner"]
        arr = F.array(*[_lit_double(e) for e in inner]) if inner else F.array().cast("array<double>")
        xv = x.cast("double")
        return [(out, F.when(xv.isNull(), F.lit(None).cast("int")).otherwise(F.size(F.filter(arr, lambda e: e < xv)).cast("int")))]
    raise ValueError(f"unknown step {op}")


def level_names(step: dict) -> list[str]:
    """Output columns of a ``onehot`` step."""
    return step.get("names") or [f"{step['col']}_{level}" for level in step["levels"]]


def steps_model(steps: list[dict], encodings: DataFrame | None = None) -> ColumnTransformModel:
    model = ColumnTransformModel(steps=json.dumps(steps))
    model.encodings = encodings
    return model


def _clean(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


# ---- columns --------------------------------------------------------------------------------

def drop_columns(names: Sequence[str]) -> ColumnTransformModel:
    """Leaves out the named columns, and doesn't mind if one is missing."""
    return steps_model([{"op": "drop", "drop": list(names)}])


def normalise_types(df: DataFrame) -> DataFrame:
    """Bring every integer column of up to 32 bits to ``int``; all other columns, and their order, stay.

    Tables stored with different integer types can then be stacked, joined and scored alike.
    """
    return df.select(*[F.col(quote_ident(f.name)).cast("int").alias(f.name) if isinstance(f.dataType, (T.ByteType, T.ShortType))
                       else F.col(quote_ident(f.name)) for f in df.schema.fields])


# ---- imputation ------------------------------------------------------------------------------

def fit_mean_imputer(df: DataFrame, columns: Sequence[str], sentinels: dict[str, Sequence[float]] | None = None
                     ) -> ColumnTransformModel:
    """Training mean of each column over non-NULL, non-sentinel values."""
    if not columns:
        return steps_model([])
    sentinels = sentinels or {}
    exprs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        for s in sentinels.get(c, []):
            v = F.when(v == F.lit(float(s)), F.lit(None).cast("double")).otherwise(v)
        exprs.append(F.avg(v).alias(f"m_{i}"))
    row = df.agg(*exprs).collect()[0]
    return steps_model([{"op": "fill", "col": c, "value": _clean(row[f"m_{i}"]),
                         "sentinels": list(sentinels.get(c, []))} for i, c in enumerate(columns)])


def exact_medians(df: DataFrame, columns: Sequence[str], probs=((1, 2),)) -> dict[str, list[float]]:
    q = exact_quantiles(melt(df, [], columns), ["FEATURE"], "VALUE", list(probs))
    out: dict[str, dict[int, float]] = {c: {} for c in columns}
    for r in q.collect():
        out[r["FEATURE"]][r["Q_INDEX"]] = r["QUANTILE"]
    return {c: [out[c].get(j) for j in range(len(probs))] for c in columns}


def fit_median_imputer(df: DataFrame, columns: Sequence[str]) -> ColumnTransformModel:
    med = exact_medians(df, columns)
    return steps_model([{"op": "fill", "col": c, "value": med[c][0]} for c in columns])


def fit_mode_imputer(df: DataFrame, columns: Sequence[str], missing: str = MISSING_CATEGORY) -> ColumnTransformModel:
    """Most frequent non-NULL training value, the smallest on ties; ``missing`` when none."""
    if not columns:
        return steps_model([])
    long = melt(df, [], columns, cast="string").where(F.col("VALUE").isNotNull())
    counts = long.groupBy("FEATURE", "VALUE").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("FEATURE").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("VALUE").alias("v"))).alias("b"))
    modes = {r["FEATURE"]: r["b"]["v"] for r in best.collect()}
    return steps_model([{"op": "fill", "col": c, "numeric": False, "value": modes.get(c, missing)} for c in columns])


# ---- encoding -------------------------------------------------------------------------------

def fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-NULL values of each column in code-point order; they become column names."""
    if not columns:
        return {}
    long = melt(df, [], columns, cast="string").where(F.col("VALUE").isNotNull())
    distinct = long.select("FEATURE", "VALUE").distinct()
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in distinct.collect():
        out[r["FEATURE"]].append(r["VALUE"])
    return {c: sorted(v) for c, v in out.items()}


def fit_one_hot(df: DataFrame, columns: Sequence[str], drop_first: bool = False, keep_input: bool = True,
                plain_names: bool = False) -> ColumnTransformModel:
    """One 0/1 column ``{col}_{level}`` per training level; unseen values and NULL give zeros.

    With ``plain_names`` other characters than letters, digits and ``_`` become ``_`` in the new names, and names that are then
    equal but for their case get a number, so that MLlib can use them whatever the levels hold.
    """
    levels = fit_levels(df, columns)
    steps = []
    for c in columns:
        lv = levels[c][1:] if drop_first else levels[c]
        step = {"op": "onehot", "col": c, "levels": lv}
        if plain_names:
            plain = [re.sub(r"\W", "_", f"{c}_{level}") for level in lv]
            lower = [name.lower() for name in plain]
            step["names"] = [name if lower.count(low) == 1 else f"{name}_{i}" for i, (name, low) in enumerate(zip(plain, lower))]
        if not keep_input:
            step["drop"] = [c]
        steps.append(step)
    return steps_model(steps)


def ordinal_encoder(column: str, order: Sequence[str], out: str | None = None) -> ColumnTransformModel:
    """Position in a caller-given order (0-based); a value outside it fails the job."""
    return steps_model([{"op": "ordinal", "col": column, "order": list(order), "out": out or f"{column}_ORD"}])


def _level_encoder(df: DataFrame, outs: dict[str, str], target: str, encoded: Column) -> ColumnTransformModel:
    """Encode every column of ``outs`` (column: output) by ``encoded``, a function of a level's rows ``n``, target mean
    ``m`` and variance ``s`` and of the overall mean ``p`` and variance ``v``.  Other values get the overall mean."""
    if not outs:
        return steps_model([])
    y = F.col(target).cast("double")
    overall = df.agg(F.avg(y).alias("p"), F.var_pop(y).alias("v")).collect()[0]
    levels = melt(df, [target], list(outs), cast="string").where(F.col("VALUE").isNotNull()).groupBy("FEATURE", "VALUE").agg(
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("m"), F.var_pop(y).alias("s"))
    levels = levels.withColumns({"p": _lit_double(overall["p"]), "v": _lit_double(overall["v"])})
    name = uuid.uuid4().hex
    path = f"{store_dir(df.sparkSession)}/encodings/{name}"
    levels.select(F.lit(name).alias("ENCODER"), "FEATURE", "VALUE", encoded.alias("ENCODED")).write.parquet(path)
    return steps_model([{"op": "lookup", "col": c, "encoder": name, "default": overall["p"], "out": out}
                        for c, out in outs.items()], df.sparkSession.read.parquet(path))


def fit_smoothed_target_encoders(df: DataFrame, outs: dict[str, str], target: str, min_samples: int = 20,
                                 smoothing: float = 10.0) -> ColumnTransformModel:
    """Level mean shrunk to the prior: w*m + (1-w)*p, w = 1 / (1 + exp(-(n - min_samples) / smoothing)).

    ``outs`` names the output of each column; all are fitted in one aggregate.
    """
    w = 1 / (1 + F.exp(-(F.col("n") - min_samples) / F.lit(float(smoothing))))
    return _level_encoder(df, outs, target, w * F.col("m") + (1 - w) * F.col("p"))


def crossfit_target_encoding(df: DataFrame, column: str, target: str, fold_col: str, out: str) -> DataFrame:
    """Out-of-fold target encoding: a row in fold f is encoded from the other folds only.

    With p, v the other folds' target mean and population variance and n, m, s the level's
    count, mean and population variance there: w = n*v / (n*v + s), encoding w*m + (1-w)*p,
    w = 0 when n*v + s = 0 or n = 0.  Sums per (level, fold) and per fold are small tables;
    "other folds" is total minus own fold.
    """
    y = F.col(target).cast("double")
    per_lf = df.where(F.col(column).isNotNull()).groupBy(column, fold_col).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("s1"), F.sum(y * y).alias("s2"))
    per_l = per_lf.groupBy(column).agg(F.sum("n").alias("tn"), F.sum("s1").alias("ts1"), F.sum("s2").alias("ts2"))
    per_f = df.groupBy(fold_col).agg(F.count(F.lit(1)).alias("fn"), F.sum(y).alias("fs1"), F.sum(y * y).alias("fs2"))
    all_ = df.agg(F.count(F.lit(1)).alias("an"), F.sum(y).alias("as1"), F.sum(y * y).alias("as2"))
    folds = per_f.withColumn("_one", F.lit(1)).join(all_.withColumn("_one", F.lit(1)), "_one")
    on = F.col("an") - F.col("fn")
    p = (F.col("as1") - F.col("fs1")) / on
    v = (F.col("as2") - F.col("fs2")) / on - p * p
    fold_stats = folds.select(fold_col, p.alias("_p"), v.alias("_v"))
    rows = df.select("*").join(per_lf, [column, fold_col], "left").join(per_l, column, "left").join(fold_stats, fold_col)
    n = F.col("tn") - F.coalesce(F.col("n"), F.lit(0))
    s1 = F.col("ts1") - F.coalesce(F.col("s1"), F.lit(0.0))
    s2 = F.col("ts2") - F.coalesce(F.col("s2"), F.lit(0.0))
    m = F.try_divide(s1, n.cast("double"))
    s = F.try_divide(s2, n.cast("double")) - m * m
    den = n * F.col("_v") + s
    w = F.when(F.col(column).isNull() | F.col("tn").isNull() | (n == 0) | (den == 0), F.lit(0.0)).otherwise(n * F.col("_v") / den)
    enc = F.when(w == 0, F.col("_p")).otherwise(w * m + (1 - w) * F.col("_p"))
    return rows.select(*df.columns, enc.alias(out))


def fit_blended_target_encoders(df: DataFrame, outs: dict[str, str], target: str) -> ColumnTransformModel:
    """The blend of :func:`crossfit_target_encoding` fitted on all training rows, for new data."""
    nv = F.col("n") * F.col("v")
    w = F.coalesce(F.try_divide(nv, nv + F.col("s")), F.lit(0.0))
    return _level_encoder(df, outs, target, w * F.col("m") + (1 - w) * F.col("p"))


# ---- scaling ---------------------------------------------------------------------------------

def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> ColumnTransformModel:
    """(x - mean) / population sd; a zero sd becomes 1."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(columns)]).collect()[0]
    steps = []
    for i, c in enumerate(columns):
        sd = _clean(row[f"s_{i}"])
        steps.append({"op": "scale", "col": c, "center": _clean(row[f"m_{i}"]), "scale": 1.0 if not sd else sd})
    return steps_model(steps)


def fit_robust_scaler(df: DataFrame, columns: Sequence[str]) -> ColumnTransformModel:
    """Median fill, then (x - median) / IQR on the filled training values; a zero IQR becomes 1."""
    filler = fit_median_imputer(df, columns)
    filled = filler.transform(df.select(*columns))
    q = exact_medians(filled, columns, probs=((1, 4), (1, 2), (3, 4)))
    steps = []
    for c in columns:
        q1, med, q3 = q[c]
        iqr = None if q1 is None else q3 - q1
        steps.append({"op": "scale", "col": c, "center": med, "scale": 1.0 if not iqr else iqr})
    return filler.then(steps_model(steps))
