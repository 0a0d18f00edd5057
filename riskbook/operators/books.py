"""Feature books: measures x conditions x aggregates, rolled up per key in one aggregate.

Every feature is ``round(agg(CASE WHEN condition THEN measure END), 2)`` named
``{TAG}_{MEASURE}_{CONDITION}_{SUFFIX}``.  A condition with no rows gives NULL for sum,
mean, min and max and 0 for count; a NULL condition value counts as false.  All features
of a book come out of a single ``groupBy(key).agg(...)``: one scan and one shuffle on the key,
however many features there are.  Wide books first bring the rows of a key together with
:func:`spread_by_key`, because hundreds of running aggregates take far more room than the rows.
Narrow books of accounts that can hold a large share of the rows leave that out: partial (map-side)
aggregates then keep such an account from overloading one task.

Conditions and measures are SQL expression text: books have hundreds of features, and one
parsed expression per feature keeps planning fast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRACTIONAL = (T.DoubleType, T.FloatType, T.DecimalType)
AGGREGATES = ("sum", "avg", "max", "min", "count")

Condition = tuple[str, str]
AggRule = Callable[[str], Sequence[tuple[str, str]]]


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)


def look_back_sql(offset_col: str, horizon: int) -> str:
    """Window condition: offset >= -horizon, no upper bound."""
    return f"{quote_ident(offset_col)} >= {-int(horizon)}"


def equals_sql(expr_sql: str, value) -> str:
    return f"{expr_sql} = {sql_literal(value)}"


def indicator_sql(condition_sql: str) -> str:
    """0/1 indicator of a condition; NULL gives 0."""
    return f"CASE WHEN {condition_sql} THEN 1 ELSE 0 END"


# Java regex: with (?U) \s matches every Unicode white-space character, no-break space included.
def normalize_label_sql(column: str) -> str:
    return f"upper(regexp_replace({quote_ident(column)}, '(?U)\\\\s', '_'))"


@dataclass(frozen=True)
class BookSpec:
    """Declarative description of a book.

    ``conditions`` are (label, SQL predicate) pairs; ``aggregates`` maps a measure name to
    (tag, aggregate) pairs such as ``("VL_TOT", "sum")``; ``measure_exprs`` supplies derived
    measures (for instance 0/1 status indicators) as SQL by name.
    """

    key: str
    measures: tuple[str, ...]
    conditions: tuple[Condition, ...]
    aggregates: AggRule
    suffix: str
    measure_exprs: dict[str, str] = field(default_factory=dict)
    digits: int = 2

    def with_measures(self, extra: Sequence[str]) -> BookSpec:
        return replace(self, measures=self.measures + tuple(extra))

    def measure_sql(self, name: str) -> str:
        return self.measure_exprs.get(name, quote_ident(name))

    def features(self, infix: str | None = None, segment_sql: str | None = None,
                 fractional: frozenset[str] = frozenset()) -> list[tuple[str, str, bool]]:
        """(name, SQL, whether to round) of every feature, measure-major, then condition, then aggregate.

        Means, and sums, maxima and minima of ``fractional`` measures, are to be rounded.  Integer aggregates keep their type.
        """
        out = []
        for m in self.measures:
            for label, cond in self.conditions:
                predicate = cond if segment_sql is None else f"({cond}) AND ({segment_sql})"
                for tag, agg in self.aggregates(m):
                    if agg not in AGGREGATES:
                        raise ValueError(f"unknown aggregate {agg}")
                    parts = [tag, m, label] + ([infix] if infix else []) + [self.suffix]
                    value = f"{agg}(CASE WHEN {predicate} THEN {self.measure_sql(m)} END)"
                    out.append(("_".join(parts), value, agg == "avg" or (agg != "count" and m in fractional)))
        return out

    def feature_names(self, infix: str | None = None) -> list[str]:
        return [name for name, *_ in self.features(infix)]


def round_columns(df: DataFrame, columns: Sequence[str], digits: int = 2) -> DataFrame:
    """Round columns half up after snapping them to 9 decimals, so a value that is exactly half a cent in decimal
    arithmetic rounds up whatever order the floating sum took.

    All doubles go through one expression as an array: hundreds of separate ones would make more code than the JVM compiles well.
    """
    def rounded(value: str) -> str:
        return f"CAST(round(CAST({value} AS DECIMAL(38, 9)), {digits}) AS DOUBLE)"

    chosen = set(columns)
    doubles = [f.name for f in df.schema.fields if f.name in chosen and isinstance(f.dataType, T.DoubleType)]
    place = {c: i for i, c in enumerate(doubles)}
    if doubles:
        df = df.selectExpr("*", f"transform(array({', '.join(map(quote_ident, doubles))}), v -> {rounded('v')}) AS _rounded")
    return df.selectExpr(*[
        f"_rounded[{place[c]}] AS {quote_ident(c)}" if c in place else
        f"{rounded(quote_ident(c))} AS {quote_ident(c)}" if c in chosen else quote_ident(c)
        for c in df.columns if c != "_rounded"])


def build_book(df: DataFrame, spec: BookSpec, segments: Sequence[tuple[str, str]] = (),
               include_base: bool = True) -> DataFrame:
    """Roll ``df`` up per ``spec.key``; each (label, SQL predicate) segment adds a column set.

    Base and segment features come from the same aggregate, so a per-segment book never needs
    a join back to the base book.
    """
    fractional = frozenset(f.name for f in df.schema.fields if isinstance(f.dataType, FRACTIONAL))
    features = spec.features(fractional=fractional) if include_base else []
    for label, predicate in segments:
        features += spec.features(infix=label, segment_sql=predicate, fractional=fractional)
    book = df.groupBy(spec.key).agg(*[F.expr(sql).alias(name) for name, sql, _ in features])
    return round_columns(book, [name for name, _, rounded in features if rounded], spec.digits)


#: Bytes that the running aggregates of a task may take, if each of its rows has a key of its own.
TASK_BYTES = 1 << 29
#: Less than this isn't worth a task of its own.
LEAST_TASK_BYTES = 1 << 23


def spread_by_key(df: DataFrame, keys: Sequence[str], values: int, rows: int | None = None) -> DataFrame:
    """Bring equal keys together, in as many parts as a following aggregate of ``values`` values a key needs.

    Sizes of files or shuffled data say little about the room that aggregates take, so the parts are found from the number of
    rows.  ``rows`` gives it when counting ``df`` would be slow.
    """
    return df.repartition(_parts(df, values, rows), *keys)


def _parts(df: DataFrame, values: int, rows: int | None) -> int:
    size = 16 * values * (df.count() if rows is None else rows)
    return 1 + max(size // TASK_BYTES, min(size // LEAST_TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism))


def attach_books(parent: DataFrame, books: Sequence[DataFrame], key: str, rows: int | None = None) -> DataFrame:
    """Left-join child books (one row per ``key``) onto a parent table of ``rows`` rows.

    A wide book with many NULLs takes far more room in memory than its files or shuffled data do, so their size would
    mislead Spark to send it to every task or to join it in too few parts.  The parts follow the number of rows instead.
    """
    parts = _parts(parent, sum(len(df.columns) for df in (parent, *books)), rows)
    out = parent.repartition(parts, key)
    for book in books:
        out = out.join(book.repartition(parts, key).hint("merge"), key, "left")
    return out


def book_long(book: DataFrame, key: str, feature_col: str = "FEATURE", value_col: str = "VALUE") -> DataFrame:
    """Long form (key, FEATURE, VALUE DOUBLE) of a wide book: every key and feature pair."""
    features = [c for c in book.columns if c != key]
    stack = ", ".join(f"{sql_literal(c)}, CAST({quote_ident(c)} AS DOUBLE)" for c in features)
    return book.select(F.col(key), F.expr(f"stack({len(features)}, {stack}) AS ({feature_col}, {value_col})"))


def by_name_rule(rules: Sequence[tuple[Callable[[str], bool], Sequence[tuple[str, str]]]],
                 default: Sequence[tuple[str, str]]) -> AggRule:
    """Aggregates chosen from the measure's name: the first matching rule wins."""
    def choose(measure: str):
        for test, aggs in rules:
            if test(measure):
                return aggs
        return default
    return choose
