"""Column expressions shared by the jobs.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U) ``\s`` matches every Unicode white-space character, no-break space included.
_UNICODE_SPACE = r"(?U)\s"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c) -> Column:
    """Each white-space character becomes ``_``, then the value is upper-cased; nothing is trimmed."""
    return F.upper(F.regexp_replace(col(c), _UNICODE_SPACE, "_"))


def round_half_up(c, digits: int = 2, snap: int = 9) -> Column:
    """Round half away from zero on the decimal value, after snapping the double to ``snap`` decimals,
    so that exact half cents round up whatever floating error the input carries."""
    return F.round(col(c).cast(f"decimal(38, {snap})"), digits).cast("double")


def stable_hash(seed: int, *cols) -> Column:
    """64-bit hash of a seed and some columns; the same on every partitioning and row order."""
    return F.xxhash64(F.lit(int(seed)), *[col(c) for c in cols])
