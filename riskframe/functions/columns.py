"""Null-safe column expressions.

Missing numbers are SQL NULL throughout the library.  Input doubles may also
hold NaN, which the credit data uses as a second spelling of "missing"; these
helpers fold NaN into NULL so that aggregates skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def type_name(dtype: T.DataType) -> str:
    """Short SQL name of a type: bigint, int, double, string, ..."""
    return dtype.simpleString()


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of numeric columns in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def _is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def nan_to_null(col: str | Column, dtype: T.DataType | None = None) -> Column:
    """NULL where the value is NaN; other values unchanged.

    When ``dtype`` is given and is not floating point the column is returned as is.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and not _is_fractional(dtype):
        return c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(col: str, dtype: T.DataType) -> Column:
    """True when the value is NULL, or NaN in a floating-point column."""
    c = F.col(col)
    if _is_fractional(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def safe_ratio(dividend: Column, divisor: Column) -> Column:
    """dividend / divisor as double; NULL when either side is NULL or NaN, or the divisor is 0."""
    a = F.nanvl(dividend.cast("double"), F.lit(None).cast("double"))
    b = F.nanvl(divisor.cast("double"), F.lit(None).cast("double"))
    return F.try_divide(a, F.nullif(b, F.lit(0.0)))


def sum0(col: Column) -> Column:
    """Sum that skips NULL and is 0, not NULL, when every input is NULL.

    The integer zero widens to the sum's own type (bigint or double).
    """
    return F.coalesce(F.sum(col), F.lit(0))
