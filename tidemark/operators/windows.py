"""Window specifications shared by every per-series operator.

A series is the time-ordered rows of one key (a symbol by default). Frames count
rows, not days, and ``(key, order)`` is unique in every input these are used on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "symbol"
ORDER = "bar_date"
INDEX = "_i"


def series(key=KEY, order=ORDER):
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*orders)


def last_n(n: int, key=KEY, order=ORDER):
    """The current row and the n - 1 rows before it."""
    return series(key, order).rowsBetween(-(n - 1), 0)


def cumulative(key=KEY, order=ORDER):
    return series(key, order).rowsBetween(Window.unboundedPreceding, 0)


def whole(key=KEY):
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys)


def with_index(df: DataFrame, key=KEY, order=ORDER) -> DataFrame:
    """Add the 1-based position of each row in its series as ``_i``."""
    if INDEX in df.columns:
        return df
    return df.withColumn(INDEX, F.row_number().over(series(key, order)))


def idx() -> Column:
    return F.col(INDEX)


def rolling(expr: Column, n: int, agg=F.avg, key=KEY, order=ORDER) -> Column:
    """An n-row aggregate that is null until the series has n rows."""
    return F.when(idx() >= n, agg(expr).over(last_n(n, key, order)))


def rolling_full(expr: Column, n: int, agg=F.avg, key=KEY, order=ORDER) -> Column:
    """An n-row aggregate that is null unless all n values in the frame are non-null."""
    w = last_n(n, key, order)
    return F.when(F.count(expr).over(w) == n, agg(expr).over(w))


def div(a: Column, b: Column) -> Column:
    """a / b, null when b is zero or null (never an error or infinity)."""
    return F.try_divide(a, b)
