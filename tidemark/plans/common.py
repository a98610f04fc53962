"""Inputs shared by the jobs in ``tidemark.plans``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.bars import latest_bars
from ..sources.tables import read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def bars(spark: SparkSession, base: str, columns=("symbol", "bar_date", "open", "high", "low",
                                                 "close", "volume")) -> DataFrame:
    """Daily bars: the latest version per symbol and day, null closes dropped."""
    return latest_bars(table(spark, base, "price_bars"), columns).select(*columns)


def ts(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(value))


def date(value: str | dt.date) -> Column:
    return F.to_date(F.lit(str(value)))


def out(df: DataFrame, columns: str) -> DataFrame:
    """Project to a declared output: ``"name type, name type, ..."``."""
    cols = []
    for part in columns.split(","):
        name, typ = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(typ).alias(name))
    return df.select(*cols)


# Reference SQL (DuckDB dialect) for the daily bar series: the latest ingested
# version of each (symbol, bar_date), ties by the highest bar_id, null closes dropped,
# numbered 1.. per symbol by date as ``i``. Query SQL elsewhere builds on this CTE.
BARS_SQL = """
bars AS (
  SELECT symbol, bar_date, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS i
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                                 ORDER BY ingested_at DESC, bar_id DESC) AS v
    FROM price_bars) t
  WHERE v = 1 AND close IS NOT NULL)
"""
