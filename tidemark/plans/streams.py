"""Streaming jobs on quotes: features per finished minute bar, predictions, and the newest one per symbol.

Each stream follows the table that the one before it appends to: quotes, bars, features,
predictions. All of them resume from their checkpoints under ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest as ig
from ..sources import store
from ..sources.tables import read_table, table_path
from ..streaming import features as sf
from ..streaming import quotes as qs
from .common import out, ts


def finished_minute_bars(spark: SparkSession, base: str, late_minutes: int = 10) -> DataFrame:
    """Minute bars of kept quotes (the batch twin of the quote stream's bar table)."""
    q = read_table(spark, base, "quotes")
    q = q.where(F.col("received_at") <= F.col("ts") + F.make_interval(mins=F.lit(late_minutes)))
    return ig.quotes_to_bars(q, F.date_trunc("minute", "ts"), "minute_start")


def _features(spark: SparkSession, base: str, root: str | None) -> str:
    root = root or store.job_root(spark, "quote_streams")
    qs.run_minute_bars(spark, table_path(base, "quotes"), root, end=True)
    sf.run_features(spark, root)
    return root


def stream_features(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Follow the bar table and return the feature table."""
    return out(spark.read.parquet(f"{_features(spark, base, root)}/features"), sf.FEATURE_SCHEMA)


def stream_features_restart(spark: SparkSession, base: str, root: str | None = None, stop: str = "2023-12-12 16:55:30") -> DataFrame:
    """Stop the streams once all quotes received before ``stop`` are read, resume them with the rest, and tell which run delivered each bar.

    Quotes land in a folder in two parts, so the second run finds only the new files.
    """
    root = root or store.job_root(spark, "quote_streams")
    quotes, landed = read_table(spark, base, "quotes"), f"{root}/landed"
    for run, part in enumerate([F.col("received_at") < ts(stop), F.col("received_at") >= ts(stop)], 1):
        quotes.where(part).write.mode("append").parquet(landed)
        qs.run_minute_bars(spark, landed, root, end=run == 2)
        sf.run_features(spark, root, run)
    return out(spark.read.parquet(f"{root}/features"), f"{sf.FEATURE_SCHEMA}, run int")


def stream_predictions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Follow the feature table and return the prediction log."""
    root = _features(spark, base, root)
    sf.run_predictions(spark, root)
    return out(spark.read.parquet(f"{root}/predictions"), sf.PREDICTION_SCHEMA)


def stream_latest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Follow the prediction log and return the newest prediction per symbol, ready to publish."""
    root = _features(spark, base, root)
    sf.run_predictions(spark, root)
    sf.run_latest(spark, root)
    return out(sf.read_latest(spark, root), "symbol string, minute_start timestamp, predicted_price double, confidence double, "
                                            "trend string, payload string")


# Reference SQL (DuckDB) for the streaming jobs: the same features computed in one batch.
STREAM_FEATURES_CTE = """
q AS (SELECT DISTINCT * FROM quotes WHERE price IS NOT NULL AND price > 0 AND received_at <= ts + INTERVAL 10 MINUTE),
mb AS (SELECT symbol, date_trunc('minute', ts) AS minute_start, arg_max(price, (ts, quote_id)) AS close,
         sum(coalesce(volume, 0)) AS volume FROM q GROUP BY ALL),
x AS (SELECT *, row_number() OVER w AS i, close - lag(close) OVER w AS d, close / lag(close) OVER w - 1 AS r
      FROM mb WINDOW w AS (PARTITION BY symbol ORDER BY minute_start)),
y AS (SELECT *,
        avg(close) OVER (w ROWS 4 PRECEDING) AS sma_5, avg(close) OVER (w ROWS 9 PRECEDING) AS sma_10,
        avg(close) OVER (w ROWS 19 PRECEDING) AS sma_20,
        avg(greatest(d, 0)) OVER (w ROWS 13 PRECEDING) AS g, avg(greatest(-d, 0)) OVER (w ROWS 13 PRECEDING) AS l,
        count(r) OVER (w ROWS 19 PRECEDING) AS nr, stddev_samp(r) OVER (w ROWS 19 PRECEDING) AS sdr
      FROM x WINDOW w AS (PARTITION BY symbol ORDER BY minute_start)),
feat AS (SELECT symbol, minute_start, close AS price, volume, sma_5, sma_10, sma_20,
        close / sma_5 AS ratio_5, close / sma_10 AS ratio_10, close / sma_20 AS ratio_20,
        CASE WHEN i < 15 THEN 50 WHEN l = 0 AND g > 0 THEN 100 WHEN l = 0 THEN 50 ELSE 100 - 100 / (1 + g / l) END AS rsi_14,
        CASE WHEN nr >= 2 THEN sdr ELSE 0.2 END AS vol_20, coalesce(r, 0) AS ret_1 FROM y)
"""

STREAM_FEATURES_SQL = f"""
WITH {STREAM_FEATURES_CTE}
SELECT * FROM feat
"""

STREAM_PREDICTIONS_SQL = f"""
WITH {STREAM_FEATURES_CTE},
s AS (SELECT *, 0.3 * (rsi_14 - 50) / 50 + 0.2 * (ratio_20 - 1) - 0.2 * least(vol_20, 0.2) AS s FROM feat)
SELECT symbol, minute_start, price, price * (1 + 0.02 * s), 2 * s, least(greatest(0.8 - 2 * vol_20, 0.3), 0.95),
  CASE WHEN rsi_14 > 70 THEN 'OVERBOUGHT' WHEN rsi_14 < 30 THEN 'OVERSOLD' WHEN s > 0 THEN 'BULLISH' ELSE 'BEARISH' END
FROM s
"""

STREAM_FEATURES_RESTART_SQL = f"""
WITH {STREAM_FEATURES_CTE},
clock AS (SELECT max(received_at) AS at FROM quotes WHERE received_at < TIMESTAMPTZ '2023-12-12 16:55:30+00')
SELECT feat.*, CASE WHEN clock.at >= minute_start + INTERVAL 11 MINUTE THEN 1 ELSE 2 END AS run FROM feat, clock
"""
