"""Streaming per-symbol features, predictions and a latest-prediction table.

Features of a finished minute bar use that bar and at most the 20 bars before
it, so the per-symbol state is the last 21 closes. ``applyInPandasWithState``
keeps that state across micro-batches in the checkpoint, so a restart resumes
where it stopped. :func:`features_batch` computes the same columns with window
functions and is the reference the stream must equal.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .quotes import BAR_SCHEMA, append_all, for_each_batch

HISTORY = 21
FEATURE_SCHEMA = ("symbol string, minute_start timestamp, price double, volume long, sma_5 double, "
                  "sma_10 double, sma_20 double, ratio_5 double, ratio_10 double, ratio_20 double, "
                  "rsi_14 double, vol_20 double, ret_1 double")
PREDICTION_SCHEMA = ("symbol string, minute_start timestamp, current_price double, predicted_price double, "
                     "predicted_change_pct double, confidence double, trend string")


def _rsi(closes: list[float]) -> float:
    if len(closes) < 15:
        return 50.0
    d = np.diff(np.asarray(closes[-15:], dtype=float))
    g, lo = np.maximum(d, 0).mean(), np.maximum(-d, 0).mean()
    if lo == 0:
        return 100.0 if g > 0 else 50.0
    return float(100.0 - 100.0 / (1.0 + g / lo))


def features_of(closes: list[float]) -> dict:
    """Features of the last close in ``closes`` (oldest first, at most 21)."""
    c = closes[-1]
    out = {"price": c}
    for n in (5, 10, 20):
        s = float(np.mean(closes[-n:]))
        out[f"sma_{n}"] = s
        out[f"ratio_{n}"] = c / s if s != 0 else None
    out["rsi_14"] = _rsi(closes)
    arr = np.asarray(closes, dtype=float)
    rets = arr[1:] / arr[:-1] - 1.0 if len(arr) > 1 else np.array([])
    rets = rets[-20:]
    out["vol_20"] = float(np.std(rets, ddof=1)) if len(rets) >= 2 else 0.2
    out["ret_1"] = float(closes[-1] / closes[-2] - 1.0) if len(closes) > 1 else 0.0
    return out


def _update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    closes = list(state.get[0]) if state.exists else []
    pdf = pd.concat(list(batches)).sort_values("minute_start", kind="mergesort")
    rows = []
    for ms, close, vol in zip(pdf["minute_start"], pdf["close"], pdf["volume"]):
        closes = (closes + [float(close)])[-HISTORY:]
        f = features_of(closes)
        rows.append({"symbol": key[0], "minute_start": ms, "volume": vol, **f})
    state.update((closes,))
    if rows:
        yield pd.DataFrame(rows)[[c.split(" ")[0] for c in FEATURE_SCHEMA.split(", ")]]


def stream_features(bars: DataFrame) -> DataFrame:
    """Streaming (or batch) finished minute bars to per-bar features, state per symbol."""
    return bars.groupBy("symbol").applyInPandasWithState(
        _update, FEATURE_SCHEMA, "closes array<double>", "Append", GroupStateTimeout.NoTimeout)


def features_batch(bars: DataFrame) -> DataFrame:
    """The same features with window functions over each symbol's bars."""
    w = Window.partitionBy("symbol").orderBy("minute_start")
    c = F.col("close")
    df = bars.withColumns({"_i": F.row_number().over(w), "_d": c - F.lag("close").over(w),
                           "_r": c / F.lag("close").over(w) - 1.0})
    cols = {"price": c}
    for n in (5, 10, 20):
        cols[f"sma_{n}"] = F.avg(c).over(w.rowsBetween(-(n - 1), 0))
    df = df.withColumns(cols)
    w14 = w.rowsBetween(-13, 0)
    g = F.avg(F.greatest(F.col("_d"), F.lit(0.0))).over(w14)
    lo = F.avg(F.greatest(-F.col("_d"), F.lit(0.0))).over(w14)
    rsi = (F.when(F.col("_i") < 15, 50.0).when((lo == 0) & (g > 0), 100.0).when(lo == 0, 50.0)
           .otherwise(100.0 - 100.0 / (1.0 + g / lo)))
    w20 = w.rowsBetween(-19, 0)
    vol = F.when(F.count("_r").over(w20) >= 2, F.stddev_samp("_r").over(w20)).otherwise(0.2)
    df = df.withColumns({f"ratio_{n}": F.try_divide(c, F.col(f"sma_{n}")) for n in (5, 10, 20)})
    df = df.withColumns({"rsi_14": rsi, "vol_20": vol, "ret_1": F.coalesce(F.col("_r"), F.lit(0.0))})
    return df.select(*[x.split(" ")[0] for x in FEATURE_SCHEMA.split(", ")])


def predictions(features: DataFrame) -> DataFrame:
    rsi, vol = F.col("rsi_14"), F.col("vol_20")
    s = 0.3 * (rsi - 50.0) / 50.0 + 0.2 * (F.col("ratio_20") - 1.0) - 0.2 * F.least(vol, F.lit(0.2))
    trend = (F.when(rsi > 70, "OVERBOUGHT").when(rsi < 30, "OVERSOLD")
             .when(s > 0, "BULLISH").otherwise("BEARISH"))
    return features.select(
        "symbol", "minute_start", F.col("price").alias("current_price"),
        (F.col("price") * (1.0 + 0.02 * s)).alias("predicted_price"),
        (2.0 * s).alias("predicted_change_pct"),
        F.least(F.greatest(0.8 - 2.0 * vol, F.lit(0.3)), F.lit(0.95)).alias("confidence"),
        trend.alias("trend"))


def latest_payload(preds: DataFrame) -> DataFrame:
    """Newest prediction per symbol with its JSON payload."""
    cols = [c.split(" ")[0] for c in PREDICTION_SCHEMA.split(", ")]
    best = (preds.groupBy("symbol").agg(F.max_by(F.struct(*cols), "minute_start").alias("p"))
            .select("p.*"))
    payload = F.to_json(F.struct(
        "symbol", F.date_format("minute_start", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("minute_start"),
        "current_price", "predicted_price", "confidence", "trend"))
    return best.withColumn("payload", payload)


def run_features(spark: SparkSession, root: str, run: int | None = None) -> None:
    """Follow the bar table under ``root`` and append each new bar's features to ``<root>/features``.

    ``run`` is written beside them, to tell which run delivered a row.
    """
    bars = spark.readStream.schema(BAR_SCHEMA).parquet(f"{root}/bars")
    append_all(stream_features(bars).withColumn("run", F.lit(run).cast("int")), root, "features")


def run_predictions(spark: SparkSession, root: str) -> None:
    """Follow the feature table and append a prediction for each row to ``<root>/predictions``."""
    append_all(predictions(spark.readStream.schema(FEATURE_SCHEMA).parquet(f"{root}/features")), root, "predictions")


def publish_latest(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Merge one micro-batch into the latest-prediction table.

    Version ``batch_id`` is the version before it merged with the batch, the newest minute per symbol
    winning, in a folder of its own. Publishing a batch again writes the same rows there.
    """
    if batch_id > 0:
        batch = batch.unionByName(spark.read.schema(PREDICTION_SCHEMA).parquet(f"{root}/latest/version={batch_id - 1}"))
    latest_payload(batch).write.mode("overwrite").parquet(f"{root}/latest/version={batch_id}")


def run_latest(spark: SparkSession, root: str) -> None:
    """Follow the prediction table and publish the newest prediction per symbol after each batch."""
    new = spark.readStream.schema(PREDICTION_SCHEMA).parquet(f"{root}/predictions")
    for_each_batch(new, root, "latest", lambda batch, batch_id: publish_latest(spark, batch, root, batch_id))


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of the latest-prediction table."""
    versions = spark.read.schema(f"{PREDICTION_SCHEMA}, payload string, version int").parquet(f"{root}/latest")
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")
