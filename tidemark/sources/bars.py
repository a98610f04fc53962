"""The daily bar series every indicator, label and strategy is computed on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAR_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "volume", "source",
               "ingested_at", "bar_id"]


def latest_bars(price_bars: DataFrame, columns=None) -> DataFrame:
    """One row per (symbol, bar_date): the latest ingested version, ties by the highest bar_id.

    Versions whose close is null are dropped after the choice. The reduction is a
    ``max_by`` aggregate, so re-deliveries and restatements collapse in the map-side
    partial aggregate before the shuffle, however many copies a key holds. Only the
    requested ``columns`` (plus close and the ordering) enter the aggregate, so the
    Parquet scan reads just those.
    """
    order = F.struct("ingested_at", "bar_id")
    wanted = [c for c in (columns or BAR_COLUMNS) if c not in ("symbol", "bar_date")]
    if "close" not in wanted:
        wanted.append("close")
    payload = F.struct(*wanted)
    # Hash-partitioning by symbol alone satisfies both this aggregate and every
    # per-symbol window downstream, so the bar series costs one shuffle; a symbol
    # holds at most one row per trading day plus its restatements.
    scan = list(dict.fromkeys(["symbol", "bar_date", "ingested_at", "bar_id", *wanted]))
    latest = (price_bars.select(*scan)
              .repartition("symbol")
              .groupBy("symbol", "bar_date")
              .agg(F.max_by(payload, order).alias("_b")))
    return (latest.select("symbol", "bar_date", "_b.*")
            .where(F.col("close").isNotNull()))
