"""Rule-based forecasts and confidences from indicators and headline sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import indicators as ind
from ..operators import ingest as ig
from ..operators import text as tx
from ..operators.joins import asof_join
from ..operators.windows import series, whole
from .common import BARS_SQL, bars, date, out, table
from .ingest import NEWS_STORE_SQL


def _headlines(spark: SparkSession, base: str) -> DataFrame:
    n = ig.flatten_news(table(spark, base, "news_articles")).where(F.col("published_at").isNotNull())
    return n.select("article_id", F.explode("symbols").alias("symbol"), "published_at",
                    tx.keyword_score(F.col("title")).alias("s"))


def signal_forecast(spark: SparkSession, base: str, as_of: str = "2023-12-29") -> DataFrame:
    """Latest bar per symbol: s = 0.3 (rsi-50)/50 + 0.2 (close/sma20 - 1) + 0.3 sent - 0.2 vr.

    Averages use partial frames; sentiment covers the seven calendar days ending on ``as_of``.
    """
    b = bars(spark, base).where(F.col("bar_date") <= date(as_of))
    w = series()
    c = F.col("close")
    d = F.coalesce(c - F.lag("close").over(w), F.lit(0.0))
    b = b.withColumns({"_i": F.row_number().over(w), "_d": d, "_n": F.count("*").over(whole())})
    w14, w20 = w.rowsBetween(-13, 0), w.rowsBetween(-19, 0)
    g = F.avg(F.greatest(F.col("_d"), F.lit(0.0))).over(w14)
    lo = F.avg(F.greatest(-F.col("_d"), F.lit(0.0))).over(w14)
    rsi = (F.when(F.col("_i") < 15, 50.0).when((lo == 0) & (g > 0), 100.0).when(lo == 0, 50.0)
           .otherwise(100.0 - 100.0 / (1.0 + g / lo)))
    b = b.withColumns({"rsi": rsi, "sma20": F.avg(c).over(w20),
                       "vr": F.least(F.try_divide(F.stddev_pop(c).over(w20), F.avg(c).over(w20)), F.lit(0.2))})
    last = b.where(F.col("_i") == F.col("_n"))
    end = F.to_timestamp(F.date_add(date(as_of), 1))
    h = _headlines(spark, base).where((F.col("published_at") >= end - F.make_interval(days=F.lit(7)))
                                      & (F.col("published_at") < end))
    sent = h.groupBy("symbol").agg(tx.clip1(F.avg("s")).alias("sent"))
    j = last.join(sent, "symbol", "left")
    s = (0.3 * (F.col("rsi") - 50.0) / 50.0 + 0.2 * (c / F.col("sma20") - 1.0)
         + 0.3 * F.coalesce(F.col("sent"), F.lit(0.0)) - 0.2 * F.coalesce(F.col("vr"), F.lit(0.0)))
    j = j.withColumn("signal", s).withColumns({
        "predicted_price": c * (1.0 + 0.02 * F.col("signal")),
        "confidence": F.least(F.lit(0.95), 0.6 + 0.3 * F.abs(F.col("signal")))})
    return out(j, "symbol string, bar_date date, close double, signal double, predicted_price double, "
                  "confidence double")


def prediction_confidence_rule(spark: SparkSession, base: str) -> DataFrame:
    """0.7, -0.1 for data older than 60 minutes (or none), -0.1 for vol_20_raw > 0.05,
    +0.1 for |24-hour headline sentiment| > 0.5, clipped to [0, 1]."""
    b = ind.volatility(bars(spark, base, ("symbol", "bar_date", "open", "high", "low", "close",
                                           "volume", "ingested_at")))
    # The newest bar known at time t: the running latest bar_date in ingestion order.
    wi = Window.partitionBy("symbol").orderBy("ingested_at", "bar_date").rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_best", F.max_by(F.struct("bar_date", "ingested_at", "vol_20_raw"), "bar_date").over(wi))
    vals = (b.groupBy("symbol", "ingested_at").agg(F.max_by("_best", "_best.bar_date").alias("_best"))
            .select("symbol", "ingested_at", F.col("_best.ingested_at").alias("bar_ingested_at"),
                    F.col("_best.vol_20_raw").alias("vol")))
    p = table(spark, base, "predictions").select("prediction_id", "symbol", "created_at")
    j = asof_join(p, vals, ["symbol"], "created_at", "ingested_at", ["bar_ingested_at", "vol"])
    h = _headlines(spark, base).select("symbol", "published_at", "s")
    w = Window.partitionBy("symbol").orderBy("published_at")
    sums = (h.where("published_at IS NOT NULL").groupBy("symbol", "published_at").agg(F.sum("s").alias("s"), F.count("s").alias("n"))
            .select("symbol", "published_at", F.sum("s").over(w).alias("total"), F.sum("n").over(w).alias("headlines")))
    # The last 24 hours are what is known now less what was known just before they began.
    before = F.col("created_at") - F.make_interval(hours=F.lit(24), secs=F.lit(0.000001))
    for edge, at in (("now", F.col("created_at")), ("then", before)):
        known = sums.select("symbol", F.col("published_at").alias(edge), F.col("total").alias(f"total_{edge}"), F.col("headlines").alias(f"headlines_{edge}"))
        j = asof_join(j.withColumn(f"_{edge}", at), known, ["symbol"], f"_{edge}", edge, [f"total_{edge}", f"headlines_{edge}"])
    zero = F.lit(0)
    within = [F.coalesce(f"{c}_now", zero) - F.coalesce(f"{c}_then", zero) for c in ("total", "headlines")]
    j = j.withColumn("sent", tx.clip1(F.coalesce(F.try_divide(*within), F.lit(0.0))))
    age = (F.unix_micros("created_at") - F.unix_micros("bar_ingested_at")) / 60e6
    conf = (F.lit(0.7) - F.when(F.col("bar_ingested_at").isNull() | (age > 60), 0.1).otherwise(0.0)
            - F.when(F.col("vol") > 0.05, 0.1).otherwise(0.0)
            + F.when(F.abs(F.coalesce(F.col("sent"), F.lit(0.0))) > 0.5, 0.1).otherwise(0.0))
    j = j.withColumn("confidence_rule", F.least(F.greatest(conf, F.lit(0.0)), F.lit(1.0)))
    return out(j, "prediction_id bigint, confidence_rule double")


# Reference SQL (DuckDB) for the rule-based queries, used by the tests.
_SCORE = ("(" + " + ".join(f"(lower(title) LIKE '%{t}%')::int" for t in tx.POSITIVE_TERMS) + ") - ("
          + " + ".join(f"(lower(title) LIKE '%{t}%')::int" for t in tx.NEGATIVE_TERMS) + ")")

SIGNAL_FORECAST_SQL = f"""
WITH {BARS_SQL.replace("FROM price_bars) t", "FROM price_bars WHERE bar_date <= DATE '2023-12-29') t")},
{NEWS_STORE_SQL},
d AS (SELECT *, coalesce(close - lag(close) OVER w, 0) AS delta, count(*) OVER (PARTITION BY symbol) AS n
      FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
f AS (SELECT *, avg(greatest(delta, 0)) OVER (w ROWS 13 PRECEDING) AS g, avg(greatest(-delta, 0)) OVER (w ROWS 13 PRECEDING) AS l,
        avg(close) OVER (w ROWS 19 PRECEDING) AS sma20,
        least(stddev_pop(close) OVER (w ROWS 19 PRECEDING) / nullif(avg(close) OVER (w ROWS 19 PRECEDING), 0), 0.2) AS vr
      FROM d WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
last AS (SELECT *, CASE WHEN i < 15 THEN 50 WHEN l = 0 AND g > 0 THEN 100 WHEN l = 0 THEN 50 ELSE 100 - 100 / (1 + g / l) END AS rsi
         FROM f WHERE i = n),
sent AS (SELECT symbol, least(greatest(avg(sc), -1), 1) AS sent FROM (
           SELECT unnest(symbols) AS symbol, ({_SCORE})::double AS sc FROM news
           WHERE published_at >= TIMESTAMPTZ '2023-12-30 00:00:00+00' - INTERVAL 7 DAY
             AND published_at < TIMESTAMPTZ '2023-12-30 00:00:00+00') GROUP BY 1),
s AS (SELECT last.*, 0.3 * (rsi - 50) / 50 + 0.2 * (close / sma20 - 1) + 0.3 * coalesce(sent, 0) - 0.2 * coalesce(vr, 0) AS sig
      FROM last LEFT JOIN sent USING (symbol))
SELECT symbol, bar_date, close, sig, close * (1 + 0.02 * sig), least(0.95, 0.6 + 0.3 * abs(sig)) FROM s
"""

PREDICTION_CONFIDENCE_RULE_SQL = f"""
WITH {BARS_SQL.replace("SELECT symbol, bar_date, open, high, low, close, volume,", "SELECT symbol, bar_date, open, high, low, close, volume, ingested_at,")},
{NEWS_STORE_SQL},
v AS (SELECT *, CASE WHEN count(r) OVER (w ROWS 19 PRECEDING) = 20 THEN stddev_samp(r) OVER (w ROWS 19 PRECEDING) END AS vol
      FROM (SELECT *, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY bar_date), 0) - 1 AS r FROM bars)
      WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
pb AS (SELECT p.prediction_id, p.created_at, arg_max(v.ingested_at, v.bar_date) AS bi, arg_max(v.vol, v.bar_date) AS vol
       FROM predictions p LEFT JOIN v ON v.symbol = p.symbol AND v.ingested_at <= p.created_at GROUP BY ALL),
ns AS (SELECT unnest(symbols) AS symbol, published_at, ({_SCORE})::double AS sc FROM news WHERE published_at IS NOT NULL),
ps AS (SELECT p.prediction_id, least(greatest(avg(ns.sc), -1), 1) AS sent FROM predictions p JOIN ns
       ON ns.symbol = p.symbol AND ns.published_at >= p.created_at - INTERVAL 24 HOUR AND ns.published_at <= p.created_at
       GROUP BY 1)
SELECT pb.prediction_id, least(greatest(0.7::double
  - CASE WHEN bi IS NULL OR (epoch(created_at) - epoch(bi)) / 60 > 60 THEN 0.1 ELSE 0 END
  - CASE WHEN vol > 0.05 THEN 0.1 ELSE 0 END
  + CASE WHEN abs(coalesce(sent, 0)) > 0.5 THEN 0.1 ELSE 0 END, 0), 1)
FROM pb LEFT JOIN ps USING (prediction_id)
"""
