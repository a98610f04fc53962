"""Business dashboard and metric alerts of deployed models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.evaluation import traded_rows
from .common import out, table

STAKE, CAPITAL = 10_000.0, 100_000.0


def _finite(c: str) -> Column:
    return ~F.isnan(c) & (F.abs(c) < float("inf"))


def business_dashboard(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    """Daily profit and loss, returns, drawdown, confidence and accuracy per model, days without trades included.

    Predictions are first summed by day, so every window orders one row per calendar day.
    """
    p = traded_rows(table(spark, base, "predictions")).where(
        _finite("predicted_return") & _finite("current_price") & _finite("actual_price"))
    pr, ar = F.col("predicted_return"), F.col("actual_return")
    gain = F.when(pr > threshold, ar).when(pr < -threshold, -ar)
    daily = p.groupBy("model_version", F.to_date("created_at").alias("day")).agg(
        F.count(gain).alias("trades"), (STAKE * F.coalesce(F.sum(gain), F.lit(0.0))).alias("pnl_usd"),
        F.avg(F.nanvl("confidence", F.lit(None).cast("double"))).alias("mean_confidence"),
        F.avg((F.signum(pr) == F.signum(ar)).cast("double")).alias("accuracy"))
    days = daily.groupBy("model_version").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    df = days.join(daily, ["model_version", "day"], "left").fillna(0, ["trades", "pnl_usd"])
    w = Window.partitionBy("model_version").orderBy("day")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumns({"pnl_7d_usd": F.avg("pnl_usd").over(w.rowsBetween(-6, 0)),
                         "cum_return": F.sum("pnl_usd").over(so_far) / CAPITAL})
    df = df.withColumn("drawdown", F.col("cum_return") - F.greatest(F.lit(0.0), F.max("cum_return").over(so_far)))
    return out(df, "model_version string, day date, trades bigint, pnl_usd double, pnl_7d_usd double, "
                   "cum_return double, drawdown double, mean_confidence double, accuracy double")


#: Alert, metric, breach condition on ``value`` (and ``day_ago``), minutes it must hold, severity.
METRIC_RULES = (
    ("ModelAccuracyDegraded", "model_accuracy", "value < 0.55D", 15, "warning"),
    ("DataDriftDetected", "data_drift_score", "value > 0.25D", 10, "warning"),
    ("MaxDrawdownExceeded", "portfolio_max_drawdown", "abs(value) > 0.2D", 10, "critical"),
    ("SharpeRatioDeclining", "sharpe_ratio_metric", "value - day_ago < -0.5D", 30, "warning"),
)
MINUTE = 60_000_000  # microseconds


def metric_alert_history(spark: SparkSession, base: str, rules=METRIC_RULES, gap_minutes: int = 5) -> DataFrame:
    """Every alert that fired on stored model metrics, with the time it was resolved.

    An alert fires once per unbroken run of breached samples, when the run has lasted as long
    as its rule asks. A sample in order, or a gap of more than ``gap_minutes``, ends a run.
    """
    series = ["metric", "model_version", "symbol"]
    s = table(spark, base, "metric_samples").where(F.col("value").isNotNull() & ~F.isnan("value"))
    s = s.groupBy(*series, "ts").agg(F.max_by("value", "sample_id").alias("value")).withColumn("us", F.unix_micros("ts"))
    w = Window.partitionBy(*series).orderBy("us")
    day = 24 * 60 * MINUTE
    s = s.withColumns({"day_ago": F.last("value").over(w.rangeBetween(-day - 5 * MINUTE, -day)),
                       "next_ts": F.lead("ts").over(w)})

    def pick(values) -> Column:
        return reduce(lambda c, r: c.when(F.col("metric") == r[0], r[1]), values[1:], F.when(F.col("metric") == values[0][0], values[0][1]))

    s = s.where(F.col("metric").isin([r[1] for r in rules])).withColumns({
        "alert": pick([(r[1], F.lit(r[0])) for r in rules]), "severity": pick([(r[1], F.lit(r[4])) for r in rules]),
        "hold": pick([(r[1], F.lit(r[3] * MINUTE)) for r in rules]),
        "breached": F.coalesce(pick([(r[1], F.expr(r[2])) for r in rules]), F.lit(False))})
    goes_on = F.lag("breached").over(w) & (F.col("us") - F.lag("us").over(w) <= gap_minutes * MINUTE)
    s = s.withColumn("starts", F.col("breached") & ~F.coalesce(goes_on, F.lit(False)))
    s = s.withColumn("start_us", F.last(F.when(F.col("starts"), F.col("us")), ignorenulls=True).over(w)).where("breached")
    runs = s.groupBy("alert", "severity", "model_version", "symbol", "start_us").agg(
        F.min("ts").alias("run_start"), F.min(F.when(F.col("us") - F.col("start_us") >= F.col("hold"), F.col("ts"))).alias("fired_at"),
        F.max_by("next_ts", "us").alias("resolved_at"))
    return out(runs.where("fired_at IS NOT NULL"), "alert string, model_version string, symbol string, run_start timestamp, "
                                                   "severity string, fired_at timestamp, resolved_at timestamp")


# Reference SQL (DuckDB), used by the tests.
BUSINESS_DASHBOARD_SQL = """
WITH r AS (SELECT *, (created_at AT TIME ZONE 'UTC')::date AS day, actual_price / current_price - 1 AS ar,
    CASE WHEN predicted_return > 0.01 THEN 1 WHEN predicted_return < -0.01 THEN -1 END AS side
  FROM predictions WHERE current_price > 0 AND isfinite(predicted_return) AND isfinite(current_price) AND isfinite(actual_price)),
a AS (SELECT model_version, day, count(side) AS trades, 10000 * coalesce(sum(side * ar), 0) AS pnl,
    avg(confidence) FILTER (WHERE NOT isnan(confidence)) AS conf, avg((sign(predicted_return) = sign(ar))::int) AS acc FROM r GROUP BY ALL),
d AS (SELECT model_version, unnest(generate_series(min(day)::timestamp, max(day)::timestamp, INTERVAL 1 DAY))::date AS day FROM a GROUP BY 1),
f AS (SELECT model_version, day, coalesce(trades, 0) AS trades, coalesce(pnl, 0) AS pnl, conf, acc FROM d LEFT JOIN a USING (model_version, day)),
c AS (SELECT *, avg(pnl) OVER (PARTITION BY model_version ORDER BY day ROWS 6 PRECEDING) AS p7,
    sum(pnl) OVER (PARTITION BY model_version ORDER BY day ROWS UNBOUNDED PRECEDING) / 100000 AS cum FROM f)
SELECT model_version, day, trades, pnl, p7, cum,
  cum - greatest(0, max(cum) OVER (PARTITION BY model_version ORDER BY day ROWS UNBOUNDED PRECEDING)), conf, acc FROM c
"""

METRIC_ALERT_HISTORY_SQL = """
WITH s AS (SELECT metric, model_version, symbol, ts, epoch_us(ts) AS us, arg_max(value, sample_id) AS v FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
o AS (SELECT *, lead(ts) OVER w AS nxt, lag(us) OVER w AS before, row_number() OVER w AS i, last_value(v) OVER (PARTITION BY metric, model_version, symbol
    ORDER BY us RANGE BETWEEN 86700000000 PRECEDING AND 86400000000 PRECEDING) AS old
  FROM s WINDOW w AS (PARTITION BY metric, model_version, symbol ORDER BY us)),
b AS (SELECT *, CASE metric WHEN 'model_accuracy' THEN v < 0.55::double WHEN 'data_drift_score' THEN v > 0.25::double
    WHEN 'portfolio_max_drawdown' THEN abs(v) > 0.2::double WHEN 'sharpe_ratio_metric' THEN v - old < -0.5::double END AS hit FROM o),
h AS (SELECT *, sum((lag_i IS NULL OR i - lag_i > 1 OR us - before > 300000000)::int)
    OVER (PARTITION BY metric, model_version, symbol ORDER BY us ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, lag(i) OVER (PARTITION BY metric, model_version, symbol ORDER BY us) AS lag_i FROM b WHERE hit)),
g AS (SELECT *, us - min(us) OVER (PARTITION BY metric, model_version, symbol, run) AS age,
    max(us) OVER (PARTITION BY metric, model_version, symbol, run) AS last_us FROM h)
SELECT CASE metric WHEN 'model_accuracy' THEN 'ModelAccuracyDegraded' WHEN 'data_drift_score' THEN 'DataDriftDetected'
    WHEN 'portfolio_max_drawdown' THEN 'MaxDrawdownExceeded' ELSE 'SharpeRatioDeclining' END,
  model_version, symbol, min(ts), CASE metric WHEN 'portfolio_max_drawdown' THEN 'critical' ELSE 'warning' END,
  min(ts) FILTER (WHERE age >= CASE metric WHEN 'model_accuracy' THEN 15 WHEN 'sharpe_ratio_metric' THEN 30 ELSE 10 END * 60000000::bigint) AS fired,
  max(nxt) FILTER (WHERE last_us = us)
FROM g GROUP BY metric, model_version, symbol, run HAVING fired IS NOT NULL
"""
