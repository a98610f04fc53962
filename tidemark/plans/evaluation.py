"""Model evaluation jobs over logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..sources import store
from .common import BARS_SQL, bars, out, table, ts

AS_OF = "2023-12-30 00:00:00"
ACCURACY_COLS = ("model_version string, symbol string, n bigint, mse double, rmse double, "
                 "mae double, r2 double, mape double, median_ape double, within_1 double, "
                 "within_5 double, within_10 double, direction double, bias double, error_sd double")
SIGNAL_COLS = ("model_version string, trades bigint, mean_return double, total_return double, "
               "win_rate double, sd double, sharpe double, max_drawdown double, long_share double, "
               "short_share double, long_accuracy double, short_accuracy double")
OPS_COLS = ("model_version string, rows bigint, latency_mean double, latency_p50 double, "
            "latency_p95 double, latency_p99 double, latency_max double, per_hour double, "
            "availability double, error_rate double, completeness double")


def _preds(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "predictions")


def join_actuals(spark: SparkSession, base: str) -> DataFrame:
    df = ev.join_actuals(_preds(spark, base), bars(spark, base, ("symbol", "bar_date", "close")))
    return out(df, "prediction_id bigint, actual_close double, actual_return double, "
                   "predicted_return double, abs_error double, rel_error double")


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    return out(ev.regression_metrics(_preds(spark, base)), ACCURACY_COLS)


def residual_tests(spark: SparkSession, base: str) -> DataFrame:
    return out(ev.residual_tests(_preds(spark, base)),
               "model_version string, n bigint, skew double, kurtosis double, jb double, "
               "jb_p double, normal boolean, bias_t double, bias_p double, unbiased boolean, "
               "rho double, rho_p double, homoscedastic boolean")


def operational_metrics(spark: SparkSession, base: str, as_of: str = AS_OF,
                        hours: float = 720.0) -> DataFrame:
    end = ts(as_of)
    start = end - F.make_interval(hours=F.lit(int(hours)))
    return out(ev.operational_metrics(_preds(spark, base), start, end, hours), OPS_COLS)


def prediction_quality(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return out(ev.prediction_quality(_preds(spark, base), ts(as_of)),
               "model_version string, coverage double, age_hours double, outlier_rate double, "
               "score double, issues array<string>")


def signal_metrics(spark: SparkSession, base: str) -> DataFrame:
    return out(ev.signal_metrics(_preds(spark, base)), SIGNAL_COLS)


def roi_analysis(spark: SparkSession, base: str) -> DataFrame:
    return out(ev.roi_analysis(_preds(spark, base)),
               "model_version string, rows bigint, trades bigint, roi double, annual_roi double, "
               "win_rate double, cost_impact double, max_drawdown double")


def _scorecard(preds: DataFrame, as_of: str = AS_OF) -> DataFrame:
    reg = ev.regression_metrics(preds).where(F.col("symbol").isNull()).drop("symbol")
    sig = ev.signal_metrics(preds).select("model_version", "sharpe", "win_rate", "max_drawdown",
                                          "trades")
    end = ts(as_of)
    ops = ev.operational_metrics(preds, end - F.make_interval(hours=F.lit(720)), end, 720.0)
    ops = ops.select("model_version", "latency_p95", "availability", "error_rate")
    qual = ev.prediction_quality(preds, end)
    return ev.scorecard(reg, sig, ops, qual.select("model_version", "score")).join(
        qual.select("model_version", F.col("issues").alias("quality_issues")), "model_version", "left")


def model_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return out(_scorecard(_preds(spark, base)),
               "model_version string, stat double, business double, ops double, score double, tier string")


VERSUS_METRICS = [("rmse", False), ("mae", False), ("mape", False), ("r2", True),
                  ("direction", True), ("within_5", True), ("sharpe", True), ("win_rate", True)]


def _versus(card: DataFrame) -> DataFrame:
    """Relative gain of each model against the champion on eight metrics.

    The champion is the latest-active model among those tiered 'champion', or the
    best-scoring model when none is. Gains are signed so that positive is better.
    Decision: 'promote' when the mean gain exceeds 5% and no metric loses more than
    10%, 'reject' when the mean gain is below -5%, else 'continue'.
    """
    ranked = card.withColumn("_is_ch", (F.col("tier") == "champion").cast("int"))
    champ = ranked.agg(F.max_by(F.struct(*[F.col(m) for m, _ in VERSUS_METRICS],
                                         F.col("model_version").alias("champion")),
                                F.struct("_is_ch", F.when(F.col("_is_ch") == 1, F.col("_last")).alias("_last"), "score", "model_version")).alias("c")).select("c.*")
    champ = champ.select(*[F.col(m).alias(f"c_{m}") for m, _ in VERSUS_METRICS], "champion")
    df = card.crossJoin(F.broadcast(champ))  # one row: the champion's metrics
    gains = {}
    for m, higher in VERSUS_METRICS:
        c, v = F.col(f"c_{m}"), F.col(m)
        g = (v - c) if higher else (c - v)
        gains[f"gain_{m}"] = F.try_divide(g, F.abs(c))
    df = df.withColumns(gains)
    gs = [F.coalesce(F.col(g), F.lit(0.0)) for g in gains]
    mean_gain = sum(gs[1:], gs[0]) / float(len(gs))
    worst = F.least(*gs)
    df = df.withColumns({"mean_gain": mean_gain, "worst_gain": worst})
    decision = (F.when(F.col("model_version") == F.col("champion"), "champion")
                .when((F.col("mean_gain") > 0.05) & (F.col("worst_gain") >= -0.10), "promote")
                .when(F.col("mean_gain") < -0.05, "reject").otherwise("continue"))
    return df.withColumn("decision", decision)


def _card_with_activity(preds: DataFrame) -> DataFrame:
    last = preds.groupBy("model_version").agg(F.max("created_at").alias("_last"))
    return _scorecard(preds).join(last, "model_version", "left")


def versus_champion(spark: SparkSession, base: str) -> DataFrame:
    df = _versus(_card_with_activity(_preds(spark, base)))
    return out(df, "model_version string, champion string, " + ", ".join(
        f"gain_{m} double" for m, _ in VERSUS_METRICS) + ", mean_gain double, decision string")


def _verdict(card: DataFrame) -> DataFrame:
    """Issues, recommendations and a decision per model from its scorecard and comparison."""
    v = _versus(card)
    issues = F.filter(F.array(
        F.when(F.col("within_5") < 0.4, F.lit("low_accuracy")),
        F.when(F.col("direction") < 0.5, F.lit("weak_direction")),
        F.when(F.col("sharpe") < 0, F.lit("negative_sharpe")),
        F.when(F.abs(F.col("max_drawdown")) > 0.2, F.lit("deep_drawdown")),
        F.when(F.col("latency_p95") > 2000, F.lit("slow_serving")),
        F.when(F.col("error_rate") > 0.1, F.lit("high_error_rate"))), lambda x: x.isNotNull())
    issues = F.array_union(issues, F.coalesce(F.col("quality_issues"), F.array().cast("array<string>")))
    recs = F.transform(issues, lambda i: (
        F.when(i == "low_accuracy", "retrain with more recent data")
        .when(i == "weak_direction", "review features for direction signal")
        .when(i == "negative_sharpe", "revisit the trading threshold")
        .when(i == "deep_drawdown", "add risk limits")
        .when(i == "slow_serving", "profile and scale serving")
        .when(i == "high_error_rate", "fix missing prices and actuals")
        .when(i == "low_coverage", "backfill actual prices")
        .when(i == "stale", "check the prediction logger")
        .when(i == "outliers", "clip or investigate outlying forecasts")
        .otherwise("investigate")))
    decision = (F.when(F.col("tier").isin("champion", "winning") & (F.col("decision") != "reject"), "promote")
                .when((F.col("tier") == "poor") | (F.col("decision") == "reject"), "retire")
                .otherwise("keep_testing"))
    return v.withColumns({"issues": issues, "recommendations": recs, "verdict": decision})


def evaluation_verdict(spark: SparkSession, base: str) -> DataFrame:
    df = _verdict(_card_with_activity(_preds(spark, base)))
    return out(df, "model_version string, score double, tier string, champion string, "
                   "mean_gain double, issues array<string>, recommendations array<string>, "
                   "verdict string")


def paired_error_test(spark: SparkSession, base: str, champion: str = "rf-1.4.0",
                      challenger: str = "gbt-2.0.1") -> DataFrame:
    return out(ev.paired_error_test(_preds(spark, base), champion, challenger),
               "n bigint, mean_diff double, t double, p double, d double, ci_low double, "
               "ci_high double, significant boolean")


def best_model_per_symbol(spark: SparkSession, base: str, min_n: int = 10) -> DataFrame:
    reg = ev.regression_metrics(_preds(spark, base)).where(
        F.col("symbol").isNotNull() & (F.col("n") >= min_n))
    best = reg.groupBy("symbol").agg(F.min_by(F.struct("model_version", "rmse", "r2"),
                                              F.struct("rmse", "model_version")).alias("b"))
    return out(best.select("symbol", "b.*"), "symbol string, model_version string, rmse double, r2 double")


def active_models(spark: SparkSession, base: str, as_of: str = "2023-12-30 12:00:00") -> DataFrame:
    end = ts(as_of)
    since = F.to_timestamp(F.date_sub(F.to_date(end), 1))
    p = _preds(spark, base).where((F.col("created_at") >= since) & (F.col("created_at") <= end))
    df = p.groupBy("model_version").agg(F.count("*").alias("n_predictions"),
                                        F.count_distinct("symbol").alias("n_symbols"),
                                        F.max("created_at").alias("last_at"))
    return out(df, "model_version string, n_predictions bigint, n_symbols bigint, last_at timestamp")


def model_gate(spark: SparkSession, base: str) -> DataFrame:
    p = _preds(spark, base)
    return out(ev.model_gate(p, ev.signal_metrics(p)),
               "model_version string, r2 double, pred_sd double, direction double, valid boolean, "
               "decision string")


def model_evaluation_job(spark: SparkSession, base: str, as_of: str = AS_OF,
                         root: str | None = None) -> DataFrame:
    """Scheduled evaluation: fill actuals from the bar store, score, tier, decide, append results.

    A prediction's actual price is the logged one, or else the close of the next
    calendar day from the bar store.
    """
    p = _preds(spark, base)
    j = ev.join_actuals(p, bars(spark, base, ("symbol", "bar_date", "close")))
    p = j.withColumn("actual_price", F.coalesce(F.col("actual_price"), F.col("actual_close"))).drop(
        "actual_close", "actual_return", "abs_error", "rel_error")
    df = _verdict(_card_with_activity(p)).withColumn("evaluated_at", ts(as_of))
    res = out(df, "model_version string, evaluated_at timestamp, stat double, business double, "
                  "ops double, score double, tier string, champion string, mean_gain double, "
                  "issues array<string>, verdict string")
    path = store.append(res, root or store.job_root(spark, "model_evaluation"), "model_evaluations")
    return out(spark.read.parquet(path), "model_version string, evaluated_at timestamp, stat double, "
                                         "business double, ops double, score double, tier string, champion string, "
                                         "mean_gain double, issues array<string>, verdict string")


# Reference SQL (DuckDB) for evaluation queries, used by the tests.
ACTIVE_MODELS_SQL = """
SELECT model_version, count(*), count(DISTINCT symbol), max(created_at) FROM predictions
WHERE created_at >= TIMESTAMPTZ '2023-12-29 00:00:00+00' AND created_at <= TIMESTAMPTZ '2023-12-30 12:00:00+00'
GROUP BY model_version
"""

REGRESSION_METRICS_SQL = """
WITH r AS (SELECT *, predicted_price - actual_price AS e,
                  abs(predicted_price - actual_price) / abs(actual_price) AS ape
           FROM predictions WHERE actual_price IS NOT NULL AND actual_price <> 0)
SELECT model_version, symbol, count(*), avg(e * e), sqrt(avg(e * e)), avg(abs(e)),
  CASE WHEN var_pop(actual_price) > 0 THEN 1 - sum(e * e) / (var_pop(actual_price) * count(*)) END,
  100 * avg(ape), quantile_cont(ape, 0.5),
  avg((ape <= 0.01)::double), avg((ape <= 0.05)::double), avg((ape <= 0.10)::double),
  avg((sign(predicted_price - current_price) = sign(actual_price - current_price))::double),
  avg(e), stddev_pop(e)
FROM r GROUP BY GROUPING SETS ((model_version, symbol), (model_version))
"""

JOIN_ACTUALS_SQL = f"""
WITH {BARS_SQL}
SELECT p.prediction_id, b.close, b.close / nullif(p.current_price, 0) - 1, p.predicted_return,
  abs(p.predicted_price - b.close), abs(p.predicted_price - b.close) / nullif(b.close, 0)
FROM predictions p LEFT JOIN bars b
  ON b.symbol = p.symbol AND b.bar_date = CAST(p.created_at AS DATE) + 1
"""

SIGNAL_METRICS_SQL = """
WITH r AS (SELECT *, actual_price / current_price - 1 AS ar,
             CASE WHEN predicted_return > 0.01 THEN 1 WHEN predicted_return < -0.01 THEN -1 ELSE 0 END AS side
           FROM predictions WHERE actual_price IS NOT NULL AND current_price > 0 AND predicted_return IS NOT NULL),
t AS (SELECT *, CASE WHEN side <> 0 THEN side * ar END AS tr FROM r),
c AS (SELECT model_version, tr,
        row_number() OVER (PARTITION BY model_version ORDER BY created_at, prediction_id) AS rn,
        sum(tr) OVER (PARTITION BY model_version ORDER BY created_at, prediction_id ROWS UNBOUNDED PRECEDING) AS cum
      FROM t WHERE tr IS NOT NULL),
d AS (SELECT model_version, min(cum - greatest(0, mx)) AS mdd FROM (
        SELECT *, max(cum) OVER (PARTITION BY model_version ORDER BY rn ROWS UNBOUNDED PRECEDING) AS mx FROM c)
      GROUP BY 1),
a AS (SELECT model_version, count(tr) AS trades, avg(tr) AS m, sum(tr) AS s,
        avg(CASE WHEN tr IS NOT NULL THEN (tr > 0)::double END) AS wr, stddev_pop(tr) AS sd,
        avg((side = 1)::double) AS ls, avg((side = -1)::double) AS ss,
        avg(CASE WHEN side = 1 THEN (tr > 0)::double END) AS la, avg(CASE WHEN side = -1 THEN (tr > 0)::double END) AS sa
      FROM t GROUP BY 1)
SELECT a.model_version, trades, m, s, wr, sd, CASE WHEN sd > 0 THEN m / sd WHEN sd = 0 THEN 0 END AS sharpe, mdd, ls, ss, la, sa
FROM a LEFT JOIN d USING (model_version)
"""

OPERATIONAL_METRICS_SQL = """
WITH p AS (SELECT * FROM predictions WHERE created_at > TIMESTAMPTZ '2023-12-30 00:00:00+00' - INTERVAL 720 HOUR
           AND created_at <= TIMESTAMPTZ '2023-12-30 00:00:00+00')
SELECT model_version, count(*), coalesce(avg(latency_ms), 0), coalesce(quantile_cont(latency_ms, 0.5), 0),
  coalesce(quantile_cont(latency_ms, 0.95), 0), coalesce(quantile_cont(latency_ms, 0.99), 0), coalesce(max(latency_ms), 0),
  count(*) / 720.0, least(1, count(*) / (count(DISTINCT symbol) * 720.0)),
  avg((predicted_price IS NULL OR actual_price IS NULL)::int::double),
  avg((confidence IS NOT NULL AND latency_ms IS NOT NULL AND actual_price IS NOT NULL)::int::double)
FROM p GROUP BY model_version
"""

PREDICTION_QUALITY_SQL = """
WITH s AS (SELECT model_version, avg(predicted_price) AS mu, stddev_pop(predicted_price) AS sd FROM predictions GROUP BY 1),
a AS (SELECT p.model_version, avg((actual_price IS NOT NULL)::int::double) AS coverage,
        epoch_us(TIMESTAMPTZ '2023-12-30 00:00:00+00' - max(created_at)) / 3.6e9 AS age,
        avg((abs(CASE WHEN sd > 0 THEN (predicted_price - mu) / sd ELSE 0 END) > 3)::int::double) AS orate
      FROM predictions p JOIN s USING (model_version) GROUP BY 1)
SELECT model_version, coverage, age, orate,
  (coverage + CASE WHEN age <= 24 THEN 1 ELSE 0.5 END + (1 - orate)) / 3,
  list_filter(['low_coverage', 'stale', 'outliers'], lambda x: (x = 'low_coverage' AND coverage < 0.5)
    OR (x = 'stale' AND age > 24) OR (x = 'outliers' AND orate > 0.1))
FROM a
"""

BEST_MODEL_PER_SYMBOL_SQL = """
WITH r AS (SELECT *, predicted_price - actual_price AS e FROM predictions WHERE actual_price IS NOT NULL AND actual_price <> 0),
m AS (SELECT model_version, symbol, count(*) AS n, sqrt(avg(e * e)) AS rmse,
        CASE WHEN var_pop(actual_price) > 0 THEN 1 - avg(e * e) / var_pop(actual_price) END AS r2
      FROM r GROUP BY ALL HAVING count(*) >= 10)
SELECT symbol, arg_min(model_version, (rmse, model_version)), arg_min(rmse, (rmse, model_version)),
  arg_min(r2, (rmse, model_version)) FROM m GROUP BY symbol
"""

ROI_ANALYSIS_SQL = """
WITH r AS (SELECT *, actual_price / current_price - 1 AS ar FROM predictions
           WHERE actual_price IS NOT NULL AND current_price > 0 AND predicted_return IS NOT NULL),
t AS (SELECT *, coalesce(predicted_return > 0.015 AND confidence >= 0.6, false) AS tr FROM r),
c AS (SELECT *, exp(sum(CASE WHEN tr THEN ln(1 + 0.1 * (ar - 0.002)) ELSE 0 END)
        OVER (PARTITION BY model_version ORDER BY created_at, prediction_id ROWS UNBOUNDED PRECEDING)) AS cap FROM t),
d AS (SELECT *, cap / greatest(1, max(cap) OVER (PARTITION BY model_version ORDER BY created_at, prediction_id
        ROWS UNBOUNDED PRECEDING)) - 1 AS dd FROM c)
SELECT model_version, count(*), count(*) FILTER (WHERE tr),
  exp(sum(CASE WHEN tr THEN ln(1 + 0.1 * (ar - 0.002)) ELSE 0 END)) - 1,
  (exp(sum(CASE WHEN tr THEN ln(1 + 0.1 * (ar - 0.002)) ELSE 0 END)) - 1) * 365 / count(*),
  avg(CASE WHEN tr THEN (ar > 0.002)::int::double END), (0.1 * 0.002)::double * count(*) FILTER (WHERE tr),
  coalesce(min(dd) FILTER (WHERE tr), 0)
FROM d GROUP BY model_version
"""

MODEL_GATE_SQL = f"""
WITH sm AS ({SIGNAL_METRICS_SQL}),
r AS (SELECT *, actual_price / current_price - 1 AS ar FROM predictions
      WHERE actual_price IS NOT NULL AND current_price > 0 AND predicted_return IS NOT NULL),
g AS (SELECT model_version, CASE WHEN var_pop(ar) > 0 THEN 1 - avg((predicted_return - ar) ^ 2) / var_pop(ar) END AS r2,
        stddev_pop(predicted_return) AS sd, count(*) FILTER (WHERE isnan(predicted_return) OR isinf(predicted_return)) = 0 AS fin,
        avg((sign(predicted_return) = sign(ar))::int::double) AS dir FROM r GROUP BY 1),
j AS (SELECT g.*, sm.sharpe, sm.mdd FROM g LEFT JOIN sm USING (model_version))
SELECT model_version, r2, sd, dir, coalesce(r2 >= 0.3 AND sd > 0.001 AND fin, false),
  CASE WHEN coalesce(sharpe >= 1 AND dir >= 0.55 AND abs(mdd) <= 0.15 AND r2 >= 0.05, false) THEN 'production'
       WHEN coalesce(r2 > 0.1, false) THEN 'staging' ELSE 'reject' END
FROM j
"""
