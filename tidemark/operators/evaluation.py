"""Forecast evaluation: realised outcomes, accuracy, residual tests and serving health."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import t_test_p
from .quantiles import exact_percentiles
from .scan import drawdown_summary


def join_actuals(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Each prediction with the close of the next calendar day (null when there is no bar)."""
    p = predictions.withColumn("_d", F.date_add(F.to_date("created_at"), 1))
    b = bars.select("symbol", F.col("bar_date").alias("_d"), F.col("close").alias("actual_close"))
    j = p.join(b, ["symbol", "_d"], "left")
    abs_err = F.abs(F.col("predicted_price") - F.col("actual_close"))
    return j.withColumns({
        "actual_return": F.try_divide(F.col("actual_close"), F.nullif(F.col("current_price"), F.lit(0.0))) - 1.0,
        "abs_error": abs_err,
        "rel_error": F.try_divide(abs_err, F.nullif(F.col("actual_close"), F.lit(0.0))),
    }).drop("_d")


def with_errors(predictions: DataFrame) -> DataFrame:
    """Predictions with a realised, non-zero actual price, plus error columns."""
    p = predictions.where(F.col("actual_price").isNotNull() & (F.col("actual_price") != 0))
    e = F.col("predicted_price") - F.col("actual_price")
    return p.withColumns({"e": e, "ape": F.abs(e) / F.abs(F.col("actual_price"))})


def accuracy_aggs() -> list[Column]:
    e, ape = F.col("e"), F.col("ape")
    same = (F.signum(F.col("predicted_price") - F.col("current_price"))
            == F.signum(F.col("actual_price") - F.col("current_price")))
    return [F.count("*").alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
            F.var_pop("actual_price").alias("_var_y"),
            (100.0 * F.avg(ape)).alias("mape"),
            F.avg((ape <= 0.01).cast("double")).alias("within_1"),
            F.avg((ape <= 0.05).cast("double")).alias("within_5"),
            F.avg((ape <= 0.10).cast("double")).alias("within_10"),
            F.avg(same.cast("double")).alias("direction"),
            F.avg(e).alias("bias"), F.stddev_pop(e).alias("error_sd")]


def finish_accuracy(df: DataFrame) -> DataFrame:
    # SSE / SST = mean(e^2) / var_pop(y): both sums share the group's n.
    r2 = F.when(F.col("_var_y") > 0, 1.0 - F.col("mse") / F.col("_var_y"))
    return df.withColumns({"rmse": F.sqrt("mse"), "r2": r2}).drop("_var_y")


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Accuracy per (model_version, symbol) and per model_version over all symbols (symbol null)."""
    rows = with_errors(predictions)
    agg = (rows.rollup("model_version", "symbol").agg(*accuracy_aggs(), F.grouping_id().alias("_g"))
           .where(F.col("_g") < 3).drop("_g"))
    med = exact_percentiles(rows, ["model_version", "symbol"], "ape", {"median_ape": 0.5}).unionByName(
        exact_percentiles(rows, ["model_version"], "ape", {"median_ape": 0.5})
        .withColumn("symbol", F.lit(None).cast("string")))
    agg = agg.join(med, [agg.model_version == med.model_version, agg.symbol.eqNullSafe(med.symbol)], "left").select(
        agg["*"], med["median_ape"])
    return finish_accuracy(agg)


def residual_tests(predictions: DataFrame, min_n: int = 30) -> DataFrame:
    rows = with_errors(predictions)
    e = F.col("e")
    agg = rows.groupBy("model_version").agg(
        F.count("*").alias("n"), F.skewness(e).alias("skew"), F.kurtosis(e).alias("kurtosis"),
        F.avg(e).alias("_m"), F.stddev_samp(e).alias("_sd"),
        F.corr(F.abs(e), F.col("predicted_price")).alias("rho")).where(F.col("n") >= min_n)
    n = F.col("n").cast("double")
    jb = n / 6.0 * (F.col("skew") ** 2 + F.col("kurtosis") ** 2 / 4.0)
    agg = agg.withColumns({"jb": jb, "bias_t": F.try_divide(F.col("_m"), F.col("_sd") / F.sqrt(n))})
    rho = F.col("rho")
    rho_t = rho * F.sqrt(F.try_divide(n - 2.0, 1.0 - rho * rho))
    agg = agg.withColumns({"jb_p": F.exp(-F.col("jb") / 2.0),
                           "bias_p": t_test_p(F.col("bias_t"), n - 1.0),
                           "rho_p": F.when(F.abs(rho) >= 1.0, F.lit(0.0)).otherwise(t_test_p(rho_t, n - 2.0))})
    return agg.withColumns({"normal": F.col("jb_p") > 0.05, "unbiased": F.col("bias_p") > 0.05,
                            "homoscedastic": (F.abs(rho) < 0.1) | (F.col("rho_p") > 0.05)})


def operational_metrics(predictions: DataFrame, start: Column, end: Column, hours: float) -> DataFrame:
    p = predictions.where((F.col("created_at") > start) & (F.col("created_at") <= end))
    lat = F.col("latency_ms")
    agg = p.groupBy("model_version").agg(
        F.count("*").alias("rows"), F.avg(lat).alias("latency_mean"), F.max(lat).alias("latency_max"),
        F.count_distinct("symbol").alias("_syms"),
        F.avg((F.col("predicted_price").isNull() | F.col("actual_price").isNull()).cast("double")).alias("error_rate"),
        F.avg((F.col("confidence").isNotNull() & lat.isNotNull() & F.col("actual_price").isNotNull())
              .cast("double")).alias("completeness"))
    agg = agg.join(exact_percentiles(p, ["model_version"], "latency_ms",
                                     {"latency_p50": 0.5, "latency_p95": 0.95, "latency_p99": 0.99}),
                   "model_version", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in
            ("latency_mean", "latency_p50", "latency_p95", "latency_p99", "latency_max")}
    return agg.withColumns({**zero, "per_hour": F.col("rows") / float(hours),
                            "availability": F.least(F.lit(1.0), F.col("rows") / (F.col("_syms") * float(hours)))})


def prediction_quality(predictions: DataFrame, as_of: Column) -> DataFrame:
    """Coverage of actuals, staleness and predicted-price outliers per model version."""
    stats = predictions.groupBy("model_version").agg(
        F.avg("predicted_price").alias("_mu"), F.stddev_pop("predicted_price").alias("_sd"))
    j = predictions.join(stats, "model_version")
    z = F.when(F.col("_sd") > 0, (F.col("predicted_price") - F.col("_mu")) / F.col("_sd")).otherwise(0.0)
    agg = j.groupBy("model_version").agg(
        F.avg(F.col("actual_price").isNotNull().cast("double")).alias("coverage"),
        F.max("created_at").alias("_last"),
        F.avg((F.abs(z) > 3).cast("double")).alias("outlier_rate"))
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("_last"))) / 3.6e9
    agg = agg.withColumn("age_hours", age)
    fresh = F.when(F.col("age_hours") <= 24, 1.0).otherwise(0.5)
    score = (F.col("coverage") + fresh + (1.0 - F.col("outlier_rate"))) / 3.0
    issues = F.filter(F.array(F.when(F.col("coverage") < 0.5, F.lit("low_coverage")),
                              F.when(F.col("age_hours") > 24, F.lit("stale")),
                              F.when(F.col("outlier_rate") > 0.1, F.lit("outliers"))),
                      lambda x: x.isNotNull())
    return agg.withColumns({"score": score, "issues": issues})


def traded_rows(predictions: DataFrame) -> DataFrame:
    """Rows whose outcome is known: actual price, positive current price, logged return."""
    p = predictions.where(F.col("actual_price").isNotNull() & (F.col("current_price") > 0)
                          & F.col("predicted_return").isNotNull())
    return p.withColumn("actual_return", F.col("actual_price") / F.col("current_price") - 1.0)


def signal_metrics(predictions: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Business metrics of trading each forecast at +-threshold, per model version."""
    p = traded_rows(predictions)
    pr = F.col("predicted_return")
    side = F.when(pr > threshold, 1).when(pr < -threshold, -1).otherwise(0)
    p = p.withColumn("side", side).withColumn(
        "tr", F.when(F.col("side") != 0, F.col("side") * F.col("actual_return")))
    tr = F.col("tr")
    agg = p.groupBy("model_version").agg(
        F.count(tr).alias("trades"), F.avg(tr).alias("mean_return"), F.sum(tr).alias("total_return"),
        F.avg(F.when(tr.isNotNull(), (tr > 0).cast("double"))).alias("win_rate"),
        F.stddev_pop(tr).alias("sd"),
        F.avg((F.col("side") == 1).cast("double")).alias("long_share"),
        F.avg((F.col("side") == -1).cast("double")).alias("short_share"),
        F.avg(F.when(F.col("side") == 1, (tr > 0).cast("double"))).alias("long_accuracy"),
        F.avg(F.when(F.col("side") == -1, (tr > 0).cast("double"))).alias("short_accuracy"))
    dd = drawdown_summary(p, ["model_version"], F.to_date("created_at"),
                          ["created_at", "prediction_id"], "tr").select(
        "model_version", F.col("drawdown").alias("max_drawdown"))
    agg = agg.join(dd, "model_version", "left")
    sharpe = F.when(F.col("sd") > 0, F.col("mean_return") / F.col("sd")).when(F.col("sd") == 0, 0.0)
    return agg.withColumn("sharpe", sharpe)


def roi_analysis(predictions: DataFrame, min_return: float = 0.015, min_conf: float = 0.6,
                 size: float = 0.1, cost: float = 0.002) -> DataFrame:
    """Capital growth of trading confident forecasts; drawdown on log capital via the ordered scan."""
    p = traded_rows(predictions)
    trade = (F.col("predicted_return") > min_return) & (F.col("confidence") >= min_conf)
    p = p.withColumn("_t", F.coalesce(trade, F.lit(False)))
    step = F.log(1.0 + size * (F.col("actual_return") - cost))
    p = p.withColumn("_lg", F.when(F.col("_t"), step))
    agg = p.groupBy("model_version").agg(
        F.count("*").alias("rows"), F.count_if("_t").alias("trades"),
        F.sum("_lg").alias("_log_cap"),
        F.avg(F.when(F.col("_t"), (F.col("actual_return") > cost).cast("double"))).alias("win_rate"))
    dd = drawdown_summary(p, ["model_version"], F.to_date("created_at"),
                          ["created_at", "prediction_id"], "_lg").select(
        "model_version", F.col("drawdown").alias("_ldd"))
    agg = agg.join(dd, "model_version", "left")
    roi = F.exp(F.coalesce(F.col("_log_cap"), F.lit(0.0))) - 1.0
    return agg.withColumns({
        "roi": roi, "annual_roi": roi * 365.0 / F.col("rows"),
        "cost_impact": size * cost * F.col("trades"),
        "max_drawdown": F.exp(F.coalesce(F.col("_ldd"), F.lit(0.0))) - 1.0,
    })


def clip01(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def scorecard(reg_all: DataFrame, sig: DataFrame, ops: DataFrame, quality: DataFrame) -> DataFrame:
    """Weighted statistical, business, operational and data-quality score and tier per model."""
    df = (reg_all.join(sig, "model_version", "full").join(ops, "model_version", "full")
          .join(quality.select("model_version", F.col("score").alias("quality")), "model_version", "full"))

    def z(c):
        return F.coalesce(c, F.lit(0.0))
    stat = clip01(0.3 * z(F.col("within_5")) + 0.3 * z(F.col("direction")) + 0.2 * z(F.col("r2"))
                  + 0.2 * z(1.0 - (F.col("mape") / 100.0) / 0.2))
    business = clip01(0.4 * z(F.col("sharpe") / 2.0) + 0.3 * z(F.col("win_rate"))
                      + 0.3 * z(1.0 - F.abs(F.col("max_drawdown")) / 0.2))
    ops_s = clip01(0.4 * z(1.0 - F.col("latency_p95") / 2000.0) + 0.3 * z(F.col("availability"))
                   + 0.3 * z(1.0 - F.col("error_rate")))
    df = df.withColumns({"stat": stat, "business": business, "ops": ops_s,
                         "quality_part": clip01(z(F.col("quality")))})
    df = df.withColumn("score", 0.40 * F.col("stat") + 0.35 * F.col("business")
                       + 0.15 * F.col("ops") + 0.10 * F.col("quality_part"))
    s, w5, sh, md = F.col("score"), F.col("within_5"), F.col("sharpe"), F.abs(F.col("max_drawdown"))
    tier = (F.when((s >= 0.8) & (w5 >= 0.7) & (sh >= 1) & (md <= 0.1), "champion")
            .when((s >= 0.7) & (w5 >= 0.6) & (sh >= 0.5), "winning")
            .when((s >= 0.5) & (w5 >= 0.4) & (sh >= 0), "acceptable").otherwise("poor"))
    return df.withColumn("tier", tier)


def model_gate(predictions: DataFrame, sig: DataFrame) -> DataFrame:
    p = traded_rows(predictions)
    pr, ar = F.col("predicted_return"), F.col("actual_return")
    agg = p.groupBy("model_version").agg(
        F.avg((pr - ar) * (pr - ar)).alias("_mse"), F.var_pop(ar).alias("_vy"),
        F.stddev_pop(pr).alias("pred_sd"),
        F.count_if(F.isnan(pr) | (F.abs(pr) == float("inf"))).alias("_bad"),
        F.avg((F.signum(pr) == F.signum(ar)).cast("double")).alias("direction"))
    agg = agg.withColumns({"r2": F.when(F.col("_vy") > 0, 1.0 - F.col("_mse") / F.col("_vy")),
                           "finite": F.col("_bad") == 0})
    agg = agg.join(sig.select("model_version", "sharpe", "max_drawdown"), "model_version", "left")
    valid = F.coalesce((F.col("r2") >= 0.3) & (F.col("pred_sd") > 0.001) & F.col("finite"), F.lit(False))
    prod = ((F.col("sharpe") >= 1) & (F.col("direction") >= 0.55)
            & (F.abs(F.col("max_drawdown")) <= 0.15) & (F.col("r2") >= 0.05))
    decision = (F.when(F.coalesce(prod, F.lit(False)), "production")
                .when(F.coalesce(F.col("r2") > 0.1, F.lit(False)), "staging").otherwise("reject"))
    return agg.withColumns({"valid": valid, "decision": decision})


def paired_error_test(predictions: DataFrame, champion: str, challenger: str) -> DataFrame:
    """Paired t-test of daily mean absolute errors of two models on shared (symbol, day) keys."""
    p = predictions.where(F.col("actual_price").isNotNull()
                          & F.col("model_version").isin(champion, challenger))
    err = F.abs(F.col("predicted_price") - F.col("actual_price"))
    daily = (p.groupBy("symbol", F.to_date("created_at").alias("d"))
             .agg(F.avg(F.when(F.col("model_version") == champion, err)).alias("a"),
                  F.avg(F.when(F.col("model_version") == challenger, err)).alias("b"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    diff = F.col("b") - F.col("a")
    agg = daily.agg(F.count("*").alias("n"), F.avg(diff).alias("mean_diff"),
                    F.stddev_samp(diff).alias("_sd"), F.avg("a").alias("_ma"), F.avg("b").alias("_mb"),
                    F.var_pop("a").alias("_va"), F.var_pop("b").alias("_vb"))
    n = F.col("n").cast("double")
    agg = agg.withColumns({"t": F.try_divide(F.col("mean_diff"), F.col("_sd") / F.sqrt(n)),
                           "d": F.try_divide(F.col("_mb") - F.col("_ma"),
                                             F.sqrt((F.col("_va") + F.col("_vb")) / 2.0))})
    half = 1.96 * F.sqrt(F.try_divide(F.lit(2.0), n) + F.try_divide(F.col("d") ** 2, 4.0 * n))
    agg = agg.withColumns({"p": t_test_p(F.col("t"), n - 1.0), "ci_low": F.col("d") - half,
                           "ci_high": F.col("d") + half})
    return agg.withColumn("significant", (F.col("p") < 0.05) & (F.abs(F.col("d")) > 0.1))


SQRT2 = math.sqrt(2.0)
