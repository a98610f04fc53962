"""Strategy returns as window queries over each symbol's bar history.

A position depends only on that bar's forecast, never on capital, so equity is a
running product over the symbol's bars and every statistic is a window or an
aggregate per symbol. Daily series are bounded by the calendar (one row per
trading day), so a symbol's window stays small at any data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import t_test_p
from .windows import cumulative, div, rolling, series, whole, with_index

START_CAPITAL = 100_000.0
SQRT_252 = math.sqrt(252.0)


def baseline_forecasts(bars: DataFrame) -> DataFrame:
    """Average-crossover return, average-plus-momentum price, damped momentum price, confidence."""
    df = with_index(bars)
    c = F.col("close")
    df = df.withColumn("_r", div(c, F.lag("close").over(series())) - 1.0)
    sma5, sma20 = rolling(c, 5), rolling(c, 20)
    m = F.when(F.col("_i") >= 5, F.avg("_r").over(series().rowsBetween(-3, 0)))
    sd20 = rolling(c, 20, F.stddev_samp)
    return df.withColumns({
        "sma_return": div(sma5, sma20) - 1.0,
        "sma_price": sma5 * (1.0 + 0.5 * F.col("_r")),
        "momentum_price": c * (1.0 + 0.5 * m),
        "confidence": F.when(sd20.isNotNull(), F.greatest(F.lit(0.1), 1.0 - div(sd20, c))),
    }).drop("_r")


def signals(bars: DataFrame, forecast: Column | None = None, threshold: float = 0.01) -> DataFrame:
    """Per bar: prediction, forward return, position and previous position (last bar dropped)."""
    df = baseline_forecasts(bars) if forecast is None else with_index(bars)
    pred = F.coalesce(F.col("sma_return") if forecast is None else forecast, F.lit(0.0))
    df = df.withColumns({"prediction": pred,
                         "fwd": div(F.lead("close").over(series()), F.col("close")) - 1.0,
                         "_n": F.count("*").over(whole())})
    df = df.where(F.col("_i") < F.col("_n"))
    p = F.col("prediction")
    df = df.withColumn("position", F.when(p > threshold, 1).when(p < -threshold, -1).otherwise(0))
    return df.withColumn("prev", F.lag("position", 1, 0).over(series()))


def position_changes(sig: DataFrame) -> DataFrame:
    changes = sig.where(F.col("position") != F.col("prev"))
    action = (F.when(F.col("position") == 1, "BUY").when(F.col("position") == -1, "SELL")
              .otherwise("HOLD"))
    return changes.select("symbol", "bar_date", action.alias("action"),
                          F.col("prev").alias("from_position"), F.col("position").alias("to_position"))


def equity(sig: DataFrame, cost: float = 0.001, capital: float = START_CAPITAL) -> DataFrame:
    changed = (F.col("position") != F.col("prev")).cast("double")
    df = sig.withColumn("factor", (1.0 - cost * changed) * (1.0 + F.col("position") * F.col("fwd")))
    return df.withColumn("equity", capital * F.product("factor").over(cumulative()))


def drawdowns(eq: DataFrame) -> DataFrame:
    """Worst equity / running peak - 1 per symbol, with the peak's and the trough's dates."""
    cum = cumulative()
    peak_order = F.struct(F.col("equity"), (-F.unix_date("bar_date")).alias("_d"))
    df = eq.withColumns({"_peak": F.max("equity").over(cum),
                         "_peak_date": F.max_by("bar_date", peak_order).over(cum)})
    df = df.withColumn("_dd", F.col("equity") / F.col("_peak") - 1.0)
    worst = F.min_by(F.struct("_dd", "_peak_date", "bar_date"), F.struct("_dd", "bar_date"))
    return (df.groupBy("symbol").agg(worst.alias("w"))
            .select("symbol", F.col("w._dd").alias("max_drawdown"),
                    F.col("w._peak_date").alias("peak_date"), F.col("w.bar_date").alias("trough_date")))


def equity_returns(eq: DataFrame) -> DataFrame:
    """Bar-on-bar equity returns from the second signal bar on.

    equity_t / equity_(t-1) - 1 is that bar's factor - 1; using the factor keeps a
    flat bar's return exactly 0 instead of the rounding noise of a ratio of products.
    """
    return eq.withColumn("ret", F.when(F.lag("equity").over(series()).isNotNull(), F.col("factor") - 1.0))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(num / den)


def risk_metrics(eq: DataFrame, capital: float = START_CAPITAL) -> DataFrame:
    r = equity_returns(eq)
    ret = F.col("ret")
    agg = r.groupBy("symbol").agg(
        F.count("*").alias("n_bars"), F.max_by("equity", "bar_date").alias("_end"),
        F.stddev_pop(ret).alias("_sd"), F.stddev_pop(F.when(ret < 0, ret)).alias("_sdn"))
    agg = agg.join(drawdowns(eq).select("symbol", "max_drawdown"), "symbol")
    annual = F.pow(F.col("_end") / capital, 252.0 / F.col("n_bars")) - 1.0
    agg = agg.withColumns({"total_return": F.col("_end") / capital - 1.0, "annual_return": annual,
                           "volatility": F.coalesce(F.col("_sd") * SQRT_252, F.lit(0.0))})
    return agg.withColumns({
        "sharpe": _ratio(F.col("annual_return"), F.col("volatility")),
        "sortino": _ratio(F.col("annual_return"), F.col("_sdn") * SQRT_252),
        "calmar": _ratio(F.col("annual_return"), F.abs(F.col("max_drawdown")))})


def paired_return_test(base: DataFrame, candidate: DataFrame) -> DataFrame:
    """Two-sided paired t-test of the daily returns ``ret`` of two strategies, one row per symbol.

    ``p_value`` is null when fewer than two days are shared or all differences are equal.
    """
    diff = F.col("c.ret") - F.col("b.ret")
    agg = (base.alias("b").join(candidate.alias("c"), ["symbol", "bar_date"]).groupBy("symbol")
           .agg(F.count(diff).alias("_n"), F.avg(diff).alias("mean_diff"), F.stddev_samp(diff).alias("_sd")))
    t = F.when(F.col("_sd") > 0, F.col("mean_diff") / (F.col("_sd") / F.sqrt("_n")))
    return agg.select("symbol", "mean_diff", t_test_p(t, F.col("_n") - 1.0).alias("p_value"))


def var_cvar(eq: DataFrame, q: float = 0.05) -> DataFrame:
    r = equity_returns(eq).where(F.col("ret").isNotNull())
    r = r.withColumn("_v", F.percentile("ret", q).over(whole()))
    return (r.groupBy("symbol").agg(F.first("_v").alias("var_5"),
                                    F.avg(F.when(F.col("ret") <= F.col("_v"), F.col("ret"))).alias("cvar_5")))


def holding_periods(sig: DataFrame) -> DataFrame:
    """One row per maximal run of equal non-zero positions: its compounded return, costs excluded."""
    df = sig.withColumn("_run", F.sum((F.col("position") != F.col("prev")).cast("int")).over(cumulative()))
    runs = df.where(F.col("position") != 0).groupBy("symbol", "_run").agg(
        (F.product(1.0 + F.col("position") * F.col("fwd")) - 1.0).alias("ret"),
        F.min("bar_date").alias("start"), F.max("bar_date").alias("end"), F.first("position").alias("position"))
    return runs


def trade_stats(sig: DataFrame) -> DataFrame:
    runs = holding_periods(sig)
    r = F.col("ret")
    agg = runs.groupBy("symbol").agg(
        F.count("*").alias("trades"), F.count_if(r > 0).alias("wins"), F.count_if(r < 0).alias("losses"),
        F.sum(F.when(r > 0, r)).alias("_gain"), F.sum(F.when(r < 0, r)).alias("_loss"),
        F.avg(r).alias("mean_return"), F.max(r).alias("best"), F.min(r).alias("worst"))
    syms = sig.select("symbol").distinct()
    df = syms.join(agg, "symbol", "left").fillna(0, ["trades", "wins", "losses"])
    return df.withColumns({
        "win_rate": F.when(F.col("trades") > 0, F.col("wins") / F.col("trades")),
        "profit_factor": F.when(F.col("losses") > 0, F.coalesce(F.col("_gain"), F.lit(0.0)) / F.abs(F.col("_loss")))})


def direction_share(sig: DataFrame) -> DataFrame:
    nz = F.col("position") != 0
    hit = F.signum(F.col("position").cast("double")) == F.signum(F.col("fwd"))
    return sig.groupBy("symbol").agg(F.avg(F.when(nz, hit.cast("double"))).alias("direction"))


def momentum_replay(bars: DataFrame, look: int = 30, damp: float = 0.1) -> DataFrame:
    df = with_index(bars)
    w = series()
    c1, c30 = F.lag("close", 1).over(w), F.lag("close", look).over(w)
    df = df.withColumn("forecast", c1 * (1.0 + damp * div(c1 - c30, c30)))
    df = df.where(F.col("_i") > look)
    df = df.withColumn("_q", F.col("forecast") / F.lag("forecast").over(w) - 1.0)
    e = F.col("close") - F.col("forecast")
    agg = df.groupBy("symbol").agg(
        F.count("*").alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        (100.0 * F.avg(F.abs(div(e, F.col("close"))))).alias("mape"),
        F.avg("_q").alias("_qm"), F.stddev_pop("_q").alias("_qs"), F.count("_q").alias("_qn"))
    sharpe = F.when(F.col("_qn") >= 1, F.col("_qm") / F.greatest(F.col("_qs"), F.lit(0.001)) * SQRT_252)
    return agg.withColumn("sharpe", F.coalesce(sharpe, F.lit(0.0)))


def trend_strategy(bars: DataFrame, refresh: int = 21, entry: float = 0.005, cash_use: float = 0.95,
                   cost: float = 0.001) -> DataFrame:
    """Long-only trend strategy against buy-and-hold, one row per symbol.

    The 20-bar average is refreshed every ``refresh`` bars and held in between;
    t = close / held average - 1; forecast = (tanh 2t - 0.3 tanh 5t) * max(0.5, 1 - 2 sd21/mean21)
    * 0.02 (before the first refresh: 0.1 x the 9-bar return). The strategy is long
    while the forecast exceeds ``entry``, buying with ``cash_use`` of cash at the
    close and paying ``cost`` each way, so a round trip multiplies cash by
    (1 - cash_use (1 + cost)) + cash_use (1 - cost) exit / entry. A position still
    open on the last bar is closed there.
    """
    df = with_index(bars)
    c = F.col("close")
    sma20 = F.avg("close").over(series().rowsBetween(-19, 0))
    df = df.withColumn("_sma_at", F.when((F.col("_i") - 1) % refresh == 0, sma20))
    df = df.withColumn("_held", F.last("_sma_at", ignorenulls=True).over(cumulative()))
    t = c / F.col("_held") - 1.0
    w21 = series().rowsBetween(-(refresh - 1), 0)
    damp = F.greatest(F.lit(0.5), 1.0 - 2.0 * div(F.stddev_pop("close").over(w21), F.avg("close").over(w21)))
    trend = (F.tanh(2.0 * t) - 0.3 * F.tanh(5.0 * t)) * damp * 0.02
    r9 = div(c, F.lag("close", 9).over(series())) - 1.0
    df = df.withColumn("forecast", F.when(F.col("_i") <= refresh, F.coalesce(0.1 * r9, F.lit(0.0)))
                       .otherwise(trend))
    df = df.withColumns({"_long": (F.col("forecast") > entry).cast("int"), "_n": F.count("*").over(whole())})
    df = df.withColumn("_prev", F.lag("_long", 1, 0).over(series()))
    df = df.withColumn("_run", F.sum((F.col("_long") != F.col("_prev")).cast("int")).over(cumulative()))
    df = df.withColumn("_next_close", F.lead("close").over(series()))
    # A run of long bars enters at its first close and exits at the close of the bar after it
    # (or at its own last close when the series ends while long).
    runs = df.where(F.col("_long") == 1).groupBy("symbol", "_run").agg(
        F.min_by("close", "_i").alias("entry_px"),
        F.max_by(F.coalesce(F.col("_next_close"), c), "_i").alias("exit_px"))
    keep = 1.0 - cash_use * (1.0 + cost)
    runs = runs.withColumn("growth", keep + cash_use * (1.0 - cost) * F.col("exit_px") / F.col("entry_px"))
    strat = runs.groupBy("symbol").agg(F.count("*").alias("trades"),
                                       (F.product("growth") - 1.0).alias("strategy_return"),
                                       F.avg((F.col("growth") > 1.0).cast("double")).alias("win_rate"))
    bh = df.groupBy("symbol").agg((F.max_by("close", "_i") / F.min_by("close", "_i") - 1.0).alias("buy_hold_return"),
                                  F.count("*").alias("n_bars"))
    res = bh.join(strat, "symbol", "left").fillna({"trades": 0, "strategy_return": 0.0})
    return res.withColumn("excess_return", F.col("strategy_return") - F.col("buy_hold_return"))
