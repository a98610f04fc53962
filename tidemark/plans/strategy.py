"""Strategy backtest jobs on the daily bar series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import strategy as st
from ..operators.windows import div
from .common import BARS_SQL, bars, out

KEYS = "symbol string, bar_date date"


def _sig(spark: SparkSession, base: str) -> DataFrame:
    return st.signals(bars(spark, base))


def baseline_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return out(st.baseline_forecasts(bars(spark, base)),
               KEYS + ", sma_return double, sma_price double, momentum_price double, confidence double")


def strategy_positions(spark: SparkSession, base: str) -> DataFrame:
    return out(st.position_changes(_sig(spark, base)),
               KEYS + ", action string, from_position int, to_position int")


def equity_curve(spark: SparkSession, base: str) -> DataFrame:
    return out(st.equity(_sig(spark, base)), KEYS + ", position int, factor double, equity double")


def max_drawdown(spark: SparkSession, base: str) -> DataFrame:
    return out(st.drawdowns(st.equity(_sig(spark, base))),
               "symbol string, max_drawdown double, peak_date date, trough_date date")


def backtest_risk_metrics(spark: SparkSession, base: str) -> DataFrame:
    return out(st.risk_metrics(st.equity(_sig(spark, base))),
               "symbol string, n_bars bigint, total_return double, annual_return double, "
               "volatility double, sharpe double, sortino double, calmar double")


def var_cvar(spark: SparkSession, base: str) -> DataFrame:
    return out(st.var_cvar(st.equity(_sig(spark, base))), "symbol string, var_5 double, cvar_5 double")


def trade_stats(spark: SparkSession, base: str) -> DataFrame:
    return out(st.trade_stats(_sig(spark, base)),
               "symbol string, trades bigint, wins bigint, losses bigint, win_rate double, "
               "profit_factor double, mean_return double, best double, worst double")


def momentum_replay(spark: SparkSession, base: str) -> DataFrame:
    return out(st.momentum_replay(bars(spark, base)),
               "symbol string, n bigint, mse double, mae double, mape double, sharpe double")


def trend_strategy_backtest(spark: SparkSession, base: str) -> DataFrame:
    return out(st.trend_strategy(bars(spark, base)),
               "symbol string, n_bars bigint, trades bigint, win_rate double, strategy_return double, "
               "buy_hold_return double, excess_return double")


def portfolio_summary(spark: SparkSession, base: str) -> DataFrame:
    sig = _sig(spark, base)
    risk = st.risk_metrics(st.equity(sig)).select("symbol", "sharpe", "annual_return")
    per = risk.join(st.direction_share(sig), "symbol", "left").withColumn("n_symbols", F.lit(1).cast("long"))
    total = per.agg(F.count("*").alias("n_symbols"), F.avg("sharpe").alias("sharpe"),
                    F.avg("annual_return").alias("annual_return"), F.avg("direction").alias("direction"))
    total = total.withColumn("symbol", F.lit(None).cast("string"))
    cols = ["symbol", "n_symbols", "sharpe", "annual_return", "direction"]
    return out(per.select(*cols).unionByName(total.select(*cols)),
               "symbol string, n_symbols bigint, sharpe double, annual_return double, direction double")


# Forecasters compared by compare_backtests, in order; adjacent ones are compared.
BACKTEST_MODELS = [
    ("sma_crossover", lambda: F.col("sma_return")),
    ("sma_momentum", lambda: div(F.col("sma_price"), F.col("close")) - 1.0),
    ("price_momentum", lambda: div(F.col("momentum_price"), F.col("close")) - 1.0),
]


def compare_backtests(spark: SparkSession, base: str) -> DataFrame:
    """Backtest each baseline forecaster and compare adjacent ones per symbol.

    Decision: 'deploy' when the newer model's Sharpe is at least 0.2 higher, its
    drawdown is no deeper and its daily returns are significantly higher (paired
    t-test at 5 percent); 'cautious' when its Sharpe is at least 0.1 higher and its
    drawdown at most 2 points deeper; else 'hold'. Confidence grows with the Sharpe
    gap: min(1, |gap| / 0.5).
    """
    fb = st.baseline_forecasts(bars(spark, base))
    results, returns = [], {}
    for name, fc in BACKTEST_MODELS:
        eq = st.equity(st.signals(fb.drop("_i"), forecast=fc()))
        r = st.risk_metrics(eq).select(
            "symbol", F.lit(name).alias("model"), "sharpe", "annual_return", "max_drawdown")
        results.append(r)
        returns[name] = st.equity_returns(eq).select("symbol", "bar_date", "ret")
    pairs = []
    for (a, _), (b, _) in zip(BACKTEST_MODELS, BACKTEST_MODELS[1:]):
        ra = [r for (n, _), r in zip(BACKTEST_MODELS, results) if n == a][0]
        rb = [r for (n, _), r in zip(BACKTEST_MODELS, results) if n == b][0]
        j = ra.alias("a").join(rb.alias("b"), "symbol").select(
            "symbol", F.lit(a).alias("base_model"), F.lit(b).alias("candidate_model"),
            F.col("a.sharpe").alias("base_sharpe"), F.col("b.sharpe").alias("candidate_sharpe"),
            (F.col("b.annual_return") - F.col("a.annual_return")).alias("return_gain"),
            (F.col("b.max_drawdown") - F.col("a.max_drawdown")).alias("drawdown_change"))
        pairs.append(j.join(st.paired_return_test(returns[a], returns[b]), "symbol", "left"))
    df = pairs[0]
    for p in pairs[1:]:
        df = df.unionByName(p)
    gap = F.col("candidate_sharpe") - F.col("base_sharpe")
    df = df.withColumn("sharpe_gain", gap)
    better = (F.col("mean_diff") > 0) & (F.col("p_value") < 0.05)
    decision = (F.when((gap >= 0.2) & (F.col("drawdown_change") >= 0) & better, "deploy")
                .when((gap >= 0.1) & (F.col("drawdown_change") >= -0.02), "cautious").otherwise("hold"))
    df = df.withColumns({"decision": decision, "confidence": F.least(F.lit(1.0), F.abs(gap) / 0.5)})
    return out(df, "symbol string, base_model string, candidate_model string, base_sharpe double, "
                   "candidate_sharpe double, sharpe_gain double, return_gain double, "
                   "drawdown_change double, p_value double, decision string, confidence double")


# Reference SQL (DuckDB) for the strategy queries, used by the tests.
_W = "OVER (PARTITION BY symbol ORDER BY bar_date"
SIGNALS_SQL = f"""
{BARS_SQL},
f AS (SELECT *, CASE WHEN i >= 20 THEN avg(close) {_W} ROWS 4 PRECEDING)
                      / nullif(avg(close) {_W} ROWS 19 PRECEDING), 0) - 1 END AS sr,
        lead(close) {_W}) / nullif(close, 0) - 1 AS fwd,
        count(*) OVER (PARTITION BY symbol) AS n FROM bars),
s AS (SELECT *, CASE WHEN coalesce(sr, 0) > 0.01 THEN 1 WHEN coalesce(sr, 0) < -0.01 THEN -1 ELSE 0 END AS pos
      FROM f WHERE i < n),
sig AS (SELECT *, coalesce(lag(pos) {_W}), 0) AS prev FROM s),
eq AS (SELECT *, (1 - 0.001 * (pos <> prev)::int) * (1 + pos * fwd) AS factor FROM sig),
eqc AS (SELECT *, 100000 * product(factor) {_W} ROWS UNBOUNDED PRECEDING) AS equity FROM eq)
"""

STRATEGY_POSITIONS_SQL = f"""
WITH {SIGNALS_SQL}
SELECT symbol, bar_date, CASE pos WHEN 1 THEN 'BUY' WHEN -1 THEN 'SELL' ELSE 'HOLD' END, prev, pos
FROM sig WHERE pos <> prev
"""

EQUITY_CURVE_SQL = f"""
WITH {SIGNALS_SQL}
SELECT symbol, bar_date, pos, factor, equity FROM eqc
"""

VAR_CVAR_SQL = f"""
WITH {SIGNALS_SQL},
r AS (SELECT symbol, CASE WHEN lag(equity) {_W}) IS NOT NULL THEN factor - 1 END AS ret FROM eqc),
v AS (SELECT symbol, quantile_cont(ret, 0.05) AS v FROM r WHERE ret IS NOT NULL GROUP BY 1)
SELECT v.symbol, v.v, avg(r.ret) FILTER (WHERE r.ret <= v.v) FROM v JOIN r USING (symbol) GROUP BY v.symbol, v.v
"""

MOMENTUM_REPLAY_SQL = f"""
WITH {BARS_SQL},
f AS (SELECT *, lag(close) {_W}) * (1 + 0.1 * (lag(close) {_W}) - lag(close, 30) {_W}))
        / lag(close, 30) {_W})) AS fc FROM bars),
g AS (SELECT *, fc / lag(fc) {_W}) - 1 AS q FROM f WHERE i > 30)
SELECT symbol, count(*), avg((close - fc) ^ 2), avg(abs(close - fc)), 100 * avg(abs((close - fc) / close)),
  coalesce(CASE WHEN count(q) >= 1 THEN avg(q) / greatest(stddev_pop(q), 0.001) * sqrt(252) END, 0)
FROM g GROUP BY symbol
"""

MAX_DRAWDOWN_SQL = f"""
WITH {SIGNALS_SQL},
p AS (SELECT *, max(equity) {_W} ROWS UNBOUNDED PRECEDING) AS peak FROM eqc),
q AS (SELECT *, arg_max(bar_date, (equity, -epoch(bar_date))) {_W} ROWS UNBOUNDED PRECEDING) AS peak_date,
        equity / peak - 1 AS dd FROM p)
SELECT symbol, arg_min(dd, (dd, bar_date)), arg_min(peak_date, (dd, bar_date)), arg_min(bar_date, (dd, bar_date))
FROM q GROUP BY symbol
"""

TRADE_STATS_SQL = f"""
WITH {SIGNALS_SQL},
h AS (SELECT *, sum((pos <> prev)::int) {_W} ROWS UNBOUNDED PRECEDING) AS run FROM sig),
r AS (SELECT symbol, run, product(1 + pos * fwd) - 1 AS ret FROM h WHERE pos <> 0 GROUP BY ALL),
syms AS (SELECT DISTINCT symbol FROM sig),
a AS (SELECT symbol, count(*) AS trades, count(*) FILTER (WHERE ret > 0) AS wins, count(*) FILTER (WHERE ret < 0) AS losses,
        sum(ret) FILTER (WHERE ret > 0) AS g, sum(ret) FILTER (WHERE ret < 0) AS l, avg(ret) AS m, max(ret) AS b, min(ret) AS w
      FROM r GROUP BY 1)
SELECT syms.symbol, coalesce(trades, 0), coalesce(wins, 0), coalesce(losses, 0),
  CASE WHEN trades > 0 THEN wins / trades END, CASE WHEN losses > 0 THEN coalesce(g, 0) / abs(l) END, m, b, w
FROM syms LEFT JOIN a USING (symbol)
"""

BACKTEST_RISK_METRICS_SQL = f"""
WITH {SIGNALS_SQL},
r AS (SELECT *, CASE WHEN lag(equity) {_W}) IS NOT NULL THEN factor - 1 END AS ret,
        max(equity) {_W} ROWS UNBOUNDED PRECEDING) AS peak FROM eqc),
a AS (SELECT symbol, count(*) AS n, arg_max(equity, bar_date) AS e_end, stddev_pop(ret) AS sd,
        stddev_pop(ret) FILTER (WHERE ret < 0) AS sdn, min(equity / peak - 1) AS mdd FROM r GROUP BY 1),
b AS (SELECT *, pow(e_end / 100000, 252.0 / n) - 1 AS ann, coalesce(sd * sqrt(252), 0) AS vol FROM a)
SELECT symbol, n, e_end / 100000 - 1, ann, vol,
  CASE WHEN vol IS NULL OR vol = 0 THEN 0 ELSE ann / vol END,
  CASE WHEN sdn IS NULL OR sdn = 0 THEN 0 ELSE ann / (sdn * sqrt(252)) END,
  CASE WHEN mdd IS NULL OR mdd = 0 THEN 0 ELSE ann / abs(mdd) END
FROM b
"""

BASELINE_FORECASTS_SQL = f"""
WITH {BARS_SQL},
r AS (SELECT *, close / nullif(lag(close) {_W}), 0) - 1 AS r FROM bars)
SELECT symbol, bar_date,
  CASE WHEN i >= 20 THEN avg(close) {_W} ROWS 4 PRECEDING) / nullif(avg(close) {_W} ROWS 19 PRECEDING), 0) - 1 END,
  CASE WHEN i >= 5 THEN avg(close) {_W} ROWS 4 PRECEDING) * (1 + 0.5 * r) END,
  CASE WHEN i >= 5 THEN close * (1 + 0.5 * avg(r) {_W} ROWS 3 PRECEDING)) END,
  CASE WHEN i >= 20 THEN greatest(0.1, 1 - stddev_samp(close) {_W} ROWS 19 PRECEDING) / nullif(close, 0)) END
FROM r
"""

PORTFOLIO_SUMMARY_SQL = f"""
WITH {SIGNALS_SQL},
r AS (SELECT *, CASE WHEN lag(equity) {_W}) IS NOT NULL THEN factor - 1 END AS ret,
        max(equity) {_W} ROWS UNBOUNDED PRECEDING) AS peak FROM eqc),
a AS (SELECT symbol, count(*) AS n, arg_max(equity, bar_date) AS e_end, stddev_pop(ret) AS sd, min(equity / peak - 1) AS mdd,
        avg(CASE WHEN pos <> 0 THEN (sign(pos) = sign(fwd))::int::double END) AS direction FROM r GROUP BY 1),
b AS (SELECT *, pow(e_end / 100000, 252.0 / n) - 1 AS ann, coalesce(sd * sqrt(252), 0) AS vol FROM a),
per AS (SELECT symbol, 1::bigint AS n_symbols, CASE WHEN vol = 0 THEN 0 ELSE ann / vol END AS sharpe, ann AS annual_return,
          direction FROM b)
SELECT * FROM per
UNION ALL
SELECT NULL, count(*), avg(sharpe), avg(annual_return), avg(direction) FROM per
"""
