"""Indicator jobs: one row per bar of every symbol, computed on the daily bar series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import indicators as ind
from ..operators import ingest as ig
from ..operators.features import to_long
from ..session import checkpoint_dir
from ..sources import feature_table, store
from ..operators.windows import whole
from .common import BARS_SQL, bars, date, out, table

KEYS = "symbol string, bar_date date"


def bar_returns(spark: SparkSession, base: str) -> DataFrame:
    """Simple returns over 1, 5, 10 and 20 bars."""
    df = ind.returns(bars(spark, base))
    return out(df, KEYS + ", ret_1 double, ret_5 double, ret_10 double, ret_20 double")


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    """Simple averages of 5-200 closes, adjusted and recursive exponential averages."""
    df = ind.sma(bars(spark, base), (5, 10, 20, 50, 200))
    df = ind.ewm_set(df, ["ema_12", "ema_26", "ema_50", "ema_12_recursive", "ema_26_recursive"])
    return out(df, KEYS + ", sma_5 double, sma_10 double, sma_20 double, sma_50 double, "
                          "sma_200 double, ema_12 double, ema_26 double, ema_50 double, "
                          "ema_12_recursive double, ema_26_recursive double")


def macd(spark: SparkSession, base: str) -> DataFrame:
    df = ind.macd(bars(spark, base))
    return out(df, KEYS + ", macd double, macd_signal double, macd_hist double")


def rsi(spark: SparkSession, base: str) -> DataFrame:
    df = ind.rsi(bars(spark, base), (6, 14, 21))
    return out(df, KEYS + ", rsi_6 double, rsi_14 double, rsi_21 double")


def volatility(spark: SparkSession, base: str) -> DataFrame:
    df = ind.volatility(bars(spark, base))
    return out(df, KEYS + ", vol_20 double, vol_20_raw double, close_cv_20 double")


def average_true_range(spark: SparkSession, base: str) -> DataFrame:
    df = ind.atr(bars(spark, base))
    return out(df, KEYS + ", atr_14 double, atr_ratio double")


def bollinger_bands(spark: SparkSession, base: str) -> DataFrame:
    df = ind.bollinger(bars(spark, base))
    return out(df, KEYS + ", bb_mid double, bb_upper double, bb_lower double, "
                          "bb_position double, bb_width double")


def range_oscillators(spark: SparkSession, base: str) -> DataFrame:
    df = ind.range_oscillators(bars(spark, base))
    return out(df, KEYS + ", stoch_k double, stoch_d double, williams_r double, cci_20 double")


def directional_movement(spark: SparkSession, base: str) -> DataFrame:
    df = ind.directional_movement(bars(spark, base))
    return out(df, KEYS + ", di_plus double, di_minus double, adx_14 double, "
                          "aroon_up double, aroon_down double")


def price_channels(spark: SparkSession, base: str) -> DataFrame:
    df = ind.price_channels(bars(spark, base))
    return out(df, KEYS + ", donchian_high double, donchian_low double, keltner_mid double, "
                          "keltner_upper double, keltner_lower double, tenkan double, "
                          "kijun double, sar_proxy double")


def volume_indicators(spark: SparkSession, base: str) -> DataFrame:
    df = ind.volume_indicators(bars(spark, base))
    return out(df, KEYS + ", obv double, obv_trend double, volume_ratio_20 double, "
                          "ad_line double, cmf_20 double, vwap_cum double, vwap_20 double, "
                          "vwr_10 double")


def trend_pattern(spark: SparkSession, base: str) -> DataFrame:
    df = ind.trend_pattern(bars(spark, base))
    return out(df, KEYS + ", up_score double, slope_5 double")


def market_structure(spark: SparkSession, base: str) -> DataFrame:
    df = ind.market_structure(bars(spark, base))
    return out(df, KEYS + ", gap_mean double, gap_sd double, range_mean double")


def composite_scores(spark: SparkSession, base: str) -> DataFrame:
    df = ind.standard_set(bars(spark, base))
    return out(df, KEYS + ", momentum double, trend_strength double, regime int")


SNAPSHOT_COLUMNS = ["close", "sma_5", "sma_20", "sma_50", "rsi_14", "macd", "macd_signal",
                    "macd_hist", "vol_20", "atr_14", "bb_position", "adx_14", "obv",
                    "volume_ratio_20", "momentum", "trend_strength", "regime"]


def latest_indicators(spark: SparkSession, base: str, as_of: str = "2023-12-29",
                      min_bars: int = 20) -> DataFrame:
    """The standard indicator set on each symbol's latest bar up to ``as_of`` (nulls kept)."""
    b = bars(spark, base).where(F.col("bar_date") <= date(as_of))
    b = b.withColumn("_n", F.count("*").over(whole()))
    df = ind.standard_set(b)
    return df.where((F.col("_i") == F.col("_n")) & (F.col("_n") >= min_bars))


def indicator_snapshot(spark: SparkSession, base: str, as_of: str = "2023-12-29",
                       root: str | None = None, version: str = "1.0") -> DataFrame:
    """Latest standard indicators per symbol (null as 0), written to the long feature table.

    Symbols failing the bar quality check are skipped. Values are appended to the
    long feature table (entity, feature, time, version), partitioned by date.
    """
    df = latest_indicators(spark, base, as_of)
    valid = ig.bar_quality(table(spark, base, "price_bars")).where(F.col("valid")).select("symbol")
    df = df.join(valid, "symbol", "left_semi")
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in SNAPSHOT_COLUMNS})
    res = out(df, KEYS + ", " + ", ".join(
        f"{c} {'int' if c == 'regime' else 'double'}" for c in SNAPSHOT_COLUMNS))
    checkpoint_dir(spark)
    res = res.checkpoint()  # computed once for both the feature-table write and the result
    stamp = F.to_timestamp(F.concat(F.col("bar_date").cast("string"), F.lit(" 21:00:00")))
    long = to_long(res, "symbol", stamp, SNAPSHOT_COLUMNS, version)
    feature_table.append(spark, long, root or store.job_root(spark, "indicator_snapshot"))
    return res


# Reference SQL (DuckDB) for the indicator queries, used by the tests.
_W = "OVER (PARTITION BY symbol ORDER BY bar_date"

BAR_RETURNS_SQL = f"""
WITH {BARS_SQL}
SELECT symbol, bar_date,
  close / nullif(lag(close, 1) {_W}), 0) - 1 AS ret_1,
  close / nullif(lag(close, 5) {_W}), 0) - 1 AS ret_5,
  close / nullif(lag(close, 10) {_W}), 0) - 1 AS ret_10,
  close / nullif(lag(close, 20) {_W}), 0) - 1 AS ret_20
FROM bars
"""

RSI_SQL = f"""
WITH {BARS_SQL},
d AS (SELECT *, coalesce(close - lag(close) {_W}), 0) AS delta FROM bars),
g AS (SELECT *, greatest(delta, 0) AS gain, greatest(-delta, 0) AS loss FROM d),
m AS (SELECT *,
  avg(gain) {_W} ROWS 5 PRECEDING) AS g6, avg(loss) {_W} ROWS 5 PRECEDING) AS l6,
  avg(gain) {_W} ROWS 13 PRECEDING) AS g14, avg(loss) {_W} ROWS 13 PRECEDING) AS l14,
  avg(gain) {_W} ROWS 20 PRECEDING) AS g21, avg(loss) {_W} ROWS 20 PRECEDING) AS l21
  FROM g)
SELECT symbol, bar_date,
  CASE WHEN i < 6 THEN NULL WHEN l6 = 0 AND g6 > 0 THEN 100.0 WHEN l6 > 0 THEN 100 - 100 / (1 + g6 / l6) END,
  CASE WHEN i < 14 THEN NULL WHEN l14 = 0 AND g14 > 0 THEN 100.0 WHEN l14 > 0 THEN 100 - 100 / (1 + g14 / l14) END,
  CASE WHEN i < 21 THEN NULL WHEN l21 = 0 AND g21 > 0 THEN 100.0 WHEN l21 > 0 THEN 100 - 100 / (1 + g21 / l21) END
FROM m
"""

VOLATILITY_SQL = f"""
WITH {BARS_SQL},
r AS (SELECT *, close / nullif(lag(close) {_W}), 0) - 1 AS r FROM bars),
s AS (SELECT *, count(r) {_W} ROWS 19 PRECEDING) AS n, stddev_samp(r) {_W} ROWS 19 PRECEDING) AS sd,
  stddev_pop(close) {_W} ROWS 19 PRECEDING) AS sdc, avg(close) {_W} ROWS 19 PRECEDING) AS mc FROM r)
SELECT symbol, bar_date,
  CASE WHEN n = 20 THEN sd * sqrt(252) END, CASE WHEN n = 20 THEN sd END,
  CASE WHEN i >= 20 THEN sdc / nullif(mc, 0) END
FROM s
"""

AVERAGE_TRUE_RANGE_SQL = f"""
WITH {BARS_SQL},
t AS (SELECT *, CASE WHEN lag(close) {_W}) IS NULL THEN high - low
  ELSE greatest(high - low, abs(high - lag(close) {_W})), abs(low - lag(close) {_W}))) END AS tr FROM bars),
a AS (SELECT *, CASE WHEN i >= 14 THEN avg(tr) {_W} ROWS 13 PRECEDING) END AS atr FROM t)
SELECT symbol, bar_date, atr, atr / nullif(close, 0) FROM a
"""

BOLLINGER_BANDS_SQL = f"""
WITH {BARS_SQL},
s AS (SELECT *, CASE WHEN i >= 20 THEN avg(close) {_W} ROWS 19 PRECEDING) END AS mid,
  CASE WHEN i >= 20 THEN stddev_samp(close) {_W} ROWS 19 PRECEDING) END AS sd FROM bars)
SELECT symbol, bar_date, mid, mid + 2 * sd, mid - 2 * sd,
  (close - (mid - 2 * sd)) / nullif(4 * sd, 0), 4 * sd / nullif(mid, 0)
FROM s
"""

RANGE_OSCILLATORS_SQL = f"""
WITH {BARS_SQL},
s AS (SELECT *, CASE WHEN i >= 14 THEN max(high) {_W} ROWS 13 PRECEDING) END AS hh,
  CASE WHEN i >= 14 THEN min(low) {_W} ROWS 13 PRECEDING) END AS ll,
  list((high + low + close) / 3) {_W} ROWS 19 PRECEDING) AS tps,
  (high + low + close) / 3 AS tp FROM bars),
k AS (SELECT *, 100 * (close - ll) / nullif(hh - ll, 0) AS stoch_k,
  -100 * (hh - close) / nullif(hh - ll, 0) AS williams_r, list_avg(tps) AS m FROM s),
d AS (SELECT *, CASE WHEN count(stoch_k) {_W} ROWS 2 PRECEDING) = 3
  THEN avg(stoch_k) {_W} ROWS 2 PRECEDING) END AS stoch_d,
  list_avg(list_transform(tps, lambda x: abs(x - m))) AS mad FROM k)
SELECT symbol, bar_date, stoch_k, stoch_d, williams_r,
  CASE WHEN i >= 20 THEN (tp - m) / nullif(0.015 * mad, 0) END
FROM d
"""

TREND_PATTERN_SQL = f"""
WITH {BARS_SQL},
r AS (SELECT *, close / nullif(lag(close) {_W}), 0) - 1 AS r FROM bars),
s AS (SELECT *, sum(CASE WHEN r > 0 THEN 1 ELSE 0 END) {_W}) AS ups, count(r) {_W}) AS n,
  regr_slope(close, i) {_W} ROWS 4 PRECEDING) AS slope FROM r)
SELECT symbol, bar_date, CASE WHEN i >= 50 THEN 2.0 * ups / n - 1 END, CASE WHEN i >= 50 THEN slope END
FROM s
"""

MARKET_STRUCTURE_SQL = f"""
WITH {BARS_SQL},
g AS (SELECT *, open - lag(close) {_W}) AS gap FROM bars)
SELECT symbol, bar_date, avg(gap) {_W}), stddev_samp(gap) {_W}), avg((high - low) / nullif(close, 0)) {_W})
FROM g
"""

# Exponential averages in closed form: with r = 1 - 2/(n+1) and j the 0-based bar
# index, the adjusted average is sum_j x_j r^-j / sum_j r^-j over bars up to t, and
# the recursive one is r^t (x_0 + a sum_{0<j<=t} x_j r^-j).
def _ema_sql(x: str, n: int, adjusted: bool = True) -> str:
    r = 1.0 - 2.0 / (n + 1.0)
    if adjusted:
        return (f"(sum({x} * pow({r!r}, -(i - 1))) {_W} ROWS UNBOUNDED PRECEDING)"
                f" / sum(pow({r!r}, -(i - 1))) {_W} ROWS UNBOUNDED PRECEDING))")
    a = 1.0 - r
    return (f"(pow({r!r}, i - 1) * (first_value({x}) {_W} ROWS UNBOUNDED PRECEDING)"
            f" + {a!r} * sum(CASE WHEN i > 1 THEN {x} * pow({r!r}, -(i - 1)) ELSE 0 END)"
            f" {_W} ROWS UNBOUNDED PRECEDING)))")


MOVING_AVERAGES_SQL = f"""
WITH {BARS_SQL}
SELECT symbol, bar_date,
  {', '.join(f"CASE WHEN i >= {n} THEN avg(close) {_W} ROWS {n - 1} PRECEDING) END" for n in (5, 10, 20, 50, 200))},
  {_ema_sql('close', 12)}, {_ema_sql('close', 26)}, {_ema_sql('close', 50)},
  {_ema_sql('close', 12, False)}, {_ema_sql('close', 26, False)}
FROM bars
"""

MACD_SQL = f"""
WITH {BARS_SQL},
m AS (SELECT *, {_ema_sql('close', 12)} - {_ema_sql('close', 26)} AS macd FROM bars),
s AS (SELECT *, {_ema_sql('macd', 9)} AS sig FROM m)
SELECT symbol, bar_date, macd, sig, macd - sig FROM s
"""

DIRECTIONAL_MOVEMENT_SQL = f"""
WITH {BARS_SQL},
a AS (SELECT *, high - lag(high) {_W}) AS up, lag(low) {_W}) - low AS down,
        CASE WHEN lag(close) {_W}) IS NULL THEN high - low
        ELSE greatest(high - low, abs(high - lag(close) {_W})), abs(low - lag(close) {_W}))) END AS tr FROM bars),
b AS (SELECT *, CASE WHEN up IS NULL OR down IS NULL THEN NULL WHEN up > down AND up > 0 THEN up ELSE 0 END AS dmp,
        CASE WHEN up IS NULL OR down IS NULL THEN NULL WHEN down > up AND down > 0 THEN down ELSE 0 END AS dmm,
        CASE WHEN i >= 14 THEN avg(tr) {_W} ROWS 13 PRECEDING) END AS atr FROM a),
c AS (SELECT *, CASE WHEN count(dmp) {_W} ROWS 13 PRECEDING) = 14 THEN 100 * avg(dmp) {_W} ROWS 13 PRECEDING) / nullif(atr, 0) END AS dip,
        CASE WHEN count(dmm) {_W} ROWS 13 PRECEDING) = 14 THEN 100 * avg(dmm) {_W} ROWS 13 PRECEDING) / nullif(atr, 0) END AS dim,
        list(high) {_W} ROWS 13 PRECEDING) AS hs, list(low) {_W} ROWS 13 PRECEDING) AS ls FROM b),
d AS (SELECT *, 100 * abs(dip - dim) / nullif(dip + dim, 0) AS dx FROM c)
SELECT symbol, bar_date, dip, dim,
  CASE WHEN count(dx) {_W} ROWS 13 PRECEDING) = 14 THEN avg(dx) {_W} ROWS 13 PRECEDING) END,
  CASE WHEN i >= 14 THEN 100.0 * (14 - (list_position(hs, list_max(hs)) - 1)) / 14 END,
  CASE WHEN i >= 14 THEN 100.0 * (14 - (list_position(ls, list_min(ls)) - 1)) / 14 END
FROM d
"""

PRICE_CHANNELS_SQL = f"""
WITH {BARS_SQL},
t AS (SELECT *, (high + low + close) / 3 AS tp, CASE WHEN lag(close) {_W}) IS NULL THEN high - low
        ELSE greatest(high - low, abs(high - lag(close) {_W})), abs(low - lag(close) {_W}))) END AS tr FROM bars),
k AS (SELECT *, {_ema_sql('tp', 20)} AS mid, CASE WHEN i >= 20 THEN avg(tr) {_W} ROWS 19 PRECEDING) END AS atr20 FROM t)
SELECT symbol, bar_date,
  CASE WHEN i >= 20 THEN max(high) {_W} ROWS 19 PRECEDING) END, CASE WHEN i >= 20 THEN min(low) {_W} ROWS 19 PRECEDING) END,
  mid, mid + 2 * atr20, mid - 2 * atr20,
  CASE WHEN i >= 9 THEN (max(high) {_W} ROWS 8 PRECEDING) + min(low) {_W} ROWS 8 PRECEDING)) / 2 END,
  CASE WHEN i >= 26 THEN (max(high) {_W} ROWS 25 PRECEDING) + min(low) {_W} ROWS 25 PRECEDING)) / 2 END,
  CASE WHEN i >= 5 THEN avg(close) {_W} ROWS 4 PRECEDING) END
FROM k
"""

VOLUME_INDICATORS_SQL = f"""
WITH {BARS_SQL},
v AS (SELECT *, coalesce(volume, 0)::double AS vv, (high + low + close) / 3 AS tp,
        CASE WHEN high = low THEN 0 ELSE ((close - low) - (high - close)) / (high - low) END AS clv,
        coalesce(sign(close - lag(close) {_W})), 0) AS dir,
        close / nullif(lag(close) {_W}), 0) - 1 AS r FROM bars),
a AS (SELECT *, sum(dir * vv) {_W} ROWS UNBOUNDED PRECEDING) AS obv,
        sum(clv * vv) {_W} ROWS UNBOUNDED PRECEDING) AS ad,
        avg(vv) {_W} ROWS 19 PRECEDING) AS vm20, sum(vv) {_W} ROWS 19 PRECEDING) AS vs20,
        sum(clv * vv) {_W} ROWS 19 PRECEDING) AS cv20,
        sum(tp * vv) {_W} ROWS UNBOUNDED PRECEDING) / nullif(sum(vv) {_W} ROWS UNBOUNDED PRECEDING), 0) AS vwap_cum,
        sum(tp * vv) {_W} ROWS 19 PRECEDING) AS tpv20, sum(vv) {_W} ROWS 9 PRECEDING) AS vs10 FROM v),
b AS (SELECT *, r * vv / nullif(vs10, 0) AS wr FROM a)
SELECT symbol, bar_date, obv,
  CASE WHEN i >= 10 THEN obv / nullif(avg(obv) {_W} ROWS 9 PRECEDING), 0) - 1 END,
  CASE WHEN i >= 20 THEN CASE WHEN vm20 = 0 THEN 1.0 ELSE vv / vm20 END END,
  ad,
  CASE WHEN i >= 20 THEN CASE WHEN vs20 = 0 THEN 0.0 ELSE cv20 / vs20 END END,
  vwap_cum,
  CASE WHEN i >= 20 THEN tpv20 / nullif(vs20, 0) END,
  CASE WHEN count(wr) {_W} ROWS 9 PRECEDING) = 10 THEN sum(wr) {_W} ROWS 9 PRECEDING) END
FROM b
"""

# The standard indicator set in one chain of SQL steps (composite scores and the snapshot build on it).
STANDARD_SET_CTE = f"""
{BARS_SQL},
s0 AS (SELECT *, coalesce(close - lag(close) {_W}), 0) AS delta, close / nullif(lag(close) {_W}), 0) - 1 AS r,
        high - lag(high) {_W}) AS up, lag(low) {_W}) - low AS down,
        CASE WHEN lag(close) {_W}) IS NULL THEN high - low
        ELSE greatest(high - low, abs(high - lag(close) {_W})), abs(low - lag(close) {_W}))) END AS tr,
        coalesce(volume, 0)::double AS vv, coalesce(sign(close - lag(close) {_W})), 0) AS dir FROM bars),
s1 AS (SELECT *,
        CASE WHEN i >= 5 THEN avg(close) {_W} ROWS 4 PRECEDING) END AS sma_5,
        CASE WHEN i >= 20 THEN avg(close) {_W} ROWS 19 PRECEDING) END AS sma_20,
        CASE WHEN i >= 50 THEN avg(close) {_W} ROWS 49 PRECEDING) END AS sma_50,
        avg(greatest(delta, 0)) {_W} ROWS 13 PRECEDING) AS g14, avg(greatest(-delta, 0)) {_W} ROWS 13 PRECEDING) AS l14,
        CASE WHEN count(r) {_W} ROWS 19 PRECEDING) = 20 THEN stddev_samp(r) {_W} ROWS 19 PRECEDING) * sqrt(252) END AS vol_20,
        CASE WHEN i >= 14 THEN avg(tr) {_W} ROWS 13 PRECEDING) END AS atr_14,
        CASE WHEN i >= 20 THEN stddev_samp(close) {_W} ROWS 19 PRECEDING) END AS sd20,
        CASE WHEN up IS NULL OR down IS NULL THEN NULL WHEN up > down AND up > 0 THEN up ELSE 0 END AS dmp,
        CASE WHEN up IS NULL OR down IS NULL THEN NULL WHEN down > up AND down > 0 THEN down ELSE 0 END AS dmm,
        sum(dir * vv) {_W} ROWS UNBOUNDED PRECEDING) AS obv, avg(vv) {_W} ROWS 19 PRECEDING) AS vm20,
        {_ema_sql('close', 12)} - {_ema_sql('close', 26)} AS macd FROM s0),
s2 AS (SELECT *,
        CASE WHEN i < 14 THEN NULL WHEN l14 = 0 AND g14 > 0 THEN 100.0 WHEN l14 > 0 THEN 100 - 100 / (1 + g14 / l14) END AS rsi_14,
        (close - (sma_20 - 2 * sd20)) / nullif(4 * sd20, 0) AS bb_position,
        CASE WHEN count(dmp) {_W} ROWS 13 PRECEDING) = 14 THEN 100 * avg(dmp) {_W} ROWS 13 PRECEDING) / nullif(atr_14, 0) END AS dip,
        CASE WHEN count(dmm) {_W} ROWS 13 PRECEDING) = 14 THEN 100 * avg(dmm) {_W} ROWS 13 PRECEDING) / nullif(atr_14, 0) END AS dim,
        {_ema_sql('macd', 9)} AS macd_signal,
        CASE WHEN i >= 20 THEN CASE WHEN vm20 = 0 THEN 1.0 ELSE vv / vm20 END END AS volume_ratio_20 FROM s1),
s3 AS (SELECT *, macd - macd_signal AS macd_hist, 100 * abs(dip - dim) / nullif(dip + dim, 0) AS dx FROM s2),
s4 AS (SELECT *,
        CASE WHEN count(dx) {_W} ROWS 13 PRECEDING) = 14 THEN avg(dx) {_W} ROWS 13 PRECEDING) END AS adx_14,
        CASE WHEN i >= 20 THEN max(abs(macd_hist)) {_W} ROWS 19 PRECEDING) END AS m20,
        CASE WHEN count(vol_20) {_W} ROWS 251 PRECEDING) = 252
             THEN (vol_20 - avg(vol_20) {_W} ROWS 251 PRECEDING)) / nullif(stddev_samp(vol_20) {_W} ROWS 251 PRECEDING), 0) END AS z
      FROM s3),
std AS (SELECT *,
        0.4 * coalesce((rsi_14 - 50) / 50, 0) + 0.3 * coalesce(macd_hist / nullif(m20, 0), 0)
          + 0.3 * coalesce(sma_5 / nullif(sma_20, 0) - 1, 0) AS momentum,
        0.5 * coalesce(adx_14 / 100, 0)
          + 0.3 * CASE WHEN sma_5 > sma_20 AND sma_20 > sma_50 THEN 1 WHEN sma_5 < sma_20 AND sma_20 < sma_50 THEN -1 ELSE 0 END
          + 0.4 * coalesce(bb_position - 0.5, 0) AS trend_strength,
        CASE WHEN z < -0.5 THEN -1 WHEN z > 0.5 THEN 1 ELSE 0 END AS regime FROM s4)
"""

COMPOSITE_SCORES_SQL = f"""
WITH {STANDARD_SET_CTE}
SELECT symbol, bar_date, momentum, trend_strength, regime FROM std
"""

INDICATOR_SNAPSHOT_SQL = f"""
WITH {STANDARD_SET_CTE.replace("FROM price_bars) t", "FROM price_bars WHERE bar_date <= DATE '2023-12-29') t")},
last AS (SELECT *, max(i) OVER (PARTITION BY symbol) AS n FROM std)
SELECT symbol, bar_date, {', '.join(f"coalesce({c}, 0)" for c in SNAPSHOT_COLUMNS)}
FROM last WHERE i = n AND n >= 20
"""
