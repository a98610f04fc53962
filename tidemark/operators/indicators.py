"""Technical indicators over daily bars, one row per bar.

Every function takes bars with ``symbol, bar_date, open, high, low, close, volume``
(one row per symbol and date) and returns them with extra columns. All windows share
``partitionBy(symbol).orderBy(bar_date)``, so a whole indicator set costs one shuffle
and one sort; Spark evaluates frames of one spec in a single window operator.

Conventions: an n-row statistic is null until the series has n rows; divisions by
zero give null; ``sd`` is the sample standard deviation unless said otherwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ewm import Derived, Ewm, add_ewm
from .windows import cumulative, div, idx, last_n, rolling, rolling_full, series, with_index


def C() -> Column:
    return F.col("close")


def H() -> Column:
    return F.col("high")


def L() -> Column:
    return F.col("low")


def O() -> Column:
    return F.col("open")


def V() -> Column:
    return F.col("volume")


SQRT_252 = math.sqrt(252.0)


def prev(col: Column | str, k: int = 1) -> Column:
    return F.lag(col, k).over(series())


def typical_price() -> Column:
    return (H() + L() + C()) / 3.0


def one_bar_return() -> Column:
    return div(C(), prev("close")) - 1.0


def returns(df: DataFrame, ks=(1, 5, 10, 20)) -> DataFrame:
    """ret_k = close / close k bars earlier - 1."""
    df = with_index(df)
    return df.withColumns({f"ret_{k}": div(C(), prev("close", k)) - 1.0 for k in ks})


def sma(df: DataFrame, ns=(5, 10, 20, 50, 200), col: str = "close", prefix: str = "sma") -> DataFrame:
    df = with_index(df)
    return df.withColumns({f"{prefix}_{n}": rolling(F.col(col), n) for n in ns})


def sma_partial(n: int, col: str = "close") -> Column:
    """Mean of the up to n latest values (partial frames at the start of a series)."""
    return F.avg(col).over(last_n(n))


def rsi(df: DataFrame, ns=(6, 14, 21)) -> DataFrame:
    """RSI with simple means of gains and losses; the first delta counts as 0."""
    df = with_index(df)
    delta = F.coalesce(C() - prev("close"), F.lit(0.0))
    df = df.withColumns({"_gain": F.greatest(delta, F.lit(0.0)),
                         "_loss": F.greatest(-delta, F.lit(0.0))})
    cols = {}
    for n in ns:
        g = F.avg("_gain").over(last_n(n))
        lo = F.avg("_loss").over(last_n(n))
        value = (F.when((lo == 0) & (g > 0), F.lit(100.0))
                 .when(lo > 0, 100.0 - 100.0 / (1.0 + g / lo)))
        cols[f"rsi_{n}"] = F.when(idx() >= n, value)
    return df.withColumns(cols).drop("_gain", "_loss")


def volatility(df: DataFrame, n: int = 20) -> DataFrame:
    """Sample sd of 1-bar returns (raw and x sqrt(252)) and the close's coefficient of variation."""
    df = with_index(df).withColumn("_r", one_bar_return())
    raw = rolling_full(F.col("_r"), n, F.stddev_samp)
    return (df.withColumn(f"vol_{n}_raw", raw)
            .withColumns({f"vol_{n}": F.col(f"vol_{n}_raw") * SQRT_252,
                          f"close_cv_{n}": rolling(C(), n, F.stddev_pop) / F.nullif(rolling(C(), n), F.lit(0.0))})
            .drop("_r"))


def true_range() -> Column:
    pc = prev("close")
    return F.when(pc.isNull(), H() - L()).otherwise(
        F.greatest(H() - L(), F.abs(H() - pc), F.abs(L() - pc)))


def atr(df: DataFrame, n: int = 14) -> DataFrame:
    df = with_index(df).withColumn("_tr", true_range())
    df = df.withColumn(f"atr_{n}", rolling(F.col("_tr"), n))
    if n == 14:
        df = df.withColumn("atr_ratio", div(F.col("atr_14"), C()))
    return df.drop("_tr")


def bollinger(df: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    df = with_index(df)
    df = df.withColumns({"bb_mid": rolling(C(), n), "_sd": rolling(C(), n, F.stddev_samp)})
    df = df.withColumns({"bb_upper": F.col("bb_mid") + k * F.col("_sd"),
                         "bb_lower": F.col("bb_mid") - k * F.col("_sd")})
    band = F.col("bb_upper") - F.col("bb_lower")
    return df.withColumns({"bb_position": div(C() - F.col("bb_lower"), band),
                           "bb_width": div(band, F.col("bb_mid"))}).drop("_sd")


def range_oscillators(df: DataFrame) -> DataFrame:
    """Stochastic %K/%D and Williams %R over 14 bars, CCI over 20 bars."""
    df = with_index(df)
    df = df.withColumns({"_hh": rolling(H(), 14, F.max), "_ll": rolling(L(), 14, F.min),
                         "_tp": typical_price()})
    rng = F.col("_hh") - F.col("_ll")
    df = df.withColumns({"stoch_k": 100.0 * div(C() - F.col("_ll"), rng),
                         "williams_r": -100.0 * div(F.col("_hh") - C(), rng)})
    df = df.withColumn("stoch_d", rolling_full(F.col("stoch_k"), 3))
    frame = F.collect_list("_tp").over(last_n(20))
    df = df.withColumn("_f", frame)
    mean = F.aggregate("_f", F.lit(0.0), lambda acc, x: acc + x) / F.size("_f")
    df = df.withColumn("_m", mean)
    mad = F.aggregate("_f", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("_m"))) / F.size("_f")
    df = df.withColumn("cci_20", F.when(idx() >= 20, div(F.col("_tp") - F.col("_m"), 0.015 * mad)))
    return df.drop("_hh", "_ll", "_tp", "_f", "_m")


def directional_movement(df: DataFrame, n: int = 14) -> DataFrame:
    """DI+/DI-, ADX and the Aroon lines (old extremes score high, as in the source system)."""
    df = with_index(df)
    up = H() - prev("high")
    down = prev("low") - L()
    df = df.withColumns({"_up": up, "_down": down, "_tr": true_range()})
    u, d = F.col("_up"), F.col("_down")
    df = df.withColumns({
        "_dmp": F.when(u.isNull() | d.isNull(), None).when((u > d) & (u > 0), u).otherwise(0.0),
        "_dmm": F.when(u.isNull() | d.isNull(), None).when((d > u) & (d > 0), d).otherwise(0.0),
        "_atr": rolling(F.col("_tr"), n),
    })
    df = df.withColumns({
        "di_plus": 100.0 * div(rolling_full(F.col("_dmp"), n), F.col("_atr")),
        "di_minus": 100.0 * div(rolling_full(F.col("_dmm"), n), F.col("_atr")),
    })
    dp, dm = F.col("di_plus"), F.col("di_minus")
    df = df.withColumn("_dx", 100.0 * div(F.abs(dp - dm), dp + dm))
    df = df.withColumn(f"adx_{n}", rolling_full(F.col("_dx"), n))
    highs = F.collect_list("high").over(last_n(n))
    lows = F.collect_list("low").over(last_n(n))
    df = df.withColumns({"_hs": highs, "_ls": lows})
    pos_hi = F.array_position("_hs", F.array_max("_hs")) - 1
    pos_lo = F.array_position("_ls", F.array_min("_ls")) - 1
    df = df.withColumns({
        "aroon_up": F.when(idx() >= n, 100.0 * (n - pos_hi) / n),
        "aroon_down": F.when(idx() >= n, 100.0 * (n - pos_lo) / n),
    })
    return df.drop("_up", "_down", "_tr", "_dmp", "_dmm", "_atr", "_dx", "_hs", "_ls")


def price_channels(df: DataFrame) -> DataFrame:
    """Donchian (20), Keltner (EMA20 of TP +- 2 ATR20), Ichimoku tenkan/kijun, SMA-5 SAR stand-in.

    Row windows run first and the exponential average last, so the per-symbol
    partitioning of the windows is reused by the Arrow pass without a new shuffle.
    """
    df = with_index(df)
    df = df.withColumn("_tr", true_range())
    df = df.withColumns({
        "_atr20": rolling(F.col("_tr"), 20),
        "donchian_high": rolling(H(), 20, F.max),
        "donchian_low": rolling(L(), 20, F.min),
        "tenkan": (rolling(H(), 9, F.max) + rolling(L(), 9, F.min)) / 2.0,
        "kijun": (rolling(H(), 26, F.max) + rolling(L(), 26, F.min)) / 2.0,
        "sar_proxy": rolling(C(), 5),
    }).drop("_tr")
    df = ewm_set(df, ["keltner_mid"])
    return df.withColumns({"keltner_upper": F.col("keltner_mid") + 2.0 * F.col("_atr20"),
                           "keltner_lower": F.col("keltner_mid") - 2.0 * F.col("_atr20")}).drop("_atr20")


def volume_indicators(df: DataFrame) -> DataFrame:
    df = with_index(df)
    v = F.coalesce(V().cast("double"), F.lit(0.0))
    df = df.withColumns({
        "_v": v,
        "_tp": typical_price(),
        "_clv": F.when(H() == L(), F.lit(0.0)).otherwise(((C() - L()) - (H() - C())) / (H() - L())),
        "_dir": F.coalesce(F.signum(C() - prev("close")), F.lit(0.0)),
        "_r": one_bar_return(),
    })
    vv = F.col("_v")
    df = df.withColumns({
        "obv": F.sum(F.col("_dir") * vv).over(cumulative()),
        "ad_line": F.sum(F.col("_clv") * vv).over(cumulative()),
        "_vm20": rolling(vv, 20),
        "_vs20": F.sum(vv).over(last_n(20)),
        "_cv20": F.sum(F.col("_clv") * vv).over(last_n(20)),
        "vwap_cum": div(F.sum(F.col("_tp") * vv).over(cumulative()), F.sum(vv).over(cumulative())),
        "_tpv20": F.sum(F.col("_tp") * vv).over(last_n(20)),
        "_vs10": F.sum(vv).over(last_n(10)),
    })
    df = df.withColumns({
        "obv_trend": div(F.col("obv"), rolling(F.col("obv"), 10)) - 1.0,
        "volume_ratio_20": F.when(idx() >= 20, F.when(F.col("_vm20") == 0, F.lit(1.0))
                                  .otherwise(vv / F.col("_vm20"))),
        "cmf_20": F.when(idx() >= 20, F.when(F.col("_vs20") == 0, F.lit(0.0))
                         .otherwise(F.col("_cv20") / F.col("_vs20"))),
        "vwap_20": F.when(idx() >= 20, div(F.col("_tpv20"), F.col("_vs20"))),
        "_wr": F.col("_r") * div(vv, F.col("_vs10")),
    })
    df = df.withColumn("vwr_10", rolling_full(F.col("_wr"), 10, F.sum))
    return df.drop("_v", "_tp", "_clv", "_dir", "_r", "_vm20", "_vs20", "_cv20", "_tpv20",
                   "_vs10", "_wr")


def trend_pattern(df: DataFrame, start: int = 50) -> DataFrame:
    """Up-day score over all history and the 5-close least-squares slope, from bar ``start``."""
    df = with_index(df).withColumn("_r", one_bar_return())
    r = F.col("_r")
    share = div(F.sum(F.when(r > 0, 1.0).when(r.isNotNull(), 0.0)).over(cumulative()),
                F.count(r).over(cumulative()).cast("double"))
    # Least-squares slope of y0..y4 on 0..4 is (2(y4 - y0) + (y3 - y1)) / 10.
    slope = (2.0 * (C() - prev("close", 4)) + (prev("close", 1) - prev("close", 3))) / 10.0
    return (df.withColumns({"up_score": F.when(idx() >= start, 2.0 * share - 1.0),
                            "slope_5": F.when(idx() >= start, slope)})
            .drop("_r"))


def market_structure(df: DataFrame) -> DataFrame:
    df = with_index(df).withColumn("_gap", O() - prev("close"))
    g = F.col("_gap")
    return (df.withColumns({
        "gap_mean": F.avg(g).over(cumulative()),
        "gap_sd": F.stddev_samp(g).over(cumulative()),
        "range_mean": F.avg(div(H() - L(), C())).over(cumulative()),
    }).drop("_gap"))


EWM_SPECS = {
    "ema_12": lambda: Ewm("ema_12", "close", 12),
    "ema_26": lambda: Ewm("ema_26", "close", 26),
    "ema_50": lambda: Ewm("ema_50", "close", 50),
    "ema_12_recursive": lambda: Ewm("ema_12_recursive", "close", 12, adjust=False),
    "ema_26_recursive": lambda: Ewm("ema_26_recursive", "close", 26, adjust=False),
    "keltner_mid": lambda: Ewm("keltner_mid", lambda p: (p["high"] + p["low"] + p["close"]) / 3.0, 20),
}


def ewm_set(df: DataFrame, names) -> DataFrame:
    """Add the named exponential averages (and ``macd*`` columns) in one pass per symbol."""
    names = list(names)
    want_macd = any(n.startswith("macd") for n in names)
    specs: list = []
    base = [n for n in names if not n.startswith("macd")]
    want_macd = want_macd or "macd_hist_absmax_20" in names
    if want_macd:
        for n in ("ema_12", "ema_26"):
            if n not in base:
                base.append(n)
    for n in base:
        specs.append(EWM_SPECS[n]())
    if want_macd:
        specs += [Derived("macd", lambda p: p["ema_12"] - p["ema_26"]),
                  Ewm("macd_signal", "macd", 9),
                  Derived("macd_hist", lambda p: p["macd"] - p["macd_signal"])]
    if "macd_hist_absmax_20" in names:
        specs = [x for x in specs if x.name != "macd_hist_absmax_20"]
        specs.append(Derived("macd_hist_absmax_20", lambda p: p["macd_hist"].abs().rolling(20).max()))
    return add_ewm(df, specs)


def macd(df: DataFrame) -> DataFrame:
    return ewm_set(df, ["macd"])


def vol_regime(df: DataFrame) -> DataFrame:
    """regime from the z-score of vol_20 against its last 252 bars (0 when undefined)."""
    vol = F.col("vol_20")
    w252 = last_n(252)
    full = F.count(vol).over(w252) == 252
    z = F.when(full, div(vol - F.avg(vol).over(w252), F.stddev_samp(vol).over(w252)))
    return df.withColumn("regime", F.when(z < -0.5, -1).when(z > 0.5, 1).otherwise(0).cast("int"))


def composite_scores(df: DataFrame) -> DataFrame:
    """Momentum composite and trend strength (row expressions only).

    Expects rsi_14, macd_hist, macd_hist_absmax_20, sma_5, sma_20, sma_50,
    bb_position and adx_14. Undefined terms count as 0.
    """
    df = with_index(df)
    m = F.when(idx() >= 20, F.col("macd_hist_absmax_20"))
    s5, s20, s50 = F.col("sma_5"), F.col("sma_20"), F.col("sma_50")
    momentum = (0.4 * F.coalesce((F.col("rsi_14") - 50.0) / 50.0, F.lit(0.0))
                + 0.3 * F.coalesce(div(F.col("macd_hist"), m), F.lit(0.0))
                + 0.3 * F.coalesce(div(s5, s20) - 1.0, F.lit(0.0)))
    align = (F.when((s5 > s20) & (s20 > s50), 1.0)
             .when((s5 < s20) & (s20 < s50), -1.0).otherwise(0.0))
    strength = (0.5 * F.coalesce(F.col("adx_14") / 100.0, F.lit(0.0)) + 0.3 * align
                + 0.4 * F.coalesce(F.col("bb_position") - 0.5, F.lit(0.0)))
    return df.withColumns({"momentum": momentum, "trend_strength": strength})


def standard_set(bars: DataFrame) -> DataFrame:
    """The standard indicator set used by the snapshot job and the composites."""
    df = sma(bars, (5, 20, 50))
    df = rsi(df, (14,))
    df = volatility(df)
    df = atr(df)
    df = bollinger(df)
    df = directional_movement(df)
    df = volume_indicators(df)
    df = vol_regime(df)
    df = ewm_set(df, ["macd", "macd_hist_absmax_20"])
    return composite_scores(df)
