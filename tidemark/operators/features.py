"""Feature tables and training sets built on the daily bar series."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import indicators as ind
from .windows import div, idx, last_n, rolling, series, whole, with_index, cumulative

BASIC_FEATURES = ["ret_1", "sma_5", "sma_20", "sd_10", "rsi_14", "price_to_sma20"]


def basic_features(bars: DataFrame, drop_warmup: bool = True) -> DataFrame:
    """Return, short and long averages, 10-close spread, RSI-14 and price to SMA-20."""
    df = ind.rsi(ind.sma(bars, (5, 20)), (14,))
    df = df.withColumns({
        "ret_1": ind.one_bar_return(),
        "sd_10": rolling(F.col("close"), 10, F.stddev_samp),
    }).withColumn("price_to_sma20", div(F.col("close"), F.col("sma_20")))
    if drop_warmup:
        df = df.dropna(subset=BASIC_FEATURES)
    return df


def forward_labels(bars: DataFrame, warmup: int = 60, min_bars: int = 100) -> DataFrame:
    """Next close and next return for bars ``warmup .. n-2`` of symbols with ``min_bars`` bars."""
    df = with_index(bars)
    df = df.withColumns({"_n": F.count("*").over(whole()),
                         "next_close": F.lead("close").over(series())})
    df = df.withColumn("next_return", div(F.col("next_close"), F.col("close")) - 1.0)
    i0 = idx() - 1
    return df.where((F.col("_n") >= min_bars) & (i0 >= warmup) & (i0 <= F.col("_n") - 2))


def sequences(bars: DataFrame, length: int = 60) -> DataFrame:
    """The ``length`` feature rows [close, volume, ret_1] before each labelled bar."""
    df = with_index(bars).withColumn("_r", ind.one_bar_return())
    row = F.array(F.col("close"), F.coalesce(F.col("volume").cast("double"), F.lit(0.0)),
                  F.coalesce(F.col("_r"), F.lit(0.0)))
    df = df.withColumn("window", F.collect_list(row).over(series().rowsBetween(-length, -1)))
    labels = forward_labels(df, warmup=length)
    return labels.where(F.size("window") == length).withColumnRenamed("next_return", "target")


def time_folds(rows: DataFrame, n_folds: int = 5, holdout: float = 0.8,
               key: str = "symbol", order: str = "bar_date") -> DataFrame:
    """Holdout split and expanding-window folds per series.

    Adds ``scheme, fold, split``: one 'holdout' row per input row (fold 0), and for
    series of at least ``n_folds + 1`` rows one 'cv' row per fold in which the row is
    used (train before the fold's test block, test inside it).
    """
    w = series(key, order)
    df = rows.withColumns({"_i0": F.row_number().over(w) - 1,
                           "_n": F.count("*").over(whole(key))})
    i, n = F.col("_i0"), F.col("_n")
    hold = df.withColumns({"scheme": F.lit("holdout"), "fold": F.lit(0),
                           "split": F.when(i < F.floor(holdout * n), "train").otherwise("test")})
    b = F.floor(n / (n_folds + 1))
    cv = (df.where(n >= n_folds + 1)
          .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_folds)))))
    f = F.col("fold")
    lo = n - (n_folds + 1 - f) * b
    hi = n - (n_folds - f) * b
    cv = (cv.withColumns({"scheme": F.lit("cv"),
                          "split": F.when(i < lo, "train").when(i < hi, "test")})
          .where(F.col("split").isNotNull()))
    return hold.unionByName(cv).drop("_i0", "_n")


def standardize(rows: DataFrame, columns: list[str], key: str = "symbol",
                robust: bool = False) -> DataFrame:
    """Scale columns per key with statistics of the key's 'train' rows only.

    Standard: (x - mean) / population sd. Robust: (x - median) / IQR. A zero or
    undefined scale becomes 1. Statistics are window aggregates over the key, so the
    rows are never joined back to a separate statistics table.
    """
    w = whole(key)
    train = F.col("split") == "train"
    out = {}
    for c in columns:
        x = F.when(train, F.col(c))
        if robust:
            centre = F.percentile(x, 0.5).over(w)
            scale = F.percentile(x, 0.75).over(w) - F.percentile(x, 0.25).over(w)
        else:
            centre = F.avg(x).over(w)
            scale = F.stddev_pop(x).over(w)
        scale = F.when(scale.isNull() | (scale == 0), F.lit(1.0)).otherwise(scale)
        out[c] = (F.col(c) - centre) / scale
    return rows.withColumns(out)


def to_long(wide: DataFrame, entity: str, ts: Column, features: list[str],
            version: str) -> DataFrame:
    """Wide feature rows to the long table (entity_id, feature_name, ts, version, value)."""
    long = wide.select(F.col(entity).alias("entity_id"), ts.alias("ts"),
                       *[F.col(c).cast("double") for c in features]).unpivot(
        ["entity_id", "ts"], features, "feature_name", "value")
    return (long.where(F.col("value").isNotNull())
            .withColumn("version", F.lit(version))
            .select("entity_id", "feature_name", "ts", "version", "value"))


def latest_values(long: DataFrame) -> DataFrame:
    """Read-back: latest value, its time and the number of stored values per key."""
    return (long.groupBy("entity_id", "feature_name", "version")
            .agg(F.max_by("value", "ts").alias("value"), F.max("ts").alias("last_ts"),
                 F.count("*").alias("n_values")))


def python_list_text(arr: Column) -> Column:
    """The text Python prints for a list of strings, e.g. "['a', 'b']"."""
    quoted = F.transform(arr, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def lineage_hash(parents: Column, code: Column) -> Column:
    """First 16 hex digits of SHA-256 of "<sorted parents as a Python list>:<code>"."""
    text = F.concat(python_list_text(F.array_sort(F.coalesce(parents, F.array().cast("array<string>")))),
                    F.lit(":"), code)
    return F.substring(F.sha2(text, 256), 1, 16)


def model_features(bars: DataFrame) -> DataFrame:
    """The 39 serving and training inputs per bar, with warm-up defaults.

    Undefined values take the defaults the models were trained with: averages and
    VWAP become the close, ratios 1, RSI and stochastic 50, Williams %R -50,
    volatility 0.2, bands close +- 2% and position 0.5, everything else 0. The 52-week
    extremes and OBV run over the whole history seen so far.
    """
    df = ind.sma(bars, (5, 10, 20, 50))
    df = ind.rsi(df, (14,))
    df = ind.bollinger(df)
    df = ind.returns(df)
    df = ind.range_oscillators(df)
    df = ind.atr(df)
    df = ind.volume_indicators(df)
    df = df.withColumn("_r", ind.one_bar_return())
    for n in (10, 20, 30):
        df = df.withColumn(f"_vol{n}", F.when(F.count("_r").over(last_n(n)) == n,
                                               F.stddev_samp("_r").over(last_n(n)) * math.sqrt(252)))
    c = F.col("close")
    v = F.coalesce(F.col("volume").cast("double"), F.lit(0.0))
    # Every window runs before the exponential-average pass, which then reuses
    # their per-symbol partitioning; after it only row expressions remain.
    df = df.withColumns({"_vm10": rolling(v, 10), "_high_52w": F.max("high").over(cumulative()),
                         "_low_52w": F.min("low").over(cumulative()), "_vavg": F.avg(v).over(cumulative())})
    df = ind.ewm_set(df, ["macd"])
    vm10 = F.col("_vm10")

    def d(col, default):
        return F.coalesce(F.nanvl(col.cast("double"), F.lit(None).cast("double")), default)

    out = {
        "current_price": c,
        "volume": v,
        "high_52w": F.col("_high_52w"),
        "low_52w": F.col("_low_52w"),
    }
    for n in (5, 10, 20, 50):
        out[f"sma_{n}"] = d(F.col(f"sma_{n}"), c)
        out[f"sma_{n}_ratio"] = d(div(c, F.col(f"sma_{n}")), F.lit(1.0))
    out.update({
        "rsi": d(F.col("rsi_14"), F.lit(50.0)),
        "macd": d(F.col("macd"), F.lit(0.0)),
        "macd_signal": d(F.col("macd_signal"), F.lit(0.0)),
        "macd_histogram": d(F.col("macd_hist"), F.lit(0.0)),
        "bollinger_upper": d(F.col("bb_upper"), c * 1.02),
        "bollinger_lower": d(F.col("bb_lower"), c * 0.98),
        "bollinger_width": d(F.col("bb_width"), F.lit(0.04)),
        "bollinger_position": d(F.col("bb_position"), F.lit(0.5)),
        "volume_sma_10": d(vm10, v),
        "volume_ratio": d(div(v, vm10), F.lit(1.0)),
        "volatility_10d": d(F.col("_vol10"), F.lit(0.2)),
        "volatility_20d": d(F.col("_vol20"), F.lit(0.2)),
        "volatility_30d": d(F.col("_vol30"), F.lit(0.2)),
        "return_1d": d(F.col("ret_1"), F.lit(0.0)),
        "return_5d": d(F.col("ret_5"), F.lit(0.0)),
        "return_10d": d(F.col("ret_10"), F.lit(0.0)),
        "return_20d": d(F.col("ret_20"), F.lit(0.0)),
        "williams_r": d(F.col("williams_r"), F.lit(-50.0)),
        "cci": d(F.col("cci_20"), F.lit(0.0)),
        "obv": d(F.col("obv"), F.lit(0.0)),
        "obv_ratio": d(div(F.col("obv"), F.col("_vavg")), F.lit(0.0)),
        "vwap": d(F.col("vwap_20"), c),
        "vwap_ratio": d(div(c, F.col("vwap_20")), F.lit(1.0)),
        "stoch_k": d(F.col("stoch_k"), F.lit(50.0)),
        "stoch_d": d(F.col("stoch_d"), F.lit(50.0)),
        "atr": d(F.col("atr_14"), F.lit(0.0)),
        "atr_ratio": d(F.col("atr_ratio"), F.lit(0.0)),
    })
    return df.select("symbol", "bar_date", *[out[name].cast("double").alias(name)
                                             for name in MODEL_FEATURES])


MODEL_FEATURES = [
    "current_price", "volume", "high_52w", "low_52w",
    "sma_5", "sma_5_ratio", "sma_10", "sma_10_ratio",
    "sma_20", "sma_20_ratio", "sma_50", "sma_50_ratio",
    "rsi", "macd", "macd_signal", "macd_histogram",
    "bollinger_upper", "bollinger_lower", "bollinger_width", "bollinger_position",
    "volume_sma_10", "volume_ratio",
    "volatility_10d", "volatility_20d", "volatility_30d",
    "return_1d", "return_5d", "return_10d", "return_20d",
    "williams_r", "cci", "obv", "obv_ratio", "vwap", "vwap_ratio",
    "stoch_k", "stoch_d", "atr", "atr_ratio",
]


def extended_features(bars: DataFrame, min_bars: int = 50) -> DataFrame:
    """The extended technical set: averages to 200 bars with distances, adjusted EMAs,
    RSI, MACD, rate of change, bands, close-only ATR and stochastic, three
    volatilities, channels, OBV, volume ratio, pattern and market structure.

    Rows start at a symbol's ``min_bars``-th bar. Undefined values become 0, except
    RSI and stochastic (50) and band position (0.5).
    """
    df = ind.sma(bars, (5, 10, 20, 50, 100, 200))
    df = ind.rsi(df, (14,))
    df = ind.bollinger(df)
    df = ind.returns(df, (1, 5, 10, 20))
    df = ind.trend_pattern(df)
    df = ind.market_structure(df)
    c = F.col("close")
    df = df.withColumn("_r", ind.one_bar_return())
    pc = ind.prev("close")
    tr_close = F.abs(c - pc)
    v = F.coalesce(F.col("volume").cast("double"), F.lit(0.0))
    windows = {
        "atr_close_14": rolling(tr_close, 14),
        "_cmin14": rolling(c, 14, F.min), "_cmax14": rolling(c, 14, F.max),
        "volatility_10": rolling(F.col("_r"), 10, F.stddev_samp),
        "volatility_20": rolling(F.col("_r"), 20, F.stddev_samp),
        "volatility_30": rolling(F.col("_r"), 30, F.stddev_samp),
        "resistance_20": rolling(c, 20, F.max), "support_20": rolling(c, 20, F.min),
        "obv": F.sum(F.coalesce(F.signum(c - pc), F.lit(0.0)) * v).over(cumulative()),
        "_vm20": rolling(v, 20),
    }
    # Every window runs before the exponential-average pass (see model_features).
    df = df.withColumns(windows)
    df = ind.ewm_set(df, ["ema_12", "ema_26", "ema_50", "macd"])
    cols = {}
    for n in (5, 10, 20, 50, 100, 200):
        cols[f"sma_{n}"] = F.col(f"sma_{n}")
        cols[f"dist_sma_{n}"] = div(c, F.col(f"sma_{n}")) - 1.0
    for n in (12, 26, 50):
        cols[f"ema_{n}"] = F.col(f"ema_{n}")
        cols[f"dist_ema_{n}"] = div(c, F.col(f"ema_{n}")) - 1.0
    cols.update({
        "rsi_14": F.col("rsi_14"), "macd": F.col("macd"), "macd_signal": F.col("macd_signal"),
        "macd_hist": F.col("macd_hist"),
        "roc_10": 100.0 * F.col("ret_10"), "momentum_5": 100.0 * F.col("ret_5"),
        "bb_upper": F.col("bb_upper"), "bb_lower": F.col("bb_lower"),
        "bb_position": F.col("bb_position"), "bb_width": F.col("bb_width"),
        "atr_close_14": F.col("atr_close_14"),
        "stoch_close_14": 100.0 * div(c - F.col("_cmin14"), F.col("_cmax14") - F.col("_cmin14")),
        "volatility_10": F.col("volatility_10"), "volatility_20": F.col("volatility_20"),
        "volatility_30": F.col("volatility_30"),
        "resistance_20": F.col("resistance_20"), "support_20": F.col("support_20"),
        "obv": F.col("obv"), "volume_ratio_20": div(v, F.col("_vm20")),
        "up_score": F.col("up_score"), "slope_5": F.col("slope_5"),
        "gap_mean": F.col("gap_mean"), "gap_sd": F.col("gap_sd"),
        "range_mean": F.col("range_mean"),
    })
    cols["dist_resistance_20"] = div(c - cols["resistance_20"], cols["resistance_20"])
    cols["dist_support_20"] = div(c - cols["support_20"], cols["support_20"])
    neutral = {"rsi_14": 50.0, "stoch_close_14": 50.0, "bb_position": 0.5}
    sel = [F.coalesce(F.nanvl(e.cast("double"), F.lit(None).cast("double")),
                      F.lit(neutral.get(k, 0.0))).alias(k) for k, e in cols.items()]
    return df.where(idx() >= min_bars).select("symbol", "bar_date", "close", *sel)
