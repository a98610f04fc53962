"""Feature-table and training-set jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import features as fe
from ..operators import graph
from ..operators.joins import asof_join
from ..operators.windows import whole
from ..sources import feature_table, store
from .common import BARS_SQL, bars, out, table
from .indicators import STANDARD_SET_CTE, latest_indicators

KEYS = "symbol string, bar_date date"
BASIC_OUT = KEYS + ", " + ", ".join(f"{c} double" for c in fe.BASIC_FEATURES)


def basic_feature_set(spark: SparkSession, base: str) -> DataFrame:
    """Return, SMA-5/20, 10-close sd, RSI-14 and price to SMA-20, warm-up rows dropped."""
    return out(fe.basic_features(bars(spark, base)), BASIC_OUT)


def forward_labels(spark: SparkSession, base: str) -> DataFrame:
    df = fe.forward_labels(bars(spark, base))
    return out(df, KEYS + ", close double, next_close double, next_return double")


def training_sequences(spark: SparkSession, base: str) -> DataFrame:
    df = fe.sequences(bars(spark, base))
    return out(df, KEYS + ", window array<array<double>>, target double")


def time_series_folds(spark: SparkSession, base: str) -> DataFrame:
    df = fe.time_folds(bars(spark, base, ("symbol", "bar_date")))
    return out(df, KEYS + ", scheme string, fold int, split string")


def labelled_basic(spark: SparkSession, base: str) -> DataFrame:
    """Basic features with their holdout split (folds over all bars of the symbol)."""
    b = bars(spark, base)
    folds = (fe.time_folds(b.select("symbol", "bar_date"))
             .where(F.col("scheme") == "holdout").select("symbol", "bar_date", "split"))
    return fe.basic_features(b).join(folds, ["symbol", "bar_date"])


def standardize_features(spark: SparkSession, base: str, robust: bool = False) -> DataFrame:
    df = fe.standardize(labelled_basic(spark, base), fe.BASIC_FEATURES, robust=robust)
    return out(df, KEYS + ", split string, " + ", ".join(f"{c} double" for c in fe.BASIC_FEATURES))


def basic_long_table(spark: SparkSession, base: str, version: str = "1.0") -> DataFrame:
    """Basic features as the long versioned table, stamped at 21:00 UTC of the bar date."""
    wide = fe.basic_features(bars(spark, base))
    stamp = F.to_timestamp(F.concat(F.col("bar_date").cast("string"), F.lit(" 21:00:00")))
    return fe.to_long(wide, "symbol", stamp, fe.BASIC_FEATURES, version)


def feature_store_write(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Append the basic features to the long feature table and read back the latest value
    per entity, feature and version (with the number of stored values)."""
    root = root or store.job_root(spark, "feature_store")
    feature_table.append(spark, basic_long_table(spark, base), root)
    df = fe.latest_values(feature_table.read(spark, root))
    return out(df, "entity_id string, feature_name string, version string, value double, "
                   "last_ts timestamp, n_values bigint")


def features_as_of(spark: SparkSession, base: str, names=("sma_20", "rsi_14")) -> DataFrame:
    """Point-in-time feature values for every prediction, void once older than the TTL."""
    preds = table(spark, base, "predictions").select("prediction_id", "symbol", "created_at")
    req = (preds.withColumn("feature_name", F.explode(F.array(*[F.lit(n) for n in names])))
           .select("prediction_id", F.col("symbol").alias("entity_id"), "feature_name",
                   F.col("created_at").alias("req_ts")))
    values = basic_long_table(spark, base).where(F.col("feature_name").isin(*names))
    ttl = ttl_by_feature(table(spark, base, "feature_catalog"))
    j = asof_join(req, values.select("entity_id", "feature_name", "ts", "value"),
                  ["entity_id", "feature_name"], "req_ts", "ts", ["value"])
    j = j.join(ttl, "feature_name", "left")
    age = F.unix_micros(F.col("req_ts")) - F.unix_micros(F.col("ts_matched"))
    j = j.withColumns({"value": F.when(age <= F.col("ttl_seconds") * F.lit(1_000_000).cast("long"), F.col("value")),
                       "value_ts": F.col("ts_matched")})
    return out(j, "prediction_id bigint, feature_name string, value double, value_ts timestamp")


def ttl_by_feature(catalog: DataFrame) -> DataFrame:
    """TTL of each feature name's highest registered version (the catalog is a small dimension)."""
    parts = F.split(F.col("version"), r"\.")
    order = F.struct(F.transform(parts, lambda x: x.try_cast("int")).alias("v"),
                     F.col("version"))
    return (catalog.groupBy("feature_name")
            .agg(F.max_by("ttl_seconds", order).alias("ttl_seconds")))


def feature_versions(spark: SparkSession, base: str, keep: int = 50) -> DataFrame:
    cat = table(spark, base, "feature_catalog").dropDuplicates(["feature_name", "version"])
    w = Window.partitionBy("feature_name").orderBy(F.col("registered_at").desc(),
                                                   F.col("version").desc())
    df = (cat.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= keep)
          .withColumn("lineage_hash", fe.lineage_hash(F.col("parent_features"),
                                                     F.col("transformation_code"))))
    return out(df, "feature_name string, version string, rank int, lineage_hash string")


def feature_lineage(spark: SparkSession, base: str) -> DataFrame:
    cat = table(spark, base, "feature_catalog")
    edges = (cat.select(F.explode("parent_features").alias("parent"),
                        F.col("feature_name").alias("child")).distinct())
    nodes = (cat.select(F.col("feature_name").alias("node"))
             .unionByName(edges.select(F.col("parent").alias("node"))).distinct())
    df = graph.lineage(nodes, edges)
    return out(df, "feature_name string, parents array<string>, children array<string>, "
                   "depth int, impact_paths bigint, impact string")


def model_features(spark: SparkSession, base: str) -> DataFrame:
    """The 39 model inputs per bar, as served and trained on."""
    return fe.model_features(bars(spark, base))


def extended_features(spark: SparkSession, base: str) -> DataFrame:
    return fe.extended_features(bars(spark, base))


IMPUTE_COLUMNS = ["close", "sma_5", "sma_20", "sma_50", "rsi_14", "macd", "vol_20", "atr_14",
                  "volume_ratio_20"]


def impute_features(spark: SparkSession, base: str, as_of: str = "2023-12-29") -> DataFrame:
    """Latest indicator values per symbol with name-based defaults for missing values."""
    df = latest_indicators(spark, base, as_of, min_bars=1)
    df = fe_impute(df)
    return out(df, "symbol string, " + ", ".join(f"{c} double" for c in IMPUTE_COLUMNS))


def fe_impute(df: DataFrame) -> DataFrame:
    def clean(c):
        return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    close = F.coalesce(clean("close"), F.lit(100.0))
    defaults = {"close": F.lit(100.0), "volume_ratio_20": F.lit(1.0), "rsi_14": F.lit(50.0),
                "vol_20": F.lit(0.2), "sma_5": close, "sma_20": close, "sma_50": close}
    return df.withColumns({c: F.coalesce(clean(c), defaults.get(c, F.lit(0.0)))
                           for c in IMPUTE_COLUMNS})


def matrix_quality(spark: SparkSession, base: str) -> DataFrame:
    """Training-matrix gate per symbol: size, bad cells, feature and target variance."""
    b = bars(spark, base)
    feats = fe.basic_features(b, drop_warmup=False)
    labels = fe.forward_labels(b).select("symbol", "bar_date", F.col("next_return").alias("target"))
    m = feats.join(labels, ["symbol", "bar_date"])
    cols = fe.BASIC_FEATURES + ["target"]

    def bad(c):
        x = F.col(c)
        return F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), 1).otherwise(0)

    agg = m.groupBy("symbol").agg(
        F.count("*").alias("rows"),
        sum((F.sum(bad(c)) for c in cols[1:]), F.sum(bad(cols[0]))).alias("bad_values"),
        *[F.var_pop(c).alias(f"_v_{c}") for c in cols])
    fv = sum((F.coalesce(F.col(f"_v_{c}"), F.lit(0.0)) for c in fe.BASIC_FEATURES[1:]),
             F.coalesce(F.col(f"_v_{fe.BASIC_FEATURES[0]}"), F.lit(0.0)))
    n_def = sum((F.col(f"_v_{c}").isNotNull().cast("int") for c in fe.BASIC_FEATURES[1:]),
                F.col(f"_v_{fe.BASIC_FEATURES[0]}").isNotNull().cast("int"))
    agg = agg.withColumns({"mean_feature_var": F.try_divide(fv, n_def),
                           "target_var": F.col("_v_target")})
    agg = agg.withColumn("passed", (F.col("rows") >= 50) & (F.col("bad_values") == 0)
                         & (F.col("mean_feature_var") > 0.001) & (F.col("target_var") > 0.001))
    agg = agg.withColumn("passed", F.coalesce(F.col("passed"), F.lit(False)))
    return out(agg, "symbol string, rows bigint, bad_values bigint, mean_feature_var double, "
                    "target_var double, passed boolean")


def recent_bars(spark: SparkSession, base: str, n: int = 20, top: int = 5) -> DataFrame:
    """The newest ``n`` bars per symbol and the ``top`` symbols with the freshest data."""
    b = bars(spark, base, ("symbol", "bar_date", "close"))
    w = Window.partitionBy("symbol").orderBy(F.col("bar_date").desc())
    per = (b.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
           .withColumn("kind", F.lit("bars")))
    last = b.groupBy("symbol").agg(F.max_by("close", "bar_date").alias("close"),
                                   F.max("bar_date").alias("bar_date"))
    fresh = (last.orderBy(F.col("bar_date").desc(), F.col("symbol")).limit(top)
             .withColumn("rank", F.row_number().over(
                 Window.orderBy(F.col("bar_date").desc(), F.col("symbol"))))
             .withColumn("kind", F.lit("freshest")))
    return out(per.unionByName(fresh), "kind string, symbol string, rank int, bar_date date, "
                                       "close double")


MACRO_SERIES = {"interest_rate": "interest_rate", "vix": "vix", "dxy": "dollar_index"}


def macro_as_known(series: DataFrame, dates: DataFrame) -> DataFrame:
    """Each date's newest macro observations as they were known when that UTC day ended: one column per series.

    An observation counts from its publication on, and a revision replaces its value only for the dates from
    then on. Missing observations leave the one before in force.
    """
    w = Window.partitionBy("series").orderBy("published_at").rangeBetween(Window.unboundedPreceding, 0)
    newest = F.max(F.struct("obs_date", "published_at", "obs_id", "value")).over(w)
    known = (series.where("value IS NOT NULL").withColumn("newest", newest)
             .select("series", "published_at", F.col("newest.value").alias("value")).distinct())
    names = F.array(*map(F.lit, MACRO_SERIES))
    end = F.to_timestamp(F.date_add("bar_date", 1)) - F.make_interval(secs=F.lit(0.000001))
    asked = dates.select("bar_date", F.explode(names).alias("series"), end.alias("day_end"))
    found = asof_join(asked, known, ["series"], "day_end", "published_at", ["value"])
    return found.groupBy("bar_date").agg(*[F.max(F.when(F.col("series") == s, F.col("value"))).alias(c) for s, c in MACRO_SERIES.items()])


def macro_features(spark: SparkSession, base: str) -> DataFrame:
    """Daily market context per bar date: rate, volatility index, dollar index, and the market's and each sector's mean return.

    The scaled volatility index is (vix - 15) / 25. Observations appear as they were known on the day.
    """
    b = bars(spark, base, ("symbol", "bar_date", "close"))
    w = Window.partitionBy("symbol").orderBy("bar_date")
    r = b.withColumn("ret", F.try_divide(F.col("close"), F.lag("close").over(w)) - 1.0)
    sec = table(spark, base, "securities").select(
        "symbol", F.coalesce(F.lower(F.trim("sector")), F.lit("unknown")).alias("sector"))
    sectors = [row.sector for row in sec.select("sector").distinct().orderBy("sector").collect()]
    r = r.join(sec, "symbol", "left").fillna({"sector": "unknown"})
    market = r.groupBy("bar_date").agg(F.avg("ret").alias("market_return"))
    by_sector = r.groupBy("bar_date").pivot("sector", sectors).agg(F.avg("ret"))
    by_sector = by_sector.select("bar_date", *[F.col(f"`{s}`").alias(
        "sector_" + "".join(ch if ch.isalnum() else "_" for ch in s)) for s in sectors])
    macro = macro_as_known(table(spark, base, "macro_series"), market.select("bar_date"))
    df = (macro.withColumn("vix_scaled", (F.col("vix") - 15.0) / 25.0)
          .select("bar_date", "interest_rate", "vix", "vix_scaled", "dollar_index"))
    return df.join(market, "bar_date").join(by_sector, "bar_date", "left")


# Reference SQL (DuckDB) for the feature-table queries, used by the tests.
_W = "OVER (PARTITION BY symbol ORDER BY bar_date"
_BASIC_CTE = f"""
{BARS_SQL},
d AS (SELECT *, coalesce(close - lag(close) {_W}), 0) AS delta FROM bars),
f AS (SELECT *, close / nullif(lag(close) {_W}), 0) - 1 AS ret_1,
        CASE WHEN i >= 5 THEN avg(close) {_W} ROWS 4 PRECEDING) END AS sma_5,
        CASE WHEN i >= 20 THEN avg(close) {_W} ROWS 19 PRECEDING) END AS sma_20,
        CASE WHEN i >= 10 THEN stddev_samp(close) {_W} ROWS 9 PRECEDING) END AS sd_10,
        avg(greatest(delta, 0)) {_W} ROWS 13 PRECEDING) AS g14, avg(greatest(-delta, 0)) {_W} ROWS 13 PRECEDING) AS l14
      FROM d),
basic AS (SELECT symbol, bar_date, i, close, ret_1, sma_5, sma_20, sd_10,
        CASE WHEN i < 14 THEN NULL WHEN l14 = 0 AND g14 > 0 THEN 100.0 WHEN l14 > 0 THEN 100 - 100 / (1 + g14 / l14) END AS rsi_14,
        close / nullif(sma_20, 0) AS price_to_sma20 FROM f),
n AS (SELECT symbol, count(*) AS n FROM bars GROUP BY 1),
labels AS (SELECT b.symbol, b.bar_date, b.close, lead(b.close) OVER (PARTITION BY b.symbol ORDER BY b.bar_date) AS next_close,
             b.i, n.n FROM bars b JOIN n USING (symbol))
"""

BASIC_FEATURE_SET_SQL = f"""
WITH {_BASIC_CTE}
SELECT symbol, bar_date, ret_1, sma_5, sma_20, sd_10, rsi_14, price_to_sma20 FROM basic
WHERE ret_1 IS NOT NULL AND sma_5 IS NOT NULL AND sma_20 IS NOT NULL AND sd_10 IS NOT NULL
  AND rsi_14 IS NOT NULL AND price_to_sma20 IS NOT NULL
"""

FORWARD_LABELS_SQL = f"""
WITH {_BASIC_CTE}
SELECT symbol, bar_date, close, next_close, next_close / nullif(close, 0) - 1 FROM labels
WHERE n >= 100 AND i - 1 >= 60 AND i - 1 <= n - 2
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH {BARS_SQL},
x AS (SELECT symbol, bar_date, i - 1 AS i, count(*) OVER (PARTITION BY symbol) AS n FROM bars),
h AS (SELECT symbol, bar_date, 'holdout' AS scheme, 0 AS fold,
        CASE WHEN i < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM x),
c AS (SELECT symbol, bar_date, 'cv' AS scheme, f::int AS fold,
        CASE WHEN i < n - (6 - f) * (n // 6) THEN 'train' WHEN i < n - (5 - f) * (n // 6) THEN 'test' END AS split
      FROM x, range(1, 6) t(f) WHERE n >= 6)
SELECT * FROM h UNION ALL SELECT * FROM c WHERE split IS NOT NULL
"""

RECENT_BARS_SQL = f"""
WITH {BARS_SQL},
r AS (SELECT 'bars' AS kind, symbol, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC)::int AS rank,
        bar_date, close FROM bars),
l AS (SELECT symbol, max(bar_date) AS bar_date, arg_max(close, bar_date) AS close FROM bars GROUP BY 1)
SELECT * FROM r WHERE rank <= 20
UNION ALL
SELECT * FROM (SELECT 'freshest', symbol, row_number() OVER (ORDER BY bar_date DESC, symbol)::int AS rank, bar_date, close
               FROM l) WHERE rank <= 5
"""

FEATURE_VERSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM feature_catalog),
r AS (SELECT *, row_number() OVER (PARTITION BY feature_name ORDER BY registered_at DESC, version DESC) AS rank FROM c)
SELECT feature_name, version, rank::int,
  substring(sha256('[' || coalesce(array_to_string(list_transform(list_sort(parent_features), lambda p: '''' || p || ''''), ', '), '')
                   || ']:' || transformation_code), 1, 16)
FROM r WHERE rank <= 50
"""

MATRIX_QUALITY_SQL = f"""
WITH {_BASIC_CTE},
lab AS (SELECT symbol, bar_date, next_close / nullif(close, 0) - 1 AS target FROM labels
        WHERE n >= 100 AND i - 1 >= 60 AND i - 1 <= n - 2),
m AS (SELECT b.*, lab.target FROM basic b JOIN lab USING (symbol, bar_date)),
a AS (SELECT symbol, count(*) AS rows,
        sum((ret_1 IS NULL OR isnan(ret_1) OR isinf(ret_1))::int + (sma_5 IS NULL OR isnan(sma_5) OR isinf(sma_5))::int
          + (sma_20 IS NULL OR isnan(sma_20) OR isinf(sma_20))::int + (sd_10 IS NULL OR isnan(sd_10) OR isinf(sd_10))::int
          + (rsi_14 IS NULL OR isnan(rsi_14) OR isinf(rsi_14))::int
          + (price_to_sma20 IS NULL OR isnan(price_to_sma20) OR isinf(price_to_sma20))::int
          + (target IS NULL OR isnan(target) OR isinf(target))::int) AS bad,
        (coalesce(var_pop(ret_1), 0) + coalesce(var_pop(sma_5), 0) + coalesce(var_pop(sma_20), 0)
          + coalesce(var_pop(sd_10), 0) + coalesce(var_pop(rsi_14), 0) + coalesce(var_pop(price_to_sma20), 0))
        / nullif((var_pop(ret_1) IS NOT NULL)::int + (var_pop(sma_5) IS NOT NULL)::int + (var_pop(sma_20) IS NOT NULL)::int
          + (var_pop(sd_10) IS NOT NULL)::int + (var_pop(rsi_14) IS NOT NULL)::int + (var_pop(price_to_sma20) IS NOT NULL)::int, 0) AS fv,
        var_pop(target) AS tv FROM m GROUP BY 1)
SELECT symbol, rows, bad, fv, tv, coalesce(rows >= 50 AND bad = 0 AND fv > 0.001 AND tv > 0.001, false) FROM a
"""

FEATURE_STORE_WRITE_SQL = f"""
WITH {_BASIC_CTE},
w AS (SELECT * FROM basic WHERE ret_1 IS NOT NULL AND sma_5 IS NOT NULL AND sma_20 IS NOT NULL AND sd_10 IS NOT NULL
        AND rsi_14 IS NOT NULL AND price_to_sma20 IS NOT NULL),
l AS (UNPIVOT (SELECT symbol, bar_date, ret_1, sma_5, sma_20, sd_10, rsi_14, price_to_sma20 FROM w)
      ON ret_1, sma_5, sma_20, sd_10, rsi_14, price_to_sma20 INTO NAME feature_name VALUE value)
SELECT symbol, feature_name, '1.0', arg_max(value, bar_date),
  max(bar_date)::TIMESTAMP + INTERVAL 21 HOUR, count(*)
FROM l GROUP BY symbol, feature_name
"""

IMPUTE_FEATURES_SQL = f"""
WITH {STANDARD_SET_CTE.replace("FROM price_bars) t", "FROM price_bars WHERE bar_date <= DATE '2023-12-29') t")},
last AS (SELECT *, max(i) OVER (PARTITION BY symbol) AS n FROM std),
c AS (SELECT *, CASE WHEN isnan(close) THEN NULL ELSE close END AS cl FROM last WHERE i = n)
SELECT symbol, coalesce(cl, 100), coalesce(sma_5, coalesce(cl, 100)), coalesce(sma_20, coalesce(cl, 100)),
  coalesce(sma_50, coalesce(cl, 100)), coalesce(rsi_14, 50), coalesce(macd, 0), coalesce(vol_20, 0.2),
  coalesce(atr_14, 0), coalesce(volume_ratio_20, 1)
FROM c
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {_BASIC_CTE},
w AS (SELECT * FROM basic WHERE ret_1 IS NOT NULL AND sma_5 IS NOT NULL AND sma_20 IS NOT NULL AND sd_10 IS NOT NULL
        AND rsi_14 IS NOT NULL AND price_to_sma20 IS NOT NULL),
x AS (SELECT symbol, bar_date, i - 1 AS k, count(*) OVER (PARTITION BY symbol) AS n FROM bars),
h AS (SELECT symbol, bar_date, CASE WHEN k < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM x),
j AS (SELECT w.*, h.split FROM w JOIN h USING (symbol, bar_date)),
s AS (SELECT *, {', '.join(f"avg({c}) FILTER (WHERE split = 'train') OVER (PARTITION BY symbol) AS m_{c}, "
                           f"stddev_pop({c}) FILTER (WHERE split = 'train') OVER (PARTITION BY symbol) AS s_{c}"
                           for c in ('ret_1', 'sma_5', 'sma_20', 'sd_10', 'rsi_14', 'price_to_sma20'))} FROM j)
SELECT symbol, bar_date, split,
  {', '.join(f"({c} - m_{c}) / CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 1 ELSE s_{c} END"
             for c in ('ret_1', 'sma_5', 'sma_20', 'sd_10', 'rsi_14', 'price_to_sma20'))}
FROM s
"""

TRAINING_SEQUENCES_SQL = f"""
WITH {_BASIC_CTE},
r AS (SELECT symbol, bar_date, i, [close, coalesce(volume, 0)::double,
        coalesce(close / nullif(lag(close) {_W}), 0) - 1, 0)] AS row FROM bars),
s AS (SELECT *, list(row) {_W} ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS win FROM r),
l AS (SELECT symbol, bar_date, next_close / nullif(close, 0) - 1 AS target FROM labels
      WHERE n >= 100 AND i - 1 >= 60 AND i - 1 <= n - 2)
SELECT l.symbol, l.bar_date, s.win, l.target FROM l JOIN s USING (symbol, bar_date) WHERE len(s.win) = 60
"""

FEATURES_AS_OF_SQL = f"""
WITH {_BASIC_CTE},
w AS (SELECT * FROM basic WHERE ret_1 IS NOT NULL AND sma_5 IS NOT NULL AND sma_20 IS NOT NULL AND sd_10 IS NOT NULL
        AND rsi_14 IS NOT NULL AND price_to_sma20 IS NOT NULL),
v AS (SELECT symbol AS entity_id, 'sma_20' AS feature_name, (bar_date::TIMESTAMP + INTERVAL 21 HOUR) AT TIME ZONE 'UTC' AS ts, sma_20 AS value FROM w
      UNION ALL
      SELECT symbol, 'rsi_14', (bar_date::TIMESTAMP + INTERVAL 21 HOUR) AT TIME ZONE 'UTC', rsi_14 FROM w),
ttl AS (SELECT feature_name, arg_max(ttl_seconds, (list_transform(string_split(version, '.'), lambda x: TRY_CAST(x AS INT)), version)) AS ttl
        FROM feature_catalog GROUP BY 1),
q AS (SELECT prediction_id, symbol AS entity_id, f.feature_name, created_at AS req_ts
      FROM predictions, (VALUES ('sma_20'), ('rsi_14')) f(feature_name)),
j AS (SELECT q.*, v.ts, v.value FROM q ASOF LEFT JOIN v
      ON q.entity_id = v.entity_id AND q.feature_name = v.feature_name AND q.req_ts >= v.ts)
SELECT prediction_id, j.feature_name,
  CASE WHEN epoch(req_ts) - epoch(ts) <= ttl.ttl THEN value END, ts
FROM j LEFT JOIN ttl USING (feature_name)
"""

FEATURE_LINEAGE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT unnest(parent_features) AS parent, feature_name AS child FROM feature_catalog),
nodes AS (SELECT feature_name AS node FROM feature_catalog UNION SELECT parent FROM e),
paths AS (SELECT [parent, child] AS path FROM e
          UNION ALL
          SELECT list_append(p.path, e.child) FROM paths p JOIN e ON e.parent = p.path[-1]
          WHERE NOT list_contains(p.path, e.child)),
st AS (SELECT path[1] AS s, path[-1] AS t, len(path) - 1 AS l FROM paths)
SELECT node,
  coalesce((SELECT list_sort(list(DISTINCT parent)) FROM e WHERE e.child = node), []),
  coalesce((SELECT list_sort(list(DISTINCT child)) FROM e WHERE e.parent = node), []),
  coalesce((SELECT max(l) FROM st WHERE t = node), 0)::int,
  (SELECT count(*) FROM st WHERE s = node),
  CASE WHEN (SELECT count(*) FROM st WHERE s = node) > 10 THEN 'HIGH'
       WHEN (SELECT count(*) FROM st WHERE s = node) > 3 THEN 'MEDIUM' ELSE 'LOW' END
FROM nodes
"""

# The macro columns alone: each date's newest observation among the versions published by the end of that day.
MACRO_AS_KNOWN_SQL = """
SELECT bar_date, max(value) FILTER (WHERE series = 'interest_rate'), max(value) FILTER (WHERE series = 'vix'),
  (max(value) FILTER (WHERE series = 'vix') - 15) / 25, max(value) FILTER (WHERE series = 'dxy')
FROM (SELECT d.bar_date, m.series, arg_max(m.value, (m.obs_date, m.published_at)) AS value
      FROM (SELECT DISTINCT bar_date FROM price_bars WHERE close IS NOT NULL) d
      LEFT JOIN macro_series m ON m.value IS NOT NULL AND m.published_at < (d.bar_date + 1)::TIMESTAMPTZ GROUP BY ALL)
GROUP BY 1
"""
