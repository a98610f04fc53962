"""Ingestion operators: validate, de-duplicate and flatten landed rows.

Every reduction here is an aggregate whose partial form runs map-side, so exact
re-deliveries and restatements collapse before the shuffle however hot a key is.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# --------------------------------------------------------------------------- bars

BAR_PAYLOAD = ["open", "high", "low", "close", "volume", "source", "ingested_at", "bar_id"]


def _finite_positive(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < float("inf"))


def bar_invalid_reason(df: DataFrame) -> Column:
    """Why a landed bar is rejected (null when it is valid)."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return (F.when(c.isNull(), "null_close")
            .when(~(_finite_positive(o) & _finite_positive(h) & _finite_positive(lo)
                    & _finite_positive(c)), "non_positive_or_non_finite_price")
            .when(h < lo, "high_below_low"))


def bar_candidates(rows: DataFrame) -> DataFrame:
    """Per (symbol, bar_date): the winning valid version (or null) and every bar_id seen.

    This is the store's internal state. Merging two states is the same reduction,
    so loads can be split anywhere and applied in any order.
    """
    valid = bar_invalid_reason(rows).isNull()
    payload = F.struct(*[F.col(c) for c in BAR_PAYLOAD])
    order = F.struct("ingested_at", "bar_id")
    return (rows.groupBy("symbol", "bar_date")
            .agg(F.max_by(F.when(valid, payload), F.when(valid, order)).alias("win"),
                 F.array_distinct(F.collect_list("bar_id")).alias("bar_ids")))


def merge_bar_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Upsert state ``b`` onto state ``a``: newest valid version wins, ids are unioned."""
    u = a.unionByName(b)
    return (u.groupBy("symbol", "bar_date")
            .agg(F.max_by("win", F.when(F.col("win").isNotNull(),
                                        F.struct("win.ingested_at", "win.bar_id"))).alias("win"),
                 F.array_distinct(F.flatten(F.collect_list("bar_ids"))).alias("bar_ids")))


def bar_store_view(state: DataFrame) -> DataFrame:
    """The published bar store: keys with a valid version, with their version count."""
    return (state.where(F.col("win").isNotNull())
            .select("symbol", "bar_date", "win.open", "win.high", "win.low", "win.close",
                    "win.volume", "win.source", "win.ingested_at",
                    F.size("bar_ids").cast("int").alias("versions")))


# ---------------------------------------------------------------------- symbols

def normalise_symbols(arr: Column) -> Column:
    """Trim each tag, drop one leading '$', upper-case, drop empties, distinct, sorted."""
    cleaned = F.transform(arr, lambda s: F.upper(F.regexp_replace(F.trim(s), r"^\$", "")))
    kept = F.filter(cleaned, lambda s: s.isNotNull() & (s != ""))
    return F.array_sort(F.array_distinct(kept))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (spaces, tabs, non-breaking spaces)."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)$"


def parse_iso_utc(c: Column) -> Column:
    """ISO 8601 text with a Z or +00:00 offset to a timestamp; anything else gives null."""
    return F.when(c.rlike(ISO_UTC), c.try_cast("timestamp"))


# ------------------------------------------------------------------------- news

def flatten_news(news: DataFrame) -> DataFrame:
    """One row per story (url, else article id): its first fetch, with cleaned fields."""
    title = strip_ws(F.col("title"))
    rows = news.withColumn("title", title).where(F.col("title") != "")
    story = F.coalesce(F.col("url"), F.concat(F.lit("#id:"), F.col("article_id").cast("string")))
    payload = F.struct("article_id", "url", "title", "description", "source_name",
                       "published_at", "symbols", "fetched_at")
    first = (rows.groupBy(story.alias("_story"))
             .agg(F.min_by(payload, F.struct("fetched_at", "article_id")).alias("a"))
             .select("a.*"))
    return first.select(
        "article_id", "url", "title",
        strip_ws(F.col("description")).alias("content"),
        F.coalesce(F.col("source_name"), F.lit("Unknown")).alias("source_name"),
        parse_iso_utc(F.col("published_at")).alias("published_at"),
        normalise_symbols(F.col("symbols")).alias("symbols"),
        "fetched_at",
        F.col("published_at").alias("published_at_raw"))


# ----------------------------------------------------------------------- social

def flatten_posts(posts: DataFrame, max_chars: int = 500) -> DataFrame:
    """One row per post_id, newest fetch wins; text cut to ``max_chars`` code points."""
    payload = F.struct("post_id", "subreddit", "author", "title", "selftext", "created_utc",
                       "score", "num_comments", "symbols", "fetched_at")
    latest = (posts.groupBy("post_id")
              .agg(F.max_by(payload, "fetched_at").alias("p")).select("p.*"))
    text = F.concat(F.col("title"), F.lit(" "), F.coalesce(F.col("selftext"), F.lit("")))
    return latest.select(
        "post_id", "subreddit",
        F.coalesce(F.col("author"), F.lit("unknown")).alias("author"),
        F.substring(text, 1, max_chars).alias("content"),
        F.timestamp_seconds("created_utc").alias("created_at"),
        F.col("score").alias("engagement"), "num_comments",
        normalise_symbols(F.col("symbols")).alias("symbols"), "fetched_at")


# ----------------------------------------------------------------- fundamentals

# The vendor ratio fields, in the order the vendor documents them.
VENDOR_FIELDS = ["marketCap", "trailingPE", "forwardPE", "priceToBook", "dividendYield", "beta",
                 "fiftyTwoWeekHigh", "fiftyTwoWeekLow", "averageVolume", "totalRevenue",
                 "profitMargins", "returnOnEquity", "debtToEquity", "currentRatio",
                 "earningsGrowth", "revenueGrowth", "sharesOutstanding", "bookValue"]


def snake_case(name: str) -> str:
    """marketCap -> market_cap, trailingPE -> trailing_pe, fiftyTwoWeekHigh -> fifty_two_week_high."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.lower()


PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_payload(df: DataFrame) -> DataFrame:
    """Typed vendor fields from the JSON ``payload``; ``_valid`` is false for non-objects."""
    v = F.try_parse_json("payload")
    is_obj = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    cols = {}
    for f in VENDOR_FIELDS:
        s = F.try_variant_get(v, f"$.{f}", "string")
        cols[snake_case(f)] = F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))
    return df.withColumn("_valid", F.coalesce(is_obj, F.lit(False))).withColumns(cols)


def thin_snapshots(snaps: DataFrame, min_gap_seconds: int = 604_800) -> DataFrame:
    """Keep a snapshot unless an earlier kept one of its symbol is within ``min_gap_seconds``.

    The rule is a sequential walk (each decision depends on the last kept time), so
    it runs per symbol over just (snapshot_id, epoch seconds), sorted in Arrow.
    Returns the kept ``snapshot_id`` values.
    """
    slim = snaps.select("symbol", "snapshot_id",
                        F.unix_micros("fetched_at").alias("t"))

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["t", "snapshot_id"], kind="mergesort")
        t = pdf["t"].to_numpy()
        keep = np.zeros(len(t), dtype=bool)
        last = None
        gap = min_gap_seconds * 1_000_000
        for i, x in enumerate(t):
            if last is None or x - last > gap:
                keep[i] = True
                last = x
        return pdf.loc[keep, ["snapshot_id"]]

    return slim.groupBy("symbol").applyInPandas(walk, "snapshot_id long")


# ----------------------------------------------------------------------- quotes

def valid_quotes(quotes: DataFrame) -> Column:
    return F.col("price").isNotNull() & (F.col("price") > 0) & ~F.isnan("price")


def quotes_to_bars(quotes: DataFrame, bucket: Column, bucket_name: str,
                   with_spread: bool = False) -> DataFrame:
    """OHLCV bars of distinct quotes per symbol and time bucket.

    Re-sends are exact copies, so they are first folded per (symbol, bucket,
    quote_id); both steps aggregate map-side before their shuffle.
    """
    q = quotes.where(valid_quotes(quotes)).withColumn(bucket_name, bucket)
    q = (q.groupBy("symbol", bucket_name, "quote_id")
         .agg(*[F.first(c).alias(c) for c in ("ts", "price", "volume", "bid", "ask")]))
    aggs = [F.min_by("price", F.struct("ts", "quote_id")).alias("open"),
            F.max("price").alias("high"), F.min("price").alias("low"),
            F.max_by("price", F.struct("ts", "quote_id")).alias("close"),
            F.sum(F.coalesce("volume", F.lit(0))).cast("long").alias("volume"),
            F.count("*").alias("n_quotes")]
    if with_spread:
        ok = F.col("bid").isNotNull() & F.col("ask").isNotNull() & (F.col("ask") >= F.col("bid"))
        aggs.append(F.avg(F.when(ok, F.col("ask") - F.col("bid"))).alias("spread_mean"))
    return q.groupBy("symbol", bucket_name).agg(*aggs)


# ---------------------------------------------------------------------- quality

def bar_quality(price_bars: DataFrame, min_rows: int = 20) -> DataFrame:
    """Per symbol: distinct rows, completeness, inverted ranges, validity and issues."""
    cols = ["open", "high", "low", "close", "volume"]
    one = (price_bars.groupBy("symbol", "bar_id")
           .agg(*[F.first(c).alias(c) for c in cols]))
    nulls = sum((F.col(c).isNull().cast("int") for c in cols[1:]), F.col(cols[0]).isNull().cast("int"))
    agg = one.groupBy("symbol").agg(F.count("*").alias("rows"), F.sum(nulls).alias("_nulls"),
                                    F.count_if(F.col("high") < F.col("low")).alias("high_below_low"))
    comp = 1.0 - F.col("_nulls") / (5.0 * F.col("rows"))
    issues = F.filter(F.array(F.when(F.col("rows") < min_rows, F.lit("too_few_rows")),
                              F.when(F.col("completeness") < 0.9, F.lit("missing_over_10pct")),
                              F.when(F.col("high_below_low") > 0, F.lit("high_below_low"))),
                      lambda x: x.isNotNull())
    return (agg.withColumn("completeness", comp)
            .withColumns({"valid": F.col("rows") >= min_rows, "issues": issues})
            .select("symbol", "rows", "completeness", "high_below_low", "valid", "issues"))


def freshness(universe: DataFrame, price_bars: DataFrame, as_of: Column, max_age_days: int) -> DataFrame:
    """Rows, latest bar date and staleness per listed symbol (symbols without bars included)."""
    b = price_bars.where(F.col("bar_date") <= as_of)
    per = b.groupBy("symbol").agg(F.count_distinct("bar_id").alias("rows"),
                                  F.max("bar_date").alias("latest_date"))
    df = universe.select("symbol").join(per, "symbol", "left")
    age = F.date_diff(as_of, F.col("latest_date"))
    return df.select("symbol", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                     "latest_date", age.cast("int").alias("age_days"),
                     (F.col("latest_date").isNull() | (age > max_age_days)).alias("stale"))
