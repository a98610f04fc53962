"""News and forum text jobs: cleaning, sentiment, headlines, mentions and retrieval."""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import ingest as ig
from ..operators import text as tx
from ..operators.quantiles import exact_percentiles
from ..operators.features import to_long
from ..session import checkpoint_dir, scratch_path
from ..sources import feature_table, store
from .common import BARS_SQL, out, table, ts
from .ingest import NEWS_STORE_SQL as _NEWS_CTE


def _news(spark: SparkSession, base: str) -> DataFrame:
    return ig.flatten_news(table(spark, base, "news_articles"))


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return ig.flatten_posts(table(spark, base, "social_posts"))


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    news = table(spark, base, "news_articles").select(
        F.lit("news").alias("kind"), F.col("article_id").cast("string").alias("id"), "fetched_at",
        F.concat(F.col("title"), F.lit(" "), F.coalesce("description", F.lit(""))).alias("raw"))
    posts = table(spark, base, "social_posts").select(
        F.lit("post").alias("kind"), F.col("post_id").alias("id"), "fetched_at",
        F.concat(F.col("title"), F.lit(" "), F.coalesce("selftext", F.lit(""))).alias("raw"))
    df = news.unionByName(posts).withColumn("clean", tx.clean(F.col("raw")))
    return out(df, "kind string, id string, fetched_at timestamp, clean string")


def _news_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    n = _news(spark, base).where(F.col("published_at").isNotNull())
    return n.withColumn("symbol", F.explode("symbols"))


def keyword_sentiment(spark: SparkSession, base: str) -> DataFrame:
    n = _news_per_symbol(spark, base).withColumn("s", tx.keyword_score(F.col("title")))
    df = n.groupBy("symbol", F.to_date("published_at").alias("day")).agg(
        F.count("*").alias("n_texts"), tx.clip1(F.avg("s")).alias("sentiment"))
    return out(df, "symbol string, day date, n_texts bigint, sentiment double")


def weighted_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and publication day: tanh(mean weighted score / 3), confidence min(1, 0.2 n), label."""
    n = _news_per_symbol(spark, base).withColumn("s", tx.weighted_score(F.col("title")))
    df = n.groupBy("symbol", F.to_date("published_at").alias("day")).agg(
        F.count("*").alias("headline_count"), F.avg("s").alias("_m"))
    df = df.withColumns({"sentiment_score": F.tanh(F.col("_m") / 3.0),
                         "confidence": F.least(F.lit(1.0), 0.2 * F.col("headline_count"))})
    df = df.withColumn("analysis", F.when(F.col("sentiment_score") > 0.2, "bullish")
                       .when(F.col("sentiment_score") < -0.2, "bearish").otherwise("neutral"))
    return out(df, "symbol string, day date, headline_count bigint, sentiment_score double, "
                   "confidence double, analysis string")


def sentiment_stats(spark: SparkSession, base: str) -> DataFrame:
    news = (_news(spark, base).where(F.col("published_at").isNotNull())
            .select(F.explode("symbols").alias("symbol"), F.to_date("published_at").alias("day"),
                    tx.keyword_score(F.col("title")).alias("s"), F.lit("news").alias("channel")))
    posts = _posts(spark, base).select(F.explode("symbols").alias("symbol"),
                                       F.to_date("created_at").alias("day"),
                                       tx.keyword_score(F.col("content")).alias("s"),
                                       F.lit("social").alias("channel"))
    both = news.unionByName(posts)
    scored = both.unionByName(both.withColumn("channel", F.lit("all")))
    s = F.col("s")
    agg = scored.groupBy("symbol", "day", "channel").agg(
        F.count("*").alias("n"), F.avg(s).alias("mean"), F.stddev_pop(s).alias("sd"),
        F.min(s).alias("min"), F.max(s).alias("max"),
        F.skewness(s).alias("_sk"),
        F.avg((s > 0.1).cast("double")).alias("share_pos"), F.avg((s < -0.1).cast("double")).alias("share_neg"),
        F.avg(((s >= -0.1) & (s <= 0.1)).cast("double")).alias("share_neutral"),
        F.avg((F.abs(s) > 0.7).cast("double")).alias("share_extreme"))
    agg = agg.join(exact_percentiles(scored, ["symbol", "day", "channel"], "s", {"median": 0.5}),
                   ["symbol", "day", "channel"], "left")
    agg = agg.withColumn("skew", F.when((F.col("n") < 3) | (F.col("sd") == 0), F.lit(0.0))
                         .otherwise(F.coalesce(F.col("_sk"), F.lit(0.0))))
    w = Window.partitionBy("symbol", "day")
    nm = F.max(F.when(F.col("channel") == "news", F.col("mean"))).over(w)
    sm = F.max(F.when(F.col("channel") == "social", F.col("mean"))).over(w)
    agg = agg.withColumn("divergence", F.abs(nm - sm))
    return out(agg, "symbol string, day date, channel string, n bigint, mean double, sd double, "
                    "min double, max double, median double, skew double, share_pos double, "
                    "share_neg double, share_neutral double, share_extreme double, divergence double")


def news_sentiment_7d(spark: SparkSession, base: str, as_of: str = "2024-01-01 00:00:00",
                      keep: int = 50, root: str | None = None) -> DataFrame:
    end = ts(as_of)
    n = _news_per_symbol(spark, base).where(
        (F.col("published_at") > end - F.make_interval(days=F.lit(7))) & (F.col("published_at") <= end))
    w = Window.partitionBy("symbol").orderBy(F.col("published_at").desc(), F.col("article_id").desc())
    n = n.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep)
    text = F.substring(F.concat(F.col("title"), F.lit(". "), F.coalesce("content", F.lit(""))), 1, 500)
    n = n.withColumn("s", tx.clip1(tx.keyword_score(text)))
    s = F.col("s")
    df = n.groupBy("symbol").agg(
        F.count("*").alias("count"), F.avg(s).alias("mean"), F.stddev_pop(s).alias("sd"),
        F.avg((s > 0.1).cast("double")).alias("share_pos"), F.avg((s < -0.1).cast("double")).alias("share_neg"),
        F.min_by(s, "_r").alias("latest_score"))
    res = out(df, "symbol string, count bigint, mean double, sd double, share_pos double, "
                  "share_neg double, latest_score double")
    long = to_long(res.withColumn("count", F.col("count").cast("double")), "symbol", end,
                   ["count", "mean", "sd", "share_pos", "share_neg", "latest_score"], "1.0")
    long = long.withColumn("feature_name", F.concat(F.lit("news_sentiment_7d_"), F.col("feature_name")))
    feature_table.append(spark, long, root or store.job_root(spark, "news_sentiment_7d"))
    return res


def news_headlines_per_symbol(spark: SparkSession, base: str, keep: int = 20) -> DataFrame:
    n = table(spark, base, "news_articles").withColumn("published", ig.parse_iso_utc(F.col("published_at")))
    n = n.where(F.col("published").isNotNull() & (ig.strip_ws(F.col("title")) != ""))
    sym = F.upper(F.regexp_replace(F.trim(F.col("s")), r"^\$", ""))
    n = n.withColumn("s", F.explode("symbols")).withColumn("symbol", sym).where(
        F.col("symbol").isNotNull() & (F.col("symbol") != ""))
    n = n.withColumn("_t", F.lower(ig.strip_ws(F.col("title"))))
    order = F.struct(F.col("published"), (-F.col("article_id")).alias("_id"))
    best = (n.groupBy("symbol", "_t").agg(F.max_by(F.struct("article_id", "title", "published"), order).alias("b"))
            .select("symbol", "b.*"))
    best = newest_per_key(best, "symbol", "published", keep)
    w = Window.partitionBy("symbol").orderBy(F.col("published").desc(), F.col("article_id"))
    best = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= keep)
    return out(best.withColumnRenamed("published", "published_at"),
               "symbol string, rank int, article_id bigint, title string, published_at timestamp")


def newest_per_key(rows: DataFrame, key: str, ts_col: str, keep: int) -> DataFrame:
    """Rows of each key on or after the newest UTC day that still leaves ``keep`` rows.

    Rows are counted per (key, day) and the days walked newest first, a window over
    at most one row per calendar day, so the final ranking never sorts a key's whole
    history in one task.
    """
    day = F.to_date(ts_col)
    per_day = rows.groupBy(key, day.alias("_day")).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(key).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cut = (per_day.withColumn("_cum", F.sum("_n").over(w))
           .withColumn("_prev", F.col("_cum") - F.col("_n"))
           .where(F.col("_prev") < keep).groupBy(key).agg(F.min("_day").alias("_cut")))
    return rows.join(cut, key).where(day >= F.col("_cut")).drop("_cut")


def mention_matching(spark: SparkSession, base: str) -> DataFrame:
    """Listed symbols named in news titles or descriptions (substring, any case) and tagged in posts.

    Every text is cut into its distinct substrings of the lengths that listed symbols have;
    these are joined with the symbols, so neither table has to fit in one process.
    """
    sec = table(spark, base, "securities").select("symbol").distinct()
    keys = sec.select("symbol", F.lower("symbol").alias("key")).where("key <> ''")
    lengths = [r.n for r in keys.select(F.length("key").alias("n")).distinct().collect()]
    text = F.explode(F.array(F.lower("title"), F.lower("description"))).alias("text")
    news = table(spark, base, "news_articles").select("article_id", text)

    def substrings(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length("text") - (n - 1))
        return F.when(F.length("text") >= n, F.transform(starts, lambda i: F.substring("text", i, F.lit(n))))

    parts = [substrings(n) for n in lengths]
    pieces = F.array_distinct(F.flatten(F.array_compact(F.array(F.array().cast("array<string>"), *parts))))
    news_m = (news.select("article_id", F.explode(pieces).alias("key")).join(keys, "key")
              .select("symbol", F.col("article_id").cast("string").alias("item_id"), F.lit("news").alias("source_kind")))
    posts = table(spark, base, "social_posts").select("post_id", F.explode("symbols").alias("s"))
    posts = posts.select(F.upper(F.regexp_replace(F.trim("s"), r"^\$", "")).alias("symbol"),
                         F.col("post_id").alias("item_id")).join(sec, "symbol", "left_semi")
    df = news_m.unionByName(posts.withColumn("source_kind", F.lit("post"))).distinct()
    return out(df, "symbol string, source_kind string, item_id string")


def chunk_documents(spark: SparkSession, base: str) -> DataFrame:
    docs = table(spark, base, "news_articles").select("article_id", "content", "source_name")
    return out(tx.chunks(docs, "content"),
               "article_id bigint, chunk_id int, start_char int, end_char int, text string")


def _matches(spark: SparkSession, base: str, threshold: float, k: int) -> tuple[DataFrame, DataFrame]:
    """The best chunks of each different prompt, by `prompt_id`, and the prompt of each response."""
    ch = tx.chunks(table(spark, base, "news_articles").select("article_id", "content"), "content")
    words = ch.select("article_id", "chunk_id", F.array_join(tx.tokens(F.col("text")), "\n").alias("_words"))
    # A repeated prompt is searched once, under the smallest id that has it.
    asked = table(spark, base, "llm_responses").select("response_id", "prompt_text")
    prompts = asked.groupBy("prompt_text").agg(F.min("response_id").alias("prompt_id"))
    top = tx.most_similar(tx.terms(prompts, ["prompt_id"], F.col("prompt_text")), words, ["prompt_id"], ["article_id", "chunk_id"], threshold, k)
    return top, asked.join(prompts, "prompt_text").select("prompt_id", "response_id")


def _retrieve(spark: SparkSession, base: str, threshold: float, k: int) -> DataFrame:
    top, asked = _matches(spark, base, threshold, k)
    return top.join(asked, "prompt_id").drop("prompt_id")


def similarity_top_k(spark: SparkSession, base: str, threshold: float = 0.5, k: int = 5) -> DataFrame:
    return out(_retrieve(spark, base, threshold, k),
               "response_id bigint, rank int, article_id bigint, chunk_id int, score double")


def similarity_top_k_sparse(spark: SparkSession, base: str) -> DataFrame:
    """The five most similar chunks per query at a threshold of 0.3, where many chunks match."""
    return similarity_top_k(spark, base, threshold=0.3)


def retrieval_context(spark: SparkSession, base: str, threshold: float = 0.3, k: int = 3) -> DataFrame:
    """A numbered context block per response from the best chunks for its prompt.

    Matches are written before their texts are looked up: a short table of ids then goes to the
    articles, whose texts stay where they are. Each different prompt's block is built once.
    """
    top, asked = _matches(spark, base, threshold, k)
    path = scratch_path(spark, "matches")
    top.select("prompt_id", "rank", "article_id", "chunk_id").write.parquet(path)
    top = spark.read.parquet(path)
    news = table(spark, base, "news_articles")
    src = (news.select("article_id", "source_name").join(top.select("article_id"), "article_id", "left_semi").groupBy("article_id")
           .agg(F.first(F.coalesce("source_name", F.lit("Unknown"))).alias("source")))
    ch = tx.chunks(news.select("article_id", "content"), "content").select("article_id", "chunk_id", F.substring("text", 1, 300).alias("text"))
    found = ch.join(top, ["article_id", "chunk_id"]).join(src, "article_id", "left")
    # An id that is logged with several prompts gets the matches of all of them.
    asked = asked.groupBy("response_id").agg(F.sort_array(F.collect_list("prompt_id")).alias("prompts"))
    line = F.concat(F.col("rank").cast("string"), F.lit(". "), F.col("text"))
    blocks = asked.select("prompts").distinct().withColumn("prompt_id", F.explode("prompts")).join(found, "prompt_id").groupBy("prompts").agg(
        F.count("*").cast("int").alias("n_contexts"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))).alias("_l"))
    df = asked.join(blocks, "prompts").withColumn("context", F.array_join(F.transform("_l", lambda x: x["line"]), "\n"))
    return out(df, "response_id bigint, n_contexts int, sources array<string>, context string")


def lexicon_classifier(texts: pd.Series) -> pd.DataFrame:
    """Default sentiment classifier: weighted finance terms, label by the sign of the score.

    Returns columns label ('positive', 'negative', 'neutral') and confidence in [0, 1].
    """
    low = texts.fillna("").str.lower()
    score = np.zeros(len(low))
    for term, weight in tx.WEIGHTED_TERMS.items():
        score += low.str.contains(term, regex=False).to_numpy() * weight
    conf = np.tanh(np.abs(score) / 3.0)
    label = np.where(score > 0, "positive", np.where(score < 0, "negative", "neutral"))
    return pd.DataFrame({"label": label, "confidence": conf})


def sentiment_model_scoring(spark: SparkSession, base: str,
                            classifier: Callable[[pd.Series], pd.DataFrame] = lexicon_classifier,
                            first_n: int | None = None) -> DataFrame:
    """Score distinct texts once with ``classifier`` and average signed confidences per symbol.

    A positive label counts +confidence, negative -confidence, neutral 0; the mean per
    symbol is labelled bullish above 0.1 and bearish below -0.1. Texts are de-duplicated
    by content before scoring, so the classifier runs once per distinct text. With
    ``first_n`` only the earliest ``first_n`` texts of each symbol count.
    """
    news = _news(spark, base).select(F.explode("symbols").alias("symbol"), F.col("title").alias("text"), F.col("published_at").alias("at"))
    posts = _posts(spark, base).select(F.explode("symbols").alias("symbol"), F.col("content").alias("text"), F.col("created_at").alias("at"))
    uses = news.unionByName(posts).where(F.col("text").isNotNull())
    if first_n is not None:
        order = Window.partitionBy("symbol").orderBy(F.col("at").asc_nulls_last(), "text")
        uses = uses.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= first_n)
    distinct = uses.select("text").distinct()

    def score(batches):
        for pdf in batches:
            res = classifier(pdf["text"])
            sign = np.where(res["label"] == "positive", 1.0, np.where(res["label"] == "negative", -1.0, 0.0))
            yield pd.DataFrame({"text": pdf["text"], "signed": sign * res["confidence"].to_numpy(dtype=float)})

    scored = distinct.mapInPandas(score, "text string, signed double")
    j = uses.join(scored, "text")
    df = j.groupBy("symbol").agg(F.count("*").alias("n_texts"), F.avg("signed").alias("sentiment"))
    df = df.withColumn("label", F.when(F.col("sentiment") > 0.1, "bullish")
                       .when(F.col("sentiment") < -0.1, "bearish").otherwise("neutral"))
    return out(df, "symbol string, n_texts bigint, sentiment double, label string")


def hashing_encoder(texts: pd.Series, dim: int = 384) -> list:
    """Default encoder: L2-normalised hashed term counts (a stand-in for a neural encoder)."""
    import re
    import zlib
    out_vecs = []
    for t in texts.fillna(""):
        v = np.zeros(dim, dtype=np.float32)
        for tok in re.findall(r"[^\W_]+", t.lower()):
            v[zlib.crc32(tok.encode("utf-8")) % dim] += 1.0
        n = float(np.linalg.norm(v))
        out_vecs.append((v / n if n > 0 else v).tolist())
    return out_vecs


def document_index(spark: SparkSession, base: str, as_of: str = "2024-01-01 00:00:00",
                   encoder: Callable[[pd.Series], list] = hashing_encoder, ttl_days: int = 7,
                   root: str | None = None) -> DataFrame:
    """Chunk index of news bodies: stable ids, encoder embeddings, expiry, per-document counts.

    A document's id is the MD5 of its url (or article id when the url is missing), a
    chunk's id the MD5 of document id and chunk number, so re-indexing is idempotent.
    Chunks expire ``ttl_days`` after the document was fetched. The index is written as
    a new snapshot; :func:`delete_documents` and :func:`fetch_document` work on it.
    """
    docs = ig.flatten_news(table(spark, base, "news_articles")).select(
        "article_id", "url", "source_name", "fetched_at",
        F.col("article_id").alias("_a"))
    body = table(spark, base, "news_articles").select(F.col("article_id").alias("_a"), "content")
    docs = docs.join(body, "_a").drop("_a")
    docs = docs.withColumn("document_id", F.md5(F.coalesce("url", F.col("article_id").cast("string"))))
    ch = tx.chunks(docs, "content").drop("content")
    ch = ch.withColumn("chunk_key", F.md5(F.concat_ws(":", "document_id", F.col("chunk_id").cast("string"))))

    def embed(batches):
        for pdf in batches:
            pdf = pdf.copy()
            pdf["embedding"] = encoder(pdf["text"])
            yield pdf

    schema = T.StructType(ch.schema.fields + [T.StructField("embedding", T.ArrayType(T.FloatType()))])
    idx = ch.mapInPandas(embed, schema)
    end = ts(as_of)
    idx = idx.withColumns({"expires_at": F.col("fetched_at") + F.make_interval(days=F.lit(ttl_days))})
    idx = idx.withColumn("active", F.col("expires_at") > end)
    path = store.write_snapshot(idx, root or store.job_root(spark, "document_index"), "chunk_index")
    stored = spark.read.parquet(path)
    per_doc = stored.groupBy("document_id", "article_id").agg(
        F.count("*").alias("n_chunks"), F.count_if("active").alias("n_active"),
        F.max("expires_at").alias("expires_at"), F.size(F.first("embedding")).alias("dim"))
    return out(per_doc, "document_id string, article_id bigint, n_chunks bigint, n_active bigint, "
                        "expires_at timestamp, dim int")


def fetch_document(index: DataFrame, document_id: str) -> DataFrame:
    return index.where(F.col("document_id") == document_id).orderBy("chunk_id")


def delete_documents(index: DataFrame, document_ids: DataFrame) -> DataFrame:
    """The index without the given documents (write it as a new snapshot)."""
    return index.join(document_ids.select("document_id"), "document_id", "left_anti")


def market_context(spark: SparkSession, base: str) -> DataFrame:
    from ..operators import indicators as ind
    from ..operators.joins import asof_join
    from .common import bars
    b = ind.rsi(ind.sma(bars(spark, base), (20,)), (14,))
    vals = b.select("symbol", F.to_timestamp("bar_date").alias("bar_ts"), "bar_date", "close",
                    "volume", "rsi_14", "sma_20")
    req = table(spark, base, "llm_responses").select(
        "response_id", "symbol", F.to_timestamp(F.to_date("created_at")).alias("req_ts"))
    j = asof_join(req, vals, ["symbol"], "req_ts", "bar_ts",
                  ["bar_date", "close", "volume", "rsi_14", "sma_20"])
    sec = table(spark, base, "securities").select(
        "symbol", F.trim("company_name").alias("company_name"), "sector", "market_cap")
    j = j.join(sec, "symbol", "left")
    return out(j, "response_id bigint, symbol string, company_name string, sector string, "
                  "market_cap double, bar_date date, close double, volume bigint, rsi_14 double, "
                  "sma_20 double")


# Reference SQL (DuckDB) for text queries, used by the tests.
CHUNK_DOCUMENTS_SQL = """
WITH d AS (SELECT article_id, content, length(content) AS n FROM news_articles WHERE content IS NOT NULL),
c AS (SELECT article_id, content, n, unnest(range(0, n, 462)) AS s FROM d)
SELECT article_id, (s // 462)::int, s::int, least(s + 512, n)::int, substring(content, s + 1, 512)
FROM c WHERE least(s + 512, n) - s >= 50
"""


def _cosine_sql(threshold: float, k: int) -> str:
    """Brute-force reference: every query against every chunk."""
    return f"""
WITH d AS (SELECT article_id, content, length(content) AS n FROM news_articles WHERE content IS NOT NULL),
c0 AS (SELECT article_id, content, n, unnest(range(0, n, 462)) AS s FROM d),
c AS (SELECT article_id, (s // 462)::int AS chunk_id, substring(content, s + 1, 512) AS text
      FROM c0 WHERE least(s + 512, n) - s >= 50),
ct AS (SELECT article_id, chunk_id, t AS term, count(*)::double AS tf FROM
        (SELECT article_id, chunk_id, unnest(list_transform(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x))) AS t FROM c) GROUP BY ALL),
qt AS (SELECT response_id, t AS term, count(*)::double AS tf FROM
        (SELECT response_id, unnest(list_transform(regexp_extract_all(prompt_text, '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x))) AS t FROM llm_responses) GROUP BY ALL),
cn AS (SELECT article_id, chunk_id, sum(tf * tf) AS n FROM ct GROUP BY ALL),
qn AS (SELECT response_id, sum(tf * tf) AS n FROM qt GROUP BY ALL),
dots AS (SELECT response_id, article_id, chunk_id, sum(qt.tf * ct.tf) AS dot FROM qt JOIN ct USING (term) GROUP BY ALL),
s AS (SELECT response_id, article_id, chunk_id, dot / sqrt(qn.n * cn.n) AS score, dot * dot / cn.n AS nearness,
        10000 * dot * dot >= {round(100 * threshold) ** 2} * qn.n * cn.n AS near
      FROM dots JOIN qn USING (response_id) JOIN cn USING (article_id, chunk_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY nearness DESC, article_id, chunk_id) AS rank
      FROM s WHERE near)
SELECT response_id, rank::int AS rank, article_id, chunk_id, score FROM r WHERE rank <= {k}
"""


SIMILARITY_TOP_K_SQL = _cosine_sql(0.5, 5)
SIMILARITY_TOP_K_SPARSE_SQL = _cosine_sql(0.3, 5)
SIMILARITY_TOP_3_AT_03_SQL = _cosine_sql(0.3, 3)

KEYWORD_SENTIMENT_SQL = f"""
WITH {_NEWS_CTE},
e AS (SELECT unnest(symbols) AS symbol, published_at, lower(title) AS lt FROM news WHERE published_at IS NOT NULL),
s AS (SELECT symbol, CAST(published_at AS DATE) AS day,
        ({' + '.join(f"(lt LIKE '%{t}%')::int" for t in tx.POSITIVE_TERMS)})
        - ({' + '.join(f"(lt LIKE '%{t}%')::int" for t in tx.NEGATIVE_TERMS)}) AS sc FROM e)
SELECT symbol, day, count(*), least(greatest(avg(sc), -1), 1) FROM s GROUP BY symbol, day
"""

NEWS_HEADLINES_PER_SYMBOL_SQL = r"""
WITH n AS (SELECT article_id, title,
        CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
             THEN published_at::TIMESTAMPTZ END AS pub,
        regexp_replace(title, '^[\s\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}\x{1c}-\x{1f}]+|[\s\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS t,
        unnest(symbols) AS s FROM news_articles),
e AS (SELECT *, upper(regexp_replace(trim(s), '^\$', '')) AS symbol, lower(t) AS tk FROM n
      WHERE pub IS NOT NULL AND t <> ''),
d AS (SELECT *, row_number() OVER (PARTITION BY symbol, tk ORDER BY pub DESC, article_id) AS r1 FROM e
      WHERE symbol IS NOT NULL AND symbol <> ''),
k AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY pub DESC, article_id) AS rank FROM d WHERE r1 = 1)
SELECT symbol, rank::int, article_id, title, pub FROM k WHERE rank <= 20
"""

MENTION_MATCHING_SQL = r"""
SELECT DISTINCT s.symbol, 'news', n.article_id::varchar FROM securities s, news_articles n
WHERE contains(lower(n.title), lower(s.symbol)) OR contains(lower(coalesce(n.description, '')), lower(s.symbol))
UNION
SELECT DISTINCT e.symbol, 'post', e.post_id FROM (
  SELECT post_id, upper(regexp_replace(trim(unnest(symbols)), '^\$', '')) AS symbol FROM social_posts) e
  JOIN securities s USING (symbol)
"""

MARKET_CONTEXT_SQL = f"""
WITH {BARS_SQL},
d AS (SELECT *, coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY bar_date), 0) AS delta FROM bars),
ind AS (SELECT symbol, bar_date, close, volume,
          CASE WHEN i >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS 19 PRECEDING) END AS sma_20,
          avg(greatest(delta, 0)) OVER (PARTITION BY symbol ORDER BY bar_date ROWS 13 PRECEDING) AS g,
          avg(greatest(-delta, 0)) OVER (PARTITION BY symbol ORDER BY bar_date ROWS 13 PRECEDING) AS l, i FROM d),
r AS (SELECT q.response_id, q.symbol, arg_max(b, b.bar_date) AS b FROM llm_responses q
      LEFT JOIN ind b ON b.symbol = q.symbol AND b.bar_date <= CAST(q.created_at AS DATE)
      GROUP BY q.response_id, q.symbol)
SELECT r.response_id, r.symbol, trim(s.company_name), s.sector, s.market_cap, (r.b).bar_date, (r.b).close, (r.b).volume,
  CASE WHEN (r.b).i < 14 THEN NULL WHEN (r.b).l = 0 AND (r.b).g > 0 THEN 100.0 WHEN (r.b).l > 0 THEN 100 - 100 / (1 + (r.b).g / (r.b).l) END,
  (r.b).sma_20
FROM r LEFT JOIN securities s USING (symbol)
"""

_SCORE = (lambda col: "(" + " + ".join(f"(lower({col}) LIKE '%{t}%')::int" for t in tx.POSITIVE_TERMS) + ") - ("
          + " + ".join(f"(lower({col}) LIKE '%{t}%')::int" for t in tx.NEGATIVE_TERMS) + ")")

SENTIMENT_STATS_SQL = f"""
WITH {_NEWS_CTE},
p AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) AS r FROM social_posts),
posts AS (SELECT substring(title || ' ' || coalesce(selftext, ''), 1, 500) AS content, to_timestamp(created_utc) AS created_at,
            list_sort(list_distinct(list_filter(list_transform(symbols, lambda s: upper(regexp_replace(trim(s), '^\\$', ''))),
                                                lambda s: s IS NOT NULL AND s <> ''))) AS symbols FROM p WHERE r = 1),
sc AS (SELECT unnest(symbols) AS symbol, CAST(published_at AS DATE) AS day, ({_SCORE('title')})::double AS s, 'news' AS channel
       FROM news WHERE published_at IS NOT NULL
       UNION ALL
       SELECT unnest(symbols), CAST(created_at AS DATE), ({_SCORE('content')})::double, 'social' FROM posts),
allc AS (SELECT * FROM sc UNION ALL SELECT symbol, day, s, 'all' FROM sc),
a AS (SELECT symbol, day, channel, count(*) AS n, avg(s) AS mean, stddev_pop(s) AS sd, min(s) AS mn, max(s) AS mx,
        quantile_cont(s, 0.5) AS med, skewness(s) AS sk,
        avg((s > 0.1)::int::double) AS sp, avg((s < -0.1)::int::double) AS sn,
        avg((s >= -0.1 AND s <= 0.1)::int::double) AS sz, avg((abs(s) > 0.7)::int::double) AS se FROM allc GROUP BY ALL)
SELECT symbol, day, channel, n, mean, sd, mn, mx, med,
  CASE WHEN n < 3 OR sd = 0 THEN 0 ELSE coalesce(sk * pow((n - 2.0) / sqrt(n * (n - 1.0)), 1), 0) END,
  sp, sn, sz, se,
  abs(max(mean) FILTER (WHERE channel = 'news') OVER (PARTITION BY symbol, day)
      - max(mean) FILTER (WHERE channel = 'social') OVER (PARTITION BY symbol, day))
FROM a
"""

NEWS_SENTIMENT_7D_SQL = f"""
WITH {_NEWS_CTE},
e AS (SELECT unnest(symbols) AS symbol, article_id, published_at,
        least(greatest(({_SCORE("substring(title || '. ' || coalesce(content, ''), 1, 500)")})::double, -1), 1) AS s
      FROM news WHERE published_at > TIMESTAMPTZ '2024-01-01 00:00:00+00' - INTERVAL 7 DAY
        AND published_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
k AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY published_at DESC, article_id DESC) AS r FROM e)
SELECT symbol, count(*), avg(s), stddev_pop(s), avg((s > 0.1)::int::double), avg((s < -0.1)::int::double),
  arg_min(s, r) FROM k WHERE r <= 50 GROUP BY symbol
"""

_WS = r"\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}"
CLEAN_TEXT_SQL = rf"""
WITH raw AS (SELECT 'news' AS kind, article_id::varchar AS id, fetched_at, title || ' ' || coalesce(description, '') AS raw FROM news_articles
             UNION ALL
             SELECT 'post', post_id, fetched_at, title || ' ' || coalesce(selftext, '') FROM social_posts),
c AS (SELECT *, regexp_replace(raw, 'https?://[^{_WS}]+|www\.[^{_WS}]+', '', 'g') AS a FROM raw),
d AS (SELECT *, regexp_replace(a, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}', '', 'g') AS b FROM c),
e AS (SELECT *, regexp_replace(b, '\$[A-Za-z]{{1,5}}', '', 'g') AS c2 FROM d),
f AS (SELECT *, regexp_replace(c2, '[{_WS}]+', ' ', 'g') AS c3 FROM e)
SELECT kind, id, fetched_at, trim(substring(c3, 1, 512), ' ') FROM f
"""

RETRIEVAL_CONTEXT_SQL = f"""
WITH top AS ({_cosine_sql(0.3, 3)}),
d AS (SELECT article_id, content, length(content) AS n FROM news_articles WHERE content IS NOT NULL),
c0 AS (SELECT article_id, content, n, unnest(range(0, n, 462)) AS s FROM d),
ch AS (SELECT article_id, (s // 462)::int AS chunk_id, substring(content, s + 1, 512) AS text FROM c0),
src AS (SELECT article_id, any_value(coalesce(source_name, 'Unknown')) AS source FROM news_articles GROUP BY 1),
j AS (SELECT top.*, ch.text, src.source FROM top JOIN ch USING (article_id, chunk_id) LEFT JOIN src USING (article_id))
SELECT response_id, count(*)::int, list_sort(list(DISTINCT source)),
  string_agg(rank::varchar || '. ' || substring(text, 1, 300), chr(10) ORDER BY rank)
FROM j GROUP BY response_id
"""
