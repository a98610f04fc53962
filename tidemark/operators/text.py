"""Text cleaning, lexicon sentiment, chunking and term-vector retrieval."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

# Unicode white space as Python's str.isspace sees it: Java's \s, the Z categories,
# the next-line control and the four separator controls.
WS = r"\s\p{Z}\x{85}\x{1C}-\x{1F}"
URL = rf"https?://[^{WS}]+|www\.[^{WS}]+"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
CASHTAG = r"\$[A-Za-z]{1,5}"

# Sentiment lexicon (substring matches on lower-cased text, each term counted once).
POSITIVE_TERMS = ["good", "great", "excellent", "positive", "up", "rise", "gain", "strong", "beat", "surge"]
NEGATIVE_TERMS = ["bad", "terrible", "negative", "down", "fall", "drop", "weak", "miss", "decline", "crash"]

# Headline phrases by how strongly they move a price; the same strength counts down for bad news.
GOOD_NEWS = {3: ["record profit", "all-time high", "soar", "skyrocket"],
             2: ["rall", "jump", "tops estimates", "raises guidance", "outperform"],
             1: ["climb", "recover", "expand", "approval", "dividend"]}
BAD_NEWS = {3: ["bankrupt", "fraud", "plunge", "collapse"],
            2: ["lawsuit", "recall", "cuts guidance", "layoff", "tumble"],
            1: ["slip", "delay", "probe", "slump", "warn"]}
WEIGHTED_TERMS = {term: sign * float(strength) for sign, news in ((1, GOOD_NEWS), (-1, BAD_NEWS))
                  for strength, terms in news.items() for term in terms}


def clean(text: Column, max_chars: int = 512) -> Column:
    """Drop URLs, e-mail addresses and cashtags (in that order), collapse white space, cut, trim."""
    t = F.regexp_replace(text, URL, "")
    t = F.regexp_replace(t, EMAIL, "")
    t = F.regexp_replace(t, CASHTAG, "")
    t = F.regexp_replace(t, rf"[{WS}]+", " ")
    return F.trim(F.substring(t, 1, max_chars))


def keyword_score(text: Column, positive=POSITIVE_TERMS, negative=NEGATIVE_TERMS) -> Column:
    """Distinct positive terms present minus distinct negative terms present (substring test)."""
    low = F.lower(text)
    hits = [F.when(low.contains(t), 1).otherwise(0) for t in positive]
    miss = [F.when(low.contains(t), 1).otherwise(0) for t in negative]
    return (sum(hits[1:], hits[0]) - sum(miss[1:], miss[0])).cast("double")


def weighted_score(text: Column, terms: dict[str, float] = WEIGHTED_TERMS) -> Column:
    low = F.lower(text)
    parts = [F.when(low.contains(t), F.lit(w)).otherwise(F.lit(0.0)) for t, w in terms.items()]
    return sum(parts[1:], parts[0])


def clip1(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0))


def chunks(docs: DataFrame, text_col: str, size: int = 512, overlap: int = 50,
           min_chars: int = 50) -> DataFrame:
    """Overlapping character chunks: chunk k covers [k*(size-overlap), +size), short ones dropped."""
    stride = size - overlap
    n = F.length(text_col)
    df = docs.where(F.col(text_col).isNotNull() & (n > 0)).withColumn(
        "chunk_id", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / stride).cast("int"))))
    start = F.col("chunk_id") * stride
    df = df.withColumns({"start_char": start.cast("int"),
                         "end_char": F.least(start + size, n).cast("int")})
    df = df.withColumn("text", F.substring(F.col(text_col), F.col("start_char") + 1, size))
    return df.where(F.col("end_char") - F.col("start_char") >= min_chars)


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits, each lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), F.lower)


def terms(df: DataFrame, id_cols: list[str], text: Column) -> DataFrame:
    """Term counts per text."""
    toks = df.select(*id_cols, F.explode(tokens(text)).alias("term"))
    return toks.groupBy(*id_cols, "term").agg(F.count("*").cast("double").alias("tf"))


SHARD_ROWS = 64_000  # documents that a task compares at once, at most
LEAST_ROWS = 8000  # fewer are not worth a task of their own
CELLS = 2_000_000  # cells of the largest matrix in that comparison


def _counts(words: pa.Array, of: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How often each text holds each term of `of`, as rows, terms and counts; and the texts' squared norms over all their terms."""
    lists = pc.split_pattern(words, "\n")
    coded = pc.list_flatten(lists).dictionary_encode()
    size = len(coded.dictionary)
    key, count = np.unique(pc.list_parent_indices(lists).to_numpy().astype(np.int64) * size + coded.indices.to_numpy(), return_counts=True)
    row, term = key // size, pc.fill_null(pc.index_in(coded.dictionary, of), -1).to_numpy()[key % size]
    held = term >= 0
    return row[held], term[held], count[held], np.bincount(row, count.astype(float) ** 2, len(words))


def _match(did: list[str], threshold: float, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each query's best `k` matches among a shard's documents."""
    least = Fraction(repr(threshold))
    over, under = float(least.denominator**2), float(least.numerator**2)

    def match(docs: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["_query", *did, "_dot", "_dn"]
        if not len(docs) or not len(queries):
            return pa.table([pa.array([], t) for t in (pa.string(), *(docs.schema.field(c).type for c in did), pa.float64(), pa.float64())], names=names)
        docs = docs.group_by(did).aggregate([("_words", "list")]).sort_by([(c, "ascending") for c in did])  # equal scores keep this order
        texts = pc.binary_join(docs["_words_list"].combine_chunks(), "\n")
        asked, norms = queries["_words"].combine_chunks(), queries["_qn"].to_numpy()
        shared = pc.unique(pc.list_flatten(pc.split_pattern(asked, "\n")))
        (row, term, count, dn), (q_row, q_term, q_count, _) = (_counts(x, shared) for x in (texts, asked))
        found, width = [], max(1, CELLS // max(len(shared), 1))
        for a in range(0, len(docs), width):
            b = min(a + width, len(docs))
            part = slice(*np.searchsorted(row, [a, b]))
            held = np.zeros((len(shared), b - a), np.float32)
            held[term[part], row[part] - a] = count[part]
            height = max(1, min(width, CELLS // (b - a)))
            for c in range(0, len(asked), height):
                d = min(c + height, len(asked))
                part = slice(*np.searchsorted(q_row, [c, d]))
                wanted = np.zeros((d - c, len(shared)), np.float32)
                wanted[q_row[part] - c, q_term[part]] = q_count[part]
                dot = (wanted @ held).astype(float)
                square = dot * dot
                # Products of whole numbers decide the threshold and the ties, not rounded scores.
                near = np.where((dot > 0) & (square * over >= norms[c:d, None] * dn[a:b] * under), square / dn[a:b], -1)
                cut = np.partition(near, -k, axis=1)[:, -k] if k < b - a else np.zeros(d - c)
                q, at = np.nonzero(near >= np.maximum(cut, 0)[:, None])
                found.append(np.column_stack([q + c, at + a, near[q, at], dot[q, at]]))
        found = np.concatenate(found)
        found = found[np.lexsort([found[:, 1], -found[:, 2], found[:, 0]])]
        query = found[:, 0].astype(int)
        best = np.arange(len(found)) - np.searchsorted(query, query) < k
        query, at, dot = query[best], found[best, 1].astype(int), found[best, 3]
        return pa.table([queries["_query"].take(pa.array(query)), *(docs[c].take(pa.array(at)) for c in did), pa.array(dot), pa.array(dn[at])], names=names)
    return match


def shard_count(rows: int, cores: int, shard_rows: int = SHARD_ROWS) -> int:
    """Shards for `rows` documents. Each gets a copy of the queries and returns matches for them, so there are no more than keep the cores busy."""
    return max(1, -(-rows // shard_rows), min(-(-rows // LEAST_ROWS), cores))


def most_similar(queries: DataFrame, docs: DataFrame, qid: list[str], did: list[str], threshold: float, k: int,
                 shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Exact top-k cosine matches of term-count vectors at or above ``threshold``.

    ``queries`` are term counts (``term``, ``tf``), ``docs`` have their words in one string
    (``_words``), split by line breaks. Words that no document holds only lengthen a query, so
    queries that differ in nothing else are compared once. Documents are dealt into shards, and
    each shard keeps its best ``k`` per query: pairs are never written.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.where(F.col("_words") != "")
    shards = shard_count(docs.count(), docs.sparkSession.sparkContext.defaultParallelism, shard_rows)
    known = docs.select(F.explode(F.split("_words", "\n")).alias("term")).distinct().withColumn("_known", F.lit(True))
    words = F.flatten(F.collect_list(F.when(F.col("_known"), F.array_repeat("term", F.col("tf").cast("int")))))
    vectors = (queries.join(known, "term", "left").groupBy(*qid)
               .agg(F.sum(F.col("tf") * F.col("tf")).cast("double").alias("_qn"), F.array_join(F.sort_array(words), "\n").alias("_words"))
               .where(F.col("_words") != "").withColumn("_query", F.sha2(F.concat_ws("\n", "_qn", "_words"), 256)).checkpoint())
    asked = (vectors.select("_query", "_words", "_qn").distinct()
             .withColumn("_shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    types = dict(docs.dtypes)
    schema = f"_query string, {', '.join(f'`{c}` {types[c]}' for c in did)}, _dot double, _dn double"
    near = (docs.select(*did, "_words", F.pmod(F.xxhash64(*did), F.lit(shards)).cast("int").alias("_shard")).groupBy("_shard").cogroup(asked.groupBy("_shard"))
            .applyInArrow(_match(did, threshold, k), schema))
    rw = Window.partitionBy("_query").orderBy((F.col("_dot") * F.col("_dot") / F.col("_dn")).desc(), *[F.col(c) for c in did])
    top = near.withColumn("rank", F.row_number().over(rw)).where(F.col("rank") <= k)
    return (vectors.select(*qid, "_query", "_qn").join(top, "_query")
            .select(*qid, "rank", *did, (F.col("_dot") / F.sqrt(F.col("_qn") * F.col("_dn"))).alias("score")))


def cosine_top_k(queries: DataFrame, docs: DataFrame, qid: list[str], did: list[str],
                 threshold: float, k: int) -> DataFrame:
    """``most_similar`` for documents given as term counts, like the queries."""
    words = F.array_join(F.flatten(F.collect_list(F.array_repeat("term", F.col("tf").cast("int")))), "\n")
    return most_similar(queries, docs.groupBy(*did).agg(words.alias("_words")), qid, did, threshold, k)
