"""Ranked lexical search: the best documents for each query, exactly, without scoring every pair.

What each term adds to a document's score, its impact, is folded into a short sketch: the largest impact
among the terms that share a coordinate. Looked up for many queries at once, sketches
give upper bounds of the scores. Documents are then scored exactly in the order of their
bounds, until no bound reaches the worst score that still counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .words import hash_words, slices

COORDINATES = 1024
BATCH_TERMS = 20_000  # about as many query terms are searched for in one pass over the documents
BLOCK_CELLS = 1 << 21  # impacts of one block of documents, as documents times query terms

# A term is a run of letters, digits and characters outside ASCII; only A-Z are lower-cased.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and the offset of each text's first term (one more at the end)."""
    return hash_words([t.translate(_PLAIN) for t in texts])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column(1)):
            hashes, offsets = hash_terms(texts)
            items = np.repeat(np.arange(len(texts)), np.diff(offsets))
            yield pa.record_batch([batch.column(0).slice(at, len(texts)).take(pa.array(items)), pa.array(hashes.view(np.int64))], names=["query", "term"])


def _count_terms(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every document's length in terms, and how often it holds which of the sorted `terms`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(1)):
                hashes, offsets = hash_terms(texts)
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                hit = terms[place] == hashes
                text = np.repeat(np.arange(len(texts)), np.diff(offsets))
                pairs, times = np.unique(text[hit] * len(terms) + place[hit], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(terms)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(cuts, pa.array(v.astype(np.int32))) for v in (pairs % len(terms), times)]
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(np.diff(offsets)), *lists], names=["id", "n", "terms", "times"])
    return count


def _holders(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        at = np.flatnonzero(held)
        yield pa.record_batch([pa.array(at), pa.array(held[at])], names=["term", "documents"])
    return holders


class _Best:
    """The best documents so far of one query, best first."""

    def __init__(self, k: int):
        self.k, self.scores, self.order = k, np.zeros(0, np.int64), []

    def least(self) -> int:
        """The score that another document has to reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: list) -> None:
        both = [*zip((-self.scores).tolist(), self.order), *((-s, (i is None, i or 0)) for s, i in zip(scores.tolist(), ids) if s > 0)]
        both.sort()
        self.scores, self.order = np.array([-s for s, _ in both[: self.k]], np.int64), [o for _, o in both[: self.k]]


def _rank(queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, length: int, k: int,
          coordinates: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best `k` documents of a partition for each query, given as terms and how often it names them."""
    size = len(weights)
    where = np.random.default_rng(7).permutation(size) % coordinates
    lookup = np.zeros((coordinates, len(queries)), np.float32)
    for q, (terms, times) in enumerate(queries):
        np.add.at(lookup, (where[terms], q), times)
    rows = max(8, BLOCK_CELLS // max(1, size))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids, n = part.column(0), part.column(1).to_numpy()
                held = part.column(2).flatten().to_numpy()
                times = part.column(3).flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                share = 25 + 75 * n * documents // max(1, length)
                impacts = np.zeros((part.num_rows, size), np.int64)
                impacts[row, held] = weights[held] * (1_000_000_000 * times // (1000 * times + 8 * share[row]))
                sketch = np.zeros((part.num_rows, coordinates), np.float32)
                np.maximum.at(sketch, (row, where[held]), impacts[row, held].astype(np.float32))
                bounds = sketch @ lookup * np.float32(1.0001) + 1  # above the sum in spite of rounding
                for q in np.flatnonzero(bounds.max(0) >= [b.least() for b in best]):
                    order = np.flatnonzero(bounds[:, q] >= max(best[q].least(), 2))
                    order = order[np.argsort(-bounds[order, q])]
                    terms, often = queries[q]
                    while len(order):
                        now, order = order[: 2 * k], order[2 * k :]
                        scores = impacts[np.ix_(now, terms)] @ often
                        good = scores >= best[q].least()
                        if good.any():
                            best[q].add(scores[good], ids.take(pa.array(now[good])).to_pylist())
                        order = order[bounds[order, q] >= best[q].least()]
        found = [(q, int(s), None if none else i) for q, b in enumerate(best) for s, (none, i) in zip(b.scores, b.order)]
        query, score, id = zip(*found) if found else ((),) * 3
        yield pa.record_batch([pa.array(query, pa.int64()), pa.array(score, pa.int64()), pa.array(id, pa.int64())], names=["query", "score", "id"])
    return rank


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text",
           coordinates: int = COORDINATES, batch_terms: int = BATCH_TERMS) -> DataFrame:
    """The `k` highest-scoring documents of each query: `query_id`, `rank` from 1, `id`, `score`.

    The score is a BM25 in whole numbers. A rare term weighs more, `floor(1000 * ln((2N + 2) / (2df + 1)))`, and
    more occurrences add less and less, in long documents less than in short ones. A term that the query
    repeats counts again. Only scores above 0 count; ties go to the smaller id, rows without an id last.

    Queries with the same id and text are answered once. Those without terms, null texts
    among them, have no results, nor does an empty table of documents. Rows of `docs` are ranked one by one, repeated ones too.
    Large sets of queries are searched for in batches, each in one pass over the documents.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id).alias("item"), F.col(query_text).cast("string").alias("text")).distinct()
    asked = asked.withColumn("query", F.monotonically_increasing_id()).checkpoint()
    path = scratch_path(spark, "query-terms")
    (asked.select("query", "text").mapInArrow(_query_terms, "query long, term long").groupBy("query", "term").agg(F.count("*").alias("times"))
     .write.parquet(path))
    wanted = spark.read.parquet(path)
    batches = -(-wanted.count() // batch_terms)
    body = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    found = spark.createDataFrame([], "query long, score long, id long")
    for b in range(batches):
        mine = wanted.where(F.pmod(F.xxhash64("query"), F.lit(batches)) == b).toPandas().sort_values("query")  # about `batch_terms` rows
        if mine.empty:
            continue
        terms, place = np.unique(mine["term"].to_numpy().view(np.uint64), return_inverse=True)
        names, starts = np.unique(mine["query"].to_numpy(), return_index=True)
        sets = list(zip(np.split(place, starts[1:]), np.split(mine["times"].to_numpy(), starts[1:])))
        path = scratch_path(spark, "term-counts")
        (body.mapInArrow(_count_terms(terms), "id long, n long, terms array<int>, times array<int>").write.parquet(path))
        counted = spark.read.parquet(path)
        documents, length = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = np.zeros(len(terms), np.int64)
        for r in (counted.select("terms").mapInArrow(_holders(len(terms)), "term long, documents long")
                  .groupBy("term").agg(F.sum("documents").alias("documents")).collect()):  # at most one row per query term
            held[r["term"]] = r["documents"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in held.tolist()], np.int64)
        ranked = counted.where("n > 0").mapInArrow(_rank(sets, weights, documents, length, k, coordinates), "query long, score long, id long")
        number = F.element_at(F.lit(names.tolist()), (F.col("query") + 1).cast("int"))
        found = found.union(ranked.withColumn("query", number))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(asked, "query")
            .select(F.col("item").alias(query_id), "rank", F.col("id").alias(id), "score"))
