"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A vector is stored as the signs of its rotated coordinates and two correction scalars.
They give an estimate of any inner product together with an error bound; only vectors
whose upper bound reaches the best lower bounds are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096  # vectors that are packed into one row
QUERY_ROWS = 1024


def rotation(dim: int, seed: int = 7) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths and alignments (inner product of the unit vector with its code) of non-zero vectors."""
    turned = vectors @ rotation(vectors.shape[1], seed).T
    length = np.linalg.norm(turned, axis=1)
    aligned = np.abs(turned).sum(1) / (length * np.sqrt(vectors.shape[1]))
    return np.packbits(turned > 0, axis=1), length, aligned


def estimate(query: np.ndarray, codes: np.ndarray, length: np.ndarray, aligned: np.ndarray, seed: int = 7,
             width: float = 3.0) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of each query with each coded vector, and the half width of their error bounds."""
    dim = query.shape[1]
    turned = query @ rotation(dim, seed).T
    signs = (np.unpackbits(codes, axis=1, count=dim).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(dim))
    guess = (turned.astype(np.float32) @ signs.T) * (length / aligned).astype(np.float32)
    spread = np.sqrt(np.maximum(1 - aligned**2, 0)) / aligned * length * width / np.sqrt(max(dim - 1, 1))
    return guess, np.linalg.norm(turned, axis=1)[:, None] * spread


def exact(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products summed coordinate by coordinate, so equal vectors get equal scores."""
    total = np.zeros(len(vectors))
    for d in range(vectors.shape[1]):
        total += query[d] * vectors[:, d]
    return total


def _pack(size: int):
    """Join the rows of each partition into blocks of at most `size` vectors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float32)
                yield pa.record_batch([part.column(2).slice(0, 1), pa.array([ids.tobytes()], pa.binary()),
                                       pa.array([values.tobytes()], pa.binary())], names=["block", "ids", "vectors"])
    return pack


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_values, v_ids, v_values in zip(*(c.to_pylist() for c in batch.columns)):
                q_ids, v_ids = np.frombuffer(q_ids, np.int64), np.frombuffer(v_ids, np.int64)
                query = np.frombuffer(q_values, np.float32).reshape(len(q_ids), -1).astype(float)
                vectors = np.frombuffer(v_values, np.float32).reshape(len(v_ids), -1).astype(float)
                out = []
                codes = encode(vectors)
                for a in range(0, len(q_ids), 64):
                    guess, half = estimate(query[a : a + 64], *codes)
                    for i, q in enumerate(q_ids[a : a + 64]):
                        other = v_ids != q
                        low = np.where(other, guess[i] - half[i], -np.inf)
                        best = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                        near = np.flatnonzero(other & (guess[i] + half[i] >= best))
                        score = exact(query[a + i], vectors[near])
                        top = np.lexsort((v_ids[near], -score))[:k]
                        out.append((np.full(len(top), q), v_ids[near][top], score[top]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "vec_id", "score"])
    return search


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The `k` vectors with the largest inner product for each query: `query_id`, `rank`, `vec_id`, `score`.

    Ties go to the smaller id; a query never finds its own id. Rows without an id and null, zero,
    empty or partly null or non-finite vectors take no part. Queries and vectors are packed into
    blocks, and each pair of blocks is one small piece of work, so no task or broadcast grows with the
    tables. Each piece keeps its own `k` best, which a final window merges. Repeated ids are searched once each.
    """
    def blocks(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        v = F.col(vector)
        fit = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
        rows = df.where(F.col(id).isNotNull() & fit).select(F.col(id).cast("long").alias("id"), v.cast("array<float>").alias("v"))
        n = max(1, -(-rows.count() // size))
        packed = (rows.repartition(n).withColumn("block", F.spark_partition_id())
                  .mapInArrow(_pack(size), "block int, ids binary, vectors binary"))
        return packed.select(F.col("block").alias(name), F.struct("ids", "vectors").alias(f"{name}_rows")), n

    asked, n_asked = blocks(queries, QUERY_ROWS, "q")
    known, n_known = blocks(vectors, BLOCK_ROWS, "v")
    pairs = (asked.withColumn("v", F.explode(F.sequence(F.lit(0), F.lit(n_known - 1))))
             .join(known.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1)))), ["q", "v"]))
    found = pairs.select("q_rows.*", F.col("v_rows.ids").alias("v_ids"), F.col("v_rows.vectors").alias("v_vectors")).mapInArrow(
        _search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
