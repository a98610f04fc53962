"""Pack documents into fixed windows of tokens next to lexically similar ones.

Documents are ordered by content and cut into shards of bounded size, so a document's neighbours
tend to share its shard. Each shard holds a BM25 inverted index of its own documents with
corpus-wide term statistics; every seed document fills its window with its best unused neighbours.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .ranks import number_rows
from .tokens import load
from .topics import SAMPLE_CHARS, SAMPLE_ROWS, TopicOrder

WINDOW = 4096
END_ID = 2
SHARD_ROWS = 1000
CROWD = 10  # a text with more copies than a shard's rows divided by this is dealt over all shards
K1, B = 1.2, 0.75
_PIECES = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32()))])
_PIECES_DDL = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def _tokenize(path: str | None, end: int, order: TopicOrder | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(path)
        last = np.array([end], encoder.dtype).tobytes()
        try:
            for batch in batches:
                at = 0
                for encoded in encoder.encode_all(batch.column(3)):
                    part = batch.slice(at, len(encoded))
                    at += len(encoded)
                    ids = [i + last for i in encoded.to_pylist()]
                    places = order.places([np.frombuffer(i, encoder.dtype) for i in ids]) if order else np.zeros(len(ids), np.int64)
                    yield pa.record_batch([*part.columns[:3], pa.array(places), pa.array([len(i) // encoder.dtype.itemsize for i in ids], pa.int64()),
                                           pa.array(ids, pa.binary())], names=["id", "row", "print", "place", "n", "tokens"])
        finally:
            encoder.rest()
    return tokenize


def _order(rows: DataFrame, total: int, path: str | None) -> TopicOrder:
    """The order by content that a sample of about `SAMPLE_ROWS` texts gives."""
    share = F.pmod(F.xxhash64("print", "id"), F.lit(1 << 30)) < int(SAMPLE_ROWS / total * (1 << 30))
    texts = {r["text"] for r in rows.where(share).select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).collect()}
    encoder = load(path)
    return TopicOrder([np.frombuffer(encoder.encode(t), encoder.dtype) for t in sorted(t for t in texts if t)], encoder.size)


def _sharded(tokens: DataFrame, total: int, shard_rows: int) -> DataFrame:
    """Add `shard`: runs of the order by content, of equal length. Texts with very many copies are dealt over all shards."""
    shards = -(-total // shard_rows)
    if shards < 2:
        return tokens.withColumn("shard", F.lit(0).cast("long"))
    crowds = tokens.groupBy("print").count().where(F.col("count") > max(1, shard_rows // CROWD)).select("print", F.lit(True).alias("crowd"))
    place = F.shiftleft("place", 32) + F.pmod(F.xxhash64("row"), F.lit(1 << 32))
    tokens = tokens.join(F.broadcast(crowds), "print", "left").withColumn("place", place)
    single = tokens.where("crowd IS NULL").select("place")
    run = max(1, -(-single.count() // shards))
    starts = np.sort([r["place"] for r in number_rows(single, "place").where((F.col("number") % run == 0) & (F.col("number") > 0)).select("place").collect()])

    @F.arrow_udf("long")
    def run_of(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(starts, places.to_numpy(zero_copy_only=False), side="right").astype(np.int64))
    return tokens.withColumn("shard", F.when(F.col("crowd"), F.pmod(F.xxhash64("row"), F.lit(shards))).otherwise(run_of("place")))


def _document_frequency(path: str | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(path)
        total = np.zeros(encoder.size, np.int64)
        for batch in batches:
            for tokens in batch.column(0):
                total[np.frombuffer(tokens.as_buffer(), encoder.dtype)] += 1  # once for each different id
        terms = np.flatnonzero(total)
        yield pa.record_batch([pa.array(terms), pa.array(total[terms])], names=["term", "documents"])
    return count


class _Index:
    """Inverted index of one shard: for each term the documents that hold it and their BM25 weights."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float):
        n, lengths = len(docs), np.array([len(d) for d in docs])
        flat = np.concatenate(docs)
        telling = np.flatnonzero((idf > 0)[flat])
        held = np.sort(flat[telling].astype(np.int64) * n + np.repeat(np.arange(n), lengths)[telling])  # by term, then document
        first = np.flatnonzero(np.diff(held, prepend=-1))
        (term, self.rows), count = np.divmod(held[first], n), np.diff(first, append=len(held))
        self.weights = idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[self.rows] / mean))
        self.sizes = np.bincount(term, minlength=len(idf))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = np.split(term[np.argsort(self.rows, kind="stable")], np.cumsum(np.bincount(self.rows, minlength=n))[:-1])

    def scores(self, row: int, n: int) -> np.ndarray:
        a, size = self.starts[self.terms[row]], self.sizes[self.terms[row]]
        at = np.repeat(a - np.concatenate([[0], np.cumsum(size)[:-1]])[: len(a)], size) + np.arange(size.sum())
        return np.bincount(self.rows[at], self.weights[at], minlength=n)


def _fill(docs: list[np.ndarray], texts: np.ndarray, index: _Index, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (row, start, length). A document that does not fit is cut and seeds the next window.

    Rows with the same number in `texts` are copies. They share a window only if nothing else is
    left, and texts with the most unused copies seed first, so that these find other company.
    """
    n = len(docs)
    unused, left, start = np.ones(n, bool), np.bincount(texts), 0

    def ranked(seed: int, inside: set[int]) -> Iterator[int]:
        score = index.scores(seed, n)
        score[~unused] = -1
        copies = []
        for row in np.argsort(-score, kind="stable")[: unused.sum()].tolist():
            if texts[row] in inside:
                copies.append(row)
            else:
                yield row
        yield from copies

    seed = int(left[texts].argmax())
    while True:
        pieces, room, inside, row, waiting = [], window, set(), seed, None
        while room and row is not None:
            left[texts[row]] -= unused[row]
            unused[row] = False
            inside.add(texts[row])
            length = min(room, len(docs[row]) - start)
            pieces.append((row, start, length))
            room -= length
            start = start + length if start + length < len(docs[row]) else 0
            if room:
                waiting = waiting or ranked(seed, inside)
                row = next(waiting, None)
        yield pieces
        if start:
            seed = pieces[-1][0]
        elif unused.any():
            seed = int((left[texts] * unused).argmax())
        else:
            return


def _halve(pieces: list[tuple[int, int, int]], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Split a window that is not full into sequences whose lengths are powers of two, which need no padding."""
    total = sum(p[2] for p in pieces)
    while total:
        room = window if total >= window else 1 << (total.bit_length() - 1)
        total -= room
        out = []
        while room:
            row, start, length = pieces[0]
            part = min(room, length)
            out.append((row, start, part))
            room -= part
            pieces = pieces[1:] if part == length else [(row, start + part, length - part), *pieces[1:]]
        yield out


def _pack(path: str | None, idf: np.ndarray, mean: float, window: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shard_rows(shard: int, ids: list, docs: list[np.ndarray]) -> pa.RecordBatch:
        out, number, known = [], shard << 32, {}
        texts = np.array([known.setdefault(d.tobytes(), len(known)) for d in docs])
        for pieces in _fill(docs, texts, _Index(docs, idf, mean), window):
            for sequence in _halve(pieces, window):
                offset = 0
                for row, start, length in sequence:
                    tokens = docs[row][start : start + length].astype("<u4")
                    out.append((ids[row], start, length, zlib.crc32(tokens.tobytes()), len(docs[row]), number, offset,
                                tokens.astype(np.int32) if with_ids else None))
                    offset += length
                number += 1
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), _PIECES.types)], schema=_PIECES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype, shard, ids, docs = load(path).dtype, None, [], []
        for batch in batches:
            for s, i, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                if s != shard and docs:
                    yield shard_rows(shard, ids, docs)
                    ids, docs = [], []
                shard = s
                ids.append(i)
                docs.append(np.frombuffer(tokens, dtype))
        if docs:
            yield shard_rows(shard, ids, docs)
    return pack


def pack(docs: DataFrame, id: str = "doc_id", text: str = "text", tokenizer: str | None = None, window: int = WINDOW,
         end: int = END_ID, shard_rows: int = SHARD_ROWS, with_ids: bool = True) -> DataFrame:
    """Cut all documents into pieces and lay these out in sequences of `window` tokens.

    One row per piece: `id`, `start` and `length` within its document, `ids_crc32`,
    `doc_tokens`, `sequence_id`, `offset` in the sequence and, if asked for, the token `ids`.
    A document is its ids followed by `end`; null and empty texts are that one id. Every id
    lies in exactly one piece. Only a shard's last window may fall short; it is split
    into sequences whose lengths are powers of two, so nothing needs padding. Repeated
    rows are packed one by one, in different windows as far as other documents are left.

    Neighbours are sought among the `shard_rows` documents around a document in an order by
    content; a neighbour that this order puts further away is missed.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "tokens")
    body = F.col(text).cast("string")
    rows = docs.select(F.col(id).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.xxhash64(F.coalesce(body, F.lit(""))).alias("print"),
                       body.alias("text"))
    total = docs.count()
    order = _order(rows, total, tokenizer) if total > shard_rows else None
    (rows.mapInArrow(_tokenize(tokenizer, end, order), "id long, row long, print long, place long, n long, tokens binary")
     .write.option("compression", "lz4").parquet(path))
    tokens = spark.read.parquet(path)
    mean = tokens.agg(F.avg("n")).first()[0]
    known = (tokens.select("tokens").mapInArrow(_document_frequency(tokenizer), "term long, documents long")
             .groupBy("term").agg(F.sum("documents").alias("documents")).collect())  # as many rows as the vocabulary has at most
    idf = np.zeros(max((r["term"] for r in known), default=0) + 1, np.float32)
    for r in known:
        idf[r["term"]] = np.log((total - r["documents"] + 0.5) / (r["documents"] + 0.5))
    packed = (_sharded(tokens, total, shard_rows).select("shard", "id", "tokens").repartition("shard").sortWithinPartitions("shard", "id")
              .mapInArrow(_pack(tokenizer, idf, mean or 1.0, window, with_ids), _PIECES_DDL))
    return packed.withColumnRenamed("id", id)
