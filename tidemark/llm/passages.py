"""Exact removal of passages that an earlier document already holds.

Only word windows at the positions of a difference cover are compared across the corpus: for
any two places there is an offset below the period that puts both on the cover, so every
common passage contains an anchor that both documents list. Around shared anchors the search
extends to full windows, and each of these finds the first document that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import hash_windows, hash_words, slices

PERIOD, COVER = 7, (0, 1, 3)  # every difference modulo 7 is one of two cover positions
BATCH_HASHES = 1_000_000  # combined in memory before they are dealt out
ANCHOR_BYTES = 6  # of an anchor's hash; a rare false match only makes more windows candidates
_MESSAGE = "bucket int, told boolean, ids binary, sizes binary, hashes binary"


def _short(hashes: np.ndarray, width: int) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _long(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view(np.uint64).ravel()


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    """Questions name a document for each hash or none at all; what is told names each document once, with its number of hashes."""
    bucket, told, ids, sizes, hashes = zip(*rows) if rows else ((),) * 5
    return pa.record_batch([pa.array(bucket, pa.int32()), pa.array(told, pa.bool_()), *(pa.array(c, pa.binary()) for c in (ids, sizes, hashes))],
                           names=["bucket", "told", "ids", "sizes", "hashes"])


def _told(ids: np.ndarray, hashes: np.ndarray, buckets: int, width: int) -> list[tuple]:
    """One message per bucket of documents with the hashes that concern them."""
    order = np.lexsort((ids, ids % buckets))
    ids, hashes = ids[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])[: len(ids)])
    sizes, docs = np.diff(first, append=len(ids)).astype(np.uint32), ids[first]
    cuts = np.flatnonzero(np.diff(docs % buckets)) + 1
    return [(int(docs[a] % buckets), True, docs[a:b].tobytes(), sizes[a:b].tobytes(), _short(hashes[first[a] : first[b] if b < len(first) else None], width))
            for a, b in zip([0, *cuts], [*cuts, len(docs)]) if b > a]


def _gather(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join what a bucket of documents was told: one row per document."""
    def documents(parts: list[tuple]) -> pa.RecordBatch:
        sizes = np.concatenate([np.frombuffer(s, np.uint32) for _, s, _ in parts])
        ids = np.repeat(np.concatenate([np.frombuffer(i, np.int64) for i, _, _ in parts]), sizes)
        hashes = np.frombuffer(b"".join([h for _, _, h in parts]), np.uint8).reshape(-1, width)
        order = np.argsort(ids, kind="stable")
        ids, first = np.unique(ids[order], return_index=True)
        offsets = np.append(first, len(order)).astype(np.int32) * np.int32(width)
        data = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(hashes[order].tobytes())])
        return pa.record_batch([pa.array(ids), data], names=["id", "hashes"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, bucket = [], None
        for batch in batches:
            for b, *part in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                if b != bucket and parts:
                    yield documents(parts)
                    parts = []
                bucket = b
                parts.append(part)
        if parts:
            yield documents(parts)
    return gather


def _holders(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs ordered by hash and id, whether each is the first of its hash, and how many pairs its hash has."""
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])])[: len(ids)]
    ids, hashes = ids[new], hashes[new]
    first = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(ids)]
    group = np.cumsum(first) - 1
    return ids, hashes, first, np.bincount(group)[group] if len(ids) else group


def _ask(found: Iterator[tuple[np.ndarray, np.ndarray]], buckets: int, width: int, earlier: bool) -> Iterator[pa.RecordBatch]:
    """Deal hashes out to buckets, one entry per hash and batch; what the batch already knows is told at once."""
    def flush() -> pa.RecordBatch:
        ids, hashes, first, held = _holders(np.concatenate(all_ids), np.concatenate(all_hashes))
        known = ~first if earlier else held > 1
        rows = _told(ids[known], hashes[known], buckets, width)
        waits = first if earlier else first & ~known
        for chosen, named in ((waits, True), (first & ~waits, False)):  # without ids: shared, and nobody waits for an answer
            who, what = ids[chosen], hashes[chosen]
            bucket = (what % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((who, bucket)) if named else np.argsort(bucket, kind="stable")  # equal ids side by side compress well
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in range(buckets):
                part = order[cuts[b] : cuts[b + 1]]
                if len(part):
                    rows.append((b, False, who[part].tobytes() if named else None, None, _short(what[part], width)))
        return _messages(rows)

    all_ids, all_hashes, n = [], [], 0
    for ids, hashes in found:
        all_ids.append(ids)
        all_hashes.append(hashes)
        n += len(ids)
        if n >= BATCH_HASHES:
            yield flush()
            all_ids, all_hashes, n = [], [], 0
    if n:
        yield flush()


def _answer(buckets: int, width: int, earlier: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per bucket, tell documents which of their hashes others hold (`earlier`: documents with a smaller id)."""
    def solve(asks: list[tuple]) -> pa.RecordBatch:
        none = np.zeros(0, np.uint64)
        ids = np.concatenate([none.view(np.int64), *(np.frombuffer(i, np.int64) for i, _ in asks if i is not None)])
        hashes = np.concatenate([none, *(_long(h, width) for i, h in asks if i is not None)])
        known = np.concatenate([none, *(_long(h, width) for i, h in asks if i is None)])
        ids, hashes, first, held = _holders(ids, hashes)
        told = ~first if earlier else (held > 1) | np.isin(hashes, known)
        return _messages(_told(ids[told], hashes[told], buckets, width))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asks, bucket = [], None
        for batch in batches:
            told = batch.filter(batch.column(1))
            if told.num_rows:
                yield told
            asked = batch.filter(pc.invert(batch.column(1)))
            for b, ids, hashes in zip(*(asked.column(i).to_pylist() for i in (0, 2, 4))):
                if b != bucket and asks:
                    yield solve(asks)
                    asks = []
                bucket = b
                asks.append((ids, hashes))
        if asks:
            yield solve(asks)
    return answer


def _anchors(window: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for at, texts in slices(batch.column(1)):
                words, offsets = hash_words(texts)
                hashes, first = hash_windows(words, offsets, window - PERIOD + 1)
                text = np.searchsorted(offsets, first, side="right") - 1
                on = np.isin((first - offsets[text]) % PERIOD, COVER)
                yield ids[at + text[on]], _long(_short(hashes[on], ANCHOR_BYTES), ANCHOR_BYTES)
    return lambda batches: _ask(found(batches), buckets, ANCHOR_BYTES, earlier=False)


def _windows(window: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for i, text, told in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words, offsets = hash_words([(text.as_py() or "").encode()])
                anchors, _ = hash_windows(words, offsets, window - PERIOD + 1)
                shared = np.isin(_long(_short(anchors, ANCHOR_BYTES), ANCHOR_BYTES), _long(told, ANCHOR_BYTES))
                shared &= np.isin(np.arange(len(anchors)) % PERIOD, COVER)
                full, _ = hash_windows(words, offsets, window)
                # window s holds the anchors s to s + PERIOD - 1
                seen = np.concatenate([[0], np.cumsum(shared)])
                hit = full[seen[PERIOD : PERIOD + len(full)] > seen[: len(full)]]
                yield np.full(len(hit), i, np.int64), hit
    return lambda batches: _ask(found(batches), buckets, 8, earlier=True)


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept, size, start = [], [], [], 0, 0
            for row, (text, told) in enumerate(zip(batch.column(1), batch.column(2)), 1):
                data = (text.as_py() or "").encode()
                words = data.split()
                gone = np.zeros(len(words), bool)
                if told.is_valid and len(words) >= window:
                    full, _ = hash_windows(*hash_words([data]), window)
                    starts = np.isin(full, _long(told.as_py(), 8))
                    steps = np.zeros(len(words) + 1, np.int64)
                    steps[: len(starts)] += starts
                    steps[window : window + len(starts)] -= starts
                    gone = np.cumsum(steps)[:-1] > 0
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if n_removed[-1] else words).decode())
                size += len(data)
                if size > 4 << 20 or row == batch.num_rows:
                    yield pa.record_batch([batch.column(0).slice(start, len(kept)), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                           pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "kept_text"])
                    n_words, n_removed, kept, size, start = [], [], [], 0, row
    return cut


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Cut every word that lies in a passage of `window` words which also starts in a document with a smaller id.

    Returns `id`, `n_words`, `n_removed` and `kept_text`, the remaining words joined by one
    space. Passages are judged on the input texts. Null and empty texts have no words; rows
    without an id count as the last ones, and rows with the same id as one document.

    Hashes travel in batches, one entry per batch and hash, so a passage that a third of all
    documents share never gathers in one place, and answers travel in one message for many
    documents. The texts are shuffled once and used twice.
    """
    if window < PERIOD:
        raise ValueError(f"window must have at least {PERIOD} words")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = (1 << 63) - 1
    rows = docs.select(F.coalesce(F.col(id).cast("long"), F.lit(last)).alias("id"), F.col(text).cast("string").alias("text"))

    def answers(asked: DataFrame, width: int, earlier: bool) -> DataFrame:
        told = asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_answer(buckets, width, earlier), _MESSAGE)
        return told.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_gather(width), "id long, hashes binary")

    anchors = answers(rows.mapInArrow(_anchors(window, buckets), _MESSAGE), ANCHOR_BYTES, earlier=False)
    texts = rows.repartition("id")
    windows = texts.join(anchors, "id").mapInArrow(_windows(window, buckets), _MESSAGE)
    repeats = answers(windows, 8, earlier=True)
    return texts.join(repeats, "id", "left").mapInArrow(_cut(window), "id long, n_words long, n_removed long, kept_text string").select(
        F.when(F.col("id") < last, F.col("id")).alias(id), "n_words", "n_removed", "kept_text")
