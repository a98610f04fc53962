"""Exact copies of texts by Grace hash deduplication.

Texts are dealt into buckets by their hash, through spill files, until each bucket fits a hash table in
memory that compares complete texts. Copies are folded before they are dealt out, so a text that fills a
third of the table reaches its bucket once per block of input. A bucket that doesn't fit is dealt out again by another hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

TABLE_BYTES = 32 << 20  # of different texts in one hash table
TABLE_ROWS = 200_000
_OUT_BYTES = 4 << 20

_ROWS = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("sha256", pa.binary()), ("head", pa.int64()), ("n", pa.int64()),
                   ("last_id", pa.int64()), ("last_row", pa.int64()), ("text", pa.string())])
_ROWS_DDL = "row long, id long, sha256 binary, head long, n long, last_id long, last_row long, text string"
_HEADS = pa.schema([("row", pa.int64()), ("head", pa.int64()), ("n", pa.int64()), ("last_id", pa.int64()), ("last_row", pa.int64()), ("text", pa.string())])
_HEADS_DDL = "row long, head long, n long, last_id long, last_row long, text string"


class TextTable:
    """An open-addressing hash table of complete texts; `place` gives a text's number, a new one for a new text."""

    def __init__(self) -> None:
        self.texts: list[bytes] = []
        self.hashes: list[int] = []
        self.size = 0
        self.slots = [-1] * 1024

    def _slot(self, hash: int, text: bytes) -> int:
        at, mask = hash & (len(self.slots) - 1), len(self.slots) - 1
        while (i := self.slots[at]) >= 0 and not (self.hashes[i] == hash and self.texts[i] == text):
            at = (at + 1) & mask
        return at

    def place(self, text: bytes) -> int:
        hash = xxhash.xxh3_64_intdigest(text)
        at = self._slot(hash, text)
        if self.slots[at] < 0:
            self.slots[at] = len(self.texts)
            self.texts.append(text)
            self.hashes.append(hash)
            self.size += len(text)
            if 2 * len(self.texts) > len(self.slots):
                self._grow()
            return len(self.texts) - 1
        return self.slots[at]

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for i, hash in enumerate(self.hashes):
            at = hash & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = i


def _order(last: tuple) -> tuple:
    return last[0] is not None, last[0] or 0, last[1]


def _emit(schema: pa.Schema, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size; the last field of a row is its text or null."""
    batch: Callable[[list], pa.RecordBatch] = lambda out: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += len(row[-1] or "") + 50
        if size > _OUT_BYTES:
            yield batch(out)
            out, size = [], 0
    if out:
        yield batch(out)


def _fold(table_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number the input rows, and fold the copies in every block of input into one head with the text."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        table, rows, counts, last, digests = TextTable(), [], [], [], []

        def flush() -> Iterator[pa.RecordBatch]:
            heads = {}
            for row, _, i in rows:
                heads.setdefault(i, row)
            yield from _emit(_ROWS, ((row, id, digests[i], heads[i], *((counts[i], *last[i], table.texts[i].decode()) if heads[i] == row else (None,) * 4))
                                     for row, id, i in rows))

        for batch in batches:
            for id, text in zip(*batch.columns):
                id, text = id.as_py(), (text.as_py() or "").encode()
                i = table.place(text)
                if i == len(counts):
                    counts.append(0)
                    last.append((id, number))
                    digests.append(sha256(text).digest())
                counts[i] += 1
                last[i] = max(last[i], (id, number), key=_order)
                rows.append((number, id, i))
                number += 1
                if table.size > table_bytes or len(rows) >= TABLE_ROWS:
                    yield from flush()
                    table, rows, counts, last, digests = TextTable(), [], [], [], []
        yield from flush()
    return fold


def _solve(table_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the heads of one bucket. If the bucket doesn't fit, what is joined so far becomes new heads with their texts."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rows, heads, counts, last, spilled = TextTable(), [], [], [], [], False

        def flush() -> Iterator[pa.RecordBatch]:
            if spilled:
                yield from _emit(_HEADS, ((row, heads[i], *((counts[i], *last[i], table.texts[i].decode()) if heads[i] == row else (None,) * 4))
                                          for row, i in rows))
            else:
                yield from _emit(_HEADS, ((row, None, counts[i], *last[i], None) for row, i in rows))

        for batch in batches:
            for row, n, last_id, last_row, text in zip(*batch.columns):
                row, text = row.as_py(), text.as_py().encode()
                if len(table.texts) > 1 and table.size + len(text) > table_bytes:
                    spilled = True
                    yield from flush()
                    table, rows, heads, counts, last = TextTable(), [], [], [], []
                i = table.place(text)
                here = (last_id.as_py(), last_row.as_py())
                if i == len(heads):
                    heads.append(row)
                    counts.append(0)
                    last.append(here)
                counts[i] += n.as_py()
                last[i] = max(last[i], here, key=_order)
                rows.append((row, i))
        yield from flush()
    return solve


def groups(docs: DataFrame, id: str = "doc_id", text: str = "text", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """The copies of every row: `id`, `keep_id`, `group_size`, `kept`, `text_sha256`.

    Texts are equal if identical; null counts as empty. Of equal texts the row with the largest id stays; a
    row without an id stays only if no copy has one, and of repeated rows with the largest id exactly one is `kept`.
    An empty table gives an empty result. A hash table holds about `table_bytes` of different texts at most, or one longer text.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "copies")
    body = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    body.mapInArrow(_fold(table_bytes // 2), _ROWS_DDL).write.option("compression", "zstd").parquet(path)
    members = spark.read.parquet(path)
    heads, steps = members.where("text IS NOT NULL").select("row", "n", "last_id", "last_row", "text"), []
    while size := heads.agg(F.sum(F.octet_length("text") + 1)).first()[0]:
        buckets = 1 + 2 * size // table_bytes  # half full on average
        path = scratch_path(spark, "copies")
        # every round deals by a hash of its own, so what shared a bucket once parts in the next round
        (heads.repartition(buckets, F.xxhash64("text", F.lit(len(steps)))).mapInArrow(_solve(table_bytes), _HEADS_DDL)
         .write.option("compression", "zstd").parquet(path))
        steps.append(spark.read.parquet(path))
        heads = steps[-1].where("text IS NOT NULL").select("row", "n", "last_id", "last_row", "text")

    answer = ["n", "last_id", "last_row"]
    found = None
    for step in reversed(steps):
        done = step.where("head IS NULL").select("row", *answer)
        if found is not None:
            done = done.union(step.where("head IS NOT NULL").select("row", "head").join(found.withColumnRenamed("row", "head"), "head").select("row", *answer))
        found = done
    if found is None:
        found = members.select("row", *answer)
    return (members.select("row", "id", "sha256", "head").join(found.withColumnRenamed("row", "head"), "head")
            .select(F.col("id").alias(id), F.col("last_id").alias("keep_id"), F.col("n").alias("group_size"),
                    (F.col("row") == F.col("last_row")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256")))
