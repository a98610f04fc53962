"""Near-duplicate documents by sketches of word shingles, confirmed on full shingle sets.

Every set is reduced to registers with exponentially spaced values. Sets that agree in one
band of registers are candidates; a joint likelihood over all registers discards those that
cannot reach the threshold. What remains forms loose clusters, inside which full sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .components import connected_components
from .words import shingle_sets, slices

BANDS, BAND_ROWS = 20, 4  # a pair at similarity 0.85 shares no band with probability 4e-7, at 0.80 with 3e-5
BASE = 1.001  # ratio between neighbouring register values
DOUBT = 12.0  # log-likelihood ratio that rules a candidate out; a true link exceeds it about once in a million
BUCKET_ROWS = 2000  # larger buckets are joined without a look at the registers
BLOCK_SHINGLES = 2_000_000  # shingles that one task compares in full
PANEL_ROWS = 16  # documents that all blocks of a large cluster share

_REGISTERS = BANDS * BAND_ROWS
_RANDOM = np.random.default_rng(11).integers(1, 1 << 63, (2, _REGISTERS), dtype=np.uint64)
_ADD, _TIMES = _RANDOM[0], _RANDOM[1] * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set: truncated, exponentially spaced minima. The larger of two sketches is that of the union."""
    least = np.full(_REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 2048):
        np.minimum(least, ((shingles[at : at + 2048, None] + _ADD) * _TIMES).min(0), out=least)
    waiting = -np.log1p(-np.clip(least / 2.0**64, 2.0**-64, 1 - 2.0**-53))
    return np.clip(1 + np.log(20 / waiting) / np.log(BASE), 0, 65534).astype(np.uint16)


def _lower(texts: list[bytes]) -> list[bytes]:
    return [t.lower() for t in texts]


def _sketch(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                sets = list(shingle_sets(_lower(texts), size))
                yield pa.record_batch([
                    batch.column(0).slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                    names=["id", "n_shingles", "print", "registers"])
    return sketch


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(0)):
                found = [s.tobytes() for s in shingle_sets(_lower(texts), size)]
                right = [hashlib.blake2b(s, digest_size=16).digest() == p for s, p in
                         zip(found, batch.column(1).slice(first, len(found)).to_pylist())]  # ids may repeat over different texts
                rest = batch.slice(first, len(found)).select(["id", "cluster", "blocks"])
                yield pa.record_batch([*rest.columns, pa.array(found, pa.binary())],
                                      names=["id", "cluster", "blocks", "shingles"]).filter(pa.array(right))
    return sets


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The groups of a stream that is sorted by its first `keys` columns."""
    open_: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            key = tuple(c[a] for c in columns)
            if key != last and open_:
                yield pa.Table.from_batches(open_)
                open_ = []
            open_.append(batch.slice(a, b - a))
            last = key
    if open_:
        yield pa.Table.from_batches(open_)


def _spread(ids: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges that join each connected part of a group to its smallest id; `near(i, others)` tells which others i links to."""
    rest = np.argsort(ids, kind="stable")
    while len(rest) > 1:
        start, rest = rest[0], rest[1:]
        queue = [start]
        while queue and len(rest):
            hit = near(queue.pop(), rest)
            for i in rest[hit]:
                yield ids[i], ids[start]
            queue += rest[hit].tolist()
            rest = rest[~hit]


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])


def plausible(n: np.ndarray, sketches: np.ndarray, i: int, others: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the joint likelihood of two sketches, given both set sizes, leaves room for a similarity of `threshold`."""
    mine, theirs = sketches[i], sketches[others]
    more, less = (mine > theirs).sum(1)[:, None], (mine < theirs).sum(1)[:, None]
    u = (n[i] / (n[i] + n[others]))[:, None]
    v = 1 - u
    most = np.minimum(u / v, v / u)
    similarity = np.concatenate([np.linspace(0, 1, 21) * most, np.minimum(np.linspace(threshold, 1, 6), most)], axis=1)
    chance = lambda x: np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    up, down = chance(u - v * similarity), chance(v - u * similarity)
    same = np.clip(1 - up - down, 1e-9, 1)
    fit = more * np.log(up) + less * np.log(down) + (_REGISTERS - more - less) * np.log(same)
    return (most[:, 0] >= threshold - 1e-9) & (fit.max(1) - fit[:, 21:].max(1) <= DOUBT)


def _candidates(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: list[tuple[int, int]] = []
        for group in _groups(batches, 1):
            n = group["n_shingles"].to_numpy()
            sketches = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint16).reshape(-1, _REGISTERS)
            pairs += _spread(group["id"].to_numpy(), lambda i, others: plausible(n, sketches, i, others, threshold))
            if len(pairs) > 50_000:
                yield _edges(pairs)
                pairs = []
        yield _edges(pairs)
    return candidates


def _confirm(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: list[tuple[int, int]] = []
        for group in _groups(batches, 2):
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            n = np.array([len(s) for s in sets])
            codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
            starts = np.concatenate([[0], np.cumsum(n)])
            mark = np.zeros(codes.max() + 1, bool)

            def near(i: int, others: np.ndarray) -> np.ndarray:
                mark[codes[starts[i] : starts[i + 1]]] = True
                size = n[others]
                first = np.concatenate([[0], np.cumsum(size)[:-1]])
                at = np.repeat((starts[others] - first).astype(np.int32), size)
                at += np.arange(len(at), dtype=np.int32)
                both = np.add.reduceat(mark[codes[at]], first, dtype=np.int64)
                mark[codes[starts[i] : starts[i + 1]]] = False
                return 100 * both >= percent * (n[i] + size - both)

            pairs += _spread(group["id"].to_numpy(), near)
            if len(pairs) > 50_000:
                yield _edges(pairs)
                pairs = []
        yield _edges(pairs)
    return confirm


def find(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 85, size: int = 5,
         block_shingles: int = BLOCK_SHINGLES, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The group of near-duplicates of each row: `id`, `n_shingles`, `component_id`, `kept`.

    A text's set holds its distinct runs of `size` words after lower-casing A-Z; a shorter
    text is one run. Two rows are linked if their sets share at least `percent` percent of
    their union. `component_id` is the smallest id reachable over links, and `kept` marks
    the row that has it. Texts without words, null ones among them, link to nothing. Rows
    with equal sets are compared once; rows without an id follow the others of their set.

    Work inside a bucket or cluster stops at rows that are already joined, so a tight group
    costs about one comparison per member. A cluster with more than `block_shingles` is
    split into blocks that share a few members; rows that stay apart from the main
    part are then compared with every block, so no link is lost.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    path = scratch_path(spark, "sketches")
    rows.mapInArrow(_sketch(size), "id long, n_shingles long, print binary, registers binary").write.parquet(path)
    sketches = spark.read.parquet(path)
    sets = (sketches.where("n_shingles > 0").groupBy("print")
            .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
            .where("id IS NOT NULL").checkpoint())

    width = 2 * BAND_ROWS
    banded = sets.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))).select(
        F.xxhash64("band", F.substring("registers", F.col("band") * width + 1, F.lit(width))).alias("key"), "id")
    shared = banded.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("hub")).where("n > 1")
    members = banded.join(shared, "key").checkpoint()
    loose = (members.where(F.col("n") <= bucket_rows).join(sets.select("id", "n_shingles", "registers"), "id")
             .select("key", "id", "n_shingles", "registers").repartition("key").sortWithinPartitions("key")
             .mapInArrow(_candidates(percent / 100), "a long, b long"))
    clusters = connected_components(loose.union(members.where(F.col("n") > bucket_rows).select("id", "hub")))

    weighed = clusters.join(sets.select("id", "print", "n_shingles"), "id")
    sums = weighed.groupBy("component").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("rows"))
    n_blocks = F.ceil(F.col("total") / block_shingles).cast("int")
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int")
    panel = F.pmod(F.xxhash64("id", F.lit(1)), F.col("rows")) < PANEL_ROWS
    placed = (weighed.join(sums.withColumn("n_blocks", n_blocks), "component").withColumn("own", own)
              .withColumn("blocks", F.when(panel, all_blocks).otherwise(F.array("own")))
              .withColumnRenamed("component", "cluster").checkpoint())

    def confirmed(placed: DataFrame) -> DataFrame:
        full = (rows.join(placed.select("id", "print", "cluster", "blocks"), "id").select("text", "print", "id", "cluster", "blocks")
                .mapInArrow(_sets(size), "id long, cluster long, blocks array<int>, shingles binary"))
        return (full.select("cluster", F.explode("blocks").alias("block"), "id", "shingles").repartition("cluster", "block")
                .sortWithinPartitions("cluster", "block").mapInArrow(_confirm(percent), "a long, b long"))

    links = confirmed(placed).checkpoint()
    parts = connected_components(links)
    large = placed.where("n_blocks > 1").join(parts, "id", "left").withColumn("part", F.coalesce("component", "id"))
    main = large.groupBy("cluster", "part").count().groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
    apart = large.join(main, "cluster").withColumn("apart", F.col("part") != F.col("main")).drop("component").checkpoint()
    rest = apart.where("apart").groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("n_rest"))
    if not rest.isEmpty():
        # block i * n_rest + j holds all rows of block i and the j-th share of the rows that stayed apart
        j = F.pmod(F.xxhash64("id", F.lit(2)), F.col("n_rest")).cast("int")
        mine = F.transform(F.sequence(F.lit(0), F.col("n_rest") - 1), lambda x: F.col("own") * F.col("n_rest") + x)
        theirs = F.transform(all_blocks, lambda x: x * F.col("n_rest") + j)
        crossed = apart.join(rest, "cluster").withColumn("blocks", F.when(F.col("apart"), F.array_union(mine, theirs)).otherwise(mine))
        parts = connected_components(links.union(confirmed(crossed)))
    joined = sets.select("print", "id").join(parts, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return sketches.join(joined, "print", "left").select(
        F.col("id").alias(id), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col(id) == F.col("component_id"), F.lit(False)))


def keep_one(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row of each group of texts that share `percent` percent, the one with the smallest id; rows without an id come last."""
    rows = docs.withColumn("_row", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    found = find(rows, "_row", text, percent).select("_row", "component_id").distinct()
    order = F.struct(F.col(id).isNull().alias("none"), F.col(id).alias("id"), F.col("_row").alias("row"))
    first = (rows.select("_row", order.alias("order")).distinct().join(found, "_row").groupBy("component_id").agg(F.min("order").alias("order"))
             .select(F.col("order.row").alias("_row")))
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
