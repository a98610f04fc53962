"""Mix sources to target weights by pivotal dependent rounding of whole-document copies."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .ranks import number_rows
from .words import SPACE_PATTERN, mix

CHUNK_ROWS = 200_000  # rows that one pass of the reduction rounds together
FAN_IN = 64
LARGEST = 8  # rows that the last step of a source tries to change


def targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """Add `target` to a table of `source` and `source_size`.

    Sources take the weights in code-point order, null last, over and over. The total size
    is shared by weight; a share above `max_repeat` times its source is cut to that, and the
    excess is shared by weight among the rest until none is above.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    open_ = (number_rows(sizes, F.col("source").asc_nulls_last()).withColumn("weight", weight).drop("number")
             .withColumn("most", F.lit(float(max_repeat)) * F.col("source_size")).checkpoint())
    total, level = open_.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while True:  # each pass caps at least one more source, and few passes are ever needed
        capped = F.col("most") <= level * F.col("weight")
        row = open_.agg(F.sum(F.when(capped, F.col("most"))).alias("full"), F.sum(F.when(~capped, F.col("weight"))).alias("weight")).first()
        new = (total - (row["full"] or 0.0)) / row["weight"] if row["weight"] else level
        if new <= level:
            break
        level = new
    return open_.select("source", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def _round(batches: Iterator[pa.RecordBatch], seed: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Round one stream sorted by group: pass size between an open row and the next until one of them is whole.

    The open row that a group ends with keeps its share, or is settled in the `last` pass.
    """
    group, held, done = None, None, []
    for batch in batches:
        rows = list(zip(*(c.to_pylist() for c in batch.columns)))
        coins = mix(np.array([r[1] for r in rows], np.int64).view(np.uint64) + np.uint64(seed)) / 2.0**64
        for (g, key, size, share), coin in zip(rows, coins):
            if g != group:
                yield _rows(group, _close(done, held, last))
                group, held, done = g, None, []
            elif not last and len(done) >= 10_000:
                yield _rows(group, done)
                done = []
            if held is None:
                held = (key, size, share)
                continue
            other, s, p = held
            up, down = min((1 - p) * s, share * size), min(p * s, (1 - share) * size)  # size that the open row can gain, and lose
            step = up if coin * (up + down) < down else -down
            pair = [(other, s, _snap(p + step / s)), (key, size, _snap(share - step / size))]
            done += [row for row in pair if row[2] in (0, 1)]
            held = next((row for row in pair if row[2] not in (0, 1)), None)
    yield _rows(group, _close(done, held, last))


def _snap(share: float) -> float:
    return float(round(share)) if abs(share - round(share)) < 1e-9 else share


def _fit(rows: list[tuple], left: float) -> tuple[float, list[tuple]]:
    """Take or leave whole rows, the largest first, wherever that brings the sum nearer; `left` is the size still missing."""
    out = []
    for key, size, share in rows:
        change = size if share == 0 else -size
        if abs(left - change) < abs(left):
            left, share = left - change, 1.0 - share
        out.append((key, size, share))
    return left, out


def _close(done: list[tuple], held: tuple | None, last: bool) -> list[tuple]:
    """Settle the last open row of a group and make up for it with whole rows.

    The open row is tried both ways. If a gap remains, each of the largest rows is changed in turn and the
    others fill up around it; the nearest sum wins.
    """
    if held is None or not last:
        return done + [held] * (held is not None)
    key, size, share = held
    rows = sorted(done, key=lambda row: (-row[1], row[0]))
    tries = [(way, *_fit(rows, (share - way) * size)) for way in (0.0, 1.0)]
    for i in range(min(len(rows), LARGEST)):
        if min(abs(left) for _, left, _ in tries) < 1:
            break
        k, s, taken = rows[i]
        for way in (0.0, 1.0):
            left, others = _fit(rows[:i] + rows[i + 1 :], (share - way) * size + (s if taken else -s))
            tries.append((way, left, [*others, (k, s, 1.0 - taken)]))
    way, _, rows = min(tries, key=lambda t: abs(t[1]))
    return [*rows, (key, size, way)]


def _rows(group: int | None, rows: list[tuple]) -> pa.RecordBatch:
    key, size, share = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array([group] * len(rows), pa.int64()), pa.array(key, pa.int64()), pa.array(size, pa.int64()),
                            pa.array(share, pa.float64())], names=["group", "key", "size", "share"])


def copies(docs: DataFrame, size: str = "size", source: str = "source", id: str = "doc_id", weights: Sequence[float] = (1, 2, 3),
           max_repeat: int = 3, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document: `id`, `source`, `size`, `rows`, `source_size`, `target`, `copies`.

    Rows that agree in id, source and size form one unit (`rows` of them), taken equally
    often. A unit's expected copies are its source's target over the source's size. The
    whole part is certain. Fractions are rounded in pairs: size moves at random from one
    unit to another until one of them is whole, so a source's sum stays at its target. The
    last open unit is made up for by the units that bring the sum nearest. Chunks leave one open unit per source each, and a tree of
    further passes combines these. Same rows and seed, same result.
    """
    checkpoint_dir(docs.sparkSession)
    units = (docs.select(F.col(id).alias("id"), F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"))
             .groupBy("id", "source", "size").agg(F.count("*").alias("rows")))
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
    aims = targets(sizes.drop("units"), weights, max_repeat)
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    planned = (units.join(aims, units["source"].eqNullSafe(aims["source"])).drop(aims["source"])
               .withColumn("each", each)
               .withColumns({"whole": F.floor("each"), "key": F.xxhash64("id", "source", "size"), "group": F.xxhash64(F.coalesce("source", F.lit("\0")))})
               .checkpoint())
    open_ = planned.where("each > whole AND size > 0").select("group", "key", (F.col("size") * F.col("rows")).alias("size"), (F.col("each") - F.col("whole")).alias("share"))
    chunks = max(1, -(-open_.count() // CHUNK_ROWS))
    done = []
    while True:
        last = chunks == 1
        dealt = open_.repartition(chunks, F.pmod("key", F.lit(chunks))) if not last else open_.repartition(F.col("group"))
        rounded = (dealt.sortWithinPartitions("group", F.desc("size"), "key")
                   .mapInArrow(lambda b, last=last: _round(b, seed, last), "group long, key long, size long, share double").checkpoint())
        done.append(rounded.where("share = 0 OR share = 1"))
        if last:
            break
        open_ = rounded.where("share > 0 AND share < 1")
        chunks = -(-chunks // FAN_IN)
    extra = done[0]
    for part in done[1:]:
        extra = extra.union(part)
    return (planned.join(extra.select("group", "key", F.col("share").alias("extra")), ["group", "key"], "left")
            .select(F.col("id").alias(id), "source", "size", "rows", "source_size", "target",
                    (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies")))


def resample(docs: DataFrame, text: str = "text", id: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """Repeat or drop the rows of `docs` so that each source's words come near its target; columns stay as they are."""
    size = F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACE_PATTERN), "")).cast("long")
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id).alias("id"), F.col(source).alias("source"), size.alias("size"))
    taken = copies(sized, id="id", **options).where("copies > 0").select("copies", *[F.col(c).alias(f"{c}_taken") for c in ("id", "source", "size")])
    match = F.col("id").eqNullSafe(F.col("id_taken")) & F.col("source").eqNullSafe(F.col("source_taken")) & (F.col("size") == F.col("size_taken"))
    return sized.join(taken, match).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
