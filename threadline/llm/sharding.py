"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which the rows of one shard are cut while they are numbered.
SLOT_PARTS = 512


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key.

    Each key follows its own random sequence of growing jumps; its shard is the
    last jump below ``shards``. One more shard therefore only takes keys whose
    next jump lands on it.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    while len(active):
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[active] >> np.uint64(33)).astype(np.float64) + 1
        jump = ((shard[active] + 1) * (2.0**31 / draw)).astype(np.int64)
        stays = jump < shards
        active = active[stays]
        shard[active] = jump[stays]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a column's value, decided by the value and the shard count only."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards), pa.int32())

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", order: tuple[Column, Column] | None = None) -> DataFrame:
    """Add ``shard`` and a gapless ``slot`` from 0 within each shard.

    Slots follow ``order`` if it is given: a column that divides the rows into
    consecutive parts, none too large for a task, and the place within a part.

    Rows with a null key share one shard; columns named ``shard`` or ``slot`` are
    replaced. Rows are numbered within parts of a shard, after the counts of the
    parts before, so no task sorts a whole shard and a key that repeats often is
    spread by its text. An empty table stays empty.
    """
    hashed = F.pmod(F.xxhash64(F.col(key), F.crc32(F.coalesce(F.col(text), F.lit(""))), F.lit("slot")), F.lit(SLOT_PARTS))
    part, place = order or (hashed, F.struct(F.col(key), F.xxhash64(text)))
    placed = docs.withColumns({"shard": shard_of(F.col(key), shards), "__part": part, "__place": place})
    before = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "__part").agg(F.count("*").alias("__rows"))
              .select("shard", "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy("shard", "__part").orderBy("__place")
    # without an order there are at most shards * SLOT_PARTS starts
    return (placed.withColumn("__row", F.row_number().over(inside))
            .join(starts if order else F.broadcast(starts), ["shard", "__part"])
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard",
                    (F.col("__start") + F.col("__row") - 1).alias("slot")))
