"""Shards of near-equal size, through fixed virtual slots.

Every record is hashed into one of a few thousand slots that never change.
The bytes of each slot are summed, and a small map sends slots to shards so
that the shards' bytes come out near equal. The map is a versioned table:
when shards are added or data has grown unevenly, a new version is written in
which only as many slots move as the balance needs; records never rehash.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
MAP_SCHEMA = "version int, slot int, shard int"


def slot_of(*keys: Column | str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record: a hash of its key columns, null keys included."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def balance(weights: Mapping[int, int], shards: int, current: Mapping[int, int] | None = None, slots: int = SLOTS) -> dict[int, int]:
    """Map every slot to a shard so that the shards' weights are near equal.

    Without ``current`` the heaviest slots are placed first, each on the
    lightest shard. With ``current`` the map is edited: slots of shards that no
    longer exist are placed anew, then slots move from the heaviest to the
    lightest shard while a move lowers the difference. Ties go to the lower
    shard and slot, so equal input gives an equal map.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    chosen = {s: p for s, p in (current or {}).items() if p < shards}
    load = [0] * shards
    for s, p in chosen.items():
        load[p] += weights.get(s, 0)
    free = [(load[p], p) for p in range(shards)]
    heapq.heapify(free)
    for s in sorted(set(range(slots)) - set(chosen), key=lambda s: (-weights.get(s, 0), s)):
        w, p = heapq.heappop(free)
        chosen[s] = p
        load[p] = w + weights.get(s, 0)
        heapq.heappush(free, (load[p], p))
    while current:
        high, low = max(range(shards), key=lambda p: (load[p], -p)), min(range(shards), key=lambda p: (load[p], p))
        gap = load[high] - load[low]
        fits = [(weights.get(s, 0), -s) for s, p in chosen.items() if p == high and 0 < weights.get(s, 0) < gap]
        if not fits:
            break
        w, s = min(fits, key=lambda x: (abs(gap - 2 * x[0]), -x[1]))
        chosen[-s] = low
        load[high] -= w
        load[low] += w
    return chosen


def write_map(spark: SparkSession, path: str, mapping: Mapping[int, int], version: int) -> None:
    """Append one version of the slot-to-shard map to the table at ``path``."""
    rows = [(version, s, p) for s, p in sorted(mapping.items())]
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The given version of the map (slot, shard); the latest if none is named."""
    table = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == version).select("slot", "shard")


def slot_bytes(records: DataFrame, slot: str = "slot", size: str = "size") -> dict[int, int]:
    """Bytes per slot; at most one row per slot reaches the driver."""
    return {r[0]: r[1] for r in records.groupBy(slot).agg(F.sum(size)).collect()}


def assign_shards(records: DataFrame, mapping: DataFrame, order: list[str], slot: str = "slot", position: str = "position") -> DataFrame:
    """Add each record's ``shard`` and its place in the shard, counted from 0 without gaps.

    Rows are numbered within their virtual slot, and the rows of a shard's
    earlier slots are added, so no task sees a whole shard. Equal rows get
    different places.
    """
    counts = records.groupBy(slot).agg(F.count(F.lit(1)).alias("_n")).join(F.broadcast(mapping), slot)
    before = Window.partitionBy("shard").orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(slot, "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(slot).orderBy(*order))
    return (
        records.withColumn("_place", place)
        .join(F.broadcast(starts), slot)  # one row per slot at most
        .withColumn(position, (F.col("_before") + F.col("_place") - 1).cast("long"))
        .drop("_place", "_before")
    )
