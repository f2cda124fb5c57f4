"""Put records into shards of equal size through a fixed number of virtual slots.

A record's key decides its slot for good.  Which shard a slot belongs to is
kept in a small versioned map.  To rebalance, or to add a shard, edit the map
and move only the slots that it moves.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes bigint, first_position bigint"


def with_slots(records: DataFrame, key: str, text: str, slots: int = SLOTS) -> DataFrame:
    """``key``, virtual_slot, size (UTF-8 bytes of the text plus 1; null has none) and text_crc32 of every record."""
    body = F.coalesce(F.col(text), F.lit(""))
    return records.select(
        F.col(key),
        F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("virtual_slot"),
        (F.octet_length(body) + F.lit(1).cast("long")).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
    )


def slot_loads(placed: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of every slot that has any: at most as many entries as there are slots."""
    rows = placed.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    return {r["virtual_slot"]: (r["bytes"], r["n"]) for r in rows}


def rebalance(owners: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a slot-to-shard map until the shards' bytes are nearly equal.

    Largest slots first, a slot stays in its shard while that has no more than
    its share; the others, mostly small ones, go to whichever shard is
    smallest.  A shard number of ``shards`` or more is being given up.
    """
    share = sum(sizes.values()) / shards
    loads, moved, out = [0] * shards, [], {}
    for slot in sorted(owners, key=lambda s: (-sizes.get(s, 0), s)):
        own, size = owners[slot], sizes.get(slot, 0)
        if own < shards and loads[own] + size <= share:
            out[slot] = own
            loads[own] += size
        else:
            moved.append(slot)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in moved:
        load, shard = heap[0]
        out[slot] = shard
        heapq.heapreplace(heap, (load + sizes.get(slot, 0), shard))
    return out


def map_table(spark: SparkSession, owners: dict[int, int], loads: dict[int, tuple[int, int]], version: int) -> DataFrame:
    """A version of the map as rows, with the position in its shard at which each slot's records begin."""
    rows, filled = [], {}
    for slot in sorted(owners):
        size, n = loads.get(slot, (0, 0))
        shard = owners[slot]
        rows.append((version, slot, shard, size, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + n
    return spark.createDataFrame(rows, MAP_SCHEMA)


def save_map(table: DataFrame, path: str) -> None:
    """Add a version to the stored map; earlier versions stay."""
    table.coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, by default the latest."""
    table = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == version)


def shard_records(placed: DataFrame, owners: DataFrame, key: str) -> DataFrame:
    """``placed`` with the shard of every record and its position there, counted from 0 without gaps.

    Records are numbered within their slot, so no task holds a whole shard, and
    continue where the shard's earlier slots end.  The map has a row a slot and
    is always small enough to broadcast.
    """
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, "text_crc32", "size")) - 1
    numbered = placed.withColumn("within", within).join(F.broadcast(owners), "virtual_slot")
    return numbered.select(
        key, "size", "text_crc32", "shard", (F.col("first_position") + F.col("within")).alias("position"), "virtual_slot", "version"
    )


def shard_by_bytes(records: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Put every record into one of ``shards`` shards whose bytes are nearly equal.

    Version 0 of the map deals the slots out in turn; version 1 is edited to
    balance the bytes, decides, and is stored under ``map_path`` if given.
    Null and empty texts weigh one byte, repeated rows are placed each, and an
    empty table gives an empty result.  Only a record larger than a shard's
    share can leave the shards unequal.
    """
    placed = with_slots(records, key, text, slots)
    loads = slot_loads(placed)
    dealt = {slot: slot % shards for slot in range(slots)}
    edited = rebalance(dealt, {slot: size for slot, (size, _) in loads.items()}, shards)
    table = map_table(records.sparkSession, edited, loads, version=1)
    if map_path:
        save_map(map_table(records.sparkSession, dealt, loads, version=0), map_path)
        save_map(table, map_path)
        table = load_map(records.sparkSession, map_path, 1)
    return shard_records(placed, table, key)
