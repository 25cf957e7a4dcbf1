"""Sharding by fixed virtual slots.

A record's slot is a hash of its id and never changes.  A stored, versioned map
says which shard holds each slot.  Rebalancing edits the map from the bytes
measured per slot: only the slots that leave an overfull shard move.  The map
and the sizes have one row per slot, whatever the number of records."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 16_384
MAP_SCHEMA = "slot int, shard int, slot_bytes long, slot_rows long, first_place long"


def with_slots(records: DataFrame, slots: int = SLOTS, carry: list[str] | None = None) -> DataFrame:
    """`records` (`carry` columns, by default all, as the struct `doc`) with `size` (UTF-8 bytes of the text, null
    none, plus 8) and virtual slot.  Records without an id are dealt by text."""
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return records.select(F.struct(*(carry or records.columns)).alias("doc"),
                          (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
                          F.pmod(key, F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_sizes(slotted: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot; at most one entry per virtual slot."""
    return {r.virtual_slot: (r.n_bytes, r.n_rows) for r in slotted.groupBy("virtual_slot").agg(
        F.sum("size").alias("n_bytes"), F.count("*").alias("n_rows")).collect()}


def rebalanced(shard_of: dict[int, int], sizes: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """A new slot-to-shard map whose shards hold nearly equal bytes.

    Each shard keeps its largest slots as far as they fit into the mean; the
    others go, largest first, to the shard with the fewest bytes."""
    mean = sum(n for n, _ in sizes.values()) / shards
    largest_first = sorted(shard_of, key=lambda s: (-sizes.get(s, (0, 0))[0], s))
    held, new, moving = [0] * shards, {}, []
    for slot in largest_first:
        shard, size = shard_of[slot], sizes.get(slot, (0, 0))[0]
        if shard < shards and held[shard] + size <= mean:
            held[shard] += size
            new[slot] = shard
        else:
            moving.append(slot)
    heap = [(n, shard) for shard, n in enumerate(held)]
    heapq.heapify(heap)
    for slot in moving:
        n, shard = heapq.heappop(heap)
        new[slot] = shard
        heapq.heappush(heap, (n + sizes.get(slot, (0, 0))[0], shard))
    return new


def write_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int], sizes: dict[int, tuple[int, int]]) -> None:
    """Store one version of the map under `path`; earlier versions stay."""
    rows, place = [], {}
    for slot in sorted(shard_of):
        n_bytes, n_rows = sizes.get(slot, (0, 0))
        first = place.get(shard_of[slot], 0)
        rows.append((slot, shard_of[slot], n_bytes, n_rows, first))
        place[shard_of[slot]] = first + n_rows
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def shard_records(records: DataFrame, shards: int, map_path: str, slots: int = SLOTS,
                  carry: list[str] | None = None) -> DataFrame:
    """Deal `records` (doc_id and text needed) over `shards` of near-equal bytes.

    Writes version 1 of the map (slots dealt in turn) and version 2 (edited by
    the measured bytes) under `map_path`, a new folder.  Returns every record
    (`carry` columns as the struct `doc`) with size, virtual_slot, shard and `place`, its gapless
    position in the shard."""
    spark = records.sparkSession
    slotted = with_slots(records, slots, carry)
    sizes = slot_sizes(slotted)
    first = {slot: slot % shards for slot in range(slots)}
    write_map(spark, map_path, 1, first, sizes)
    write_map(spark, map_path, 2, rebalanced(first, sizes, shards), sizes)
    current = F.broadcast(read_map(spark, map_path, 2).select(F.col("slot").alias("virtual_slot"), "shard", "first_place"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("size", "doc")) - 1
    return slotted.withColumn("within", within).join(current, "virtual_slot").select(
        "doc", "size", "virtual_slot", "shard", (F.col("first_place") + F.col("within")).alias("place"))

