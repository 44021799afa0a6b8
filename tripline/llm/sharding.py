"""Sharding by fixed virtual slots and a versioned map from slots to shards."""

from __future__ import annotations

import heapq
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline.llm.shared import cut

#: Virtual slots. Fixed for the life of a data set: records never change slots, slots change shards.
SLOTS = 4096


class ShardMap(NamedTuple):
    """One version of the map; shards[i] is the shard of slot i."""

    version: int
    shards: list[int]


def slot_of(key: Column) -> Column:
    """The virtual slot of a record, from its key alone."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def slot_sizes(records: DataFrame) -> list[tuple[int, int]]:
    """(bytes, records) of every slot, from `records` (slot, size): SLOTS entries at any data size."""
    sizes = [(0, 0)] * SLOTS
    for slot, size, n in records.groupBy("slot").agg(F.sum("size"), F.count("*")).collect():
        sizes[slot] = (size, n)
    return sizes


def new_map(sizes: list[tuple[int, int]], shards: int) -> ShardMap:
    """Version 1: the largest slots first, each to the shard with the fewest bytes so far."""
    loads, owner = [(0, shard) for shard in range(shards)], [0] * SLOTS
    for slot in sorted(range(SLOTS), key=lambda s: (-sizes[s][0], s)):
        load, owner[slot] = loads[0]
        heapq.heapreplace(loads, (load + sizes[slot][0], owner[slot]))
    return ShardMap(1, owner)


def rebalanced(old: ShardMap, sizes: list[tuple[int, int]], shards: int, slack: float = 0.01) -> ShardMap:
    """The next version for `shards` shards, moving slots only off removed or overfull shards.

    A shard is overfull while it holds over 1 + `slack` times the mean; a
    slot moves only if the emptiest shard is still lighter with it than the
    shard that it leaves.
    """
    owner, loads = list(old.shards), [0] * shards
    homeless = [slot for slot in range(SLOTS) if owner[slot] >= shards]
    for slot in range(SLOTS):
        if owner[slot] < shards:
            loads[owner[slot]] += sizes[slot][0]
    full = (1 + slack) * sum(size for size, _ in sizes) / shards
    for slot in sorted(range(SLOTS), key=lambda s: (-sizes[s][0], s)):
        at, to, size = owner[slot], loads.index(min(loads)), sizes[slot][0]
        if at < shards and loads[at] > full and loads[to] + size < loads[at]:
            loads[at] -= size
            homeless.append(slot)
            owner[slot] = shards
        if owner[slot] >= shards:
            owner[slot] = to
            loads[to] += size
    return ShardMap(old.version + 1, owner)


def save_map(spark: SparkSession, shard_map: ShardMap, folder: str) -> None:
    """Add this version to the table of maps in `folder`; a version that is there already is an error."""
    slots = spark.range(SLOTS).select(F.col("id").cast("int").alias("slot"), F.get(F.lit(shard_map.shards), "id").alias("shard"))
    slots.coalesce(1).write.mode("error").parquet(f"{folder}/version={shard_map.version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> ShardMap:
    """A version of the map in `folder`, by default the latest."""
    maps = spark.read.option("basePath", folder).parquet(folder)
    version = version or maps.agg(F.max("version")).first()[0]
    return ShardMap(version, [r.shard for r in maps.where(F.col("version") == version).orderBy("slot").collect()])


def current_map(spark: SparkSession, folder: str, sizes: list[tuple[int, int]], shards: int) -> ShardMap:
    """The latest map in `folder`, edited first if it no longer suits these slot sizes and `shards`.

    An edit is stored as the next version and read back. Where no slot has to
    move, the latest version stays. A folder without maps gets version 1.
    """
    try:
        old = load_map(spark, folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        old = None
    new = rebalanced(old, sizes, shards) if old else new_map(sizes, shards)
    if old and new.shards == old.shards:
        return old
    save_map(spark, new, folder)
    return load_map(spark, folder, new.version)


def assign(docs: DataFrame, maps: str, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot, shard, place, map_version) for every document of `docs` (doc_id, text).

    `maps` is the folder that keeps the versions of this data set's map. A
    later call with more documents or other `shards` starts from the latest
    version, so that only slots which rebalancing needs change their shard.

    size is the text's UTF-8 bytes plus one (NULL: one). Shards get near
    equal bytes. place counts a shard's documents from 0 without gaps: slots
    follow one another, and a slot's documents are in doc_id order. An empty
    table gives no rows, and still a map.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = cut(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1).cast("bigint")).alias("size"),
            F.crc32(text).alias("text_crc32"),
            slot_of(F.col("doc_id")).alias("slot"),
        )
    )
    sizes = slot_sizes(records)
    version, owner = current_map(docs.sparkSession, maps, sizes, shards)
    filled, starts = [0] * shards, []
    for slot, (_, n) in enumerate(sizes):
        starts.append(filled[owner[slot]])
        filled[owner[slot]] += n
    in_slot = Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size")
    return records.select(
        "doc_id",
        "size",
        "text_crc32",
        F.col("slot").alias("virtual_slot"),
        F.get(F.lit(owner), "slot").alias("shard"),
        (F.get(F.lit(starts), "slot") + F.row_number().over(in_slot) - F.lit(1).cast("bigint")).alias("place"),
        F.lit(version).alias("map_version"),
    )


def write_shards(docs: DataFrame, folder: str, shard_map: ShardMap) -> None:
    """Write `docs`, all columns, as one folder per shard, in files that follow the data's size."""
    placed = docs.withColumn("shard", F.get(F.lit(shard_map.shards), slot_of(F.col("doc_id"))))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
