"""Sharding over fixed virtual slots and a versioned map from slots to shards.

Records are hashed into thousands of slots for good. What changes is the map: a new
version moves whole slots from heavy shards to light ones, and all else stays in place.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.storage import shared_folder, written

SLOTS = 8192


def virtual_slot(key: Column, content: Column, slots: int = SLOTS) -> Column:
    """The slot of a record by its key; records without a key are spread by their content."""
    return F.pmod(F.xxhash64(key, F.when(key.isNull(), content)), F.lit(slots)).cast("int")


def rebalance(shards: dict[int, int], sizes: dict[int, int], n_shards: int) -> dict[int, int]:
    """A new map with near equal bytes per shard, by moving few slots of the old one.

    The heaviest shard gives the lightest one the slot that comes nearest to half of their
    difference, until no move brings the two closer. New shards begin empty.
    """
    shards = dict(shards)
    held: dict[int, set[int]] = {s: set() for s in range(n_shards)}
    for slot, shard in shards.items():
        held.setdefault(shard, set()).add(slot)
    total = {s: sum(sizes.get(x, 0) for x in slots) for s, slots in held.items()}
    while len(total) > 1:
        light, heavy = min(total, key=lambda s: (total[s], s)), max(total, key=lambda s: (total[s], -s))
        gap = total[heavy] - total[light]
        movable = [(abs(gap - 2 * sizes[x]), x) for x in held[heavy] if 0 < sizes.get(x, 0) < gap]
        if not movable:
            break
        slot = heapq.nsmallest(1, movable)[0][1]
        held[heavy].remove(slot)
        held[light].add(slot)
        shards[slot] = light
        total[heavy] -= sizes[slot]
        total[light] += sizes[slot]
    return shards


def save_map(spark: SparkSession, folder: str, version: int, shards: dict[int, int]) -> None:
    """Store a version of the map; an existing version is never replaced."""
    rows = spark.createDataFrame(sorted(shards.items()), "virtual_slot int, shard int").coalesce(1)
    rows.write.mode("error").parquet(f"{folder}/version={version}")


def newest_version(spark: SparkSession, folder: str) -> int | None:
    """The latest stored version of a map; None where there is none yet."""
    try:
        return spark.read.parquet(folder).agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    return {r.virtual_slot: r.shard for r in spark.read.parquet(f"{folder}/version={version}").collect()}


def shard_records(docs: DataFrame, n_shards: int, map_folder: str, slots: int = SLOTS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Place every row in one of the shards so that their bytes are near equal.

    The newest map in the folder is rebalanced by the bytes of ``docs`` and stored as the
    next version: when the table has grown or there are more shards, few slots move, and
    all other rows stay in their shards. A new folder begins with version 0, which deals
    the slots out in turn. A row's size is its text's UTF-8 bytes plus 1 (null: 1). Returns
    the key, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``position`` (from 0 without
    gaps in each shard) and ``map_version``. A single row cannot be split, so a text longer
    than a shard's share leaves its shard heavier.
    """
    spark, content = docs.sparkSession, F.coalesce(F.col(text), F.lit(""))
    records = written(
        docs.select(
            F.col(key), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content.cast("binary")).alias("text_crc32"),
            virtual_slot(F.col(key), F.col(text), slots).alias("virtual_slot"),
        ),
        "records",
    )
    filled = {r[0]: (r[1], r[2]) for r in records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    version = newest_version(spark, map_folder)
    if version is None:
        version = 0
        save_map(spark, map_folder, version, {s: s % n_shards for s in range(slots)})
    shards = load_map(spark, map_folder, version)
    if len(shards) != slots or max(shards.values()) >= n_shards:
        raise ValueError("a stored map keeps its number of slots, and shards are only added")
    shards = rebalance(shards, {s: n for s, (n, _) in filled.items()}, n_shards)
    save_map(spark, map_folder, version + 1, shards)
    before, rows = [0] * n_shards, []
    for slot, shard in sorted(shards.items()):
        rows.append((slot, shard, before[shard]))
        before[shard] += filled.get(slot, (0, 0))[1]
    places = spark.createDataFrame(rows, "virtual_slot int, shard int, before long")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, "text_crc32", "size"))
    return (
        records.withColumn("row", within)
        .join(places, "virtual_slot")
        .select(key, "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("row") - 1).alias("position"), F.lit(version + 1).alias("map_version"))
    )


def new_map_folder(spark: SparkSession, name: str) -> str:
    """A folder for the versions of a map, beside the session's other shared tables."""
    return f"{shared_folder(spark)}/{name}"
