"""Shards of equal size through fixed virtual slots.

Records hash into thousands of slots.  A small, versioned table maps slots to shards, so
balancing and growing move whole slots by editing that table, and no record is hashed anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
#: Bytes that a record takes beside its text.
RECORD_BYTES = 8


def with_slot(records: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``virtual_slot``, from the key's hash, and ``size`` in bytes (null text: none)."""
    return records.withColumns({
        "virtual_slot": F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int"),
        "size": (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long"),
    })


def balance(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """A shard for each slot, by slot sizes; slots without records have size 0.

    Without a ``current`` map, slots go largest first to the shard that is smallest then.
    With one, slots stay where they are, but for those of shards that no longer exist and
    those that move from a shard above the mean to the smallest one while that narrows the
    gap between the two.
    """
    placed = {s: k for s, k in (current or {}).items() if k < shards}
    held: dict[int, list[tuple[int, int]]] = {k: [] for k in range(shards)}
    for slot, shard in placed.items():
        held[shard].append((sizes.get(slot, 0), slot))
    load = {k: sum(n for n, _ in own) for k, own in held.items()}
    queue = [(n, k) for k, n in load.items()]
    heapq.heapify(queue)
    loose = sorted((s for s in range(SLOTS) if s not in placed), key=lambda s: (-sizes.get(s, 0), s))
    mean = sum(sizes.values()) / shards
    for shard in sorted(load, key=load.get, reverse=True) if current else []:
        for size, slot in sorted(held[shard], reverse=True):
            least = queue[0]
            if load[shard] > mean and size and least[0] + size < load[shard]:
                load[shard] -= size
                heapq.heapreplace(queue, (least[0] + size, least[1]))
                load[least[1]] += size
                placed[slot] = least[1]
    queue = [(n, k) for k, n in load.items()]
    heapq.heapify(queue)
    for slot in loose:
        n, shard = queue[0]
        placed[slot] = shard
        heapq.heapreplace(queue, (n + sizes.get(slot, 0), shard))
    return placed


def slot_sizes(records: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Records and bytes of each virtual slot that has any."""
    return with_slot(records, key, text).groupBy("virtual_slot").agg(
        F.count("*").alias("records"), F.sum("size").alias("bytes"))


def save_map(spark: SparkSession, sizes: DataFrame, shards: int, folder: str, version: int = 1) -> DataFrame:
    """Write and return version ``version`` of the slot map, edited from the one before it.

    A row has the slot, its shard, and ``first``: how many records of its shard come before
    it when the shard lists its slots in order.
    """
    found = {r["virtual_slot"]: r for r in sizes.collect()}  # SLOTS rows at most
    current = None
    if version > 1:
        before = spark.read.parquet(f"{folder}/version={version - 1}")
        current = {r["virtual_slot"]: r["shard"] for r in before.collect()}
    placed = balance({s: r["bytes"] for s, r in found.items()}, shards, current)
    rows, first = [], dict.fromkeys(range(shards), 0)
    for place, (slot, shard) in enumerate(sorted(placed.items(), key=lambda x: (x[1], x[0]))):
        rows.append((slot, shard, place, first[shard]))
        first[shard] += found[slot]["records"] if slot in found else 0
    path = f"{folder}/version={version}"
    spark.createDataFrame(rows, "virtual_slot int, shard int, place int, first long").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def write_shards(records: DataFrame, slot_map: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all records in one folder for each shard, and return what was written.

    Adds ``size``, ``slot`` (the record's position in its shard, from 0 without gaps),
    ``virtual_slot`` and ``shard``; columns of these names are replaced.  A record with a
    null key has a slot like any other, and records with equal keys share one.  An empty table
    gives no rows.
    """
    placed = with_slot(records.drop("slot", "shard", "place", "first"), key, text).join(
        F.broadcast(slot_map), "virtual_slot")
    # Slots in map order keep a shard's records in few tasks, and so in few files.
    ordered = placed.repartitionByRange("place")
    position = F.row_number().over(Window.partitionBy("place").orderBy(key))
    placed = ordered.withColumn("slot", (F.col("first") + position - 1).cast("long")).drop("place", "first")
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    return records.sparkSession.read.schema(placed.schema).parquet(folder)
