"""Sharding by fixed virtual slots.

Every record hashes into one of a fixed number of virtual slots.  Shards own
slots, not records: a small table maps each slot to its shard, and rebalancing
edits that table.  Only the per-slot totals, one row per slot, reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int"


def sized_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus one), CRC-32 of the text and its virtual slot.

    A null text has no bytes.  Records without an id hash by their text.
    """
    data = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return docs.select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(slots))
        .cast("int").alias("virtual_slot"))


def slot_loads(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and records of every virtual slot in use (at most one entry per slot)."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    return {r.virtual_slot: (r.bytes, r.n) for r in rows}


def build_slot_map(loads: dict[int, tuple[int, int]], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Give each slot, heaviest first, to the shard that holds the fewest bytes."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, (0, 0))[0], s)):
        held, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (held + loads.get(slot, (0, 0))[0], shard))
    return placed


def rebalance(slot_map: dict[int, int], loads: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """Edit a map for new loads or more shards, moving as few slots as it can.

    Slots leave only shards above the mean load and go only to the emptiest
    shard, and only while the move narrows the gap between the two.
    """
    edited, held, owned = dict(slot_map), [0] * shards, [[] for _ in range(shards)]
    for slot, shard in slot_map.items():
        size = loads.get(slot, (0, 0))[0]
        if size:
            held[shard] += size
            owned[shard].append((size, slot))
    while True:
        full, empty = max(range(shards), key=held.__getitem__), min(range(shards), key=held.__getitem__)
        gap = held[full] - held[empty]
        fits = [x for x in owned[full] if x[0] <= gap // 2]
        if not fits:
            return edited
        size, slot = max(fits)
        owned[full].remove((size, slot))
        owned[empty].append((size, slot))
        held[full] -= size
        held[empty] += size
        edited[slot] = empty


def save_slot_map(spark: SparkSession, slot_map: dict[int, int], version: int, path: str) -> None:
    """Append one version of the map; earlier versions stay readable."""
    spark.createDataFrame([(version, k, v) for k, v in sorted(slot_map.items())], MAP_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(path)


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, dict[int, int]]:
    """One version of the map, the latest by default."""
    saved = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = saved.agg(F.max("version")).first()[0]
    return version, {r.virtual_slot: r.shard for r in saved.where(F.col("version") == version).collect()}


def next_slot_map(spark: SparkSession, path: str, loads: dict[int, tuple[int, int]], shards: int, slots: int) -> dict[int, int]:
    """Rebalance the latest saved map for new loads, or build the first one, and save it as the next version."""
    try:
        version, slot_map = load_slot_map(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        version, slot_map = None, {}
    if version is None:
        version, slot_map = -1, build_slot_map(loads, shards, slots)
    elif len(slot_map) != slots or max(slot_map.values()) >= shards:
        raise ValueError(f"the map in {path} has {len(slot_map)} slots on {max(slot_map.values()) + 1} shards; "
                         f"it can't serve {slots} slots on {shards} shards")
    else:
        slot_map = rebalance(slot_map, loads, shards)
    save_slot_map(spark, slot_map, version + 1, path)
    return slot_map


def place_records(records: DataFrame, slot_map: dict[int, int], loads: dict[int, tuple[int, int]]) -> DataFrame:
    """Add each record's shard and its gapless place (``slot``) within the shard.

    A record's place is the number of records in the shard's earlier virtual
    slots plus its rank within its own, so no window spans a whole shard.
    """
    before: dict[int, int] = {}
    table: list[tuple[int, int, int]] = []
    for virtual_slot in sorted(loads):
        shard = slot_map[virtual_slot]
        table.append((virtual_slot, shard, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + loads[virtual_slot][1]
    owners = records.sparkSession.createDataFrame(table, "virtual_slot int, shard int, first_place long")
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (records.withColumn("rank", rank).join(F.broadcast(owners), "virtual_slot")  # one row per virtual slot
            .withColumn("slot", F.col("first_place") + F.col("rank") - 1).drop("first_place", "rank"))


def shard_documents(docs: DataFrame, shards: int = 8, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Place all documents into shards of nearly equal bytes.

    With ``map_path``, the slot map saved there is rebalanced and saved as a new
    version, so that few documents move when the corpus has grown.

    Returns doc_id, size, text_crc32, law, shard, slot, grown_shard and
    virtual_slot.  The law is ``bytes``; ``grown_shard`` belongs to placement
    by key alone and is null.  Repeated rows are placed one by one; an empty
    table gives no rows.  Other columns are ignored.
    """
    records = sized_records(docs, slots)
    loads = slot_loads(records)
    slot_map = next_slot_map(docs.sparkSession, map_path, loads, shards, slots) if map_path else build_slot_map(loads, shards, slots)
    placed = place_records(records, slot_map, loads)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
