"""Sharding by fixed virtual slots.

Every record hashes into one of a few thousand slots, which never changes. A small
versioned table maps slots to shards. Bytes and rows are summed per slot, and
rebalancing edits the map: it moves whole slots from the fullest shards to the
emptiest until sizes are near equal, and stores the result as a new version.

A hot source or group of copies has many ids and so falls into many slots. A null text
has no bytes; a row counts one byte more than its text. Repeated ids share a slot.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SLOTS = 8192
SLOT_SEED = "slot"


def with_slots(docs: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """``doc_id``, its virtual slot ``vslot``, ``size`` in bytes and the text's CRC-32."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id",
        F.pmod(F.xxhash64(F.lit(SLOT_SEED), F.col("doc_id").cast("long")), F.lit(n_slots)).cast("int").alias("vslot"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )


def slot_sizes(slotted: DataFrame) -> DataFrame:
    """Bytes and rows of each slot; at most one row a slot."""
    return slotted.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def first_map(n_shards: int, n_slots: int = N_SLOTS) -> dict[int, int]:
    """Version 0 of a map: slots dealt out in turn."""
    return {slot: slot % n_shards for slot in range(n_slots)}


def rebalance(slots: dict[int, int], sizes: dict[int, int], n_shards: int) -> dict[int, int]:
    """Edit a slot-to-shard map until no move or swap of slots evens out its extremes.

    Works on the slot table alone, whose size is fixed. Shards beyond the map's own
    start empty and fill up by the moves.
    """
    slots = dict(slots)
    held: list[dict[int, int]] = [{} for _ in range(n_shards)]
    for slot, shard in slots.items():
        held[shard][slot] = sizes.get(slot, 0)
    totals = [sum(x.values()) for x in held]
    heap = [(-t, s) for s, t in enumerate(totals)]
    heapq.heapify(heap)
    while heap:
        total, full = heapq.heappop(heap)
        if -total != totals[full]:
            continue
        low = min(range(n_shards), key=lambda s: (totals[s], s))
        gap = totals[full] - totals[low]
        move = best_move(held[full], held[low], gap)
        if move is None:
            break
        out, back = move
        for slot, source, target in ((out, full, low), (back, low, full)):
            if slot is not None:
                size = held[source].pop(slot)
                held[target][slot] = size
                totals[source] -= size
                totals[target] += size
                slots[slot] = target
        heapq.heappush(heap, (-totals[full], full))
        heapq.heappush(heap, (-totals[low], low))
    return slots


def best_move(full: dict[int, int], low: dict[int, int], gap: int) -> tuple[int, int | None] | None:
    """The slot to move, and the one to give back if any, that best halve the gap."""
    backs = sorted([(0, -1), *((size, slot) for slot, size in low.items())])
    outs = sorted((size, slot) for slot, size in full.items())
    best, found, i = gap, None, 0
    for size, slot in outs:
        while i + 1 < len(backs) and abs(gap - 2 * (size - backs[i + 1][0])) <= abs(gap - 2 * (size - backs[i][0])):
            i += 1
        left = abs(gap - 2 * (size - backs[i][0]))
        if size > backs[i][0] and left < best:
            best, found = left, (slot, None if backs[i][1] < 0 else backs[i][1])
    return found


def save_map(spark: SparkSession, slots: dict[int, int], path: str, version: int) -> None:
    """Store a version of the map beside the earlier ones."""
    rows = [(version, slot, shard) for slot, shard in sorted(slots.items())]
    spark.createDataFrame(rows, "version int, vslot int, shard int").coalesce(1).write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> dict[int, int]:
    """A stored version of the map, the latest by default."""
    stored = spark.read.parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return {r.vslot: r.shard for r in stored.where(F.col("version") == version).collect()}


def balanced_map(slotted: DataFrame, n_shards: int, n_slots: int = N_SLOTS) -> dict[int, int]:
    """The first map of ``n_shards``, rebalanced by the bytes of each slot."""
    sizes = {r.vslot: r.bytes for r in slot_sizes(slotted).collect()}
    return rebalance(first_map(n_shards, n_slots), sizes, n_shards)


def assign_shards(slotted: DataFrame, slots: dict[int, int]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, without gaps from 0.

    Places run slot by slot, so they need only each slot's row count and an order
    within a slot; no task sees a whole shard.
    """
    spark = slotted.sparkSession
    shards = spark.createDataFrame(sorted(slots.items()), "vslot int, shard int")
    before = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    counts = slot_sizes(slotted).select("vslot", "rows")
    places = shards.join(counts, "vslot").withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("vslot").orderBy("doc_id", "text_crc32", "size")) - 1
    return (
        slotted.withColumn("within", within)
        .join(F.broadcast(places.drop("rows")), "vslot")
        .withColumn("slot", F.col("first") + F.col("within"))
        .drop("within", "first")
    )
