"""Shards of near equal size through a fixed number of virtual slots.

Documents are hashed into thousands of slots that never change. A small table maps slots to
shards; balancing and rebalancing only edit that table, and every edit is a new version of it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.common import written
from kerbside.llm.running_totals import with_total_before
from kerbside.streaming.state import read_versions, write_version

SLOTS = 8192
SHARDS = 8
PARTS_PER_SLOT = 32            # a slot that holds one huge group of copies is numbered in parts

SLACK = 0.01                   # of a fair share: shards above it by less keep their slots

MAP_SCHEMA = "version int, slot int, shard int, bytes bigint, dealt_out array<bigint>"


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus one) and ``text_crc32`` of every row."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))


def with_slots(rows: DataFrame, dealt_out: Iterable[int] = (), slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``. Equal texts share a slot, except for the texts with a hash in ``dealt_out``: their
    copies are too heavy for one shard together, and each goes to the slot of its own hash."""
    slot = F.pmod("text_hash", F.lit(slots)).cast("int")
    own = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(slots)).cast("int")
    heavy = list(dealt_out)
    return rows.withColumn("virtual_slot", F.when(F.col("text_hash").isin(heavy), own).otherwise(slot) if heavy else slot)


def slot_bytes(rows: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot: at most one entry per slot, whatever the number of rows."""
    return {r["virtual_slot"]: r["bytes"] for r in rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def heavy_texts(placed_rows: DataFrame, sizes: dict[int, int], dealt_out: set[int], shards: int) -> set[int]:
    """Hashes of texts whose copies together outweigh a fair share; there are fewer than ``shards``.

    Such a text fills a slot that is too heavy, so only these slots are looked at.
    """
    total = sum(sizes.values())
    crowded = [slot for slot, size in sizes.items() if size * shards > total]
    if not crowded:
        return set()
    texts = placed_rows.where(F.col("virtual_slot").isin(crowded)).groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    return {r["text_hash"] for r in texts.where(F.col("bytes") * shards > total).collect()} - dealt_out


def balanced_map(sizes: dict[int, int], shards: int = SHARDS, slots: int = SLOTS) -> dict[int, int]:
    """Slot to shard: the largest slot goes to the lightest shard, and so on."""
    load, placed = [(0, s) for s in range(shards)], {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        total, shard = heapq.heappop(load)
        placed[slot] = shard
        heapq.heappush(load, (total + sizes.get(slot, 0), shard))
    return placed


def rebalanced(placed: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The map edited for new sizes or another number of shards: shards hand over what they have
    above the fair share. New shards take it, if there are any, and else the lightest ones."""
    fair, old = sum(sizes.values()) / shards, max(placed.values()) + 1
    load, moving = [0] * max(old, shards), []
    for slot, shard in placed.items():
        load[shard] += sizes.get(slot, 0)
    crowded = {shard for shard in range(shards) if load[shard] > (1 + SLACK) * fair}
    for slot in sorted(placed, key=lambda s: (-sizes.get(s, 0), s)):
        shard, size = placed[slot], sizes.get(slot, 0)
        if shard >= shards or shard in crowded and 0 < size <= load[shard] - fair:
            moving.append(slot)
            load[shard] -= size
    edited = dict(placed)
    lightest = [(load[shard], shard) for shard in range(old if old < shards else 0, shards)]
    heapq.heapify(lightest)
    for slot in moving:
        total, edited[slot] = lightest[0]
        heapq.heapreplace(lightest, (total + sizes.get(slot, 0), edited[slot]))
    return edited


def latest_map(spark: SparkSession, map_dir: str | None) -> tuple[int, dict[int, int], set[int]]:
    """Version, slot to shard, and hashes of the dealt-out texts of the latest map in ``map_dir``; version 0 if there is none."""
    maps = read_versions(spark, map_dir, "version") if map_dir else None
    if maps is None:
        return 0, {}, set()
    version = maps.agg(F.max("version")).first()[0]
    rows = maps.where(F.col("version") == version).collect()  # one row per slot
    return version, {r["slot"]: r["shard"] for r in rows}, {text for r in rows for text in r["dealt_out"]}


def sharded(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS,
            map_dir: str | None = None) -> DataFrame:
    """Deal every row of ``docs`` to a shard so that shards have near equal bytes.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` (place within the shard, from 0
    without gaps), ``virtual_slot`` and ``map_version``. Null texts count as empty. Copies of a text
    stay together unless they alone are heavier than a shard should be; rows that repeat a document are dealt singly
    like any copies, and an empty table gives an empty table.

    ``map_dir`` keeps the versions of the map. A later run starts from the latest one, moves only the
    slots that balance or another number of shards asks for, and adds the edited map as the next version.
    """
    spark, rows = docs.sparkSession, written(sized(docs), "sizes")
    version, before, dealt_out = latest_map(spark, map_dir)
    if before and len(before) != slots:
        raise ValueError(f"the map in {map_dir} has {len(before)} slots, not {slots}")
    known = set(dealt_out)
    while True:
        placed_rows = with_slots(rows, sorted(dealt_out), slots)
        sizes = slot_bytes(placed_rows)
        heavy = heavy_texts(placed_rows, sizes, dealt_out, shards)
        if not heavy:
            break
        dealt_out |= heavy
    if before:  # twice, as new shards may leave old ones uneven
        placed = rebalanced(rebalanced(before, sizes, shards), sizes, shards)
    else:
        placed = balanced_map(sizes, shards, slots)
    changed = dealt_out != known or placed != before
    version += changed
    home = {slot: [text for text in sorted(dealt_out) if text % slots == slot] for slot in {text % slots for text in dealt_out}}
    slot_map = spark.createDataFrame([(version, slot, shard, sizes.get(slot, 0), home.get(slot, []))
                                      for slot, shard in sorted(placed.items())], MAP_SCHEMA)
    if map_dir and changed:
        write_version(slot_map.coalesce(1), map_dir, version, "version")
    # One row per slot: the map can always be broadcast.
    located = placed_rows.join(F.broadcast(slot_map.select(F.col("slot").alias("virtual_slot"), "shard",
                                                           F.col("version").alias("map_version"))), "virtual_slot")
    located = located.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS_PER_SLOT)))
    numbered = with_total_before(located, ["shard"], ["virtual_slot", "part"], ["doc_id", "text_hash"], F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"),
                           "virtual_slot", "map_version")
