"""Sharding over fixed virtual slots.

Rows are hashed into thousands of slots, and only slots are assigned to shards. The
assignment is a small table with versions: rebalancing appends a version in which
some slots have moved, and rows follow their slot without being hashed anew. The
map has one row per slot and version, whatever the size of the data.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingforge.llm.tables import whole_text

#: Number of virtual slots. It never changes for a dataset.
SLOTS = 4_096
MAP = "version int, virtual_slot int, shard int"


def virtual_slot(*columns: str | Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a row, from the hash of its identifying columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_sizes(rows: DataFrame, slot: str = "virtual_slot", size: str = "size") -> dict[int, tuple[int, int]]:
    """Total size and row count of each slot that has rows: at most one entry per slot."""
    found = rows.groupBy(slot).agg(F.sum(size).alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    return {r[slot]: (r["size"], r["rows"]) for r in found}


def balanced(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Assign every slot to a shard so that shard sizes come close to equal: the
    largest slot goes first, always to the smallest shard. Slots without rows count
    as one unit, so they are spread too."""
    totals = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 1), s)):
        total, shard = heapq.heappop(totals)
        placed[slot] = shard
        heapq.heappush(totals, (total + sizes.get(slot, 1), shard))
    return placed


def rebalanced(placed: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.02) -> dict[int, int]:
    """Edit an assignment for new sizes or more shards, moving few slots: each time
    the largest shard gives the smallest one the slot that evens them out best,
    until they differ by at most ``tolerance`` of the mean or no move helps. With
    fewer shards, the slots of those that are gone go to the smallest ones first."""
    placed = dict(placed)
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in placed.items():
        if shard < shards:
            held[shard].add(slot)
    totals = [sum(sizes.get(s, 1) for s in own) for own in held]
    for slot in sorted((s for s, shard in placed.items() if shard >= shards), key=lambda s: (-sizes.get(s, 1), s)):
        placed[slot] = least = totals.index(min(totals))
        held[least].add(slot)
        totals[least] += sizes.get(slot, 1)
    while True:
        most, least = totals.index(max(totals)), totals.index(min(totals))
        gap = totals[most] - totals[least]
        useful = [s for s in held[most] if sizes.get(s, 1) < gap]
        if gap <= tolerance * sum(totals) / shards or not useful:
            return placed
        slot = min(useful, key=lambda s: (abs(gap - 2 * sizes.get(s, 1)), s))
        placed[slot] = least
        held[most].remove(slot)
        held[least].add(slot)
        totals[most] -= sizes.get(slot, 1)
        totals[least] += sizes.get(slot, 1)


def numbers(values: list[int], kind: str = "int") -> Column:
    """A constant array, from one literal because thousands take long to build."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def map_table(like: DataFrame, placed: dict[int, int], version: int) -> DataFrame:
    """One version of a slot-to-shard map as a table, ready to be appended to a
    stored map."""
    pairs = numbers([placed[s] for s in range(len(placed))])
    return like.sparkSession.range(1).select(
        F.lit(version).alias("version"), F.posexplode(pairs).alias("virtual_slot", "shard"))


def latest(maps: DataFrame) -> DataFrame:
    """The current assignment in a stored map with several versions."""
    return (maps.groupBy("virtual_slot").agg(F.max(F.struct("version", "shard")).alias("last"))
            .select("virtual_slot", "last.version", "last.shard"))


def current(like: DataFrame, folder: str, sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """The assignment to use now, from the map stored in ``folder``.

    The last version is edited for the present sizes, and the result is appended
    as a new version if any slot moved. Without a stored map, a balanced one
    becomes version 1. One job at a time may edit a map.
    """
    try:
        stored = latest(like.sparkSession.read.schema(MAP).parquet(folder)).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = []
    before = {r["virtual_slot"]: r["shard"] for r in stored}
    if before and len(before) != slots:
        raise ValueError(f"the map in {folder} has {len(before)} slots, not {slots}")
    placed = rebalanced(before, sizes, shards) if before else balanced(sizes, shards, slots)
    if placed != before:
        version = max((r["version"] for r in stored), default=0) + 1
        map_table(like, placed, version).coalesce(1).write.mode("append").parquet(folder)
    return placed


def sharded(documents: DataFrame, *, shards: int = 16, slots: int = SLOTS, id_column: str = "doc_id",
            text_column: str = "text", map_folder: str | None = None) -> DataFrame:
    """Place documents in shards of nearly equal bytes and number them there.

    The slot-to-shard map is kept in ``map_folder``, on storage that all executors
    share, so later runs move few slots. Without a folder it is made anew.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text
    and 1), ``text_crc32``, ``shard``, ``virtual_slot`` and ``slot``, the position in
    the shard from 0 without gaps, by virtual slot and id. A null text has no bytes.
    Repeated rows share a virtual slot and have positions of their own; a null id
    is hashed like any other. An empty table gives an empty result, and other
    columns are ignored.
    """
    data = F.encode(whole_text(text_column), "UTF-8")
    rows = documents.select(F.col(id_column).alias("doc_id"), (F.length(data) + 1).cast("long").alias("size"),
                            F.crc32(data).alias("text_crc32"))
    rows = rows.withColumn("virtual_slot", virtual_slot("doc_id", "text_crc32", slots=slots))
    found = slot_sizes(rows)
    sizes = {slot: size for slot, (size, _) in found.items()}
    placed = current(documents, map_folder, sizes, shards, slots) if map_folder else balanced(sizes, shards, slots)
    before, first = [0] * shards, []
    for slot in range(slots):
        first.append(before[placed[slot]])
        before[placed[slot]] += found.get(slot, (0, 0))[1]
    assignment = map_table(documents, placed, 1).withColumn("first", F.element_at(
        numbers(first, "bigint"), F.col("virtual_slot") + 1))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(assignment), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "shard", "virtual_slot",
                    (F.col("first") + F.col("place")).alias("slot")))
