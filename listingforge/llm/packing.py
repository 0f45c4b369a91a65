"""Best-fit packing of documents into training sequences, with conflicts.

Every sequence (bin) has a fixed capacity. A bin carries a bitmap of the
duplicate clusters in it and a bitmap of its sources, with a few bits for each
source, so that no bin holds two copies of a text or too much of one source. Bins
are ordered by the room they have left; the search for a document starts at the
least room that holds it and moves on to the next larger until a bin is
compatible, which makes that bin the tightest one there is.

Pieces are dealt into lots of a few thousand by hashed id and each lot is
packed on its own, so tasks stay small and a common source or cluster is spread
over all of them. Only ids and sizes move, not texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingforge.llm.tables import whole_text

#: Pieces that are packed together, about.
LOT = 2_000


def pack(items: Iterable[tuple[int, object, object]], capacity: int, per_source: int) -> list[int]:
    """Give each item (size up to ``capacity``, source, cluster) a bin number.

    The largest items go first. No bin holds two items of a cluster or more than
    ``per_source`` items of a source; a null source or cluster conflicts with
    nothing.
    """
    items = list(items)
    # Only clusters with several items need a bit, so bitmaps stay short.
    met = Counter(cluster for _, _, cluster in items)
    source_numbers: dict[object, int] = {}
    cluster_numbers: dict[object, int] = {}
    room: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    placed = [0] * len(items)
    passed, before = 0, None
    for i in sorted(range(len(items)), key=lambda i: (-items[i][0], str(items[i][1:]), i)):
        size, source, cluster = items[i]
        slots = []
        if source is not None:
            first = source_numbers.setdefault(source, len(source_numbers)) * per_source
            slots = [1 << first + k for k in range(per_source)]
        cluster_bit = 0 if cluster is None or met[cluster] == 1 else 1 << cluster_numbers.setdefault(cluster, len(cluster_numbers))
        # A copy of the last item conflicts with all bins that had less room than the last one took.
        copy = cluster is not None and before == items[i]
        start = bisect_left(room, (max(size, passed) if copy else size, -1))
        for at in range(start, len(room)):
            number = room[at][1]
            free = next((bit for bit in slots if not sources[number] & bit), 0)
            if (free or not slots) and not clusters[number] & cluster_bit:
                left = room.pop(at)[0]
                break
        else:
            number, left = len(sources), capacity
            free = slots[0] if slots else 0
            sources.append(0)
            clusters.append(0)
        sources[number] |= free
        clusters[number] |= cluster_bit
        insort(room, (left - size, number))
        placed[i], passed, before = number, left, items[i]
    return placed


def packed_sequences(documents: DataFrame, *, capacity: int = 16_384, per_source: int = 4,
                     id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                     size: Column | None = None, cluster: Column | None = None) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` units.

    ``size`` defaults to the UTF-8 bytes of the text, the length for a byte-level
    model; ``cluster`` to the text itself, so exact copies are kept apart. A longer
    document is cut into pieces, and each piece is packed.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``lot`` and ``sequence``; a sequence is named by the last two. A null text is
    empty; an empty document is one piece of length 0. A null source or id
    conflicts with no other. Repeated rows are packed each on their own. An empty
    table gives an empty result, and other columns are ignored.
    """
    text = whole_text(text_column)
    size = F.octet_length(text) if size is None else size
    cluster = F.xxhash64(text) if cluster is None else cluster
    items = documents.select(
        F.col(id_column).alias("doc_id"), size.cast("long").alias("size"),
        F.col(source_column).cast("string").alias("source"), cluster.cast("string").alias("cluster"))
    pieces = items.select("doc_id", "source", "cluster", F.posexplode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(capacity).cast("long")),
        lambda start: F.struct(start.alias("start"), F.least(F.col("size") - start, F.lit(capacity)).alias("length"))))
        .alias("piece", "span"))
    count = items.agg(F.sum(F.greatest(F.lit(1), F.ceil(F.col("size") / capacity)))).first()[0] or 0
    lots = max(1, int(count) // LOT)
    dealt = pieces.select("doc_id", "piece", "span.*", "source", F.concat("cluster", F.lit("/"), "piece").alias("cluster"),
                          F.pmod(F.xxhash64("doc_id", "piece", "cluster"), F.lit(lots)).alias("lot"))

    def pack_lot(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        named = rows[["source", "cluster"]].astype(object).where(rows[["source", "cluster"]].notna(), None)
        placed = pack(zip(rows["length"], named["source"], named["cluster"]), capacity, per_source)
        return rows.assign(sequence=placed)[["doc_id", "piece", "start", "length", "lot", "sequence"]]

    kind = items.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("lot").applyInPandas(
        pack_lot, f"doc_id {kind}, piece int, start long, length long, lot long, sequence long")
