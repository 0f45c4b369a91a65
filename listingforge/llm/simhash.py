"""Near-duplicate groups: SimHash fingerprints compared through BK-trees.

A fingerprint has one bit per column of its shingles' 64-bit hashes: the bit
that more than half of them have. Two texts that differ little differ in few
bits. To find all fingerprints within a few bits of each other without
comparing all pairs, the 64 bits are cut into ``radius + 2`` blocks. Two
fingerprints within the radius agree on at least two whole blocks, so every
pair of blocks names a shard in which both are found. Each shard is searched
with a BK-tree: a node's children are keyed by their Hamming distance to it, and
a search follows only edges whose distance the triangle inequality allows.

The trees travel to the tasks through a shuffle, one shard at a time, because
a broadcast of them would grow with the corpus. A shard passes on the links of
one spanning tree for each group, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingforge.llm.components import smallest_reachable
from listingforge.llm.tables import stored, whole_text

BITS = 64
#: Seed of the shingle hash, the one that Spark's own ``xxhash64`` uses.
SEED = 42


def fingerprint(text: str, width: int) -> int:
    """SimHash of the word shingles of one text, as an unsigned integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Repeated shingles count each time. A text with fewer words than ``width`` is
    one shingle; one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(width))))
                if len(words) > width else [b" ".join(words)])
    count = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", count)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, 65_536):
        rows = hashes[start:start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprint_column(text: Column, width: int) -> Column:
    """:func:`fingerprint` as a signed 64-bit column."""
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((fingerprint(t, width) for t in texts), np.uint64, len(texts))
            yield pd.Series(found.view(np.int64))

    of_batches.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(of_batches, "long")(text)


class HammingTree:
    """BK-tree over integers under the Hamming distance."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, value: int) -> None:
        node = self.root
        while value != node:
            below = self.children[node]
            distance = (value ^ node).bit_count()
            if distance not in below:
                below[distance] = value
                self.children[value] = {}
            node = below[distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Stored values at most ``radius`` bits from ``value``."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            distance = (value ^ node).bit_count()
            if distance <= radius:
                yield node
            waiting.extend(child for edge, child in self.children[node].items()
                           if abs(edge - distance) <= radius)


def spanning_links(values: Iterable[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect exactly the values which steps of at most ``radius``
    bits connect; fewer links than values."""
    values = iter(values)
    tree = HammingTree(next(values))
    parent = {tree.root: tree.root}

    def top(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for value in values:
        parent[value] = value
        for near in tree.within(value, radius):
            if (a := top(near)) != (b := top(value)):
                parent[max(a, b)] = min(a, b)
        tree.add(value)
    return [(value, root) for value in parent if (root := top(value)) != value]


def _whole_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``shard`` so that none ends inside a shard."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch["shard"].to_numpy() == batch["shard"].iloc[-1]
        if not last.all() or held and held[-1]["shard"].iloc[-1] != batch["shard"].iloc[0]:
            yield pd.concat([*held, batch[~last]])
            held = []
        held.append(batch[last])
    if held:
        yield pd.concat(held)


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``left``, ``right``) that connect the distinct values of the column
    ``fingerprint`` wherever steps of at most ``radius`` bits do."""
    blocks = radius + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair)
             for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m)))
                       for i, m in enumerate(signed)])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_shards(batches):
            keys, values = rows["shard"].to_numpy(), rows["fingerprint"].to_numpy()
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            found: list[tuple[int, int]] = []
            for i in np.flatnonzero(ends - starts > 1):
                found += spanning_links(values[starts[i]:ends[i]].view(np.uint64).tolist(), radius)
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"left": pairs[:, 0], "right": pairs[:, 1]})

    return (fingerprints.select("fingerprint", F.explode(shards).alias("shard"))
            .repartition("shard").sortWithinPartitions("shard")
            .mapInPandas(search, "left long, right long"))


def near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 3, radius: int = 2) -> DataFrame:
    """Group the documents whose fingerprints are linked by steps of at most
    ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id of its group. A null text counts
    as empty; all texts without a word share fingerprint zero. Repeated rows are
    kept. A null id never names a group, unless no member has an id. An empty
    table gives an empty result, and other columns are ignored.
    """
    marked = stored(documents.select(
        F.col(id_column).alias("doc_id"),
        fingerprint_column(whole_text(text_column), width).alias("fingerprint")), "fingerprints")
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = smallest_reachable(near_links(values, radius), "left", "right")
    rooted = stored(
        values.join(roots, values["fingerprint"] == roots["node"], "left")
        .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")), "roots")
    groups = stored(rooted.groupBy("root").agg(F.min("least_id").alias("component_id")), "groups")
    return (marked.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def without_near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                            width: int = 3, radius: int = 2) -> DataFrame:
    """The document with the smallest id of each group, with all its columns."""
    groups = near_duplicates(documents, id_column=id_column, text_column=text_column, width=width, radius=radius)
    staying = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return documents.join(staying, documents[id_column].eqNullSafe(staying["doc_id"]), "left_semi")
