"""Sharding over virtual slots: balance, positions and rebalancing."""

import os
import random
import zlib
from collections import defaultdict

import pytest

from listingforge.llm import queries, sharding
from tests.llm.frames import documents


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_shards_are_even_and_gapless(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    texts = {r.doc_id: r.text or "" for r in
             spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "text").collect()}
    rows = queries.document_shards(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    shards = defaultdict(list)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(16))
    for own in shards.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) <= max(0.02 * sum(sizes) / 16, min(r.size for r in rows) * 20)


def test_rebalancing_moves_few_slots():
    rng = random.Random(2)
    sizes = {s: rng.randint(1, 1000) for s in range(sharding.SLOTS)}
    placed = sharding.balanced(sizes, 8)
    grown = sharding.rebalanced(placed, sizes, 9)
    totals = [sum(sizes[s] for s in placed if grown[s] == shard) for shard in range(9)]
    assert max(totals) - min(totals) <= 0.02 * sum(totals) / 9
    moved = [s for s in placed if grown[s] != placed[s]]
    assert all(grown[s] == 8 for s in moved) and len(moved) < len(placed) / 7
    assert sharding.rebalanced(grown, sizes, 9) == grown


def test_a_stored_map_keeps_its_versions(spark):
    first = sharding.balanced({}, 2, slots=8)
    second = first | {3: 1 - first[3]}
    like = spark.range(1)
    maps = sharding.map_table(like, first, 1).unionByName(sharding.map_table(like, second, 2))
    assert {r.virtual_slot: r.shard for r in sharding.latest(maps).collect()} == second


def test_added_documents_leave_most_rows_in_their_shard(spark, scratch):
    tables = os.path.join(scratch, "growing")
    texts = ["word " * (i % 37 + 1) for i in range(3_000)]
    shards, sizes = [], []
    for part in (texts[:2_500], texts[2_500:], []):
        documents(spark, part, first_id=1 + 2_500 * len(shards)).write.mode("append").parquet(tables + "/documents.parquet")
        rows = queries.document_shards(spark, tables).collect()
        shards.append({r.doc_id: r.shard for r in rows})
        sizes.append([sum(r.size for r in rows if r.shard == s) for s in range(16)])
    assert sum(shards[0][i] != shards[1][i] for i in shards[0]) < 0.15 * len(shards[0])
    assert shards[1] == shards[2] and len(shards[1]) == 3_000
    assert all(max(own) - min(own) <= 0.05 * sum(own) / 16 for own in sizes)


def test_fewer_shards_take_over_all_slots():
    placed = sharding.rebalanced(sharding.balanced({}, 5), {}, 4)
    assert set(placed.values()) == set(range(4))


def test_odd_rows(spark):
    docs = documents(spark, [None, "é", "é", ""]).selectExpr(
        "nullif(doc_id, 1) AS doc_id", "text", "1 AS shard", "2 AS size", "3 AS slot")
    rows = sharding.sharded(docs.union(docs), shards=2).collect()
    assert sorted((r.doc_id or 0, r.size) for r in rows) == sorted([(0, 1), (2, 3), (3, 3), (4, 1)] * 2)
    assert len({(r.shard, r.slot) for r in rows}) == 8
    assert sharding.sharded(docs.limit(0)).collect() == []
