"""Best-fit packing against a plain search, and its laws over whole tables."""

import os
import tracemalloc
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from listingforge.llm import packing, queries
from tests.llm.frames import documents

ITEMS = st.lists(st.tuples(st.integers(0, 10), st.sampled_from([None, "a", "b"]),
                           st.sampled_from([None, 1, 2, 3])), max_size=60)


def plain_pack(items, capacity, per_source):
    """Look through all bins for each item, in the same order of items."""
    bins, placed = [], [0] * len(items)
    for i in sorted(range(len(items)), key=lambda i: (-items[i][0], str(items[i][1:]), i)):
        size, source, cluster = items[i]

        def fits(held):
            return (sum(s for s, _, _ in held) + size <= capacity
                    and (source is None or sum(s == source for _, s, _ in held) < per_source)
                    and (cluster is None or all(c != cluster for _, _, c in held)))
        options = [(capacity - sum(s for s, _, _ in held), n) for n, held in enumerate(bins) if fits(held)]
        if not options:
            bins.append([])
        placed[i] = min(options)[1] if options else len(bins) - 1
        bins[placed[i]].append(items[i])
    return placed


@settings(deadline=None)
@given(ITEMS, st.integers(1, 3))
def test_the_tightest_compatible_bin_is_found(items, per_source):
    assert packing.pack(items, 10, per_source) == plain_pack(items, 10, per_source)


def test_thousands_of_copies_go_into_bins_of_their_own():
    placed = packing.pack([(1, "a", 7)] * 20_000, 10, 4)
    assert len(set(placed)) == 20_000


def test_many_full_pieces_take_little_memory():
    items = [(10, "a", str(i)) for i in range(100_000)]
    tracemalloc.start()
    placed = packing.pack(items, 10, 4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(placed)) == 100_000 and most < 200e6


def test_lots_are_dealt_by_pieces(spark):
    docs = documents(spark, ["x" * 30_000] * 3 + ["short"])
    rows = packing.packed_sequences(docs, capacity=10).collect()
    lots = Counter(r.lot for r in rows)
    assert sum(lots.values()) == 9_001 and len(lots) == 4 and max(lots.values()) < 3_000


def test_laws_over_a_whole_table(spark, medium_dir):
    texts = {r.doc_id: r for r in spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).collect()}
    rows = queries.packed_documents(spark, medium_dir).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length))
        bins[r.lot, r.sequence].append(r)
    assert pieces.keys() == texts.keys()
    for doc, own in pieces.items():
        at = 0
        for start, length in sorted(own):
            assert start == at
            at += length
        assert at == len(texts[doc].text.encode())
    for own in bins.values():
        assert sum(r.length for r in own) <= 16_384
        assert max(Counter(texts[r.doc_id].source for r in own).values()) <= 4
        assert len({(texts[r.doc_id].text, r.piece) for r in own}) == len(own)
    assert sum(r.length for r in rows) > 0.9 * 16_384 * len(bins)


def test_odd_rows(spark):
    docs = documents(spark, [None, "", "a", "a", "b" * 40_000]).selectExpr(
        "nullif(doc_id, 1) AS doc_id", "text", "nullif(source, 'src0') AS source", "1 AS lot", "2 AS size")
    rows = packing.packed_sequences(docs).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [
        (0, 0), (2, 0), (3, 1), (4, 1), (5, 7232), (5, 16384), (5, 16384)]
    assert packing.packed_sequences(docs.limit(0)).collect() == []
