"""SimHash fingerprints and groups against a plain all-pairs version."""

import random
import re

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from listingforge.llm import simhash
from tests.llm.frames import DOCUMENTS, documents


def plain_fingerprint(text, width=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=2):
    """Smallest id reachable, by repeated passes over all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@given(st.text(alphabet="aBÉ \t \n", max_size=40))
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint(text, 3) == plain_fingerprint(text)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2 ** 10), min_size=1, max_size=40, unique=True))
def test_spanning_links_connect_what_single_steps_connect(values):
    want = plain_groups({v: v for v in values})
    links = simhash.spanning_links(values, 2)
    root = dict(links)
    assert len(links) == len(values) - len(set(want.values()))
    assert {v: root.get(v, v) for v in values} == want


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = ["", None, " \n", "one", "ONE", "two words", "é É"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(3, 200))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = documents(spark, texts).repartition(5)
    prints = {i + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = plain_groups(prints)
    assert len(set(want.values())) < len(want) - 5
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_links_across_every_block_and_sign_bit(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(60):
        value = rng.getrandbits(64)
        values |= {value, value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)}
    frame = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    links = simhash.near_links(frame, 2).distinct().collect()
    assert len(links) == len(values) - 60


def test_odd_tables(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    assert simhash.near_duplicates(empty).collect() == []
    rows = spark.createDataFrame(
        [(None, "a b c d", 1), (5, "a b c d", 2), (5, "a b c d", 2), (9, "x" * 300_000, 3)],
        "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(rows).collect())
    assert got == [(0, 5), (5, 5), (5, 5), (9, 9)]
