"""Phrase mining against reference SQL that counts every run of words."""

import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from listingforge.llm import phrases, queries
from tests.llm.frames import DOCUMENTS
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_match_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    assert_same(queries.document_phrases(spark, tables), tables, queries.DOCUMENT_PHRASES_SQL)


def test_small_chunks_and_a_full_bitmap_change_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(phrases, "STRETCH", 40)
    rng = random.Random(4)
    words = ["a", "B", "É", "é", "n b", "of", "the", "x\x1cy"]
    rows = [(i, "".join(rng.choice(words) + rng.choice([" "] * 6 + ["\t", ". ", "\n", ", ", "!?"]) for _ in range(80)),
             rng.choice(["en", "en", "fr", None]), "s", 1) for i in range(80)]
    rows += [(100, None, "en", "s", 1), (101, "", "xx", "s", 1), (102, "the " * 5_000, "en", "s", 1), rows[0]]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    folder = os.path.join(scratch, "phrases")
    docs.coalesce(1).write.parquet(folder + "/documents.parquet")
    part = next(name for name in os.listdir(folder + "/documents.parquet") if name.endswith(".parquet"))
    os.makedirs(folder + "/plain")
    os.link(f"{folder}/documents.parquet/{part}", folder + "/plain/documents.parquet")
    found = phrases.collocations(docs, chunk=500, filter_bits=8)
    assert_same(found, folder + "/plain", queries.DOCUMENT_PHRASES_SQL)


@given(st.lists(st.lists(st.integers(0, 30), min_size=1, max_size=60), min_size=1, max_size=8), st.integers(2, 12))
def test_merged_summaries_keep_every_frequent_key(parts, threshold):
    everything = [k for part in parts for k in part]
    capacity = len(everything) // threshold + 1
    keys, counts = phrases.merged((np.unique(np.array(p, np.uint32), return_counts=True) for p in parts), capacity, gather=9)
    assert len(keys) <= capacity
    assert {k for k in everything if everything.count(k) >= threshold} <= set(keys.tolist())
    for key, n in zip(keys.tolist(), counts.tolist()):
        assert everything.count(key) - threshold < n <= everything.count(key)


def test_empty_tables(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCUMENTS)).collect() == []
