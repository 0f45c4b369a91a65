"""Exact duplicate groups against plain comparison of whole texts."""

import os

import pytest
from pyspark.sql import functions as F

from listingforge.llm import exact_dedup, queries
from tests.llm.frames import documents
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_match_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("no such tables")
    assert_same(queries.exact_duplicate_groups(spark, tables), tables, queries.EXACT_DUPLICATE_GROUPS_SQL)


@pytest.mark.parametrize("digest", [F.xxhash64, lambda block: F.length(block).cast("long")])
def test_identities_with_short_blocks_and_clashing_digests(spark, digest):
    texts = ["", None, "abc", "abd", "abcabc", "abcabd", "abcabc", "abcabcabc", "abcabcabd", "é" * 9, "é" * 8,
             "abcabcabcabc", "abcabcabcabcabc", "abcabcabcabcabc", "xyz" * 50, "xyz" * 49 + "xyy", "xyz" * 50]
    rows = documents(spark, texts).select(F.col("doc_id").alias("owner"),
                                          F.coalesce("text", F.lit("")).alias("text"))
    found = {r.owner: (r.rounds, r.name) for r in
             exact_dedup.identities(rows, block=3, digest=digest).collect()}
    assert len(found) == len(texts)
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert (found[i + 1] == found[j + 1]) == ((a or "") == (b or "")), (a, b)


def test_odd_rows(spark):
    rows = spark.createDataFrame(
        [(None, "a", 1), (None, "a", 1), (2, "a", 2), (2, "b", 2), (7, "x" * 100_000, 3), (8, "x" * 100_000, 3),
         (8, "x" * 100_000, 3), (9, None, 3)], "doc_id long, text string, name int")
    found = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in
                   exact_dedup.exact_duplicates(rows).collect())
    assert found == [(0, 2, 2, False), (2, 2, 1, True), (2, 2, 2, True), (7, 8, 2, False), (8, 8, 2, True),
                     (9, 9, 1, True)]
    assert exact_dedup.exact_duplicates(rows.limit(0)).collect() == []
