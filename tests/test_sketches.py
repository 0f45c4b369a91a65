"""Estimates stay within their stated errors on hand-made tables."""

import tempfile

import pytest

from listingforge import schemas
from listingforge.plans import sketches
from tests.fixtures import ts

WORDS = 3_000


@pytest.fixture(scope="module")
def tables(spark):
    """200 listings: listing ``i`` has ``i`` quote lines, one image of ``1000 * i``
    bytes and words of its own."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = ts("2025-01-01 00:00:00")
    per = WORDS // 200
    asset = [(i, "a", " ".join(f"w{i}x{k}" for k in range(per)), 1, None, None, 1 + i % 3, "available", at)
             for i in range(1, 201)]
    lines = [(1000 * i + k, 1, i, at) for i in range(1, 201) for k in range(i)]
    media = [(i, i, 1000 * i, "Image", at) for i in range(1, 201)] + [(500, 1, None, "image", at)]
    for name, rows in (("asset", asset), ("quote_asset_detailed", lines + lines[:50]), ("media", media)):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_vocabulary_size(spark, tables):
    # 110 training rows: their own words, one size each and the word "image".
    exact = 110 * (WORDS // 200) + 110 + 1
    estimate = sketches.approx_vocabulary_size(spark, tables).first().estimated_terms
    assert abs(estimate - exact) <= 4 * sketches.DISTINCT_RSD * exact


def test_split_cut(spark, tables):
    row = sketches.approx_split_cut(spark, tables).first()
    assert row.n_rows == 200 and abs(row.cut_qcount - 110) <= 1


def test_top_quoted_listings(spark, tables):
    rows = sketches.approx_top_quoted_assets(spark, tables).orderBy("rank").collect()
    assert [(r.rank, r.asset_id, r.estimated_lines) for r in rows] == [
        (k + 1, 200 - k, 200.0 - k) for k in range(20)]


def test_size_quantiles(spark, tables):
    row = sketches.approx_media_size_quantiles(spark, tables).first()
    assert (row.media_type, row.n) == ("image", 200)
    for estimate, share in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
        assert abs(estimate - 200_000 * share) <= 1000
