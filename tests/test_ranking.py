import random

import pytest
from pyspark.sql import functions as F

from listingforge.operators import ranking


@pytest.mark.parametrize("n, expected", [(0, 0), (1, 0), (2, 1), (20, 11), (100, 55), (7851, 4318)])
def test_cut_is_exact_floor(n, expected):
    assert ranking.cut(n, 0.55) == expected


def test_positions_match_a_sort_whatever_the_partitioning(spark):
    rnd = random.Random(7)
    rows = [(i * 3 + 1, rnd.choice([1, 1, 1, 2, 4, 9, 100])) for i in range(500)]
    expected = {aid: pos for pos, (_, aid) in
                enumerate(sorted((q, aid) for aid, q in rows), start=1)}
    df = spark.createDataFrame(rows, "asset_id bigint, qcount bigint")
    for parts in (1, 3, 11):
        shuffled = df.repartition(parts, F.rand(parts))
        numbered, n, left_out = ranking.number_rows(shuffled, ["qcount", "asset_id"],
                                                    num_partitions=parts)
        got = {r.asset_id: r.position for r in numbered.collect()}
        assert (n, left_out) == (500, 0)
        assert got == expected


def test_uncounted_rows_get_no_position(spark):
    df = spark.createDataFrame([(1, 5, True), (2, 1, False), (3, 1, True), (4, 0, None)],
                               "asset_id bigint, qcount bigint, ok boolean")
    numbered, n, left_out = ranking.number_rows(df, ["qcount", "asset_id"], counted=F.col("ok"))
    got = {r.asset_id: r.position for r in numbered.collect()}
    assert (n, left_out) == (2, 2)
    assert got == {3: 1, 1: 2, 2: None, 4: None}


def test_ordered_split_is_disjoint_and_complete(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(1, 21)], "asset_id bigint, qcount bigint")
    numbered, n, _ = ranking.number_rows(df, ["qcount", "asset_id"])
    labelled, n_train = ranking.ordered_split(numbered, n, 0.55)
    rows = labelled.collect()
    assert n_train == 11
    train = [r for r in rows if r.split == "train"]
    assert len(train) == 11 and len(rows) == 20
    assert max(r.position for r in train) < min(r.position for r in rows if r.split == "test")
