"""The Merkle manifest against a plain version that hashes lists."""

import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from listingforge.llm import merkle
from tests.llm.frames import DOCUMENTS


def sha(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes, fanout):
    """The root of a list of nodes, and for each the steps (left, right) on its way."""
    steps, over = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in over[i]:
                    steps[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, over = ([sha("".join(nodes[i] for i in run)) for run in runs],
                       [[leaf for i in run for leaf in over[i]] for run in runs])
    return nodes[0], steps


def plain_manifest(rows, fanout):
    groups = {}
    for row in rows:
        values = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
        groups.setdefault((row.lang is not None, (row.lang or "").encode()), []).append(
            (row.doc_id is not None, row.doc_id or 0, plain_leaf(values)))
    trees = [sorted(leaves) for _, leaves in sorted(groups.items())]
    made = [plain_tree([leaf for _, _, leaf in tree], fanout) for tree in trees]
    root, above = plain_tree([subroot for subroot, _ in made], fanout)
    return sorted((leaf, subroot, root, tuple(own + over)) for tree, (subroot, steps), over in zip(trees, made, above)
                  for (_, _, leaf), own in zip(tree, steps))


def found(docs, **options):
    return sorted((r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof))
                  for r in merkle.manifest(docs, **options).collect())


@pytest.mark.parametrize("fanout, levels", [(2, 1), (2, 3), (3, 1), (5, 2), (2, 10)])
def test_manifest_matches_a_plain_tree(spark, fanout, levels):
    rng = random.Random(fanout * levels)
    rows = [(i, rng.choice(["é", "", None, "x" * 500]), rng.choice(["en"] * 9 + [None, "de", "ß"]), f"s{i % 3}", i)
            for i in rng.sample(range(10_000), 61)]
    rows += [(20_000, "alone", "zz", None, None)] + rows[:3] + [(None, "no id", "en", "s", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    assert found(docs, fanout=fanout, levels=levels) == plain_manifest(docs.collect(), fanout)


def test_tables_with_odd_rows(spark, data_root):
    path = os.path.join(data_root, "odd", "documents.parquet")
    if not os.path.exists(path):
        pytest.skip("no such tables")
    docs = spark.read.parquet(path)
    assert found(docs, levels=4) == plain_manifest(docs.collect(), 2)


def test_only_changed_rows_fail_the_audit(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en" if i % 3 else "fr", "s", i, 7) for i in range(40)],
                                 DOCUMENTS + ", root int")
    changed = F.col("doc_id").isin(3, 17)
    delivered = merkle.leaf("doc_id", "source", "lang", F.col("n_chars") + changed.cast("int"), "text")
    rows = merkle.audited(docs.withColumn("delivered", delivered), "delivered", levels=2).collect()
    assert {r.doc_id for r in rows if not r.verified} == {3, 17}
    assert len({r.root for r in rows}) == 1 and len(rows) == 40


def test_single_rows_and_empty_tables(spark):
    one = spark.createDataFrame([(1, None, None, None, None)], DOCUMENTS)
    row = merkle.manifest(one).first()
    assert row.leaf == row.subroot == row.root == plain_leaf([1, None, None, None, None]) and row.proof == []
    assert merkle.manifest(one.limit(0)).collect() == []
