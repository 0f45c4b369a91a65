"""Line quality: exact chances, held-out accuracy, odd texts and tables."""

import os
from itertools import product

import numpy as np
import pytest

from listingforge.llm import quality, queries
from tests.llm.frames import DOCUMENTS, documents


def plain_chances(model, steps):
    """Chances of good lines by adding up all ways to label them."""
    own = model.weights[quality._weights_used(steps)].sum(axis=1)
    total, good = 0.0, np.zeros(len(steps))
    for labels in product((0, 1), repeat=len(steps)):
        weight = np.exp(own @ labels + sum(model.follows[a, b] for a, b in zip(labels, labels[1:])))
        total, good = total + weight, good + weight * np.array(labels)
    return good / total


def test_chances_match_all_labellings():
    rng = np.random.default_rng(2)
    model = quality.LineModel(rng.normal(size=quality.PLACES * quality.MEASURES * (quality.NOTHING + 1)),
                              rng.normal(size=(2, 2)))
    for lines in (1, 2, 7):
        steps = rng.integers(0, quality.NOTHING, (lines, quality.MEASURES), np.uint8)
        assert np.allclose(model.chances(steps), plain_chances(model, steps))


def test_training_finds_what_bad_lines_have_in_common():
    good, bad = quality.measured("A line of words.\nAnd another one.")[1], quality.measured("#$ %& #$\n#$ #$ #$")[1]
    model = quality.train([good, bad, good[:1], bad[:1]] * 5, [True, False, True, False] * 5)
    assert model.chances(good).min() > 0.9 and model.chances(bad).max() < 0.1
    mixed = model.chances(np.concatenate([good] * 4 + [bad] * 4))
    assert mixed[0] > 0.9 and mixed[-1] < 0.1


def test_measures_of_lines():
    length, steps = quality.measured("Ab 12\n\nno no no!")
    assert length.tolist() == [5, 0, 9]
    assert steps.shape == (3, quality.MEASURES)
    assert steps[2, 5] == np.searchsorted(quality.STEPS, 1 / 3, "right")


@pytest.mark.parametrize("folder, least", [("sf0.01", 0.95), ("sf0.1", 0.98)])
def test_held_out_labels(spark, data_root, folder, least):
    tables = os.path.join(data_root, folder)
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet")).select("doc_id", "quality")
    rows = queries.document_quality(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.quality == r.predicted for r in rows) >= least * len(rows)
    bad = [r.predicted for r in rows if not r.quality]
    assert bad.count(0) >= 0.9 * len(bad)


def test_odd_texts_and_tables(spark):
    docs = documents(spark, [None, "", "\n\n", "fine words", "idle ퟿あ\n" * 50_000, "x" * 1_000_000])
    labels = spark.createDataFrame([(1, 1), (None, 1), (3, None), (4, 1), (4, 1), (5, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = quality.fit(docs.withColumn("quality", docs.n_chars), known)
        scores = [r.s for r in docs.orderBy("doc_id").select(quality.quality(docs, model).alias("s")).collect()]
        assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert scores == [0.5] * 6
    empty = spark.createDataFrame([], DOCUMENTS)
    assert empty.select(quality.quality(empty, quality.fit(empty, labels))).collect() == []
