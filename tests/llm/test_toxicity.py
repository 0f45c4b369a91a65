"""Toxicity: disguised words, held-out accuracy, odd texts and tables.

The insults and their disguises are made up for the tests.
"""

import os
import random

import numpy as np
import pytest

from listingforge.llm import queries, toxicity
from listingforge.llm.deobfuscation import SYMBOLS, Reader, count_trigrams
from tests.llm.frames import documents

WORDS = ("the idiot said that worthless trash from a stupid moron was pathetic and the loser "
         "of the book went home with a good idea for all of them").split()


@pytest.fixture(scope="module")
def reader(spark):
    rng = random.Random(1)
    return Reader(count_trigrams(documents(spark, [" ".join(rng.choices(WORDS, k=3000)), None, ""])))


@pytest.mark.parametrize("seen, written", [
    ("1d10t", "idiot"), ("idiooooot", "idiot"), ("m0r0n!!", "moron"), ("$tup1d", "stupid"),
    ("tr@sh", "trash"), ("l000ser", "loser"), ("good", "good"), ("book,", "book")])
def test_disguised_words_are_restored(reader, seen, written):
    assert reader.word(seen) == written


def test_letters_set_apart_are_joined(reader):
    assert "idiot" in reader.words("You are an I D I O T of course")
    assert "moron" in reader.words("a m.o.r.o.n")


@pytest.mark.parametrize("seen", [
    "stuupid", "iidiot", "idi.ot", "mo-ron", "mo ron", "id i ot", "m0 ron,", "listen,moron", "hi!moron", "stu_pid",
    "stupi d", "s tupid", "st upid", "i\nd\ni\no\nt", "m o\tr o n", "1 d 1 0 t", "s-t-u p i d"])
def test_insults_are_found_in_every_disguise(reader, seen):
    model = toxicity.ToxicityModel(reader, {"idiot ": 0.9, "moron ": 0.9, "stupid ": 0.9, "goon ": 0.9},
                                   frozenset(["the", "go", "on", "of"]))
    assert model.score(f"the book {seen} of the house") > 0.8
    assert model.score("the good book of the house, go on") < 0.1


def test_only_reading_suspects_gives_the_score_of_reading_everything(reader):
    """Against a plain version that reads every word and every run of words."""
    model = toxicity.ToxicityModel(reader, {"idiot ": 0.9, "idio": 0.8, "moron ": 0.7, "loos": 0.6, "pass ": 0.5},
                                   frozenset(["the", "o", "no"]))
    rng = random.Random(8)
    pieces = ["id", "io", "i", "ot", "1d", "i0t", "t", "mo", "ron", "m0r", "n", "lo", "os", "o", "pas", "s", "$", "ii",
              "the", "no", ".", "!", "-", "é", "\u2013"]
    hits = 0
    for _ in range(2_500):
        text = "".join(rng.choice(pieces) + rng.choice(["", "", " ", "\n"]) for _ in range(8))
        words = text.lower().split()
        clean = float(np.prod([1 - model.word_score(w) for w in set(words)]))
        runs = [model.run_score(words[i:j]) for i in range(len(words)) for j in range(i + 2, len(words) + 1)]
        want = 1 - (1 - toxicity.LEAK) * min(clean, 1 - max(runs, default=0.0))
        assert np.isclose(model.score(text), want), text
        hits += want > 0.3
    assert hits > 100


def test_trigrams_cover_whole_texts(spark):
    counts = count_trigrams(documents(spark, ["ab" * 700_000, "ab", None]))
    assert counts.shape == (SYMBOLS,) * 3
    assert counts[2, 3, 2] == 699_999 and counts[0, 2, 3] == 2


def test_the_reading_is_the_best_of_all_paths(reader):
    """The search against a plain enumeration of every path."""
    from itertools import product
    from listingforge.llm.deobfuscation import _CODE, GAP, OTHER

    for seen in ("1d10t", "iiid1i", "a4a-b", "5550"):
        def score(path):
            a = b = GAP
            total = -sum(cost for _, cost in path)
            for char in "".join(text for text, _ in path) + " ":
                c = _CODE.get(char, OTHER)
                total += reader.log[a][b][c]
                a, b = b, c
            return total
        best = max(product(*reader.lattice(seen)), key=score)
        assert np.isclose(score(best), score([(reader.read(seen), sum(c for _, c in best))]))


def test_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet")).select("doc_id", "toxic")
    rows = queries.document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    hits = sum(r.toxic and r.predicted for r in rows)
    # About a tenth of the toxic labels of these tables stand on texts without any insult.
    assert hits >= 0.75 * sum(r.toxic for r in rows)
    assert hits >= 0.9 * sum(r.predicted for r in rows)


def test_copies_do_not_bring_ordinary_words_into_the_lexicon():
    names = ["idiot ", "rare "]
    held = [np.array([0, 1])] * 40 + [np.array([0])] * 20 + [np.array([1])] * 10 + [np.array([], int)] * 200
    toxic = np.array([1] * 60 + [0] * 210)
    assert list(toxicity.choose_lexicon(names, held, toxic, 20.0)) == ["idiot "]


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, [None, "", "fine words", "idiot " * 100_000])
    labels = spark.createDataFrame([(1, 1), (None, 1), (3, None), (9, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.fit(docs, known)
        rows = docs.select(toxicity.toxicity(docs, model).alias("score")).collect()
        assert [round(r.score, 6) for r in rows] == [toxicity.LEAK] * 4
    assert docs.limit(0).select(toxicity.toxicity(docs, model)).collect() == []
