"""Language identification: held-out accuracy, odd texts and empty tables."""

import os

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from listingforge.llm import language, queries
from tests.llm.frames import DOCUMENTS, documents


@given(st.text(min_size=1, max_size=40))
def test_every_gram_is_counted_once(text):
    lowered = f" {text.lower()} "
    found = np.concatenate(list(language.gram_buckets(text, 1 << 14)))
    assert len(found) == sum(len(lowered) - n + 1 for n in language.ORDERS)
    assert found.max() < 1 << 14


def test_long_texts_are_read_in_pieces_without_loss(monkeypatch):
    text = "Ein langer Text über nichts. " * 9
    whole = np.sort(np.concatenate(list(language.gram_buckets(text, 1 << 14))))
    monkeypatch.setattr(language, "_CHUNK", 7)
    assert (np.sort(np.concatenate(list(language.gram_buckets(text, 1 << 14)))) == whole).all()


def test_held_out_accuracy(spark, medium_dir):
    found = queries.document_languages(spark, medium_dir).where("held_out")
    truth = spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert len(rows) > 250
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_tables(spark):
    docs = documents(spark, ["the cat and the dog", None, "", "123 ½ _ \n", "the " * 200_000])
    empty = language.fit(spark.createDataFrame([], DOCUMENTS))
    model = language.fit(docs)
    for known, want in ((empty, ["und"] * 5), (model, ["en", "und", "und", "und", "en"])):
        found = docs.select("doc_id", language.predicted(docs, known).alias("p")).orderBy("doc_id").collect()
        assert [r.p.lang_pred for r in found] == want
