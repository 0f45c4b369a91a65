"""The tokenizer against the SentencePiece library, on made-up strings and tables."""

import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from listingforge.llm import queries, sentencepiece_bpe
from tests.llm.frames import documents

PIECES = [" ", "   ", "a", "the", "ing", "\n", "\t", ".", "é", "😀", "1", "23", "_", "▁", "</s>", "<0x0A>", "\x00",
          "ABC", "日本", "();", "//", "'s", "½", "²", "xxxxx", "=="]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return sentencepiece_bpe.read_model()


@pytest.fixture(scope="module")
def library(tokenizer):
    return sentencepiece.SentencePieceProcessor(model_proto=tokenizer.model)


@settings(deadline=None, max_examples=400)
@given(st.one_of(st.text(max_size=30), st.lists(st.sampled_from(PIECES), max_size=15).map("".join)))
def test_ids_and_text_match_the_library(tokenizer, library, text):
    ids = tokenizer.encode(text)
    assert ids == library.encode(text, add_eos=True)
    assert tokenizer.decode(ids) == library.decode(ids)


def test_whole_table_matches_the_library(spark, medium_dir, tokenizer, library):
    texts = {r.doc_id: r.text or "" for r in
             spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).collect()}
    rows = queries.document_tokens(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_eos=True)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(library.decode(ids).encode()).hexdigest())


def test_odd_rows(spark, tokenizer, library):
    texts = [None, "", "a", "a", "word " * 100_000]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "1 AS n_tokens", "2 AS found")
    rows = docs.select("doc_id", sentencepiece_bpe.encoded(docs, tokenizer).alias("ids")).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [library.encode(t or "", add_eos=True) for t in texts]
    assert sentencepiece_bpe.token_digests(docs.limit(0), tokenizer).collect() == []
