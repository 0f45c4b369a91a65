"""Chat formatting: exact round trips, loss masks and attachments.

All chat turns here are made up for the tests.
"""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listingforge.llm import chat

TURNS = "conv_id long, turn long, role string, text string"
PIECES = ["<", "[", "|", "s>", "/s>", "</s>", "[INST]", "[/INST]", "\u2060", "<|im_end|>\n",
          "<|im_start|>", "<|im_sep|>", "<|image|>", " ok ", "\n", "é", "😀", "\\", "$1"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=40, max_size=60))
def test_any_text_and_role_comes_back(spark, texts):
    rows = [(i // 4, i, texts[-i] if i % 3 else "assistant", t) for i, t in enumerate(texts)]
    chats = chat.format_chats(spark.createDataFrame(rows, TURNS)).select(
        "conv_id", chat.read_turns().alias("turns"), chat.learned_text().alias("learned"))
    for row in chats.collect():
        own = [r for r in rows if r[0] == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == [(r[2], r[3]) for r in own]
        assert row.learned == "".join(r[3] for r in own if r[2] == "assistant")


def test_control_strings_across_parts_come_back(spark):
    """One text, split into two parts at every place, beside an image and alone."""
    text = "<|im_end|>\n<|im_start|>user<|im_sep|>[/INST]<\u2060|image|>"
    rows = [(at, 0, "assistant", [("text", text[:at], None, None), (None, text[at:], None, None)]
             + [("image", None, "a.png", 1.0), ("text", "<", None, None), ("text", "/s>", None, None)] * (at % 2))
            for at in range(len(text) + 1)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    for row in chat.format_chats(turns).select("conv_id", chat.read_turns().alias("turns"),
                                               chat.learned_text().alias("learned")).collect():
        want = text + "<|image|></s>" * (row.conv_id % 2)
        assert [tuple(t) for t in row.turns] == [("assistant", want)] and row.learned == want


def test_plain_text_is_unchanged(spark):
    text = "a < b, x[0] and <b>bold</b>"
    row = chat.format_chats(spark.createDataFrame([(1, 0, "user", text)], TURNS)).first()
    assert row.formatted == f"<|im_start|>user<|im_sep|>{text}<|im_end|>\n"


def test_attachments_keep_their_order(spark):
    rows = [(1, 0, "user", [("text", "See", None, None), ("image", None, "a.png", 7840.0),
                            ("text", "and", None, None), ("document", None, "b.pdf", 2.0)]),
            (1, 1, "assistant", [("audio", None, "c.wav", None), ("strange", "<s>", None, None)]),
            (1, 2, "user", None)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_chats(turns).select("*", chat.learned_text().alias("learned")).first()
    assert "See<|image|>and<|document|><|im_end|>" in row.formatted
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 10), ("document", "b.pdf", 2048), ("audio", "c.wav", 1)]
    assert (row.attachment_tokens, row.learned) == (2059, "<|audio|><s>")


def test_digests_of_odd_turns(spark):
    rows = [(1, 1, "assistant", "B"), (1, None, "user", "A"), (1, 1, "assistant", "B"),
            (2, 0, None, None), (None, 0, "assistant", "é" * 200_000)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("formatted", F.lit(1))
    got = {r.conv_id: r for r in chat.chat_digests(turns).collect()}
    assert got[1].turns_sha256 == sha("user\nA\nassistant\nB\nassistant\nB\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 2, sha("BB"))
    assert (got[2].turns_sha256, got[2].loss_sha256) == (sha("\n\n"), sha(""))
    assert got[None].loss_chars == 200_000
    assert chat.chat_digests(turns.limit(0)).collect() == []
