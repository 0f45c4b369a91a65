"""Spot signatures, likeness and the search for alike texts."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingforge.llm import fingerprints
from tests.llm.frames import documents


def plain_spots(text):
    """Each anchor and the content words after it, as readable text."""
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    spots = set()
    for i, word in enumerate(words[1:], 1):
        if word not in fingerprints.ANCHORS and words[i - 1] in fingerprints.ANCHORS:
            rest = [w for w in words[i:i + 200] if w not in fingerprints.ANCHORS]  # three are always among these
            spots.add((words[i - 1], *rest[:3]))
    return spots or ({tuple(words)} if words else set())


def made_texts(seed, n):
    rng = random.Random(seed)
    words = ["the", "of", "und", "la", *(f"w{i}" for i in range(40))]
    texts = [None, "", "!?", "menu | home | login", "the", "of the house"]
    while len(texts) < n:
        base = rng.choices(words, k=rng.randint(5, 150))
        texts.append(" ".join(base))
        copy = list(base)
        copy[rng.randrange(len(copy))] = "new"
        texts.append(", ".join(copy))
    return texts


def jaccard(left, right):
    return len(left & right) / len(left | right) if left | right else 1.0


def test_likeness_follows_the_definition(spark):
    texts = made_texts(1, 60) + ["the w1 w2 " * 30_000]
    docs = documents(spark, texts).withColumn("edited", F.lit("The w1 w2")).withColumn("fingerprint", F.lit("clash"))
    in_order = Window.partitionBy(F.lit(1)).orderBy("doc_id")
    rows = fingerprints.compared(docs, in_order).orderBy("doc_id").collect()
    other, spots = plain_spots("The w1 w2"), [plain_spots(t) for t in texts]
    for own, beside, row in zip(spots, [*spots[1:], None], rows, strict=True):
        assert len(row.fingerprint) == 16 * len(own)
        assert abs(row.near_edited - jaccard(own, other)) < 1e-9
        assert row.near_next is None if beside is None else abs(row.near_next - jaccard(own, beside)) < 1e-9
    assert fingerprints.compared(docs.limit(0), in_order).collect() == []


def test_search_finds_every_alike_document(spark):
    """Repeated texts, one passage that most texts share, and clashing column names."""
    passage = " the w1 of w2 und w3 la w4 w5 the w6 w7 of w8"
    texts = [t if t is None or i % 3 == 0 else t + passage for i, t in enumerate(made_texts(7, 160))] * 2
    docs = documents(spark, texts).withColumn("set_id", F.lit(1)).withColumn("signatures", F.lit("clash"))
    spots = {i + 1: plain_spots(t) for i, t in enumerate(texts)}
    want = {a: [b for b in spots if spots[a] and jaccard(spots[a], spots[b]) >= 0.8] for a in spots if a % 5 == 0}
    rows = fingerprints.alike_documents(docs, F.col("doc_id") % 5 == 0).collect()
    assert len(rows) == len(want) and sum(map(len, want.values())) > 2 * len(want)
    for row in rows:
        ids = want[row.doc_id]
        assert (row.n_alike, row.least_alike_id) == ((len(ids) - 1, min(ids)) if ids else (0, None))
    assert fingerprints.alike_documents(docs.limit(0), F.lit(True)).collect() == []
