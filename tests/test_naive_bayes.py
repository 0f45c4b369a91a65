import math
import re
from collections import Counter

from pyspark.sql import functions as F

from listingforge.operators import naive_bayes as nb
from listingforge.plans import grading as g

KEYS = ["asset_id", "quality", "position"]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "asset_id bigint, quality int, position bigint, text string")


def test_unsmoothed_priors_labels_and_ties(spark):
    train = [(i, 1, i, "rust") for i in range(1, 5)] + [
        (5, 2, 5, "used used clean clean"), (6, 3, 6, "mint mint clean clean")]
    probe = [(101, None, 101, "used"), (102, None, 102, "USED, used!"),
             (103, None, 103, "mint mint"), (104, None, 104, "clean clean"),
             (105, None, 105, "zzz x")]
    terms = nb.document_terms(_docs(spark, train + probe), "text", KEYS)
    model = nb.fit(terms, F.col("position") <= 6)
    assert model.classes == [1, 2, 3]
    assert model.vocabulary_size == 4 and model.n_tokens == [4, 4, 4]
    scored = nb.score(model, terms, KEYS).select("asset_id", nb.prediction(model).alias("p"))
    got = {r.asset_id: r.p for r in scored.collect() if r.asset_id > 100}
    assert got == {101: 1, 102: 2, 103: 3, 104: 2, 105: 1}
    posts = nb.posteriors(model, nb.score(model, terms, KEYS), "asset_id").collect()
    by_doc = Counter()
    for r in posts:
        by_doc[r.asset_id] += r.probability
    assert all(abs(v - 1.0) < 1e-9 for v in by_doc.values())


def test_model_tables(spark):
    train = [(1, 1, 1, "a1 a1 b2"), (2, 2, 2, "b2 c3"), (3, 2, 3, "c3")]
    terms = nb.document_terms(_docs(spark, train), "text", KEYS)
    model = nb.fit(terms, F.col("position") <= 3)
    classes = {r.grade: r for r in model.class_frame().collect()}
    assert classes[2].n_docs == 2 and classes[2].n_tokens == 3
    assert abs(classes[1].log_prior - math.log(1 / 3)) < 1e-12
    assert abs(classes[2].log_denominator - math.log(3 + 3)) < 1e-12
    pairs = {(r.grade, r.term): r.n for r in model.term_frame().collect()}
    assert pairs == {(1, "a1"): 2, (1, "b2"): 1, (2, "b2"): 1, (2, "c3"): 2}


TOKEN = re.compile(r"[^\W]{2,}", re.UNICODE)


def _python_tokens(text):
    # Python's \w also matches combining marks; the product treats them as
    # separators, so split on them first.
    import unicodedata
    cleaned = "".join(" " if unicodedata.category(ch).startswith("M") else ch
                      for ch in text.lower())
    return [t for t in TOKEN.findall(cleaned)]


def _brute_force(train, test):
    """Textbook multinomial naive Bayes in plain Python."""
    vocab = {t for _, _, toks in train for t in toks}
    classes = sorted({q for _, q, _ in train})
    docs = Counter(q for _, q, _ in train)
    counts = {c: Counter() for c in classes}
    for _, q, toks in train:
        counts[q].update(toks)
    totals = {c: sum(counts[c].values()) for c in classes}
    out = {}
    for aid, _, toks in train + test:
        best, best_c = None, None
        for c in classes:
            s = math.log(docs[c] / len(train))
            for t in toks:
                if t in vocab:
                    s += math.log((counts[c][t] + 1) / (totals[c] + len(vocab)))
            if best is None or s > best + abs(best) * 1e-9:
                best, best_c = s, c
        out[aid] = best_c
    return out


def test_predictions_match_a_plain_python_model(spark, small_dir):
    run = g.prepare_from_tables(spark, small_dir)
    rows = run.ranked.texts().select("asset_id", "quality", "position", "cdescrip").collect()
    rows.sort(key=lambda r: r.position)
    docs = [(r.asset_id, r.quality, _python_tokens(r.cdescrip)) for r in rows]
    expected = _brute_force(docs[:run.n_train], docs[run.n_train:])
    got = {r.asset_id: r.prediction for r in g.predictions_frame(run).collect()}
    assert got == expected


def test_shuffled_join_matches_broadcast_join(spark, monkeypatch):
    # "image" occurs in every text, like the media type word of real grading texts.
    rows = [(i, 1 + i % 3, i, f"image pump {'rusty' if i % 2 else 'clean'} w{i % 5}")
            for i in range(1, 41)] + [(41, 2, 41, None), (42, 1, 42, "zz")]
    terms = nb.document_terms(_docs(spark, rows), "text", KEYS)
    is_train = F.col("position") <= 30

    def run():
        model = nb.fit(terms, is_train)
        scored = nb.score(model, terms, KEYS).select("asset_id", nb.prediction(model).alias("p"),
                                                      "known_tokens", "score_0")
        got = sorted((r.asset_id, r.p, r.known_tokens, round(r.score_0, 9))
                     for r in scored.collect())
        group = (F.col("position") % 3).cast("int")
        evaluated = nb.evaluate_many(terms, group, [[0, 1], [1, 2]], [[2], [0]], 3)
        semi = sorted((r.asset_id, r.term, r.tf) for r in nb.join_terms(
            terms.where(F.col("term").isNotNull()), model.terms.select("term", "train_rows"),
            model.vocabulary_size, model.term_bytes).collect())
        model.terms.unpersist()
        return got, evaluated, semi

    broadcast = run()
    monkeypatch.setattr(nb, "BROADCAST_BYTES", 0)
    assert run() == broadcast
    # A null text yields no term rows; grading quarantines such rows first.
    assert {r[0] for r in broadcast[0]} == set(range(1, 43)) - {41}


def test_a_large_vocabulary_leaves_marker_rows_in_place(spark, scratch, monkeypatch):
    monkeypatch.setattr(nb, "BROADCAST_BYTES", 0)
    rows = [(i, 1 + i % 3, i, f"image pump w{i % 50}") for i in range(400)]
    path = scratch + "/listing-terms"
    nb.document_terms(_docs(spark, rows), "text", KEYS).repartition(4).write.parquet(path + "/docs")
    terms = spark.read.parquet(path + "/docs")
    trained = nb.fit(terms, F.col("position") < 300)
    nb.save_model(trained, path + "/model")
    trained.terms.unpersist()
    model = nb.load_model(spark, path + "/model")
    joined = nb.join_terms(terms, model.terms.select("term", "train_rows"), model.vocabulary_size, model.term_bytes)
    markers = joined.where(F.col("term").isNull()).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in markers) == 400
    assert max(r["count"] for r in markers) < 250
    # The listing terms are read twice: beside the frequent terms, and for the rare ones.
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[asset_id", plan)) == 2


def test_any_number_of_grades(spark):
    rows = [(i, i, i, f"word{i} common") for i in range(1, 301)] + [(999, 5, 999, "WORD123")]
    terms = nb.document_terms(_docs(spark, rows), "text", KEYS)
    model = nb.fit(terms, F.col("position") <= 300)
    assert model.classes == list(range(1, 301))
    probe = nb.score(model, terms.where("asset_id = 999"), KEYS).select(nb.prediction(model).alias("p"))
    assert probe.first().p == 123
