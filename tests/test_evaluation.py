from pyspark.sql import functions as F

from listingforge.operators import naive_bayes as nb
from listingforge.operators import ranking, updates
from listingforge.plans import evaluation as ev
from listingforge.plans import grading as g
from listingforge.plans import review


def _single(ranked, doc_terms, is_train, is_test, n_train):
    _, scored = g.train_and_score(ranked, doc_terms, n_train, is_train, score_rows=is_test)
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("prediction") == F.col("quality")).alias("ok")).first()
    return row["n"], row["ok"]


def test_one_pass_folds_equal_separate_models(spark, small_dir):
    ranked = g.rank_input(*g.load_inputs(spark, small_dir))
    rows = ev.cross_validation(ranked, folds=3)
    doc_terms = g.document_terms(ranked)
    fold = (F.col("position") - 1) % 3
    for f, n_train, n_test, n_correct, accuracy in rows:
        expected = _single(ranked, doc_terms, fold != f, fold == f, n_train)
        assert (n_test, n_correct) == expected
        assert n_train + n_test == ranked.n_input
    doc_terms.unpersist()


def test_suspects_are_what_separate_models_grade_otherwise(spark, small_dir):
    ranked = g.rank_input(*g.load_inputs(spark, small_dir))
    found = {r.asset_id: tuple(r) for r in review.suspect_listings(ranked, folds=3).collect()}
    doc_terms = g.document_terms(ranked)
    fold = (F.col("position") - 1) % 3
    expected = {}
    for f in range(3):
        model, scored = g.train_and_score(ranked, doc_terms, ranked.n_input, fold != f, score_rows=fold == f)
        wrong = scored.where(F.col("prediction") != F.col("quality"))
        rows = (wrong.join(nb.posteriors(model, scored, "asset_id"), "asset_id")
                .where(F.col("grade") == F.col("prediction"))
                .select("asset_id", "quality", "prediction", "probability").collect())
        expected |= {r.asset_id: tuple(r) for r in rows}
    doc_terms.unpersist()
    assert expected and found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key][:3] == row[:3] and abs(found[key][3] - row[3]) < 1e-9


def test_sweep_equals_separate_models_and_the_gate(spark, small_dir):
    ranked = g.rank_input(*g.load_inputs(spark, small_dir))
    rows = ev.fraction_sweep(ranked, fractions=(0.75, 0.55, 0.35))
    assert [r[0] for r in rows] == [0.75, 0.55, 0.35]
    doc_terms = g.document_terms(ranked)
    for fraction, n_train, n_test, n_correct, accuracy, passed in rows:
        assert n_train == ranking.cut(ranked.n_input, fraction)
        train = F.col("position") <= n_train
        assert (n_test, n_correct) == _single(ranked, doc_terms, train, ~train, n_train)
        assert passed == g.gate_passes(accuracy)
    doc_terms.unpersist()
    gate = g.gate_frame(g.prepare(*g.load_inputs(spark, small_dir))).first()
    assert (gate.n_train, gate.n_correct) == (rows[1][1], rows[1][3])


def test_regrading_equals_runs_on_the_regraded_table(spark, small_dir):
    asset, quotes, media = g.load_inputs(spark, small_dir)
    rows = ev.regrade_rounds(g.rank_input(asset, quotes, media), max_rounds=3)
    assert len(rows) == 3 or rows[-1][3] == 0 or not rows[-1][2]
    for round_no, accuracy, passed, changed in rows:
        run = g.prepare(asset, quotes, media)
        assert (round_no, accuracy, passed) == (round_no, run.metrics()["accuracy"], run.metrics()["passed"])
        written = g.grade_report(run).where(F.col("written")).checkpoint()
        assert changed == written.where("NOT old_grade <=> new_grade").count()
        asset = updates.apply_updates(asset, written, key="id", column="listing_quality",
                                      change_key="asset_id", change_value="new_grade").checkpoint()
        run.release()
