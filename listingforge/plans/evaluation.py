"""How stable is the grading model? Cross-validation, a sweep of the training
share, and repeated regrading until grades stop changing.

All variants reuse one ranked input and one persisted table of term counts;
each model is a pair of aggregates over it, and each evaluation one more
aggregate. Only one metrics row per model reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingforge.operators import naive_bayes as nb
from listingforge.operators import ranking
from listingforge.plans import grading as g

#: Training shares compared by the sweep.
SWEEP_FRACTIONS = (0.35, 0.45, 0.55, 0.65, 0.75)
#: Folds of the cross-validation.
FOLDS = 5
#: Regrading rounds at most.
MAX_ROUNDS = 10


def cross_validation(ranked: g.RankedInput, folds: int = FOLDS) -> list[tuple]:
    """Fold ``f`` tests positions with ``(position - 1) mod folds = f`` and
    trains on the rest; returns ``(fold, n_train, n_test, n_correct, accuracy)``.
    All folds are trained and tested in one pass."""
    doc_terms = g.document_terms(ranked)
    fold = (F.col("position") - 1) % folds
    trains = [[h for h in range(folds) if h != f] for f in range(folds)]
    tests = [[f] for f in range(folds)]
    results = nb.evaluate_many(doc_terms, fold, trains, tests, folds)
    doc_terms.unpersist()
    return [(f, n_train, tested, correct, correct / tested if tested else None)
            for f, (n_train, tested, correct) in enumerate(results)]


def fraction_sweep(ranked: g.RankedInput, fractions: Sequence[float] = SWEEP_FRACTIONS,
                   threshold: float = g.MIN_ACCURACY) -> list[tuple]:
    """Holdout accuracy for each training share of the ordered split.

    Positions are cut into bands by the training cuts; the model for share
    ``i`` trains on bands ``0..i`` and is tested on the later ones, and all
    shares are evaluated in one pass."""
    order = sorted(range(len(fractions)), key=lambda i: fractions[i])
    cuts = [ranking.cut(ranked.n_input, fractions[i]) for i in order]
    band = sum(((F.col("position") > c).cast("int") for c in cuts), F.lit(0))
    bands = len(cuts) + 1
    trains = [list(range(0, j + 1)) for j in range(len(cuts))]
    tests = [list(range(j + 1, bands)) for j in range(len(cuts))]
    doc_terms = g.document_terms(ranked)
    results = nb.evaluate_many(doc_terms, band, trains, tests, bands)
    doc_terms.unpersist()
    rows = [None] * len(fractions)
    for j, i in enumerate(order):
        n_train, tested, correct = results[j]
        accuracy = correct / tested if tested else None
        rows[i] = (float(fractions[i]), n_train, tested, correct, accuracy,
                   g.gate_passes(accuracy, threshold))
    return rows


def regrade_rounds(ranked: g.RankedInput, max_rounds: int = MAX_ROUNDS,
                   threshold: float = g.MIN_ACCURACY) -> list[tuple]:
    """Grade repeatedly, each round learning from the grades the previous one
    wrote; stop after a round that changes nothing, a failed gate, or
    ``max_rounds``. The order, the split and the term counts never change, so
    only the grades are carried from round to round, checkpointed to keep
    the lineage short."""
    counts = g.document_terms(ranked)
    terms = counts
    rows = []
    for round_no in range(1, max_rounds + 1):
        run = g.run_on_terms(ranked, terms, threshold=threshold, owns_terms=False)
        metrics = run.metrics()
        if not metrics["passed"]:
            rows.append((round_no, metrics["accuracy"], False, 0))
            run.release()
            break
        written = F.col("prediction").isin(*g.WRITE_CLASSES)
        new_grade = F.when(written, F.col("prediction")).otherwise(F.col("quality"))
        changed = run.scored.agg(F.count_if(written & (F.col("prediction") != F.col("quality")))
                                 .alias("n")).collect()[0]["n"]
        rows.append((round_no, metrics["accuracy"], True, int(changed)))
        if changed == 0:
            run.release()
            break
        next_labels = (run.scored.select("asset_id", new_grade.cast("int").alias("quality"))
                       .checkpoint(eager=True))
        run.release()
        terms = counts.drop("quality").join(next_labels, "asset_id")
    counts.unpersist()
    return rows


def grading_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validation accuracy of the grading model."""
    ranked = g.rank_input(*g.load_inputs(spark, tables_dir))
    return spark.createDataFrame(
        cross_validation(ranked),
        "fold int, n_train bigint, n_test bigint, n_correct bigint, accuracy double")


def training_fraction_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy and gate for training shares 0.35 to 0.75."""
    ranked = g.rank_input(*g.load_inputs(spark, tables_dir))
    return spark.createDataFrame(
        fraction_sweep(ranked),
        "fraction double, n_train bigint, n_test bigint, n_correct bigint, accuracy double, "
        "passed boolean")


def regrade_until_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every regrading round until grades stop changing."""
    ranked = g.rank_input(*g.load_inputs(spark, tables_dir))
    return spark.createDataFrame(
        regrade_rounds(ranked), "round int, accuracy double, passed boolean, changed bigint")

