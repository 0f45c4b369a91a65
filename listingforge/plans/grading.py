"""The grading job: train on current grades, gate on holdout accuracy, regrade.

One grading run is computed once and shared by every report derived from it:

1. ``listing_features`` builds the input; rows with a null text or grade are
   quarantined;
2. the rest are numbered by ascending demand (``qcount``, then ``asset_id``)
   with an exact distributed ranking, and the first ``floor(0.55 n)`` train;
3. term counts per listing are computed once and persisted; the model and the
   scores are aggregates and joins over them;
4. the holdout accuracy is one aggregate row; nothing is written unless it
   reaches the threshold.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from collections.abc import Sequence

from py4j.protocol import Py4JError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingforge.operators import features as feat
from listingforge.operators import naive_bayes as nb
from listingforge.operators import ranking, updates
from listingforge.sources.store import CatalogueStore
from listingforge.sources.tables import input_version, read_table
from listingforge.functions import text

#: Date the listing age is measured to, fixed so that runs are reproducible.
DEFAULT_AS_OF = "2026-01-01"
#: Share of the demand-ordered rows that train the model.
TRAIN_FRACTION = 0.55
#: Smallest holdout accuracy that lets a run write (exactly 0.7 passes).
MIN_ACCURACY = 0.7
#: Grades that are written back; any other prediction is never written.
WRITE_CLASSES = (1, 2, 3)
#: Tasks that write to the target at the same time, at most.
MAX_WRITERS = 32
#: Sync-queue tag of the grading job (the reassignment job uses 'asset').
GRADING_TAG = "assets"

#: Tables that the grading input is built from.
INPUTS = ("asset", "quote_asset_detailed", "media")

KEYS = ("asset_id", "quality", "position")


def gate_passes(accuracy: float | None, threshold: float = MIN_ACCURACY) -> bool:
    """The accuracy gate: exactly the threshold passes; no test rows never do."""
    return accuracy is not None and accuracy >= threshold


class AccuracyGateError(RuntimeError):
    """Holdout accuracy is below the threshold; nothing was written."""

    def __init__(self, metrics: dict):
        super().__init__(
            f"holdout accuracy {metrics.get('accuracy')} is below "
            f"{metrics.get('threshold')}: grading aborted before any write")
        self.metrics = metrics


class WriteFailedError(RuntimeError):
    """At least one grade class could not be written."""


def load_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables the grading input is built from."""
    return tuple(read_table(spark, tables_dir, table) for table in INPUTS)


@dataclass
class RankedInput:
    """Grading input numbered by demand. ``numbered`` holds every feature row
    without its text; quarantined ones have a null position."""

    numbered: DataFrame
    n_input: int
    n_quarantined: int
    descriptions: DataFrame

    @property
    def n_rows(self) -> int:
        return self.n_input + self.n_quarantined

    @property
    def valid(self) -> DataFrame:
        return self.numbered.where(F.col("position").isNotNull())

    def texts(self) -> DataFrame:
        """``asset_id, quality, position, cdescrip`` of the rows that can be graded."""
        return (self.valid.join(self.descriptions, "asset_id")
                .select(*KEYS, text.listing_text("msize", "description", "mtype").alias("cdescrip")))


def rank_input(asset: DataFrame, quotes: DataFrame, media: DataFrame) -> RankedInput:
    """Number the grading input by ascending ``qcount`` then ``asset_id``; rows
    whose text or grade is null are quarantined. Texts stay out of the sort."""
    rows = feat.demand(asset, quotes, media)
    numbered, n, left_out = ranking.number_rows(
        rows, ["qcount", "asset_id"], counted=~F.col("no_text") & F.col("quality").isNotNull())
    return RankedInput(numbered, n, left_out, asset.select(F.col("id").alias("asset_id"), "description"))


@dataclass
class GradingRun:
    """A trained and scored grading run."""

    ranked: RankedInput
    n_train: int
    doc_terms: DataFrame
    model: nb.NaiveBayesModel
    scored: DataFrame
    fraction: float = TRAIN_FRACTION
    threshold: float = MIN_ACCURACY
    owns_terms: bool = True
    _metrics: dict | None = field(default=None, repr=False)

    @property
    def n_test(self) -> int:
        return self.ranked.n_input - self.n_train

    def metrics(self) -> dict:
        """Split sizes, vocabulary size, holdout accuracy and the gate."""
        if self._metrics is None:
            row = (self.scored.where(F.col("split") == "test")
                   .agg(F.count(F.lit(1)).alias("n_test"),
                        F.count_if(F.col("prediction") == F.col("quality")).alias("n_correct"))
                   .collect()[0])
            n_test, n_correct = int(row["n_test"]), int(row["n_correct"])
            accuracy = n_correct / n_test if n_test else None
            self._metrics = {
                "n_rows": self.ranked.n_rows, "n_quarantined": self.ranked.n_quarantined,
                "n_train": self.n_train, "n_test": n_test,
                "vocabulary_size": self.model.vocabulary_size, "n_correct": n_correct,
                "accuracy": accuracy, "threshold": self.threshold,
                "passed": gate_passes(accuracy, self.threshold),
            }
        return self._metrics

    def release(self) -> None:
        """Drop the persisted intermediate frames."""
        for df in (self.scored, self.model.terms, *[self.doc_terms] * self.owns_terms):
            df.unpersist()


def document_terms(ranked: RankedInput) -> DataFrame:
    """Persisted term counts of every non-quarantined row, keyed by
    ``asset_id, quality, position``.

    The texts are dealt by ``asset_id`` before they are split into terms; the term
    counts here and the sums of scores later keep to that partitioning.
    """
    return (nb.document_terms(ranked.texts().repartition("asset_id"), "cdescrip", list(KEYS))
            .persist(StorageLevel.MEMORY_AND_DISK))


def train_and_score(ranked: RankedInput, doc_terms: DataFrame, n_train: int,
                    is_train: Column, alpha: float = 1.0,
                    score_rows: Column | None = None) -> tuple[nb.NaiveBayesModel, DataFrame]:
    """Fit on the rows where ``is_train`` holds and score the rows selected by
    ``score_rows`` (all rows by default); adds ``prediction``."""
    if n_train <= 0:
        raise nb.GradingError("zero training rows: the model cannot be trained")
    model = nb.fit(doc_terms, is_train, "quality", alpha)
    to_score = doc_terms if score_rows is None else doc_terms.where(score_rows)
    scored = (nb.score(model, to_score, list(KEYS))
              .withColumn("prediction", nb.prediction(model)))
    return model, scored


def prepare(asset: DataFrame, quotes: DataFrame, media: DataFrame, *,
            fraction: float = TRAIN_FRACTION, threshold: float = MIN_ACCURACY,
            alpha: float = 1.0) -> GradingRun:
    """Build, train and score one grading run (no writes)."""
    ranked = rank_input(asset, quotes, media)
    return run_on_terms(ranked, document_terms(ranked), fraction=fraction, threshold=threshold, alpha=alpha)


def run_on_terms(ranked: RankedInput, doc_terms: DataFrame, *, fraction: float = TRAIN_FRACTION,
                 threshold: float = MIN_ACCURACY, alpha: float = 1.0, owns_terms: bool = True) -> GradingRun:
    """Train and score on term counts that are there already."""
    n_train = ranking.cut(ranked.n_input, fraction)
    model, scored = train_and_score(ranked, doc_terms, n_train,
                                    F.col("position") <= n_train, alpha)
    scored = (scored.withColumn("split", F.when(F.col("position") <= n_train, "train")
                                .otherwise("test"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    return GradingRun(ranked, n_train, doc_terms, model, scored, fraction, threshold, owns_terms)


def prepare_from_tables(spark: SparkSession, tables_dir: str, **kwargs) -> GradingRun:
    return prepare(*load_inputs(spark, tables_dir), **kwargs)


# -- reports of one run ------------------------------------------------------

def gate_frame(run: GradingRun) -> DataFrame:
    """One row: split sizes, vocabulary size, accuracy and whether it passes."""
    accuracy = F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double"))
    return (run.scored.where(F.col("split") == "test")
            .agg(F.count(F.lit(1)).alias("n_test"),
                 F.count_if(F.col("prediction") == F.col("quality")).alias("n_correct"))
            .select(F.lit(run.ranked.n_rows).cast("long").alias("n_rows"),
                    F.lit(run.ranked.n_quarantined).cast("long").alias("n_quarantined"),
                    F.lit(run.n_train).cast("long").alias("n_train"),
                    F.col("n_test").cast("long"),
                    F.lit(run.model.vocabulary_size).cast("long").alias("vocabulary_size"),
                    F.col("n_correct").cast("long"),
                    accuracy.alias("accuracy"),
                    F.coalesce(accuracy >= F.lit(run.threshold), F.lit(False)).alias("passed")))


def grade_report(run: GradingRun, classes: Sequence[int] = WRITE_CLASSES) -> DataFrame:
    """One row per feature row: old and new grade, split and whether written."""
    predictions = run.scored.select("asset_id", "prediction", "split")
    return (run.ranked.numbered.select("asset_id", "quality")
            .join(predictions, "asset_id", "left")
            .select("asset_id",
                    F.col("quality").alias("old_grade"),
                    F.col("prediction").alias("new_grade"),
                    F.coalesce(F.col("split"), F.lit("quarantined")).alias("split"),
                    F.coalesce(F.col("prediction").isin(*classes), F.lit(False)).alias("written")))


def quarantine_rows(run: GradingRun) -> DataFrame:
    """Feature rows left out of grading, with the reason."""
    return (run.ranked.numbered.where(F.col("position").isNull())
            .select("asset_id",
                    F.when(F.col("no_text") & F.col("quality").isNull(), "null_text_and_grade")
                    .when(F.col("no_text"), "null_text")
                    .otherwise("null_grade").alias("reason")))


def vocabulary_frame(run: GradingRun) -> DataFrame:
    return run.model.terms.select("term", F.col("train_rows").cast("long"),
                                  F.col("occurrences").cast("long"))


def term_counts_frame(run: GradingRun) -> DataFrame:
    """In-vocabulary term counts of every train and test row."""
    vocab = run.model.terms.select("term", "train_rows")
    return (nb.join_terms(run.doc_terms.where(F.col("term").isNotNull()), vocab,
                          run.model.vocabulary_size, run.model.term_bytes)
            .select("asset_id", "term", F.col("tf").cast("long")))


def predictions_frame(run: GradingRun) -> DataFrame:
    return run.scored.select("asset_id", "prediction")


def confusion_frame(run: GradingRun) -> DataFrame:
    return (run.scored.where(F.col("split") == "test")
            .groupBy(F.col("quality").alias("actual"), F.col("prediction").alias("predicted"))
            .agg(F.count(F.lit(1)).alias("rows")))


def precision_recall_frame(run: GradingRun) -> DataFrame:
    """Per grade among test rows' actual or predicted values."""
    test = run.scored.where(F.col("split") == "test")
    pairs = test.select(F.explode(F.array(
        F.struct(F.col("quality").alias("grade"), F.lit(1).alias("a"), F.lit(0).alias("p"),
                 (F.col("quality") == F.col("prediction")).cast("int").alias("c")),
        F.struct(F.col("prediction").alias("grade"), F.lit(0).alias("a"), F.lit(1).alias("p"),
                 F.lit(0).alias("c")))).alias("e")).select("e.*")
    agg = pairs.groupBy("grade").agg(F.sum("a").cast("long").alias("actual_rows"),
                                     F.sum("p").cast("long").alias("predicted_rows"),
                                     F.sum("c").cast("long").alias("correct"))
    return agg.select("grade", "actual_rows", "predicted_rows", "correct",
                      F.try_divide(F.col("correct").cast("double"),
                                   F.col("predicted_rows").cast("double")).alias("precision"),
                      F.try_divide(F.col("correct").cast("double"),
                                   F.col("actual_rows").cast("double")).alias("recall"))


def majority_baseline_frame(run: GradingRun) -> DataFrame:
    """Always guessing the most common training grade, against the model."""
    i = max(range(len(run.model.classes)),
            key=lambda j: (run.model.n_docs[j], -run.model.classes[j]))
    majority = run.model.classes[i]
    test = run.scored.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("quality") == F.lit(majority)).alias("baseline_correct"),
        F.count_if(F.col("quality") == F.col("prediction")).alias("model_correct"),
    ).select(F.lit(majority).cast("int").alias("majority_grade"),
             F.col("n_test").cast("long"),
             F.col("baseline_correct").cast("long"),
             F.try_divide(F.col("baseline_correct").cast("double"),
                          F.col("n_test").cast("double")).alias("baseline_accuracy"),
             F.try_divide(F.col("model_correct").cast("double"),
                          F.col("n_test").cast("double")).alias("model_accuracy"),
             ).withColumn("lift", F.col("model_accuracy") - F.col("baseline_accuracy"))


def top_terms_frame(run: GradingRun, k: int = 20) -> DataFrame:
    """The ``k`` most frequent training terms of each grade, ties by term.

    The ``rank <= k`` filter over a ``row_number`` window lets Spark insert a
    per-partition group limit before the shuffle, so each grade sends at most
    ``k`` terms per partition to the task that ranks it.
    """
    terms = run.model.term_frame().select("grade", "term", "n")
    order = Window.partitionBy("grade").orderBy(F.col("n").desc(), F.col("term").asc())
    return (terms.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("grade", F.col("rank").cast("int"), "term", "n"))


def transition_frame(report: DataFrame) -> DataFrame:
    """Counts of old grade to new grade over train and test rows."""
    return (report.where(F.col("split") != "quarantined")
            .groupBy("old_grade", "new_grade")
            .agg(F.count(F.lit(1)).alias("listings"))
            .select("old_grade", "new_grade", "listings",
                    F.coalesce(~F.col("old_grade").eqNullSafe(F.col("new_grade")),
                               F.lit(True)).alias("changed"),
                    F.coalesce(F.col("new_grade").isin(*WRITE_CLASSES),
                               F.lit(False)).alias("written")))


# -- the job with writes -----------------------------------------------------

@dataclass
class GradingOutcome:
    """Where a passing grading run put its outputs."""

    store: CatalogueStore
    run_id: str
    job: str

    def report(self) -> DataFrame:
        return self.store.read_run_table("grading_report", self.run_id)

    def changes(self) -> DataFrame:
        return self.store.read_run_table("grade_changes", self.run_id)

    def statuses(self) -> DataFrame:
        return self.store.read_run_table("grade_write_status", self.run_id)

    def snapshot(self) -> DataFrame:
        return self.store.read_snapshot("asset", self.run_id)

    def events(self) -> DataFrame:
        return self.store.queued(self.run_id)

    def quarantine(self) -> DataFrame:
        return self.store.read_run_table("grading_quarantine", self.run_id)


def default_run_id(spark: SparkSession, job: str, tables_dir: str, tables: Sequence[str] = INPUTS,
                   **params) -> str:
    """A run id derived from the job, its parameters and the files it reads:
    repeating a call is a retry of the same run, and changed tables start a new
    one."""
    version = input_version(spark, tables_dir, tables)
    text_ = repr((job, tables_dir.rstrip("/"), version, sorted(params.items())))
    return f"{job}-{hashlib.sha1(text_.encode()).hexdigest()[:12]}"


def write_by_class(store: CatalogueStore, changes: DataFrame, run_id: str,
                   classes: Sequence[int] = WRITE_CLASSES,
                   max_writers: int = MAX_WRITERS) -> list[tuple[int, int, str, str | None]]:
    """Write the changes of each class in order, each under its own folder.

    ``max_writers`` caps the write tasks, so the target never sees more
    concurrent writers. A failed class is reported with its error and the next one
    is still attempted; the changes are committed only if every class succeeded.
    Returns ``(grade, rows_written, status, error)`` per class.
    """
    counted = (changes.where(F.col("new_grade").isin(*classes))
               .groupBy("new_grade").count().collect())
    per_class = {row["new_grade"]: int(row["count"]) for row in counted}
    results = []
    base = store.attempt_path("grade_changes", run_id)
    for grade in classes:
        rows = changes.where(F.col("new_grade") == F.lit(grade)).coalesce(max_writers)
        target = f"{base}/grade={grade}"
        try:
            (rows.select("asset_id", "old_grade", "new_grade")
             .write.mode("errorifexists").parquet(target))
            results.append((grade, per_class.get(grade, 0), "ok", None))
        except (PySparkException, Py4JError) as error:
            results.append((grade, 0, "failed", str(error)[:2000]))
    if all(status == "ok" for _, _, status, _ in results):
        store.commit("grade_changes", run_id, base)
    return results


def run_grading_job(asset: DataFrame, quotes: DataFrame, media: DataFrame, *,
                    store: CatalogueStore, run_id: str,
                    fraction: float = TRAIN_FRACTION,
                    threshold: float = MIN_ACCURACY, classes: Sequence[int] = WRITE_CLASSES,
                    only_changed: bool = False, max_writers: int = MAX_WRITERS,
                    alpha: float = 1.0) -> GradingOutcome:
    """Grade, gate, then write: report, quarantine, changes by class, their
    statuses, a new asset snapshot and one sync event per written listing, all
    committed together. If a class fails, the run ends after the statuses with
    an error, and a retry delivers all classes anew. A run already completed is not
    repeated."""
    job = "grade_changes" if only_changed else "grade_listings"
    outcome = GradingOutcome(store, run_id, job)
    if store.is_done(job, run_id):
        return outcome
    run = prepare(asset, quotes, media, fraction=fraction, threshold=threshold, alpha=alpha)
    metrics = run.metrics()
    if not metrics["passed"]:
        run.release()
        raise AccuracyGateError(metrics)
    with store.together():
        store.write_run_table(grade_report(run, classes), "grading_report", run_id)
        store.write_run_table(quarantine_rows(run), "grading_quarantine", run_id)
        run.release()
        changes = outcome.report().where(F.col("written"))
        if only_changed:
            changes = changes.where(~F.col("old_grade").eqNullSafe(F.col("new_grade")))
        statuses = write_by_class(store, changes, run_id, classes, max_writers)
        status_rows = store.spark.createDataFrame(
            statuses, "grade int, rows_written bigint, status string, error string")
        store.write_run_table(status_rows, "grade_write_status", run_id, max_files=1)
        failed = [grade for grade, _, status, _ in statuses if status != "ok"]
        if not failed:
            written = store.read_run_table("grade_changes", run_id)
            snapshot = updates.apply_updates(asset, written, key="id", column="listing_quality",
                                             change_key="asset_id", change_value="new_grade",
                                             n_changes=sum(rows for _, rows, _, _ in statuses), check_unique=False)
            store.write_snapshot(snapshot, "asset", run_id)
            store.append_queue(updates.sync_events(written, "asset_id", GRADING_TAG), run_id)
            store.mark_done(job, run_id)
    if failed:
        raise WriteFailedError(f"grading run {run_id}: writing failed for grades {failed}")
    return outcome


def unquoted_listings(asset: DataFrame, quotes: DataFrame, media: DataFrame) -> DataFrame:
    """Available listings with eligible media that lack only quotes: ``asset_id,
    quality, cdescrip``, those without a text left out."""
    quoted = quotes.where(F.col("asset_id").isNotNull()).select("asset_id").distinct()
    return (feat.available_listings(asset)
            .select(F.col("id").alias("asset_id"), "description", F.col("listing_quality").alias("quality"))
            .join(quoted, "asset_id", "left_anti")
            .join(feat.media_summary(media), "asset_id")
            .select("asset_id", "quality", text.listing_text("msize", "description", "mtype").alias("cdescrip"))
            .where(F.col("cdescrip").isNotNull()))


def run_unquoted_job(asset: DataFrame, quotes: DataFrame, media: DataFrame, *,
                     store: CatalogueStore, run_id: str) -> DataFrame:
    """Train and gate as the grading job does, then grade the listings nobody has
    quoted yet: a report, a new asset snapshot and one sync event per written
    listing. A run already completed is not repeated."""
    job = "grade_unquoted_listings"
    if not store.is_done(job, run_id):
        run = prepare(asset, quotes, media)
        metrics = run.metrics()
        if not metrics["passed"]:
            run.release()
            raise AccuracyGateError(metrics)
        keys = ["asset_id", "quality"]
        terms = nb.document_terms(unquoted_listings(asset, quotes, media), "cdescrip", keys)
        grade = nb.prediction(run.model)
        report = nb.score(run.model, terms, keys).select(
            "asset_id", F.col("quality").alias("old_grade"), grade.alias("new_grade"),
            grade.isin(*WRITE_CLASSES).alias("written"))
        with store.together():
            store.write_run_table(report, job, run_id)
            run.release()
            written = store.read_run_table(job, run_id).where("written")
            store.write_snapshot(updates.apply_updates(
                asset, written, key="id", column="listing_quality", change_key="asset_id",
                change_value="new_grade", check_unique=False), "asset", run_id)
            store.append_queue(updates.sync_events(written, "asset_id", GRADING_TAG), run_id)
            store.mark_done(job, run_id)
    return store.read_run_table(job, run_id)


def run_from_tables(spark: SparkSession, tables_dir: str, *, only_changed: bool = False,
                    run_id: str | None = None, output: str | None = None,
                    **params) -> GradingOutcome:
    asset, quotes, media = load_inputs(spark, tables_dir)
    job = "grade_changes" if only_changed else "grade_listings"
    run_id = run_id or default_run_id(spark, job, tables_dir, **params)
    return run_grading_job(asset, quotes, media, store=CatalogueStore(spark, output),
                           run_id=run_id, only_changed=only_changed, **params)
