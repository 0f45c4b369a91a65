"""Grading reports over a folder of catalogue tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The
grading runs use the job's defaults: listings aged to 2026-01-01, the
least-demanded 55% train, add-one smoothing and a 0.7 accuracy gate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingforge.operators import features as feat
from listingforge.operators import naive_bayes as nb
from listingforge.operators import ranking
from listingforge.plans import grading as g
from listingforge.session import checkpoint_dir
from listingforge.sources.store import CatalogueStore


def _reported(spark: SparkSession, tables_dir: str, report: Callable[[g.GradingRun], DataFrame]) -> DataFrame:
    """A report on a fresh grading run, checkpointed so that the run's cached
    tables can be released at once."""
    checkpoint_dir(spark)
    run = g.prepare_from_tables(spark, tables_dir)
    try:
        return report(run).checkpoint(eager=True)
    finally:
        run.release()


def listing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature row per available, quoted listing with eligible media."""
    asset, quotes, media = g.load_inputs(spark, tables_dir)
    return feat.listing_features(asset, quotes, media, g.DEFAULT_AS_OF)


def demand_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row numbered by ascending demand, ties by listing id."""
    asset, quotes, media = g.load_inputs(spark, tables_dir)
    rows = feat.listing_features(asset, quotes, media, g.DEFAULT_AS_OF).select("asset_id", "qcount")
    numbered, _, _ = ranking.number_rows(rows, ["qcount", "asset_id"])
    return numbered.select("asset_id", "qcount", "position")


def ordered_training_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradable rows labelled train (least-demanded 55%) or test."""
    ranked = g.rank_input(*g.load_inputs(spark, tables_dir))
    labelled, _ = ranking.ordered_split(ranked.valid, ranked.n_input, g.TRAIN_FRACTION)
    return labelled.select("asset_id", "position", "split")


def listing_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of every feature row with a grading text."""
    asset, quotes, media = g.load_inputs(spark, tables_dir)
    rows = feat.listing_features(asset, quotes, media, g.DEFAULT_AS_OF)
    from listingforge.functions import text
    return (rows.where(F.col("cdescrip").isNotNull())
            .select("asset_id", text.tokens("cdescrip").alias("tokens")))


def holdout_accuracy_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split sizes, vocabulary size, holdout accuracy and the 0.7 gate."""
    return _reported(spark, tables_dir, g.gate_frame)


def training_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct training token with its row and occurrence counts."""
    return _reported(spark, tables_dir, g.vocabulary_frame)


def listing_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-vocabulary term counts per train and test row."""
    return _reported(spark, tables_dir, g.term_counts_frame)


def grade_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows, tokens, log prior and log denominator per grade."""
    return _reported(spark, tables_dir, lambda run: run.model.class_frame())


def grade_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and smoothed log likelihood per grade and term."""
    return _reported(spark, tables_dir, lambda run: run.model.term_frame())


def predict_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's grade for every train and test row."""
    return _reported(spark, tables_dir, g.predictions_frame)


def grade_posteriors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of every grade for every train and test row."""
    return _reported(spark, tables_dir, lambda run: nb.posteriors(run.model, run.scored, "asset_id"))


def holdout_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted grade over the holdout rows."""
    return _reported(spark, tables_dir, g.confusion_frame)


def grade_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-grade precision and recall over the holdout rows."""
    return _reported(spark, tables_dir, g.precision_recall_frame)


def majority_grade_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's accuracy against always guessing the commonest grade."""
    return _reported(spark, tables_dir, g.majority_baseline_frame)


def top_terms_per_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent training terms of each grade."""
    return _reported(spark, tables_dir, g.top_terms_frame)


def grade_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old grade to new grade counts of a grading run; empty if the gate fails."""
    return _reported(spark, tables_dir, lambda run: g.transition_frame(g.grade_report(run)).where(
        F.lit(run.metrics()["passed"])))


def grade_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the grading job (with its writes) and return its per-listing report."""
    return g.run_from_tables(spark, tables_dir).report()


def grading_sync_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'assets' sync-queue rows one passing grading run appends."""
    try:
        outcome = g.run_from_tables(spark, tables_dir)
    except g.AccuracyGateError:
        return spark.createDataFrame([], "entity_type string, entity_id bigint")
    return outcome.events()


def grade_writes_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written and status per grade class of a grading run."""
    return g.run_from_tables(spark, tables_dir).statuses().select(
        "grade", "rows_written", "status")


def regraded_asset_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset table after a passing grading run (unchanged if the gate fails)."""
    try:
        return g.run_from_tables(spark, tables_dir).snapshot()
    except g.AccuracyGateError:
        return g.load_inputs(spark, tables_dir)[0]


def grade_changes_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes-only grading: listings whose written grade differs from the old one."""
    try:
        outcome = g.run_from_tables(spark, tables_dir, only_changed=True)
    except g.AccuracyGateError:
        return spark.createDataFrame([], "asset_id bigint, old_grade int, new_grade int")
    return outcome.changes().select("asset_id", "old_grade", "new_grade")


def grade_unquoted_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades for available listings that nobody has quoted yet, from the model of
    the grading run; an error if its accuracy gate fails."""
    run_id = g.default_run_id(spark, "grade_unquoted_listings", tables_dir)
    return g.run_unquoted_job(*g.load_inputs(spark, tables_dir), store=CatalogueStore(spark), run_id=run_id)


# -- reference SQL (DuckDB) ---------------------------------------------------
# Independent statements of what the reports return, run by the tests over the
# same Parquet tables registered as views under their table names.

FEATURES_CTE = r"""
q AS (
  SELECT asset_id, count(DISTINCT id) AS quote_count
  FROM quote_asset_detailed WHERE asset_id IS NOT NULL GROUP BY asset_id),
em AS (
  SELECT asset_id, size, lower(media_type) AS mtype,
         count(*) OVER (PARTITION BY asset_id) AS media_count,
         row_number() OVER (PARTITION BY asset_id
                            ORDER BY (size IS NULL), size DESC, lower(media_type) DESC) AS rn
  FROM media WHERE asset_id IS NOT NULL AND lower(media_type) IN ('image', 'doc')),
features AS (
  SELECT a.id AS asset_id, em.size AS msize, em.mtype, a.name, a.description,
         CAST(em.size AS VARCHAR) || chr(10) || a.description || chr(10) || em.mtype AS cdescrip,
         a.cost_asis AS cost, a.sell_asis AS sell, a.listing_quality AS quality,
         q.quote_count, em.media_count, q.quote_count * em.media_count AS qcount,
         CAST(length(a.description) AS INTEGER) AS description_len,
         CAST(DATE '2026-01-01' - CAST(timezone('UTC', a.date_created) AS DATE) AS INTEGER) AS current_age
  FROM asset a JOIN q ON q.asset_id = a.id JOIN em ON em.asset_id = a.id AND em.rn = 1
  WHERE lower(a.status) = 'available')"""

SPLIT_CTE = FEATURES_CTE + r""",
valid AS (SELECT asset_id, qcount, cdescrip, quality FROM features
          WHERE cdescrip IS NOT NULL AND quality IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (ORDER BY qcount, asset_id) AS position,
                  count(*) OVER () AS n FROM valid),
split AS (SELECT *, position <= (n * 11) // 20 AS is_train FROM ranked)"""

MODEL_CTE = SPLIT_CTE + r""",
toks AS (SELECT asset_id, quality, is_train,
                unnest(regexp_extract_all(lower(cdescrip), '[\p{L}\p{N}_]{2,}')) AS term
         FROM split),
vocab AS (SELECT term, count(DISTINCT asset_id) AS train_rows, count(*) AS occurrences
          FROM toks WHERE is_train GROUP BY term),
vsize AS (SELECT count(*) AS v FROM vocab),
cls AS (SELECT quality AS c, count(*) AS n_c FROM split WHERE is_train GROUP BY quality),
ntrain AS (SELECT count(*) AS n FROM split WHERE is_train),
tc AS (SELECT quality AS c, term, count(*) AS n_ct FROM toks WHERE is_train GROUP BY quality, term),
tot AS (SELECT quality AS c, count(*) AS t_c FROM toks WHERE is_train GROUP BY quality),
dt AS (SELECT t.asset_id, t.term, count(*) AS tf FROM toks t JOIN vocab USING (term) GROUP BY 1, 2),
dl AS (SELECT asset_id, sum(tf) AS l FROM dt GROUP BY 1),
sums AS (SELECT dt.asset_id, tc.c, sum(dt.tf * ln(tc.n_ct + 1)) AS s
         FROM dt JOIN tc USING (term) GROUP BY 1, 2),
scores AS (
  SELECT d.asset_id, d.quality, d.is_train, cls.c,
         ln(cls.n_c / ntrain.n) + coalesce(sums.s, 0)
           - coalesce(dl.l, 0) * ln(coalesce(tot.t_c, 0) + vsize.v) AS score
  FROM split d CROSS JOIN cls CROSS JOIN ntrain CROSS JOIN vsize
  LEFT JOIN sums ON sums.asset_id = d.asset_id AND sums.c = cls.c
  LEFT JOIN dl ON dl.asset_id = d.asset_id
  LEFT JOIN tot ON tot.c = cls.c),
best AS (SELECT asset_id, max(score) AS mx FROM scores GROUP BY 1),
pred AS (SELECT s.asset_id, any_value(s.quality) AS quality, bool_or(s.is_train) AS is_train,
                min(s.c) AS prediction
         FROM scores s JOIN best b USING (asset_id)
         WHERE s.score >= b.mx - abs(b.mx) * 1e-9 GROUP BY 1)"""

LISTING_FEATURES_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"

ORDERED_TRAINING_SPLIT_SQL = ("WITH " + SPLIT_CTE + "\nSELECT asset_id, position, "
                              "CASE WHEN is_train THEN 'train' ELSE 'test' END AS split FROM split")

TRAINING_VOCABULARY_SQL = "WITH " + MODEL_CTE + "\nSELECT term, train_rows, occurrences FROM vocab"

PREDICT_GRADES_SQL = "WITH " + MODEL_CTE + "\nSELECT asset_id, CAST(prediction AS INTEGER) AS prediction FROM pred"

HOLDOUT_ACCURACY_GATE_SQL = "WITH " + MODEL_CTE + r"""
SELECT (SELECT count(*) FROM features) AS n_rows,
       (SELECT count(*) FROM features WHERE cdescrip IS NULL OR quality IS NULL) AS n_quarantined,
       (SELECT count(*) FROM split WHERE is_train) AS n_train,
       count(*) AS n_test, (SELECT v FROM vsize) AS vocabulary_size,
       count(*) FILTER (WHERE prediction = quality) AS n_correct,
       count(*) FILTER (WHERE prediction = quality) / count(*) AS accuracy,
       count(*) FILTER (WHERE prediction = quality) / count(*) >= 0.7 AS passed
FROM pred WHERE NOT is_train"""

HOLDOUT_CONFUSION_MATRIX_SQL = "WITH " + MODEL_CTE + r"""
SELECT quality AS actual, CAST(prediction AS INTEGER) AS predicted, count(*) AS rows
FROM pred WHERE NOT is_train GROUP BY 1, 2"""

GRADE_PRIORS_SQL = "WITH " + MODEL_CTE + r"""
SELECT cls.c AS grade, cls.n_c AS n_docs, tot.t_c AS n_tokens,
       ln(cls.n_c / ntrain.n) AS log_prior, ln(tot.t_c + vsize.v) AS log_denominator
FROM cls JOIN tot USING (c) CROSS JOIN ntrain CROSS JOIN vsize"""

GRADE_TERM_COUNTS_SQL = "WITH " + MODEL_CTE + r"""
SELECT tc.c AS grade, tc.term, tc.n_ct AS n, ln((tc.n_ct + 1) / (tot.t_c + vsize.v)) AS log_likelihood
FROM tc JOIN tot USING (c) CROSS JOIN vsize"""

LISTING_TERM_COUNTS_SQL = "WITH " + MODEL_CTE + "\nSELECT asset_id, term, tf FROM dt"

DEMAND_ORDER_SQL = "WITH " + FEATURES_CTE + r"""
SELECT asset_id, qcount, row_number() OVER (ORDER BY qcount, asset_id) AS position FROM features"""

LISTING_TOKENS_SQL = "WITH " + FEATURES_CTE + r"""
SELECT asset_id, regexp_extract_all(lower(cdescrip), '[\p{L}\p{N}_]{2,}') AS tokens
FROM features WHERE cdescrip IS NOT NULL"""

GRADE_POSTERIORS_SQL = "WITH " + MODEL_CTE + r""",
e AS (SELECT s.asset_id, s.c, exp(s.score - b.mx) AS w FROM scores s JOIN best b USING (asset_id))
SELECT asset_id, CAST(c AS INTEGER) AS grade, w / sum(w) OVER (PARTITION BY asset_id) AS probability
FROM e"""

GRADE_PRECISION_RECALL_SQL = "WITH " + MODEL_CTE + r""",
t AS (SELECT quality, CAST(prediction AS INTEGER) AS prediction FROM pred WHERE NOT is_train),
g AS (SELECT quality AS grade FROM t UNION SELECT prediction FROM t)
SELECT g.grade,
       (SELECT count(*) FROM t WHERE t.quality = g.grade) AS actual_rows,
       (SELECT count(*) FROM t WHERE t.prediction = g.grade) AS predicted_rows,
       (SELECT count(*) FROM t WHERE t.quality = g.grade AND t.prediction = g.grade) AS correct,
       CASE WHEN (SELECT count(*) FROM t WHERE t.prediction = g.grade) = 0 THEN NULL ELSE
         (SELECT count(*) FROM t WHERE t.quality = g.grade AND t.prediction = g.grade)
         / (SELECT count(*) FROM t WHERE t.prediction = g.grade) END AS precision,
       CASE WHEN (SELECT count(*) FROM t WHERE t.quality = g.grade) = 0 THEN NULL ELSE
         (SELECT count(*) FROM t WHERE t.quality = g.grade AND t.prediction = g.grade)
         / (SELECT count(*) FROM t WHERE t.quality = g.grade) END AS recall
FROM g"""

MAJORITY_GRADE_BASELINE_SQL = "WITH " + MODEL_CTE + r""",
maj AS (SELECT c FROM cls ORDER BY n_c DESC, c ASC LIMIT 1),
t AS (SELECT quality, prediction FROM pred WHERE NOT is_train)
SELECT CAST((SELECT c FROM maj) AS INTEGER) AS majority_grade, count(*) AS n_test,
       count(*) FILTER (WHERE quality = (SELECT c FROM maj)) AS baseline_correct,
       count(*) FILTER (WHERE quality = (SELECT c FROM maj)) / count(*) AS baseline_accuracy,
       count(*) FILTER (WHERE quality = prediction) / count(*) AS model_accuracy,
       count(*) FILTER (WHERE quality = prediction) / count(*)
         - count(*) FILTER (WHERE quality = (SELECT c FROM maj)) / count(*) AS lift
FROM t"""

TOP_TERMS_PER_GRADE_SQL = "WITH " + MODEL_CTE + r""",
r AS (SELECT c, term, n_ct, row_number() OVER (PARTITION BY c ORDER BY n_ct DESC, term ASC) AS rk
      FROM tc)
SELECT CAST(c AS INTEGER) AS grade, CAST(rk AS INTEGER) AS rank, term, n_ct AS n FROM r WHERE rk <= 20"""

GRADE_LISTINGS_SQL = "WITH " + MODEL_CTE + r"""
SELECT f.asset_id, f.quality AS old_grade, CAST(p.prediction AS INTEGER) AS new_grade,
       CASE WHEN p.asset_id IS NULL THEN 'quarantined' WHEN p.is_train THEN 'train' ELSE 'test' END
         AS split,
       coalesce(p.prediction IN (1, 2, 3), false) AS written
FROM features f LEFT JOIN pred p USING (asset_id)"""

GRADE_TRANSITION_MATRIX_SQL = "WITH " + MODEL_CTE + r"""
SELECT quality AS old_grade, CAST(prediction AS INTEGER) AS new_grade, count(*) AS listings,
       quality IS DISTINCT FROM prediction AS changed, prediction IN (1, 2, 3) AS written
FROM pred GROUP BY quality, prediction"""

GRADING_SYNC_EVENTS_SQL = "WITH " + MODEL_CTE + r"""
SELECT 'assets' AS entity_type, asset_id AS entity_id FROM pred WHERE prediction IN (1, 2, 3)"""

GRADE_WRITES_BY_CLASS_SQL = "WITH " + MODEL_CTE + r"""
SELECT CAST(g.grade AS INTEGER) AS grade, count(p.asset_id) AS rows_written, 'ok' AS status
FROM (VALUES (1), (2), (3)) g(grade) LEFT JOIN pred p ON p.prediction = g.grade
GROUP BY g.grade"""

REGRADED_ASSET_SNAPSHOT_SQL = "WITH " + MODEL_CTE + r"""
SELECT a.id, a.name, a.description, a.manufacturer_client_id, a.cost_asis, a.sell_asis,
       CASE WHEN p.prediction IN (1, 2, 3) THEN CAST(p.prediction AS INTEGER)
            ELSE a.listing_quality END AS listing_quality,
       a.status, a.date_created
FROM asset a LEFT JOIN pred p ON p.asset_id = a.id"""

GRADE_CHANGES_ONLY_SQL = "WITH " + MODEL_CTE + r"""
SELECT asset_id, quality AS old_grade, CAST(prediction AS INTEGER) AS new_grade FROM pred
WHERE prediction IN (1, 2, 3) AND prediction IS DISTINCT FROM quality"""

GRADE_UNQUOTED_LISTINGS_SQL = "WITH " + MODEL_CTE + r""",
u AS (SELECT a.id AS asset_id, a.listing_quality AS quality,
             CAST(em.size AS VARCHAR) || chr(10) || a.description || chr(10) || em.mtype AS cdescrip
      FROM asset a JOIN em ON em.asset_id = a.id AND em.rn = 1
      WHERE lower(a.status) = 'available' AND a.id NOT IN (SELECT asset_id FROM q)),
ut AS (SELECT asset_id, term, count(*) AS tf
       FROM (SELECT asset_id, unnest(regexp_extract_all(lower(cdescrip), '[\p{L}\p{N}_]{2,}')) AS term FROM u)
       JOIN vocab USING (term) GROUP BY 1, 2),
us AS (SELECT u.asset_id, u.quality, cls.c,
              ln(cls.n_c / ntrain.n)
              + coalesce((SELECT sum(ut.tf * ln(tc.n_ct + 1)) FROM ut JOIN tc ON tc.term = ut.term AND tc.c = cls.c
                          WHERE ut.asset_id = u.asset_id), 0)
              - coalesce((SELECT sum(tf) FROM ut WHERE ut.asset_id = u.asset_id), 0)
                * ln(coalesce((SELECT t_c FROM tot WHERE tot.c = cls.c), 0) + vsize.v) AS score
       FROM u CROSS JOIN cls CROSS JOIN ntrain CROSS JOIN vsize WHERE u.cdescrip IS NOT NULL),
ub AS (SELECT *, max(score) OVER (PARTITION BY asset_id) AS mx FROM us)
SELECT asset_id, any_value(quality) AS old_grade, CAST(min(c) AS INTEGER) AS new_grade, min(c) IN (1, 2, 3) AS written
FROM ub WHERE score >= mx - abs(mx) * 1e-9 GROUP BY asset_id"""
