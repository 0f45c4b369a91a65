"""Reports for the staff who review grades: listings that were probably graded
wrongly, the words behind a change, and how well stored models keep."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingforge.operators import naive_bayes as nb
from listingforge.plans import grading as g
from listingforge.plans.evaluation import FOLDS
from listingforge.plans.grading_reports import MODEL_CTE, SPLIT_CTE
from listingforge.sources.tables import read_table

#: Words shown for each change of a grade.
EXPLAINING_TERMS = 5
#: Smallest weight of a word that is shown.
MIN_WEIGHT = 1e-9


def suspect_listings(ranked: g.RankedInput, folds: int = FOLDS) -> DataFrame:
    """Listings whose grade differs from what a model predicts that learnt from
    the other folds only, with the model's probability of its own prediction."""
    fold = (F.col("position") - 1) % folds
    held_out = nb.score_held_out(g.document_terms(ranked), fold,
                                 [[h for h in range(folds) if h != f] for f in range(folds)],
                                 [[f] for f in range(folds)], folds)
    return (held_out.scored.withColumn("predicted_grade", held_out.prediction())
            .where(F.col("predicted_grade") != F.col("quality"))
            .select("asset_id", F.col("quality").alias("grade"), "predicted_grade",
                    held_out.probability("predicted_grade").alias("probability")))


def suspect_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probably wrong grades of the grading input, for staff to correct before the next
    run learns from them."""
    return suspect_listings(g.rank_input(*g.load_inputs(spark, tables_dir)))


def explained_changes(run: g.GradingRun, shown: int = EXPLAINING_TERMS) -> DataFrame:
    """The terms that speak most for the new grade and against the old one, for every
    listing whose written grade changes.

    A term weighs its count in the listing times the difference of its log
    likelihoods. Weights within the tie tolerance of each other rank by term. An old
    grade that no training row has counts as one without tokens.
    """
    model = run.model
    changes = (run.scored.where(F.col("prediction").isin(*g.WRITE_CLASSES) & (F.col("prediction") != F.col("quality")))
               .select("asset_id", F.col("quality").alias("old_grade"), F.col("prediction").alias("new_grade")))
    counts = (run.doc_terms.where(F.col("term").isNotNull()).select("asset_id", "term", "tf")
              .join(changes, "asset_id"))
    known = nb.join_terms(counts, model.terms.drop("occurrences"), model.vocabulary_size, model.term_bytes)

    def log_likelihood(grade: str):
        likelihoods = [F.when(F.col(grade) == c, F.log(F.col(model.count_column(i)) / model.alpha + 1)
                              - model.log_denominator(i)) for i, c in enumerate(model.classes)]
        return F.coalesce(*likelihoods, -F.log(F.lit(float(model.vocabulary_size))))

    weighed = known.withColumn("weight", F.col("tf") * (log_likelihood("new_grade") - log_likelihood("old_grade")))
    by_weight = Window.partitionBy("asset_id").orderBy(F.col("weight").desc(), "term")
    above = F.lag("weight").over(by_weight)
    lower = F.coalesce(F.col("weight") < above * (1 - nb.TIE_TOLERANCE), F.lit(False)).cast("int")
    return (weighed.where(F.col("weight") > MIN_WEIGHT)
            .withColumn("lower", lower).withColumn("level", F.sum("lower").over(by_weight))
            .withColumn("rank", F.row_number().over(Window.partitionBy("asset_id").orderBy("level", "term")))
            .where(F.col("rank") <= shown)
            .select("asset_id", "old_grade", "new_grade", "rank", "term", "weight"))


def explain_grade_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words behind each grade that the grading run changes; none if its accuracy
    gate fails."""
    run = g.prepare_from_tables(spark, tables_dir)
    return explained_changes(run).where(F.lit(run.metrics()["passed"]))


def newest_model(listings: DataFrame, models: DataFrame) -> DataFrame:
    """``asset_id, model_id``: the model that was the newest one when a listing was
    created (``created``); listings older than every model are left out.

    Each model is listed under the days on which it was the newest, so that listings find
    theirs by an equality join on the day.
    """
    latest = F.timestamp_micros(F.lit(listings.agg(F.max(F.unix_micros("created"))).first()[0]).cast("long"))
    order = Window.orderBy("stored_at", "model_id")  # one row for each grading run
    days = (models.withColumn("until", F.lead("stored_at").over(order))
            .withColumn("end", F.coalesce("until", F.greatest(latest, "stored_at")))
            .select("model_id", "stored_at", "until", F.explode(F.sequence(
                F.to_date("stored_at"), F.to_date("end"))).alias("day")))
    return (listings.withColumn("day", F.to_date("created")).join(days, "day")
            .where((F.col("created") >= F.col("stored_at"))
                   & (F.col("until").isNull() | (F.col("created") < F.col("until"))))
            .select("asset_id", "model_id"))


def stored_predictions(doc_terms: DataFrame, given: DataFrame, classes: DataFrame, terms: DataFrame) -> DataFrame:
    """``model_id, quality, prediction`` for each listing, by the stored model that
    ``given`` names for it; a model without classes predicts null.

    Terms are looked up together with their model. Only those that the listings have are,
    with the number of listings as measure of how frequent they are.
    """
    grades = sorted(r[0] for r in classes.where(F.col("train_rows") > 0).select("grade").distinct().collect())
    each = range(len(grades))

    def by_grade(value: str, name: str) -> list:
        return [F.sum(F.when(F.col("grade") == c, F.col(value)).otherwise(0)).alias(f"{name}_{i}")
                for i, c in enumerate(grades)]

    stored_terms = terms.groupBy("model_id", "term").agg(F.count(F.lit(1)).alias("rows"), *by_grade("n", "n"))
    sizes = stored_terms.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("v"), *[F.sum(f"n_{i}").alias(f"t_{i}") for i in each])
    models = (classes.groupBy("model_id").agg(F.sum("train_rows").alias("docs"), *by_grade("train_rows", "d"))
              .join(sizes, "model_id", "left"))
    key = F.concat_ws(":", "model_id", "term")
    counts = (doc_terms.join(given, "asset_id")
              .withColumn("term", F.when(F.col("term").isNotNull(), key)).persist(StorageLevel.MEMORY_AND_DISK))
    used = counts.where(F.col("term").isNotNull()).groupBy("term").agg(F.count(F.lit(1)).alias("train_rows"))
    side = (stored_terms.select(key.alias("term"), *[F.log(F.col(f"n_{i}") + 1).alias(f"w_{i}") for i in each])
            .join(used, "term").persist(StorageLevel.MEMORY_AND_DISK))
    known = F.col("train_rows").isNotNull()
    sums = (nb.join_terms(counts, side, *nb.measure_terms(side)).groupBy("asset_id", "model_id", "quality")
            .agg(F.sum(F.when(known, F.col("tf")).otherwise(0)).alias("l"),
                 *[F.sum(F.when(known, F.col("tf") * F.col(f"w_{i}")).otherwise(0.0)).alias(f"s_{i}") for i in each]))
    scores = [F.when(F.col(f"d_{i}") > 0, F.log(F.col(f"d_{i}") / F.col("docs")) + F.col(f"s_{i}")
                     - F.coalesce(F.col("l") * F.log(F.col(f"t_{i}") + F.col("v")), F.lit(0.0))) for i in each]
    best = F.array_max(F.array(*scores))
    choices = [F.when(score >= best - F.abs(best) * nb.TIE_TOLERANCE, F.lit(c)) for score, c in zip(scores, grades)]
    return (sums.join(models, "model_id", "left")
            .select("model_id", "quality", F.coalesce(*choices, F.lit(None)).cast("int").alias("prediction")))


def stored_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored model, how many of the listings created while it was the newest one
    it grades as they are graded. Nothing is trained."""
    asset, quotes, media = g.load_inputs(spark, tables_dir)
    ranked = g.rank_input(asset, quotes, media)
    models = read_table(spark, tables_dir, "grading_model").select(
        F.col("id").alias("model_id"), F.col("date_created").alias("stored_at"))
    created = (asset.where(F.col("date_created").isNotNull())
               .select(F.col("id").alias("asset_id"), F.col("date_created").alias("created")))
    predicted = stored_predictions(g.document_terms(ranked), newest_model(created, models),
                                   read_table(spark, tables_dir, "grading_model_class"),
                                   read_table(spark, tables_dir, "grading_model_term"))
    counts = predicted.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("prediction") == F.col("quality")).alias("correct"))
    accuracy = F.try_divide(F.col("correct").cast("double"), F.col("listings").cast("double"))
    return (models.join(counts, "model_id", "left").fillna(0, ["listings", "correct"])
            .select("model_id", "stored_at", "listings", "correct", accuracy.alias("accuracy"),
                    (accuracy >= g.MIN_ACCURACY).alias("passed")))


# -- reference SQL (DuckDB) ---------------------------------------------------

EXPLAIN_GRADE_CHANGES_SQL = "WITH " + MODEL_CTE + r""",
ch AS (SELECT asset_id, quality AS old_grade, prediction AS new_grade FROM pred
       WHERE prediction IN (1, 2, 3) AND prediction <> quality
         AND (SELECT count(*) FILTER (WHERE prediction = quality) / count(*) FROM pred WHERE NOT is_train) >= 0.7),
w AS (SELECT ch.*, dt.term,
             dt.tf * (ln((coalesce(b.n_ct, 0) + 1) / (coalesce(tb.t_c, 0) + v))
                      - ln((coalesce(a.n_ct, 0) + 1) / (coalesce(ta.t_c, 0) + v))) AS weight
      FROM ch JOIN dt USING (asset_id) CROSS JOIN vsize
      LEFT JOIN tc a ON a.term = dt.term AND a.c = old_grade LEFT JOIN tot ta ON ta.c = old_grade
      LEFT JOIN tc b ON b.term = dt.term AND b.c = new_grade LEFT JOIN tot tb ON tb.c = new_grade)
SELECT asset_id, old_grade, CAST(new_grade AS INTEGER) AS new_grade,
       row_number() OVER (PARTITION BY asset_id ORDER BY round(weight, 8) DESC, term) AS rank, term, weight
FROM w WHERE weight > 1e-9 QUALIFY rank <= 5"""

STORED_MODEL_ACCURACY_SQL = "WITH " + SPLIT_CTE + r""",
given AS (SELECT s.asset_id, s.quality, s.cdescrip, g.id AS model_id
          FROM split s JOIN asset a ON a.id = s.asset_id JOIN grading_model g ON g.date_created <= a.date_created
          QUALIFY row_number() OVER (PARTITION BY s.asset_id ORDER BY g.date_created DESC, g.id DESC) = 1),
cl AS (SELECT model_id, grade AS c, sum(train_rows) AS n FROM grading_model_class GROUP BY ALL HAVING n > 0),
tm AS (SELECT model_id, grade AS c, term, sum(n) AS n FROM grading_model_term GROUP BY ALL),
vo AS (SELECT model_id, count(DISTINCT term) AS v FROM tm GROUP BY ALL),
tk AS (SELECT model_id, c, sum(n) AS t FROM tm GROUP BY ALL),
wd AS (SELECT asset_id, model_id, unnest(regexp_extract_all(lower(cdescrip), '[\p{L}\p{N}_]{2,}')) AS term FROM given),
kn AS (SELECT wd.* FROM wd SEMI JOIN tm ON tm.model_id = wd.model_id AND tm.term = wd.term),
ln_ AS (SELECT asset_id, count(*) AS l FROM kn GROUP BY ALL),
su AS (SELECT kn.asset_id, tm.c, sum(ln(tm.n + 1)) AS s FROM kn JOIN tm USING (model_id, term) GROUP BY ALL),
sc AS (SELECT g.asset_id, cl.c, ln(cl.n / sum(cl.n) OVER (PARTITION BY g.asset_id)) + coalesce(su.s, 0)
              - CASE WHEN l IS NULL THEN 0 ELSE l * ln(coalesce(tk.t, 0) + vo.v) END AS score
       FROM given g JOIN cl USING (model_id) LEFT JOIN su ON su.asset_id = g.asset_id AND su.c = cl.c
       LEFT JOIN ln_ ON ln_.asset_id = g.asset_id LEFT JOIN vo ON vo.model_id = g.model_id
       LEFT JOIN tk ON tk.model_id = g.model_id AND tk.c = cl.c),
be AS (SELECT asset_id, max(score) AS mx FROM sc GROUP BY ALL),
pr AS (SELECT asset_id, min(c) AS p FROM sc JOIN be USING (asset_id) WHERE score >= mx - abs(mx) * 1e-9 GROUP BY ALL),
n AS (SELECT model_id, count(*) AS listings, count(*) FILTER (WHERE p = quality) AS correct
      FROM given LEFT JOIN pr USING (asset_id) GROUP BY ALL)
SELECT m.id AS model_id, m.date_created AS stored_at, coalesce(listings, 0) AS listings,
       coalesce(correct, 0) AS correct, correct / listings AS accuracy, correct / listings >= 0.7 AS passed
FROM grading_model m LEFT JOIN n ON n.model_id = m.id"""
