"""Reports on past runs: what the website still has to fetch, whether buyers ask more
for refreshed listings, and stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingforge.sources.tables import read_table

DAY = 86_400_000_000
#: Microseconds before and after a refresh in which quote lines are compared.
SPAN = 30 * DAY


def sync_queue_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the listings it queued and those the website has not drained yet."""
    runs = read_table(spark, tables_dir, "catalogue_run")
    queue = read_table(spark, tables_dir, "website_api_sync_queue")
    drained = (read_table(spark, tables_dir, "website_sync_drain").where(F.col("queue_id").isNotNull())
               .select("queue_id").distinct().withColumn("drained", F.lit(True)))
    entries = (read_table(spark, tables_dir, "sync_queue_run")
               .join(queue.select(F.col("id").alias("queue_id"), "entity_id", "date_created"), "queue_id")
               .join(drained, "queue_id", "left"))
    waits = F.col("drained").isNull()
    counts = entries.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("entity_id").alias("listings"),
        F.count_if(waits).alias("waiting_entries"),
        F.count_distinct(F.when(waits, F.col("entity_id"))).alias("waiting_listings"),
        F.min(F.when(waits, F.col("date_created"))).alias("oldest_waiting_at"))
    numbers = ["entries", "listings", "waiting_entries", "waiting_listings"]
    return (runs.select(F.col("id").alias("run_id"), "job").join(counts, "run_id", "left")
            .select("run_id", "job", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers],
                    "oldest_waiting_at"))


def grading_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored model and grade with its size, prior and the run behind it."""
    models = read_table(spark, tables_dir, "grading_model").select(
        F.col("id").alias("model_id"), "run_id", F.col("date_created").alias("stored_at"))
    runs = read_table(spark, tables_dir, "catalogue_run").select(
        F.col("id").alias("run_id"), F.col("date_created").alias("run_started_at"))
    classes = (read_table(spark, tables_dir, "grading_model_class").groupBy("model_id", "grade")
               .agg(F.sum("train_rows").alias("n_docs")))
    totals = classes.groupBy("model_id").agg(F.sum("n_docs").alias("all_docs"))
    terms = read_table(spark, tables_dir, "grading_model_term")
    tokens = terms.groupBy("model_id", "grade").agg(F.sum("n").alias("n_tokens"))
    words = terms.groupBy("model_id").agg(F.count_distinct("term").alias("vocabulary_size"))
    return (models.join(runs, "run_id", "left").join(classes, "model_id").join(totals, "model_id")
            .join(tokens, ["model_id", "grade"], "left").join(words, "model_id", "left")
            .select("model_id", "run_id", "run_started_at", "stored_at", "grade", "n_docs",
                    F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
                    F.when(F.col("n_docs") > 0, F.log(F.col("n_docs") / F.col("all_docs"))).alias("log_prior"),
                    F.coalesce("vocabulary_size", F.lit(0)).cast("long").alias("vocabulary_size")))


def refreshed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``run_id, asset_id, at``: when the website first fetched each listing that a
    run had queued, in microseconds."""
    fetched = (read_table(spark, tables_dir, "website_sync_drain").where(F.col("queue_id").isNotNull())
               .groupBy("queue_id").agg(F.min(F.unix_micros("date_created")).alias("at")))
    queue = read_table(spark, tables_dir, "website_api_sync_queue").select(
        F.col("id").alias("queue_id"), F.col("entity_id").alias("asset_id"))
    return (read_table(spark, tables_dir, "sync_queue_run").join(queue, "queue_id").join(fetched, "queue_id")
            .groupBy("run_id", "asset_id").agg(F.min("at").alias("at")))


def lines_around(refreshes: DataFrame, lines: DataFrame, span: int = SPAN) -> DataFrame:
    """``run_id, lines_before, lines_after``: quote lines within ``span`` before and
    from each refresh, summed by run; runs without any line may be absent.

    Both numbers are differences of "lines earlier than a moment" at three moments
    for each refresh. Whole days come from counts by listing and day, so a much quoted
    listing meets its refreshes with one row a day. Only lines of a moment's own
    day are compared one by one.
    """
    def moment(at, before, after):
        return F.struct(at.alias("at"), F.lit(before).alias("before"), F.lit(after).alias("after"))

    at, day = F.col("at"), F.floor(F.col("at") / DAY)
    moments = (refreshes.select("run_id", "asset_id", F.explode(F.array(
        moment(at - span, -1, 0), moment(at, 1, -1), moment(at + span, 0, 1))).alias("m"))
        .select("run_id", "asset_id", "m.*").withColumn("day", day))
    dated = lines.withColumn("day", day)
    daily = dated.groupBy("asset_id", "day").agg(F.count(F.lit(1)).alias("n"))
    earlier_days = Window.partitionBy("asset_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    whole = (daily.unionByName(moments.drop("at"), allowMissingColumns=True)
             .withColumn("n", F.sum("n").over(earlier_days)).where(F.col("run_id").isNotNull()))
    same_day = (moments.join(dated.withColumnRenamed("at", "line_at"), ["asset_id", "day"])
                .where(F.col("line_at") < F.col("at")).withColumn("n", F.lit(1).cast("long")))
    columns = ["run_id", "before", "after", "n"]
    return (whole.select(columns).unionByName(same_day.select(columns)).groupBy("run_id")
            .agg(F.sum(F.col("before") * F.col("n")).alias("lines_before"),
                 F.sum(F.col("after") * F.col("n")).alias("lines_after")))


def quotes_after_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the quote lines of its listings in the 30 days before and after the
    website refreshed them; refreshes whose 30 days have not passed are left out."""
    quotes = read_table(spark, tables_dir, "quote_asset_detailed")
    latest = quotes.agg(F.max(F.unix_micros("date_created"))).first()[0]
    refreshes = refreshed_listings(spark, tables_dir).where(F.col("at") <= F.lit(latest).cast("long") - SPAN)
    lines = (quotes.where(F.col("asset_id").isNotNull())
             .select("id", "asset_id", F.unix_micros("date_created").alias("at")).distinct().drop("id"))
    listings = refreshes.groupBy("run_id").agg(F.count(F.lit(1)).alias("listings"))
    numbers = ["listings", "lines_before", "lines_after"]
    return (read_table(spark, tables_dir, "catalogue_run").select(F.col("id").alias("run_id"), "job")
            .join(listings, "run_id", "left").join(lines_around(refreshes, lines), "run_id", "left")
            .select("run_id", "job", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers]))


# -- reference SQL (DuckDB) ---------------------------------------------------

SYNC_QUEUE_BACKLOG_SQL = """
WITH e AS (SELECT r.run_id, q.entity_id, q.date_created,
                  q.id NOT IN (SELECT queue_id FROM website_sync_drain WHERE queue_id IS NOT NULL) AS waits
           FROM sync_queue_run r JOIN website_api_sync_queue q ON q.id = r.queue_id)
SELECT c.id AS run_id, c.job, count(e.run_id) AS entries, count(DISTINCT e.entity_id) AS listings,
       count(*) FILTER (WHERE e.waits) AS waiting_entries,
       count(DISTINCT e.entity_id) FILTER (WHERE e.waits) AS waiting_listings,
       min(e.date_created) FILTER (WHERE e.waits) AS oldest_waiting_at
FROM catalogue_run c LEFT JOIN e ON e.run_id = c.id GROUP BY c.id, c.job"""

GRADING_MODEL_VERSIONS_SQL = """
WITH c AS (SELECT model_id, grade, sum(train_rows) AS n FROM grading_model_class GROUP BY ALL)
SELECT m.id AS model_id, m.run_id, r.date_created AS run_started_at, m.date_created AS stored_at, c.grade,
       CAST(c.n AS BIGINT) AS n_docs,
       CAST(coalesce((SELECT sum(n) FROM grading_model_term t WHERE t.model_id = m.id AND t.grade = c.grade), 0)
            AS BIGINT) AS n_tokens,
       CASE WHEN c.n > 0 THEN ln(c.n / (SELECT sum(n) FROM c d WHERE d.model_id = m.id)) END AS log_prior,
       (SELECT count(DISTINCT term) FROM grading_model_term t WHERE t.model_id = m.id) AS vocabulary_size
FROM grading_model m JOIN c ON c.model_id = m.id LEFT JOIN catalogue_run r ON r.id = m.run_id"""

QUOTES_AFTER_RUNS_SQL = """
WITH lines AS (SELECT DISTINCT id, asset_id, date_created FROM quote_asset_detailed),
r AS (SELECT s.run_id, q.entity_id, min(d.date_created) AS refreshed
      FROM sync_queue_run s JOIN website_api_sync_queue q ON q.id = s.queue_id
      JOIN website_sync_drain d ON d.queue_id = q.id GROUP BY ALL
      HAVING refreshed <= (SELECT max(date_created) - INTERVAL 720 HOUR FROM quote_asset_detailed)),
n AS (SELECT r.run_id, count(DISTINCT r.entity_id) AS listings,
             count(l.id) FILTER (WHERE l.date_created < r.refreshed) AS lines_before,
             count(l.id) FILTER (WHERE l.date_created >= r.refreshed) AS lines_after
      FROM r LEFT JOIN lines l ON l.asset_id = r.entity_id
       AND l.date_created >= r.refreshed - INTERVAL 720 HOUR AND l.date_created < r.refreshed + INTERVAL 720 HOUR
      GROUP BY r.run_id)
SELECT c.id AS run_id, c.job, coalesce(n.listings, 0) AS listings, coalesce(n.lines_before, 0) AS lines_before,
       coalesce(n.lines_after, 0) AS lines_after
FROM catalogue_run c LEFT JOIN n ON n.run_id = c.id"""
