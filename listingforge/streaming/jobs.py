"""Structured Streaming versions of the incremental parts of the catalogue.

Every job reads its tables with ``readStream`` (declared schemas), keeps its
progress in a checkpoint beside its output, and writes
through a :class:`KeyedChangelogSink`, so a stop and restart resumes without
losing or double-counting rows. The final state after all rows have arrived
equals the batch report of the same name, whatever the arrival order: every
aggregate used is order-independent (counts, maxima).

Repeated quote lines are removed with streaming deduplication on the line
id, which keeps every id seen in the state store. Texts never enter it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from listingforge import schemas
from listingforge.functions import dates, text
from listingforge.operators import features as feat
from listingforge.operators import naive_bayes as nb
from listingforge.operators.ranking import number_rows
from listingforge.plans import grading as g
from listingforge.sources.store import CatalogueStore
from listingforge.sources.tables import conform, read_table, table_path
from listingforge.streaming.sinks import KeyedChangelogSink

#: Lines dated more than this far behind the latest line before them are dropped
#: by the weekly window report.
LATE_LINE_LIMIT = timedelta(hours=7 * 24)
#: Width of the weekly windows, and their start after 1970-01-01, a Thursday.
WEEK, MONDAY = "7 days", "4 days"


def stream_table(spark: SparkSession, tables_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a catalogue table as a stream with its declared schema.

    The path is given as a one-character glob so that it matches the table
    whether it is stored as one Parquet file or as a folder of them; the
    footer check fails early, naming any missing required column.
    """
    path = table_path(tables_dir, table)
    conform(spark.read.parquet(path), schemas.TABLES[table], table)
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _stream_id(name: str, tables_dir: str) -> str:
    digest = hashlib.sha1(f"{name}|{tables_dir.rstrip('/')}".encode()).hexdigest()[:12]
    return f"{name}-{digest}"


def run_to_completion(stream: DataFrame, sink: Callable[[DataFrame, int], None], name: str,
                      checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available, then stop; a later call resumes from
    the checkpoint and processes only what arrived since."""
    query = (stream.writeStream.outputMode(output_mode)
             .foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .queryName(name.replace("-", "_"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


class StreamJob:
    """Where one stream keeps its progress and its output: side by side in the
    output folder, so that a new session finds both or neither."""

    def __init__(self, spark: SparkSession, name: str, tables_dir: str,
                 output: str | None = None, stream_id: str | None = None):
        self.spark = spark
        self.name = name
        self.id = stream_id or _stream_id(name, tables_dir)
        store = CatalogueStore(spark, output)
        self.checkpoint = store.path("streams", self.id, "progress")
        self.output = store.path("streams", self.id, "rows")

    def sink(self, keys, schema, transform: Callable | None = None) -> KeyedChangelogSink:
        return KeyedChangelogSink(self.output, keys, schema, transform)

    def run(self, stream: DataFrame, sink: KeyedChangelogSink) -> DataFrame:
        run_to_completion(stream, sink, self.id, self.checkpoint)
        return sink.read(self.spark)


# -- quote and media counts ----------------------------------------------------

COUNTS = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("media_count", T.LongType()),
])


def distinct_lines(quotes: DataFrame) -> DataFrame:
    """Each (listing id, line id) pair once, as the batch count of distinct
    line ids per listing sees it: null listing or line ids never count."""
    return (quotes.where(F.col("asset_id").isNotNull() & F.col("id").isNotNull())
            .dropDuplicates(["asset_id", "id"]))


def quote_media_count_stream(quotes: DataFrame, media: DataFrame) -> DataFrame:
    """Running quote-line and eligible-media counts per listing id."""
    lines = (distinct_lines(quotes)
             .select("asset_id", F.lit(1).alias("q"), F.lit(0).alias("m")))
    files = (feat.eligible_media(media)
             .select("asset_id", F.lit(0).alias("q"), F.lit(1).alias("m")))
    return (lines.unionByName(files).groupBy("asset_id")
            .agg(F.sum("q").cast("long").alias("quote_count"),
                 F.sum("m").cast("long").alias("media_count")))


def stream_quote_media_counts(spark: SparkSession, tables_dir: str,
                              max_files_per_trigger: int | None = None,
                              stream_id: str | None = None) -> DataFrame:
    """Incremental ``quote_media_counts``."""
    job = StreamJob(spark, "stream_quote_media_counts", tables_dir, stream_id=stream_id)
    stream = quote_media_count_stream(
        stream_table(spark, tables_dir, "quote_asset_detailed", max_files_per_trigger),
        stream_table(spark, tables_dir, "media", max_files_per_trigger))
    state = job.run(stream, job.sink(["asset_id"], COUNTS))
    return (state.where((F.col("quote_count") > 0) & (F.col("media_count") > 0))
            .select("asset_id", "quote_count", "media_count",
                    (F.col("quote_count") * F.col("media_count")).alias("qcount")))


# -- representative media ------------------------------------------------------

REPRESENTATIVE = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("msize", T.LongType()),
    T.StructField("mtype", T.StringType()),
])


def stream_representative_media(spark: SparkSession, tables_dir: str,
                                max_files_per_trigger: int | None = None,
                                stream_id: str | None = None) -> DataFrame:
    """Incremental ``representative_media``: the running max of the file rank key."""
    job = StreamJob(spark, "stream_representative_media", tables_dir, stream_id=stream_id)
    media = stream_table(spark, tables_dir, "media", max_files_per_trigger)
    best = F.col("best")
    msize, mtype = feat.decode_file_rank(best)
    stream = (feat.eligible_media(media).groupBy("asset_id")
              .agg(F.max(feat.file_rank_key()).alias("best"))
              .select("asset_id", msize.alias("msize"), mtype.alias("mtype")))
    return job.run(stream, job.sink(["asset_id"], REPRESENTATIVE))


# -- sync queue ----------------------------------------------------------------

LATEST_EVENT = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("entries", T.LongType()),
    T.StructField("last_id", T.LongType()),
    T.StructField("last_type", T.StringType()),
    T.StructField("last_at", T.TimestampType()),
    T.StructField("first_at", T.TimestampType()),
])


def stream_sync_queue_dedupe(spark: SparkSession, tables_dir: str,
                             max_files_per_trigger: int | None = None,
                             stream_id: str | None = None) -> DataFrame:
    """One current entry per listing from the queue stream; the largest queue
    id decides the latest entry, late-dated rows only move ``first_at``."""
    job = StreamJob(spark, "stream_sync_queue_dedupe", tables_dir, stream_id=stream_id)
    queue = stream_table(spark, tables_dir, "website_api_sync_queue", max_files_per_trigger)
    stream = (queue.groupBy("entity_id")
              .agg(F.count(F.lit(1)).alias("entries"),
                   F.max(F.struct("id", "entity_type", "date_created")).alias("last"),
                   F.min("date_created").alias("first_at"))
              .select("entity_id", "entries", F.col("last.id").alias("last_id"),
                      F.col("last.entity_type").alias("last_type"),
                      F.col("last.date_created").alias("last_at"), "first_at"))
    return job.run(stream, job.sink(["entity_id"], LATEST_EVENT))


# -- daily quote activity --------------------------------------------------------

DAILY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("quotes", T.LongType()),
    T.StructField("listings", T.LongType()),
])


def stream_daily_quote_counts(spark: SparkSession, tables_dir: str,
                              max_files_per_trigger: int | None = None,
                              stream_id: str | None = None) -> DataFrame:
    """Distinct lines, quotes and listings per UTC day of the line.

    Each distinct count becomes a deduplication on ``(day, kind, value)``
    followed by a plain count, which streaming aggregation supports; late
    lines update their own day because no watermark discards them.
    """
    job = StreamJob(spark, "stream_daily_quote_counts", tables_dir, stream_id=stream_id)
    quotes = stream_table(spark, tables_dir, "quote_asset_detailed", max_files_per_trigger)
    day = dates.utc_date("date_created").alias("day")
    keyed = quotes.select(day, F.explode(F.array(
        F.struct(F.lit("line").alias("kind"), F.col("id").alias("value")),
        F.struct(F.lit("quote").alias("kind"), F.col("quote_id").alias("value")),
        F.struct(F.lit("listing").alias("kind"), F.col("asset_id").alias("value")))).alias("k"))
    distinct = (keyed.select("day", F.col("k.kind").alias("kind"), F.col("k.value").alias("value"))
                .where(F.col("value").isNotNull())
                .dropDuplicates(["day", "kind", "value"]))
    stream = distinct.groupBy("day").agg(
        F.count_if(F.col("kind") == "line").alias("lines"),
        F.count_if(F.col("kind") == "quote").alias("quotes"),
        F.count_if(F.col("kind") == "listing").alias("listings"))
    return job.run(stream, job.sink(["day"], DAILY))


LINE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("date_created", T.TimestampType()),
])


def punctual_weeks(lines: DataFrame) -> DataFrame:
    """Weekly lines per listing without late lines and lines of no listing.

    ``lines`` has one row per line id. A line is late if it is dated more than
    :data:`LATE_LINE_LIMIT` before the latest date among lines with a smaller id. The
    lines are cut in order of their ids into parts of equal size; the latest date before
    a part comes from a table with one row per part, the one before a line from its own part.
    """
    numbered, n, _ = number_rows(lines, ["id"])
    parts = 4 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = numbered.withColumn("part", F.floor(F.col("position") / F.lit(n // parts + 1)))
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("part").agg(F.max("date_created").alias("latest"))
              .select("part", F.max("latest").over(earlier_parts).alias("before")))
    earlier_lines = Window.partitionBy("part").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("before", "within")
    limit = LATE_LINE_LIMIT // timedelta(microseconds=1)
    week = F.window("date_created", WEEK, WEEK, MONDAY).alias("w")
    return (placed.withColumn("within", F.max("date_created").over(earlier_lines))
            .join(F.broadcast(before), "part")
            .where(F.col("asset_id").isNotNull()
                   & (latest.isNull() | (F.unix_micros(latest) - F.unix_micros("date_created") <= limit)))
            .groupBy(week, "asset_id").agg(F.count(F.lit(1)).alias("lines"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "asset_id", "lines"))


def stream_late_quote_windows(spark: SparkSession, tables_dir: str,
                              max_files_per_trigger: int | None = None,
                              stream_id: str | None = None) -> DataFrame:
    """Weekly quote lines per listing, dropping lines more than seven days
    behind the latest line before them.

    Whether a line is late depends on the lines with smaller ids, not on how the
    stream was cut into batches. A watermark moves only between batches, so the
    stream keeps each line id once and the windows are counted from those.
    """
    job = StreamJob(spark, "stream_late_quote_windows", tables_dir, stream_id=stream_id)
    quotes = stream_table(spark, tables_dir, "quote_asset_detailed", max_files_per_trigger)
    return punctual_weeks(job.run(quotes.select(*LINE.names), job.sink(["id"], LINE)))


# -- listing features ------------------------------------------------------------

DEMAND = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("quote_count", T.LongType()),
    T.StructField("media_count", T.LongType()),
    T.StructField("msize", T.LongType()),
    T.StructField("mtype", T.StringType()),
])


def demand_stream(quotes: DataFrame, media: DataFrame) -> DataFrame:
    """Running quote-line and media counts and the representative file per listing id."""
    no_file = F.lit(None).cast("decimal(30,0)")
    lines = distinct_lines(quotes).select("asset_id", F.lit(1).alias("q"), no_file.alias("f"))
    files = feat.eligible_media(media).select("asset_id", F.lit(0).alias("q"), feat.file_rank_key().alias("f"))
    msize, mtype = feat.decode_file_rank("f")
    return (lines.unionByName(files).groupBy("asset_id")
            .agg(F.sum("q").cast("long").alias("quote_count"), F.count("f").alias("media_count"), F.max("f").alias("f"))
            .select("asset_id", "quote_count", "media_count", msize.alias("msize"), mtype.alias("mtype")))


def stream_listing_features(spark: SparkSession, tables_dir: str,
                            max_files_per_trigger: int | None = None,
                            stream_id: str | None = None) -> DataFrame:
    """Incremental ``listing_features`` from three streams.

    Quote lines and media update small counts per listing. Listings are stored as
    they arrive, and the two meet when the features are read.
    """
    name = "stream_listing_features"
    listings = StreamJob(spark, name + "_listings", tables_dir, stream_id=stream_id and stream_id + "-listings")
    arrived = listings.run(stream_table(spark, tables_dir, "asset", max_files_per_trigger),
                           listings.sink(["id"], schemas.ASSET))
    counts = StreamJob(spark, name + "_demand", tables_dir, stream_id=stream_id and stream_id + "-demand")
    demand = counts.run(demand_stream(
        stream_table(spark, tables_dir, "quote_asset_detailed", max_files_per_trigger),
        stream_table(spark, tables_dir, "media", max_files_per_trigger)), counts.sink(["asset_id"], DEMAND))
    return feat.with_demand(arrived, demand.where((F.col("quote_count") > 0) & (F.col("media_count") > 0)),
                            g.DEFAULT_AS_OF)


# -- grading arriving listings -----------------------------------------------------

#: Epoch of grades given after the batch that brought the listing.
LATE_EPOCH = -1

PREDICTION = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("prediction", T.IntegerType()),
])


def trained_model(spark: SparkSession, tables_dir: str, stream_id: str,
                  output: str | None = None) -> nb.NaiveBayesModel:
    """The grading model of a stream: trained in batch and stored when the stream first
    runs, then loaded, however the tables change."""
    store = CatalogueStore(spark, output)
    if not store.is_done("grading_model", stream_id):
        run = g.prepare_from_tables(spark, tables_dir)
        path = store.attempt_path("models", stream_id)
        nb.save_model(run.model, path)
        with store.together():
            store.commit("models", stream_id, path)
            store.mark_done("grading_model", stream_id)
        run.release()
    return nb.load_model(spark, store.committed_path("models", stream_id))


ARRIVED = T.StructType([
    T.StructField("asset_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("quality", T.IntegerType()),
])


def stream_grade_new_listings(spark: SparkSession, tables_dir: str,
                              max_files_per_trigger: int | None = None,
                              stream_id: str | None = None,
                              training_dir: str | None = None) -> DataFrame:
    """Grade listings as they arrive with a model trained once in batch.

    The model is trained on the tables in ``training_dir`` (by default the
    same folder) when the stream first runs, and stored with it. All later runs load
    it, so one model gives every grade of a stream; a new ``stream_id`` starts with
    a new model. Quote lines and media are
    static tables, summarised once for each state of their files. A listing that
    arrived before its first quote is kept and graded by the first run that finds
    one.
    """
    job = StreamJob(spark, "stream_grade_new_listings", tables_dir, stream_id=stream_id)
    model = trained_model(spark, training_dir or tables_dir, job.id)
    store = CatalogueStore(spark)
    summary_id = g.default_run_id(spark, "listing_demand", tables_dir, ["quote_asset_detailed", "media"])
    if not store.is_done("listing_demand", summary_id):
        quotes = read_table(spark, tables_dir, "quote_asset_detailed")
        media = read_table(spark, tables_dir, "media")
        store.write_run_table(feat.quote_line_counts(quotes).select("asset_id")
                              .join(feat.media_summary(media), "asset_id"), "listing_demand", summary_id)
        store.mark_done("listing_demand", summary_id)
    demand = store.read_run_table("listing_demand", summary_id)

    def graded(listings: DataFrame) -> DataFrame:
        docs = (listings.join(demand, "asset_id")
                .select("asset_id", text.listing_text("msize", "description", "mtype").alias("cdescrip"))
                .where(F.col("cdescrip").isNotNull()))
        return nb.score(model, nb.document_terms(docs, "cdescrip", ["asset_id"]), ["asset_id"]).select(
            "asset_id", nb.prediction(model).alias("prediction"))

    predictions = job.sink(["asset_id"], PREDICTION, graded)
    waiting = KeyedChangelogSink(job.output + "-arrived", ["asset_id"], ARRIVED)

    def receive(batch: DataFrame, batch_id: int) -> None:
        waiting(batch, batch_id)
        predictions(batch, batch_id)

    asset = stream_table(spark, tables_dir, "asset", max_files_per_trigger)
    run_to_completion(feat.available_listings(asset).where(F.col("listing_quality").isNotNull())
                      .select(F.col("id").alias("asset_id"), "description", F.col("listing_quality").alias("quality")),
                      receive, job.id, job.checkpoint, "append")
    late = waiting.read(spark).join(predictions.read(spark), "asset_id", "left_anti")
    predictions(late, LATE_EPOCH)
    return predictions.read(spark)


# -- reference SQL (DuckDB) ---------------------------------------------------
# The final state of each stream equals a batch report; these statements say
# what that state is, over the same tables registered as views.

STREAM_DAILY_QUOTE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', date_created) AS DATE) AS day, count(DISTINCT id) AS lines,
       count(DISTINCT quote_id) AS quotes, count(DISTINCT asset_id) AS listings
FROM quote_asset_detailed GROUP BY 1"""
