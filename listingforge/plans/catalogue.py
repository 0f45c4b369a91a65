"""Catalogue checks and summaries run before (or beside) the two jobs.

Each report takes ``(spark, tables_dir)`` and returns a DataFrame. Counts that
span a hot key (one listing carries a tenth of all quote lines) are partial
aggregates, so the hot key is reduced inside every map task before it is
shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingforge import schemas
from listingforge.operators import features as feat
from listingforge.plans.grading import default_run_id
from listingforge.sources.store import CatalogueStore
from listingforge.sources.tables import conform, read_table, table_path

#: Reasons a listing cannot be used as it is, in report order.
QUARANTINE_REASONS = ("null_name", "null_description", "null_grade", "grade_not_1_to_3",
                      "null_created")


# -- building blocks of the grading input -------------------------------------

def available_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose status is 'available' ignoring case only."""
    return feat.available_listings(read_table(spark, tables_dir, "asset"))


def eligible_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images and documents of a known listing id."""
    return (feat.eligible_media(read_table(spark, tables_dir, "media"))
            .select("id", "asset_id", "size", "media_type"))


def quote_media_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote lines, eligible media and their product per listing id."""
    return feat.quote_media_counts(read_table(spark, tables_dir, "quote_asset_detailed"),
                                   read_table(spark, tables_dir, "media"))


def representative_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest eligible file of each listing, with a fixed tie rule."""
    return feat.representative_media(read_table(spark, tables_dir, "media"))


# -- load checks ---------------------------------------------------------------

def _value_counts(df: DataFrame) -> DataFrame:
    """``position, n`` and a value: how often it stands in the column at that position.

    Each value gets a short row of its own, in the field of its type (the others are
    null), so a task that sums up its rows holds only the value itself and its count.
    """
    types = list(dict.fromkeys(field.dataType for field in df.schema.fields))
    entries = [F.struct(F.lit(i).alias("position"),
                        *[(F.col(field.name) if field.dataType == t else F.lit(None).cast(t)).alias(f"value_{j}")
                          for j, t in enumerate(types)])
               for i, field in enumerate(df.schema.fields)]
    values = [f"value_{j}" for j in range(len(types))]
    return (df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
            .groupBy("position", *values).agg(F.count(F.lit(1)).alias("n"))
            .select("position", "n", reduce(or_, [F.col(v).isNotNull() for v in values]).alias("filled")))


def _profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls and distinct values per column, and repeated whole rows.
    Timestamps are compared by their microsecond value; strings and whole rows by
    the first 128 bits of their SHA-256, so that long texts are not shuffled. Whole
    rows, which seldom repeat, are counted apart from the values, so that no task
    holds both."""
    def digest(c):
        return F.unhex(F.substring(F.sha2(c.cast("binary"), 256), 1, 32))

    def key(field: T.StructField):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            return digest(c)
        return F.unix_micros(c) if isinstance(field.dataType, T.TimestampType) else c

    def marked(field: T.StructField):
        # A value follows its length and a null is a dash, so no two rows read alike.
        value = F.col(f"`{field.name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    whole = F.concat(*map(marked, df.schema.fields))
    rows = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(digest(whole)).alias("distinct_rows"))
    aggs = []
    for i in range(len(df.schema.fields)):
        here = F.col("position") == i
        aggs.append(F.sum(F.when(here & ~F.col("filled"), F.col("n"))).alias(f"nulls_{i}"))
        aggs.append(F.count_if(here & F.col("filled")).alias(f"distinct_{i}"))
    keys = df.select(*[key(field).alias(f"key_{i}") for i, field in enumerate(df.schema.fields)])
    stats = _value_counts(keys).agg(*aggs)
    entries = [F.struct(F.lit(field.name.lower()).alias("column_name"),
                        F.coalesce(f"nulls_{i}", F.lit(0)).alias("nulls"),
                        F.col(f"distinct_{i}").alias("distinct_values"))
               for i, field in enumerate(df.schema.fields)]
    # Both sides of the join have one row.
    return (stats.crossJoin(F.broadcast(rows))
            .select("rows", "distinct_rows", F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(table).alias("table_name"), F.col("e.column_name"),
                    F.col("rows").cast("long"), F.col("e.nulls").cast("long").alias("nulls"),
                    F.col("e.distinct_values").cast("long").alias("distinct_values"),
                    (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows")))


def catalogue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and repeated rows for every column of the
    six catalogue tables. Declared columns have their declared types and must all
    be there; columns beyond them are profiled as they are stored."""
    frames = []
    for name in schemas.CATALOGUE:
        schema = schemas.TABLES[name]
        stored = spark.read.parquet(table_path(tables_dir, name))
        declared = conform(stored, schema, name, required=schema.names)
        known = {c.lower() for c in declared.columns}
        casts = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        frames.append(_profile(stored.select(*casts, *[F.col(f"`{c}`") for c in stored.columns
                                                       if c.lower() not in known]), name))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def asset_quarantine_rows(asset: DataFrame) -> DataFrame:
    """One row per listing and reason it cannot be used as it is."""
    grade = F.col("listing_quality")
    checks = [
        F.when(F.col("name").isNull(), F.lit("null_name")),
        F.when(F.col("description").isNull(), F.lit("null_description")),
        F.when(grade.isNull(), F.lit("null_grade")),
        F.when(grade.isNotNull() & ~grade.isin(1, 2, 3), F.lit("grade_not_1_to_3")),
        F.when(F.col("date_created").isNull(), F.lit("null_created")),
    ]
    return (asset.select(F.col("id").alias("asset_id"),
                         F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull()))
                         .alias("reason")))


def asset_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with a missing name, text, grade or date, or an unknown grade;
    written as a side table and returned."""
    store = CatalogueStore(spark)
    run_id = default_run_id(spark, "asset_quarantine", tables_dir, ["asset"])
    store.write_run_table(asset_quarantine_rows(read_table(spark, tables_dir, "asset")),
                          "asset_quarantine", run_id)
    return store.read_run_table("asset_quarantine", run_id)


def status_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per raw status value, and whether it counts as available."""
    asset = read_table(spark, tables_dir, "asset")
    return (asset.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
            .select("status", "rows",
                    F.coalesce(feat.is_available("status"), F.lit(False)).alias("available")))


def media_type_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Media rows per raw type value, and whether it counts for grading."""
    media = read_table(spark, tables_dir, "media")
    return (media.groupBy("media_type").agg(F.count(F.lit(1)).alias("rows"))
            .select("media_type", "rows",
                    F.coalesce(feat.is_eligible_media_type("media_type"), F.lit(False))
                    .alias("eligible")))


def sync_queue_tag_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queue entries per raw entity_type spelling."""
    queue = read_table(spark, tables_dir, "website_api_sync_queue")
    return (queue.groupBy("entity_type")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("entity_id").alias("entities"),
                 F.min("date_created").alias("first_at"),
                 F.max("date_created").alias("last_at")))


# -- quote lines ---------------------------------------------------------------

def repeated_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote line ids stored more than once, with their number of copies."""
    quotes = read_table(spark, tables_dir, "quote_asset_detailed")
    return (quotes.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def _distinct_lines(quotes: DataFrame) -> DataFrame:
    """One row per quote line id (rows sharing an id are identical copies)."""
    return quotes.dropDuplicates(["id"])


def classify_lines(quotes: DataFrame, asset: DataFrame) -> DataFrame:
    """Distinct quote lines with ``reason``: null for lines of a known listing,
    'null_asset' or 'unknown_asset' otherwise.

    The listing ids in use are taken from the stored lines and reduced inside each
    task, so the hot listing is one row where they meet the asset table, and the
    lines themselves are shuffled once, by line id. They then meet only the set of unknown ids, which adaptive
    execution broadcasts when it is small and splits by skew when it is not.
    """
    lines = _distinct_lines(quotes)
    used = quotes.where(F.col("asset_id").isNotNull()).select("asset_id").distinct()
    unknown = (used.join(asset.select(F.col("id").alias("asset_id")), "asset_id", "left_anti")
               .withColumn("_unknown", F.lit(True)))
    return (lines.join(unknown, "asset_id", "left")
            .withColumn("reason", F.when(F.col("asset_id").isNull(), F.lit("null_asset"))
                        .when(F.col("_unknown"), F.lit("unknown_asset")))
            .drop("_unknown"))


def orphan_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote lines that point at no listing, each once, with the reason."""
    quotes = read_table(spark, tables_dir, "quote_asset_detailed")
    asset = read_table(spark, tables_dir, "asset")
    return (classify_lines(quotes, asset).where(F.col("reason").isNotNull())
            .select("id", "quote_id", "asset_id", "date_created", "reason"))


def run_clean_quote_lines(quotes: DataFrame, asset: DataFrame, *, store: CatalogueStore,
                          run_id: str) -> DataFrame:
    """Write one row per line id of a known listing as a new clean version,
    and the orphans to a quarantine table; a rerun writes a new attempt of the same rows.

    The classification (a shuffle of every line) is persisted once and feeds
    both writes; a lost executor's blocks are recomputed from the inputs."""
    job = "clean_quote_lines"
    if not store.is_done(job, run_id):
        classified = classify_lines(quotes, asset).persist(StorageLevel.MEMORY_AND_DISK)
        with store.together():
            store.write_run_table(classified.where(F.col("reason").isNotNull())
                                  .select("id", "quote_id", "asset_id", "date_created", "reason"),
                                  "quote_line_quarantine", run_id)
            store.write_snapshot(classified.where(F.col("reason").isNull())
                                 .select("id", "quote_id", "asset_id", "date_created"),
                                 "quote_asset_detailed", run_id)
            classified.unpersist()
            store.mark_done(job, run_id)
    return store.read_snapshot("quote_asset_detailed", run_id)


def clean_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated quote lines of known listings, ready for demand counts."""
    quotes = read_table(spark, tables_dir, "quote_asset_detailed")
    asset = read_table(spark, tables_dir, "asset")
    run_id = default_run_id(spark, "clean_quote_lines", tables_dir, ["quote_asset_detailed", "asset"])
    return run_clean_quote_lines(quotes, asset, store=CatalogueStore(spark), run_id=run_id)


# -- summaries -----------------------------------------------------------------

def ungraded_listing_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why listings are missing from the grading input: the first reason
    that applies, counted per reason."""
    asset = read_table(spark, tables_dir, "asset")
    quotes = read_table(spark, tables_dir, "quote_asset_detailed")
    media = read_table(spark, tables_dir, "media")
    quoted = (quotes.where(F.col("asset_id").isNotNull()).select("asset_id").distinct()
              .withColumn("_quoted", F.lit(True)))
    with_media = (feat.eligible_media(media).select("asset_id").distinct()
                  .withColumn("_media", F.lit(True)))
    flagged = (asset.select(F.col("id").alias("asset_id"), "status")
               .join(quoted, "asset_id", "left").join(with_media, "asset_id", "left"))
    reason = (F.when(~F.coalesce(feat.is_available("status"), F.lit(False)), "not_available")
              .when(F.col("_quoted").isNull(), "no_quotes")
              .when(F.col("_media").isNull(), "no_eligible_media")
              .otherwise("featured"))
    return flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("listings"))


def latest_sync_event_frame(queue: DataFrame) -> DataFrame:
    """Collapse queue rows to one per listing: the entry with the largest
    queue id wins (insertion order, not dates), plus counts and first date."""
    last = F.max(F.struct("id", "entity_type", "date_created"))
    return (queue.groupBy("entity_id")
            .agg(F.count(F.lit(1)).alias("entries"), last.alias("_last"),
                 F.min("date_created").alias("first_at"))
            .select("entity_id", "entries", F.col("_last.id").alias("last_id"),
                    F.col("_last.entity_type").alias("last_type"),
                    F.col("_last.date_created").alias("last_at"), "first_at"))


def latest_sync_event_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest queue entry per listing, with how often it was queued."""
    return latest_sync_event_frame(read_table(spark, tables_dir, "website_api_sync_queue"))


def grade_mix_by_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per manufacturer by current grade, with the manufacturer name."""
    asset = read_table(spark, tables_dir, "asset")
    maker = read_table(spark, tables_dir, "manufacturer")
    grade = F.col("listing_quality")
    counts = (asset.groupBy("manufacturer_client_id")
              .agg(F.count(F.lit(1)).alias("listings"),
                   F.count_if(grade == 1).alias("grade_1"),
                   F.count_if(grade == 2).alias("grade_2"),
                   F.count_if(grade == 3).alias("grade_3"),
                   F.count_if(grade.isNotNull() & ~grade.isin(1, 2, 3)).alias("other_grade"),
                   F.count_if(grade.isNull()).alias("no_grade")))
    names = maker.select(F.col("id").alias("manufacturer_client_id"),
                         F.col("name").alias("manufacturer_name"))
    return (counts.join(names, "manufacturer_client_id", "left")
            .select("manufacturer_client_id", "manufacturer_name", "listings", "grade_1",
                    "grade_2", "grade_3", "other_grade", "no_grade"))


def quote_demand_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quoted listings and quote lines per current grade."""
    asset = read_table(spark, tables_dir, "asset")
    quotes = read_table(spark, tables_dir, "quote_asset_detailed")
    lines = feat.quote_line_counts(quotes)
    joined = (asset.select(F.col("id").alias("asset_id"), F.col("listing_quality").alias("grade"))
              .join(lines, "asset_id", "left"))
    agg = joined.groupBy("grade").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("quote_count") > 0).alias("quoted_listings"),
        F.coalesce(F.sum("quote_count"), F.lit(0)).alias("quote_lines"))
    return agg.select("grade", "listings", "quoted_listings",
                      F.col("quote_lines").cast("long"),
                      F.try_divide(F.col("quote_lines").cast("double"),
                                   F.col("quoted_listings").cast("double"))
                      .alias("lines_per_quoted"))



# -- reference SQL (DuckDB) ---------------------------------------------------
# Independent statements of what the reports return, run by the tests over the
# same Parquet tables registered as views under their table names.

AVAILABLE_LISTINGS_SQL = "SELECT * FROM asset WHERE lower(status) = 'available'"

ELIGIBLE_MEDIA_SQL = """
SELECT id, asset_id, size, media_type FROM media
WHERE asset_id IS NOT NULL AND lower(media_type) IN ('image', 'doc')"""

QUOTE_MEDIA_COUNTS_SQL = """
WITH q AS (SELECT asset_id, count(DISTINCT id) AS quote_count FROM quote_asset_detailed
           WHERE asset_id IS NOT NULL GROUP BY asset_id),
m AS (SELECT asset_id, count(*) AS media_count FROM media
      WHERE asset_id IS NOT NULL AND lower(media_type) IN ('image', 'doc') GROUP BY asset_id)
SELECT asset_id, quote_count, media_count, quote_count * media_count AS qcount
FROM q JOIN m USING (asset_id)"""

REPRESENTATIVE_MEDIA_SQL = """
WITH em AS (SELECT asset_id, size, lower(media_type) AS mtype,
                   row_number() OVER (PARTITION BY asset_id
                     ORDER BY (size IS NULL), size DESC, lower(media_type) DESC) AS rn
            FROM media WHERE asset_id IS NOT NULL AND lower(media_type) IN ('image', 'doc'))
SELECT asset_id, size AS msize, mtype FROM em WHERE rn = 1"""

STATUS_VALUES_SQL = """
SELECT status, count(*) AS rows, coalesce(lower(status) = 'available', false) AS available
FROM asset GROUP BY status"""

MEDIA_TYPE_VALUES_SQL = """
SELECT media_type, count(*) AS rows, coalesce(lower(media_type) IN ('image', 'doc'), false) AS eligible
FROM media GROUP BY media_type"""

SYNC_QUEUE_TAG_VALUES_SQL = """
SELECT entity_type, count(*) AS entries, count(DISTINCT entity_id) AS entities,
       min(date_created) AS first_at, max(date_created) AS last_at
FROM website_api_sync_queue GROUP BY entity_type"""

REPEATED_QUOTE_LINES_SQL = """
SELECT id, count(*) AS copies FROM quote_asset_detailed GROUP BY id HAVING count(*) >= 2"""

ORPHAN_QUOTE_LINES_SQL = """
SELECT DISTINCT id, quote_id, asset_id, date_created,
       CASE WHEN asset_id IS NULL THEN 'null_asset' ELSE 'unknown_asset' END AS reason
FROM quote_asset_detailed
WHERE asset_id IS NULL OR asset_id NOT IN (SELECT id FROM asset)"""

CLEAN_QUOTE_LINES_SQL = """
SELECT DISTINCT id, quote_id, asset_id, date_created FROM quote_asset_detailed
WHERE asset_id IN (SELECT id FROM asset)"""

ASSET_QUARANTINE_SQL = """
SELECT id AS asset_id, 'null_name' AS reason FROM asset WHERE name IS NULL
UNION ALL SELECT id, 'null_description' FROM asset WHERE description IS NULL
UNION ALL SELECT id, 'null_grade' FROM asset WHERE listing_quality IS NULL
UNION ALL SELECT id, 'grade_not_1_to_3' FROM asset WHERE listing_quality NOT IN (1, 2, 3)
UNION ALL SELECT id, 'null_created' FROM asset WHERE date_created IS NULL"""

UNGRADED_LISTING_REASONS_SQL = """
WITH q AS (SELECT DISTINCT asset_id FROM quote_asset_detailed WHERE asset_id IS NOT NULL),
m AS (SELECT DISTINCT asset_id FROM media
      WHERE asset_id IS NOT NULL AND lower(media_type) IN ('image', 'doc'))
SELECT CASE WHEN coalesce(lower(a.status) = 'available', false) = false THEN 'not_available'
            WHEN q.asset_id IS NULL THEN 'no_quotes'
            WHEN m.asset_id IS NULL THEN 'no_eligible_media'
            ELSE 'featured' END AS reason,
       count(*) AS listings
FROM asset a LEFT JOIN q ON q.asset_id = a.id LEFT JOIN m ON m.asset_id = a.id
GROUP BY 1"""

LATEST_SYNC_EVENT_PER_ENTITY_SQL = """
SELECT entity_id, count(*) AS entries, max(id) AS last_id,
       arg_max(entity_type, id) AS last_type, arg_max(date_created, id) AS last_at,
       min(date_created) AS first_at
FROM website_api_sync_queue GROUP BY entity_id"""

GRADE_MIX_BY_MANUFACTURER_SQL = """
SELECT a.manufacturer_client_id, any_value(m.name) AS manufacturer_name, count(*) AS listings,
       count(*) FILTER (WHERE listing_quality = 1) AS grade_1,
       count(*) FILTER (WHERE listing_quality = 2) AS grade_2,
       count(*) FILTER (WHERE listing_quality = 3) AS grade_3,
       count(*) FILTER (WHERE listing_quality NOT IN (1, 2, 3)) AS other_grade,
       count(*) FILTER (WHERE listing_quality IS NULL) AS no_grade
FROM asset a LEFT JOIN manufacturer m ON m.id = a.manufacturer_client_id
GROUP BY a.manufacturer_client_id"""

QUOTE_DEMAND_BY_GRADE_SQL = """
WITH q AS (SELECT asset_id, count(DISTINCT id) AS n FROM quote_asset_detailed
           WHERE asset_id IS NOT NULL GROUP BY asset_id)
SELECT a.listing_quality AS grade, count(*) AS listings, count(q.asset_id) AS quoted_listings,
       coalesce(sum(q.n), 0) AS quote_lines,
       CASE WHEN count(q.asset_id) = 0 THEN NULL
            ELSE coalesce(sum(q.n), 0) / count(q.asset_id) END AS lines_per_quoted
FROM asset a LEFT JOIN q ON q.asset_id = a.id GROUP BY a.listing_quality"""


def _profile_sql(table: str, schema: T.StructType) -> str:
    parts = []
    for field in schema.fields:
        parts.append(
            f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS rows, "
            f"count(*) - count({field.name}) AS nulls, count(DISTINCT {field.name}) AS distinct_values, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows "
            f"FROM {table}")
    return "\nUNION ALL ".join(parts)


CATALOGUE_PROFILE_SQL = "\nUNION ALL ".join(
    _profile_sql(name, schema) for name, schema in ((n, schemas.TABLES[n]) for n in schemas.CATALOGUE))
