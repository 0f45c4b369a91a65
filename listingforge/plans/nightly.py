"""The nightly update: merge manufacturers, apply requests and regrade in one run.

The steps are the same as in the separate jobs, but nothing is written between them.
Their results meet in one table of changes, so each listing is rewritten and queued for
the website once, and only if it ends with other values than it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingforge.operators import naive_bayes as nb
from listingforge.operators import requests as req
from listingforge.operators import updates
from listingforge.plans import grading as g
from listingforge.plans.grading_reports import MODEL_CTE
from listingforge.plans.manufacturers import TIDY_SQL, log_merge, merged_snapshots
from listingforge.plans.reassignment import batch_plan
from listingforge.sources.store import CatalogueStore
from listingforge.sources.tables import read_table

JOB = "nightly_catalogue_update"
TABLES = ("asset", "manufacturer", "reassignment_request", "quote_asset_detailed", "media")

#: Columns of a listing that the run can change, by the name they have in its change log.
CHANGED = {"manufacturer_client_id": "manufacturer_client_id", "grade": "listing_quality"}


def new_grades(asset: DataFrame, quotes: DataFrame, media: DataFrame,
               threshold: float = g.MIN_ACCURACY) -> DataFrame:
    """``asset_id, new_grade`` of the grades to write: none if the holdout accuracy is too
    low or there is nothing to learn from."""
    none = asset.sparkSession.createDataFrame([], "asset_id bigint, new_grade int")
    try:
        run = g.prepare(asset, quotes, media, threshold=threshold)
    except nb.GradingError:
        return none
    if not run.metrics()["passed"]:
        run.release()
        return none
    return (run.scored.where(F.col("prediction").isin(*g.WRITE_CLASSES))
            .select("asset_id", F.col("prediction").alias("new_grade")))


def planned_changes(asset: DataFrame, merged: DataFrame, requests: DataFrame, grades: DataFrame) -> DataFrame:
    """Listings that end with another manufacturer or grade: both old and both new
    values. ``requests`` name the manufacturers that the merge keeps."""
    requested = batch_plan(asset, requests).select("asset_id", F.col("new_manufacturer_client_id").alias("requested"))
    maker, grade = F.col("old_manufacturer_client_id"), F.col("old_grade")
    return (asset.select(F.col("id").alias("asset_id"), F.col("manufacturer_client_id").alias(
                "old_manufacturer_client_id"), F.col("listing_quality").alias("old_grade"))
            .join(merged, maker == F.col("manufacturer_id"), "left")
            .join(requested, "asset_id", "left").join(grades, "asset_id", "left")
            .select("asset_id", maker, F.coalesce("requested", "kept_id", maker).alias("new_manufacturer_client_id"),
                    grade, F.coalesce("new_grade", grade).alias("new_grade"))
            .where(~maker.eqNullSafe(F.col("new_manufacturer_client_id")) | ~grade.eqNullSafe(F.col("new_grade"))))


def with_values(asset: DataFrame, log: DataFrame, which: str) -> DataFrame:
    """The asset table with the ``new`` or the ``old`` values of a change log; the old
    ones undo the run."""
    rows = log.count()
    for name, column in CHANGED.items():
        asset = updates.apply_updates(asset, log, key="id", column=column, change_key="asset_id",
                                      change_value=f"{which}_{name}", n_changes=rows, check_unique=False)
    return asset


def run_nightly(asset: DataFrame, manufacturer: DataFrame, requests: DataFrame, quotes: DataFrame,
                media: DataFrame, *, store: CatalogueStore, run_id: str,
                threshold: float = g.MIN_ACCURACY) -> DataFrame:
    """Update the catalogue once and return the change log.

    What undoes the run comes first: merged manufacturers, old ids of requests and the
    change log. Then follow new snapshots of the three tables and one sync row for each
    changed listing. Requests that cannot apply are set aside with a reason. All outputs
    are committed together, and a run already completed is not repeated.
    """
    if not store.is_done(JOB, run_id):
        grades = new_grades(asset, quotes, media, threshold)
        with store.together():
            merged = log_merge(manufacturer, requests, store, run_id)
            merged_snapshots(manufacturer, requests, store, run_id)
            kept = store.read_snapshot("reassignment_request", run_id)
            rejected = req.validate(kept).where(~F.col("valid")).select(F.col("id").alias("request_id"), "reason")
            store.write_run_table(rejected, "rejected_requests", run_id, max_files=1)
            store.write_run_table(planned_changes(asset, merged, kept, grades), JOB, run_id)
            log = store.read_run_table(JOB, run_id)
            store.write_snapshot(with_values(asset, log, "new"), "asset", run_id)
            store.append_queue(updates.sync_events(log, "asset_id", g.GRADING_TAG), run_id)
            store.mark_done(JOB, run_id)
    return store.read_run_table(JOB, run_id)


def nightly_catalogue_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge duplicate manufacturers, apply reassignment requests and regrade; returns the
    listings that changed."""
    return run_nightly(*(read_table(spark, tables_dir, t) for t in TABLES), store=CatalogueStore(spark),
                       run_id=g.default_run_id(spark, JOB, tables_dir, TABLES))


# -- reference SQL (DuckDB) ---------------------------------------------------

NIGHTLY_CATALOGUE_UPDATE_SQL = "WITH " + MODEL_CTE + f""",
gate AS (SELECT count(*) FILTER (WHERE prediction = quality) / count(*) >= 0.7 AS ok FROM pred WHERE NOT is_train),
twins AS (SELECT id, min(id) OVER (PARTITION BY {TIDY_SQL}) AS kept FROM manufacturer WHERE {TIDY_SQL} <> ''),
asked AS (SELECT r.id, lower(r.search_text) AS t, r.date_created, coalesce(w.kept, r.manufacturer_client_id) AS maker
          FROM reassignment_request r LEFT JOIN twins w ON w.id = r.manufacturer_client_id
          WHERE r.search_text <> '' AND r.manufacturer_client_id IS NOT NULL),
last AS (SELECT a.id, asked.maker FROM asset a JOIN asked ON contains(lower(a.name), asked.t)
         QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY asked.date_created DESC, asked.id DESC) = 1),
ends AS (SELECT a.id AS asset_id, a.manufacturer_client_id AS old_manufacturer_client_id,
                coalesce(last.maker, w.kept, a.manufacturer_client_id) AS new_manufacturer_client_id,
                a.listing_quality AS old_grade,
                CAST(CASE WHEN p.prediction IN (1, 2, 3) AND (SELECT ok FROM gate) THEN p.prediction
                          ELSE a.listing_quality END AS INTEGER) AS new_grade
         FROM asset a LEFT JOIN last ON last.id = a.id LEFT JOIN twins w ON w.id = a.manufacturer_client_id
         LEFT JOIN pred p ON p.asset_id = a.id)
SELECT * FROM ends WHERE old_manufacturer_client_id IS DISTINCT FROM new_manufacturer_client_id
                      OR old_grade IS DISTINCT FROM new_grade"""
