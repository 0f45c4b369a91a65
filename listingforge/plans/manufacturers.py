"""Jobs that tidy the manufacturers of the whole catalogue at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingforge.operators import updates
from listingforge.operators.requests import containing
from listingforge.plans.grading import default_run_id
from listingforge.plans.reassignment import deliver
from listingforge.sources.store import CatalogueStore
from listingforge.sources.tables import read_table


def tidy_name(name: Column | str) -> Column:
    """A name in lower case with single spaces and none at its ends."""
    column = F.col(name) if isinstance(name, str) else name
    return F.trim(F.regexp_replace(F.lower(column), r"\s+", " "))


def corrections(asset: DataFrame, manufacturer: DataFrame) -> DataFrame:
    """Listings whose name mentions another manufacturer than the stored one:
    ``asset_id, name, old_value, new_value``. The longest name wins, then the
    lowest id."""
    names = asset.select(F.col("id").alias("asset_id"), "name",
                         F.col("manufacturer_client_id").alias("old_value"), tidy_name("name").alias("lname"))
    makers = (manufacturer.select(tidy_name("name").alias("needle"), F.col("id").alias("maker"))
              .where(F.col("needle") != "").groupBy("needle").agg(F.min("maker").alias("maker")))
    best = F.max(F.struct(F.length("needle").alias("size"), (-F.col("maker")).alias("rank")))
    return (containing(names, makers).groupBy("asset_id", "name", "old_value").agg(best.alias("best"))
            .select("asset_id", "name", "old_value", (-F.col("best.rank")).alias("new_value"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def correct_manufacturers_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each listing to the manufacturer its name mentions; returns the
    changed listings."""
    job, store = "correct_manufacturers_by_name", CatalogueStore(spark)
    run_id = default_run_id(spark, job, tables_dir, ["asset", "manufacturer"])
    if not store.is_done(job, run_id):
        asset = read_table(spark, tables_dir, "asset")
        with store.together():
            deliver(asset, corrections(asset, read_table(spark, tables_dir, "manufacturer")),
                    store=store, job=job, run_id=run_id)
            store.mark_done(job, run_id)
    return store.read_change_log(run_id).select(
        "asset_id", F.col("old_value").alias("old_manufacturer_client_id"),
        F.col("new_value").alias("new_manufacturer_client_id"))


def merged_ids(manufacturer: DataFrame) -> DataFrame:
    """Manufacturers whose tidy name a lower id has too: ``manufacturer_id, kept_id``."""
    named = manufacturer.select("id", tidy_name("name").alias("tidy")).where(F.col("tidy") != "")
    kept = named.groupBy("tidy").agg(F.min("id").alias("kept_id"))
    return (named.join(kept, "tidy").where(F.col("id") != F.col("kept_id"))
            .select(F.col("id").alias("manufacturer_id"), "kept_id"))


def log_merge(manufacturer: DataFrame, requests: DataFrame, store: CatalogueStore, run_id: str) -> DataFrame:
    """Write what undoes a merge besides the listings' change log: the merged ids (also
    returned), the manufacturers taken out and the requests' old ids."""
    store.write_run_table(merged_ids(manufacturer), "merged_manufacturer_ids", run_id)
    merged = store.read_run_table("merged_manufacturer_ids", run_id)
    out = manufacturer.join(merged, manufacturer["id"] == merged["manufacturer_id"], "left_semi")
    store.write_run_table(out, "merged_manufacturers", run_id)
    store.write_run_table(moved(requests, merged).select(
        F.col("id").alias("request_id"), F.col("manufacturer_id").alias("old_value"),
        F.col("kept_id").alias("new_value")), "merged_requests", run_id)
    return merged


def moved(table: DataFrame, merged: DataFrame) -> DataFrame:
    """Rows of a merged manufacturer, with its id as ``manufacturer_id`` and ``kept_id``."""
    return (table.withColumnRenamed("manufacturer_client_id", "manufacturer_id")
            .join(merged, "manufacturer_id"))


def merged_snapshots(manufacturer: DataFrame, requests: DataFrame, store: CatalogueStore, run_id: str) -> None:
    """Write the manufacturers that are left, and the requests with their kept ids."""
    merged = store.read_run_table("merged_manufacturer_ids", run_id)
    store.write_snapshot(updates.apply_updates(
        requests, store.read_run_table("merged_requests", run_id), key="id", column="manufacturer_client_id",
        change_key="request_id"), "reassignment_request", run_id)
    store.write_snapshot(manufacturer.join(merged, manufacturer["id"] == merged["manufacturer_id"], "left_anti"),
                         "manufacturer", run_id)


def run_merge(manufacturer: DataFrame, asset: DataFrame, requests: DataFrame, *,
              store: CatalogueStore, run_id: str) -> DataFrame:
    """Merge duplicates into their lowest id.

    What undoes the merge is written first: the change log of the listings, the
    requests' old ids and the manufacturers taken out. New snapshots of the three
    tables and the sync rows follow.
    """
    job = "merge_duplicate_manufacturers"
    if not store.is_done(job, run_id):
        with store.together():
            merged = log_merge(manufacturer, requests, store, run_id)
            deliver(asset, moved(asset, merged).select(
                F.col("id").alias("asset_id"), "name", F.col("manufacturer_id").alias("old_value"),
                F.col("kept_id").alias("new_value")), store=store, job=job, run_id=run_id)
            merged_snapshots(manufacturer, requests, store, run_id)

            def held(table: DataFrame, name: str) -> DataFrame:
                return table.groupBy(F.col("old_value").alias("manufacturer_id")).agg(F.count(F.lit(1)).alias(name))

            report = (merged.join(held(store.read_change_log(run_id), "listings"), "manufacturer_id", "left")
                      .join(held(store.read_run_table("merged_requests", run_id), "requests"), "manufacturer_id", "left")
                      .select("manufacturer_id", "kept_id", F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
                              F.coalesce("requests", F.lit(0)).cast("long").alias("requests")))
            store.write_run_table(report, job, run_id)
            store.mark_done(job, run_id)
    return store.read_run_table(job, run_id)


def merge_duplicate_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge manufacturers entered several times; returns the merged ids with the
    listings and requests that moved."""
    tables = ["manufacturer", "asset", "reassignment_request"]
    return run_merge(*(read_table(spark, tables_dir, t) for t in tables), store=CatalogueStore(spark),
                     run_id=default_run_id(spark, "merge_duplicate_manufacturers", tables_dir, tables))


# -- reference SQL (DuckDB) ---------------------------------------------------

TIDY_SQL = r"trim(regexp_replace(lower(name), '\s+', ' ', 'g'))"

CORRECT_MANUFACTURERS_BY_NAME_SQL = f"""
WITH a AS (SELECT id, manufacturer_client_id AS old, {TIDY_SQL} AS n FROM asset),
m AS (SELECT id AS mid, {TIDY_SQL} AS t FROM manufacturer),
best AS (SELECT a.id, a.old, m.mid,
                row_number() OVER (PARTITION BY a.id ORDER BY length(m.t) DESC, m.mid) AS rn
         FROM a JOIN m ON m.t <> '' AND contains(a.n, m.t))
SELECT id AS asset_id, old AS old_manufacturer_client_id, mid AS new_manufacturer_client_id
FROM best WHERE rn = 1 AND old IS DISTINCT FROM mid"""

MERGE_DUPLICATE_MANUFACTURERS_SQL = f"""
WITH m AS (SELECT id, min(id) OVER (PARTITION BY {TIDY_SQL}) AS kept FROM manufacturer WHERE {TIDY_SQL} <> '')
SELECT id AS manufacturer_id, kept AS kept_id,
       (SELECT count(*) FROM asset WHERE manufacturer_client_id = m.id) AS listings,
       (SELECT count(*) FROM reassignment_request WHERE manufacturer_client_id = m.id) AS requests
FROM m WHERE id <> kept"""
