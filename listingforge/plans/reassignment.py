"""The manufacturer reassignment job and its reports.

A reassignment is planned once. The same plan is written as the change log,
and the log read back (with its explicit schema) drives the asset update and
the sync events, so preview, log, update and queue always agree. Applying
the log's old values restores the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingforge.functions import matching
from listingforge.operators import requests as req
from listingforge.operators import updates
from listingforge.plans.grading import default_run_id
from listingforge.sources.store import CatalogueStore
from listingforge.sources.tables import read_table

#: Phrase searched in listing names; the leading space is part of it.
SEARCH_TEXT = " Industrial Paper"
#: Manufacturer the matching listings are moved to.
MANUFACTURER_ID = 36489
#: Pattern used by the wildcard search report.
PATTERN_TEXT = "model_"
#: Sync-queue tag of the reassignment job (the grading job uses 'assets').
REASSIGNMENT_TAG = "asset"


@dataclass
class ReassignmentOutcome:
    store: CatalogueStore
    run_id: str
    matched: int

    def change_log(self) -> DataFrame:
        return self.store.read_change_log(self.run_id)

    def snapshot(self) -> DataFrame:
        return self.store.read_snapshot("asset", self.run_id)

    def events(self) -> DataFrame:
        return self.store.queued(self.run_id)

    def report(self) -> DataFrame:
        return self.store.read_run_table("reassignment_report", self.run_id)


def run_reassignment(asset: DataFrame, *, store: CatalogueStore, run_id: str,
                     text: str = SEARCH_TEXT, manufacturer_id: int = MANUFACTURER_ID,
                     wildcards: bool = False) -> ReassignmentOutcome:
    """Preview, log, update, queue and reconcile, in that order.

    No match is a successful run that writes nothing. A run already complete
    is not repeated; a retry writes new attempts that supersede its own earlier ones.
    """
    job = "reassign_manufacturer"
    if store.is_done(job, run_id):
        return ReassignmentOutcome(store, run_id, store.read_change_log(run_id).count())
    plan = updates.plan_reassignment(asset, text, manufacturer_id, wildcards)
    if not plan.limit(1).collect():
        return ReassignmentOutcome(store, run_id, 0)
    with store.together():
        store.write_change_log(plan, job, run_id)
        log = store.read_change_log(run_id)
        matched = log.count()
        snapshot = updates.apply_updates(asset, log, key="id", column="manufacturer_client_id",
                                         change_key="asset_id", change_value="new_value",
                                         n_changes=matched)
        store.write_snapshot(snapshot, "asset", run_id)
        store.append_queue(updates.sync_events(log, "asset_id", REASSIGNMENT_TAG), run_id)
        report = updates.reconcile(log, store.read_snapshot("asset", run_id), manufacturer_id)
        store.write_run_table(report, "reassignment_report", run_id, max_files=1)
        store.mark_done(job, run_id)
    return ReassignmentOutcome(store, run_id, matched)


def reassign_from_tables(spark: SparkSession, tables_dir: str, *, run_id: str | None = None,
                         output: str | None = None, text: str = SEARCH_TEXT,
                         manufacturer_id: int = MANUFACTURER_ID) -> ReassignmentOutcome:
    asset = read_table(spark, tables_dir, "asset")
    run_id = run_id or default_run_id(spark, "reassign_manufacturer", tables_dir, ["asset"], text=text,
                                      manufacturer_id=manufacturer_id)
    return run_reassignment(asset, store=CatalogueStore(spark, output), run_id=run_id,
                            text=text, manufacturer_id=manufacturer_id)


def revert(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Undo a reassignment: every logged listing gets its old value back,
    nulls included."""
    return updates.apply_updates(snapshot, log, key="id", column="manufacturer_client_id",
                                 change_key="asset_id", change_value="old_value")


# -- reports -----------------------------------------------------------------

def name_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose name contains ' Industrial Paper', literally, ignoring case."""
    asset = read_table(spark, tables_dir, "asset")
    return (asset.where(matching.contains_ignoring_case("name", SEARCH_TEXT))
            .select("id", "name", "manufacturer_client_id"))


def name_pattern_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose name matches '%model_%' with SQL wildcards, ignoring case."""
    asset = read_table(spark, tables_dir, "asset")
    return (asset.where(matching.like_ignoring_case("name", PATTERN_TEXT))
            .select("id", "name", "manufacturer_client_id"))


def manufacturer_digit_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose manufacturer id contains the digits 36489."""
    asset = read_table(spark, tables_dir, "asset")
    mid = F.col("manufacturer_client_id")
    return (asset.where(matching.digits_contain(mid, MANUFACTURER_ID))
            .select("id", "manufacturer_client_id",
                    (mid == F.lit(MANUFACTURER_ID)).alias("exact")))


def reassignment_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview: the listings that would move, with current and new manufacturer."""
    asset = read_table(spark, tables_dir, "asset")
    return updates.plan_reassignment(asset, SEARCH_TEXT, MANUFACTURER_ID)


def reassignment_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan written as this run's CSV change log and read back."""
    asset = read_table(spark, tables_dir, "asset")
    store = CatalogueStore(spark)
    run_id = default_run_id(spark, "reassignment_change_log", tables_dir, ["asset"], text=SEARCH_TEXT,
                            manufacturer_id=MANUFACTURER_ID)
    plan = updates.plan_reassignment(asset, SEARCH_TEXT, MANUFACTURER_ID)
    store.write_change_log(plan, "reassignment_change_log", run_id)
    return store.read_change_log(run_id)


def reassign_manufacturer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reassignment and return its reconciliation report."""
    outcome = reassign_from_tables(spark, tables_dir)
    if outcome.matched == 0:
        asset = read_table(spark, tables_dir, "asset")
        empty = asset.limit(0).select(F.col("id").alias("asset_id"))
        return updates.reconcile(empty, asset, MANUFACTURER_ID)
    return outcome.report()


def reassigned_asset_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The asset table after the reassignment, as its new snapshot version."""
    outcome = reassign_from_tables(spark, tables_dir)
    if outcome.matched == 0:
        return read_table(spark, tables_dir, "asset")
    return outcome.snapshot()


def reassignment_sync_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'asset' sync-queue rows the reassignment appended."""
    return reassign_from_tables(spark, tables_dir).events()


def revert_reassignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reassign, then undo from the change log; equals the original table."""
    outcome = reassign_from_tables(spark, tables_dir)
    if outcome.matched == 0:
        return read_table(spark, tables_dir, "asset")
    restored = revert(outcome.snapshot(), outcome.change_log())
    version = f"revert-{outcome.run_id}"
    outcome.store.write_snapshot(restored, "asset", version)
    return outcome.store.read_snapshot("asset", version)


def reassignment_request_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: valid, listings matched, and those already assigned."""
    asset = read_table(spark, tables_dir, "asset")
    requests = read_table(spark, tables_dir, "reassignment_request")
    matched = req.matched_requests(asset, requests)
    counts = (matched.select("manufacturer_client_id", F.explode("matches").alias("m"))
              .groupBy(F.col("m.request_id").alias("request_id"))
              .agg(F.count(F.lit(1)).alias("matched"),
                   F.count_if(F.col("manufacturer_client_id") == F.col("m.manufacturer_client_id"))
                   .alias("already_assigned")))
    return (req.validate(requests)
            .select(F.col("id").alias("request_id"), "valid")
            .join(counts, "request_id", "left")
            .select("request_id", "valid",
                    F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
                    F.coalesce("already_assigned", F.lit(0)).cast("long").alias("already_assigned")))


def reassignment_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that valid requests would move to different manufacturers."""
    asset = read_table(spark, tables_dir, "asset")
    requests = read_table(spark, tables_dir, "reassignment_request")
    matched = req.matched_requests(asset, requests)
    makers = F.array_distinct(F.transform("matches", lambda m: m["manufacturer_client_id"]))
    return (matched.select("asset_id", F.size("matches").cast("long").alias("requests"),
                           F.size(makers).cast("long").alias("manufacturers"))
            .where(F.col("manufacturers") >= 2))


def batch_plan(asset: DataFrame, requests: DataFrame) -> DataFrame:
    """Final manufacturer of every listing matched by a valid request: the
    last matching request in ``(date_created, id)`` order wins."""
    matched = req.matched_requests(asset, requests)
    last = F.element_at(F.col("matches"), -1)
    return (matched.select("asset_id", "name",
                    F.col("manufacturer_client_id").alias("old_manufacturer_client_id"),
                    last["manufacturer_client_id"].alias("new_manufacturer_client_id"),
                    last["request_id"].alias("request_id")))


def deliver(asset: DataFrame, changes: DataFrame, *, store: CatalogueStore, job: str,
            run_id: str) -> None:
    """Write the change log of planned manufacturer changes, then the new asset
    snapshot and one 'asset' sync row per changed listing, both from the log."""
    store.write_change_log(changes, job, run_id)
    log = store.read_change_log(run_id)
    snapshot = updates.apply_updates(asset, log, key="id", column="manufacturer_client_id",
                                     change_key="asset_id", change_value="new_value",
                                     n_changes=log.count())
    store.write_snapshot(snapshot, "asset", run_id)
    store.append_queue(updates.sync_events(log, "asset_id", REASSIGNMENT_TAG), run_id)


def run_batch(asset: DataFrame, requests: DataFrame, *, store: CatalogueStore,
              run_id: str) -> DataFrame:
    """Apply a batch of requests: quarantine rejected requests, write one
    change log, one snapshot and one 'asset' sync row per listed listing."""
    job = "batch_reassign_manufacturers"
    if not store.is_done(job, run_id):
        rejected = (req.validate(requests).where(~F.col("valid"))
                    .select(F.col("id").alias("request_id"), "reason"))
        with store.together():
            store.write_run_table(rejected, "rejected_requests", run_id, max_files=1)
            plan = batch_plan(asset, requests)
            store.write_run_table(plan, "batch_plan", run_id)
            written = store.read_run_table("batch_plan", run_id)
            log = written.select("asset_id", "name",
                                 F.col("old_manufacturer_client_id").alias("old_value"),
                                 F.col("new_manufacturer_client_id").alias("new_value"))
            deliver(asset, log, store=store, job=job, run_id=run_id)
            store.mark_done(job, run_id)
    return store.read_run_table("batch_plan", run_id).drop("name")


def batch_reassign_manufacturers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every valid request in order; report each listing's final manufacturer."""
    asset = read_table(spark, tables_dir, "asset")
    requests = read_table(spark, tables_dir, "reassignment_request")
    run_id = default_run_id(spark, "batch_reassign_manufacturers", tables_dir,
                            ["asset", "reassignment_request"])
    return run_batch(asset, requests, store=CatalogueStore(spark), run_id=run_id)


def manufacturer_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of manufacturer ids where one's digits occur in the other's.

    Every id is expanded to the distinct substrings of its digits (at most
    190 for a 19-digit id) and equi-joined with the ids' own digit strings,
    so no pair of ids is formed unless one contains the other.
    """
    maker = read_table(spark, tables_dir, "manufacturer").select("id").distinct()
    digits = F.abs(F.col("id")).cast("string")
    whole = maker.select(F.col("id").alias("manufacturer_id"), digits.alias("digits"))
    pieces = maker.select(
        F.col("id").alias("containing_id"),
        F.explode(F.array_distinct(F.flatten(F.transform(
            F.sequence(F.lit(1), F.length(digits)),
            lambda s: F.transform(F.sequence(F.lit(1), F.length(digits) - s + 1),
                                  lambda n: F.substring(digits, s, n)))))).alias("digits"))
    return (whole.join(pieces, "digits")
            .where(F.col("manufacturer_id") != F.col("containing_id"))
            .select("manufacturer_id", "containing_id").distinct())


# -- reference SQL (DuckDB) ---------------------------------------------------
# Independent statements of what the reports return, run by the tests over the
# same Parquet tables registered as views under their table names.

_MATCH = "contains(lower(name), lower(' Industrial Paper'))"

NAME_SEARCH_SQL = f"SELECT id, name, manufacturer_client_id FROM asset WHERE {_MATCH}"

NAME_PATTERN_SEARCH_SQL = ("SELECT id, name, manufacturer_client_id FROM asset "
                           "WHERE name ILIKE '%model_%'")

MANUFACTURER_DIGIT_LOOKUP_SQL = """
SELECT id, manufacturer_client_id, manufacturer_client_id = 36489 AS exact FROM asset
WHERE contains(CAST(abs(manufacturer_client_id) AS VARCHAR), '36489')"""

REASSIGNMENT_PLAN_SQL = f"""
SELECT id AS asset_id, name, manufacturer_client_id AS old_value, CAST(36489 AS BIGINT) AS new_value
FROM asset WHERE {_MATCH}"""

REASSIGNMENT_CHANGE_LOG_SQL = REASSIGNMENT_PLAN_SQL

REASSIGNED_ASSET_SNAPSHOT_SQL = f"""
SELECT id, name, description,
       CASE WHEN {_MATCH} THEN CAST(36489 AS BIGINT) ELSE manufacturer_client_id END
         AS manufacturer_client_id,
       cost_asis, sell_asis, listing_quality, status, date_created
FROM asset"""

REASSIGN_MANUFACTURER_SQL = f"""
WITH m AS (SELECT id FROM asset WHERE {_MATCH}),
after AS (SELECT id, CASE WHEN id IN (SELECT id FROM m) THEN 36489
                          ELSE manufacturer_client_id END AS mid FROM asset)
SELECT (SELECT count(*) FROM m) AS old_rows,
       count(*) FILTER (WHERE contains(CAST(abs(mid) AS VARCHAR), '36489')) AS new_rows,
       (SELECT count(*) FROM m) = count(*) FILTER (WHERE contains(CAST(abs(mid) AS VARCHAR), '36489'))
         AS counts_match,
       count(*) FILTER (WHERE mid = 36489) AS exact_rows,
       count(*) FILTER (WHERE id IN (SELECT id FROM m) AND mid IS DISTINCT FROM 36489) AS not_applied
FROM after"""

REASSIGNMENT_SYNC_EVENTS_SQL = f"SELECT 'asset' AS entity_type, id AS entity_id FROM asset WHERE {_MATCH}"

REVERT_REASSIGNMENT_SQL = """
SELECT id, name, description, manufacturer_client_id, cost_asis, sell_asis, listing_quality,
       status, date_created FROM asset"""

_VALID_REQUESTS = """
r AS (SELECT id, lower(search_text) AS t, manufacturer_client_id AS mid, date_created
      FROM reassignment_request
      WHERE search_text IS NOT NULL AND search_text <> '' AND manufacturer_client_id IS NOT NULL)"""

BATCH_REASSIGN_MANUFACTURERS_SQL = f"""
WITH {_VALID_REQUESTS},
m AS (SELECT a.id AS asset_id, a.manufacturer_client_id AS old, r.mid, r.id AS rid,
             row_number() OVER (PARTITION BY a.id ORDER BY r.date_created DESC, r.id DESC) AS rn
      FROM asset a JOIN r ON contains(lower(a.name), r.t))
SELECT asset_id, old AS old_manufacturer_client_id, mid AS new_manufacturer_client_id,
       rid AS request_id FROM m WHERE rn = 1"""

REASSIGNMENT_REQUEST_PREVIEW_SQL = """
WITH rq AS (SELECT id, search_text, manufacturer_client_id,
                   (search_text IS NOT NULL AND search_text <> ''
                    AND manufacturer_client_id IS NOT NULL) AS valid
            FROM reassignment_request)
SELECT rq.id AS request_id, rq.valid, count(a.id) AS matched,
       count(a.id) FILTER (WHERE a.manufacturer_client_id = rq.manufacturer_client_id)
         AS already_assigned
FROM rq LEFT JOIN asset a ON rq.valid AND contains(lower(a.name), lower(rq.search_text))
GROUP BY rq.id, rq.valid"""

REASSIGNMENT_CONFLICTS_SQL = f"""
WITH {_VALID_REQUESTS},
m AS (SELECT a.id AS asset_id, r.id AS rid, r.mid FROM asset a JOIN r ON contains(lower(a.name), r.t))
SELECT asset_id, count(*) AS requests, count(DISTINCT mid) AS manufacturers
FROM m GROUP BY asset_id HAVING count(DISTINCT mid) >= 2"""

MANUFACTURER_ID_COLLISIONS_SQL = """
SELECT DISTINCT a.id AS manufacturer_id, b.id AS containing_id
FROM manufacturer a JOIN manufacturer b
  ON a.id <> b.id AND contains(CAST(abs(b.id) AS VARCHAR), CAST(abs(a.id) AS VARCHAR))"""
