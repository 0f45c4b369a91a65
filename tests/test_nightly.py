from pyspark.sql import functions as F

from listingforge import schemas
from listingforge.plans import nightly
from listingforge.sources.store import CatalogueStore
from listingforge.sources.tables import read_table
from tests.fixtures import catalogue_frames, ts


def test_one_log_undoes_the_run_and_a_rerun_adds_nothing(spark, small_dir, tmp_path):
    tables = [read_table(spark, small_dir, t) for t in nightly.TABLES]
    asset = tables[0]
    store = CatalogueStore(spark, str(tmp_path))
    log = nightly.run_nightly(*tables, store=store, run_id="night")
    after = store.read_snapshot("asset", "night")
    changed = after.exceptAll(asset)
    assert log.count() == changed.count() > 0
    assert nightly.with_values(after, log, "old").exceptAll(asset).isEmpty()
    queued = sorted(r.entity_id for r in store.queue().collect())
    assert queued == sorted(r.asset_id for r in log.collect())
    assert store.read_run_table("rejected_requests", "night").where("reason IS NULL").isEmpty()
    kept = store.read_snapshot("manufacturer", "night")
    taken_out = store.read_run_table("merged_manufacturers", "night")
    assert kept.count() + taken_out.count() == tables[1].count()

    nightly.run_nightly(*tables, store=store, run_id="night")
    assert store.queue().count() == len(queued)


def test_a_failed_gate_keeps_grades_but_moves_manufacturers(spark, small_dir, tmp_path):
    tables = [read_table(spark, small_dir, t) for t in nightly.TABLES]
    log = nightly.run_nightly(*tables, store=CatalogueStore(spark, str(tmp_path)), run_id="night", threshold=1.1)
    assert not log.isEmpty()
    assert log.where("NOT old_grade <=> new_grade OR old_manufacturer_client_id <=> new_manufacturer_client_id").isEmpty()


def test_without_quotes_there_is_no_model_but_manufacturers_move(spark, tmp_path):
    # All rows are made up for the test.
    asset, quotes, media = catalogue_frames(spark)
    makers = spark.createDataFrame([(10, "Acme", ts("2020-01-01 00:00:00")), (9, " ACME ", ts("2020-01-02 00:00:00"))],
                                   schemas.TABLES["manufacturer"])
    requests = spark.createDataFrame([(1, "lathe", 10, ts("2024-01-01 00:00:00")), (2, "", 11, ts("2024-01-01 00:00:00"))],
                                     schemas.TABLES["reassignment_request"])
    store = CatalogueStore(spark, str(tmp_path))
    log = nightly.run_nightly(asset, makers, requests, quotes.where(F.lit(False)), media, store=store, run_id="night")
    assert sorted((r.asset_id, r.old_manufacturer_client_id, r.new_manufacturer_client_id, r.old_grade == r.new_grade)
                  for r in log.collect()) == [(1, 10, 9, True), (4, 36489, 9, True)]
    assert [tuple(r) for r in store.read_run_table("rejected_requests", "night").collect()] == [(2, "empty_search_text")]
