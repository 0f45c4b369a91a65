import os
import tempfile

import pytest
from pyspark.sql import functions as F

from listingforge.plans import grading as g
from listingforge.sources.store import CatalogueStore
from listingforge.sources.tables import read_table
from tests.fixtures import write_tables


def _store(spark):
    return CatalogueStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out")


def test_gate_boundary():
    assert g.gate_passes(7 / 10)
    assert not g.gate_passes(69 / 100)
    assert not g.gate_passes(None)


def test_passing_run_writes_snapshot_queue_and_is_idempotent(spark, small_dir):
    asset, quotes, media = g.load_inputs(spark, small_dir)
    store = _store(spark)
    outcome = g.run_grading_job(asset, quotes, media, store=store, run_id="r1")
    report = outcome.report()
    written = report.where("written")
    events = outcome.events()
    assert events.count() == written.count()
    assert events.select("entity_type").distinct().collect()[0][0] == "assets"
    assert events.select("entity_id").distinct().count() == events.count()
    snapshot = outcome.snapshot()
    assert snapshot.count() == asset.count()
    joined = snapshot.join(written.select(F.col("asset_id").alias("id"), "new_grade"), "id")
    assert joined.where(F.col("listing_quality") != F.col("new_grade")).count() == 0
    untouched = (asset.join(written.select(F.col("asset_id").alias("id")), "id", "left_anti")
                 .join(snapshot.select("id", F.col("listing_quality").alias("after")), "id"))
    assert untouched.where(~F.col("listing_quality").eqNullSafe(F.col("after"))).count() == 0
    statuses = {r.grade: (r.rows_written, r.status) for r in outcome.statuses().collect()}
    assert set(statuses) == {1, 2, 3} and all(s == "ok" for _, s in statuses.values())
    assert sum(n for n, _ in statuses.values()) == written.count()
    # A retry of the same run adds nothing.
    again = g.run_grading_job(asset, quotes, media, store=store, run_id="r1")
    assert again.events().count() == events.count()
    assert store.queue().count() == events.count()


def test_quarantined_rows_are_reported_and_not_written(spark, small_dir):
    asset, quotes, media = g.load_inputs(spark, small_dir)
    outcome = g.run_grading_job(asset, quotes, media, store=_store(spark), run_id="q1")
    report = outcome.report()
    quarantined = report.where(F.col("split") == "quarantined")
    assert quarantined.where("written OR new_grade IS NOT NULL").count() == 0
    assert outcome.quarantine().count() == quarantined.count()


def test_failed_gate_writes_nothing(spark, small_dir):
    # Grades replaced by noise that no text can predict.
    asset = read_table(spark, small_dir, "asset").withColumn(
        "listing_quality", (F.lit(1) + F.col("id") % 3).cast("int"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_tables({"asset": asset,
                  "quote_asset_detailed": read_table(spark, small_dir, "quote_asset_detailed"),
                  "media": read_table(spark, small_dir, "media")}, folder)
    store = _store(spark)
    with pytest.raises(g.AccuracyGateError):
        g.run_grading_job(*g.load_inputs(spark, folder), store=store, run_id="noise")
    assert not os.path.exists(store.root)


def test_only_grades_one_to_three_are_written(spark):
    changes = spark.createDataFrame([(i, 1, i % 5) for i in range(1, 21)],
                                    "asset_id bigint, old_grade int, new_grade int")
    store = _store(spark)
    statuses = g.write_by_class(store, changes.where(F.col("new_grade").isin(1, 2, 3)), "c1",
                                max_writers=2)
    assert statuses == [(1, 4, "ok", None), (2, 4, "ok", None), (3, 4, "ok", None)]
    written = store.read_run_table("grade_changes", "c1")
    assert sorted({r.grade for r in written.collect()}) == [1, 2, 3]


@pytest.mark.parametrize("broken", [{2}, {1, 2, 3}])
def test_a_failed_class_is_reported_and_a_retry_delivers_all(spark, small_dir, broken):
    """The folders of the broken grades are taken, so that writing them fails."""
    tables = g.load_inputs(spark, small_dir)
    store = _store(spark)
    taken = store.path("taken")
    for grade in broken:
        spark.range(1).write.parquet(f"{taken}/grade={grade}")
    real = store.attempt_path
    store.attempt_path = lambda table, *rest: taken if table == "grade_changes" else real(table, *rest)
    with pytest.raises(g.WriteFailedError):
        g.run_grading_job(*tables, store=store, run_id="f1")
    outcome = g.GradingOutcome(store, "f1", "grade_listings")
    rows = {r.grade: r for r in outcome.statuses().collect()}
    assert {grade for grade, r in rows.items() if r.status == "failed"} == broken
    assert all("already exists" in rows[grade].error.lower() or "exist" in rows[grade].error for grade in broken)
    assert outcome.events().count() == 0
    with pytest.raises(FileNotFoundError):
        outcome.snapshot()
    store.attempt_path = real
    again = g.run_grading_job(*tables, store=store, run_id="f1")
    assert {r.status for r in again.statuses().collect()} == {"ok"}
    assert again.events().count() == again.changes().count() > 0
    assert again.snapshot().count() == tables[0].count()


def test_changes_only_mode_writes_only_changed_grades(spark, small_dir):
    asset, quotes, media = g.load_inputs(spark, small_dir)
    outcome = g.run_grading_job(asset, quotes, media, store=_store(spark), run_id="c2",
                                only_changed=True)
    changes = outcome.changes()
    assert changes.where(F.col("old_grade").eqNullSafe(F.col("new_grade"))).count() == 0
    assert outcome.events().count() == changes.count()
