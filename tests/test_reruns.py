"""Jobs follow their input files: unchanged tables are a retry, changed ones a new run."""

import tempfile

import pytest
from pyspark.sql import functions as F

from listingforge.plans import catalogue, grading_reports, manufacturers, reassignment
from listingforge.session import OUTPUT_DIR_KEY, checkpoint_dir, output_dir, shared_dir
from listingforge.sources.store import CatalogueStore
from listingforge.sources.tables import MissingColumnsError, read_table

JOBS = {
    grading_reports.grade_listings: "asset",
    reassignment.reassigned_asset_snapshot: "asset",
    reassignment.batch_reassign_manufacturers: "asset",
    manufacturers.correct_manufacturers_by_name: "asset",
    catalogue.clean_quote_lines: "quote_asset_detailed",
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_changed_tables_start_a_new_run(spark, small_dir, job):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("asset", "quote_asset_detailed", "media", "manufacturer", "reassignment_request"):
        read_table(spark, small_dir, name).write.parquet(f"{folder}/{name}.parquet")
    before = spark.conf.get(OUTPUT_DIR_KEY)
    spark.conf.set(OUTPUT_DIR_KEY, folder + "/out")
    try:
        first = job(spark, folder).count()
        queued = CatalogueStore(spark).queue().count()
        assert job(spark, folder).count() == first
        assert CatalogueStore(spark).queue().count() == queued
        # A second copy of every row under new ids; quote lines keep their listings.
        shift = F.lit(10_000_000)
        table = JOBS[job]
        rows = read_table(spark, small_dir, table).withColumn("id", F.col("id") + shift)
        rows.write.mode("append").parquet(f"{folder}/{table}.parquet")
        if table == "asset":
            for other in ("quote_asset_detailed", "media"):
                (read_table(spark, small_dir, other).withColumn("id", F.col("id") + shift)
                 .withColumn("asset_id", F.col("asset_id") + shift)
                 .write.mode("append").parquet(f"{folder}/{other}.parquet"))
        assert job(spark, folder).count() == 2 * first
    finally:
        spark.conf.set(OUTPUT_DIR_KEY, before)


def test_outputs_outlive_the_session(spark):
    before = spark.conf.get(OUTPUT_DIR_KEY)
    spark.conf.unset(OUTPUT_DIR_KEY)
    try:
        assert checkpoint_dir(spark).startswith(shared_dir(spark) + "/")
        assert output_dir(spark) == shared_dir(spark) + "/listingforge-output"
        assert shared_dir(spark).endswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))
    finally:
        spark.conf.set(OUTPUT_DIR_KEY, before)


def test_reports_leave_no_cached_table(spark, small_dir):
    spark.catalog.clearCache()
    grading_reports.holdout_accuracy_gate(spark, small_dir).collect()
    grading_reports.top_terms_per_grade(spark, small_dir).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_the_split_sorts_no_texts(spark, small_dir, monkeypatch):
    from listingforge.operators import ranking

    seen = []
    real = ranking.number_rows
    monkeypatch.setattr(ranking, "number_rows", lambda df, *a, **k: seen.append(df.columns) or real(df, *a, **k))
    grading_reports.ordered_training_split(spark, small_dir)
    assert seen == [["asset_id", "qcount", "msize", "mtype", "quality", "no_text"]]


def test_profile_names_missing_columns_and_reads_extra_ones(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("asset", "quote_asset_detailed", "media", "manufacturer", "website_api_sync_queue",
                 "reassignment_request"):
        df = read_table(spark, small_dir, name)
        if name == "manufacturer":
            df = df.withColumn("Home Town", F.when(F.col("id") > 5000, "x"))
        df.write.parquet(f"{folder}/{name}.parquet")
    rows = {(r.table_name, r.column_name): r for r in catalogue.catalogue_profile(spark, folder).collect()}
    assert rows["manufacturer", "home town"].distinct_values == 1
    read_table(spark, small_dir, "quote_asset_detailed").drop("quote_id").write.parquet(
        folder + "/less/quote_asset_detailed.parquet")
    read_table(spark, small_dir, "asset").write.parquet(folder + "/less/asset.parquet")
    with pytest.raises(MissingColumnsError, match="quote_id"):
        catalogue.catalogue_profile(spark, folder + "/less")


def test_profile_holds_short_rows(spark):
    rows = [(1, "a", 0.0, [1]), (1, "a", 0.0, [1]), (2, "a ", -0.0, []), (3, None, float("nan"), [None]),
            (None, "", float("nan"), None), (None, None, None, None), (None, None, None, None)]
    table = spark.createDataFrame(rows, "id long, name string, `net weight` double, `codes` array<int>")
    profile = catalogue._profile(table, "t")
    assert sorted(map(tuple, profile.collect())) == [
        ("t", "codes", 7, 3, 3, 2), ("t", "id", 7, 3, 3, 2), ("t", "name", 7, 3, 3, 2), ("t", "net weight", 7, 2, 2, 2)]
    assert {tuple(r)[2:] for r in catalogue._profile(table.limit(0), "t").collect()} == {(0, 0, 0, 0)}
    # An Expand would make every value a row as wide as the table.
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
