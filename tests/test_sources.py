import os
import tempfile

import pytest

from listingforge import schemas
from listingforge.sources.store import CatalogueStore
from listingforge.sources.tables import (MissingColumnsError, conform, input_version, read_jdbc,
                                         read_table)


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, name string")
    with pytest.raises(MissingColumnsError, match="description"):
        conform(df, schemas.ASSET, "asset")


def test_declared_types_are_applied(spark, small_dir):
    asset = read_table(spark, small_dir, "asset")
    assert asset.schema.simpleString() == schemas.ASSET.simpleString().replace(
        "id:bigint", "id:bigint")
    assert [f.name for f in asset.schema.fields] == [f.name for f in schemas.ASSET.fields]


def test_change_log_round_trip_keeps_awkward_names(spark):
    # Made-up names with quotes, separators, line breaks and spaces.
    names = ['say "hi"', "a,b", "two\nlines", "tab\there", "  padded  ", "", None,
             "Größe ½in", "'single'", "\\N", "\\\\N", "\\", "N"]
    plan = spark.createDataFrame([(i, n, i * 10 if i % 2 else None, 36489)
                                  for i, n in enumerate(names)], schemas.CHANGE_LOG)
    store = CatalogueStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out")
    store.write_change_log(plan, "log_test", "r1")
    back = sorted(tuple(r) for r in store.read_change_log("r1").collect())
    assert back == sorted(tuple(r) for r in plan.collect())
    # The log of a finished run is never overwritten.
    store.write_change_log(plan.limit(1), "log_test", "r1")
    assert store.read_change_log("r1").count() == len(names)


def test_jdbc_read_checks_its_bounds_before_connecting(spark):
    with pytest.raises(ValueError, match="bounds"):
        read_jdbc(spark, "jdbc:none://nowhere", "asset", partition_column="id")


def test_input_version_follows_the_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(3).write.parquet(folder + "/asset.parquet")
    first = input_version(spark, folder, ["asset"])
    assert input_version(spark, folder, ["asset"]) == first
    spark.range(1).write.mode("append").parquet(folder + "/asset.parquet")
    assert input_version(spark, folder, ["asset"]) != first


def test_retried_writes_supersede_without_deleting(spark):
    import glob

    store = CatalogueStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = spark.createDataFrame([(1, 10)], "asset_id long, n long")
    second = spark.createDataFrame([(1, 11), (2, 20)], "asset_id long, n long")
    store.write_run_table(first, "report", "r1")
    store.write_run_table(second, "report", "r1")
    assert sorted(map(tuple, store.read_run_table("report", "r1").collect())) == [(1, 11), (2, 20)]
    assert len(glob.glob(f"{store.root}/report/run_id=r1/attempt=*")) == 2
    events = spark.createDataFrame([("assets", 1), ("assets", 2)], schemas.SYNC_EVENT)
    store.append_queue(events, "r1")
    store.append_queue(events, "r1")
    store.append_queue(events.limit(1), "r2")
    assert store.queue().count() == 3
    assert store.queued("r3").count() == 0
    with pytest.raises(FileNotFoundError):
        store.read_run_table("report", "r2")


def test_outputs_of_a_block_appear_together_or_not_at_all(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store, reader = CatalogueStore(spark, root), CatalogueStore(spark, root)
    events = spark.createDataFrame([("asset", 1)], schemas.SYNC_EVENT)

    def deliver(fail):
        with store.together():
            store.write_snapshot(events, "things", "r1")
            store.append_queue(events, "r1")
            assert store.queued("r1").count() == 1 and reader.queued("r1").count() == 0
            store.mark_done("job", "r1")
            if fail:
                raise ValueError("lost")

    with pytest.raises(ValueError):
        deliver(fail=True)
    for one in (store, reader):
        assert one.queued("r1").count() == one.queue().count() == 0 and not one.is_done("job", "r1")
    deliver(fail=False)
    assert reader.queue().count() == reader.read_snapshot("things", "r1").count() == 1 and reader.is_done("job", "r1")
    records = [name for _, _, names in os.walk(root + "/_commits") for name in names if name.endswith(".parquet")]
    assert len(records) == 1
