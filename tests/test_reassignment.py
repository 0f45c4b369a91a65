import os
import tempfile

from pyspark.sql import functions as F

from listingforge import schemas
from listingforge.operators import requests as req
from listingforge.operators import updates
from listingforge.plans import reassignment as ra
from listingforge.sources.store import CatalogueStore
from tests.fixtures import catalogue_frames, ts


def _store(spark):
    return CatalogueStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out")


def test_reassignment_report_on_hand_made_catalogue(spark):
    asset, _, _ = catalogue_frames(spark)
    store = _store(spark)
    outcome = ra.run_reassignment(asset, store=store, run_id="e3",
                                  text=" Industrial Paper", manufacturer_id=36489)
    report = outcome.report().first().asDict()
    assert report == {"old_rows": 2, "new_rows": 4, "counts_match": False, "exact_rows": 3,
                      "not_applied": 0}
    assert sorted(r.entity_id for r in outcome.events().collect()) == [1, 3]
    assert {r.entity_type for r in outcome.events().collect()} == {"asset"}
    log = {r.asset_id: (r.old_value, r.new_value) for r in outcome.change_log().collect()}
    assert log == {1: (10, 36489), 3: (None, 36489)}
    restored = ra.revert(outcome.snapshot(), outcome.change_log())
    before = sorted(tuple(r) for r in asset.collect())
    assert sorted(tuple(r) for r in restored.collect()) == before


def test_reassignment_is_idempotent_and_retry_adds_no_queue_rows(spark):
    asset, _, _ = catalogue_frames(spark)
    store = _store(spark)
    first = ra.run_reassignment(asset, store=store, run_id="i1")
    again = ra.run_reassignment(first.snapshot(), store=store, run_id="i2")
    assert sorted(tuple(r) for r in again.snapshot().collect()) == \
        sorted(tuple(r) for r in first.snapshot().collect())
    ra.run_reassignment(asset, store=store, run_id="i1")
    assert store.queued("i1").count() == 2


def test_no_match_writes_nothing(spark):
    asset, _, _ = catalogue_frames(spark)
    store = _store(spark)
    outcome = ra.run_reassignment(asset, store=store, run_id="none", text="no such phrase")
    assert outcome.matched == 0
    assert not os.path.exists(store.root)


def test_duplicate_change_keys_are_rejected(spark):
    asset, _, _ = catalogue_frames(spark)
    changes = spark.createDataFrame([(1, 5), (1, 6)], "asset_id bigint, new_value bigint")
    try:
        updates.apply_updates(asset, changes, key="id", column="manufacturer_client_id",
                              change_key="asset_id")
    except updates.DuplicateChangeError:
        return
    raise AssertionError("duplicate keys were accepted")


def _requests(spark):
    rows = [(1, " Industrial Paper", 36489, "2025-01-02 00:00:00"),
            (2, "industrial paper", 777, "2025-01-03 00:00:00"),
            (3, "", 5, "2025-01-01 00:00:00"), (4, None, 5, "2025-01-01 00:00:00"),
            (5, "Pump", None, "2025-01-01 00:00:00"),
            (6, "cutter", 888, "2025-01-03 00:00:00")]
    return spark.createDataFrame([(i, t, m, ts(d)) for i, t, m, d in rows],
                                 schemas.REASSIGNMENT_REQUEST)


def test_batch_applies_requests_in_order(spark):
    asset, _, _ = catalogue_frames(spark)
    plan = {r.asset_id: (r.old_manufacturer_client_id, r.new_manufacturer_client_id, r.request_id)
            for r in ra.batch_plan(asset, _requests(spark)).collect()}
    assert plan == {1: (10, 888, 6), 2: (11, 777, 2), 3: (None, 777, 2)}


def test_any_number_of_requests_matches_exactly(spark):
    """More than a thousand made-up requests, short and long, against a plain search."""
    big = 9007199254740993
    names = [None, "", "r", "Industrial Paper 7", "  paper_%  ROLL", "x" * 300 + "paper", "ÄRGER 12 paper 300"]
    asset = spark.createDataFrame(
        [(i, n, None if i == 3 else big + i) for i, n in enumerate(names)],
        "id long, name string, manufacturer_client_id long")
    texts = ["r", "PAPER", "paper_%", "ärger", "industrial paper", " ", "x" * 299, *(f"paper {i}" for i in range(1100))]
    requests = spark.createDataFrame(
        [(i, t, big + i, None if i % 7 == 0 else ts("2025-01-02 00:00:00")) for i, t in enumerate(texts)],
        schemas.REASSIGNMENT_REQUEST)
    want = {}
    for a, name in enumerate(names):
        own = [(i % 7 > 0, i) for i, t in enumerate(texts) if name is not None and t.lower() in name.lower()]
        if own:
            want[a] = (None if a == 3 else big + a, [(i, big + i) for _, i in sorted(own)])
    got = {r.asset_id: (r.manufacturer_client_id, [(m.request_id, m.manufacturer_client_id) for m in r.matches])
           for r in req.matched_requests(asset, requests).collect()}
    assert got == want and len(want) == 5
    assert req.matched_requests(asset, requests.limit(0)).collect() == []
    # Only ids go with the substrings of the names.
    pairs = req.candidates(asset.select(F.col("id").alias("asset_id"), F.lower("name").alias("lname")),
                           requests.select(F.lower("search_text").alias("needle")))
    assert pairs.columns == ["asset_id", "needle"]


def test_rejected_requests_have_reasons(spark):
    got = {r.id: r.reason for r in req.validate(_requests(spark)).collect()}
    assert got == {1: None, 2: None, 3: "empty_search_text", 4: "null_search_text",
                   5: "null_manufacturer", 6: None}


def test_batch_job_writes_once(spark):
    asset, _, _ = catalogue_frames(spark)
    store = _store(spark)
    first = ra.run_batch(asset, _requests(spark), store=store, run_id="b1")
    ra.run_batch(asset, _requests(spark), store=store, run_id="b1")
    assert store.queued("b1").count() == first.count() == 3
    assert store.read_run_table("rejected_requests", "b1").count() == 3
    snap = {r.id: r.manufacturer_client_id for r in store.read_snapshot("asset", "b1").collect()}
    assert snap[1] == 888 and snap[3] == 777 and snap[4] == 36489
