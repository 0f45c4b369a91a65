"""Streams resume from their checkpoint and end equal to the batch reports."""

import datetime as dt
import os
import random
import subprocess
import sys
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from listingforge.plans import catalogue, grading_reports
from listingforge.sources.tables import read_table
from listingforge.streaming import jobs as streams
from tests.oracle import assert_same

TABLES = ("asset", "quote_asset_detailed", "media", "website_api_sync_queue")


def _split(spark, source, target, parts, only=None):
    """Write each table as ``parts`` files in a shuffled arrival order; with
    ``only``, write just the first ``only`` of them."""
    for name in TABLES:
        df = read_table(spark, source, name)
        rows = df.collect()
        random.Random(len(rows)).shuffle(rows)
        size = len(rows) // parts + 1
        for i in range(parts if only is None else only):
            chunk = rows[i * size:(i + 1) * size]
            (spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append")
             .parquet(f"{target}/{name}.parquet"))


CASES = [
    ("stream_quote_media_counts", catalogue.QUOTE_MEDIA_COUNTS_SQL),
    ("stream_representative_media", catalogue.REPRESENTATIVE_MEDIA_SQL),
    ("stream_sync_queue_dedupe", catalogue.LATEST_SYNC_EVENT_PER_ENTITY_SQL),
    ("stream_daily_quote_counts", streams.STREAM_DAILY_QUOTE_COUNTS_SQL),
    ("stream_listing_features", grading_reports.LISTING_FEATURES_SQL),
]


@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
def test_stream_resumes_and_equals_batch(spark, small_dir, name, sql):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables"
    _split(spark, small_dir, folder, parts=3, only=2)
    job = getattr(streams, name)
    job(spark, folder, max_files_per_trigger=1, stream_id=f"test-{name}")
    # Stop, let the rest arrive, restart from the same checkpoint.
    for table in TABLES:
        df = read_table(spark, small_dir, table)
        rows = df.collect()
        random.Random(len(rows)).shuffle(rows)
        size = len(rows) // 3 + 1
        (spark.createDataFrame(rows[2 * size:], df.schema).coalesce(1).write.mode("append")
         .parquet(f"{folder}/{table}.parquet"))
    final = job(spark, folder, max_files_per_trigger=1, stream_id=f"test-{name}")
    assert_same(final, small_dir, sql)
    again = job(spark, folder, max_files_per_trigger=1, stream_id=f"test-{name}")
    assert again.count() == final.count()


def test_late_lines_are_dropped_however_the_stream_is_cut(spark):
    """Made-up lines; the plain rule goes through them by id."""
    from listingforge import schemas

    rng = random.Random(4)
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    lines = [(i * 3, 1, rng.choice([None, 1, 2]),
              start + dt.timedelta(days=i // 4 - rng.choice([0, 0, 0, 6, 7, 8, 40]), seconds=rng.choice([0, 0, 1])))
             for i in range(160)]
    lines[50] = (lines[50][0], 1, 1, lines[49][3] - dt.timedelta(days=7))
    latest, want = None, Counter()
    for _, _, asset, at in lines:
        if asset is not None and (latest is None or latest - at <= dt.timedelta(days=7)):
            monday = (at - dt.timedelta(days=at.weekday())).replace(hour=0, minute=0, second=0)
            want[monday, asset] += 1
        latest = max(latest or at, at)
    assert sum(want.values()) < 100
    for parts in (1, 3):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables"
        for part in range(parts):
            own = lines[len(lines) * part // parts:len(lines) * (part + 1) // parts]
            rng.shuffle(own)
            (spark.createDataFrame(own + own[:9], schemas.QUOTE_LINE).coalesce(1).write.mode("append")
             .parquet(folder + "/quote_asset_detailed.parquet"))
        rows = streams.stream_late_quote_windows(spark, folder, max_files_per_trigger=1).collect()
        assert {(r.window_start.astimezone(dt.timezone.utc), r.asset_id): r.lines for r in rows} == want
        assert {r.window_end - r.window_start for r in rows} == {dt.timedelta(days=7)}


def test_lateness_is_in_hours_and_ids_may_be_far_apart(spark):
    """Made-up lines around the end of summer time in Berlin, the last with a huge id."""
    utc = dt.timezone.utc
    latest = dt.datetime(2025, 10, 27, 12, tzinfo=utc)
    week = dt.timedelta(hours=7 * 24)
    rows = [(i, 1, latest - dt.timedelta(days=40)) for i in range(-50, 0)]
    rows += [(1, 1, latest), (2, 2, latest - week), (3, 3, latest - week - dt.timedelta(minutes=30)),
             (2 ** 63 - 1, 4, latest)]
    lines = spark.createDataFrame(rows, "id long, asset_id long, date_created timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = streams.punctual_weeks(lines).groupBy("asset_id").agg(F.sum("lines").alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r.asset_id: r.n for r in found} == {1: 51, 2: 1, 4: 1}


RESTART = """
import sys
from listingforge.session import build_session
from listingforge.streaming import jobs
folder, out, names = sys.argv[1], sys.argv[2], sys.argv[3:]
spark = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=folder + "/shared")
for name in names:
    getattr(jobs, name)(spark, folder + "/tables").write.mode("errorifexists").parquet(out + "/" + name)
"""


def test_streams_resume_in_a_new_session(spark, small_dir):
    """Two processes on the same folders; rows arrive between them."""
    cases = dict(CASES) | {"stream_grade_new_listings": grading_reports.PREDICT_GRADES_SQL}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for step in (0, 1):
        for table in TABLES:
            df = read_table(spark, small_dir, table)
            (df.where(F.pmod(F.hash("id"), F.lit(2)) == step).coalesce(1).write.mode("append")
             .parquet(f"{folder}/tables/{table}.parquet"))
        names = [n for n in cases if step or n != "stream_grade_new_listings"]
        subprocess.run([sys.executable, "-c", RESTART, folder, f"{folder}/out{step}", *names],
                       check=True, timeout=900, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    for name, sql in cases.items():
        assert_same(spark.read.parquet(f"{folder}/out1/{name}"), small_dir, sql)


def test_grading_stream_scores_arriving_listings_with_the_batch_model(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables"
    for name in ("quote_asset_detailed", "media"):
        read_table(spark, small_dir, name).write.parquet(f"{folder}/{name}.parquet")
    asset = read_table(spark, small_dir, "asset")
    rows = asset.collect()
    random.Random(3).shuffle(rows)
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], asset.schema).write.parquet(f"{folder}/asset.parquet")
    kwargs = dict(max_files_per_trigger=1, stream_id="test-grade", training_dir=small_dir)
    streams.stream_grade_new_listings(spark, folder, **kwargs)
    (spark.createDataFrame(rows[half:], asset.schema).write.mode("append")
     .parquet(f"{folder}/asset.parquet"))
    final = streams.stream_grade_new_listings(spark, folder, **kwargs)
    assert_same(final, small_dir, grading_reports.PREDICT_GRADES_SQL)


def test_a_stream_keeps_its_model_when_listings_arrive(spark, small_dir):
    from listingforge.operators import naive_bayes as nb
    from listingforge.sources.store import CatalogueStore

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables"
    for name in ("asset", "quote_asset_detailed", "media"):
        read_table(spark, small_dir, name).write.parquet(f"{folder}/{name}.parquet")
    first = streams.stream_grade_new_listings(spark, folder, stream_id="test-one-model").collect()
    # Copies of all rows under new ids: new listings, all with grade 3.
    shift = F.lit(10_000_000)
    (read_table(spark, small_dir, "asset").withColumn("id", F.col("id") + shift).withColumn("listing_quality", F.lit(3))
     .write.mode("append").parquet(f"{folder}/asset.parquet"))
    for name in ("quote_asset_detailed", "media"):
        (read_table(spark, small_dir, name).withColumn("id", F.col("id") + shift)
         .withColumn("asset_id", F.col("asset_id") + shift).write.mode("append").parquet(f"{folder}/{name}.parquet"))
    second = {r.asset_id: r.prediction for r in
              streams.stream_grade_new_listings(spark, folder, stream_id="test-one-model").collect()}
    assert first
    for row in first:
        assert second[row.asset_id] == second[row.asset_id + 10_000_000] == row.prediction
    path = CatalogueStore(spark).committed_path("models", "test-one-model")
    assert os.listdir(os.path.dirname(path.removeprefix("file:"))) == [os.path.basename(path)]
    assert nb.load_model(spark, path).vocabulary_size > 0


def test_stream_counts_lines_per_listing_like_the_batch(spark):
    from listingforge import schemas

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables"
    quotes = [(1, 10, 100, None), (1, 10, 100, None),  # a line stored twice
              (2, 11, 100, None), (2, 11, 200, None),  # one line id under two listings
              (3, 13, None, None)]  # a line of no listing
    media = [(1, 100, 5, "image", None), (2, 200, 7, "DOC", None), (3, 200, 1, "video", None)]
    for rows, table in ((quotes, "quote_asset_detailed"), (media, "media")):
        for row in rows:
            (spark.createDataFrame([row], schemas.TABLES[table]).coalesce(1)
             .write.mode("append").parquet(f"{folder}/{table}.parquet"))
    streamed = streams.stream_quote_media_counts(spark, folder, max_files_per_trigger=2,
                                                 stream_id="test-line-keys")
    batch = catalogue.quote_media_counts(spark, folder)
    got = sorted(map(tuple, streamed.select("asset_id", "quote_count", "media_count").collect()))
    want = sorted(map(tuple, batch.select("asset_id", "quote_count", "media_count").collect()))
    assert got == want
    assert (100, 2, 1) in got
