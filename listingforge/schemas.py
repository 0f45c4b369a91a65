"""Declared schemas of the catalogue tables.

Every job reads its tables through these schemas: a missing required column
fails the load with its name, and every column is cast to its declared type.
"""

from __future__ import annotations

from pyspark.sql import types as T

ASSET = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("manufacturer_client_id", T.LongType()),
    T.StructField("cost_asis", T.DecimalType(12, 2)),
    T.StructField("sell_asis", T.DecimalType(12, 2)),
    T.StructField("listing_quality", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("date_created", T.TimestampType()),
])

QUOTE_LINE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("quote_id", T.LongType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("date_created", T.TimestampType()),
])

MEDIA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("asset_id", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("media_type", T.StringType()),
    T.StructField("date_created", T.TimestampType()),
])

MANUFACTURER = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("date_created", T.TimestampType()),
])

SYNC_QUEUE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("entity_type", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("date_created", T.TimestampType()),
])

REASSIGNMENT_REQUEST = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("search_text", T.StringType()),
    T.StructField("manufacturer_client_id", T.LongType()),
    T.StructField("date_created", T.TimestampType()),
])

CATALOGUE_RUN = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("job", T.StringType()),
    T.StructField("date_created", T.TimestampType()),
    T.StructField("date_finished", T.TimestampType()),
])

SYNC_QUEUE_RUN = T.StructType([
    T.StructField("queue_id", T.LongType(), False),
    T.StructField("run_id", T.LongType()),
])

SYNC_DRAIN = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("queue_id", T.LongType()),
    T.StructField("date_created", T.TimestampType()),
])

GRADING_MODEL = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("run_id", T.LongType()),
    T.StructField("date_created", T.TimestampType()),
])

GRADING_MODEL_CLASS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("model_id", T.LongType()),
    T.StructField("grade", T.IntegerType()),
    T.StructField("train_rows", T.LongType()),
])

GRADING_MODEL_TERM = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("model_id", T.LongType()),
    T.StructField("grade", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("n", T.LongType()),
])

#: The tables that the jobs load, checked before they run.
CATALOGUE = ("asset", "quote_asset_detailed", "media", "manufacturer",
             "website_api_sync_queue", "reassignment_request")

#: Table name -> declared schema.
TABLES = {
    "asset": ASSET,
    "quote_asset_detailed": QUOTE_LINE,
    "media": MEDIA,
    "manufacturer": MANUFACTURER,
    "website_api_sync_queue": SYNC_QUEUE,
    "reassignment_request": REASSIGNMENT_REQUEST,
    "catalogue_run": CATALOGUE_RUN,
    "sync_queue_run": SYNC_QUEUE_RUN,
    "website_sync_drain": SYNC_DRAIN,
    "grading_model": GRADING_MODEL,
    "grading_model_class": GRADING_MODEL_CLASS,
    "grading_model_term": GRADING_MODEL_TERM,
}

#: Columns a job cannot run without, per table. Other declared columns are
#: read when present and filled with nulls when absent.
REQUIRED = {
    "asset": ("id", "name", "description", "manufacturer_client_id", "cost_asis",
              "sell_asis", "listing_quality", "status", "date_created"),
    "quote_asset_detailed": ("id", "asset_id"),
    "media": ("asset_id", "size", "media_type"),
    "manufacturer": ("id", "name"),
    "website_api_sync_queue": ("id", "entity_type", "entity_id", "date_created"),
    "reassignment_request": ("id", "search_text", "manufacturer_client_id", "date_created"),
    "catalogue_run": ("id", "job", "date_created"),
    "sync_queue_run": ("queue_id", "run_id"),
    "website_sync_drain": ("queue_id",),
    "grading_model": ("id", "run_id", "date_created"),
    "grading_model_class": ("model_id", "grade", "train_rows"),
    "grading_model_term": ("model_id", "grade", "term", "n"),
}

#: Schema of the reassignment change log (one CSV folder per run).
CHANGE_LOG = T.StructType([
    T.StructField("asset_id", T.LongType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("old_value", T.LongType()),
    T.StructField("new_value", T.LongType()),
])

#: Schema of a sync-queue event produced by a job.
SYNC_EVENT = T.StructType([
    T.StructField("entity_type", T.StringType(), False),
    T.StructField("entity_id", T.LongType(), False),
])
