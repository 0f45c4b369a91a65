"""Helpers that the text operators share: tables, intermediate results, samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingforge.session import checkpoint_dir
from listingforge.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One Parquet table of a folder, as it is stored."""
    return spark.read.parquet(table_path(tables_dir, table))


def whole_text(column: str = "text") -> Column:
    """The text of a row; a null text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def bucket(column: str, buckets: int) -> Column:
    """``crc32`` of a value written as text, modulo ``buckets``: a stable fold
    number for held-out rows. Null for a null value."""
    return (F.crc32(F.col(column).cast("string").cast("binary")) % buckets).cast("int")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the cluster's shared checkpoint folder and read it
    back, which cuts its lineage: a lost executor costs no recomputation, and
    values that depend on the partitioning stay as they were first computed."""
    folder = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def share_of(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all if it has fewer), chosen by hashed
    ``key`` so that every run takes the same ones, without moving any row."""
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < int(1_000_000 * rows / total))
