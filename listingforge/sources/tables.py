"""Load catalogue tables from Parquet snapshots or a JDBC database."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingforge import schemas


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def conform(df: DataFrame, schema: T.StructType, table: str,
            required: Iterable[str] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: check required columns, cast every
    declared column to its type, fill absent optional ones with nulls.

    Casts of a column to its own type are removed by the optimizer, so a table
    already stored with the declared types pays nothing for this step.
    """
    present = {c.lower(): c for c in df.columns}
    needed = list(required if required is not None else schemas.REQUIRED.get(table, ()))
    missing = [c for c in needed if c.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"table {table!r} lacks required column(s): {', '.join(missing)}")
    columns = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.col(source).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def table_path(tables_dir: str, table: str) -> str:
    """Location of one table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str,
               required: Iterable[str] | None = None) -> DataFrame:
    """Read one catalogue table with its declared schema.

    Only the Parquet footer is consulted to check the columns; filters and
    column pruning of later steps still reach the scan.
    """
    schema = schemas.TABLES[table]
    raw = spark.read.parquet(table_path(tables_dir, table))
    return conform(raw, schema, table, required)


def input_version(spark: SparkSession, tables_dir: str, tables: Iterable[str]) -> str:
    """A short digest of the files behind some tables: their paths, sizes and
    modification times. Only the file listing is read, and one row is returned."""
    paths = [table_path(tables_dir, table) for table in tables]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")))
    count, total = files.agg(F.count(F.lit(1)), F.sum("h")).first()
    return f"{count}-{total}"


def read_jdbc(spark: SparkSession, url: str, table: str, *,
              partition_column: str | None = None,
              lower_bound: int | None = None,
              upper_bound: int | None = None,
              num_partitions: int | None = None,
              fetch_size: int = 10_000,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a catalogue table (or a parenthesised subquery) over JDBC.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one full scan through one
    connection. ``table`` may be a known catalogue table name, in which case
    the result is conformed to its declared schema.
    """
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    name = table.lower()
    if name in schemas.TABLES:
        return conform(df, schemas.TABLES[name], name)
    return df
