"""Where jobs write: versioned snapshots, the sync queue, change logs, side
tables and completion markers, all as plain Parquet or CSV folders.

Nothing is updated in place and nothing is ever deleted. Every write goes to a
fresh attempt folder and is then recorded in an append-only commit log:

* ``<root>/<table>/version=<v>/attempt=<a>/``            new table snapshots
* ``<root>/website_api_sync_queue/run_id=<id>/attempt=<a>/``  queue rows of a run
* ``<root>/change_log/run_id=<id>/attempt=<a>/``          CSV change logs
* ``<root>/<side table>/run_id=<id>/attempt=<a>/``        quarantines and reports
* ``<root>/_commits/key=<run id or version>/``            commit records

Readers take the latest committed attempt of a run, so a retried run (same
run id) replaces its earlier output for every reader without removing any
file, and never adds rows twice. An attempt that failed before its commit is
never read. A job records all its outputs and its completion in one file, at its
end, so readers see its snapshot and its queue rows together or not at all.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingforge import schemas
from listingforge.session import output_dir

QUEUE = "website_api_sync_queue"

#: CSV options that make the change log lossless: quotes, line breaks and
#: surrounding spaces survive, and nulls differ from empty strings.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


COMMIT = "kind string, table_name string, path string, committed_at timestamp"


class MissingOutputError(FileNotFoundError):
    """No committed output exists for the requested table and run."""


class CatalogueStore:
    """Output folders of the jobs under one root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = output_dir(spark, root)
        # What this store committed itself, or will at the end of a block: reads of it need no lookup.
        self._own_commits: dict[tuple[str, str, str], str] = {}
        self._waiting: list[tuple[str, str, str, str]] | None = None

    # -- paths and commits ---------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def attempt_path(self, table: str, run_id: str, kind: str = "runs") -> str:
        """A new, unused folder for one attempt at writing a run's table."""
        key = "version" if kind == "versions" else "run_id"
        return self.path(table, f"{key}={run_id}", f"attempt={uuid.uuid4().hex}")

    def commit(self, table: str, run_id: str, target: str, kind: str = "runs") -> None:
        """Record ``target`` as the current output of ``table`` for ``run_id``."""
        with self.together():
            self._waiting.append((kind, table, run_id, target))
            self._own_commits[(kind, table, run_id)] = target

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit everything that is written inside the block at its end, in one file
        for each run id or version. If the block fails, nothing of it is committed.
        Only this store sees the outputs before. Blocks inside one another are one."""
        if self._waiting is not None:
            yield
            return
        before, self._waiting = dict(self._own_commits), []
        try:
            yield
            now = dt.datetime.now(dt.timezone.utc)
            for key in dict.fromkeys(row[2] for row in self._waiting):
                records = [(kind, table, path, now) for kind, table, of, path in self._waiting if of == key]
                (self.spark.createDataFrame(records, COMMIT).coalesce(1)
                 .write.mode("append").parquet(self.path("_commits", f"key={key}")))
        except BaseException:
            self._own_commits = before
            raise
        finally:
            self._waiting = None

    def _latest(self, table: str, kind: str, run_id: str | None = None) -> dict[str, str]:
        """The latest committed attempt of ``table`` for each run, or for one of them
        (one row per run reaches the driver)."""
        try:
            if run_id is None:
                commits = self.spark.read.schema(COMMIT + ", key string").parquet(self.path("_commits"))
            else:
                commits = (self.spark.read.schema(COMMIT).parquet(self.path("_commits", f"key={run_id}"))
                           .withColumn("key", F.lit(run_id)))
        except AnalysisException:
            return {}
        latest = F.max_by(F.col("path"), F.struct("committed_at", "path"))
        return {r["key"]: r["p"] for r in commits.where((F.col("kind") == kind) & (F.col("table_name") == table))
                .groupBy("key").agg(latest.alias("p")).collect()}

    def committed_path(self, table: str, run_id: str, kind: str = "runs") -> str:
        """The latest committed attempt of ``table`` for ``run_id``."""
        found = self._own_commits.get((kind, table, run_id)) or self._latest(table, kind, run_id).get(run_id)
        if found is None:
            raise MissingOutputError(f"no committed {table} output for {run_id}")
        return found

    def committed_paths(self, table: str, kind: str = "runs") -> list[str]:
        """The latest committed attempt of ``table`` for every run."""
        return list(self._latest(table, kind).values())

    # -- markers -----------------------------------------------------------
    def is_done(self, job: str, run_id: str, step: str = "complete") -> bool:
        """Whether ``step`` of a run has been marked done."""
        try:
            return bool(self.committed_path(f"{job}/{step}", run_id, "markers"))
        except MissingOutputError:
            return False

    def mark_done(self, job: str, run_id: str, step: str = "complete") -> None:
        """Record that ``step`` of a run finished."""
        self.commit(f"{job}/{step}", run_id, "done", "markers")

    # -- generic tables ----------------------------------------------------
    def write_run_table(self, df: DataFrame, table: str, run_id: str,
                        max_files: int | None = None) -> str:
        """Write a run's rows of a side table as a new committed attempt."""
        target = self.attempt_path(table, run_id)
        if max_files:
            df = df.coalesce(max_files)
        df.write.mode("errorifexists").parquet(target)
        self.commit(table, run_id, target)
        return target

    def read_run_table(self, table: str, run_id: str) -> DataFrame:
        return self.spark.read.parquet(self.committed_path(table, run_id))

    def write_snapshot(self, df: DataFrame, table: str, version: str) -> str:
        """Write a new version of a table; earlier versions are never touched."""
        target = self.attempt_path(table, version, "versions")
        df.write.mode("errorifexists").parquet(target)
        self.commit(table, version, target, "versions")
        return target

    def read_snapshot(self, table: str, version: str) -> DataFrame:
        raw = self.spark.read.parquet(self.committed_path(table, version, "versions"))
        schema = schemas.TABLES.get(table)
        if schema is None:
            return raw
        return raw.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    # -- the sync queue ----------------------------------------------------
    def append_queue(self, events: DataFrame, run_id: str) -> str:
        """Append a run's sync events. A retried run's rows supersede its
        earlier attempt, so readers never receive them twice."""
        rows = events.select(F.col("entity_type").cast("string"),
                             F.col("entity_id").cast("long"))
        return self.write_run_table(rows, QUEUE, run_id)

    def queued(self, run_id: str) -> DataFrame:
        """The queue rows one run appended."""
        try:
            return self.read_run_table(QUEUE, run_id).select("entity_type", "entity_id")
        except MissingOutputError:
            return self.spark.createDataFrame([], schemas.SYNC_EVENT)

    def queue(self) -> DataFrame:
        """Every committed queue row of every run."""
        paths = self.committed_paths(QUEUE)
        if not paths:
            return self.spark.createDataFrame([], schemas.SYNC_EVENT)
        return self.spark.read.parquet(*paths).select("entity_type", "entity_id")

    # -- change logs -------------------------------------------------------
    def change_log_path(self, run_id: str) -> str:
        return self.committed_path("change_log", run_id)

    def write_change_log(self, plan: DataFrame, job: str, run_id: str) -> str:
        """Write a run's change log as one CSV folder with a header, unless this
        run already wrote it; earlier runs' logs are never overwritten."""
        if self.is_done(job, run_id, "change_log"):
            return self.change_log_path(run_id)
        target = self.attempt_path("change_log", run_id)
        rows = plan.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CHANGE_LOG.fields])
        # One more backslash keeps a name that looks like the null mark apart from it.
        rows = rows.withColumn("name", F.when(F.col("name").startswith("\\"), F.concat(F.lit("\\"), "name"))
                               .otherwise(F.col("name")))
        rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(target)
        with self.together():
            self.commit("change_log", run_id, target)
            self.mark_done(job, run_id, "change_log")
        return target

    def read_change_log(self, run_id: str | None = None, path: str | None = None) -> DataFrame:
        """Read a change log back with its explicit schema."""
        source = path or self.change_log_path(run_id)
        rows = self.spark.read.schema(schemas.CHANGE_LOG).options(**CSV_OPTIONS).csv(source)
        return rows.withColumn("name", F.when(F.col("name").startswith("\\"), F.expr("substring(name, 2)"))
                               .otherwise(F.col("name")))
