"""Session helpers: a recommended session and where jobs keep their outputs."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

#: Session key naming the folder where jobs write snapshots, queues and logs.
OUTPUT_DIR_KEY = "spark.listingforge.outputDir"

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "listingforge",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or return) a session configured the way the jobs expect.

    Adaptive execution stays on so that Spark can coalesce small shuffles,
    broadcast small join sides at run time and split skewed partitions (one
    listing can carry a tenth of all quote lines). Stream state lives in
    RocksDB on local disk rather than on the JVM heap, since exact distinct
    quote-line counts keep every line id seen.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as the session names it."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage that every "
                               "executor shares; the jobs write intermediate tables there")
        # A single-machine session without a setting: the warehouse folder.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(warehouse + "/_listingforge_checkpoints")
        directory = spark.sparkContext.getCheckpointDir()
    return directory


def shared_dir(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, the same in every session; Spark
    keeps each session's own checkpoints in a new folder below it."""
    return checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]


def output_dir(spark: SparkSession, output: str | None = None) -> str:
    """Folder for job outputs: the argument, the session setting, or a folder
    in the shared checkpoint folder, which later sessions find again."""
    if output:
        return output.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/listingforge-output"
