"""A replay-safe keyed sink for streaming aggregates.

Streaming aggregations in update mode emit, per micro-batch, the new values
of the keys that changed. ``KeyedChangelogSink`` writes each micro-batch to
a new ``epoch=<batch id>/attempt=<id>`` folder. If Spark replays a batch
after a failure, the replay carries the same rows as the first attempt, so a
second copy of an epoch changes no key's value and nothing is ever deleted.
Reading keeps the row of the latest epoch per key: the current value of
every key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyedChangelogSink:
    """``foreachBatch`` target keeping the latest row per key."""

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType,
                 transform: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch) if self.transform else batch
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        target = f"{self.path}/epoch={batch_id}/attempt={uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(target)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current value of every key."""
        try:
            changes = spark.read.schema(
                T.StructType(self.schema.fields + [T.StructField("epoch", T.LongType()),
                                                   T.StructField("attempt", T.StringType())])
            ).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], self.schema)
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        if not values:
            return changes.select(*self.keys).distinct()
        latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("epoch"))
        return (changes.groupBy(*self.keys).agg(latest.alias("_v"))
                .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values]))
