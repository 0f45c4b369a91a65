"""Exact, partition-independent row positions without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are
range-partitioned on the sort key, sorted inside each partition and numbered
there; the per-partition counts (one number per partition, a bounded list)
give each partition its offset. The numbered rows are first written once as
a Parquet table in the shared checkpoint folder, so the counts and the
numbers come from the same materialized partitioning even if a later stage
is recomputed after an executor loss, and the input is computed only once.
"""

from __future__ import annotations

import uuid
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingforge.session import checkpoint_dir

_PART = "_rank_part"
_LOCAL = "_rank_local"


def _partition_count(df: DataFrame, requested: int | None) -> int:
    if requested:
        return int(requested)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, order: Sequence[str], *, position: str = "position",
                counted: Column | None = None,
                num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add a 1-based ``position`` by ascending ``order`` (which must make rows
    unique) and return it with the number of rows numbered.

    Rows where ``counted`` is false get a null position and sort after all
    counted rows; they share the checkpoint so the input is computed once.
    """
    spark = df.sparkSession
    flag = (F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))).alias("_counted")
    keys = [F.col("_uncounted")] + [F.col(c) for c in order]
    staged = (df.withColumn("_uncounted", ~flag)
              .repartitionByRange(_partition_count(df, num_partitions), *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.spark_partition_id().cast("long") * F.lit(1 << 33)))
    folder = f"{checkpoint_dir(spark).rstrip('/')}/numbered-{uuid.uuid4().hex}"
    staged.write.parquet(folder)
    staged = spark.read.parquet(folder)
    counts = staged.groupBy(_PART, "_uncounted").count().collect()
    per_part = {row[_PART]: row["count"] for row in counts if not row["_uncounted"]}
    left_out = sum(row["count"] for row in counts if row["_uncounted"])
    parts = max(per_part) + 1 if per_part else 0

    offsets, running = [], 0
    for p in range(parts):
        offsets.append(running)
        running += per_part.get(p, 0)
    total = running
    if offsets:
        offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col(_PART) + 1)
        pos = F.when(~F.col("_uncounted"), offset + F.col(_LOCAL) + 1)
    else:
        pos = F.lit(None).cast("long")
    numbered = staged.withColumn(position, pos.cast("long")).drop(_PART, _LOCAL, "_uncounted")
    return numbered, total, left_out


def cut(n: int, fraction: float | str) -> int:
    """Rows in the leading share: ``floor(fraction * n)`` computed exactly on
    the decimal value of ``fraction`` (0.55 of 20 is 11, of 100 is 55)."""
    share = Fraction(str(fraction))
    if share < 0 or share > 1:
        raise ValueError("fraction must lie between 0 and 1")
    return int((share * n).numerator // (share * n).denominator)


def ordered_split(numbered: DataFrame, n: int, fraction: float | str = 0.55,
                  position: str = "position", split: str = "split") -> tuple[DataFrame, int]:
    """Label the first ``floor(fraction * n)`` positions 'train' and the rest
    'test'; rows without a position keep a null split. Returns the frame and
    the number of training rows."""
    n_train = cut(n, fraction)
    labelled = numbered.withColumn(
        split, F.when(F.col(position).isNull(), F.lit(None).cast("string"))
        .when(F.col(position) <= n_train, F.lit("train")).otherwise(F.lit("test")))
    return labelled, n_train
