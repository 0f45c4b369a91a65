"""Keyed table changes, sync events, reassignment plans and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingforge.functions import matching

#: Change sets up to this many rows are broadcast to the tasks scanning the
#: target table, so the target is updated without being shuffled. The size is
#: counted before the decision; larger change sets are joined by a shuffle.
BROADCAST_CHANGES = 1_000_000


class DuplicateChangeError(ValueError):
    """A change set names the same key twice."""


def apply_updates(target: DataFrame, changes: DataFrame, *, key: str, column: str,
                  change_key: str | None = None, change_value: str = "new_value",
                  n_changes: int | None = None, check_unique: bool = True) -> DataFrame:
    """Set ``column`` of every target row named in ``changes`` to its new
    value, nulls included; other rows are untouched and none is added.

    A match flag rather than ``coalesce`` decides, so a value can be set back
    to null. ``n_changes`` (counted when not given) decides between a
    broadcast join, which leaves the target unshuffled, and a shuffle join.
    """
    change_key = change_key or key
    updates = changes.select(F.col(change_key).alias("_key"),
                             F.col(change_value).alias("_new"),
                             F.lit(True).alias("_matched"))
    if check_unique:
        repeated = updates.groupBy("_key").count().where(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise DuplicateChangeError(f"change set names key {repeated[0]['_key']} twice")
    if n_changes is None:
        n_changes = updates.count()
    side = F.broadcast(updates) if n_changes <= BROADCAST_CHANGES else updates
    dtype = dict(target.dtypes)[column]
    joined = target.join(side, target[key] == side["_key"], "left")
    new_value = F.when(F.col("_matched"), F.col("_new").cast(dtype)).otherwise(F.col(column))
    return joined.select(*[new_value.alias(c) if c == column else F.col(c)
                           for c in target.columns])


def sync_events(changes: DataFrame, key: str, entity_type: str) -> DataFrame:
    """One website sync-queue row per changed entity: ``entity_type, entity_id``."""
    return changes.select(F.lit(entity_type).alias("entity_type"),
                          F.col(key).cast("long").alias("entity_id"))


def plan_reassignment(asset: DataFrame, text: str, manufacturer_id: int,
                      wildcards: bool = False) -> DataFrame:
    """Listings whose name contains ``text`` (literally, ignoring case; with
    ``wildcards`` '%' and '_' act as in SQL LIKE), with their current and new
    manufacturer: ``asset_id, name, old_value, new_value``."""
    match = (matching.like_ignoring_case("name", text) if wildcards
             else matching.contains_ignoring_case("name", text))
    return asset.where(match).select(
        F.col("id").alias("asset_id"), "name",
        F.col("manufacturer_client_id").alias("old_value"),
        F.lit(manufacturer_id).cast("long").alias("new_value"))


def reconcile(plan: DataFrame, after: DataFrame, manufacturer_id: int) -> DataFrame:
    """Counts before and after a reassignment.

    ``old_rows`` is the plan size; ``new_rows`` counts listings whose id
    contains the manufacturer's digits (a check on digits, which also
    counts 136489 for 36489); ``exact_rows`` those with exactly the id;
    ``not_applied`` planned listings whose manufacturer is not the id.
    """
    present = after.select("id", "manufacturer_client_id", F.lit(True).alias("_present"))
    planned = plan.select(F.col("asset_id").alias("id"), F.lit(True).alias("_planned"))
    both = present.join(planned, "id", "full_outer")
    mid = F.col("manufacturer_client_id")
    is_new = F.coalesce(mid == F.lit(manufacturer_id), F.lit(False))
    return both.agg(
        F.count_if(F.col("_planned").isNotNull()).alias("old_rows"),
        F.count_if(F.col("_present").isNotNull()
                   & matching.digits_contain(mid, manufacturer_id)).alias("new_rows"),
        F.count_if(F.col("_present").isNotNull() & is_new).alias("exact_rows"),
        F.count_if(F.col("_planned").isNotNull() & ~is_new).alias("not_applied"),
    ).select(F.col("old_rows").cast("long"), F.col("new_rows").cast("long"),
             (F.col("old_rows") == F.col("new_rows")).alias("counts_match"),
             F.col("exact_rows").cast("long"), F.col("not_applied").cast("long"))
