"""Match listing names against a table of reassignment requests.

A name can only contain a request's text if it contains how that text begins.
Names are therefore looked up by their short substrings, joined with the
requests that begin with them, and then checked for the whole text. Only ids go
with the substrings; the names are fetched for the pairs that are left. This one way
serves any number of requests, loses no match, and plans no cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a request's text that listings are looked up by.
HEAD = 6


def validate(requests: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reason``: a request needs a non-empty search text
    and a manufacturer id."""
    reason = (F.when(F.col("search_text").isNull(), F.lit("null_search_text"))
              .when(F.col("search_text") == "", F.lit("empty_search_text"))
              .when(F.col("manufacturer_client_id").isNull(), F.lit("null_manufacturer")))
    return requests.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def candidates(names: DataFrame, needles: DataFrame, key: str = "asset_id", name: str = "lname",
               needle: str = "needle") -> DataFrame:
    """Pairs of a name's ``key`` and a row of ``needles`` whose text begins somewhere in
    the name."""
    keyed = needles.withColumn("_head", F.substring(needle, 1, HEAD))
    # At most HEAD different lengths reach the driver.
    lengths = sorted(r["n"] for r in keyed.select(F.length("_head").alias("n")).distinct().collect())
    text = F.col(name)

    def substrings(k: int):
        found = F.transform(F.sequence(F.lit(1), F.length(text) - k + 1),
                            lambda at: F.substring(text, at, F.lit(k)))
        return F.when(F.length(text) >= k, found).otherwise(F.array().cast("array<string>"))

    pieces = F.array_distinct(F.flatten(F.array(*map(substrings, lengths)).cast("array<array<string>>")))
    return (names.where(text.isNotNull()).select(key, F.explode(pieces).alias("_head"))
            .join(keyed, "_head").drop("_head").distinct())


def containing(names: DataFrame, needles: DataFrame, key: str = "asset_id", name: str = "lname",
               needle: str = "needle") -> DataFrame:
    """Join every row of ``names`` with the rows of ``needles`` whose non-empty
    text its name contains, ignoring nothing. The columns of both are kept, so their
    names must differ. Rows of ``names`` without a ``key`` match nothing, and equal rows of
    ``needles`` count once."""
    return (names.join(candidates(names, needles, key, name, needle), key)
            .where(F.col(name).contains(F.col(needle))))


def matched_requests(asset: DataFrame, requests: DataFrame) -> DataFrame:
    """The listings that valid requests match: ``asset_id, name,
    manufacturer_client_id, matches``.

    ``matches`` is sorted by ``(date_created, request_id)``, the order in which
    requests apply. Null names match nothing.
    """
    valid = (validate(requests).where("valid")
             .select("date_created", F.col("id").alias("request_id"),
                     F.col("manufacturer_client_id").alias("to_manufacturer"),
                     F.lower("search_text").alias("needle")))
    names = asset.select(F.col("id").alias("asset_id"), "name", "manufacturer_client_id",
                         F.lower("name").alias("lname"))
    match = F.struct("date_created", "request_id",
                     F.col("to_manufacturer").alias("manufacturer_client_id"))
    return (containing(names, valid).groupBy("asset_id", "name", "manufacturer_client_id")
            .agg(F.sort_array(F.collect_list(match)).alias("matches")))
