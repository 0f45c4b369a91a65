"""Suggestions for buyers: listings that are often asked for together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingforge.operators import features as feat
from listingforge.sources.tables import read_table

#: Suggestions kept for each listing.
SUGGESTIONS = 10


def quoted_pairs(lines: DataFrame) -> DataFrame:
    """``first, second, quotes``: how many quotes hold both listings, ``first`` being
    the smaller id. ``lines`` has ``quote_id, asset_id``; a line may be repeated, and one
    without a quote pairs with nothing.

    The lines are shuffled once, to bring those of a quote together. Each pair is counted
    once, not in both directions, and the counts are summed in every task before they are
    shuffled. A quote of n listings makes n(n-1)/2 pairs.
    """
    # Dealt out before they are grouped, lines travel as two numbers and not as sets.
    quotes = (lines.where(F.col("quote_id").isNotNull()).repartition("quote_id")
              .groupBy("quote_id").agg(F.collect_set("asset_id").alias("listings"))
              .where(F.size("listings") > 1))
    return (quotes.select("listings", F.explode("listings").alias("first"))
            .select("first", F.explode("listings").alias("second"))
            .where(F.col("first") < F.col("second"))
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("quotes")))


def listings_quoted_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each available listing, the ten other available ones that most quotes ask
    for together with it; ties go to the smaller id."""
    available = feat.available_listings(read_table(spark, tables_dir, "asset")).select(F.col("id").alias("asset_id"))
    lines = (read_table(spark, tables_dir, "quote_asset_detailed").select("quote_id", "asset_id")
             .join(available, "asset_id", "left_semi"))
    both_ways = quoted_pairs(lines).select("quotes", F.explode(F.array(
        F.struct(F.col("first").alias("asset_id"), F.col("second").alias("suggested_id")),
        F.struct(F.col("second").alias("asset_id"), F.col("first").alias("suggested_id")))).alias("pair"))
    order = Window.partitionBy("asset_id").orderBy(F.col("quotes").desc(), "suggested_id")
    return (both_ways.select("pair.*", "quotes").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= SUGGESTIONS).select("asset_id", "rank", "suggested_id", "quotes"))


# -- reference SQL (DuckDB) ---------------------------------------------------

LISTINGS_QUOTED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT quote_id, asset_id FROM quote_asset_detailed
           WHERE asset_id IN (SELECT id FROM asset WHERE lower(status) = 'available')),
p AS (SELECT a.asset_id, b.asset_id AS suggested_id, count(*) AS quotes
      FROM l a JOIN l b ON a.quote_id = b.quote_id AND a.asset_id <> b.asset_id GROUP BY ALL)
SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY quotes DESC, suggested_id) AS rank,
       suggested_id, quotes
FROM p QUALIFY rank <= 10"""
