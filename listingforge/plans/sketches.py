"""Cheap, bounded-memory estimates: vocabulary size, the split's demand cut,
the most-quoted listings and media size quantiles.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summary
behind ``percentile_approx`` are mergeable partial aggregates: each task keeps
a fixed-size sketch and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listingforge.functions import text
from listingforge.operators import features as feat
from listingforge.operators import ranking
from listingforge.plans import grading as g
from listingforge.sources.tables import read_table

#: Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summary: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000
#: Listings reported by the most-quoted report.
TOP_LISTINGS = 20


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens among training rows."""
    ranked = g.rank_input(*g.load_inputs(spark, tables_dir))
    n_train = ranking.cut(ranked.n_input, g.TRAIN_FRACTION)
    train = ranked.texts().where(F.col("position") <= n_train)
    return (train.select(F.explode(text.tokens("cdescrip")).alias("term"))
            .agg(F.approx_count_distinct("term", DISTINCT_RSD).cast("double")
                 .alias("estimated_terms")))


def approx_split_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated demand value at the 55% training cut, without ranking rows."""
    asset, quotes, media = g.load_inputs(spark, tables_dir)
    rows = (feat.listing_features(asset, quotes, media, g.DEFAULT_AS_OF)
            .where(F.col("cdescrip").isNotNull() & F.col("quality").isNotNull()))
    n = rows.count()
    if n == 0:
        return spark.createDataFrame([], "cut_qcount bigint, n_rows bigint")
    share = max(ranking.cut(n, g.TRAIN_FRACTION), 1) / n
    return rows.agg(F.percentile_approx("qcount", share, QUANTILE_ACCURACY).cast("long")
                    .alias("cut_qcount"),
                    F.count(F.lit(1)).cast("long").alias("n_rows"))


def approx_top_quoted_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most-quoted listings by distinct quote lines.

    Counts are exact partial aggregates (a hot listing is reduced inside each
    map task); only the top rows survive the bounded top-k that follows, so
    memory stays fixed however skewed the demand.
    """
    quotes = read_table(spark, tables_dir, "quote_asset_detailed")
    counts = feat.quote_line_counts(quotes)
    top = counts.orderBy(F.col("quote_count").desc(), F.col("asset_id").asc()).limit(TOP_LISTINGS)
    order = Window.orderBy(F.col("estimated_lines").desc(), F.col("asset_id").asc())
    return (top.select("asset_id", F.col("quote_count").cast("double").alias("estimated_lines"))
            .withColumn("rank", F.row_number().over(order).cast("int")))


def approx_media_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile size of eligible images and documents."""
    media = feat.eligible_media(read_table(spark, tables_dir, "media"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (media.where(F.col("size").isNotNull())
            .groupBy(F.lower("media_type").alias("media_type"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("media_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
