"""The grading input: one feature row per available, quoted listing with
eligible media.

Quote lines and media are aggregated per listing *before* they are joined to
the listing (Catalyst does not push an aggregate below a join). This keeps
each join one-to-one on ``asset_id`` and lets partial aggregation absorb hot
listings: one listing may carry a tenth of all quote lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingforge.functions import dates, text

#: Media types that count for grading, compared ignoring case only.
ELIGIBLE_MEDIA_TYPES = ("image", "doc")

#: Listing status that makes a listing eligible, compared ignoring case only.
AVAILABLE_STATUS = "available"

FEATURE_COLUMNS = ("asset_id", "msize", "mtype", "name", "description", "cdescrip",
                   "cost", "sell", "quality", "quote_count", "media_count", "qcount",
                   "description_len", "current_age")


def is_available(status="status"):
    """Status equals 'available' ignoring case only; spaces and abbreviations
    make a listing unavailable."""
    return text.equals_ignoring_case(status, AVAILABLE_STATUS)


def is_eligible_media_type(media_type="media_type", types=ELIGIBLE_MEDIA_TYPES):
    """Media type is one of ``types`` ignoring case only."""
    c = F.col(media_type) if isinstance(media_type, str) else media_type
    return F.lower(c).isin(*[t.lower() for t in types])


def available_listings(asset: DataFrame, status: str = AVAILABLE_STATUS) -> DataFrame:
    """Listings whose status equals ``status`` ignoring case only."""
    return asset.where(text.equals_ignoring_case("status", status))


def eligible_media(media: DataFrame, types=ELIGIBLE_MEDIA_TYPES) -> DataFrame:
    """Media rows of a known listing id whose type is eligible."""
    return media.where(F.col("asset_id").isNotNull()
                       & is_eligible_media_type("media_type", types))


def quote_line_counts(quotes: DataFrame) -> DataFrame:
    """Quote lines per listing id; lines stored twice (same id) count once and
    null listing ids are ignored.

    ``count(DISTINCT id)`` is planned as a partial aggregate on
    ``(asset_id, id)`` followed by one on ``asset_id``, so a hot listing never
    lands whole in one task before it is reduced.
    """
    return (quotes.where(F.col("asset_id").isNotNull())
            .groupBy("asset_id")
            .agg(F.count_distinct("id").alias("quote_count")))


#: Rank of a file without a size, below that of any bigint size.
_NO_SIZE = "-1000000000000000000000"


def _type_order(types) -> list[str]:
    """Eligible types, lower-cased, in ascending order; a later type wins a
    size tie."""
    return sorted({t.lower() for t in types})


def file_rank_key(types=ELIGIBLE_MEDIA_TYPES):
    """One orderable decimal per eligible file: ``size * k + type index`` (k
    eligible types), null sizes below every size.

    The largest key is the representative file, so the choice is a plain
    ``max`` of a number, which Spark aggregates in a hash table; a ``max`` of a
    struct would force a sort-based aggregate. The decimal is wide enough for
    every size.
    """
    order = _type_order(types)
    index = F.coalesce(*[F.when(F.lower("media_type") == t, F.lit(i)) for i, t in enumerate(order)],
                       F.lit(0))
    size = F.col("size").cast("decimal(19,0)") * F.lit(len(order)).cast("decimal(5,0)")
    base = F.coalesce(size, F.lit(_NO_SIZE).cast("decimal(25,0)"))
    return (base + index.cast("decimal(5,0)")).cast("decimal(30,0)")


def decode_file_rank(key, types=ELIGIBLE_MEDIA_TYPES):
    """``(msize, mtype)`` columns of a key made by :func:`file_rank_key`."""
    order = _type_order(types)
    key = F.col(key) if isinstance(key, str) else key
    k = F.lit(len(order)).cast("decimal(30,0)")
    has_size = key >= F.lit(_NO_SIZE).cast("decimal(30,0)") / 2
    base = F.when(has_size, F.lit(0)).otherwise(F.lit(_NO_SIZE).cast("decimal(30,0)"))
    index = F.pmod(key - base, k).cast("int")
    size = F.when(has_size, F.call_function("div", key - index, k))
    return size, F.element_at(F.array(*[F.lit(t) for t in order]), index + 1)


def media_summary(media: DataFrame, types=ELIGIBLE_MEDIA_TYPES) -> DataFrame:
    """Per listing with eligible media: how many files, and the representative
    one (largest size, null sizes last, then lower-cased type descending).

    Size and type are packed into one key (see :func:`file_rank_key`),
    so they always come from the same file and the choice is one mergeable
    hash aggregate.
    """
    summary = (eligible_media(media, types)
               .groupBy("asset_id")
               .agg(F.count(F.lit(1)).alias("media_count"),
                    F.max(file_rank_key(types)).alias("_best")))
    msize, mtype = decode_file_rank("_best", types)
    return summary.select("asset_id", "media_count", msize.alias("msize"), mtype.alias("mtype"))


def representative_media(media: DataFrame, types=ELIGIBLE_MEDIA_TYPES) -> DataFrame:
    """One representative eligible file per listing: ``asset_id, msize, mtype``."""
    return media_summary(media, types).select("asset_id", "msize", "mtype")


def quote_media_counts(quotes: DataFrame, media: DataFrame,
                       types=ELIGIBLE_MEDIA_TYPES) -> DataFrame:
    """Per listing id with both quote lines and eligible media: the two counts
    and their product ``qcount``, the demand measure ordering the split."""
    return (quote_line_counts(quotes)
            .join(media_summary(media, types).select("asset_id", "media_count"),
                  "asset_id")
            .select("asset_id", "quote_count", "media_count",
                    (F.col("quote_count") * F.col("media_count")).alias("qcount")))


def demand(asset: DataFrame, quotes: DataFrame, media: DataFrame) -> DataFrame:
    """What orders the grading input, without any text: one row per feature row
    with ``asset_id, qcount, msize, mtype, quality, no_text``."""
    listings = available_listings(asset).select(
        F.col("id").alias("asset_id"), F.col("listing_quality").alias("quality"),
        F.col("description").isNull().alias("no_description"))
    return (listings.join(quote_line_counts(quotes), "asset_id").join(media_summary(media), "asset_id")
            .select("asset_id", (F.col("quote_count") * F.col("media_count")).alias("qcount"), "msize", "mtype",
                    "quality", (F.col("no_description") | F.col("msize").isNull()).alias("no_text")))


def listing_features(asset: DataFrame, quotes: DataFrame, media: DataFrame,
                     as_of: dt.date | str | None = None,
                     status: str = AVAILABLE_STATUS,
                     types=ELIGIBLE_MEDIA_TYPES) -> DataFrame:
    """One feature row per available listing with at least one quote line and
    one eligible media file.

    ``qcount`` is quote lines times eligible files; the split is ordered by it.
    """
    counts = quote_line_counts(quotes).join(media_summary(media, types), "asset_id")
    return with_demand(asset, counts, as_of, status)


def with_demand(asset: DataFrame, counts: DataFrame, as_of: dt.date | str | None = None,
                status: str = AVAILABLE_STATUS) -> DataFrame:
    """Feature rows of the available listings in ``counts`` (``asset_id,
    quote_count, media_count, msize, mtype``)."""
    listings = available_listings(asset, status).select(
        F.col("id").alias("asset_id"), "name", "description",
        F.col("cost_asis").alias("cost"), F.col("sell_asis").alias("sell"),
        F.col("listing_quality").alias("quality"), "date_created")
    return listings.join(counts, "asset_id").select(
        "asset_id", "msize", "mtype", "name", "description",
        text.listing_text("msize", "description", "mtype").alias("cdescrip"),
        "cost", "sell", "quality", "quote_count", "media_count",
        (F.col("quote_count") * F.col("media_count")).alias("qcount"),
        text.char_length("description").alias("description_len"),
        dates.age_days("date_created", as_of).alias("current_age"))
