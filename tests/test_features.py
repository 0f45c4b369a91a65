from pyspark.sql import functions as F

from listingforge.operators import features as feat
from tests.fixtures import catalogue_frames


def test_listing_features_on_hand_made_catalogue(spark):
    asset, quotes, media = catalogue_frames(spark)
    rows = (feat.listing_features(asset, quotes, media, "2024-01-02")
            .orderBy("qcount", "asset_id").collect())
    got = [(r.asset_id, r.qcount, r.msize, r.mtype, r.description_len, r.current_age)
           for r in rows]
    assert got == [(3, 1, 40, "doc", None, -3), (2, 2, 7, "image", 10, 30),
                   (7, 2, 12, "doc", 13, 0), (1, 4, 900, "doc", 18, 1)]
    by_id = {r.asset_id: r for r in rows}
    assert by_id[3].cdescrip is None
    assert by_id[2].cdescrip == "7\nGröße 10m²\nimage"
    assert by_id[7].quality is None
    assert (by_id[1].quote_count, by_id[1].media_count) == (2, 2)


def test_representative_media_prefers_size_then_type_and_puts_nulls_last(spark):
    media = spark.createDataFrame(
        [(1, 1, None, "IMAGE"), (2, 1, None, "doc"), (3, 2, 5, "Doc"), (4, 2, 5, "image"),
         (5, 2, 4, "image"), (6, 3, None, "image"), (7, 3, 0, "doc"), (8, None, 9, "image"),
         (9, 4, 99, " image"), (10, 4, 1, "pdf"), (11, 5, 2 ** 63 - 1, "image"), (12, 5, 2 ** 63 - 2, "doc"),
         (13, 6, -2 ** 63, "image"), (14, 6, None, "doc"), (15, 7, -3, "doc")],
        "id bigint, asset_id bigint, size bigint, media_type string")
    got = sorted(tuple(r) for r in feat.representative_media(media).collect())
    assert got == [(1, None, "image"), (2, 5, "image"), (3, 0, "doc"), (5, 2 ** 63 - 1, "image"),
                   (6, -2 ** 63, "image"), (7, -3, "doc")]


def test_quote_lines_count_each_id_once_and_ignore_null_listings(spark):
    quotes = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, None), (4, 2)],
                                   "id bigint, asset_id bigint")
    got = sorted(tuple(r) for r in feat.quote_line_counts(quotes).collect())
    assert got == [(1, 2), (2, 1)]


def test_status_matches_case_but_not_spaces(spark):
    asset = spark.createDataFrame(
        [(1, "available"), (2, "Available"), (3, "AVAILABLE"), (4, " available"),
         (5, "available "), (6, "avail"), (7, None)], "id bigint, status string")
    got = sorted(r.id for r in feat.available_listings(asset).collect())
    assert got == [1, 2, 3]
    assert asset.where(feat.is_available()).count() == 3
    assert asset.where(F.coalesce(feat.is_available(), F.lit(False))).count() == 3
