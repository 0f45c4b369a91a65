import datetime as dt

import pytest
from pyspark.sql import functions as F

from listingforge.functions import dates, matching, text


def test_tokens_follow_unicode_letters_numbers_and_underscore(spark):
    df = spark.createDataFrame([("Größe 10m² x ½in A-1 a_b 3.5kW",), ("",), (None,)], "t string")
    rows = [r[0] for r in df.select(text.tokens("t")).collect()]
    assert rows == [["größe", "10m²", "½in", "a_b", "5kw"], [], None]


def test_tokens_keep_order_and_repeats_and_split_on_combining_marks(spark):
    # "e" followed by a combining acute accent: the mark separates tokens.
    df = spark.createDataFrame([("Used used USED\nCAFE\u0301 ok",)], "t string")
    assert df.select(text.tokens("t")).first()[0] == ["used", "used", "used", "cafe", "ok"]


def test_listing_text_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([(5, "a", "doc"), (None, "a", "doc"), (5, None, "doc")],
                               "s bigint, d string, m string")
    rows = [r[0] for r in df.select(text.listing_text("s", "d", "m")).collect()]
    assert rows == ["5\na\ndoc", None, None]


def test_char_length_counts_code_points(spark):
    df = spark.createDataFrame([("Größe 10m²",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(text.char_length("t")).collect()] == [10, 0, None]


def test_age_uses_the_utc_date_whatever_the_session_zone(spark):
    created = dt.datetime(2024, 1, 1, 23, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(created,), (None,)], "c timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(dates.age_days("c", "2024-01-02")).collect()]
            assert got == [1, None], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


NAMES = [
    (1, "Acme Industrial Paper Cutter"), (2, "Industrial Paper Roll"),
    (3, "Old INDUSTRIAL PAPER press"), (4, "100% Rebuilt pump"), (5, "100 Rebuilt"),
    (6, "model_7 press"), (7, "modelX drill"), (8, "old model"), (9, None),
    (10, "Acme\tIndustrial Paper"), (11, "a Industrial Papér"),
]


@pytest.fixture()
def names(spark):
    return spark.createDataFrame(NAMES, "id bigint, name string")


def _ids(df, cond):
    return sorted(r[0] for r in df.where(cond).select("id").collect())


def test_contains_is_literal_and_ignores_case_only(names):
    assert _ids(names, matching.contains_ignoring_case("name", " Industrial Paper")) == [1, 3]
    assert _ids(names, matching.contains_ignoring_case("name", " INDUSTRIAL paper")) == [1, 3]
    assert _ids(names, matching.contains_ignoring_case("name", "100% Rebuilt")) == [4]
    assert _ids(names, matching.contains_ignoring_case("name", "model_")) == [6]


def test_like_treats_percent_and_underscore_as_wildcards(names):
    assert _ids(names, matching.like_ignoring_case("name", "model_")) == [6, 7]
    assert _ids(names, matching.like_ignoring_case("name", "100% Rebuilt")) == [4, 5]


def test_like_has_no_escape_character(spark):
    df = spark.createDataFrame([(1, "a\\b"), (2, "ab")], "id bigint, name string")
    assert _ids(df, matching.like_ignoring_case("name", "a\\b")) == [1]


def test_digits_contain(spark):
    df = spark.createDataFrame([(1, 36489), (2, 136489), (3, 364890), (4, 3648), (5, None),
                                (6, -36489)], "id bigint, m bigint")
    assert _ids(df, matching.digits_contain(F.col("m"), 36489)) == [1, 2, 3, 6]
