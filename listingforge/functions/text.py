"""Text expressions: the grading text of a listing and its word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A token is a maximal run of two or more Unicode letters, Unicode numbers
#: (which include superscripts and fractions such as '²' and '½') or
#: underscores. Everything else, combining marks included, separates tokens.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Word tokens of ``text`` in order, repeats kept, after full Unicode
    lower-casing. Null text gives null; text without tokens an empty array."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def listing_text(size: Column | str, description: Column | str,
                 media_type: Column | str) -> Column:
    """The grading text: file size in decimal digits, the description and the
    media type, separated by line breaks. Null when any part is null
    (``concat``, unlike ``concat_ws``, does not skip nulls)."""
    return F.concat(_col(size).cast("string"), F.lit("\n"), _col(description),
                    F.lit("\n"), _col(media_type))


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points, not bytes."""
    return F.char_length(_col(text))


def equals_ignoring_case(value: Column | str, expected: str) -> Column:
    """``value`` equals ``expected`` ignoring case only: surrounding spaces and
    other spellings still differ. Null never equals."""
    return F.lower(_col(value)) == F.lower(F.lit(expected))
