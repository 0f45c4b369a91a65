"""Name and id matching used to select listings for reassignment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters tried, in this order, as the LIKE escape character; the first one
# absent from the pattern is used, so that no character of the pattern acts as
# an escape.
_ESCAPE_CANDIDATES = "\u0001\u0002\u0003\u0004\u0005\u0006\u0007"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_ignoring_case(value: Column | str, text: Column | str) -> Column:
    """``value`` contains ``text`` as a literal substring after lower-casing
    both; '%' and '_' are ordinary characters and spaces count. Null values
    never match."""
    needle = F.lit(text) if isinstance(text, str) else text
    return F.lower(_col(value)).contains(F.lower(needle))


def like_ignoring_case(value: Column | str, text: str) -> Column:
    """``value`` matches ``'%' + text + '%'`` ignoring case, where '%' stands for
    any run of characters and '_' for exactly one; no escape character."""
    pattern = f"%{text}%"
    escape = next((c for c in _ESCAPE_CANDIDATES if c not in pattern), None)
    if escape is None:
        raise ValueError("pattern uses every reserved control character")
    return F.ilike(_col(value), F.lit(pattern), F.lit(escape))


def digits_contain(value: Column | str, digits: int | str) -> Column:
    """The decimal digits of an integer id contain ``digits`` contiguously
    (36489 is found in 136489 and 364890). Null ids never match."""
    return F.abs(_col(value)).cast("string").contains(str(abs(int(digits))))
