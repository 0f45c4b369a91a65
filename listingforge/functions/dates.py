"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def as_date(value: dt.date | str | None) -> Column:
    """A date literal; ``None`` means today's date."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def age_days(created: Column | str, as_of: dt.date | str | None = None) -> Column:
    """Whole days from the UTC date of ``created`` to ``as_of``; negative when
    the listing was created later. The time of day is ignored."""
    return F.datediff(as_date(as_of), utc_date(created))
