"""Small hand-made catalogue rows covering the edge cases of the jobs.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from listingforge import schemas

PRICE, ASK = Decimal("100.00"), Decimal("150.00")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


# id, name, manufacturer, description, grade, status, created, quotes, media (size, type)
CATALOGUE = [
    (1, "Acme Industrial Paper Cutter", 10, "Heavy steel cutter", 1, "available",
     "2024-01-01 23:59:00", 2, [(500, "image"), (900, "doc"), (9999, "video")]),
    (2, "Industrial Paper Roll", 11, "Größe 10m²", 2, "Available", "2023-12-03 00:00:00", 1,
     [(7, "image"), (7, "doc")]),
    (3, "Old INDUSTRIAL PAPER press", None, None, 3, "available", "2024-01-05 00:00:00", 1,
     [(40, "doc")]),
    (4, "Lathe", 36489, "Sold unit", 1, "sold", "2024-01-01 00:00:00", 1, [(10, "image")]),
    (5, "Drill", 136489, "Never quoted", 2, "available", "2024-01-01 00:00:00", 0,
     [(10, "image")]),
    (6, None, 12, "Video only", 3, "available", "2024-01-01 00:00:00", 1, [(10, "video")]),
    (7, "Pump", 13, "Ungraded pump", None, "available", "2024-01-02 12:00:00", 1,
     [(None, "image"), (12, "doc")]),
]


def catalogue_frames(spark):
    """asset, quote_asset_detailed and media frames of the hand-made catalogue."""
    assets, quotes, media = [], [], []
    quote_id = media_id = 0
    for (aid, name, maker, text, grade, status, created, n_quotes, files) in CATALOGUE:
        assets.append((aid, name, text, maker, PRICE, ASK, grade, status, ts(created)))
        for _ in range(n_quotes):
            quote_id += 1
            quotes.append((quote_id, 500 + quote_id, aid, ts("2024-01-01 00:00:00")))
        for size, kind in files:
            media_id += 1
            media.append((media_id, aid, size, kind, ts("2024-01-01 00:00:00")))
    return (spark.createDataFrame(assets, schemas.ASSET),
            spark.createDataFrame(quotes, schemas.QUOTE_LINE),
            spark.createDataFrame(media, schemas.MEDIA))


def write_tables(frames: dict, folder: str) -> str:
    """Write frames as ``<folder>/<table>.parquet`` and return the folder."""
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
