"""Listings that are quoted together."""

import tempfile

from listingforge import schemas
from listingforge.plans import suggestions
from listingforge.sources.tables import conform


def test_pairs_count_each_quote_once_and_read_each_table_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    listings = [(1, "available"), (2, "Available"), (3, "sold"), (4, "available"), (5, None)]
    lines = [(10, 1), (10, 2), (10, 2), (10, 3), (10, None), (11, 2), (11, 1), (11, 4), (12, 4), (12, 4), (13, 5),
             (13, 1), (14, 99), (14, 2), (None, 1), (None, 4), (None, 4)]
    for name, rows, columns in (("asset", listings, "id long, status string"),
                                ("quote_asset_detailed", lines, "quote_id long, asset_id long")):
        (conform(spark.createDataFrame(rows, columns), schemas.TABLES[name], name, required=())
         .write.parquet(f"{folder}/{name}.parquet"))
    result = suggestions.listings_quoted_together(spark, folder)
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, 2, 2), (1, 2, 4, 1), (2, 1, 1, 2), (2, 2, 4, 1), (4, 1, 1, 1), (4, 2, 2, 1)]
    # A table that is read twice is also shuffled twice.
    assert result._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2
