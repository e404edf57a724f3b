"""Current (merged) feed rows and the sales fact, read from the landing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.operators.sales import fact_sales
from campaignlake.operators.versioning import merge_latest
from campaignlake.sources import feeds as fd


#: Columns besides the key that sales totals and the recommender need of sale lines and of the catalogue.
SALES_AMOUNTS = ("realuuvendidas", "realvtamnneto")
OFFER_PRICE = ("preciooferta",)


def current(spark: SparkSession, base_dir: str, feed: fd.Feed, used: Sequence[str] | None = None) -> DataFrame:
    """The feed's current rows: every landing batch merged, newest version per key.

    With ``used``, only these columns are read, shuffled and sorted besides the key and the
    batch stamp; all others are NULL, so that typed tables keep their schema.
    """
    rows = fd.read_landing(spark, base_dir, feed)
    if used is None:
        return merge_latest(rows, feed.keys)
    read = dict.fromkeys((*fd.BATCH_COLUMNS, *feed.keys, *used))
    merged = merge_latest(rows.select(*read), feed.keys)
    return merged.select(*[F.col(c) if c in read else F.lit(None).cast("string").alias(c) for c in rows.columns])


def current_fact_sales(spark: SparkSession, base_dir: str, used: Sequence[str] | None = None) -> DataFrame:
    """The sales fact, with only the ``used`` amounts of the sale lines if given."""
    prices = None if used is None else OFFER_PRICE
    return fact_sales(
        current(spark, base_dir, fd.SALE_LINES, used), current(spark, base_dir, fd.CATALOG, prices)
    )
