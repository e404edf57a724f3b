"""Batch-versioned feeds: select batches, gate them, keep the newest row per key.

Every landing row carries its ingest batch stamp (country, year, month, day and
seconds of the day). The four time parts also version the row: for each feed
key, the row with the greatest stamp, compared as numbers, is current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.sources.feeds import BATCH_COLUMNS, VERSION_COLUMNS

PLACEHOLDER_CAMPAIGN = "XXXXXX"


def version_order() -> list[Column]:
    """Newest batch first; the stamp parts compare as integers ('9500' < '10000')."""
    return [F.col(c).try_cast("long").desc_nulls_last() for c in VERSION_COLUMNS]


def merge_latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the row with the newest batch stamp.

    NULL key values group together. Exact replays collapse; a late, older
    version never wins. Ties between distinct rows at the same stamp are broken
    by the remaining columns so reruns pick the same row. The plan is one
    shuffle on the key. Rows are dealt by it before anything is sorted: a sort of
    whole input splits, which Spark would put before the shuffle, needs memory for
    every row of a split and drops few of them.
    """
    keys = list(keys)
    rest = [c for c in rows.columns if c not in keys and c not in VERSION_COLUMNS]
    order = version_order() + [F.col(c).asc_nulls_first() for c in rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        rows.repartition(*keys)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def scan_batch(
    rows: DataFrame,
    country: str | None = None,
    year: str | None = None,
    month: str | None = None,
    day: str | None = None,
    secs: str | None = None,
) -> DataFrame:
    """Rows of one ingest selection; an omitted selector matches everything.

    Each given selector is an exact text equality, so it reaches the Parquet
    scan as a pushed filter (or a partition filter on a partitioned landing).
    """
    out = rows
    for column, value in zip(BATCH_COLUMNS, (country, year, month, day, secs)):
        if value is not None:
            out = out.where(F.col(column) == F.lit(value))
    return out


def real_campaign(campaign: Column) -> Column:
    """True when a campaign, trimmed and upper-cased, is not the placeholder."""
    return F.upper(F.trim(campaign)) != F.lit(PLACEHOLDER_CAMPAIGN)


def batch_gate(rows: DataFrame, campaign_column: str = "aniocampana") -> DataFrame:
    """Per batch stamp: its row count and whether the campaign-end gate skips it.

    A batch is skipped when none of its rows carries a campaign other than the
    placeholder; NULL campaigns do not count as real. A mixed batch loads whole.
    One hash aggregation with map-side combine.
    """
    has_real = F.max(F.when(real_campaign(F.col(campaign_column)), F.lit(1)))
    return rows.groupBy(*BATCH_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(has_real.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("skipped"),
    )


def gated_rows(rows: DataFrame, campaign_column: str = "aniocampana") -> DataFrame:
    """Rows of the batches the gate lets through (a semi join on the stamp)."""
    passing = batch_gate(rows, campaign_column).where("skipped = 0").select(*BATCH_COLUMNS)
    return rows.join(passing, list(BATCH_COLUMNS), "left_semi")
