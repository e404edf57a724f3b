"""Landing -> work: merge ingest batches into work tables, newest version per key.

``merge_into_work`` is the incremental load: it reads only the work partitions a
load touches, merges them with the new rows and rewrites just those partitions.
Merging is idempotent and order-free (newest stamp wins, replays collapse), so a
rerun after a stop or a replayed batch leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from campaignlake.operators import ledger as ledger_ops
from campaignlake.operators.versioning import gated_rows, merge_latest
from campaignlake.sources import lake
from campaignlake.sources.feeds import BATCH_COLUMNS, Feed
from campaignlake.sources.side_by_side import side_by_side

LEDGER_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ledger_ops.LEDGER_COLUMNS]
)


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def merge_into_work(
    spark: SparkSession, rows: DataFrame, feed: Feed, work_path: str, gate: bool = False
) -> list[tuple]:
    """Merge new landing rows of ``feed`` into its work table at ``work_path``.

    With ``gate``, batches of a gated feed that carry no real campaign (the
    campaign-end predicate) write nothing. Returns the partitions rewritten:
    none for a no-op load, one empty tuple for a table without partitions.
    """
    if gate and feed.gated:
        rows = gated_rows(rows, feed.campaign_column or "aniocampana")
    # No caching of the load: the emptiness probe and the partition list read
    # only what they need (a limit, two partition columns), which costs less
    # than keeping a large backfill in executor storage.
    if rows.isEmpty():
        return []
    schema = text_schema(rows.columns)
    current = lake.read_table_or_none(spark, work_path, schema)
    if not feed.partitions:
        merged = rows if current is None else current.unionByName(rows)
        lake.replace_table(merge_latest(merged, feed.keys), work_path)
        return [()]
    touched = [tuple(r) for r in rows.select(*feed.partitions).distinct().collect()]
    merged = rows
    if current is not None:
        merged = current.where(lake.in_partitions(feed.partitions, touched)).unionByName(rows)
    lake.overwrite_partitions(merge_latest(merged, feed.keys), work_path, feed.partitions)
    return touched


def record_loads(
    spark: SparkSession, loads: dict[str, DataFrame], ledger_path: str
) -> int:
    """Append the campaigns these loads carried to the ledger, once per batch."""
    current = lake.read_table_or_none(spark, ledger_path, LEDGER_SCHEMA)
    new = ledger_ops.record_campaigns(loads, current).persist()
    try:
        n = new.count()
        if n:
            lake.append(new, ledger_path)
        return n
    finally:
        new.unpersist()


def append_new_batches(
    spark: SparkSession, rows: DataFrame, history_path: str,
    partitions: tuple[str, ...] = (),
) -> None:
    """Append raw rows unchanged, each batch stamp once.

    Stamps already in the history are skipped (an anti join on the stamp), so
    a rerun after a stop does not double them.
    """
    current = lake.read_table_or_none(spark, history_path, text_schema(rows.columns))
    new = rows
    if current is not None:
        seen = current.select(*BATCH_COLUMNS).distinct()
        new = rows.join(seen, list(BATCH_COLUMNS), "left_anti")
    lake.append(new.select(*rows.columns), history_path, partitions)


def ingest_system(
    spark: SparkSession,
    loads: dict[str, DataFrame],
    feeds: dict[str, Feed],
    work_dir: str,
    ledger_path: str | None = None,
    gate: bool = False,
) -> dict[str, list[tuple]]:
    """Merge one load of every feed of a source system into its work table.

    ``loads`` maps feed name -> the load's landing rows. Feeds with an empty
    load (or a load the gate skips) are left alone. Returns, per touched feed,
    the partitions its load rewrote: the scope of the warehouse refresh. With
    ``ledger_path``, the campaigns of the loads are also appended to the ledger
    once per batch.
    """
    merged = side_by_side(
        spark, lambda name: merge_into_work(spark, loads[name], feeds[name], f"{work_dir}/{name}", gate=gate), loads
    )
    touched = {name: partitions for name, partitions in zip(loads, merged) if partitions}
    if ledger_path is not None:
        campaign_loads = {n: r for n, r in loads.items() if feeds[n].campaign_column and n in touched}
        if campaign_loads:
            record_loads(spark, campaign_loads, ledger_path)
    return touched
