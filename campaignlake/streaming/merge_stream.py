"""Continuous ingestion: merge arriving landing files into a work table.

Each micro-batch is merged with ``plans.ingest.merge_into_work``: only the
work partitions the micro-batch touches are read and rewritten. Because the
merge keeps the newest stamp per key, it is commutative and idempotent, so any
arrival order or micro-batch split gives the same table, and replaying a
micro-batch after a restart (which Structured Streaming may do between a sink
write and its commit) changes nothing. Progress lives in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from campaignlake.plans.ingest import merge_into_work
from campaignlake.sources.feeds import Feed


def landing_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landing files (a folder or a glob of Parquet files) as a stream of text rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_merge_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    feed: Feed,
    work_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging ``source`` into the work table of ``feed`` at ``work_path``.

    With ``available_now`` the query processes what has arrived and stops (a
    scheduled incremental load); otherwise it keeps running every few seconds.
    """

    def merge_batch(rows: DataFrame, _epoch: int) -> None:
        merge_into_work(rows.sparkSession, rows, feed, work_path)

    writer = (
        landing_stream(spark, source, schema, max_files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime="10 seconds")
    )
    return writer.start()
