"""Portal login counts per seller and campaign, maintained from the login stream.

Distinct counts cannot be kept by Spark's streaming aggregation, and logins
arrive late (days after the event), so a watermark would drop real rows. The
stream instead keeps a table of distinct login observations partitioned by
(country, campaign). Each micro-batch adds its rows to the partitions it
touches and recomputes the counts of just those partitions. Both steps are
idempotent set unions, so order, replays and restarts do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from campaignlake.functions.parse import to_event_time
from campaignlake.sources import lake
from campaignlake.streaming.merge_stream import landing_stream

PARTITIONS = ("pt_country", "aniocampana")
SELLER_KEY = ("pt_country", "aniocampana", "codebelista")
OBSERVATION = (*SELLER_KEY, "fechahora", "iporigen")


def login_observations(rows: DataFrame) -> DataFrame:
    """Distinct (seller-campaign, event time text, address) of known sellers."""
    known = F.coalesce(F.col("codebelista"), F.lit("")).rlike(r"\S")
    return rows.where(known).select(*OBSERVATION).distinct()


def count_logins(observations: DataFrame) -> DataFrame:
    """Logins, distinct addresses and first/last parsed login per seller-campaign."""
    stamp = to_event_time("fechahora")
    return observations.groupBy(*SELLER_KEY).agg(
        F.countDistinct(F.struct("fechahora")).alias("logins"),
        F.countDistinct("iporigen").alias("distinct_ips"),
        F.min(stamp).alias("first_login"),
        F.max(stamp).alias("last_login"),
    )


def _partition_filter(df: DataFrame, touched: list[tuple]) -> DataFrame:
    cond = None
    for values in touched:
        term = None
        for c, v in zip(PARTITIONS, values):
            t = F.col(c).isNull() if v is None else F.col(c) == F.lit(v)
            term = t if term is None else term & t
        cond = term if cond is None else cond | term
    return df.where(cond)


def update_counts(
    spark: SparkSession, rows: DataFrame, observations_path: str, counts_path: str
) -> None:
    """Fold one micro-batch of login rows into the observation and count tables."""
    new = login_observations(rows).persist()
    try:
        touched = [tuple(r) for r in new.select(*PARTITIONS).distinct().collect()]
        if not touched:
            return
        old = lake.read_table_or_none(spark, observations_path, new.schema)
        merged = new
        if old is not None:
            merged = _partition_filter(old.select(*OBSERVATION), touched).unionByName(new).distinct()
        merged = merged.checkpoint(eager=True)
        lake.overwrite_partitions(merged, observations_path, PARTITIONS)
        lake.overwrite_partitions(count_logins(merged), counts_path, PARTITIONS)
    finally:
        new.unpersist()


def start_login_counts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    observations_path: str,
    counts_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    def fold(rows: DataFrame, _epoch: int) -> None:
        update_counts(rows.sparkSession, rows, observations_path, counts_path)

    writer = (
        landing_stream(spark, source, schema, max_files_per_trigger)
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = (
        writer.trigger(availableNow=True)
        if available_now
        else writer.trigger(processingTime="10 seconds")
    )
    return writer.start()
