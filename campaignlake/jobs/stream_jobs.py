"""Streaming jobs: run the landing streams over what has arrived, then return the result."""

from __future__ import annotations

import glob as _glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from campaignlake.plans.ingest import text_schema
from campaignlake.sources import feeds as fd
from campaignlake.sources import lake
from campaignlake.streaming.login_counts import start_login_counts
from campaignlake.streaming.merge_stream import start_merge_stream

LOGIN_COUNT_SCHEMA = StructType(
    [
        StructField("logins", LongType()),
        StructField("distinct_ips", LongType()),
        StructField("first_login", TimestampNTZType()),
        StructField("last_login", TimestampNTZType()),
        StructField("pt_country", StringType()),
        StructField("aniocampana", StringType()),
        StructField("codebelista", StringType()),
    ]
)


def landing_source(base_dir: str, feed: fd.Feed) -> str:
    """A file-source pattern for one landing table (a glob, so a single file works)."""
    path = fd.table_path(base_dir, feed.name)
    return _glob.escape(path[:-1]) + "[" + path[-1] + "]"


def stream_merge_sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the sales-line landing stream into a work table; return the table."""
    columns = fd.read_landing(spark, base_dir, fd.SALE_LINES).columns
    schema = text_schema(columns)
    root = lake.scratch_dir(spark, "stream-sale-lines")
    query = start_merge_stream(
        spark, landing_source(base_dir, fd.SALE_LINES), schema, fd.SALE_LINES,
        f"{root}/work", f"{root}/checkpoint",
    )
    query.awaitTermination()
    table = lake.read_table_or_none(spark, f"{root}/work", schema)
    return spark.createDataFrame([], schema) if table is None else table.select(*columns)


def stream_login_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold the login landing stream into per seller-campaign login counts."""
    columns = fd.read_landing(spark, base_dir, fd.PORTAL_LOGINS).columns
    root = lake.scratch_dir(spark, "stream-login-counts")
    query = start_login_counts(
        spark, landing_source(base_dir, fd.PORTAL_LOGINS), text_schema(columns),
        f"{root}/observations", f"{root}/counts", f"{root}/checkpoint",
    )
    query.awaitTermination()
    table = lake.read_table_or_none(spark, f"{root}/counts", LOGIN_COUNT_SCHEMA)
    if table is None:
        table = spark.createDataFrame([], LOGIN_COUNT_SCHEMA)
    return table.select(
        "pt_country", "aniocampana", "codebelista", "logins", "distinct_ips",
        "first_login", "last_login",
    )
