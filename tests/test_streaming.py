"""Streams: any arrival order, micro-batch split or restart gives the batch result."""

import os
import random
import tempfile

from campaignlake.jobs import stream_jobs
from campaignlake.plans.current import current
from campaignlake.jobs.reference_sql import reference_sql
from campaignlake.plans.ingest import text_schema
from campaignlake.sources import feeds as fd
from campaignlake.streaming.login_counts import start_login_counts
from campaignlake.streaming.merge_stream import start_merge_stream
from table_compare import assert_same, data_dir, duck_for, rows_of


def _arrivals(spark, base, feed, pieces, seed):
    """Split the feed into files that arrive in a shuffled order, some replayed."""
    rows = fd.read_landing(spark, base, feed).toPandas()
    order = list(range(len(rows)))
    random.Random(seed).shuffle(order)
    chunks = [rows.iloc[order[i::pieces]] for i in range(pieces)]
    chunks.append(chunks[0])  # a replayed delivery
    folder = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    return rows, chunks, folder


def _deliver(spark, chunk, folder, i, columns):
    spark.createDataFrame(chunk, text_schema(columns)).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_merge_stream_restart_equals_batch(spark):
    base = data_dir("sf0.001")
    rows, chunks, folder = _arrivals(spark, base, fd.SALE_LINES, 5, seed=3)
    columns = list(rows.columns)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = f"{folder}/*"
    schema = text_schema(columns)
    for i, chunk in enumerate(chunks[:3]):
        _deliver(spark, chunk, folder, i, columns)
    start_merge_stream(spark, source, schema, fd.SALE_LINES, f"{root}/work", f"{root}/ck",
                       max_files_per_trigger=1).awaitTermination()
    # Stop, more files arrive, restart from the same checkpoint.
    for i, chunk in enumerate(chunks[3:], start=3):
        _deliver(spark, chunk, folder, i, columns)
    start_merge_stream(spark, source, schema, fd.SALE_LINES, f"{root}/work", f"{root}/ck",
                       max_files_per_trigger=2).awaitTermination()
    got = spark.read.schema(schema).parquet(f"{root}/work").select(*columns).toPandas()
    want = current(spark, base, fd.SALE_LINES).toPandas()
    assert rows_of(got, columns) == rows_of(want, columns)


def test_login_counts_any_order(spark):
    base = data_dir("odd")
    rows, chunks, folder = _arrivals(spark, base, fd.PORTAL_LOGINS, 4, seed=11)
    columns = list(rows.columns)
    for i, chunk in enumerate(reversed(chunks)):
        _deliver(spark, chunk, folder, i, columns)
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    start_login_counts(spark, f"{folder}/*", text_schema(columns), f"{root}/obs", f"{root}/counts",
                       f"{root}/ck", max_files_per_trigger=1).awaitTermination()
    got = spark.read.schema(stream_jobs.LOGIN_COUNT_SCHEMA).parquet(f"{root}/counts").select(
        "pt_country", "aniocampana", "codebelista", "logins", "distinct_ips", "first_login", "last_login"
    )
    assert_same(got, duck_for(base), reference_sql("stream_login_counts"))


def test_stream_jobs_match_batch(spark):
    base = data_dir("sf0.001")
    got = stream_jobs.stream_merge_sale_lines(spark, base)
    assert_same(got, duck_for(base), reference_sql("latest_sale_lines"))
    assert_same(stream_jobs.stream_login_counts(spark, base), duck_for(base),
                reference_sql("stream_login_counts"))
    assert os.path.isdir(data_dir("sf0.001"))
