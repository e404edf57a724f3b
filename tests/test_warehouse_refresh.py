"""Incremental warehouse refreshes equal full builds and rewrite only what a load reaches."""

import datetime as dt
import glob
import threading

from pyspark.sql import functions as F

from campaignlake.jobs import warehouse_jobs
from campaignlake.plans import ingest, warehouse
from campaignlake.sources import feeds as fd
from campaignlake.sources import lake
from table_compare import data_dir, rows_of

AS_OF = dt.datetime(2024, 1, 1)


def test_incremental_refresh_equals_full_build(spark):
    base = data_dir("sf0.001")
    got = warehouse_jobs.refresh_warehouse(spark, base).toPandas()
    want = warehouse_jobs.fact_sales(spark, base).toPandas()
    cols = list(want.columns)
    assert rows_of(got, cols) == rows_of(want, cols)


def feed_rows(spark, feed, columns, *rows):
    """Small current rows of a feed; columns not named are NULL."""
    names = fd.read_landing(spark, data_dir("sf0.001"), feed).columns
    return spark.createDataFrame(
        [tuple(dict(zip(columns.split(), row)).get(c) for c in names) for row in rows], ingest.text_schema(names)
    )


def small_work(spark):
    """Two countries with two campaigns each; item 1 is sold in one of the four, item 2 in another."""
    work = {f.name: feed_rows(spark, f, "") for f in fd.FEEDS.values()}
    places = [("PE", "202301"), ("PE", "202302"), ("CO", "202301"), ("CO", "202302")]
    work["status_feed"] = feed_rows(
        spark, fd.SELLER_STATUS, "pt_country aniocampana codebelista codstatus",
        *[(*place, "s", "9" if place == ("CO", "202302") else "1") for place in places],
    )
    work["sale_line_feed"] = feed_rows(
        spark, fd.SALE_LINES,
        "pt_country aniocampana aniocampanaref codebelista codproducto codtipooferta codventa codtipodocumento"
        " realuuvendidas realuufaltantes",
        ("PE", "202301", None, "s", "1", "t", "v", "N", "2", "0"),
        ("CO", "202301", None, "s", "2", "t", "v", "N", "1", "0"),
        ("PE", "202302", "202301", "s", "1", "t", "v", "N", "3", "0"),
    )
    work["catalog_feed"] = feed_rows(
        spark, fd.CATALOG, "pt_country aniocampana codproducto codtipooferta codventa preciooferta",
        ("PE", "202301", "1", "t", "v", "10"), ("CO", "202301", "2", "t", "v", "10"),
    )
    work["product_feed"] = feed_rows(spark, fd.PRODUCTS, "codsap codclase codmarca", (" 1", "11", "01"), ("2", "12", None))
    work["status_code_feed"] = feed_rows(
        spark, fd.STATUS_CODES, "pt_country codstatus codstatuscorp desstatuscorp",
        ("PE", "1", "1", "Activas"), ("CO", "1", "1", "Activas"), ("CO", "9", "2", "Activas"),
    )
    return work


def stored(spark, root, name):
    build = next(t for t in warehouse.warehouse_tables(AS_OF) if t.name == name).build
    schema = build(small_work(spark)).schema
    return lake.read_table_or_none(spark, f"{root}/{name}", schema).select(*schema.names), build


def assert_stored_equals_full_build(spark, root, work, *names):
    for name in names:
        table, build = stored(spark, root, name)
        got, want = table.toPandas(), build(work).toPandas()
        assert rows_of(got, list(want.columns)) == rows_of(want, list(want.columns))


def test_corrections_rebuild_only_the_partitions_they_reach(spark):
    root, work = lake.scratch_dir(spark, "test-corrections"), small_work(spark)
    warehouse.refresh(spark, work, root, AS_OF)
    files = lambda: set(glob.glob(f"{root.removeprefix('file:')}/fact_seller_status/*/*/*.parquet"))
    before = files()

    # An item changes its class: the campaign that sold it.
    items = feed_rows(spark, fd.PRODUCTS, "codsap codclase codmarca", (" 1", "13", "01"), ("2", "12", None))
    work["product_feed"] = items
    written = warehouse.refresh(spark, work, root, AS_OF, {"product_feed": [()]})
    assert written == {"fact_seller_status": [("PE", "202301")], "dim_product": None}
    assert {f.split("/")[-3] + "/" + f.split("/")[-2] for f in before - files()} == {"pt_country=PE/aniocampana=202301"}
    assert_stored_equals_full_build(spark, root, work, "fact_seller_status")
    # Delivered again without a change, it reaches no campaign.
    assert warehouse.refresh(spark, work, root, AS_OF, {"product_feed": [()]}) == {"dim_product": None}

    # A status now drops its sellers: their partition becomes empty.
    retired = F.when(F.col("codstatus") == "9", "Retiradas").otherwise(F.col("desstatuscorp"))
    work["status_code_feed"] = work["status_code_feed"].withColumn("desstatuscorp", retired)
    written = warehouse.refresh(spark, work, root, AS_OF, {"status_code_feed": [("CO",)]})
    assert written == {"fact_seller_status": [("CO", "202302")], "dim_status": [("CO",)]}
    assert stored(spark, root, "fact_seller_status")[0].count() == 3
    assert_stored_equals_full_build(spark, root, work, "fact_seller_status")

    # A price changes: its campaign, and the later one with a line that refers to it.
    price = F.when(F.col("pt_country") == "PE", "12").otherwise(F.col("preciooferta"))
    work["catalog_feed"] = work["catalog_feed"].withColumn("preciooferta", price)
    written = warehouse.refresh(spark, work, root, AS_OF, {"catalog_feed": [("PE", "202301"), ("CO", "202301")]})
    assert sorted(written["fact_sales"]) == [("PE", "202301"), ("PE", "202302")]
    assert_stored_equals_full_build(spark, root, work, "fact_sales")


def test_blank_and_missing_partition_values_are_one_partition(spark):
    rows = spark.createDataFrame([("a", None), ("b", ""), ("c", "x")], "k string, p string")
    path = lake.scratch_dir(spark, "test-blank")
    lake.overwrite_partitions(rows, path, ["p"])
    table = spark.read.schema("k string, p string").parquet(path)
    assert {r.k for r in table.where(lake.in_partitions(["p"], [("",)])).collect()} == {"a", "b"}
    lake.refill_partitions(rows.limit(0), path, ["p"], [("",)])
    assert [r.k for r in spark.read.schema("k string, p string").parquet(path).collect()] == ["c"]


def test_feeds_of_a_load_are_merged_side_by_side(spark, monkeypatch):
    met = threading.Barrier(2, timeout=20)

    def merge(spark, rows, feed, path, gate=False):
        met.wait()
        return [(feed.name,)] if rows else []

    monkeypatch.setattr(ingest, "merge_into_work", merge)
    assert ingest.ingest_system(spark, {"seller_feed": 1, "invoice_feed": 0}, fd.FEEDS, "") == {"seller_feed": [("seller_feed",)]}
