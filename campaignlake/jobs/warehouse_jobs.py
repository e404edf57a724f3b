"""Warehouse jobs: typed tables built from the current work rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.plans.current import SALES_AMOUNTS, current, current_fact_sales
from campaignlake.operators import dimensions as dims
from campaignlake.operators import sales
from campaignlake.operators import seller_facts as sf
from campaignlake.plans import ingest
from campaignlake.plans import warehouse as wh
from campaignlake.sources import feeds as fd
from campaignlake.sources import lake

# The clock of the standard warehouse build (ages are computed against it).
AS_OF = dt.datetime(2024, 1, 15)

# What the seller flags read besides each feed's key.
UNITS = ("realuuvendidas", "realuufaltantes")
CLASSES = ("codclase", "codmarca")
CHANNELS = ("codebelista", "canalingreso", "flagordenanulado")


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_fact_sales(spark, base_dir)


def campaign_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.campaign_sales_summary(current_fact_sales(spark, base_dir, SALES_AMOUNTS))


def approx_distinct_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales.approx_distinct_buyers(current_fact_sales(spark, base_dir, SALES_AMOUNTS))


def approx_invoice_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    invoices = dims.dim_invoice(current(spark, base_dir, fd.INVOICES, ["realvtamnfactura"]))
    return sales.approx_invoice_quantiles(invoices)


def invoice_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return sf.invoice_flags(current(spark, base_dir, fd.INVOICES, CHANNELS))


def category_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return sf.category_flags(
        current(spark, base_dir, fd.SALE_LINES, UNITS), current(spark, base_dir, fd.PRODUCTS, CLASSES)
    )


def status_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    return sf.status_crosswalk(current(spark, base_dir, fd.STATUS_CODES))


def email_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return sf.email_validation(current(spark, base_dir, fd.PORTAL_LOGINS, ["correovalidado"]))


def first_web_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return sf.first_web_order(
        current(spark, base_dir, fd.SELLERS), current(spark, base_dir, fd.INVOICES, CHANNELS)
    )


def dim_seller(spark: SparkSession, base_dir: str) -> DataFrame:
    return sf.dim_seller(
        current(spark, base_dir, fd.SELLERS),
        current(spark, base_dir, fd.INVOICES, CHANNELS),
        current(spark, base_dir, fd.PORTAL_LOGINS, ["correovalidado"]),
        AS_OF,
    )


def fact_seller_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return sf.fact_seller_status(
        current(spark, base_dir, fd.SELLER_STATUS),
        current(spark, base_dir, fd.STATUS_CODES),
        current(spark, base_dir, fd.INVOICES, CHANNELS),
        current(spark, base_dir, fd.SALE_LINES, (*UNITS, "codigopalanca")),
        current(spark, base_dir, fd.PRODUCTS, CLASSES),
        current(spark, base_dir, fd.PORTAL_LOGINS, ["correovalidado"]),
    )


def dim_geography(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_geography(current(spark, base_dir, fd.TERRITORIES))


def dim_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_catalog(current(spark, base_dir, fd.CATALOG))


def dim_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_invoice(current(spark, base_dir, fd.INVOICES))


def fact_portal_login(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.fact_portal_login(current(spark, base_dir, fd.PORTAL_LOGINS))


def dim_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_status(current(spark, base_dir, fd.STATUS_CODES))


def dim_product(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_product(current(spark, base_dir, fd.PRODUCTS))


def dim_offer_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return dims.dim_offer_type(current(spark, base_dir, fd.OFFER_TYPES))


def refresh_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the feeds in two rounds (batches before and from 2023-07-01), build the
    warehouse after the first and refresh it incrementally after the second;
    return the sales fact as the refresh left it."""
    root = lake.scratch_dir(spark, "warehouse-refresh")
    stamp = (
        F.col("pt_year").try_cast("int") * 10000
        + F.col("pt_month").try_cast("int") * 100
        + F.col("pt_day").try_cast("int")
    )
    old = stamp < F.lit(20230701)
    landing = {f.name: fd.read_landing(spark, base_dir, f) for f in fd.FEEDS.values()}

    def load(cond) -> dict[str, list[tuple]]:
        loads = {name: rows.where(cond) for name, rows in landing.items()}
        return ingest.ingest_system(spark, loads, fd.FEEDS, f"{root}/work", f"{root}/ledger")

    def work() -> dict[str, DataFrame]:
        out = {}
        for name in fd.FEEDS:
            schema = ingest.text_schema(landing[name].columns)
            table = lake.read_table_or_none(spark, f"{root}/work/{name}", schema)
            out[name] = (table if table is not None else spark.createDataFrame([], schema)).select(
                *landing[name].columns
            )
        return out

    load(old)
    wh.refresh(spark, work(), f"{root}/warehouse", AS_OF)
    touched = load(~old)
    wh.refresh(spark, work(), f"{root}/warehouse", AS_OF, touched)
    schema = current_fact_sales(spark, base_dir).schema
    return lake.read_table_or_none(spark, f"{root}/warehouse/fact_sales", schema).select(*schema.names)
