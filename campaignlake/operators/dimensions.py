"""Projection-only warehouse tables: typed copies of current feed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.calendar import (
    campaign_diff,
    campaign_ordinal,
    campaign_shift,
    is_campaign_label,
)
from campaignlake.operators import conform as c


def dim_geography(current_territories: DataFrame) -> DataFrame:
    """Territory -> region, zone and a section code unique across zones."""
    section = F.concat(F.trim("codzona"), F.trim("codseccion"))
    return c.conform(
        current_territories.withColumn("codseccion", section), c.GEOGRAPHY_FIELDS
    )


def dim_catalog(current_catalog: DataFrame) -> DataFrame:
    """Typed campaign catalogue: sale code, vehicle, offer and list price."""
    return c.conform(current_catalog, c.CATALOG_FIELDS)


def dim_invoice(current_invoices: DataFrame) -> DataFrame:
    return c.conform(current_invoices, c.INVOICE_FIELDS)


def fact_portal_login(current_logins: DataFrame) -> DataFrame:
    """One typed row per login of a known seller (NULL or blank sellers drop)."""
    known = F.coalesce(F.col("codebelista"), F.lit("")).rlike(r"\S")
    return c.conform(current_logins.where(known), c.PORTAL_LOGIN_FIELDS)


def dim_status(current_status_codes: DataFrame) -> DataFrame:
    return c.conform(current_status_codes, c.STATUS_CODE_FIELDS)


def dim_product(current_items: DataFrame) -> DataFrame:
    """The global item dimension; batch columns drop, attributes stay as stored."""
    return c.conform(current_items, c.PRODUCT_FIELDS)


def dim_offer_type(current_offer_types: DataFrame) -> DataFrame:
    return c.conform(current_offer_types, c.OFFER_TYPE_FIELDS)


def campaign_calendar(labels: DataFrame, last_closed: str, periods: int = 18) -> DataFrame:
    """Valid campaign labels on the calendar: ordinal, neighbours, shifts, distance to P."""
    valid = labels.select("aniocampana").where(is_campaign_label("aniocampana", periods)).distinct()
    return valid.select(
        "aniocampana",
        campaign_ordinal("aniocampana", periods).alias("ordinal"),
        campaign_shift("aniocampana", -1, periods).alias("prev_campaign"),
        campaign_shift("aniocampana", 1, periods).alias("next_campaign"),
        campaign_shift("aniocampana", -36, periods).alias("minus_36"),
        campaign_diff(F.lit(last_closed), F.col("aniocampana"), periods).alias("diff_to_p"),
    )


def write_once(rows: DataFrame, path: str) -> None:
    """Write a seed table only when nothing is at ``path`` yet."""
    rows.coalesce(1).write.mode("ignore").parquet(path)
