"""The typed sales fact and the reports read from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.conform import CATALOG_FIELDS, SALE_LINE_FIELDS, conform
from campaignlake.functions.parse import MONEY

SUM_MONEY = "decimal(25,5)"

FACT_SALES_COLUMNS = (
    "pt_country", "codpais", "aniocampana", "aniocampanaref", "codcanalventa",
    "codebelista", "codterritorio", "codtipodocumento", "nrofactura", "fechaproceso",
    "codsap", "codtipooferta", "codventa", "codpalancapersonalizacion", "canalingreso",
    "descuento", "oportunidadahorromn", "realuuvendidas", "realuuanuladas",
    "realuudevueltas", "realuufaltantes", "realvtamnneto", "realvtamnfactura",
    "realvtamnfaltneto", "realanulmnneto", "realdevmnneto", "realvtamncatalogo",
    "realanulmncatalogo", "realdevmncatalogo", "realvtamnfaltcatalogo",
)


def resolved_ref_campaign(campaign: Column, ref: Column) -> Column:
    """The campaign a line refers to: its own when the reference is NULL or blank."""
    return F.when(F.coalesce(F.trim(ref), F.lit("")) == "", campaign).otherwise(ref)


def typed_sale_lines(current_lines: DataFrame) -> DataFrame:
    """Current sale lines on their declared schema, plus the resolved reference."""
    return conform(current_lines, SALE_LINE_FIELDS).withColumn(
        "aniocampanaref", resolved_ref_campaign(F.col("aniocampana"), F.col("aniocampanaref"))
    )


def _valued(units: str, price: Column) -> Column:
    return (F.col(units).cast("decimal(10,0)") * price).try_cast(MONEY)


def fact_sales(current_lines: DataFrame, current_catalog: DataFrame) -> DataFrame:
    """Every current line with units valued at its catalogue offer price.

    The catalogue row is found by country, offer type, item, sale code and the
    line's resolved reference campaign, so late corrections are valued at the
    price of the campaign they refer to. The catalogue side is one row per
    offer and campaign, far smaller than the lines: adaptive execution
    broadcasts it at run time when it fits, and otherwise both sides shuffle on
    the join key (with skew splitting for a hot item such as the brochure).
    """
    lines = typed_sale_lines(current_lines)
    catalog = conform(current_catalog, CATALOG_FIELDS).select(
        F.col("pt_country").alias("c_country"),
        F.col("aniocampana").alias("c_campaign"),
        F.col("codtipooferta").alias("c_offer_type"),
        F.col("codsap").alias("c_item"),
        F.col("codventa").alias("c_sale_code"),
        F.col("preciooferta").alias("c_price"),
    )
    cond = (
        (F.col("pt_country") == F.col("c_country"))
        & (F.col("aniocampanaref") == F.col("c_campaign"))
        & (F.col("codtipooferta") == F.col("c_offer_type"))
        & (F.col("codproducto") == F.col("c_item"))
        & (F.col("codventa") == F.col("c_sale_code"))
    )
    joined = lines.join(catalog, cond, "left")
    price = F.col("c_price")
    return joined.select(
        "pt_country",
        F.col("pt_country").alias("codpais"),
        "aniocampana",
        "aniocampanaref",
        "codcanalventa",
        "codebelista",
        "codterritorio",
        "codtipodocumento",
        F.col("nrodocumento").alias("nrofactura"),
        "fechaproceso",
        F.col("codproducto").alias("codsap"),
        "codtipooferta",
        "codventa",
        F.col("codigopalanca").alias("codpalancapersonalizacion"),
        "canalingreso",
        "descuento",
        F.col("oportunidadahorro").alias("oportunidadahorromn"),
        "realuuvendidas",
        "realuuanuladas",
        "realuudevueltas",
        "realuufaltantes",
        "realvtamnneto",
        "realvtamnfactura",
        "realvtamnfaltneto",
        "realanulmnneto",
        "realdevmnneto",
        _valued("realuuvendidas", price).alias("realvtamncatalogo"),
        _valued("realuuanuladas", price).alias("realanulmncatalogo"),
        _valued("realuudevueltas", price).alias("realdevmncatalogo"),
        _valued("realuufaltantes", price).alias("realvtamnfaltcatalogo"),
    )


def campaign_sales_summary(fact: DataFrame) -> DataFrame:
    """Lines, sellers, units, net and catalogue-valued sales per country and campaign."""
    return fact.groupBy("pt_country", "aniocampana").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("codebelista").alias("sellers"),
        F.sum(F.col("realuuvendidas").cast("long")).alias("units_sold"),
        F.sum("realvtamnneto").cast(SUM_MONEY).alias("net_sales"),
        F.sum("realvtamncatalogo").cast(SUM_MONEY).alias("catalog_sales"),
    )


def approx_distinct_buyers(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying sellers per country and campaign.

    Memory per group is fixed by the relative error, whatever the group size;
    sketches merge map-side, so a hot campaign costs no more than others.
    """
    return (
        fact.where((F.col("realvtamnneto") > 0) & F.col("codebelista").isNotNull())
        .groupBy("pt_country", "aniocampana")
        .agg(
            F.approx_count_distinct("codebelista", relative_error)
            .cast("double")
            .alias("buyers_approx")
        )
    )


def approx_invoice_quantiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of invoice value per country (Greenwald-Khanna).

    Rank error is at most n / ``accuracy``; results are values from the data.
    """
    valued = invoices.where(F.col("realvtamnfactura").isNotNull())
    q = F.percentile_approx("realvtamnfactura", [0.5, 0.9], accuracy)
    return (
        valued.groupBy("pt_country")
        .agg(F.count(F.lit(1)).alias("invoices"), q.alias("_q"))
        .select(
            "pt_country",
            "invoices",
            F.col("_q")[0].cast(MONEY).alias("median_invoice"),
            F.col("_q")[1].cast(MONEY).alias("p90_invoice"),
        )
    )
