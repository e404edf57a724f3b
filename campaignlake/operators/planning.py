"""Warehouse builders over the planning, commission, calendar and portal feeds.

Most are declared projections: typed copies of current feed rows. The order
fact and the two close-control tables add joins and the load clock. The feeds
they read are declared by the caller; this module names only their columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.conform import Field, conform

COUNTRY = (Field("pt_country"), Field("codpais", source="pt_country"))

PRODUCT_SUPPORT_FIELDS = (
    *COUNTRY,
    Field("aniocampana"),
    Field("codventaapoyado"), Field("codtipoofertaapoyado"),
    Field("codsapapoyado", source="codproductoapoyado"), Field("codcanalventaapoyado"),
    Field("codventaapoyador"), Field("codtipoofertaapoyador"),
    Field("codsapapoyador", source="codproductoapoyador"), Field("codcanalventaapoyador"),
)

COMMISSION_TIER_FIELDS = (
    *COUNTRY,
    Field("codprograma"), Field("codnivel"), Field("tipovalor"), Field("codrango", "int"),
    Field("montoini", "money"), Field("montofin", "money"), Field("porcomision", "money"),
)

ZONE_CALENDAR_FIELDS = (
    *COUNTRY,
    Field("aniocampana"), Field("codregion"), Field("codzona"), Field("codactividad"),
    Field("desactividad"), Field("fecha", "day"), Field("numdia", "int"),
)

FINAL_OFFER_FIELDS = (
    *COUNTRY,
    Field("aniocampana"), Field("aniocampanaweb", source="aniocampana"), Field("codebelista"),
    Field("codventa"), Field("tipoevento"), Field("tipoofertafinal"), Field("cantidad", "int"),
    Field("fechacreacion", "day", source="fecha"), Field("realmngap", "money"),
)

WEB_ORDER_LINE_FIELDS = (
    *COUNTRY,
    Field("aniocampana"), Field("aniocampanaweb", source="aniocampana"), Field("codebelista"),
    Field("pedidoid", "long"), Field("pedidodetalleid", "long"), Field("codventa"),
    Field("cantidad", "int"), Field("importetotal", "money"), Field("flagofertaweb", "int"),
    Field("flagprocesado", "int"), Field("ordenpedidowd", "int"), Field("origenpedidoweb", "int"),
    Field("fechacreacion", "day"),
)

WEB_ORIGIN_FIELDS = (
    Field("codpais", source="pt_country"),
    Field("origenpedidoweb", "int", source="codorigenpedidoweb"), Field("desorigenpedidoweb"),
    Field("codzona", "int", source="codarea"), Field("deszona", source="desarea"),
    Field("codmedio", "int", source="codtecnologia"), Field("desmedio", source="destecnologia"),
    Field("codseccion", "int", source="codespacio"), Field("desseccion", source="desespacio"),
    Field("codpopup", "int"), Field("despopup"), Field("flagpersonalizacion", "int"),
)

SEGMENT_FIELDS = (
    Field("pt_country"), Field("codpais"), Field("codcomportamiento", "int"), Field("desnivelcomportamiento"),
    Field("descomportamiento"), Field("desabrcomportamiento"), Field("flagperiodo", "int"),
)

FORECAST_MONEY = "decimal(18,3)"


def dim_product_support(current_links: DataFrame) -> DataFrame:
    """Supporting -> supported offer pairs per campaign."""
    return conform(current_links, PRODUCT_SUPPORT_FIELDS)


def dim_commission_tiers(current_tiers: DataFrame) -> DataFrame:
    """Amount bands and rates per programme (replaced by programme as a group)."""
    return conform(current_tiers, COMMISSION_TIER_FIELDS)


def dim_billing_status(current_rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Zone billing flag per campaign, region and zone, stamped with the load time."""
    return conform(
        current_rows,
        (*COUNTRY, Field("aniocampana"), Field("codregion"), Field("codzona"), Field("flagstatusfactsc", "int")),
    ).withColumn("fecha", F.lit(as_of).cast("timestamp_ntz"))


def dim_zone_calendar(current_rows: DataFrame) -> DataFrame:
    return conform(current_rows, ZONE_CALENDAR_FIELDS)


def fact_final_offer(current_rows: DataFrame) -> DataFrame:
    """Final-offer events with a non-empty seller and sale code (not trimmed)."""
    rows = current_rows.where(
        (F.coalesce(F.col("codebelista"), F.lit("")) != "") & (F.coalesce(F.col("codventa"), F.lit("")) != "")
    )
    return conform(rows, FINAL_OFFER_FIELDS)


def fact_web_order_line(current_rows: DataFrame) -> DataFrame:
    return conform(current_rows, WEB_ORDER_LINE_FIELDS)


def dim_web_origin(current_rows: DataFrame) -> DataFrame:
    """Portal placements; area, technology and space become zone, medium and section."""
    return conform(current_rows, WEB_ORIGIN_FIELDS)


def fact_sales_forecast(current_rows: DataFrame) -> DataFrame:
    """Monthly forecast of units, sales and margin per campaign, channel, item and offer type."""
    typed = current_rows.select(
        "pt_country",
        F.col("pt_country").alias("codpais"),
        "aniocampana", "codcanalventa", F.col("codproducto").alias("codsap"), "codtipooferta",
        "codversion", "desversion", "demandaanormal",
        *[
            F.when(F.trim(c).rlike(r"^[+-]?[0-9]+$"), F.trim(c).try_cast("int")).alias(c)
            for c in ("aniocontable", "mes", "estuuvendidas")
        ],
        *[
            F.when(F.trim(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), F.trim(c).try_cast(FORECAST_MONEY)).alias(c)
            for c in ("estvtamnneto", "estvtadolneto", "estutilidad", "precionormalmn",
                      "precionormaldol", "precioofertamn", "precioofertadol")
        ],
        F.when(F.trim("estpup").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
               F.trim("estpup").try_cast("decimal(18,4)")).alias("estpup"),
        F.try_to_date(F.substring("fechaversionamiento", 1, 8), "yyyyMMdd").cast("timestamp_ntz").alias("fechaversionamiento"),
    )
    return typed


def fact_campaign_orders(current_actual: DataFrame, current_plan: DataFrame) -> DataFrame:
    """Actual order totals per campaign and channel beside planned orders and rates."""
    money = "decimal(15,5)"
    actual = current_actual.select(
        "pt_country", "aniocampana", "codcanalventa",
        *[F.trim(c).try_cast("decimal(38,10)").try_cast("int").alias(c) for c in (
            "realnropedidos", "realnroactivastotal", "realnroclientes", "realnroordencompra", "pedidominmn")],
        *[F.trim(c).try_cast(money).alias(c) for c in ("realvtamnnetototal", "realvtamncatalogototal", "realtcpromedio")],
    )
    plan = current_plan.select(
        "pt_country", "aniocampana",
        F.trim("estnropedidos").try_cast("decimal(38,10)").try_cast("int").alias("estnropedidos"),
        *[F.trim(c).try_cast(money).alias(a) for c, a in (
            ("promordenesxped", "promordenesxped"), ("esttc", "esttcpromedio"), ("tccosto", "tccosto"))],
    )
    return actual.join(plan, ["pt_country", "aniocampana"], "left").withColumn(
        "codpais", F.col("pt_country")
    )


def sales_close_control(current_closures: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Campaign close dates of all countries, stamped with the load time."""
    return current_closures.select(
        F.col("pt_country").alias("codpais"),
        "aniocampana",
        F.try_to_date(F.substring("fechacierre", 1, 8), "yyyyMMdd").cast("timestamp_ntz").alias("fecha"),
        F.lit(as_of).cast("timestamp_ntz").alias("fecha_proceso"),
    )


def plan_close_control(
    current_control: DataFrame, current_plan: DataFrame, current_actual_rates: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Each control row with the latest planned campaign and its exchange rate.

    Control code '2' takes the latest rate of the order totals, others the latest
    one of the plan feed; per country, the latest is the greatest campaign (``max_by``). Empty
    when either rate feed is empty (inner joins).
    """
    latest_plan = current_plan.groupBy("pt_country").agg(
        F.max("aniocampana").alias("aniocampana"),
        F.max_by(F.trim("realtc").try_cast("decimal(15,5)"), F.col("aniocampana")).alias("_plan_rate"),
    )
    latest_actual = current_actual_rates.groupBy("pt_country").agg(
        F.max_by(F.trim("realtc").try_cast("decimal(15,5)"), F.col("aniocampana")).alias("_actual_rate")
    )
    return (
        current_control.join(latest_plan, "pt_country").join(latest_actual, "pt_country")
        .select(
            "pt_country",
            F.col("pt_country").alias("codpais"),
            F.col("codcontrol").alias("control"),
            "aniocampana",
            F.when(F.trim("codcontrol") == "2", F.col("_actual_rate")).otherwise(F.col("_plan_rate")).alias("realtcpromedio"),
            F.lit(as_of).cast("timestamp_ntz").alias("fecha_proceso"),
        )
    )


def dim_country(current_countries: DataFrame) -> DataFrame:
    """Country names, with placeholders for what no feed carries and a zero campaign count."""
    blank = [F.lit("").alias(c) for c in ("desmoneda", "desidioma", "deszonahoraria")]
    return current_countries.where(F.col("codpais").isNotNull()).select("codpais", "despais", *blank, F.lit(0).alias("nrocampanas"))


def dim_segment(current_segments: DataFrame) -> DataFrame:
    """Behaviour segment labels per country."""
    return conform(current_segments, SEGMENT_FIELDS)
