"""Seller-level warehouse builders: per-campaign flags, the status fact, the seller dimension.

Each flag table is aggregated to one row per (country, campaign, seller) before
it is joined to the status fact, so joins never multiply status rows. All
aggregations are hash aggregations with map-side combine, which keeps a hot
seller (or the NULL seller) from landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.functions import parse

# Entry channels that count as a web order in the invoice flags.
WEB_CHANNELS = ("WEB", "WMX", "APP", "APM", "APW")
# Entry channels that count for the first web order of a seller.
FIRST_WEB_ORDER_CHANNELS = ("WEB", "WMK")
# Product classes flagged per seller and campaign: class code -> flag column.
CLASS_FLAGS = (
    ("11", "flagpasopedidofragancias"),
    ("12", "flagpasopedidomaquillaje"),
    ("13", "flagpasopedidocuidadopersonal"),
    ("14", "flagpasopedidotratamientofacial"),
    ("15", "flagpasopedidotratamientocorporal"),
)
# Brands whose presence in an order marks it as multi-brand.
MULTI_BRANDS = ("01", "02", "03", "06")
# Digital levers, as carried by sale lines.
LEVERS = ("FDC", "ODD", "OF", "OPT", "SR")
# Corporate statuses dropped from the status fact.
DROPPED_CORPORATE_STATUSES = ("Retiradas", "Registradas")
SELLER_KEY = ("pt_country", "aniocampana", "codebelista")


def invoice_flags(current_invoices: DataFrame) -> DataFrame:
    """Cancelled flag, alphabetically last entry channel and web flag per seller-campaign."""
    return (
        current_invoices.groupBy(*SELLER_KEY)
        .agg(
            F.max("flagordenanulado").alias("_cancel"),
            F.max("canalingreso").alias("canalingreso"),
        )
        .select(
            *SELLER_KEY,
            parse.to_int("_cancel").alias("flagpedidoanulado"),
            "canalingreso",
            F.when(F.col("canalingreso").isin(*WEB_CHANNELS), 1)
            .otherwise(0)
            .cast("int")
            .alias("flagpasopedidoweb"),
        )
    )


def category_lines(current_lines: DataFrame) -> DataFrame:
    """Lines whose items set category flags: normal documents ('N') with sold plus
    short units above zero and no reference campaign."""
    units = parse.to_units("realuuvendidas") + parse.to_units("realuufaltantes")
    return current_lines.where(
        (F.col("codtipodocumento") == "N")
        & F.coalesce(units > 0, F.lit(False))
        & F.col("aniocampanaref").isNull()
    ).select(*SELLER_KEY, "codproducto")


def category_flags(current_lines: DataFrame, current_items: DataFrame) -> DataFrame:
    """Per seller-campaign: which product classes were ordered, and multi-brand.

    Items join on their trimmed code.
    """
    lines = category_lines(current_lines)
    items = current_items.select(
        F.trim("codsap").alias("_item"),
        F.trim("codclase").alias("_class"),
        F.trim("codmarca").alias("_brand"),
    )
    joined = lines.join(items, lines["codproducto"] == items["_item"], "left")
    flags = [
        F.max(F.when(F.col("_class") == code, 1).otherwise(0)).cast("int").alias(name)
        for code, name in CLASS_FLAGS
    ]
    multi = F.max(F.when(F.col("_brand").isin(*MULTI_BRANDS), 1).otherwise(0)).cast("int")
    return joined.groupBy(*SELLER_KEY).agg(*flags, multi.alias("flagmultimarca"))


def lever_flags(current_results: DataFrame) -> DataFrame:
    """Per seller-campaign: which digital levers the seller bought through and was shown, and whether any sold."""
    lever = F.trim("codpalanca")
    flag = lambda met, name: F.max(F.when(met, 1).otherwise(0)).cast("int").alias(name)
    return current_results.groupBy(*SELLER_KEY).agg(
        *[flag(lever == name, f"flagcompra{name.lower()}") for name in LEVERS],
        *[flag(F.col(f"expuesta{name.lower()}") == "1", f"flagexpuesta{name.lower()}") for name in LEVERS],
        flag(lever.isin(*LEVERS), "flagcompraalguna"),
    )


def lever_purchases(current_lines: DataFrame) -> DataFrame:
    """Per seller-campaign: bought-through flag for each digital lever, and any, from the lever of each sale line."""
    lever = F.upper(F.trim("codigopalanca"))
    flags = [
        F.max(F.when(lever == name, 1).otherwise(0)).cast("int").alias(f"flagcompra{name.lower()}")
        for name in LEVERS
    ]
    anyflag = F.max(F.when(lever.isin(*LEVERS), 1).otherwise(0)).cast("int")
    return current_lines.groupBy(*SELLER_KEY).agg(*flags, anyflag.alias("flagcompraalguna"))


def status_crosswalk(current_status_codes: DataFrame) -> DataFrame:
    """One local and corporate status per source status, each the minimum as text."""
    cols = ("codstatus", "desstatus", "codstatuscorp", "desstatuscorp")
    return (
        current_status_codes.where(F.col("codstatus_sicc").isNotNull())
        .groupBy("pt_country", "codstatus_sicc")
        .agg(*[F.min(c).alias(c) for c in cols])
    )


def email_validation(current_logins: DataFrame) -> DataFrame:
    """Per seller: validated e-mail flag and the first campaign it was seen validated.

    The chosen login has the greatest validation flag (as text, NULLs last),
    then the smallest campaign; only a flag of exactly '1' counts. One hash
    aggregation instead of a ranking window.
    """
    agg = current_logins.groupBy("pt_country", "codebelista").agg(
        F.max("correovalidado").alias("_best"),
        F.min(F.when(F.col("correovalidado") == "1", F.col("aniocampana"))).alias("_first"),
    )
    validated = F.coalesce(F.col("_best") == "1", F.lit(False))
    return agg.select(
        "pt_country",
        "codebelista",
        F.when(validated, 1).otherwise(0).cast("int").alias("flagcorreovalidado"),
        F.when(validated, F.col("_first")).alias("aniocampanacorreovalidado"),
    )


def first_web_order(
    current_sellers: DataFrame,
    current_invoices: DataFrame,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Each seller's first campaign with a WEB or WMK invoice.

    Sellers already in ``previous`` (the stored dimension) keep their stored
    value, even NULL; new sellers without such an invoice get NULL.
    """
    firsts = (
        current_invoices.where(F.col("canalingreso").isin(*FIRST_WEB_ORDER_CHANNELS))
        .groupBy("pt_country", "codebelista")
        .agg(F.min("aniocampana").alias("_first"))
    )
    sellers = current_sellers.select("pt_country", "codebelista").join(
        firsts, ["pt_country", "codebelista"], "left"
    )
    if previous is None:
        return sellers.select(
            "pt_country", "codebelista", F.col("_first").alias("aniocampanaprimerpedidoweb")
        )
    stored = previous.select(
        "pt_country", "codebelista",
        F.col("aniocampanaprimerpedidoweb").alias("_stored"),
        F.lit(True).alias("_known"),
    )
    return sellers.join(stored, ["pt_country", "codebelista"], "left").select(
        "pt_country",
        "codebelista",
        F.when(F.col("_known"), F.col("_stored"))
        .otherwise(F.col("_first"))
        .alias("aniocampanaprimerpedidoweb"),
    )


DIM_SELLER_TEXT = (
    "aniocampanaingreso", "aniocampanaprimerpedido", "desnombre", "desapepaterno",
    "desapematerno", "tipodocidentidad", "docidentidad", "desdireccion", "desestadocivil",
    "correoelectronico", "telefonomovil",
)


def dim_seller(
    current_sellers: DataFrame,
    current_invoices: DataFrame,
    current_logins: DataFrame,
    as_of: dt.datetime,
    previous: DataFrame | None = None,
) -> DataFrame:
    """The seller dimension: master data, age, mobile flag, first web order, e-mail validation.

    ``as_of`` is the clock, passed in so reruns are reproducible.
    """
    web = first_web_order(current_sellers, current_invoices, previous)
    mail = email_validation(current_logins)
    birth = parse.to_day("fechanacimiento")
    now = F.lit(as_of).cast("timestamp_ntz")
    age = (F.datediff(now.cast("date"), birth.cast("date")) / 365).cast("int")
    base = current_sellers.select(
        "pt_country",
        F.col("pt_country").alias("codpais"),
        "codebelista",
        *DIM_SELLER_TEXT,
        birth.alias("fechanacimiento"),
        parse.to_day("fecharegistro").alias("fecharegistro"),
        age.alias("edad"),
        F.when(F.coalesce(F.col("telefonomovil"), F.lit("")) != "", 1)
        .otherwise(0)
        .cast("int")
        .alias("flagcelular"),
    )
    key = ["pt_country", "codebelista"]
    out = base.join(web, key, "left").join(mail, key, "left")
    return out.select(
        "pt_country", "codpais", "codebelista", "aniocampanaingreso", "aniocampanaprimerpedido",
        "aniocampanaprimerpedidoweb", "desnombre", "desapepaterno", "desapematerno",
        "tipodocidentidad", "docidentidad", "desdireccion", "desestadocivil",
        "correoelectronico", "telefonomovil", "fechanacimiento", "fecharegistro", "edad",
        "flagcelular", "flagcorreovalidado", "aniocampanacorreovalidado",
    )


def login_counts(current_logins: DataFrame) -> DataFrame:
    """Portal logins per seller-campaign (blank sellers dropped)."""
    known = F.trim(F.coalesce(F.col("codebelista"), F.lit(""))) != ""
    return (
        current_logins.where(known)
        .groupBy(*SELLER_KEY)
        .agg(F.count(F.lit(1)).cast("int").alias("nrologins"))
    )


def fact_seller_status(
    current_status: DataFrame,
    current_status_codes: DataFrame,
    current_invoices: DataFrame,
    current_lines: DataFrame,
    current_items: DataFrame,
    current_logins: DataFrame,
) -> DataFrame:
    """The seller-by-campaign status fact.

    Status rows take their corporate status from the status table (unmapped
    statuses stay, retired and registered sellers drop), then the invoice,
    category, lever and login flags of the same seller and campaign. Flags of
    sellers without invoices or lines stay NULL; logins default to 0.
    """
    # Status snapshots carry the local status code, the key of the status table.
    cross = current_status_codes.select(
        "pt_country", "codstatus", "codstatuscorp", "desstatuscorp"
    )
    status = current_status.join(cross, ["pt_country", "codstatus"], "left").where(
        ~F.coalesce(F.col("desstatuscorp").isin(*DROPPED_CORPORATE_STATUSES), F.lit(False))
    )
    corp = parse.to_int("codstatuscorp")
    key = list(SELLER_KEY)
    out = (
        status.join(invoice_flags(current_invoices), key, "left")
        .join(category_flags(current_lines, current_items), key, "left")
        .join(lever_purchases(current_lines), key, "left")
        .join(login_counts(current_logins), key, "left")
    )
    return out.select(
        "pt_country",
        F.col("pt_country").alias("codpais"),
        "aniocampana",
        "codcanalventa",
        "codebelista",
        "codterritorio",
        "codstatus",
        "codstatuscorp",
        "desstatuscorp",
        F.when(corp.between(1, 3), 1).otherwise(0).cast("int").alias("flagactiva"),
        parse.to_int("flagpasopedido").alias("flagpasopedido"),
        parse.to_int("realnroordenes").alias("realnroordenes"),
        parse.to_int("flagdigital").alias("flagdigital"),
        "constancia",
        parse.to_int("codcomportamientorolling").alias("codcomportamientorolling"),
        "descomportamientorolling",
        "frecuenciacompra",
        "flagpedidoanulado",
        "canalingreso",
        "flagpasopedidoweb",
        *[name for _, name in CLASS_FLAGS],
        "flagmultimarca",
        *[f"flagcompra{name.lower()}" for name in LEVERS],
        "flagcompraalguna",
        F.coalesce(F.col("nrologins"), F.lit(0)).cast("int").alias("nrologins"),
    )
