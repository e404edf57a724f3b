"""Purchase-history features per (seller, offer, product).

Inputs are the qualifying sales of a run (``cohorts.qualifying_sales``) and the
run's paid offer products, a run-sized table that is broadcast. Every feature
first aggregates lines to (seller, product[, campaign]) and only then meets the
offers, so a product in several offers is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.calendar import campaign_diff, campaign_ordinal, shift_label

SUM_MONEY = "decimal(25,5)"


def _offers(offers: DataFrame, kind: str | None = None) -> DataFrame:
    rows = offers if kind is None else offers.where(F.col("tipotactica") == kind)
    return F.broadcast(rows)


def rfm_features(sales: DataFrame, offers: DataFrame, last_closed: str) -> DataFrame:
    """Frequency, recency, total and average net sales per single-offer product."""
    per_product = sales.groupBy("codebelista", "cuc").agg(
        F.countDistinct("aniocampana").cast("int").alias("frequency"),
        F.max("aniocampana").alias("_latest"),
        F.sum("realvtamnneto").cast(SUM_MONEY).alias("total"),
    )
    singles = _offers(offers, "Individual").select("codtactica", "cuc").distinct()
    return per_product.join(singles, "cuc").select(
        "codebelista",
        "codtactica",
        "cuc",
        "frequency",
        campaign_diff(F.lit(last_closed), F.col("_latest")).alias("recency"),
        "total",
        (F.col("total").cast("double") / F.col("frequency")).alias("average"),
    )


def period_sales(sales: DataFrame, offers: DataFrame, last_closed: str) -> DataFrame:
    """Net sales in last6 [P-5, P], prev6 [P-11, P-6] and yoy6 [P-23, P-18], one pass."""
    p = last_closed

    def window_sum(first: int, last: int):
        inside = F.col("aniocampana").between(shift_label(p, first), shift_label(p, last))
        return F.coalesce(
            F.sum(F.when(inside, F.col("realvtamnneto"))), F.lit(0)
        ).cast(SUM_MONEY)

    per_product = sales.groupBy("codebelista", "cuc").agg(
        window_sum(-5, 0).alias("net_last6"),
        window_sum(-11, -6).alias("net_prev6"),
        window_sum(-23, -18).alias("net_yoy6"),
    )
    paid = _offers(offers).select("codtactica", "cuc").distinct()
    return per_product.join(paid, "cuc").select(
        "codebelista", "codtactica", "cuc", "net_last6", "net_prev6", "net_yoy6"
    )


def ordering_campaigns(
    current_status: DataFrame, country: str, last_closed: str, history: int = 24
) -> DataFrame:
    """(codebelista, aniocampana) where the seller placed an order, last ``history``."""
    p = last_closed
    return current_status.where(
        (F.col("pt_country") == country)
        & F.col("aniocampana").between(shift_label(p, -(history - 1)), p)
        & (F.col("flagpasopedido") == "1")
    ).select("codebelista", "aniocampana").distinct()


def exposed_campaigns(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """(cuc, aniocampana) where some cohort line of the product matched the catalogue."""
    cat = catalog.select(
        "aniocampana",
        F.col("codsap").alias("codsap"),
        "codtipooferta",
        "codventa",
    ).distinct()
    return (
        sales.join(cat, ["aniocampana", "codsap", "codtipooferta", "codventa"], "left_semi")
        .select("cuc", "aniocampana")
        .distinct()
    )


def trigger_rate(
    sales: DataFrame,
    offers: DataFrame,
    catalog: DataFrame,
    ordering: DataFrame,
) -> DataFrame:
    """Bought campaigns in the offer's units / ordering campaigns with the product exposed.

    ``catalog`` is the country's typed current catalogue, ``ordering`` the
    seller's ordering campaigns. 0 when either count is 0.
    """
    singles = _offers(offers, "Individual").select("codtactica", "cuc", "unidades").distinct()
    rows = sales.join(singles, "cuc")
    bought = (
        rows.where(F.col("realuuvendidas") >= F.col("unidades"))
        .groupBy("codebelista", "codtactica", "cuc", "aniocampana", "codsap")
        .agg(F.sum("realvtamnneto").alias("_net"))
        .where(F.col("_net") > 0)
        .groupBy("codebelista", "codtactica", "cuc")
        .agg(F.countDistinct("aniocampana").alias("_bought"))
    )
    buyers = rows.select("codebelista", "codtactica", "cuc").distinct()
    exposed = exposed_campaigns(sales, catalog)
    chances = (
        buyers.join(ordering, "codebelista")
        .join(exposed, ["cuc", "aniocampana"], "left_semi")
        .groupBy("codebelista", "codtactica", "cuc")
        .agg(F.count(F.lit(1)).alias("_chances"))
    )
    out = buyers.join(bought, ["codebelista", "codtactica", "cuc"], "left").join(
        chances, ["codebelista", "codtactica", "cuc"], "left"
    )
    b = F.coalesce(F.col("_bought"), F.lit(0))
    c = F.coalesce(F.col("_chances"), F.lit(0))
    return out.select(
        "codebelista",
        "codtactica",
        "cuc",
        F.when((b == 0) | (c == 0), F.lit(0.0)).otherwise(b / c).alias("trigger_rate"),
    )


def repurchase_cycle(sales: DataFrame, offers: DataFrame) -> DataFrame:
    """Average campaigns between repeat purchases, for products bought more than once.

    Single offers count distinct (campaign, order) pairs; bundles count lines.
    """
    per_product = sales.groupBy("codebelista", "cuc").agg(
        F.countDistinct(F.struct("aniocampana", "nrodocumento")).alias("_orders"),
        F.count(F.lit(1)).alias("_lines"),
        F.max(campaign_ordinal("aniocampana")).alias("_last"),
        F.min(campaign_ordinal("aniocampana")).alias("_first"),
    )
    paid = _offers(offers).select("codtactica", "cuc", "tipotactica").distinct()
    n = F.when(F.col("tipotactica") == "Bundle", F.col("_lines")).otherwise(F.col("_orders"))
    return (
        per_product.join(paid, "cuc")
        .withColumn("purchases", n.cast("int"))
        .where(F.col("purchases") > 1)
        .select(
            "codebelista",
            "codtactica",
            "cuc",
            "purchases",
            ((F.col("_last") - F.col("_first")) / (F.col("purchases") - 1)).alias("cycle"),
        )
    )


def bundle_products(offers: DataFrame) -> DataFrame:
    """(codtactica, cuc, size): each bundle's distinct paid products and their count."""
    rows = offers.where(F.col("tipotactica") == "Bundle").select("codtactica", "cuc").distinct()
    sizes = rows.groupBy("codtactica").agg(F.count(F.lit(1)).alias("size"))
    return rows.join(sizes, "codtactica")


def complete_campaigns(sales: DataFrame, bundles: DataFrame) -> DataFrame:
    """(codebelista, codtactica, aniocampana, total): campaigns in which the seller
    bought every product of the bundle (relational division), with the campaign's
    net over those products."""
    per_campaign = sales.groupBy("codebelista", "cuc", "aniocampana").agg(
        F.sum("realvtamnneto").alias("_net")
    )
    return (
        per_campaign.join(F.broadcast(bundles), "cuc")
        .groupBy("codebelista", "codtactica", "aniocampana", "size")
        .agg(F.count(F.lit(1)).alias("_have"), F.sum("_net").alias("total"))
        .where(F.col("_have") == F.col("size"))
        .select("codebelista", "codtactica", "aniocampana", "total")
    )


def bundle_rfm(sales: DataFrame, offers: DataFrame, last_closed: str) -> DataFrame:
    """Per (seller, bundle) over complete campaigns: total, frequency, recency and
    the smallest campaign total in last6 (0 when none)."""
    p = last_closed
    complete = complete_campaigns(sales, bundle_products(offers))
    in_last6 = F.col("aniocampana").between(shift_label(p, -5), p)
    return complete.groupBy("codebelista", "codtactica").agg(
        F.sum("total").cast(SUM_MONEY).alias("total"),
        F.count(F.lit(1)).cast("int").alias("frequency"),
        campaign_diff(F.lit(p), F.max("aniocampana")).alias("recency"),
        F.coalesce(F.min(F.when(in_last6, F.col("total"))), F.lit(0))
        .cast(SUM_MONEY)
        .alias("min_campaign_last6"),
    )


def bundle_trigger_rate(
    sales: DataFrame, offers: DataFrame, catalog: DataFrame, ordering: DataFrame
) -> DataFrame:
    """Campaigns with every product bought in the required units / ordering
    campaigns with every product of the bundle in the catalogue."""
    units = offers.where(F.col("tipotactica") == "Bundle").groupBy("codtactica", "cuc").agg(
        F.max("unidades").alias("unidades")
    )
    bundles = bundle_products(offers).join(units, ["codtactica", "cuc"])
    per_campaign = sales.groupBy("codebelista", "cuc", "aniocampana").agg(
        F.max("realuuvendidas").alias("_units")
    )
    bought = (
        per_campaign.join(F.broadcast(bundles), "cuc")
        .where(F.col("_units") >= F.col("unidades"))
        .groupBy("codebelista", "codtactica", "aniocampana", "size")
        .agg(F.count(F.lit(1)).alias("_have"))
        .where(F.col("_have") == F.col("size"))
        .groupBy("codebelista", "codtactica")
        .agg(F.count(F.lit(1)).alias("_bought"))
    )
    offered = (
        exposed_campaigns(sales, catalog)
        .join(F.broadcast(bundles.select("codtactica", "cuc", "size")), "cuc")
        .groupBy("codtactica", "aniocampana", "size")
        .agg(F.count(F.lit(1)).alias("_have"))
        .where(F.col("_have") == F.col("size"))
        .select("codtactica", "aniocampana")
    )
    buyers = sales.join(F.broadcast(bundles.select("codtactica", "cuc")), "cuc").select(
        "codebelista", "codtactica"
    ).distinct()
    chances = (
        buyers.join(ordering, "codebelista")
        .join(F.broadcast(offered), ["codtactica", "aniocampana"], "left_semi")
        .groupBy("codebelista", "codtactica")
        .agg(F.count(F.lit(1)).alias("_chances"))
    )
    out = buyers.join(bought, ["codebelista", "codtactica"], "left").join(
        chances, ["codebelista", "codtactica"], "left"
    )
    b = F.coalesce(F.col("_bought"), F.lit(0))
    c = F.coalesce(F.col("_chances"), F.lit(0))
    return out.select(
        "codebelista",
        "codtactica",
        F.when((b == 0) | (c == 0), F.lit(0.0)).otherwise(b / c).alias("trigger_rate"),
    )
