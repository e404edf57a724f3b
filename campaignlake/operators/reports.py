"""Campaign reports that put sales beside what was planned, ordered, shown and spent.

Both sides of each comparison are aggregated to the report's own key before they
meet, so lines never multiply, and the joined tables are as small as the report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.functions import parse
from campaignlake.functions.calendar import campaign_ordinal, label_ordinal
from campaignlake.operators.sales import SUM_MONEY
from campaignlake.operators.seller_facts import LEVERS

CAMPAIGN = ["pt_country", "aniocampana"]


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def lever_performance(current_results: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Per campaign and lever: sellers who saw it, who bought through it, who did both, and its net sales.

    ``current_results`` has one row per seller, campaign and lever bought through, with an
    exposure column for each lever. A lever that nobody used still gets its row.
    """
    used = F.array(*[
        F.struct(
            F.lit(lever).alias("lever"),
            F.coalesce(F.col(f"expuesta{lever.lower()}") == "1", F.lit(False)).alias("seen"),
            F.coalesce(F.col("codpalanca") == lever, F.lit(False)).alias("bought"),
        )
        for lever in LEVERS
    ])
    sellers = (
        current_results.select(*CAMPAIGN, "codebelista", F.explode(used).alias("u"))
        .groupBy(*CAMPAIGN, "u.lever", "codebelista")
        .agg(F.max("u.seen").alias("seen"), F.max("u.bought").alias("bought"))
    )
    known = F.col("codebelista").isNotNull()
    counted = sellers.groupBy(*CAMPAIGN, "lever").agg(
        F.count_if(known & F.col("seen")).alias("exposed"),
        F.count_if(known & F.col("bought")).alias("buyers"),
        F.count_if(known & F.col("seen") & F.col("bought")).alias("exposed_buyers"),
    )
    sold = typed_lines.where(F.col("codigopalanca").isin(*LEVERS)).groupBy(*CAMPAIGN, F.col("codigopalanca").alias("lever")).agg(
        F.sum("realvtamnneto").alias("net_sales")
    )
    return counted.join(sold, [*CAMPAIGN, "lever"], "left").select(
        *CAMPAIGN, "lever", "exposed", "buyers", "exposed_buyers",
        F.try_divide("exposed_buyers", "exposed").alias("conversion"),
        _zero("net_sales").cast(SUM_MONEY).alias("net_sales"),
    )


def web_order_fulfilment(web_lines: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Per campaign: items that sellers ordered on the web portal, and how much of them was invoiced.

    An item is a sale code of one seller in one campaign. Only sales of the campaign itself
    fill an order, and no more units than were ordered.
    """
    item = [*CAMPAIGN, "codebelista", F.trim("codventa").alias("codventa")]
    ordered = web_lines.groupBy(*item).agg(F.sum(_zero("cantidad")).alias("ordered"))
    own = typed_lines.where(F.col("aniocampanaref") == F.col("aniocampana"))
    invoiced = own.groupBy(*item).agg(F.sum(_zero("realuuvendidas")).alias("invoiced"))
    filled = F.sum(F.when(F.col("invoiced").isNotNull(), F.least("ordered", "invoiced")))
    return (
        ordered.join(invoiced, [*CAMPAIGN, "codebelista", "codventa"], "left")
        .groupBy(*CAMPAIGN)
        .agg(
            F.count(F.lit(1)).alias("web_items"),
            F.count("invoiced").alias("invoiced_items"),
            F.sum("ordered").alias("ordered_units"),
            F.coalesce(filled, F.lit(0)).alias("filled_units"),
        )
        .withColumn("fill_rate", F.try_divide("filled_units", "ordered_units"))
    )


def campaign_margin(typed_lines: DataFrame, current_costs: DataFrame, current_plan: DataFrame) -> DataFrame:
    """Per campaign and offer type: net sales less replacement cost, in local currency and dollars.

    Only lines with units, net sales and a unit cost take part in the sums; all are counted.
    """
    costs = current_costs.select(*CAMPAIGN, "codproducto", parse.to_decimal("costoreposicionmn").alias("unit_cost"))
    rates = current_plan.select(*CAMPAIGN, parse.to_decimal("realtc").alias("rate"))
    costed = F.col("realuuvendidas").isNotNull() & F.col("realvtamnneto").isNotNull() & F.col("unit_cost").isNotNull()
    cost = F.col("realuuvendidas").cast("decimal(10,0)") * F.col("unit_cost")
    total = lambda value: F.coalesce(F.sum(F.when(costed, value)), F.lit(0)).cast(SUM_MONEY)
    margins = (
        typed_lines.join(costs, [*CAMPAIGN, "codproducto"], "left")
        .groupBy(*CAMPAIGN, "codtipooferta")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(costed).alias("costed_lines"),
            total(F.col("realvtamnneto")).alias("net_sales"),
            total(cost).alias("cost"),
        )
        .withColumn("margin", (F.col("net_sales") - F.col("cost")).cast(SUM_MONEY))
    )
    in_dollars = F.try_divide(F.col("margin").cast("double"), F.col("rate").cast("double"))
    return margins.join(rates, CAMPAIGN, "left").withColumn("margin_usd", in_dollars).drop("rate")


def forecast_accuracy(forecast: DataFrame, typed_lines: DataFrame) -> DataFrame:
    """Per campaign, item and offer type: forecast units and net sales beside what was sold.

    Campaigns without a forecast are left out; within the others, an item on one side only
    has zeros on the other. Missing keys match each other, which a grouping gives and a join doesn't.
    """
    key = [*CAMPAIGN, "codsap", "codtipooferta"]
    planned = forecast.select(
        *CAMPAIGN, F.trim("codsap").alias("codsap"), "codtipooferta",
        _zero("estuuvendidas").alias("forecast_units"), F.lit(0).alias("actual_units"),
        _zero("estvtamnneto").alias("forecast_net"), F.lit(0).cast("decimal(15,5)").alias("actual_net"),
    )
    campaigns = forecast.select(*[F.col(c).alias(f"_{c}") for c in CAMPAIGN]).distinct()
    forecasted = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CAMPAIGN])
    sold = typed_lines.join(campaigns, forecasted, "left_semi").select(
        *CAMPAIGN, F.trim("codproducto").alias("codsap"), "codtipooferta",
        F.lit(0).alias("forecast_units"), _zero("realuuvendidas").alias("actual_units"),
        F.lit(0).cast("decimal(18,3)").alias("forecast_net"), _zero("realvtamnneto").alias("actual_net"),
    )
    return (
        planned.unionByName(sold)
        .groupBy(*key)
        .agg(
            F.sum("forecast_units").alias("forecast_units"),
            F.sum("actual_units").alias("actual_units"),
            F.sum("forecast_net").cast("decimal(28,3)").alias("forecast_net"),
            F.sum("actual_net").cast(SUM_MONEY).alias("actual_net"),
        )
        .select(*key, "forecast_units", "actual_units", (F.col("actual_units") - F.col("forecast_units")).alias("unit_error"), "forecast_net", "actual_net")
    )


def seller_retention(current_sellers: DataFrame, current_status: DataFrame, first: str, last: str) -> DataFrame:
    """Of the sellers who joined in a campaign, how many order in it and in each later one, up to ``last``.

    A cohort is the sellers of a country with the same joining campaign, from ``first`` to
    ``last``. It keeps its size: sellers who retire stay in it, and those who pause count again
    when they return. Campaigns in which nobody ordered have a row too.
    """
    cohort = ["pt_country", "aniocampanaingreso"]
    joined = campaign_ordinal("aniocampanaingreso")
    sellers = current_sellers.where(
        F.col("codebelista").isNotNull() & joined.between(label_ordinal(first), label_ordinal(last))
    ).select(*cohort, "codebelista", joined.alias("_joined"))
    sizes = sellers.groupBy(*cohort, "_joined").agg(F.count(F.lit(1)).alias("sellers"))
    followed = sizes.select(
        *cohort, "sellers", F.explode(F.sequence(F.lit(0), label_ordinal(last) - F.col("_joined"))).alias("campaigns_since")
    )
    orders = current_status.where(F.col("flagpasopedido") == "1").select(
        "pt_country", "codebelista", campaign_ordinal("aniocampana").alias("_ordered")
    )
    ordering = (
        sellers.join(orders, ["pt_country", "codebelista"])
        .groupBy(*cohort, (F.col("_ordered") - F.col("_joined")).alias("campaigns_since"))
        .agg(F.count(F.lit(1)).alias("ordering"))
    )
    return followed.join(ordering, [*cohort, "campaigns_since"], "left").select(
        *cohort, "campaigns_since", "sellers",
        _zero("ordering").alias("ordering"),
        (_zero("ordering") / F.col("sellers")).alias("retention"),
    )
