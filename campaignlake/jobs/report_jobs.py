"""Campaign reports over current sales lines and the feeds of ``mixed_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignlake.plans.current import SALES_AMOUNTS, current
from campaignlake.jobs.planning_jobs import PER_CAMPAIGN, current_mixed, fact_sales_forecast, fact_web_order_line, lever_results
from campaignlake.operators import integrity, reports
from campaignlake.operators.sales import typed_sale_lines
from campaignlake.operators.versioning import merge_latest
from campaignlake.sources import feeds as fd
from campaignlake.sources import lake

#: Joining campaigns whose sellers the retention report follows, and where it ends.
RETENTION_CAMPAIGNS = ("202201", "202317")


def _typed_lines(spark: SparkSession, base_dir: str, *used: str) -> DataFrame:
    return typed_sale_lines(current(spark, base_dir, fd.SALE_LINES, (*SALES_AMOUNTS, *used)))


def lever_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many sellers saw and used each digital lever in each campaign, and what it sold."""
    return reports.lever_performance(lever_results(spark, base_dir), _typed_lines(spark, base_dir, "codigopalanca"))


def web_order_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of what sellers ordered on the web portal was invoiced to them."""
    return reports.web_order_fulfilment(fact_web_order_line(spark, base_dir), _typed_lines(spark, base_dir))


def campaign_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales less replacement cost per campaign and offer type."""
    costs = current_mixed(spark, base_dir, "item_cost_feed", (*PER_CAMPAIGN, "codproducto"), "costoreposicionmn")
    plan = current_mixed(spark, base_dir, "order_plan_feed", PER_CAMPAIGN, "realtc")
    return reports.campaign_margin(_typed_lines(spark, base_dir), costs, plan)


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast units and net sales beside what was sold, per campaign, item and offer type."""
    return reports.forecast_accuracy(fact_sales_forecast(spark, base_dir), _typed_lines(spark, base_dir))


def seller_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the sellers who joined in a campaign still order in each later one."""
    sellers = current(spark, base_dir, fd.SELLERS, ("aniocampanaingreso",))
    status = current(spark, base_dir, fd.SELLER_STATUS, ("flagpasopedido",))
    return reports.seller_retention(sellers, status, *RETENTION_CAMPAIGNS)


def sales_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines without their seller, item, offer type, catalogue entry, territory or invoice, per campaign.

    The lines themselves go to a quarantine table in the session's checkpoint folder, with the
    checks that they fail; the report counts them there.
    """
    masters = {
        "seller": fd.SELLERS, "item": fd.PRODUCTS, "offer_type": fd.OFFER_TYPES,
        "catalog": fd.CATALOG, "territory": fd.TERRITORIES, "invoice": fd.INVOICES,
    }
    # The checks compare key columns only, which merging leaves as they are: landing rows serve as
    # masters, and only the orphans among the lines need merging.
    orphans = merge_latest(
        integrity.orphan_lines(
            fd.read_landing(spark, base_dir, fd.SALE_LINES),
            {name: fd.read_landing(spark, base_dir, feed) for name, feed in masters.items()},
        ),
        fd.SALE_LINES.keys,
    )
    quarantine = lake.scratch_dir(spark, "sales-quarantine")
    lake.append(orphans, quarantine)
    return integrity.orphan_counts(
        current(spark, base_dir, fd.SALE_LINES, ()), spark.read.schema(orphans.schema).parquet(quarantine)
    )
