"""Warehouse jobs over the feeds that land together in ``mixed_feed``, each row naming its feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.jobs.warehouse_jobs import AS_OF
from campaignlake.operators import planning, seller_facts
from campaignlake.operators.dimensions import write_once
from campaignlake.operators.versioning import gated_rows, merge_latest
from campaignlake.sources import lake
from campaignlake.sources.feeds import BATCH_COLUMNS, VERSION_COLUMNS

PER_CAMPAIGN = ("pt_country", "aniocampana")


def current_mixed(spark: SparkSession, base_dir: str, feed: str, keys: tuple[str, ...], columns: str) -> DataFrame:
    """The current rows of one feed of ``mixed_feed``, with its keys and the named columns only."""
    rows = spark.read.parquet(f"{base_dir}/mixed_feed.parquet").where(F.col("feed") == feed)
    return merge_latest(rows.select(*VERSION_COLUMNS, *keys, *columns.split()), keys)


def lever_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lever results: which lever a seller bought through in a campaign, and which were shown."""
    columns = "expuestaopt expuestaodd expuestaof expuestasr expuestafdc"
    return current_mixed(spark, base_dir, "lever_result_feed", (*PER_CAMPAIGN, "codebelista", "codpalanca"), columns)


def lever_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The digital levers that each seller bought through and was shown, per campaign."""
    return seller_facts.lever_flags(lever_results(spark, base_dir))


def dim_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries with their names, placeholders and a zero campaign count."""
    return planning.dim_country(current_mixed(spark, base_dir, "country_feed", ("codpais",), "despais"))


def dim_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour segments of each country with their labels."""
    columns = "codpais desnivelcomportamiento descomportamiento desabrcomportamiento flagperiodo"
    return planning.dim_segment(current_mixed(spark, base_dir, "segment_feed", ("pt_country", "codcomportamiento"), columns))


def seed_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fixed category and brand tables once (a second write is ignored); return both as stored."""
    root = lake.scratch_dir(spark, "seed")
    rows = current_mixed(spark, base_dir, "dimension_seed", ("dimension", "code"), "label")
    stored = []
    for dimension, code, label in (("category", "codcategoria", "descategoria"), ("brand", "codmarca", "desmarca")):
        seed = rows.where(F.col("dimension") == dimension).select(F.col("code").alias(code), F.col("label").alias(label))
        for _ in range(2):
            write_once(seed, f"{root}/{dimension}")
        kept = spark.read.schema(seed.schema).parquet(f"{root}/{dimension}")
        stored.append(kept.select(F.lit(dimension).alias("dimension"), F.col(code).alias("code"), F.col(label).alias("label")))
    return stored[0].unionByName(stored[1])


def fact_web_order_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lines of orders entered on the web portal."""
    keys = (*PER_CAMPAIGN, "codebelista", "pedidoid", "pedidodetalleid")
    columns = "codventa cantidad importetotal flagofertaweb flagprocesado ordenpedidowd origenpedidoweb fechacreacion"
    return planning.fact_web_order_line(current_mixed(spark, base_dir, "web_order_feed", keys, columns))


def fact_final_offer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of the final offer shown to a seller when an order is closed."""
    keys = (*PER_CAMPAIGN, "codebelista", "fecha", "codventa")
    rows = current_mixed(spark, base_dir, "final_offer_feed", keys, "cantidad tipoofertafinal gap tipoevento")
    return planning.fact_final_offer(rows.withColumnRenamed("gap", "realmngap"))


def fact_sales_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly forecast of units, sales and margin per campaign, item and offer type."""
    keys = (*PER_CAMPAIGN, "aniocontable", "mes", "codproducto", "codtipooferta")
    columns = (
        "codcanalventa codversion desversion fechaversionamiento estuuvendidas estvtamnneto estvtadolneto estpup "
        "estutilidad precioofertamn precioofertadol precionormalmn precionormaldol demandaanormal"
    )
    return planning.fact_sales_forecast(current_mixed(spark, base_dir, "sales_forecast_feed", keys, columns))


def _order_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_mixed(spark, base_dir, "order_plan_feed", PER_CAMPAIGN, "estnropedidos esttc realtc tccosto promordenesxped")


def fact_campaign_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual order totals of each campaign beside planned orders and exchange rates."""
    columns = (
        "codcanalventa pedidominmn realnroclientes realnropedidos realnroordencompra realvtamnnetototal "
        "realvtamncatalogototal realnroactivastotal realtcpromedio"
    )
    actual = current_mixed(spark, base_dir, "order_total_feed", PER_CAMPAIGN, columns)
    return planning.fact_campaign_orders(actual, _order_plan(spark, base_dir))


def plan_close_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planning control codes with the latest planned campaign and the exchange rate that applies."""
    control = current_mixed(spark, base_dir, "plan_control_feed", ("pt_country", "codcontrol"), "descontrol")
    rates = current_mixed(spark, base_dir, "order_total_feed", PER_CAMPAIGN, "realtcpromedio")
    return planning.plan_close_control(control, _order_plan(spark, base_dir), rates.withColumnRenamed("realtcpromedio", "realtc"), AS_OF)


def sales_close_control(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign close dates of all countries."""
    closures = current_mixed(spark, base_dir, "campaign_close_feed", PER_CAMPAIGN, "fecha")
    return planning.sales_close_control(closures.withColumnRenamed("fecha", "fechacierre"), AS_OF)


def dim_billing_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing flag per campaign and zone.

    Batches sent while a campaign is open carry placeholder campaigns only and are skipped; a batch that mixes
    both loads whole.
    """
    keys = (*PER_CAMPAIGN, "codregion", "codzona")
    rows = spark.read.parquet(f"{base_dir}/mixed_feed.parquet").where(F.col("feed") == "billing_status_feed")
    loaded = gated_rows(rows.select(*dict.fromkeys((*BATCH_COLUMNS, *keys, "flagstatusfactsc"))))
    return planning.dim_billing_status(merge_latest(loaded, keys), AS_OF)


def dim_zone_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date and day number of each activity per campaign and zone."""
    keys = (*PER_CAMPAIGN, "codzona", "codregion", "codactividad")
    return planning.dim_zone_calendar(current_mixed(spark, base_dir, "zone_calendar_feed", keys, "desactividad fecha numdia"))


def dim_product_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of offers of which one promotes the other."""
    sides = ("apoyado", "apoyador")
    keys = (*PER_CAMPAIGN, *[f"{c}{side}" for side in sides for c in ("codproducto", "codventa", "codtipooferta")])
    rows = current_mixed(spark, base_dir, "product_support_feed", keys, " ".join(f"codcanalventa{side}" for side in sides))
    return planning.dim_product_support(rows)


def dim_commission_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount bands and commission rates per programme."""
    keys = ("pt_country", "codprograma", "codnivel", "tipovalor", "codrango")
    rows = current_mixed(spark, base_dir, "commission_tier_feed", keys, "porccomision montoini montofin")
    return planning.dim_commission_tiers(rows.withColumnRenamed("porccomision", "porcomision"))


def dim_web_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portal placements that an order line can come from."""
    columns = (
        "desorigenpedidoweb codpopup despopup flagpersonalizacion codarea desarea codmediotec desmediotec codespacio desespacio"
    )
    rows = current_mixed(spark, base_dir, "web_origin_feed", ("pt_country", "codorigenpedidoweb"), columns)
    return planning.dim_web_origin(rows.withColumnsRenamed({"codmediotec": "codtecnologia", "desmediotec": "destecnologia"}))
