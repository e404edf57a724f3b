"""Jobs over the feeds that land together, compared with DuckDB on key facts."""

import duckdb
import pytest
from table_compare import data_dir

from campaignlake.jobs import planning_jobs as jobs

# A batch is skipped only if it carries nothing but placeholder campaigns.
REAL_BATCHES = (
    "(pt_country, pt_year, pt_month, pt_day, pt_secs) in (select (pt_country, pt_year, pt_month, pt_day, pt_secs) "
    "from mixed where feed = 'billing_status_feed' and upper(trim(aniocampana)) <> 'XXXXXX')"
)
KEYS = {
    "web_order_feed": (jobs.fact_web_order_line, "pt_country, aniocampana, codebelista, pedidoid, pedidodetalleid", "true"),
    "sales_forecast_feed": (jobs.fact_sales_forecast, "pt_country, aniocampana, aniocontable, mes, codproducto, codtipooferta", "true"),
    "order_total_feed": (jobs.fact_campaign_orders, "pt_country, aniocampana", "true"),
    "campaign_close_feed": (jobs.sales_close_control, "pt_country, aniocampana", "true"),
    "plan_control_feed": (jobs.plan_close_control, "pt_country, codcontrol", "true"),
    "billing_status_feed": (jobs.dim_billing_status, "pt_country, aniocampana, codregion, codzona", REAL_BATCHES),
    "zone_calendar_feed": (jobs.dim_zone_calendar, "pt_country, aniocampana, codzona, codregion, codactividad", "true"),
    "commission_tier_feed": (jobs.dim_commission_tiers, "pt_country, codprograma, codnivel, tipovalor, codrango", "true"),
    "web_origin_feed": (jobs.dim_web_origin, "pt_country, codorigenpedidoweb", "true"),
    "final_offer_feed": (jobs.fact_final_offer, "pt_country, aniocampana, codebelista, fecha, codventa", "codebelista <> '' and codventa <> ''"),
    "product_support_feed": (
        jobs.dim_product_support,
        "pt_country, aniocampana, codproductoapoyado, codventaapoyado, codtipoofertaapoyado, codproductoapoyador, codventaapoyador, codtipoofertaapoyador",
        "true",
    ),
}


@pytest.mark.parametrize("feed", KEYS)
def test_one_current_row_for_each_key(spark, feed):
    job, keys, kept = KEYS[feed]
    path = f"{data_dir('sf0.001')}/mixed_feed.parquet"
    want = duckdb.sql(f"with mixed as (from '{path}') select count(*) from (select distinct {keys} from mixed where feed = '{feed}' and {kept})").fetchall()[0][0]
    assert job(spark, data_dir("sf0.001")).count() == want > 0


def test_web_order_lines_keep_long_ids_and_newest_values(spark):
    path = f"{data_dir('sf0.001')}/mixed_feed.parquet"
    want = duckdb.sql(
        f"""select try_cast(pedidodetalleid as bigint), try_cast(importetotal as decimal(15,5)) from '{path}' where feed = 'web_order_feed'
        qualify row_number() over (partition by pt_country, aniocampana, codebelista, pedidoid, pedidodetalleid
        order by pt_year::int desc, pt_month::int desc, pt_day::int desc, pt_secs::int desc) = 1"""
    ).fetchall()
    found = [(r.pedidodetalleid, r.importetotal) for r in jobs.fact_web_order_line(spark, data_dir("sf0.001")).collect()]
    assert sorted(map(str, found)) == sorted(map(str, want)) and all(r[0] is not None for r in found)
