"""Approximate aggregates stay within their promised error of the exact answer."""

import math

from campaignlake.jobs import warehouse_jobs
from campaignlake.jobs.reference_sql import reference_sql
from table_compare import data_dir, duck_for


def test_distinct_buyers_within_ten_percent(spark):
    base = data_dir("sf0.01")
    got = {(r[0], r[1]): r[2] for r in warehouse_jobs.approx_distinct_buyers(spark, base).collect()}
    exact = duck_for(base).execute(
        "SELECT pt_country, aniocampana, count(DISTINCT codebelista) FROM ("
        + reference_sql("fact_sales")
        + ") WHERE realvtamnneto > 0 AND codebelista IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(exact)
    for country, campaign, n in exact:
        assert abs(got[(country, campaign)] - n) <= 0.1 * n


def test_invoice_quantiles_rank_error(spark):
    base = data_dir("sf0.01")
    got = {r["pt_country"]: r for r in warehouse_jobs.approx_invoice_quantiles(spark, base).collect()}
    con = duck_for(base)
    values = con.execute(
        "SELECT pt_country, realvtamnfactura FROM (" + reference_sql("dim_invoice")
        + ") WHERE realvtamnfactura IS NOT NULL ORDER BY 1, 2"
    ).fetchall()
    by_country = {}
    for country, v in values:
        by_country.setdefault(country, []).append(v)
    assert set(by_country) == set(got)
    for country, vs in by_country.items():
        n = len(vs)
        assert got[country]["invoices"] == n
        for q, col in ((0.5, "median_invoice"), (0.9, "p90_invoice")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == got[country][col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
