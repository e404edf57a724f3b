"""Builders over feeds the sample tables do not carry, on small made-up rows."""

import datetime as dt

from campaignlake.operators import planning

AS_OF = dt.datetime(2024, 1, 15)


def test_declared_projections(spark):
    # Made-up commission tiers and web-origin rows, shaped like their landing feeds.
    tiers = spark.createDataFrame(
        [("pe", "P1", "N1", "%", "01", "0.00", "999.99", "5.5"), ("pe", "P1", "N1", "%", "x", "N/A", "", "7")],
        "pt_country string, codprograma string, codnivel string, tipovalor string, codrango string, "
        "montoini string, montofin string, porcomision string",
    )
    rows = planning.dim_commission_tiers(tiers).collect()
    assert rows[0]["codrango"] == 1 and str(rows[0]["montofin"]) == "999.99000"
    assert rows[1]["codrango"] is None and rows[1]["montoini"] is None
    origins = spark.createDataFrame(
        [("pe", "12", "Portal", "3", "Home", "4", "App", "5", "Top", "0", None, "1")],
        "pt_country string, codorigenpedidoweb string, desorigenpedidoweb string, codarea string, desarea string, "
        "codtecnologia string, destecnologia string, codespacio string, desespacio string, codpopup string, "
        "despopup string, flagpersonalizacion string",
    )
    r = planning.dim_web_origin(origins).first()
    assert (r["codzona"], r["deszona"], r["codmedio"], r["desseccion"]) == (3, "Home", 4, "Top")


def test_close_controls(spark):
    # Made-up plan and actual exchange-rate rows for two campaigns.
    control = spark.createDataFrame([("pe", "1"), ("pe", "2")], "pt_country string, codcontrol string")
    plan = spark.createDataFrame([("pe", "202316", "3.50"), ("pe", "202317", "3.60")], "pt_country string, aniocampana string, realtc string")
    actual = spark.createDataFrame([("pe", "202315", "3.70"), ("pe", "202316", "3.80")], "pt_country string, aniocampana string, realtc string")
    got = {r["control"]: (r["aniocampana"], float(r["realtcpromedio"])) for r in
           planning.plan_close_control(control, plan, actual, AS_OF).collect()}
    assert got == {"1": ("202317", 3.6), "2": ("202317", 3.8)}
    assert planning.plan_close_control(control, plan, actual.limit(0), AS_OF).count() == 0
    closures = spark.createDataFrame([("pe", "202317", "20231201")], "pt_country string, aniocampana string, fechacierre string")
    r = planning.sales_close_control(closures, AS_OF).first()
    assert r["fecha"].isoformat() == "2023-12-01T00:00:00" and r["fecha_proceso"] == AS_OF
