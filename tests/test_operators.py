"""Hand-computed cases for the operators' formulas and edge rules."""

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from campaignlake.functions import calendar, parse
from campaignlake.functions.stats import standardize
from campaignlake.operators import conform, seller_facts, versioning
from campaignlake.operators.offers import features, scoring
from campaignlake.sources import lake

STAMP = "pt_country string, pt_year string, pt_month string, pt_day string, pt_secs string"


def test_campaign_calendar(spark):
    df = spark.createDataFrame([("201718",), ("201801",), ("201601",), ("XXXXXX",), ("201819",)], "c string")
    got = {
        r["c"]: (r["next"], r["prev"], r["back36"], r["ord"])
        for r in df.select(
            "c",
            calendar.campaign_shift("c", 1).alias("next"),
            calendar.campaign_shift("c", -1).alias("prev"),
            calendar.campaign_shift("c", -36).alias("back36"),
            calendar.campaign_ordinal("c").alias("ord"),
        ).collect()
    }
    assert got["201718"][0] == "201801"
    assert got["201801"][1] == "201718"
    assert got["201601"][2] == "201401"
    assert got["XXXXXX"] == (None, None, None, None)
    assert got["201819"][3] is None
    diff = spark.range(1).select(calendar.campaign_diff(F.lit("201802"), F.lit("201717"))).first()[0]
    assert diff == 3
    assert calendar.shift_label("202317", -23) == "202212"


def test_tolerant_parsing(spark):
    # Made-up dirty values of the kind landing feeds carry.
    df = spark.createDataFrame(
        [("12.50", "2.0", "20230101 00:00:00", "20230101 10:11:12"),
         ("N/A", "x", "2023013", "2023-01-01T10:11:12"),
         ("12,50", "", "20231345", ""),
         ("1e3", None, None, None)],
        "m string, u string, d string, t string",
    )
    rows = df.select(
        parse.to_decimal("m").alias("m"), parse.to_units("u").alias("u"),
        parse.to_day("d").alias("d"), parse.to_event_time("t").alias("t"),
    ).collect()
    assert str(rows[0]["m"]) == "12.50000" and rows[0]["u"] == 2
    assert rows[0]["d"].isoformat() == "2023-01-01T00:00:00"
    assert rows[0]["t"].isoformat() == "2023-01-01T10:11:12"
    assert all(rows[i]["m"] is None for i in (1, 2, 3))
    assert rows[1]["d"] is None and rows[2]["d"] is None and rows[1]["t"] is None


def test_standardize_rounded(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 5.0), ("b", 5.0), ("b", 5.0)], "g string, x double")
    got = sorted((r["g"], r["x"], r["z"]) for r in standardize(df, "x", "z", by=["g"]).collect())
    assert [z for _, _, z in got] == [-1.2247, 0.0, 1.2247, 0.0, 0.0, 0.0]


def test_batch_gate(spark):
    rows = spark.createDataFrame(
        [("pe", "2023", "01", "01", "1", " xxxxxx "), ("pe", "2023", "01", "01", "2", "XXXXXX"),
         ("pe", "2023", "01", "01", "2", "201801"), ("pe", "2023", "01", "01", "3", None)],
        f"{STAMP}, aniocampana string",
    )
    gate = {r["pt_secs"]: (r["rows"], r["skipped"]) for r in versioning.batch_gate(rows).collect()}
    assert gate == {"1": (1, 1), "2": (2, 0), "3": (1, 1)}
    assert versioning.gated_rows(rows).count() == 2


def test_merge_newest_numeric_stamp(spark):
    rows = spark.createDataFrame(
        [("pe", "2023", "01", "01", "10000", "k", "new"), ("pe", "2023", "01", "01", "9500", "k", "old"),
         ("pe", "2023", "01", "01", "9500", "k", "old"), ("pe", "2023", "01", "01", "1", None, "null-key")],
        f"{STAMP}, key string, v string",
    )
    got = {r["key"]: r["v"] for r in versioning.merge_latest(rows, ["pt_country", "key"]).collect()}
    assert got == {"k": "new", None: "null-key"}


def test_invoice_flags_last_channel(spark):
    inv = spark.createDataFrame(
        [("pe", "202301", "s", "APP", "0"), ("pe", "202301", "s", "DD", "1")],
        "pt_country string, aniocampana string, codebelista string, canalingreso string, flagordenanulado string",
    )
    r = seller_facts.invoice_flags(inv).first()
    assert (r["canalingreso"], r["flagpasopedidoweb"], r["flagpedidoanulado"]) == ("DD", 0, 1)


def test_repurchase_cycle_example(spark):
    sales = spark.createDataFrame(
        [("s", "202004", "o1"), ("s", "202008", "o2"), ("s", "202016", "o3")],
        "codebelista string, aniocampana string, nrodocumento string",
    ).withColumn("cuc", F.lit("p"))
    offers = spark.createDataFrame([("t", "p", "Individual")], "codtactica string, cuc string, tipotactica string")
    assert features.repurchase_cycle(sales, offers).first()["cycle"] == 6.0


def test_penetration_lift_formula(spark):
    transitions = spark.createDataFrame(
        [(f"c{i}", "steady", "202301") for i in range(5)] + [(f"u{i}", "unsteady", "202301") for i in range(5)],
        "codebelista string, transition_class string, transition_campaign string",
    )
    lines = spark.createDataFrame(
        [("c0", "p", "202302"), ("c1", "p", "202303"), ("u0", "p", "202301"), ("u1", "p", "202305")],
        "codebelista string, cuc string, aniocampana string",
    )
    offers = spark.createDataFrame([("t", "p"), ("t2", "q")], "codtactica string, cuc string")
    got = {r["cuc"]: (r["steady_share"], r["unsteady_share"], r["lift"]) for r in scoring.penetration_lift(lines, transitions, offers).collect()}
    assert got["p"][0] == pytest.approx(0.4) and got["p"][1] == pytest.approx(0.2)
    assert got["p"][2] == pytest.approx(0.6)
    assert got["q"] == (0.0, 0.0, 0.0)


def test_conform_names_missing_columns(spark):
    df = spark.createDataFrame([("pe",)], "pt_country string")
    with pytest.raises(ValueError, match="aniocampana"):
        conform.conform(df, conform.SALE_LINE_FIELDS)


def test_overwrite_partitions_keeps_untouched_files(spark):
    path = lake.scratch_dir(spark, "test-overwrite")
    old = spark.createDataFrame([("pe", "202301", 1), ("pe", "202302", 2)], "c string, k string, v int")
    lake.append(old, path, ("c", "k"))
    local = path.replace("file:", "")
    untouched = os.path.join(local, "c=pe", "k=202302")
    before = sorted(os.listdir(untouched))
    new = spark.createDataFrame([("pe", "202301", 9)], "c string, k string, v int")
    lake.overwrite_partitions(new, path, ("c", "k"))
    lake.overwrite_partitions(new, path, ("c", "k"))
    assert sorted(os.listdir(untouched)) == before
    got = sorted((r["k"], r["v"]) for r in spark.read.schema("v int, c string, k string").parquet(path).collect())
    assert got == [("202301", 9), ("202302", 2)]


def test_standardize_many_matches_single(spark):
    from campaignlake.functions.stats import standardize_many

    df = spark.createDataFrame([(1.0, 10.0), (2.0, 10.0), (3.0, 40.0), (9.0, None)], "a double, b double")
    where = F.col("a") < 9
    many = standardize_many(df, {"a": "za", "b": "zb"}, where=where)
    single = standardize(standardize(df, "a", "za", where=where), "b", "zb", where=where)
    assert sorted(map(tuple, many.collect()), key=str) == sorted(map(tuple, single.select(*many.columns).collect()), key=str)


def test_cast_failures_counted(spark):
    # Made-up sales lines: one clean, one with junk money and units.
    rows = spark.createDataFrame(
        [("12.50", "2"), ("N/A", "x"), (None, None)], "realvtamnneto string, realuuvendidas string"
    )
    fields = (conform.Field("realvtamnneto", "money"), conform.Field("realuuvendidas", "units"))
    assert conform.count_cast_failures(rows, fields) == 1


def test_replace_scope_table_round_trip(spark):
    path = lake.scratch_dir(spark, "test-scope")
    rows = spark.createDataFrame([("PE", "OPT", 1), ("PE", "OPT", 2), ("BO", "OF", 3)], "c string, l string, v int")
    lake.replace_scope_table(rows, path, {"c": "PE", "l": "OPT"})
    lake.replace_scope_table(rows.where("c = 'PE'").limit(1), path, {"c": "PE", "l": "OPT"})
    lake.replace_scope_table(rows.limit(0), path, {"c": "BO", "l": "OF"})
    got = sorted(tuple(r) for r in spark.read.schema(rows.schema).parquet(path).select(*rows.columns).collect())
    assert got == [("PE", "OPT", 1)]


def test_cast_failures_are_observed_in_the_same_pass(spark):
    # Made-up sales lines, as above.
    rows = spark.createDataFrame([("12.50", "2"), ("N/A", "x"), (None, None)], "realvtamnneto string, realuuvendidas string")
    seen = Observation("lines")
    typed = conform.conform_observed(rows, (conform.Field("realvtamnneto", "money"), conform.Field("realuuvendidas", "units")), seen)
    assert typed.count() == 3 and len(typed.collect()) == 3 and seen.get == {"cast_failures": 1}


def test_a_stop_before_the_switch_leaves_the_old_table(spark, monkeypatch):
    path = lake.scratch_dir(spark, "test-replace")
    rows = spark.createDataFrame([(1,), (2,)], "v int")
    lake.replace_table(rows, path)
    monkeypatch.setattr(lake, "_pointed", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # the new rows are written, the pointer isn't
        lake.replace_table(rows.limit(0), path)
    monkeypatch.undo()
    old = lake.read_table_or_none(spark, path, rows.schema)
    assert sorted(r.v for r in old.collect()) == [1, 2]
    lake.replace_table(old.where("v = 2"), path)
    assert [r.v for r in lake.read_table_or_none(spark, path, rows.schema).collect()] == [2]


def test_other_scopes_keep_their_files(spark):
    path = lake.scratch_dir(spark, "test-scopes")
    rows = spark.createDataFrame([("PE", "O/T", 1), ("BO", "OF", 3)], "c string, l string, v int")
    lake.replace_scope_table(rows, path, {"c": "PE", "l": "O/T"})
    table = lambda: spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    files = lambda country: {f for f in table().inputFiles() if f"/c={country}/" in f}
    other, own = files("BO"), files("PE")
    lake.replace_scope_table(rows.where("c = 'PE'"), path, {"c": "PE", "l": "O/T"})
    assert files("BO") == other and not own & files("PE")
    lake.replace_scope_table(rows.limit(0), path, {"c": "PE", "l": "O/T"})
    assert [tuple(r) for r in table().collect()] == [("BO", "OF", 3)]
    with pytest.raises(ValueError):
        lake.replace_scope_table(rows, path, {"c": "PE", "l": "O/T"})
