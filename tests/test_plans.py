"""Plan-level properties: pruning, no Python in the hot path, partition-count independence."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from campaignlake.jobs import recommender_jobs, report_jobs, warehouse_jobs
from campaignlake.operators.offers import allocation
from campaignlake.operators.versioning import merge_latest
from campaignlake.plans import ingest
from campaignlake.sources import feeds as fd
from campaignlake.sources import lake
from table_compare import data_dir, rows_of


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_no_python_in_job_plans(spark):
    base = data_dir("sf0.001")
    for job in (warehouse_jobs.fact_sales, warehouse_jobs.fact_seller_status, recommender_jobs.seller_cohorts,
                recommender_jobs.trigger_rate, recommender_jobs.penetration_lift):
        text = plan_text(job(spark, base))
        assert "PythonUDF" not in text and "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_touched_partitions_are_pruned(spark, monkeypatch):
    base = data_dir("sf0.001")
    rows = fd.read_landing(spark, base, fd.SALE_LINES)
    path = lake.scratch_dir(spark, "test-prune")
    ingest.merge_into_work(spark, rows.where(F.col("aniocampana") != "202317"), fd.SALE_LINES, path)
    plans = []
    original = lake.overwrite_partitions

    def capture(df, target, partitions):
        plans.append(plan_text(df))
        original(df, target, partitions)

    monkeypatch.setattr(lake, "overwrite_partitions", capture)
    ingest.merge_into_work(spark, rows.where(F.col("aniocampana") == "202317"), fd.SALE_LINES, path)
    assert plans and "PartitionFilters: [" in plans[0]
    assert "202317" in plans[0].split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_merge_independent_of_partitioning(spark):
    rows = fd.read_landing(spark, data_dir("odd"), fd.INVOICES)
    one = merge_latest(rows.repartition(1), fd.INVOICES.keys).toPandas()
    many = merge_latest(rows.repartition(7, "codebelista"), fd.INVOICES.keys).toPandas()
    cols = list(one.columns)
    assert rows_of(one, cols) == rows_of(many, cols)


def test_free_slots_bundle_takes_rounds(spark):
    # Two free slots, no forced: a bundle {a, b} at 0.9 beats a single {c} at 0.8
    # and uses both rounds, one per product row.
    scores = spark.createDataFrame([("1", "B", 0.9), ("1", "S", 0.8)], "codebelista string, codtactica string, probability double")
    products = spark.createDataFrame([("B", "a"), ("B", "b"), ("S", "c")], "codtactica string, cuc string")
    pairs = spark.createDataFrame([("a", "X|Y"), ("b", "X|Y"), ("c", "X|Z")], "cuc string, pair string")
    no_rules = spark.createDataFrame([], "marca string, categoria string, tipoforzado int, vinculoespacio int")
    forced, barred = allocation.rule_pairs(no_rules)
    top = spark.createDataFrame([], "codtactica string")
    got = allocation.personalized_offers(scores, products, top, pairs, forced, barred, 2, 0, 0, 2).collect()
    assert [(r["codtactica"], r["slot_type"], r["position"]) for r in got] == [("B", "free", 1)]
    rules = spark.createDataFrame([("x", "y ", 1, 1), ("X", "z", 1, 2)], "marca string, categoria string, tipoforzado int, vinculoespacio int")
    forced, barred = allocation.rule_pairs(rules)
    got = allocation.personalized_offers(scores, products, top, pairs, forced, barred, 3, 0, 2, 1).collect()
    assert sorted((r["codtactica"], r["slot_type"]) for r in got) == [("B", "forced"), ("S", "forced")]
    barring = spark.createDataFrame([("X", "Y", 0, None)], "marca string, categoria string, tipoforzado int, vinculoespacio int")
    forced, barred = allocation.rule_pairs(barring)
    got = allocation.personalized_offers(scores, products, top, pairs, forced, barred, 2, 0, 0, 2).collect()
    assert [r["codtactica"] for r in got] == ["S"]


def test_load_order_and_replay_do_not_matter(spark):
    base = data_dir("sf0.001")
    rows = fd.read_landing(spark, base, fd.INVOICES)
    early = rows.where(F.col("pt_month").cast("int") <= 6)
    late = rows.where(F.col("pt_month").cast("int") > 6)
    a, b = lake.scratch_dir(spark, "order-a"), lake.scratch_dir(spark, "order-b")
    for part in (early, late, early):  # a replayed load at the end
        ingest.merge_into_work(spark, part, fd.INVOICES, a)
    for part in (late, early):
        ingest.merge_into_work(spark, part, fd.INVOICES, b)
    schema = ingest.text_schema(rows.columns)
    got_a = spark.read.schema(schema).parquet(a).select(*rows.columns).toPandas()
    got_b = spark.read.schema(schema).parquet(b).select(*rows.columns).toPandas()
    want = merge_latest(rows, fd.INVOICES.keys).toPandas()
    cols = list(rows.columns)
    assert rows_of(got_a, cols) == rows_of(got_b, cols) == rows_of(want, cols)


def test_sales_summary_reads_only_what_it_uses(spark):
    plan = plan_text(warehouse_jobs.campaign_sales_summary(spark, data_dir("sf0.001")))
    read = [set(re.findall(r"(\w+):", line.split("<", 1)[1])) for line in plan.splitlines() if line.startswith("ReadSchema")]
    stamp = set(fd.BATCH_COLUMNS)
    assert read == [
        stamp | set(fd.SALE_LINES.keys) | {"realuuvendidas", "realvtamnneto"},
        stamp | set(fd.CATALOG.keys) | {"preciooferta"},
    ]


def before_first_shuffle(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_merge_sorts_no_whole_input_splits(spark):
    plan = before_first_shuffle(merge_latest(fd.read_landing(spark, data_dir("sf0.001"), fd.SALE_LINES), fd.SALE_LINES.keys))
    assert "FileScan" in plan and "Sort" not in plan and "Window" not in plan


def test_only_orphans_are_merged_with_all_their_columns(spark, monkeypatch):
    merged = []
    monkeypatch.setattr(report_jobs, "merge_latest", lambda rows, keys: merged.append(rows) or merge_latest(rows, keys))
    report = report_jobs.sales_integrity(spark, data_dir("sf0.01"))
    assert merged[0].where("size(failed_checks) = 0").isEmpty()
    missing, lines = report.groupBy().sum("missing", "line_count").first()
    assert 0 < missing < lines and merged[0].count() < lines / 6
