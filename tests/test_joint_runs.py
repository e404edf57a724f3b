"""Runs scored together, the sparse grid behind them, and a run's two linked lists."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from table_compare import data_dir, rows_of

from campaignlake.operators.offers import peers, runs
from campaignlake.plans import allocate
from campaignlake.plans import run as run_plans
from campaignlake.plans.recommend import EstablishedScoring, RunTables
from campaignlake.plans.run import estimate_all, recommend, recommend_all

OPT = runs.Run("PE", "202317", "202318", "E", "OPT")
ODD = runs.Run("PE", "202317", "202318", "E", "ODD")
ESTIMATE = runs.Run("PE", "202317", "202318", "E", "SR", load=0)


@pytest.fixture(scope="module")
def tables(spark):
    return RunTables.from_landing(spark, data_dir("sf0.01"))


def same(one, other):
    one, other = one.toPandas(), other.toPandas()
    assert len(one) and rows_of(one.round(3), list(one.columns)) == rows_of(other.round(3), list(one.columns))


def test_sparse_grid_gives_the_scores_of_a_full_one(tables, monkeypatch):
    sparse = EstablishedScoring(tables, OPT)
    assert sparse.grid.where("weight > 1").count() > 0

    def full(cohort, offers, pairs):
        everyone = cohort.select("codebelista", *peers.PEER_GROUP, "tenure").crossJoin(offers.select("codtactica").distinct())
        return everyone.withColumn("weight", F.lit(1).cast("long"))

    monkeypatch.setattr(peers, "_sellers_and_offers", full)
    same(EstablishedScoring(tables, OPT).scores, sparse.scores)


def test_runs_scored_together_deliver_what_each_delivers_alone(tables):
    same(recommend_all(tables, [OPT, ODD, ESTIMATE]), recommend(tables, OPT).unionByName(recommend(tables, ODD)))
    demand = estimate_all(tables, [OPT, ESTIMATE]).collect()
    assert demand and {r.lever for r in demand} == {"SR"} and all(r.sellers > 0 for r in demand)


def test_runs_read_feeds_merged_once_and_deliver_stored_rows(tables, monkeypatch):
    read = []
    monkeypatch.setattr(run_plans, "_scoring", lambda shared, going, cannibalization: read.append(shared))
    monkeypatch.setattr(run_plans, "_delivered", lambda shared, scoring, run: shared.items)
    delivered = recommend_all(tables, [OPT, replace(OPT, country="BO")])
    assert len(read) == 2 and delivered.inputFiles() == []
    for shared in read:
        merged = (shared.sellers, shared.status, shared.invoices, shared.territories, shared.catalog, shared.status_codes)
        assert all(rows.inputFiles() == [] for rows in merged)
    assert rows_of(read[0].items.toPandas(), tables.items.columns) == rows_of(tables.items.toPandas(), tables.items.columns)


def test_moved_final_offer_leaves_the_personalized_list(spark):
    key = dict(zip(runs.RUN_KEY, OPT.values()))
    offers = spark.createDataFrame([(str(k), f"p{k}", 10.0, 0) for k in range(1, 8)], "codtactica string, codcuc string, preciooferta double, flagtop int")
    rules = spark.createDataFrame([], "marca string, categoria string, tipoforzado int, vinculoespacio int")
    items = spark.createDataFrame([(f"p{k}", "M", "C") for k in range(1, 8)], "cuc string, desmarca string, descategoria string")
    keyed = lambda rows: rows.withColumns({c: F.lit(v) for c, v in key.items()})
    counts = {"total_slots": 3, "top_slots": 0, "forced_slots": 0, "free_slots": 3}
    tables = SimpleNamespace(params=keyed(offers), rules=keyed(rules), items=items, slot_plans={OPT.values(): counts})
    # Offer 1 scores best; offer 7 has a zero score and is in no list.
    scores = spark.createDataFrame([("s", str(k), (7 - k) / 10) for k in range(1, 8)], "codebelista string, codtactica string, probability double")
    personal, final = allocate.final_offer_split(tables, OPT, scores)
    assert [r.codtactica for r in personal.orderBy("position").collect()] == ["1", "2", "4"]
    found = [(r.position, r.codtactica, r.origin) for r in final.orderBy("position").collect()]
    assert found == [(1, "3", "moved"), (2, "1", "copied"), (3, "2", "copied"), (4, "5", "filled"), (5, "6", "filled")]
