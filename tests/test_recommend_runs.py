"""Whole recommender runs deliver well-formed offer feeds."""

from campaignlake.operators.offers import runs
from campaignlake.plans.recommend import RunTables
from campaignlake.plans.run import recommend_all
from table_compare import data_dir

DAYS = {1: 0, 2: -1, 3: 1, 4: 2, 5: 3, 6: 4}


def test_daily_and_personalized_runs(spark):
    tables = RunTables.from_landing(spark, data_dir("sf0.01"))
    keys = [runs.Run("PE", "202317", "202318", "E", "ODD"), runs.Run("PE", "202317", "202318", "E", "OPT")]
    feed = recommend_all(tables, keys).collect()
    assert feed and len(feed[0]) == 18
    daily = [r for r in feed if r["lever"] == "ODD"]
    assert daily and all(r["start_day"] == DAYS.get(r["position"]) for r in daily)
    per_seller = {}
    for r in feed:
        per_seller.setdefault((r["lever"], r["seller"]), []).append(r["position"])
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in per_seller.values())
    assert {r["portal"] for r in feed} == {"IDP"}
