"""Small worked cases of the recommender's bundle features and allocation rules."""

from pyspark.sql import functions as F

from campaignlake.operators.offers import allocation, peers
from campaignlake.plans import allocate


def test_zero_scores_count_in_the_visiting_order(spark):
    # Without the zero scores, product b would come first and offer 2 would win.
    scores = spark.createDataFrame(
        [("s", "1", 0.5), ("s", "2", 0.9), ("s", "3", 0.0), ("s", "4", 0.0)],
        "codebelista string, codtactica string, probability double",
    )
    products = spark.createDataFrame(
        [("1", "a"), ("1", "b"), ("2", "b"), ("3", "a"), ("4", "a")], "codtactica string, cuc string"
    )
    top = spark.createDataFrame([("1",), ("2",)], "codtactica string")
    pairs = spark.createDataFrame([("a", "P"), ("b", "Q")], "cuc string, pair string")
    no_rules = spark.createDataFrame([], "marca string, categoria string, tipoforzado int, vinculoespacio int")
    forced, barred = allocation.rule_pairs(no_rules)
    got = allocation.personalized_offers(scores, products, top, pairs, forced, barred, 2, 2, 0, 0).collect()
    assert [(r["codtactica"], r["slot_type"]) for r in got] == [("1", "top")]


def test_default_daily_offers_rank_every_offer(spark):
    scores = spark.createDataFrame([(str(k), 1 - k / 10) for k in range(8)], "codtactica string, probability double")
    got = {r["codtactica"]: (r["codebelista"], r["offer_rank"], r["start_day"]) for r in allocate.default_daily(scores).collect()}
    days = [0, -1, 1, 2, 3, 4, None, None]
    assert got == {str(k): (allocate.DEFAULT_SELLER, k + 1, days[k]) for k in range(8)}


def _grid_row(product, units, gap):
    return ("s", "R1", "C1", 30, 1, "T1", product, "Bundle", units, 10.0, 1, 2, 5, 40.0, 50.0, 20.0, 0.0, 5.0, 0.5, 3.0, 2, 8.0, 4.0, 7.0, 100.0, gap)


def test_bundle_sums_units_and_each_products_own_gap(spark):
    columns = (
        "codebelista string, codregion string, codcomportamientorolling string, tenure int, weight long, codtactica string, cuc string, "
        "tipotactica string, unidades int, offer_price double, bought int, frequency int, recency int, total double, "
        "average double, net_last6 double, net_prev6 double, net_yoy6 double, trigger_rate double, cycle double, "
        "purchases int, min_sale double, optimal_price double, floor_price double, bundle_total double, product_gap double"
    )
    grid = spark.createDataFrame([_grid_row("a", 1, 3.0), _grid_row("b", 2, -1.0)], columns)
    bundle = peers.bundle_rollup(grid).collect()
    assert [(r["unidades"], r["repurchase_gap"], r["trend"]) for r in bundle] == [(3, 2.0, 30.0)]

    singles = peers.sales_gap(
        grid.withColumn("tipotactica", F.lit("Individual")).withColumn("own_frequency", F.col("frequency"))
        .withColumn("repurchase_gap", F.col("product_gap")).withColumn("price_gap", F.lit(2.0))
    )
    rows = peers.offer_features(singles, peers.bundle_rollup(grid)).collect()
    assert sorted((r["tipotactica"], r["unidades"]) for r in rows) == [("Bundle", 3), ("Individual", 3)]
