"""Benchmarks, prices and scores of the recommender on cases small enough to work out by hand."""

import math

import pytest

from campaignlake.operators import integrity
from campaignlake.operators.offers import peers, scoring

GROUP = "codregion string, codcomportamientorolling string"


def sigmoid(x):
    return 1 / (1 + math.exp(-x))


def test_benchmarks_count_the_whole_group(spark):
    # seller, weight, bought, frequency, recency, price, least sale, purchases, cycle; the last row stands for two others.
    rows = [
        ("a", 1, 1, 4, 2, 10.0, 20.0, 4, 3.2),
        ("b", 1, 1, 2, 0, 8.0, 10.0, 1, 0.0),
        ("c", 1, 1, 6, 1, 9.0, 30.0, 2, 5.0),
        (None, 2, 0, 0, 0, 0.0, 0.0, 0, 0.0),
    ]
    grid = spark.createDataFrame(
        [("R", "C", "1", product, "Individual", floor, *row) for row in rows for product, floor in (("p", 5.0), ("q", None))],
        GROUP + ", codtactica string, cuc string, tipotactica string, floor_price double, codebelista string, weight long, "
        "bought int, frequency int, recency int, optimal_price double, min_sale double, purchases int, cycle double",
    )
    active = spark.createDataFrame([("a",), ("b",), ("c",)], "codebelista string")
    web = active.where("codebelista <> 'c'")
    got = {r["cuc"]: r for r in peers.peer_benchmarks(grid, active, web).collect()}
    # Buyers on the web are a and b; the other three count with recency 24 and the floor price.
    p = got["p"]
    assert (p["group_size"], p["buyers"]) == (5, 2)
    assert (p["peer_frequency"], p["peer_recency"], p["peer_price"]) == pytest.approx((6 / 5, (2 + 4 * 24) / 5, (18 + 3 * 5) / 5))
    # The cycle is that of active repeat buyers, a and c.
    assert (p["peer_min_sale"], p["peer_cycle"]) == (6.0, 5.0)
    # Without a floor price, only the buyers count.
    assert (got["q"]["peer_frequency"], got["q"]["peer_recency"], got["q"]["peer_price"]) == (3.0, 1.0, 0.0)


def test_optimal_price_has_the_best_purchase_rate(spark):
    prices = {"202301": "10", "202302": "10", "202303": "10", "202304": "8", "202305": "8"}
    catalog = spark.createDataFrame(
        [(c, "i", "t", "v", "WEB", price) for c, price in prices.items()],
        "aniocampana string, codsap string, codtipooferta string, codventa string, vehiculoventa string, preciooferta string",
    )
    bought = {"often": ["202301", "202302", "202304"], "tied": ["202301", "202304"]}
    ordered = {"often": ["202301", "202302", "202304", "202305"], "tied": ["202301", "202304"]}
    sales = spark.createDataFrame(
        [(s, "p", c, "i", "t", "v") for s, campaigns in bought.items() for c in campaigns],
        "codebelista string, cuc string, aniocampana string, codsap string, codtipooferta string, codventa string",
    )
    ordering = spark.createDataFrame([(s, c) for s, cs in ordered.items() for c in cs], "codebelista string, aniocampana string")
    items = spark.createDataFrame([("i", "p ")], "codsap string, cuc string")
    types = spark.createDataFrame([("PE", "t", "01")], "pt_country string, codtipooferta string, codtipoprofit string")
    for any_vehicle, want in ((True, {"often": 10.0, "tied": 8.0}), (False, {})):
        offers = spark.createDataFrame([("p", any_vehicle)], "cuc string, any_vehicle boolean")
        best, floor = peers.optimal_price(sales, catalog, items, types, ordering, offers, "PE", "202305")
        # Bought twice of two chances at 10, once of two at 8. A tie goes to the lower price.
        assert {r["codebelista"]: r["optimal_price"] for r in best.collect()} == want
        assert [r["floor_price"] for r in floor.collect()] == ([8.0] if want else [])


def test_sellers_without_a_purchase_take_their_peers_values(spark):
    own = "weight long, bought int, frequency int, recency int, total double, average double, net_last6 double, " \
        "net_prev6 double, net_yoy6 double, trigger_rate double, cycle double, min_sale double, optimal_price double"
    rows = [
        ("R", "C", "1", "p", "Individual", 10.0, 1, 30, "a", 1, 1, 4, 2, 40.0, 10.0, 0.0, 0.0, 0.0, 0.4, 3.0, 8.0, 9.0),
        ("R", "C", "1", "p", "Individual", 10.0, 1, None, None, 3, 0, *[0] * 2, *[0.0] * 9),
    ]
    grid = spark.createDataFrame(
        rows, GROUP + ", codtactica string, cuc string, tipotactica string, offer_price double, unidades int, tenure int, codebelista string, " + own
    )
    benchmarks = spark.createDataFrame(
        [("R", "C", "1", "p", 1.2, 19.6, 6.6, 6.0, 5.0)],
        GROUP + ", codtactica string, cuc string, peer_frequency double, peer_recency double, peer_price double, "
        "peer_min_sale double, peer_cycle double",
    )
    got = {r["codebelista"]: r for r in peers.peer_impute(grid, benchmarks).collect()}
    names = ("frequency", "recency", "trigger_rate", "cycle", "min_sale", "repurchase_gap", "price_gap")
    assert [got["a"][n] for n in names] == pytest.approx([4.0, 2.0, 0.4, 5.0, 6.0, 2 - 5, 10 - 9])
    # The mean trigger counts the three sellers without a purchase.
    assert [got[None][n] for n in names] == pytest.approx([1.2, 19.6, 0.4 / 4, 5.0, 6.0, 19.6 - 5, 10 - 6.6])


def test_opportunity_scores_leave_out_offers_without_a_gap(spark):
    features = spark.createDataFrame(
        [("low", 1, 1, 1.0, 5.0, 10.0, 2.0, 0.1), ("high", 1, 2, 3.0, 1.0, 30.0, 4.0, 0.3), ("none", 1, 1, 99.0, 0.0, -1.0, 0.0, 0.9)],
        "codtactica string, weight long, unidades int, frequency double, recency double, sales_gap double, price_gap double, trigger_rate double",
    )
    got = {r["codtactica"]: (r["score"], r["probability"]) for r in scoring.opportunity_score(features, cannibalization=False).collect()}
    # Each feature of the first two deviates by one either way: their sums are -3 and 3, standardized -1 and 1.
    assert got == {
        "low": pytest.approx((sigmoid(-1), sigmoid(-1))), "high": pytest.approx((sigmoid(1), sigmoid(2))), "none": (0.0, 0.0),
    }


def test_zeros_of_bundles_take_their_groups_means(spark):
    columns = GROUP + (
        ", codtactica string, codebelista string, weight long, min_sale double, frequency double, trigger_rate double, "
        "recency double, optimal_price double, price_gap double, sales_gap double"
    )
    rows = [("R", "C", "1", "a", 1, 10.0, 2.0, 0.4, 4.0, 5.0, 3.0, 7.0), ("R", "C", "1", None, 3, *[0.0] * 7)]
    got = {r["codebelista"]: r for r in peers.bundle_peer_impute(spark.createDataFrame(rows, columns)).collect()}
    values = lambda r: [r[c] for c in ("sales_gap", "frequency", "trigger_rate", "recency", "price_gap")]
    assert values(got["a"]) == [7.0, 2.0, 0.4, 4.0, 3.0]
    assert values(got[None]) == pytest.approx([2.5, 0.5, 0.1, (4 + 3 * 24) / 4, 3.0])


def test_gifts_lower_the_price_gap_and_raise_the_trigger(spark):
    features = spark.createDataFrame(
        [("s", "1", 2, 50.0, 0.2), ("s", "2", 1, 50.0, 0.2)],
        "codebelista string, codtactica string, unidades int, price_gap double, trigger_rate double",
    )
    gifts = spark.createDataFrame([("1", "g", 2)], "codtactica string, cuc string, unidades int")
    catalog = spark.createDataFrame([("i", 8.0), ("i", 10.0), ("j", 20.0), ("j", 0.0)], "codsap string, precionormalmn double")
    items = spark.createDataFrame([("i", "g"), ("j", "g")], "codsap string, cuc string")
    share = spark.createDataFrame([("s", 0.25)], "codebelista string, free_share double")
    got = {r["codtactica"]: (r["price_gap"], r["trigger_rate"]) for r in peers.gift_adjustment(features, gifts, catalog, items, share).collect()}
    # Two gifts worth 15 each, spread over the offer's two units.
    assert got == {"1": pytest.approx((50 - 30 / 2, 0.2 + 0.5 / 10)), "2": (50.0, 0.2)}


def test_offers_that_displace_a_purchase_have_no_gap(spark):
    columns = GROUP + (
        ", codtactica string, tipotactica string, weight long, own_frequency int, repurchase_gap double, trend double, "
        "average double, sales_gap double, min_sale double"
    )
    rows = [
        ("not due", "Individual", 1, 1, 0.0, 0.0, 9.0, 5.0, 1.0), ("due", "Individual", 1, 1, 0.5, 0.0, 9.0, 5.0, 1.0),
        ("rising", "Individual", 1, 2, 3.0, 1.0, 9.0, 5.0, 1.0), ("never", "Individual", 1, 0, 0.0, 0.0, 0.0, 2.0, 2.0),
        ("set", "Bundle", 1, 2, 3.0, 0.0, 8.0, 5.0, 8.0), ("set", "Bundle", 3, 0, 0.0, 0.0, 0.0, 5.0, 0.0),
    ]
    got = scoring.cannibalization_gap(spark.createDataFrame([("R", "C", *r) for r in rows], columns)).collect()
    assert sorted((r["codtactica"], r["cannibalization_gap"]) for r in got) == [
        ("due", 5.0), ("never", 2.0), ("not due", -1.0), ("rising", -1.0), ("set", 2.0), ("set", 8.0),
    ]


def test_scores_without_a_history(spark):
    offers = spark.createDataFrame(
        [("1", "p", 1, 10.0), ("2", "q", 2, 20.0)], "codtactica string, cuc string, unidades int, preciooferta double"
    )
    lift = spark.createDataFrame([("1", "p", 0.5), ("2", "q", 1.5)], "codtactica string, cuc string, lift double")
    default = {r["codtactica"]: r["probability"] for r in scoring.default_offer_score(lift, offers).collect()}
    assert default == pytest.approx({"1": sigmoid(-1), "2": 2 * sigmoid(1)})

    cohort = spark.createDataFrame([("a",), ("b",)], "codebelista string")
    recent = spark.createDataFrame([("a", "p", 2)], "codebelista string, cuc string, own_frequency int")
    got = {(r["codebelista"], r["codtactica"]): r["probability"] for r in scoring.new_seller_score(cohort, offers, lift, recent).collect()}
    # Lift scores are -1 and 1; own purchases 1.7321 for a's product p and -0.5774 elsewhere; their
    # differences deviate by 1.7762; prices score -1 and 1.
    want = {
        ("a", "1"): sigmoid(-2.7321 / 1.7762 - 1), ("b", "1"): sigmoid(-0.4226 / 1.7762 - 1),
        ("a", "2"): 2 * sigmoid(1.5774 / 1.7762 + 1), ("b", "2"): 2 * sigmoid(1.5774 / 1.7762 + 1),
    }
    assert got == pytest.approx(want, abs=1e-4)


def test_a_line_is_set_aside_once_with_its_reasons(spark):
    lines = spark.createDataFrame(
        [("PE", "202302", "202301", "s", " i", "t", "v", "z", "n"), ("PE", None, None, "s", "x", "t", "v", None, "n")],
        "pt_country string, aniocampana string, aniocampanaref string, codebelista string, codproducto string, "
        "codtipooferta string, codventa string, codterritorio string, nrodocumento string",
    )
    masters = {
        "seller": lines.select("pt_country", "codebelista"),
        "item": spark.createDataFrame([("i ",), ("i",)], "codsap string"),
        "offer_type": lines.select("pt_country", "codtipooferta").limit(0),
        "catalog": lines.withColumn("aniocampana", lines["aniocampanaref"]),
        "territory": lines, "invoice": lines,
    }
    orphans = integrity.orphan_lines(lines, masters)
    assert orphans.columns == [*lines.columns, "failed_checks"]
    assert sorted(r["failed_checks"] for r in orphans.collect()) == [
        ["item", "offer_type", "catalog", "territory", "invoice"], ["offer_type"],
    ]
    counts = {(r["aniocampana"], r["check_name"]): (r["line_count"], r["missing"]) for r in integrity.orphan_counts(lines, orphans).collect()}
    assert len(counts) == 12 and counts["202302", "seller"] == (1, 0) and counts[None, "territory"] == (1, 1)
