"""The established cohort's feature grid and its peer-group imputation.

Scoring needs every cohort seller x offered product, but sellers without a
history of an offer differ only by peer group. The grid is therefore sparse: one
row for each seller with a history, and for each peer group and offer one row that
stands for all its other members, with their number as ``weight``. Group means and
z-scores weigh rows accordingly; ``per_seller`` writes the rows out in full where a
result names every seller. Peer benchmarks are aggregated per (peer group, offer,
product) and joined back; a NULL peer group matches nothing, so those sellers keep
their own zeros.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.functions.calendar import campaign_diff, campaign_ordinal, shift_label
from campaignlake.operators.offers.cohorts import EXCLUDED_OFFER_TYPES, SALE_PROFIT_TYPE

PEER_GROUP = ("codregion", "codcomportamientorolling")
# Recency given to sellers who never bought, and to a recency of 0, in peer means.
NO_RECENCY = 24
# Catalogue vehicles whose prices count for single-offer optimal prices.
PRINT_VEHICLES = ("REVISTA", "CATALOGO")
# Entry channels of a web order for peer-benchmark buyers.
BENCHMARK_WEB_CHANNELS = ("WEB", "WMX")
ACTIVE_CORPORATE_STATUSES = ("1", "2", "3")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def product_history(sales: DataFrame, last_closed: str) -> DataFrame:
    """Per (seller, product) purchase history from the qualifying sales, one pass.

    Per-order totals are aggregated first so the smallest last6 order comes out
    of the same grouped pass.
    """
    p = last_closed
    last6 = F.col("aniocampana").between(shift_label(p, -5), p)
    orders = sales.groupBy("codebelista", "cuc", "aniocampana", "nrodocumento").agg(
        F.sum("realvtamnneto").alias("_order_net"), F.count(F.lit(1)).alias("_lines")
    )
    o = campaign_ordinal("aniocampana")

    def window_sum(first: int, last: int) -> Column:
        inside = F.col("aniocampana").between(shift_label(p, first), shift_label(p, last))
        return F.coalesce(F.sum(F.when(inside, F.col("_order_net"))), F.lit(0)).cast("double")

    return orders.groupBy("codebelista", "cuc").agg(
        F.countDistinct("aniocampana").alias("frequency"),
        campaign_diff(F.lit(p), F.max("aniocampana")).alias("recency"),
        F.sum("_order_net").cast("double").alias("total"),
        window_sum(-5, 0).alias("net_last6"),
        window_sum(-11, -6).alias("net_prev6"),
        window_sum(-23, -18).alias("net_yoy6"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("_lines").alias("_line_count"),
        F.max(o).alias("_last"),
        F.min(o).alias("_first"),
        F.coalesce(F.min(F.when(last6, F.col("_order_net"))), F.lit(0)).cast("double").alias("min_sale"),
    )


def optimal_price(
    sales: DataFrame,
    catalog: DataFrame,
    current_items: DataFrame,
    current_offer_types: DataFrame,
    ordering: DataFrame,
    offers: DataFrame,
    country: str,
    last_closed: str,
) -> tuple[DataFrame, DataFrame]:
    """(seller, product) -> the catalogue price with the best purchase rate; and
    product -> floor price (the lowest price any seller bought it at).

    Rate = campaigns bought at the price / ordering campaigns in which the
    product was offered at it. Ties: more purchases, then the lower price.
    Products that a run only offers singly consider magazine and catalogue prices only;
    ``any_vehicle`` in ``offers`` and both results tells them from the others.
    """
    p = last_closed
    types = current_offer_types.where(
        (F.col("pt_country") == country)
        & (F.col("codtipoprofit") == SALE_PROFIT_TYPE)
        & ~F.col("codtipooferta").isin(*EXCLUDED_OFFER_TYPES)
    ).select("codtipooferta")
    items = current_items.select(F.col("codsap"), F.trim("cuc").alias("cuc"))
    kinds = offers.select("cuc", "any_vehicle").distinct()
    priced = (
        catalog.where(
            F.col("aniocampana").between(shift_label(p, -23), p) & (F.col("preciooferta") > 0)
        )
        .join(F.broadcast(types), "codtipooferta", "left_semi")
        .join(items, "codsap")
        .join(F.broadcast(kinds), "cuc")
        .where(F.col("any_vehicle") | F.upper(F.trim("vehiculoventa")).isin(*PRINT_VEHICLES))
        .select("cuc", "any_vehicle", "aniocampana", "codsap", "codtipooferta", "codventa",
                F.col("preciooferta").cast("double").alias("price"))
    )
    offered_at = priced.select("cuc", "any_vehicle", "aniocampana", "price").distinct()
    bought_at = (
        sales.join(priced, ["cuc", "aniocampana", "codsap", "codtipooferta", "codventa"])
        .groupBy("codebelista", "cuc", "any_vehicle", "price")
        .agg(F.countDistinct("aniocampana").alias("_bought"))
    )
    chances = (
        bought_at.select("codebelista", "cuc", "any_vehicle", "price")
        .join(ordering, "codebelista")
        .join(offered_at, ["cuc", "any_vehicle", "aniocampana", "price"], "left_semi")
        .groupBy("codebelista", "cuc", "any_vehicle", "price")
        .agg(F.count(F.lit(1)).alias("_chances"))
    )
    rated = bought_at.join(chances, ["codebelista", "cuc", "any_vehicle", "price"], "left").withColumn(
        "_rate", F.col("_bought") / F.when(_zero("_chances") > 0, F.col("_chances"))
    )
    w = Window.partitionBy("codebelista", "cuc", "any_vehicle").orderBy(
        F.col("_rate").desc_nulls_last(), F.col("_bought").desc(), F.col("price").asc()
    )
    best = (
        rated.withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select("codebelista", "cuc", "any_vehicle", F.col("price").alias("optimal_price"))
    )
    floor = bought_at.groupBy("cuc", "any_vehicle").agg(F.min("price").alias("floor_price"))
    return best, floor


def _sellers_and_offers(cohort: DataFrame, offers: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sparse grid's rows: each of ``pairs``, and per peer group and offer one row for all others."""
    sellers = cohort.select("codebelista", *PEER_GROUP, "tenure")
    own = sellers.join(pairs.distinct(), "codebelista").withColumn("weight", F.lit(1).cast("long"))
    sizes = sellers.groupBy(*PEER_GROUP).agg(F.count(F.lit(1)).alias("weight"))
    # Groups times offers: both are bounded by the business, not by the number of sellers.
    everyone = sizes.crossJoin(offers.select("codtactica").distinct())
    others = (
        everyone.unionByName(own.select(*PEER_GROUP, "codtactica", (-F.col("weight")).alias("weight")))
        .groupBy(*PEER_GROUP, "codtactica")
        .agg(F.sum("weight").alias("weight"))
        .where("weight > 0")
    )
    return own.unionByName(others, allowMissingColumns=True)


def per_seller(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Sparse rows written out: every cohort seller gets the rows that stand for it."""
    own = rows.where(F.col("codebelista").isNotNull()).drop("weight")
    others = rows.where(F.col("codebelista").isNull()).drop("weight", "codebelista", "tenure")
    others = others.withColumnsRenamed({c: f"_{c}" for c in PEER_GROUP})
    # A seller's own offers are bounded by those of the runs.
    told = own.groupBy("codebelista").agg(F.collect_set("codtactica").alias("_own"))
    sellers = cohort.select("codebelista", *PEER_GROUP, "tenure").join(told, "codebelista", "left")
    same_group = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PEER_GROUP])
    filled = sellers.join(others, same_group).where(
        ~F.coalesce(F.array_contains("_own", F.col("codtactica")), F.lit(False))
    )
    return own.unionByName(filled.select(*own.columns))


def feature_grid(
    cohort: DataFrame,
    offers: DataFrame,
    history: DataFrame,
    single_trigger: DataFrame,
    bundles: DataFrame,
    bundle_trigger: DataFrame,
    best_price: DataFrame,
    floor: DataFrame,
    told_apart: DataFrame | None = None,
) -> DataFrame:
    """Cohort sellers x offered products, zero-filled, with a bought flag, as a sparse grid.

    Sellers who bought a product of an offer have rows of their own, and so do the
    (seller, offer) pairs of ``told_apart``, which later stages treat one by one.

    Bundle rows carry per-product totals, cycle and price, and the bundle-level
    frequency, recency, average, trigger and minimum sale. Bundle products with
    no floor price are dropped.
    """
    run = offers.select("codtactica", "cuc", "tipotactica", "unidades", "preciooferta", "any_vehicle")
    pairs = history.select("codebelista", "cuc").join(run.select("codtactica", "cuc"), "cuc").select("codebelista", "codtactica")
    if told_apart is not None:
        pairs = pairs.unionByName(told_apart)
    grid = _sellers_and_offers(cohort, offers, pairs).join(run, "codtactica")
    h = history.withColumnRenamed("frequency", "_freq").withColumnRenamed("recency", "_rec")
    grid = (
        grid.join(h, ["codebelista", "cuc"], "left")
        .join(single_trigger.select("codebelista", "codtactica", "cuc", F.col("trigger_rate").alias("_trig")),
              ["codebelista", "codtactica", "cuc"], "left")
        .join(bundles.select("codebelista", "codtactica",
                             F.col("total").cast("double").alias("_b_total"),
                             F.col("frequency").alias("_b_freq"), F.col("recency").alias("_b_rec"),
                             F.col("min_campaign_last6").cast("double").alias("_b_min")),
              ["codebelista", "codtactica"], "left")
        .join(bundle_trigger.select("codebelista", "codtactica", F.col("trigger_rate").alias("_b_trig")),
              ["codebelista", "codtactica"], "left")
        .join(best_price, ["codebelista", "cuc", "any_vehicle"], "left")
        .join(floor, ["cuc", "any_vehicle"], "left")
    )
    is_bundle = F.col("tipotactica") == "Bundle"
    cycle_n = F.when(is_bundle, F.col("_line_count")).otherwise(F.col("_orders"))
    cycle = F.when(cycle_n > 1, (F.col("_last") - F.col("_first")) / (cycle_n - 1)).otherwise(0.0)
    own_freq = F.when(is_bundle, _zero("_b_freq")).otherwise(_zero("_freq"))
    out = grid.select(
        "codebelista", *PEER_GROUP, "tenure", "weight", "codtactica", "cuc", "tipotactica", "unidades",
        F.col("preciooferta").cast("double").alias("offer_price"),
        F.when(own_freq > 0, 1).otherwise(0).alias("bought"),
        own_freq.cast("int").alias("frequency"),
        F.when(is_bundle, _zero("_b_rec")).otherwise(_zero("_rec")).cast("int").alias("recency"),
        _zero("total").alias("total"),
        F.when(is_bundle, F.when(_zero("_b_freq") > 0, F.col("_b_total") / F.col("_b_freq")))
        .otherwise(F.when(_zero("_freq") > 0, F.col("total") / F.col("_freq")))
        .alias("_avg"),
        _zero("net_last6").alias("net_last6"),
        _zero("net_prev6").alias("net_prev6"),
        _zero("net_yoy6").alias("net_yoy6"),
        F.when(is_bundle, _zero("_b_trig")).otherwise(_zero("_trig")).cast("double").alias("trigger_rate"),
        cycle.cast("double").alias("cycle"),
        F.coalesce(cycle_n, F.lit(0)).cast("int").alias("purchases"),
        F.when(is_bundle, _zero("_b_min")).otherwise(_zero("min_sale")).alias("min_sale"),
        _zero("optimal_price").cast("double").alias("optimal_price"),
        F.col("floor_price"),
        F.when(is_bundle, _zero("_b_total")).otherwise(F.lit(0.0)).alias("bundle_total"),
        F.coalesce(F.col("_rec") - cycle, F.lit(0.0)).cast("double").alias("product_gap"),
    )
    out = out.withColumn("average", F.coalesce(F.col("_avg"), F.lit(0.0))).drop("_avg")
    return out.where(~is_bundle | F.col("floor_price").isNotNull())


def active_web_buyers(
    current_status: DataFrame,
    current_status_codes: DataFrame,
    current_invoices: DataFrame,
    country: str,
    last_closed: str,
) -> tuple[DataFrame, DataFrame]:
    """(active sellers at P, active sellers with a web order in the last six campaigns)."""
    p = last_closed
    codes = current_status_codes.where(
        (F.col("pt_country") == country)
        & F.trim("codstatuscorp").isin(*ACTIVE_CORPORATE_STATUSES)
    ).select("codstatus")
    active = (
        current_status.where((F.col("pt_country") == country) & (F.col("aniocampana") == p))
        .join(F.broadcast(codes), "codstatus", "left_semi")
        .select("codebelista")
        .distinct()
    )
    web = (
        current_invoices.where(
            (F.col("pt_country") == country)
            & F.col("aniocampana").between(shift_label(p, -5), p)
            & F.upper(F.trim("canalingreso")).isin(*BENCHMARK_WEB_CHANNELS)
        )
        .select("codebelista")
        .distinct()
    )
    return active, active.join(web, "codebelista", "left_semi")


def peer_benchmarks(
    grid: DataFrame,
    active: DataFrame,
    active_web: DataFrame,
    group_cols: Sequence[str] = PEER_GROUP,
) -> DataFrame:
    """Per (peer group, offer, product): benchmark frequency, recency, price,
    minimum sale and cycle from active web buyers; N is the whole group.

    Non-buyers count as recency 24 and pay the floor price. Without a floor
    price, buyers-only recency and frequency are used (1 decimal, ceiled when a
    cycle exists) and price is 0. Groups with no such buyer get no row.
    """
    g = [*group_cols, "codtactica", "cuc"]
    keyed = grid.where(F.col("tipotactica") == "Individual")
    flagged = (
        keyed.join(active_web.withColumn("_web", F.lit(1)), "codebelista", "left")
        .join(active.withColumn("_act", F.lit(1)), "codebelista", "left")
    )
    buyer = (F.col("bought") == 1) & (F.col("_web") == 1)
    rec = F.when(F.col("recency") == 0, NO_RECENCY).otherwise(F.col("recency"))
    sums = flagged.groupBy(*g).agg(
        F.sum("weight").alias("_n"),
        F.sum(F.when(buyer, 1).otherwise(0)).alias("_b"),
        F.sum(F.when(buyer, F.col("frequency"))).alias("_sf"),
        F.sum(F.when(buyer, rec)).alias("_sr"),
        F.sum(F.when(buyer, F.col("optimal_price"))).alias("_sp"),
        F.sum(F.when(buyer, F.col("min_sale"))).alias("_sm"),
        F.avg(F.when(buyer, F.col("frequency"))).alias("_mf"),
        F.avg(F.when(buyer, F.col("recency"))).alias("_mr"),
        F.avg(F.when((F.col("bought") == 1) & (F.col("_act") == 1) & (F.col("purchases") > 1), F.col("cycle"))).alias("_mc"),
        F.first("floor_price", ignorenulls=True).alias("_floor"),
    )
    b = sums.where((F.col("_b") > 0) & reduce(Column.__and__, [F.col(c).isNotNull() for c in g]))
    has_floor = F.col("_floor").isNotNull()
    has_cycle = F.col("_mc").isNotNull()
    nonbuyers = F.col("_n") - F.col("_b")
    freq = F.when(has_floor, F.round(F.col("_sf") / F.col("_n"), 2)).otherwise(
        F.when(has_cycle, F.ceil(F.round(F.col("_mf"), 1))).otherwise(F.round(F.col("_mf"), 1))
    )
    recency = F.when(has_floor, (F.col("_sr") + nonbuyers * NO_RECENCY) / F.col("_n")).otherwise(
        F.when(has_cycle, F.ceil(F.round(F.col("_mr"), 1))).otherwise(F.round(F.col("_mr"), 1))
    )
    price = F.when(
        has_floor, (F.col("_sp") + nonbuyers * F.col("_floor")) / F.col("_n")
    ).otherwise(F.lit(0.0))
    return b.select(
        *g,
        freq.cast("double").alias("peer_frequency"),
        recency.cast("double").alias("peer_recency"),
        price.cast("double").alias("peer_price"),
        F.round(F.col("_sm") / F.col("_n"), 2).cast("double").alias("peer_min_sale"),
        F.coalesce(F.ceil(F.col("_mc")), F.lit(0)).cast("double").alias("peer_cycle"),
        F.col("_n").alias("group_size"),
        F.col("_b").alias("buyers"),
    )


def _mean(value: Column) -> Column:
    """Mean over all sellers that the rows stand for; NULLs don't count."""
    return F.sum(value * F.col("weight")) / F.sum(F.when(value.isNotNull(), F.col("weight")))


def _group_means(rows: DataFrame, group_cols: Sequence[str], **means: Column) -> DataFrame:
    return rows.groupBy(*group_cols).agg(*[expr.alias(name) for name, expr in means.items()])


def peer_impute(grid: DataFrame, benchmarks: DataFrame, group_cols: Sequence[str] = PEER_GROUP) -> DataFrame:
    """Single-offer rows with peer values filled in.

    Everyone takes the peer cycle and minimum sale; non-buyers also take peer
    frequency, recency and price, and the group's mean trigger (zeros included).
    Then repurchase gap = recency - cycle and price gap = offer - optimal price.
    """
    g = [*group_cols, "codtactica", "cuc"]
    singles = grid.where(F.col("tipotactica") == "Individual")
    trig = _group_means(singles, g, peer_trigger=_mean(F.col("trigger_rate")))
    rows = singles.join(benchmarks, g, "left").join(trig, g, "left")
    nb = (F.col("bought") == 0) & F.col("peer_frequency").isNotNull()

    def take(own: str, peer: str, cond: Column) -> Column:
        return F.when(cond, F.col(peer)).otherwise(F.col(own))

    has_peer = F.col("peer_cycle").isNotNull()
    out = rows.select(
        "codebelista", *group_cols, "tenure", "weight", "codtactica", "cuc", "tipotactica", "unidades",
        "offer_price", "bought",
        F.col("frequency").alias("own_frequency"),
        take("frequency", "peer_frequency", nb).cast("double").alias("frequency"),
        take("recency", "peer_recency", nb).cast("double").alias("recency"),
        "total", "average", "net_last6", "net_prev6", "net_yoy6",
        F.when((F.col("bought") == 0) & F.col("peer_trigger").isNotNull(), F.col("peer_trigger"))
        .otherwise(F.col("trigger_rate")).alias("trigger_rate"),
        take("cycle", "peer_cycle", has_peer).alias("cycle"),
        take("min_sale", "peer_min_sale", has_peer).alias("min_sale"),
        take("optimal_price", "peer_price", nb).alias("optimal_price"),
    )
    return out.withColumn("repurchase_gap", F.col("recency") - F.col("cycle")).withColumn(
        "price_gap", F.round(F.col("offer_price") - F.col("optimal_price"), 4)
    )


def _trend() -> Column:
    """Change of a repeat buyer's sales: against a year earlier, or the six campaigns before for newer sellers."""
    before = F.when(F.col("tenure") > 24, F.col("net_yoy6")).otherwise(F.col("net_prev6"))
    return F.when(F.col("own_frequency") > 1, F.col("net_last6") - before).otherwise(0.0)


def sales_gap(singles: DataFrame) -> DataFrame:
    """The sales a single offer could add: the total if bought in one campaign,
    the average (with its trend) if in several, the peer minimum sale if never."""
    gap = (
        F.when(F.col("own_frequency") == 1, F.col("total"))
        .when(F.col("own_frequency") > 1, F.col("average"))
        .otherwise(F.col("min_sale"))
    )
    return singles.withColumn("trend", _trend()).withColumn(
        "sales_gap", gap.cast("double")
    )


def bundle_rollup(grid: DataFrame, group_cols: Sequence[str] = PEER_GROUP) -> DataFrame:
    """One row per (seller, bundle): summed product totals, period sales, gaps and
    prices; averaged frequency, recency and trigger.

    Cycles take the ceiled group mean (zeros included) and a zero optimal price
    takes the floor, before rolling up. Sales gap = the bundle's average sale;
    price gap = sum of offer prices - summed optimal prices. The repurchase gap sums
    each bought product's recency less the seller's own cycle.
    """
    g = [*group_cols, "codtactica", "cuc"]
    rows = grid.where(F.col("tipotactica") == "Bundle")
    cyc = _group_means(rows, g, _gcycle=F.ceil(_mean(F.col("cycle"))))
    rows = rows.join(cyc, g, "left").withColumn("cycle", _zero("_gcycle").cast("double")).withColumn(
        "optimal_price",
        F.when(F.col("optimal_price") == 0, F.coalesce(F.col("floor_price"), F.lit(0.0))).otherwise(
            F.col("optimal_price")
        ),
    )
    return rows.groupBy("codebelista", *group_cols, "tenure", "codtactica", "tipotactica").agg(
        F.max("weight").alias("weight"),
        F.sum("unidades").alias("unidades"),
        F.max("bought").alias("bought"),
        F.max("frequency").cast("double").alias("frequency"),
        F.max("recency").cast("double").alias("recency"),
        F.max("bundle_total").alias("total"),
        F.sum("net_last6").alias("net_last6"),
        F.sum("net_prev6").alias("net_prev6"),
        F.sum("net_yoy6").alias("net_yoy6"),
        F.max("trigger_rate").alias("trigger_rate"),
        F.avg("cycle").alias("cycle"),
        F.max("min_sale").alias("min_sale"),
        F.sum("product_gap").alias("repurchase_gap"),
        F.sum("optimal_price").alias("optimal_price"),
        F.sum("offer_price").alias("offer_price"),
        F.max("average").alias("average"),
    ).withColumn("sales_gap", F.col("average")).withColumn(
        "price_gap", F.round(F.col("offer_price") - F.col("optimal_price"), 4)
    ).withColumn("own_frequency", F.col("frequency").cast("int")).withColumn("trend", _trend())


def bundle_peer_impute(bundles: DataFrame, group_cols: Sequence[str] = PEER_GROUP) -> DataFrame:
    """Zeros of bundle features replaced by peer-group means.

    Sales gap from the group's mean minimum sale, frequency and trigger from
    their means, recency from a mean counting zeros as 24; a zero optimal price
    takes the group's mean non-zero price gap.
    """
    g = [*group_cols, "codtactica"]
    means = _group_means(
        bundles, g,
        _m_min=_mean(F.col("min_sale")),
        _m_freq=_mean(F.col("frequency")),
        _m_trig=_mean(F.col("trigger_rate")),
        _m_rec=_mean(F.when(F.col("recency") == 0, NO_RECENCY).otherwise(F.col("recency"))),
        _m_gap=_mean(F.when(F.col("optimal_price") != 0, F.col("price_gap"))),
    )
    rows = bundles.join(means, g, "left")

    def fill(c: str, m: str) -> Column:
        return F.when((F.col(c) == 0) & F.col(m).isNotNull(), F.col(m)).otherwise(F.col(c))

    return rows.select(
        *[c for c in bundles.columns if c not in ("sales_gap", "frequency", "trigger_rate", "recency", "price_gap")],
        fill("sales_gap", "_m_min").alias("sales_gap"),
        fill("frequency", "_m_freq").alias("frequency"),
        fill("trigger_rate", "_m_trig").alias("trigger_rate"),
        fill("recency", "_m_rec").alias("recency"),
        F.when((F.col("optimal_price") == 0) & F.col("_m_gap").isNotNull(), F.col("_m_gap"))
        .otherwise(F.col("price_gap"))
        .alias("price_gap"),
    )


OFFER_FEATURES = (
    "codebelista", "codregion", "codcomportamientorolling", "tenure", "weight", "codtactica", "tipotactica",
    "unidades", "bought", "own_frequency", "frequency", "recency", "total", "average",
    "net_last6", "net_prev6", "net_yoy6", "trigger_rate", "cycle", "min_sale", "repurchase_gap",
    "optimal_price", "offer_price", "price_gap", "sales_gap", "trend",
)


def offer_features(singles: DataFrame, bundles: DataFrame) -> DataFrame:
    """One row per (seller, offer): single offers (one product each) and bundles."""
    cols = list(OFFER_FEATURES)
    single_rows = singles.groupBy(
        "codebelista", "codregion", "codcomportamientorolling", "tenure", "codtactica", "tipotactica",
    ).agg(
        F.max("weight").alias("weight"),
        F.sum("unidades").alias("unidades"),
        F.max("bought").alias("bought"),
        F.max("own_frequency").alias("own_frequency"),
        *[F.sum(c).alias(c) for c in ("total", "net_last6", "net_prev6", "net_yoy6", "repurchase_gap",
                                       "optimal_price", "offer_price", "sales_gap", "trend")],
        *[F.avg(c).alias(c) for c in ("frequency", "recency", "average", "trigger_rate", "cycle",
                                       "min_sale", "price_gap")],
    )
    return single_rows.select(*cols).unionByName(bundles.select(*cols))


def gift_adjustment(
    features: DataFrame,
    gifts: DataFrame,
    catalog: DataFrame,
    current_items: DataFrame,
    free_share: DataFrame,
) -> DataFrame:
    """Lower price gaps by the value of an offer's gifts and raise the trigger of
    offers with gifts by sqrt(free-line share) / 10.

    ``gifts``: the run's gift rows (codtactica, cuc, unidades). A gift's value
    is its units x the mean over its items of the highest positive list price.
    ``free_share``: per seller, campaigns with a free line / ordering campaigns.
    """
    items = current_items.select("codsap", F.trim("cuc").alias("cuc"))
    list_price = (
        catalog.where(F.col("precionormalmn") > 0)
        .groupBy("codsap")
        .agg(F.max("precionormalmn").cast("double").alias("_lp"))
        .join(items, "codsap")
        .groupBy("cuc")
        .agg(F.round(F.avg("_lp"), 2).alias("_unit_value"))
    )
    value = (
        gifts.join(list_price, "cuc", "left")
        .groupBy("codtactica")
        .agg(
            F.sum(F.col("unidades") * _zero("_unit_value")).alias("_gift_value"),
            F.count(F.lit(1)).alias("_gift_rows"),
        )
    )
    rows = features.join(F.broadcast(value), "codtactica", "left").join(free_share, "codebelista", "left")
    has_gift = F.col("_gift_rows").isNotNull()
    drop = F.col("_gift_value") / (F.col("_gift_rows") * F.col("unidades"))
    return rows.select(
        *[c for c in features.columns if c not in ("price_gap", "trigger_rate")],
        F.when(has_gift, F.col("price_gap") - drop).otherwise(F.col("price_gap")).alias("price_gap"),
        F.when(has_gift, F.col("trigger_rate") + F.sqrt(_zero("free_share")) / 10)
        .otherwise(F.col("trigger_rate"))
        .alias("trigger_rate"),
    )


def free_line_share(
    typed_lines: DataFrame,
    current_offer_types: DataFrame,
    ordering: DataFrame,
    country: str,
    last_closed: str,
) -> DataFrame:
    """Per seller: last-24 campaigns with a free line (net 0, units >= 1, own
    campaign, sale-type offer) / ordering campaigns."""
    p = last_closed
    types = current_offer_types.where(
        (F.col("pt_country") == country) & (F.col("codtipoprofit") == SALE_PROFIT_TYPE)
    ).select("codtipooferta")
    free = (
        typed_lines.where(
            (F.col("pt_country") == country)
            & F.col("aniocampana").between(shift_label(p, -23), p)
            & (F.col("aniocampana") == F.col("aniocampanaref"))
            & (F.col("realvtamnneto") == 0)
            & (F.col("realuuvendidas") >= 1)
        )
        .join(F.broadcast(types), "codtipooferta", "left_semi")
        .groupBy("codebelista")
        .agg(F.countDistinct("aniocampana").alias("_free"))
    )
    orders = ordering.groupBy("codebelista").agg(F.count(F.lit(1)).alias("_ordering"))
    return free.join(orders, "codebelista").select(
        "codebelista", (F.col("_free") / F.col("_ordering")).alias("free_share")
    )
