"""Slot allocation: turn per-seller offer scores into each seller's offer list.

Sellers are independent once the global product visiting order is known, so
the sequential rules run as a fold over one seller's candidates: a single
shuffle by seller, then ``aggregate`` over a sorted array, all JVM-side. A
seller's candidates are bounded by the run's offer count, never by data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.functions.calendar import shift_label

# Default start day of the daily-offer ranks 1..6 (later ranks get none).
DEFAULT_DAY_SCHEDULE = (0, -1, 1, 2, 3, 4)

_EMPTY = "CAST(array() AS array<string>)"


def _let(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and binds it to ``name`` inside ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def product_visit_order(candidates: DataFrame) -> DataFrame:
    """(cuc, visit): products from most to fewest candidate rows, ties by code.

    Aggregated to one row per product before ranking, so the global window runs
    on a run-sized table.
    """
    counts = candidates.groupBy("cuc").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy(F.col("_rows").desc(), F.col("cuc").asc())
    return counts.select("cuc", F.row_number().over(w).alias("visit"))


def _fold_step() -> str:
    # Each intermediate value is bound once with _let, so a step costs a few
    # passes over the seller's offers instead of re-evaluating nested filters.
    pending = (
        "filter(e.offers, o -> NOT array_contains(acc.kept, o.offer) "
        "AND NOT array_contains(acc.rejected, o.offer))"
    )
    best = "array_max(transform(filter(pend, o -> o.score != 0), o -> o.score))"
    keep_best = (
        f"CASE WHEN b IS NULL THEN {_EMPTY} "
        "ELSE transform(filter(pend, o -> o.score != 0 AND o.score = b), o -> o.offer) END"
    )
    new_kept = f"CASE WHEN array_contains(acc.kp, e.cuc) THEN {_EMPTY} ELSE {_let(best, 'b', keep_best)} END"
    partial = (
        "named_struct("
        "'kept', concat(acc.kept, nk), "
        "'rejected', concat(acc.rejected, transform(filter(pend, o -> NOT array_contains(nk, o.offer)), o -> o.offer)), "
        "'kp', array_distinct(concat(acc.kp, flatten(transform(filter(pend, o -> array_contains(nk, o.offer)), o -> o.prods)))))"
    )
    # Offers still pending anywhere in the seller's list that share a product
    # with a kept offer are rejected too.
    final = (
        "named_struct('kept', st.kept, 'rejected', concat(st.rejected, transform(filter(all_offers, "
        "a -> NOT array_contains(st.kept, a.offer) AND NOT array_contains(st.rejected, a.offer) "
        "AND arrays_overlap(a.prods, st.kp)), a -> a.offer)), 'kp', st.kp)"
    )
    return _let(pending, "pend", _let(new_kept, "nk", _let(partial, "st", final)))


def resolve_overlaps(scores: DataFrame, offers: DataFrame) -> DataFrame:
    """Per seller, keep at most one offer per product, visiting products in a fixed order.

    ``scores``: (codebelista, codtactica, score). ``offers``: the run's
    (codtactica, cuc) products, run-sized. At each product, if no kept offer
    has it, the best pending non-zero offers containing it are kept (all on a
    tie); every other pending offer containing it is rejected, and so is every
    pending offer sharing a product with a kept offer. Returns the kept
    (codebelista, codtactica).
    """
    products = offers.select("codtactica", "cuc").distinct()
    prods = products.groupBy("codtactica").agg(F.sort_array(F.collect_set("cuc")).alias("prods"))
    run_offers = F.broadcast(products.join(prods, "codtactica"))
    candidates = scores.join(run_offers, "codtactica")
    order = F.broadcast(product_visit_order(candidates))
    # One shuffle by seller serves both groupings below (seller first in both).
    per_product = (
        candidates.join(order, "cuc")
        .repartition("codebelista")
        .groupBy("codebelista", "visit", "cuc")
        .agg(
            F.collect_list(
                F.struct(
                    F.col("codtactica").alias("offer"),
                    F.col("score").cast("double").alias("score"),
                    "prods",
                )
            ).alias("offers")
        )
    )
    per_seller = per_product.groupBy("codebelista").agg(
        F.sort_array(F.collect_list(F.struct("visit", "cuc", "offers"))).alias("items")
    )
    all_offers = (
        "array_distinct(flatten(transform(items, i -> "
        "transform(i.offers, o -> named_struct('offer', o.offer, 'prods', o.prods)))))"
    )
    init = f"named_struct('kept', {_EMPTY}, 'rejected', {_EMPTY}, 'kp', {_EMPTY})"
    folded = per_seller.select(
        "codebelista",
        F.expr(all_offers).alias("all_offers"),
        "items",
    ).select(
        "codebelista",
        F.expr(f"aggregate(items, {init}, (acc, e) -> {_fold_step()})").alias("state"),
    )
    return folded.select(
        "codebelista", F.explode("state.kept").alias("codtactica")
    ).distinct()


def top_slots(kept_scores: DataFrame, top_offers: DataFrame, k: int) -> DataFrame:
    """The ``k`` best non-zero kept offers flagged top, per seller, with their position."""
    w = Window.partitionBy("codebelista").orderBy(F.col("score").desc(), F.col("codtactica").asc())
    return (
        kept_scores.join(F.broadcast(top_offers.select("codtactica").distinct()), "codtactica", "left_semi")
        .where(F.col("score") != 0)
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("codebelista", "codtactica", F.col("position").cast("int"))
    )


def daily_offers(
    scores: DataFrame, n: int | None, schedule: tuple[int, ...] = DEFAULT_DAY_SCHEDULE
) -> DataFrame:
    """Daily-offer lever: each seller's top ``n`` offers (all if None), zeros included, with start day.

    Ranks map to start days through ``schedule``; later ranks get NULL. The rank
    filter compares with a literal, so Spark plans a per-seller group limit.
    """
    w = Window.partitionBy("codebelista").orderBy(F.col("score").desc(), F.col("codtactica").asc())
    days = F.array(*[F.lit(d) for d in schedule])
    ranked = scores.withColumn("offer_rank", F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col("offer_rank") <= n)
    return ranked.select(
        "codebelista",
        "codtactica",
        F.col("offer_rank").cast("int"),
        F.when(F.col("offer_rank") <= len(schedule), F.element_at(days, F.col("offer_rank")))
        .cast("int")
        .alias("start_day"),
    )


def unit_price_ceiling(
    fact: DataFrame,
    current_items: DataFrame,
    target_catalog: DataFrame,
    country: str,
    last_closed: str,
    brands: tuple[str, ...],
    categories: tuple[str, ...],
    history: int = 6,
    spread: float = 1.5,
) -> DataFrame:
    """Ceiling on catalogue value per unit: mean + ``spread`` population deviations.

    Per (seller, brand, category, type) over own-campaign lines of the last
    ``history`` campaigns, plus an all-seller fallback row per group (seller
    NULL). Only groups with an item in the target catalogue count.
    """
    p = last_closed
    attrs = current_items.select(
        F.col("codsap").alias("_item"), "desmarca", "descategoria", "destipo"
    ).where(F.col("desmarca").isin(*brands) & F.col("descategoria").isin(*categories))
    groups = (
        target_catalog.select(F.col("codsap").alias("_item"))
        .join(attrs, "_item")
        .select("desmarca", "descategoria", "destipo")
        .distinct()
    )
    lines = fact.where(
        (F.col("pt_country") == country)
        & F.col("aniocampana").between(shift_label(p, -(history - 1)), p)
        & (F.col("aniocampana") == F.col("aniocampanaref"))
        & (F.col("realuuvendidas") > 0)
        & (F.col("realvtamncatalogo") > 0)
    ).select(
        "codebelista",
        F.trim("codsap").alias("_item"),
        (F.col("realvtamncatalogo").cast("double") / F.col("realuuvendidas")).alias("v"),
    )
    g = ["desmarca", "descategoria", "destipo"]
    in_groups = None
    for c in g:
        term = F.col(f"v.{c}").eqNullSafe(F.col(f"g.{c}"))
        in_groups = term if in_groups is None else in_groups & term
    # Groups are bounded by brands x categories x types of one catalogue.
    valued = (
        lines.join(attrs, "_item")
        .alias("v")
        .join(F.broadcast(groups).alias("g"), in_groups, "left_semi")
    )
    stats = [
        F.count(F.lit(1)).alias("lines"),
        (F.avg("v") + spread * F.stddev_pop("v")).alias("price_ceiling"),
    ]
    per_seller = valued.where(F.col("codebelista").isNotNull()).groupBy("codebelista", *g).agg(*stats)
    fallback = valued.groupBy(*g).agg(*stats).select(
        F.lit(None).cast("string").alias("codebelista"), *g, "lines", "price_ceiling"
    )
    return per_seller.unionByName(fallback)


def product_pairs(current_items: DataFrame) -> DataFrame:
    """(cuc, pair): each product's brand-category pair, upper-cased and trimmed.

    A product takes the greatest brand and category over its items.
    """
    return (
        current_items.groupBy(F.trim("cuc").alias("cuc"))
        .agg(F.max("desmarca").alias("_brand"), F.max("descategoria").alias("_category"))
        .select("cuc", _pair("_brand", "_category").alias("pair"))
    )


def _pair(brand: str, category: str):
    return F.concat_ws("|", F.upper(F.trim(brand)), F.upper(F.trim(category)))


def rule_pairs(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(forced slots: one row with a sorted array of (slot, pairs)), (barred pairs)."""
    forced = (
        rules.where(F.col("tipoforzado") == 1)
        .groupBy("vinculoespacio")
        .agg(F.array_distinct(F.collect_list(_pair("marca", "categoria"))).alias("pairs"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("vinculoespacio").alias("slot"), "pairs"))).alias("slots"))
    )
    barred = rules.where(F.col("tipoforzado") == 0).select(_pair("marca", "categoria").alias("pair")).distinct()
    return forced, barred


_FORCED_CHOICE = (
    "try_element_at(filter(cands, c -> NOT array_contains(transform(acc, x -> x.offer), c.offer) "
    "AND arrays_overlap(c.pairs, s.pairs)), 1)"
)
_FORCED_STEP = _let(
    _FORCED_CHOICE,
    "ch",
    "CASE WHEN ch IS NULL THEN acc ELSE concat(acc, array(named_struct("
    "'offer', ch.offer, 'slot', s.slot, 'probability', ch.probability))) END",
)


def forced_slots(candidates: DataFrame, offer_pairs: DataFrame, forced: DataFrame) -> DataFrame:
    """Fill each forced slot in order with the best unpicked offer having a product
    of one of the slot's brand-category pairs.

    ``candidates``: (codebelista, codtactica, probability), non-zero and not top.
    ``offer_pairs``: (codtactica, pair) of the run. ``forced``: one row of slots.
    Returns (codebelista, codtactica, slot, probability).
    """
    pairs = offer_pairs.groupBy("codtactica").agg(F.collect_set("pair").alias("pairs"))
    per_seller = (
        candidates.join(F.broadcast(pairs), "codtactica")
        .groupBy("codebelista")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        (-F.col("probability")).alias("neg"),
                        F.col("codtactica").alias("offer"),
                        "probability",
                        "pairs",
                    )
                )
            ).alias("cands")
        )
        .crossJoin(F.broadcast(forced))
    )
    empty = "CAST(array() AS array<struct<offer:string,slot:int,probability:double>>)"
    picked = per_seller.select(
        "codebelista", F.expr(f"aggregate(slots, {empty}, (acc, s) -> {_FORCED_STEP})").alias("p")
    )
    return picked.select("codebelista", F.explode("p").alias("x")).select(
        "codebelista",
        F.col("x.offer").alias("codtactica"),
        F.col("x.slot").alias("slot"),
        F.col("x.probability").alias("probability"),
    )


def _free_step(total_minus_top: int, free: int) -> str:
    available = (
        "filter(rows, c -> NOT exists(acc.picked, p -> p.offer = c.offer AND p.product = c.product) "
        "AND NOT exists(acc.blocked, q -> q.product = c.product AND q.owner != c.offer))"
    )
    offers = "size(array_distinct(transform(acc.picked, p -> p.offer)))"
    allowed = (
        f"(r <= {free} OR ((forced_count + {offers}) > 0 AND (forced_count + {offers}) < {total_minus_top}))"
    )
    pick = (
        "CASE WHEN bst IS NULL THEN acc ELSE named_struct("
        "'picked', concat(acc.picked, array(named_struct('offer', bst.offer, 'product', bst.product, "
        "'probability', bst.probability))), "
        "'blocked', concat(acc.blocked, array(named_struct('product', bst.product, 'owner', bst.offer)))) END"
    )
    return f"CASE WHEN NOT {allowed} THEN acc ELSE {_let(f'try_element_at({available}, 1)', 'bst', pick)} END"


def free_slots(
    candidates: DataFrame,
    offer_products: DataFrame,
    offer_pairs: DataFrame,
    barred: DataFrame,
    forced_picks: DataFrame,
    total: int,
    top: int,
    forced: int,
    free: int,
    fill: bool = True,
) -> DataFrame:
    """Fill free slots round by round with the best (offer, product) row.

    Barred pairs' rows are removed first. Each round picks the best remaining
    row and removes the unpicked rows of other offers holding its product, so
    a k-product bundle can take k rounds. With ``fill``, up to ``forced`` more
    rounds serve sellers with at least one forced or free pick but fewer than
    total - top offers. Returns (codebelista, codtactica, probability).
    """
    rows = (
        candidates.join(forced_picks.select("codebelista", "codtactica"), ["codebelista", "codtactica"], "left_anti")
        .join(F.broadcast(offer_products.select("codtactica", "cuc")), "codtactica")
        .join(F.broadcast(offer_pairs.select("cuc", "pair").distinct()), "cuc", "left")
        .join(F.broadcast(barred), "pair", "left_anti")
    )
    counts = forced_picks.groupBy("codebelista").agg(F.count(F.lit(1)).alias("forced_count"))
    per_seller = (
        rows.groupBy("codebelista")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        (-F.col("probability")).alias("neg"),
                        F.col("codtactica").alias("offer"),
                        F.col("cuc").alias("product"),
                        "probability",
                    )
                )
            ).alias("rows")
        )
        .join(counts, "codebelista", "left")
        .fillna({"forced_count": 0})
    )
    rounds = free + (forced if fill else 0)
    if rounds <= 0:
        return candidates.limit(0).select("codebelista", "codtactica", "probability")
    init = (
        "named_struct('picked', CAST(array() AS array<struct<offer:string,product:string,probability:double>>), "
        "'blocked', CAST(array() AS array<struct<product:string,owner:string>>))"
    )
    folded = per_seller.select(
        "codebelista",
        F.expr(
            f"aggregate(sequence(1, {rounds}), {init}, (acc, r) -> {_free_step(total - top, free)})"
        ).alias("state"),
    )
    return (
        folded.select("codebelista", F.explode("state.picked").alias("x"))
        .select("codebelista", F.col("x.offer").alias("codtactica"), F.col("x.probability").alias("probability"))
        .distinct()
    )


def personalized_offers(
    scores: DataFrame,
    offer_products: DataFrame,
    top_offers: DataFrame,
    product_pair: DataFrame,
    forced: DataFrame,
    barred: DataFrame,
    total: int,
    top: int,
    n_forced: int,
    free: int,
    resolve: bool = True,
    fill: bool = True,
) -> DataFrame:
    """A seller's offer list: top, then free, then forced slots, numbered by
    probability within each. Returns (codebelista, codtactica, slot_type, position, probability).

    ``offer_products``: the run's (codtactica, cuc); ``top_offers``: offers
    flagged top; ``product_pair``: (cuc, pair) from :func:`product_pairs`;
    ``forced`` and ``barred`` from :func:`rule_pairs`.
    """
    prod_pairs = product_pair.join(
        F.broadcast(offer_products.select("cuc").distinct()), "cuc", "left_semi"
    )
    offer_pairs = offer_products.select("codtactica", "cuc").join(prod_pairs, "cuc").select(
        "codtactica", "pair"
    )
    scores = scores.select("codebelista", "codtactica", "probability")
    cands = scores.where(F.col("probability") != 0)
    if resolve:
        # Offers with a zero score are never kept, but count in the order products are visited.
        kept = resolve_overlaps(scores.withColumnRenamed("probability", "score"), offer_products)
        cands = cands.join(kept, ["codebelista", "codtactica"], "left_semi")
    # Top, forced and free slots all read the candidates: materialize them once.
    cands = cands.checkpoint(eager=True)
    tops = top_slots(cands.withColumnRenamed("probability", "score"), top_offers, top)
    tops = tops.join(cands, ["codebelista", "codtactica"]).select(
        "codebelista", "codtactica", "probability", F.lit("top").alias("slot_type"), F.lit(1).alias("_block")
    )
    rest = cands.join(F.broadcast(top_offers.select("codtactica").distinct()), "codtactica", "left_anti")
    forced_picks = forced_slots(rest, offer_pairs, forced)
    frees = free_slots(rest, offer_products, prod_pairs, barred, forced_picks, total, top,
                       n_forced, free, fill)
    picks = (
        tops.unionByName(frees.select("codebelista", "codtactica", "probability",
                                      F.lit("free").alias("slot_type"), F.lit(2).alias("_block")))
        .unionByName(forced_picks.select("codebelista", "codtactica", "probability",
                                         F.lit("forced").alias("slot_type"), F.lit(3).alias("_block")))
    )
    w = Window.partitionBy("codebelista").orderBy("_block", F.col("probability").desc(), "codtactica")
    return picks.withColumn("position", F.row_number().over(w)).drop("_block")
