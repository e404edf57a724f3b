"""Slot allocation of one run and the delivered offer feed.

Each lever has its own rule set: OPT fills top, forced and free slots after
overlap resolution; ODD ranks daily offers; OF picks final offers with a unit
price ceiling; SR allocates showroom offers in estimate mode. All of them work
per seller on (offer, probability) and return (codebelista, codtactica,
position) plus lever-specific columns; ``offer_feed`` turns any of them into
the delivery table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlake.operators.offers import allocation, runs
from campaignlake.plans.recommend import RunTables

# Placeholder seller code under which the default list for unscored sellers is delivered.
DEFAULT_SELLER = "XXXXXXXXX"
# Final-offer positions taken by ranks 1..3 per country (rank order -> position).
FINAL_OFFER_ORDER = {"MX": (2, 1, 3), "CR": (2, 1, 3), "BO": (1, 2, 3)}
DEFAULT_FINAL_OFFER_ORDER = (3, 1, 2)
FINAL_OFFER_POSITIONS = 12


def slot_counts(tables: RunTables, run: runs.Run) -> dict[str, int] | None:
    """The run's slot plan as plain numbers, or None when its slots do not add up and it must stop."""
    return tables.slot_plans.get(run.values())


def offer_products(tables: RunTables, run: runs.Run) -> DataFrame:
    rows = runs.run_rows(tables.params, run).where(F.col("preciooferta") > 0).select(
        "codtactica", F.trim("codcuc").alias("cuc")
    ).distinct()
    return rows


def top_offers(tables: RunTables, run: runs.Run) -> DataFrame:
    return runs.run_rows(tables.params, run).where(F.col("flagtop") == 1).select("codtactica").distinct()


def personalized(
    tables: RunTables, run: runs.Run, scores: DataFrame, resolve: bool = True, fill: bool = True
) -> DataFrame:
    """Lever OPT (and the other slot-based levers): top, free and forced slots."""
    plan = slot_counts(tables, run)
    if plan is None:
        return scores.limit(0).select(
            "codebelista", "codtactica", "probability",
            F.lit(None).cast("string").alias("slot_type"), F.lit(None).cast("int").alias("position"),
        )
    forced, barred = allocation.rule_pairs(runs.run_rows(tables.rules, run))
    return allocation.personalized_offers(
        scores, offer_products(tables, run), top_offers(tables, run),
        allocation.product_pairs(tables.items), forced, barred,
        plan["total_slots"], plan["top_slots"], plan["forced_slots"], plan["free_slots"],
        resolve=resolve, fill=fill,
    )


def default_list(tables: RunTables, run: runs.Run, default_scores: DataFrame) -> DataFrame:
    """The list for sellers without a score, under one placeholder seller: the
    slot rules on seller-independent scores, without overlap resolution or fill rounds."""
    scores = default_scores.select(
        F.lit(DEFAULT_SELLER).alias("codebelista"), "codtactica", "probability"
    )
    return personalized(tables, run, scores, resolve=False, fill=False)


def forced_and_free(tables: RunTables, run: runs.Run, scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The forced-slot and free-slot picks of a run, as separate tables."""
    picks = personalized(tables, run, scores)
    return picks.where(F.col("slot_type") == "forced"), picks.where(F.col("slot_type") == "free")


def daily(scores: DataFrame, tables: RunTables, run: runs.Run) -> DataFrame:
    plan = slot_counts(tables, run)
    n = plan["total_slots"] if plan else 0
    return allocation.daily_offers(scores.withColumnRenamed("probability", "score"), n)


def default_daily(default_scores: DataFrame) -> DataFrame:
    """Daily offers for sellers without a score: every offer of the run, under one placeholder seller."""
    scores = default_scores.select(F.lit(DEFAULT_SELLER).alias("codebelista"), "codtactica", F.col("probability").alias("score"))
    return allocation.daily_offers(scores, None)


def final_offers(
    tables: RunTables, run: runs.Run, scores: DataFrame, ceilings: DataFrame, n: int | None = None
) -> DataFrame:
    """Lever OF: after overlap resolution, the top ``n`` non-zero single offers,
    with link code and the seller's unit price ceiling (all-seller fallback).
    Offers without a ceiling drop out after ranking, leaving gaps."""
    plan = slot_counts(tables, run)
    n = n if n is not None else (plan["total_slots"] if plan else 0)
    rows = runs.run_rows(tables.params, run)
    singles = rows.where((F.col("tipotactica") == "Individual") & (F.col("preciooferta") > 0))
    links = singles.groupBy("codtactica").agg(
        F.max("codvinculoof").alias("codvinculoof"), F.max(F.trim("codcuc")).alias("cuc")
    )
    # Bundles and zero scores take part in overlap resolution and drop out after it.
    kept = allocation.resolve_overlaps(
        scores.select("codebelista", "codtactica", F.col("probability").alias("score")),
        offer_products(tables, run),
    )
    cands = scores.join(kept, ["codebelista", "codtactica"], "left_semi").join(
        links.select("codtactica"), "codtactica", "left_semi"
    )
    w = Window.partitionBy("codebelista").orderBy(F.col("probability").desc(), "codtactica")
    ranked = cands.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
    attrs = tables.items.groupBy(F.trim("cuc").alias("cuc")).agg(
        F.max("desmarca").alias("desmarca"), F.max("descategoria").alias("descategoria"),
        F.max("destipo").alias("destipo"),
    )
    g = ["desmarca", "descategoria", "destipo"]
    own = ceilings.where(F.col("codebelista").isNotNull()).select("codebelista", *g, F.col("price_ceiling").alias("_own"))
    fallback = ceilings.where(F.col("codebelista").isNull()).select(*g, F.col("price_ceiling").alias("_all"))
    out = (
        ranked.join(F.broadcast(links), "codtactica")
        .join(attrs, "cuc", "left")
        .join(own, ["codebelista", *g], "left")
        .join(F.broadcast(fallback), g, "left")
        .withColumn("price_ceiling", F.coalesce("_own", "_all").cast("decimal(18,4)"))
        .where(F.col("price_ceiling").isNotNull())
    )
    return out.select("codebelista", "codtactica", "probability", "position", "codvinculoof", "price_ceiling")


def showroom(tables: RunTables, run: runs.Run, scores: DataFrame, established: bool = True) -> DataFrame:
    """Lever SR, estimate mode: drop zeros and, for established sellers, each
    seller's third-ranked offer; then the slot rules without overlap resolution."""
    cands = scores.where(F.col("probability") != 0)
    if established:
        w = Window.partitionBy("codebelista").orderBy(F.col("probability").desc(), "codtactica")
        cands = cands.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") != 3).drop("_rank")
    return personalized(tables, run, cands, resolve=False, fill=True)


def final_offer_split(
    tables: RunTables, run: runs.Run, scores: DataFrame, positions: tuple[int, ...] | None = None
) -> tuple[DataFrame, DataFrame]:
    """A run's two linked lists: (personalized offers, final offers).

    After overlap resolution, ranks 1-3 take final-offer positions in the country's
    order. The first of these offers is moved: it leaves the seller's candidates before
    any slot is filled. The other two are copied. Positions 4-12 take the best non-zero
    offers that neither list uses.
    """
    order = positions or FINAL_OFFER_ORDER.get(run.country, DEFAULT_FINAL_OFFER_ORDER)
    pair = ["codebelista", "codtactica"]
    kept = allocation.resolve_overlaps(
        scores.select(*pair, F.col("probability").alias("score")), offer_products(tables, run)
    )
    cands = scores.where(F.col("probability") != 0).join(kept, pair, "left_semi").select(*pair, "probability")
    w = Window.partitionBy("codebelista").orderBy(F.col("probability").desc(), "codtactica")
    ranked = cands.withColumn("_rank", F.row_number().over(w)).checkpoint(eager=True)
    place = F.create_map(*[x for i, r in enumerate(order, start=1) for x in (F.lit(r), F.lit(i))])
    first = ranked.where(F.col("_rank").isin(*order)).select(
        *pair, "probability", place[F.col("_rank")].alias("position"),
        F.when(F.col("_rank") == order[0], F.lit("moved")).otherwise(F.lit("copied")).alias("origin"),
    )
    personal = personalized(
        tables, run, ranked.where(F.col("_rank") != order[0]).select(*pair, "probability"), resolve=False
    ).checkpoint(eager=True)
    unused = ranked.where(~F.col("_rank").isin(*order)).join(personal, pair, "left_anti")
    filled = unused.select(
        *pair, "probability", (F.row_number().over(w) + len(order)).alias("position"), F.lit("filled").alias("origin")
    ).where(F.col("position") <= FINAL_OFFER_POSITIONS)
    return personal, first.unionByName(filled)


def copied_final_offers(picks: DataFrame, most: int = 5) -> DataFrame:
    """Final offers of new sellers: their first ``most`` personalized or default offers again."""
    return picks.where(F.col("position") <= most)


def demand_estimate(tables: RunTables, run: runs.Run, assignments: DataFrame) -> DataFrame:
    """Distinct sellers assigned each offer, listed for each of its products (gifts
    included) with units, brand, category and type."""
    sellers = assignments.groupBy("codtactica").agg(F.countDistinct("codebelista").alias("sellers"))
    rows = runs.run_rows(tables.params, run).select(
        "codtactica", F.trim("codcuc").alias("cuc"), "unidades",
        F.when(F.col("preciooferta") == 0, F.lit("gift")).otherwise(F.lit("paid")).alias("kind"),
    ).distinct()
    attrs = tables.items.groupBy(F.trim("cuc").alias("cuc")).agg(
        F.max("desmarca").alias("desmarca"), F.max("descategoria").alias("descategoria"),
        F.max("destipo").alias("destipo"),
    )
    return rows.join(sellers, "codtactica").join(attrs, "cuc", "left").select(
        F.lit(run.country).alias("country"), F.lit(run.lever).alias("lever"), F.lit(run.target).alias("campaign"),
        F.lit(run.cohort).alias("cohort"), F.lit(run.profile).alias("profile"),
        "codtactica", "cuc", "kind", "unidades", "sellers", "desmarca", "descategoria", "destipo"
    )


def offer_feed(
    tables: RunTables,
    run: runs.Run,
    assignments: DataFrame,
    start_day: str | None = None,
    price_ceiling: str | None = None,
) -> DataFrame:
    """The delivery table: one row per assigned offer, shown by its parent product.

    ``assignments`` has (codebelista, codtactica, position) and optionally a
    start day and a price ceiling column.
    """
    rows = runs.run_rows(tables.params, run)
    parents = (
        rows.where(F.col("indicadorpadre") == 1)
        .groupBy("codtactica")
        .agg(
            F.min(F.trim("codcuc")).alias("product"),
            F.min("codventa").alias("sale_code"),
            F.max("codvinculoof").alias("link_code"),
            F.max("limunidades").alias("unit_limit"),
            F.max("flagultminuto").alias("last_minute"),
        )
    )
    target_items = (
        tables.catalog.where((F.col("pt_country") == run.lake_country) & (F.col("aniocampana") == run.target))
        .groupBy(F.col("codventa").alias("sale_code"))
        .agg(F.min("codsap").alias("item"))
    )
    day = F.col(start_day).cast("int") if start_day else F.lit(None).cast("int")
    ceiling = F.col(price_ceiling).cast("double") if price_ceiling else F.lit(None).cast("double")
    return (
        assignments.join(F.broadcast(parents), "codtactica")
        .join(target_items, "sale_code", "left")
        .select(
            F.lit(run.country).alias("country"),
            F.lit(run.lever).alias("lever"),
            F.lit(run.target).alias("campaign"),
            F.col("codebelista").alias("seller"),
            "product",
            "item",
            "sale_code",
            F.lit("IDP").alias("portal"),
            F.lit(run.cohort).alias("cohort"),
            F.lit(run.profile).alias("profile"),
            day.alias("start_day"),
            F.when(day.isNotNull(), 0).alias("end_day"),
            F.col("position").cast("int").alias("position"),
            F.lit(0).alias("manual"),
            F.col("link_code").cast("int").alias("link_code"),
            F.col("unit_limit").cast("int").alias("unit_limit"),
            F.col("last_minute").cast("int").alias("last_minute"),
            ceiling.alias("price_ceiling"),
        )
    )


def offer_catalog(tables: RunTables, run: runs.Run) -> DataFrame:
    """The run's offer rows split into paid and gift rows, expanded to items, with
    the product's name, brand and category, the target campaign's item for the
    offer's sale code, and the paid units per offer."""
    rows = runs.run_rows(tables.params, run).select(
        "codtactica", "tipotactica", F.trim("codcuc").alias("cuc"), "codventa", "unidades",
        "preciooferta", "indicadorpadre",
        F.when(F.col("preciooferta") > 0, F.lit("paid")).otherwise(F.lit("gift")).alias("kind"),
    ).distinct()
    names = tables.items.groupBy(F.trim("cuc").alias("cuc")).agg(
        F.max("descripcuc").alias("descripcuc"), F.max("desmarca").alias("desmarca"),
        F.max("descategoria").alias("descategoria"),
    )
    items = tables.items.select(F.trim("cuc").alias("cuc"), "codsap")
    target = (
        tables.catalog.where((F.col("pt_country") == run.lake_country) & (F.col("aniocampana") == run.target))
        .groupBy("codventa").agg(F.min("codsap").alias("target_item"))
    )
    paid_units = rows.where(F.col("kind") == "paid").groupBy("codtactica").agg(
        F.sum("unidades").alias("paid_units")
    )
    return (
        rows.join(items, "cuc", "left")
        .join(names, "cuc", "left")
        .join(target, "codventa", "left")
        .join(paid_units, "codtactica", "left")
        .select(
            "codtactica", "tipotactica", "kind", "cuc", "codsap", "descripcuc", "desmarca",
            "descategoria", "codventa", "target_item", "unidades", "preciooferta",
            "indicadorpadre", "paid_units",
        )
    )


LAUNCH_SECTION = "LAN"
# Magazine sections are delivered under their own lever code.
SECTION_LABELS = {"BPT": "OPM"}


def magazine(
    tables: RunTables,
    run: runs.Run,
    scores: DataFrame,
    sections: DataFrame,
    cohort: DataFrame,
    zones: list[str] | None = None,
) -> DataFrame:
    """Magazine-section lever: the slot rules over non-launch offers for sellers
    in ``zones`` (all zones when None), each pick labelled by its section.

    ``sections``: (codtactica, section) of the run's offers; ``cohort`` carries
    each seller's zone.
    """
    sellers = cohort.select("codebelista", F.trim("codzona").alias("_zone"))
    if zones is not None:
        sellers = sellers.where(F.col("_zone").isin([z.strip() for z in zones]))
    non_launch = sections.where(F.col("section") != LAUNCH_SECTION).select("codtactica", "section")
    cands = scores.join(sellers.select("codebelista"), "codebelista", "left_semi").join(
        F.broadcast(non_launch.select("codtactica")), "codtactica", "left_semi"
    )
    picks = personalized(tables, run, cands)
    label = F.coalesce(
        F.create_map(*[x for k, v in SECTION_LABELS.items() for x in (F.lit(k), F.lit(v))])[F.col("section")],
        F.col("section"),
    )
    return picks.join(F.broadcast(non_launch), "codtactica").withColumn("section", label)


def launch(
    tables: RunTables,
    run: runs.Run,
    scores: DataFrame,
    sections: DataFrame,
    default_scores: DataFrame | None = None,
) -> DataFrame:
    """Launch offers: their own overlap resolution and an uncapped ranking per
    seller; with ``default_scores`` (new-cohort runs) also the ranking for
    unscored sellers under the placeholder seller."""
    launches = sections.where(F.col("section") == LAUNCH_SECTION).select("codtactica")
    products = offer_products(tables, run).join(F.broadcast(launches), "codtactica", "left_semi")
    cands = scores.join(F.broadcast(launches), "codtactica", "left_semi").select("codebelista", "codtactica", "probability")
    # Zero scores are never kept, but count in the order products are visited.
    kept = allocation.resolve_overlaps(
        cands.select("codebelista", "codtactica", F.col("probability").alias("score")), products
    )
    ranked = cands.where(F.col("probability") != 0).join(kept, ["codebelista", "codtactica"], "left_semi")
    if default_scores is not None:
        ranked = ranked.unionByName(
            default_scores.join(F.broadcast(launches), "codtactica", "left_semi").select(
                F.lit(DEFAULT_SELLER).alias("codebelista"), "codtactica", "probability"
            )
        )
    w = Window.partitionBy("codebelista").orderBy(F.col("probability").desc(), "codtactica")
    return ranked.withColumn("position", F.row_number().over(w))
