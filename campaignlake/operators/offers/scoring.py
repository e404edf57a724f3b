"""Scores: new-seller penetration lift and the standardized offer scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.calendar import campaign_ordinal, shift_label
from campaignlake.functions.stats import sigmoid, standardize, standardize_many
from campaignlake.operators.offers.cohorts import EXCLUDED_OFFER_TYPES, SALE_PROFIT_TYPE
from campaignlake.operators.offers.runs import run_of


def new_seller_lines(
    typed_lines: DataFrame,
    current_offer_types: DataFrame,
    catalog: DataFrame,
    current_items: DataFrame,
    products: DataFrame,
    country: str,
    last_closed: str,
    window: int = 17,
) -> DataFrame:
    """(codebelista, cuc, aniocampana) of counting lines in [P-window, P] of offered
    products that were in the catalogue (campaign, item, offer type)."""
    p = last_closed
    types = current_offer_types.where(
        (F.col("codtipoprofit") == SALE_PROFIT_TYPE)
        & ~F.col("codtipooferta").isin(*EXCLUDED_OFFER_TYPES)
    ).select("pt_country", "codtipooferta")
    cat = catalog.select(
        "aniocampana", F.col("codsap").alias("codproducto"), "codtipooferta"
    ).distinct()
    items = current_items.select(
        F.col("codsap").alias("_item"), F.trim("cuc").alias("cuc")
    ).join(F.broadcast(products.select("cuc").distinct()), "cuc", "left_semi")
    return (
        typed_lines.where(
            (F.col("pt_country") == country)
            & F.col("aniocampana").between(shift_label(p, -window), p)
            & (F.col("aniocampana") == F.col("aniocampanaref"))
            & (F.col("realvtamnneto") > 0)
        )
        .join(types, ["pt_country", "codtipooferta"], "left_semi")
        .join(cat, ["aniocampana", "codproducto", "codtipooferta"], "left_semi")
        .join(items, F.trim("codproducto") == F.col("_item"))
        .select("codebelista", "cuc", "aniocampana")
        .distinct()
    )


def penetration_lift(
    lines: DataFrame, transitions: DataFrame, offers: DataFrame, horizon: int = 2
) -> DataFrame:
    """Per offered product: share of steady vs unsteady new sellers buying it in
    [transition, transition + horizon], and lift = (c / u) * (c + u) / 2 (0 if u = 0).

    ``transitions`` is seller-sized; the buyer counts are aggregated per
    (product, class) before they meet the run-sized offer table.
    """
    t = transitions.select(
        "codebelista",
        "transition_class",
        campaign_ordinal("transition_campaign").alias("_t"),
    )
    buyers = (
        lines.withColumn("_o", campaign_ordinal("aniocampana"))
        .join(t, "codebelista")
        .where(F.col("_o").between(F.col("_t"), F.col("_t") + horizon))
        .select("codebelista", "transition_class", "cuc")
        .distinct()
        .groupBy("cuc")
        .agg(
            F.count(F.when(F.col("transition_class") == "steady", 1)).alias("_c"),
            F.count(F.when(F.col("transition_class") == "unsteady", 1)).alias("_u"),
        )
    )
    sizes = transitions.agg(
        F.count(F.when(F.col("transition_class") == "steady", 1)).alias("_cn"),
        F.count(F.when(F.col("transition_class") == "unsteady", 1)).alias("_un"),
    )
    paid = offers.select("codtactica", "cuc").distinct()
    c = F.when(F.col("_cn") > 0, F.coalesce(F.col("_c"), F.lit(0)) / F.col("_cn")).otherwise(0.0)
    u = F.when(F.col("_un") > 0, F.coalesce(F.col("_u"), F.lit(0)) / F.col("_un")).otherwise(0.0)
    out = (
        F.broadcast(paid)
        .join(buyers, "cuc", "left")
        .crossJoin(F.broadcast(sizes))
        .select("codtactica", "cuc", c.cast("double").alias("steady_share"), u.cast("double").alias("unsteady_share"))
    )
    lift = F.when(
        F.col("unsteady_share") == 0, F.lit(0.0)
    ).otherwise(
        (F.col("steady_share") / F.col("unsteady_share"))
        * (F.col("steady_share") + F.col("unsteady_share"))
        / 2
    )
    return out.withColumn("lift", lift)


def default_offer_score(lift: DataFrame, offers: DataFrame) -> DataFrame:
    """Seller-independent score per offer: sigmoid(z(z(lift) + z(price))) x units.

    Lift and price are standardized over the run's offer rows; a bundle takes the
    best of its products.
    """
    rows = (
        offers.select("codtactica", "cuc", "unidades", F.col("preciooferta").alias("price"))
        .join(lift.select("codtactica", "cuc", "lift"), ["codtactica", "cuc"], "left")
        .fillna({"lift": 0.0})
    )
    rows = rows.withColumn("_run", run_of(F.col("codtactica")))
    z = standardize(standardize(rows, "lift", "_zl", by=["_run"]), "price", "_zp", by=["_run"])
    z = standardize(z.withColumn("_sum", F.col("_zl") + F.col("_zp")), "_sum", "_z", by=["_run"])
    scored = z.withColumn("score", sigmoid(F.col("_z")) * F.col("unidades"))
    return scored.groupBy("codtactica").agg(F.max("score").alias("probability"))


def cannibalization_gap(features: DataFrame, group_cols: tuple[str, ...] = ("codregion", "codcomportamientorolling")) -> DataFrame:
    """A second sales gap that is -1 (suppressed) where the offer would displace a
    normal purchase: bought once and not yet due (repurchase gap <= 0), or bought
    repeatedly with a rising trend. Bundles left at 0 take the group's mean
    minimum sale."""
    displaces = ((F.col("own_frequency") == 1) & (F.col("repurchase_gap") <= 0)) | (
        (F.col("own_frequency") > 1) & (F.col("trend") > 0)
    )
    means = features.where(F.col("tipotactica") == "Bundle").groupBy(*group_cols, "codtactica").agg(
        (F.sum(F.col("min_sale") * F.col("weight")) / F.sum("weight")).alias("_m_min")
    )
    rows = features.join(means, [*group_cols, "codtactica"], "left")
    base = F.when(F.col("tipotactica") == "Bundle", F.col("average")).otherwise(F.col("sales_gap"))
    base = F.when(
        (F.col("tipotactica") == "Bundle") & (base == 0) & F.col("_m_min").isNotNull(), F.col("_m_min")
    ).otherwise(base)
    return rows.withColumn(
        "cannibalization_gap", F.when(displaces, F.lit(-1.0)).otherwise(base).cast("double")
    ).drop("_m_min")


def opportunity_score(features: DataFrame, cannibalization: bool = True) -> DataFrame:
    """Score each (seller, offer) of one or more runs; rows count by their ``weight``.

    Per run, over rows with a non-negative sales gap: z(frequency) - z(recency) + z(gap)
    - z(price gap) + z(trigger), where gap is the plain or the cannibalization
    gap (its -1 values included); that sum is standardized again over rows
    whose chosen gap is non-negative. score = sigmoid(z); probability =
    sigmoid(min(z x units, 700)). Suppressed rows stay, with 0.
    """
    gap = "cannibalization_gap" if cannibalization else "sales_gap"
    inside = F.col("sales_gap") >= 0
    z = standardize_many(
        features.withColumn("_run", run_of(F.col("codtactica"))),
        {"frequency": "_zf", "recency": "_zr", gap: "_zg", "price_gap": "_zp", "trigger_rate": "_zt"},
        where=inside,
        by=["_run"],
        weight="weight",
    )
    z = z.withColumn("_sum", F.col("_zf") - F.col("_zr") + F.col("_zg") - F.col("_zp") + F.col("_zt"))
    chosen = F.col(gap) >= 0
    z = standardize(z, "_sum", "_z", by=["_run"], where=chosen, weight="weight")
    keep = F.coalesce(chosen, F.lit(False))
    return z.select(
        *features.columns,
        F.when(keep, sigmoid(F.col("_z"))).otherwise(0.0).alias("score"),
        F.when(keep, sigmoid(F.least(F.col("_z") * F.col("unidades"), F.lit(700.0)))).otherwise(0.0).alias("probability"),
    )


def new_seller_score(
    cohort: DataFrame, offers: DataFrame, lift: DataFrame, recent_frequency: DataFrame
) -> DataFrame:
    """Score new sellers per offer: sigmoid(z(z(lift) - z(own frequency)) + z(price)) x units.

    Price is standardized over the run's offer rows, the rest over the seller x
    offer grid; a bundle takes the best of its products.
    """
    priced = offers.select("codtactica", "cuc", "unidades", F.col("preciooferta").cast("double").alias("price"))
    priced = standardize(priced.withColumn("_run", run_of(F.col("codtactica"))), "price", "_zp", by=["_run"])
    grid = (
        cohort.select("codebelista")
        .crossJoin(F.broadcast(priced))
        .join(F.broadcast(lift.select("codtactica", "cuc", "lift")), ["codtactica", "cuc"], "left")
        .join(recent_frequency, ["codebelista", "cuc"], "left")
        .fillna({"lift": 0.0, "own_frequency": 0})
    )
    z = standardize_many(grid, {"lift": "_zl", "own_frequency": "_zo"}, by=["_run"])
    z = standardize(z.withColumn("_d", F.col("_zl") - F.col("_zo")), "_d", "_zd", by=["_run"])
    scored = z.withColumn("probability", sigmoid(F.col("_zd") + F.col("_zp")) * F.col("unidades"))
    return scored.groupBy("codebelista", "codtactica").agg(F.max("probability").alias("probability"))
