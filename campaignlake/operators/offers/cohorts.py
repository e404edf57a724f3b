"""Who the recommender scores: seller cohorts and the sales that count for features.

All windows are expressed relative to P, the last closed campaign, through the
campaign calendar; campaign labels compare as text, which orders them
correctly because they are fixed-width ``YYYYCC``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.functions import parse
from campaignlake.functions.calendar import campaign_diff, campaign_shift, shift_label

# Offer types whose sales never count for features: prizes, samples, incentives.
EXCLUDED_OFFER_TYPES = ("030", "040", "051")
SALE_PROFIT_TYPE = "01"


def _between(column: str, first: str, last: str):
    return F.col(column).between(F.lit(first), F.lit(last))


def _sale_offer_types(current_offer_types: DataFrame) -> DataFrame:
    return current_offer_types.where(F.col("codtipoprofit") == SALE_PROFIT_TYPE).select(
        "pt_country", "codtipooferta"
    )


def seller_cohorts(
    current_sellers: DataFrame,
    current_status: DataFrame,
    typed_lines: DataFrame,
    current_offer_types: DataFrame,
    current_territories: DataFrame,
    last_closed: str,
) -> DataFrame:
    """New ('N') and established ('E') sellers of every country at P.

    New: joined in [P-3, P] with any status row. Established: positive net
    sales over [P-2, P] on own-campaign lines of sale-type offers, or joined
    in [P-5, P-4] with any status row; never also new. Members need a status
    row at P whose territory has a geography row at P, which supplies region,
    zone and segment.
    """
    p = last_closed
    key = ["pt_country", "codebelista"]
    sellers = current_sellers.select(*key, "aniocampanaingreso")
    with_status = current_status.select(*key).distinct()
    joined = F.col("aniocampanaingreso")
    new = sellers.where(joined.between(shift_label(p, -3), p)).join(with_status, key, "left_semi")
    late_joiners = sellers.where(
        joined.between(shift_label(p, -5), shift_label(p, -4))
    ).join(with_status, key, "left_semi")
    buyers = (
        typed_lines.where(
            _between("aniocampana", shift_label(p, -2), p)
            & (F.col("aniocampana") == F.col("aniocampanaref"))
        )
        .join(_sale_offer_types(current_offer_types), ["pt_country", "codtipooferta"], "left_semi")
        .groupBy(*key)
        .agg(F.sum("realvtamnneto").alias("_net"))
        .where(F.col("_net") > 0)
        .select(*key)
    )
    established = (
        buyers.unionByName(late_joiners.select(*key)).distinct().join(new, key, "left_anti")
    )
    members = new.select(*key, F.lit("N").alias("cohort")).unionByName(
        established.select(*key, F.lit("E").alias("cohort"))
    )
    return with_attributes(members, current_sellers, current_status, current_territories, p)


def with_attributes(
    members: DataFrame,
    current_sellers: DataFrame,
    current_status: DataFrame,
    current_territories: DataFrame,
    last_closed: str,
) -> DataFrame:
    """Cohort members with region, zone, segment and tenure at P.

    Members need to be current sellers with a status row at P whose territory
    has a geography row at P; others drop.
    """
    p = last_closed
    key = ["pt_country", "codebelista"]
    sellers = current_sellers.select(*key, "aniocampanaingreso")
    at_p = current_status.where(F.col("aniocampana") == p).select(
        *key, "codterritorio", "codcomportamientorolling"
    )
    places = current_territories.where(F.col("aniocampana") == p).select(
        "pt_country", "codterritorio", "codregion", "desregion", "codzona", "deszona"
    )
    out = (
        members.join(sellers, key)
        .join(at_p, key)
        .join(places, ["pt_country", "codterritorio"])
    )
    return out.select(
        "pt_country",
        "codebelista",
        "cohort",
        "codregion",
        "desregion",
        "codzona",
        "deszona",
        parse.to_int("codcomportamientorolling").alias("codcomportamientorolling"),
        (campaign_diff(F.lit(p), F.col("aniocampanaingreso")) + 1).cast("int").alias("tenure"),
    )


def profile_cohort(
    profiles: DataFrame,
    current_sellers: DataFrame,
    current_status: DataFrame,
    current_territories: DataFrame,
    last_closed: str,
    profile: int,
) -> DataFrame:
    """Sellers holding external profile ``profile`` at P, all treated as established.

    ``profiles``: (pt_country, aniocampana, codebelista, perfil) as the profile
    model writes it.
    """
    members = (
        profiles.where((F.col("aniocampana") == last_closed) & (F.col("perfil") == profile))
        .select("pt_country", "codebelista")
        .distinct()
        .withColumn("cohort", F.lit("E"))
    )
    return with_attributes(members, current_sellers, current_status, current_territories, last_closed)


def qualifying_sales(
    typed_lines: DataFrame,
    cohort: DataFrame,
    current_items: DataFrame,
    current_offer_types: DataFrame,
    products: DataFrame,
    country: str,
    last_closed: str,
    history: int = 24,
) -> DataFrame:
    """The cohort's lines that count for features over the last ``history`` campaigns.

    Own-campaign lines with positive net sales, of sale-type offers other than
    prizes, samples and incentives, whose item belongs to an offered product.
    A line counts once even when its product is in several offers (the offer
    join happens later, on aggregated features). ``cohort`` holds
    (pt_country, codebelista); ``products`` holds the offered ``cuc`` values.
    """
    p = last_closed
    lines = typed_lines.where(
        (F.col("pt_country") == country)
        & _between("aniocampana", shift_label(p, -(history - 1)), p)
        & (F.col("aniocampana") == F.col("aniocampanaref"))
        & (F.col("realvtamnneto") > 0)
    )
    types = _sale_offer_types(current_offer_types).where(
        ~F.col("codtipooferta").isin(*EXCLUDED_OFFER_TYPES)
    )
    items = current_items.select(
        F.col("codsap").alias("_item"), F.trim("cuc").alias("cuc")
    ).join(F.broadcast(products.select("cuc").distinct()), "cuc", "left_semi")
    return (
        lines.join(types, ["pt_country", "codtipooferta"], "left_semi")
        .join(cohort.select("pt_country", "codebelista"), ["pt_country", "codebelista"], "left_semi")
        .withColumn("codsap", F.trim("codproducto"))
        .join(items, F.col("codsap") == F.col("_item"))
        .select(
            "codebelista", "aniocampana", "nrodocumento", "codsap", "cuc",
            "codtipooferta", "codventa", "realuuvendidas", "realvtamnneto",
        )
    )


def cohort_transition(
    current_sellers: DataFrame, current_status: DataFrame, last_closed: str,
    window: int = 17, new_label: str = "Nuevas",
    steady: tuple[str, ...] = ("Constantes 1", "Constantes 2"),
    unsteady: tuple[str, ...] = ("Inconstantes",),
) -> DataFrame:
    """Recently joined sellers classed by their segment right after their new period.

    For sellers who joined in [P-window, P]: N is their last campaign labelled
    new; the campaign after N decides steady or unsteady. The next-campaign
    lookup is an equi-join on (country, seller, campaign label).
    """
    p = last_closed
    key = ["pt_country", "codebelista"]
    recent = current_sellers.where(
        F.col("aniocampanaingreso").between(shift_label(p, -window), p)
    ).select(*key)
    last_new = (
        current_status.where(F.col("descomportamientorolling") == new_label)
        .join(recent, key, "left_semi")
        .groupBy(*key)
        .agg(F.max("aniocampana").alias("_last_new"))
        .select(*key, campaign_shift("_last_new", 1).alias("transition_campaign"))
    )
    nxt = current_status.select(
        *key,
        F.col("aniocampana").alias("transition_campaign"),
        F.col("descomportamientorolling").alias("_segment"),
    )
    cls = (
        F.when(F.col("_segment").isin(*steady), "steady")
        .when(F.col("_segment").isin(*unsteady), "unsteady")
    )
    return (
        last_new.join(nxt, [*key, "transition_campaign"])
        .select(*key, "transition_campaign", cls.alias("transition_class"))
        .where(F.col("transition_class").isNotNull())
    )
