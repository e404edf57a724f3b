"""Recommender runs: the run key, its offers, and the checks that must pass first.

A run is one (country, last closed campaign P, target campaign, cohort, lever,
profile, load-or-estimate) combination of the offer parameter table. Its offer
set is small (tens to hundreds of rows, bounded by what a catalogue can show), so
adaptive execution broadcasts run-level tables to the seller-sized joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.functions.stats import standardize

RUN_KEY = (
    "codpais", "aniocampanaproceso", "aniocampanaexpo", "tipoarp",
    "tipopersonalizacion", "perfil", "flagcarga",
)


@dataclass(frozen=True)
class Run:
    country: str  # upper case, as in the parameter tables
    last_closed: str  # P
    target: str
    cohort: str  # 'E' established, 'N' new sellers
    lever: str  # OPT, ODD, OF, SR, BPT
    profile: str = "X"
    load: int = 1

    @property
    def lake_country(self) -> str:
        """The country as lake partitions carry it (lower case)."""
        return self.country.lower()

    def values(self) -> tuple:
        return (
            self.country, self.last_closed, self.target, self.cohort,
            self.lever, self.profile, self.load,
        )

    def condition(self) -> Column:
        cond = None
        for column, value in zip(RUN_KEY, self.values()):
            term = F.col(column) == F.lit(value)
            cond = term if cond is None else cond & term
        return cond


    @property
    def offer_prefix(self) -> str:
        """What tells this run's offer codes from those of runs scored together with it."""
        return f"{self.lever}-{self.target}-{self.load}{RUN_SEPARATOR}"


#: Stands between run and offer code; no code of the parameter tables contains it.
RUN_SEPARATOR = "\x1f"


def run_of(offer: Column) -> Column:
    """The run part of an offer code, empty where only one run is scored."""
    return F.when(offer.contains(RUN_SEPARATOR), F.substring_index(offer, RUN_SEPARATOR, 1)).otherwise("")


def run_rows(params: DataFrame, run: Run) -> DataFrame:
    return params.where(run.condition())


def paid_offers(params: DataFrame, run: Run) -> DataFrame:
    """Distinct paid offer products of a run: (codtactica, cuc, tipotactica, unidades).

    Gift rows (price 0) are not products the seller is scored on.
    """
    return (
        run_rows(params, run)
        .where(F.col("preciooferta") > 0)
        .select(
            "codtactica",
            F.trim("codcuc").alias("cuc"),
            "tipotactica",
            "unidades",
        )
        .distinct()
    )


def offered_products(params: DataFrame, run: Run) -> DataFrame:
    return paid_offers(params, run).select("cuc").distinct()


def validate_offers(params: DataFrame, current_items: DataFrame) -> DataFrame:
    """Every finding that must stop a run, one row each (no rows: the run may go).

    All runs: no product at all, or products unknown to the item master
    (trailing blanks ignored). Load runs also: offers with several parent rows
    or none, and sale codes repeated among parent rows. Exact duplicate rows
    count in these sums, as they would be loaded.
    """
    key = list(RUN_KEY)
    runs = params.select(*key).distinct()
    has_product = (
        params.where(F.col("codcuc").isNotNull()).select(*key).distinct()
    )
    no_offers = runs.join(has_product, key, "left_anti").select(
        *key, F.lit("no_offers").alias("finding"), F.lit(None).cast("string").alias("detail")
    )
    known = current_items.select(F.rtrim("cuc").alias("_cuc")).where(F.col("_cuc").isNotNull()).distinct()
    products = params.where(F.col("codcuc").isNotNull()).select(*key, "codcuc").distinct()
    unknown = products.join(
        known, F.rtrim(products["codcuc"]) == known["_cuc"], "left_anti"
    ).select(*key, F.lit("unknown_product").alias("finding"), F.col("codcuc").alias("detail"))
    load = params.where(F.col("flagcarga") == 1)
    per_offer = load.groupBy(*key, "codtactica").agg(
        F.sum("indicadorpadre").alias("_parents"),
        F.max(F.when(F.col("indicadorpadre") == 1, 1).otherwise(0)).alias("_has_parent"),
    )
    several = per_offer.where(F.col("_parents") > 1).select(
        *key, F.lit("several_parents").alias("finding"), F.col("codtactica").alias("detail")
    )
    orphan = per_offer.where(F.col("_has_parent") == 0).select(
        *key, F.lit("no_parent").alias("finding"), F.col("codtactica").alias("detail")
    )
    repeated = (
        load.where(F.col("indicadorpadre") == 1)
        .groupBy(*key, "codventa")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*key, F.lit("repeated_sale_code").alias("finding"), F.col("codventa").alias("detail"))
    )
    return no_offers.unionByName(unknown).unionByName(several).unionByName(orphan).unionByName(repeated)


def slot_plan(params: DataFrame, rules: DataFrame) -> DataFrame:
    """Per run: total, top, forced and free slots; runs that do not add up get no row.

    Forced slots are the highest slot number a forcing rule (type 1) names;
    free = total - forced - top. A negative result stops the run.
    """
    key = list(RUN_KEY)
    slots = params.groupBy(*key).agg(
        F.coalesce(F.max("espacios"), F.lit(0)).alias("total_slots"),
        F.coalesce(F.max("espaciostop"), F.lit(0)).alias("top_slots"),
    )
    forced = (
        rules.where(F.col("tipoforzado") == 1)
        .groupBy(*key)
        .agg(F.max("vinculoespacio").alias("_forced"))
    )
    plan = slots.join(forced, key, "left").select(
        *key,
        F.col("total_slots").cast("int").alias("total_slots"),
        F.col("top_slots").cast("int").alias("top_slots"),
        F.coalesce(F.col("_forced"), F.lit(0)).cast("int").alias("forced_slots"),
    )
    plan = plan.withColumn(
        "free_slots",
        (F.col("total_slots") - F.col("forced_slots") - F.col("top_slots")).cast("int"),
    )
    return plan.where(F.col("free_slots") >= 0)


def standardize_offer_prices(params: DataFrame) -> DataFrame:
    """Per run, the rounded population z-score of each paid offer product's price."""
    key = list(RUN_KEY)
    rows = (
        params.where(F.col("preciooferta") > 0)
        .distinct()
        .select(*key, "codtactica", "codcuc", F.col("preciooferta").alias("x"))
        .distinct()
    )
    return standardize(rows, "x", "z_price", by=key).select(*key, "codtactica", "codcuc", "z_price")
