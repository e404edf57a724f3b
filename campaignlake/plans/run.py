"""A whole recommender run: checks, cohort, features, scores, slots and the offer feed."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.offers import allocation, runs
from campaignlake.plans import allocate
from campaignlake.plans.recommend import EstablishedScoring, NewSellerScoring, RunTables

# Brands and categories the unit price ceiling of lever OF is computed for.
CEILING_BRANDS = ("AURELIA", "BRISENA", "CORALYN")
CEILING_CATEGORIES = (
    "FRAGANCIAS", "MAQUILLAJE", "CUIDADO PERSONAL", "TRATAMIENTO FACIAL", "TRATAMIENTO CORPORAL",
)


#: Groups of runs that are scored side by side.
GROUPS_AT_ONCE = 4
#: Countries whose personalized runs deliver no final offers.
WITHOUT_FINAL_OFFERS = ("CL",)


def recommend(
    tables: RunTables, run: runs.Run, cannibalization: bool = True, final_offers: bool = False
) -> DataFrame:
    """Run the recommender for one run key.

    A load run returns its offer feed, an estimate run the demand for its offers
    (:func:`allocate.demand_estimate`). The run stops (no rows) when the offer checks
    find anything or its slots do not add up. Established runs score with
    purchase-history features, new runs with penetration lift; the lever picks the
    allocation rules. New-cohort slot-based and daily-offer runs also carry the default
    list for unscored sellers. With ``final_offers``, personalized runs deliver final
    offers too, under lever OF.
    """
    return _delivered(tables, _scoring(tables, [run], cannibalization), run, final_offers)


def _goes(tables: RunTables, run: runs.Run) -> bool:
    return run.values() not in tables.stopped and allocate.slot_counts(tables, run) is not None


def _scoring(tables: RunTables, group: list[runs.Run], cannibalization: bool) -> EstablishedScoring | NewSellerScoring:
    """Scores of runs that share country, campaigns, cohort and profile."""
    if group[0].cohort == "E":
        return EstablishedScoring(tables, group[0], cannibalization, tuple(group[1:]))
    return NewSellerScoring(tables, group[0], tuple(group[1:]))


def _delivered(
    tables: RunTables, scoring: EstablishedScoring | NewSellerScoring, run: runs.Run, final_offers: bool = False
) -> DataFrame:
    """What a run delivers, given the scores of its group."""
    if not _goes(tables, run) or (run.lever == "OF" and run.cohort != "E"):
        no_picks = tables.params.limit(0).select(
            F.lit(None).cast("string").alias("codebelista"), "codtactica", F.lit(1).alias("position")
        )
        return (allocate.offer_feed if run.load else allocate.demand_estimate)(tables, run, no_picks)
    scores = scoring.scores_of(run)
    default = scoring.default_scores_of(run) if isinstance(scoring, NewSellerScoring) else None
    if run.lever == "ODD":
        picks = allocate.daily(scores, tables, run)
        if default is not None:
            picks = picks.unionByName(allocate.default_daily(default))
        picks = picks.withColumnRenamed("offer_rank", "position")
        return allocate.offer_feed(tables, run, picks, start_day="start_day")
    if run.lever == "OF":
        target = tables.catalog.where(
            (F.col("pt_country") == run.lake_country) & (F.col("aniocampana") == run.target)
        )
        ceilings = allocation.unit_price_ceiling(
            tables.fact, tables.items, target, run.lake_country, run.last_closed,
            CEILING_BRANDS, CEILING_CATEGORIES,
        )
        picks = allocate.final_offers(tables, run, scores, ceilings)
        return allocate.offer_feed(tables, run, picks, price_ceiling="price_ceiling")
    final = None
    if run.lever == "SR":
        picks = allocate.showroom(tables, run, scores, established=run.cohort == "E")
    elif final_offers and run.cohort == "E" and run.country not in WITHOUT_FINAL_OFFERS:
        picks, final = allocate.final_offer_split(tables, run, scores)
    else:
        picks = allocate.personalized(tables, run, scores)
    if default is not None:
        picks = picks.unionByName(allocate.default_list(tables, run, default))
        if final_offers and run.lever != "SR" and run.country not in WITHOUT_FINAL_OFFERS:
            final = allocate.copied_final_offers(picks)
    if not run.load:
        return allocate.demand_estimate(tables, run, picks)
    feed = allocate.offer_feed(tables, run, picks)
    if final is not None:
        feed = feed.unionByName(allocate.offer_feed(tables, run, final).withColumn("lever", F.lit("OF")))
    return feed


def run_keys(params: DataFrame) -> list[runs.Run]:
    """Every run key of the offer parameters (run-level, a short list)."""
    rows = params.select(*runs.RUN_KEY).distinct().collect()
    return [
        runs.Run(r["codpais"], r["aniocampanaproceso"], r["aniocampanaexpo"], r["tipoarp"],
                 r["tipopersonalizacion"], r["perfil"], r["flagcarga"])
        for r in sorted(rows, key=lambda r: tuple(str(v) for v in r))
    ]


def _all_delivered(tables: RunTables, keys: list[runs.Run], cannibalization: bool) -> DataFrame:
    """What several runs of one kind deliver. Feeds are merged and the sales lines scanned once for all runs at
    one P, and runs of one country, cohort and profile are scored together.

    Such groups don't depend on each other. Their jobs are short next to the time it takes to plan them, so
    a few groups go side by side, and each run's rows are stored before they are put together.
    """
    if not keys:
        raise ValueError("no recommender runs to execute")
    tables = tables.merged_once()
    scanned: dict[str, RunTables] = {}
    groups: dict[tuple, list[runs.Run]] = {}
    for key in keys:
        groups.setdefault((key.last_closed, key.country, key.cohort, key.profile), []).append(key)
    pending = []
    for (last_closed, *_), group in groups.items():
        if last_closed not in scanned:
            scanned[last_closed] = tables.scanned_once(last_closed)
        shared = scanned[last_closed]
        pending.append((shared, [run for run in group if _goes(shared, run)] or group[:1]))

    def deliver(shared: RunTables, going: list[runs.Run]) -> list[DataFrame]:
        scoring = _scoring(shared, going, cannibalization)
        return [_delivered(shared, scoring, run).checkpoint(eager=True) for run in going]

    inherited = inheritable_thread_target(tables.params.sparkSession)
    with ThreadPoolExecutor(GROUPS_AT_ONCE) as pool:
        started = [pool.submit(inherited(deliver), *group) for group in pending]
        results = [rows for group in started for rows in group.result()]
    return reduce(DataFrame.unionByName, results)


def recommend_all(
    tables: RunTables, keys: list[runs.Run] | None = None, cannibalization: bool = True
) -> DataFrame:
    """The offer feeds of several runs (all load runs of the parameters by default).

    Runs are independent; each contributes its own feed, and a run that stops
    contributes nothing. Profiles are part of the run key, so profile runs
    1..n are simply n more keys.
    """
    keys = keys if keys is not None else run_keys(tables.params)
    return _all_delivered(tables, [k for k in keys if k.load], cannibalization)


def estimate_all(
    tables: RunTables, keys: list[runs.Run] | None = None, cannibalization: bool = True
) -> DataFrame:
    """The demand for the offers of several estimate runs (all of the parameters by default)."""
    keys = keys if keys is not None else run_keys(tables.params)
    return _all_delivered(tables, [k for k in keys if not k.load], cannibalization)
