"""Recommender runs, composed from the offer operators.

``EstablishedScoring`` builds the established cohort's features and scores;
``NewSellerScoring`` the new cohort's. Intermediate tables that several later
stages read twice or more (qualifying sales, the feature grid, the offer
features) are checkpointed to the session's checkpoint folder: that cuts the
lineage, so a lost executor recomputes from the checkpoint instead of from the
raw feeds, and each standardization pass reads a materialized table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlake.functions.calendar import shift_label
from campaignlake.operators import dimensions as dims
from campaignlake.operators.offers import cohorts, features, peers, runs, scoring
from campaignlake.operators.sales import fact_sales, typed_sale_lines
from campaignlake.plans.current import SALES_AMOUNTS, current
from campaignlake.sources import feeds as fd


@dataclass
class RunTables:
    """Current input tables of a recommender run (merged landing feeds)."""

    lines: DataFrame
    sellers: DataFrame
    status: DataFrame
    offer_types: DataFrame
    territories: DataFrame
    items: DataFrame
    catalog: DataFrame
    invoices: DataFrame
    status_codes: DataFrame
    params: DataFrame
    rules: DataFrame
    fact: DataFrame
    profiles: DataFrame
    members: DataFrame | None = None  # cohorts of all countries at P, where they were computed before

    @classmethod
    def from_landing(cls, spark: SparkSession, base_dir: str) -> RunTables:
        def cur(feed: fd.Feed, *used: str) -> DataFrame:
            return current(spark, base_dir, feed, used or None)

        raw_lines, raw_catalog = cur(fd.SALE_LINES, *SALES_AMOUNTS), cur(fd.CATALOG)
        return cls(
            lines=typed_sale_lines(raw_lines),
            sellers=cur(fd.SELLERS, "aniocampanaingreso"),
            status=cur(fd.SELLER_STATUS),
            offer_types=cur(fd.OFFER_TYPES),
            territories=cur(fd.TERRITORIES),
            items=cur(fd.PRODUCTS),
            catalog=dims.dim_catalog(raw_catalog),
            invoices=cur(fd.INVOICES, "codebelista", "canalingreso"),
            status_codes=cur(fd.STATUS_CODES),
            params=fd.read_table(spark, base_dir, "offer_params"),
            rules=fd.read_table(spark, base_dir, "slot_rules"),
            fact=fact_sales(raw_lines, raw_catalog),
            profiles=fd.read_table(spark, base_dir, "seller_profiles").select(
                F.lower("codpais").alias("pt_country"), F.col("aniocampanaproceso").alias("aniocampana"), "codebelista", "perfil"
            ),
        )

    def for_sections(self, spark: SparkSession, base_dir: str) -> RunTables:
        """The same tables with the offers and rules of the digital magazine's runs."""
        offers = fd.read_table(spark, base_dir, "section_offers").withColumn("codvinculoof", F.lit(None).cast("int"))
        return replace(self, params=offers, rules=fd.read_table(spark, base_dir, "section_rules"))

    @cached_property
    def slot_plans(self) -> dict[tuple, dict[str, int]]:
        """Slot counts by run key; a run whose slots do not add up has none (run-level, a short list)."""
        counts = ("total_slots", "top_slots", "forced_slots", "free_slots")
        plans = runs.slot_plan(self.params, self.rules).collect()
        return {tuple(r[c] for c in runs.RUN_KEY): {c: int(r[c]) for c in counts} for r in plans}

    @cached_property
    def stopped(self) -> set[tuple]:
        """Keys of the runs that an offer check stops."""
        found = runs.validate_offers(self.params, self.items).select(*runs.RUN_KEY).distinct().collect()
        return {tuple(r) for r in found}

    def cohort(self, run: runs.Run) -> DataFrame:
        """The sellers of a run's country and cohort, or those who hold its profile."""
        if run.profile.isdigit():
            members = cohorts.profile_cohort(
                self.profiles, self.sellers, self.status, self.territories, run.last_closed, int(run.profile)
            )
        elif self.members is not None:
            members = self.members
        else:
            members = cohorts.seller_cohorts(
                self.sellers, self.status, self.lines, self.offer_types, self.territories, run.last_closed
            )
        return members.where((F.col("pt_country") == run.lake_country) & (F.col("cohort") == run.cohort))

    def merged_once(self) -> RunTables:
        """The same tables with each feed but the sales lines merged once, for several runs to read.

        Otherwise every step of every run merges the landing batches anew.
        """
        merged = {
            "sellers": self.sellers.select("pt_country", "codebelista", "aniocampanaingreso"),
            "status": self.status.select(
                "pt_country", "aniocampana", "codebelista", "codterritorio", "codstatus", "flagpasopedido",
                "codcomportamientorolling", "descomportamientorolling",
            ),
            "invoices": self.invoices.select("pt_country", "aniocampana", "codebelista", "canalingreso"),
            "offer_types": self.offer_types,
            "territories": self.territories,
            "items": self.items,
            "catalog": self.catalog,
            "status_codes": self.status_codes,
        }
        return replace(self, **{name: rows.checkpoint(eager=True) for name, rows in merged.items()})

    def scanned_once(self, last_closed: str) -> RunTables:
        """The same tables for runs at one P, with what they read of the sales lines materialized in one scan."""
        lines = self.fact.where(F.col("aniocampana").between(shift_label(last_closed, -23), last_closed)).select(
            "pt_country", "aniocampana", "aniocampanaref", "codebelista", "codtipooferta", "codsap", "codventa",
            "nrofactura", "realuuvendidas", "realvtamnneto", "realvtamncatalogo",
        ).checkpoint(eager=True)
        typed = lines.withColumnsRenamed({"codsap": "codproducto", "nrofactura": "nrodocumento"})
        members = cohorts.seller_cohorts(
            self.sellers, self.status, typed, self.offer_types, self.territories, last_closed
        ).checkpoint(eager=True)
        return replace(self, lines=typed, fact=lines, members=members)


def run_offer_rows(params: DataFrame, scored: Sequence[runs.Run]) -> DataFrame:
    """The paid offer products of runs that are scored together, with units and price.

    Codes of several runs are told apart by each run's prefix. ``any_vehicle`` marks
    products that the run also offers in a bundle.
    """
    parts = []
    for run in scored:
        rows = (
            runs.run_rows(params, run)
            .where(F.col("preciooferta") > 0)
            .groupBy(_offer_code(run, scored).alias("codtactica"), F.trim("codcuc").alias("cuc"), "tipotactica")
            .agg(F.max("unidades").alias("unidades"), F.max("preciooferta").alias("preciooferta"))
        )
        bundled = F.max(F.col("tipotactica") == "Bundle").over(Window.partitionBy("cuc"))
        parts.append(rows.withColumn("any_vehicle", bundled))
    return reduce(DataFrame.unionByName, parts)


def _offer_code(run: runs.Run, scored: Sequence[runs.Run]) -> Column:
    return F.concat(F.lit(run.offer_prefix), "codtactica") if len(scored) > 1 else F.col("codtactica")


def _of_run(scores: DataFrame, run: runs.Run, scored: Sequence[runs.Run]) -> DataFrame:
    """One run's rows of a joint result, with its own offer codes."""
    if len(scored) == 1:
        return scores
    mine = scores.where(F.col("codtactica").startswith(run.offer_prefix))
    return mine.withColumn("codtactica", F.substring_index("codtactica", runs.RUN_SEPARATOR, -1))


@dataclass
class EstablishedScoring:
    """Features and scores of the established cohort.

    ``also`` names further runs of the same country, campaigns, cohort and profile; they
    share one pass over the sales. Everything up to the scores is a sparse grid, which
    ``per_seller`` writes out.
    """

    tables: RunTables
    run: runs.Run
    cannibalization: bool = True
    also: tuple[runs.Run, ...] = ()

    @property
    def scored(self) -> tuple[runs.Run, ...]:
        return (self.run, *self.also)

    @property
    def country(self) -> str:
        return self.run.lake_country

    @cached_property
    def offers(self) -> DataFrame:
        return run_offer_rows(self.tables.params, self.scored).checkpoint(eager=True)

    @cached_property
    def cohort(self) -> DataFrame:
        return self.tables.cohort(self.run).checkpoint(eager=True)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.tables.catalog.where(F.col("pt_country") == self.country)

    @cached_property
    def sales(self) -> DataFrame:
        t = self.tables
        q = cohorts.qualifying_sales(
            t.lines, self.cohort, t.items, t.offer_types, self.offers.select("cuc"),
            self.country, self.run.last_closed,
        )
        return q.checkpoint(eager=True)

    @cached_property
    def ordering(self) -> DataFrame:
        return features.ordering_campaigns(self.tables.status, self.country, self.run.last_closed)

    @cached_property
    def gifts(self) -> DataFrame:
        """The runs' gift rows: (codtactica, cuc, unidades)."""
        return reduce(
            DataFrame.unionByName,
            [
                runs.run_rows(self.tables.params, run)
                .where(F.col("preciooferta") == 0)
                .select(_offer_code(run, self.scored).alias("codtactica"), F.trim("codcuc").alias("cuc"), "unidades")
                for run in self.scored
            ],
        )

    @cached_property
    def free_share(self) -> DataFrame:
        t = self.tables
        share = peers.free_line_share(t.lines, t.offer_types, self.ordering, self.country, self.run.last_closed)
        return share.checkpoint(eager=True)

    @cached_property
    def grid(self) -> DataFrame:
        t = self.tables
        p = self.run.last_closed
        history = peers.product_history(self.sales, p)
        single_trigger = features.trigger_rate(self.sales, self.offers, self.catalog, self.ordering)
        bundles = features.bundle_rfm(self.sales, self.offers, p)
        bundle_trigger = features.bundle_trigger_rate(self.sales, self.offers, self.catalog, self.ordering)
        best, floor = peers.optimal_price(
            self.sales, self.catalog, t.items, t.offer_types, self.ordering, self.offers,
            self.country, p,
        )
        # Gifts weigh by each seller's own free lines, so those sellers have rows of their own.
        gifted = self.free_share.select("codebelista").crossJoin(self.gifts.select("codtactica").distinct())
        grid = peers.feature_grid(
            self.cohort, self.offers, history, single_trigger, bundles, bundle_trigger, best, floor, gifted
        )
        return grid.checkpoint(eager=True)

    @cached_property
    def benchmarks(self) -> DataFrame:
        t = self.tables
        active, active_web = peers.active_web_buyers(
            t.status, t.status_codes, t.invoices, self.country, self.run.last_closed
        )
        return peers.peer_benchmarks(self.grid, active, active_web)

    @cached_property
    def singles(self) -> DataFrame:
        return peers.sales_gap(peers.peer_impute(self.grid, self.benchmarks))

    @cached_property
    def bundles(self) -> DataFrame:
        return peers.bundle_peer_impute(peers.bundle_rollup(self.grid))

    @cached_property
    def offer_features(self) -> DataFrame:
        return peers.offer_features(self.singles, self.bundles)

    @cached_property
    def adjusted(self) -> DataFrame:
        """Offer features after the gift adjustment."""
        return peers.gift_adjustment(self.offer_features, self.gifts, self.catalog, self.tables.items, self.free_share)

    @cached_property
    def cannibalized(self) -> DataFrame:
        return scoring.cannibalization_gap(self.adjusted).checkpoint(eager=True)

    @cached_property
    def sparse_scores(self) -> DataFrame:
        return scoring.opportunity_score(self.cannibalized, self.cannibalization).checkpoint(eager=True)

    @cached_property
    def scores(self) -> DataFrame:
        """Every cohort seller's features and score for every offer."""
        return self.per_seller(self.sparse_scores).checkpoint(eager=True)

    def per_seller(self, rows: DataFrame) -> DataFrame:
        return peers.per_seller(rows, self.cohort)

    def scores_of(self, run: runs.Run) -> DataFrame:
        """(codebelista, codtactica, probability) of one of the runs."""
        return _of_run(self.scores.select("codebelista", "codtactica", "probability"), run, self.scored)


@dataclass
class NewSellerScoring:
    """Lift-based scores of the new cohort and the seller-independent default scores."""

    tables: RunTables
    run: runs.Run
    also: tuple[runs.Run, ...] = ()

    @property
    def scored(self) -> tuple[runs.Run, ...]:
        return (self.run, *self.also)

    @property
    def country(self) -> str:
        return self.run.lake_country

    @cached_property
    def offers(self) -> DataFrame:
        return run_offer_rows(self.tables.params, self.scored).checkpoint(eager=True)

    @cached_property
    def cohort(self) -> DataFrame:
        return self.tables.cohort(self.run)

    @cached_property
    def lift(self) -> DataFrame:
        t = self.tables
        catalog = t.catalog.where(F.col("pt_country") == self.country)
        transitions = cohorts.cohort_transition(t.sellers, t.status, self.run.last_closed).where(
            F.col("pt_country") == self.country
        )
        lines = scoring.new_seller_lines(
            t.lines, t.offer_types, catalog, t.items, self.offers.select("cuc"),
            self.country, self.run.last_closed,
        )
        return scoring.penetration_lift(lines, transitions, self.offers)

    @cached_property
    def recent_frequency(self) -> DataFrame:
        """Own purchase frequency of each new seller per product over [P-2, P]."""
        t = self.tables
        p = self.run.last_closed
        items = t.items.select(F.col("codsap").alias("_item"), F.trim("cuc").alias("cuc"))
        return (
            t.lines.where(
                (F.col("pt_country") == self.country)
                & F.col("aniocampana").between(shift_label(p, -2), p)
                & (F.col("aniocampana") == F.col("aniocampanaref"))
                & (F.col("realvtamnneto") > 0)
            )
            .join(self.cohort.select("codebelista"), "codebelista", "left_semi")
            .join(items, F.trim("codproducto") == F.col("_item"))
            .groupBy("codebelista", "cuc")
            .agg(F.countDistinct("aniocampana").alias("own_frequency"))
        )

    @cached_property
    def scores(self) -> DataFrame:
        return scoring.new_seller_score(
            self.cohort, self.offers, self.lift, self.recent_frequency
        ).checkpoint(eager=True)

    @cached_property
    def default_scores(self) -> DataFrame:
        return scoring.default_offer_score(self.lift, self.offers)

    def scores_of(self, run: runs.Run) -> DataFrame:
        """(codebelista, codtactica, probability) of one of the runs."""
        return _of_run(self.scores, run, self.scored)

    def default_scores_of(self, run: runs.Run) -> DataFrame:
        """(codtactica, probability) of one of the runs, for sellers without a score."""
        return _of_run(self.default_scores, run, self.scored)
