"""Recommender jobs: checks, cohorts, features and scores of the standard runs.

The standard run plans Peru's campaign 202318 from the last closed campaign
202317 for the personalized-offer lever (OPT) and the established cohort; the
new-seller jobs use the same run for the new cohort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.plans.current import SALES_AMOUNTS, current, current_fact_sales
from campaignlake.operators import dimensions as dims
from campaignlake.operators.offers import allocation, cohorts, features, peers, runs, scoring
from campaignlake.operators.sales import typed_sale_lines
from campaignlake.plans import allocate
from campaignlake.plans.run import CEILING_BRANDS, CEILING_CATEGORIES, recommend, recommend_all
from campaignlake.plans.recommend import EstablishedScoring, NewSellerScoring, RunTables
from campaignlake.sources import feeds as fd
from campaignlake.sources import lake

ESTABLISHED_RUN = runs.Run("PE", "202317", "202318", "E", "OPT")
NEW_SELLER_RUN = runs.Run("PE", "202317", "202318", "N", "OPT")


def offer_params(spark: SparkSession, base_dir: str) -> DataFrame:
    return fd.read_table(spark, base_dir, "offer_params")


def slot_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return fd.read_table(spark, base_dir, "slot_rules")


@dataclass
class RunInputs:
    """The current tables one recommender run reads."""

    run: runs.Run
    lines: DataFrame
    sellers: DataFrame
    status: DataFrame
    offer_types: DataFrame
    territories: DataFrame
    items: DataFrame
    params: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, run: runs.Run) -> RunInputs:
        return cls(
            run=run,
            lines=typed_sale_lines(current(spark, base_dir, fd.SALE_LINES, SALES_AMOUNTS)),
            sellers=current(spark, base_dir, fd.SELLERS),
            status=current(spark, base_dir, fd.SELLER_STATUS),
            offer_types=current(spark, base_dir, fd.OFFER_TYPES),
            territories=current(spark, base_dir, fd.TERRITORIES),
            items=current(spark, base_dir, fd.PRODUCTS),
            params=offer_params(spark, base_dir),
        )

    def cohorts(self) -> DataFrame:
        return cohorts.seller_cohorts(
            self.sellers, self.status, self.lines, self.offer_types, self.territories,
            self.run.last_closed,
        )

    def cohort(self) -> DataFrame:
        return self.cohorts().where(
            (F.col("pt_country") == self.run.lake_country) & (F.col("cohort") == self.run.cohort)
        )

    def offers(self) -> DataFrame:
        return runs.paid_offers(self.params, self.run)

    def qualifying_sales(self) -> DataFrame:
        return cohorts.qualifying_sales(
            self.lines, self.cohort(), self.items, self.offer_types,
            self.offers().select("cuc"), self.run.lake_country, self.run.last_closed,
        )

    def catalog(self, spark: SparkSession, base_dir: str) -> DataFrame:
        cat = dims.dim_catalog(current(spark, base_dir, fd.CATALOG))
        return cat.where(F.col("pt_country") == self.run.lake_country)

    def ordering(self) -> DataFrame:
        return features.ordering_campaigns(self.status, self.run.lake_country, self.run.last_closed)


def validate_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.validate_offers(offer_params(spark, base_dir), current(spark, base_dir, fd.PRODUCTS))


def slot_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.slot_plan(offer_params(spark, base_dir), slot_rules(spark, base_dir))


def standardize_offer_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.standardize_offer_prices(offer_params(spark, base_dir))


def seller_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return RunInputs.load(spark, base_dir, ESTABLISHED_RUN).cohorts()


def qualifying_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return RunInputs.load(spark, base_dir, ESTABLISHED_RUN).qualifying_sales()


def rfm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = RunInputs.load(spark, base_dir, ESTABLISHED_RUN)
    return features.rfm_features(inputs.qualifying_sales(), inputs.offers(), inputs.run.last_closed)


def period_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = RunInputs.load(spark, base_dir, ESTABLISHED_RUN)
    return features.period_sales(inputs.qualifying_sales(), inputs.offers(), inputs.run.last_closed)


def trigger_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = RunInputs.load(spark, base_dir, ESTABLISHED_RUN)
    return features.trigger_rate(
        inputs.qualifying_sales(), inputs.offers(), inputs.catalog(spark, base_dir), inputs.ordering()
    )


def repurchase_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = RunInputs.load(spark, base_dir, ESTABLISHED_RUN)
    return features.repurchase_cycle(inputs.qualifying_sales(), inputs.offers())


def bundle_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = RunInputs.load(spark, base_dir, ESTABLISHED_RUN)
    return features.bundle_rfm(inputs.qualifying_sales(), inputs.offers(), inputs.run.last_closed)


def bundle_trigger_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = RunInputs.load(spark, base_dir, ESTABLISHED_RUN)
    return features.bundle_trigger_rate(
        inputs.qualifying_sales(), inputs.offers(), inputs.catalog(spark, base_dir), inputs.ordering()
    )


def cohort_transition(spark: SparkSession, base_dir: str) -> DataFrame:
    status = current(spark, base_dir, fd.SELLER_STATUS)
    sellers = current(spark, base_dir, fd.SELLERS)
    return cohorts.cohort_transition(sellers, status, NEW_SELLER_RUN.last_closed)


def _lift(spark: SparkSession, base_dir: str) -> tuple[RunInputs, DataFrame]:
    inputs = RunInputs.load(spark, base_dir, NEW_SELLER_RUN)
    country = inputs.run.lake_country
    transitions = cohorts.cohort_transition(
        inputs.sellers, inputs.status, inputs.run.last_closed
    ).where(F.col("pt_country") == country)
    offers = inputs.offers()
    lines = scoring.new_seller_lines(
        inputs.lines, inputs.offer_types, inputs.catalog(spark, base_dir), inputs.items,
        offers.select("cuc"), country, inputs.run.last_closed,
    )
    return inputs, scoring.penetration_lift(lines, transitions, offers)


def penetration_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return _lift(spark, base_dir)[1]


def default_offer_score(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs, lift = _lift(spark, base_dir)
    priced = runs.run_rows(inputs.params, inputs.run).where(F.col("preciooferta") > 0).select(
        "codtactica", F.trim("codcuc").alias("cuc"), "unidades", "preciooferta"
    ).distinct()
    return scoring.default_offer_score(lift, priced)


def unit_price_ceiling(spark: SparkSession, base_dir: str) -> DataFrame:
    run = ESTABLISHED_RUN
    catalog = dims.dim_catalog(current(spark, base_dir, fd.CATALOG))
    target = catalog.where(
        (F.col("pt_country") == run.lake_country) & (F.col("aniocampana") == run.target)
    )
    return allocation.unit_price_ceiling(
        current_fact_sales(spark, base_dir, SALES_AMOUNTS),
        current(spark, base_dir, fd.PRODUCTS),
        target,
        run.lake_country,
        run.last_closed,
        CEILING_BRANDS,
        CEILING_CATEGORIES,
    )


# Full-chain jobs: features, scores and allocations of the standard runs.

DAILY_RUN = runs.Run("PE", "202317", "202318", "E", "ODD")
FINAL_OFFER_RUN = runs.Run("PE", "202317", "202318", "E", "OF")
SHOWROOM_RUN = runs.Run("PE", "202317", "202318", "E", "SR", load=0)


def _established(spark: SparkSession, base_dir: str, run: runs.Run = ESTABLISHED_RUN) -> EstablishedScoring:
    return EstablishedScoring(RunTables.from_landing(spark, base_dir), run)


def feature_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir)
    return e.per_seller(e.grid)


def peer_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _established(spark, base_dir).benchmarks


def peer_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir)
    return e.per_seller(peers.peer_impute(e.grid, e.benchmarks))


def sales_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir)
    return e.per_seller(e.singles)


def bundle_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir)
    return e.per_seller(peers.bundle_rollup(e.grid))


def bundle_peer_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir)
    return e.per_seller(e.bundles)


def offer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir)
    return e.per_seller(e.offer_features)


def gift_adjustment(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir)
    return e.per_seller(e.adjusted)


def cannibalization_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir)
    return e.per_seller(e.cannibalized)


def opportunity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return _established(spark, base_dir).scores


def new_seller_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return NewSellerScoring(RunTables.from_landing(spark, base_dir), NEW_SELLER_RUN).scores


def personalized_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir)
    return allocate.personalized(e.tables, e.run, e.scores)


def forced_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir)
    return allocate.forced_and_free(e.tables, e.run, e.scores)[0]


def free_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir)
    return allocate.forced_and_free(e.tables, e.run, e.scores)[1]


def default_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    n = NewSellerScoring(RunTables.from_landing(spark, base_dir), NEW_SELLER_RUN)
    return allocate.default_list(n.tables, n.run, n.default_scores)


def final_offer_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both lists of the run: personalized offers, and the final offers moved or copied from them."""
    e = _established(spark, base_dir)
    personal, final = allocate.final_offer_split(e.tables, e.run, e.scores_of(e.run))
    columns = ["list", "codebelista", "position", "codtactica", "probability", "origin"]
    personal = personal.select(F.lit("personalized").alias("list"), "*", F.col("slot_type").alias("origin"))
    return personal.select(columns).unionByName(final.select(F.lit("final").alias("list"), "*").select(columns))


def final_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir, FINAL_OFFER_RUN)
    return allocate.final_offers(e.tables, e.run, e.scores, unit_price_ceiling(spark, base_dir))


def showroom_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir, SHOWROOM_RUN)
    return allocate.showroom(e.tables, e.run, e.scores)


def demand_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _established(spark, base_dir, SHOWROOM_RUN)
    return allocate.demand_estimate(e.tables, e.run, allocate.showroom(e.tables, e.run, e.scores))


def offer_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocate.offer_catalog(RunTables.from_landing(spark, base_dir), ESTABLISHED_RUN)


def offer_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver the OPT run's feed into a feed table, replacing the run's previous
    rows (delivering twice leaves one copy); return the table."""
    e = _established(spark, base_dir)
    feed = allocate.offer_feed(e.tables, e.run, allocate.personalized(e.tables, e.run, e.scores))
    feed = feed.checkpoint(eager=True)
    path = lake.scratch_dir(spark, "offer-feed")
    scope = {
        "country": e.run.country, "lever": e.run.lever, "campaign": e.run.target,
        "cohort": e.run.cohort, "profile": e.run.profile,
    }
    for _ in range(2):
        lake.replace_scope_table(feed, path, scope)
    return spark.read.schema(feed.schema).parquet(path).select(*feed.columns)


def recommend_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole established OPT run: checks, cohort, features, scores, slots, feed."""
    tables = RunTables.from_landing(spark, base_dir)
    return recommend(tables, ESTABLISHED_RUN)


def recommend_all_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offer feeds of every load run of the parameters, from one scan of the sales lines."""
    return recommend_all(RunTables.from_landing(spark, base_dir))


def profile_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sellers of every country with the first behaviour profile at the last closed campaign."""
    t = RunTables.from_landing(spark, base_dir)
    return cohorts.profile_cohort(t.profiles, t.sellers, t.status, t.territories, ESTABLISHED_RUN.last_closed, 1)


# Runs of the digital magazine, whose offers belong to sections.

MAGAZINE_RUN = runs.Run("PE", "202317", "202318", "E", "BPT")
NEW_MAGAZINE_RUN = runs.Run("PE", "202317", "202318", "N", "BPT")


def _sections(tables: RunTables, run: runs.Run) -> DataFrame:
    """The magazine section of each offer; offers without one are in the general section."""
    rows = runs.run_rows(tables.params, run)
    return rows.groupBy("codtactica").agg(F.coalesce(F.max("tiporevistadigital"), F.lit("BPT")).alias("section"))


def magazine_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Magazine offers of every established seller of the run's country, by section and without launches."""
    tables = RunTables.from_landing(spark, base_dir).for_sections(spark, base_dir)
    e = EstablishedScoring(tables, MAGAZINE_RUN)
    return allocate.magazine(tables, e.run, e.scores_of(e.run), _sections(tables, e.run), e.cohort)


def launch_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch offers of established and new sellers, and the default list for sellers without a score."""
    tables = RunTables.from_landing(spark, base_dir).for_sections(spark, base_dir)
    e, n = EstablishedScoring(tables, MAGAZINE_RUN), NewSellerScoring(tables, NEW_MAGAZINE_RUN)
    established = allocate.launch(tables, e.run, e.scores_of(e.run), _sections(tables, e.run))
    new = allocate.launch(tables, n.run, n.scores_of(n.run), _sections(tables, n.run), n.default_scores_of(n.run))
    return established.withColumn("cohort", F.lit("E")).unionByName(new.withColumn("cohort", F.lit("N")))
