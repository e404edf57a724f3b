"""Section levers and the profile cohort, on the real tables with made-up sections."""

from pyspark.sql import functions as F

from campaignlake.operators.offers import cohorts, runs
from campaignlake.plans import allocate
from campaignlake.plans.recommend import EstablishedScoring, RunTables
from table_compare import data_dir

RUN = runs.Run("PE", "202317", "202318", "E", "OPT")


def _scored(spark):
    tables = RunTables.from_landing(spark, data_dir("sf0.01"))
    e = EstablishedScoring(tables, RUN)
    scores = e.scores.select("codebelista", "codtactica", "probability")
    # Made-up section assignment: the offer parameters carry no sections.
    sections = (
        runs.run_rows(tables.params, RUN).select("codtactica").distinct()
        .withColumn("section", F.when(F.col("codtactica") <= "0004", "LAN").otherwise("BPT"))
    )
    return tables, e, scores, sections


def test_magazine_and_launch(spark):
    tables, e, scores, sections = _scored(spark)
    zones = [r[0] for r in e.cohort.select("codzona").distinct().limit(2).collect()]
    mag = allocate.magazine(tables, RUN, scores, sections, e.cohort, zones)
    rows = mag.collect()
    assert rows and {r["section"] for r in rows} == {"OPM"}
    wanted = [z.strip() for z in zones]
    in_zones = {r[0] for r in e.cohort.where(F.trim("codzona").isin(wanted)).select("codebelista").collect()}
    assert {r["codebelista"] for r in rows} <= in_zones
    lan = allocate.launch(tables, RUN, scores, sections).collect()
    assert lan and all(r["codtactica"] <= "0004" for r in lan)
    per_seller = {}
    for r in lan:
        per_seller.setdefault(r["codebelista"], []).append(r["position"])
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in per_seller.values())


def test_profile_cohort(spark):
    tables = RunTables.from_landing(spark, data_dir("sf0.01"))
    # Made-up profiles: every established Peruvian seller gets profile 1 at P.
    est = cohorts.seller_cohorts(
        tables.sellers, tables.status, tables.lines, tables.offer_types, tables.territories, "202317"
    ).where("pt_country = 'pe' AND cohort = 'E'")
    profiles = est.select("pt_country", "codebelista", F.lit("202317").alias("aniocampana"), F.lit(1).alias("perfil"))
    got = cohorts.profile_cohort(profiles, tables.sellers, tables.status, tables.territories, "202317", 1)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, est.collect()))
    assert cohorts.profile_cohort(profiles, tables.sellers, tables.status, tables.territories, "202317", 2).count() == 0
