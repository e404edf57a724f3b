"""Lake jobs: ingest feeds into work tables, and the table-maintenance operations.

Each ``ingest_*`` job merges every landing batch of one feed into a fresh work
table (partitioned as the feed declares) and returns the table read back.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.plans.current import current
from campaignlake.operators import conform as cf
from campaignlake.operators import ledger, upserts, versioning
from campaignlake.operators.dimensions import campaign_calendar as calendar_of
from campaignlake.plans import ingest
from campaignlake.sources import feeds as fd
from campaignlake.sources import lake


LAST_CLOSED_CAMPAIGN = "202317"
LEDGER_FEEDS = (
    fd.SALE_LINES, fd.SELLER_STATUS, fd.INVOICES, fd.PORTAL_LOGINS, fd.CATALOG, fd.TERRITORIES,
)


def _read_back(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    table = lake.read_table_or_none(spark, path, ingest.text_schema(columns))
    if table is None:
        return spark.createDataFrame([], ingest.text_schema(columns))
    return table.select(*columns)


def ingest_feed(spark: SparkSession, base_dir: str, feed: fd.Feed) -> DataFrame:
    """Merge all landing batches of ``feed`` into a new work table and record the
    campaigns its batches carried in a ledger beside it; return the work table."""
    rows = fd.read_landing(spark, base_dir, feed)
    root = lake.scratch_dir(spark, f"ingest-{feed.name}")
    ingest.ingest_system(spark, {feed.name: rows}, {feed.name: feed}, f"{root}/work", f"{root}/ledger")
    return _read_back(spark, f"{root}/work/{feed.name}", rows.columns)


def ingest_sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_feed(spark, base_dir, fd.SALE_LINES)


def ingest_seller_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_feed(spark, base_dir, fd.SELLER_STATUS)


def ingest_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_feed(spark, base_dir, fd.SELLERS)


def ingest_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_feed(spark, base_dir, fd.INVOICES)


def ingest_portal_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_feed(spark, base_dir, fd.PORTAL_LOGINS)


def ingest_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_feed(spark, base_dir, fd.CATALOG)


def ingest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_feed(spark, base_dir, fd.PRODUCTS)


def ingest_territories(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_feed(spark, base_dir, fd.TERRITORIES)


def ingest_offer_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_feed(spark, base_dir, fd.OFFER_TYPES)


def ingest_status_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_feed(spark, base_dir, fd.STATUS_CODES)


def scan_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines of Peru's June 2023 ingest batches, every version included."""
    rows = fd.read_landing(spark, base_dir, fd.SALE_LINES)
    return versioning.scan_batch(rows, country="pe", year="2023", month="06")


def batch_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sales-line batches the campaign-end gate skips."""
    return versioning.batch_gate(fd.read_landing(spark, base_dir, fd.SALE_LINES))


def append_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append raw login batches to a history table; a second pass adds nothing."""
    rows = fd.read_landing(spark, base_dir, fd.PORTAL_LOGINS)
    path = lake.scratch_dir(spark, "login-history")
    ingest.append_new_batches(spark, rows, path)
    ingest.append_new_batches(spark, rows, path)
    return _read_back(spark, path, rows.columns)


def _stamped_before(year: int, month: int, day: int) -> F.Column:
    stamp = (
        F.col("pt_year").try_cast("int") * 10000
        + F.col("pt_month").try_cast("int") * 100
        + F.col("pt_day").try_cast("int")
    )
    return stamp < F.lit(year * 10000 + month * 100 + day)


def upsert_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice rows: a newer load replaces whole (country, campaign) groups.

    The replace key is the table's partitioning, so the upsert is a dynamic
    partition overwrite: only touched groups' partitions are rewritten.
    """
    rows = fd.read_landing(spark, base_dir, fd.INVOICES)
    old = _stamped_before(2023, 1, 1)
    path = lake.scratch_dir(spark, "invoice-history")
    parts = ("pt_country", "aniocampana")
    lake.append(rows.where(old), path, parts)
    lake.overwrite_partitions(rows.where(~old), path, parts)
    return _read_back(spark, path, rows.columns)


def upsert_blank_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales lines: newer rows replace (country, campaign, reference) groups; NULL = ''."""
    rows = fd.read_landing(spark, base_dir, fd.SALE_LINES)
    old = _stamped_before(2023, 1, 1)
    return upserts.upsert_blank_keys(
        rows.where(old), rows.where(~old), ["pt_country", "aniocampana", "aniocampanaref"]
    )


def overwrite_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins: a newer load replaces only the (country, campaign) partitions it holds."""
    rows = fd.read_landing(spark, base_dir, fd.PORTAL_LOGINS)
    old = _stamped_before(2023, 7, 1)
    path = lake.scratch_dir(spark, "login-partitions")
    parts = ("pt_country", "aniocampana")
    lake.append(rows.where(old), path, parts)
    new = rows.where(~old)
    # Overwriting twice shows the rerun law: the second pass changes nothing.
    lake.overwrite_partitions(new, path, parts)
    lake.overwrite_partitions(new, path, parts)
    return _read_back(spark, path, rows.columns)


def replace_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offer parameters: rewrite the PE-OPT scope with its distinct rows, clear BO-OF."""
    params = fd.read_table(spark, base_dir, "offer_params")
    pe_opt = {"codpais": "PE", "tipopersonalizacion": "OPT"}
    fresh = params.where(upserts.scope_condition(pe_opt)).distinct()
    step1 = upserts.replace_scope(params, fresh, pe_opt)
    bo_of = {"codpais": "BO", "tipopersonalizacion": "OF"}
    return upserts.replace_scope(step1, params.limit(0), bo_of)


def conform_sale_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sales lines projected onto their declared typed schema.

    Lines that lose a value to a failed cast are counted as the result is read: the observed
    metric ``cast_failures`` of ``sale_lines`` shows dirty loads to the session's query listeners.
    """
    return cf.conform_observed(current(spark, base_dir, fd.SALE_LINES), cf.SALE_LINE_FIELDS, "sale_lines")


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    loads = {f.name: fd.read_landing(spark, base_dir, f) for f in LEDGER_FEEDS}
    return ledger.record_campaigns(loads)


def record_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The campaign ledger over the six campaign-keyed feeds."""
    return _ledger(spark, base_dir)


def campaigns_for_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.campaigns_for_day(_ledger(spark, base_dir))


def campaign_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar facts of every campaign label among current status rows."""
    status = current(spark, base_dir, fd.SELLER_STATUS)
    return calendar_of(status, LAST_CLOSED_CAMPAIGN)
