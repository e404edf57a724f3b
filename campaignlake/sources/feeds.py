"""Landing feeds: what each one is keyed and partitioned by, and how to read it.

A feed is declared as data. The merge (``operators.versioning.merge_latest``)
needs its key; the work-table writer needs its partition columns; the campaign
ledger needs to know whether it carries a campaign column. Landing tables are
read with every column as text, exactly as the landing layer receives them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMNS = ("pt_country", "pt_year", "pt_month", "pt_day", "pt_secs")
VERSION_COLUMNS = ("pt_year", "pt_month", "pt_day", "pt_secs")


@dataclass(frozen=True)
class Feed:
    """A keyed landing feed and the work table it is merged into."""

    name: str
    keys: tuple[str, ...]
    partitions: tuple[str, ...] = ()
    campaign_column: str | None = None
    gated: bool = False


SALE_LINES = Feed(
    "sale_line_feed",
    (
        "pt_country", "aniocampana", "codcanalventa", "codproducto", "codterritorio",
        "codebelista", "codtipooferta", "codtipodocumento", "nrodocumento", "codventa",
        "aniocampanaref", "fechaproceso",
    ),
    ("pt_country", "aniocampana"),
    "aniocampana",
    gated=True,
)
SELLER_STATUS = Feed(
    "status_feed",
    ("pt_country", "aniocampana", "codebelista"),
    ("pt_country", "aniocampana"),
    "aniocampana",
)
SELLERS = Feed("seller_feed", ("pt_country", "codebelista"), ("pt_country",))
INVOICES = Feed(
    "invoice_feed",
    ("pt_country", "aniocampana", "nrodocumento"),
    ("pt_country", "aniocampana"),
    "aniocampana",
)
PORTAL_LOGINS = Feed(
    "login_feed",
    ("pt_country", "aniocampana", "codebelista", "fechahora"),
    ("pt_country", "aniocampana"),
    "aniocampana",
)
PRODUCTS = Feed("product_feed", ("codsap",))
CATALOG = Feed(
    "catalog_feed",
    ("pt_country", "codcanalventa", "aniocampana", "codproducto", "codtipooferta", "codventa"),
    ("pt_country", "aniocampana"),
    "aniocampana",
)
TERRITORIES = Feed(
    "territory_feed",
    ("pt_country", "aniocampana", "codterritorio"),
    ("pt_country", "aniocampana"),
    "aniocampana",
)
OFFER_TYPES = Feed("offer_type_feed", ("pt_country", "codtipooferta"), ("pt_country",))
STATUS_CODES = Feed("status_code_feed", ("pt_country", "codstatus"), ("pt_country",))

FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        SALE_LINES, SELLER_STATUS, SELLERS, INVOICES, PORTAL_LOGINS, PRODUCTS,
        CATALOG, TERRITORIES, OFFER_TYPES, STATUS_CODES,
    )
}

CAMPAIGN_FEEDS = tuple(f for f in FEEDS.values() if f.campaign_column)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_landing(spark: SparkSession, base_dir: str, feed: Feed | str) -> DataFrame:
    """Read a landing feed with every column as text."""
    name = feed.name if isinstance(feed, Feed) else feed
    df = read_table(spark, base_dir, name)
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])
