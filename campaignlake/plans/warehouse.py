"""Work -> warehouse: rebuild the typed tables a load touched, and of these only the partitions it reaches.

Every warehouse table declares the feeds it is built from and its partitions. Most feeds are
partitioned like the table, so the partitions a load rewrote are the ones to rebuild. Other
feeds are looked up: an item, a status code or a catalogue price can matter to any campaign.
Their values as of the last refresh are kept beside the warehouse. A refresh compares them with
the current ones and finds the partitions whose rows refer to a changed value, so a corrected
item rebuilds the campaigns that sold it and no others.

The partitions to rebuild are a short list, bounded by countries times campaigns. It becomes a
static partition filter on the input scans, and all other partitions keep their files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlake.operators import dimensions as dims
from campaignlake.operators import sales
from campaignlake.operators import seller_facts as sf
from campaignlake.sources import feeds as fd
from campaignlake.sources import lake
from campaignlake.sources.side_by_side import side_by_side

Inputs = Mapping[str, DataFrame]
COUNTRY_CAMPAIGN = ("pt_country", "aniocampana")


@dataclass(frozen=True)
class Lookup:
    """A feed that a table looks values up in: the columns it uses, and which rows refer to changed ones."""

    feed: fd.Feed
    used: tuple[str, ...]
    referring: Callable[[Inputs, DataFrame], DataFrame]


@dataclass(frozen=True)
class WarehouseTable:
    """``feeds`` carry the table's partition columns; ``lookups`` needn't."""

    name: str
    feeds: tuple[fd.Feed, ...]
    build: Callable[[Inputs], DataFrame]
    partitions: tuple[str, ...] = COUNTRY_CAMPAIGN
    lookups: tuple[Lookup, ...] = ()


def _seller_dimension(as_of: dt.datetime) -> Callable[[Inputs], DataFrame]:
    def build(i: Inputs) -> DataFrame:
        return sf.dim_seller(i["seller_feed"], i["invoice_feed"], i["login_feed"], as_of, i.get("_previous"))

    return build


def lines_priced_by(work: Inputs, catalog: DataFrame) -> DataFrame:
    """Sale lines valued in the campaigns of these catalogue rows, late corrections included."""
    priced = catalog.select("pt_country", F.col("aniocampana").alias("_priced")).distinct()
    lines = work[fd.SALE_LINES.name].select(
        *COUNTRY_CAMPAIGN, sales.resolved_ref_campaign(F.col("aniocampana"), F.col("aniocampanaref")).alias("_priced")
    )
    return lines.join(priced, ["pt_country", "_priced"], "left_semi")


def lines_with_items(work: Inputs, items: DataFrame) -> DataFrame:
    """Sale lines whose category flags come from these items."""
    codes = items.select(F.trim("codsap").alias("codproducto")).distinct()
    return sf.category_lines(work[fd.SALE_LINES.name]).join(codes, "codproducto", "left_semi")


def sellers_with_status(work: Inputs, codes: DataFrame) -> DataFrame:
    """Status rows that carry one of these status codes."""
    key = ["pt_country", "codstatus"]
    return work[fd.SELLER_STATUS.name].join(codes.select(*key).distinct(), key, "left_semi")


def warehouse_tables(as_of: dt.datetime) -> tuple[WarehouseTable, ...]:
    """The warehouse: each table, the feeds it reads and how it is written."""
    return (
        WarehouseTable(
            "fact_sales", (fd.SALE_LINES,),
            lambda i: sales.fact_sales(i["sale_line_feed"], i["catalog_feed"]),
            lookups=(Lookup(fd.CATALOG, (*fd.CATALOG.keys, "preciooferta"), lines_priced_by),),
        ),
        WarehouseTable("dim_catalog", (fd.CATALOG,), lambda i: dims.dim_catalog(i["catalog_feed"])),
        WarehouseTable("dim_geography", (fd.TERRITORIES,), lambda i: dims.dim_geography(i["territory_feed"])),
        WarehouseTable("dim_invoice", (fd.INVOICES,), lambda i: dims.dim_invoice(i["invoice_feed"])),
        WarehouseTable("fact_portal_login", (fd.PORTAL_LOGINS,), lambda i: dims.fact_portal_login(i["login_feed"])),
        WarehouseTable(
            "fact_seller_status",
            (fd.SELLER_STATUS, fd.INVOICES, fd.SALE_LINES, fd.PORTAL_LOGINS),
            lambda i: sf.fact_seller_status(
                i["status_feed"], i["status_code_feed"], i["invoice_feed"], i["sale_line_feed"],
                i["product_feed"], i["login_feed"],
            ),
            lookups=(
                Lookup(fd.PRODUCTS, ("codsap", "codclase", "codmarca"), lines_with_items),
                Lookup(
                    fd.STATUS_CODES, ("pt_country", "codstatus", "codstatuscorp", "desstatuscorp"), sellers_with_status
                ),
            ),
        ),
        WarehouseTable(
            "dim_seller", (fd.SELLERS, fd.INVOICES, fd.PORTAL_LOGINS), _seller_dimension(as_of), ("pt_country",)
        ),
        WarehouseTable(
            "dim_status", (fd.STATUS_CODES,), lambda i: dims.dim_status(i["status_code_feed"]), ("pt_country",)
        ),
        WarehouseTable(
            "dim_offer_type", (fd.OFFER_TYPES,), lambda i: dims.dim_offer_type(i["offer_type_feed"]), ("pt_country",)
        ),
        WarehouseTable("dim_product", (fd.PRODUCTS,), lambda i: dims.dim_product(i["product_feed"]), ()),
    )


def _last_values(warehouse_dir: str, table: WarehouseTable, lookup: Lookup) -> str:
    return f"{warehouse_dir}/_looked_up/{table.name}/{lookup.feed.name}"


def _changed(current: DataFrame, last: DataFrame) -> DataFrame:
    """Rows that only one of the two has: new, corrected (old and new values) and removed ones."""
    return current.subtract(last).unionByName(last.subtract(current))


def partitions_to_rebuild(
    spark: SparkSession, work: Inputs, warehouse_dir: str, table: WarehouseTable, touched: Mapping[str, list[tuple]]
) -> list[tuple] | None:
    """The partitions of ``table`` that a load reaches, or None if all of them may be."""
    found = set()
    for feed in table.feeds:
        places = [feed.partitions.index(c) for c in table.partitions]
        found |= {tuple(values[p] for p in places) for values in touched.get(feed.name, [])}
    for lookup in table.lookups:
        if lookup.feed.name not in touched:
            continue
        current = work[lookup.feed.name].select(*lookup.used)
        last = lake.read_table_or_none(spark, _last_values(warehouse_dir, table, lookup), current.schema)
        if last is None:
            return None
        rows = lookup.referring(work, _changed(current, last.select(*lookup.used)))
        found |= {tuple(r) for r in rows.select(*table.partitions).distinct().collect()}
    return list(found)


def refresh(
    spark: SparkSession,
    work: Inputs,
    warehouse_dir: str,
    as_of: dt.datetime,
    touched: Mapping[str, list[tuple]] | None = None,
) -> dict[str, list[tuple] | None]:
    """Rebuild the warehouse tables under ``warehouse_dir`` from current work rows.

    ``touched`` maps feed name -> the work partitions the load rewrote, as
    :func:`campaignlake.plans.ingest.ingest_system` returns them; None means a full build. A
    refresh that was stopped is repeated with the same ``touched``. Ages in the seller dimension
    are those of a country's last refresh.

    Returns, per table written, the partitions it rebuilt (None: the whole table).
    """
    written: dict[str, list[tuple] | None] = {}

    def rebuild(table: WarehouseTable) -> None:
        sources = [*table.feeds, *[lookup.feed for lookup in table.lookups]]
        if touched is not None and not any(f.name in touched for f in sources):
            return
        path = f"{warehouse_dir}/{table.name}"
        inputs, scope = dict(work), None
        if touched is not None and table.partitions:
            scope = partitions_to_rebuild(spark, work, warehouse_dir, table, touched)
        if scope is not None:
            for f in table.feeds:
                inputs[f.name] = work[f.name].where(lake.in_partitions(table.partitions, scope))
        if table.name == "dim_seller":
            previous = lake.read_table_or_none(spark, path)
            if previous is not None:
                inputs["_previous"] = previous.select("pt_country", "codebelista", "aniocampanaprimerpedidoweb")
        if scope != []:
            rows = table.build(inputs)
            if table.name == "dim_seller":
                rows = rows.checkpoint(eager=True)
            if scope is not None:
                lake.refill_partitions(rows, path, table.partitions, scope)
            elif table.partitions:
                lake.overwrite_partitions(rows, path, table.partitions)
            elif not rows.isEmpty():
                # A global table is replaced whole; an empty rebuild keeps the old one.
                lake.replace_table(rows, path)
            written[table.name] = scope
        # Last, so that a run stopped before this point compares with the same values again.
        for lookup in table.lookups:
            if touched is None or lookup.feed.name in touched:
                lake.replace_table(work[lookup.feed.name].select(*lookup.used), _last_values(warehouse_dir, table, lookup))

    # Tables are built from work rows only, not from each other.
    side_by_side(spark, rebuild, warehouse_tables(as_of))
    return written
