"""Sales lines whose master data is missing: set aside with the reasons, and counted per campaign."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlake.operators.sales import resolved_ref_campaign

CAMPAIGN = ("pt_country", "aniocampana")
CHECKS = ("seller", "item", "offer_type", "catalog", "territory", "invoice")


def _matches(masters: Mapping[str, DataFrame]) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Per check: the master rows, and for each of their key columns the value of a line that must equal it."""
    same = lambda *names: {c: F.col(c) for c in names}
    priced_in = resolved_ref_campaign(F.col("aniocampana"), F.col("aniocampanaref"))
    items = masters["item"].select(F.trim("codsap").alias("codsap"))
    return {
        "seller": (masters["seller"], same("pt_country", "codebelista")),
        "item": (items, {"codsap": F.trim("codproducto")}),
        "offer_type": (masters["offer_type"], same("pt_country", "codtipooferta")),
        "catalog": (
            masters["catalog"],
            {**same("pt_country", "codtipooferta", "codproducto", "codventa"), "aniocampana": priced_in},
        ),
        "territory": (masters["territory"], same("pt_country", "aniocampana", "codterritorio")),
        "invoice": (masters["invoice"], same("pt_country", "aniocampana", "nrodocumento")),
    }


def orphan_lines(lines: DataFrame, masters: Mapping[str, DataFrame]) -> DataFrame:
    """Lines that miss at least one master row, once each, with the names of the ``failed_checks``.

    ``masters`` maps each of ``CHECKS`` to the rows of its feed. A NULL matches nothing.
    Only the distinct keys of the lines are compared with the masters. Those without a match are
    few, so finding their lines seldom moves the lines themselves, and never multiplies them.
    """
    rows = lines
    for name, (master, key) in _matches(masters).items():
        names = {c: f"_{name}_{c}" for c in key}
        known = master.select(*[F.col(c).alias(names[c]) for c in key])
        wanted = lines.select(*[value.alias(names[c]) for c, value in key.items()]).distinct()
        missing = wanted.join(known, list(names.values()), "left_anti").withColumn(f"_{name}", F.lit(True))
        same = reduce(Column.__and__, [F.col(names[c]).eqNullSafe(value) for c, value in key.items()])
        rows = rows.join(missing, same, "left")
    failed = F.array_compact(F.array(*[F.when(F.col(f"_{name}"), F.lit(name)) for name in CHECKS]))
    return rows.select(*lines.columns, failed.alias("failed_checks")).where(F.size("failed_checks") > 0)


def orphan_counts(current_lines: DataFrame, orphans: DataFrame) -> DataFrame:
    """Per country, campaign and check: all lines, and those among ``orphans`` that fail it (0 if none does)."""
    lines = current_lines.groupBy(*CAMPAIGN).agg(F.count(F.lit(1)).alias("line_count"))
    every = lines.select(
        *CAMPAIGN, F.explode(F.lit(list(CHECKS))).alias("check_name"), "line_count", F.lit(0).cast("long").alias("missing")
    )
    failed = orphans.select(*CAMPAIGN, F.explode("failed_checks").alias("check_name"))
    failed = failed.groupBy(*CAMPAIGN, "check_name").agg(F.count(F.lit(1)).alias("missing"))
    # Grouping, unlike a join, also brings the rows of a missing campaign together.
    return (
        every.unionByName(failed.withColumn("line_count", F.lit(0).cast("long")))
        .groupBy(*CAMPAIGN, "check_name")
        .agg(F.sum("line_count").alias("line_count"), F.sum("missing").alias("missing"))
    )
