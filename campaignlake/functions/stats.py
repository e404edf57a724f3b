"""Statistical column helpers shared by the recommender's scoring stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def _moments(value: str, digits: int, weight: str | None) -> tuple[Column, Column]:
    """Rounded mean and population deviation; ``weight`` says how many rows each row stands for."""
    v = F.col(value).cast("double")
    if weight is None:
        return F.round(F.avg(F.col(value)), digits).cast("double"), F.round(F.stddev_pop(v), digits)
    n = F.sum(F.when(v.isNotNull(), F.col(weight)))
    mean = F.sum(v * F.col(weight)) / n
    spread = F.sqrt(F.greatest(F.sum(v * v * F.col(weight)) / n - mean * mean, F.lit(0.0)))
    # Equal values have no deviation, whatever their squares round to.
    return F.round(mean, digits), F.round(F.when(F.min(v) == F.max(v), 0.0).otherwise(spread), digits)


def standardize(
    df: DataFrame,
    value: str,
    out: str,
    by: Sequence[str] = (),
    where: Column | None = None,
    digits: int = 4,
    small_groups: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Rounded population z-score of ``value`` within groups ``by``.

    Mean, deviation and result are each rounded to ``digits`` decimals, halves
    away from zero; a zero deviation gives 0. Rows outside ``where`` take no part
    in the statistics and get 0. The statistics are one row per group, so they
    are joined back by key; ``small_groups`` says the group count is bounded (run or
    offer level), so the statistics are broadcast instead of shuffled.
    """
    inside = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    flagged = df.withColumn("_in", inside)
    mean, spread = _moments(value, digits, weight)
    stats = flagged.where("_in").groupBy(*by).agg(mean.alias("_m"), spread.alias("_s"))
    if not by:
        joined = flagged.crossJoin(F.broadcast(stats))
    elif small_groups:
        joined = flagged.join(F.broadcast(stats), list(by), "left")
    else:
        joined = flagged.join(stats, list(by), "left")
    z = F.when(
        F.col("_in") & (F.col("_s") != 0),
        F.round((F.col(value).cast("double") - F.col("_m")) / F.col("_s"), digits),
    ).otherwise(F.lit(0.0))
    return joined.withColumn(out, z).drop("_in", "_m", "_s")


def standardize_many(
    df: DataFrame,
    columns: dict[str, str],
    where: Column | None = None,
    digits: int = 4,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """:func:`standardize` of several columns in one pass.

    ``columns`` maps input column -> output column. All means and deviations
    come out of a single aggregation (one row per group, broadcast back).
    """
    inside = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    flagged = df.withColumn("_in", inside)
    aggs = []
    for i, value in enumerate(columns):
        mean, spread = _moments(value, digits, weight)
        aggs += [mean.alias(f"_m{i}"), spread.alias(f"_s{i}")]
    stats = F.broadcast(flagged.where("_in").groupBy(*by).agg(*aggs))
    joined = flagged.join(stats, list(by), "left") if by else flagged.crossJoin(stats)
    outs = []
    for i, (value, out) in enumerate(columns.items()):
        m, s = F.col(f"_m{i}"), F.col(f"_s{i}")
        outs.append(
            F.when(F.col("_in") & (s != 0), F.round((F.col(value).cast("double") - m) / s, digits))
            .otherwise(F.lit(0.0))
            .alias(out)
        )
    return joined.select(*df.columns, *outs)
