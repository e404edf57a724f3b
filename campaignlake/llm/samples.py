"""Bounded training samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, folds: int = 5, fold: int = 0) -> Column:
    """Whether a row is kept from all learning: one of ``folds`` parts, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def _chosen(id_col: str, most: int, n: int) -> Column:
    """About ``most`` of ``n`` rows, by a hash of their id."""
    return F.pmod(F.xxhash64(id_col), F.lit(1 << 40)) < (most << 40) // n


def bounded_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows chosen by a hash of their id, or all rows if there are fewer."""
    n = rows.count()
    if n <= most:
        return rows
    return rows.where(_chosen(id_col, most, n))


def bounded_sample_by_kind(rows: DataFrame, id_col: str, kind_col: str, most: int) -> DataFrame:
    """About ``most`` rows of every kind chosen by a hash of their id, or all rows of a kind with fewer."""
    large = rows.groupBy(kind_col).count().where(F.col("count") > most).collect()
    chosen = F.lit(True)
    for kind, n in large:
        chosen = F.when(F.col(kind_col) == kind, _chosen(id_col, most, n)).otherwise(chosen)
    return rows.where(chosen)
