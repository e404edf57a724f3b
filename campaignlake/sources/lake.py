"""Parquet tables of the lake: partition-scoped overwrite, append, scoped and whole replacement.

All writes go to paths, not catalog tables, and every overwrite names its mode
as a writer option, so correctness never depends on session settings. Scratch
data lives under the session's checkpoint directory, the shared folder a
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignlake.operators.upserts import scope_condition


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate tables, under the checkpoint dir."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder every executor can reach"
        )
    return f"{base.rstrip('/')}/campaignlake/{name}-{uuid.uuid4().hex}"


def read_table_or_none(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame | None:
    """The table at ``path`` read with ``schema`` (partition columns keep their
    declared types instead of inferred ones), or None when nothing is there. Of a
    table that was replaced as a whole, that is its current version."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(_current_version(spark, path) or path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def _rebalanced(df: DataFrame, partitions: Sequence[str]) -> DataFrame:
    # The rebalance hint lets adaptive execution split a hot partition into
    # several size-bounded files and merge small ones, bounding files per
    # partition without a fixed coalesce.
    return df.hint("rebalance", *partitions) if partitions else df.hint("rebalance")


def overwrite_partitions(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; others keep their files.

    The input may read the target: dynamic overwrite stages the new files and
    swaps partitions only after every task has finished reading.
    """
    if not partitions:
        raise ValueError("overwrite_partitions needs partition columns")
    (
        _rebalanced(df, partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def in_partitions(partitions: Sequence[str], values: Sequence[tuple]) -> Column:
    """Whether a row belongs to one of the partitions ``values`` (tuples in the order of ``partitions``).

    A static filter on partition columns, with which Spark prunes folders while planning.
    Spark stores blank values as NULL, so the two stand for the same partition.
    """
    if not partitions:
        return F.lit(bool(values))
    name, below = partitions[0], {}
    for value, *rest in values:
        below.setdefault(value or None, set()).add(tuple(rest))
    found = F.lit(False)
    # Values that lead to the same partitions of the next column share one list.
    shared = {}
    for value, rest in below.items():
        shared.setdefault(frozenset(rest), []).append(value)
    for rest, mine in shared.items():
        named = F.coalesce(F.col(name).isin([v for v in mine if v is not None]), F.lit(False))
        here = named | F.col(name).isNull() | (F.col(name) == "") if None in mine else named
        found |= here & in_partitions(partitions[1:], sorted(rest, key=str)) if partitions[1:] else here
    return found


def refill_partitions(df: DataFrame, path: str, partitions: Sequence[str], values: Sequence[tuple]) -> None:
    """Replace the partitions ``values`` of the table at ``path`` with ``df``, which holds rows of these only.

    Partitions that ``df`` has no rows for are cleared. Which ones it has is observed while the
    rows are written, so they are computed once.
    """
    filled = Observation()
    present = F.collect_set(F.struct(*partitions)).alias("partitions")
    overwrite_partitions(df.observe(filled, present), path, partitions)
    try:
        rows = filled.get["partitions"]
    except Py4JJavaError:
        # Spark observes nothing where it finds out beforehand that there are no rows. Asking again is cheap then.
        rows = df.select(*partitions).distinct().collect()
    stored = lambda row: tuple(v or None for v in row)
    for row in {stored(row) for row in values} - {stored(row) for row in rows}:
        _clear_partition(df, path, dict(zip(partitions, row)))


def append(df: DataFrame, path: str, partitions: Sequence[str] = ()) -> None:
    writer = _rebalanced(df, partitions).write.mode("append")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)


# A replaced table keeps its versions in folders of their own. Names with an underscore are hidden from readers
# of the table's folder. The pointer lists the versions in the order they became current.
VERSIONS, POINTER = "_versions", "_current"


def _pointed(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        pointer = spark.read.schema("number long, version string").parquet(f"{path}/{POINTER}")
        last = pointer.agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]
    except AnalysisException:
        return None
    return None if last is None else (last["number"], last["version"])


def _current_version(spark: SparkSession, path: str) -> str | None:
    last = _pointed(spark, path)
    return None if last is None else f"{path}/{VERSIONS}/{last[1]}"


def replace_table(df: DataFrame, path: str, partitions: Sequence[str] = ()) -> None:
    """Reload a whole table. Readers see the old rows until the new ones are complete.

    The rows go to a new version's folder, and a pointer switches to it last: a run that stops
    in between leaves the old table in place. So ``df`` may be computed from the table it
    replaces. Old versions stay for readers that still use them. One writer at a time.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    append(df, f"{path}/{VERSIONS}/{version}", partitions)
    last = _pointed(spark, path)
    entry = [(1 if last is None else last[0] + 1, version)]
    spark.createDataFrame(entry, "number long, version string").coalesce(1).write.mode("append").parquet(f"{path}/{POINTER}")


def _partition_folder(path: str, scope: dict[str, object]) -> str:
    """Where Spark keeps the partition of these values; it writes special characters as ``%`` and their code."""
    special = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
    value = lambda v: "__HIVE_DEFAULT_PARTITION__" if v is None else special.sub(lambda m: f"%{ord(m[0]):02X}", str(v))
    return "/".join([path, *[f"{c}={value(v)}" for c, v in scope.items()]])


def _clear_partition(df: DataFrame, path: str, scope: dict[str, object]) -> None:
    # A dynamic overwrite leaves partitions without new rows alone.
    df.limit(0).drop(*scope).coalesce(1).write.mode("overwrite").parquet(_partition_folder(path, scope))


def replace_scope_table(df: DataFrame, path: str, scope: dict[str, object]) -> None:
    """Replace one scope (e.g. a recommender run key) of the table at ``path`` with ``df``; an empty ``df`` clears it.

    The table is partitioned by the scope's columns, so that other scopes keep their files.
    """
    if not scope or any(v is None or v == "" for v in scope.values()):
        raise ValueError("a scope needs a value for each of its columns")
    if read_table_or_none(df.sparkSession, path, df.schema) is not None:
        if not df.where(~scope_condition(scope)).isEmpty():
            raise ValueError("rows outside the scope would replace other scopes")
        if df.isEmpty():
            _clear_partition(df, path, scope)
            return
    overwrite_partitions(df, path, list(scope))
