"""Keyed upserts into a partitioned Parquet table whose readers never see half a merge.

A merge writes the partitions it changes into a folder of their own, its version, and
then adds one small file to the table's list of versions. That file is the switch: the
table consists, for each partition, of the files of the latest listed version. A merge
that dies before the switch leaves the table as it was, a partition may become empty, and
a reader keeps the files it started with. One writer at a time may merge into a table.
Replaying a batch gives the same rows.

Replaced files stay until they are removed; ``unused_versions`` names the folders that
no partition needs any more.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"
FILLED = "_filled"


def _versions(spark: SparkSession, path: str) -> DataFrame | None:
    """Every partition that a merge wrote or emptied, with the merge's version; None for a new table."""
    try:
        return spark.read.parquet(f"{path}/versions")
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _current(versions: DataFrame) -> DataFrame:
    """The latest version of each partition, without the partitions that it emptied."""
    parts = [c for c in versions.columns if c not in (VERSION, FILLED)]
    latest = versions.groupBy(*parts).agg(F.max_by(FILLED, VERSION).alias(FILLED), F.max(VERSION).alias(VERSION))
    return latest.where(FILLED).select(*parts, VERSION)


def read_stored(spark: SparkSession, path: str, only: DataFrame | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None when it has no rows.

    ``only`` holds values of some partition columns; other partitions are then not read. The
    driver sees the list of partitions, as it does for every partitioned table.
    """
    versions = _versions(spark, path)
    if versions is None:
        return None
    current = _current(versions)
    parts = [c for c in current.columns if c != VERSION]
    if only is not None:
        current = current.join(only.distinct(), only.columns, "left_semi")
    folders = ["/".join([f"{path}/rows/{VERSION}={r[VERSION]}", *[f"{c}={r[c]}" for c in parts]]) for r in current.collect()]
    if not folders:
        return None
    return spark.read.option("basePath", f"{path}/rows").parquet(*folders).drop(VERSION)


def unused_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table that hold only replaced rows, for a clean-up once no reader is left on them."""
    versions = _versions(spark, path)
    if versions is None:
        return []
    old = versions.select(VERSION).distinct().join(_current(versions), VERSION, "left_anti")
    return sorted(f"{path}/rows/{VERSION}={r[VERSION]}" for r in old.collect())


def upsert_partitions(
    spark: SparkSession,
    batch: DataFrame,
    key: list[str],
    path: str,
    partition_by: list[str],
    replaced: DataFrame | None = None,
    keys_may_move: bool = True,
) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` and return the table.

    Stored rows whose ``key`` appears in ``batch`` (or in ``replaced``, which
    lists keys to drop even when the batch has no new row for them) are
    replaced by the batch rows. When ``keys_may_move`` is False a key never
    changes partition, so only the partitions of the batch and of
    ``replaced`` are read. Partition columns are numbers and never NULL.
    """
    batch = batch.checkpoint(eager=True)
    dropped = batch.select(*key)
    touched = batch.select(*partition_by)
    if replaced is not None:
        dropped = dropped.unionByName(replaced.select(*key))
        if not keys_may_move:
            touched = touched.unionByName(replaced.select(*partition_by))
    dropped = dropped.distinct()
    if keys_may_move:
        stored = read_stored(spark, path)
        if stored is not None:
            touched = touched.unionByName(stored.join(dropped, key, "left_semi").select(*partition_by))
    touched = touched.distinct().checkpoint(eager=True)

    stored = read_stored(spark, path, touched)
    merged = batch
    if stored is not None:
        merged = batch.unionByName(stored.select(*batch.columns).join(dropped, key, "left_anti"))
    replace_partitions(spark, merged, touched, path, partition_by)
    table = read_stored(spark, path)
    return batch.limit(0) if table is None else table.select(*batch.columns)


def replace_partitions(spark: SparkSession, rows: DataFrame, touched: DataFrame, path: str, partition_by: list[str]) -> None:
    """Make ``rows`` all that the partitions in ``touched`` hold; a partition without rows vanishes.

    ``touched`` lists each partition once, and ``rows`` has rows of these partitions alone.
    """
    versions = _versions(spark, path)
    last = versions.agg(F.max(VERSION)).first()[0] if versions is not None else None
    version = f"v{int(last[1:11]) + 1 if last else 1:010d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/rows/{VERSION}={version}"
    # Adaptive execution splits a large partition over several tasks and files.
    rows.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by).parquet(folder)
    try:
        filled = spark.read.parquet(folder).select(*partition_by).distinct().withColumn(FILLED, F.lit(True))
        touched = touched.join(filled, partition_by, "left")
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        touched = touched.withColumn(FILLED, F.lit(False))
    listed = touched.select(*partition_by, F.coalesce(FILLED, F.lit(False)).alias(FILLED), F.lit(version).alias(VERSION))
    listed.coalesce(1).write.mode("append").parquet(f"{path}/versions")
