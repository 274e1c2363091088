"""Session settings and the shared working folder.

Jobs that persist tables or cut lineage write below the cluster's checkpoint
folder (``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``), which on a
cluster is a shared file system visible to every executor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that every job in the library relies on: adaptive execution re-plans
# joins and partition counts from runtime sizes, and splits skewed join keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "linecraft", conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session.

    Raises when none is configured: writing to a machine-local folder would
    lose data when an executor is lost, so the caller must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir or call SparkContext.setCheckpointDir"
        )
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, *parts)


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name below the shared checkpoint folder."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def stored_table_path(spark: SparkSession, name: str) -> str:
    """Where the stored table ``name`` lies.

    Set ``spark.linecraft.tables.dir`` to a shared folder to keep stored tables from one
    application to the next. Without it they lie below the checkpoint folder, which Spark
    creates anew for each application.
    """
    root = spark.conf.get("spark.linecraft.tables.dir", None)
    return os.path.join(root, name) if root else work_path(spark, "tables", name)
