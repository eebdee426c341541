"""Spark session settings and shared storage locations.

Every job in this package is a lazy DataFrame plan.  The few places that must
cut lineage (global ranking, stream checkpoints, written snapshots) use the
shared folder named by ``spark.checkpoint.dir``; a folder of our own is set
only when the session runs in local mode and none is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock timestamps, adaptive execution
# (runtime broadcast decisions, partition coalescing, skew-join splitting).
CORE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stream state (deduplication ids, per-key aggregates) kept in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "floodready",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(CORE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # Listing a table with many partition folders runs as a Spark job; one task per folder
    # (the default allows up to 10000) costs more than it saves on small clusters.
    if "spark.sql.sources.parallelPartitionDiscovery.parallelism" not in conf:
        spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism",
                       str(max(16, 4 * spark.sparkContext.defaultParallelism)))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this must be configured (``spark.checkpoint.dir``) and point
    at storage every executor can reach.  In local mode, when nothing is set,
    a fresh folder is created and registered for the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="floodready-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared checkpoint folder for written tables.

    ``fresh`` adds a unique suffix so that one run never reuses another's files.
    """
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "floodready", *parts)
    if fresh:
        path = f"{path}-{uuid.uuid4().hex[:12]}"
    return path


def warehouse_path(spark: SparkSession, table: str) -> str:
    """Default location of a written table: ``floodready.warehouse.dir`` if set, else under the
    shared checkpoint folder."""
    root = spark.conf.get("floodready.warehouse.dir", None)
    if root:
        return os.path.join(root, table)
    return work_path(spark, "warehouse", table)
