"""Session settings and the shared lake location."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution coalesces small shuffle
#: partitions and splits skewed join partitions (one product can hold a third
#: of all order lines), timestamps are read without a time zone, and the
#: streams keep their de-duplication state in RocksDB, on local disk and
#: checkpointed, rather than on the JVM heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

#: Suggested additions on a large cluster: many shuffle partitions that
#: adaptive execution coalesces to the advisory size, and larger file splits.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}

LAKE_ROOT_KEY = "pricelake.lake.root"


def build_session(master: str | None = None, app_name: str = "pricelake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def lake_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Root URI under which the layer, run and landing tables live.

    An explicit root wins, then the ``pricelake.lake.root`` setting, then a
    folder per application under the shared checkpoint folder, so that two
    applications never write into each other's tables.
    """
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get(LAKE_ROOT_KEY, None)
    if configured:
        return configured.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError(
            "no lake location: pass a root, set pricelake.lake.root or spark.checkpoint.dir")
    return f"{shared}/pricelake/{spark.sparkContext.applicationId}"


def source_lake(spark: SparkSession, tables_dir: str, explicit: str | None = None) -> str:
    """Lake root for the tables of one source folder."""
    if explicit:
        return explicit.rstrip("/")
    folder = tables_dir.rstrip("/") if re.match(r"\w+:", tables_dir) else os.path.abspath(tables_dir)
    digest = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return f"{lake_root(spark)}/{digest}"
