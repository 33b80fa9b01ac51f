"""Session construction and the shared work folder.

Jobs that write intermediate tables (landing folders, histories, streaming
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh private folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "canopy", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               # Streaming state (running counts, latest record per tree) lives
               # off-heap in RocksDB and spills to local disk as it grows.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and work tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset on a
    local session, a private folder is created and registered; a cluster
    session without the setting is an error, since a machine-local folder
    would not be visible to the executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no local context: the server owns the
        # checkpoint folder, and work tables go beside it.
        root = spark.conf.get(CHECKPOINT_KEY, None)
        if not root:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return root
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    root = sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="canopy-work-")
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
