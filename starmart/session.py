"""Where jobs keep their outputs and intermediate tables.

Jobs that write (warehouse builds, sample exports, streams) place their
outputs under the shared folder the cluster names in ``spark.checkpoint.dir``.
That folder is visible to every executor and survives the loss of any one of
them. A machine-local temporary folder is used only when the session runs in
local mode and names no such folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set a local one only in local mode.

    Also makes sure ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared root, unique to this call."""
    return f"{shared_root(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


# Session settings the jobs are designed around, for a large cluster. They are
# applied by whoever builds the session; nothing here changes a running session.
CLUSTER_SETTINGS = {
    # Adaptive execution: runtime join re-planning, partition coalescing, skew splitting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Shuffle partitions sized for the largest stage; adaptive execution coalesces small ones.
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits of a size a task handles without spilling.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcasts Spark picks by itself stay small; key sets are measured before any hint.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Daily loads replace only the days they write.
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Results never depend on it, but casts that cannot succeed are written as try_cast anyway.
    "spark.sql.ansi.enabled": "true",
}
