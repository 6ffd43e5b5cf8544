"""Session helpers: shared work folder and execution settings.

Jobs that write (snapshots, quarantine, stream checkpoints) need a folder
every executor can reach. It is taken from the session's
``spark.checkpoint.dir``; only a local-mode session without that setting gets
a fresh folder of its own, which is then recorded as the checkpoint dir.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Adaptive execution: runtime re-planning, partition coalescing and splitting
# of skewed join partitions. Applied only where the session has no value.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Turn on adaptive execution settings the session does not set itself."""
    for key, value in ADAPTIVE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's written state.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a new folder, which becomes its checkpoint dir; a
    cluster session without it is an error, because a machine-local folder is
    not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    path = tempfile.mkdtemp(prefix="koinonia-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work folder for one run."""
    path = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
