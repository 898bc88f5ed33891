"""Session helpers: building a session and finding shared scratch space.

Jobs that write intermediate tables or streaming checkpoints must put them in
storage every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the running session and only set
here when it is missing and Spark runs in local mode (tests, notebooks).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "ballotlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution stays on so that join strategies, partition counts and
    skewed partitions are re-planned from runtime sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a
    machine-local folder would vanish with the executor that wrote it.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder on shared storage "
            "that all executors can read and write")
    local_dir = tempfile.mkdtemp(prefix="ballotlake-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, local_dir)
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    The folder is not created; writers create it.  Each call gives a new
    path, so one run never overwrites another run's files.
    """
    root = ensure_checkpoint_dir(spark)
    name = "-".join(p for p in parts if p) or "out"
    return os.path.join(root, "ballotlake", f"{name}-{uuid.uuid4().hex[:12]}")
