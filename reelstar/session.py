"""Session settings the jobs rely on, read from the running session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    A cluster names a shared folder in ``spark.checkpoint.dir``; it is used as
    is.  Only a local session without one gets a scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a shared folder: dimension keys and streams checkpoint there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstar-checkpoint-"))
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session (the checkpoint setting)."""
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder")
    return tempfile.mkdtemp(prefix="reelstar-shared-")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    return f"{shared_root(spark)}/reelstar/{purpose}-{uuid.uuid4().hex[:12]}"
