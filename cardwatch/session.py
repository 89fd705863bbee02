"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and topic folders below
    it, so executors on any machine can read them and a lost executor's work can
    be recomputed from them.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        sc_dir = spark.sparkContext.getCheckpointDir()
        root = sc_dir
    if not root:
        raise RuntimeError(
            f"no shared folder configured: set {CHECKPOINT_DIR_CONF} to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, never-used folder path for one run of a job (created by the first write)."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/cardwatch/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the storage Spark reads; every other error is raised."""
    try:
        spark.read.text(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder for ``Dataset.checkpoint``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{shared_root(spark)}/rdd")
    return sc.getCheckpointDir()
