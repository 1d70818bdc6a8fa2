"""Shared folders for intermediate tables and checkpoints.

Jobs write their intermediate and final tables below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach. A fresh sub-folder is taken per
job run, so concurrent or repeated runs never share files. Only on a local master, where no
folder is configured, is a temporary folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a folder shared by all executors on a cluster"
            )
        root = tempfile.mkdtemp(prefix="callscope-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder; its writers create it."""
    return f"{checkpoint_root(spark)}/callscope/{job}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
