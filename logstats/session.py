"""Where jobs keep their outputs and checkpoints.

Jobs never pick a machine-local folder on a cluster: every run writes below the
shared folder named by the session setting ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a private temporary folder (this
is what a test or a laptop run looks like).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of the session, creating a local one if unset."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logstats-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``.

    The folder itself is not created; writers create it.  Each call returns a
    different path so reruns never touch an earlier run's files.
    """
    return f"{shared_root(spark)}/logstats/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path, for libraries that want one."""
    return path[len("file:"):] if path.startswith("file:") else path


def checkpoint(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder.

    Iterative jobs call this every few rounds so that a lost executor
    recomputes from the last checkpoint instead of from the input.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
