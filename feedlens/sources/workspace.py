"""Where jobs keep their intermediate tables, checkpoints and sinks.

Jobs write only below the shared folder that the cluster names in the
``spark.checkpoint.dir`` setting, so every executor can read what another one
wrote and lineage can be cut with ``checkpoint()``. The library never changes
session settings and never falls back to a machine-local temporary folder:
without that setting it stops with an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, as configured."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder if nothing else is set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_root(spark)}/feedlens/{job}/{uuid.uuid4().hex}"
