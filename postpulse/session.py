"""Where jobs keep intermediate and output tables.

Jobs cut lineage and publish tables under the shared folder that the cluster
names in ``spark.checkpoint.dir``.  When a session has none (a local session
in tests or on a laptop), a fresh temporary folder is created and set as the
checkpoint folder; a cluster session is expected to set it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local one only when unset."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder for this cluster session")
    local = tempfile.mkdtemp(prefix="postpulse-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    root = checkpoint_dir(spark)
    path = os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
