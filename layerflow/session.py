"""Where jobs keep their tables and streaming checkpoints.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``: every executor and the Spark driver can reach it,
and it survives the loss of any one machine. On a cluster a session without
the setting is refused. Only a local-mode session (one machine, where a
temporary folder is as shared as any) gets a fresh scratch folder, which is
then recorded as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; name a folder every executor can reach")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="layerflow-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    return f"{work_root(spark)}/layerflow-runs/{label}-{uuid.uuid4().hex[:12]}"
