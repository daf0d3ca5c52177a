"""Where jobs put intermediate and output tables.

Jobs never pick a machine-local folder on their own. Lineage is cut and scratch tables are
written under the shared folder the session names in ``spark.checkpoint.dir``; a session
without one only gets a temporary folder when it runs in local mode.
"""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    local = tempfile.mkdtemp(prefix="recsmith-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/recsmith-{name}-{uuid.uuid4().hex[:12]}"


def release_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of results that are no longer in use.

    It does so only after the driver has collected the objects that refer to them, which a driver with
    free memory puts off while a chain of large jobs fills the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
