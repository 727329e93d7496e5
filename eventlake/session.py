"""Session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; day and hour boundaries follow UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and streaming checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only
    in local mode, where every task runs on this machine, a fresh temporary
    folder is taken when the setting is absent.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="eventlake-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder name under the work root that no earlier run has used."""
    root = work_root(spark)
    if "://" not in root and root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table under the work root and read it back.

    What follows then starts from files: nothing is computed twice, a lost
    executor costs no earlier work, and joins are planned with the true size.
    """
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
