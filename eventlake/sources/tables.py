"""Access to the input tables of a data folder (one Parquet set per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


#: Tables above this size are never shuffled just to use more cores.
SMALL_BYTES = 256 << 20


def spread(df: DataFrame) -> DataFrame:
    """Spread a small table that has fewer partitions than the cluster has cores.

    A single row group would otherwise run every later CPU-heavy step, such
    as JSON parsing, in one task.  Tables of more than SMALL_BYTES are
    returned as they are: their splits are the better partitions.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(size)) <= SMALL_BYTES and df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
