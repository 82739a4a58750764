"""Result sinks and the shared working folder.

Jobs that materialise tables write under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster).  Only when no such folder is
configured does the library make one of its own, on the default file system, which all
machines of a cluster share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder; a new one on the default file system if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        store = hadoop.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
        root = store.makeQualified(hadoop.Path(f"/tmp/plantlens-{uuid.uuid4().hex}")).toString()
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def workspace_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's table ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/plantlens/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    """Writes Parquet, optionally partitioned.

    A partitioned write first rebalances the rows on the partition columns, so each
    table partition gets few files while adaptive execution splits a partition that
    holds a large share of the rows into several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes a report as JSON lines, one object per row."""
    df.write.mode(mode).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes a CSV folder with a header row."""
    df.write.mode(mode).option("header", True).csv(path)
