"""Batch outputs that survive a stop at any point.

Each attempt to write a batch has a folder of its own,
``<root>/batch_id=<n>/attempt=<id>``.  The first attempt that finishes is the
batch's output; later ones see it and write nothing.  Folders of stopped
attempts stay, are never read, and never stand in the way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def finished_attempts(spark: SparkSession, root: str, key: str = "batch_id") -> dict[int, str]:
    """The folder of every finished batch under ``root``, by batch number."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    top = path(root)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    for batch in fs.listStatus(top) if fs.exists(top) else []:
        name = batch.getPath().getName()
        if not name.startswith(f"{key}="):
            continue
        done = [a.getPath() for a in fs.listStatus(batch.getPath()) if fs.exists(path(a.getPath(), "_SUCCESS"))]
        if done:
            found[int(name.partition("=")[2])] = min(str(p.toString()) for p in done)
    return found


def write_attempt(df: DataFrame, root: str, number: int, partition_by: tuple[str, ...] = (), key: str = "batch_id") -> None:
    """Writes ``df`` as batch ``number`` unless an earlier attempt has finished."""
    if number not in finished_attempts(df.sparkSession, root, key):
        df.write.partitionBy(*partition_by).parquet(f"{root}/{key}={number}/attempt={uuid.uuid4().hex}")


def read_finished(spark: SparkSession, root: str, schema: str, after: int | None = None) -> DataFrame:
    """All finished batches under ``root`` (those after batch ``after``), with their ``batch_id``."""
    folders = [path for number, path in sorted(finished_attempts(spark, root).items()) if after is None or number > after]
    full = f"{schema}, batch_id int"
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(*folders).drop("attempt")
