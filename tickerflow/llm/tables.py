"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import new_work_dir

# A side of a join is broadcast up to this many rows; callers keep them to a few numbers each.
BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` computed once, as a Parquet table that outlives lost executors."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, name: str = "side") -> DataFrame:
    """``df`` written once, and marked for broadcast only if its row count allows it."""
    df = written(df, name)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
