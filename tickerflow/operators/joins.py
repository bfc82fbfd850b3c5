"""Joins against a side whose size is only known once it is computed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.session import new_work_dir


def reliable_copy(df: DataFrame) -> DataFrame:
    """``df`` computed once, as a table in the shared folder that outlives lost executors."""
    path = new_work_dir(df.sparkSession, "copy")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_by(df: DataFrame, keys: list[str], rows_per_task: int, rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``keys`` over so many tasks that each gets about ``rows_per_task`` rows, however large it is.

    ``rows`` is its row count, or a bound on it, if the caller has one that is cheaper than counting.
    """
    rows = df.count() if rows is None else rows
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // rows_per_task)), *keys)


# Up to this many rows a key table is broadcast; beyond it the join shuffles.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: list[str] | Column,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Joins ``big`` with ``small``, broadcasting ``small`` only after counting it.

    ``small`` is written once to the shared folder and counted there, which
    also cuts its lineage.  At or
    under ``max_broadcast_rows`` it is broadcast, so ``big`` is filtered in
    place without a shuffle and a large key (one huge file or ticker) is never
    gathered into one task; beyond the limit the join shuffles, with adaptive
    execution splitting skewed partitions.
    """
    small = reliable_copy(small)
    rows = small.count()
    side = F.broadcast(small) if rows <= max_broadcast_rows else small
    return big.join(side, on, how)
