"""Ticker-day rollup maintained as bar files land.

Each micro-batch adds one mergeable partial per ticker-day it touches
(max high, min low, sums and counts); the current rollup merges the
partials.  Partials are tiny next to the bars, a replayed batch keeps its
committed partial, and a restart resumes from the checkpoint.

``compact_rollup`` folds all partials so far into a snapshot
(``snapshots/upto=<batch>``); reading the rollup then takes the latest
snapshot plus only the partials of later batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.sources.bar_files import parse_bar_lines
from tickerflow.streaming.attempts import finished_attempts, read_finished, write_attempt
from tickerflow.streaming.deliveries import MAX_FILES_PER_TRIGGER, run_deliveries

def _partials(bars: DataFrame) -> DataFrame:
    return bars.groupBy("ticker", "datetrans").agg(
        F.max("highprice").alias("max_high"),
        F.min("lowprice").alias("min_low"),
        F.sum("closeprice").alias("sum_close"),
        F.count("closeprice").alias("n_close"),
        F.sum("volume").alias("sum_volume"),
        F.count("volume").alias("n_volume"),
        F.count(F.lit(1)).alias("bars"),
    )


PARTIAL_DDL = (
    "ticker string, datetrans string, max_high double, min_low double, sum_close double, n_close bigint, "
    "sum_volume double, n_volume bigint, bars bigint"
)


def combine_partials(partials: DataFrame) -> DataFrame:
    """Partials folded to one per ticker-day, still in mergeable form."""
    return partials.groupBy("ticker", "datetrans").agg(
        F.max("max_high").alias("max_high"),
        F.min("min_low").alias("min_low"),
        F.sum("sum_close").alias("sum_close"),
        F.sum("n_close").cast("bigint").alias("n_close"),
        F.sum("sum_volume").alias("sum_volume"),
        F.sum("n_volume").cast("bigint").alias("n_volume"),
        F.sum("bars").cast("bigint").alias("bars"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """The rollup from any set of partials: exact maxima, minima, sums and counts."""
    merged = combine_partials(partials)
    return merged.select(
        "ticker",
        "datetrans",
        F.col("max_high").alias("day_high"),
        F.col("min_low").alias("day_low"),
        (F.col("max_high") - F.col("min_low")).alias("daily_range"),
        F.try_divide("sum_close", "n_close").alias("avg_close"),
        F.try_divide("sum_volume", "n_volume").alias("avg_volume"),
        F.col("bars").alias("bar_count"),
    )


def current_partials(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest snapshot plus every partial of a later batch."""
    snapshots = finished_attempts(spark, f"{state_dir}/snapshots", "upto")
    if not snapshots:
        return read_finished(spark, f"{state_dir}/partials", PARTIAL_DDL).drop("batch_id")
    upto = max(snapshots)
    newer = read_finished(spark, f"{state_dir}/partials", PARTIAL_DDL, after=upto).drop("batch_id")
    return spark.read.schema(PARTIAL_DDL).parquet(snapshots[upto]).unionByName(newer)


def compact_rollup(spark: SparkSession, state_dir: str) -> int | None:
    """Folds all partials so far into a new snapshot; returns its last batch id."""
    upto = max(finished_attempts(spark, f"{state_dir}/partials"), default=None)
    if upto is not None:
        write_attempt(combine_partials(current_partials(spark, state_dir)), f"{state_dir}/snapshots", upto, key="upto")
    return upto


def stream_daily_rollup(
    spark: SparkSession,
    source: str,
    state_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Brings the rollup up to date with every landed file and returns it."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        part = _partials(parse_bar_lines(lines))
        write_attempt(part, f"{state_dir}/partials", batch_id)

    run_deliveries(spark, source, state_dir, handle, glob, max_files_per_trigger)
    return merge_partials(current_partials(spark, state_dir))
