"""Intraday signal states kept current as bar files land.

A late file can add bars anywhere in a day, which shifts every later frame
of that ticker-day.  So each micro-batch stores its new bars, finds the
ticker-days they touch, and recomputes the signals of just those days from
all bars loaded so far.  The current signals of a ticker-day are those of
the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.functions.columns import DEFAULT_TOLERANCE, month_of
from tickerflow.operators.intraday import DEFAULT_HOT_GROUP_ROWS, intraday_frames
from tickerflow.operators.joins import reliable_copy
from tickerflow.sources.bar_files import parse_bar_lines
from tickerflow.sources.schema import BAR_SCHEMA, ddl
from tickerflow.streaming.attempts import read_finished, write_attempt
from tickerflow.streaming.deliveries import MAX_FILES_PER_TRIGGER, run_deliveries

SIGNAL_DDL = (
    "transid string, ticker string, datetrans string, timetrans string, closeprice double, ma double, signal string"
)


def _touching(df: DataFrame, keys: DataFrame) -> DataFrame:
    cond = (F.col("ticker") == F.col("_t")) & F.col("datetrans").eqNullSafe(F.col("_d"))
    return df.join(keys, cond, "left_semi")


def stream_intraday_signals(
    spark: SparkSession,
    source: str,
    state_dir: str,
    window: int = 10,
    tolerance: float = DEFAULT_TOLERANCE,
    glob: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
    hot_group_rows: int | None = DEFAULT_HOT_GROUP_ROWS,
) -> DataFrame:
    """Brings the signal table up to date with every landed file and returns it."""

    bars_dir, signals_dir = f"{state_dir}/bars", f"{state_dir}/signals"

    def handle(lines: DataFrame, batch_id: int) -> None:
        bars = parse_bar_lines(lines).where(F.col("ticker").isNotNull()).withColumn("month", month_of("datetrans"))
        write_attempt(bars, bars_dir, batch_id, partition_by=("month",))
        loaded = read_finished(spark, bars_dir, f"{ddl(BAR_SCHEMA)}, month string").where(F.col("batch_id") <= batch_id)
        days = loaded.where(F.col("batch_id") == batch_id).select("ticker", "datetrans", "month").distinct()
        touched = reliable_copy(days.select(F.col("ticker").alias("_t"), F.col("datetrans").alias("_d"), "month"))
        # Only the months that the batch touches are read again.
        months = [row.month for row in touched.select("month").distinct().collect()]
        in_months = F.col("month").isin([m for m in months if m is not None])
        history = loaded.where(in_months | F.col("month").isNull() if None in months else in_months)
        framed = intraday_frames(
            _touching(history, touched), window=window, tolerance=tolerance, hot_group_rows=hot_group_rows
        )
        current = framed.select(
            "transid", "ticker", "datetrans", "timetrans", "closeprice", F.col("ma_price").alias("ma"), "signal"
        )
        write_attempt(current, signals_dir, batch_id)

    run_deliveries(spark, source, state_dir, handle, glob, max_files_per_trigger)
    signals = read_finished(spark, signals_dir, SIGNAL_DDL)
    # The latest batch per ticker-day, by aggregation and join rather than one
    # window per ticker-day, so a large day is not held by one task.
    latest = signals.groupBy("ticker", "datetrans").agg(F.max("batch_id").alias("_b")).select(
        F.col("ticker").alias("_t"), F.col("datetrans").alias("_d"), "_b"
    )
    cond = (
        (F.col("ticker") == F.col("_t"))
        & F.col("datetrans").eqNullSafe(F.col("_d"))
        & (F.col("batch_id") == F.col("_b"))
    )
    current = signals.join(latest, cond, "left_semi")
    return current.select(*[f.split()[0] for f in SIGNAL_DDL.split(", ")])
