"""Alerts when a ticker falls silent during the trading session, kept current as bars land.

Spark keeps the minutes seen per ticker and day as the stream's state, in its
checkpoint.  Each batch gives the silences of the ticker-days it touched, worked
out anew from all their minutes, so late bars close a silence that was reported
before.  The alerts are a table of their own, written once per run from the
previous one and the batches since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.sources.schema import BAR_SCHEMA
from tickerflow.streaming.attempts import finished_attempts, read_finished, write_attempt
from tickerflow.streaming.deliveries import MAX_FILES_PER_TRIGGER

SESSION = ("09:16:00", "15:30:00")
MAX_SILENT_MINUTES = 30
VALID_TIME = "^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

ALERT_DDL = "ticker string, datetrans string, silent_from string, silent_until string, minutes bigint"
UPDATE_DDL = "ticker string, datetrans string, silences array<struct<silent_from: string, silent_until: string, minutes: bigint>>"


def _seconds(time: Column) -> Column:
    part = lambda start: F.substring(time, start, 2).cast("long")
    return part(1) * 3600 + part(4) * 60 + part(7)


def silences(times: Column, session: tuple[str, str] = SESSION, max_minutes: int = MAX_SILENT_MINUTES) -> Column:
    """Successive times, the session's ends included, that lie more than ``max_minutes`` apart."""
    ordered = F.array_sort(F.array_union(times, F.array(*map(F.lit, session))))
    seconds = lambda gap: _seconds(gap["silent_until"]) - _seconds(gap["silent_from"])
    gaps = F.zip_with(
        F.slice(ordered, 1, F.size(ordered) - 1),
        F.slice(ordered, 2, F.size(ordered) - 1),
        lambda one, other: F.struct(one.alias("silent_from"), other.alias("silent_until")),
    )
    long = F.filter(gaps, lambda gap: seconds(gap) > max_minutes * 60)
    return F.transform(long, lambda gap: gap.withField("minutes", F.floor(seconds(gap) / 60)))


def _write_alerts(spark: SparkSession, state_dir: str) -> None:
    """Brings the alerts up to the latest batch: those of ticker-days touched since are replaced."""
    last = max(finished_attempts(spark, f"{state_dir}/updates"), default=None)
    done = max(finished_attempts(spark, f"{state_dir}/alerts"), default=None)
    if last is None or last == done:
        return
    day = ["ticker", "datetrans"]
    updates = read_finished(spark, f"{state_dir}/updates", UPDATE_DDL, after=done)
    latest = updates.groupBy(*day).agg(F.max_by("silences", "batch_id").alias("silences"))
    alerts = latest.select(*day, F.inline("silences"))
    if done is not None:
        earlier = read_finished(spark, f"{state_dir}/alerts", ALERT_DDL, after=done - 1).drop("batch_id")
        alerts = alerts.unionByName(earlier.join(latest.select(*day), day, "left_anti"))
    write_attempt(alerts, f"{state_dir}/alerts", last)


def feed_silence_alerts(
    spark: SparkSession,
    source: str,
    state_dir: str,
    glob: str | None = None,
    late_days: int | None = None,
    session: tuple[str, str] = SESSION,
    max_minutes: int = MAX_SILENT_MINUTES,
    max_files_per_trigger: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Takes in every bar file landed so far and returns all alerts.

    A row says that a ticker with bars that day had none between two times of
    the session (``ticker``, ``datetrans``, ``silent_from``, ``silent_until``,
    ``minutes``).  The result doesn't depend on the order in which bars land,
    nor on where an earlier run stopped.

    A feed that runs for years needs ``late_days``: days that far behind the
    newest one are final, bars that still come for them are ignored, and their
    minutes leave the state.
    """
    reader = spark.readStream.schema(BAR_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
    bars = (reader.option("pathGlobFilter", glob) if glob else reader).parquet(source)
    counted = bars.where("ticker is not null and datetrans is not null").where(
        F.col("timetrans").rlike(VALID_TIME) & F.col("timetrans").between(*session)
    )
    keys = ["ticker", "datetrans"]
    if late_days is not None:
        counted = counted.withColumn("day", F.try_to_timestamp("datetrans", F.lit("yyyyMMdd"))).withWatermark("day", f"{late_days} days")
        keys.append("day")
    seen = counted.groupBy(*keys).agg(F.collect_set("timetrans").alias("times"))
    found = seen.select("ticker", "datetrans", silences(F.col("times"), session, max_minutes).alias("silences"))
    query = (
        found.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_attempt(batch, f"{state_dir}/updates", batch_id))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _write_alerts(spark, state_dir)
    last = max(finished_attempts(spark, f"{state_dir}/alerts"), default=0)
    return read_finished(spark, f"{state_dir}/alerts", ALERT_DDL, after=last - 1).drop("batch_id")
