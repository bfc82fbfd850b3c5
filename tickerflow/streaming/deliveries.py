"""Incremental loads of delivered bar files with Structured Streaming.

The source is a folder where bar lines land as Parquet files; the stream's
checkpoint records which of them each micro-batch took.  A file name is loaded
from its first delivery (earliest landed_at, then smallest id) and never again.

Which delivery that is gets settled before a run's first batch, from everything
that has landed, and is kept in ``<state>/registry``.  A batch with names that
landed since settles those first.  Batches then only keep the lines of
registered deliveries.  So it doesn't matter how a delivery's
lines are spread over files and batches, or in which order those come.
Every write is an attempt in a folder of its own (see ``attempts``), so a run
that stops anywhere is taken up by the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.operators.joins import join_small
from tickerflow.sources.bar_files import chosen_deliveries, parse_bar_lines
from tickerflow.sources.schema import BAR_COLUMNS, BAR_LINES_SCHEMA, BAR_SCHEMA, ddl
from tickerflow.streaming.attempts import finished_attempts, read_finished, write_attempt

# Landed files that one micro-batch takes at most, so that a backlog is worked off in steps.
MAX_FILES_PER_TRIGGER = 1000
REGISTRY_DDL = "file_name string, delivery_id bigint"


def landing_source(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream a table from, which may be a folder or a single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return table, None
    folder, _, name = table.rpartition("/")
    return folder, name


def register_deliveries(spark: SparkSession, source: str, state_dir: str, glob: str | None = None) -> None:
    """Settles the delivery to load for every landed file name that has none yet."""
    reader = spark.read.schema(BAR_LINES_SCHEMA)
    landed = (reader.option("pathGlobFilter", glob) if glob else reader).parquet(source)
    registry = f"{state_dir}/registry"
    known = read_finished(spark, registry, REGISTRY_DDL)
    new = chosen_deliveries(landed, latest=False).join(known.select("file_name"), "file_name", "left_anti")
    write_attempt(new, registry, max(finished_attempts(spark, registry), default=-1) + 1)


def run_deliveries(
    spark: SparkSession,
    source: str,
    state_dir: str,
    handle: Callable[[DataFrame, int], None],
    glob: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> None:
    """Processes every file landed so far, then stops; a rerun resumes where it stopped.

    ``handle(lines, batch_id)`` gets the lines of registered deliveries in each
    batch, and is called again for a batch that was stopped.
    """
    register_deliveries(spark, source, state_dir, glob)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        registered = lambda: read_finished(spark, f"{state_dir}/registry", REGISTRY_DDL).drop("batch_id")
        chosen = registered()
        if not batch.select("file_name").join(chosen, "file_name", "left_anti").isEmpty():
            # Landed after the last look, yet before the stream listed its files.
            register_deliveries(spark, source, state_dir, glob)
            chosen = registered()
        handle(join_small(batch, chosen, ["file_name", "delivery_id"], "left_semi"), batch_id)

    reader = spark.readStream.schema(BAR_LINES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


SYNC_COLUMNS = ("file_name", "line_no", *BAR_COLUMNS)


def sync_bar_files(
    spark: SparkSession,
    source: str,
    dest: str,
    state_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Appends the parsed bars of each not-yet-loaded file to ``dest``; returns ``dest``."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        write_attempt(parse_bar_lines(lines, keep=("file_name", "line_no")), dest, batch_id)

    run_deliveries(spark, source, state_dir, handle, glob, max_files_per_trigger)
    return read_synced(spark, dest)


def read_synced(spark: SparkSession, dest: str) -> DataFrame:
    """The loaded bars: every finished batch under ``dest`` (no rows before any load)."""
    return read_finished(spark, dest, "file_name string, line_no bigint, " + ddl(BAR_SCHEMA)).select(*SYNC_COLUMNS)


def sync_bar_folder(
    spark: SparkSession,
    source: str,
    dest: str,
    checkpoint: str,
    sep: str = ",",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Loads every delimited bar file landed in ``source`` that is not loaded yet.

    The file source remembers loaded file paths in ``checkpoint``, so a rerun
    adds only new files and an edited file is not loaded again; the Parquet
    sink's own log makes each file's rows appear exactly once.  Rows keep
    their ``file_name``.  Returns ``dest``.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name")
    )
    query = (
        parse_bar_lines(lines, keep=("file_name",), sep=sep)
        .writeStream.format("parquet")
        .option("path", dest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(dest)
