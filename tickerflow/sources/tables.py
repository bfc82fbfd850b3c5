"""Loading the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "minute_bars")


def load_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bar_lines")


def load_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fills")


def load_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "watchlists")


def load_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "bar_corrections")


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "market_calendar")
