"""Data checks on the desk's own inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import strip_ws


def watchlist_unknown_tickers(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed tickers with no bars, and whether a bar ticker matches apart from case and spaces.

    Bars are reduced to their distinct tickers first, so both joins run at
    ticker grain.
    """
    bar_tickers = bars.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    listed = watchlists.groupBy("watchlist_id", "ticker").agg(F.min("watchlist_name").alias("watchlist_name"))
    unknown = listed.join(bar_tickers, "ticker", "left_anti")
    normalized = bar_tickers.select(F.upper(strip_ws("ticker")).alias("_norm")).distinct()
    return (
        unknown.withColumn("_norm", F.upper(strip_ws("ticker")))
        .join(normalized.withColumn("near_match", F.lit(True)), "_norm", "left")
        .select("watchlist_id", "ticker", "watchlist_name", F.coalesce("near_match", F.lit(False)).alias("near_match"))
    )
