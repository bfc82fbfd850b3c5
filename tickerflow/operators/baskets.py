"""Watchlists as baskets of tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.joins import join_small


def watchlist_members(watchlists: DataFrame) -> DataFrame:
    """Distinct ``(watchlist_id, ticker)`` pairs; tickers are exact text."""
    return watchlists.select("watchlist_id", "ticker").where(F.col("ticker").isNotNull()).distinct()


def join_members(members: DataFrame, per_ticker: DataFrame) -> DataFrame:
    """Attaches per-ticker results to each list that names the ticker.

    ``per_ticker`` has a row per ticker and is broadcast after a size check, so
    a ticker that half of all lists share is not gathered into one task.
    """
    return join_small(members, per_ticker, ["ticker"])


def as_watchlist(tickers, spark=None, watchlist_id: int = 0) -> DataFrame:
    """One basket as a watchlist: a list of symbols or a DataFrame with ``ticker``.

    Lets every per-watchlist analysis run on a single basket, such as the
    widest-range tickers.
    """
    if isinstance(tickers, DataFrame):
        return tickers.select(F.lit(watchlist_id).cast("bigint").alias("watchlist_id"), "ticker")
    if spark is None:
        raise ValueError("a SparkSession is needed to turn a list into a basket")
    return spark.createDataFrame([(watchlist_id, t) for t in tickers], "watchlist_id bigint, ticker string")


def select_tickers(bars: DataFrame, tickers=None) -> DataFrame:
    """Bars of the chosen tickers: None (all), one symbol, a list, or a DataFrame of ``ticker``.

    A symbol or list becomes a filter that reaches the scan; a DataFrame is
    joined after a size check (see ``join_small``).
    """
    if tickers is None:
        return bars
    if isinstance(tickers, str):
        return bars.where(F.col("ticker") == tickers)
    if isinstance(tickers, DataFrame):
        return join_small(bars, tickers.select("ticker").distinct(), ["ticker"], "left_semi")
    return bars.where(F.col("ticker").isin(list(tickers)))
