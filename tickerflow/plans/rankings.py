"""Price, volume and liquidity rankings over per-ticker aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.rollups import per_ticker, widest_range_tickers
from tickerflow.operators.topk import top_k


def _ranked(stats: DataFrame, column: str, descending: bool, limit: int | None) -> DataFrame:
    key = F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)
    return top_k(stats, [key, F.asc_nulls_last("ticker")], limit)


def volume_stats(bars: DataFrame, ticker: str | None = None) -> DataFrame:
    """Mean, lowest and highest volume per minute bar, per non-null ticker."""
    rows = bars.where(F.col("ticker").isNotNull() if ticker is None else F.col("ticker") == ticker)
    return rows.groupBy("ticker").agg(
        F.avg("volume").alias("avg_volume_per_min"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
    )


def average_volume(bars: DataFrame, ticker: str = "ORVAFUT") -> DataFrame:
    """Mean volume of one ticker; grouped by ticker so an unknown one gives no row."""
    return (
        bars.where(F.col("ticker") == ticker)
        .groupBy("ticker")
        .agg(F.avg("volume").alias("avg_volume_per_min"))
    )


def max_close_by_ticker(bars: DataFrame) -> DataFrame:
    return per_ticker(bars).select("ticker", F.col("max_close").alias("max_close_price"))


def highest_priced(bars: DataFrame, limit: int | None = 10) -> DataFrame:
    """Tickers with the largest maximum close."""
    return _ranked(max_close_by_ticker(bars), "max_close_price", True, limit)


def lowest_priced(bars: DataFrame, limit: int | None = 10) -> DataFrame:
    """Tickers with the smallest maximum close (ranked by the highest close)."""
    return _ranked(max_close_by_ticker(bars), "max_close_price", False, limit)


def mean_volume_by_ticker(bars: DataFrame) -> DataFrame:
    return per_ticker(bars).select("ticker", F.col("avg_volume").alias("avg_volume_per_min"))


def highest_volume(bars: DataFrame, limit: int | None = 10) -> DataFrame:
    return _ranked(mean_volume_by_ticker(bars), "avg_volume_per_min", True, limit)


def lowest_volume(bars: DataFrame, limit: int | None = 10) -> DataFrame:
    return _ranked(mean_volume_by_ticker(bars), "avg_volume_per_min", False, limit)


def liquidity_by_ticker(bars: DataFrame) -> DataFrame:
    """``ticker, avg_volume, avg_close, avg_liquidity`` (a product of means)."""
    return per_ticker(bars).select("ticker", "avg_volume", "avg_close", "avg_liquidity")


def most_liquid(bars: DataFrame, limit: int | None = 10) -> DataFrame:
    return _ranked(liquidity_by_ticker(bars), "avg_liquidity", True, limit)


def least_liquid(bars: DataFrame, limit: int | None = 10) -> DataFrame:
    return _ranked(liquidity_by_ticker(bars), "avg_liquidity", False, limit)


def top_range_tickers(bars: DataFrame, n: int = 3) -> DataFrame:
    """The n tickers whose single widest trading day is widest."""
    return widest_range_tickers(bars, n)
