"""Returns between each ticker's first and last trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import pct_change
from tickerflow.operators.baskets import join_members, watchlist_members
from tickerflow.operators.joins import reliable_copy
from tickerflow.operators.rollups import endpoints, only_tickers, widest_range_tickers
from tickerflow.operators.topk import top_k


def ticker_endpoints(bars: DataFrame) -> DataFrame:
    """``ticker, first_date, last_date, start_price, end_price`` (daily mean closes)."""
    return endpoints(bars).select("ticker", "first_date", "last_date", "start_price", "end_price")


def _listed_endpoints(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    return join_members(watchlist_members(watchlists), endpoints(bars))


def absolute_increase(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per watchlist ticker: end minus start price, gains and losses, largest first."""
    rows = _listed_endpoints(bars, watchlists).select(
        "watchlist_id",
        "ticker",
        "start_price",
        "end_price",
        (F.col("end_price") - F.col("start_price")).alias("absolute_increase"),
    )
    return rows.orderBy("watchlist_id", F.desc_nulls_last("absolute_increase"), F.asc("ticker"))


def percent_increase(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per watchlist ticker: percentage change from start to end price, largest first."""
    rows = _listed_endpoints(bars, watchlists).select(
        "watchlist_id",
        "ticker",
        "start_price",
        "end_price",
        pct_change("start_price", "end_price").alias("pct_increase"),
    )
    return rows.orderBy("watchlist_id", F.desc_nulls_last("pct_increase"), F.asc("ticker"))


def top_gainers(
    bars: DataFrame, start: str = "20141218", end: str = "20151001", limit: int | None = 20
) -> DataFrame:
    """Market-wide largest percentage gains inside a period; zero or null starts drop out."""
    rows = bars.where(F.col("ticker").isNotNull() & F.col("datetrans").between(start, end))
    gains = (
        endpoints(rows)
        .where(F.col("start_price") > 0)
        .select("ticker", "start_price", "end_price", pct_change("start_price", "end_price").alias("pct_increase"))
    )
    return top_k(gains, [F.desc_nulls_last("pct_increase"), F.asc("ticker")], limit)


def _report_columns(df: DataFrame) -> DataFrame:
    change = F.col("end_price") - F.col("start_price")
    return (
        df.withColumnRenamed("first_date", "first_trade_date")
        .withColumnRenamed("last_date", "last_trade_date")
        .withColumn("absolute_increase", change)
        .withColumn("pct_increase", F.try_divide(F.col("absolute_increase"), F.col("start_price")) * F.lit(100))
    )


def watchlist_returns(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """One report row per watchlist ticker: trading span and price change."""
    return _report_columns(_listed_endpoints(bars, watchlists)).select(
        "watchlist_id",
        "ticker",
        "first_trade_date",
        "last_trade_date",
        "start_price",
        "end_price",
        "absolute_increase",
        "pct_increase",
    )


def top_range_basket_report(bars: DataFrame, n: int = 3) -> DataFrame:
    """The n widest-range tickers with their widest range, span and price change."""
    basket = reliable_copy(widest_range_tickers(bars, n))
    basket_bars = only_tickers(bars, basket)
    report = basket.join(endpoints(basket_bars), "ticker", "left")
    return _report_columns(report).select(
        "ticker",
        "max_daily_range",
        "first_trade_date",
        "last_trade_date",
        "start_price",
        "end_price",
        "absolute_increase",
        "pct_increase",
    ).orderBy(F.desc("max_daily_range"), F.asc("ticker"))
