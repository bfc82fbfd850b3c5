"""Trading ranges: highest high minus lowest low per day, month or basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import month_of, pct_of
from tickerflow.operators.baskets import join_members, watchlist_members
from tickerflow.operators.rollups import daily
from tickerflow.operators.topk import top_k, top_k_per_group


def _range_order(column: str):
    return [F.desc_nulls_last(column), F.asc_nulls_last("ticker"), F.asc_nulls_last("datetrans")]


def daily_range(bars: DataFrame, ticker: str | None = None) -> DataFrame:
    """Per ticker-day: ``day_high``, ``day_low`` and ``daily_atr`` (their difference)."""
    rows = bars.where(F.col("ticker").isNotNull() if ticker is None else F.col("ticker") == ticker)
    return (
        daily(rows)
        .select("ticker", "datetrans", "day_high", "day_low", F.col("daily_range").alias("daily_atr"))
        .orderBy(F.asc("ticker"), F.asc_nulls_last("datetrans"))
    )


def monthly_range(bars: DataFrame, ticker: str | None = None, month: str | None = None) -> DataFrame:
    """Per ticker-month: ``monthly_atr`` and the mean of the month's minute closes.

    Aggregated on the bars themselves, so the mean weighs every bar once.
    ``month`` (``yyyyMM``) becomes a prefix filter that reaches the scan.
    """
    rows = bars.where(F.col("ticker").isNotNull() & F.col("datetrans").isNotNull())
    if ticker is not None:
        rows = rows.where(F.col("ticker") == ticker)
    if month is not None:
        rows = rows.where(F.col("datetrans").startswith(month))
    return (
        rows.groupBy("ticker", month_of("datetrans").alias("month"))
        .agg(
            (F.max("highprice") - F.min("lowprice")).alias("monthly_atr"),
            F.avg("closeprice").alias("avg_close"),
        )
    )


def top_daily_ranges(bars: DataFrame, limit: int | None = 10) -> DataFrame:
    """The widest ticker-days of the market; one ticker may fill several rows."""
    ranked = top_k(daily(bars), _range_order("daily_range"), limit)
    return ranked.select("ticker", "datetrans", "daily_range", "avg_close", "avg_volume", "avg_liquidity")


def market_top_range_pct(bars: DataFrame, limit: int | None = 10) -> DataFrame:
    """The ticker-days with the widest range relative to their mean close, in percent."""
    days = daily(bars).select(
        "ticker",
        "datetrans",
        F.col("daily_range").alias("daily_tr"),
        pct_of("daily_range", "avg_close").alias("daily_tr_pct"),
    )
    return top_k(days, _range_order("daily_tr_pct"), limit)


def _basket_top(days: DataFrame, watchlists: DataFrame, column: str, limit: int) -> DataFrame:
    """Per watchlist, the ``limit`` best ticker-days of its tickers by ``column``.

    A ticker-day outside its own ticker's best ``limit`` can never be in a
    list's best ``limit``, because the order is total.  So each ticker is cut
    to its best days first, and a list sees at most ``limit`` rows per member.
    """
    order = _range_order(column)
    per_ticker_best = top_k_per_group(days.where(F.col("ticker").isNotNull()), ["ticker"], order, limit)
    listed = join_members(watchlist_members(watchlists), per_ticker_best)
    return top_k_per_group(listed, ["watchlist_id"], order, limit)


def basket_top_ranges(bars: DataFrame, watchlists: DataFrame, limit: int = 10) -> DataFrame:
    """Per watchlist, its widest ticker-days with means and liquidity."""
    days = daily(bars).select(
        "ticker",
        "datetrans",
        F.col("daily_range").alias("daily_tr"),
        "avg_volume",
        "avg_close",
        F.col("avg_liquidity").alias("avg_liquidity_per_min"),
        (F.col("avg_liquidity") * F.lit(10)).alias("ten_min_liquidity"),
    )
    return (
        _basket_top(days, watchlists, "daily_tr", limit)
        .select(
            "watchlist_id",
            "ticker",
            "datetrans",
            "daily_tr",
            "avg_volume",
            "avg_close",
            "avg_liquidity_per_min",
            "ten_min_liquidity",
        )
        .orderBy("watchlist_id", *_range_order("daily_tr"))
    )


def basket_top_range_pct(bars: DataFrame, watchlists: DataFrame, limit: int = 10) -> DataFrame:
    """Per watchlist, its ticker-days with the widest range in percent of the mean close."""
    days = daily(bars).select(
        "ticker",
        "datetrans",
        F.col("daily_range").alias("daily_tr"),
        pct_of("daily_range", "avg_close").alias("daily_tr_pct"),
    )
    return (
        _basket_top(days, watchlists, "daily_tr_pct", limit)
        .select("watchlist_id", "ticker", "datetrans", "daily_tr", "daily_tr_pct")
        .orderBy("watchlist_id", *_range_order("daily_tr_pct"))
    )


def basket_day_ranges(bars: DataFrame, basket: DataFrame, limit: int | None = 10) -> DataFrame:
    """The widest ticker-days of one basket of tickers (a shared limit)."""
    days = daily(bars).join(F.broadcast(basket.select("ticker")), "ticker", "left_semi")
    ranked = top_k(days.withColumnRenamed("daily_range", "daily_tr"), _range_order("daily_tr"), limit)
    return ranked.select("ticker", "datetrans", "daily_tr", "avg_volume", "avg_close")
