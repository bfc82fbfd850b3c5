"""Inspection and coverage: previews, bar counts, trading spans, first days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.baskets import join_members, watchlist_members
from tickerflow.operators.joins import join_small, reliable_copy
from tickerflow.operators.rollups import daily, date_spans, per_ticker
from tickerflow.operators.topk import top_k
from tickerflow.sources.schema import BAR_COLUMNS


def preview(bars: DataFrame, limit: int = 20) -> DataFrame:
    """Any ``limit`` bars with all nine columns, to eyeball a fresh read."""
    return bars.select(*BAR_COLUMNS).limit(limit)


def preview_ticker(bars: DataFrame, ticker: str = "ORVAFUT", limit: int = 10) -> DataFrame:
    """Any ``limit`` bars of one ticker (exact text); the filter reaches the scan."""
    return bars.where(F.col("ticker") == ticker).select(*BAR_COLUMNS).limit(limit)


def bar_counts(bars: DataFrame, limit: int | None = 10) -> DataFrame:
    """Tickers with the most bars; a null ticker is one group; ``ticker, cnt``."""
    counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, [F.desc("cnt"), F.asc_nulls_last("ticker")], limit)


def trading_span(bars: DataFrame, ticker: str | None = None) -> DataFrame:
    """First and last trading date and bar count per non-null ticker."""
    rows = bars.where(F.col("ticker").isNotNull() if ticker is None else F.col("ticker") == ticker)
    return date_spans(rows)


def basket_trading_span(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Each listed ticker's first and last trading date, per watchlist.

    Bars are reduced to one row per ticker before meeting the watchlists.
    """
    return join_members(watchlist_members(watchlists), date_spans(bars)).select(
        "watchlist_id", "ticker", "first_trade_date", "last_trade_date"
    )


def first_day_bars(bars: DataFrame, ticker: str | None = None) -> DataFrame:
    """Every bar of each ticker's earliest trading day, by ticker and time.

    The first day comes from a per-ticker aggregate joined back on
    (ticker, datetrans); only one day per ticker is kept, so a large ticker
    never has to sit in one window partition.  The per-ticker table is
    broadcast after a size check, so the bars are filtered without a shuffle.
    """
    rows = bars.where(F.col("ticker").isNotNull() if ticker is None else F.col("ticker") == ticker)
    first = (
        date_spans(rows)
        .where(F.col("first_trade_date").isNotNull())
        .select("ticker", F.col("first_trade_date").alias("datetrans"))
    )
    cols = [c for c in BAR_COLUMNS if c != "transid"]
    return (
        join_small(rows, first, ["ticker", "datetrans"], "inner")
        .select(*cols)
        .orderBy(F.asc("ticker"), F.asc_nulls_last("timetrans"))
    )


def missing_trading_days(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Open market days inside each ticker's first-to-last span on which it has no bar.

    Every date gets the number of open days up to it, so the gap between a
    ticker's day and its next one is a range of numbers; only gaps are expanded.
    """
    open_days = calendar.where("session = 'open'").select("datetrans").distinct().withColumn("is_open", F.lit(1))
    days = bars.where("ticker is not null and datetrans is not null").select("ticker", "datetrans").distinct()
    # A row per date, whatever the number of bars.
    dates = days.select("datetrans").distinct().join(open_days, "datetrans", "full").select(
        "datetrans", F.coalesce("is_open", F.lit(0)).alias("is_open")
    )
    numbered = reliable_copy(dates.withColumn("upto", F.sum("is_open").over(Window.orderBy("datetrans"))))
    following = Window.partitionBy("ticker").orderBy("datetrans")
    located = join_small(days, numbered, ["datetrans"]).withColumn(
        "next", F.lead(F.col("upto") - F.col("is_open")).over(following)
    )
    gaps = located.where(F.col("next") > F.col("upto")).select(
        "ticker", F.explode(F.sequence(F.col("upto") + 1, F.col("next"))).alias("upto")
    )
    return join_small(gaps, numbered.where("is_open = 1"), ["upto"]).select("ticker", "datetrans")


def ticker_rollup(bars: DataFrame) -> DataFrame:
    """One summary row per ticker: count, date span, close and volume statistics."""
    return per_ticker(bars).select(
        "ticker",
        "bar_count",
        "first_trade_date",
        "last_trade_date",
        "max_close",
        "avg_close",
        "avg_volume",
        "min_volume",
        "max_volume",
    )


def ticker_day_rollup(bars: DataFrame) -> DataFrame:
    """One summary row per ticker-day: high, low, range, means, liquidity, count."""
    return daily(bars).select(
        "ticker",
        "datetrans",
        "day_high",
        "day_low",
        "daily_range",
        "avg_close",
        "avg_volume",
        "avg_liquidity",
        "bar_count",
    )
