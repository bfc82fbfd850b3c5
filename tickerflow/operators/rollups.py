"""The three rollups most analyses share: ticker-day, ticker and endpoints.

All are hash aggregations with a map-side partial step, so a ticker holding a
large share of the rows is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily(bars: DataFrame) -> DataFrame:
    """One row per (ticker, datetrans), null keys forming their own groups.

    ``daily_range`` is the highest high minus the lowest low of the day (not an
    average true range); ``avg_liquidity`` is a product of means.
    """
    return (
        bars.groupBy("ticker", "datetrans")
        .agg(
            F.max("highprice").alias("day_high"),
            F.min("lowprice").alias("day_low"),
            F.avg("closeprice").alias("avg_close"),
            F.avg("volume").alias("avg_volume"),
            F.count(F.lit(1)).alias("bar_count"),
        )
        .withColumn("daily_range", F.col("day_high") - F.col("day_low"))
        .withColumn("avg_liquidity", F.col("avg_close") * F.col("avg_volume"))
    )


def per_ticker(bars: DataFrame) -> DataFrame:
    """One row per ticker (a null ticker is one group) with the ranking inputs.

    Dates are text, whose minimum needs sorted input; going through ticker-days
    sorts those few rows instead of all bars.
    """
    days = bars.groupBy("ticker", "datetrans").agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum("closeprice").alias("sum_close"),
        F.count("closeprice").alias("n_close"),
        F.sum("volume").alias("sum_volume"),
        F.count("volume").alias("n_volume"),
        F.max("closeprice").alias("max_close"),
        F.min("volume").alias("min_volume"),
        F.max("volume").alias("max_volume"),
    )
    return (
        days.groupBy("ticker")
        .agg(
            F.sum("bars").alias("bar_count"),
            F.min("datetrans").alias("first_trade_date"),
            F.max("datetrans").alias("last_trade_date"),
            F.max("max_close").alias("max_close"),
            F.try_divide(F.sum("sum_close"), F.sum("n_close")).alias("avg_close"),
            F.try_divide(F.sum("sum_volume"), F.sum("n_volume")).alias("avg_volume"),
            F.min("min_volume").alias("min_volume"),
            F.max("max_volume").alias("max_volume"),
        )
        .withColumn("avg_liquidity", F.col("avg_close") * F.col("avg_volume"))
    )


def date_spans(bars: DataFrame) -> DataFrame:
    """First and last date and bar count per non-null ticker, by way of its ticker-days."""
    days = bars.where(F.col("ticker").isNotNull()).groupBy("ticker", "datetrans").agg(F.count(F.lit(1)).alias("bars"))
    return days.groupBy("ticker").agg(
        F.min("datetrans").alias("first_trade_date"),
        F.max("datetrans").alias("last_trade_date"),
        F.sum("bars").alias("total_records"),
    )


def endpoints(bars: DataFrame) -> DataFrame:
    """Start and end price per ticker: the mean close of its first and last day.

    Rows need a non-null ticker and date.  Written as one aggregation at the
    ticker-day grain followed by ``min_by``/``max_by`` per ticker, instead of
    joining the bars to their own first and last dates.
    """
    days = (
        bars.where(F.col("ticker").isNotNull() & F.col("datetrans").isNotNull())
        .groupBy("ticker", "datetrans")
        .agg(F.avg("closeprice").alias("avg_close"))
    )
    return days.groupBy("ticker").agg(
        F.min("datetrans").alias("first_date"),
        F.max("datetrans").alias("last_date"),
        F.min_by("avg_close", "datetrans").alias("start_price"),
        F.max_by("avg_close", "datetrans").alias("end_price"),
    )


def widest_range_tickers(bars: DataFrame, n: int = 3) -> DataFrame:
    """The n tickers whose single widest day is widest; ``ticker, max_daily_range``.

    A null date is one day; tickers without any non-null day range drop out.
    Ties go to the smaller ticker.  The result has at most n rows.
    """
    per_day = daily(bars.where(F.col("ticker").isNotNull()))
    return (
        per_day.where(F.col("daily_range").isNotNull())
        .groupBy("ticker")
        .agg(F.max("daily_range").alias("max_daily_range"))
        .orderBy(F.desc("max_daily_range"), F.asc("ticker"))
        .limit(n)
    )


def only_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keeps rows whose ticker is in ``tickers`` (a small, bounded basket).

    Only for baskets of a known, small size such as the top-n tickers: the
    basket is broadcast, so the large side is filtered without a shuffle.
    """
    return df.join(F.broadcast(tickers.select("ticker")), "ticker", "left_semi")
