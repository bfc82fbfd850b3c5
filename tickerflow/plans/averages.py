"""Moving averages: ten-bar intraday frames and ten- or thirty-day daily frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.baskets import select_tickers
from tickerflow.operators.intraday import DEFAULT_HOT_GROUP_ROWS, intraday_frames


def limited(df: DataFrame, limit: int | None, *order) -> DataFrame:
    """The first ``limit`` rows in chronological order, ticker first; all rows if None."""
    if limit is None:
        return df
    keys = [F.asc_nulls_last(c) for c in order]
    return df.orderBy(*keys).limit(limit)


def intraday_ma(
    bars: DataFrame,
    window: int = 10,
    tickers=None,
    limit: int | None = None,
    hot_group_rows: int | None = DEFAULT_HOT_GROUP_ROWS,
) -> DataFrame:
    """Every bar with the mean close and volume of its last ``window`` bars that day.

    ``tickers`` picks a symbol, a list or a DataFrame of tickers; ``limit``
    keeps the earliest rows by ticker, date, time and transid.
    """
    framed = intraday_frames(select_tickers(bars, tickers), window=window, hot_group_rows=hot_group_rows)
    out = framed.select(
        "transid",
        "ticker",
        "datetrans",
        "timetrans",
        "closeprice",
        "volume",
        F.col("ma_price").alias(f"ma_{window}min_price"),
        F.col("ma_volume").alias(f"ma_{window}min_volume"),
    )
    return limited(out, limit, "ticker", "datetrans", "timetrans", "transid")


def daily_means(bars: DataFrame) -> DataFrame:
    """Per ticker-day with non-null keys: mean close and mean volume of its bars."""
    return (
        bars.where(F.col("ticker").isNotNull() & F.col("datetrans").isNotNull())
        .groupBy("ticker", "datetrans")
        .agg(F.avg("closeprice").alias("daily_avg_close"), F.avg("volume").alias("daily_avg_volume"))
    )


def with_daily_averages(days: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Adds ``ma_<w>`` per window: mean of the last w daily means of the ticker.

    A ticker's days are bounded by the calendar, so one window partition per
    ticker stays small; all windows share one sort.
    """
    ordered = Window.partitionBy("ticker").orderBy("datetrans")
    out = days
    for w in windows:
        out = out.withColumn(f"ma_{w}", F.avg("daily_avg_close").over(ordered.rowsBetween(-(w - 1), 0)))
    return out


def daily_ma(bars: DataFrame, window: int = 10, tickers=None, limit: int | None = None) -> DataFrame:
    """Daily mean close and volume with the ``window``-day average of the close."""
    days = with_daily_averages(daily_means(select_tickers(bars, tickers)), [window])
    out = days.select(
        "ticker",
        "datetrans",
        "daily_avg_close",
        "daily_avg_volume",
        F.col(f"ma_{window}").alias(f"ma_{window}day_close"),
    )
    return limited(out, limit, "ticker", "datetrans") if limit is not None else out.orderBy("ticker", "datetrans")
