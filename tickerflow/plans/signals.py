"""Entry and exit signals: intraday against ten bars, daily against n days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.columns import DEFAULT_TOLERANCE, pct_change, signal_state
from tickerflow.operators.baskets import select_tickers
from tickerflow.operators.intraday import DEFAULT_HOT_GROUP_ROWS, intraday_frames
from tickerflow.plans.averages import daily_means, limited, with_daily_averages

BAR_KEYS = ("transid", "ticker", "datetrans", "timetrans", "closeprice")
# Chronological order of bars, ticker first, for optional limits.
CHRONOLOGICAL = ("ticker", "datetrans", "timetrans", "transid")


def intraday_signal_states(
    bars: DataFrame,
    window: int = 10,
    tolerance: float = DEFAULT_TOLERANCE,
    tickers=None,
    limit: int | None = None,
    hot_group_rows: int | None = DEFAULT_HOT_GROUP_ROWS,
) -> DataFrame:
    """Every bar labelled 'entry', 'exit' or null against its moving average."""
    framed = intraday_frames(
        select_tickers(bars, tickers), window=window, tolerance=tolerance, hot_group_rows=hot_group_rows
    )
    states = framed.select(*BAR_KEYS, F.col("ma_price").alias("ma"), "signal")
    return limited(states, limit, *CHRONOLOGICAL)


def entry_signals(
    bars: DataFrame,
    window: int = 10,
    tolerance: float = DEFAULT_TOLERANCE,
    tickers=None,
    limit: int | None = None,
    hot_group_rows: int | None = DEFAULT_HOT_GROUP_ROWS,
) -> DataFrame:
    """Bars closing above their average, with the gap; filtered after the window."""
    framed = intraday_frames(
        select_tickers(bars, tickers), window=window, tolerance=tolerance, hot_group_rows=hot_group_rows
    )
    out = framed.where(F.col("signal") == "entry").select(
        *BAR_KEYS,
        F.col("ma_price").alias(f"ma_{window}min"),
        (F.col("closeprice") - F.col("ma_price")).alias("price_above_ma"),
    )
    return limited(out, limit, *CHRONOLOGICAL)


def exit_signals(
    bars: DataFrame,
    window: int = 10,
    tolerance: float = DEFAULT_TOLERANCE,
    tickers=None,
    limit: int | None = None,
    hot_group_rows: int | None = DEFAULT_HOT_GROUP_ROWS,
) -> DataFrame:
    """Bars closing below their average, with the gap."""
    framed = intraday_frames(
        select_tickers(bars, tickers), window=window, tolerance=tolerance, hot_group_rows=hot_group_rows
    )
    out = framed.where(F.col("signal") == "exit").select(
        *BAR_KEYS,
        F.col("ma_price").alias(f"ma_{window}min"),
        (F.col("ma_price") - F.col("closeprice")).alias("ma_above_price"),
    )
    return limited(out, limit, *CHRONOLOGICAL)


def intraday_crossovers(
    bars: DataFrame,
    window: int = 10,
    tolerance: float = DEFAULT_TOLERANCE,
    tickers=None,
    limit: int | None = None,
    hot_group_rows: int | None = DEFAULT_HOT_GROUP_ROWS,
) -> DataFrame:
    """Bars whose signal flips against the day's latest earlier non-neutral signal."""
    framed = intraday_frames(
        select_tickers(bars, tickers),
        window=window,
        tolerance=tolerance,
        crossovers=True,
        hot_group_rows=hot_group_rows,
    )
    states = framed.select(*BAR_KEYS, F.col("ma_price").alias("ma"), "signal")
    return limited(states, limit, *CHRONOLOGICAL)


def _flagged(days: DataFrame, price: str, ma: str, tolerance: float) -> DataFrame:
    """Adds ``signal`` and ``is_crossover`` (a flip against the latest earlier signal)."""
    earlier = Window.partitionBy("ticker").orderBy("datetrans").rowsBetween(Window.unboundedPreceding, -1)
    signal = signal_state(price, ma, tolerance)
    prev = F.last("signal", ignorenulls=True).over(earlier)
    return days.withColumn("signal", signal).withColumn(
        "is_crossover", F.coalesce(F.col("signal").isNotNull() & (F.col("signal") != prev), F.lit(False))
    )


def daily_signals(bars: DataFrame, window: int = 10, tolerance: float = DEFAULT_TOLERANCE, tickers=None) -> DataFrame:
    """Per ticker-day: the daily mean close, its average, the signal and flips."""
    rows = select_tickers(bars, tickers)
    days = with_daily_averages(daily_means(rows), [window]).withColumnRenamed(f"ma_{window}", "ma")
    return _flagged(days, "daily_avg_close", "ma", tolerance).select(
        "ticker", "datetrans", "daily_avg_close", "ma", "signal", "is_crossover"
    )


def _daily_signals_of(bars: DataFrame, windows: Sequence[int], tolerance: float) -> DataFrame:
    """``daily_signals`` for several windows at once, with ``window_days`` and the latest signal so far."""
    days = with_daily_averages(daily_means(bars), windows)
    choices = [F.struct(F.lit(w).alias("window_days"), F.col(f"ma_{w}").alias("ma")) for w in windows]
    stacked = days.select("ticker", "datetrans", F.col("daily_avg_close").alias("price"), F.inline(F.array(*choices)))
    by_day = Window.partitionBy("ticker", "window_days").orderBy("datetrans")
    latest = F.last("signal", ignorenulls=True)
    before = latest.over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return (
        stacked.withColumn("signal", signal_state("price", "ma", tolerance))
        .withColumn("is_crossover", F.coalesce(F.col("signal") != before, F.lit(False)))
        .withColumn("state", latest.over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    )


def signal_trades(bars: DataFrame, windows: Sequence[int] = (10, 30), tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Each daily crossover with the ticker's next one and the price change between them.

    The last crossover of a ticker and window is still open: its changes are null.
    """
    crossovers = _daily_signals_of(bars, windows, tolerance).where("is_crossover")
    by_day = Window.partitionBy("ticker", "window_days").orderBy("datetrans")
    paired = crossovers.withColumn("next_datetrans", F.lead("datetrans").over(by_day)).withColumn(
        "next_price", F.lead("price").over(by_day)
    )
    return paired.select(
        "ticker",
        "window_days",
        "datetrans",
        "signal",
        "price",
        "next_datetrans",
        "next_price",
        (F.col("next_price") - F.col("price")).alias("price_change"),
        pct_change("price", "next_price").alias("pct_change"),
    )


def signal_backtest(
    bars: DataFrame,
    windows: Sequence[int] = (10, 30),
    yearly_target: float = 1.2,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """What following the daily signals would have earned, against holding throughout.

    The rule holds a ticker from one priced day to the next while its latest
    signal is 'entry', at no cost per trade.  Growth is a factor; the yearly one
    is scaled by calendar days and null where the dates don't allow that.
    """
    priced = _daily_signals_of(bars, windows, tolerance).where("price > 0")
    by_day = Window.partitionBy("ticker", "window_days").orderBy("datetrans")
    step = F.lead("price").over(by_day) / F.col("price")
    steps = priced.withColumn("step", F.when(F.col("state") == "entry", step))
    totals = steps.groupBy("ticker", "window_days").agg(
        F.coalesce(F.product("step"), F.lit(1.0)).alias("rule_growth"),
        (F.max_by("price", "datetrans") / F.min_by("price", "datetrans")).alias("hold_growth"),
        F.min("datetrans").alias("first"),
        F.max("datetrans").alias("last"),
    )
    date = lambda name: F.when(F.col(name).rlike(r"\A[0-9]{8}\z"), F.try_to_date(name, "yyyyMMdd"))
    days = F.datediff(date("last"), date("first"))
    yearly = F.when(days > 0, F.pow("rule_growth", F.lit(365.0) / days))
    return totals.withColumn("yearly_growth", yearly).select(
        "ticker", "window_days", "rule_growth", "hold_growth", "yearly_growth", (F.col("yearly_growth") > yearly_target).alias("meets_target")
    )


def compare_ma_windows(
    bars: DataFrame, windows: Sequence[int] = (10, 30), tolerance: float = DEFAULT_TOLERANCE, tickers=None
) -> DataFrame:
    """Per ticker and window: entries, exits, transactions and how much the average moves.

    The daily means are computed once; every window is a frame over the same
    sorted ticker partition, and the per-window rows are stacked before one
    final aggregation.
    """
    days = with_daily_averages(daily_means(select_tickers(bars, tickers)), windows)
    stacked = days.select(
        "ticker",
        "datetrans",
        "daily_avg_close",
        F.explode(
            F.array(*[F.struct(F.lit(w).alias("window_days"), F.col(f"ma_{w}").alias("ma")) for w in windows])
        ).alias("_w"),
    ).select("ticker", "datetrans", "daily_avg_close", "_w.window_days", "_w.ma")
    by_window = Window.partitionBy("ticker", "window_days").orderBy("datetrans")
    earlier = by_window.rowsBetween(Window.unboundedPreceding, -1)
    signal = signal_state("daily_avg_close", "ma", tolerance)
    flagged = (
        stacked.withColumn("signal", signal)
        .withColumn("_prev_signal", F.last("signal", ignorenulls=True).over(earlier))
        .withColumn("_change", F.col("ma") - F.lag("ma").over(by_window))
    )
    crossover = F.col("signal").isNotNull() & (F.col("signal") != F.col("_prev_signal"))
    return flagged.groupBy("ticker", "window_days").agg(
        F.count_if(F.col("signal") == "entry").alias("entries"),
        F.count_if(F.col("signal") == "exit").alias("exits"),
        F.count_if(F.coalesce(crossover, F.lit(False))).alias("transactions"),
        F.stddev_samp("_change").alias("ma_volatility"),
    )
