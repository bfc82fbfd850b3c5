"""Liquidity of bars and signals, and slippage and costs of the desk's fills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.columns import DEFAULT_TOLERANCE
from tickerflow.operators.intraday import DEFAULT_HOT_GROUP_ROWS, intraday_frames
from tickerflow.operators.joins import join_small
from tickerflow.sources.schema import BAR_COLUMNS


def bar_liquidity(bars: DataFrame) -> DataFrame:
    """Every bar plus ``liquidity``, the value traded: close times volume."""
    return bars.select(*BAR_COLUMNS, (F.col("closeprice") * F.col("volume")).alias("liquidity"))


def signal_liquidity(
    bars: DataFrame,
    order_value: float = 1_000_000.0,
    window: int = 10,
    tolerance: float = DEFAULT_TOLERANCE,
    hot_group_rows: int | None = DEFAULT_HOT_GROUP_ROWS,
) -> DataFrame:
    """Crossover bars with their traded value and whether it covers ``order_value``."""
    crossings = intraday_frames(
        bars, window=window, tolerance=tolerance, crossovers=True, hot_group_rows=hot_group_rows
    )
    liquidity = F.col("closeprice") * F.col("volume")
    return crossings.select(
        "transid",
        "ticker",
        "datetrans",
        "timetrans",
        "closeprice",
        F.col("ma_price").alias("ma"),
        "signal",
        liquidity.alias("liquidity"),
        (liquidity >= F.lit(float(order_value))).alias("is_liquid"),
    )


def slippage(fills: DataFrame) -> DataFrame:
    """Every fill with ``slippage = actual_price - target_price`` (sign not adjusted)."""
    return fills.select(
        "fill_id",
        "ticker",
        "side",
        "target_price",
        "actual_price",
        (F.col("actual_price") - F.col("target_price")).alias("slippage"),
    )


def distinct_fills(fills: DataFrame) -> DataFrame:
    """One row per fill_id; repeated reports are identical, so any copy will do.

    Planned as an aggregation with a map-side step, so copies collapse
    before the shuffle however many there are.
    """
    return fills.dropDuplicates(["fill_id"])


def slippage_by_ticker(fills: DataFrame) -> DataFrame:
    """Per ticker: number of fills, mean slippage and largest absolute slippage."""
    diff = F.col("actual_price") - F.col("target_price")
    return distinct_fills(fills).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("fill_count"),
        F.avg(diff).alias("avg_slippage"),
        F.max(F.abs(diff)).alias("max_abs_slippage"),
    )


def fill_liquidity(fills: DataFrame, bars: DataFrame) -> DataFrame:
    """Per fill: order value, value traded in its ticker's bars of that minute, and cover.

    Bars are first cut to the minutes that fills name (the key table is
    broadcast after a size check, else joined by shuffle), then summed per
    ticker-minute and joined to the fills on (ticker, datetrans, minute).
    """
    minute = F.concat(F.substring("timetrans", 1, 5), F.lit(":00"))
    orders = distinct_fills(fills).select(
        "fill_id",
        "ticker",
        "datetrans",
        "timetrans",
        minute.alias("minute"),
        (F.col("quantity") * F.col("target_price")).alias("order_value"),
    )
    keys = orders.select("ticker", "datetrans", F.col("minute").alias("timetrans")).distinct()
    wanted = join_small(bars, keys, ["ticker", "datetrans", "timetrans"], "left_semi")
    traded = wanted.groupBy("ticker", "datetrans", F.col("timetrans").alias("minute")).agg(
        F.sum(F.col("closeprice") * F.col("volume")).alias("bar_liquidity")
    )
    joined = orders.join(traded, ["ticker", "datetrans", "minute"], "left")
    return joined.select(
        "fill_id",
        "ticker",
        "datetrans",
        "timetrans",
        "order_value",
        "bar_liquidity",
        (F.col("bar_liquidity") >= F.col("order_value")).alias("is_liquid"),
    )


def _seconds(time: str) -> Column:
    """Seconds since midnight of a valid HH:mm:ss text, else null."""
    hours, minutes, seconds = (F.substring(time, first, 2).try_cast("int") for first in (1, 4, 7))
    return F.when(F.col(time).rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"), hours * 3600 + minutes * 60 + seconds)


def execution_costs(fills: DataFrame, bars: DataFrame, minutes_after: int = 10) -> DataFrame:
    """Per fill the market price just before its minute and after it, and what they say of the deal.

    ``entry_cost`` is what the fill cost over the price before, ``later_gain``
    what it had gained by the latest price within ``minutes_after`` minutes; both
    count a price's rise against sells.  Bars are cut to the ticker-days with
    fills, and minutes are looked up once however many fills they have.
    """
    day = ["ticker", "datetrans"]
    orders = distinct_fills(fills).withColumn("minute", F.concat(F.substring("timetrans", 1, 5), F.lit(":00")))
    orders = orders.withColumn("at", F.when(_seconds("timetrans").isNotNull(), _seconds("minute")))
    asked = orders.where("at is not null").select(*day, "at").distinct()
    priced = join_small(bars.where("closeprice is not null"), asked.select(*day).distinct(), day, "left_semi")
    prices = priced.select(*day, _seconds("timetrans").alias("at"), "closeprice").where("at is not null").groupBy(*day, "at").agg(F.avg("closeprice").alias("price"))
    # A ticker-day has at most one row per second for prices and one per minute asked for.
    by_time = Window.partitionBy(*day).orderBy("at")
    latest = F.last("price", ignorenulls=True)
    around = (
        prices.withColumn("asked", F.lit(False))
        .unionByName(asked.withColumn("price", F.lit(None).cast("double")).withColumn("asked", F.lit(True)))
        .withColumn("before_price", latest.over(by_time.rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("after_price", latest.over(by_time.rangeBetween(1, 60 * minutes_after)))
        .where("asked")
        .select(*day, "at", "before_price", "after_price")
    )
    side = F.lower("side")
    signed = F.when(side == "buy", F.col("quantity")).when(side == "sell", -F.col("quantity"))
    return orders.join(around, [*day, "at"], "left").select(
        "fill_id",
        "ticker",
        "before_price",
        "after_price",
        (signed * (F.col("actual_price") - F.col("before_price"))).alias("entry_cost"),
        (signed * (F.col("after_price") - F.col("actual_price"))).alias("later_gain"),
    )
