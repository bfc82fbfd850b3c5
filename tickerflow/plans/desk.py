"""The desk's own trades, and the report that clients receive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerflow.functions.columns import pct_change, signal_state
from tickerflow.operators.baskets import watchlist_members
from tickerflow.operators.joins import join_small
from tickerflow.plans.averages import daily_means, with_daily_averages
from tickerflow.sources.sinks import export_results, read_delimited


def split_fills(fills: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fills that can be booked, and those set aside for want of a side, quantity or price."""
    once = fills.distinct()
    usable = F.coalesce(F.upper("side").isin("BUY", "SELL"), F.lit(False)) & F.col("quantity").isNotNull() & F.col("actual_price").isNotNull()
    return once.where(usable), once.where(~usable)


def desk_profit(fills: DataFrame, bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Position, cash and profit per ticker and open day, from its first fill on.

    ``fills`` must be usable (see ``split_fills``).  A position is valued at the
    mean close of the latest day that has one.  Fills and bars are added up per
    ticker-day first, so a window holds a ticker's days and not its bars.
    """
    signed = F.when(F.upper("side") == "BUY", F.col("quantity")).otherwise(-F.col("quantity"))
    moves = fills.groupBy("ticker", "datetrans").agg(
        F.sum(signed).alias("bought"), F.sum(-signed * F.col("actual_price")).alias("earned")
    )
    first = moves.groupBy("ticker").agg(F.min("datetrans").alias("first"))
    closes = join_small(bars.select("ticker", "datetrans", "closeprice"), first.select("ticker"), ["ticker"], "left_semi")
    closes = closes.where("datetrans is not null").groupBy("ticker", "datetrans").agg(F.avg("closeprice").alias("price"))
    # The calendar is one short list for all tickers.
    open_days = calendar.where("session = 'open'").agg(F.array_sort(F.collect_set("datetrans")).alias("days")).first().days
    listed = F.array(*[F.lit(day) for day in open_days]).cast("array<string>")
    grid = first.select("ticker", F.explode(F.filter(listed, lambda day: day >= F.col("first"))).alias("datetrans"), F.lit(True).alias("listed"))
    days = (
        moves.unionByName(closes, allowMissingColumns=True)
        .unionByName(grid, allowMissingColumns=True)
        .groupBy("ticker", "datetrans")
        .agg(*[F.max(c).alias(c) for c in ("bought", "earned", "price", "listed")])
    )
    so_far = Window.partitionBy("ticker").orderBy("datetrans").rowsBetween(Window.unboundedPreceding, 0)
    held = days.select(
        "ticker",
        "datetrans",
        F.sum("bought").over(so_far).alias("position"),
        F.sum("earned").over(so_far).alias("cash"),
        F.last("price", ignorenulls=True).over(so_far).alias("price"),
        "listed",
    )
    return held.where("listed").drop("listed").withColumn("profit", F.col("cash") + F.col("position") * F.col("price"))


BRIEFING_SCHEMA = (
    T.StructType()
    .add("watchlist_id", T.LongType())
    .add("ticker", T.StringType())
    .add("last_date", T.StringType())
    .add("last_price", T.DoubleType())
    .add("change_pct", T.DoubleType())
    .add("widest_range", T.DoubleType())
    .add("avg_liquidity", T.DoubleType())
    .add("signal_10", T.StringType())
    .add("signal_30", T.StringType())
)


def is_usable_bar() -> Column:
    """True for a parsed line that names a ticker, a day and a close."""
    return F.col("ticker").isNotNull() & F.col("datetrans").isNotNull() & F.col("closeprice").isNotNull()


def briefing(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per watchlist ticker its latest price, change, widest day, liquidity and daily signals."""
    ranges = bars.groupBy("ticker", "datetrans").agg(
        (F.max("highprice") - F.min("lowprice")).alias("day_range"),
        F.sum("closeprice").alias("sum_close"),
        F.count("closeprice").alias("n_close"),
        F.sum("volume").alias("sum_volume"),
        F.count("volume").alias("n_volume"),
    )
    means = ranges.groupBy("ticker").agg(
        F.max("day_range").alias("widest_range"),
        (F.try_divide(F.sum("sum_close"), F.sum("n_close")) * F.try_divide(F.sum("sum_volume"), F.sum("n_volume"))).alias("avg_liquidity"),
    )
    days = with_daily_averages(daily_means(bars), [10, 30])
    latest = days.groupBy("ticker").agg(
        F.min_by("daily_avg_close", "datetrans").alias("first_price"),
        F.max_by(F.struct("datetrans", "daily_avg_close", "ma_10", "ma_30"), "datetrans").alias("last"),
    )
    facts = latest.join(means, "ticker").select(
        "ticker",
        F.col("last.datetrans").alias("last_date"),
        F.col("last.daily_avg_close").alias("last_price"),
        pct_change("first_price", "last.daily_avg_close").alias("change_pct"),
        "widest_range",
        "avg_liquidity",
        signal_state("last.daily_avg_close", "last.ma_10").alias("signal_10"),
        signal_state("last.daily_avg_close", "last.ma_30").alias("signal_30"),
    )
    return join_small(watchlist_members(watchlists), facts, ["ticker"], "left").select(*BRIEFING_SCHEMA.fieldNames())


def client_briefing(spark: SparkSession, parsed: DataFrame, watchlists: DataFrame, folder: str) -> DataFrame:
    """Writes the briefing with a header to ``folder``/briefing, and unusable rows to ``folder``/set_aside.

    Raises if used and set-aside rows don't add up to all parsed rows.
    """
    usable = is_usable_bar()
    parsed.where(usable).write.parquet(f"{folder}/bars")
    parsed.where(~usable).write.parquet(f"{folder}/set_aside")
    bars, aside = (spark.read.schema(parsed.schema).parquet(f"{folder}/{name}") for name in ("bars", "set_aside"))
    if bars.count() + aside.count() != parsed.count():
        raise RuntimeError("used and set-aside rows do not add up to all parsed rows")
    export_results(briefing(bars, watchlists).orderBy("watchlist_id", "ticker"), f"{folder}/briefing")
    return read_delimited(spark, f"{folder}/briefing", BRIEFING_SCHEMA, null_value="", header=True)
