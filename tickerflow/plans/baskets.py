"""How the clients' watchlists have done, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.baskets import select_tickers
from tickerflow.operators.joins import join_small, reliable_copy
from tickerflow.plans.averages import daily_means


def _numbered_dates(dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """(datetrans, is_open, day): for every date the number of the first open day that isn't before it."""
    open_days = calendar.where("session = 'open'").select("datetrans").distinct().withColumn("is_open", F.lit(1))
    every = dates.distinct().join(open_days, "datetrans", "full").select("datetrans", F.coalesce("is_open", F.lit(0)).alias("is_open"))
    # A row per date, whatever the number of bars.
    upto = F.sum("is_open").over(Window.orderBy("datetrans"))
    return reliable_copy(every.select("datetrans", "is_open", (upto - F.col("is_open") + 1).alias("day")))


def _daily_steps(prices: DataFrame, last_day: int) -> DataFrame:
    """(ticker, day, step): each day's price over the previous day's, from ``prices`` (ticker, day, price).

    A day without a price has the latest one before it.  Days next to a price
    that isn't above 0 have no step.
    """
    by_day = Window.partitionBy("ticker").orderBy("day")
    spans = prices.select(
        "ticker",
        "price",
        F.col("day").alias("first"),
        F.lag("price").over(by_day).alias("before"),
        (F.coalesce(F.lead("day").over(by_day), F.lit(last_day + 1)) - 1).alias("last"),
    )
    days = spans.where("price > 0").withColumn("day", F.explode(F.sequence("first", "last")))
    changed = F.when(F.col("before") > 0, F.col("price") / F.col("before"))
    return days.select("ticker", "day", F.when(F.col("day") == F.col("first"), changed).otherwise(1.0).alias("step")).where("step is not null")


def basket_history(watchlists: DataFrame, bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every watchlist's value on every open day since its first ticker was added.

    The value starts at 1 and moves each day by the mean change of the tickers
    held since the day before, in equal parts.  ``drawdown_pct`` is how far it
    stands below its best so far.
    """
    prices = reliable_copy(daily_means(select_tickers(bars, watchlists)).where("daily_avg_close is not null"))
    added = watchlists.groupBy("watchlist_id", "ticker").agg(F.min("added_on").alias("datetrans"))
    numbered = _numbered_dates(prices.select("datetrans").union(added.select("datetrans")), calendar)
    last_day = numbered.agg(F.sum("is_open")).first()[0] or 0
    known = numbered.where(F.col("day") <= last_day)

    latest = F.max_by("daily_avg_close", "datetrans").alias("price")
    steps = _daily_steps(join_small(prices, known, ["datetrans"]).groupBy("ticker", "day").agg(latest), last_day)
    members = reliable_copy(join_small(added, known, ["datetrans"]).select("watchlist_id", "ticker", F.col("day").alias("held_from")))
    held = join_small(steps, members, ["ticker"]).where("day > held_from")
    changes = held.groupBy("watchlist_id", "day").agg(F.avg("step").alias("change"))

    joined = members.groupBy("watchlist_id", F.col("held_from").alias("day")).agg(F.count("*").alias("joined"))
    days = members.groupBy("watchlist_id").agg(F.explode(F.sequence(F.min("held_from"), F.lit(last_day).cast("long"))).alias("day"))
    so_far = Window.partitionBy("watchlist_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    values = (
        days.join(joined, ["watchlist_id", "day"], "left")
        .join(changes, ["watchlist_id", "day"], "left")
        .withColumn("tickers_held", F.sum("joined").over(so_far))
        .withColumn("index_value", F.product(F.coalesce("change", F.lit(1.0))).over(so_far))
        .withColumn("drawdown_pct", (F.col("index_value") / F.max("index_value").over(so_far) - 1) * 100)
    )
    dated = join_small(values, known.where("is_open = 1").select("day", "datetrans"), ["day"])
    return dated.select("watchlist_id", "datetrans", "tickers_held", "index_value", "drawdown_pct")
