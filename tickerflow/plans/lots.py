"""Realised profit by lot: bought and sold shares matched first in, first out.

A ticker's bought shares are numbered in the order of the fills, and so are its
sold shares; shares with the same number belong together.  So every fill covers
an interval of numbers, and the lots are the pieces into which the ends of all
intervals cut the numbers.  A piece belongs to the first purchase and the first
sale that end at or after its own end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.joins import reliable_copy
from tickerflow.plans.liquidity import distinct_fills

# Share numbers per block.  No task holds more pieces of a ticker than this.
BLOCK_SHARES = 1_000_000


def split_lots(fills: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every fill once: those that can be matched, and those set aside.

    A fill needs a side, an actual price and a positive whole number of shares.
    """
    once = distinct_fills(fills)
    whole = (F.col("quantity") > 0) & (F.col("quantity") == F.floor("quantity"))
    usable = F.coalesce(F.upper("side").isin("BUY", "SELL") & F.col("actual_price").isNotNull() & whole, F.lit(False))
    return once.where(usable), once.where(~usable)


def numbered_shares(fills: DataFrame) -> DataFrame:
    """Fills with the numbers of the last share before them (``since``) and of their own last share (``upto``).

    Days are added up first, so that a ticker with very many fills is numbered day by day.
    """
    side = F.upper("side").alias("side")
    rows = fills.select("ticker", side, "fill_id", "datetrans", "timetrans", "actual_price", F.col("quantity").cast("long").alias("shares"))
    day = ["ticker", "side", "datetrans"]
    totals = rows.groupBy(*day).agg(F.sum("shares").alias("total"))
    earlier = F.sum("total").over(Window.partitionBy("ticker", "side").orderBy("datetrans")) - F.col("total")
    in_day = F.sum("shares").over(Window.partitionBy(*day).orderBy("timetrans", "fill_id"))
    numbered = rows.withColumn("in_day", in_day).join(totals.withColumn("earlier", earlier), day)
    upto = F.col("earlier") + F.col("in_day")
    return numbered.select("ticker", "side", "fill_id", "datetrans", "actual_price", (upto - F.col("shares")).alias("since"), upto.alias("upto"))


def matched_lots(numbered: DataFrame, block_shares: int = BLOCK_SHARES) -> DataFrame:
    """One row per pair of a purchase and a sale with shares in common."""
    fill = F.struct("fill_id", "datetrans", "actual_price")
    of = lambda side: F.max(F.when(F.col("side") == side, fill))
    ends = numbered.groupBy("ticker", "upto").agg(of("BUY").alias("buy"), of("SELL").alias("sell"))
    ends = ends.withColumn("block", F.floor(F.col("upto") / block_shares))

    # What a block needs to know of others: the last number before it, and the first fills after it.
    first = lambda side: F.min(F.when(F.col(side).isNotNull(), F.struct("upto", side)))[side]
    blocks = ends.groupBy("ticker", "block").agg(first("buy").alias("buy"), first("sell").alias("sell"), F.max("upto").alias("upto"))
    later = Window.partitionBy("ticker").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "ticker",
        "block",
        F.last("buy", ignorenulls=True).over(later).alias("later_buy"),
        F.last("sell", ignorenulls=True).over(later).alias("later_sell"),
        F.lag("upto", 1, 0).over(Window.partitionBy("ticker").orderBy("block")).alias("before"),
    )
    in_block = Window.partitionBy("ticker", "block")
    down = in_block.orderBy(F.desc("upto"))
    pieces = ends.join(blocks, ["ticker", "block"]).select(
        "ticker",
        (F.col("upto") - F.coalesce(F.lag("upto").over(in_block.orderBy("upto")), "before")).cast("double").alias("quantity"),
        F.coalesce(F.last("buy", ignorenulls=True).over(down), "later_buy").alias("buy"),
        F.coalesce(F.last("sell", ignorenulls=True).over(down), "later_sell").alias("sell"),
    )
    # Beyond the last share of the smaller side there is nothing to match.
    return pieces.where("buy is not null and sell is not null").select(
        "ticker",
        F.col("buy.fill_id").alias("buy_fill_id"),
        F.col("sell.fill_id").alias("sell_fill_id"),
        F.greatest("buy.datetrans", "sell.datetrans").alias("closed_on"),
        "quantity",
        F.col("buy.actual_price").alias("buy_price"),
        F.col("sell.actual_price").alias("sell_price"),
        (F.col("quantity") * (F.col("sell.actual_price") - F.col("buy.actual_price"))).alias("profit"),
    )


def open_lots(numbered: DataFrame) -> DataFrame:
    """Fills with shares that nothing matches yet, and how many (``shares_left``)."""
    total = lambda side: F.coalesce(F.max(F.when(F.col("side") == side, F.col("upto"))), F.lit(0))
    matched = numbered.groupBy("ticker").agg(F.least(total("BUY"), total("SELL")).alias("matched"))
    left = F.col("upto") - F.greatest("since", "matched")
    return numbered.join(matched, "ticker").where("upto > matched").select(
        "ticker", "fill_id", "side", "datetrans", "actual_price", left.alias("shares_left")
    )


def lot_profit(fills: DataFrame, folder: str, block_shares: int = BLOCK_SHARES) -> DataFrame:
    """Profit of every closed lot.  Fills set aside and open lots go to tables in ``folder``.

    A sale may come before the purchase that closes it.
    """
    used, aside = split_lots(fills)
    aside.write.parquet(f"{folder}/set_aside")
    numbered = reliable_copy(numbered_shares(used))
    open_lots(numbered).write.parquet(f"{folder}/open_lots")
    return matched_lots(numbered, block_shares)
