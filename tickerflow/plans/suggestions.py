"""Corrections for mistyped tickers: the closest symbols that have bars.

Two texts are at most two edits apart only if they become equal once up to two
characters are deleted from the start of each.  So both sides are listed with
all such shortened starts and joined on them, and only what meets is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.columns import strip_ws

MAX_EDITS = 2
# Characters at the start that are listed; more make fewer texts meet, but longer lists.
START_LENGTH = 8


def _with_one_less(text: Column) -> Column:
    """``text`` and all texts that lack one of its characters."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.concat(F.array(text), F.transform(places, lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text)))))


def shortened_starts(text: Column, edits: int = MAX_EDITS, length: int = START_LENGTH) -> Column:
    """The start of ``text`` with up to ``edits`` characters deleted, each result once."""
    starts = F.array(F.substring(text, 1, length))
    for _ in range(edits):
        starts = F.array_distinct(F.flatten(F.transform(starts, _with_one_less)))
    return starts


def ticker_suggestions(watchlists: DataFrame, bars: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For every listed ticker without bars, the tickers with bars that are the fewest edits away.

    Case and outer white space don't count.  ``edits`` are single characters to
    insert, delete or replace, at most ``max_edits``; tickers with none that
    close give no row.
    """
    plain = lambda name: F.upper(strip_ws(name))
    known = bars.where("ticker is not null").select(F.col("ticker").alias("suggestion")).distinct()
    unknown = watchlists.select("ticker").distinct().join(known, F.col("ticker") == F.col("suggestion"), "left_anti")
    listed = unknown.withColumn("text", plain("ticker"))
    # Several spellings of a symbol share one entry until the end.
    symbols = known.select("suggestion", plain("suggestion").alias("symbol"))
    starts = lambda name: F.explode(shortened_starts(F.col(name), max_edits)).alias("start")
    texts = listed.select("text").distinct().select("text", starts("text"))
    met = texts.join(symbols.select("symbol").distinct().select("symbol", starts("symbol")), "start").select("text", "symbol").distinct()
    edits = F.levenshtein("text", "symbol", max_edits)
    close = met.withColumn("edits", edits).where("edits >= 0")
    nearest = close.withColumn("fewest", F.min("edits").over(Window.partitionBy("text"))).where("edits = fewest")
    return listed.join(nearest, "text").join(symbols, "symbol").select("ticker", "suggestion", "edits")
