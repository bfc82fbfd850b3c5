"""Feed quality per ticker-day: re-sent copies, busy minutes and suspect bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.sources.schema import BAR_COLUMNS

# The session's first and last bar stamps.
SESSION_OPEN = "09:16:00"
SESSION_CLOSE = "15:30:00"


def bar_quality(bars: DataFrame, session_open: str = SESSION_OPEN, session_close: str = SESSION_CLOSE) -> DataFrame:
    """One row per (ticker, datetrans) with a non-null ticker; a null date is one day.

    ``copy_rows`` counts rows that repeat another row in every column;
    ``multi_bar_minutes`` counts minutes holding more than one different bar
    (corrections, or several contracts under one symbol); ``swapped_bars``
    have a high below the low; ``off_session_bars`` fall outside the session
    or have no time; ``zero_volume_bars`` traded nothing; ``null_field_bars``
    miss a value; ``flat_day`` is true when the day's high equals its low.
    Bars are shuffled once, by minute; copies and minutes are both counted there.
    """
    rows = bars.where(F.col("ticker").isNotNull()).repartition("ticker", "datetrans", "timetrans")
    distinct_rows = rows.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    t = F.col("timetrans")
    off_session = t.isNull() | (t < session_open) | (t > session_close)
    missing = F.lit(False)
    for c in BAR_COLUMNS[1:]:
        missing = missing | F.col(c).isNull()
    per_minute = distinct_rows.groupBy("ticker", "datetrans", "timetrans").agg(
        F.sum(n).alias("_bars"),
        F.sum(n - 1).alias("_copies"),
        F.count(F.lit(1)).alias("_distinct"),
        weighted(F.col("highprice") < F.col("lowprice")).alias("_swapped"),
        weighted(off_session).alias("_off"),
        weighted(F.col("volume") == 0).alias("_zero"),
        weighted(missing).alias("_missing"),
        F.max("highprice").alias("_high"),
        F.min("lowprice").alias("_low"),
    )
    return per_minute.groupBy("ticker", "datetrans").agg(
        F.sum("_bars").alias("bar_count"),
        F.sum("_copies").alias("copy_rows"),
        F.count_if(F.col("_distinct") > 1).alias("multi_bar_minutes"),
        F.sum("_swapped").alias("swapped_bars"),
        F.sum("_off").alias("off_session_bars"),
        F.sum("_zero").alias("zero_volume_bars"),
        F.sum("_missing").alias("null_field_bars"),
        (F.max("_high") == F.min("_low")).alias("flat_day"),
    )
