"""Intraday moving averages, signal states and crossovers, safe for hot groups.

An intraday frame is "this bar and the 9 bars before it" within one
(ticker, datetrans), ordered by ``timetrans`` (nulls last) then ``transid``.
The plain plan is one window partitioned by (ticker, datetrans).  That puts a
whole ticker-day into one task, which is fine for ordinary tickers (a few
hundred bars) but not for a symbol that holds a large share of all rows.

So ticker-days above ``hot_group_rows`` take another route:

1. Each bar gets its exact position in the day: its rank inside its minute
   (a window per ticker-minute) plus the number of bars in earlier minutes
   (a window over the day's per-minute counts, at most one row per minute).
2. Positions are cut into blocks of ``block_rows``.  The last ``window - 1``
   bars of a block are also sent to the next block as read-only halo rows,
   so each block computes exact frames on its own and blocks spread over
   tasks.
3. For crossovers, the latest signal of every earlier block is carried into
   a block through a window over the (few) blocks of the day.

The finest unit that stays in one task is one ticker-minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.columns import DEFAULT_TOLERANCE, signal_state
from tickerflow.operators.joins import reliable_copy

GROUP = ("ticker", "datetrans")
FRAME_COLUMNS = ("transid", "ticker", "datetrans", "timetrans", "closeprice", "volume")

# A ticker-day above this many bars is split into blocks.
DEFAULT_HOT_GROUP_ROWS = 2_000_000
# Rows per block of a split ticker-day.
DEFAULT_BLOCK_ROWS = 500_000
# Hot keys are broadcast up to this count; beyond it they are joined by shuffle.
MAX_BROADCAST_KEYS = 100_000


def bar_order() -> list[Column]:
    return [F.asc_nulls_last("timetrans"), F.asc_nulls_last("transid")]


def _null_safe_on(names: tuple[str, ...] | list[str], prefix: str) -> Column:
    cond = None
    for name in names:
        c = F.col(name).eqNullSafe(F.col(prefix + name))
        cond = c if cond is None else cond & c
    return cond


def _renamed(df: DataFrame, names, prefix: str) -> list[Column]:
    return [F.col(n).alias(prefix + n) for n in names]


def split_hot_groups(
    bars: DataFrame, hot_group_rows: int | None, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> tuple[DataFrame, DataFrame | None]:
    """Splits bars into (ordinary ticker-days, hot ticker-days or None).

    Counting is a partial aggregation over two columns.  The hot list has at
    most ``rows / hot_group_rows`` entries; its size is checked before it is
    broadcast, and a shuffle join is used beyond ``max_broadcast_keys``.
    """
    if hot_group_rows is None:
        return bars, None
    hot = reliable_copy(
        bars.groupBy(*GROUP)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > hot_group_rows)
        .select(*_renamed(bars, GROUP, "_h_"))
    )
    n_hot = hot.count()
    if n_hot == 0:
        return bars, None
    keys = F.broadcast(hot) if n_hot <= max_broadcast_keys else hot
    cond = _null_safe_on(GROUP, "_h_")
    return bars.join(keys, cond, "left_anti"), bars.join(keys, cond, "left_semi")


def _plain_frames(rows: DataFrame, window: int, tolerance: float, crossovers: bool) -> DataFrame:
    ordered = Window.partitionBy(*GROUP).orderBy(*bar_order())
    frame = ordered.rowsBetween(-(window - 1), 0)
    out = (
        rows.withColumn("ma_price", F.avg("closeprice").over(frame))
        .withColumn("ma_volume", F.avg("volume").over(frame))
        .withColumn("signal", signal_state("closeprice", "ma_price", tolerance))
    )
    if not crossovers:
        return out
    prev = F.last("signal", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (
        out.withColumn("_prev", prev)
        .where(F.col("signal").isNotNull() & F.col("_prev").isNotNull() & (F.col("signal") != F.col("_prev")))
        .drop("_prev")
    )


def _with_positions(rows: DataFrame) -> DataFrame:
    """Adds ``_pos``, the 1-based position of each bar within its ticker-day."""
    minute = list(GROUP) + ["timetrans"]
    in_minute = Window.partitionBy(*minute)
    rows = rows.withColumn("_rn", F.row_number().over(in_minute.orderBy(F.asc_nulls_last("transid")))).withColumn(
        "_n", F.count(F.lit(1)).over(in_minute)
    )
    earlier = Window.partitionBy(*GROUP).orderBy(F.asc_nulls_last("timetrans")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = (
        rows.where(F.col("_rn") == 1)
        .select(*minute, "_n")
        .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select(*_renamed(rows, minute, "_s_"), "_start")
    )
    joined = rows.join(starts, _null_safe_on(minute, "_s_"), "inner")
    return joined.select(*FRAME_COLUMNS, (F.col("_start") + F.col("_rn")).alias("_pos"))


def _block_frames(rows: DataFrame, window: int, tolerance: float, block_rows: int) -> DataFrame:
    """Exact frames per block, with the previous block's tail as halo rows."""
    halo = window - 1
    block_rows = max(int(block_rows), halo + 1)
    block = F.expr(f"(_pos - 1) div {block_rows}")
    offset = (F.col("_pos") - 1) % block_rows
    own = F.struct(block.alias("b"), F.lit(False).alias("h"))
    next_block = F.struct((block + 1).alias("b"), F.lit(True).alias("h"))
    copies = F.when(offset >= block_rows - halo, F.array(own, next_block)).otherwise(F.array(own))
    spread = (
        rows.withColumn("_c", F.explode(copies))
        .withColumn("_block", F.col("_c.b"))
        .withColumn("_halo", F.col("_c.h"))
        .drop("_c")
    )
    frame = Window.partitionBy(*GROUP, "_block").orderBy("_pos").rowsBetween(-halo, 0)
    return (
        spread.withColumn("ma_price", F.avg("closeprice").over(frame))
        .withColumn("ma_volume", F.avg("volume").over(frame))
        .where(~F.col("_halo"))
        .drop("_halo")
        .withColumn("signal", signal_state("closeprice", "ma_price", tolerance))
    )


def _block_crossovers(framed: DataFrame) -> DataFrame:
    """Crossovers of split ticker-days: lag within a block, carry across blocks."""
    signals = framed.where(F.col("signal").isNotNull())
    in_block = Window.partitionBy(*GROUP, "_block").orderBy("_pos")
    signals = signals.withColumn("_prev", F.lag("signal").over(in_block))
    keys = list(GROUP) + ["_block"]
    earlier_blocks = Window.partitionBy(*GROUP).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        signals.groupBy(*keys)
        .agg(F.max_by("signal", "_pos").alias("_last"))
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier_blocks))
        .select(*_renamed(signals, keys, "_k_"), "_carry")
    )
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return (
        signals.join(carry, _null_safe_on(keys, "_k_"), "left")
        .where(prev.isNotNull() & (F.col("signal") != prev))
        .drop("_prev", "_carry", *[f"_k_{k}" for k in keys])
    )


def intraday_frames(
    bars: DataFrame,
    window: int = 10,
    tolerance: float = DEFAULT_TOLERANCE,
    crossovers: bool = False,
    hot_group_rows: int | None = DEFAULT_HOT_GROUP_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Bars with a non-null ticker plus ``ma_price``, ``ma_volume`` and ``signal``.

    ``ma_*`` are means of the non-null values over the bar and up to
    ``window - 1`` bars before it in its ticker-day.  ``signal`` is 'entry',
    'exit' or null (neutral, within ``tolerance`` relative to the close).
    With ``crossovers=True`` only bars whose signal differs from the latest
    earlier non-neutral signal of the same ticker-day are returned.
    ``hot_group_rows=None`` skips the hot-group check (one plain window).
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = bars.where(F.col("ticker").isNotNull()).select(*FRAME_COLUMNS)
    ordinary, hot = split_hot_groups(rows, hot_group_rows)
    out_cols = list(FRAME_COLUMNS) + ["ma_price", "ma_volume", "signal"]
    result = _plain_frames(ordinary, window, tolerance, crossovers).select(*out_cols)
    if hot is not None:
        framed = _block_frames(_with_positions(hot), window, tolerance, block_rows)
        hot_out = _block_crossovers(framed) if crossovers else framed
        result = result.unionByName(hot_out.select(*out_cols))
    return result
