"""Tickers whose prices move alike from day to day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.joins import reliable_copy
from tickerflow.plans.averages import daily_means

# Smaller changes are rounding errors of a flat price.
NO_CHANGE = 1e-9
# Correlations that differ only beyond this many digits are ties.
DIGITS = 12


def daily_changes(bars: DataFrame) -> DataFrame:
    """(ticker, datetrans, change): the relative change of the mean close since the ticker's previous priced day."""
    by_day = Window.partitionBy("ticker").orderBy("datetrans")
    change = F.col("daily_avg_close") / F.lag("daily_avg_close").over(by_day) - 1
    changes = daily_means(bars).where("daily_avg_close > 0").select("ticker", "datetrans", change.alias("change")).where("change is not null")
    return changes.withColumn("change", F.when(F.abs("change") < NO_CHANGE, 0.0).otherwise(F.col("change")))


def correlations(a: np.ndarray, b: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common days of every row of ``a`` with every row of ``b``.

    Columns are days; a day without a change is NaN.  Pairs with fewer than
    ``min_days`` common days, or with a row that is constant on them, have no correlation.
    """
    seen_a, seen_b = (~np.isnan(m) * 1.0 for m in (a, b))
    full_a, full_b = np.nan_to_num(a), np.nan_to_num(b)
    days = seen_a @ seen_b.T
    n = np.maximum(days, 1)
    sum_a, sum_b = full_a @ seen_b.T, seen_a @ full_b.T
    squares_a, squares_b = full_a**2 @ seen_b.T, seen_a @ (full_b**2).T
    spread_a, spread_b = squares_a - sum_a**2 / n, squares_b - sum_b**2 / n
    usable = (days >= min_days) & (squares_a > 0) & (squares_b > 0)
    # Where the spread is lost in rounding, the pair is worked out from its own days.
    unclear = usable & ((spread_a <= 1e-6 * squares_a) | (spread_b <= 1e-6 * squares_b))
    out = np.full(days.shape, np.nan)
    clear = usable & ~unclear
    out[clear] = ((full_a @ full_b.T - sum_a * sum_b / n)[clear]) / np.sqrt(spread_a[clear] * spread_b[clear])
    for i, j in np.argwhere(unclear):
        common = ~np.isnan(a[i]) & ~np.isnan(b[j])
        x, y = a[i, common], b[j, common]
        if np.ptp(x) > 0 and np.ptp(y) > 0:
            x, y = x - x.mean(), y - y.mean()
            out[i, j] = x @ y / np.sqrt((x @ x) * (y @ y))
    return out, days.astype(np.int64)


def co_moving_tickers(bars: DataFrame, k: int = 10, min_days: int = 60, block_tickers: int = 1000) -> DataFrame:
    """For every ticker the ``k`` others whose daily changes correlate most with its own.

    Only days on which both tickers have a change count.  Tickers are dealt to
    blocks and every two blocks meet in one task as matrices, which hands on
    ``k`` rows per ticker, so pairs of tickers are never listed.  Every pair is
    worked out once, so both of its rows agree.
    """

    def best(names: np.ndarray, others: np.ndarray, found: np.ndarray, days: np.ndarray) -> pa.Table:
        order = np.argsort(-np.nan_to_num(found.round(DIGITS), nan=-2), axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(names)), order.shape[1])
        column = order.ravel()
        valid = ~np.isnan(found[row, column])
        row, column = row[valid], column[valid]
        values = [pa.array(names[row], pa.string()), pa.array(others[column], pa.string()), pa.array(days[row, column]), pa.array(found[row, column])]
        return pa.table(values, names=["ticker", "other_ticker", "common_days", "correlation"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("ticker")
        moves = table["moves"].combine_chunks()
        dates, column = np.unique(moves.flatten().field("datetrans").to_numpy(zero_copy_only=False), return_inverse=True)
        changes = np.full((len(table), len(dates)), np.nan)
        changes[np.repeat(np.arange(len(table)), moves.value_lengths().to_numpy()), column] = moves.flatten().field("change").to_numpy()
        names, block = table["ticker"].to_numpy(), table["block"].to_numpy()
        one, two = block == table["one"][0].as_py(), block == table["two"][0].as_py()
        found, days = correlations(changes[one], changes[two], min_days)
        if (one == two).all():
            upper = np.triu(np.nan_to_num(found, nan=-2), 1)
            found = upper + upper.T
            found[found == -2] = np.nan
            np.fill_diagonal(found, np.nan)
            return best(names, names, found, days)
        return pa.concat_tables([best(names[one], names[two], found, days), best(names[two], names[one], found.T, days.T)])

    moves = F.collect_list(F.struct("datetrans", "change")).alias("moves")
    tickers = reliable_copy(daily_changes(bars).groupBy("ticker").agg(moves))
    blocks = max(1, -(-tickers.count() // block_tickers))
    placed = tickers.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks))).withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = placed.select("ticker", "moves", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"))
    schema = "ticker string, other_ticker string, common_days bigint, correlation double"
    candidates = met.groupBy("one", "two").applyInArrow(compare, schema)
    ranked = Window.partitionBy("ticker").orderBy(F.desc(F.round("correlation", DIGITS)), "other_ticker")
    return candidates.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).drop("rank")
