"""Telling apart the contracts that report under one ticker.

A symbol such as an index future can have several bars in a minute, one per
contract.  Each bar goes to the series whose last price is closest, so a series
follows one contract through the day.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.joins import join_small, reliable_copy, spread_by

COLUMNS = ("transid", "ticker", "datetrans", "timetrans", "closeprice")
SCHEMA = "transid string, ticker string, datetrans string, timetrans string, closeprice double, series int"
ROWS_PER_BATCH = 10_000
# Bars that one task matches, apart from those of a larger ticker-day.
ROWS_PER_TASK = 200_000


def _closest(price: float, levels: list[float], free: dict[float, list[int]]) -> tuple[float, int]:
    """The smallest rounded distance from ``price`` to a free series, and the lowest series there."""
    at = bisect_left(levels, price)
    found = []
    for side in (range(at - 1, -1, -1), range(at, len(levels))):
        nearest = None
        for i in side:
            distance = round(abs(price - levels[i]), 2)
            if nearest is not None and distance > nearest:
                break
            nearest = distance
            found.append((distance, free[levels[i]][-1]))
    return min(found)


def match_minute(bars: list[tuple[float, str]], prices: list[float]) -> list[int]:
    """The series, counted from 0, of each bar (price, id) of one minute.

    ``prices`` has every series' last price; bars update theirs, and those
    left over open new series at the end.
    """
    waiting: dict[float, list[tuple[str, int]]] = {}
    for bar, (price, name) in enumerate(bars):
        waiting.setdefault(price, []).append((name, bar))
    free: dict[float, list[int]] = {}
    for series in reversed(range(len(prices))):
        free.setdefault(prices[series], []).append(series)
    levels = sorted(free)
    # Only the best pair of every price waits here; the next one is sought when its series is gone.
    pairs = []
    for price, named in waiting.items():
        named.sort(reverse=True)
        if levels:
            heappush(pairs, (*_closest(price, levels, free), *named[-1], price))
    taken: dict[int, int] = {}
    used: set[int] = set()
    while pairs and levels:
        _, series, _, bar, price = heappop(pairs)
        named = waiting[price]
        if series not in used:
            taken[bar] = series
            used.add(series)
            named.pop()
            free[prices[series]].pop()
            if not free[prices[series]]:
                levels.remove(prices[series])
        if named and levels:
            heappush(pairs, (*_closest(price, levels, free), *named[-1], price))
    for bar in sorted(set(range(len(bars))) - set(taken), key=lambda bar: bars[bar]):
        taken[bar] = len(prices)
        prices.append(bars[bar][0])
    for bar, series in taken.items():
        prices[series] = bars[bar][0]
    return [taken[bar] for bar in range(len(bars))]


def _numbered(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Adds the series to rows that come by ticker, day and minute; holds one minute's rows at a time."""
    for _, day in groupby(rows, key=lambda row: row[1:3]):
        prices: list[float] = []
        for _, minute in groupby(day, key=lambda row: row[3]):
            bars = list(minute)
            for row, series in zip(bars, match_minute([(row[4], row[0]) for row in bars], prices)):
                yield *row, series + 1


def contract_series(bars: DataFrame) -> DataFrame:
    """Every bar with the number of its ``series`` within its ticker and day, from 1.

    ``bars`` must have no repeated rows (see ``clean_bars``).  In each minute the
    bar and the series closest in price are joined first, ties going to the
    lower series and then the smaller transid; bars left over open new series.
    ``series`` is null where the ticker, day, minute or close is.

    Only ticker-days with several bars in a minute are sorted and matched.  They
    stream through their task minute by minute, whatever their size; all others
    have one series.
    """
    bars = reliable_copy(bars.select(*COLUMNS))
    usable = bars.dropna(subset=COLUMNS[1:])
    minutes = usable.groupBy("ticker", "datetrans", "timetrans").count()
    crowded = reliable_copy(minutes.where("count > 1").select("ticker", "datetrans").distinct())
    complete = reduce(and_, [F.col(name).isNotNull() for name in COLUMNS[1:]])
    single = join_small(bars, crowded, ["ticker", "datetrans"], "left_anti").withColumn("series", F.when(complete, 1))
    several = join_small(bars, crowded, ["ticker", "datetrans"], "left_semi")
    incomplete = several.where(~complete).withColumn("series", F.lit(None).cast("int"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _numbered(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        while part := list(islice(rows, ROWS_PER_BATCH)):
            kinds = [pa.string()] * 4 + [pa.float64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*part), kinds)], [*COLUMNS, "series"])

    days = spread_by(several.where(complete), ["ticker", "datetrans"], ROWS_PER_TASK)
    matched = days.sortWithinPartitions("ticker", "datetrans", "timetrans").select(*COLUMNS).mapInArrow(match, SCHEMA)
    columns = [*COLUMNS, "series"]
    return single.select(*columns).unionByName(incomplete.select(*columns)).unionByName(matched)
