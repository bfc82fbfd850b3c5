"""The split route for large ticker-days gives the same rows as one plain window.

Small thresholds force every ticker-day of the odd data set (nulls, repeated
rows, repeated minutes) through positions, blocks and halo rows.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from tickerflow.operators.intraday import intraday_frames
from tickerflow.sources.tables import load_bars


@pytest.fixture(scope="module")
def odd_bars(spark):
    return load_bars(spark, data_dir("odd")).cache()


@pytest.mark.parametrize("crossovers", [False, True])
@pytest.mark.parametrize("window,block_rows", [(10, 12), (10, 40), (3, 5), (1, 4)])
def test_split_route_matches_plain_window(odd_bars, crossovers, window, block_rows):
    plain = intraday_frames(odd_bars, window=window, crossovers=crossovers, hot_group_rows=None)
    split = intraday_frames(
        odd_bars, window=window, crossovers=crossovers, hot_group_rows=20, block_rows=block_rows
    )
    assert_same_rows(split.collect(), plain.collect())


def test_only_large_days_take_the_split_route(spark):
    # Made-up bars: one busy ticker-day (with a repeated row and a null time)
    # beside a quiet one.
    rows = [(f"{i:03d}", "BUSY", "20150701", f"09:{16 + i // 2:02d}:00", 1.0, 2.0, 0.5, float(i % 7), 10.0) for i in range(30)]
    rows += [rows[5], ("900", "BUSY", "20150701", None, 1.0, 1.0, 1.0, 3.0, 1.0)]
    rows += [(f"{i}", "CALM", "20150701", f"10:{i:02d}:00", 1.0, 1.0, 1.0, float(i), 5.0) for i in range(5)]
    bars = spark.createDataFrame(rows, "transid string, ticker string, datetrans string, timetrans string, "
                                 "openprice double, highprice double, lowprice double, closeprice double, volume double")
    for crossovers in (False, True):
        plain = intraday_frames(bars, crossovers=crossovers, hot_group_rows=None)
        split = intraday_frames(bars, crossovers=crossovers, hot_group_rows=10, block_rows=11)
        assert_same_rows(split.collect(), plain.collect())
