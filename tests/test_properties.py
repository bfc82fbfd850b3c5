"""Properties that hold on any bars: checked on the odd data set."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tickerflow.plans import ranges, signals
from tickerflow.sources.tables import load_bars


@pytest.fixture(scope="module")
def bars(spark):
    return load_bars(spark, data_dir("odd"))


def test_results_do_not_depend_on_order_or_partitioning(bars):
    shuffled = bars.repartition(5, F.rand(seed=3)).orderBy(F.rand(seed=4))
    assert_same_rows(signals.intraday_signal_states(shuffled).collect(), signals.intraday_signal_states(bars).collect())
    assert_same_rows(ranges.top_daily_ranges(shuffled).collect(), ranges.top_daily_ranges(bars).collect(), ordered=True)


def test_entry_exit_and_neutral_partition_the_bars(bars):
    states = signals.intraday_signal_states(bars)
    total = states.count()
    entries = signals.entry_signals(bars).count()
    exits = signals.exit_signals(bars).count()
    neutral = states.where(F.col("signal").isNull()).count()
    assert entries + exits + neutral == total == bars.where("ticker IS NOT NULL").count()


def test_crossovers_alternate_within_a_day(bars):
    rows = signals.intraday_crossovers(bars).collect()
    by_day = defaultdict(list)
    for r in rows:
        by_day[(r.ticker, r.datetrans)].append(r)
    for day_rows in by_day.values():
        day_rows.sort(key=lambda r: (r.timetrans is None, r.timetrans or "", r.transid))
        for a, b in zip(day_rows, day_rows[1:]):
            if (a.timetrans, a.transid) != (b.timetrans, b.transid):
                assert a.signal != b.signal


def test_month_range_covers_its_days(bars):
    clean = bars.where(F.col("highprice").isNotNull() & F.col("lowprice").isNotNull())
    months = {(r.ticker, r.month): r.monthly_atr for r in ranges.monthly_range(clean).collect()}
    for r in ranges.daily_range(clean).where("datetrans IS NOT NULL").collect():
        assert months[(r.ticker, r.datetrans[:6])] >= r.daily_atr - 1e-9
