"""Silence alerts from a stream: any order of files, stops and restarts give the same alerts."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows, data_dir
from tests.test_returns import rows
from tickerflow import jobs
from tickerflow.sources.schema import BAR_COLUMNS, NUMBER_COLUMNS
from tickerflow.streaming import silence
from tickerflow.streaming.silence import feed_silence_alerts


def plain_alerts(bars):
    seconds = lambda t: sum(int(p) * s for p, s in zip(t.split(":"), (3600, 60, 1)))
    days = defaultdict(lambda: {"09:16:00", "15:30:00"})
    for ticker, day, time in bars:
        if None not in (ticker, day, time) and "09:16:00" <= time <= "15:30:00" and len(time) == 8:
            days[ticker, day].add(time)
    for key, times in days.items():
        times = sorted(times)
        for one, other in zip(times, times[1:]):
            if seconds(other) - seconds(one) > 1800:
                yield *key, one, other, (seconds(other) - seconds(one)) // 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_feed(spark, folder):
    want = list(plain_alerts((b["ticker"], b["datetrans"], b["timetrans"]) for b in rows(folder, "minute_bars")))
    assert_same_rows(jobs.feed_silence_alerts(spark, data_dir(folder)).collect(), want)


def land(folder, bars, n):
    schema = pa.schema([(c, pa.float64() if c in NUMBER_COLUMNS else pa.string()) for c in BAR_COLUMNS])
    table = pa.Table.from_pylist([dict(zip(("ticker", "datetrans", "timetrans"), b)) for b in bars], schema=schema)
    pq.write_table(table, folder / f"part-{n}.parquet")


def made_up_bars(n, days=("20150105", "20150106")):
    rng = random.Random(n)
    bars = [(rng.choice(["A", "B", "a"]), rng.choice(days), f"{rng.randrange(9, 16):02d}:{rng.randrange(60):02d}:{rng.choice(['00', '30'])}") for _ in range(n)]
    return bars + [("A", None, "10:00:00"), (None, days[0], "10:00:00"), ("C", days[0], "1x:00:00"), ("D", days[0], "16:00:00"), ("E", days[1], "15:30:00")]


def test_late_files_stops_and_restarts(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    bars = made_up_bars(60)
    random.Random(1).shuffle(bars)
    run = lambda: feed_silence_alerts(spark, str(landing), str(tmp_path / "state"), max_files_per_trigger=1)
    land(landing, bars[:20], 0)
    assert_same_rows(run().collect(), list(plain_alerts(bars[:20])))
    land(landing, bars[20:40], 1)
    land(landing, bars[10:50], 2)
    real = silence.write_attempt
    for stopped in ("updates", "alerts"):

        def stopping(df, root, number):
            if root.endswith(stopped):
                raise RuntimeError("stopped")
            real(df, root, number)

        monkeypatch.setattr(silence, "write_attempt", stopping)
        with pytest.raises(Exception, match="stopped"):
            run()
    monkeypatch.setattr(silence, "write_attempt", real)
    assert_same_rows(run().collect(), list(plain_alerts(bars[:50])))
    land(landing, bars[50:], 3)
    for _ in range(2):
        assert_same_rows(run().collect(), list(plain_alerts(bars)))


def test_final_days_leave_the_state(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    run = lambda: feed_silence_alerts(spark, str(landing), str(tmp_path / "state"), late_days=3)
    old, new = made_up_bars(30), made_up_bars(30, ("20150201", "20150202"))
    for n, bars in enumerate([old, new]):
        land(landing, bars, n)
        run()
    # Comes weeks too late.
    land(landing, [("B", "20150105", "12:00:01"), ("NEW", "20150105", "12:00:00")], 2)
    assert_same_rows(run().collect(), list(plain_alerts(old + new)))
