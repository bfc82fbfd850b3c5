"""Incremental loads: first deliveries only, nothing twice across stops and restarts."""

from __future__ import annotations

import datetime
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows
from tickerflow import jobs
from tickerflow.operators.rollups import daily
from tickerflow.plans.signals import intraday_signal_states
from tickerflow.sources.bar_files import first_deliveries, parse_bar_lines
from tickerflow.sources.schema import BAR_LINES_SCHEMA
from tickerflow.streaming import attempts, deliveries, rollup, signals
from tickerflow.streaming.signals import stream_intraday_signals


def _delivery(delivery_id, name, day, lines):
    landed = datetime.datetime(2015, 7, 1) + datetime.timedelta(days=day)
    return [(delivery_id, name, landed, i + 1, line) for i, line in enumerate(lines)]


def _bar(i, close, minute, ticker="AAA", date="20150701"):
    return f"{i},{ticker},{date},09:{minute:02d}:00,{close},{close + 1},{close - 1},{close},{100 + i}"


# Made-up deliveries: file a.csv lands twice (the second with edited closes),
# b.csv once, and c.csv lands later with bars inside a day already loaded.
LANDINGS = [
    _delivery(1, "a.csv", 0, [_bar(i, 10 + i, 16 + i) for i in range(12)] + [""]),
    _delivery(2, "b.csv", 1, [_bar(i, 20 - i, 16 + i, "BBB") for i in range(5)]),
    _delivery(3, "a.csv", 2, [_bar(i, 99, 16 + i) for i in range(12)]),
    _delivery(4, "c.csv", 3, [_bar(50 + i, 5 + i, 40 + i) for i in range(4)] + ["junk line", "6,AAA,20150701,09:17:30,1,1,1,\\N,5"]),
]


def _land(folder, rows, n):
    table = pa.Table.from_pylist(
        [dict(zip(BAR_LINES_SCHEMA.fieldNames(), r)) for r in rows],
        schema=pa.schema([("delivery_id", pa.int64()), ("file_name", pa.string()), ("landed_at", pa.timestamp("us")),
                          ("line_no", pa.int64()), ("line", pa.string())]),
    )
    pq.write_table(table, os.path.join(folder, f"landing-{n:03d}.parquet"))


def _expected_bars(spark):
    everything = spark.createDataFrame([r for d in LANDINGS for r in d], BAR_LINES_SCHEMA)
    return parse_bar_lines(first_deliveries(everything), keep=("file_name", "line_no"))


def test_sync_loads_each_name_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="tickerflow-sync-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    dest, state = os.path.join(base, "bars"), os.path.join(base, "state")
    _land(landing, LANDINGS[0] + LANDINGS[1], 0)
    first = deliveries.sync_bar_files(spark, landing, dest, state)
    assert first.count() == 12 + 5
    for n, landing_rows in enumerate(LANDINGS[2:], start=1):
        _land(landing, landing_rows, n)
        deliveries.sync_bar_files(spark, landing, dest, state)
    final = deliveries.sync_bar_files(spark, landing, dest, state)
    expected = _expected_bars(spark)
    assert_same_rows(final.collect(), expected.select(*final.columns).collect())
    assert final.where("file_name = 'a.csv' AND closeprice = 99").count() == 0


def test_one_batch_with_both_deliveries_takes_the_first(spark):
    base = tempfile.mkdtemp(prefix="tickerflow-sync-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    _land(landing, LANDINGS[2] + LANDINGS[0], 0)
    got = deliveries.sync_bar_files(spark, landing, os.path.join(base, "bars"), os.path.join(base, "state"))
    assert got.where("closeprice = 99").count() == 0 and got.count() == 12


def test_streamed_rollup_and_signals_match_batch_results(spark):
    base = tempfile.mkdtemp(prefix="tickerflow-stream-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    for n, landing_rows in enumerate(LANDINGS):
        _land(landing, landing_rows, n)
        got_rollup = rollup.stream_daily_rollup(spark, landing, os.path.join(base, "rollup"))
        got_signals = stream_intraday_signals(spark, landing, os.path.join(base, "signals"))
        if n in (1, 2):
            rollup.compact_rollup(spark, os.path.join(base, "rollup"))
    got_rollup = rollup.stream_daily_rollup(spark, landing, os.path.join(base, "rollup"))
    bars = _expected_bars(spark)
    want_rollup = daily(bars).select(*got_rollup.columns)
    assert_same_rows(got_rollup.collect(), want_rollup.collect())
    want_signals = intraday_signal_states(bars).select(*got_signals.columns)
    assert_same_rows(got_signals.collect(), want_signals.collect())


def test_folder_sync_adds_only_new_files(spark):
    base = tempfile.mkdtemp(prefix="tickerflow-folder-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    dest, checkpoint = os.path.join(base, "bars"), os.path.join(base, "checkpoint")

    def land(name, rows):
        with open(os.path.join(landing, name), "w") as out:
            out.write("\n".join(rows) + "\n")

    # Made-up files: the second run adds one file; an edit of a loaded file is not reloaded.
    land("d1.csv", [_bar(i, 10 + i, 16 + i) for i in range(3)])
    assert deliveries.sync_bar_folder(spark, landing, dest, checkpoint).count() == 3
    land("d2.csv", [_bar(i, 20 + i, 30 + i, "BBB") for i in range(2)])
    assert deliveries.sync_bar_folder(spark, landing, dest, checkpoint).count() == 5
    land("d1.csv", [_bar(i, 99, 16 + i) for i in range(4)])
    got = deliveries.sync_bar_folder(spark, landing, dest, checkpoint)
    assert got.count() == 5 and got.where("closeprice = 99").count() == 0
    assert sorted(r.file_name for r in got.select("file_name").distinct().collect()) == ["d1.csv", "d2.csv"]


def test_compaction_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="tickerflow-compact-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    _land(landing, LANDINGS[0] + LANDINGS[1], 0)
    state = os.path.join(base, "rollup")
    before = rollup.stream_daily_rollup(spark, landing, state).collect()
    first = rollup.compact_rollup(spark, state)
    assert rollup.compact_rollup(spark, state) == first
    assert_same_rows(rollup.stream_daily_rollup(spark, landing, state).collect(), before)


RUNS = {
    "sync": lambda spark, source, base, **k: deliveries.sync_bar_files(spark, source, f"{base}/bars", f"{base}/state", **k),
    "rollup": lambda spark, source, base, **k: rollup.stream_daily_rollup(spark, source, f"{base}/state", **k),
    "signals": lambda spark, source, base, **k: stream_intraday_signals(spark, source, f"{base}/state", **k),
}


def _expected(spark, name):
    bars = _expected_bars(spark)
    return {"sync": lambda: bars, "rollup": lambda: daily(bars), "signals": lambda: intraday_signal_states(bars)}[name]()


@pytest.mark.parametrize("name", sorted(RUNS))
def test_deliveries_spread_over_batches_in_any_order(spark, name, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    everything = [row for rows in LANDINGS for row in rows]
    # The second delivery of a.csv comes before the first, and each lies in several files.
    for n, part in enumerate([everything[18:], everything[9:18], everything[:4], everything[4:9]]):
        _land(str(landing), part, n)
        os.utime(landing / f"landing-{n:03d}.parquet", (n, n))
    got = RUNS[name](spark, str(landing), str(tmp_path), max_files_per_trigger=1)
    assert_same_rows(got.collect(), _expected(spark, name).select(*got.columns).collect())


@pytest.mark.parametrize("name, stopped", [("sync", "registry"), ("rollup", "output"), ("signals", "after output")])
def test_restart_after_a_stop(spark, name, stopped, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    for n, part in enumerate(LANDINGS):
        _land(str(landing), part, n)
    real = attempts.write_attempt

    def stopping(df, root, number, *args, **kwargs):
        if root.endswith("registry") == (stopped == "registry"):
            if stopped == "after output":
                real(df, root, number, *args, **kwargs)
            else:
                # What a stopped write leaves behind.
                df.write.parquet(f"{root}/batch_id={number}/attempt=stopped/_temporary/0")
            raise RuntimeError("stopped")
        return real(df, root, number, *args, **kwargs)

    for module in (deliveries, rollup, signals):
        monkeypatch.setattr(module, "write_attempt", stopping)
    with pytest.raises(Exception, match="stopped"):
        RUNS[name](spark, str(landing), str(tmp_path))
    for module in (deliveries, rollup, signals):
        monkeypatch.setattr(module, "write_attempt", real)
    got = RUNS[name](spark, str(landing), str(tmp_path))
    assert_same_rows(got.collect(), _expected(spark, name).select(*got.columns).collect())


@pytest.mark.parametrize("name", sorted(RUNS))
def test_delivery_that_lands_while_a_run_starts(spark, name, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    _land(str(landing), LANDINGS[0], 0)
    real, late = deliveries.register_deliveries, iter(enumerate(LANDINGS[1:], 1))

    def register(*args):
        real(*args)
        for n, rows in late:
            _land(str(landing), rows, n)

    monkeypatch.setattr(deliveries, "register_deliveries", register)
    RUNS[name](spark, str(landing), str(tmp_path))
    got = RUNS[name](spark, str(landing), str(tmp_path))
    assert_same_rows(got.collect(), _expected(spark, name).select(*got.columns).collect())


def test_table_may_be_a_folder_or_a_file(spark, tmp_path):
    (tmp_path / "one").mkdir()
    _land(str(tmp_path / "one"), LANDINGS[0] + LANDINGS[2], 0)
    (tmp_path / "one" / "landing-000.parquet").rename(tmp_path / "one" / "bar_lines.parquet")
    folder = tmp_path / "many" / "bar_lines.parquet"
    folder.mkdir(parents=True)
    _land(str(folder), LANDINGS[2], 0)
    _land(str(folder), LANDINGS[0], 1)
    one, many = (jobs.sync_bar_files(spark, str(tmp_path / shape)).collect() for shape in ("one", "many"))
    assert one
    assert_same_rows(one, many)
