"""Queries whose rows are open, checked against brute-force statements of what must hold."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import data_dir
from tickerflow import jobs
from tickerflow.sources.tables import load_bar_lines, load_bars


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_previews_are_sub_multisets(spark, folder):
    path = data_dir(folder)
    bars = Counter(map(tuple, load_bars(spark, path).collect()))
    preview = Counter(map(tuple, jobs.preview_bars(spark, path).collect()))
    assert sum(preview.values()) == min(20, sum(bars.values()))
    assert all(bars[row] >= n for row, n in preview.items())
    index_rows = Counter({row: n for row, n in bars.items() if row[1] == "ORVAFUT"})
    picked = Counter(map(tuple, jobs.preview_ticker(spark, path).collect()))
    assert sum(picked.values()) == min(10, sum(index_rows.values()))
    assert all(index_rows[row] >= n for row, n in picked.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inferred_column_count_is_the_most_common_field_count(spark, folder):
    path = data_dir(folder)
    lines = load_bar_lines(spark, path).collect()
    latest = {}
    for r in lines:
        key = (r.landed_at, r.delivery_id)
        if r.file_name not in latest or key > latest[r.file_name]:
            latest[r.file_name] = key
    counts = Counter()
    for r in lines:
        if (r.landed_at, r.delivery_id) != latest[r.file_name] or r.line in ("", "\r"):
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        counts[len(text.lstrip("﻿").split(","))] += 1
    best = max(counts.items(), key=lambda kv: (kv[1], kv[0]))[0]
    got = jobs.infer_bar_table(spark, path).orderBy("position").collect()
    assert [r.position for r in got] == list(range(best))
    assert [r.column_name for r in got] == [f"col{i}" for i in range(best)]
    assert spark.table("market.bar_files_raw").columns == [f"col{i}" for i in range(best)]
