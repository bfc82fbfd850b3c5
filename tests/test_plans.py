"""Plan checks: no row-at-a-time Python, no cartesian or nested-loop joins, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from tickerflow import jobs
from tickerflow.plans import ranges, returns
from tickerflow.sources.tables import load_bars

JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_rows_or_cartesian_products(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plans {word}"


def test_endpoints_scan_the_bars_once(spark):
    text = plan_text(returns.ticker_endpoints(load_bars(spark, data_dir("sf0.001"))))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "Join" not in text


def test_scans_read_only_needed_columns_and_push_filters(spark):
    text = plan_text(ranges.daily_range(load_bars(spark, data_dir("sf0.001")), ticker="ORVAFUT"))
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,ORVAFUT)]" in text
    assert "ReadSchema: struct<ticker:string,datetrans:string,highprice:double,lowprice:double>" in text


def test_basket_rankings_cut_each_ticker_before_the_shuffle(spark):
    from tickerflow.sources.tables import load_watchlists

    path = data_dir("sf0.001")
    text = plan_text(ranges.basket_top_ranges(load_bars(spark, path), load_watchlists(spark, path)))
    assert text.count("WindowGroupLimit") >= 4


@pytest.mark.parametrize("name", ["trading_span", "basket_trading_span", "ticker_rollup", "first_day_bars"])
def test_date_spans_do_not_sort_the_bars(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    # Operators from the scan upwards: the first aggregation is the one over all bars.
    lines = [line for line in text.splitlines() if re.search(r"[+:*] .*(Aggregate|Scan parquet)", line)]
    for at, line in enumerate(lines):
        if "Scan parquet" in line and at and "Aggregate" in lines[at - 1]:
            assert "HashAggregate" in lines[at - 1]
