"""The size-checked join gives the same rows whether it broadcasts or shuffles."""

from __future__ import annotations

import contextlib
import io

from tests.conftest import assert_same_rows, data_dir
from tickerflow.operators.joins import join_small
from tickerflow.sources.tables import load_bars


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_broadcast_and_shuffle_paths_agree(spark):
    bars = load_bars(spark, data_dir("odd"))
    first = bars.where("ticker IS NOT NULL AND datetrans IS NOT NULL").groupBy("ticker").agg({"datetrans": "min"})
    first = first.withColumnRenamed("min(datetrans)", "datetrans")
    broadcast = join_small(bars, first, ["ticker", "datetrans"], "inner")
    shuffled = join_small(bars, first, ["ticker", "datetrans"], "inner", max_broadcast_rows=0)
    assert "BroadcastHashJoin" in _plan(broadcast)
    assert_same_rows(shuffled.collect(), broadcast.collect())
