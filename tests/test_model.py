"""The direction model learns a pattern that is really there, on held-out days."""

from __future__ import annotations

import datetime

from tickerflow.plans.model import direction_features, held_out_accuracy, price_direction_model
from tickerflow.sources.schema import BAR_SCHEMA


def _alternating_bars(spark, tickers=12, days=120):
    # Made-up bars: every ticker's daily close alternates up and down, so the
    # last move predicts the next one.
    rows, start = [], datetime.date(2015, 1, 1)
    for t in range(tickers):
        for d in range(days):
            day = (start + datetime.timedelta(days=d)).strftime("%Y%m%d")
            close = 100.0 + 5 * t + (3.0 if d % 2 else 0.0) + 0.01 * d
            for m in range(3):
                rows.append((f"{t}-{d}-{m}", f"T{t:02d}", day, f"09:{16 + m}:00", close, close + 1, close - 1, close, 100.0 + m))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_learns_an_alternating_pattern(spark):
    bars = _alternating_bars(spark)
    predictions = price_direction_model(bars, train_until="20150315")
    assert predictions.where("datetrans <= '20150315'").count() == 0
    assert predictions.where("prob_up < 0 OR prob_up > 1").count() == 0
    assert held_out_accuracy(predictions) > 0.95
    latest = predictions.where("actual_up is null").collect()
    assert len(latest) == 12 and len({r.datetrans for r in latest}) == 1


def test_features_use_only_past_and_current_days(spark):
    bars = _alternating_bars(spark, tickers=1, days=12)
    full = {r.datetrans: r.ret_1 for r in direction_features(bars).collect()}
    cut = {r.datetrans: r.ret_1 for r in direction_features(bars.where("datetrans <= '20150108'")).collect()}
    for day, value in cut.items():
        assert full[day] == value
