"""Predicting the next day's price direction from past bars.

Features come from each ticker's daily rollup with window functions over the
ticker's own days (a bounded partition), so only past and current days feed
a row.  The label is whether the next trading day's mean close is higher.
A logistic regression is fitted with Spark ML on moves that end by a cut-off and
scored on the days after it, so the reported accuracy is on held-out time.
A ticker's latest day is scored too: its next move is the one still unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.operators.joins import reliable_copy
from tickerflow.operators.rollups import daily

FEATURES = ("ret_1", "ret_5", "gap_ma_10", "range_pct", "volume_ratio")


def direction_features(bars: DataFrame) -> DataFrame:
    """Per ticker-day: features from the day and the days before it, and the label (null if unknown yet)."""
    days = daily(bars.where(F.col("ticker").isNotNull() & F.col("datetrans").isNotNull()))
    by_day = Window.partitionBy("ticker").orderBy("datetrans")
    last10 = by_day.rowsBetween(-9, 0)
    close = F.col("avg_close")
    feats = days.select(
        "ticker",
        "datetrans",
        close.alias("close"),
        (F.try_divide(close, F.lag(close, 1).over(by_day)) - 1).alias("ret_1"),
        (F.try_divide(close, F.lag(close, 5).over(by_day)) - 1).alias("ret_5"),
        (F.try_divide(close, F.avg(close).over(last10)) - 1).alias("gap_ma_10"),
        F.try_divide(F.col("daily_range"), close).alias("range_pct"),
        F.try_divide(F.col("avg_volume"), F.avg("avg_volume").over(last10)).alias("volume_ratio"),
        F.lead(close, 1).over(by_day).alias("next_close"),
        F.lead("datetrans", 1).over(by_day).alias("next_date"),
    )
    return feats.withColumn("label", (F.col("next_close") > F.col("close")).cast("double")).na.drop(subset=list(FEATURES))


def price_direction_model(
    bars: DataFrame, train_until: str | None = None, reg_param: float = 0.01, train_share: float = 0.7
) -> DataFrame:
    """Predictions for held-out days: ``ticker, datetrans, prob_up, predicted_up, actual_up``.

    Trains on moves that end by ``train_until`` and scores the later days and
    every ticker's latest day, whose ``actual_up`` is null.  Without a date, the
    first ``train_share`` of the trading days are for training.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = reliable_copy(direction_features(bars))
    if train_until is None:
        # One value per trading day.
        days = [row.datetrans for row in feats.select("datetrans").distinct().orderBy("datetrans").collect()]
        train_until = days[int(train_share * (len(days) - 1))] if days else ""
    train = feats.where((F.col("next_date") <= train_until) & F.col("label").isNotNull())
    test = feats.where((F.col("datetrans") > train_until) | F.col("next_date").isNull())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="skip"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select(
        "ticker",
        "datetrans",
        vector_to_array("probability")[1].alias("prob_up"),
        (F.col("prediction") > 0.5).alias("predicted_up"),
        (F.col("label") > 0.5).alias("actual_up"),
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Share of held-out days whose direction was predicted right."""
    row = predictions.agg(F.avg((F.col("predicted_up") == F.col("actual_up")).cast("double")).alias("a")).first()
    return None if row is None else row["a"]
