"""Typical and extreme minute volumes, from small summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import month_of

# Size of a summary.  At 400, ranks are off by less than 0.01 in 99 of 100 cases, however many are merged.
SKETCH_SIZE = 400
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_volume_sketches(bars: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per ticker and day the number of volumes and a mergeable summary of them."""
    dated = bars.where("ticker is not null and datetrans is not null")
    return dated.groupBy("ticker", "datetrans").agg(
        F.count("volume").alias("volume_count"), F.kll_sketch_agg_double("volume", size).alias("sketch")
    )


def monthly_volume_quantiles(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Approximate quantiles of minute volumes per ticker and month, from daily summaries alone.

    They are null for a month without volumes.
    """
    merged = sketches.groupBy("ticker", month_of("datetrans").alias("month")).agg(
        F.sum("volume_count").alias("volume_count"),
        F.kll_merge_agg_double(F.when(F.col("volume_count") > 0, F.col("sketch")), size).alias("sketch"),
    )
    at = lambda q: F.when(F.col("volume_count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return merged.select("ticker", "month", "volume_count", *[at(q).alias(name) for name, q in QUANTILES.items()])
