"""Bars made fit for analysis: corrections applied, and edited re-deliveries found."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.joins import join_small, spread_by
from tickerflow.sources.bar_files import parse_bar_lines
from tickerflow.sources.schema import BAR_COLUMNS

# Bars among which one task looks for copies.
ROWS_PER_TASK = 500_000


def clean_bars(bars: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every bar once, without those that a correction in the table replaces.

    A notice counts only if the bar it sends in place has arrived.  Notices are
    few, so they are broadcast after a size check and bars are not shuffled for them.
    """
    notices = corrections.select("corrected_transid", "correction_transid").dropna().distinct()
    notices = notices.where("corrected_transid <> correction_transid")
    sent = notices.select(F.col("correction_transid").alias("transid")).distinct()
    arrived = join_small(bars.select("transid"), sent, ["transid"], "left_semi").distinct()
    replaced = notices.join(arrived.withColumnRenamed("transid", "correction_transid"), "correction_transid", "left_semi")
    kept = join_small(bars, replaced.select(F.col("corrected_transid").alias("transid")).distinct(), ["transid"], "left_anti")
    # Copies share a transid.  Dealt by it first, no task has to tell apart more rows than fit in little memory.
    return spread_by(kept.select(*BAR_COLUMNS), ["transid"], ROWS_PER_TASK, bars.count()).distinct()


def redelivery_repairs(bar_lines: DataFrame) -> DataFrame:
    """Rows to remove and to add so that each loaded file matches its latest delivery.

    Files are loaded from their first delivery.  Rows of both deliveries are
    counted against each other; a row per surplus copy comes out.
    """
    landings = bar_lines.select("file_name", "delivery_id", "landed_at").distinct()
    order = F.struct("landed_at", "delivery_id")
    ends = landings.groupBy("file_name").agg(F.min_by("delivery_id", order).alias("first"), F.max_by("delivery_id", order).alias("latest"))
    side = lambda name, sign: F.struct(F.col(name).alias("delivery_id"), F.lit(sign).alias("side"))
    sides = ends.where("first <> latest").select("file_name", F.inline(F.array(side("first", -1), side("latest", 1))))
    bars = parse_bar_lines(join_small(bar_lines, sides, ["file_name", "delivery_id"]), keep=("file_name", "side"))
    surplus = bars.groupBy("file_name", *BAR_COLUMNS).agg(F.sum("side").alias("n")).where("n <> 0")
    copies = F.explode(F.sequence(F.lit(1), F.abs("n")))
    action = F.when(F.col("n") > 0, "add").otherwise("remove").alias("action")
    return surplus.select("file_name", action, *BAR_COLUMNS, copies.alias("copy")).drop("copy")
