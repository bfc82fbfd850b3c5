"""Delivered bar files: choosing deliveries, parsing lines and profiling them.

A delivery is one landing of one comma-separated file, kept as one row per
line (``delivery_id, file_name, landed_at, line_no, line``).  Parsing splits
each line at every comma with JVM string functions; quotes are ordinary
characters and a field that does not spell a number becomes null, so bad
rows are kept with nulls instead of failing the load.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import decimal_or_null, is_bad_number
from tickerflow.operators.joins import join_small
from tickerflow.sources.schema import BAR_COLUMNS, NUMBER_COLUMNS

# A trailing carriage return and a file's leading byte-order mark are not data.
_TRAILING_CR = "\r\\z"
_LEADING_BOM = "\\A\\x{FEFF}"


def chosen_deliveries(bar_lines: DataFrame, latest: bool) -> DataFrame:
    """(file_name, delivery_id): each file's first or latest delivery by landed_at, then id."""
    pick = F.max_by if latest else F.min_by
    # Distinct deliveries first (a hash aggregation); the pick over a struct
    # key then sorts only one row per delivery.
    landings = bar_lines.select("file_name", "delivery_id", "landed_at").distinct()
    return landings.groupBy("file_name").agg(
        pick("delivery_id", F.struct("landed_at", "delivery_id")).alias("delivery_id")
    )


def _pick_delivery(bar_lines: DataFrame, latest: bool) -> DataFrame:
    """Lines of one delivery per file_name, chosen by (landed_at, delivery_id).

    The choice is one row per file name, so it is broadcast after a size
    check; the lines are filtered where they are read, and even a file that
    holds a large share of all lines is not shuffled into one task.
    """
    return join_small(bar_lines, chosen_deliveries(bar_lines, latest), ["file_name", "delivery_id"], "left_semi")


def latest_deliveries(bar_lines: DataFrame) -> DataFrame:
    """Lines of each file name's latest delivery (latest landed_at, then largest id)."""
    return _pick_delivery(bar_lines, latest=True)


def first_deliveries(bar_lines: DataFrame) -> DataFrame:
    """Lines of each file name's first delivery (earliest landed_at, then smallest id)."""
    return _pick_delivery(bar_lines, latest=False)


def is_empty_line(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return (c == "") | (c == "\r")


def clean_line(line: str | Column = "line", starts_file: Column | None = None) -> Column:
    """The line without a trailing carriage return and a leading byte-order mark.

    With ``starts_file`` given, only lines for which it holds lose the mark.
    """
    c = F.col(line) if isinstance(line, str) else line
    c = F.regexp_replace(c, _TRAILING_CR, "")
    unmarked = F.regexp_replace(c, _LEADING_BOM, "")
    return unmarked if starts_file is None else F.when(starts_file, unmarked).otherwise(c)


def line_fields(line: str | Column = "line", sep: str = ",", starts_file: Column | None = None) -> Column:
    """All fields of a cleaned line split at every ``sep``, trailing empty fields kept."""
    return F.split(clean_line(line, starts_file), re.escape(sep), -1)


def positional_text(
    lines: DataFrame, n_columns: int = 9, keep: tuple[str, ...] = (), sep: str = ","
) -> DataFrame:
    """All-text positional read: ``col0 .. col{n-1}``; empty or missing fields are null.

    Empty lines (or only a carriage return) are dropped.  A byte-order mark is
    removed where a file starts, if ``line_no`` tells where.  ``keep`` names
    columns of ``lines`` carried along, e.g. ``file_name`` and ``line_no``.
    """
    starts_file = F.col("line_no") == 1 if "line_no" in lines.columns else None
    rows = lines.where(~is_empty_line("line")).select(*keep, line_fields("line", sep, starts_file).alias("_f"))
    fields = [F.nullif(F.get(F.col("_f"), i), F.lit("")).alias(f"col{i}") for i in range(n_columns)]
    return rows.select(*keep, *fields)


def apply_bar_schema(positional: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Renames ``col0..col8`` to the bar columns and types the five numbers.

    Text columns keep their exact text; a number column holds the decimal
    number its text spells once surrounding spaces are removed, else null.
    Positions past 8 are dropped; missing ones are null.
    """
    present = set(positional.columns)
    out = []
    for i, name in enumerate(BAR_COLUMNS):
        src = F.col(f"col{i}") if f"col{i}" in present else F.lit(None).cast("string")
        out.append((decimal_or_null(src) if name in NUMBER_COLUMNS else src).alias(name))
    return positional.select(*keep, *out)


def parse_bar_lines(lines: DataFrame, keep: tuple[str, ...] = (), sep: str = ",") -> DataFrame:
    """Typed bars from delivered lines, one per non-empty line, nothing deduplicated."""
    return apply_bar_schema(positional_text(lines, len(BAR_COLUMNS), keep, sep), keep)


def read_bar_files(spark, path: str, sep: str = ",") -> DataFrame:
    """Typed bars from a folder of delivered delimited files (comma by default).

    Lines are read as text and parsed like delivered lines, so both inputs
    give the same rows.  ``file_name`` holds each row's source file.
    """
    text = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name")
    )
    return parse_bar_lines(text, keep=("file_name",), sep=sep)


def profile_lines(bar_lines: DataFrame) -> DataFrame:
    """Per delivery: counts of all, empty, short, long, bad-number, null-ticker and header lines.

    One aggregation with a map-side step; a line can count in several kinds.
    """
    fields = line_fields("line")
    n = F.size(fields)
    non_empty = ~is_empty_line("line")
    bad_number = F.lit(False)
    for i in range(4, 9):
        bad_number = bad_number | is_bad_number(F.get(fields, i))
    ticker = F.get(fields, 1)
    checks = {
        "empty_lines": is_empty_line("line"),
        "short_lines": non_empty & (n < 9),
        "long_lines": non_empty & (n > 9),
        "bad_number_lines": non_empty & (n >= 9) & bad_number,
        "null_ticker_lines": non_empty & (ticker.isNull() | (ticker == "")),
        "header_lines": non_empty & (F.get(fields, 0) == "id"),
    }
    return bar_lines.groupBy("delivery_id", "file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("total_lines"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
    )


INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *$"


def infer_columns(
    lines: DataFrame, sample_fraction: float | None = None, sep: str = ","
) -> list[tuple[int, str, str]]:
    """Discovers the column count and a type per position, as a crawler does.

    The count is the field count most lines have (ties: the larger).  A
    position is ``bigint`` if every non-empty value is a whole number,
    ``double`` if every one is a decimal number, else ``string``.  Returns
    ``(position, column_name, data_type)`` triples; both steps are
    distributed aggregations that bring back a handful of numbers.
    """
    rows = lines.where(~is_empty_line("line")).select(line_fields("line", sep).alias("_f"))
    if sample_fraction is not None:
        rows = rows.sample(fraction=sample_fraction, seed=17)
    mode = (
        rows.groupBy(F.size("_f").alias("n"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(F.desc("lines"), F.desc("n"))
        .limit(1)
        .collect()
    )
    if not mode:
        return []
    n = int(mode[0]["n"])
    aggs = []
    for i in range(n):
        v = F.nullif(F.get(F.col("_f"), i), F.lit(""))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
            F.count_if(decimal_or_null(v).isNotNull()).alias(f"d{i}"),
        ]
    stats = rows.agg(*aggs).collect()[0]
    out = []
    for i in range(n):
        total = stats[f"n{i}"]
        if total and stats[f"i{i}"] == total:
            kind = "bigint"
        elif total and stats[f"d{i}"] == total:
            kind = "double"
        else:
            kind = "string"
        out.append((i, f"col{i}", kind))
    return out
