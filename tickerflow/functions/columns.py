"""Column expressions shared by the analyses (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance under which a price and its average count as equal.
# Averages of a flat price can be off by a few ulps, which the literal
# comparison would report as a signal.
DEFAULT_TOLERANCE = 1e-9

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), surrounded by optional spaces.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(text: str | Column) -> Column:
    """The double a text field spells, or null for any other text."""
    c = col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).cast("double"))


def is_bad_number(text: str | Column) -> Column:
    """True for a non-empty field that does not spell a decimal number."""
    c = col(text)
    return c.isNotNull() & (c != "") & ~c.rlike(DECIMAL_PATTERN)


def month_of(datetrans: str | Column) -> Column:
    """``yyyyMM`` from a ``yyyyMMdd`` text date (1-based slice of 6)."""
    return F.substring(col(datetrans), 1, 6)


def signal_state(price: str | Column, ma: str | Column, tolerance: float = DEFAULT_TOLERANCE) -> Column:
    """'entry' above the average, 'exit' below, null (neutral) within tolerance."""
    p, m = col(price), col(ma)
    bound = F.lit(float(tolerance)) * F.abs(p)
    return F.when(p - m > bound, F.lit("entry")).when(m - p > bound, F.lit("exit"))


def pct_change(start: str | Column, end: str | Column) -> Column:
    """((end - start) / start) * 100; null when start is 0 or either is null."""
    s, e = col(start), col(end)
    return F.try_divide(e - s, s) * F.lit(100)


def pct_of(part: str | Column, whole: str | Column) -> Column:
    """(part / whole) * 100; null when whole is 0 or either is null."""
    return F.try_divide(col(part), col(whole)) * F.lit(100)


def strip_ws(c: str | Column) -> Column:
    """Removes leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")
