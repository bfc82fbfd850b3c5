"""tickerflow: Spark-native analytics for per-minute stock bars.

The library is a set of lazy ``DataFrame -> DataFrame`` operators over one
nine-column bar table (``ticker`` in one minute), plus the readers, writers
and streaming loaders around it.  Everything runs as native Spark SQL
expressions, so the same code serves one ticker or a whole market.
"""

from tickerflow.sources.schema import BAR_COLUMNS, BAR_SCHEMA

__all__ = ["BAR_COLUMNS", "BAR_SCHEMA"]
