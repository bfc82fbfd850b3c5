"""Loading parsed bars into columnar storage partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerflow.functions.columns import month_of
from tickerflow.sources.paths import save_replacing
from tickerflow.sources.schema import BAR_SCHEMA

INGESTED_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField("month", T.StringType(), True)])


def ingest_bars(spark: SparkSession, parsed: DataFrame, dest: str) -> DataFrame:
    """Writes bars as Parquet partitioned by ``month`` and checks every row arrived.

    An earlier load by this process is replaced; any other existing folder
    makes the load fail rather than be removed.  No shuffle: each task sorts its own rows by month and ticker and writes
    one file per month it holds, so a large ticker or month is spread over
    all tasks.  The parsed rows are counted and compared with the rows read
    back (a count from Parquet footers); any difference raises.
    """
    rows = parsed.select(*BAR_SCHEMA.fieldNames(), month_of("datetrans").alias("month"))
    writer = rows.sortWithinPartitions("month", "ticker", "datetrans").write.partitionBy("month")
    save_replacing(writer, dest, "parquet")
    written = spark.read.schema(INGESTED_SCHEMA).parquet(dest)
    expected = parsed.count()
    actual = written.count()
    if actual != expected:
        raise RuntimeError(f"ingest wrote {actual} rows but parsed {expected}")
    return written
