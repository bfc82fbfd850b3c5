"""Schemas of the bar table and of the raw delivered lines."""

from pyspark.sql import types as T

# The nine bar columns in feed order: four text columns, five doubles.
BAR_COLUMNS = (
    "transid",
    "ticker",
    "datetrans",
    "timetrans",
    "openprice",
    "highprice",
    "lowprice",
    "closeprice",
    "volume",
)
TEXT_COLUMNS = BAR_COLUMNS[:4]
NUMBER_COLUMNS = BAR_COLUMNS[4:]

BAR_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in TEXT_COLUMNS]
    + [T.StructField(name, T.DoubleType(), True) for name in NUMBER_COLUMNS]
)

# One row per line of one delivered file.
BAR_LINES_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, e.g. for a reader's ``schema()`` call."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
