"""Column names and schemas of payloads, messages, readings and Silver."""

from pyspark.sql import types as T

# The nine columns of one reading, in storage order.
READING_COLUMNS = [
    "event_id",
    "from_ts",
    "to_ts",
    "forecast_gco2_kwh",
    "actual_gco2_kwh",
    "index",
    "fetched_at",
    "source",
    "scope",
]

READING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("from_ts", T.StringType()),
        T.StructField("to_ts", T.StringType()),
        T.StructField("forecast_gco2_kwh", T.DoubleType()),
        T.StructField("actual_gco2_kwh", T.DoubleType()),
        T.StructField("index", T.StringType()),
        T.StructField("fetched_at", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("scope", T.StringType()),
    ]
)

# Silver keeps the reading plus its parsed times and the partition column.
SILVER_COLUMNS = READING_COLUMNS + ["fetched_at_ts", "window_start", "window_end", "window_date"]

SILVER_SCHEMA = T.StructType(
    READING_SCHEMA.fields
    + [T.StructField(name, T.TimestampType()) for name in ("fetched_at_ts", "window_start", "window_end")]
    + [T.StructField("window_date", T.DateType())]
)

# The columns a latest-state table exposes to its users.
STATE_COLUMNS = READING_COLUMNS + ["fetched_at_ts"]

# A broker record as a message source returns it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One raw API response per poll.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("scope", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
