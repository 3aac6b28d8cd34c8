"""Names, types and defaults shared by every job."""

from pyspark.sql import types as T

# Numeric type of a single measure (fields 3 to 18) and of summed totals.
MEASURE_TYPE = T.DecimalType(18, 4)
TOTAL_TYPE = T.DecimalType(28, 4)
MEASURE_SQL = "decimal(18,4)"
TOTAL_SQL = "decimal(28,4)"

# Names of the twenty positional fields of a log line, in line order.
FIELD_NAMES = (
    ["device_id", "attr_1", "attr_2", "produced", "anomalies", "temperature"]
    + [f"sensor_{i:02d}" for i in range(1, 14)]
    + ["event_time"]
)
SENSOR_COUNT = 13
FIRST_SENSOR_FIELD = 6
EVENT_TIME_FIELD = 19

# Watch list whose devices the reports show by default.
DEFAULT_WATCH_LIST = "default"

# Counter key suffix per summary metric, in the order the reports request them.
COUNTER_METRICS = [
    ("produced_total", ""),
    ("anomaly_total", "_INVALID"),
    ("temperature_total", "_T"),
    ("log_count", "_C"),
]
COUNTER_PREFIX = "DEVICE_"

SUMMARY_COLUMNS = ["device_id", "produced_total", "anomaly_total", "temperature_total", "log_count"]

# Kafka record envelope, as the Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

SPOOL_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modified_at", T.TimestampType()),
    ]
)
