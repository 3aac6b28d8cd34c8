"""Inputs shared by the jobs: parsed topic lines, device lists, counted readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.metrics import summarize, with_lines
from plantpulse.operators.readings import counted, parse_readings
from plantpulse.session import run_dir
from plantpulse.sources.tables import read_table, spread
from plantpulse.sources.topic import topic_lines
from plantpulse.sources.watch import restrict_to_devices, watch_list


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def topic_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with a value, decoded and parsed."""
    return parse_readings(topic_lines(spread(messages(spark, folder))))


def spool_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every spool line, parsed as is (a byte-order mark stays in field 0)."""
    spool = spread(read_table(spark, folder, "spool_lines"))
    return parse_readings(spool.select("source_file", "file_modified_at", F.col("value").alias("line")))


def devices(spark: SparkSession, folder: str, list_name: str) -> DataFrame:
    """Devices of one watch list: pos, device_id."""
    return watch_list(read_table(spark, folder, "watch_lists"), list_name)


def distinct_devices(spark: SparkSession, folder: str, list_name: str) -> DataFrame:
    """Devices of one list, one row per id, at its first position."""
    return devices(spark, folder, list_name).groupBy("device_id").agg(F.min("pos").alias("pos"))


def listed_readings(readings: DataFrame, device_list: DataFrame) -> DataFrame:
    """Readings whose field 0 equals a listed id exactly."""
    return restrict_to_devices(readings, device_list)


def listed_counted(spark: SparkSession, folder: str, list_name: str) -> DataFrame:
    """Counted topic readings of one list's devices, one row each.

    For row-level use. Aggregations take :func:`listed_topic_readings` and
    skip invalid lines inside the aggregate, which parses each line once.
    """
    return counted(listed_readings(topic_readings(spark, folder), devices(spark, folder, list_name)), require_device=False)


def materialize(frame: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Later steps that need the result more than once (a per-device table and
    its fleet totals, a model's training rows) then read it instead of
    recomputing it from the raw input, and the lineage is cut there, so a lost
    executor does not send the job back to the raw scan.
    """
    path = run_dir(frame.sparkSession, f"{job}/stage")
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.parquet(path)


def fleet_counted(spark: SparkSession, folder: str) -> DataFrame:
    """Counted topic readings of every device, one row each (see :func:`listed_counted`)."""
    return counted(topic_readings(spark, folder))


def listed_topic_readings(spark: SparkSession, folder: str, list_name: str) -> DataFrame:
    """Topic readings of one list's devices, valid or not."""
    return listed_readings(topic_readings(spark, folder), devices(spark, folder, list_name))


def fleet_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Topic readings with a non-empty device id, valid or not."""
    return topic_readings(spark, folder).where(F.col("device_id") != F.lit(""))


def fleet_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of every device with at least one counted line."""
    return with_lines(summarize(fleet_readings(spark, folder)))


# DuckDB SQL building blocks for checking the jobs against an independent
# engine. Tables are registered as views under their own names.

# Code points up to U+0020 trimmed from both ends of a field.
TRIM_SQL = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
# A finite decimal in plain or exponent notation that fits DECIMAL(18,4); else NULL.
MEASURE_SQL = (
    r"CASE WHEN regexp_full_match(" + TRIM_SQL + r", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
    r"THEN TRY_CAST(" + TRIM_SQL + r" AS DECIMAL(18,4)) END"
)
# Field 19 as a timestamp when it reads exactly yyyy-MM-dd HH:mm:ss as a real time; else NULL.
EVENT_TIME_SQL = (
    r"CASE WHEN regexp_full_match(" + TRIM_SQL + r", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    r"THEN try_strptime(" + TRIM_SQL + r", '%Y-%m-%d %H:%M:%S') END"
)
# Message values as text; a value with invalid UTF-8 falls back to its escaped
# rendering with each non-ASCII byte shown as U+FFFD.
TOPIC_LINES_SQL = r"""topic_lines AS (
  SELECT topic, "partition", "offset", "timestamp", "key",
         coalesce(try(decode(value)), regexp_replace(CAST(value AS VARCHAR), '\\x[89A-F][0-9A-F]', chr(65533), 'g')) AS line
  FROM topic_messages WHERE value IS NOT NULL)"""


def _readings_sql(name: str, source: str, keep: str) -> str:
    fields = "string_split(line, ',')"
    return f"""{name} AS (
  SELECT {keep}, line, {fields}[1] AS device_id, len({fields}) AS field_count,
    {MEASURE_SQL.format(x=fields + '[4]')} AS produced,
    {MEASURE_SQL.format(x=fields + '[5]')} AS anomalies,
    {MEASURE_SQL.format(x=fields + '[6]')} AS temperature,
    {EVENT_TIME_SQL.format(x=fields + '[20]')} AS event_time
  FROM {source})"""


# Parsed topic readings (topic_lines must precede it in the WITH list).
TOPIC_READINGS_SQL = TOPIC_LINES_SQL + ",\n" + _readings_sql(
    "topic_readings", "topic_lines", 'topic, "partition", "offset", "timestamp"'
)
# Parsed spool lines.
SPOOL_READINGS_SQL = _readings_sql(
    "spool_readings", "(SELECT source_file, file_modified_at, value AS line FROM spool_lines)", "source_file, file_modified_at"
)
# Devices of the 'default' watch list, one row per id.
DEFAULT_DEVICES_SQL = """default_devices AS (
  SELECT device_id, min(pos) AS pos FROM watch_lists WHERE list_name = 'default' GROUP BY device_id)"""
# Counted topic lines of listed devices.
LISTED_COUNTED_SQL = """listed_counted AS (
  SELECT r.* FROM topic_readings r JOIN default_devices USING (device_id)
  WHERE produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL)"""
# Counted topic lines of every device.
FLEET_COUNTED_SQL = """fleet_counted AS (
  SELECT * FROM topic_readings
  WHERE device_id <> '' AND produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL)"""
# Zero-filled totals of the listed devices, with pos.
LISTED_FILLED_SQL = """listed_totals AS (
  SELECT device_id, sum(produced) AS p, sum(anomalies) AS a, sum(temperature) AS t, count(*) AS n
  FROM listed_counted GROUP BY device_id),
listed_filled AS (
  SELECT d.pos, d.device_id,
         CAST(coalesce(p, 0) AS DECIMAL(28,4)) AS produced_total,
         CAST(coalesce(a, 0) AS DECIMAL(28,4)) AS anomaly_total,
         CAST(coalesce(t, 0) AS DECIMAL(28,4)) AS temperature_total,
         CAST(coalesce(n, 0) AS BIGINT) AS log_count
  FROM default_devices d LEFT JOIN listed_totals USING (device_id))"""
# The usual WITH list: readings, default devices, counted lines, zero-filled totals.
LISTED_BASE_SQL = f"WITH {TOPIC_READINGS_SQL},\n{DEFAULT_DEVICES_SQL},\n{LISTED_COUNTED_SQL},\n{LISTED_FILLED_SQL}"


def topic_lines_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with a value as text lines with their positions."""
    return topic_lines(messages(spark, folder))
