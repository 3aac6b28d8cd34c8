"""Jobs for those who run the machines: work orders, temperature levels, sensors, misspelt device ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions import device_field
from plantpulse.operators import levels, nearids, sensors, spans
from plantpulse.operators.metrics import with_mean_temperature
from plantpulse.plans import common
from plantpulse.sources.tables import read_table


def work_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """What every work order produced: its device's lines between the order's start and end."""
    orders = read_table(spark, folder, "work_orders")
    made = common.topic_readings(spark, folder).join(orders.select("device_id").distinct(), "device_id", "left_semi")
    blocks = common.materialize(spans.time_blocks(made), "work_order_totals")
    totals = with_mean_temperature(spans.span_totals(orders, blocks, "order_id"))
    return totals.select("order_id", "device_id", "log_count", "produced_total", "anomaly_total", "mean_temperature")


def temperature_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When the temperature level of a device changed for good, and by how much."""
    return levels.level_periods(levels.probe_series(read_table(spark, folder, "probe_readings")))


def stuck_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors that froze: one value over three or more successive readings of a device."""
    readings = common.topic_readings(spark, folder).where(F.col("device_id").rlike(r"^[1-9][0-9]*\z"))
    return sensors.frozen_runs(readings)


def probe_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Reported temperatures of each device and day against its second probe."""
    series = levels.probe_series(read_table(spark, folder, "probe_readings"))
    return sensors.compare_with_probe(common.topic_readings(spark, folder), series)


def near_watched_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on the topic that nearly match a watched device, with the lines that reports lose to them."""
    lines = common.topic_lines_frame(spark, folder)
    found = lines.groupBy(device_field(F.col("line")).alias("found_id")).agg(
        F.count("*").alias("lines"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )
    near = nearids.near_ids(found, read_table(spark, folder, "watch_lists"))
    return near.select("found_id", "device_id", "edits", "lines", "first_at", "last_at")


# DuckDB SQL stating what the jobs return, used to check them.

WORK_ORDER_TOTALS_SQL = f"""
WITH {common.TOPIC_READINGS_SQL},
timed AS (
  SELECT device_id, event_time, produced, anomalies, temperature FROM topic_readings
  WHERE produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL AND event_time IS NOT NULL)
SELECT order_id, o.device_id, count(event_time) AS log_count,
  CAST(coalesce(sum(produced), 0) AS DECIMAL(28,4)) AS produced_total,
  CAST(coalesce(sum(anomalies), 0) AS DECIMAL(28,4)) AS anomaly_total,
  CAST(sum(temperature) AS DOUBLE) / nullif(count(event_time), 0) AS mean_temperature
FROM work_orders o LEFT JOIN timed t
  ON t.device_id = o.device_id AND event_time >= started_at AND (finished_at IS NULL OR event_time < finished_at)
GROUP BY order_id, o.device_id"""


_SENSOR_VALUES = " UNION ALL ".join(
    f"SELECT device_id, event_time, {number} AS sensor, {common.MEASURE_SQL.format(x=f'fields[{number + 6}]')} AS value FROM split_lines"
    for number in range(1, 14)
)

STUCK_SENSORS_SQL = f"""
WITH {common.TOPIC_READINGS_SQL},
split_lines AS (
  SELECT device_id, event_time, string_split(line, ',') AS fields FROM topic_readings
  WHERE regexp_full_match(device_id, '[1-9][0-9]*') AND event_time IS NOT NULL),
sensor_values AS ({_SENSOR_VALUES}),
times AS (
  SELECT device_id, sensor, event_time, CASE WHEN min(value) = max(value) THEN min(value) END AS value
  FROM sensor_values WHERE value IS NOT NULL GROUP BY ALL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, sensor ORDER BY event_time)
    - row_number() OVER (PARTITION BY device_id, sensor, value ORDER BY event_time) AS run FROM times)
SELECT device_id, sensor, value, min(event_time) AS from_time, max(event_time) AS to_time, count(*) AS readings
FROM ordered WHERE value IS NOT NULL GROUP BY device_id, sensor, value, run HAVING count(*) >= 3"""

PROBE_COMPARISON_SQL = f"""
WITH {common.TOPIC_READINGS_SQL},
timed AS (
  SELECT device_id, event_time, temperature FROM topic_readings
  WHERE produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL AND event_time IS NOT NULL),
series AS (
  SELECT device_id, measured_at, avg(DISTINCT CAST(temperature AS DOUBLE)) AS probe
  FROM probe_readings WHERE temperature IS NOT NULL GROUP BY ALL)
SELECT t.device_id, CAST(event_time AS DATE) AS reading_date, count(*) AS readings,
  CAST(sum(temperature) AS DOUBLE) / count(*) AS mean_temperature, avg(probe) AS mean_probe
FROM timed t ASOF JOIN series s ON t.device_id = s.device_id AND t.event_time >= s.measured_at
GROUP BY t.device_id, CAST(event_time AS DATE)"""
