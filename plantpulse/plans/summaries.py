"""Per-device totals over the topic, the spool folder and the typed archive."""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions import field, float32_measure, split_fields, truncate_whole
from plantpulse.operators import metrics
from plantpulse.operators.activity import daily_totals
from plantpulse.operators.reports import list_reports
from plantpulse.operators.counters import counter_totals
from plantpulse.operators.readings import fail_on_malformed, for_totals, has_measures, malformed
from plantpulse.plans import common
from plantpulse.session import run_dir
from plantpulse.sinks.files import content_name, write_quarantine
from plantpulse.sources.tables import read_table
from plantpulse.sources.topic import topic_lines
from plantpulse.sources.watch import restrict_to_devices
from plantpulse.schema import DEFAULT_WATCH_LIST, SUMMARY_COLUMNS, TOTAL_SQL

SUMMARY_WITH_MEAN = SUMMARY_COLUMNS + ["mean_temperature"]


def _one_total(spark, folder, list_name, column):
    rows = common.listed_topic_readings(spark, folder, list_name)
    return metrics.with_lines(metrics.summarize(rows)).select("device_id", column)


def production_totals(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Items produced (sum of field 3) per listed device with counted lines."""
    return _one_total(spark, folder, list_name, "produced_total")


def anomaly_totals(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Anomalies (sum of field 4, not a row count) per listed device with counted lines."""
    return _one_total(spark, folder, list_name, "anomaly_total")


def temperature_totals(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Temperature sum (not a mean) per listed device with counted lines."""
    return _one_total(spark, folder, list_name, "temperature_total")


def log_counts(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Lines per listed device, reading field 0 only; malformed lines count too."""
    lines = topic_lines(common.messages(spark, folder)).select(F.substring_index("line", ",", 1).alias("device_id"))
    listed = restrict_to_devices(lines, common.devices(spark, folder, list_name))
    return listed.groupBy("device_id").agg(F.count(F.lit(1)).alias("log_count"))


def quarantine_listed(
    readings: DataFrame,
    order: list[str],
    quarantine_dir: str | None,
    on_malformed: str,
    job: str,
) -> str | None:
    """Set aside (or fail on) malformed lines of listed devices; returns the folder written."""
    columns = list(dict.fromkeys([*order, "device_id", "line", "reason"]))
    bad = malformed(readings).select(*columns)
    if on_malformed == "fail":
        fail_on_malformed(bad, order)
        return None
    if on_malformed != "quarantine":
        raise ValueError("on_malformed must be 'quarantine' or 'fail'")
    target = quarantine_dir or run_dir(readings.sparkSession, f"{job}/quarantine")
    return write_quarantine(bad, target, content_name(bad))


def filled_summary(readings: DataFrame, device_list: DataFrame) -> DataFrame:
    """Zero-filled totals of counted readings for every listed device."""
    return metrics.fill_devices(metrics.summarize(readings), device_list)


def device_summary(
    spark: SparkSession,
    folder: str,
    list_name: str = DEFAULT_WATCH_LIST,
    quarantine_dir: str | None = None,
    on_malformed: str = "quarantine",
) -> DataFrame:
    """Totals and mean temperature per listed device over every topic line received.

    Malformed lines of listed devices are written to a quarantine folder (or,
    with ``on_malformed='fail'``, stop the run naming the first one).
    """
    device_list = common.distinct_devices(spark, folder, list_name)
    readings = common.listed_readings(common.topic_readings(spark, folder), device_list)
    return _summary_with_quarantine(readings, device_list, ["topic", "partition", "offset"], quarantine_dir, on_malformed, "device_summary")


def _summary_with_quarantine(readings, device_list, order, quarantine_dir, on_malformed, job) -> DataFrame:
    """Quarantine malformed lines and total the rest from one parse of the input.

    The fields that totals need are kept (memory, spilling to disk) for
    the two outputs; the small summary is written to the shared folder, the
    kept lines are released, and the written summary is returned.
    """
    spark = readings.sparkSession
    kept = for_totals(readings, order).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine_listed(kept, order, quarantine_dir, on_malformed, job)
        filled = metrics.with_mean_temperature(filled_summary(kept, device_list)).select(*SUMMARY_WITH_MEAN)
        target = run_dir(spark, f"{job}/summary")
        filled.write.mode("errorifexists").parquet(target)
    finally:
        kept.unpersist()
    return spark.read.parquet(target)


def listed_filled(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Zero-filled topic totals of a list's devices, with pos (no quarantine)."""
    device_list = common.distinct_devices(spark, folder, list_name)
    readings = common.listed_readings(common.topic_readings(spark, folder), device_list)
    return filled_summary(readings, device_list)


def merge_summaries(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Earlier totals from the counter store plus the totals of the lines received now."""
    device_list = common.distinct_devices(spark, folder, list_name)
    stored = counter_totals(read_table(spark, folder, "counter_store"), device_list)
    earlier = stored.select(
        "device_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast(TOTAL_SQL).alias(c) for c in metrics.TOTALS],
        F.coalesce(truncate_whole(F.col("log_count")), F.lit(0).cast("bigint")).alias("log_count"),
    )
    now = listed_filled(spark, folder, list_name)
    merged = metrics.merge_summaries(earlier, now)
    return metrics.fill_devices(merged, device_list).select(*SUMMARY_COLUMNS)


def mean_temperature(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Mean temperature per listed device: exact, of the truncated sum, and rounded down."""
    return metrics.mean_temperature_modes(listed_filled(spark, folder, list_name))


def fill_devices(spark: SparkSession, folder: str, list_name: str = "line-b") -> DataFrame:
    """Totals for every entry of a device list, in list order, zeros for silent devices."""
    device_list = common.devices(spark, folder, list_name)
    readings = common.listed_readings(common.topic_readings(spark, folder), device_list)
    filled = filled_summary(readings, device_list)
    return metrics.with_mean_temperature(filled).select("pos", *SUMMARY_WITH_MEAN).orderBy("pos")


def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for every device id of the fleet, exactly as written in field 0."""
    return metrics.with_mean_temperature(common.fleet_totals(spark, folder))


def archive_counted(spark: SparkSession, folder: str, device_list: DataFrame) -> DataFrame:
    archive = read_table(spark, folder, "reading_archive")
    rows = restrict_to_devices(archive, device_list)
    return rows.where(F.col("produced").isNotNull() & F.col("anomalies").isNotNull() & F.col("temperature").isNotNull())


def archive_summary(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Totals per listed device over the typed readings archive."""
    device_list = common.distinct_devices(spark, folder, list_name)
    summary = metrics.summarize(archive_counted(spark, folder, device_list))
    return metrics.with_mean_temperature(metrics.fill_devices(summary, device_list)).select(*SUMMARY_WITH_MEAN)


def spool_summary(
    spark: SparkSession,
    folder: str,
    list_name: str = DEFAULT_WATCH_LIST,
    quarantine_dir: str | None = None,
    on_malformed: str = "quarantine",
) -> DataFrame:
    """Totals per listed device from the spool folder's log files, in batch."""
    device_list = common.distinct_devices(spark, folder, list_name)
    readings = common.listed_readings(common.spool_readings(spark, folder), device_list)
    return _summary_with_quarantine(readings, device_list, ["source_file", "line"], quarantine_dir, on_malformed, "spool_summary")


def combined_summary(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Totals per listed device over topic, spool files and archive together."""
    device_list = common.distinct_devices(spark, folder, list_name)
    cols = ["device_id", "produced", "anomalies", "temperature"]
    topic = common.listed_readings(common.topic_readings(spark, folder), device_list).select(*cols)
    spool = common.listed_readings(common.spool_readings(spark, folder), device_list).select(*cols)
    archive = archive_counted(spark, folder, device_list).select(*cols)
    summary = metrics.summarize(topic.unionByName(spool).unionByName(archive))
    return metrics.with_mean_temperature(metrics.fill_devices(summary, device_list)).select(*SUMMARY_WITH_MEAN)


def float32_totals(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Totals with each measure parsed as a 32-bit float and summed as doubles."""
    device_list = common.distinct_devices(spark, folder, list_name)
    rows = common.listed_topic_readings(spark, folder, list_name)
    fields = split_fields(F.col("line"))
    ok = has_measures()
    sums = rows.groupBy("device_id").agg(
        *[
            F.sum(F.when(ok, float32_measure(field(fields, i)))).alias(name)
            for name, i in (("produced_total", 3), ("anomaly_total", 4), ("temperature_total", 5))
        ],
        F.count(F.when(ok, F.lit(1))).alias("log_count"),
    )
    joined = device_list.join(sums, "device_id", "left")
    totals = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("produced_total", "anomaly_total", "temperature_total")]
    out = joined.select("device_id", *totals, F.coalesce(F.col("log_count"), F.lit(0).cast("bigint")).alias("log_count"))
    return out.withColumn(
        "mean_temperature_truncated",
        F.try_divide(truncate_whole(F.col("temperature_total")).cast("double"), F.col("log_count").cast("double")),
    )


def daily_device_totals(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Totals per listed device and reading date (a null date collects lines without one)."""
    totals = daily_totals(common.listed_topic_readings(spark, folder, list_name))
    return metrics.with_lines(totals).select(
        "device_id", "event_date", "produced_total", "anomaly_total", "temperature_total", "log_count", "mean_temperature"
    )


def watch_list_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and production share for every row of every watch list, all lists at once."""
    lists = read_table(spark, folder, "watch_lists").select("list_name", "pos", "device_id")
    readings = common.listed_readings(common.topic_readings(spark, folder), lists)
    filled = metrics.fill_devices(metrics.summarize(readings), lists)
    return list_reports(filled).select(
        "list_name", "pos", "device_id", *metrics.TOTALS, "log_count", "mean_temperature", "share"
    )


# DuckDB SQL stating what the jobs return, used to check them.
_TOTALS_SQL = common.LISTED_BASE_SQL + """
SELECT device_id, CAST(sum(<measure>) AS DECIMAL(28,4)) AS <total> FROM listed_counted GROUP BY device_id"""
PRODUCTION_TOTALS_SQL = _TOTALS_SQL.replace("<measure>", "produced").replace("<total>", "produced_total")
ANOMALY_TOTALS_SQL = _TOTALS_SQL.replace("<measure>", "anomalies").replace("<total>", "anomaly_total")
TEMPERATURE_TOTALS_SQL = _TOTALS_SQL.replace("<measure>", "temperature").replace("<total>", "temperature_total")
LOG_COUNTS_SQL = f"""WITH {common.TOPIC_LINES_SQL},
{common.DEFAULT_DEVICES_SQL}
SELECT split_part(line, ',', 1) AS device_id, count(*) AS log_count
FROM topic_lines JOIN default_devices ON split_part(line, ',', 1) = default_devices.device_id
GROUP BY 1"""
DEVICE_SUMMARY_SQL = common.LISTED_BASE_SQL + """
SELECT device_id, produced_total, anomaly_total, temperature_total, log_count,
       CAST(temperature_total AS DOUBLE) / NULLIF(log_count, 0) AS mean_temperature
FROM listed_filled"""
MEAN_TEMPERATURE_SQL = common.LISTED_BASE_SQL + """
SELECT device_id,
       CAST(temperature_total AS DOUBLE) / NULLIF(log_count, 0) AS mean_exact,
       CAST(trunc(temperature_total) AS DOUBLE) / NULLIF(log_count, 0) AS mean_truncated,
       CAST(floor(CAST(trunc(temperature_total) AS DOUBLE) / NULLIF(log_count, 0)) AS BIGINT) AS mean_integer
FROM listed_filled"""
FILL_DEVICES_SQL = f"""WITH {common.TOPIC_READINGS_SQL},
devices AS (SELECT pos, device_id FROM watch_lists WHERE list_name = 'line-b'),
totals AS (
  SELECT device_id, sum(produced) AS p, sum(anomalies) AS a, sum(temperature) AS t, count(*) AS n
  FROM topic_readings WHERE device_id IN (SELECT device_id FROM devices)
    AND produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL
  GROUP BY device_id)
SELECT pos, device_id,
       CAST(coalesce(p, 0) AS DECIMAL(28,4)) AS produced_total,
       CAST(coalesce(a, 0) AS DECIMAL(28,4)) AS anomaly_total,
       CAST(coalesce(t, 0) AS DECIMAL(28,4)) AS temperature_total,
       CAST(coalesce(n, 0) AS BIGINT) AS log_count,
       CAST(t AS DOUBLE) / NULLIF(n, 0) AS mean_temperature
FROM devices LEFT JOIN totals USING (device_id)"""
FLEET_SUMMARY_SQL = f"""WITH {common.TOPIC_READINGS_SQL},
{common.FLEET_COUNTED_SQL}
SELECT device_id,
       CAST(sum(produced) AS DECIMAL(28,4)) AS produced_total,
       CAST(sum(anomalies) AS DECIMAL(28,4)) AS anomaly_total,
       CAST(sum(temperature) AS DECIMAL(28,4)) AS temperature_total,
       count(*) AS log_count,
       CAST(sum(temperature) AS DOUBLE) / count(*) AS mean_temperature
FROM fleet_counted GROUP BY device_id"""
_FILLED_FROM_SQL = """
SELECT d.device_id,
       CAST(coalesce(p, 0) AS DECIMAL(28,4)) AS produced_total,
       CAST(coalesce(a, 0) AS DECIMAL(28,4)) AS anomaly_total,
       CAST(coalesce(t, 0) AS DECIMAL(28,4)) AS temperature_total,
       CAST(coalesce(n, 0) AS BIGINT) AS log_count,
       CAST(t AS DOUBLE) / NULLIF(n, 0) AS mean_temperature
FROM default_devices d LEFT JOIN (
  SELECT device_id, sum(produced) AS p, sum(anomalies) AS a, sum(temperature) AS t, count(*) AS n
  FROM rows GROUP BY device_id) USING (device_id)"""
ARCHIVE_SUMMARY_SQL = f"""WITH {common.DEFAULT_DEVICES_SQL},
rows AS (
  SELECT device_id, produced, anomalies, temperature FROM reading_archive
  WHERE device_id IN (SELECT device_id FROM default_devices)
    AND produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL)""" + _FILLED_FROM_SQL
SPOOL_SUMMARY_SQL = f"""WITH {common.SPOOL_READINGS_SQL},
{common.DEFAULT_DEVICES_SQL},
rows AS (
  SELECT device_id, produced, anomalies, temperature FROM spool_readings
  WHERE device_id IN (SELECT device_id FROM default_devices)
    AND produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL)""" + _FILLED_FROM_SQL
COMBINED_SUMMARY_SQL = f"""WITH {common.TOPIC_READINGS_SQL},
{common.SPOOL_READINGS_SQL},
{common.DEFAULT_DEVICES_SQL},
rows AS (
  SELECT device_id, produced, anomalies, temperature FROM (
    SELECT device_id, produced, anomalies, temperature FROM topic_readings
    UNION ALL SELECT device_id, produced, anomalies, temperature FROM spool_readings
    UNION ALL SELECT device_id, produced, anomalies, temperature FROM reading_archive)
  WHERE device_id IN (SELECT device_id FROM default_devices)
    AND produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL)""" + _FILLED_FROM_SQL
MERGE_SUMMARIES_SQL = common.LISTED_BASE_SQL + r""",
stored AS (
  SELECT key, """ + common.MEASURE_SQL.replace("DECIMAL(18,4)", "DECIMAL(28,4)").format(x="value") + """ AS v FROM counter_store)
SELECT f.device_id,
       CAST(f.produced_total + coalesce((SELECT v FROM stored WHERE key = 'DEVICE_' || f.device_id), 0) AS DECIMAL(28,4)) AS produced_total,
       CAST(f.anomaly_total + coalesce((SELECT v FROM stored WHERE key = 'DEVICE_' || f.device_id || '_INVALID'), 0) AS DECIMAL(28,4)) AS anomaly_total,
       CAST(f.temperature_total + coalesce((SELECT v FROM stored WHERE key = 'DEVICE_' || f.device_id || '_T'), 0) AS DECIMAL(28,4)) AS temperature_total,
       CAST(f.log_count + coalesce(CAST(trunc((SELECT v FROM stored WHERE key = 'DEVICE_' || f.device_id || '_C')) AS BIGINT), 0) AS BIGINT) AS log_count
FROM listed_filled f"""
DAILY_DEVICE_TOTALS_SQL = common.LISTED_BASE_SQL + """
SELECT device_id, CAST(event_time AS DATE) AS event_date,
       CAST(sum(produced) AS DECIMAL(28,4)) AS produced_total,
       CAST(sum(anomalies) AS DECIMAL(28,4)) AS anomaly_total,
       CAST(sum(temperature) AS DECIMAL(28,4)) AS temperature_total,
       count(*) AS log_count,
       CAST(sum(temperature) AS DOUBLE) / count(*) AS mean_temperature
FROM listed_counted GROUP BY device_id, CAST(event_time AS DATE)"""
WATCH_LIST_REPORTS_SQL = f"""WITH {common.TOPIC_READINGS_SQL},
totals AS (
  SELECT device_id, sum(produced) AS p, sum(anomalies) AS a, sum(temperature) AS t, count(*) AS n
  FROM topic_readings WHERE device_id IN (SELECT device_id FROM watch_lists)
    AND produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL
  GROUP BY device_id),
rows AS (
  SELECT w.list_name, w.pos, w.device_id,
         CAST(coalesce(p, 0) AS DECIMAL(28,4)) AS produced_total,
         CAST(coalesce(a, 0) AS DECIMAL(28,4)) AS anomaly_total,
         CAST(coalesce(t, 0) AS DECIMAL(28,4)) AS temperature_total,
         CAST(coalesce(n, 0) AS BIGINT) AS log_count
  FROM watch_lists w LEFT JOIN totals USING (device_id))
SELECT *, CAST(temperature_total AS DOUBLE) / NULLIF(log_count, 0) AS mean_temperature,
       CAST(produced_total AS DOUBLE) / NULLIF(CAST(sum(produced_total) OVER (PARTITION BY list_name) AS DOUBLE), 0) AS share
FROM rows"""
_FLOAT_SQL = r"CASE WHEN {m} IS NOT NULL THEN CAST(CAST(" + common.TRIM_SQL + r" AS FLOAT) AS DOUBLE) END"
FLOAT32_TOTALS_SQL = common.LISTED_BASE_SQL.replace(
    "AS temperature,\n",
    "AS temperature,\n    "
    + ",\n    ".join(
        _FLOAT_SQL.replace("{m}", common.MEASURE_SQL.replace("{x}", f"string_split(line, ',')[{i}]")).replace(
            "{x}", f"string_split(line, ',')[{i}]"
        )
        + f" AS f{i}"
        for i in (4, 5, 6)
    )
    + ",\n",
    1,
) + """,
sums AS (SELECT device_id, sum(f4) AS p, sum(f5) AS a, sum(f6) AS t, count(*) AS n FROM listed_counted GROUP BY device_id)
SELECT d.device_id, coalesce(p, 0.0) AS produced_total, coalesce(a, 0.0) AS anomaly_total, coalesce(t, 0.0) AS temperature_total,
       CAST(coalesce(n, 0) AS BIGINT) AS log_count,
       CAST(trunc(coalesce(t, 0.0)) AS DOUBLE) / NULLIF(CAST(coalesce(n, 0) AS DOUBLE), 0) AS mean_temperature_truncated
FROM default_devices d LEFT JOIN sums USING (device_id)"""
