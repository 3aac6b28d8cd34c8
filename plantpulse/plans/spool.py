"""Jobs over the spool folder's log files and the typed archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import quality
from plantpulse.operators.readings import counted
from plantpulse.plans import common
from plantpulse.session import run_dir
from plantpulse.sinks.files import format_line, read_exported_logs, write_logs
from plantpulse.sources.tables import read_table
from plantpulse.functions import decode_utf8


def spool(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "spool_lines")


def spool_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every spool file with its line, distinct-line and blank-line counts."""
    return quality.file_inventory(spool(spark, folder))


def spool_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Spool files that repeat the full content of an earlier file."""
    return quality.duplicate_files(spool(spark, folder))


def line_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per quality class for the topic and the spool folder."""
    topic = common.messages(spark, folder).select(
        F.lit("topic").alias("source"), decode_utf8(F.col("value")).alias("line")
    )
    files = spool(spark, folder).select(F.lit("spool").alias("source"), F.col("value").alias("line"))
    return quality.line_quality_report(topic.unionByName(files))


def silent_watched_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Watch-list entries whose device sent no usable reading on the topic or in the spool folder."""
    lists = read_table(spark, folder, "watch_lists").select("list_name", "pos", "device_id")
    seen = [
        counted(common.listed_readings(readings, lists), require_device=False).select("device_id")
        for readings in (common.topic_readings(spark, folder), common.spool_readings(spark, folder))
    ]
    usable = seen[0].unionByName(seen[1]).distinct()
    return lists.join(usable, "device_id", "left_anti").select("list_name", "pos", "device_id")


def format_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Archived typed readings written back as 20-field log lines."""
    archive = read_table(spark, folder, "reading_archive")
    return archive.select(format_line(archive).alias("line"))


def log_export(spark: SparkSession, folder: str, export_dir: str | None = None) -> DataFrame:
    """Export archived readings as log files, one folder per device; returns what was written.

    Appends to ``export_dir`` (a fresh run folder by default) and reads the
    export back, so the result is exactly what a reader of the folders sees.
    """
    target = export_dir or run_dir(spark, "log_export")
    write_logs(read_table(spark, folder, "reading_archive"), target)
    return read_exported_logs(spark, target)


# DuckDB SQL stating what the jobs return, used to check them.
SPOOL_FILE_INVENTORY_SQL = r"""SELECT source_file, max(file_modified_at) AS file_modified_at, count(*) AS line_count,
       count(DISTINCT value) AS distinct_lines,
       CAST(count(*) FILTER (WHERE regexp_full_match(value, '[\x00-\x20]*')) AS BIGINT) AS blank_lines
FROM spool_lines GROUP BY source_file"""
SPOOL_DUPLICATE_FILES_SQL = """WITH files AS (
  SELECT source_file, max(file_modified_at) AS modified, count(*) AS line_count,
         list(value ORDER BY value) AS content
  FROM spool_lines GROUP BY source_file),
ranked AS (
  SELECT *, first_value(source_file) OVER (PARTITION BY content ORDER BY modified, source_file) AS original,
         row_number() OVER (PARTITION BY content ORDER BY modified, source_file) AS rn
  FROM files)
SELECT source_file, original, line_count FROM ranked WHERE rn > 1"""
_QUALITY_SQL = r"""CASE WHEN line IS NULL THEN 'null'
       WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
       WHEN field_count >= 20 AND regexp_full_match(device_id, '[0-9]+') AND produced IS NOT NULL
            AND anomalies IS NOT NULL AND temperature IS NOT NULL THEN 'well_formed'
       ELSE 'malformed' END"""
LINE_QUALITY_REPORT_SQL = (
    "WITH "
    + common.TOPIC_READINGS_SQL.replace("FROM topic_messages WHERE value IS NOT NULL", "FROM topic_messages")
    + ",\n"
    + common.SPOOL_READINGS_SQL
    + """,
classes AS (
  SELECT 'topic' AS source, """ + _QUALITY_SQL + """ AS quality FROM topic_readings
  UNION ALL
  SELECT 'spool', """ + _QUALITY_SQL + """ FROM spool_readings),
counts AS (SELECT source, quality, count(*) AS lines FROM classes GROUP BY 1, 2)
SELECT source, quality, lines, CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY source) AS share FROM counts"""
)
SILENT_WATCHED_DEVICES_SQL = f"""WITH {common.TOPIC_READINGS_SQL},
{common.SPOOL_READINGS_SQL},
usable AS (
  SELECT device_id FROM topic_readings WHERE produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL
  UNION
  SELECT device_id FROM spool_readings WHERE produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL)
SELECT list_name, pos, device_id FROM watch_lists WHERE device_id NOT IN (SELECT device_id FROM usable)"""
_PLAIN_SQL = r"regexp_replace(regexp_replace(CAST({x} AS VARCHAR), '0+$', ''), '\.$', '')"
_ONE_DECIMAL_SQL = r"regexp_replace(CAST({x} AS VARCHAR), '(\.[0-9])([0-9]*?)0+$', '\1\2')"
_LINE_SQL = "concat_ws(',', " + ", ".join(
    [f"coalesce({c}, '')" for c in ("device_id", "attr_1", "attr_2")]
    + [f"coalesce({_PLAIN_SQL.replace('{x}', c)}, '')" for c in ("produced", "anomalies")]
    + [f"coalesce({_ONE_DECIMAL_SQL.replace('{x}', c)}, '')" for c in ["temperature"] + [f"sensor_{i:02d}" for i in range(1, 14)]]
    + ["coalesce(strftime(event_time, '%Y-%m-%d %H:%M:00'), '')"]
) + ")"
FORMAT_READINGS_SQL = f"SELECT {_LINE_SQL} AS line FROM reading_archive"
LOG_EXPORT_SQL = f"SELECT device_id, {_LINE_SQL} AS line FROM reading_archive"
