"""Jobs over raw topic messages: decoding, parsing, positions and line checks."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import offsets, quality
from plantpulse.operators.offsets import input_fingerprint
from plantpulse.operators.approx import sample_messages
from plantpulse.operators.readings import fail_on_malformed, has_measures, malformed
from plantpulse.plans import common
from plantpulse.schema import DEFAULT_WATCH_LIST
from plantpulse.session import run_dir
from plantpulse.sinks.files import complete_versions, content_name, read_latest, write_quarantine, write_version
from plantpulse.sources.tables import read_table
from plantpulse.sources.topic import decode_messages as decode
from plantpulse.sources.topic import topic_lines

POSITION = ["topic", "partition", "offset"]
READING_COLUMNS = ["device_id", "attr_1", "attr_2", "produced", "anomalies", "temperature", "sensors", "event_time"]


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with a value as one text line, with its position."""
    return decode(common.messages(spark, folder))


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with a value as a typed reading; bad values become nulls."""
    return common.topic_readings(spark, folder).select(*POSITION, *READING_COLUMNS, "field_count")


def filter_devices(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Only lines of listed devices (exact id match), with their three measures."""
    readings = common.listed_readings(common.topic_readings(spark, folder), common.devices(spark, folder, list_name))
    return readings.select(*POSITION, "device_id", "produced", "anomalies", "temperature")


def malformed_lines(
    spark: SparkSession,
    folder: str,
    list_name: str = DEFAULT_WATCH_LIST,
    quarantine_dir: str | None = None,
    on_malformed: str = "quarantine",
) -> DataFrame:
    """Lines of listed devices with a missing or invalid field 3, 4 or 5, with the reason.

    The lines are written to ``quarantine_dir`` (a run folder by default);
    ``on_malformed='fail'`` stops the run instead, naming the first bad line.
    """
    readings = common.listed_readings(common.topic_readings(spark, folder), common.devices(spark, folder, list_name))
    bad = malformed(readings).select(*POSITION, "device_id", "line", "reason")
    if on_malformed == "fail":
        fail_on_malformed(bad, POSITION)
        return bad
    target = quarantine_dir or run_dir(spark, "malformed_lines")
    written = write_quarantine(bad, target, content_name(bad))
    return spark.read.parquet(written)


def quarantine_summary(spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCH_LIST) -> DataFrame:
    """Malformed lines of listed devices per source ('topic' or 'spool'), device and reason.

    Shows which collector and which field go wrong most, from the same rule
    that sends lines to the quarantine.
    """
    device_list = common.devices(spark, folder, list_name)
    frames = []
    for source, readings in (("topic", common.topic_readings(spark, folder)), ("spool", common.spool_readings(spark, folder))):
        bad = malformed(common.listed_readings(readings, device_list))
        frames.append(bad.select(F.lit(source).alias("source"), "device_id", "reason"))
    bad = frames[0].unionByName(frames[1])
    return bad.groupBy("source", "device_id", "reason").agg(F.count(F.lit(1)).alias("lines"))


def store_parsed_readings(
    spark: SparkSession,
    folder: str,
    table_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Store valid topic lines as a Parquet table partitioned by reading date.

    A line is stored when it has at least 6 fields, a device id and valid
    fields 3 to 5; other lines go to the quarantine folder with their
    position. Each run writes a complete new version of the table named after
    the messages read, so a rerun replaces rather than duplicates it. Returns
    the stored table as read back.
    """
    readings = common.topic_readings(spark, folder)
    storable = has_measures() & (F.col("device_id") != F.lit("")) & (F.col("field_count") >= 6)
    # Parsed and written once: a filter on the readings would parse every line again, for either table.
    parsed = readings.select(*POSITION, *READING_COLUMNS, storable.alias("storable"), F.when(~storable, F.col("line")).alias("line"))
    parsed = common.materialize(parsed, "parsed_readings")
    rows = parsed.where("storable").select(*POSITION, *READING_COLUMNS, F.to_date("event_time").alias("event_date"))
    rejected = parsed.where("NOT storable").select(*POSITION, "line")
    root = table_dir or run_dir(spark, "parsed_readings")
    version = input_fingerprint(common.messages(spark, folder))
    # Rebalancing by date keeps few files per date; adaptive execution splits
    # a date holding many lines over several tasks.
    write_version(rows.hint("rebalance", "event_date"), root, version, partition_by=["event_date"])
    write_quarantine(rejected, quarantine_dir or f"{root}/_rejected", version)
    return read_latest(spark, root)


def reading_history(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """One stored history of the distinct readings of the topic, the spool files and the archive.

    Readings are the same when all their fields are; topic_count, spool_count
    and archive_count say how often each arrived. Readings without a device id or
    with an invalid measure are left out. Each run writes a complete new version
    of the table, which readers then take instead of the old one.
    """
    archive = read_table(spark, folder, "reading_archive")
    archive = archive.withColumn("sensors", F.array(*[f"sensor_{i:02d}" for i in range(1, 14)]))
    sources = {"topic": common.topic_readings(spark, folder), "spool": common.spool_readings(spark, folder), "archive": archive}
    usable = has_measures() & (F.col("device_id") != F.lit(""))
    # Unusable rows count as null: a filter would be pushed below the parsing and parse twice.
    tagged = [rows.select(*READING_COLUMNS, F.when(usable, F.lit(name)).alias("source")) for name, rows in sources.items()]
    counts = [F.count_if(F.col("source") == name).alias(f"{name}_count") for name in sources]
    every = tagged[0].unionByName(tagged[1]).unionByName(tagged[2]).groupBy(*READING_COLUMNS).agg(*counts)
    root = table_dir or run_dir(spark, "reading_history")
    newest = (complete_versions(spark, root) or ["0"])[-1].split(".")[0]
    write_version(every.where("topic_count + spool_count + archive_count > 0"), root, f"{int(newest) + 1:012d}")
    return read_latest(spark, root)


def next_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: earliest offset, next offset to read, message count."""
    return offsets.next_offsets(common.messages(spark, folder))


def committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Each consumer group's current saved position per topic partition."""
    return offsets.committed_offsets(read_table(spark, folder, "offset_commits"))


def start_positions(spark: SparkSession, folder: str, group_id: str = "telemetry-metrics") -> DataFrame:
    """Where a consumer group starts each partition: its saved position or the earliest offset."""
    return offsets.start_positions(common.messages(spark, folder), read_table(spark, folder, "offset_commits"), group_id)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group is behind the end of every topic partition."""
    return offsets.consumer_lag(common.messages(spark, folder), read_table(spark, folder, "offset_commits"))


def consumer_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """How far each consumer group was behind after each commit, in the offset store or on the broker."""
    commits = read_table(spark, folder, "offset_commits").unionByName(read_table(spark, folder, "broker_commits"))
    return offsets.consumer_lag_history(common.messages(spark, folder), commits)


def partition_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """How messages and keys spread over the topic partitions."""
    return quality.partition_skew(common.messages(spark, folder))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts that arrived more than once (replays and resends)."""
    return quality.repeated_lines(topic_lines(common.messages(spark, folder)))


def late_line_report(spark: SparkSession, folder: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Messages whose reading time is more than an hour before their arrival."""
    return quality.late_lines(common.topic_readings(spark, folder), max_lag_seconds)


def line_sample_audit(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible random sample of topic messages for manual checks."""
    return sample_messages(common.messages(spark, folder), fraction, seed)


# DuckDB SQL stating what the jobs return, used to check them.
DECODE_MESSAGES_SQL = f"""WITH {common.TOPIC_LINES_SQL}
SELECT topic, "partition", "offset", line FROM topic_lines"""
FILTER_DEVICES_SQL = f"""WITH {common.TOPIC_READINGS_SQL},
{common.DEFAULT_DEVICES_SQL}
SELECT topic, "partition", "offset", device_id, produced, anomalies, temperature
FROM topic_readings WHERE device_id IN (SELECT device_id FROM default_devices)"""
MALFORMED_LINES_SQL = f"""WITH {common.TOPIC_READINGS_SQL},
{common.DEFAULT_DEVICES_SQL}
SELECT topic, "partition", "offset", device_id, line,
  CASE WHEN field_count <= 3 THEN 'produced missing' WHEN produced IS NULL THEN 'produced invalid'
       WHEN field_count <= 4 THEN 'anomalies missing' WHEN anomalies IS NULL THEN 'anomalies invalid'
       WHEN field_count <= 5 THEN 'temperature missing' ELSE 'temperature invalid' END AS reason
FROM topic_readings WHERE device_id IN (SELECT device_id FROM default_devices)
  AND (produced IS NULL OR anomalies IS NULL OR temperature IS NULL)"""
NEXT_OFFSETS_SQL = """SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS next_offset,
       count(*) AS message_count
FROM topic_messages GROUP BY topic, "partition\""""
COMMITTED_OFFSETS_SQL = """WITH c AS (SELECT DISTINCT * FROM offset_commits),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, next_offset DESC) AS rn,
         count(*) OVER (PARTITION BY group_id, topic, "partition") AS commit_count
  FROM c)
SELECT group_id, topic, "partition", next_offset, committed_at, commit_count FROM ranked WHERE rn = 1"""
_STARTS_SQL = """ends AS (
  SELECT topic, "partition", min("offset") AS earliest, max("offset") + 1 AS next_offset FROM topic_messages GROUP BY 1, 2),
current AS (
  SELECT group_id, topic, "partition", next_offset AS committed FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, next_offset DESC) AS rn
    FROM offset_commits) WHERE rn = 1)"""
START_POSITIONS_SQL = f"""WITH {_STARTS_SQL}
SELECT e.topic, e."partition", c.committed,
       CASE WHEN c.committed BETWEEN e.earliest AND e.next_offset THEN c.committed ELSE e.earliest END AS start_offset,
       CASE WHEN c.committed BETWEEN e.earliest AND e.next_offset THEN 'committed' ELSE 'earliest' END AS source
FROM ends e LEFT JOIN (SELECT * FROM current WHERE group_id = 'telemetry-metrics') c USING (topic, "partition")"""
CONSUMER_LAG_SQL = f"""WITH {_STARTS_SQL},
starts AS (
  SELECT g.group_id, e.topic, e."partition", e.next_offset AS end_offset,
         CASE WHEN c.committed BETWEEN e.earliest AND e.next_offset THEN c.committed ELSE e.earliest END AS start_offset
  FROM (SELECT DISTINCT group_id FROM offset_commits) g CROSS JOIN ends e
  LEFT JOIN current c ON c.group_id = g.group_id AND c.topic = e.topic AND c."partition" = e."partition")
SELECT s.group_id, s.topic, s."partition", s.start_offset, s.end_offset, s.end_offset - s.start_offset AS lag,
       (SELECT count(*) FROM topic_messages m WHERE m.topic = s.topic AND m."partition" = s."partition"
          AND m."offset" >= s.start_offset) AS pending_messages
FROM starts s"""
CONSUMER_LAG_HISTORY_SQL = """WITH history AS (
  SELECT group_id, topic, "partition", committed_at, max(next_offset) AS next_offset
  FROM (SELECT * FROM offset_commits UNION ALL BY NAME SELECT * FROM broker_commits) GROUP BY 1, 2, 3, 4),
ends AS (
  SELECT h.*, coalesce(
    (SELECT max("offset") + 1 FROM topic_messages m
     WHERE m.topic = h.topic AND m."partition" = h."partition" AND m."timestamp" <= h.committed_at),
    (SELECT min("offset") FROM topic_messages m WHERE m.topic = h.topic AND m."partition" = h."partition")) AS end_offset
  FROM history h)
SELECT group_id, topic, "partition", committed_at, next_offset, end_offset, end_offset - next_offset AS lag FROM ends"""
PARTITION_SKEW_REPORT_SQL = """WITH per_key AS (
  SELECT topic, "partition", "key", count(*) AS n FROM topic_messages GROUP BY 1, 2, 3),
top AS (
  SELECT topic, "partition", "key" AS top_key, n AS top_key_messages FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, "key" ASC) AS rn
    FROM per_key WHERE "key" IS NOT NULL) WHERE rn = 1),
parts AS (
  SELECT topic, "partition", sum(n) AS messages, coalesce(sum(n) FILTER (WHERE "key" IS NOT NULL), 0) AS keyed,
         count(*) FILTER (WHERE "key" IS NOT NULL) AS distinct_keys
  FROM per_key GROUP BY 1, 2)
SELECT p.topic, p."partition", CAST(p.messages AS BIGINT) AS messages, CAST(p.keyed AS BIGINT) AS keyed, p.distinct_keys,
       t.top_key, t.top_key_messages, CAST(t.top_key_messages AS DOUBLE) / p.messages AS top_key_share,
       CAST(p.messages AS DOUBLE) / sum(p.messages) OVER (PARTITION BY p.topic) AS share_of_topic
FROM parts p LEFT JOIN top t USING (topic, "partition")"""
REPEATED_LINE_REPORT_SQL = f"""WITH {common.TOPIC_LINES_SQL}
SELECT line, count(*) AS copies, min("timestamp") AS first_appended, max("timestamp") AS last_appended,
       count(DISTINCT (topic, "partition")) AS partitions
FROM topic_lines GROUP BY line HAVING count(*) >= 2"""
LATE_LINE_REPORT_SQL = f"""WITH {common.TOPIC_READINGS_SQL}
SELECT topic, "partition", "offset", device_id, event_time, "timestamp" AS appended_at,
       CAST(floor((epoch_us("timestamp") - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM topic_readings
WHERE event_time IS NOT NULL AND epoch_us("timestamp") - epoch_us(event_time) > CAST(3600000000 AS BIGINT)"""
METRICS_STREAM_RESUME_SQL = f"""WITH {common.TOPIC_READINGS_SQL},
{common.DEFAULT_DEVICES_SQL},
{_STARTS_SQL},
starts AS (
  SELECT e.topic, e."partition",
         CASE WHEN c.committed BETWEEN e.earliest AND e.next_offset THEN c.committed ELSE e.earliest END AS start_offset
  FROM ends e LEFT JOIN (SELECT * FROM current WHERE group_id = 'telemetry-metrics') c USING (topic, "partition")),
listed_counted AS (
  SELECT r.* FROM topic_readings r JOIN starts s ON r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.start_offset
  WHERE r.device_id IN (SELECT device_id FROM default_devices)
    AND produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL),
{common.LISTED_FILLED_SQL.replace("listed_totals AS (", "listed_totals AS (", 1)}
SELECT device_id, produced_total, anomaly_total, temperature_total, log_count,
       CAST(temperature_total AS DOUBLE) / NULLIF(log_count, 0) AS mean_temperature
FROM listed_filled"""
FLEET_STREAM_COUNTERS_SQL = f"""WITH {common.TOPIC_READINGS_SQL},
{common.FLEET_COUNTED_SQL},
totals AS (SELECT device_id, sum(produced) AS p, sum(anomalies) AS a, sum(temperature) AS t, count(*) AS n
           FROM fleet_counted GROUP BY device_id)
SELECT 'DEVICE_' || device_id AS key, CAST(p AS DECIMAL(28,4)) AS value FROM totals
UNION ALL SELECT 'DEVICE_' || device_id || '_INVALID', CAST(a AS DECIMAL(28,4)) FROM totals
UNION ALL SELECT 'DEVICE_' || device_id || '_T', CAST(t AS DECIMAL(28,4)) FROM totals
UNION ALL SELECT 'DEVICE_' || device_id || '_C', CAST(n AS DECIMAL(28,4)) FROM totals"""
_SENSORS_SQL = "[" + ", ".join(
    common.MEASURE_SQL.replace("{x}", f"string_split(line, ',')[{7 + i}]") for i in range(13)
) + "]"
PARSE_READINGS_SQL = f"""WITH {common.TOPIC_READINGS_SQL}
SELECT topic, "partition", "offset", device_id, string_split(line, ',')[2] AS attr_1, string_split(line, ',')[3] AS attr_2,
       produced, anomalies, temperature, {_SENSORS_SQL} AS sensors, event_time, CAST(field_count AS INTEGER) AS field_count
FROM topic_readings"""
STORE_PARSED_READINGS_SQL = f"""WITH {common.TOPIC_READINGS_SQL}
SELECT topic, "partition", "offset", device_id, string_split(line, ',')[2] AS attr_1, string_split(line, ',')[3] AS attr_2,
       produced, anomalies, temperature, {_SENSORS_SQL} AS sensors, event_time, CAST(event_time AS DATE) AS event_date
FROM topic_readings
WHERE field_count >= 6 AND device_id <> '' AND produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL"""
QUARANTINE_SUMMARY_SQL = f"""WITH {common.TOPIC_READINGS_SQL},
{common.SPOOL_READINGS_SQL},
{common.DEFAULT_DEVICES_SQL},
bad AS (
  SELECT 'topic' AS source, device_id, field_count, produced, anomalies, temperature FROM topic_readings
  UNION ALL
  SELECT 'spool', device_id, field_count, produced, anomalies, temperature FROM spool_readings)
SELECT source, device_id,
  CASE WHEN field_count <= 3 THEN 'produced missing' WHEN produced IS NULL THEN 'produced invalid'
       WHEN field_count <= 4 THEN 'anomalies missing' WHEN anomalies IS NULL THEN 'anomalies invalid'
       WHEN field_count <= 5 THEN 'temperature missing' ELSE 'temperature invalid' END AS reason,
  count(*) AS lines
FROM bad WHERE device_id IN (SELECT device_id FROM default_devices)
  AND (produced IS NULL OR anomalies IS NULL OR temperature IS NULL)
GROUP BY 1, 2, 3"""
READING_HISTORY_SQL = f"""WITH {common.TOPIC_READINGS_SQL},
{common.SPOOL_READINGS_SQL},
every AS (
  SELECT 'topic' AS source, device_id, string_split(line, ',')[2] AS attr_1, string_split(line, ',')[3] AS attr_2,
         produced, anomalies, temperature, {_SENSORS_SQL} AS sensors, event_time FROM topic_readings
  UNION ALL
  SELECT 'spool', device_id, string_split(line, ',')[2], string_split(line, ',')[3],
         produced, anomalies, temperature, {_SENSORS_SQL}, event_time FROM spool_readings
  UNION ALL
  SELECT 'archive', device_id, attr_1, attr_2, produced, anomalies, temperature,
         [{", ".join(f"sensor_{i:02d}" for i in range(1, 14))}], event_time FROM reading_archive)
SELECT device_id, attr_1, attr_2, produced, anomalies, temperature, sensors, event_time,
       count(*) FILTER (WHERE source = 'topic') AS topic_count, count(*) FILTER (WHERE source = 'spool') AS spool_count,
       count(*) FILTER (WHERE source = 'archive') AS archive_count
FROM every WHERE device_id <> '' AND produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8"""
