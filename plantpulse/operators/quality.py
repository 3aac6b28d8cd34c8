"""Data-quality reports on raw lines, files and partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions import at_utc, is_blank
from plantpulse.operators.readings import has_measures, parse_readings
from plantpulse.operators.reports import with_share


def quality_class(readings: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``quality``: null, blank, well_formed or malformed.

    Well formed means at least 20 fields, an all-digit device id and valid
    fields 3 to 5.
    """
    line = F.col(line_col)
    well_formed = (F.col("field_count") >= 20) & F.col("device_id").rlike(r"^[0-9]+\z") & has_measures()
    quality = (
        F.when(line.isNull(), F.lit("null"))
        .when(is_blank(line), F.lit("blank"))
        .when(well_formed, F.lit("well_formed"))
        .otherwise(F.lit("malformed"))
    )
    return readings.withColumn("quality", quality)


def line_quality_report(sources: DataFrame) -> DataFrame:
    """Lines per (source, quality) and their share of the source.

    ``sources`` has columns source and line (null for a message without value).
    """
    classified = quality_class(parse_readings(sources, "line"))
    counts = classified.groupBy("source", "quality").agg(F.count(F.lit(1)).alias("lines"))
    return with_share(counts, "lines", "share", ["source"])


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts carried by two or more messages, with when and where they arrived.

    Two aggregation levels, per (line, topic, partition) and then per line,
    count the partitions without expanding rows; a text repeated very often
    (an empty line, a heartbeat) is spread over its partitions and
    pre-aggregated in every task before it moves.
    """
    per_partition = lines.groupBy("line", "topic", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_appended"),
        F.max("timestamp").alias("last_appended"),
    )
    return (
        per_partition.groupBy("line")
        .agg(
            F.sum("n").alias("copies"),
            F.min("first_appended").alias("first_appended"),
            F.max("last_appended").alias("last_appended"),
            F.count(F.lit(1)).alias("partitions"),
        )
        .where(F.col("copies") >= 2)
    )


def late_lines(readings: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Messages whose reading time (taken as UTC) is more than ``max_lag_seconds`` before arrival."""
    et = F.col("event_time")
    lag_micros = F.unix_micros(F.col("timestamp")) - F.unix_micros(at_utc(et))
    return (
        readings.where(et.isNotNull())
        .select("topic", "partition", "offset", "device_id", "event_time", F.col("timestamp").alias("appended_at"), lag_micros.alias("_lag"))
        .where(F.col("_lag") > F.lit(max_lag_seconds * 1_000_000))
        .select(
            "topic", "partition", "offset", "device_id", "event_time", "appended_at",
            F.expr("_lag div 1000000").cast("bigint").alias("lag_seconds"),
        )
    )


def file_inventory(spool: DataFrame) -> DataFrame:
    """Per spool file: modification time, lines, distinct lines and blank lines.

    Counted per (file, text) first and then per file, so distinct texts need
    no row expansion and a file's repeated lines are combined in every task.
    """
    per_text = spool.groupBy("source_file", "value").agg(
        F.max("file_modified_at").alias("file_modified_at"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_text.groupBy("source_file").agg(
        F.max("file_modified_at").alias("file_modified_at"),
        F.sum("n").alias("line_count"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.when(is_blank(F.col("value")), F.col("n")).otherwise(0)).cast("bigint").alias("blank_lines"),
    )


def duplicate_files(spool: DataFrame) -> DataFrame:
    """Files whose multiset of lines equals that of an earlier file.

    Each file gets an order-independent fingerprint: its line count and two
    sums of 64-bit line hashes, kept exact as decimals. Files with the same
    fingerprint hold the same lines; the earliest (by modification time, then
    name) is the original. Only one row per file is shuffled, never pairs,
    and the original of each content is a partial-aggregated minimum, so a
    content copied into a third of all files still spreads over many tasks.
    """
    h1 = F.xxhash64(F.col("value")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("plantpulse-content"), F.col("value")).cast("decimal(38,0)")
    files = spool.groupBy("source_file").agg(
        F.max("file_modified_at").alias("file_modified_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
    )
    content = ["line_count", "h1", "h2"]
    first = files.groupBy(*content).agg(F.min(F.struct("file_modified_at", "source_file")).alias("first"))
    copies = files.join(first, content).where(F.col("source_file") != F.col("first.source_file"))
    return copies.select("source_file", F.col("first.source_file").alias("original"), "line_count")


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, keyed messages, distinct keys, the top key and shares."""
    per_key = messages.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("key").isNotNull()
    # min over (-count, key) picks the most frequent key, ties to the smallest bytes.
    top = F.min(F.when(keyed, F.struct((-F.col("n")).alias("neg"), F.col("key").alias("key"))))
    parts = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(keyed, F.col("n")).otherwise(0)).cast("bigint").alias("keyed"),
        F.count(F.when(keyed, 1)).alias("distinct_keys"),
        top.alias("top"),
    )
    report = parts.select(
        "topic",
        "partition",
        "messages",
        "keyed",
        "distinct_keys",
        F.col("top.key").alias("top_key"),
        (-F.col("top.neg")).alias("top_key_messages"),
        F.try_divide(-F.col("top.neg"), F.col("messages")).cast("double").alias("top_key_share"),
    )
    return with_share(report, "messages", "share_of_topic", ["topic"])
