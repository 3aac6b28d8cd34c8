"""Repeated runs of the metrics job, each continuing where the last one stopped.

A run leaves one numbered version in each of these folders, in this order:

* ``ranges``: the offsets that it reads of each partition, fixed before anything else
* ``updates``: the counters that it changes, with their old and new values
* ``counters``: the whole counter store after it
* ``positions``: where the next run starts

The next call finishes a run that crashed: complete versions stay, and the others
follow from the same ranges, so that no line counts twice and none is skipped.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import counters as ops
from plantpulse.operators.offsets import next_offsets, start_positions
from plantpulse.operators.readings import parse_readings
from plantpulse.plans import common
from plantpulse.plans.summaries import filled_summary
from plantpulse.schema import DEFAULT_WATCH_LIST
from plantpulse.session import run_dir
from plantpulse.sinks.files import complete_versions, read_latest, write_version
from plantpulse.sources.tables import read_table, spread
from plantpulse.sources.topic import topic_lines

GROUP = "telemetry-metrics"
PARTITION = ["topic", "partition"]
# Where the two-run reports split the topic unless told otherwise.
FIRST_RUN_ENDS = datetime(2026, 3, 26, tzinfo=UTC)


def begin_run(
    messages: DataFrame, commits: DataFrame, root: str, group_id: str = GROUP, arrived_before: datetime | None = None
) -> tuple[str, DataFrame]:
    """Fix what the next run reads: its name, and start_offset and next_offset (exclusive) per partition.

    The first run starts at the group's commits, later ones at the saved
    positions alone; a partition without one starts at its smallest offset. With
    ``arrived_before``, each partition is read up to its last message before then.
    """
    spark = messages.sparkSession
    finished = {name.split(".")[0] for name in complete_versions(spark, f"{root}/positions")}
    if finished:
        starts = read_latest(spark, f"{root}/positions").select(*PARTITION, F.col("next_offset").alias("start_offset"))
    else:
        starts = start_positions(messages, commits, group_id).select(*PARTITION, "start_offset")
    arrived = messages if arrived_before is None else messages.where(F.col("timestamp") < F.lit(arrived_before))
    ends = next_offsets(arrived).select(*PARTITION, F.col("next_offset").alias("end_offset"))
    known = next_offsets(messages).select(*PARTITION, "earliest_offset")
    start = F.coalesce("start_offset", "earliest_offset")
    ranges = known.join(starts, PARTITION, "left").join(ends, PARTITION, "left").select(
        *PARTITION, start.alias("start_offset"), F.greatest(start, "end_offset").alias("next_offset")
    )
    name = f"{len(finished) + 1:06d}"
    return name, spark.read.parquet(write_version(ranges, f"{root}/ranges", name))


def in_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages that a run reads."""
    found = messages.join(ranges, PARTITION).where("offset >= start_offset and offset < next_offset")
    return found.select(*messages.columns)


def save_positions(ranges: DataFrame, root: str, name: str) -> None:
    """End a run: the next one starts where its ranges end."""
    write_version(ranges.select(*PARTITION, "next_offset"), f"{root}/positions", name)


def count_new_lines(
    messages: DataFrame,
    commits: DataFrame,
    counters: DataFrame,
    devices: DataFrame,
    root: str,
    group_id: str = GROUP,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Add the lines that arrived since the last run in ``root`` to the live counters of ``devices``.

    The first run adds to ``counters``, later ones to what the last run wrote.
    Returns the run's updates: key, old_value, increment, new_value.
    """
    spark = messages.sparkSession
    name, ranges = begin_run(messages, commits, root, group_id, arrived_before)
    current = read_latest(spark, f"{root}/counters") if complete_versions(spark, f"{root}/counters") else counters
    readings = parse_readings(topic_lines(spread(in_ranges(messages, ranges))))
    totals = filled_summary(common.listed_readings(readings, devices), devices)
    updates = spark.read.parquet(write_version(ops.increment_counters(current, totals), f"{root}/updates", name))
    write_version(ops.updated_store(current, updates), f"{root}/counters", name)
    save_positions(ranges, root, name)
    return updates


def saved_position_runs(
    spark: SparkSession, folder: str, first_run_ends: datetime = FIRST_RUN_ENDS, out_dir: str | None = None
) -> DataFrame:
    """Where two successive runs start and stop in every partition, and how many messages each reads."""
    root = out_dir or run_dir(spark, "saved_position_runs")
    messages, commits = common.messages(spark, folder), read_table(spark, folder, "offset_commits")
    runs = []
    for run, end in ((1, first_run_ends), (2, None)):
        name, ranges = begin_run(messages, commits, root, arrived_before=end)
        read = in_ranges(messages, ranges).groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("n"))
        save_positions(ranges, root, name)
        runs.append(
            ranges.join(read, PARTITION, "left").select(
                F.lit(run).alias("run"), *PARTITION, "start_offset", "next_offset", F.coalesce("n", F.lit(0)).cast("bigint").alias("messages_read")
            )
        )
    return runs[0].unionByName(runs[1])


def live_counter_runs(
    spark: SparkSession,
    folder: str,
    list_name: str = DEFAULT_WATCH_LIST,
    first_run_ends: datetime = FIRST_RUN_ENDS,
    out_dir: str | None = None,
) -> DataFrame:
    """The counter updates of two successive runs over a growing topic."""
    root = out_dir or run_dir(spark, "live_counter_runs")
    tables = [common.messages(spark, folder), *[read_table(spark, folder, t) for t in ("offset_commits", "counter_store")]]
    devices = common.distinct_devices(spark, folder, list_name)
    first = count_new_lines(*tables, devices, root, arrived_before=first_run_ends)
    second = count_new_lines(*tables, devices, root)
    return first.select(F.lit(1).alias("run"), "*").unionByName(second.select(F.lit(2).alias("run"), "*"))
