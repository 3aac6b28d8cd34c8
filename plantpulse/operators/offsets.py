"""Read positions on the topic: ends of partitions, saved commits, start points, lag."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Messages are counted in blocks of so many offsets, or microseconds of arrival.
OFFSET_BLOCK = 1 << 16
TIME_BLOCK = 60_000_000


def next_offsets(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): smallest offset, largest offset + 1, message count."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("message_count"),
    )


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Current commit per (group_id, topic, partition): latest time, ties to the largest offset.

    A later but lower commit (a rewind) wins; exact repeats change nothing.
    """
    latest = F.max(F.struct("committed_at", "next_offset"))
    return commits.groupBy("group_id", "topic", "partition").agg(
        latest.alias("c"),
        F.count_distinct("committed_at", "next_offset").alias("commit_count"),
    ).select(
        "group_id",
        "topic",
        "partition",
        F.col("c.next_offset").alias("next_offset"),
        F.col("c.committed_at").alias("committed_at"),
        "commit_count",
    )


def _choose_start(committed, earliest, end):
    in_range = committed.isNotNull() & (committed >= earliest) & (committed <= end)
    return (
        F.when(in_range, committed).otherwise(earliest),
        F.when(in_range, F.lit("committed")).otherwise(F.lit("earliest")),
    )


def start_positions(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Where ``group_id`` starts each partition of the topic.

    Its saved position when that lies within [smallest offset, largest + 1],
    otherwise (or without a commit) the smallest offset.
    """
    ends = next_offsets(messages)
    current = committed_offsets(commits.where(F.col("group_id") == F.lit(group_id))).select(
        "topic", "partition", F.col("next_offset").alias("committed")
    )
    joined = ends.join(current, ["topic", "partition"], "left")
    start, source = _choose_start(F.col("committed"), F.col("earliest_offset"), F.col("next_offset"))
    return joined.select("topic", "partition", "committed", start.alias("start_offset"), source.alias("source"))


def up_to_points(facts: DataFrame, points: DataFrame, width: int, combine: Callable[[str], Column]) -> DataFrame:
    """What ``combine`` (F.sum or F.max) makes of each partition's values up to certain points.

    ``facts`` hold topic, partition, at and value; ``points`` hold topic,
    partition and at. Each distinct point gets ``before``, over the blocks of
    ``width`` positions before its own, and ``within``, over its own block up to
    and including the point; either is null without facts. Only blocks with a
    point are read row by row, so a partition with a large share of the messages
    is never gathered in one task, and no message is repeated per point.
    """
    keys = ["topic", "partition"]
    asked = points.select(*keys, "at").distinct().select("*", F.lit(None).cast("bigint").alias("value"), F.lit(True).alias("asked"))
    rows = facts.select(*keys, "at", "value", F.lit(False).alias("asked")).unionByName(asked)
    rows = rows.withColumn("block", F.expr(f"at div {width}"))
    blocks = rows.groupBy(*keys, "block").agg(combine("value").alias("total"), F.bool_or("asked").alias("has_point"))
    earlier = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.withColumn("before", combine("total").over(earlier)).where("has_point").drop("total", "has_point")
    so_far = Window.partitionBy(*keys, "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.join(carried, [*keys, "block"]).withColumn("within", combine("value").over(so_far))
    return inside.where("asked").select(*keys, "at", "before", "within")


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and topic partition: start, end, lag and pending messages."""
    # The report itself has a row for every group and partition.
    per_group = next_offsets(messages).crossJoin(commits.select("group_id").distinct())
    current = committed_offsets(commits).select("group_id", "topic", "partition", F.col("next_offset").alias("committed"))
    starts = per_group.join(current, ["group_id", "topic", "partition"], "left")
    start, _ = _choose_start(F.col("committed"), F.col("earliest_offset"), F.col("next_offset"))
    starts = starts.withColumn("start_offset", start).withColumn("at", F.col("start_offset") - 1)
    facts = messages.select("topic", "partition", F.col("offset").alias("at"), F.lit(1).cast("bigint").alias("value"))
    done = up_to_points(facts, starts, OFFSET_BLOCK, F.sum)
    skipped = F.coalesce("before", F.lit(0)) + F.coalesce("within", F.lit(0))
    return starts.join(done, ["topic", "partition", "at"], "left").select(
        "group_id",
        "topic",
        "partition",
        "start_offset",
        F.col("next_offset").alias("end_offset"),
        (F.col("next_offset") - F.col("start_offset")).alias("lag"),
        (F.col("message_count") - skipped).alias("pending_messages"),
    )


def consumer_lag_history(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each group was behind after each of its commits.

    One row per group, partition and commit time; of commits at the same time the
    largest stands. ``end_offset`` is where the partition ended at that time: its
    smallest offset when nothing had arrived yet, null when it has no messages.
    A lag may be negative when a commit lies beyond the end.
    """
    history = commits.groupBy("group_id", "topic", "partition", "committed_at").agg(F.max("next_offset").alias("next_offset"))
    history = history.withColumn("at", F.unix_micros("committed_at"))
    facts = messages.select("topic", "partition", F.unix_micros("timestamp").alias("at"), F.col("offset").alias("value"))
    ends = up_to_points(facts, history, TIME_BLOCK, F.max)
    first = messages.groupBy("topic", "partition").agg(F.min("offset").alias("earliest_offset"))
    end = F.coalesce(F.greatest("before", "within") + 1, F.col("earliest_offset"))
    return history.join(ends, ["topic", "partition", "at"], "left").join(first, ["topic", "partition"], "left").select(
        "group_id", "topic", "partition", "committed_at", "next_offset", end.alias("end_offset"),
        (end - F.col("next_offset")).alias("lag"),
    )


def input_fingerprint(messages: DataFrame) -> str:
    """A name for the set of messages read: their summed next offsets, then a hash of every partition's range.

    Two runs over the same messages get the same name, so a rerun after a
    crash recognises work that already completed. A topic only grows, so names
    sort by age.
    """
    part = F.xxhash64("topic", "partition", "earliest_offset", "next_offset", "message_count").cast("decimal(38,0)")
    total, mixed = next_offsets(messages).agg(F.sum("next_offset"), F.sum(part)).first()
    return f"{int(total or 0):020d}-{int(mixed or 0) % (1 << 64):016x}"
