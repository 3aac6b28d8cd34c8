"""Totals of devices over any span of time, from stored blocks of time.

A device's lines are summed per second, and from there per block of 17 hours, 68 hours
and so on. Any span is then put together from few blocks, so a span of weeks costs
little more than one of an hour, and spans may overlap at will without a line being
read twice. At the ends of a span, inside a block of 17 hours, the seconds are added up
in order of time, once for all spans.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions import wall_seconds
from plantpulse.operators.metrics import TOTALS, attach_totals, summarize, with_lines
from plantpulse.schema import TOTAL_SQL

# Seconds per block: each size is a multiple of the one before; the largest is about eight years.
BLOCK_SECONDS = (1, *(60 * 4**level for level in range(12)))
# Between one second and this size (17 hours), running totals take the place of blocks:
# where readings are minutes apart, such blocks would take several times their space.
DEALT_SECONDS = BLOCK_SECONDS[6]


def time_blocks(readings: DataFrame) -> DataFrame:
    """Totals of ``readings`` per device and second, the smallest block: device_id, size, block (its start divided by its size) and the totals.

    Readings without a time or with an invalid measure are in no block.
    """
    at = wall_seconds(F.col("event_time"))
    measures = [F.when(F.col("event_time").isNotNull(), F.col(name)).alias(name) for name in ("produced", "anomalies", "temperature")]
    # Dealt out by device and time, so that no task holds all lines of a busy device.
    timed = readings.select("device_id", at.alias("block"), *measures).withColumn("dealt", F.floor(F.col("block") / DEALT_SECONDS))
    seconds = with_lines(summarize(timed.repartition("device_id", "dealt"), ("device_id", "dealt", "block")))
    return seconds.select("device_id", F.lit(BLOCK_SECONDS[0]).cast("long").alias("size"), "block", *TOTALS, "log_count")


def larger_blocks(seconds: DataFrame) -> DataFrame:
    """Totals per device and block of DEALT_SECONDS and every larger size, with the columns of ``seconds``, which are those of :func:`time_blocks`."""
    size = F.explode(F.array(*[F.lit(s).cast("long") for s in BLOCK_SECONDS if s >= DEALT_SECONDS])).alias("size")
    sized = seconds.select("device_id", size, F.col("block").alias("at"), *TOTALS, "log_count")
    return sized.groupBy("device_id", "size", F.floor(F.col("at") / F.col("size")).alias("block")).agg(*_sums())


def _sums() -> list[Column]:
    """Totals of several blocks."""
    return [*[F.sum(name).cast(TOTAL_SQL).alias(name) for name in TOTALS], F.sum("log_count").alias("log_count")]


def covering_blocks(start: Column, end: Column) -> Column:
    """The fewest blocks that make up the seconds from ``start`` up to but not including ``end``, as structs (size, block)."""

    def numbers(first: Column, after: Column) -> Column:
        return F.when(first < after, F.sequence(first, after - 1)).otherwise(F.array().cast("array<bigint>"))

    def of_size(level: Column) -> Column:
        size, ratio = level["size"], level["ratio"]
        low, high = F.ceil(start / size), F.floor(end / size)
        inner_low, inner_high = F.ceil(start / (size * ratio)) * ratio, F.floor(end / (size * ratio)) * ratio
        larger = inner_low < inner_high  # else no larger block fits in
        before, after = numbers(low, F.when(larger, inner_low).otherwise(high)), numbers(F.when(larger, inner_high).otherwise(high), high)
        return F.transform(F.concat(before, after), lambda block: F.struct(size.alias("size"), block.alias("block")))

    # One small expression for all sizes: written out, they make a method too long to compile.
    ratios = [larger // size for size, larger in pairwise(BLOCK_SECONDS)]
    levels = [F.struct(F.lit(s).cast("long").alias("size"), F.lit(r).cast("long").alias("ratio")) for s, r in zip(BLOCK_SECONDS, [*ratios, None], strict=True)]
    return F.flatten(F.transform(F.array(*levels), of_size))


def totals_so_far(times: DataFrame, seconds: DataFrame) -> DataFrame:
    """Adds to ``times`` (device_id, at, ...) what its device had in the same block of DEALT_SECONDS before the second ``at``."""
    lines = seconds.select("device_id", F.col("block").alias("at"), *TOTALS, "log_count", F.lit(True).alias("is_line"))
    both = times.withColumn("is_line", F.lit(False)).unionByName(lines, allowMissingColumns=True)
    # Of one second, the times come before the lines.
    before = Window.partitionBy("device_id", F.floor(F.col("at") / DEALT_SECONDS)).orderBy("at", "is_line")
    sums = {name: F.sum(name).over(before) for name in (*TOTALS, "log_count")}
    return both.withColumns(sums).where(~F.col("is_line")).drop("is_line")


def span_totals(spans: DataFrame, blocks: DataFrame, key: str) -> DataFrame:
    """Totals of the device of every row of ``spans`` (``key``, device_id, started_at, finished_at) from its :func:`time_blocks`.

    A span has the lines from its start up to but not including its end; a null end
    sets none. Spans without lines, also those that end before they start, get zeros.
    ``key`` must be unique.

    A span's totals are those of the blocks from the start of its first block to the start
    of its last, plus what the last has before the span's end, minus what the first has
    before the span's start.
    """
    known = blocks.agg(F.min("block").alias("oldest"), F.max("block").alias("newest"))
    start = F.greatest(wall_seconds(F.col("started_at")), F.col("oldest"))
    end = F.least(wall_seconds(F.col("finished_at")), F.col("newest") + 1)  # skips nulls
    bounds = attach_totals(spans.select(key, "device_id", "started_at", "finished_at"), known)
    bounds = bounds.select(key, "device_id", start.alias("start"), end.alias("end")).where("device_id IS NOT NULL AND start < end")

    first, last = (F.floor(F.col(name) / DEALT_SECONDS) * DEALT_SECONDS for name in ("start", "end"))
    parts = bounds.select(key, "device_id", F.inline(covering_blocks(first, last)))
    whole = parts.join(larger_blocks(blocks), ["device_id", "size", "block"]).select(key, *TOTALS, "log_count")

    ends = F.array(*[F.struct(F.col(name).alias("at"), F.lit(sign).alias("sign")) for name, sign in (("start", -1), ("end", 1))])
    cut = totals_so_far(bounds.select(key, "device_id", F.inline(ends)), blocks)
    signed = [F.when(F.col("sign") > 0, F.col(name)).otherwise(-F.col(name)).alias(name) for name in (*TOTALS, "log_count")]
    found = whole.unionByName(cut.select(key, *signed)).groupBy(key).agg(*_sums())
    zeros = {name: F.coalesce(F.col(name), F.lit(0).cast(TOTAL_SQL)) for name in TOTALS}
    return spans.select(key, "device_id").join(found, key, "left").withColumns(
        {**zeros, "log_count": F.coalesce(F.col("log_count"), F.lit(0).cast("long"))}
    )
