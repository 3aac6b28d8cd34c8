"""Sketch-based and sampled views that stay cheap at any volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions import decode_utf8
from plantpulse.operators.metrics import attach_totals
from plantpulse.operators.readings import has_measures


def distinct_devices_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct device ids per reading date (HyperLogLog++) over counted lines.

    Lines with an invalid measure or no reading time are skipped inside the
    aggregate, so nothing is parsed twice.
    """
    ok = has_measures() & F.col("event_time").isNotNull()
    dated = readings.withColumn("event_date", F.to_date("event_time"))
    daily = dated.groupBy("event_date").agg(
        F.approx_count_distinct(F.when(ok, F.col("device_id")), rsd).alias("devices"),
        F.count(F.when(ok, F.lit(1))).alias("_n"),
    )
    return daily.where(F.col("_n") > 0).select("event_date", "devices")


def temperature_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the temperature per device (rank error <= 1/accuracy), counted lines only."""
    ok = has_measures()
    q = F.percentile_approx(F.when(ok, F.col("temperature").cast("double")), [0.5, 0.9, 0.99], accuracy)
    per_device = readings.groupBy("device_id").agg(q.alias("q"), F.count(F.when(ok, F.lit(1))).alias("_n"))
    return per_device.where(F.col("_n") > 0).select(
        "device_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def device_line_counts(readings: DataFrame) -> DataFrame:
    """Counted lines per device; partial aggregation sends one row per device and task."""
    counts = readings.groupBy("device_id").agg(F.count(F.when(has_measures(), F.lit(1))).alias("estimated_lines"))
    return counts.where(F.col("estimated_lines") > 0)


def heavy_devices(counts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Devices with at least ``min_share`` of all counted lines, from per-device counts.

    The total is a one-row aggregate of the counts, broadcast to every row.
    """
    total = counts.agg(F.sum("estimated_lines").alias("n"))
    with_total = attach_totals(counts, total)
    return with_total.where(F.col("estimated_lines") >= F.lit(min_share) * F.col("n")).select(
        "device_id", "estimated_lines", (F.col("estimated_lines") / F.col("n")).alias("estimated_share")
    )


def sample_messages(messages: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of messages.

    A row is kept when a seeded 64-bit hash of its (topic, partition, offset)
    falls below ``fraction``; the choice depends on nothing but the row and
    the seed, so reruns and repartitioned inputs give the same sample.
    """
    h = F.xxhash64(F.col("topic"), F.col("partition"), F.col("offset"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return messages.where(u < F.lit(fraction)).select(
        "topic", "partition", "offset", decode_utf8(F.col("value")).alias("line")
    )
