"""Per-device totals: items produced, anomalies, temperature sum, line count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions import truncate_whole
from plantpulse.operators.readings import has_measures
from plantpulse.schema import TOTAL_SQL

TOTALS = ["produced_total", "anomaly_total", "temperature_total"]


def summarize(readings: DataFrame, keys: list[str] | tuple[str, ...] = ("device_id",)) -> DataFrame:
    """Sum fields 3, 4, 5 and count lines per key, over lines whose three measures are valid.

    Lines with a missing or invalid measure are skipped inside the aggregate
    rather than by a filter: a filter would be pushed below the parsing
    projection and parse every measure twice. A key whose lines are all
    invalid gets null sums and a count of 0 (see :func:`with_lines`).

    A partial aggregate runs before the shuffle, so a device that sends a
    large share of all lines still moves one row per task.
    """
    valid = has_measures()
    return readings.groupBy(*keys).agg(
        F.sum(F.when(valid, F.col("produced"))).cast(TOTAL_SQL).alias("produced_total"),
        F.sum(F.when(valid, F.col("anomalies"))).cast(TOTAL_SQL).alias("anomaly_total"),
        F.sum(F.when(valid, F.col("temperature"))).cast(TOTAL_SQL).alias("temperature_total"),
        F.count(F.when(valid, F.lit(1))).alias("log_count"),
    )


def attach_totals(frame: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (no grouping keys) to every row.

    The one-row side is broadcast and joined on a constant key, so each task
    probes a single-row table and no rows move; when both sides come from the
    same aggregate, its shuffle is computed once and reused.
    """
    one = F.lit(1).alias("_one")
    return frame.select("*", one).join(F.broadcast(totals.select("*", one)), "_one").drop("_one")


def with_lines(summary: DataFrame) -> DataFrame:
    """Keep keys with at least one counted line."""
    return summary.where(F.col("log_count") > 0)


def with_mean_temperature(summary: DataFrame, name: str = "mean_temperature") -> DataFrame:
    """Add temperature_total / log_count as a double, null when there are no lines."""
    return summary.withColumn(name, F.try_divide(F.col("temperature_total"), F.col("log_count")).cast("double"))


def fill_devices(summary: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per device of ``devices`` (pos, device_id); zeros for silent devices."""
    joined = devices.join(summary, "device_id", "left")
    return joined.select(
        *[c for c in devices.columns],
        *[F.coalesce(F.col(c), F.lit(0).cast(TOTAL_SQL)).alias(c) for c in TOTALS],
        F.coalesce(F.col("log_count"), F.lit(0).cast("bigint")).alias("log_count"),
    )


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Add summaries per device; sums and counts merge, means never do."""
    frames = [s.select("device_id", *TOTALS, "log_count") for s in summaries]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union.groupBy("device_id").agg(
        *[F.sum(c).cast(TOTAL_SQL).alias(c) for c in TOTALS],
        F.sum("log_count").cast("bigint").alias("log_count"),
    )


def mean_temperature_modes(summary: DataFrame) -> DataFrame:
    """Mean temperature three ways: exact, of the truncated sum, and that rounded down."""
    n = F.col("log_count")
    truncated = F.try_divide(truncate_whole(F.col("temperature_total")), n).cast("double")
    return summary.select(
        "device_id",
        F.try_divide(F.col("temperature_total"), n).cast("double").alias("mean_exact"),
        truncated.alias("mean_truncated"),
        F.floor(truncated).cast("bigint").alias("mean_integer"),
    )
