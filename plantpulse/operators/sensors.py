"""Checks on the sensors themselves: values that froze, and temperatures that drift from a second probe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.operators.metrics import summarize, with_lines
from plantpulse.schema import SENSOR_COUNT

MIN_TIMES = 3


def frozen_runs(readings: DataFrame, min_times: int = MIN_TIMES) -> DataFrame:
    """Runs of at least ``min_times`` successive reading times at which a sensor of a device has one and the same value.

    A time with different values is in no run and ends the one before; times without
    a valid value are passed over. A run has two times or more. Returns device_id, sensor (from 1),
    value, from_time, to_time and readings, the number of times. All sensors of a time stay
    in one row; only values that repeat the one before get rows of their own.
    """
    numbers = range(1, SENSOR_COUNT + 1)
    # Readings without a time count as null: a filter would be pushed below the parsing and parse the time twice.
    timed = readings.select("device_id", "event_time", F.when(F.col("event_time").isNotNull(), F.col("sensors")).alias("sensors"))
    extremes = [f(F.get("sensors", F.lit(n - 1))).alias(f"{name}_{n}") for n in numbers for name, f in (("low", F.min), ("high", F.max))]
    times = timed.groupBy("device_id", "event_time").agg(*extremes)
    earlier = Window.partitionBy("device_id").orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1)
    agreed = {n: F.when(F.col(f"low_{n}") == F.col(f"high_{n}"), F.col(f"low_{n}")) for n in numbers}
    known = {n: F.when(F.col(f"low_{n}").isNotNull(), F.struct("event_time", agreed[n].alias("value"))) for n in numbers}
    paired = times.select("*", *[F.last(known[n], ignorenulls=True).over(earlier).alias(f"before_{n}") for n in numbers])
    repeated = [
        F.when(
            agreed[n] == F.col(f"before_{n}.value"),
            F.struct(F.lit(n).alias("sensor"), agreed[n].alias("value"), F.col(f"before_{n}.event_time").alias("before")),
        )
        for n in numbers
    ]
    found = paired.select("device_id", "event_time", F.inline(F.array_compact(F.array(*repeated))))
    # A run goes on while each value repeats that of the repeat before it.
    in_order = Window.partitionBy("device_id", "sensor").orderBy("event_time")
    found = found.withColumn("starts", F.when(F.lag("event_time").over(in_order) == F.col("before"), 0).otherwise(1))
    found = found.withColumn("run", F.sum("starts").over(in_order))
    runs = found.groupBy("device_id", "sensor", "run").agg(
        F.first("value").alias("value"),
        F.min("before").alias("from_time"),
        F.max("event_time").alias("to_time"),
        (F.count("*") + 1).alias("readings"),
    )
    return runs.where(F.col("readings") >= min_times).drop("run")


def compare_with_probe(readings: DataFrame, series: DataFrame) -> DataFrame:
    """Daily means of the ``readings`` of each device that count and of what its probe showed at the time.

    ``series`` has one temperature per device_id and measured_at. Each reading is compared
    with the latest one at or before it; readings without one are left out. Returns
    device_id, reading_date, readings, mean_temperature and mean_probe. Readings of one
    time are added up first, so a busy device has one row per time to sort.
    """
    # Readings without a time count as invalid: a filter would be pushed below the parsing and parse every field twice.
    timed = readings.withColumn("temperature", F.when(F.col("event_time").isNotNull(), F.col("temperature")))
    lines = with_lines(summarize(timed, ("device_id", "event_time"))).select(
        "device_id", F.col("event_time").alias("at"), F.col("temperature_total").alias("total"), F.col("log_count").alias("lines")
    )
    probes = series.select("device_id", F.col("measured_at").alias("at"), F.col("temperature").alias("probe"))
    # The probe's row of a time comes before the readings of that time.
    so_far = Window.partitionBy("device_id").orderBy("at", F.col("lines").isNotNull())
    known = lines.unionByName(probes, allowMissingColumns=True).withColumn("probe", F.last("probe", True).over(so_far))
    days = known.where("lines IS NOT NULL AND probe IS NOT NULL").groupBy("device_id", F.col("at").cast("date").alias("reading_date"))
    count = F.sum("lines")
    return days.agg(
        count.alias("readings"),
        (F.sum("total") / count).cast("double").alias("mean_temperature"),
        (F.sum(F.col("probe") * F.col("lines")) / count).alias("mean_probe"),
    )
