"""Time and distribution views over counted readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.operators.metrics import summarize, with_mean_temperature
from plantpulse.operators.readings import has_measures
from plantpulse.schema import TOTAL_SQL


def daily_totals(readings: DataFrame) -> DataFrame:
    """Totals per device and reading date (null date for lines without one)."""
    dated = readings.withColumn("event_date", F.to_date(F.col("event_time")))
    return with_mean_temperature(summarize(dated, ["device_id", "event_date"]))


def event_hour(event_time: F.Column) -> F.Column:
    """The reading time truncated to the hour, still without a zone.

    Subtracts the minutes and seconds as a day-time interval: plain
    arithmetic, independent of the session time zone.
    """
    return event_time - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(event_time), F.second(event_time))


def utc_hour_end(timestamp: F.Column) -> F.Column:
    """The end of the whole UTC hour that holds an instant."""
    return F.timestamp_seconds((F.floor(F.unix_seconds(timestamp) / 3600) + 1) * 3600)


def hourly_activity(readings: DataFrame) -> DataFrame:
    """Per reading hour: lines, distinct devices, production, anomalies, mean temperature.

    Two aggregation levels: totals per hour and device, then per hour, where
    each device with a counted line adds one to ``devices``. No row is
    expanded for the distinct count, and partial aggregation keeps a busy
    device to one row per hour and task. Lines with an invalid measure or no
    reading time are skipped inside the aggregates: a filter on the hour key
    would be pushed below both aggregates and parse every line twice.
    """
    ok = has_measures() & F.col("event_time").isNotNull()
    timed = readings.withColumn("event_hour", event_hour(F.col("event_time")))
    per_device = timed.groupBy("event_hour", "device_id").agg(
        F.count(F.when(ok, F.lit(1))).alias("n"),
        *[F.sum(F.when(ok, F.col(c))).alias(c) for c in ("produced", "anomalies", "temperature")],
    )
    hourly = per_device.where(F.col("n") > 0).groupBy("event_hour").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("produced").cast(TOTAL_SQL).alias("produced_total"),
        F.sum("anomalies").cast(TOTAL_SQL).alias("anomaly_total"),
        F.sum("temperature").alias("_t"),
    )
    return hourly.select(
        "event_hour", "lines", "devices", "produced_total", "anomaly_total",
        F.try_divide(F.col("_t"), F.col("lines")).cast("double").alias("mean_temperature"),
    )


def sensor_profile(readings: DataFrame) -> DataFrame:
    """Per device and sensor (1 to 13) over counted lines: valid readings, exact mean, lowest and highest."""
    sensors = F.when(has_measures(), F.col("sensors"))
    values = readings.select("device_id", F.posexplode(sensors).alias("i", "value")).where(F.col("value").isNotNull())
    return values.groupBy("device_id", (F.col("i") + 1).cast("int").alias("sensor")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.try_divide(F.sum("value"), F.count(F.lit(1))).cast("double").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def temperature_range(readings: DataFrame) -> DataFrame:
    """Lowest, highest and mean temperature per device over counted lines."""
    ok = has_measures()
    t = F.when(ok, F.col("temperature"))
    n = F.count(F.when(ok, F.lit(1)))
    per_device = readings.groupBy("device_id").agg(
        n.alias("log_count"),
        F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        F.try_divide(F.sum(t), n).cast("double").alias("mean_temperature"),
    )
    return per_device.where(F.col("log_count") > 0)


def temperature_outliers(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Counted readings more than ``threshold`` population standard deviations from their device mean.

    ``readings`` may hold invalid lines; they are skipped inside the
    statistics and by the final condition. Per-device statistics are one
    small aggregate (one row per listed device, a list of bounded size)
    broadcast to the readings, so a device with a large share of the lines
    never lands in one task. Validity and distance form a single condition
    over both join sides, which stays above the join instead of being pushed
    below the parsing projection.
    """
    ok = has_measures()
    t_ok = F.when(ok, F.col("temperature"))
    stats = readings.groupBy("device_id").agg(
        F.try_divide(F.sum(t_ok), F.count(t_ok)).cast("double").alias("mu"),
        F.stddev_pop(t_ok.cast("double")).alias("sigma"),
    )
    t = F.col("temperature").cast("double")
    far = F.col("_ok") & (F.col("sigma") > 0) & (F.abs(t - F.col("mu")) > F.lit(threshold) * F.col("sigma"))
    return (
        readings.select("topic", "partition", "offset", "device_id", "temperature", ok.alias("_ok"))
        .join(F.broadcast(stats), "device_id")
        .where(F.coalesce(far, F.lit(False)))
        .select("topic", "partition", "offset", "device_id", "temperature", ((t - F.col("mu")) / F.col("sigma")).alias("z_score"))
    )


def first_last_seen(readings: DataFrame) -> DataFrame:
    """First and last reading and arrival time per device over counted lines."""
    ok = has_measures()
    et, ts = F.when(ok, F.col("event_time")), F.when(ok, F.col("timestamp"))
    per_device = readings.groupBy("device_id").agg(
        F.count(F.when(ok, F.lit(1))).alias("log_count"),
        F.min(et).alias("first_event"),
        F.max(et).alias("last_event"),
        F.min(ts).alias("first_appended"),
        F.max(ts).alias("last_appended"),
    )
    return per_device.where(F.col("log_count") > 0)


def totals_by_arrival_hour(readings: DataFrame, messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Running totals of the listed devices after each hour of arrivals.

    ``readings`` are the listed devices' lines, valid or not; invalid lines
    are skipped inside the sums. ``devices`` has one row per device. Every hour
    with messages has a row for every device. Each device's running sums are one
    ordered window holding as many rows as there are hours.
    """
    hour_end = utc_hour_end(F.col("timestamp")).alias("batch_end")
    measures = ["produced", "anomalies", "temperature"]
    ok = has_measures()
    per_hour = readings.groupBy(hour_end, "device_id").agg(
        *[F.sum(F.when(ok, F.col(c))).alias(c) for c in measures], F.count(F.when(ok, F.lit(1))).alias("n")
    )
    # The report itself has a row for every hour and device.
    grid = messages.select(hour_end).distinct().crossJoin(devices.select("device_id"))
    rows = grid.join(per_hour, ["batch_end", "device_id"], "left")
    w = Window.partitionBy("device_id").orderBy("batch_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {name: F.coalesce(F.sum(name).over(w), F.lit(0)) for name in [*measures, "n"]}
    out = rows.select(
        "batch_end",
        "device_id",
        running["produced"].cast(TOTAL_SQL).alias("produced_total"),
        running["anomalies"].cast(TOTAL_SQL).alias("anomaly_total"),
        running["temperature"].cast(TOTAL_SQL).alias("temperature_total"),
        running["n"].cast("bigint").alias("log_count"),
    )
    return with_mean_temperature(out)


def silences(times: DataFrame, longer_than: int = 86_400) -> DataFrame:
    """Periods of more than ``longer_than`` seconds in which a device reported nothing.

    ``times`` has one row per device_id and event_time. A device whose last
    reading is that much older than the newest of the fleet is still silent:
    silent_until is null and its silence counts up to that newest reading.
    """
    newest = F.broadcast(times.agg(F.max("event_time").alias("newest")))
    following = F.lead("event_time").over(Window.partitionBy("device_id").orderBy("event_time"))
    spans = times.select("device_id", F.col("event_time").alias("silent_from"), following.alias("silent_until"))
    length = F.coalesce("silent_until", "newest") - F.col("silent_from")
    units = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    seconds = sum((F.extract(F.lit(unit), length) * n for unit, n in units.items()), F.lit(0)).cast("bigint")
    spans = spans.crossJoin(newest).withColumn("silent_seconds", seconds)
    return spans.where(F.col("silent_seconds") > longer_than).drop("newest")


def anomaly_drivers(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Spearman's rank correlation of each measure with the anomaly count, per device.

    ``readings`` are the listed devices' lines, valid or not. Equal pairs of
    values are counted first, so ranks are taken over distinct pairs instead of
    over all lines of a busy device. Tied values share their mean rank. The
    correlation is null with fewer than two readings or a constant side.
    """
    names = ["produced", "temperature", *[f"sensor_{i:02d}" for i in range(1, 14)]]
    values = [F.col("produced"), F.col("temperature"), *[F.col("sensors")[i] for i in range(13)]]
    measures = F.array(*[F.struct(F.lit(n).alias("measure"), v.alias("x")) for n, v in zip(names, values)])
    lines = readings.select("device_id", F.col("anomalies").alias("y"), has_measures().alias("ok"), F.explode(measures).alias("m"))
    pairs = lines.groupBy("device_id", "m.measure", "m.x", "y").agg(F.count_if("ok").alias("n")).where("n > 0 and x is not null")
    group = Window.partitionBy("device_id", "measure")

    def rank(side: str) -> Column:
        upto = F.sum("n").over(group.orderBy(side).rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return upto - (F.sum("n").over(Window.partitionBy("device_id", "measure", side)) - 1) / 2

    # Ranks from 1 to N have the mean (N + 1) / 2.
    middle = (F.sum("n").over(group) + 1) / 2
    ranked = pairs.select("device_id", "measure", "n", (rank("x") - middle).alias("rx"), (rank("y") - middle).alias("ry"))
    spread = F.sqrt(F.sum(F.col("n") * F.col("rx") * F.col("rx"))) * F.sqrt(F.sum(F.col("n") * F.col("ry") * F.col("ry")))
    found = ranked.groupBy("device_id", "measure").agg(
        F.sum("n").alias("readings"),
        F.try_divide(F.sum(F.col("n") * F.col("rx") * F.col("ry")), spread).alias("rank_correlation"),
    )
    wanted = devices.select("device_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("measure"))
    return wanted.join(found, ["device_id", "measure"], "left").select(
        "device_id", "measure", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"), "rank_correlation"
    )
