"""Alarms for devices that fall silent, raised while they still are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from plantpulse.functions import at_utc
from plantpulse.operators.readings import has_measures, parse_readings
from plantpulse.plans import common
from plantpulse.session import RECOMMENDED_CONF, run_dir
from plantpulse.sources.topic import read_topic_mirror, topic_lines
from plantpulse.streaming.jobs import table_stream_path
from plantpulse.streaming.metrics import DEFAULT_TRIGGER

SILENCE_HOURS = 24
# A reading that is older than this on arrival was sent again and says nothing about now.
FRESH_SECONDS = 3600
# Devices share this many keys of state, so that a batch calls Python once per key, not once per device.
BUCKETS = 512
LAST_SEEN = "device_id string, at long, raised boolean"
EVENTS = "device_id string, last_seen long, cleared long"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def signs_of_life(messages: DataFrame, fresh_seconds: int = FRESH_SECONDS, lateness: str = "0 seconds") -> DataFrame:
    """Messages that show a device at work: device_id and their arrival time, seen_at, with a watermark."""
    readings = parse_readings(topic_lines(messages))
    age = F.unix_micros("timestamp") - F.unix_micros(at_utc(F.col("event_time")))
    alive = has_measures() & F.col("device_id").rlike(r"^[1-9][0-9]*\z") & (age <= fresh_seconds * 1_000_000)
    # Other messages are left out behind the watermark: a filter before it would split the line again for every field.
    seen = readings.select("device_id", F.when(alive, F.col("timestamp")).alias("seen_at"))
    return seen.withWatermark("seen_at", lateness).where("seen_at IS NOT NULL")


def stretches(seen: pd.DataFrame, limit: int) -> pd.DataFrame:
    """Join the stretches of each device (device_id, first, last) that have no gap above ``limit`` between them; sorted."""
    seen = seen.sort_values(["device_id", "first"], ignore_index=True)
    last = seen.groupby("device_id", sort=False)["last"].cummax().to_numpy()
    device, first = seen["device_id"].to_numpy(), seen["first"].to_numpy()
    parted = (device[1:] != device[:-1]) | (first[1:] - last[:-1] > limit)
    starts, ends = np.append(True, parted), np.append(parted, True)
    return pd.DataFrame({"device_id": device[starts], "first": first[starts], "last": last[ends]})


class SilenceWatch(StatefulProcessor):
    """Keeps when each device of a bucket was last seen, with a timer for when the next silence gets too long."""

    def __init__(self, hours: int) -> None:
        self.limit = hours * 3_600_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last_seen = handle.getListState("last_seen", LAST_SEEN)

    def kept(self) -> list[tuple[str, int, bool]]:
        return [tuple(row) for row in self.last_seen.get()] if self.last_seen.exists() else []

    def keep(self, devices: list[tuple[str, int, bool]]) -> None:
        self.last_seen.put(devices)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        waiting = [at for _, at, raised in devices if not raised]
        if waiting:
            self.handle.registerTimer((min(waiting) + self.limit) // 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = {device: (at, raised) for device, at, raised in self.kept()}
        times = [at for at, _ in before.values()]
        seen = pd.DataFrame({"device_id": list(before), "first": times, "last": times}).astype({"first": "int64", "last": "int64"})
        for batch in rows:
            new = pd.DataFrame({"device_id": batch["device_id"], "first": batch["at"], "last": batch["at"]})
            # Only the first and last sign of each stretch without a long gap are kept.
            seen = stretches(pd.concat([seen, new]) if len(seen) else new, self.limit)
        # What ended before a device was last seen is settled.
        seen = seen[[last >= before.get(device, (last,))[0] for device, last in zip(seen["device_id"], seen["last"], strict=True)]]
        device, first, last = (seen[name].to_numpy() for name in ("device_id", "first", "last"))
        gap = device[1:] == device[:-1]
        newest = np.append(~gap, True)
        self.keep([(name, at, before.get(name) == (at, True)) for name, at in zip(device[newest], last[newest].tolist(), strict=True)])
        yield pd.DataFrame({"device_id": device[:-1][gap], "last_seen": last[:-1][gap], "cleared": pd.array(first[1:][gap], dtype="Int64")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        devices = self.kept()
        silent = [(device, at) for device, at, raised in devices if not raised and at + self.limit < now]
        self.keep([(device, at, raised or at + self.limit < now) for device, at, raised in devices])
        yield pd.DataFrame(
            {
                "device_id": [device for device, _ in silent],
                "last_seen": pd.array([at for _, at in silent], dtype="int64"),
                "cleared": pd.array([None] * len(silent), dtype="Int64"),
            }
        )

    def close(self) -> None:
        pass


def append_events(events: DataFrame, out_dir: str, available_now: bool = False) -> StreamingQuery:
    """Start writing what a stateful stream with timers reports to ``out_dir/events``, each event once."""
    conf = events.sparkSession.conf
    writer = events.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/events")
    writer = writer.option("checkpointLocation", f"{out_dir}/checkpoint")
    provider = conf.get(STATE_PROVIDER)
    conf.set(STATE_PROVIDER, RECOMMENDED_CONF[STATE_PROVIDER])  # timers need it; a query keeps what it starts with
    try:
        return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": DEFAULT_TRIGGER})).start()
    finally:
        conf.set(STATE_PROVIDER, provider)


def start_silence_alarms(
    messages: DataFrame,
    out_dir: str,
    hours: int = SILENCE_HOURS,
    lateness: str = "0 seconds",
    buckets: int = BUCKETS,
    available_now: bool = False,
) -> StreamingQuery:
    """Watch a stream of topic messages and append alarm events to ``out_dir/events``.

    A device that sends no fresh reading for ``hours`` of arrival time raises an
    event without an end, once; when it returns, a second event has the end. The
    clock is the latest sign of life of any device, less ``lateness``: by so much may
    messages come out of order from one batch to the next. Open alarms survive a restart.
    """
    signs = signs_of_life(messages, lateness=lateness).withColumn("at", F.unix_micros("seen_at"))
    bucket = F.pmod(F.xxhash64("device_id"), F.lit(buckets)).alias("bucket")
    events = signs.select("*", bucket).groupBy("bucket").transformWithStateInPandas(SilenceWatch(hours), EVENTS, "append", "eventTime")
    return append_events(events, out_dir, available_now)


def alarms(spark: SparkSession, out_dir: str, hours: int = SILENCE_HOURS) -> DataFrame:
    """Every alarm so far: device_id, last_seen_at, raised_at and cleared_at, null while the device is silent."""
    events = spark.read.schema(EVENTS).parquet(f"{out_dir}/events")
    found = events.groupBy("device_id", "last_seen").agg(F.max("cleared").alias("cleared"))
    return found.select(
        "device_id",
        F.timestamp_micros("last_seen").alias("last_seen_at"),
        F.timestamp_micros(F.col("last_seen") + hours * 3_600_000_000).alias("raised_at"),
        F.timestamp_micros("cleared").alias("cleared_at"),
    )


def silence_alarms(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The alarms after the whole topic has been read as a stream."""
    root = out_dir or run_dir(spark, "silence_alarms")
    stream = read_topic_mirror(spark, table_stream_path(folder, "topic_messages"), streaming=True)
    start_silence_alarms(stream, root, available_now=True).awaitTermination()
    return alarms(spark, root)


# Gaps of over a day between neighbouring signs of life, and from a device's last one to the fleet's.
SILENCE_ALARMS_SQL = f"""
WITH {common.TOPIC_READINGS_SQL},
signs AS (
  SELECT device_id, "timestamp" AS seen_at FROM topic_readings
  WHERE regexp_full_match(device_id, '[1-9][0-9]*') AND produced IS NOT NULL AND anomalies IS NOT NULL AND temperature IS NOT NULL
    AND epoch_us("timestamp") - epoch_us(event_time) <= {FRESH_SECONDS * 1_000_000}),
spans AS (
  SELECT device_id, seen_at AS last_seen_at, lead(seen_at) OVER (PARTITION BY device_id ORDER BY seen_at) AS cleared_at,
    (SELECT max(seen_at) FROM signs) AS newest FROM signs)
SELECT device_id, last_seen_at, last_seen_at + INTERVAL {SILENCE_HOURS} HOURS AS raised_at, cleared_at FROM spans
WHERE coalesce(cleared_at, newest) > last_seen_at + INTERVAL {SILENCE_HOURS} HOURS"""
