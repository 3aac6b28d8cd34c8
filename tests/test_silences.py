"""Silence alarms: equal to the gaps in the whole topic, raised in time and only once, across restarts."""

from datetime import datetime, timedelta, timezone

import pytest

from plantpulse.schema import ENVELOPE_SCHEMA
from plantpulse.sources.topic import read_topic_mirror
from plantpulse.streaming import silences
from tests import compare

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def message(device, hours, late=0):
    at = START + timedelta(hours=hours)
    line = f"{device},1,h,1,0,30.0,{'0,' * 13}{at - timedelta(seconds=late):%Y-%m-%d %H:%M:%S}"
    return None, bytearray(line, "utf-8"), "t", 0, int(hours * 100), at, 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_alarms_equal_the_gaps_of_the_topic(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    expected = compare.duckdb_rows(compare.duckdb_tables(folder), silences.SILENCE_ALARMS_SQL)
    assert len(expected[1]) > 3
    assert compare.diff(compare.spark_rows(silences.silence_alarms(spark, folder)), expected) == ""


def test_open_alarms_survive_a_restart_and_are_cleared_once(spark, scratch):
    def deliver(*rows):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = read_topic_mirror(spark, f"{scratch}/topic", streaming=True)
        silences.start_silence_alarms(stream, scratch, available_now=True).awaitTermination()
        hours = lambda at: at and (at.replace(tzinfo=timezone.utc) - START).total_seconds() / 3600
        return sorted((r.device_id, hours(r.last_seen_at), hours(r.cleared_at)) for r in silences.alarms(spark, scratch).collect())

    assert deliver(message("10", 0), message("11", 0), message("11", 23)) == []
    assert deliver(message("11", 30), message("10", 29, late=3601)) == [("10", 0, None)]  # sent again, so no sign of life
    assert deliver(message("11", 31)) == [("10", 0, None)]
    assert deliver(message("10", 40), message("11", 40)) == [("10", 0, 40)]
    assert deliver(message("11", 64.5)) == [("10", 0, 40), ("10", 40, None), ("11", 40, 64.5)]
    assert spark.read.parquet(f"{scratch}/events").count() == 4  # raised and cleared, raised, and a gap seen at its end


def test_lines_are_split_once(spark, scratch):
    spark.createDataFrame([message("10", 0)], ENVELOPE_SCHEMA).write.parquet(f"{scratch}/topic")
    stream = read_topic_mirror(spark, f"{scratch}/topic", streaming=True)
    writer = silences.signs_of_life(stream).writeStream.format("noop").option("checkpointLocation", f"{scratch}/checkpoint")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert query._jsq.explainInternal(False).count("split(") == 1


def test_devices_that_share_state_are_watched_one_by_one(spark, scratch):
    def deliver(*rows):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = read_topic_mirror(spark, f"{scratch}/topic", streaming=True)
        silences.start_silence_alarms(stream, scratch, buckets=1, available_now=True).awaitTermination()
        events = spark.read.parquet(f"{scratch}/events").collect()
        return sorted((r.device_id, r.last_seen // 3_600_000_000 - START.timestamp() // 3600, r.cleared is not None) for r in events)

    assert deliver(message("10", 0), message("11", 5), message("12", 27)) == [("10", 0, False)]
    # Raised at different times, and none again when another device reports.
    assert deliver(message("12", 30)) == [("10", 0, False), ("11", 5, False)]
    assert deliver(message("12", 40), message("11", 41)) == [("10", 0, False), ("11", 5, False), ("11", 5, True)]
