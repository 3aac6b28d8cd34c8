"""Successive runs of the metrics job over a small topic with made-up lines."""

from datetime import UTC, datetime

import pytest

from plantpulse.plans import runs

MESSAGES = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"
COMMITS = "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp"


def day(n):
    return datetime(2026, 3, n, tzinfo=UTC)


@pytest.fixture()
def tables(spark):
    line = lambda produced: f"2400,c,h,{produced},1,20.5".encode()
    values = [
        (0, 10, 1, line(1)), (0, 11, 2, line(2)), (0, 12, 3, None),
        (0, 13, 5, line(4)), (0, 14, 6, None),
        (1, 5, 6, line(8)),
    ]
    messages = spark.createDataFrame([(None, v, "t", p, o, day(d), 0) for p, o, d, v in values], MESSAGES)
    commits = spark.createDataFrame([(runs.GROUP, "t", 0, 11, day(1))], COMMITS)
    store = spark.createDataFrame([("DEVICE_2400", "100"), ("DEVICE_2400_C", "7"), ("other", "n/a")], "key string, value string")
    devices = spark.createDataFrame([(0, "2400")], "pos int, device_id string")
    return messages, commits, store, devices


def by_key(updates):
    return {r.key: (r.old_value, r.increment, r.new_value) for r in updates.collect()}


def test_second_run_continues_from_the_first(spark, tables, scratch):
    first = by_key(runs.count_new_lines(*tables, scratch, arrived_before=day(4)))
    assert first["DEVICE_2400"] == (100, 2, 102)
    assert first["DEVICE_2400_C"] == (7, 1, 8)
    assert first["DEVICE_2400_INVALID"] == (None, 1, 1)
    saved = {(r.partition, r.next_offset) for r in runs.read_latest(spark, f"{scratch}/positions").collect()}
    assert saved == {(0, 13), (1, 5)}
    second = by_key(runs.count_new_lines(*tables, scratch))
    assert second["DEVICE_2400"] == (102, 12, 114)
    assert second["DEVICE_2400_C"] == (8, 2, 10)
    store = {r.key: r.value for r in runs.read_latest(spark, f"{scratch}/counters").collect()}
    assert store["DEVICE_2400_C"] == "10" and store["other"] == "n/a"
    assert by_key(runs.count_new_lines(*tables, scratch))["DEVICE_2400"] == (114, 0, 114)


def test_crash_before_positions_are_saved_counts_nothing_twice(tables, scratch, monkeypatch):
    def crash(*args):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(runs, "save_positions", crash)
        with pytest.raises(RuntimeError):
            runs.count_new_lines(*tables, scratch, arrived_before=day(4))
    assert by_key(runs.count_new_lines(*tables, scratch))["DEVICE_2400"] == (100, 2, 102)
    assert by_key(runs.count_new_lines(*tables, scratch))["DEVICE_2400"] == (102, 12, 114)
