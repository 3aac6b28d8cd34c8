"""Lost lines: equal to serving every line in turn from all messages, reported in time and once."""

from datetime import datetime, timedelta, timezone
from unittest.mock import MagicMock

import pandas as pd
import pytest

from plantpulse.plans.common import topic_lines_frame
from plantpulse.schema import ENVELOPE_SCHEMA
from plantpulse.sources.topic import read_topic_mirror
from plantpulse.streaming import lostlines

HOUR = timedelta(hours=1)


def served_in_turn(lines, messages):
    """Places of the lines (source_file, line_no, value, read_at) that get none of the messages (text, time)."""
    free = {}
    for text, at in messages:
        free.setdefault(text, []).append(at)
    lost = set()
    for source, number, value, read_at in sorted(lines, key=lambda row: (row[3], row[0], row[1])):
        fitting = [at for at in free.get(value.removeprefix("\ufeff").removesuffix("\r"), []) if read_at <= at <= read_at + HOUR]
        if fitting:
            free[value.removeprefix("\ufeff").removesuffix("\r")].remove(min(fitting))
        else:
            lost.add((source, number, value, read_at))
    return lost


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_report_equals_serving_lines_in_turn(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    lines = spark.read.parquet(f"{folder}/collector_lines.parquet").select("source_file", "line_no", "value", "read_at").collect()
    messages = topic_lines_frame(spark, folder).select("line", "timestamp").collect()
    expected = served_in_turn(map(tuple, lines), map(tuple, messages))
    got = [tuple(row) for row in lostlines.lost_line_report(spark, folder).select("source_file", "line_no", "line", "read_at").collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert 0 < len(got) < len(lines)


def test_lines_are_reported_in_time_and_once_across_restarts(spark, scratch):
    start = datetime(2026, 3, 1, tzinfo=timezone.utc)
    minute = lambda n: start + timedelta(minutes=n)

    def deliver(lines, messages, clock):
        rows = [("f", number, text, minute(at)) for number, text, at in lines]
        spark.createDataFrame(rows, lostlines.COLLECTED).coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
        rows = [(None, None if text is None else bytearray(text, "utf-8"), "t", 0, 0, minute(at), 0) for text, at in messages]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        spark.createDataFrame([(minute(clock),)], "at timestamp").coalesce(1).write.mode("append").parquet(f"{scratch}/clock")
        lostlines.start_lost_lines(
            spark.readStream.schema(lostlines.COLLECTED).parquet(f"{scratch}/lines"),
            read_topic_mirror(spark, f"{scratch}/topic", streaming=True),
            spark.readStream.schema("at timestamp").parquet(f"{scratch}/clock"),
            scratch, lateness_seconds=0, buckets=2, available_now=True,
        ).awaitTermination()
        return sorted(row.line_no for row in lostlines.lost_lines(spark, scratch).collect())

    # Made-up lines: 1 and 2 are equal and one message came; 3 came too late; 4 is blank.
    assert deliver([(1, "a", 0), (2, "a\r", 1), (3, "b", 2), (4, "", 3)], [("a", 5), (None, 6)], 50) == []
    assert deliver([(5, "\ufeffc", 55)], [("b", 63), ("c", 56)], 62) == [2]
    assert deliver([(6, "d", 100)], [("d", 101), ("", 102)], 110) == [2, 3, 4]
    assert deliver([], [], 300) == [2, 3, 4]


class Entries(list):
    """A list state in memory."""

    appendValue, appendList = list.append, list.extend

    def exists(self):
        return bool(self)

    def get(self):
        return iter(self)


def test_rows_that_come_together_are_one_entry_of_state():
    watch, handle, states = lostlines.LineWatch(3600), MagicMock(), {}
    handle.getListState.side_effect = lambda name, schema: states.setdefault(name, Entries())
    handle.getValueState.return_value.exists.return_value = False
    watch.init(handle)
    rows = [(f"text {i}", i) for i in range(50)]
    batch = pd.DataFrame(rows, columns=["digest", "at"]).assign(source_file=None, line_no=None, line=None)
    list(watch.handleInputRows((0,), iter([batch]), None))
    assert len(states["messages"]) == 1 and not states["lines"]
    assert lostlines.unpacked(states["messages"]) == rows
