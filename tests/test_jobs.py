"""Job-level behaviour: failing on malformed lines, reruns, saved positions, event-time windows."""

from datetime import datetime, timezone

import pytest

from plantpulse.operators.readings import MalformedLineError, parse_readings
from plantpulse.plans import topic
from plantpulse.schema import ENVELOPE_SCHEMA
from plantpulse.sinks.files import complete_versions, read_latest


def plan_of(frame):
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_fail_names_first_malformed_line(spark, data_root):
    with pytest.raises(MalformedLineError) as error:
        topic.malformed_lines(spark, f"{data_root}/odd", on_malformed="fail")
    first = topic.malformed_lines(spark, f"{data_root}/odd").orderBy("topic", "partition", "offset").first()
    assert f"offset={first.offset}" in str(error.value) and "on_malformed='quarantine'" in str(error.value)


def test_parsed_store_rerun_replaces(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    once = topic.store_parsed_readings(spark, folder, table_dir=scratch)
    twice = topic.store_parsed_readings(spark, folder, table_dir=scratch)
    assert len(complete_versions(spark, scratch)) == 1
    assert once.count() == twice.count() == read_latest(spark, scratch).count()
    rejected = spark.read.parquet(f"{scratch}/_rejected")
    messages = spark.read.parquet(f"{folder}/topic_messages.parquet").where("value IS NOT NULL").count()
    assert once.count() + rejected.count() == messages


def test_parsed_store_splits_no_line_again_for_its_two_tables(spark, scratch, monkeypatch):
    at = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(None, bytearray(line, "utf-8"), "t", 0, i, at, 0) for i, line in enumerate(["10,1,h,5,0,30.5", "10,1,h,five,0,30.5"])]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{scratch}/topic_messages.parquet")
    plans = []
    for name in ("write_version", "write_quarantine"):
        write = getattr(topic, name)
        noted = lambda frame, *args, write=write, **options: plans.append(plan_of(frame)) or write(frame, *args, **options)
        monkeypatch.setattr(topic, name, noted)
    stored = topic.store_parsed_readings(spark, scratch, table_dir=f"{scratch}/table")
    assert [row.offset for row in stored.collect()] == [0]
    assert len(plans) == 2 and not any("split(" in plan for plan in plans)
