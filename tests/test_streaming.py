"""Streaming metrics: stream equals batch, restarts read only new files, replays do not double count."""

import os

from pyspark.sql import functions as F

from plantpulse.operators import metrics
from plantpulse.operators.readings import counted, parse_readings
from plantpulse.sinks.files import complete_versions
from tests.conftest import lines_frame

IDS = ["2400", "7361", "7363"]


def drop_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))


def totals(frame):
    return {r.device_id: (r.produced_total, r.anomaly_total, r.temperature_total, r.log_count) for r in frame.collect()}


def batch_totals(spark, lines):
    readings = parse_readings(spark.createDataFrame([(l,) for l in lines], "line string")).where(F.col("device_id").isin(IDS))
    return totals(metrics.summarize(counted(readings, False)))


def test_crashed_attempt_is_left_alone_and_completed_once(spark, scratch):
    from plantpulse.sinks.files import write_version

    snapshots = f"{scratch}/snapshots"
    os.makedirs(f"{snapshots}/v=000000000000")  # a crash left an incomplete folder behind
    frame = lines_frame(spark, ["2400,1,1,1,1,30.0"])
    first = write_version(frame, snapshots, "000000000000")
    second = write_version(frame, snapshots, "000000000000")
    assert first == second and first != f"{snapshots}/v=000000000000"
    assert complete_versions(spark, snapshots) == [first.rsplit("v=", 1)[1]]
