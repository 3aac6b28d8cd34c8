"""Readers and writers: log files, exported lines, Kafka options."""

import json
import os
from decimal import Decimal
from pathlib import Path

from plantpulse.operators.readings import parse_readings
from plantpulse.schema import FIELD_NAMES
from plantpulse.sinks.files import format_line, read_exported_logs, write_logs
from plantpulse.sources.topic import kafka_options, starting_offsets


def write_bytes(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as handle:
        handle.write(data)


def test_format_then_parse_round_trip(spark):
    archive = spark.createDataFrame(
        [(" 2400", "22", None, Decimal("12"), Decimal("3.5"), Decimal("-41.25")) + (Decimal("0"),) * 13 + (None,)],
        "device_id string, attr_1 string, attr_2 string, produced decimal(18,4), anomalies decimal(18,4), "
        "temperature decimal(18,4), "
        + ", ".join(f"sensor_{i:02d} decimal(18,4)" for i in range(1, 14))
        + ", event_time timestamp_ntz",
    )
    line = archive.select(format_line(archive).alias("line")).first().line
    assert line == " 2400,22,,12,3.5,-41.25," + ",".join(["0.0"] * 13) + ","
    parsed = parse_readings(spark.createDataFrame([(line,)], "line string")).first()
    assert (parsed.device_id, parsed.attr_2, parsed.produced, parsed.temperature) == (" 2400", "", Decimal("12"), Decimal("-41.25"))
    assert parsed.field_count == 20 and parsed.event_time is None


def test_log_export_reads_back_exactly(spark, data_root, scratch):
    archive = spark.read.parquet(f"{data_root}/odd/reading_archive.parquet")
    write_logs(archive, scratch)
    write_logs(archive, scratch)
    back = read_exported_logs(spark, scratch)
    expected = archive.select("device_id", format_line(archive).alias("line"))
    assert back.exceptAll(expected.unionByName(expected)).count() == 0
    assert expected.unionByName(expected).exceptAll(back).count() == 0


def test_large_exports_keep_one_file_per_device(spark, scratch):
    # Sizes stand in for a large archive: a task takes 16 kB, one busy device has more than that.
    measures = [f"CAST(rand({i}) * 100 AS DECIMAL(18,4)) AS {name}" for i, name in enumerate(FIELD_NAMES[3:-1])]
    rows = spark.range(0, 8000, numPartitions=8).selectExpr(
        "CAST(if(id % 5 = 0, 0, id % 400) AS STRING) AS device_id", "'22' AS attr_1", "CAST(NULL AS STRING) AS attr_2", *measures, "timestamp_ntz'2026-03-01 00:00:00' AS event_time"
    )
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "16k")
    try:
        write_logs(rows, scratch)
    finally:
        spark.conf.set(advisory, before)
    files = {f.name: len(list(f.glob("part-*"))) for f in Path(scratch).glob("device_id=*")}
    assert len(files) == 321
    assert files["device_id=0"] > 1  # shared out over several tasks
    assert sum(files.values()) < 1.2 * len(files)
    assert read_exported_logs(spark, scratch).count() == 8000


def test_kafka_options(spark):
    options = kafka_options("broker:9092", ["plant-telemetry", "plant-telemetry-retry"], {"plant-telemetry": {0: 5, 1: 7}}, 1000)
    assert options["subscribe"] == "plant-telemetry,plant-telemetry-retry"
    assert json.loads(options["startingOffsets"]) == {"plant-telemetry": {"0": 5, "1": 7}}
    assert options["maxOffsetsPerTrigger"] == "1000"
    assert kafka_options("b", "t")["startingOffsets"] == "earliest"
    positions = spark.createDataFrame([("t", 0, 10), ("t", 1, 3), ("u", 0, 0)], "topic string, partition int, start_offset long")
    assert starting_offsets(positions) == {"t": {0: 10, 1: 3}, "u": {0: 0}}


def test_command_line_runs_a_job(spark, data_root, scratch):
    from plantpulse.__main__ import main, resolve
    from plantpulse.plans import summaries, topic

    assert resolve("summaries.device_summary") is summaries.device_summary
    assert resolve("plans.topic.start_positions") is topic.start_positions
    out = f"{scratch}/positions"
    main(["topic.start_positions", f"{data_root}/sf0.001", "--output", out, "--param", "group_id=telemetry-archiver"], spark)
    written = spark.read.parquet(out)
    assert written.count() == topic.start_positions(spark, f"{data_root}/sf0.001", "telemetry-archiver").count()


def test_reading_minute_prints_the_same_in_any_session_zone(spark):
    from pyspark.sql import functions as F

    from plantpulse.schema import FIELD_NAMES

    # 02:30 on this day does not exist in New York (clocks jump forward).
    frame = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:45' AS event_time")
    row = frame.select(*[(F.col(c) if c == "event_time" else F.lit(None)).alias(c) for c in FIELD_NAMES])
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert row.select(format_line(row)).first()[0].endswith(",2026-03-08 02:30:00"), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
