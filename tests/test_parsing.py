"""Line parsing: field access, number and time rules, malformed reasons."""

import re
from decimal import Decimal

from pyspark.sql import functions as F

from plantpulse.functions import decode_utf8, parse_event_time, parse_measure, parse_measures
from plantpulse.operators.quality import late_lines
from plantpulse.operators.readings import counted, malformed, parse_readings
from tests.conftest import lines_frame

VALID = "2400,22,vm-914,12,3,33.5,1.3,2.6,3.9,5.2,6.5,7.8,9.1,10.4,0.7,2.0,3.3,4.6,5.9,2024-01-01 00:00:00"


def test_measure_rule(spark):
    cases = {
        "12": Decimal("12"), " 1.5 ": Decimal("1.5"), "1e1": Decimal("10"), "-2.7": Decimal("-2.7"),
        "+3": Decimal("3"), "\t7\r": Decimal("7"), "1.": Decimal("1"), ".5": Decimal("0.5"),
        "1.23455": Decimal("1.2346"), "99999999999999.9999": Decimal("99999999999999.9999"),
        "1.5f": None, "NaN": None, "Infinity": None, "": None, "hot": None, "1,5": None,
        "0x1p3": None, "1e20": None, "１２": None, " 12": None, None: None,
    }
    frame = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.m for r in frame.select("s", parse_measure(F.col("s")).alias("m")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text


def test_event_time_rule(spark):
    cases = {
        "2026-03-01 00:04:00": "2026-03-01 00:04:00", " 2026-03-01 00:04:00\r": "2026-03-01 00:04:00",
        "2026-3-1 00:04:00": None, "2026-02-30 00:00:00": None, "2026-03-09T22:02:00Z": None,
        "2026-03-01 24:00:00": None, "2026-03-01 00:04:60": None, "2024-02-29 23:59:59": "2024-02-29 23:59:59",
    }
    frame = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in frame.select("s", F.date_format(parse_event_time(F.col("s")), "yyyy-MM-dd HH:mm:ss").alias("t")).collect()}
    assert got == cases


def test_decode_replaces_invalid_bytes(spark):
    # Deliberately broken UTF-8, made up for the test.
    values = [b"\xff2400,1", b"a\xe2\x82b", b"ok\x80\x80z", "café".encode()]
    frame = spark.createDataFrame([(v,) for v in values], "v binary")
    got = [r.s for r in frame.select(decode_utf8(F.col("v")).alias("s")).collect()]
    assert got == [v.decode("utf-8", "replace") for v in values]


def test_device_match_is_exact_and_fields_kept(spark):
    lines = [
        VALID,
        " " + VALID,
        "0" + VALID,
        '"2400"' + VALID[4:],
        "﻿" + VALID,
        "２４００" + VALID[4:],
        "",
        ",,,",
        "2400,22,vm-914,1,1,",
    ]
    readings = parse_readings(lines_frame(spark, lines)).orderBy("offset").collect()
    assert [r.device_id for r in readings][:2] == ["2400", " 2400"]
    assert readings[0].field_count == 20 and readings[6].field_count == 1 and readings[7].field_count == 4
    assert readings[8].field_count == 6 and readings[8].temperature is None
    assert len(readings[0].sensors) == 13 and readings[0].sensors[0] == Decimal("1.3")
    assert str(readings[0].event_time) == "2024-01-01 00:00:00"
    assert [r.device_id for r in readings if r.device_id == "2400"] == ["2400", "2400"]


def test_malformed_reasons(spark):
    lines = [
        "2400,22,vm-914,1",
        "2400,22,vm-914,1,1,",
        "2400,22,vm-914,,1,30.0",
        "2400,22,vm-914,1,1,hot",
        "2400,22,vm-914,1,1,NaN",
        "2400,22,vm-914,1.5f,1,30.0",
        "2400,22,vm-914,1,1,30.0,junk",
        "2400,22,vm-914, 1.5 ,1e1,-2.7",
    ]
    bad = malformed(parse_readings(lines_frame(spark, lines))).orderBy("offset").select("offset", "reason").collect()
    assert [(r.offset, r.reason) for r in bad] == [
        (0, "anomalies missing"),
        (1, "temperature invalid"),
        (2, "produced invalid"),
        (3, "temperature invalid"),
        (4, "temperature invalid"),
        (5, "produced invalid"),
    ]
    good = counted(parse_readings(lines_frame(spark, lines))).orderBy("offset").collect()
    assert [r.offset for r in good] == [6, 7]
    assert good[1].produced == Decimal("1.5") and good[1].anomalies == Decimal("10") and good[1].temperature == Decimal("-2.7")


def test_parsing_is_short_enough_for_the_jvm_to_compile(spark, capsys):
    parse_readings(lines_frame(spark, ["1,2,3"])).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert max(sizes, default=0) < 8000  # longer methods are never compiled


def test_late_lines_parse_each_time_about_once(spark, capsys):
    lines = lines_frame(spark, [VALID]).withColumn("timestamp", F.timestamp_seconds(F.lit(1_704_070_801)))
    late = late_lines(parse_readings(lines))
    assert [r.lag_seconds for r in late.collect()] == [3601]
    late.explain()
    assert capsys.readouterr().out.count("RLIKE") <= 4


def test_sensors_are_cast_together_and_odd_ones_read_alone(spark):
    # Made-up fields in every way a collector may write them.
    odd = ["1", "", None, " 2.5\n", "1e3", "1e-9999", "nan", "٣", "-.5", "5.", "1d", "99999999999999999", "0.00005", "Infinity", "0x1"]
    frame = spark.createDataFrame([([a, b, "7.25"],) for a in odd for b in odd], "x array<string>")
    together, alone = parse_measures(F.col("x")), F.array(*[parse_measure(F.get("x", i)) for i in range(3)])
    assert frame.where(~together.eqNullSafe(alone)).count() == 0
