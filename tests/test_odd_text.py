"""Line breaks that a regular expression's end anchor skips, extreme numbers, and growing inputs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from plantpulse.functions.numbers import parse_measure
from plantpulse.functions.times import parse_event_time
from plantpulse.operators.offsets import consumer_lag, input_fingerprint
from plantpulse.sinks.files import content_name


def test_trailing_line_separators_do_not_pass(spark):
    time = "2026-03-01 10:00:00"
    rows = [(time, "1.5"), (time + " ", "1.5 "), (time + "\u0085", "2\u0085"), ("2026-02-30 10:00:00", "x")]
    got = spark.createDataFrame(rows, "t string, n string").select(parse_event_time(F.col("t")), parse_measure(F.col("n"))).collect()
    assert [r[0] is not None for r in got] == [True, False, False, False]
    assert [r[1] for r in got] == [Decimal("1.5000"), None, None, None]


def test_extreme_exponents_are_settled_without_expanding_them(spark):
    values = {"1e-999999999": Decimal(0), "-3.5E-1000": Decimal(0), "0e999999999": Decimal(0), "1e999999999": None, "2e3": Decimal(2000)}
    got = spark.createDataFrame([(v,) for v in values], "n string").select("n", parse_measure(F.col("n"))).collect()
    assert {r[0]: r[1] for r in got} == values


def _messages(spark, size):
    rows = [("t", p, o) for p in range(2) for o in range(5, 5 + size)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long")


def test_names_of_growing_inputs_sort_by_age(spark):
    names = [input_fingerprint(_messages(spark, size)) for size in (1, 9, 10, 120)]
    assert names == sorted(names) and len(set(names)) == 4
    assert input_fingerprint(_messages(spark, 9).repartition(3)) == names[1]
    rows = _messages(spark, 9)
    assert content_name(rows) == content_name(rows.repartition(4)) != content_name(rows.limit(3))


def test_lag_has_no_limit_on_groups(spark):
    commits = spark.range(10_001).select(
        F.concat(F.lit("g"), "id").alias("group_id"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.lit(7).cast("long").alias("next_offset"), F.current_timestamp().alias("committed_at"),
    )
    lag = consumer_lag(_messages(spark, 4), commits)
    assert lag.groupBy("partition", "start_offset", "lag", "pending_messages").count().orderBy("partition").collect() == [(0, 7, 2, 2, 10_001), (1, 5, 4, 4, 10_001)]
