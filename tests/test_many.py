"""Reports over more devices and consumer groups than one literal list would hold; all rows are made up."""

from pyspark.sql import functions as F

from plantpulse.operators.activity import totals_by_arrival_hour
from plantpulse.operators.offsets import consumer_lag

MANY = 10_001


def test_hourly_totals_of_many_devices(spark):
    devices = spark.range(MANY).select(F.col("id").cast("string").alias("device_id"))
    hour = F.timestamp_seconds(F.col("id") % 2 * 3600)
    readings = spark.range(MANY).select(
        F.col("id").cast("string").alias("device_id"), hour.alias("timestamp"),
        *[F.lit(n).cast("decimal(18,4)").alias(c) for c, n in (("produced", 3), ("anomalies", 1), ("temperature", 20))],
    )
    out = totals_by_arrival_hour(readings, readings, devices)
    assert out.count() == 2 * MANY
    last = out.groupBy("batch_end").agg(F.sum("log_count").alias("n")).orderBy("batch_end").collect()
    assert [r.n for r in last] == [MANY // 2 + 1, MANY]


def test_lag_of_many_groups(spark):
    messages = spark.range(100, 300).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    commits = spark.range(MANY).select(
        F.col("id").cast("string").alias("group_id"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        (F.col("id") % 200 + 101).alias("next_offset"), F.timestamp_seconds(F.lit(0)).alias("committed_at"),
    )
    lag = consumer_lag(messages, commits)
    assert lag.count() == MANY
    assert lag.where("pending_messages != lag or start_offset != cast(group_id as int) % 200 + 101").count() == 0
