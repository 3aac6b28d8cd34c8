"""Temperature quantiles over any days, from one stored summary per device and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.operators.readings import has_measures, parse_readings
from plantpulse.session import run_dir
from plantpulse.sinks.files import complete_versions, version_path, write_version
from plantpulse.sources.tables import spread
from plantpulse.sources.topic import read_topic_mirror, topic_lines
from plantpulse.streaming.jobs import table_stream_path
from plantpulse.streaming.metrics import DEFAULT_TRIGGER, batch_version

# Sketches of this size keep ranks within about 0.3 % and are exact up to as many values.
SKETCH_SIZE = 1600
SUMMARIES = "device_id string, reading_date date, sketch binary, version string"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(spark: SparkSession, root: str, before: str | None = None) -> DataFrame:
    """The newest stored summary of every device and date: device_id, reading_date, sketch."""
    paths = [version_path(root, v) for v in complete_versions(spark, root) if before is None or v < before]
    stored = spark.read.schema(SUMMARIES).parquet(*paths) if paths else spark.createDataFrame([], SUMMARIES)
    return stored.groupBy("device_id", "reading_date").agg(F.max_by("sketch", "version").alias("sketch"))


def add_temperatures(readings: DataFrame, root: str, version: str) -> None:
    """Add the counted ``readings`` to the stored summaries of their devices and dates.

    Only summaries that change are written, so late lines cost one summary each,
    not their day. A version that is complete already is left as it is: a batch that
    is delivered twice counts once.
    """
    valid = has_measures() & (F.col("device_id") != "") & F.col("event_time").isNotNull()
    temperature = F.when(valid, F.col("temperature")).cast("double")
    new = readings.groupBy("device_id", F.col("event_time").cast("date").alias("reading_date")).agg(
        F.kll_sketch_agg_double(temperature, SKETCH_SIZE).alias("sketch"), F.count(temperature).alias("readings")
    )
    new = new.where("readings > 0").drop("readings")
    before = daily_summaries(readings.sparkSession, root, before=version)
    merged = new.alias("new").join(before.alias("old"), ["device_id", "reading_date"], "left").select(
        "device_id",
        "reading_date",
        F.when(F.col("old.sketch").isNull(), F.col("new.sketch"))
        .otherwise(F.kll_sketch_merge_double("new.sketch", "old.sketch")).alias("sketch"),
        F.lit(version).alias("version"),
    )
    write_version(merged, root, version)


def window_quantiles(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Quantiles of the ``days`` up to and with each date that a device has a summary for.

    Returns device_id, reading_date, readings and the columns of QUANTILES.
    """
    shifts = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("shift")
    moved = summaries.select("device_id", "reading_date", "sketch", shifts)
    target = F.date_add("reading_date", F.col("shift")).alias("reading_date")
    merged = moved.groupBy("device_id", target).agg(
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.min("shift").alias("nearest")
    )
    return merged.where("nearest = 0").select(
        "device_id",
        "reading_date",
        F.kll_sketch_get_n_double("sketch").alias("readings"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
    )


def start_daily_summaries(messages: DataFrame, out_dir: str, available_now: bool = False) -> StreamingQuery:
    """Keep the summaries under ``out_dir/summaries`` up to date with a stream of topic messages."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_temperatures(parse_readings(topic_lines(spread(batch))), f"{out_dir}/summaries", batch_version(batch_id))

    writer = messages.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(add)
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": DEFAULT_TRIGGER})).start()


def weekly_temperature_quantiles(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Median, 90th and 99th percentile temperature of each device over the week up to each of its dates."""
    root = out_dir or run_dir(spark, "weekly_temperature_quantiles")
    stream = read_topic_mirror(spark, table_stream_path(folder, "topic_messages"), streaming=True)
    start_daily_summaries(stream, root, available_now=True).awaitTermination()
    return window_quantiles(daily_summaries(spark, f"{root}/summaries"))
