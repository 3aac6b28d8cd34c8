"""Telemetry topic: Kafka records, or a Parquet mirror of them, as text lines.

Both sources yield Kafka's record envelope (key, value, topic, partition,
offset, timestamp, timestamp_type), so every downstream job works unchanged
whether it reads the live topic or a mirror written by a connector.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions import decode_utf8
from plantpulse.schema import ENVELOPE_SCHEMA


def kafka_options(
    servers: str,
    topics: Iterable[str] | str,
    starting_offsets: str | dict | None = "earliest",
    max_offsets_per_trigger: int | None = None,
    **extra: str,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a mapping
    ``{topic: {partition: offset}}``; streams default to latest in Spark, so
    the first start reads from the beginning unless told otherwise. An existing
    checkpoint always takes precedence over these offsets.
    """
    topic_list = [topics] if isinstance(topics, str) else list(topics)
    options = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topic_list)}
    if isinstance(starting_offsets, dict):
        options["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()}
        )
    elif starting_offsets:
        options["startingOffsets"] = starting_offsets
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    options.update(extra)
    return options


def starting_offsets(positions: DataFrame) -> dict[str, dict[int, int]]:
    """Kafka ``startingOffsets`` from a start-position table (topic, partition, start_offset).

    Lists every partition explicitly, including those a consumer group never
    committed, as the Kafka source requires.
    """
    rows = positions.select("topic", "partition", "start_offset").collect()
    offsets: dict[str, dict[int, int]] = {}
    for row in rows:
        offsets.setdefault(row["topic"], {})[int(row["partition"])] = int(row["start_offset"])
    return offsets


def read_topic(
    spark: SparkSession,
    servers: str,
    topics: Iterable[str] | str,
    starting_offsets: str | dict | None = "earliest",
    streaming: bool = True,
    **extra: str,
) -> DataFrame:
    """Read the telemetry topics from Kafka (needs the Kafka connector on the classpath)."""
    options = kafka_options(servers, topics, starting_offsets, **extra)
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**options).load()


def read_topic_mirror(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files that hold topic records in Kafka's envelope schema."""
    if not streaming:
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def message_lines(messages: DataFrame) -> DataFrame:
    """Every message as text with its position: topic, partition, offset, timestamp, key, line.

    The line is null for a null value (a tombstone), so that read positions can
    still move past it.
    """
    line = decode_utf8(F.col("value")).alias("line")
    return messages.select("topic", "partition", "offset", "timestamp", "key", F.when(F.col("value").isNotNull(), line).alias("line"))


def topic_lines(messages: DataFrame) -> DataFrame:
    """The lines of :func:`message_lines`, without messages that carry none."""
    return message_lines(messages.where(F.col("value").isNotNull()))


def decode_messages(messages: DataFrame) -> DataFrame:
    """One text line per message with a value: topic, partition, offset, line."""
    return topic_lines(messages).select("topic", "partition", "offset", "line")
