"""Forward finished log files, line by line, to a telemetry topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_messages(lines: DataFrame) -> DataFrame:
    """One message per line: no key, the line's text as UTF-8 bytes, nothing parsed or trimmed."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value"))


def start_relay(
    lines: DataFrame,
    topic: str,
    checkpoint_dir: str,
    servers: str | None = None,
    mirror_dir: str | None = None,
    available_now: bool = False,
    trigger: str | None = "5 seconds",
) -> StreamingQuery:
    """Publish every line of ``lines`` (a file stream) to ``topic``.

    With ``servers`` the lines go to Kafka with ``acks=all``: a batch, and so
    its files, completes only after every send is acknowledged, and the
    checkpoint then marks those files done, so a restart resends none of
    them. Without ``servers`` the messages go to ``mirror_dir/topic=<topic>``
    through the exactly-once file sink.
    """
    messages = as_messages(lines)
    writer = messages.writeStream.option("checkpointLocation", checkpoint_dir)
    if servers:
        writer = (
            writer.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("kafka.acks", "all")
        )
    elif mirror_dir:
        writer = writer.format("parquet").option("path", f"{mirror_dir.rstrip('/')}/topic={topic}")
    else:
        raise ValueError("give servers for Kafka or mirror_dir for a file-backed topic")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
