"""Lines that were read from a log file but never reached the topic, reported while both run."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import ListState

from plantpulse.functions import decode_utf8
from plantpulse.session import run_dir
from plantpulse.sources.tables import read_table
from plantpulse.sources.topic import read_topic_mirror
from plantpulse.streaming.jobs import table_stream_path
from plantpulse.streaming.silences import append_events

LIMIT_SECONDS = 3600
LATENESS_SECONDS = 600
# Texts share this many keys of state, so that a batch calls Python once per key, not once per text.
BUCKETS = 512
COLLECTED = "source_file string, line_no long, value string, read_at timestamp"
LOST = "source_file string, line_no long, line string, read_at long"
# State holds lines (digest, at, source_file, line_no, line) and messages (digest, at) in pickled
# lists, one for each batch of rows: storing and fetching them one by one takes most of the time.
CHUNK = "rows binary"
CHUNK_ROWS = 10_000


def sent_text(value: Column) -> Column:
    """A file's line as it is sent: without a byte-order mark before it and a carriage return after it."""
    return F.regexp_replace(F.regexp_replace(value, "^\ufeff", ""), r"\r\z", "")


def _arrivals(text: Column, at: str, buckets: int, **line: Column) -> list[Column]:
    """Columns that lines and messages share; messages have no line number."""
    return [
        F.pmod(F.xxhash64(text), F.lit(buckets)).alias("bucket"),
        F.sha2(text, 256).alias("digest"),
        F.col(at).alias("event_time"),
        F.unix_micros(at).alias("at"),
        line.get("source_file", F.lit(None).cast("string")).alias("source_file"),
        line.get("line_no", F.lit(None).cast("long")).alias("line_no"),
        line.get("line", F.lit(None).cast("string")).alias("line"),
    ]


def unsent(lines: list[tuple], messages: list[tuple], limit: int, now: int) -> tuple[list, list, list]:
    """Settle every line whose time is up at ``now``; all times in microseconds.

    ``lines`` and ``messages`` are as kept in state (see CHUNK). Lines of equal
    text are served in order, each with the earliest message not yet taken. Returns the
    lines without a message, and the lines and messages that later calls still need.
    """
    waiting: dict[str, list[int]] = {}
    wanted = {line[0] for line in lines}
    for digest, at in sorted(messages, key=lambda m: m[1], reverse=True):
        if digest in wanted:
            waiting.setdefault(digest, []).append(at)  # the earliest is last
    lost, later = [], []
    for line in sorted(lines, key=lambda row: (row[1], row[2], row[3])):
        digest, read_at = line[:2]
        if read_at + limit >= now:
            later.append(line)
            continue
        times = waiting.get(digest, [])
        while times and times[-1] < read_at:
            times.pop()
        if times and times[-1] <= read_at + limit:
            times.pop()
        else:
            lost.append(line)
    kept = [(digest, at) for digest, times in waiting.items() for at in times]
    kept += [message for message in messages if message[0] not in wanted]
    return lost, later, [message for message in kept if message[1] >= now - limit]


def chunk(rows: Iterable[tuple]) -> tuple[bytes]:
    return (pickle.dumps(list(rows)),)


def unpacked(state: ListState) -> list[tuple]:
    return [row for (rows,) in state.get() for row in pickle.loads(rows)] if state.exists() else []


class LineWatch(StatefulProcessor):
    """Keeps the lines and messages of the last hour, with a timer for when the oldest is over an hour old."""

    def __init__(self, limit_seconds: int) -> None:
        self.limit = limit_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.lines = handle.getListState("lines", CHUNK)
        self.messages = handle.getListState("messages", CHUNK)
        self.oldest = handle.getValueState("oldest", "at long")

    def watch(self, oldest: int) -> None:
        self.oldest.update((oldest,))
        self.handle.registerTimer((oldest + self.limit) // 1000 + 1)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        oldest = None
        for batch in rows:
            batch = batch[batch["digest"].notna()]
            if batch.empty:
                continue
            first = int(batch["at"].min())
            oldest = first if oldest is None else min(first, oldest)
            numbered = batch["line_no"].notna()
            lines, messages = batch[numbered], batch[~numbered]
            if len(messages):
                self.messages.appendValue(chunk(zip(messages["digest"], messages["at"].tolist(), strict=True)))
            if len(lines):
                numbers = lines["line_no"].astype("int64").tolist()
                self.lines.appendValue(
                    chunk(zip(lines["digest"], lines["at"].tolist(), lines["source_file"], numbers, lines["line"], strict=True))
                )
        if oldest is not None and not (self.oldest.exists() and self.oldest.get()[0] <= oldest):
            self.watch(oldest)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        lines, messages = [unpacked(state) for state in (self.lines, self.messages)]
        lost, lines, messages = unsent(lines, messages, self.limit, timerValues.getCurrentWatermarkInMs() * 1000)
        for state, rest in ((self.lines, lines), (self.messages, messages)):
            if rest:
                state.put([chunk(rest[i : i + CHUNK_ROWS]) for i in range(0, len(rest), CHUNK_ROWS)])
            else:
                state.clear()
        self.oldest.clear()
        if lines or messages:
            self.watch(min(row[1] for row in (*lines, *messages)))
        yield pd.DataFrame([(line[2], line[3], line[4], line[1]) for line in lost], columns=["source_file", "line_no", "line", "read_at"])

    def close(self) -> None:
        pass


def start_lost_lines(
    lines: DataFrame,
    messages: DataFrame,
    clock: DataFrame,
    out_dir: str,
    limit_seconds: int = LIMIT_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    buckets: int = BUCKETS,
    available_now: bool = False,
) -> StreamingQuery:
    """Watch streams of collected lines (COLLECTED) and of topic messages; append lost lines to ``out_dir/events``.

    A line is lost when no message with its text and a time within ``limit_seconds``
    of its reading is left for it. It is reported once both streams have passed that
    time by ``lateness_seconds``, which is also how late either stream may deliver rows.
    ``clock`` (at) lets time pass while a stream is idle: each row says that everything
    up to ``at`` has been delivered. State is one such span of both streams.
    """
    text = sent_text(F.col("value"))
    line = {"source_file": F.col("source_file"), "line_no": F.col("line_no"), "line": F.col("value")}
    tick = clock.select(*_arrivals(F.lit(None).cast("string"), "at", buckets))
    sides = [
        lines.select(*_arrivals(text, "read_at", buckets, **line)),
        messages.select(*_arrivals(decode_utf8(F.col("value")), "timestamp", buckets)),
    ]
    collected, arrived = [side.unionByName(tick).withWatermark("event_time", f"{lateness_seconds} seconds") for side in sides]
    watched = collected.unionByName(arrived).groupBy("bucket")
    events = watched.transformWithStateInPandas(LineWatch(limit_seconds), LOST, "append", "eventTime")
    return append_events(events, out_dir, available_now)


def lost_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every line reported so far: source_file, line_no, line and read_at."""
    events = spark.read.schema(LOST).parquet(f"{out_dir}/events")
    return events.withColumn("read_at", F.timestamp_micros("read_at"))


def lost_line_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every collected line that did not arrive within an hour of being read, after both tables have passed as streams."""
    root = out_dir or run_dir(spark, "lost_line_report")
    times = read_table(spark, folder, "collector_lines").select(F.col("read_at").alias("at"))
    times = times.union(read_table(spark, folder, "topic_messages").select("timestamp"))
    # The tables are complete: time moves on until the last line's hour is over.
    end = F.max("at") + F.make_dt_interval(secs=F.lit(LIMIT_SECONDS + LATENESS_SECONDS + 1))
    times.agg(end.alias("at")).where("at IS NOT NULL").write.parquet(f"{root}/clock")
    start_lost_lines(
        spark.readStream.schema(COLLECTED).parquet(table_stream_path(folder, "collector_lines")),
        read_topic_mirror(spark, table_stream_path(folder, "topic_messages"), streaming=True),
        spark.readStream.schema("at timestamp").parquet(f"{root}/clock"),
        root,
        available_now=True,
    ).awaitTermination()
    return lost_lines(spark, root)
