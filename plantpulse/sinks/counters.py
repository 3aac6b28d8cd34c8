"""Key/value counter targets.

Counters are written as absolute values, never as increments, so replaying a
batch writes the same values again. Two targets:

* a file-backed store: each batch's changed keys become version ``v=<batch>``
  of a folder, and a key's current value is the one in its newest version;
* any key/value client: ``client_factory()`` is called once per partition on
  the executors and gets ``set_many([(key, value), ...])`` calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.counters import to_counters
from plantpulse.sinks.files import complete_versions, version_path, write_version

BATCH_SIZE = 500


def file_counter_writer(store_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing changed summary rows as counters to a folder."""

    def write(changed: DataFrame, batch_id: int) -> None:
        if changed.isEmpty():
            return
        write_version(to_counters(changed), store_dir, f"{batch_id:012d}")

    return write


def client_counter_writer(client_factory: Callable[[], object], batch_size: int = BATCH_SIZE) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function sending changed counters to a key/value client."""

    def send(rows: Iterable) -> None:
        client = client_factory()
        chunk = []
        for row in rows:
            chunk.append((row["key"], str(row["value"])))
            if len(chunk) >= batch_size:
                client.set_many(chunk)
                chunk = []
        if chunk:
            client.set_many(chunk)
        close = getattr(client, "close", None)
        if close:
            close()

    def write(changed: DataFrame, batch_id: int) -> None:
        to_counters(changed).foreachPartition(send)

    return write


def read_counter_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current value of every key of a file-backed store: its value in the newest version."""
    versions = complete_versions(spark, store_dir)
    if not versions:
        return spark.createDataFrame([], "key string, value decimal(28,4)")
    # One scan over every complete version; the version comes from the file path.
    paths = [version_path(store_dir, v) for v in versions]
    everything = spark.read.schema("key string, value decimal(28,4)").parquet(*paths).withColumn(
        "_v", F.regexp_extract(F.col("_metadata.file_path"), r"/v=([0-9]+)", 1)
    )
    # The newest value per key as an aggregate: a key that changed in every
    # batch is combined inside each task instead of gathered in one.
    return everything.groupBy("key").agg(F.max_by("value", "_v").alias("value"))
