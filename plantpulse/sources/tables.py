"""Parquet tables kept in one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(frame: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy parsing at least ``min_partitions`` tasks.

    A source with fewer splits than that (a small table stored as one row
    group, a topic with few partitions) is dealt round-robin over that many
    tasks, as the Kafka source's ``minPartitions`` option does. Inputs that
    already have enough splits, as any large table has, are returned as they
    are, with no shuffle.
    """
    target = min_partitions or frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() >= target:
        return frame
    return frame.repartition(target)
