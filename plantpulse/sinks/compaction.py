"""A counter store that every batch adds to and that stays quick to read.

Each batch leaves one immutable segment with the counters that it changes. Once
MERGE_AT segments of a level have piled up, they are merged into one of the next
level, so that a store of n batches has about log n live segments. A manifest names
them; readers take the newest complete one, and a crash before it is written
leaves the store as it was. Segments that it no longer names may go once no reader
is left that opened an earlier one; see :func:`superseded_segments`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.schema import TOTAL_SQL
from plantpulse.sinks.files import complete_versions, latest_version, version_path, write_version

MERGE_AT = 4
COUNTERS = f"key string, value {TOTAL_SQL}, first_batch string, last_batch string"
MANIFEST = "segment string, level int, first_batch string, last_batch string"


def live_segments(spark: SparkSession, root: str) -> list:
    """Rows of the newest manifest (see MANIFEST), from the oldest batches to the newest."""
    version = latest_version(spark, f"{root}/manifests")
    if version is None:
        return []
    return sorted(spark.read.schema(MANIFEST).parquet(version_path(f"{root}/manifests", version)).collect(), key=lambda row: row["first_batch"])


def _merged(spark: SparkSession, root: str, segments: list) -> DataFrame:
    if not segments:
        return spark.createDataFrame([], COUNTERS)
    rows = spark.read.schema(COUNTERS).parquet(*[f"{root}/segments/{row['segment']}" for row in segments])
    return rows.groupBy("key").agg(
        F.sum("value").cast(TOTAL_SQL).alias("value"), F.min("first_batch").alias("first_batch"), F.max("last_batch").alias("last_batch")
    )


def read_counters(spark: SparkSession, root: str) -> DataFrame:
    """Every counter of the store: key, value (the sum over all batches), and the first and last batch that changed it."""
    return _merged(spark, root, live_segments(spark, root))


def _write_segment(rows: DataFrame, root: str, level: int, first: str, last: str) -> tuple:
    path = write_version(rows, f"{root}/segments", f"{level}-{first}-{last}")
    return path.rsplit("/", 1)[1], level, first, last


def add_batch(changes: DataFrame, root: str, batch: str, merge_at: int = MERGE_AT) -> None:
    """Add the ``changes`` (key, value) that batch ``batch`` makes, and merge segments where enough have piled up.

    Batches come in order of their names: one that isn't newer than the newest
    stored batch has been delivered again and changes nothing.
    """
    spark = changes.sparkSession
    before = live_segments(spark, root)
    if before and batch <= before[-1]["last_batch"]:
        return
    rows = changes.groupBy("key").agg(F.sum("value").cast(TOTAL_SQL).alias("value"))
    rows = rows.select("key", "value", F.lit(batch).alias("first_batch"), F.lit(batch).alias("last_batch"))
    names = ("segment", "level", "first_batch", "last_batch")
    live = [*before, dict(zip(names, _write_segment(rows, root, 0, batch, batch), strict=True))]
    level = 0
    while len(piled := [row for row in live if row["level"] == level]) >= merge_at:
        first, last = piled[0]["first_batch"], piled[-1]["last_batch"]
        merged = _write_segment(_merged(spark, root, piled), root, level + 1, first, last)
        live = [row for row in live if row["level"] != level] + [dict(zip(names, merged, strict=True))]
        level += 1
        live.sort(key=lambda row: row["first_batch"])
    publish(spark, root, [tuple(row[name] for name in names) for row in live])


def publish(spark: SparkSession, root: str, segments: list[tuple]) -> None:
    """Make ``segments`` the live ones: the one step that readers notice."""
    newest = latest_version(spark, f"{root}/manifests")
    number = int(newest.split(".")[0]) + 1 if newest else 0
    write_version(spark.createDataFrame(segments, MANIFEST).coalesce(1), f"{root}/manifests", f"{number:012d}")


def superseded_segments(spark: SparkSession, root: str) -> list[str]:
    """Complete segments that the newest manifest doesn't name, for the storage's own clean-up."""
    live = {row["segment"] for row in live_segments(spark, root)}
    return [version_path(f"{root}/segments", v) for v in complete_versions(spark, f"{root}/segments") if f"v={v}" not in live]
