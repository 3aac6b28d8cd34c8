"""Device lists ("watch lists") that choose and order the devices of a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest list that is inlined into filters as literal ids; longer lists are
# applied with a join instead.
INLINE_DEVICE_LIMIT = 10_000


def watch_list(watch_lists: DataFrame, name: str) -> DataFrame:
    """Devices of one list in display order: pos, device_id."""
    return watch_lists.where(F.col("list_name") == name).select("pos", "device_id")


def restrict_to_devices(frame: DataFrame, devices: DataFrame, column: str = "device_id") -> DataFrame:
    """Keep rows of ``frame`` whose ``column`` equals a device id of ``devices`` exactly.

    A list of up to INLINE_DEVICE_LIMIT ids becomes an IN filter that runs
    before any other parsing; a longer one becomes a semi join.
    """
    ids = [r[0] for r in devices.select("device_id").distinct().limit(INLINE_DEVICE_LIMIT + 1).collect()]
    if len(ids) <= INLINE_DEVICE_LIMIT:
        return frame.where(F.col(column).isin(ids)) if ids else frame.limit(0)
    keys = devices.select(F.col("device_id").alias(column)).distinct()
    return frame.join(keys, column, "left_semi")
