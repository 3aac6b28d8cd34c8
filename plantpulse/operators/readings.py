"""From text lines to typed readings, and the checks on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions import (
    device_field,
    field,
    parse_event_time,
    parse_measure,
    parse_measures,
    split_fields,
)
from plantpulse.schema import EVENT_TIME_FIELD, FIRST_SENSOR_FIELD, SENSOR_COUNT

MEASURES = [("produced", 3), ("anomalies", 4), ("temperature", 5)]


def parse_readings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the typed fields of each line; bad values become nulls.

    Adds device_id, attr_1, attr_2 (text as written), produced, anomalies,
    temperature (DECIMAL(18,4)), sensors (13 decimals), event_time
    (TIMESTAMP_NTZ) and field_count. Columns that a later step does not use
    are pruned by the optimizer, and a filter on device_id runs before the
    line is split.
    """
    staged = lines.withColumn("_fields", split_fields(F.col(line_col)))
    fields = F.col("_fields")
    sensors = parse_measures(F.array(*[field(fields, FIRST_SENSOR_FIELD + i) for i in range(SENSOR_COUNT)]))
    return staged.select(
        *[c for c in lines.columns],
        device_field(F.col(line_col)).alias("device_id"),
        field(fields, 1).alias("attr_1"),
        field(fields, 2).alias("attr_2"),
        *[parse_measure(field(fields, i)).alias(name) for name, i in MEASURES],
        sensors.alias("sensors"),
        parse_event_time(field(fields, EVENT_TIME_FIELD)).alias("event_time"),
        F.size(fields).alias("field_count"),
    )


def has_measures() -> Column:
    """Fields 3, 4 and 5 are all valid numbers."""
    return F.col("produced").isNotNull() & F.col("anomalies").isNotNull() & F.col("temperature").isNotNull()


def counted(readings: DataFrame, require_device: bool = True) -> DataFrame:
    """Readings that count toward totals: valid measures and, for fleet-wide
    jobs, a non-empty device id."""
    condition = has_measures()
    if require_device:
        condition = condition & (F.col("device_id") != F.lit(""))
    return readings.where(condition)


def malformed_reason() -> Column:
    """The first bad measure of a reading, as '<name> missing' or '<name> invalid'."""
    reason = None
    for name, index in MEASURES:
        missing = F.col("field_count") <= F.lit(index)
        step = F.when(missing, F.lit(f"{name} missing")).when(F.col(name).isNull(), F.lit(f"{name} invalid"))
        reason = step if reason is None else F.coalesce(reason, step)
    return reason


def malformed(readings: DataFrame) -> DataFrame:
    """Readings whose field 3, 4 or 5 is missing or invalid, with a reason column."""
    return readings.where(~has_measures()).withColumn("reason", malformed_reason())


def for_totals(readings: DataFrame, position: list[str]) -> DataFrame:
    """Only what totals and the quarantine need, so that little is kept in memory: the text only of malformed lines."""
    line = F.when(~has_measures(), F.col("line")).alias("line")
    kept = [c for c in position if c != "line"]
    return readings.select(*kept, "device_id", "field_count", "produced", "anomalies", "temperature", line)


class MalformedLineError(ValueError):
    """Raised when a run is told to fail on the first malformed line."""


def fail_on_malformed(bad: DataFrame, order: list[str]) -> None:
    """Raise naming the first malformed line in ``order``, if there is one."""
    first = bad.orderBy(*order).select(*order, "line", "reason").first()
    if first is not None:
        where = ", ".join(f"{c}={first[c]}" for c in order)
        raise MalformedLineError(
            f"malformed line at {where}: {first['reason']}: {first['line']!r}; "
            "rerun with on_malformed='quarantine' to set such lines aside"
        )
