"""Column expressions shared by every operator; all run inside the JVM."""

from plantpulse.functions.numbers import float32_measure, parse_measure, parse_measures, parse_stored_number, truncate_whole
from plantpulse.functions.text import (
    decode_utf8,
    device_field,
    field,
    is_blank,
    split_fields,
    trim_controls,
)
from plantpulse.functions.times import at_utc, parse_event_time, utc_date, wall_seconds

__all__ = [
    "at_utc",
    "decode_utf8",
    "device_field",
    "field",
    "float32_measure",
    "is_blank",
    "parse_event_time",
    "parse_measure",
    "parse_measures",
    "parse_stored_number",
    "split_fields",
    "trim_controls",
    "truncate_whole",
    "utc_date",
    "wall_seconds",
]
