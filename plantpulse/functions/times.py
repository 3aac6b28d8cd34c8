"""Reading-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with in-range clock fields between code points up to U+0020.
EVENT_TIME_PATTERN = r"^[\x00-\x20]*[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][\x00-\x20]*\z"


def parse_event_time(text: Column) -> Column:
    """Field 19 as TIMESTAMP_NTZ when it is exactly a real yyyy-MM-dd HH:mm:ss, else null.

    Independent of the session time zone.
    """
    # The cast trims too, and rejects dates that do not exist, such as 2026-02-30.
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def utc_date(timestamp: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))


def at_utc(wall_clock: Column) -> Column:
    """A zone-free time as the instant at which UTC clocks show it."""
    # Names the time only once: a filter on the result would parse it again for every mention.
    return F.concat(wall_clock.cast("string"), F.lit("Z")).cast("timestamp")


def wall_seconds(wall_clock: Column) -> Column:
    """A zone-free time as seconds since 1970 on the same clock, part seconds rounded up."""
    seconds = F.ceil(F.extract(F.lit("SECOND"), wall_clock)).cast("long")
    return F.unix_date(wall_clock.cast("date")).cast("long") * 86400 + F.hour(wall_clock) * 3600 + F.minute(wall_clock) * 60 + seconds
