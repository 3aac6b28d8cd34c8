"""Text handling for raw log lines: decoding, splitting and trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points U+0000 to U+0020: what a collector may leave around a value.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def trim_controls(text: Column) -> Column:
    """Strip code points up to U+0020 from both ends."""
    return F.btrim(text, F.lit(CONTROL_CHARS))


def is_blank(text: Column) -> Column:
    """True when the text is empty or holds only code points up to U+0020."""
    return trim_controls(text) == F.lit("")


def split_fields(line: Column) -> Column:
    """Split on every comma; no quoting, and trailing empty fields are kept."""
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, index)


def device_field(line: Column) -> Column:
    """Field 0 of a line without splitting the whole line.

    Equal to ``split(line, ',')[0]`` but far cheaper, so device filters can
    run before any other parsing.
    """
    return F.substring_index(line, ",", 1)
