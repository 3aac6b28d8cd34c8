"""Number parsing for measures and stored counter values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantpulse.functions.text import trim_controls
from plantpulse.schema import MEASURE_SQL, TOTAL_SQL

# A finite decimal in plain or exponent notation with an optional sign, ASCII
# digits only. NaN, Infinity, hex floats, type suffixes such as 1.5f and
# grouping commas do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A thousand or more: no text of ordinary length then has a value between 0 and the largest total.
EXTREME_EXPONENT = r"[eE][+-]?0*[1-9][0-9]{3,}\z"


def _plain(text: Column) -> Column:
    """ASCII text without an exponent: there, a cast alone trims and accepts exactly what NUMBER_PATTERN does."""
    return (F.octet_length(text) == F.length(text)) & ~text.contains("e") & ~text.contains("E")


def _number(text: Column, sql_type: str) -> Column:
    trimmed = trim_controls(text)
    # The cast rounds half up to four places and yields null when the value
    # does not fit the target precision.
    # Casting takes time in proportion to the exponent, so absurd ones are settled here.
    extreme = trimmed.rlike(EXTREME_EXPONENT) & (F.length(trimmed) < 900)
    vanishes = trimmed.rlike(r"^[+-]?[0.]+[eE]") | trimmed.rlike(r"[eE]-[0-9]+\z")
    settled = F.when(vanishes, F.lit(0).cast(sql_type))
    valid = trimmed.rlike(NUMBER_PATTERN)
    return F.when(_plain(text), text.try_cast(sql_type)).when(valid & extreme, settled).when(valid, trimmed.try_cast(sql_type))


def parse_measure(text: Column) -> Column:
    """A measure field as DECIMAL(18,4); null when missing or not a valid number."""
    return _number(text, MEASURE_SQL)


def parse_measures(texts: Column) -> Column:
    """Every element of an array as :func:`parse_measure` reads it.

    One cast does for all of them when they are plain, as nearly always; going
    through the elements one by one takes several times as long.
    """
    cast = texts.try_cast(f"array<{MEASURE_SQL}>")
    return F.when(_plain(F.array_join(texts, "")), cast).otherwise(F.transform(texts, parse_measure))


def parse_stored_number(text: Column) -> Column:
    """A stored counter value as DECIMAL(28,4); null when not a valid number."""
    return _number(text, TOTAL_SQL)


def float32_measure(text: Column) -> Column:
    """The field's value rounded to the nearest 32-bit float, widened to double.

    Reproduces the arithmetic of collectors that parse measures as floats and
    add them as doubles. Validity still follows :func:`parse_measure`.
    """
    trimmed = trim_controls(text)
    return F.when(parse_measure(text).isNotNull(), trimmed.try_cast("float").cast("double"))


def truncate_whole(value: Column) -> Column:
    """Truncate toward zero to a whole number (BIGINT); null when it does not fit."""
    return value.try_cast("bigint")
