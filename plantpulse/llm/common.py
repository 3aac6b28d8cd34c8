"""Steps that several corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.session import run_dir

# Words are runs of anything but ASCII white space, which lies between them.
GAP = r"[\x20\x09-\x0D]+"
KEY_SLOTS = 1 << 20


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back.

    Later steps then start from files that survive a lost executor instead of
    computing the frame again.
    """
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """``docs`` whose key columns are in ``keys`` (how="left_semi") or aren't (how="left_anti").

    Joining long texts on a key would shuffle all of them. So each key gets one of
    KEY_SLOTS numbers, and the numbers in use, a table of bounded size, go to
    every task: only documents with such a number are shuffled and joined exactly.
    """
    # A null key equals none, and gets no number.
    slot = F.when(F.concat(*[F.col(c).cast("string") for c in keys.columns]).isNotNull(), F.pmod(F.xxhash64(*keys.columns), F.lit(KEY_SLOTS)))
    used = F.broadcast(keys.select(slot.alias("_slot")).where("_slot is not null").distinct())
    numbered = docs.withColumn("_slot", slot)
    # Joined by shuffle at every size, as the keys grow with the documents.
    found = numbered.join(used, "_slot", "left_semi").drop("_slot").join(keys.hint("merge"), keys.columns, how)
    if how == "left_anti":
        found = found.unionByName(numbered.join(used, "_slot", "left_anti").drop("_slot"))
    return found.select(*docs.columns)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def spaces(text: Column) -> Column:
    """Number of spaces in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def one_spaced(text: Column, gap: str = GAP) -> Column:
    """The words of ``text`` with one space between them; ``gap`` matches what lies between words."""
    return F.btrim(F.regexp_replace(text, gap, " "), F.lit(" "))


def word_count(text: Column, gap: str = GAP) -> Column:
    """Number of words in ``text``; 0 for a null text."""
    count = let(one_spaced(text, gap), lambda words: F.when(words != "", spaces(words) + 1))
    return F.coalesce(count, F.lit(0)).cast("long")


def numbered(frame: DataFrame, order: Column, name: str) -> DataFrame:
    """Add ``name``: consecutive numbers from 0 in ``order``, over all partitions.

    Rows are range-partitioned and numbered inside their partition; only one
    row count per partition reaches the driver.
    """
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    parts = stored(
        frame.repartitionByRange(order)
        .sortWithinPartitions(order)
        .select("*", F.spark_partition_id().alias("_part"), in_partition.alias("_row")),
        "numbered",
    )
    before, starts = 0, {}
    for part, rows in sorted(tuple(r) for r in parts.groupBy("_part").count().collect()):
        starts[part] = before
        before += rows
    start = F.lit(0).cast("long")
    if starts:
        start = F.element_at(F.create_map(*[F.lit(x) for pair in starts.items() for x in pair]), F.col("_part"))
    return parts.withColumn(name, (start + F.col("_row")).cast("long")).drop("_part", "_row")
