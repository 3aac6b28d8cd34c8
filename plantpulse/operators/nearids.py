"""Device ids that nearly match those of a list: other spellings and single typing errors."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def plain_id(text: pd.Series) -> pd.Series:
    """Ids in Unicode form NFKC (full-width digits become plain ones), without white space and double quotes."""
    return text.map(lambda t: "".join(unicodedata.normalize("NFKC", t).split()).replace('"', ""), na_action="ignore")


def with_one_left_out(text: Column) -> Column:
    """The text itself and every text that is left when one of its characters goes.

    Two texts that one inserted, removed or replaced character makes equal share one of these.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda at: F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))),
    )
    return F.when(F.length(text) > 0, F.array_distinct(F.concat(F.array(text), shorter))).otherwise(F.array(text))


def near_ids(found: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``found`` (found_id and more; one row per id) whose id nearly matches a device_id of ``wanted``.

    Ids are compared as :func:`plain_id` writes them. Adds device_id and edits: 0
    when they are then equal, 1 when one character differs. Ids that are in
    ``wanted`` as written are left out. Only ids of about the right length are
    taken apart, so a long text without a comma costs nothing.
    """
    wanted = wanted.select("device_id").distinct()
    targets = wanted.select("device_id", plain_id("device_id").alias("target"))
    others = found.join(wanted.withColumnRenamed("device_id", "found_id"), "found_id", "left_anti")
    others = others.withColumn("plain", plain_id("found_id")).withColumn("size", F.length("plain"))
    sizes = targets.select(F.explode(F.array(*[F.length("target") + step for step in (-1, 0, 1)])).alias("size")).distinct()
    keyed = others.join(sizes, "size", "left_semi").select("found_id", "plain", F.explode(with_one_left_out(F.col("plain"))).alias("part"))
    pairs = keyed.join(targets.select("*", F.explode(with_one_left_out(F.col("target"))).alias("part")), "part")
    edits = F.levenshtein("plain", "target")
    near = pairs.select("found_id", "device_id", edits.alias("edits")).where("edits <= 1").distinct()
    return near.join(found, "found_id")
