"""Mix document sources to target weights along a training curriculum.

Each source has a weight, which fixes how many words the mix takes from it,
and a ramp, which moves those words towards the start or the end of training.
The integral of a source's schedule is its cumulative demand; inverting it
turns a document's place in its source into a position in training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.common import numbered, stored, word_count
from plantpulse.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
# Share of a source's words that moves from the first to the last moment of
# training: below 0 it fades out, above 0 it fades in.
RAMPS = (-0.5, 0.0, 0.5)
SHARE = 1.5
MOST_REPEATS = 2.0


def _cycled(values: Sequence[float], number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (number % len(values) + 1).cast("int"))


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    ramps: Sequence[float] = RAMPS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``absent`` (the source is null),
    ``source`` and ``source_size``. Sources take the weights and ramps in turn,
    by code point, null last. Together they get ``share`` times all words. No
    source gets more than ``most`` times its size; what it leaves is shared out
    again by weight.
    """
    ranked = numbered(sizes, F.struct("absent", "source"), "number")
    ranked = stored(
        ranked.select(
            "absent",
            "source",
            "source_size",
            _cycled(weights, F.col("number")).alias("weight"),
            _cycled(ramps, F.col("number")).alias("ramp"),
            (F.col("source_size") * most).cast("double").alias("cap"),
        ),
        "source_targets",
    )
    level, full = 0.0, -1
    while True:
        # Words per unit of weight, once the sources that this level fills are set aside.
        filled = F.col("cap") <= F.col("weight") * level
        row = ranked.agg(
            F.sum("source_size").alias("size"),
            F.count_if(filled).alias("full"),
            F.sum(F.when(filled, F.col("cap")).otherwise(0.0)).alias("taken"),
            F.sum(F.when(filled, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full = row["full"]
        level = (share * row["size"] - row["taken"]) / row["open"]
    if row["size"] and not row["open"]:
        return ranked.withColumn("target", F.col("cap"))
    return ranked.withColumn("target", F.least("cap", F.col("weight") * level))


def mix_documents(
    docs: DataFrame,
    carry: Sequence[str] = (),
    weights: Sequence[float] = WEIGHTS,
    ramps: Sequence[float] = RAMPS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
) -> DataFrame:
    """Place ``docs`` (doc_id, text, source) in a training run.

    Returns one row per input row: doc_id, size (words), source_size, target
    (of its source), taken (words taken, repeats counted) and copies, an array
    of (position in training from 0 to 1, words). ``carry`` names input columns
    to return in a struct ``doc``; :func:`in_training_order` sorts the result.

    A source is read in a fixed random order until its target is met, at most
    twice when ``most`` is 2; the document at the end may be taken in part. A
    null text has size 0 and is never taken. Repeated rows count as documents of
    their own. An empty table gives no rows.
    """
    order = F.xxhash64(F.lit("mix"), F.col("doc_id"), F.col("text"))
    rows = docs.select(
        F.col("doc_id"),
        word_count(F.col("text")).alias("size"),
        F.col("source").isNull().alias("absent"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        order.alias("order"),
        *([F.struct(*carry).alias("doc")] if carry else []),
    )
    # A source is cut into slices by hash, about as many as a slice has rows, so
    # neither a slice nor the list of a source's slices grows with the source.
    slices = max(1, round(docs.count() ** 0.5))
    rows = rows.withColumn("slice", F.pmod(F.col("order"), F.lit(slices)))
    key = ["absent", "source", "slice"]
    sums = stored(rows.groupBy(*key).agg(F.sum("size").alias("slice_size")), "mix_slices")
    targets = source_targets(
        sums.groupBy("absent", "source").agg(F.sum("slice_size").alias("source_size")), weights, ramps, share, most
    )
    earlier = Window.partitionBy("absent", "source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0))).join(
        targets.select("absent", "source", "source_size", "target", "ramp"), ["absent", "source"]
    )
    inside = Window.partitionBy(*key).orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    placed = rows.join(offsets, key).withColumn("start", start)

    wanted = F.round("target").cast("long")
    passes = F.transform(
        F.sequence(F.lit(0), F.lit(max(0, int(-(-most // 1)) - 1))),
        lambda n: F.struct(
            _moment(F.try_divide(F.col("start") + n * F.col("source_size"), F.col("target")), F.col("ramp")).alias("position"),
            F.greatest(
                F.lit(0),
                F.least(F.col("size"), wanted - F.col("start") - n * F.col("source_size")),
            ).cast("long").alias("words"),
        ),
    )
    placed = placed.withColumn("copies", F.filter(passes, lambda c: c["words"] > 0))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return placed.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "copies", *(["doc"] if carry else [])
    )


def in_training_order(placed: DataFrame, position: str) -> DataFrame:
    """Range-sort ``placed`` by ``position``; the id spreads documents that are not taken and have none."""
    return placed.repartitionByRange(position, "doc_id").sortWithinPartitions(position, "doc_id")


def file_order() -> Column:
    """The place of a row that :func:`in_training_order` sorted, once it has been written to Parquet and read back.

    Files can be read in any order, but their names are numbered by range.
    """
    part = F.regexp_extract(F.col("_metadata.file_name"), "^part-([0-9]+)", 1).cast("long")
    return F.shiftleft(part, 40) + F.col("_metadata.row_index")


def _moment(done: Column, ramp: Column) -> Column:
    """When a source with this ramp has given the share ``done`` of its words.

    The schedule 1 + ramp * (2t - 1) integrates to (1 - ramp) * t + ramp * t^2.
    """
    steady = F.lit(1.0) - ramp
    root = F.sqrt(steady * steady + 4 * ramp * done)
    return F.when(ramp == 0, done).otherwise(F.coalesce(F.try_divide(2 * done, steady + root), F.lit(0.0)))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a training mix takes from every document, with the first position in training."""
    mixed = mix_documents(read_table(spark, folder, "documents"))
    first = F.try_element_at("copies", F.lit(1))["position"].alias("position")
    return in_training_order(mixed.select("doc_id", "size", "source_size", "target", "taken", first), "position")
