"""Near-duplicate documents: MinHash bands propose, odd sketches filter, full sets decide.

A document's MinHash samples are also folded into a parity bitmap, its odd
sketch. The number of bits in which two sketches differ estimates a high
similarity closely, so most false candidates go before their texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import stored
from plantpulse.sources.tables import read_table

WIDTH, SIMILARITY_PERCENT = 5, 80
# Two documents 80 % alike miss every band of 4 samples with a chance of 5 in 100 million.
BANDS, ROWS = 32, 4
SAMPLES, BITS = BANDS * ROWS, 512
# Four standard errors of the estimate from 128 samples.
MARGIN = 0.15

_random = np.random.default_rng(20_240_501)
FACTORS = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, SAMPLES, dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * STEP
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word runs of a text, A-Z lower-cased.

    A shorter text is one run; a text without words has none.
    """
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    runs = np.full(max(1, len(words) - width + 1), min(len(words), width), dtype=np.uint64)
    for k in range(min(len(words), width)):
        runs = _mixed(runs + hashes[k : k + len(runs)])
    return np.unique(runs)


def signature(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of a set of hashes."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(runs), 1024):
        np.minimum(least, ((runs[at : at + 1024, None] ^ OFFSETS) * FACTORS).min(axis=0), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        keys = _mixed(keys + row)
    flips = np.bincount((_mixed(least ^ OFFSETS) >> np.uint64(55)).astype(np.int64), minlength=BITS) & 1
    return keys.view(np.int64), np.packbits(flips.astype(np.uint8)).view(np.int64)


def set_id(runs: np.ndarray) -> int:
    """One number for a set of hashes: equal for equal sets."""
    return int(_mixed(runs).sum(dtype=np.uint64).view(np.int64))


def _described(docs: DataFrame, width: int) -> DataFrame:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                runs = shingles(text, width)
                keys, sketch = signature(runs)
                rows.append((doc_id, len(runs), set_id(runs), keys, sketch))
            frame = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "bands", "sketch"])
            yield frame.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        describe, "doc_id long, n_shingles long, set_id long, bands array<long>, sketch array<long>"
    )


def sketch_similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity as two odd sketches estimate it; null when they differ in half their bits or more."""
    differing = sum(F.bit_count(F.get(left, i).bitwiseXOR(F.get(right, i))) for i in range(BITS // 64))
    return 1 + BITS / (4 * SAMPLES) * F.ln(1 - 2 * differing / BITS)


def _run_sets(docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """The full set of runs of each of ``classes`` (set_id, doc_id), as (set_id, runs)."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [shingles(text, width) for text in batch["text"]]
            yield pd.DataFrame({"set_id": [set_id(r) for r in runs], "runs": [r.view(np.int64) for r in runs]})

    # An id that repeats with another text brings that text along; a second copy of a set goes.
    texts = docs.select("doc_id", "text").join(classes.select("doc_id"), "doc_id", "left_semi")
    return stored(texts.mapInPandas(collect, "set_id long, runs array<long>").dropDuplicates(["set_id"]), "run_sets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: set ids) whose full sets of runs are alike enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = []
            for x, y in zip(batch["left"], batch["right"], strict=True):
                both = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[alike, ["a", "b"]]

    pairs = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return stored(pairs.mapInPandas(compare, "a long, b long"), "verified_pairs")


def rare_run_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of ``sets`` (set_id, root, runs) with different roots that may be ``percent`` % alike.

    Each set's runs are ranked from the rarest to the most frequent. The first run
    that two sets share leaves at most the rest of either set for them to have in
    common, so sets that are alike enough share one near the start. No such pair is
    missed, while changed copies of one text, whose rarest runs are their own
    changes, hardly ever meet.
    """
    runs = sets.select("set_id", F.explode("runs").alias("run"))
    repeated = runs.groupBy("run").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = runs.join(repeated, "run").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("sets", "run"))).alias("ranked"))
    ranked = ranked.join(sets.select("set_id", "root", F.size("runs").cast("long").alias("size")), "set_id")
    # Runs of one set only come first; they pair with nothing and just take up ranks.
    alone = F.col("size") - F.size("ranked")
    ranked = ranked.select("set_id", "root", "size", alone.alias("alone"), F.posexplode("ranked").alias("at", "entry"))
    first = ranked.select("entry.run", "set_id", "root", "size", (F.col("size") - F.col("alone") - F.col("at")).alias("rest"))
    first = stored(first.where(100 * F.col("rest") >= percent * F.col("size")), "rare_runs")
    # The smaller set of a pair has less to spare.
    small = first.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("size"))
    x, y = small.alias("x"), first.alias("y")
    fits = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.size") + F.col("y.size"))
    met = x.join(y, (F.col("x.run") == F.col("y.run")) & (F.col("x.size") <= F.col("y.size")) & (F.col("x.root") != F.col("y.root")) & fits)
    return stored(met.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct(), "rare_pairs")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each id in ``links`` (a, b) can reach, as (id, root)."""
    links = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("root")), "roots")
    total = None
    while True:
        near = links.join(labels.toDF("b", "near"), "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        lower = stored(labels.join(near, "id").select("id", F.least("root", "near").alias("root")), "roots")
        # A root is itself an id with a root: following it halves the way to the smallest one.
        labels = stored(lower.join(lower.toDF("root", "further"), "root").select("id", F.col("further").alias("root")), "roots")
        now = labels.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now


def group_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose sets of ``width``-word runs are ``percent`` % alike.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links, itself included) and kept (it is that one).

    Documents with equal sets form a class. In each band's bucket, all classes are
    compared with one of them, the centre: the one that shares most buckets with
    others, which in a group of changed copies is the text they come from. Classes
    whose buckets still hold several components are then paired through their rarest
    runs. So a large group of copies costs a few comparisons per member.

    A null or wordless text has no set and is linked with nothing. Repeated rows
    are copies of each other; a null id counts as larger than any other.
    """
    described = stored(_described(docs, width), "sketches")
    full = described.where("n_shingles > 0")
    classes = stored(
        full.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes"
    )
    buckets = classes.select("set_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(buckets.join(sizes, "bucket"), "shared_buckets")
    company = shared.groupBy("set_id").agg(F.sum("size").alias("company"))
    centres = shared.join(company, "set_id").groupBy("bucket").agg(F.max_by("set_id", F.struct("company", "set_id")).alias("centre"))
    pairs = shared.join(centres, "bucket").where("set_id != centre")
    pairs = pairs.select(F.least("set_id", "centre").alias("a"), F.greatest("set_id", "centre").alias("b")).distinct()
    sketches = classes.select("set_id", "sketch")
    likely = sketch_similarity(F.col("left"), F.col("right")) >= percent / 100 - MARGIN
    near = pairs.join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b").where(likely).select("a", "b")
    sets = _run_sets(docs, classes.join(company, "set_id", "left_semi"), width)
    links = _verified(near, sets, percent)
    placed = shared.join(components(links).toDF("set_id", "root"), "set_id", "left")
    placed = stored(placed.select("bucket", "set_id", F.coalesce("root", "set_id").alias("root")), "buckets")
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = placed.join(mixed, "bucket", "left_semi").select("set_id", "root").distinct()
    rare = rare_run_pairs(sets.join(apart, "set_id"), percent)
    # Few sets are left to compare: choose them before their runs are shuffled for either side.
    left = sets.join(rare.select(F.explode(F.array("a", "b")).alias("set_id")), "set_id", "left_semi")
    links = links.unionByName(_verified(rare, left, percent))
    rooted = classes.select("set_id", "doc_id").join(components(links).toDF("set_id", "root"), "set_id", "left")
    rooted = stored(rooted.select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root")), "rooted_classes")
    groups = rooted.join(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("set_id", "component_id")
    grouped = described.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")).join(groups, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, over runs of four words."""
    return group_near_duplicates(read_table(spark, folder, "documents"), width=4)
