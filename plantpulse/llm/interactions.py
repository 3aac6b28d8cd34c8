"""How text filters act on each other, audited by a stream of documents with retractions.

Every document gets a mask of the filters that it fails. Whether it repeats an earlier
text depends on documents still to come, so the stream keeps the smallest id of every text
as keyed state: a document counts as the first of its text until one with a smaller
id arrives, which takes its mask back from the counters and enters it again as a repeat.
The counters per part and mask then answer every order of the filters.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from plantpulse.session import run_dir
from plantpulse.sinks.files import complete_versions, version_path, write_version
from plantpulse.sources.tables import read_table

FILTERS = "ABCDE"
# Bits of a mask: one per filter, then the labels of the document.
SHORT, REPETITIVE, SHOUTING, SYMBOLS, REPEAT, GOOD, TOXIC = (1 << k for k in range(7))
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 3
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
MICRO_BATCHES = 4
# Texts share a bucket of state, as calling Python for each text costs more than its work.
BUCKETS, BUCKET_DOCUMENTS = 4096, 64
NO_ID = (1 << 63) - 1

# One row per text and Arrow batch: its first document, and counts of the others as JSON.
FIRSTS = "text_key string, doc_id long, part string, mask int, repeats string"
CHANGES = "part string, mask int, documents long"


def text_mask(text: bytes) -> int:
    """Which of the filters on a single text a UTF-8 ``text`` fails."""
    words = text.split()  # of bytes, at ASCII white space only
    capitals = len(text) - len(text.translate(None, string.ascii_uppercase.encode()))
    characters = len(text.translate(None, CONTINUATION))
    return (
        SHORT * (len(words) < MIN_WORDS)
        | REPETITIVE * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
        | SHOUTING * (100 * capitals > MAX_CAPITAL_PERCENT * characters)
        | SYMBOLS * (len(text.translate(None, b"#$%&*|")) < len(text))
    )


def _masked(docs: DataFrame) -> DataFrame:
    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text or b"" for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "part": batch["part"],
                    "text_key": [blake2b(text, digest_size=16).hexdigest() for text in texts],
                    "mask": [text_mask(text) for text in texts],
                }
            )

    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"))
    return rows.mapInPandas(judge, "doc_id long, part string, text_key string, mask int")


def _firsts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Combine the documents of each text before they are shuffled, so that no text gathers many rows."""
    for batch in batches:
        batch = batch.sort_values(["text_key", "doc_id", "part", "mask"])
        later = batch.duplicated("text_key")
        counts = batch[later].groupby(["text_key", "part", "mask"]).size()
        repeats: dict[str, list] = {}
        for (key, part, mask), n in counts.items():
            repeats.setdefault(key, []).append([part, int(mask), int(n)])
        first = batch[~later].copy()
        first["repeats"] = [json.dumps(repeats[key]) if key in repeats else None for key in first["text_key"]]
        yield first[["text_key", "doc_id", "part", "mask", "repeats"]]


def _changes(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Enter new documents into the counters; correct them where a text's first document changes.

    The state holds the first document of every text of a bucket, as JSON.
    """
    before = json.loads(state.get[0]) if state.exists else {}
    firsts = dict(before)
    changes: Counter[tuple[str, int]] = Counter()
    for batch in arrived:
        columns = (batch[name] for name in ("text_key", "doc_id", "part", "mask", "repeats"))
        for text, doc_id, part, mask, repeats in zip(*columns, strict=True):
            new = [int(doc_id), part, int(mask)]
            for name, other, n in json.loads(repeats or "[]"):
                changes[name, other | REPEAT] += n
            first = firsts.setdefault(text, new)
            if first is new:
                continue
            later = first if new < first else new
            if later is before.get(text):  # counted as a first in an earlier batch
                changes[later[1], later[2]] -= 1
            changes[later[1], later[2] | REPEAT] += 1
            firsts[text] = new if later is first else first
    for text, first in firsts.items():
        if first is not before.get(text):
            changes[first[1], first[2]] += 1
    state.update((json.dumps(firsts),))
    yield pd.DataFrame([(*group, n) for group, n in changes.items() if n], columns=["part", "mask", "documents"])


def count_masks(docs: DataFrame, labels: DataFrame, out_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Count the documents of a stream per part and mask; return part, mask and documents.

    ``docs`` is a stream with doc_id, text and lang, ``labels`` a table with doc_id,
    quality and toxic. Everything there is gets processed; another call with
    the same ``out_dir`` continues with what has arrived since. Each micro-batch
    leaves the changes that it makes to the counters as one version, so a batch
    delivered again changes nothing. The state is kept in ``buckets`` of texts, a
    number that stays as it is as long as ``out_dir`` is used.

    A null text is an empty one, a null lang the part ''. Of rows with equal id and text one
    is the first and the others are repeats, as are rows without an id where
    any other row has the text. Other columns are left alone.
    """
    spark = docs.sparkSession
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("toxic"),
    )
    mask = F.col("mask") + F.coalesce("good", F.lit(0)) + F.coalesce("toxic", F.lit(0))
    marked = _masked(docs).join(marks, "doc_id", "left")
    marked = marked.select("text_key", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "part", mask.alias("mask"))
    changes = (
        marked.mapInPandas(_firsts, FIRSTS)
        .withColumn("bucket", F.pmod(F.xxhash64("text_key"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(_changes, CHANGES, "firsts string", "update", GroupStateTimeout.NoTimeout)
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy("part", "mask").agg(F.sum("documents").alias("documents"))
        write_version(summed, f"{out_dir}/changes", f"{batch_id:012d}")

    stream = changes.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint")
    stream.foreachBatch(save).trigger(availableNow=True).start().awaitTermination()
    versions = [version_path(f"{out_dir}/changes", v) for v in complete_versions(spark, f"{out_dir}/changes")]
    changed = spark.read.schema(CHANGES).parquet(*versions) if versions else spark.createDataFrame([], CHANGES)
    return changed.groupBy("part", "mask").agg(F.sum("documents").alias("documents")).where("documents > 0")


def _steps() -> Column:
    """Each step of each order of the filters: the bit of its own filter and those of the filters before it."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[k] for k in order)
        steps += [
            {"filter_order": name, "step": at + 1, "own": 1 << k, "earlier": sum(1 << j for j in order[:at])}
            for at, k in enumerate(order)
        ]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")


def filter_orders(masks: DataFrame) -> DataFrame:
    """What each filter does at each place in each order, from counts per part and mask.

    One row per part, filter_order and step: kept after the step, removed by it,
    redundant (failing its filter but gone before), unique_fails (failing no other
    filter), good_lost and toxic_lost (removed with that label), and shapley: what the filter
    removes, summed over all orders.
    """
    steps = masks.select("part", "mask", "documents", F.explode(_steps()).alias("at")).select("*", "at.*")
    failed = F.col("mask").bitwiseAND(F.lit((1 << len(FILTERS)) - 1))
    fails = failed.bitwiseAND(F.col("own")) != 0
    gone = failed.bitwiseAND(F.col("earlier")) != 0
    labelled = lambda bit: F.col("mask").bitwiseAND(F.lit(bit)) != 0
    count = lambda condition: F.sum(F.when(condition, F.col("documents")).otherwise(0)).cast("long")
    # A document is removed by each of its failed filters in equally many orders.
    orders = F.lit(math.factorial(len(FILTERS))) / F.bit_count(failed)
    return steps.groupBy("part", "filter_order", "step").agg(
        count(~fails & ~gone).alias("kept"),
        count(fails & ~gone).alias("removed"),
        count(fails & gone).alias("redundant"),
        count(failed == F.col("own")).alias("unique_fails"),
        count(fails & ~gone & labelled(GOOD)).alias("good_lost"),
        count(fails & ~gone & labelled(TOXIC)).alias("toxic_lost"),
        F.sum(F.when(fails, F.col("documents") * orders.cast("long")).otherwise(0)).cast("long").alias("shapley"),
    )


def filter_interactions(spark: SparkSession, folder: str, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """The audit of all documents, read as a stream of files in about ``micro_batches`` micro-batches."""
    table = read_table(spark, folder, "documents")
    files = math.ceil(len(table.inputFiles()) / micro_batches)
    path = f"{folder.rstrip('/')}/documents.parque[t]"  # a pattern, as a stream takes no single file
    docs = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, files)).parquet(path)
    root = run_dir(spark, "filter_interactions")
    buckets = math.ceil(table.count() / BUCKET_DOCUMENTS)
    return filter_orders(count_masks(docs, read_table(spark, folder, "labels"), root, max(1, buckets)))
