"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm import lines, mixing, neardup, packing, perplexity
from plantpulse.llm.common import by_keys, stored
from plantpulse.sources.tables import read_table


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not read like trusted text of their language."""
    judged = perplexity.judge_quality(docs, read_table(spark, sf_dir, "labels"))
    rejected = stored(judged.where("not kept").select("key_id", "key_hash"), "rejected")
    keyed = docs.select(F.struct("*").alias("doc"), *perplexity.row_key())
    return by_keys(keyed, rejected, "left_anti").select("doc.*")


def keep_sound(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that a source repeats too often; drop documents that fail the quality rules.

    Near copies of a document don't count, so that a text copied often isn't taken for a template.
    """
    repeats = stored(neardup.group_near_duplicates(docs).where("not kept").select("doc_id"), "repeats")
    cleaned = lines.clean_documents(docs, with_text=True, repeats=repeats).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return cleaned.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    copies = neardup.group_near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return by_keys(docs, stored(copies, "copies"), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Order documents for training, each as often as its source's target asks for.

    A document that the mix takes in part stays whole if that is half or more of it.
    """
    mixed = mixing.mix_documents(docs, carry=docs.columns)
    copies = F.filter("copies", lambda copy: 2 * copy["words"] >= F.col("size"))
    copies = mixed.select("doc_id", "doc", F.explode_outer(copies).alias("copy")).where("copy is not null")
    placed = copies.select("doc_id", "doc", F.col("copy.position").alias("position"))
    return mixing.in_training_order(placed, "position").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents, as read from files, into training sequences of token ids.

    Sorted by ``position``, sequences come in the order of the mix.
    """
    placed = docs.withColumn("position", mixing.file_order())
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    return packing.pack_documents(placed, tokenizer, position="position")


STAGES = [
    ("quality classifier", keep_fluent),
    ("quality rules", keep_sound),
    ("near-duplicates", keep_distinct),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
