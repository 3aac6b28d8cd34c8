"""Ranked lexical search: the exact best documents for each item, found through ball trees.

A document is a sparse vector with a saturating value per term, an item one with the
terms' weights, and the score is their inner product in whole numbers. Each task arranges
its documents in ball trees. No document in a ball scores more than the ball's centre
plus its radius times the item's length. Documents are sparse and lie far apart, so the
radius along each of the item's own terms often sets a lower limit. Subtrees below an item's
fiftieth score so far are skipped, the most promising ones being opened first.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.sources.tables import read_table

TOP = 50
# Items are searched for in blocks of about so many distinct terms, two passes over the documents each.
BLOCK_TERMS = 4096
LEAF = 32
# Values held by one tree: its documents times the block's terms.
TREE_VALUES = 1 << 22
NO_ID = (1 << 63) - 1

# Lower-cases A-Z and turns every other ASCII character but digits into a space.
_KEPT = string.ascii_lowercase + string.digits
TERM_BYTES = bytes(ord(chr(code).lower()) if chr(code).lower() in _KEPT else 0x20 for code in range(0x80)) + bytes(
    range(0x80, 0x100)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Items:
    """A block of items over a common vocabulary."""

    ids: list
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]  # distinct term numbers of each item

    def numbers(self, terms: list[bytes]) -> np.ndarray:
        """Those of ``terms`` that any item has, as numbers."""
        found = np.fromiter(map(self.vocabulary.get, terms, repeat(-1)), dtype=np.int64, count=len(terms))
        return found[found >= 0]


def item_blocks(items: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[Items]:
    """Items in blocks of bounded vocabulary; one block is in memory at a time."""
    block = Items([], {}, [])
    texts = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").cast("binary"))
    for item, text in texts.toLocalIterator():
        distinct = dict.fromkeys(terms_of(bytes(text)))
        block.ids.append(item)
        block.terms.append(np.array([block.vocabulary.setdefault(t, len(block.vocabulary)) for t in distinct], dtype=np.int64))
        if len(block.vocabulary) >= block_terms:
            yield block
            block = Items([], {}, [])
    if block.ids:
        yield block


def corpus_counts(docs: DataFrame, block) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of a broadcast block."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = block.value
        held, documents, length = np.zeros(len(items.vocabulary), dtype=np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text)
                documents += bool(terms)
                length += len(terms)
                held[np.unique(items.numbers(terms))] += 1
        yield pd.DataFrame({"term": np.arange(-2, len(held)), "n": np.concatenate([[documents, length], held])})

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "term long, n long")
    totals = dict.fromkeys(range(-2, len(block.value.vocabulary)), 0)
    totals |= {row["term"]: row["n"] for row in counts.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return totals.pop(-2), totals.pop(-1), np.array(list(totals.values()), dtype=np.int64)


def term_weights(documents: int, held: np.ndarray) -> np.ndarray:
    """Whole-number weight of each term: the rarer, the higher."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], dtype=np.int64)


def term_values(numbers: np.ndarray, n_terms: int, documents: int, length: int, size: int) -> np.ndarray:
    """A document's value for each of ``size`` terms: it grows with the term's count and falls with the text's length."""
    counts = np.bincount(numbers, minlength=size)
    held = np.flatnonzero(counts)
    damping = 100 - 50 + (50 * n_terms * documents) // length
    values = np.zeros(size)
    values[held] = (1_000_000_000 * counts[held]) // (1000 * counts[held] + 20 * damping)
    return values


@dataclass
class BallTree:
    """Documents in the order of the leaves; node k has the children 2k + 1 and 2k + 2, if it has any."""

    values: np.ndarray  # one column per document
    ids: np.ndarray
    first: list[int]
    last: list[int]
    centres: np.ndarray
    radii: np.ndarray
    reaches: np.ndarray  # how far a ball's documents lie above its centre, term by term

    def is_leaf(self, node: int) -> bool:
        return 2 * node + 1 >= len(self.first)


def build_tree(values: np.ndarray, ids: np.ndarray, scale: np.ndarray) -> BallTree:
    """Halve the documents (rows of ``values``) again and again, each time between two that lie far apart."""
    points = values * scale
    squares = (points**2).sum(axis=1)
    order = np.arange(len(points))
    levels = max(0, math.ceil(math.log2(max(1, len(points)) / LEAF)))
    first, last, centres, radii, reaches = [], [], [], [], []
    for node in range(2 ** (levels + 1) - 1):
        if node == 0:
            low, high = 0, len(points)
        else:
            parent = (node - 1) // 2
            middle = (first[parent] + last[parent]) // 2
            low, high = (first[parent], middle) if node % 2 else (middle, last[parent])
        own = points[order[low:high]]
        centre = own.mean(axis=0)
        size = squares[order[low:high]]
        away = size - 2 * (own @ centre) + centre @ centre
        first.append(low)
        last.append(high)
        centres.append(centre)
        radii.append(math.sqrt(max(0.0, away.max()) + 1e-9 * size.max()))  # more than rounding can take away
        reaches.append(own.max(axis=0) - centre)
        if node < 2**levels - 1:
            pivot = own[away.argmax()]
            other = own[(size - 2 * (own @ pivot)).argmax()]
            order[low:high] = order[low:high][np.argsort(own @ (other - pivot), kind="stable")]
    leaves = np.ascontiguousarray(values[order].T)
    return BallTree(leaves, ids[order], first, last, np.array(centres), np.array(radii), np.array(reaches))


class BestDocuments:
    """The highest scores of each item so far, equal ones by ascending document id."""

    def __init__(self, items: Items, weights: np.ndarray, top: int) -> None:
        self.items, self.weights = items, weights
        self.scores = np.zeros((len(items.ids), top))
        self.ids = np.full((len(items.ids), top), NO_ID)
        self.scale = np.sqrt(weights)
        self.asked = np.zeros((len(weights), len(items.ids)))
        for at, terms in enumerate(items.terms):
            self.asked[terms, at] = self.scale[terms]
        self.lengths = np.sqrt((self.asked**2).sum(axis=0))
        self.opened = self.leaves = 0

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores >= self.scores[item, -1]) & (scores > 0)
        if good.any():
            scores, ids = np.append(self.scores[item], scores[good]), np.append(self.ids[item], ids[good])
            best = np.lexsort((ids, -scores))[: self.scores.shape[1]]
            self.scores[item], self.ids[item] = scores[best], ids[best]

    def search(self, tree: BallTree) -> None:
        """Add the documents of a tree, without opening balls that hold none of an item's best."""
        limits = tree.centres @ self.asked + np.minimum(tree.radii[:, None] * self.lengths, tree.reaches @ self.asked)
        # Rounding stays far below these margins, so no limit is too low.
        limits = limits * (1 + 1e-9) + 1
        queue: list[tuple[float, int, np.ndarray]] = []

        def offer(node: int, items: np.ndarray) -> None:
            ahead = limits[node, items] - self.scores[items, -1]
            if (ahead >= 0).any():
                heappush(queue, (-ahead.max(), node, items[ahead >= 0]))

        offer(0, np.arange(len(self.items.ids)))
        self.leaves += len(self.items.ids) * (len(tree.first) + 1) // 2
        while queue:
            _, node, items = heappop(queue)
            items = items[limits[node, items] >= self.scores[items, -1]]
            if not tree.is_leaf(node):
                offer(2 * node + 1, items)
                offer(2 * node + 2, items)
                continue
            self.opened += len(items)
            values, ids = tree.values[:, tree.first[node] : tree.last[node]], tree.ids[tree.first[node] : tree.last[node]]
            for item in items.tolist():
                terms = self.items.terms[item]
                # Whole numbers below 2**53, so that the product is exact.
                self.add(item, self.weights[terms] @ values[terms], ids)


def _searched(docs: DataFrame, block, counts, top: int) -> DataFrame:
    """Each task's best documents for every item of a block, as (item, doc_id, score)."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = block.value
        documents, length, held = counts.value
        best = BestDocuments(items, term_weights(documents, held).astype(float), top)
        size, rows, ids = len(held), [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                terms = terms_of(text)
                numbers = items.numbers(terms)
                if len(numbers):
                    rows.append(term_values(numbers, len(terms), documents, length, size))
                    ids.append(doc_id)
                if rows and len(rows) * size >= TREE_VALUES:
                    best.search(build_tree(np.array(rows), np.array(ids), best.scale))
                    rows, ids = [], []
        if rows:
            best.search(build_tree(np.array(rows), np.array(ids), best.scale))
        item, place = np.nonzero(best.scores)
        yield pd.DataFrame({"item": item, "doc_id": best.ids[item, place], "score": best.scores[item, place].astype(np.int64)})

    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Rank ``docs`` (doc_id, text) for each of ``items`` (item_id, text): item_id, rank, doc_id and score.

    Every item gets its ``top`` highest scores above 0, or all, if there are fewer;
    equal scores come by ascending doc_id, with rows that have none last.

    A null or empty text has no terms and no score. Rows that share an item_id are
    one item with the terms of all; items without terms find nothing. Repeated rows of ``docs``
    rank one after the other. Other columns are left alone.
    """
    spark = docs.sparkSession
    item_type = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    for texts in item_blocks(items, block_terms):
        block = spark.sparkContext.broadcast(texts)
        counts = corpus_counts(docs, block)
        if not counts[1]:
            break
        scored = _searched(docs, block, spark.sparkContext.broadcast(counts), top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(texts.ids)), f"item long, item_id {item_type}")
        found = found.unionByName(
            ranked.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
        )
    return found


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty best documents for each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
