"""Benchmark passages in documents: a prefix-filtered join of rare word runs, then word-by-word comparison.

Every item is cut into windows of ten successive words. A document holds a window
only if it holds all of the window's short word runs, so the rarest of them alone has to
be looked for: the runs are ordered by the number of documents that hold them, and each
window is joined on its first one. Where that run stands, the window has one possible
place, which must lie inside the text and is then compared word by word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.sources.tables import read_table

WINDOW = 10
RUN = 3
# Items are looked for in blocks of about so many bytes of text, one pass over the documents each.
BLOCK_BYTES = 32 << 20
# Windows compared at a time.
STEP = 1 << 17

# Lower-cases A-Z and turns every other ASCII character that is no digit into a space.
_KEPT = string.ascii_lowercase + string.digits
WORD_BYTES = bytes(
    ord(chr(code).lower()) if code >= 0x80 or chr(code).lower() in _KEPT else 0x20 for code in range(0x80)
) + bytes(range(0x80, 0x100))
FOUND = "doc_id long, n_words long, hit_from array<long>, hit_to array<long>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(WORD_BYTES).split()


def run_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` word numbers."""
    hashes = np.zeros(max(0, len(ids) - width + 1), dtype=np.uint64)
    for k in range(width):
        hashes = (hashes ^ ids[k : k + len(hashes)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


@dataclass
class Windows:
    """The distinct windows of a block of items, with the runs of words that they consist of."""

    vocabulary: dict[bytes, int]  # word numbers from 1
    words: np.ndarray  # one row of word numbers per window, padded with 0
    lengths: np.ndarray
    items: list[list[str]]  # of each window
    runs: dict[int, np.ndarray]  # sorted distinct run hashes, by width

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The words as numbers; 0 for words that no item has."""
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), dtype=np.int32, count=len(words))


def windows_of(items: list[tuple[str, bytes]], window: int = WINDOW) -> Windows:
    """Cut items into windows; an item shorter than a window is one window, an item without words none."""
    vocabulary: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        numbers = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in words_of(text)]
        for at in range(max(1, len(numbers) - window + 1) if numbers else 0):
            holders.setdefault(tuple(numbers[at : at + window]), set()).add(item)
    words = np.zeros((len(holders), window), dtype=np.int32)
    for row, numbers in zip(words, holders, strict=True):
        row[: len(numbers)] = numbers
    lengths = (words > 0).sum(axis=1)
    runs = {}
    for width in {min(RUN, n) for n in lengths.tolist()}:
        own = [run_hashes(row[:n], width) for row, n in zip(words, lengths, strict=True) if min(RUN, n) == width]
        runs[width] = np.unique(np.concatenate(own))
    return Windows(vocabulary, words, lengths, [sorted(found) for found in holders.values()], runs)


def known_runs(windows: Windows, numbers: np.ndarray, width: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a text has one of ``runs`` (sorted hashes), and which."""
    inside = np.ones(max(0, len(numbers) - width + 1), dtype=bool)
    for k in range(width):
        inside &= numbers[k : k + len(inside)] > 0
    places = np.flatnonzero(inside)
    hashes = run_hashes(numbers, width)[places]
    found = np.searchsorted(runs, hashes)
    same = runs[np.minimum(found, len(runs) - 1)] == hashes
    return places[same], found[same]


def run_frequencies(docs: DataFrame, block) -> dict[int, np.ndarray]:
    """Number of documents that hold each run of a broadcast block of windows, by width."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = block.value
        held = {width: np.zeros(len(runs), dtype=np.int64) for width, runs in windows.runs.items()}
        for batch in batches:
            for text in batch["text"]:
                numbers = windows.numbers(words_of(text))
                for width, runs in windows.runs.items():
                    held[width][np.unique(known_runs(windows, numbers, width, runs)[1])] += 1
        for width, documents in held.items():
            run = np.flatnonzero(documents)
            yield pd.DataFrame({"width": width, "run": run, "documents": documents[run]})

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "width int, run long, documents long")
    frequencies = {width: np.zeros(len(runs), dtype=np.int64) for width, runs in block.value.runs.items()}
    for row in counts.groupBy("width", "run").agg(F.sum("documents").alias("documents")).collect():
        frequencies[row["width"]][row["run"]] = row["documents"]
    return frequencies


@dataclass
class Prefixes:
    """Each window's rarest run, grouped by run: windows[starts[i]:starts[i + 1]] are looked for at runs[i]."""

    runs: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray  # of the run inside the window


def rarest_runs(windows: Windows, frequencies: dict[int, np.ndarray]) -> dict[int, Prefixes]:
    """The run to look for of every window, by width: the one in the fewest documents."""
    chosen: dict[int, list[tuple[int, int, int]]] = {width: [] for width in windows.runs}
    for at, (row, n) in enumerate(zip(windows.words, windows.lengths, strict=True)):
        width = min(RUN, int(n))
        runs = np.searchsorted(windows.runs[width], run_hashes(row[:n], width))
        offset = int(np.argmin(frequencies[width][runs]))
        chosen[width].append((int(runs[offset]), at, offset))
    prefixes = {}
    for width, rows in chosen.items():
        run, window, offset = np.array(sorted(rows), dtype=np.int64).T
        used, starts = np.unique(run, return_index=True)
        prefixes[width] = Prefixes(windows.runs[width][used], np.append(starts, len(run)), window, offset)
    return prefixes


def occurrences(windows: Windows, prefixes: dict[int, Prefixes], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows stand in a text (first word), and which."""
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
    for width, prefix in prefixes.items():
        places, runs = known_runs(windows, numbers, width, prefix.runs)
        sizes = prefix.starts[runs + 1] - prefix.starts[runs]
        ends = np.cumsum(sizes)
        first = 0
        while first < len(places):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + STEP)))
            size = sizes[first:last]
            row = np.repeat(prefix.starts[runs[first:last]] - np.cumsum(size) + size, size) + np.arange(size.sum())
            window, start = prefix.windows[row], np.repeat(places[first:last], size) - prefix.offsets[row]
            fits = (start >= 0) & (start + windows.lengths[window] <= len(numbers))
            window, start = window[fits], start[fits]
            for k in range(windows.words.shape[1]):
                word = windows.words[window, k]
                same = (word == 0) | (word == numbers[np.minimum(start + k, len(numbers) - 1)])
                window, start = window[same], start[same]
            found.append((start, window))
            first = last
    return np.concatenate([start for start, _ in found]), np.concatenate([window for _, window in found])


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans joined."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)] if len(ends) else ends


def _matched(docs: DataFrame, block, prefixes) -> DataFrame:
    """One row per document with the words that the block's windows cover (see FOUND), and the text's digest."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows, looked_for = block.value, prefixes.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                numbers = windows.numbers(words_of(text))
                start, window = occurrences(windows, looked_for, numbers)
                items = {item for at in np.unique(window).tolist() for item in windows.items[at]}
                rows.append((len(numbers), *_spans(start, start + windows.lengths[window]), sorted(items)))
            found = pd.DataFrame(rows, columns=["n_words", "hit_from", "hit_to", "items"])
            found.insert(0, "digest", batch["digest"].to_numpy())
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield found

    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("digest"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(match, f"digest long, {FOUND}")


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, bytes]]]:
    """The items as (id, text) in blocks of bounded size; one block is in memory at a time."""
    block, size = [], 0
    named = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    for item, text in items.where("text is not null").select(named, F.col("text").cast("binary")).toLocalIterator():
        block.append((item, bytes(text)))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find the windows of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Returns one row per row of ``docs``: doc_id, n_words, hit_from and hit_to
    (the spans of words that windows cover, from 0, ends excluded, apart from each
    other) and items (the ids of the items whose windows occur, as sorted text).

    A null or empty text has no words. Items without words occur nowhere, an item
    without an id is named '', and rows that share an item_id are one item. Repeated
    rows of ``docs`` each get their result; other columns are left alone.
    """
    context = docs.sparkSession.sparkContext
    found = None
    for texts in item_blocks(items, block_bytes):
        block = context.broadcast(windows_of(texts, window))
        prefixes = context.broadcast(rarest_runs(block.value, run_frequencies(docs, block)))
        matched = _matched(docs, block, prefixes)
        if found is None:
            found = matched
            continue
        # Equal rows have equal spans, so one row per document is enough of what a further block adds.
        more = matched.where(F.size("items") > 0).dropDuplicates(["digest"])
        more = more.select("digest", *[F.col(c).alias(f"more_{c}") for c in ("hit_from", "hit_to", "items")])
        found = found.join(more, "digest", "left").select("digest", "doc_id", "n_words", *_joined())
    return found.drop("digest")


def _joined() -> list[Column]:
    """Two sets of spans and items as one."""
    spans = F.array_sort(
        F.concat(
            F.arrays_zip(F.col("hit_from").alias("a"), F.col("hit_to").alias("b")),
            F.coalesce(F.arrays_zip(F.col("more_hit_from").alias("a"), F.col("more_hit_to").alias("b")), F.array()),
        )
    )

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(last["a"].alias("a"), F.greatest(last["b"], span["b"]).alias("b"))),
        )
        return F.when(F.size(done) == 0, F.array(span)).when(last["b"] >= span["a"], longer).otherwise(F.concat(done, F.array(span)))

    union = F.aggregate(spans, F.filter(spans, lambda _: F.lit(False)), add)
    items = F.array_sort(F.array_union("items", F.coalesce("more_items", F.array().cast("array<string>"))))
    return [union["a"].alias("hit_from"), union["b"].alias("hit_to"), items.alias("items")]


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    covered = F.aggregate(F.zip_with("hit_from", "hit_to", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
        "hit_from",
        "hit_to",
    )
