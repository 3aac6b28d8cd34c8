from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from plantpulse.llm import lexical
from plantpulse.llm.lexical import BestDocuments, Items, best_documents, build_tree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score int, rank string, item long"
ITEMS = "item_id long, text string, doc_id int"


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(docs, items, top):
    """Every document scored for every item with plain integers."""
    texts = [(i, Counter(terms(text))) for i, text in docs]
    texts = [(i, found, sum(found.values())) for i, found in texts if found]
    n, length = len(texts), sum(size for _, _, size in texts)
    held = Counter(term for _, found, _ in texts for term in found)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in asked.items():
        scores = []
        for doc_id, found, size in texts:
            damping = 100 - 50 + (50 * size * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * ((10**9 * found[t]) // (1000 * found[t] + 20 * damping))
                for t in wanted
                if found[t]
            )
            scores.append((-score, doc_id is None, doc_id))
        ranked = [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1) if score < 0]
        rows += ranked
    return sorted(rows, key=str)


def test_ranks_equal_scoring_every_document(spark, data_root, monkeypatch):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()]
    docs += [(9_000_000, "x " * 90_000 + docs[3][1]), (docs[7][0], docs[7][1]), (None, docs[8][1]), (9_000_001, None), (9_000_002, "-")]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/benchmark.parquet").collect()]
    items += [(None, docs[8][1]), (-1, None), (-2, "?"), (items[0][0], "und")]
    frame = spark.createDataFrame([(*d, 1, "x", 2) for d in docs], DOCS).repartition(3)
    asked = spark.createDataFrame([(*i, 0) for i in items], ITEMS)
    expected = brute(docs, items, 50)
    assert len(expected) > 1000
    for block_terms in (4096, 200):
        assert sorted(map(tuple, best_documents(frame, asked, block_terms=block_terms).collect()), key=str) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0, "", 1)], DOCS)
    items = spark.createDataFrame([(1, "a", 0)], ITEMS)
    assert best_documents(docs, items.limit(0)).collect() == []
    assert best_documents(docs.limit(0), items).collect() == []


@pytest.mark.parametrize("n", [1, 33, 900])
def test_trees_skip_balls_but_no_good_document(n):
    draw = np.random.default_rng(n)
    groups = draw.integers(0, 12, n)
    values = np.where(draw.random((n, 60)) < 0.2, draw.integers(1, 9, (n, 60)), 0.0)
    values[np.arange(n), 5 * groups] += 900  # each document leans on one term
    items = Items(list(range(12)), {}, [np.arange(5 * i, 5 * i + 5) for i in range(12)])
    best = BestDocuments(items, np.full(60, 7.0), 10)
    half = n // 2
    for part in (np.arange(half, n), np.arange(half)):
        best.opened = best.leaves = 0
        if len(part):
            best.search(build_tree(values[part], part, best.scale))
    for item, own in enumerate(items.terms):
        scores = 7 * values[:, own].sum(axis=1)
        ranked = sorted((-s, i) for i, s in enumerate(scores) if s)[:10]
        assert [(-s, i) for s, i in zip(best.scores[item], best.ids[item]) if s] == ranked
    if n == 900:
        assert best.opened < best.leaves / 2
