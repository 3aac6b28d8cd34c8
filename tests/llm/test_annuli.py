from __future__ import annotations

import math

import numpy as np

from plantpulse.llm import annuli


def brute(rows, k=10):
    found = []
    for q, x in rows.items():
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i) for i, y in rows.items() if i != q)[:k]
            found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(found)


def test_results_equal_a_full_search(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(annuli, "BLOCK", 64)
    monkeypatch.setattr(annuli, "QUERIES", 3)
    draw = np.random.default_rng(3)
    vectors = {i: (draw.normal(size=6) * (1 + i % 3)).tolist() for i in range(700)}
    vectors |= {i: vectors[1] for i in range(700, 1000)}  # many ties
    odd = [(2000, None), (2100, [None] * 6), (2200, [math.nan] * 6), (2300, [math.inf] * 6), (5, vectors[5])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = annuli.embedding_neighbours(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == brute({i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()})


def test_few_or_no_vectors(spark):
    columns = "vec_id long, vec array<long>"
    few = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [0, 1])], columns)
    assert sorted(map(tuple, annuli.top_products(few, few.where("vec_id = 0")).collect())) == [(0, 1, 1, 3), (0, 2, 2, 2)]
    assert annuli.top_products(few.limit(0), few).collect() == []
