from __future__ import annotations

import random

import pytest

from plantpulse.llm.neardup import components, group_near_duplicates, shingles, signature

COLUMNS = "doc_id long, text string, set_id int"


def brute(rows, width, percent):
    """Groups found by comparing every pair of documents word by word."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= percent * len(x | sets[j]):
                root[find(i)] = find(j)
    least: dict = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, data_root, width):
    draw = random.Random(7)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(150).collect()]
    # Made-up copies: of one text with ever more changed words, so that many pairs lie near the limit.
    words = [f"w{draw.randrange(500)}" for _ in range(150)]
    for i in range(120):
        copy = list(words)
        for _ in range(i % 9):
            copy[draw.randrange(150)] = f"x{draw.randrange(10**6)}"
        rows.append((10_000 - i, " ".join(copy)))
    rows += [(5, None), (20_000, ""), (20_001, "One"), (20_002, "one\n"), (20_003, "a b c"), (20_004, "a b"), rows[0], (rows[0][0], "another text")]
    got = group_near_duplicates(spark.createDataFrame([(*r, 1) for r in rows], COLUMNS), width).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute(rows, width, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_no_rows(spark):
    assert group_near_duplicates(spark.createDataFrame([], COLUMNS)).collect() == []


def test_components_follow_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501)], "a long, b long")
    assert {r.id: r.root for r in components(chain).collect()} == {**dict.fromkeys(range(101), 0), 500: 500, 501: 500}


def test_sketches_tell_high_similarities():
    words = [f"w{i}" for i in range(2000)]
    _, left = signature(shingles(" ".join(words), 1))
    for changed in (0, 100, 222):
        _, right = signature(shingles(" ".join(words[changed:] + [f"x{i}" for i in range(changed)]), 1))
        differing = sum(bin(int(x)).count("1") for x in (left ^ right).view("uint64"))
        import math

        estimate = 1 + 512 / (4 * 128) * math.log(1 - 2 * differing / 512)
        assert abs(estimate - (2000 - changed) / (2000 + changed)) < 0.12
