from __future__ import annotations

import random
import re

from plantpulse.llm.contamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, n_words int, digest string, items int"
ITEMS = "item_id long, text string, doc_id int"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    """Hit words and items of a text, by comparing each window at each place."""
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(10, len(theirs))
        for i in range(len(theirs) - size + 1 if theirs else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == theirs[i : i + size]:
                    hit |= set(range(at, at + size))
                    found.add("" if item is None else str(item))
    return len(own), sorted(hit), sorted(found)


def cases():
    draw = random.Random(3)
    say = lambda n: " ".join(draw.choice(["an", "Bo", "çé", "9", "d", "É"]) for _ in range(n))
    items = [(i, say(draw.choice([1, 2, 3, 9, 10, 11, 30]) + 4 * (i % 2))) for i in range(12)]
    items += [(20, " ".join(["la"] * 14)), (21, None), (22, "..."), (None, say(25)), (3, say(15)), (23, items[7][1])]
    texts = [None, "", "-", "la " * 40, "x" * 50_000, items[5][1].upper()]
    for _ in range(40):
        inner = draw.choice([t for _, t in items if t]).split()
        cut = draw.randrange(len(inner) + 1)
        texts.append(f"{say(30)}, q {' - '.join(inner[:cut])}. {' '.join(inner[cut:])} {say(3)}")
    rows = [(i, text) for i, text in enumerate(texts)]
    return items, [*rows, (7, texts[9]), rows[8], rows[8], (None, texts[10])]


def test_found_passages_equal_a_comparison_at_every_place(spark):
    items, rows = cases()
    docs = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in rows], DOCS)
    bench = spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS)
    key = lambda row: (row[0] is None, row[0] or 0, row[1:])
    expected = sorted(((i, *brute(t, items)) for i, t in rows), key=key)
    assert sum(bool(row[2]) for row in expected) > 20
    for block_bytes in (1 << 20, 60):  # all items at once, and in many blocks
        got = find_passages(docs, bench, block_bytes=block_bytes).collect()
        spread = [(r.doc_id, r.n_words, [w for a, b in zip(r.hit_from, r.hit_to) for w in range(a, b)], r["items"]) for r in got]
        assert sorted(spread, key=key) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 1, "x", 2)], DOCS)
    none = spark.createDataFrame([], ITEMS)
    assert [tuple(r) for r in find_passages(docs, none).collect()] == [(1, 2, [], [], [])]
    assert find_passages(docs.limit(0), spark.createDataFrame([(1, "a b", 0)], ITEMS)).collect() == []
