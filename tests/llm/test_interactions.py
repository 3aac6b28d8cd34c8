from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from plantpulse.llm.interactions import count_masks, filter_interactions, filter_orders

DOCS = "doc_id long, text string, lang string, mask int, part string"


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }
    return {name for name, failed in checks.items() if failed}


def brute(docs, labels):
    """Each order of the filters applied to every document, one filter after the other."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    least: dict = {}
    for i, text, _ in docs:
        least[text or ""] = min(i, least.get(text or "", i))
    failed = [(i, lang or "", fails(text or "") | ({"E"} if least[text or ""] < i else set())) for i, text, lang in docs]
    rows, removed_by = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {part for _, part, _ in failed}:
            left = [(i, f) for i, p, f in failed if p == part]
            for step, name in enumerate(order, 1):
                out = [i for i, f in left if name in f]
                every = [f for _, p, f in failed if p == part and name in f]
                left = [(i, f) for i, f in left if name not in f]
                unique = sum(len(f) == 1 for f in every)
                lost = len(good & set(out)), len(toxic & set(out))
                rows[part, order, step] = [len(left), len(out), len(every) - len(out), unique, *lost]
                removed_by[part, name] += len(out)
    return sorted((*key, *row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def stream(spark, batches, folder):
    """The rows of ``batches`` as a stream that delivers them one batch after the other."""
    for at, rows in enumerate(batches):
        spark.createDataFrame(rows, DOCS).coalesce(1).write.mode("append").parquet(f"{folder}/{at}")
    return spark.readStream.schema(DOCS).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")


def test_smaller_ids_in_later_batches_take_masks_back(spark, scratch):
    draw = random.Random(5)
    many = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", " ", many, many + " #", many.upper(), "a b " * 150, "A$ " * 210, "é" * 9, "x " * 199 + "y", "Z" * 100_000]
    docs = [(i, draw.choice(texts), draw.choice(["en", None, "", "de"])) for i in range(90)]
    draw.shuffle(docs)  # so that smaller ids arrive later
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 120, 2)]
    rows = [(*doc, 3, "x") for doc in docs]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    source = stream(spark, [rows[:30], rows[30:60]], f"{scratch}/in")
    count_masks(source, marks, f"{scratch}/out").collect()
    stream(spark, [[], [], rows[60:]], f"{scratch}/in")  # more arrives, and the audit goes on
    got = filter_orders(count_masks(source, marks, f"{scratch}/out"))
    assert sorted(map(tuple, got.collect())) == brute(docs, labels)


def test_repeated_rows_and_rows_without_an_id_are_repeats(spark, scratch):
    rows = [(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (None, "b", "en"), (None, "b", "en")]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    masks = count_masks(stream(spark, [[(*r, 0, "") for r in part] for part in (rows, rows[:1])], f"{scratch}/in"), labels, f"{scratch}/out")
    assert sorted(map(tuple, masks.collect())) == [("en", 1, 2), ("en", 17, 4)]


def test_empty_table(spark, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = stream(spark, [[]], f"{scratch}/in")
    assert filter_orders(count_masks(docs, labels, f"{scratch}/out")).collect() == []


def test_all_documents_of_a_folder(spark, data_root):
    folder = f"{data_root}/odd"
    docs = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    labels = [(r.doc_id, r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()]
    assert sorted(map(tuple, filter_interactions(spark, folder).collect())) == brute(docs, labels)
