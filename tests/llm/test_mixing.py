from __future__ import annotations

from plantpulse.llm.mixing import mix_documents, source_targets

COLUMNS = "doc_id long, text string, source string, size int"


def test_targets_stop_at_twice_a_source_and_share_out_the_rest(spark):
    sizes = spark.createDataFrame(
        [(False, "a", 10), (False, "b", 100), (False, "c", 100), (True, "", 90)], "absent boolean, source string, source_size long"
    )
    got = {(r.absent, r.source): round(r.target, 6) for r in source_targets(sizes).collect()}
    # 450 words: a fills at 20, the null source (weight 5 again) at 180; b and c split 250 as 2 to 1.
    assert got == {(False, "a"): 20.0, (True, ""): 180.0, (False, "b"): round(250 * 2 / 3, 6), (False, "c"): round(250 / 3, 6)}


def test_every_source_meets_its_target_and_reruns_agree(spark):
    # Made-up rows: repeated rows, ties, a null text, a null source, a clashing column.
    rows = [(i % 40, "w " * (i % 13), "s%d" % (i % 3) if i % 5 else None, 7) for i in range(200)] + [(900, None, "s0", 7), (None, "x y", "s1", 7)]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = mix_documents(docs, carry=["size", "text"]).collect()
    assert len(got) == len(rows)
    by_source: dict = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size and r.size == len((r.doc.text or "").split())
        assert r.taken == sum(c.words for c in r.copies) and all(0 <= c.position <= 1 for c in r.copies)
        total = by_source.setdefault((r.source_size, r.target), [0])
        total[0] += r.taken
    assert all(abs(taken - target) <= 1 for (_, target), [taken] in by_source.items())
    key = lambda r: (str(r.doc_id), r.size, r.taken, str(r.copies))
    again = mix_documents(docs.repartition(5), carry=["size", "text"]).collect()
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_ramps_move_words_along_training(spark):
    docs = spark.createDataFrame([(i, "a b c", "fades" if i % 2 else "grows", 0) for i in range(400)], COLUMNS)
    got = mix_documents(docs, carry=["source"], weights=(1,), ramps=(-0.8, 0.8), share=1.0).collect()
    mean = lambda name: sum(r.copies[0].position for r in got if r.doc.source == name) / 200
    assert mean("fades") < 0.4 < 0.6 < mean("grows")


def test_no_rows(spark):
    assert mix_documents(spark.createDataFrame([], COLUMNS)).collect() == []
    assert mix_documents(spark.createDataFrame([(1, None, None, 1)], COLUMNS)).first().taken == 0
