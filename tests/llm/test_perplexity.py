from __future__ import annotations

import math

from pyspark.sql import functions as F

from plantpulse.llm import perplexity
from plantpulse.llm.perplexity import fit_model, judge_quality, score_documents


def test_probabilities_add_up_and_shards_agree(spark, monkeypatch):
    texts = ["the cat sat on the mat", "the dog sat on the log", "a cat and a dog", None, "é"] * 3 + ["one more line of text"]
    model = fit_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    # After any context, known or not, the 256 possible next bytes share one unit of probability.
    for context in ("the ", "on t", "zzzz"):
        docs = spark.createDataFrame([(i, context + chr(i)) for i in range(128)] + [(200, context)], "doc_id long, text string")
        got = {r.key_id: r.surprise for r in score_documents(docs, model).collect()}
        ascii_share = sum(math.exp(got[200] - got[i]) for i in range(128))
        assert 0.5 < ascii_share < 1 + 1e-9
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")
    whole = {r.key_id: r.surprise for r in score_documents(docs, model).collect()}
    monkeypatch.setattr(perplexity, "SHARD_ROWS", model.count() // 3)
    cut = {r.key_id: r.surprise for r in score_documents(docs, model).collect()}
    assert cut.keys() == whole.keys() and all(abs(cut[i] - whole[i]) < 1e-6 for i in whole)


def test_held_out_labels_are_told_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic = 0")
    held_out = F.col("doc_id") % 2 == 1
    judged = judge_quality(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id")
    rates = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.99 and rates[0] < 0.15


def test_clean_text_of_languages_with_few_or_no_labels_is_kept(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("lang in ('en', 'es', 'de')")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality = 1 and toxic = 0")
    clean = labels.join(docs.select("doc_id", "lang"), "doc_id")
    few = clean.where("lang = 'es'").orderBy("doc_id").limit(70)
    known = clean.where("lang = 'en'").unionByName(few).select(*labels.columns)
    unseen = judge_quality(docs, known).join(clean.select("doc_id"), "doc_id").join(known, "doc_id", "left_anti")
    rates = {r.lang: r.kept for r in unseen.groupBy("lang").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates["de"] == 1 and rates["es"] > 0.98


def test_odd_rows(spark):
    columns = "doc_id long, text string, lang string, kept int"
    docs = spark.createDataFrame([(1, None, "en", 1), (2, "", None, 1), (3, "word", None, 1), (3, "word", None, 1), (None, "x", "en", 1)], columns)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {(r.doc_id, r.n_bytes): r.kept for r in judge_quality(docs, labels).collect()}
    assert got == {(1, 0): False, (2, 0): False, (3, 4): True, (None, 1): True}
    assert judge_quality(docs.limit(0), labels).collect() == []
