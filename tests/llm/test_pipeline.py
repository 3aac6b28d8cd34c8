from __future__ import annotations

import corpus_pipeline
from plantpulse.llm.mixing import file_order, in_training_order


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0").collect()}
    long_ones = {r.doc_id for r in docs.where("n_chars > 600").collect()} & good
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.dtypes == docs.dtypes
        path = f"{spark.sparkContext._jsc.sc().getCheckpointDir().get()}/{name.replace(' ', '-')}"
        found.write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
        if "quality" in name:
            assert len(long_ones - {r.doc_id for r in docs.collect()}) <= 0.02 * len(long_ones)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}
    assert max(r.offset + r.length for r in packed) <= 4096


def test_sequences_keep_the_order_of_the_mix(spark, scratch):
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, f"{i} word " * 3000, "en", "a", 1) for i in range(60)], columns)
    order = (docs["doc_id"] * 7) % 60
    in_training_order(docs.withColumn("at", order), "at").drop("at").write.parquet(f"{scratch}/mixed")
    packed = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch}/mixed"), scratch)
    packed.repartition(5).write.parquet(f"{scratch}/packed")
    first: dict = {}
    for row in spark.read.parquet(f"{scratch}/packed").orderBy("position", "sequence_id", "offset").collect():
        first.setdefault(row.sequence_id, row.position)
    assert list(first.values()) == sorted(first.values()) and len(set(first.values())) > 20
    mixed = spark.read.parquet(f"{scratch}/mixed").select("doc_id", file_order().alias("at")).orderBy("at").collect()
    assert [r.doc_id * 7 % 60 for r in mixed] == list(range(60))
