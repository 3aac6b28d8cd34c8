"""Quality classifier: perplexity under an n-gram model of trusted text.

The model is an interpolated modified Kneser-Ney model over UTF-8 bytes, so it
needs no word list and serves every script. Counts and their joins run in Spark.
For scoring, the model is cut into shards of bounded size by the two bytes before
the predicted one; each shard adds its share to every document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import by_keys, stored
from plantpulse.sources.tables import read_table

ORDER = 5
SHARD_ROWS = 8_000_000
# A language's limit lies this many interquartile ranges above the upper quartile of trusted text.
FENCE = 4.0
# Short texts are judged as if this many bytes of typical text stood beside them.
PRIOR_BYTES = 200
# Fewer trusted documents than this say too little about their language to reject others.
MIN_TRUSTED = 50
CHUNK = 1 << 20
START = b"\n" * (ORDER - 1)


def _grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Packed n-grams of the texts, about a megabyte at a time, with the number of their text."""
    held, numbers, size = [], [], 0
    for number, text in enumerate(texts):
        data = START + (text or "").encode()
        for at in range(0, len(data) - len(START), CHUNK):
            part = np.frombuffer(data[at : at + CHUNK + len(START)], dtype=np.uint8).astype(np.int64)
            grams = np.zeros(len(part) - len(START), dtype=np.int64)
            for k in range(ORDER):
                grams = (grams << 8) | part[k : k + len(grams)]
            held.append(grams)
            numbers.append(np.full(len(grams), number))
            size += len(grams)
            if size >= CHUNK:
                yield np.concatenate(held), np.concatenate(numbers)
                held, numbers, size = [], [], 0
    if held:
        yield np.concatenate(held), np.concatenate(numbers)


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each packed n-gram occurs in ``texts`` (text), as (gram, count)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = pd.Series(dtype=np.int64)
        for batch in batches:
            for grams, _ in _grams(list(batch["text"])):
                found = pd.Series(*np.unique(grams, return_counts=True)[::-1])
                total = total.add(found, fill_value=0).astype(np.int64)
                if len(total) > 1_000_000:
                    yield pd.DataFrame({"gram": total.index, "count": total.values})
                    total = total[:0]
        yield pd.DataFrame({"gram": total.index.astype(np.int64), "count": total.values})

    return texts.select("text").mapInPandas(count, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes off counts of one, two, and three or more."""
    n = counts.agg(*[F.count_if(F.col("count") == i) for i in range(1, 5)]).first()
    if not all(n):
        return 0.5, 0.75, 0.9  # too few counts to estimate from
    rate = n[0] / (n[0] + 2 * n[1])
    return tuple(min(i - 0.05, max(0.05, i - (i + 1) * rate * n[i] / n[i - 1])) for i in (1, 2, 3))


def fit_model(texts: DataFrame) -> DataFrame:
    """Model of ``texts`` (text) as rows (order, gram, value).

    For orders 1 to 5, value is the log probability of the n-gram's last byte
    after the others. For orders -4 to 0, the n-gram is a context of that many
    bytes, and value is the log weight that it leaves to shorter ones.
    """
    counts = stored(count_grams(texts), "gram_counts")
    by_order = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        # Lower orders count in how many different contexts an n-gram occurs.
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1)).alias("gram")
        by_order[order] = stored(by_order[order + 1].groupBy(suffix).agg(F.count("*").alias("count")), "gram_counts")
    lower, model = None, None
    for order in range(1, ORDER + 1):
        counts = by_order[order].withColumn("context", F.shiftright("gram", 8))
        takes = _discounts(counts)
        taken = F.element_at(F.array(*map(F.lit, takes)), F.least(F.col("count"), F.lit(3)).cast("int"))
        contexts = counts.groupBy("context").agg(F.sum("count").alias("total"), (F.sum(taken) / F.sum("count")).alias("left"))
        own = counts.join(contexts, "context").withColumn("own", (F.col("count") - taken) / F.col("total"))
        if lower is None:
            probability = own.select("gram", (F.col("own") + F.col("left") / 256).alias("p"))
        else:
            suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
            probability = own.withColumn("suffix", suffix).join(lower.toDF("suffix", "below"), "suffix")
            probability = probability.select("gram", (F.col("own") + F.col("left") * F.col("below")).alias("p"))
        lower = stored(probability, "gram_probabilities")
        rows = lower.select(F.lit(order).alias("order"), "gram", F.ln("p").alias("value")).unionByName(
            contexts.select(F.lit(1 - order).alias("order"), F.col("context").alias("gram"), F.ln("left").alias("value"))
        )
        model = rows if model is None else model.unionByName(rows)
    return stored(model, "language_model")


def _shard(order: Column, gram: Column, shards: int) -> Column:
    """Shard of a row, by the two bytes before the predicted one; null for short rows, which every shard needs."""
    before = F.when(order > 0, F.shiftright(gram, 8)).otherwise(gram).bitwiseAND(F.lit(0xFFFF))
    return F.when((order >= 3) | (order <= -2), F.pmod(before, F.lit(shards)))


def score_documents(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Mean surprise of ``docs`` (doc_id, text) under ``model``.

    Returns one row per document: key_id and key_hash, n_bytes and surprise, the
    sum of negative log probabilities. A null or empty text has 0 bytes.
    """
    spark, parts = docs.sparkSession, None
    shards = -(-max(1, model.count()) // SHARD_ROWS)
    rows = docs.select(*row_key(), F.coalesce("text", F.lit("")).alias("text"))
    for shard in range(shards):
        own = F.coalesce(_shard(F.col("order"), F.col("gram"), shards), F.lit(shard)) == shard
        table = model.where(own).toArrow()
        order, gram, value = (table[name].to_numpy() for name in ("order", "gram", "value"))
        by_order = {}
        for n in range(1 - ORDER, ORDER + 1):
            keys, values = gram[order == n], value[order == n]
            ranks = np.argsort(keys)
            by_order[n] = keys[ranks], values[ranks]
        tables = spark.sparkContext.broadcast(by_order)
        del table, order, gram, value, by_order
        part = rows.mapInPandas(_scorer(tables, shard, shards), "key_id long, key_hash long, n_bytes long, surprise double")
        # Written at once, so that only one shard is held at a time.
        part = stored(part, "shard_scores")
        tables.destroy()
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("key_id", "key_hash").agg(F.max("n_bytes").alias("n_bytes"), (F.sum("surprise") / F.count("*") * shards).alias("surprise"))


def _scorer(tables, shard: int, shards: int):
    def look_up(order: int, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, values = tables.value.get(order, (np.zeros(0, np.int64), np.zeros(0)))
        if not len(keys):
            return np.zeros(len(grams), bool), np.zeros(len(grams))
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        found = keys[at] == grams
        return found, np.where(found, values[at], 0.0)

    def surprise(grams: np.ndarray) -> np.ndarray:
        total, open_ones = np.zeros(len(grams)), np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            left = grams[open_ones] & ((1 << 8 * order) - 1)
            found, value = look_up(order, left)
            total[open_ones] -= value
            open_ones, left = open_ones[~found], left[~found]
            total[open_ones] -= look_up(1 - order, left >> 8)[1]
        total[open_ones] += np.log(256)
        return total

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = np.zeros(len(batch))
            for grams, numbers in _grams(list(batch["text"])):
                if shards > 1:
                    mine = ((grams >> 8) & 0xFFFF) % shards == shard
                    grams, numbers = grams[mine], numbers[mine]
                sums += np.bincount(numbers, surprise(grams), minlength=len(batch))
            yield batch[["key_id", "key_hash"]].assign(n_bytes=[len(t.encode()) for t in batch["text"]], surprise=sums)

    return score


def row_key() -> list[Column]:
    """Tells rows apart that share an id but not a text; equal rows are judged alike."""
    return [F.coalesce("doc_id", F.lit(-1)).alias("key_id"), F.xxhash64("doc_id", "text").alias("key_hash")]


def judge_quality(docs: DataFrame, labels: DataFrame, fence: float = FENCE) -> DataFrame:
    """Keep the ``docs`` (doc_id, text, lang) that read like trusted text of their language.

    Trusted are documents that ``labels`` (doc_id, quality, toxic) marks as good
    and not toxic. Returns one row per distinct document: doc_id, key_id, key_hash,
    lang, n_bytes, perplexity (per byte), threshold and kept. Empty texts have
    perplexity null and are not kept.

    Texts are cut into two halves by hash, and each half is scored by a model of
    the other's trusted text. So no text, trusted or not, meets a model that has
    seen it, and the quartiles of a language's trusted text hold for its other
    texts too. A language with too little trusted text for quartiles has threshold
    null, and its documents are kept.
    """
    trusted = stored(labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct(), "trusted")
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    texts = docs.select("doc_id", "text")
    models = [fit_model(by_keys(texts.where(half != own), trusted, "left_semi")) for own in range(2)]
    scores = [score_documents(texts.where(half == own), model) for own, model in enumerate(models)]
    named = docs.select("doc_id", *row_key(), F.coalesce("lang", F.lit("")).alias("lang")).dropDuplicates(["key_id", "key_hash"])
    scored = stored(scores[0].unionByName(scores[1]).join(named, ["key_id", "key_hash"]), "document_scores")
    mean = F.round(F.col("surprise") / F.nullif("n_bytes", F.lit(0)), 3)
    quartiles = F.percentile(mean, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    good = scored.join(trusted, "doc_id", "left_semi").where(F.col("n_bytes") >= PRIOR_BYTES)
    by_lang = good.groupBy("lang").agg(quartiles.alias("q"), F.count("*").alias("size")).where(F.col("size") >= MIN_TRUSTED)
    judged = scored.join(by_lang.select("lang", "q"), "lang", "left")
    limit = F.col("q")[2] + fence * (F.col("q")[2] - F.col("q")[0])
    steadied = (F.col("surprise") + PRIOR_BYTES * F.col("q")[1]) / (F.col("n_bytes") + PRIOR_BYTES)
    return judged.select(
        "doc_id", "key_id", "key_hash", "lang", "n_bytes",
        F.exp(F.col("surprise") / F.nullif("n_bytes", F.lit(0))).alias("perplexity"),
        F.exp(limit).alias("threshold"),
        ((F.col("n_bytes") > 0) & F.coalesce(steadied <= limit, F.lit(True))).alias("kept"),
    )


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether it reads like trusted text."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop("key_id", "key_hash")
