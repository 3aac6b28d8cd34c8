"""Exact search for the highest inner products with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance from it, and cut into
annuli: rings of similar distance around one pivot. By the triangle inequality, a
ring's distances from the pivot bound every score in it, so a query visits its
best rings first and skips all that cannot reach its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.llm.common import stored
from plantpulse.sources.tables import read_table

PIVOTS, RINGS = 16, 16
SAMPLE = 4_000
# Most vectors in a block, and most queries that meet one at a time.
BLOCK, QUERIES = 4_096, 512
SEED = 11


def _pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spread-out members of a sample: each next pivot is the one farthest from those before it."""
    chosen = [0]
    nearest = np.linalg.norm(vectors - vectors[0], axis=1)
    while len(chosen) < min(count, len(vectors)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(vectors - vectors[chosen[-1]], axis=1))
    return vectors[chosen]


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64).reshape(len(vectors), -1)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers; floats are exact, and faster, below 2^53."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each of ``queries`` with ``vectors`` (both vec_id, vec: array<long>).

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, and a query's own id is no candidate. An id that repeats counts once,
    with its smallest vector. Shorter vectors are filled up with zeros. Scores are
    exact while they fit into 64 bits.

    Pivots come from a sample of at most ``SAMPLE`` vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    unique = stored(vectors.groupBy("vec_id").agg(F.min("vec").alias("vec")), "vectors")
    length = F.sqrt(F.aggregate("vec", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    row = unique.agg(F.max(F.size("vec")).alias("size"), F.max(length).alias("norm")).first()
    size, norm = row["size"] or 0, row["norm"] or 0.0
    filled = F.slice(F.concat("vec", F.array_repeat(F.lit(0).cast("long"), size)), 1, size) if size else F.col("vec")
    unique = unique.select("vec_id", filled.alias("vec"))
    sample = unique.orderBy(F.xxhash64(F.lit(SEED), "vec_id")).limit(SAMPLE).toArrow()["vec"].to_pylist()

    def lifted(matrix: np.ndarray) -> np.ndarray:
        """One more dimension gives all vectors the same length, so nearer means a higher product."""
        return np.column_stack([matrix, np.sqrt(np.maximum(norm**2 - (matrix**2).sum(axis=1), 0))])

    pivots = _pivots(lifted(np.array(sample, dtype=np.float64).reshape(len(sample), size)), PIVOTS) if sample else np.zeros((1, size + 1))

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            away = np.linalg.norm(lifted(_matrix(batch["vec"]))[:, None] - pivots, axis=2)
            yield batch.assign(pivot=away.argmin(axis=1), distance=away.min(axis=1))

    keyed = stored(unique.mapInPandas(key, "vec_id long, vec array<long>, pivot int, distance double"), "keyed_vectors")
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx("distance", [i / RINGS for i in range(1, RINGS)]).alias("cuts"))
    ring = F.size(F.filter("cuts", lambda cut: cut < F.col("distance")))
    ringed = keyed.join(F.broadcast(cuts), "pivot").withColumn("ring", ring)  # one row per pivot
    # At most PIVOTS x RINGS rows.
    annuli = ringed.groupBy("pivot", "ring").agg(F.min("distance").alias("near"), F.max("distance").alias("far"), F.count("*").alias("size")).toPandas()
    blocks = {(p, r): -(-n // BLOCK) for p, r, n in zip(annuli["pivot"], annuli["ring"], annuli["size"], strict=True)}
    many = F.create_map(*[F.lit(x) for (p, r), n in blocks.items() for x in (int(p) * RINGS + int(r), int(n))]) if blocks else F.create_map(F.lit(0), F.lit(1))
    annulus = F.col("pivot") * RINGS + F.col("ring")
    block = F.pmod(F.xxhash64("vec_id"), F.element_at(many, annulus))
    packed = stored(
        ringed.select(annulus.alias("annulus"), block.alias("block"), "vec_id", "vec")
        .groupBy("annulus", "block").agg(F.sort_array(F.collect_list(F.struct("vec_id", "vec"))).alias("rows")),
        "vector_blocks",
    )

    def plan(first: bool):
        def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for whole in batches:
                for at in range(0, len(whole), QUERIES):
                    batch = whole.iloc[at : at + QUERIES]
                    matrix = _matrix(batch["vec"])
                    away = np.linalg.norm(np.column_stack([matrix, np.zeros(len(matrix))])[:, None] - pivots, axis=2)[:, annuli["pivot"]]
                    gap = np.maximum(np.maximum(away - annuli["far"].to_numpy(), annuli["near"].to_numpy() - away), 0)
                    best = ((matrix**2).sum(axis=1)[:, None] + norm**2 - gap**2) / 2
                    best += 1e-6 * (np.abs(best) + norm**2 + 1)  # rounding must not hide a ring
                    order = np.argsort(-best, axis=1, kind="stable")
                    before = np.cumsum(annuli["size"].to_numpy()[order], axis=1) - annuli["size"].to_numpy()[order]
                    opening = np.zeros(best.shape, bool)
                    np.put_along_axis(opening, order, before <= k, axis=1)  # rings that hold k candidates besides the query
                    wanted = opening if first else ~opening & (best >= batch["least"].to_numpy()[:, None])
                    for i in np.flatnonzero(wanted.any(axis=0)):
                        some = batch[wanted[:, i]]
                        number = int(annuli["pivot"][i]) * RINGS + int(annuli["ring"][i])
                        for part in range(blocks[annuli["pivot"][i], annuli["ring"][i]]):
                            yield pd.DataFrame({"annulus": [number], "block": [part], "ids": [some["vec_id"].tolist()], "asked": [np.concatenate(some["vec"].tolist())]})

        return visits

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, asked, rows in zip(batch["ids"], batch["asked"], batch["rows"], strict=True):
                names = np.array([r["vec_id"] for r in rows])
                found = _products(np.reshape(asked, (len(ids), -1)), np.array([r["vec"] for r in rows]).reshape(len(rows), -1))
                for query, scores in zip(ids, found, strict=True):
                    others = names != query
                    scores, left = scores[others], names[others]
                    top = np.argsort(-scores, kind="stable")[:k]  # rows are in order of id
                    yield pd.DataFrame({"query_id": query, "vec_id": left[top], "score": scores[top]})

    def visit(asked: DataFrame, first: bool) -> DataFrame:
        pairs = asked.mapInPandas(plan(first), "annulus int, block long, ids array<long>, asked array<long>")
        return stored(pairs.join(packed, ["annulus", "block"]).mapInPandas(score, "query_id long, vec_id long, score long"), "scores")

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda scores: scores.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    asked = unique.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    opening = visit(asked.select("vec_id", "vec"), True)
    least = best(opening).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
    rest = visit(asked.join(least, "vec_id", "left").select("vec_id", "vec", F.coalesce("least", F.lit(float("-inf"))).alias("least")), False)
    return best(opening.unionByName(rest)).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings most alike to every hundredth one, by inner product of their components in 1024ths."""
    rows = read_table(spark, folder, "embeddings").where(
        F.col("embedding").isNotNull()
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    )
    vectors = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("vec"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
