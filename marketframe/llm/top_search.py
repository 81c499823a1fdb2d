"""Exact top-k search by inner product: every query against every row, term at a time.

Vectors are sparse integer rows. Each block of rows becomes postings: for every
term the rows that hold it and their weights. A block of queries adds its
weighted postings, term after term, into a dense score array, keeps the best k
of each query, and the blocks' winners are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 64
TOP = 20
# Rows that meet in one task: each row block meets each query block once.
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 4096, 8192
QUERIES_AT_ONCE = 64


def top_matches(spark: SparkSession, rows: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, ties to the smaller ``vec_id``.

    ``rows`` and ``queries`` have ``vec_id`` and ``embedding``; every
    component x counts as floor(64 * x). A query's own id is no candidate.
    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id; repeated equal rows count once. Vectors of
    different lengths are compared over the places they share. Returns
    ``query_id, rank, vec_id, score``; fewer than ``k`` rows per query where
    there are fewer candidates.
    """
    rows, queries = _terms(rows), _terms(queries)
    row_blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).cast("int")
    dealt = rows.select("vec_id", "terms", block.alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asked = queries.select("vec_id", "terms", query_block.alias("query_block"),
                           F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("block"))
    keys = ["block", "query_block"]
    best = (dealt.groupBy(*keys).cogroup(asked.groupBy(*keys))
            .applyInPandas(_best_of_block(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _terms(vectors: DataFrame) -> DataFrame:
    """Distinct usable vectors with integer components."""
    embedding = F.col("embedding").cast("array<double>")
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select(F.col("vec_id").cast("long"), F.transform(embedding, lambda x: F.floor(x * SCALE)).alias("terms"))
            .distinct())


def _best_of_block(k: int):
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        rows = rows.sort_values("vec_id")
        ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        found = []
        for first, scores in scored(_matrix(rows["terms"]), _matrix(queries["terms"])):
            for i, score in enumerate(scores, first):
                best = best_places(np.where(ids == query_ids[i], np.iinfo(score.dtype).min, score), k)
                best = best[ids[best] != query_ids[i]]
                found.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[best],
                                           "score": score[best].astype(np.int64)}))
        return pd.concat(found)
    return run


def _matrix(terms: pd.Series) -> np.ndarray:
    width = terms.map(len).max()
    if (terms.map(len) == width).all():
        return np.array(terms.tolist(), np.int64).reshape(len(terms), width)
    return np.array([np.pad(t, (0, width - len(t))) for t in terms], np.int64)


def scored(rows: np.ndarray, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of a few queries at a time against all rows, added up term by term."""
    width = min(rows.shape[1], queries.shape[1])
    bound = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(1, width)
    kind = np.int32 if bound < 2**31 - 1 else np.int64
    postings = []
    for term in range(width):
        held = np.flatnonzero(rows[:, term])
        # A term that most rows hold is kept as a whole column, which adds up faster than single places.
        dense = 4 * len(held) > len(rows)
        postings.append((slice(None) if dense else held, rows[:, term].astype(kind) if dense
                         else rows[held, term].astype(kind)))
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        part = queries[first:first + QUERIES_AT_ONCE].astype(kind)
        scores = np.zeros((len(part), len(rows)), kind)
        for term, (places, weights) in enumerate(postings):
            asking = np.flatnonzero(part[:, term])
            if len(asking) and isinstance(places, slice):
                scores += part[:, term, None] * weights
            elif len(asking) and len(places):
                scores[asking[:, None], places] += part[asking, term, None] * weights
        yield first, scores


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones at the edge, the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    edge = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > edge)
    return np.concatenate([above, np.flatnonzero(scores == edge)[:k - len(above)]])


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every 20th vector of the embeddings table, searched among all of them."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return top_matches(spark, rows, rows.where("vec_id % 20 = 0"))
