"""Whitening of embeddings: uncorrelated components of equal variance, the strongest first.

Equal vectors are counted first. Their counts weight the covariance, and each
distinct vector is centred, multiplied and whitened once, whatever its number of
copies; the result then goes back to all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.joins import joined_by_group
from marketframe.session import run_dir

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
# Components with less of the variance than this are rounding errors and can't be scaled to 1.
LEAST_SHARE = 1e-12
LARGEST = 2.0**52


class Whitening(NamedTuple):
    """What turns integer vectors into whitened ones; fits are over ``n`` vectors with these ``sums``."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray


def distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """``x`` and ``copies`` of the vectors in ``embeddings(embedding)``; each entry c counts as floor(64 c) + 1,000,000.

    Vectors that are null, empty or hold null or non-finite entries take no
    part. An entry too large for whole numbers in double precision is an error.
    """
    return with_integers(embeddings).groupBy("x").agg(F.count("*").alias("copies"))


def with_integers(embeddings: DataFrame) -> DataFrame:
    """The usable rows of ``embeddings`` with their integer vector ``x``."""
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    entry = lambda c: F.when(F.abs(c) < LARGEST / SCALE, F.floor(c * SCALE) + OFFSET).otherwise(
        F.raise_error(F.lit("an embedding has an entry too large to be whitened")).cast("long"))
    return (embeddings.where(F.col("embedding").isNotNull() & (F.size(vector) > 0) & usable)
            .withColumn("x", F.transform(vector, entry)))


def fitted(distinct: DataFrame, components: int = COMPONENTS, weighted: bool = True) -> Whitening:
    """Fit on ``distinct(x, copies)``; each vector weighs its number of copies, or 1 if not ``weighted``.

    Only sums and products of dimensions reach the Spark driver. Vectors of different
    lengths are an error. Returns at most ``components`` components, fewer if
    the vectors don't vary in as many directions.
    """
    weight = F.col("copies") if weighted else F.lit(1).cast("long")
    rows = distinct.select("x", weight.alias("copies"))
    size = rows.agg(F.sum("copies"), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, shortest, width = size[0] or 0, size[1], size[2] or 0
    if n == 0:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    if shortest != width:
        raise ValueError(f"embeddings have {shortest} to {width} entries; they can only be whitened together if all have as many")
    sums = np.zeros(width, np.int64)
    parts = rows.mapInArrow(_weighted_sums, "i int, part long").groupBy("i").agg(F.sum("part").alias("part")).toArrow()
    sums[parts["i"].to_numpy()] = parts["part"].to_numpy()
    covariance = _covariance(rows, "x", width, n, lambda x: (n * x - sums) / n)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = np.flatnonzero(values[:components] > LEAST_SHARE * max(values.sum(), 0.0))
    return Whitening(n, sums, vectors[:, kept], values[kept], values[kept] / max(np.trace(covariance), 1e-300))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _weighted_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            part = batch.column("copies").to_numpy() @ _matrix(batch.column("x"))
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["i", "part"])


def _covariance(rows: DataFrame, column: str, width: int, n: int, centred) -> np.ndarray:
    """Covariance of a vector column weighted by ``copies``: one matrix product for each batch, summed by Spark."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                values = centred(_matrix(batch.column(column)))
                total += (values * batch.column("copies").to_numpy()[:, None]).T @ values
        if total.any():
            i, j = np.triu_indices(width)
            yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
                                             ["i", "j", "part"])

    cells = (rows.select(column, "copies").mapInArrow(products, "i int, j int, part double")
             .groupBy("i", "j").agg(F.sum("part").alias("part")).toArrow())
    result, (i, j, part) = np.zeros((width, width)), (cells[c].to_numpy() for c in ("i", "j", "part"))
    result[i, j] = result[j, i] = part / n
    return result


def whitened(distinct: DataFrame, fit: Whitening) -> DataFrame:
    """``distinct(x, copies)`` with ``deviation`` and ``components``, the whitened vector.

    ``deviation`` is the exact sum over dimensions of (n x - sum)^2; one too
    large for a long is an error.
    """
    to_components = fit.vectors / np.sqrt(fit.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            distance = fit.n * _matrix(batch.column("x")) - fit.sums
            if np.square(distance.astype(float)).sum(axis=1).max() > 9e18:
                raise OverflowError("a vector lies too far from the mean for its deviation to fit a long")
            result = (distance / fit.n) @ to_components
            offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("x", "copies")), pa.array(np.square(distance).sum(axis=1)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(result.ravel()))], ["x", "copies", "deviation", "components"])

    return distinct.mapInArrow(run, "x array<long>, copies long, deviation long, components array<double>")


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The strongest 32 whitened components of every usable row of the embeddings table, a row for each."""
    return whitened_rows(spark, spark.read.parquet(f"{root}/embeddings.parquet"))


def whitened_rows(spark: SparkSession, embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``embeddings(vec_id, embedding)``: a row for each of its rows and components.

    Returns ``vec_id, component`` (from 1), ``n`` (vectors in the fit),
    ``deviation``, ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``, how far the covariance of the result is
    from the identity. Repeated rows count and come back as often as they
    occur; vectors that can't be used have no rows, nor has a table whose
    vectors are all equal. Other columns are ignored.
    """
    folder = run_dir(spark, "whitening")
    distinct_vectors(embeddings).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    fit = fitted(distinct, components)
    whitened(distinct, fit).write.parquet(f"{folder}/whitened")
    done = spark.read.parquet(f"{folder}/whitened")
    width = len(fit.values)
    error = np.abs(_covariance(done, "components", width, fit.n, lambda x: x) - np.eye(width)).max(initial=0.0) if width else 0.0
    # Two 64-bit hashes stand for a vector in the join, which then moves far less.
    keys = {"key": F.xxhash64("x"), "second_key": F.xxhash64(F.lit(1), "x")}
    rows = with_integers(embeddings).select(F.col("vec_id").cast("long"), *(k.alias(n) for n, k in keys.items()))
    joined = joined_by_group(rows, done.withColumns(keys).drop("x"), list(keys), "copies", fit.n)
    explained = F.array(*[F.lit(float(share)) for share in fit.explained])
    return (joined.select("vec_id", "deviation", F.posexplode("components").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error")))
