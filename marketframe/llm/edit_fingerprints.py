"""Fingerprints under which a small edit distance becomes a small Hamming distance.

Random walks shared by all texts read each text character by character and,
depending on the step and the character they stand on, stay or move on. Two
texts that agree up to an edit walk alike until then, and after it soon fall
into step again. A fingerprint holds the characters met at 128 sampled steps;
texts whose fingerprints agree in a band of samples are candidates for a pair,
which the whole fingerprint then confirms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.components import component_labels

SAMPLES = 128
# Every stretch of so many characters has a walk of its own, so that long texts are read in parallel.
STRETCH = 2048
# Steps a stretch takes; the walk moves on in half of them.
STEPS = STRETCH * 5 // 2
PIECE_CHARACTERS = 16_000_000

_rng = np.random.default_rng(23)
# Whether a step moves on over a character of each class.
_MOVES = _rng.integers(0, 2, (STEPS, 256), np.uint8)
_CLASSES = _rng.permutation(256).astype(np.uint8)


def _sample_steps(sample: int) -> np.ndarray:
    """The steps a sample can use, in order: a text uses the last one that its walks reach.

    They lie like the record lows of a random sequence, so texts of nearly
    the same length nearly always use the same step, and longer texts later ones.
    """
    dice, steps = np.random.default_rng(1000 + sample), [0]
    while steps[-1] < 1 << 40:
        steps.append(int((steps[-1] + 1) / (1 - dice.random())) + 1)
    return np.array(steps, np.int64)


_SAMPLE_STEPS = [_sample_steps(sample) for sample in range(SAMPLES)]


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``SAMPLES`` bytes for each text; equal texts have equal rows."""
    result = np.zeros((len(texts), SAMPLES), np.uint8)
    full = np.flatnonzero([len(t) > 0 for t in texts])
    if not len(full):
        return result
    sizes = np.array([len(texts[i]) for i in full], np.int64)
    letters = np.zeros(sizes.sum() + 1, np.uint8)
    begins = np.cumsum(sizes) - sizes
    for i, begin, size in zip(full.tolist(), begins.tolist(), sizes.tolist()):
        codes = np.frombuffer(texts[i].encode("utf-32-le", "surrogatepass"), np.uint32)
        letters[begin:begin + size] = _CLASSES[(codes ^ codes >> 8) & 255]
    counts = -(-sizes // STRETCH)
    rows = np.cumsum(counts) - counts
    starts = np.repeat(begins - rows * STRETCH, counts) + np.arange(counts.sum()) * STRETCH
    ends = np.minimum(starts + STRETCH, np.repeat(begins + sizes, counts))
    walks = (counts - 1) * STEPS + -(-(sizes - (counts - 1) * STRETCH) * STEPS // STRETCH)
    wanted = np.stack([steps[np.searchsorted(steps, walks) - 1] for steps in _SAMPLE_STEPS], axis=1)

    # Longest stretches first, so that those still walking are always the first rows.
    order = np.argsort(starts - ends, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    at, ends = starts[order], ends[order]
    lasting = -(-(ends - at) * STEPS // STRETCH)
    walking = np.searchsorted(-lasting, -np.arange(STEPS), side="left").tolist()
    row, inner = place[rows[:, None] + wanted // STEPS].ravel(), (wanted % STEPS).ravel()
    by_step = np.argsort(inner, kind="stable")
    reads = np.searchsorted(inner[by_step], np.arange(STEPS + 1)).tolist()
    flat = np.zeros(wanted.size, np.uint8)
    for step in range(int(inner.max()) + 1):
        if reads[step] < reads[step + 1]:
            asked = by_step[reads[step]:reads[step + 1]]
            here = at[row[asked]]
            flat[asked] = np.where(here < ends[row[asked]], letters[here], 0)
        here = at[:walking[step]]
        here += _MOVES[step].take(letters.take(here)) & (here < ends[:walking[step]])
    result[full] = flat.reshape(wanted.shape)
    return result


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` plus a fingerprint in hexadecimal digits for each text column.

    ``columns`` maps text columns to the names of their fingerprints. Null
    and empty texts have the fingerprint of zeros. Whole texts are read;
    the text columns themselves are not returned, nor are columns that already
    had a fingerprint's name.
    """
    docs = docs.select("*")
    kept = [f for f in docs.schema.fields if f.name not in columns and f.name not in columns.values()]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        *(f"`{name}` string" for name in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for column in columns:
                texts, parts, start, size = [t or "" for t in batch.column(column).to_pylist()], [], 0, 0
                for i, text in enumerate(texts, 1):
                    size += len(text)
                    if size >= PIECE_CHARACTERS or i == len(texts):
                        parts.append(fingerprints(texts[start:i]))
                        start, size = i, 0
                made.append(pa.array([r.tobytes().hex() for part in parts for r in part], pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *made],
                                             [*(f.name for f in kept), *columns.values()])

    return docs.mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """Share of samples in which two fingerprint columns agree (0 to 1)."""
    places = F.sequence(F.lit(0), F.lit(SAMPLES - 1))
    same = F.filter(places, lambda i: F.substring(F.col(a), 2 * i + 1, F.lit(2)) == F.substring(F.col(b), 2 * i + 1, F.lit(2)))
    return F.size(same) / F.lit(float(SAMPLES))


def similar_pairs(fingerprinted: DataFrame, minimum: float = 0.8, band: int = 8) -> DataFrame:
    """Pairs of documents whose ``fingerprint`` agrees in a band of samples and by ``minimum`` in all.

    Takes ``doc_id, fingerprint``; returns ``doc_id, other_id, likeness``
    between the smallest ids of equal fingerprints, the smaller id first.
    Documents of a band are compared with four of them, the smallest and
    largest by id and by a hash that differs from band to band: up to four
    documents all meet each other, and a band that many share costs four
    pairs for each, which tie them together.
    """
    one = fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    part = F.substring("fingerprint", F.col("band") * (2 * band) + 1, F.lit(2 * band))
    bands = (one.select("doc_id", "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // band - 1))).alias("band"))
             .select("doc_id", F.xxhash64("band", part).alias("key")))
    drawn = F.xxhash64("doc_id", "key")
    hubs = (bands.groupBy("key").agg(F.count("*").alias("n"), F.array(
        F.min("doc_id"), F.max("doc_id"), F.min_by("doc_id", drawn), F.max_by("doc_id", drawn)).alias("hubs")).where("n > 1"))
    pairs = (bands.join(hubs, "key").select("doc_id", F.explode(F.array_distinct("hubs")).alias("hub")).where("doc_id <> hub")
             .select(F.least("doc_id", "hub").alias("doc_id"), F.greatest("doc_id", "hub").alias("other_id")).distinct())
    return (pairs.join(one.withColumnRenamed("fingerprint", "a"), "doc_id")
            .join(one.select(F.col("doc_id").alias("other_id"), F.col("fingerprint").alias("b")), "other_id")
            .select("doc_id", "other_id", likeness("a", "b").alias("likeness")).where(F.col("likeness") >= minimum))


def similar_groups(spark: SparkSession, fingerprinted: DataFrame, minimum: float = 0.8) -> DataFrame:
    """``doc_id, group_id`` of every row of ``fingerprinted(doc_id, fingerprint)``: the smallest id it is tied to by alike ones."""
    labels = component_labels(spark, similar_pairs(fingerprinted, minimum).select(F.col("doc_id").alias("a"), F.col("other_id").alias("b")))
    first = fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    return (fingerprinted.join(first.join(labels, "id", "left"), "fingerprint")
            .select("doc_id", F.coalesce("component", "id").alias("group_id")))
