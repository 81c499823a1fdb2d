"""Toxicity scores from a subsequence string kernel, Nyström landmarks and a linear support vector machine.

A word is compared with a landmark by the three-letter subsequences they share,
gaps allowed but weighted down, so an insult with other letters or marks inside
still resembles the plain one. Landmarks are strings that occur in more toxic
than clean training texts. A text's kernel value for a landmark is that of its
most similar word; the Nyström map turns those values into features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.text import SPACE, pieces, utf8, word_hashes

# Labelled texts that a model is fitted on at most, chosen by a hash of their ids.
TRAINING_TEXTS = 20_000
LANDMARKS = 64
# Landmark strings are read off the training texts at these lengths, word start included.
GRAM_LENGTHS = (5, 6, 7)
MIN_TOXIC_TEXTS = 3
GAP_WEIGHT = 0.5
SHARPNESS = 6.0
# Words less like every landmark than this count as unlike.
MIN_LIKENESS = 0.5
# Text handled at once; a word takes far more memory here than its letters.
PIECE_BYTES = 500_000

WORD_START = 31
# Letters are 1 to 26 in either case, digits that stand in for letters count as those, bytes of
# other alphabets share 27 to 30, everything else is skipped.
LETTERS = np.zeros(256, np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(1, 27)
LETTERS[[ord(c) for c in "013457"]] = [ord(c) - 96 for c in "oieast"]
LETTERS[128:192] = 27 + np.arange(64) % 4
# Places of the second and third letter after the first, and the weight of such a subsequence.
STEPS = [(1, 2, 1.0), (1, 3, GAP_WEIGHT), (2, 3, GAP_WEIGHT),
         (1, 4, GAP_WEIGHT ** 2), (2, 4, GAP_WEIGHT ** 2), (3, 4, GAP_WEIGHT ** 2)]


@dataclass
class ToxicityModel:
    """``shares[s, l]`` is what one subsequence adds to the kernel with landmark l."""

    landmarks: list[str]
    shares: np.ndarray
    whitening: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    intercept: float

    def scores(self, kernel: np.ndarray) -> np.ndarray:
        margins = _sharpened(kernel) @ self.whitening @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.intercept, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks 0 or 1.

    At most ``TRAINING_TEXTS`` labels are used; conflicting labels of one id
    count as toxic. Labels without a text, and the reverse, are left out.
    Without both classes the model scores every text with the known share of
    toxic ones (0 when nothing is labelled).
    """
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic IN (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    texts = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
             .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"))
    grams = (texts.mapInArrow(_gram_counts, "gram long, toxic long, clean long")
             .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(f"toxic >= {MIN_TOXIC_TEXTS} AND toxic > clean")
             .orderBy(F.desc(F.col("toxic") * F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5))), "gram")
             .limit(100 * LANDMARKS).toPandas())
    landmarks, shares = _landmarks(grams["gram"].tolist())
    model = ToxicityModel(landmarks, shares, np.eye(len(landmarks)), np.zeros(len(landmarks)), 0.0, 1.0, -30.0)
    sample = texts.mapInArrow(_kernels(model), "toxic int, kernel binary").toPandas()
    toxic = sample["toxic"].to_numpy(float)
    if len(toxic) == 0 or toxic.min() == toxic.max() or not landmarks:
        share = toxic.mean() if len(toxic) else 0.0
        model.intercept = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return model
    values, vectors = np.linalg.eigh(_sharpened(_between(shares)))
    model.whitening = vectors / np.sqrt(np.maximum(values, 1e-3))
    kernel = np.frombuffer(b"".join(sample["kernel"]), np.float32).reshape(len(toxic), -1)
    features = _sharpened(kernel) @ model.whitening
    model.weights, model.bias = _support_vectors(features, 2 * toxic - 1)
    model.slope, model.intercept = _calibration(features @ model.weights + model.bias, toxic)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs(doc_id, text)``, from its whole text.

    ``score`` lies between 0 and 1 and ``predicted`` is 1 from 0.5. Null and
    empty texts score like texts without any suspicious word. Repeated rows
    and null ids come back as they are; other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_scores(model), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below 0.5, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                clean = model.scores(kernel_values(piece.column("text"), model.shares)) < 0.5
                yield piece.filter(pa.array(clean))
    return docs.mapInArrow(run, docs.schema)


def _scores(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                scores = model.scores(kernel_values(piece.column("text"), model.shares))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
    return run


def _kernels(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                rows = kernel_values(piece.column("text"), model.shares).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("toxic"), pa.array([r.tobytes() for r in rows], pa.binary())], ["toxic", "kernel"])
    return run


def letter_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words as letter numbers end to end, each behind a word start; where each begins; its row.

    Marks inside a word are skipped, and single letters in a row make one
    word, so "i.d.i.o.t" and "i d i o t" both read "idiot".
    """
    data, offsets = utf8(column)
    letters = LETTERS[data]
    breaks = SPACE[data].astype(np.int64)
    breaks[offsets[:-1][offsets[:-1] < offsets[1:]]] += 1
    used = np.flatnonzero(letters)
    label = np.cumsum(breaks)[used]
    starts = np.flatnonzero(np.diff(label, prepend=-1))
    rows = np.searchsorted(offsets, used[starts], side="right") - 1
    single = np.diff(np.append(starts, len(used))) == 1
    goes_on = np.zeros(len(starts), bool)
    goes_on[1:] = single[1:] & single[:-1] & (rows[1:] == rows[:-1])
    starts, rows = starts[~goes_on], rows[~goes_on]
    return np.insert(letters[used], starts, WORD_START), starts + np.arange(len(starts)), rows


def subsequences(letters: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: first places, codes and weight of the subsequences that stay in a word."""
    ends = np.repeat(np.append(starts[1:], len(letters)), np.diff(np.append(starts, len(letters))))
    wide = letters.astype(np.int64)
    for second, third, weight in STEPS:
        at = np.flatnonzero(np.arange(third, len(letters) + third) < ends)
        yield at, wide[at] * 1024 + wide[at + second] * 32 + wide[at + third], weight


def kernel_values(column: pa.Array, shares: np.ndarray) -> np.ndarray:
    """For each row and landmark, the kernel value of the most similar word (0 to 1)."""
    result = np.zeros((len(column), shares.shape[1]))
    letters, starts, rows = letter_words(column)
    if not len(starts) or not shares.shape[1]:
        return result
    stops = np.append(starts[1:], len(letters))
    _, first, same = np.unique(word_hashes(letters, starts, stops), return_index=True, return_inverse=True)
    letters, starts = _picked(letters, starts, stops, first)
    # No landmark's value exceeds the sum of each subsequence's largest share.
    largest, bound = shares.max(axis=1), np.zeros(len(letters), np.float32)
    for at, codes, weight in subsequences(letters, starts):
        bound[at] += weight * largest[codes]
    near = np.flatnonzero(np.add.reduceat(bound, starts) >= MIN_LIKENESS)
    if not len(near):
        return result
    letters, starts = _picked(letters, starts, np.append(starts[1:], len(letters)), near)
    sums = np.zeros((len(letters), shares.shape[1]), np.float32)
    for at, codes, weight in subsequences(letters, starts):
        sums[at] += np.float32(weight) * shares[codes]
    values = np.minimum(np.add.reduceat(sums, starts, axis=0), 1)
    place = np.full(len(first), -1)
    place[near] = np.arange(len(near))
    told = np.flatnonzero(place[same] >= 0)
    texts = np.flatnonzero(np.diff(rows[told], prepend=-1))
    result[rows[told[texts]]] = np.maximum.reduceat(values[place[same[told]]], texts, axis=0)
    return np.where(result >= MIN_LIKENESS, result, 0)


def _picked(letters, starts, stops, which) -> tuple[np.ndarray, np.ndarray]:
    """Only some words, end to end again."""
    sizes = (stops - starts)[which]
    begins = np.cumsum(sizes) - sizes
    return letters[np.repeat(starts[which] - begins, sizes) + np.arange(sizes.sum())], begins


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each string of landmark length occurs."""
    for batch in batches:
        for piece in pieces(batch, "text", PIECE_BYTES):
            toxic = piece.column("toxic").to_numpy(zero_copy_only=False)
            letters, starts, rows = letter_words(piece.column("text"))
            sizes = np.diff(np.append(starts, len(letters)))
            row, left = np.repeat(rows, sizes), np.repeat(starts + sizes, sizes) - np.arange(len(letters))
            found = []
            for length in GRAM_LENGTHS:
                at = np.flatnonzero(left >= length)
                codes = np.zeros(len(at), np.int64)
                for i in range(length):
                    codes = codes * 32 + letters[at + i]
                order = np.lexsort((row[at], codes))
                codes, owner = codes[order], row[at][order]
                once = np.ones(len(codes), bool)
                once[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
                found.append(pd.DataFrame({"gram": codes[once], "toxic": toxic[owner[once]]}))
            counts = pd.concat(found).groupby("gram")["toxic"].agg(["sum", "count"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.index.to_numpy(np.int64)), pa.array(counts["sum"].to_numpy(np.int64)),
                 pa.array((counts["count"] - counts["sum"]).to_numpy(np.int64))], ["gram", "toxic", "clean"])


def _landmarks(grams: list[int]) -> tuple[list[str], np.ndarray]:
    """The best strings that don't resemble a better one, and the shares of all subsequences in them."""
    strings, columns = [], []
    for gram in grams:
        letters = []
        while gram:
            gram, letter = divmod(gram, 32)
            letters.insert(0, letter)
        profile = np.zeros(32 ** 3, np.float32)
        for _, codes, weight in subsequences(np.array(letters, np.uint8), np.zeros(1, np.int64)):
            np.add.at(profile, codes, weight)
        profile /= np.linalg.norm(profile)
        if all(profile @ other < 0.6 for other in columns):
            strings.append("".join("^" if x == WORD_START else chr(96 + x) for x in letters))
            columns.append(profile)
        if len(strings) == LANDMARKS:
            break
    if not columns:
        return [], np.zeros((32 ** 3, 0), np.float32)
    # A word that contains a landmark has the value 1 whatever else it holds.
    norms = [np.sqrt(sum(w * w * len(codes) for _, codes, w in subsequences(_letters(s), np.zeros(1, np.int64))))
             for s in strings]
    return strings, np.stack([c / n for c, n in zip(columns, norms)], axis=1).astype(np.float32)


def _letters(string: str) -> np.ndarray:
    return np.array([WORD_START if c == "^" else ord(c) - 96 for c in string], np.uint8)


def _between(shares: np.ndarray) -> np.ndarray:
    unit = shares / np.linalg.norm(shares, axis=0)
    return unit.T @ unit


def _sharpened(kernel: np.ndarray) -> np.ndarray:
    """A Gaussian kernel in the space of subsequences: only close matches count."""
    return np.exp(SHARPNESS * (kernel - 1)) - np.exp(-SHARPNESS)


def _support_vectors(features: np.ndarray, signs: np.ndarray, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps; classes weigh the same."""
    rows = np.column_stack([features, np.ones(len(features))])
    weight = np.where(signs > 0, 0.5 / (signs > 0).sum(), 0.5 / (signs < 0).sum())
    ridge = penalty * np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-9
    solution = np.zeros(rows.shape[1])
    for _ in range(50):
        active = signs * (rows @ solution) < 1
        part = rows[active] * weight[active, None]
        step = np.linalg.solve(part.T @ rows[active] + ridge, part.T @ signs[active])
        if np.allclose(step, solution, atol=1e-9):
            break
        solution = step
    return solution[:-1], float(solution[-1])


def _calibration(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from margins to probabilities."""
    rows, solution = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ solution, -30, 30)))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-4 * np.eye(2)
        step = np.linalg.solve(curve, rows.T @ (toxic - chance) - 1e-4 * solution)
        solution = solution + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(solution[0]), float(solution[1])


def held_out(doc_id) -> F.Column:
    """Every fifth document by a checksum of its id: never learned from, so a fair test."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def score_documents(spark, root: str) -> DataFrame:
    """Score the documents table with a model fitted on the labels of documents that aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out("doc_id")))
    return toxicity_scores(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
