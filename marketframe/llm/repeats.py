"""Passages that repeat across documents, by a sparse suffix array over words.

Only suffixes that start at minimisers are kept: the 12-word strings with the
smallest hash among 39 in a row. The choice depends on the words alone, so two
copies of a passage of 50 words have a kept suffix in common. Suffixes whose
first 12 words occur in one document are dropped; the others are sorted by what
follows, neighbours are compared and their match is extended to the right and
to the left.

A suffix is compared with all others that begin like it if they are few. Around
beginnings that very many documents share, every 50 words in a row are hashed
and sorted instead, so each passage stands beside its copies there, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.text import mixed, pieces, utf8, word_hashes, word_spans
from marketframe.session import run_dir

PASSAGE_WORDS = 50
HEAD_WORDS = 12
WINDOW = PASSAGE_WORDS - HEAD_WORDS + 1

# Words beside a kept suffix that are compared. The next kept one is at most WINDOW words away,
# so the matches of a longer passage's suffixes overlap and add up to all of it.
RIGHT, LEFT = PASSAGE_WORDS, WINDOW
# Sorted neighbours that a suffix is compared with; where more begin alike, passages are hashed.
REACH = 8

SUFFIX = "doc_id long, word int, head long, right binary, left binary"
PASSAGE = "passage long, doc_id long, word int"
# Marks of the first and last document in a sorted part.
FIRST, LAST = 0, 1


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All stretches of at least 50 words in ``docs(doc_id, text)`` that also stand in another document.

    Words are runs of non-space characters, A-Z in lower case. Returns
    ``doc_id``, ``first_word`` (from 0), ``n_words`` and ``other_id``, a
    document that shares part of the stretch; overlapping matches are one
    stretch. Null, empty and shorter texts have none, nor do rows without an
    id; repeated rows of one id are one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    folder = run_dir(spark, "repeats")
    docs.mapInArrow(_kept_suffixes, "doc_id long, word int, head long").write.parquet(f"{folder}/suffixes")
    suffixes = spark.read.parquet(f"{folder}/suffixes")
    # Written first, so that Spark can split the join where one string stands in very many documents.
    (suffixes.groupBy("head").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), (F.count("*") > REACH + 1).alias("many"))
     .where("a < b").select("head", "many").write.parquet(f"{folder}/heads"))
    places = (suffixes.join(spark.read.parquet(f"{folder}/heads"), "head").groupBy("doc_id")
              .agg(F.sort_array(F.collect_set(F.when(~F.col("many"), F.col("word")))).alias("compared"),
                   F.sort_array(F.collect_set(F.when(F.col("many"), F.col("word")))).alias("hashed")))
    places.write.parquet(f"{folder}/places")
    # Most documents share nothing; the others' texts are kept together for both searches.
    docs.join(spark.read.parquet(f"{folder}/places"), "doc_id").write.parquet(f"{folder}/sharing")
    sharing = spark.read.parquet(f"{folder}/sharing")
    matches = suffix_matches(sharing).unionByName(passage_matches(sharing, f"{folder}/passages"))
    order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("stretch", F.sum("new").over(order)).groupBy("doc_id", "stretch")
            .agg(F.min("start").alias("first_word"), (F.max("stop") - F.min("start")).alias("n_words"),
                 F.min("other_id").alias("other_id")).drop("stretch"))


def suffix_matches(docs: DataFrame) -> DataFrame:
    """``doc_id, start, stop, other_id`` of the matches around the places ``compared`` of each text."""
    # At most REACH + 1 suffixes have a head in common, so no key is a large one.
    return (docs.where("size(compared) > 0").mapInArrow(_with_sides, SUFFIX).repartition("head")
            .sortWithinPartitions("head", "right", "doc_id", "word")
            .mapInArrow(_extended, "doc_id long, start long, stop long, other_id long"))


def passage_matches(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, start, stop, other_id`` of every 50 words around the places ``hashed`` that another text has, too."""
    # One document's copies of a passage are never cut apart, as they have the same key.
    passages = (docs.where("size(hashed) > 0").mapInArrow(_passages, PASSAGE)
                .repartitionByRange("passage", "doc_id").sortWithinPartitions("passage", "doc_id"))
    passages.mapInArrow(_matches, f"{PASSAGE}, edge int, other_id long").write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    # The first and last document of each sorted part meet their neighbours from other parts here, one row for each.
    outer = found.where("edge IS NOT NULL").drop("other_id")
    copies = Window.partitionBy("passage").orderBy("doc_id")
    before = F.max(F.when(F.col("edge") == LAST, F.col("doc_id"))).over(copies.rangeBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("edge") == FIRST, F.col("doc_id"))).over(copies.rangeBetween(1, Window.unboundedFollowing))
    key = ["passage", "doc_id", "edge"]
    edges = (outer.select(*key).distinct().withColumn("other_id", F.when(F.col("edge") == FIRST, before).otherwise(after))
             .where("other_id IS NOT NULL"))
    return (found.where("edge IS NULL").select("doc_id", "word", "other_id")
            .unionByName(outer.join(edges, key).select("doc_id", "word", "other_id"))
            .select("doc_id", F.col("word").cast("long").alias("start"), (F.col("word") + PASSAGE_WORDS).cast("long").alias("stop"),
                    "other_id"))


def minimisers(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the kept suffixes and the hashes of their first ``HEAD_WORDS`` words.

    ``bounds`` tells where each document's words begin. A document shorter
    than a passage keeps none.
    """
    starts = len(words) - HEAD_WORDS + 1
    if starts < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    heads = np.zeros(starts, np.uint64)
    for i in range(HEAD_WORDS):
        heads = heads * np.uint64(0x9E3779B97F4A7C15) + words[i:i + starts]
    heads = mixed(heads)
    # The smallest of WINDOW hashes in a row, from smallest ones over powers of two.
    width, least = 1, heads
    while 2 * width <= WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = WINDOW - width
    least = np.minimum(least[:len(least) - rest], least[rest:]) if rest else least
    # Windows that reach into the next document don't count.
    row = np.searchsorted(bounds, np.arange(len(least)), side="right")
    inside = np.arange(len(least)) + PASSAGE_WORDS <= bounds[np.minimum(row, len(bounds) - 1)]
    kept = np.zeros(starts, bool)
    for i in range(WINDOW):
        part = heads[i:i + len(least)]
        kept[i:i + len(least)] |= inside & (part == least)
    places = np.flatnonzero(kept)
    return places, heads[places]


def _words(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8(piece.column("text"))
    starts, stops = word_spans(data, offsets)
    return word_hashes(data, starts, stops), np.searchsorted(starts, offsets)


def _kept_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            words, bounds = _words(piece)
            places, heads = minimisers(words, bounds)
            rows = np.searchsorted(bounds, places, side="right") - 1
            ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array((places - bounds[rows]).astype(np.int32)), pa.array(heads.view(np.int64))],
                ["doc_id", "word", "head"])


def _with_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each kept suffix with four bytes for every word to its right, and to its left from the nearest on."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            words, bounds = _words(piece)
            places, rows = _places(piece.column("compared"))
            # Repeated ids with different texts: a place may lie behind the end of one of them.
            fits = places + HEAD_WORDS <= np.diff(bounds)[rows]
            places, rows = places[fits], rows[fits]
            at, ids = places + bounds[rows], piece.column("doc_id").to_numpy(zero_copy_only=False)[rows]
            short = np.append(np.maximum(words >> np.uint64(32), 1).astype(np.uint32), np.uint32(0))
            heads = np.zeros(len(at), np.uint64)
            for i in range(HEAD_WORDS):
                heads = heads * np.uint64(0x9E3779B97F4A7C15) + words[at + i]
            right, left = at[:, None] + np.arange(RIGHT), at[:, None] - 1 - np.arange(LEFT)
            right = short[np.where(right < bounds[rows + 1][:, None], right, len(words))]
            left = short[np.where(left >= bounds[rows][:, None], left, len(words))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(places.astype(np.int32)), pa.array(mixed(heads).view(np.int64)),
                 pa.array([r.tobytes() for r in right], pa.binary()), pa.array([r.tobytes() for r in left], pa.binary())],
                ["doc_id", "word", "head", "right", "left"])


def _places(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All places in a column of lists, and the row of each."""
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), rows


def shared_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words two rows have in common; the end of a text (0) matches nothing."""
    return np.cumprod((a == b) & (a != 0), axis=1, dtype=np.uint8).sum(axis=1, dtype=np.int64)


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of sorted suffixes with their neighbours, extended to both sides. The last rows also open the next batch."""
    last = None
    for batch in batches:
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        if batch.num_rows == 0:
            continue
        last = batch.slice(max(0, batch.num_rows - REACH))
        ids, heads, words = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "head", "word"))
        right, left = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(len(ids), -1)
                       for c in ("right", "left"))
        found = [np.zeros((4, 0), np.int64)]
        for step in range(1, min(REACH, len(ids) - 1) + 1):
            a = np.flatnonzero((heads[step:] == heads[:-step]) & (ids[step:] != ids[:-step]))
            b = a + step
            before = shared_words(left[a], left[b])
            after = shared_words(right[a], right[b])
            a, b, before, after = (x[before + after >= PASSAGE_WORDS] for x in (a, b, before, after))
            found += [np.stack([ids[x], words[x] - before, words[x] + after, ids[y]]) for x, y in ((a, b), (b, a))]
        columns = np.unique(np.concatenate(found, axis=1), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "stop", "other_id"])


def passage_hashes(words: np.ndarray) -> np.ndarray:
    """The hash of every ``PASSAGE_WORDS`` words in a row."""
    factor, width, part = np.full(1, 0x9E3779B97F4A7C15, np.uint64), 1, words
    hashes, done = np.zeros(len(words) + 1, np.uint64), 0
    # Hashes over powers of two, put together as the binary digits of the length say.
    while width <= PASSAGE_WORDS:
        if PASSAGE_WORDS & width:
            hashes = hashes[:len(part) - done] * factor + part[done:]
            done += width
        part = part[:-width] * factor + part[width:]
        factor, width = factor * factor, 2 * width
    return mixed(hashes)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 50 words in a row that contain the head of a kept suffix."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            words, bounds = _words(piece)
            if len(words) < PASSAGE_WORDS:
                continue
            places, rows = _places(piece.column("hashed"))
            first = np.maximum(places - WINDOW + 1, 0)
            stop = np.minimum(places, np.diff(bounds)[rows] - PASSAGE_WORDS) + 1
            # Repeated ids with different texts: a place may lie behind the end of one of them.
            fits = first < stop
            size = len(words) + 1
            marks = (np.bincount((bounds[rows] + first)[fits], minlength=size)
                     - np.bincount((bounds[rows] + stop)[fits], minlength=size))
            at = np.flatnonzero(np.cumsum(marks) > 0)
            rows = np.searchsorted(bounds, at, side="right") - 1
            ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(passage_hashes(words)[at].view(np.int64)), pa.array(ids[rows]),
                 pa.array((at - bounds[rows]).astype(np.int32))], ["passage", "doc_id", "word"])


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted passages that the document before or after also has; the outermost documents come back marked."""
    names = ["passage", "doc_id", "word"]

    def result(rows: list[np.ndarray], edge: int | None = None, other: np.ndarray | None = None) -> pa.RecordBatch:
        size = len(rows[0])
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, rows), pa.nulls(size, pa.int32()) if edge is None else pa.array(np.full(size, edge, np.int32)),
             pa.nulls(size, pa.int64()) if other is None else pa.array(other)], [*names, "edge", "other_id"])

    def compared(rows: list[np.ndarray], begins: np.ndarray, before: tuple | None, after: tuple | None) -> pa.RecordBatch:
        """``begins`` tells where each document's copies of a passage begin."""
        passage, doc = rows[0][begins], rows[1][begins]
        low, high = before or (passage[0], doc[0]), after or (passage[-1], doc[-1])
        earlier, later = np.append(low[1], doc[:-1]), np.append(doc[1:], high[1])
        same_before = (np.append(low[0], passage[:-1]) == passage) & (earlier != doc)
        same_after = (np.append(passage[1:], high[0]) == passage) & (later != doc)
        sizes = np.diff(np.append(begins, len(rows[0])))
        other, found = np.repeat(np.where(same_before, earlier, later), sizes), np.repeat(same_before | same_after, sizes)
        return result([r[found] for r in rows], other=other[found])

    # The last document's copies wait for what follows them.
    waiting, before = None, None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
        if waiting is not None:
            rows = [np.concatenate(both) for both in zip(waiting, rows)]
        begins = np.flatnonzero(np.append(True, (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])))
        last = begins[-1]
        waiting = [r[last:] for r in rows]
        if last == 0:
            continue
        if before is None:
            yield result([r[:begins[1]] for r in rows], FIRST)
        yield compared([r[:last] for r in rows], begins[:-1], before, (rows[0][last], rows[1][last]))
        before = rows[0][last - 1], rows[1][last - 1]
    if waiting is not None:
        if before is None:
            yield result(waiting, FIRST)
        yield compared(waiting, np.zeros(1, np.int64), before, None)
        yield result(waiting, LAST)


def find_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return repeated_passages(spark, spark.read.parquet(f"{root}/documents.parquet"))
