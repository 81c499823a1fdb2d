"""Near-duplicate documents by an LSH forest over MinHash signatures.

Texts are compared as sets of 5-word shingles. Each document gets 128 minimum
hashes, cut into 16 tree keys of eight hashes. In every tree the documents are
sorted by key, so those with a long common key prefix stand together. Sorted
neighbours are candidates; in regions where many documents share a prefix, so
is the pair of each document and the region's most typical member, at a prefix
depth that grows until the region's members resemble that one. A region of n
documents thus costs about n candidates, never n squared. Candidates are
confirmed on the full shingle sets.

The forest is searched twice: first for direct neighbours and typical members,
then, with those groups known, wider neighbourhoods are searched for documents
of other groups only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.components import component_labels
from marketframe.llm.text import mixed, pieces, release_memory, shingles
from marketframe.session import run_dir

TREES, DEPTH = 16, 8
HASHES = TREES * DEPTH
MIN_SIMILARITY_PCT = 75
# Of 128 two-bit samples, documents of similarity 0.75 agree in 104 on average (deviation 4.4).
MIN_AGREEING_SAMPLES = 86
# How many places apart sorted documents of different groups still are candidates.
REACH = 12
# Pairs of one much-linked document that are compared in one task.
PARTNERS_PER_TASK = 256

_MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BITS = np.uint64(0x5555555555555555)


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group the texts of ``docs(doc_id, text)`` whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns a row per input row: ``doc_id``, ``n_shingles`` (distinct
    shingles), ``component_id`` (the smallest doc_id reachable over links)
    and ``kept`` (true for that smallest document). Texts that are null, empty
    or white space have no shingles and are linked with nothing; texts of one
    to four words equal only the same word sequence. Rows without a doc_id
    come back with a null component and are kept. Repeated rows come back
    as often as they occur. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    folder = run_dir(spark, "near-duplicates")
    docs.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, "
                    "signature binary, sample binary").write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    (signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set, "signature", "sample")
     .agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/unique"))
    unique = spark.read.parquet(f"{folder}/unique")

    candidate_pairs(unique.withColumn("component", F.col("first_id")), 1).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    confirmed(near, shingle_sets(docs, near, f"{folder}/near_sets")).write.parquet(f"{folder}/first")
    labels = component_labels(spark, spark.read.parquet(f"{folder}/first"))

    grouped = (unique.join(labels.withColumnRenamed("id", "first_id"), "first_id", "left")
               .withColumn("component", F.coalesce("component", "first_id")))
    candidate_pairs(grouped, REACH).write.parquet(f"{folder}/apart")
    apart = spark.read.parquet(f"{folder}/apart")
    confirmed(apart, shingle_sets(docs, apart, f"{folder}/apart_sets")).write.parquet(f"{folder}/rest")
    labels = component_labels(spark, labels.select(F.col("id").alias("a"), F.col("component").alias("b"))
                              .unionByName(spark.read.parquet(f"{folder}/rest")))

    groups = (unique.join(labels.withColumnRenamed("id", "first_id"), "first_id", "left")
              .select(*same_set, F.coalesce("component", "first_id").alias("component")))
    member = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.select("doc_id", *same_set).join(groups, same_set, "left")
            .select("doc_id", "n_shingles", member.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def candidate_pairs(unique: DataFrame, reach: int) -> DataFrame:
    """``(a, b)`` for likely pairs of ``unique(first_id, component, signature, sample)``.

    Only documents of different components make a pair. ``reach`` is how many
    places apart in a tree they may stand.
    """
    forest = (unique.select(F.col("first_id").alias("doc_id"), "component", "sample", "signature",
                            F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
              .withColumn("branch", F.expr(f"substring(signature, tree * {4 * DEPTH} + 1, {4 * DEPTH})"))
              .select("tree", "branch", "doc_id", "component", "sample"))
    return (forest.repartitionByRange("tree", "branch", "doc_id").sortWithinPartitions("tree", "branch", "doc_id")
            .mapInArrow(_neighbours(reach), "a long, b long").distinct())


def shingle_sets(docs: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, shingles)`` of the documents in ``pairs(a, b)``, written to ``path``."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # These ids grow with the corpus, so the join is never planned as a broadcast.
    (docs.join(involved.hint("merge"), "doc_id", "left_semi").mapInArrow(_shingle_sets, "doc_id long, shingles array<long>")
     .write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose ``sets(doc_id, shingles)`` are similar enough.

    The set of a document with many partners is copied to as many tasks as
    its partners need, so no task compares them all.
    """
    degrees = (pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id")
               .agg(F.ceil(F.count("*") / PARTNERS_PER_TASK).cast("int").alias("tasks"),
                    F.count("*").alias("partners")))
    a, b = (degrees.select(F.col("doc_id").alias(end), F.struct("partners", "tasks", F.col("doc_id").alias("id"))
                           .alias(f"{end}_end")) for end in "ab")
    ranked = (pairs.join(a, "a").join(b, "b")
              .select(F.greatest("a_end", "b_end").alias("hub"), F.least("a_end", "b_end").alias("leaf"))
              .select(F.col("hub.id").alias("hub"), F.col("leaf.id").alias("leaf"),
                      F.expr("pmod(xxhash64(leaf.id), hub.tasks)").cast("int").alias("task")))
    copies = (sets.join(degrees, "doc_id")
              .select(F.col("doc_id").alias("hub"), F.col("shingles").alias("hub_shingles"),
                      F.explode(F.expr("sequence(0, tasks - 1)")).alias("task")))
    common = F.size(F.array_intersect("hub_shingles", "shingles"))
    return (ranked.hint("merge").join(copies, ["hub", "task"])
            .join(sets.withColumnRenamed("doc_id", "leaf"), "leaf")
            .select("hub", "leaf", common.alias("common"),
                    (F.size("hub_shingles") + F.size("shingles")).alias("total"))
            .where(f"100 * common >= {MIN_SIMILARITY_PCT} * (total - common)")
            .select(F.col("hub").alias("a"), F.col("leaf").alias("b")).distinct())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            codes, begins = shingles(piece.column("text"))
            counts, rows = np.diff(begins), piece.num_rows
            full, starts = counts > 0, begins[:-1][counts > 0]
            sums = np.zeros((2, rows), np.uint64)
            least = np.zeros((rows, HASHES), np.uint64)
            if len(codes):
                sums[0, full] = np.add.reduceat(codes, starts)
                sums[1, full] = np.add.reduceat(mixed(codes), starts)
                for i, multiplier in enumerate(_MULTIPLIERS):
                    least[full, i] = np.minimum.reduceat(codes * multiplier, starts)
            hashes = (least >> np.uint64(32)).astype(np.uint32)
            bits = np.stack([least >> np.uint64(33) & np.uint64(1), least >> np.uint64(34) & np.uint64(1)], axis=2)
            samples = np.packbits(bits.astype(bool).reshape(rows, 2 * HASHES), axis=1)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(counts), *(pa.array(s.view(np.int64)) for s in sums),
                 _blobs(hashes), _blobs(samples)],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature", "sample"])


def _blobs(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a matrix."""
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            codes, begins = shingles(piece.column("text"))
            sets = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(codes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), sets], ["doc_id", "shingles"])


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many of their two-bit samples rows agree."""
    other = a ^ b
    return HASHES - np.bitwise_count((other | other >> np.uint64(1)) & _LOW_BITS).sum(axis=1, dtype=np.int32)


def _neighbours(reach: int):
    """Candidate pairs of a sorted run of trees. The last rows of a batch also open the next one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            if batch.num_rows == 0:
                continue
            last = batch.slice(max(batch.num_rows - reach, 0))
            ids, tree, component = (batch.column(name).to_numpy(zero_copy_only=False)
                                    for name in ("doc_id", "tree", "component"))
            left, right = region_pairs(tree, _matrix(batch.column("branch"), np.uint32),
                                       _matrix(batch.column("sample"), np.uint64), component, reach)
            a, b = ids[left], ids[right]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        release_memory()
    return run


def region_pairs(tree: np.ndarray, branch: np.ndarray, sample: np.ndarray, component: np.ndarray,
                 reach: int) -> tuple[np.ndarray, ...]:
    """Row numbers of candidate pairs among rows sorted by tree and branch."""
    rows = len(tree)
    equal = (branch[1:] == branch[:-1]) & (tree[1:] == tree[:-1])[:, None]
    shared = np.concatenate([[0], np.cumprod(equal, axis=1).sum(axis=1)])
    pairs, unexplained = [], np.ones(rows, bool)
    for depth in range(1, DEPTH + 1):
        region = np.cumsum(shared < depth)
        members = np.flatnonzero(unexplained & (np.bincount(region)[region] > 2))
        if not len(members):
            break
        starts = np.flatnonzero(np.diff(region[members], prepend=-1))
        sizes = np.diff(np.append(starts, len(members)))
        bits = np.unpackbits(sample[members].view(np.uint8), axis=1)
        common = np.packbits(2 * np.add.reduceat(bits, starts, axis=0, dtype=np.int32) > sizes[:, None], axis=1)
        likeness = _agreeing(sample[members], np.repeat(common.view(np.uint64), sizes, axis=0)).astype(np.int64)
        best = np.maximum.reduceat(likeness * rows + np.arange(len(members)), starts) % rows
        typical = members[np.repeat(best, sizes)]
        pairs.append((typical, members))
        alike = _agreeing(sample[typical], sample[members])
        unexplained[members[alike >= MIN_AGREEING_SAMPLES]] = False
    branching = np.cumsum(shared == 0)
    for distance in range(1, min(reach, rows - 1) + 1):
        left = np.flatnonzero(branching[distance:] == branching[:-distance])
        pairs.append((left, left + distance))
    left, right = (np.concatenate(side) for side in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2
    apart = component[left] != component[right]
    left, right = left[apart], right[apart]
    likely = _agreeing(sample[left], sample[right]) >= MIN_AGREEING_SAMPLES
    return left[likely], right[likely]


def deduplicated(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Texts decide, not ids: where rows repeat an id with different texts, each
    stays or goes with its own group. Of equal rows one stays; rows without
    an id all do.
    """
    own = F.xxhash64("doc_id", F.col("text").cast("string"))
    named = docs.where("doc_id IS NOT NULL")
    groups = (near_duplicates(spark, named.select(own.alias("doc_id"), "text")).distinct()
              .select(F.col("doc_id").alias("own"), "component_id"))
    first = (named.select(own.alias("own"), "doc_id").join(groups, "own")
             .groupBy("component_id").agg(F.min(F.struct("doc_id", "own")).alias("first")))
    rows = named.select(own.alias("own"), F.struct("*").alias("row"))
    return (rows.join(first.select("first.own"), "own", "left_semi").dropDuplicates(["own"])
            .select(*[F.col("row").getField(c).alias(c) for c in docs.columns]).unionByName(docs.where("doc_id IS NULL")))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark, spark.read.parquet(f"{root}/documents.parquet"))
