"""Cut a corpus into shards of nearly equal bytes that never part equal texts.

Groups of equal texts stand in the order of their smallest id, and every shard
is a stretch of them. The capacity is the smallest that lets as many shards hold
everything: a binary search in which each try fills one shard after the other.
Positions of groups stay in Spark. The search sees the first and last position
in each of some thousand bins, which tell capacities that surely suffice
from those that surely don't, and looks closer only where that leaves a doubt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.joins import joined_by_group
from marketframe.session import run_dir

SHARDS = 8
BINS = 16_384


def sharded(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal ``docs(doc_id, text)`` to ``shards`` shards of nearly equal size; equal texts share a shard.

    A text's size is its UTF-8 bytes plus 1. The largest shard is as small as
    the order of the groups allows; a group larger than a fair share makes it
    as large as the group. Returns a row per input row: ``doc_id, size,
    text_crc32, shard`` and ``slot``, its place in the shard by ``doc_id``
    from 0. Null texts count as empty, rows without an id come first. Some
    shards stay empty if there are fewer groups. Other columns are ignored.
    """
    folder = run_dir(spark, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    (docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                 F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("second_key"))
     .write.parquet(f"{folder}/rows"))
    rows, keys = spark.read.parquet(f"{folder}/rows"), ["key", "second_key"]
    groups = rows.groupBy(*keys).agg(F.min("doc_id").alias("first_id"), F.sum("size").alias("bytes"), F.count("*").alias("copies"))
    ends = running_totals(groups, ["first_id", *keys], "bytes", f"{folder}/groups")
    count, total = rows.agg(F.count("*"), F.sum("size")).first()
    cuts = even_cuts(ends.select("total"), total or 0, shards)
    shard = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]).cast("array<long>"), lambda c: c < F.col("total")))
    placed = joined_by_group(rows, ends.select(*keys, "copies", shard.alias("shard")), keys, "copies", count)
    numbered = running_totals(placed.select("doc_id", "size", "text_crc32", "shard", F.lit(1).cast("long").alias("one")),
                              ["shard", "doc_id", "text_crc32", "size"], "one", f"{folder}/placed")
    sizes = numbered.groupBy("shard").agg(F.min("total").alias("first"))
    return (numbered.join(F.broadcast(sizes), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("total") - F.col("first")).alias("slot")))


def running_totals(rows: DataFrame, order: list[str], value: str, path: str) -> DataFrame:
    """``rows`` with ``total``, the sum of ``value`` up to and including each row in ``order``.

    Rows are sorted by range and summed up within each part, then moved on by
    the parts before; no task sees more than its part. ``value`` must be
    positive. The sorted rows are written to ``path``.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, reached = TaskContext.get().partitionId(), 0
        for batch in batches:
            sums = np.cumsum(batch.column(value).to_numpy()) + reached
            reached = int(sums[-1]) if len(sums) else reached
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(sums), part, np.int32)), pa.array(sums)],
                                             [*batch.schema.names, "part", "reached"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(add_up, f"{columns}, part int, reached long").write.parquet(path))
    summed = rows.sparkSession.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part of the sort.
    parts = summed.groupBy("part").agg(F.max("reached").alias("whole")).select(
        "part", F.coalesce(F.sum("whole").over(earlier), F.lit(0)).alias("before"))
    return summed.join(F.broadcast(parts), "part").withColumn("total", F.col("before") + F.col("reached")).drop("part", "before", "reached")


def even_cuts(ends: DataFrame, total: int, shards: int) -> list[int]:
    """Where to cut a row of groups that end at ``ends(total)``, so that the largest shard is the smallest possible."""
    known = np.array([0, total])
    unsure, low, high = np.array([True]), -(-total // shards), total
    every, bins = known, BINS
    while low < high:
        low = _smallest(low, high, lambda size: _filled(known, unsure, size, shards)[1])
        high = _smallest(low, high, lambda size: _filled(every, None, size, shards)[1])
        if low == high:
            break
        # Wherever a try between the two bounds can end a shard.
        starts, stops = _filled(known, None, low, shards)[0], _filled(known, unsure, high, shards)[0]
        stops += [total] * (shards - len(stops))
        spans: list[list[int]] = []
        for start, stop in zip(starts, stops):
            stop = int(known[np.searchsorted(known, stop)])
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(stop, spans[-1][1])
            else:
                spans.append([start, stop])
        steps = max(2, bins // len(spans))
        edges = np.unique(np.concatenate([[0, total], *[
            np.linspace(a, b, min(steps, b - a) + 1).astype(np.int64) for a, b in spans]]))
        known, unsure = _positions(ends, edges)
        every, bins = np.union1d(every, known), 2 * bins
    return _balanced(every, high, shards)


def _positions(ends: DataFrame, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last group end between each two edges, and after which of them there may be more."""
    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.sort(batch.column(0).to_numpy())
            place = np.searchsorted(edges, ends)
            firsts = np.flatnonzero(np.diff(place, prepend=-1))
            sizes = np.diff(np.append(firsts, len(ends)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (place[firsts], ends[firsts], ends[firsts + sizes - 1], sizes)],
                                             ["bin", "first", "last", "groups"])

    found = (ends.mapInArrow(bins, "bin long, first long, last long, groups long").groupBy("bin")
             .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("groups").alias("groups")).toArrow())
    firsts, lasts, groups = (found[c].to_numpy() for c in ("first", "last", "groups"))
    known = np.unique(np.concatenate([[0], firsts, lasts]))
    unsure = np.zeros(len(known), bool)
    unsure[np.searchsorted(known, firsts[groups > 2])] = True
    return known, unsure


def _filled(known: np.ndarray, unsure: np.ndarray | None, size: int, shards: int) -> tuple[list[int], bool]:
    """Where shards of at most ``size`` end if each takes all it can, and whether they hold everything.

    With ``unsure``, a shard may also end anywhere between two known
    positions that have others between them.
    """
    position, cuts, total = 0, [], known[-1]
    for _ in range(shards):
        position += size
        if position >= total:
            return cuts, True
        i = np.searchsorted(known, position, "right") - 1
        if unsure is None or not unsure[i]:
            position = int(known[i])
        cuts.append(position)
    return cuts, False


def _smallest(low: int, high: int, enough: Callable[[int], bool]) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def _balanced(known: np.ndarray, size: int, shards: int) -> list[int]:
    """Cuts with no shard above ``size`` and each as near a fair share of what is left as that allows."""
    total = int(known[-1])
    # The earliest position from which the following shards can hold the rest.
    earliest = [total]
    for _ in range(shards - 1):
        earliest.append(int(known[np.searchsorted(known, max(0, earliest[-1] - size))]))
    position, cuts = 0, []
    for left in range(shards, 1, -1):
        fair = position + (total - position) / left
        usable = known[np.searchsorted(known, max(position, earliest[left - 1])):np.searchsorted(known, position + size, "right")]
        position = int(usable[np.abs(usable - fair).argmin()])
        cuts.append(position)
    return cuts


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the documents table in 8 shards of nearly equal bytes."""
    return (sharded(spark, spark.read.parquet(f"{root}/documents.parquet"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"), "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
