"""Byte-level BPE encoding and decoding in NumPy matrices, spread over Spark tasks.

Words of about the same length stand as rows of one padded matrix. In every
round each row merges its leftmost pair of lowest rank, found in a hash table
of all pairs; rows without a known pair leave the matrix. A task merges each
distinct word once and then only looks it up.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.text import pieces, release_memory

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
NO_PAIR = np.int32(2**31 - 1)
# Words a task remembers before it starts anew, and the length from which a word is merged by itself.
KNOWN_WORDS, LONG_WORD = 300_000, 512


class PairTable:
    """Rank of the token that two neighbouring tokens make, for whole arrays of pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        keys = np.array([k for k, _ in pairs], np.int64)
        values = np.array([v for _, v in pairs], np.int32)
        self.bits = max(8, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, np.int32)
        self.probes = 0
        while len(keys):
            slots = self._slots(keys, self.probes)
            _, first = np.unique(slots, return_index=True)
            first = first[self.keys[slots[first]] == -1]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values, self.probes = keys[rest], values[rest], self.probes + 1

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)
        return (spread.astype(np.int64) + probe) & ((1 << self.bits) - 1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``NO_PAIR`` where no token is made, or where either side is padding (negative)."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        keys[(left < 0) | (right < 0)] = -2
        keys = keys.ravel()
        slots = self._slots(keys, 0)
        found = np.where(self.keys[slots] == keys, self.values[slots], NO_PAIR)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1) & (keys >= 0))
        for probe in range(1, self.probes):
            if not len(open_):
                break
            slots = self._slots(keys[open_], probe)
            hit = self.keys[slots] == keys[open_]
            found[open_[hit]] = self.values[slots[hit]]
            open_ = open_[~hit & (self.keys[slots] != -1)]
        return found.reshape(left.shape)


class BytePairEncoder:
    """Encodes and decodes many texts at once by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = PairTable(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN).findall
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.spelled = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.forget()

    def forget(self) -> None:
        """Drop the words merged so far, also at the end of a task, as its worker goes on to others."""
        self.known: dict[str, int] = {}
        self.pool, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and where each text begins; null texts have none."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        known, numbers, counts = self.known, [], []
        before = len(known)
        for text in texts:
            words = self.split(text) if text else []
            numbers.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)))
            counts.append(len(words))
        if len(known) > before:
            self._learn(list(known)[before:])
        words = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        sizes = self.sizes[words]
        ids = ragged(self.pool, self.starts[words], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids, ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the texts end to end, and where each begins."""
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        return ragged(self.spelled, self.begins[ids], self.lengths[ids]), ends[begins]

    def _learn(self, words: list[str]) -> None:
        spelled = [w.encode() for w in words]
        lengths = np.array([len(s) for s in spelled])
        results = np.zeros(len(words), np.int64)
        data, begins = np.frombuffer(b"".join(spelled), np.uint8), np.cumsum(lengths) - lengths
        parts, owners = [], []
        for word in np.flatnonzero(lengths > LONG_WORD):
            parts.append(self._merge_long(self.bytes[np.frombuffer(spelled[word], np.uint8)]))
            owners.append(np.full(len(parts[-1]), word))
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] <= LONG_WORD]
        # Rows of one matrix are at most a quarter longer than its shortest.
        while len(order):
            width = lengths[order[0]] * 5 // 4 + 1
            count = min(np.searchsorted(lengths[order], width, side="right"), max(1, 2_000_000 // width))
            rows, order = order[:count], order[count:]
            columns = np.arange(lengths[rows].max())
            at = begins[rows, None] + columns
            inside = columns < lengths[rows, None]
            matrix = np.where(inside, self.bytes[data[np.where(inside, at, 0)]], -1)
            for owner, merged in self._merge(rows, matrix):
                filled = merged >= 0
                parts.append(merged[filled])
                owners.append(np.repeat(owner, filled.sum(axis=1)))
        ids, owner = np.concatenate(parts), np.concatenate(owners)
        results = np.bincount(owner, minlength=len(words))
        ids = ids[np.argsort(owner, kind="stable")]
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(results) - results])
        self.sizes = np.concatenate([self.sizes, results])
        self.pool = np.concatenate([self.pool, ids.astype(np.int32)])

    def _merge(self, owner: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge pairs until none is left; gives word numbers and their padded ids as rows finish."""
        ranks = self.pairs.ranks(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1:
            at = ranks.argmin(axis=1)
            every = np.arange(len(ids))
            lowest = ranks[every, at]
            done = lowest == NO_PAIR
            if done.any():
                yield owner[done], ids[done]
                owner, ids, ranks, at, lowest = owner[~done], ids[~done], ranks[~done], at[~done], lowest[~done]
                every = every[:len(ids)]
            if not len(ids):
                return
            ids[every, at] = lowest
            columns = np.arange(ids.shape[1] - 1)
            ids = np.where(columns <= at[:, None], ids[:, :-1], ids[:, 1:])
            ranks = np.where(columns[:-1] <= at[:, None], ranks[:, :-1], ranks[:, 1:])
            if ids.shape[1] == 1:
                break
            inner = at < ids.shape[1] - 1
            ranks[every[inner], at[inner]] = self.pairs.ranks(ids[every[inner], at[inner]], ids[every[inner], at[inner] + 1])
            inner = at > 0
            ranks[every[inner], at[inner] - 1] = self.pairs.ranks(ids[every[inner], at[inner] - 1], ids[every[inner], at[inner]])
        yield owner, ids

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The same merges for one very long word, with a queue of pairs instead of a scan in each round."""
        count = len(ids)
        token, after, before = ids.tolist(), list(range(1, count + 1)), list(range(-1, count - 1))
        first = self.pairs.ranks(ids[:-1], ids[1:])
        queue = [(int(first[i]), i, token[i], token[i + 1]) for i in np.flatnonzero(first != NO_PAIR).tolist()]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if token[i] != left or j >= count or token[j] != right:
                continue
            token[i], token[j], after[i] = rank, -1, after[j]
            if after[i] < count:
                before[after[i]] = i
            sides = [(before[i], i), (i, after[i])]
            sides = [(a, b) for a, b in sides if a >= 0 and b < count]
            made = self.pairs.ranks(np.array([token[a] for a, _ in sides]), np.array([token[b] for _, b in sides]))
            for (a, b), new in zip(sides, made.tolist()):
                if new != NO_PAIR:
                    heapq.heappush(queue, (new, a, token[a], token[b]))
        return np.array([t for t in token if t >= 0], np.int32)


def ragged(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``pool[start:start + size]`` for every start and size, end to end."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return pool[np.repeat(shift, sizes) + np.arange(sizes.sum())]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ranks from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_encoders: dict[int, BytePairEncoder] = {}


def _encoder(ranks) -> BytePairEncoder:
    """One encoder for each broadcast vocabulary in a Python worker."""
    if ranks.id not in _encoders:
        _encoders.clear()
        _encoders[ranks.id] = BytePairEncoder(ranks.value)
    return _encoders[ranks.id]


class _Ranks:
    """A broadcast vocabulary and a name for it that workers can tell apart."""

    def __init__(self, spark: SparkSession, path: str):
        self.shared, self.id = spark.sparkContext.broadcast(read_ranks(path)), os.path.abspath(path)

    @property
    def value(self) -> dict[bytes, int]:
        return self.shared.value


def encoded(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every whole text of ``docs(doc_id, text)``.

    The vocabulary is a rank file of fixed size. Null and empty texts have no
    tokens. Rows, repeated ones and those without an id included, come back
    one for one; other columns are ignored.
    """
    ranks = _Ranks(spark, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids, begins = encoder.encode(piece.column("text").to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), lists], ["doc_id", "ids"])
        encoder.forget()
        release_memory()

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, ids array<int>"))


def decoded(spark: SparkSession, tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens(doc_id, ids)`` with the bytes they spell as ``data``; null ids spell nothing."""
    ranks = _Ranks(spark, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                lists = part.column("ids")
                begins = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                data, at = encoder.decode(lists.flatten().to_numpy(zero_copy_only=False), begins.astype(np.int64))
                texts = pa.Array.from_buffers(pa.large_binary(), part.num_rows,
                                              [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, texts.cast(pa.binary())],
                                                 ["doc_id", "ids", "data"])
        release_memory()

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")


def _ids_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        values = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        digests = [hashlib.sha256(values[a:b]).hexdigest() for a, b in zip([0, *ends[:-1]], ends)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(ends, prepend=0).astype(np.int64)), pa.array(digests),
             batch.column("decoded_sha256")], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def round_trip(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text: token count and SHA-256 digests of the ids and of the decoded bytes.

    Ids count as little-endian unsigned 32-bit integers.
    """
    both = decoded(spark, encoded(spark, docs, ranks_path), ranks_path)
    return (both.select("doc_id", "ids", F.sha2("data", 256).alias("decoded_sha256"))
            .mapInArrow(_ids_digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def tokenise_documents(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the documents table with the multilingual vocabulary in ``$TOKENIZER_DIR``."""
    return round_trip(spark, spark.read.parquet(f"{root}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
