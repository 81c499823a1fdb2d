"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at single spaces between words, where no token can
cross. The segments are the leaves of a tree whose nodes hold the characters
and tokens below them. An edit encodes only the segments it touches, plus the
neighbours whose border it made unsafe, and corrects the sums above them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.byte_pairs import RANKS_FILE, SPLIT_PATTERN, read_ranks

SEGMENT_CHARACTERS = 400


class CountedText:
    """A text with its token count, both kept up to date under edits."""

    def __init__(self, text: str, count):
        self.count, self.encoded_characters = count, 0
        self._build(text)

    def _build(self, text: str) -> None:
        self.segments = segments(text)
        self.first = 1 << max(0, len(self.segments) - 1).bit_length()
        self.characters, self.tokens = [0] * (2 * self.first), [0] * (2 * self.first)
        for i, segment in enumerate(self.segments, self.first):
            self.characters[i], self.tokens[i] = len(segment), self._encode(segment)
        for i in range(self.first - 1, 0, -1):
            self.characters[i] = self.characters[2 * i] + self.characters[2 * i + 1]
            self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _encode(self, text: str) -> int:
        self.encoded_characters += len(text)
        return self.count(text) if text else 0

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.segments)

    def _leaf(self, place: int) -> tuple[int, int]:
        """The segment that holds a character, and the character's place in it."""
        node = 1
        while node < self.first:
            node *= 2
            if place >= self.characters[node] and self.characters[node + 1]:
                place -= self.characters[node]
                node += 1
        return node - self.first, place

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on; places outside the text mean its ends."""
        start = min(max(start, 0), self.characters[1])
        removed = min(max(removed, 0), self.characters[1] - start)
        first, at = self._leaf(start)
        last, end = self._leaf(start + removed)
        text = self.segments[first][:at] + inserted + self.segments[last][end:]
        changed = set(range(first, last + 1))
        # Take in neighbours until both borders are places where no token can cross.
        before, after = self._filled(first, -1), self._filled(last, 1)
        while before is not None and not safe(self.segments[before][-1:], text[:2]):
            text = self.segments[before] + text
            changed.add(before)
            before = self._filled(before, -1)
        while after is not None and not (text and safe(text[-1:], self.segments[after][:2])):
            text += self.segments[after]
            changed.add(after)
            after = self._filled(after, 1)
        for i in changed:
            self.segments[i] = ""
        self.segments[first] = text
        if len(text) > 16 * SEGMENT_CHARACTERS and len(segments(text)) > 1:
            self._build(self.text)
            return
        for i in changed:
            self._set(i, len(self.segments[i]), self._encode(self.segments[i]))

    def _filled(self, place: int, step: int) -> int | None:
        """The next segment with text in one direction."""
        place += step
        while 0 <= place < len(self.segments):
            if self.segments[place]:
                return place
            place += step
        return None

    def _set(self, leaf: int, characters: int, tokens: int) -> None:
        node = leaf + self.first
        more, dearer = characters - self.characters[node], tokens - self.tokens[node]
        while node:
            self.characters[node] += more
            self.tokens[node] += dearer
            node //= 2


def safe(left: str, right: str) -> bool:
    """Whether no token crosses from a text that ends in ``left`` to one that starts with ``right``."""
    return len(right) == 2 and right[0] == " " and not right[1].isspace() and bool(left) and not left.isspace()


def segments(text: str) -> list[str]:
    """The text in parts of about ``SEGMENT_CHARACTERS``, cut where no token can cross."""
    parts, start = [], 0
    while len(text) - start > SEGMENT_CHARACTERS:
        cut = text.find(" ", start + SEGMENT_CHARACTERS)
        while cut >= 0 and not safe(text[cut - 1], text[cut:cut + 2]):
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        parts.append(text[start:cut])
        start = cut
    return [*parts, text[start:]]


def edited_counts(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token counts of ``docs(doc_id, text, edits)`` before and after the edits.

    ``edits`` is an array of structs ``start, removed, inserted``, applied in
    order to the text as the edits before left it. Null texts count as
    empty, null edits as none, and null parts of an edit as 0 or "".
    Returns a row per input row: ``doc_id``, ``n_tokens``,
    ``edited_n_tokens``, ``n_edits`` and ``encoded_again``, the characters
    encoded for the edits. Other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        count = lambda text: len(encoding.encode_ordinary(text))
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                edits = batch.column("edits")[row].as_py() or []
                text = CountedText(batch.column("text")[row].as_py() or "", count)
                before, text.encoded_characters = text.n_tokens, 0
                for edit in edits:
                    if edit is not None:
                        text.edit(edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                rows.append((before, text.n_tokens, len(edits), text.encoded_characters))
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             ["doc_id", "n_tokens", "edited_n_tokens", "n_edits", "encoded_again"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.col("edits").cast("array<struct<start:int,removed:int,inserted:string>>"))
            .mapInArrow(run, "doc_id long, n_tokens long, edited_n_tokens long, n_edits long, encoded_again long"))


def default_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


# Letters, marks and numbers in a row, or any other single character but white space.
WORDS_AND_SIGNS = r"[\p{L}\p{M}\p{N}]+|\P{White_Space}"


def _follow_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per document from rows sorted so that its text comes first and its edits follow in order."""
    pattern = regex.compile(WORDS_AND_SIGNS)
    count = lambda text: sum(1 for _ in pattern.finditer(text))
    document, texts, done = None, [], []

    def finished() -> pa.RecordBatch:
        rows, done[:] = list(done), []
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                          ["doc_id", "tokens_before", "tokens_after"])

    def close() -> None:
        done.extend((document, before, None if text is None else text.n_tokens) for before, text in texts)

    for batch in batches:
        columns = [batch.column(c) for c in ("doc_id", "edit_id", "text", "start", "removed", "inserted")]
        for i in range(batch.num_rows):
            doc_id, edit_id, text, start, removed, inserted = (column[i].as_py() for column in columns)
            if doc_id != document:
                close()
                document, texts = doc_id, []
            if edit_id is None:
                counted = None if text is None else CountedText(text, count)
                texts.append((None if counted is None else counted.n_tokens, counted))
                continue
            for _, counted in texts:
                if counted is not None:
                    counted.edit(start or 0, removed or 0, inserted or "")
        yield finished()
    close()
    yield finished()


def edited_word_counts(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Words and signs of every document before and after its ``edits(doc_id, edit_id, start, removed, inserted)``.

    Edits apply by ``edit_id``, each to the text the one before left. Null
    texts have null counts; documents without edits have two equal ones;
    edits of absent documents or without an ``edit_id`` count for nothing.
    Rows that repeat a ``doc_id`` are each edited. Other columns are ignored.

    Texts and edits are sorted together and read one after the other, so a
    document's edits are never held in memory, however many there are.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.lit(None).cast("long").alias("edit_id"), F.col("text").cast("string"))
    changes = edits.where("edit_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("edit_id").cast("long"), *[
        F.col(name).cast(kind) for name, kind in (("start", "long"), ("removed", "long"), ("inserted", "string"))])
    return (texts.unionByName(changes, allowMissingColumns=True).repartition("doc_id")
            .sortWithinPartitions("doc_id", F.col("edit_id").asc_nulls_first())
            .mapInArrow(_follow_edits, "doc_id long, tokens_before long, tokens_after long"))


def count_edited_words(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all stored documents before and after their stored edits."""
    return edited_word_counts(*[spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "edits")])
