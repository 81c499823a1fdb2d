"""Repair the structure of chat conversations with the fewest edits.

A sound conversation is empty or an optional system turn followed by pairs of a
user and an assistant turn. Reading it turn by turn leaves one of four states:
at the start, or after a system, user or assistant turn. The cheapest edits are
found by divide and conquer: a conversation is cut in the middle, forward costs
from its start and backward costs from its end meet there in the best state,
and both halves are solved on their own. Only two cost vectors are held at any
time, so long conversations need no table of all turns and states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.session import run_dir

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# The only role an inserted or renamed turn can have in each state.
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, KEEP, RENAME = "DIKR"
PRICES = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
TRUNCATED_PRICE = 1

# A turn's kind in one byte: its role (0 for any that is not system, user or assistant) plus 4 times its fault.
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
_ROLES = bytes(code & 3 for code in range(256))
_FAULTS = bytes(code >> 2 for code in range(256))
_SOUND_PAIRS = (bytes([SYSTEM, USER]), bytes([USER, ASSISTANT]), bytes([ASSISTANT, USER]))
_SHORT = 8

_SPACES = " \t\n\x0b\x0c\r"
ORDER = ("conv_id", "turn", "role", "opening", "digest")


@lru_cache(None)
def edits_of_turn(kind: int) -> dict[tuple[int, int], tuple[int, str]]:
    """For each state before and after a turn: the least cost and, of equally cheap edits, the first in ASCII order.

    Turns may be inserted before it; it is then kept, renamed or deleted.
    """
    role, fault, found = kind & 3, kind >> 2, {}
    for before in STATES:
        state, inserted = before, ""
        for _ in range(3):
            ends = [(DELETE, state)]
            if fault not in (BLANK, DUPLICATE):
                ends.append((RENAME, FOLLOWING[state]))
                if role and (role == FOLLOWING[state] or (role == SYSTEM and state == START)):
                    ends.append((KEEP, role))
            for edit, after in ends:
                cost = (PRICES[edit] + PRICES[INSERT] * len(inserted)
                        + TRUNCATED_PRICE * (fault == TRUNCATED and edit != DELETE))
                found[before, after] = min(found.get((before, after), (1 << 30, "")), (cost, inserted + edit))
            state, inserted = FOLLOWING[state], inserted + INSERT
    return found


# Turns inserted after the last one, so that the conversation ends empty or with an assistant turn.
ENDINGS = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}


@lru_cache(None)
def _forward(costs: tuple, kind: int) -> tuple:
    """Costs after one more turn. Each state has its cost over the cheapest one and its edits' place in ASCII order.

    Edits of one turn never begin another turn's, so comparing the places
    reached so far and then the new edits compares the whole strings.
    """
    best: dict[int, tuple] = {}
    for (before, after), (cost, edits) in edits_of_turn(kind).items():
        if costs[before] is not None:
            reached = (costs[before][0] + cost, costs[before][1], edits)
            best[after] = min(best.get(after, reached), reached)
    least, order = min(b[0] for b in best.values()), sorted(b[1:] for b in best.values())
    return tuple((best[s][0] - least, order.index(best[s][1:])) if s in best else None for s in STATES)


@lru_cache(None)
def _backward(costs: tuple, kind: int) -> tuple:
    """Costs to the end from the state before one more turn, over the cheapest."""
    best: dict[int, int] = {}
    for (before, after), (cost, _) in edits_of_turn(kind).items():
        if costs[after] is not None:
            best[before] = min(best.get(before, 1 << 30), cost + costs[after])
    least = min(best.values())
    return tuple(best[s] - least if s in best else None for s in STATES)


def _crossing(kinds: bytes, start: int, after: tuple) -> int:
    """The state after ``kinds`` on the cheapest way from ``start``, given what each state costs ``after`` it."""
    costs = tuple((0, 0) if s == start else None for s in STATES)
    for kind in kinds:
        costs = _forward(costs, kind)
    return min((costs[s][0] + after[s], costs[s][1], s) for s in STATES
               if costs[s] is not None and after[s] is not None)[2]


def _between(kinds: bytes, start: int, end: int) -> str:
    """The cheapest edits that lead from one state to another, the first in ASCII order."""
    return _between_short(kinds, start, end) if len(kinds) <= _SHORT else _halves(kinds, start, end)


def _halves(kinds: bytes, start: int, end: int) -> str:
    if len(kinds) == 1:
        return edits_of_turn(kinds[0])[start, end][1]
    middle = len(kinds) // 2
    after = tuple(0 if s == end else None for s in STATES)
    for kind in reversed(kinds[middle:]):
        after = _backward(after, kind)
    state = _crossing(kinds[:middle], start, after)
    return _between(kinds[:middle], start, state) + _between(kinds[middle:], state, end)


_between_short = lru_cache(1 << 17)(_halves)


def cheapest_edits(kinds: bytes) -> str:
    """One letter for each edit that repairs a conversation of these turns, in order.

    D deletes, I inserts, K keeps and R renames. Of equally cheap repairs it
    is the first in ASCII order.
    """
    if not kinds:
        return ""
    last = _crossing(kinds, START, tuple(PRICES[INSERT] * len(ENDINGS[s]) for s in STATES))
    return _between(kinds, START, last) + ENDINGS[last]


def edit_cost(kinds: bytes, edits: str) -> int:
    """What ``edits`` cost on these turns."""
    stays = np.frombuffer(edits.replace(INSERT, "").encode(), np.uint8) != ord(DELETE)
    truncated = np.frombuffer(kinds.translate(_FAULTS), np.uint8) == TRUNCATED
    return sum(PRICES[e] * edits.count(e) for e in PRICES) + TRUNCATED_PRICE * int((stays & truncated).sum())


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with text and role filled, and the columns that order them and tell texts apart."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return (turns.where("conv_id IS NOT NULL")
            .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
            .withColumns({"opening": F.substring("text", 1, 64), "digest": F.md5("text")}))


def audited(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns(conv_id, turn, role, text)``.

    Turns are read by number, those without one first, then by role and text.
    Null roles and texts count as one space. Each turn's first fault counts:
    blank (no other than white space), duplicate (role and text seen earlier
    in the conversation) or truncated (not ending in ``. ! ?``). Returns
    ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit``, a letter
    for each edit. Turns without a conversation are left out; other columns
    are ignored. Only a byte and a number for each turn are held of a
    conversation, its texts never are.
    """
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    end = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    brief = (_prepared(turns)
             .withColumns({"role_code": role, "fault": F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), TRUNCATED)
                          .otherwise(0)})
             .drop("text").repartition("conv_id"))
    # Copies are told within the partition of their conversation: sorted by text first, then by turn.
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when((F.col("fault") != BLANK) & (F.row_number().over(copies) > 1), DUPLICATE).otherwise(F.col("fault"))
    return (brief.withColumn("kind", fault * 4 + F.col("role_code")).sortWithinPartitions(*ORDER)
            .select("conv_id", "turn", "kind")
            .mapInArrow(_audits, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                        "cost long, audit string"))


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a sorted partition."""
    current, turns, kinds, rows = None, [], [], []

    def close() -> None:
        if kinds:
            rows.append((current, *_summary(np.concatenate(turns), b"".join(kinds))))
            turns.clear()
            kinds.clear()

    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1)) if len(ids) else []
        known = batch.column("turn").is_valid().to_numpy(zero_copy_only=False)
        numbers = batch.column("turn").fill_null(0).to_numpy()
        codes = batch.column("kind").to_numpy().astype(np.uint8)
        for start, stop in zip(starts, [*starts[1:], len(ids)]):
            if ids[start] != current:
                close()
                current = int(ids[start])
            turns.append(numbers[start:stop][known[start:stop]])
            kinds.append(codes[start:stop].tobytes())
        yield _table(rows)
        rows.clear()
    close()
    yield _table(rows)


_AUDIT_COLUMNS = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(_AUDIT_COLUMNS) + 1)
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())],
                                      [*_AUDIT_COLUMNS, "audit"])


def _summary(turns: np.ndarray, kinds: bytes) -> tuple:
    """Gaps, faults, cost and edits of one conversation, its turn numbers in order."""
    gaps = 0
    if len(turns):
        gaps = int(turns[-1]) - int(turns[0]) - int(np.count_nonzero(turns[1:] != turns[:-1]))
    faults, roles = kinds.translate(_FAULTS), kinds.translate(_ROLES)
    illegal = len(roles) - 1 - sum(roles.count(pair) for pair in _SOUND_PAIRS)
    edits = cheapest_edits(kinds)
    return gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, edit_cost(kinds, edits), edits


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``turns`` after the edits of ``audits(conv_id, audit)``: ``conv_id, place, role, text, edit``.

    ``place`` numbers a conversation's turns from 0; inserted turns have an
    empty text. A conversation's rows stand together and in order within a
    partition. Texts pass through one after the other and are never gathered.
    """
    plans = audits.select("conv_id", F.col("audit"))
    rows = _prepared(turns).unionByName(plans, allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])
            .select("conv_id", "role", "text", "audit")
            .mapInArrow(_edited, "conv_id long, place long, role string, text string, edit string"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, edits, at, state, place, rows = None, "", 0, START, 0, []

    def add(role: str, text: str, edit: str) -> None:
        nonlocal place
        rows.append((conversation, place, role, text, edit))
        place += 1

    def insert() -> None:
        nonlocal at, state
        while edits[at:at + 1] == INSERT:
            state = FOLLOWING[state]
            add(NAMES[state], "", INSERT)
            at += 1

    for batch in batches:
        for conv_id, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                insert()
                conversation, edits, at, state, place = conv_id, audit, 0, START, 0
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == KEEP:
                state = SYSTEM if role[0] == "s" else FOLLOWING[state]
                add(role, text, edit)
            elif edit == RENAME:
                state = FOLLOWING[state]
                add(NAMES[state], text, edit)
        yield _turn_rows(rows)
        rows.clear()
    insert()
    yield _turn_rows(rows)


def _turn_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["conv_id", "place", "role", "text", "edit"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, read in order."""
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != current:
                done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digest_rows(done)
    yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    rows = [r for r in rows if r[0] is not None]
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                      ["conv_id", "repaired_sha256"])


def repair_report(spark: SparkSession, turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every id in ``conversations(conv_id)`` and a digest of its repaired turns.

    Conversations without turns have no faults, no edits and the digest of an
    empty text.
    """
    folder = run_dir(spark, "conversations")
    audited(turns).write.parquet(f"{folder}/audits")
    audits = spark.read.parquet(f"{folder}/audits")
    digests = repaired(turns, audits).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _AUDIT_COLUMNS[1:]]
    return (conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
            .join(audits, "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
