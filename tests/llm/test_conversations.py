"""Conversation repair against an exhaustive search, on turns made up for the tests."""

import hashlib
import heapq
import random
import re

from marketframe.llm import conversations as conv

SOUND = re.compile(r"(s?(ua)+)?")
ROLES = {"s": "system", "u": "user", "a": "assistant"}


def fault(rows, i):
    role, text = rows[i]
    kept = re.sub(r"[\x20\x09-\x0D]", "", text)
    if not kept:
        return "blank"
    if rows[i] in rows[:i]:
        return "duplicate"
    return "" if kept[-1] in ".!?" else "truncated"


def cheapest_by_search(rows):
    """All edit scripts by rising cost, then ASCII order; every state is a turn number and the roles so far."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, i, roles, lines = heapq.heappop(queue)
        if i == len(rows) and SOUND.fullmatch(roles):
            return cost, edits, "\n".join(lines)
        if (i, roles) in done or not re.match(r"(s?(ua)*u?)$", roles):
            continue
        done.add((i, roles))
        steps = [(2, "I", i, r, f"{ROLES[r]}:") for r in "ua"]
        if i < len(rows):
            found = fault(rows, i)
            steps.append((3, "D", i + 1, "", None))
            if found not in ("blank", "duplicate"):
                late, (role, text) = found == "truncated", rows[i]
                steps += [(late, "K", i + 1, role[:1] if role[:1] in "sua" else "x", f"{role}:{text}")]
                steps += [(2 + late, "R", i + 1, r, f"{ROLES[r]}:{text}") for r in "ua"]
        for price, edit, then, role, line in steps:
            heapq.heappush(queue, (cost + price, edits + edit, then, roles + role, lines + ((line,) if line is not None else ())))
    raise AssertionError


def test_report_equals_exhaustive_search(spark):
    dice, rows, made = random.Random(5), [], {}
    texts = ["Fine.", "Fine.", "Also fine!", "cut of", " \t", "Why? ", "é", "x" * 3000 + "."]
    for conv_id in range(120):
        turns = sorted((dice.choice([None, 0, 1, 2, 3, 5, 9]) for _ in range(dice.randrange(8))), key=lambda t: (t is not None, t))
        made[conv_id] = sorted(((t, dice.choice(["system", "user", "user", "assistant", "tool"]), dice.choice(texts)) for t in turns),
                               key=lambda r: (r[0] is not None, *r))
        rows += [(conv_id, *row, "more") for row in made[conv_id]]
    dice.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(i,) for i in range(121)], "conv_id long")
    got = {r.conv_id: r for r in conv.repair_report(spark, turns, ids).collect()}
    assert len(got) == 121 and (got[120].audit, got[120].cost, got[120].gaps) == ("", 0, 0)
    assert got[120].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    for conv_id, numbered in made.items():
        plain, numbers, row = [r[1:] for r in numbered], {r[0] for r in numbered} - {None}, got[conv_id]
        cost, edits, text = cheapest_by_search(plain)
        assert (row.cost, row.audit) == (cost, edits), plain
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        faults = [fault(plain, i) for i in range(len(plain))]
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = "".join(r[0][0] for r in plain)
        assert row.illegal == sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))


def test_long_conversation_is_halved():
    kinds = bytes(random.Random(1).choices([1, 2, 3, 6, 10, 11, 14, 15], k=20_000))
    edits = conv.cheapest_edits(kinds)
    costs = {conv.START: 0}
    for kind in kinds:
        after = {}
        for (a, b), (cost, _) in conv.edits_of_turn(kind).items():
            if a in costs:
                after[b] = min(after.get(b, 1 << 40), costs[a] + cost)
        costs = after
    assert conv.edit_cost(kinds, edits) == min(c + 2 * len(conv.ENDINGS[s]) for s, c in costs.items())


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = spark.createDataFrame([(1, None, None, None), (None, 1, "user", "lost."), (2, 1, "user", "Hi."), (2, 1, "user", "Hi.")], schema)
    got = {r.conv_id: r for r in conv.repair_report(spark, turns, turns).collect()}
    assert {i: (r.blank, r.duplicate, r.audit) for i, r in got.items()} == {1: (1, 0, "D"), 2: (0, 1, "KDI")}
    assert conv.repair_report(spark, turns.limit(0), turns.limit(0)).count() == 0
