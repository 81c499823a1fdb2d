"""Shards against an exact search over all groups, on texts made up for the tests."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from marketframe.llm import sharding


def smallest_capacity(sizes, shards):
    low, high = max(sizes), sum(sizes)
    while low < high:
        middle, used, load = (low + high) // 2, 1, 0
        for size in sizes:
            used, load = (used + 1, size) if load + size > middle else (used, load + size)
        low, high = (low, middle) if used <= shards else (middle + 1, high)
    return low


def expected_capacity(rows, shards):
    sizes, first = Counter(), {}
    for doc_id, text in rows:
        sizes[text or ""] += len((text or "").encode()) + 1
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    return smallest_capacity([sizes[t] for t in sorted(sizes, key=first.get)], shards)


@pytest.mark.parametrize("bins, shards, hot", [(8, 8, 0), (64, 5, 40), (16_384, 3, 400), (16_384, 8, 0)])
def test_largest_shard_is_smallest_possible(spark, monkeypatch, bins, shards, hot):
    monkeypatch.setattr(sharding, "BINS", bins)
    dice = random.Random(bins + shards)
    texts = ["é" * dice.choice([1, 5, 40, 300]) + str(dice.randrange(90)) for _ in range(300)] + ["the same " * 9] * hot
    dice.shuffle(texts)
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "x" * 4000), (5, texts[5])]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, total long").repartition(5)
    got = sharding.sharded(spark, docs, shards).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    loads, slots, homes, known = Counter(), defaultdict(list), defaultdict(set), dict(rows)
    for r in got:
        loads[r.shard] += r.size
        slots[r.shard].append((r.slot, r.doc_id))
        homes[known[r.doc_id] or ""].add(r.shard)
    assert max(loads.values()) == expected_capacity(rows, shards) and set(loads) <= set(range(shards))
    assert all(len(h) == 1 for h in homes.values())
    for placed in slots.values():
        placed.sort()
        assert [s for s, _ in placed] == list(range(len(placed))) and [i for _, i in placed] == sorted(i for _, i in placed)


def test_few_or_no_documents(spark):
    schema = "doc_id long, text string"
    assert sharding.sharded(spark, spark.createDataFrame([], schema)).count() == 0
    got = sharding.sharded(spark, spark.createDataFrame([(None, "a"), (1, "b")], schema)).collect()
    assert len(got) == len({r.shard for r in got}) == 2
