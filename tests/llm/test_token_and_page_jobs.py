"""Encoding, token counts, archives and search against libraries and brute force, on made-up rows."""

import hashlib
import os
import random
import struct

import numpy as np
import pytest
import tiktoken

from marketframe.llm import byte_pairs, token_counts, top_search, warc
from marketframe.session import run_dir

TEXTS = ["", None, "a" * 3000, "  \n\n  x", "日本語テキスト🙂🙂", "ab" * 900 + " " * 700 + "z", "I'll don't <|endoftext|> 123 é è", "\t\t\n"]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks_path),
                             special_tokens={}).encode_ordinary


def test_encoding_equals_the_library(spark, ranks_path, library):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*TEXTS, TEXTS[3]])], "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in byte_pairs.round_trip(spark, docs, ranks_path).collect()}
    for i, text in enumerate(TEXTS):
        ids = library(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_pairs.round_trip(spark, docs.limit(0), ranks_path).count() == 0


def test_counts_follow_edits(library, monkeypatch):
    count, dice = lambda text: len(library(text)), random.Random(3)
    for _ in range(300):
        monkeypatch.setattr(token_counts, "SEGMENT_CHARACTERS", dice.choice([1, 4, 20]))
        letters = dice.choice([" ab'", "ab \n'st1!é", " x", "the and of   "])
        make = lambda most: "".join(dice.choices(letters, k=dice.randrange(most)))
        text = make(200)
        counted = token_counts.CountedText(text, count)
        for _ in range(5):
            start, removed, inserted = dice.randrange(len(text) + 3), dice.randrange(30), make(dice.choice([3, 40, 400]))
            counted.edit(start, removed, inserted)
            text = text[:start] + inserted + text[start + removed:]
            assert counted.text == text and counted.n_tokens == count(text)


def test_edited_counts_of_odd_rows(spark, ranks_path, library):
    rows = [(1, "one two three " * 200, [(4, 3, "2"), (9000, 5, "end")]), (2, None, None), (3, "", [None, (None, None, "new text")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    got = {r.doc_id: r for r in token_counts.edited_counts(spark, docs, ranks_path).collect()}
    changed = "one 2 three " + "one two three " * 199 + "end"
    assert got[1].edited_n_tokens == len(library(changed)) and got[1].encoded_again < len(changed)
    assert (got[2].n_tokens, got[2].edited_n_tokens) == (0, 0) and got[3].edited_n_tokens == len(library("new text"))


def test_archives_round_trip(spark):
    long_page = "<p>" + "long page " * 30
    rows = [(3, "http://a", long_page), (1, "http://b", long_page), (2, None, None), (4, "u\nv", "tiny"), (5, "w", "tiny"), (6, "x", "é" * 90_000)]
    path = run_dir(spark, "test-archives")
    warc.write_archives(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        i: ("revisit", 1) if i == 3 else ("response", None) for i in range(1, 7)}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[page].payload == (None if page == 3 else payload)


def test_damaged_archives_are_refused():
    compressor = warc.zstandard.ZstdCompressor()
    record = warc._record(1, "u", 4, hashlib.sha256(b"body").hexdigest(), None, b"body")
    archive = struct.pack("<II", warc.DICTIONARY_MAGIC, 0) + compressor.compress(record)
    assert [warc.parsed(r)["payload"] for r in warc.frames(archive)] == [b"body"]
    with pytest.raises(ValueError, match="cut off"):
        list(warc.frames(archive[:-3]))
    for damaged in (record.replace(b"body", b"bodi"), record[:-1], b"no" + record):
        with pytest.raises(ValueError):
            warc.parsed(damaged)


def test_top_matches(spark):
    dice = np.random.default_rng(4)
    vectors = {i: [float(x) for x in dice.normal(size=8).round(1)] for i in range(60)}
    vectors[7] = vectors[8] = vectors[9]
    odd = [(100, None), (101, [None, 1.0]), (102, [float("nan")] * 8), (103, [float("inf")] * 8), (None, [1.0] * 8), (3, vectors[3])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = top_search.top_matches(spark, rows, rows.where("vec_id % 20 = 0"), 5).collect()
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    expected = {(q, rank, i, score) for q in (0, 20, 40) for rank, (score, i) in enumerate(
        sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == expected and len(got) == 15
    assert top_search.top_matches(spark, rows.limit(0), rows).count() == 0
