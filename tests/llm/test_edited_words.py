"""Counts of words and signs under edits against counting each whole text again."""

import random
import unicodedata

import pytest

from marketframe.llm.token_counts import count_edited_words, edited_word_counts

WHITE_SPACE = set("\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {chr(c) for c in range(0x2000, 0x200b)}
EDITS = "edit_id long, doc_id long, start int, removed int, inserted string"


def _count(text):
    tokens, in_word = 0, False
    for character in text:
        word = unicodedata.category(character)[0] in "LMN"
        tokens += (word and not in_word) or (not word and character not in WHITE_SPACE)
        in_word = word
    return tokens


def _expected(docs, edits):
    result = []
    for doc_id, text in docs:
        after = text
        for _, _, start, removed, inserted in sorted(e for e in edits if e[1] == doc_id and text is not None):
            start = min(max(start, 0), len(after))
            after = after[:start] + (inserted or "") + after[start + max(removed, 0):]
        result.append((doc_id, *(None if t is None else _count(t) for t in (text, after))))
    return sorted(result, key=repr)


def test_counts_equal_a_fresh_count(spark):
    # Made-up texts with marks, digits of other scripts, rare spaces and characters outside the first plane.
    dice = random.Random(11)
    letters = ["a", "e\u0301", "\u00e9", "\u0663", "x1", " ", "  ", "\u3000", "\x1c", "\u200b", ".", "\U0001f600", "-", "\n", "\U0001d4b3"]
    write = lambda n: "".join(dice.choice(letters) for _ in range(n))
    docs = [(i, write(dice.choice([0, 3, 50, 3000]))) for i in range(40)] + [(40, None), (41, "a b"), (41, "a b c")]
    edits = [(e, dice.choice([*range(0, 45), 7, 7, 7, 99]), dice.randint(-5, 3200), dice.randint(-2, 60), dice.choice([None, "", write(9)]))
             for e in dice.sample(range(10_000), 900)]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS start", "'x' AS edit_id").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        got = edited_word_counts(table, spark.createDataFrame(edits, EDITS).repartition(3)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(r) for r in got), key=repr) == _expected(docs, edits)


@pytest.mark.parametrize("rows", [[], [(1, "one two")]])
def test_no_edits(spark, rows):
    got = edited_word_counts(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], EDITS)).collect()
    assert [tuple(r) for r in got] == [(i, 2, 2) for i, _ in rows]


def test_stored_edits(spark, data_root):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_root}/documents.parquet").select("doc_id", "text").collect()]
    edits = [tuple(r) for r in spark.read.parquet(f"{data_root}/edits.parquet").selectExpr("edit_id", "doc_id", "start", "removed", "inserted").collect()]
    of_doc = {}
    for edit in edits:
        of_doc.setdefault(edit[1], []).append(edit)
    expected = [row for doc in docs for row in _expected([doc], of_doc.get(doc[0], []))]
    assert sorted(map(tuple, count_edited_words(spark, data_root).collect()), key=repr) == sorted(expected, key=repr)
