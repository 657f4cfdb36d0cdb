"""Equal documents against a plain grouping of normalised texts, and chunks against the texts they make up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from trackfold.llm import exact_dedup
from trackfold.llm.exact_dedup import chunk_store, drop_exact_copies, exact_copies, rebuilt, recipes
from trackfold.llm.storage import without

SCHEMA = "doc_id bigint, text string, recipe string, keep_id int"
LOWER = {c: c + 32 for c in range(65, 91)}


def corpus():
    """Made-up texts: copies that differ in the case of A-Z or of other letters, long ones, and hardly different ones."""
    rng = random.Random(1)
    words = ["the", "Straße", "Été", "été", "house\n", "and", "中文", "then,"]
    long = " ".join(rng.choices(words, k=20_000))
    texts = [None, "", " ", "A", "a", "É", "é", long, long.upper().replace("STRASSE", "straße"), long + " ", long[:-1], "x" * 30_000, "X" * 30_000]
    texts += [" ".join(rng.choices(words, k=rng.randrange(300))) for _ in range(30)] + texts[3:9]
    return [(5 * i, t, "r", 1) for i, t in enumerate(texts)]


def test_groups_equal_plain_grouping(spark):
    groups = {}
    for doc_id, text, *_ in corpus():
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    expected = {
        (d, max(ids), len(ids), d == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for d in ids
    }
    assert {tuple(r) for r in exact_copies(spark.createDataFrame(corpus(), SCHEMA)).collect()} == expected


def test_chunks_make_up_the_texts(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    restored = {r.doc_id: r.text for r in rebuilt(recipes(docs), chunk_store(docs)).collect()}
    assert restored == {d: (t or "").translate(LOWER) for d, t, *_ in corpus()}


def test_chunks_with_one_identifier_are_noticed(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "identifier", lambda chunk: F.substring(F.unhex(F.sha2(chunk, 256)), 1, 1))
    with pytest.raises(ValueError, match="identifiers"):
        exact_copies(spark.createDataFrame(corpus(), SCHEMA))


def test_an_insertion_changes_few_chunks(spark):
    text = " ".join(random.Random(3).choices(["stone", "house", "then", "words", "green", "first"], k=20_000))
    pair = spark.createDataFrame([(1, text, "", 0), (2, "new start " + text, "", 0)], SCHEMA)
    one, two = (set(map(bytes, r.recipe)) for r in recipes(pair).orderBy("doc_id").collect())
    assert len(one) > 50 and len(two - one) <= 5


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a", "", 0), (3, "A", "", 0), (3, "A", "", 0), (None, "b", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(docs).collect()), key=str)
    assert got == [(3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 1, True)]
    assert without(docs, docs.where("doc_id = 3")).count() == 2
    assert exact_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_text_stays(spark):
    rows = [(3, "A"), (3, "A"), (None, "a"), (None, "b"), (None, "B"), (None, None), (4, "c"), (5, "C"), (4, "d"), (6, "e"), (6, "e")]
    docs = spark.createDataFrame([(d, t, "", 0) for d, t in rows], SCHEMA)
    left = drop_exact_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == [(3, "A"), (4, "d"), (5, "C"), (6, "e"), (None, "B"), (None, None)]
