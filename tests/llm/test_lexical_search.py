"""Ranked documents against scores of all documents, computed one by one."""

import math
import random
import re
from collections import Counter

import pytest

from trackfold.llm.lexical_search import top_documents

SCHEMA = "doc_id bigint, text string, query_id int, terms string"


def terms(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(rows, queries, k):
    docs = [(d, Counter(terms(t))) for d, t, *_ in rows]
    n_docs, length = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = set()
    for query_id, text in queries:
        scores = []
        for doc_id, c in docs:
            m = 100 - 25 + 25 * c.total() * n_docs // max(length, 1)
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t]), doc_id))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out |= {(query_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)}
    return out


def corpus():
    """Made-up texts over few words, so that many scores tie, with copies, empty texts and a long one."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "中文", "x-y", "A1", "a_b", "THE", "the", "the,"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [None, "", "-- !", *(text(rng.choice((1, 2, 3, 8, 50))) for _ in range(300)), text(20_000)]
    texts += texts[5:40] * 2
    rng.shuffle(texts)
    return [(3 * i, t, 1, "x") for i, t in enumerate(texts)], [(i, t) for i, t in enumerate([None, "", "unknownword", "the the THE w1", "w1 w2", *(text(30) for _ in range(9))])]


@pytest.mark.parametrize("sizes", [{}, {"shard": (23, 1 << 21), "first_read": 2, "at_once": 5}, {"shard": (50, 90), "first_read": 1}])
def test_best_documents_equal_brute_force(spark, sizes):
    rows, queries = corpus()
    got = top_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(queries, "query_id bigint, text string"), 7, **sizes)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, queries, 7)


def test_empty_tables_and_rows_without_id(spark):
    none = spark.createDataFrame([], "query_id bigint, text string")
    docs = spark.createDataFrame([(None, "a b", 0, ""), (1, "a", 0, ""), (1, "a", 0, ""), (2, "b", 0, ""), (3, "c d e", 0, "")], SCHEMA)
    asked = spark.createDataFrame([(None, "a"), (7, "a"), (7, "a"), (7, "b")], "query_id bigint, text string")
    assert [(r.query_id, r["rank"], r.doc_id) for r in top_documents(docs, asked).collect()] == [(7, 1, 1), (7, 2, 1)]
    assert top_documents(docs, none).count() == top_documents(docs.limit(0), asked).count() == 0
