"""Removed passages against a direct count of all windows."""

import hashlib
import random

from trackfold.llm.substring_dedup import without_repeats

SCHEMA = "doc_id bigint, text string, source string, n_words int"


def brute_force(rows, length):
    texts = {d: (t or "").encode().split() for d, t, *_ in rows}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - length + 1):
            first.setdefault(tuple(texts[d][i : i + length]), d)
    result = set()
    for d, words in texts.items():
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i : i + length])] < d:
                gone.update(range(i, i + length))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        result.add((d, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return result


def corpus():
    """Made-up texts that share passages just above and below the limit, at all offsets."""
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ünï", "中文", "a.b"]
    new = lambda n: rng.choices(vocabulary, k=n)
    passages = [new(n) for n in (49, 50, 51, 75, 130)]
    rows = [None, "", "short text", " ".join(new(49)), "same " * 120, "same " * 70]
    for _ in range(60):
        words = new(rng.randrange(90))
        for passage in rng.sample(passages, rng.randrange(3)):
            words += passage + new(rng.randrange(40))
        rows.append(rng.choice((" ", "\n", "\t ")).join(words))
    rows += rows[10:16] + [" ".join(new(50_000) + passages[4])]
    return [(3 * i, t, "s", 0) for i, t in enumerate(rows)]


def test_removed_words_equal_brute_force(spark):
    rows = corpus()
    got = without_repeats(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 50)


def test_text_keeps_its_layout_around_a_removed_passage(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, passage, "s", 0), (2, f"one\n\ntwo {passage}\nthree  four", "s", 0), (None, passage, "s", 0), (2, f"one\n\ntwo {passage}\nthree  four", "s", 0)]
    got = {(r.doc_id, r.text, r.n_removed) for r in without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, passage, 0), (2, "one\n\ntwo three  four", 60), (None, passage, 0)}


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
