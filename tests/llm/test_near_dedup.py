"""Near-duplicate groups against all pairs compared one by one."""

import random
import re
from collections import Counter

import pytest

from trackfold.llm.graph import components
from trackfold.llm.near_dedup import near_copies

SCHEMA = "doc_id bigint, text string, group string, token bigint"


def shingles(text, n):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_force(rows, n, percent):
    sets = {d: shingles(t, n) for d, t, *_ in rows}
    group = {d: d for d in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {(d, len(sets[d]), root(d), root(d) == d) for d in ids}


def corpus():
    """Made-up texts: families of edited copies, short and empty ones, and a line that most share."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "ß", "x y", "中文"]
    line = rng.choices(vocabulary, k=15)
    rows = [None, "", " \n\t", "One", "one", "two words", "TWO  words", "two words more", "a a a a a a", "A a a a"]
    for size in (2, 3, 5, 40):
        base = rng.choices(vocabulary, k=rng.choice((30, 120, 200)))
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(line + copy))
    rows += [" ".join(line + rng.choices(vocabulary, k=rng.choice((5, 20, 60)))) for _ in range(60)]
    rows += rows[12:20] + [" ".join(rng.choices(vocabulary, k=60_000))]
    rng.shuffle(rows)
    return [(7 * i, text, "g", i % 2) for i, text in enumerate(rows)]


@pytest.mark.parametrize("shingle, percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, shingle, percent):
    rows = corpus()
    got = near_copies(spark.createDataFrame(rows, SCHEMA), shingle, percent)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, shingle, percent)


def test_small_blocks_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("trackfold.llm.near_dedup.BLOCK", 7)
    rows = corpus()
    got = near_copies(spark.createDataFrame(rows, SCHEMA), 3, 85)
    assert {tuple(r) for r in got.collect()} == brute_force(rows, 3, 85)


def test_links_grow_with_the_group_not_its_square(spark, monkeypatch):
    """Made-up near copies of one text, in blocks of 20."""
    from trackfold.llm import near_dedup

    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(200)]
    counts = []
    for size in (200, 400):
        texts = [" ".join([*base[: (at := rng.randrange(200))], f"x{i}", *base[at + 1 :]]) for i in range(size)]
        docs = spark.createDataFrame([(i, t, "g", 0) for i, t in enumerate(texts)], SCHEMA)
        families = docs.selectExpr("doc_id", "0L as family")
        counts.append(near_dedup.links(docs, families, 3, 85).distinct().count())
    assert 199 <= counts[0] <= 200 + 10 * 11 and counts[1] <= 2.5 * counts[0]


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(4, "a b c d", "g", 1), (4, "a b c d", "g", 1), (None, "a b c d", "g", 1), (None, None, None, None), (9, "A B C D", "g", 1)]
    got = Counter(tuple(r) for r in near_copies(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == Counter([(4, 1, 4, True), (4, 1, 4, True), (None, 1, 4, False), (None, 0, None, True), (9, 1, 4, False)])


def test_no_documents(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a bigint, b bigint")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
