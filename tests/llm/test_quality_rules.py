"""Quality counts and line removal against plain Python over whole texts."""

import random
import re
from collections import Counter, defaultdict

from trackfold.llm.quality_rules import cleaned, judged

SCHEMA = "doc_id bigint, text string, source string, host string, n_words int, lines string"
WORD = r"[^\x20\x09-\x0D]+"


def normal(line):
    return re.sub("[0-9]", "0", line.translate({c: c + 32 for c in range(65, 91)})).strip(" \t\v\f\r")


def corpus():
    """Made-up texts: a menu that most documents of one host share, copies, repeated lines and runs, odd characters."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Été", "中文", "a|b", "#1", "x*"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "\t", " \r\n"]) for _ in range(n))
    menu = "Home | About us {} | " + " ".join(["terms"] * 40)
    texts = [None, "", " \n \n", "x", "one two three one two three", "a b c " * 40, "line one\n" * 30, "\n".join([text(20)] * 4), text(30_000)]
    rows = [(t, "odd") for t in texts]
    rows += [(f"{text(rng.choice((5, 60)))}\n {menu.format(rng.randrange(99)).upper()}\t\n{text(30)}", "hot") for _ in range(60)]
    rows += [(text(80), "hot") for _ in range(40)] + [(menu.format(7) + "\n" + text(80), None) for _ in range(5)]
    rows += [("\n".join(text(30).split("\n")[:3]) + text(60), "copies")] * 40
    return [(11 * i, t, s, "h", 1, "l") for i, (t, s) in enumerate(rows)]


def expected(rows, most_documents, most_share):
    texts = defaultdict(set)
    for _, text, source, *_ in rows:
        texts[source].add(text or "")
    frequent = {}
    for source, own in texts.items():
        counts = Counter(line for t in own for line in {normal(x) for x in t.split("\n") if re.search(WORD, x)})
        frequent[source] = {line for line, n in counts.items() if n > most_documents and n > most_share * len(own)}
    verdicts, left = set(), {}
    for doc_id, text, source, *_ in rows:
        text = text or ""
        found = re.findall(WORD, text)
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        runs = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        again = {r for r, n in Counter(runs).items() if n > 1}
        repeated = {i + j for i, r in enumerate(runs) if r in again for j in range(3)}
        lost = sum(len(re.findall(WORD, x)) for x in lines if normal(x) in frequent[source])
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        depleted = 2 * lost > len(found)
        verdicts.add((doc_id, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed, not failed and not depleted))
        if not depleted:
            kept = "".join(x for x in text.splitlines(keepends=True) if True) if not lost else None
            parts = re.findall(r"[^\n]*\n|[^\n]+\Z", text)
            left[doc_id] = kept if kept is not None else "".join(x for x in parts if not re.search(WORD, x) or normal(x.removesuffix("\n")) not in frequent[source])
    return verdicts, left


def test_counts_and_verdicts(spark):
    rows = corpus()
    verdicts, _ = expected(rows, 10, 0.01)
    assert {tuple(r) for r in judged(spark.createDataFrame(rows, SCHEMA)).collect()} == verdicts
    assert len({v[-1] for v in verdicts if not v[-2]}) == 2


def test_frequent_lines_are_removed(spark):
    rows = corpus()
    _, left = expected(rows, 10, 0.01)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = cleaned(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text or "" for r in got.collect()} == left


def test_no_documents_and_rows_without_id(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert judged(empty).count() == cleaned(empty).count() == 0
    rows = [(None, "word " * 60, None, None, None, None), (5, "one\ntwo", "h", None, None, None), (5, "one\ntwo", "h", None, None, None)]
    assert [r.doc_id for r in judged(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()] == [None, 5, 5]
