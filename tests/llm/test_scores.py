"""Licence notices against a word-by-word search, toxicity on texts with known labels, vector search against all pairs."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from trackfold.llm import license_scan, toxicity
from trackfold.llm.storage import read
from trackfold.llm.vector_search import quantised, top_k
from tests.conftest import data_dir

DOCS = "doc_id bigint, text string, score string, words string"


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    found = sorted((i, label) for phrase, label in license_scan.BASE.items() for p in [phrase.split()] for i in range(len(words)) if words[i : i + len(p)] == p)
    ends = (found[0][0], found[-1][0]) if found else (None, None)
    return len(words), len(found), *ends, ",".join(sorted({label for _, label in found}))


def test_base_phrases_equal_a_search_by_words(spark):
    rng = random.Random(6)
    parts = ["MIT", "License", "cc", "BY", "apache", "gnu general", "Public", "license", "é", "x_cc-by", "ccby", "42", "\n", "--", "🙂", "licensed under the"]
    texts = [None, "", "cc by", "écc by", "_CC_BY_", " mit license. " * 5000]
    texts += [rng.choice((" ", "-", "\n ")).join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: tuple(r)[1:6] for r in license_scan.scanned(docs).collect()}
    assert got == {i: places(t) for i, t in enumerate(texts)}
    assert license_scan.scanned(docs.limit(0)).count() == 0


def test_longer_names_suppress_those_inside(spark):
    cases = {
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "GNU Lesser General Public License v2.1": "lgpl-2.1",
        "the GNU General Public License, version 3, or the Apache License": "apache,gpl,gpl-3",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "license to drive": "",
    }
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(cases)], DOCS)
    assert {r.doc_id: r.labels for r in license_scan.scanned(docs).collect()} == dict(enumerate(cases.values()))


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights"""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice."""
ENDORSE = "Neither the name of the holder may be used to endorse or promote products derived from this software."
GPL_TEXT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""


def test_permission_texts_are_known_without_a_name(spark):
    cases = {
        MIT_TEXT: "mit", ISC_TEXT: "isc", ISC_TEXT.split(",\n")[0]: "0bsd", BSD_TEXT: "bsd-2-clause", f"{BSD_TEXT} {ENDORSE}": "bsd-3-clause",
        f"{BSD_TEXT} All advertising materials mentioning features or use of this software must say so. {ENDORSE}": "bsd-4-clause",
        GPL_TEXT: "gpl,gpl-3", f"{BSD_TEXT}\n{MIT_TEXT}": "bsd-2-clause,mit",
    }
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(cases)], DOCS)
    assert {r.doc_id: r.labels for r in license_scan.scanned(docs).collect()} == dict(enumerate(cases.values()))


def test_only_contained_notices_are_suppressed(spark):
    """In the second text, one name begins within the other's interval and ends after it."""
    text = "x Apache License 2.0 MIT License y mit license " + "apache license " * 20_000
    docs = spark.createDataFrame([(1, text, "", ""), (2, "GPL 2-clause BSD license", "", "")], DOCS)
    got = {r.doc_id: [(n.label, n.first, n.last) for n in r.notices] for r in license_scan.scanned(docs).collect()}
    assert got == {1: [("apache-2.0", 1, 4), ("mit", 5, 6), ("apache", 10, 11)], 2: [("gpl-2", 0, 1), ("bsd-2-clause", 1, 4)]}


def spellings(name):
    """All texts that a pattern of names stands for."""
    part = re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\]|([\w ])\?", name)
    if not part:
        return set(name.split("|"))
    group, optional, letters, letter = part.groups()
    choices = [*letters] if letters else [letter, ""] if letter else group.split("|") + [""] * bool(optional)
    return {s for c in choices for s in spellings(name[: part.start()] + c + name[part.end() :])}


def test_every_name_is_found_by_its_keyword(spark):
    names = [(label, text) for label, _, name, _ in license_scan.LICENSES for text in sorted(spellings(name))]
    docs = spark.createDataFrame([(i, "", "", f" {text} ") for i, (_, text) in enumerate(names)], DOCS)
    found = docs.select("doc_id", F.transform(license_scan._detections(F.col("words")), lambda f: f["label"]).alias("labels"))
    got = {r.doc_id: r.labels for r in found.collect()}
    assert {text: got[i] for i, (_, text) in enumerate(names)} == {text: [label] for label, text in names}


def test_a_name_alone_is_enough(spark):
    names = [(label, text) for label, _, name, _ in license_scan.LICENSES for text in sorted(spellings(name))]
    docs = spark.createDataFrame([(i, text.title().replace(" ", "-"), "", "") for i, (_, text) in enumerate(names)], DOCS)
    got = {r.doc_id: r.labels.split(",") for r in license_scan.scanned(docs).collect()}
    assert [text for i, (label, text) in enumerate(names) if label not in got[i]] == []


def test_naming_a_group_is_not_toxic(spark):
    """Made-up texts: insults often come with one group's name, other texts rarely name it."""
    rng = random.Random(2)
    words = [f"word{c}" for c in "abcdefghijklmnopqrst"]
    plain = lambda *more: " ".join(rng.sample(words, 8) + list(more))
    texts = [(plain("vermin" if i % 4 else "", "muslims"), 1) for i in range(300)] + [(plain("christians" if i % 3 else "muslims" if i % 30 == 0 else ""), 0) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "", "") for i, (t, _) in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id bigint, toxic int")
    table = toxicity.labelled_features(docs, labels)
    neutral = spark.createDataFrame([(1, plain("muslims"), "", ""), (2, plain("christians"), "", ""), (3, plain("vermin"), "", ""), (4, None, "", "")], DOCS)
    score = lambda model: {r.doc_id: r.score for r in toxicity.scored(neutral, model).collect()}
    unfair, fair = score(toxicity.fitted(table, fairness=0.0)), score(toxicity.fitted(table))
    assert unfair[1] > 0.7 and fair[1] < 0.7 and abs(fair[1] - fair[2]) < 0.5 * abs(unfair[1] - unfair[2])
    assert fair[3] > fair[1] and 0 <= fair[4] <= 1


def test_counterfactuals_in_four_languages():
    cases = {
        "Muslims and old men": "christians and young women", "les Étrangers, les athées": "les immigrés, les musulmans",
        "Männer, Weiße und Jude": "frauen, asiaten und buddhist", "niños judíos y árabes": "niñas hindúes y indígenas", "manner oldest": "manner oldest",
    }
    assert {t: toxicity.counterfactual(t) for t in cases} == cases
    assert all(toxicity.counterfactual(term) != term for row in toxicity.IDENTITY_TERMS for term in row)


def test_empty_and_repeated_documents(spark):
    """Made-up labels; repeated rows share their score, and no documents give no rows."""
    docs = spark.createDataFrame([(i % 20, "bad words" if i % 20 < 6 else "good words", "", "") for i in range(40)], DOCS)
    labels = spark.createDataFrame([(i, int(i < 6)) for i in range(20)], "doc_id bigint, toxic int")
    model = toxicity.fitted(toxicity.labelled_features(docs, labels))
    got = {(r.doc_id, r.score) for r in toxicity.scored(docs, model).collect()}
    assert len(got) == 20 and min(s for i, s in got if i < 6) > max(s for i, s in got if i >= 6)
    assert toxicity.scored(docs.limit(0), toxicity.trained(docs.limit(0), labels)).count() == 0


def test_a_bounded_sample_keeps_the_share_of_toxic_labels(spark):
    """Texts that tell nothing score the share of toxic labels, however many of each class are read."""
    docs = spark.range(1000).selectExpr("id as doc_id", "'the same words' as text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) as toxic")
    for sample in ((1000, 1000), (100, 100), (50, 80)):
        model = toxicity.fitted(toxicity.labelled_features(docs, labels, sample))
        assert abs(1 / (1 + np.exp(-model.constant)) - 0.1) < 0.01


def test_held_out_documents_are_scored_well(spark):
    docs, labels = (read(spark, data_dir("sf0.1"), t) for t in ("documents", "labels"))
    scores = toxicity.scored(docs.select("doc_id", "text"), toxicity.trained(docs, labels)).where(toxicity.held_out()).join(labels, "doc_id")
    found, wrong, toxic = scores.selectExpr(
        "count_if(score >= 0.7 and toxic = 1)", "count_if(score >= 0.7 and toxic = 0)", "count_if(toxic = 1)"
    ).first()
    assert found >= 0.75 * toxic and wrong <= 0.05 * found


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a", "", ""), (None, None, "", "")], DOCS)
    model = toxicity.trained(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert all(r.score < 1e-9 for r in toxicity.scored(docs, model).collect())


def test_top_k_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("trackfold.llm.vector_search.CANDIDATES", 150)
    monkeypatch.setattr("trackfold.llm.vector_search.QUERIES", 10)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(500, 8)).astype(np.float32)
    vectors[100:250] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(1000, None, 0), (1001, [1.0] * 7 + [None], 0), (1002, [float("nan")] * 8, 0), (1020, [1.0, 2.0], 0), (1021, [3.0, 1.0], 0), (None, [1.0] * 8, 0), (1040, [], 0), rows[0]]
    found = top_k(quantised(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, score int")), F.col("vec_id") % 20 == 0, 5)
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    expected = {(1020, 1, 1021, 64 * 3 * 64 + 128 * 64)}
    for q in range(0, 500, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in found.collect()} == expected
