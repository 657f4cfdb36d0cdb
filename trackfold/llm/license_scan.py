"""Find licence notices in texts by ordered signature rules.

Every known licence gives rules for the forms in which it is cited: an SPDX
tag, a grant ("licensed under ..."), its name with and without a version.  More
rules know the permission texts themselves, which often do not name a licence.
A rule runs only on texts with its keyword.  Each place where it matches is an
interval of words; an interval that lies within another one is suppressed.  Of
equal intervals that of the first rule stays: rules are ordered from the most
telling form to the plainest and from the longest name to the shortest.

All work is done by column functions on lower-case words with one blank between
them.  Few texts mention a licence at all, and only those are taken apart.
"""

from __future__ import annotations

import json
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.storage import ascii_lower, read

#: Phrases that are always reported, with their labels.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, keyword, names (a pattern over words) and versions of each licence.
#: Every name of a row holds its keyword; names without a word in common have rows of their own.
LICENSES = (
    ("agpl", "affero", "(?:gnu )?affero general public license", "1.0 3.0 3"),
    ("agpl", "agpl", "gnu agpl|agpl", "1.0 3.0 3"),
    ("apache", "apache", "apache(?: software)? license", "1.0 1.1 2.0 2"),
    ("artistic", "artistic", "artistic license", "1.0 2.0"),
    ("beerware", "beer", "beer ?ware license", ""),
    ("boost", "boost", "boost software license", "1.0"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd license|bsd 2 clause(?: license)?", ""),
    ("bsd-3-clause", "bsd", "(?:new|revised|modified|3 clause|three clause) bsd license|bsd 3 clause(?: license)?", ""),
    ("bsd-4-clause", "bsd", "(?:original|old|4 clause|four clause) bsd license|bsd 4 clause(?: license)?", ""),
    ("bsd", "bsd", "bsd license", ""),
    ("cc-by-nc-nd", "cc", "cc by nc nd", "2.0 3.0 4.0"),
    ("cc-by-nc-nd", "creative commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s", "2.0 3.0 4.0"),
    ("cc-by-nc-sa", "cc", "cc by nc sa", "2.0 3.0 4.0"),
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike", "2.0 3.0 4.0"),
    ("cc-by-nc", "cc", "cc by nc", "2.0 3.0 4.0"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial", "2.0 3.0 4.0"),
    ("cc-by-nd", "cc", "cc by nd", "2.0 3.0 4.0"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s", "2.0 3.0 4.0"),
    ("cc-by-sa", "cc", "cc by sa", "2.0 3.0 4.0"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike", "2.0 3.0 4.0"),
    ("cc-by", "cc", "cc by", "2.0 3.0 4.0"),
    ("cc-by", "creative commons", "creative commons attribution", "2.0 3.0 4.0"),
    ("cc0", "cc0", "cc0", "1.0"),
    ("cc0", "creative commons", "creative commons zero", "1.0"),
    ("cddl", "common development", "common development and distribution license", "1.0 1.1"),
    ("cddl", "cddl", "cddl", "1.0 1.1"),
    ("cecill", "cecill", "cecill(?: license)?", "1.0 2.0 2.1"),
    ("cpl", "common public", "common public license", "1.0"),
    ("ecl", "educational", "educational community license", "1.0 2.0"),
    ("epl", "eclipse", "eclipse public license", "1.0 2.0"),
    ("eupl", "european union", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("gfdl", "free documentation", "(?:gnu )?free documentation license", "1.1 1.2 1.3"),
    ("gpl", "general public", "(?:gnu )?general public license", "1.0 2.0 3.0 1 2 3"),
    ("gpl", "gpl", "gnu gpl|gpl", "1.0 2.0 3.0 1 2 3"),
    ("isc", "isc", "isc license", ""),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license", "2.1 3.0 3"),
    ("lgpl", "library general", "(?:gnu )?library general public license", "2.0 2"),
    ("lgpl", "lgpl", "gnu lgpl|lgpl", "2.0 2.1 3.0 2 3"),
    ("lppl", "latex", "latex project public license", "1.0 1.3"),
    ("mit", "mit", "(?:the )?mit license", ""),
    ("mpl", "mozilla", "mozilla public license", "1.0 1.1 2.0"),
    ("ms-pl", "microsoft", "microsoft public license", ""),
    ("ms-rl", "microsoft", "microsoft reciprocal license", ""),
    ("odbl", "open database", "open database license", "1.0"),
    ("odbl", "odbl", "odbl", "1.0"),
    ("ofl", "open font", "(?:sil )?open font license", "1.0 1.1"),
    ("osl", "open software", "open software license", "1.0 2.0 2.1 3.0"),
    ("php", "php", "php license", "3.0 3.01"),
    ("postgresql", "postgresql", "postgresql license", ""),
    ("psf", "python", "python software foundation license", "2.0 2"),
    ("qpl", "q public", "q public license", "1.0"),
    ("ruby", "ruby", "ruby license", ""),
    ("unlicense", "unlicense", "(?:the )?unlicense", ""),
    ("upl", "universal", "universal permissive license", "1.0"),
    ("wtfpl", "do what the", "do what the fuck you want to public license", "1 2"),
    ("wtfpl", "wtfpl", "wtfpl", "1 2"),
    ("zlib", "zlib", "zlib(?: libpng)? license", ""),
    ("zpl", "zope", "zope public license", "1.1 2.0 2.1"),
    ("proprietary", "rights reserved", "all rights reserved", ""),
)

#: Forms of citing a licence, the most telling first, and how sure each makes us.
FORMS = (
    ("spdx license identifier {tag}", 1.0),
    ("(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of (?:the )?)?(?:{name}){version}", 0.95),
    ("(?:{name}){version}", 0.8),
)

_BSD = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
_NO_ENDORSEMENT = "endorse or promote products derived from this software"
_TO_ANYONE = "permission is hereby granted free of charge to any person obtaining a copy of"
_OF_FSF = "as published by the free software foundation either version"
_MODIFY = "is free software you can redistribute it and or modify it under the terms of the gnu"

#: Label, keyword and pattern of what licences themselves say, a text's longer forms before those inside.
TEXTS = (
    ("mit", "hereby granted", f"{_TO_ANYONE} this software and associated documentation files (?:the software )?to deal in the software without restriction"),
    ("ncsa", "hereby granted", f"{_TO_ANYONE} this software and associated documentation files (?:the software )?to deal with the software without restriction"),
    ("ofl-1.1", "font software", f"{_TO_ANYONE} the font software to use study copy merge embed modify redistribute and sell"),
    ("boost-1.0", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("0bsd", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "written agreement", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd-4-clause", "advertising materials", f"{_BSD} .{{0,1500}}?all advertising materials mentioning features or use of this software .{{0,800}}?{_NO_ENDORSEMENT}"),
    ("bsd-3-clause", "endorse or promote", f"{_BSD} .{{0,1500}}?{_NO_ENDORSEMENT}"),
    ("bsd-2-clause", "binary forms", _BSD),
    ("zlib", "redistribute it freely", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("apache-2.0", "hereby grants", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("agpl-3", "affero", f"{_MODIFY} affero general public license {_OF_FSF} 3"),
    ("lgpl-2.1", "lesser", f"{_MODIFY} lesser general public license {_OF_FSF} 2 1"),
    ("lgpl-3", "lesser", f"{_MODIFY} lesser general public license {_OF_FSF} 3"),
    ("gpl-2", "general public", f"{_MODIFY} general public license {_OF_FSF} 2"),
    ("gpl-3", "general public", f"{_MODIFY} general public license {_OF_FSF} 3"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-1.0", "eclipse", "this program and the accompanying materials are made available under the terms of the eclipse public license v(?:ersion)? ?1 0"),
    ("epl-2.0", "eclipse", "this program and the accompanying materials are made available under the terms of the eclipse public license v(?:ersion)? ?2 0"),
)
TEXT_WEIGHT = 1.0

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: A text without a match holds no phrase of BASE, no name of LICENSES and none of TEXTS, and is not looked at further.
MENTION = rf"(?i)licen[cs]e|bsd|cc(?:0|[{_SEPARATORS}]+by)|gpl|creative[{_SEPARATORS}]+commons|rights[{_SEPARATORS}]+reserved|odbl|cecill|cddl|wtfpl|hereby|unencumbered|binary[{_SEPARATORS}]+forms|redistribute[{_SEPARATORS}]+it"


def rules() -> list[tuple[str, str, str, float]]:
    """Label, keyword, pattern and weight of every rule in the order in which they run."""
    found = []
    for (form, weight), (label, keyword, name, versions) in product(FORMS, LICENSES):
        for version in [*versions.split(), ""]:
            spoken = version.replace(".", " ")
            words = form.format(tag=f"{label} {spoken}".replace("-", " ").strip(), name=name, version=f" (?:version |v ?)?{spoken}" if version else "")
            found.append((f"{label}-{version}" if version else label, "spdx" if form.startswith("spdx") else keyword, _pattern(words), weight, len(name), len(version)))
    found.sort(key=lambda r: (-r[3], -(r[5] > 0), -r[4], -r[5]))
    texts = [(label, keyword, _pattern(words), TEXT_WEIGHT) for label, keyword, words in TEXTS]
    return texts + list(dict.fromkeys(r[:4] for r in found))  # rows of one licence share its tags


def _pattern(words: str) -> str:
    return f" ({words})(?= )"


def plain_words(text: Column) -> Column:
    """Lower-case words (A-Z only), each after one blank, and a blank at the end."""
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(ascii_lower(text), F.lit(" ")), rf"[{_SEPARATORS}]+", " ")))


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _intervals(words: Column, rule: Column) -> Column:
    """Every place where a rule matches, by the positions of its first and last word."""
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit(" <$1>")), " ")  # the text begins with a blank
    where = lambda test: F.array_compact(F.transform(marked, lambda word, i: F.when(test(word), i - 1)))
    span = lambda first, last: F.struct(first.alias("first"), (-last).alias("until"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["weight"].alias("weight"))
    return F.zip_with(where(lambda w: w.startswith("<")), where(lambda w: w.endswith(">")), span)


def _detections(words: Column) -> Column:
    """Each label with its weight and the first place (``first``, ``last``: positions of words) that lies within no other rule's."""
    fields = ("rank", "label", "keyword", "pattern", "weight")
    kind = "array<struct<rank:int,label:string,keyword:string,pattern:string,weight:double>>"
    table = F.from_json(F.lit(json.dumps([dict(zip(fields, (i, *r))) for i, r in enumerate(rules())])), kind)  # a constant for Spark
    met = F.filter(table, lambda r: F.contains(words, r["keyword"]) & F.regexp_like(words, r["pattern"]))
    # by first word, the longest first: an interval lies within an earlier one if that reaches as far
    ordered = F.array_sort(F.flatten(F.transform(met, lambda r: _intervals(words, r))))
    none = F.array().cast("array<struct<label:string,weight:double,first:int,last:int>>")

    def apply(state: Column, place: Column) -> Column:
        own = F.struct(place["label"], place["weight"], place["first"], (-place["until"]).alias("last"))
        known = F.exists(state["found"], lambda f: (f["label"] == place["label"]) & (f["weight"] >= place["weight"]))
        found = F.when(known, state["found"]).otherwise(F.array_append(state["found"], own))
        return F.when(-place["until"] <= state["reach"], state).otherwise(F.struct((-place["until"]).alias("reach"), found.alias("found")))

    return F.aggregate(ordered, F.struct(F.lit(-1).alias("reach"), none.alias("found")), apply, lambda s: s["found"])


def scanned(docs: DataFrame) -> DataFrame:
    """Licence notices of every document.

    ``n_base`` counts the places of the phrases in ``BASE``, ``first_word`` and
    ``last_word`` are where the first and last begin (null without any).
    ``labels`` adds those of the rules; ``score`` is the weight of the surest.
    ``notices`` holds what the rules found, with the first place of each label.
    A null text is empty.  Each row is scanned by itself.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    phrase = F.lit(f" (?:{'|'.join(BASE)})(?= )")
    table = docs.select("doc_id", F.regexp_count(text, F.lit(rf"[^{_SEPARATORS}]+")).cast("bigint").alias("n_words"), F.when(text.rlike(MENTION), plain_words(text)).alias("_words"))
    words = F.col("_words")
    table = table.withColumns({"_between": F.split(words, phrase, -1), "_found": F.when(words.isNotNull(), _detections(words))})
    count = F.coalesce(F.size("_between") - 1, F.lit(0)).cast("bigint")
    # the last place is found from the end: the words of its phrase and all after it
    phrases = F.regexp_extract_all(words, phrase, F.lit(0))
    after = _blanks(F.element_at("_between", -1)) - 1 + _blanks(F.element_at(phrases, -1))
    base = F.array_compact(F.array(*[F.when(F.contains(words, F.lit(f" {p} ")), F.lit(label)) for p, label in BASE.items()]))
    own = F.transform("_found", lambda f: f["label"])
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))
    return table.select(
        "doc_id", "n_words", count.alias("n_base"),
        F.when(count > 0, _blanks(F.element_at("_between", 1))).cast("bigint").alias("first_word"),
        F.when(count > 0, F.col("n_words") - after).cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, own)).alias("labels"),
        F.coalesce(F.array_max(F.transform("_found", lambda f: f["weight"])), F.lit(0.0)).alias("score"),
        F.coalesce("_found", F.array()).alias("notices"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of the whole corpus."""
    return scanned(read(spark, base_dir, "documents")).drop("notices")
