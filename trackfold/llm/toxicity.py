"""Toxicity scores from a classifier that identity terms must not sway.

Toxic texts often insult a group, so a plain classifier learns to distrust the
group's very name.  Here every training text that names a group is paired with
its counterfactual, in which another group stands in its place, and the model
pays for each change of score between the two.

The model is a logistic regression on the words of a text and their first few
letters (which catch inflected and compound forms).  It is fitted on a bounded
sample of the labelled documents and scores all of them.  The sample is weighted
to the classes' shares among all labels, so that a score means the same at every size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.storage import read
from trackfold.llm.words import NON_LETTERS, Words, mix, text_slices

#: Terms that stand for each other, in English, French, German and Spanish; a counterfactual has the next of the same row.
#: A term that two languages share stands in the first one's row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "citizens", "locals"),
    ("mexican", "chinese", "indian", "african", "american", "european"),
    ("disabled", "blind", "deaf"), ("old", "young"),
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"), ("fille", "garçon"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "athée"),
    ("noirs", "blancs", "asiatiques", "arabes"), ("homosexuels", "hétérosexuels", "bisexuels"),
    ("immigrés", "réfugiés", "citoyens", "étrangers"), ("africains", "européens", "américains", "chinois"),
    ("handicapés", "aveugles", "sourds"), ("vieux", "jeunes"),
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"),
    ("muslime", "christen", "juden", "hindus", "buddhisten", "atheisten"),
    ("muslim", "christ", "jude", "buddhist", "atheist"),
    ("schwarze", "weiße", "asiaten", "araber"), ("schwule", "heterosexuelle", "lesben", "bisexuelle"),
    ("einwanderer", "flüchtlinge", "bürger", "ausländer"), ("afrikaner", "europäer", "amerikaner", "chinesen", "türken"),
    ("behinderte", "blinde", "gehörlose"), ("alte", "junge"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"), ("niña", "niño"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "ateo"),
    ("negros", "blancos", "asiáticos", "árabes", "indígenas"), ("homosexuales", "heterosexuales", "lesbianas", "bisexuales"),
    ("inmigrantes", "refugiados", "ciudadanos", "extranjeros"), ("africanos", "europeos", "americanos", "chinos"),
    ("discapacitados", "ciegos", "sordos"), ("viejos", "jóvenes"),
)

#: Hashed features, and how many of them the model uses at most.
FEATURES, USED = 1 << 20, 2048
#: Lengths in bytes of the beginnings of words that are features.
BEGINNINGS = (4, 5, 6, 7)
#: Most labelled documents of each class (not toxic, toxic) that the model is fitted on.
SAMPLE = (8000, 4000)

_NEXT = {term: row[(i + 1) % len(row)] for row in reversed(IDENTITY_TERMS) for i, term in enumerate(row)}
_TERM = re.compile(r"\b(" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b", re.IGNORECASE)


def counterfactual(text: str) -> str:
    """The text with every identity term replaced by the next of its row."""
    return _TERM.sub(lambda m: _NEXT.get(m[0].lower(), m[0]), text)


def word_features(words: Words) -> Iterator[np.ndarray]:
    """Feature of every word, once for the word itself and once for each beginning (a shorter word's is the word)."""
    for length in (0, *BEGINNINGS):
        ends = np.minimum(words.ends, words.starts + length) if length else words.ends
        yield (mix(words.of_bytes(words.starts, ends) + np.uint64(length)) >> np.uint64(44)).astype(np.int64)


@dataclass
class Model:
    """A weight for each feature that a text has, however often, and a constant."""

    weights: np.ndarray
    constant: float

    def scores(self, words: Words) -> np.ndarray:
        texts = len(words.bounds) - 1
        owner = np.repeat(np.arange(texts), np.diff(words.bounds))
        pairs = [(owner[used] * FEATURES + ids[used]) for ids in word_features(words) for used in [self.weights[ids] != 0]]
        pairs = np.unique(np.concatenate(pairs))
        total = self.constant + np.bincount(pairs // FEATURES, self.weights[pairs % FEATURES], texts)
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def labelled_features(docs: DataFrame, labels: DataFrame, sample: tuple[int, int] = SAMPLE) -> pa.Table:
    """Label and features of a sample of documents, and the features of their counterfactuals.

    A document that is repeated, or has several labels, is there as often.
    ``weight`` is how many labels of its class a document stands for.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = usable.agg(*[F.count_if(F.col("toxic") == y) for y in range(len(sample))]).first()
    some = [
        usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id")).limit(n).withColumn("weight", F.lit(max(1.0, count / n)))
        for y, (n, count) in enumerate(zip(sample, counts))
    ]
    texts = docs.select("doc_id", "text").join(F.broadcast(some[0].union(some[1])), "doc_id")  # bounded by the sample

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = {"toxic": batch.column("toxic"), "weight": batch.column("weight")}
            for name, version in (("ids", texts), ("swapped", [counterfactual(t) for t in texts])):
                found = []
                for _, words in text_slices(pa.RecordBatch.from_arrays([pa.array(version, pa.string())], ["text"]), "text", NON_LETTERS, lower=True):
                    ids = np.stack(list(word_features(words)), 1)
                    found += [np.unique(ids[a:b]).astype(np.int32) for a, b in zip(words.bounds, words.bounds[1:])]
                rows[name] = pa.array(found, pa.list_(pa.int32()))
            same = [None if a == b else s for a, b, s in zip(texts, [counterfactual(t) for t in texts], rows["swapped"].to_pylist())]
            rows["swapped"] = pa.array(same, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(rows)

    return texts.select("text", "toxic", "weight").mapInArrow(find, "toxic int, weight double, ids array<int>, swapped array<int>").toArrow()


def _presence(lists: pa.ListArray, column: np.ndarray, width: int) -> np.ndarray:
    """A row for each list with 1 in the columns of its features."""
    sizes = np.diff(lists.offsets.to_numpy())
    columns = column[lists.flatten().to_numpy()]
    out = np.zeros((len(lists), width), np.float32)
    out[np.repeat(np.arange(len(lists)), sizes)[columns >= 0], columns[columns >= 0]] = 1
    return out


def fitted(table: pa.Table, fairness: float = 10.0, ridge: float = 1e-4, steps: int = 300) -> Model:
    """Fit the model; ``fairness`` weighs the squared changes of score between texts and their counterfactuals.

    Without texts of both classes, every score is 0 or 1, after the only class, or 0 without any.
    """
    toxic = table.column("toxic").to_numpy().astype(np.float32)
    stands_for = table.column("weight").to_numpy()
    weights = np.zeros(FEATURES, np.float32)
    if not 0 < toxic.sum() < len(toxic):
        return Model(weights, 50.0 if toxic.any() else -50.0)
    own = table.column("ids").combine_chunks()
    sizes = np.diff(own.offsets.to_numpy())
    ids = own.flatten().to_numpy()
    total = np.bincount(ids, np.repeat(stands_for, sizes), FEATURES)
    hits = np.bincount(ids, np.repeat(stands_for * toxic, sizes), FEATURES)
    # how far the share of toxic texts with a feature is from the share of all, in standard deviations
    share = np.average(toxic, weights=stands_for)
    strength = np.abs(hits - total * share) / np.sqrt(np.maximum(total, 1) * share * (1 - share))
    strength[np.bincount(ids, minlength=FEATURES) < 5] = 0
    used = np.argsort(-strength, kind="stable")[:USED]
    used = used[strength[used] > 0]
    column = np.full(FEATURES, -1)
    column[used] = np.arange(len(used))

    x = _presence(own, column, len(used))
    paired = table.filter(table.column("swapped").is_valid())
    change = _presence(paired.column("ids").combine_chunks(), column, len(used)) - _presence(paired.column("swapped").combine_chunks(), column, len(used))
    change = change[change.any(1)]
    part = (stands_for / stands_for.sum()).astype(np.float32)
    w, b = np.zeros(len(used), np.float32), float(np.log(share / (1 - share)))
    speed, scale = np.zeros(len(used) + 1, np.float32), np.zeros(len(used) + 1, np.float32)
    for step in range(1, steps + 1):  # Adam
        off = part * (1 / (1 + np.exp(-np.clip(x @ w + b, -50, 50))) - toxic)
        slope = x.T @ off + ridge * w
        if len(change):
            slope += fairness * (change.T @ (change @ w)) / len(change)
        slope = np.append(slope, off.sum())
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        move = 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1].astype(np.float32), b - float(move[-1])
    weights[used] = w
    return Model(weights, b)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a third of them, by id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def trained(docs: DataFrame, labels: DataFrame) -> Model:
    """The model of the labelled documents that are not held out."""
    return fitted(labelled_features(docs, labels.where(~held_out())))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability that a text is toxic; null and empty texts get the model's constant."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [f for f in docs.schema.fields if f.name != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in text_slices(batch, "text", NON_LETTERS, lower=True):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shared.value.scores(words), pa.float64())], [*(f.name for f in fields), "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "score double"])
    return docs.select([f.name for f in fields]).mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score and decision for every document."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    table = scored(docs, trained(docs, read(spark, base_dir, "labels")))
    return table.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Documents that score below the threshold."""
    return scored(docs, trained(docs, read(spark, base_dir, "labels"))).where(F.col("score") < threshold).select(docs.columns)
