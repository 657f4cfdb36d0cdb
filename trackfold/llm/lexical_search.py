"""Ranked lexical search: exact top documents by sequential reads of impact-sorted lists (NRA, no random access).

1. One pass over the texts finds the query terms in every document and writes
   them as postings; document and term counts over the whole corpus follow.
2. Each task takes its postings in shards.  In a shard every term's list is
   sorted by impact, and all lists of a query are read from the top together.
   What a document has shown so far is its lower bound; adding the next impact
   of every list it has not shown up in gives its upper bound.  Documents whose
   upper bound falls short of the k-th best lower bound are out.  Reading goes
   on until no unread document can enter and the bounds of all others have met,
   so members, ties and scores are exact.
3. The best of all tasks are ranked once more.

Texts never move between machines; only each task's best rows do.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackfold.llm.storage import read, written
from trackfold.llm.words import Words, text_slices

#: Everything but ASCII letters, digits and bytes of non-ASCII characters.
NON_TERMS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: Queries that are ranked in one pass over the postings; more take further passes.
QUERIES_AT_ONCE = 2000
#: Most documents and postings of a shard (a single document may have more postings).
SHARD = 1 << 14, 1 << 21
#: Entries read from the top of each list at first; every round reads four times as many.
FIRST_READ = 256

POSTINGS = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
RANKED = "query_id bigint, doc_id bigint, score bigint"


def terms_of(text: str | None) -> np.ndarray:
    """Hashes of a text's terms in order, with repeats."""
    batch = pa.RecordBatch.from_arrays([pa.array([text], pa.string())], ["text"])
    return np.concatenate([words.hashes for _, words in text_slices(batch, "text", NON_TERMS, lower=True)])


@dataclass
class Queries:
    """A block of queries over a common, sorted vocabulary: per query its term numbers and how often it has each."""

    ids: list[int]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, texts: dict[int, str | None]) -> Queries:
        counted = [Counter(terms_of(t).tolist()) for t in texts.values()]
        vocabulary = np.array(sorted(set().union(*counted)), np.uint64)
        terms = [np.searchsorted(vocabulary, np.array(list(c), np.uint64)) for c in counted]
        return cls(list(texts), vocabulary, terms, [np.array(list(c.values()), np.int64) for c in counted])


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: how many terms it has, and which of the vocabulary it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known, n = shared.value, len(words.bounds) - 1
        place = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
        hit = known[place] == words.hashes if len(known) else np.zeros(len(place), bool)
        owner = np.repeat(np.arange(n), np.diff(words.bounds))
        pairs, counts = np.unique(owner[hit] * max(len(known), 1) + place[hit], return_counts=True)
        text, term = np.divmod(pairs, max(len(known), 1))
        return np.searchsorted(text, np.arange(n + 1)), term, counts

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in text_slices(batch, "text", NON_TERMS, lower=True):
                bounds, term, counts = count(words)
                lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.int32())) for x in (term, counts)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(words.bounds), pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(post, POSTINGS)


@dataclass
class Scoring:
    """Corpus counts and the weight of every term of the vocabulary."""

    documents: int
    length: int
    weights: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, terms: int) -> Scoring:
        """Counts over all postings; what comes to the driver is a row for each query term."""
        documents, length = table.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        frequency = np.zeros(terms, np.int64)
        for term, df in table.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            frequency[term] = df
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()]
        return cls(documents, length, np.array(weights, np.int64))

    def impacts(self, n: np.ndarray, term: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a term that stands ``counts`` times in a document of ``n`` terms adds to its score."""
        longer = 100 - 25 + 25 * n * self.documents // max(self.length, 1)
        return self.weights[term] * (1_000_000_000 * counts // (1000 * counts + 12 * longer))


class Shard:
    """Impact-sorted lists of some documents."""

    def __init__(self, batches: list[pa.RecordBatch], scoring: Scoring):
        table = pa.Table.from_batches(batches)
        self.ids = table.column("doc_id").to_numpy()
        lists = table.column("terms").combine_chunks()
        owner = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
        term = lists.flatten().to_numpy().astype(np.int64)
        counts = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        impact = scoring.impacts(table.column("n").to_numpy()[owner], term, counts)
        order = np.lexsort((-impact, term))
        self.documents, self.impacts = owner[order], impact[order]
        self.bounds = np.searchsorted(term[order], np.arange(len(scoring.weights) + 1))

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, floor: int, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents with at least the score ``floor``, which is above 0; ``step`` entries are read first."""
        at, ends = self.bounds[terms].copy(), self.bounds[terms + 1]
        low = np.zeros(len(self.ids), np.int64)
        unseen = np.ones((len(self.ids), len(terms)), bool)
        met = np.zeros(len(self.ids), bool)
        while True:
            for i in np.flatnonzero(at < ends):
                part = slice(at[i], min(at[i] + step, ends[i]))
                found = self.documents[part]
                low[found] += self.impacts[part] * repeats[i]
                unseen[found, i], met[found] = False, True
                at[i] = part.stop
            step *= 4
            left = at < ends
            nexts = np.where(left, self.impacts[np.minimum(at, len(self.impacts) - 1)] * repeats, 0) if len(self.impacts) else np.zeros(len(terms), np.int64)
            some = np.flatnonzero(met)
            least = max(floor, int(np.partition(low[some], -k)[-k])) if len(some) >= k else floor
            some = some[low[some] + nexts.sum() >= least]
            high = low[some] + unseen[some] @ nexts
            some, high = some[high >= least], high[high >= least]
            if not left.any() or nexts.sum() < least and (high == low[some]).all():
                some = some[low[some] >= least]
                order = np.lexsort((self.ids[some], -low[some]))[:k]
                return self.ids[some[order]], low[some[order]]


def shards(batches: Iterator[pa.RecordBatch], scoring: Scoring, most: tuple[int, int]) -> Iterator[Shard]:
    """Put postings together to shards of at most so many documents and postings."""
    held, documents, entries = [], 0, 0
    for batch in batches:
        ends = np.cumsum(np.diff(batch.column("terms").offsets.to_numpy()))
        begin = 0
        while begin < len(batch):
            before = ends[begin - 1] if begin else 0
            end = min(begin + most[0] - documents, int(np.searchsorted(ends, before + most[1] - entries, "right")))
            if end <= begin and not held:
                end = begin + 1
            if end > begin:
                held.append(batch.slice(begin, end - begin))
                documents, entries = documents + end - begin, entries + int(ends[end - 1] - before)
            if end < len(batch):
                yield Shard(held, scoring)
                held, documents, entries = [], 0, 0
            begin = max(begin, end)
    if held:
        yield Shard(held, scoring)


def ranked(table: DataFrame, queries: Queries, scoring: Scoring, k: int, shard: tuple[int, int] = SHARD, first_read: int = FIRST_READ) -> DataFrame:
    """The ``k`` best documents of every query within each task."""
    shared = table.sparkSession.sparkContext.broadcast((queries, scoring))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, scoring = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries.ids)
        for part in shards(batches, scoring, shard):
            for i, (terms, repeats) in enumerate(zip(queries.terms, queries.repeats)):
                ids, scores = best[i]
                floor = max(1, int(scores[-1])) if len(scores) == k else 1
                more = part.best(terms, repeats, k, floor, first_read)
                ids, scores = np.concatenate((ids, more[0])), np.concatenate((scores, more[1]))
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
        columns = [np.repeat(np.array(queries.ids, np.int64), [len(b[0]) for b in best]), *(np.concatenate([b[j] for b in best] or [none]) for j in (0, 1))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "doc_id", "score"])

    return table.select(POSTINGS.replace(",", "").split()[::2]).mapInArrow(search, RANKED)


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 20, at_once: int = QUERIES_AT_ONCE, **sizes) -> DataFrame:
    """The ``k`` highest-scoring documents of every query (all above 0, if fewer), ties to the smaller ``doc_id``.

    ``queries`` has ``query_id`` and ``text``.  A row without ``query_id`` asks
    nothing; of several texts under one id the least counts.  Rows without
    ``doc_id`` take no part; repeated rows are documents of their own.  Null
    and empty texts have no terms.  ``sizes`` are those of ``ranked``.
    """
    docs = docs.where("doc_id is not null")
    asked = queries.where("query_id is not null").groupBy("query_id").agg(F.min("text").alias("text"))
    found, block = None, {}

    def answers(block: dict[int, str | None]) -> DataFrame:
        known = Queries.of(block)
        table = written(postings(docs, known.vocabulary), "postings")
        return ranked(table, known, Scoring.of(table, len(known.vocabulary)), k, **sizes)

    for query_id, text in asked.toLocalIterator():
        block[query_id] = text
        if len(block) == at_once:
            more, block = answers(block), {}
            found = found.union(more) if found else more
    if block or found is None:
        more = answers(block)
        found = found.union(more) if found else more
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents of the corpus that match each benchmark item best."""
    items = read(spark, base_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return top_documents(read(spark, base_dir, "documents"), items).withColumnRenamed("query_id", "item_id")
