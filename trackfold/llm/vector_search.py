"""Exact top-k search by inner product with a pivot table.

Vectors are lifted onto a sphere by one more coordinate, where the largest
inner product is the smallest distance.  The distances of all vectors to many
pivots are computed once.  By the triangle inequality, the largest difference
between a query's and a candidate's distances to a pivot bounds how near they
can be, and so how high they can score.  Candidates are scored in the order of
that bound until it falls below the k-th best score: nothing after can win.

Queries and candidates are dealt out to blocks, and every block of queries
meets every block of candidates in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackfold.llm.storage import read, written

PIVOTS = 32
#: Most queries and candidates that meet in a task, on average.
QUERIES, CANDIDATES = 4096, 16384
#: Queries and candidates whose scores are one matrix product.
TILE = 256

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Whole-number vectors ``floor(scale * x)`` under ``vec_id``; vectors that are null, empty or hold null or non-finite components drop out.

    Repeated rows count once; so do rows without ``vec_id``, which drop out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where("vec_id is not null").where((F.size("embedding") > 0) & F.forall("embedding", finite))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return usable.select("vec_id", whole.alias("vector")).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array, kind=np.int64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _distances(vectors: np.ndarray, lifts: np.ndarray, pivots: np.ndarray, radius2: float) -> np.ndarray:
    """Distances between lifted vectors and lifted pivots, all pivots on the sphere of that squared radius."""
    high = np.sqrt(np.maximum(0, radius2 - (pivots**2).sum(1)))
    squares = (vectors**2).sum(1) + lifts**2
    return np.sqrt(np.maximum(0, squares[:, None] + radius2 - 2 * (vectors @ pivots.T + lifts[:, None] * high)))


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray, radius2: float) -> DataFrame:
    """Add the pivot table: each vector's distance to every pivot (``far``)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = _matrix(batch.column("vector"), float)
                far = _distances(values, np.sqrt(np.maximum(0, radius2 - (values**2).sum(1))), pivots, radius2)
                column = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * len(pivots), pa.int32()), pa.array(far.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], ["vec_id", "vector", "far"])

    return vectors.mapInArrow(measure, "vec_id bigint, vector array<bigint>, far array<double>")


def best_of_block(ids: np.ndarray, vectors: np.ndarray, far: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, radius2: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of the block for each query, ties to the smaller id: query, candidate and score.

    Candidates near the same pivot lie together in tiles.  The least and
    greatest distance of a tile to each pivot bound the scores of all its
    members, and queries are scored against whole tiles by matrix product.
    """
    exact = np.abs(vectors).max() * float(np.abs(queries).max()) * vectors.shape[1] < 2**53
    kind, lowest = (float, -np.inf) if exact else (np.int64, np.iinfo(np.int64).min)
    order = np.lexsort((far.min(1), far.argmin(1)))
    ids, vectors, far = ids[order], vectors[order].astype(kind), far[order]
    starts = np.arange(0, len(ids), TILE)
    nearest, farthest = np.minimum.reduceat(far, starts), np.maximum.reduceat(far, starts)
    by_id = np.argsort(ids)
    own = by_id[np.minimum(np.searchsorted(ids, query_ids, sorter=by_id), len(ids) - 1)]
    own[ids[own] != query_ids] = -1
    out = []
    for begin in range(0, len(query_ids), TILE):
        part = slice(begin, begin + TILE)
        asked, squares = queries[part].astype(kind), (queries[part].astype(float) ** 2).sum(1)
        near = _distances(queries[part].astype(float), np.zeros(len(asked)), pivots, radius2)
        gap = np.zeros((len(asked), len(starts)))
        for p in range(len(pivots)):
            for distance in (nearest[:, p] - near[:, p : p + 1], near[:, p : p + 1] - farthest[:, p]):
                np.maximum(gap, distance, out=gap)
        gap = np.maximum(0, gap - 1e-6 * np.sqrt(radius2 + squares)[:, None])  # for rounding
        highest = (squares[:, None] + radius2 - gap**2) / 2
        best = np.full((len(asked), k), lowest, kind)
        found = []
        for tile in np.argsort(-highest.max(0)):
            open_queries = np.flatnonzero(highest[:, tile] >= best.min(1) - 0.5)
            if not len(open_queries):
                continue
            at = starts[tile]
            scores = asked[open_queries] @ vectors[at : at + TILE].T
            itself = own[part][open_queries] - at
            some = np.flatnonzero((itself >= 0) & (itself < scores.shape[1]))
            scores[some, itself[some]] = lowest
            best[open_queries] = np.partition(np.concatenate((best[open_queries], scores), 1), -k, 1)[:, -k:]
            row, column = np.nonzero((scores >= best[open_queries].min(1)[:, None]) & (scores > lowest))
            found.append((open_queries[row], at + column, scores[row, column]))
        query, candidate, score = (np.concatenate(x) for x in zip(*found))
        ahead = score >= best.min(1)[query]
        query, candidate, score = query[ahead], candidate[ahead], score[ahead]
        ranked = np.lexsort((ids[candidate], -score, query))
        query, candidate, score = query[ranked], candidate[ranked], score[ranked]
        first = np.searchsorted(query, query)
        top = np.arange(len(query)) - first < k
        out.append((query_ids[part][query[top]], ids[candidate[top]], score[top].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*out))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every query with the other vectors of its length (all, if fewer).

    ``vectors`` are whole numbers as of ``quantised``; products must fit a
    long.  Ties go to the smaller ``vec_id``.
    """
    vectors = written(vectors, "vectors")
    parts = []
    sums = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    for size, total, asked, radius2 in vectors.groupBy(F.size("vector")).agg(F.count("*"), F.count_if(is_query), F.max(sums)).collect():
        if asked:
            parts.append(_top_of_length(vectors.where(F.size("vector") == size), is_query, k, total, asked, max(radius2, 1.0)))
    if not parts:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.col("vec_id").alias("score")).limit(0)
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _top_of_length(vectors: DataFrame, is_query: Column, k: int, total: int, asked: int, radius2: float) -> DataFrame:
    pivots = _matrix(vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("vector").toArrow().column("vector"), float)
    query_blocks, blocks = math.ceil(asked / QUERIES), math.ceil(total / CANDIDATES)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = vectors.where(is_query).select(dealt(query_blocks).alias("q"), all_of(blocks).alias("c"), "vec_id", "vector")
    table = with_pivot_distances(vectors, pivots, radius2).select(all_of(query_blocks).alias("q"), dealt(blocks).alias("c"), "vec_id", "vector", "far")

    def search(queries: pa.Table, table: pa.Table) -> pa.Table:
        if not len(queries) or not len(table):
            return FOUND.empty_table()
        columns = best_of_block(
            table.column("vec_id").to_numpy(), _matrix(table.column("vector")), _matrix(table.column("far"), float),
            queries.column("vec_id").to_numpy(), _matrix(queries.column("vector")), pivots, radius2, k,
        )
        return pa.table([pa.array(c, pa.int64()) for c in columns], schema=FOUND)

    return queries.groupBy("q", "c").cogroup(table.groupBy("q", "c")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k(quantised(read(spark, base_dir, "embeddings")), F.col("vec_id") % 20 == 0)
