"""Connected components of large graphs, and spanning forests of small dense ones."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.llm.storage import written


#: Edges for which a table of nodes gets a file of its own.
EDGES_PER_FILE = 500_000


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (``a``, ``b``) is connected with: ``node``, ``component``.

    In each round a node takes the smallest label among its neighbours, and
    then the label of the node that this label names.  That doubles how far
    labels have come, so the rounds grow as the logarithm of the longest path.
    All joins are with written tables, so Spark can split a node with very many
    neighbours or followers.
    """
    edges = edges.where("a != b").select("a", "b")
    edges = written(edges.union(edges.select("b", "a")).distinct(), "edges")
    files = max(1, math.ceil(edges.count() / EDGES_PER_FILE))
    labels, before = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node"), None
    while True:
        labels = written(labels.coalesce(files), "labels")
        total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:  # labels only ever fall, so none has changed
            return labels.withColumnRenamed("label", "component")
        before = total
        nearest = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        closer = labels.join(nearest, F.col("node") == F.col("a")).select("node", F.least("label", "near").alias("label"))
        named = labels.select(F.col("node").alias("by"), F.col("label").alias("further"))
        labels = closer.join(named, F.col("label") == F.col("by")).select("node", F.least("label", "further").alias("label"))


def spanning_forest(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges that connect just what the graph on 0..size-1 connects.

    ``linked(i, others)`` tells which of ``others`` are neighbours of i.  Nodes
    that are already connected are not compared with each other again.
    """
    free = np.arange(size)
    while len(free):
        reached, free = [int(free[0])], free[1:]
        while reached and len(free):
            node = reached.pop()
            hit = linked(node, free)
            found = free[hit]
            free = free[~hit]
            reached.extend(found.tolist())
            yield from ((node, int(f)) for f in found)


def joining_edges(blocks: np.ndarray, alone: bool, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges that a task adds for one block (``alone``) or for two that meet, given each node's block.

    A block that is alone gives a spanning forest.  Two blocks give only the
    edges between them that join parts which neither forest joins, so a large
    group of linked nodes adds about one edge for each pair of its blocks.
    """
    part = np.arange(len(blocks))
    sides = [np.flatnonzero(blocks == b) for b in np.unique(blocks)]
    if not alone and len(sides) < 2:
        return
    for side in sides:
        for a, b in spanning_forest(len(side), lambda i, rest: linked(side[i], side[rest])):
            part[side[b]] = part[side[a]]
            if alone:
                yield int(side[a]), int(side[b])
    for a in () if alone else sides[0]:
        apart = sides[1][part[sides[1]] != part[a]]
        for b in apart[linked(a, apart)] if len(apart) else ():
            if part[b] != part[a]:
                part[part == part[b]] = part[a]
                yield int(a), int(b)


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Split batches that are sorted by their first ``keys`` integer columns into one batch per key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        key = np.stack([batch.column(i).to_numpy() for i in range(keys)], 1)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if held and last != tuple(key[a]):
                yield pa.concat_batches(held)
                held = []
            last = tuple(key[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.concat_batches(held)
