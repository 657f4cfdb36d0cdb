"""Near-duplicate documents: MinHash signatures joined through inverted lists, then confirmed on full shingle sets.

1. Documents with equal shingle sets become one.  Each set gets a signature of
   32 coordinates, two of which agree as often as the sets are similar.
2. Documents are posted under their coordinate-value pairs.  A pair of
   documents counts when at least 16 coordinates agree.  Such a pair must meet
   under one of the 17 rarest values of both (prefix), so the 15 longest lists
   of each document are skipped: lines that many documents share cost nothing.
3. Lists give a spanning forest of the agreeing pairs, not the pairs.  Its
   components, the families, hold every possible link.
4. Families are compared on their full sets, again keeping a spanning forest of
   the links.  Its components are the groups of near-duplicates.

Long lists and large families are cut into blocks.  Each block gives its own
spanning forest, and every two blocks meet in a task of their own, which adds
only links between parts that the forests leave apart.  Documents with a similarity of 0.85 miss each other with
a probability below one in a million, more similar ones with far less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackfold.llm.bitmap import Bitmap
from trackfold.llm.graph import components, joining_edges, sorted_groups
from trackfold.llm.storage import read, without, written
from trackfold.llm.words import Words, mix, rolling, text_slices, windows

COORDINATES, MATCHES = 32, 16
PREFIX = COORDINATES - MATCHES + 1
#: Documents, and bytes of text, that a block of a list or family has about.
BLOCK, BLOCK_BYTES = 500, 4 << 20

_SALTS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).astype(np.uint32)


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of some texts, and where each text's begin; a text of fewer words is one shingle."""
    hashes, text, _ = windows(words, length)
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    at = np.searchsorted(text, short)
    hashes = np.insert(hashes, at, rolling(words.hashes, words.bounds[short], words.bounds[short + 1]))
    text = np.insert(text, at, short)
    return hashes, np.searchsorted(text, np.arange(len(sizes) + 1))


def distinct(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))] if len(ordered) else ordered


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's permutation over each text's shingles; texts without any get zeros."""
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, COORDINATES), np.uint32)
    if len(full):
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for k in range(COORDINATES):
            out[full, k] = np.minimum.reduceat((short ^ _SALTS[k]) * (_SALTS[COORDINATES + k] | np.uint32(1)), bounds[full])
    return out


def sketches(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, and its signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in text_slices(batch, "text", lower=True):
                hashes, bounds = shingle_hashes(words, shingle)
                sets = [distinct(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
                values = pa.array(signatures(hashes, bounds).view(np.int32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * COORDINATES, pa.int32()), values),
                    ],
                    ["doc_id", "n_shingles", "set_id", "signature"],
                )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id bigint, n_shingles bigint, set_id binary, signature array<int>")


def in_block_pairs(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal out the members of each group so that any two of them meet in some (group, low, high), sorted by these."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int")
    each = members.withColumn("_blocks", F.greatest(F.lit(1), F.ceil(blocks))).withColumn("_own", own)
    each = each.withColumn("_other", F.explode(F.sequence(F.lit(0), (F.col("_blocks") - 1).cast("int"))))
    keyed = each.select(
        F.col(group).alias("group"), F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"), F.col("_own").alias("block"),
        *[c for c in members.columns if c != group],
    )
    return keyed.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "doc_id")


def _edges(group: pa.RecordBatch, linked: Callable[[int, np.ndarray], np.ndarray]) -> pa.RecordBatch:
    """What the documents of one (group, low, high) add to the graph."""
    ids, alone = group.column("doc_id").to_pylist(), group.column("low")[0] == group.column("high")[0]
    pairs = [(ids[i], ids[j]) for i, j in joining_edges(group.column("block").to_numpy(), alone, linked)]
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def candidates(sets: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect all documents of which enough coordinates agree."""
    value = F.col("value").cast("bigint") + F.col("coordinate").cast("bigint") * F.lit(1 << 32)
    posted = sets.select("doc_id", F.posexplode("signature").alias("coordinate", "value")).select("doc_id", value.alias("token"))
    lists = written(posted.groupBy("token").agg(F.count("*").alias("members")).where("members > 1"), "lists")
    own = Window.partitionBy("doc_id")
    ranked = posted.join(lists, "token").select(
        "*", F.row_number().over(own.orderBy("members", "token")).alias("rank"), F.count("*").over(own).alias("shared")
    )
    # values that no other document has are the rarest and take up the first places
    prefix = ranked.where(F.col("rank") + COORDINATES - F.col("shared") <= PREFIX).select("doc_id", "token", "members")
    members = prefix.join(sets.select("doc_id", "signature"), "doc_id")

    def agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            if len(group) > 1:
                values = group.column("signature").flatten().to_numpy().reshape(-1, COORDINATES)
                yield _edges(group, lambda i, rest: (values[rest] == values[i]).sum(1) >= MATCHES)

    dealt = in_block_pairs(members, "token", F.col("members") / BLOCK).drop("members")
    return dealt.mapInArrow(agreeing, "a bigint, b bigint")


def with_ids_of(some: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` may be in ``some``, so that a join moves few other texts."""
    ids = docs.sparkSession.sparkContext.broadcast(Bitmap(some.select(F.xxhash64("doc_id").alias("hash"))))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = ids.value.has(batch.column("hash").to_numpy().view(np.uint64))
            yield batch.select(["doc_id", "text"]).filter(pa.array(hit))

    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("hash")).mapInArrow(keep, "doc_id bigint, text string")


def links(docs: DataFrame, families: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all documents of a family with shingle sets at least ``percent`` % alike."""
    texts = written(with_ids_of(families, docs.select("doc_id", "text")).join(families, "doc_id").dropDuplicates(["doc_id"]), "family-texts")
    sizes = texts.groupBy("family").agg(F.greatest(F.count("*") / BLOCK, F.sum(F.octet_length("text")) / BLOCK_BYTES).alias("blocks"))
    members = texts.join(written(sizes, "family-sizes"), "family")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            sets = []
            for _, words in text_slices(group, "text", lower=True):
                hashes, bounds = shingle_hashes(words, shingle)
                sets += [distinct(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
            sizes = np.array([len(s) for s in sets])
            place = np.unique(np.concatenate(sets), return_inverse=True)[1]
            ends = np.cumsum(sizes)
            marked = np.zeros(len(place), bool)

            def linked(i: int, rest: np.ndarray) -> np.ndarray:
                near = 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
                some = rest[near]
                if len(some):
                    own = place[ends[i] - sizes[i] : ends[i]]
                    marked[own] = True
                    both = np.array([np.count_nonzero(marked[place[ends[j] - sizes[j] : ends[j]]]) for j in some])
                    marked[own] = False
                    near[near] = 100 * both >= percent * (sizes[some] + sizes[i] - both)
                return near

            yield _edges(group, linked)

    return in_block_pairs(members, "family", F.col("blocks")).drop("blocks").mapInArrow(alike, "a bigint, b bigint")


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every document: the documents reachable by links of ``percent`` % similarity.

    A document without words has an empty set and is linked with nothing.
    Repeated rows share their group; rows without ``doc_id`` are in the group of
    documents with equal sets, but link nothing.  Other columns are ignored.
    """
    table = written(sketches(docs, shingle), "sketches")
    some = table.where("n_shingles > 0")
    sets = written(some.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")), "sets")
    known = sets.where("doc_id is not null")
    families = components(candidates(known)).withColumnsRenamed({"node": "doc_id", "component": "family"})
    groups = components(links(docs, families, shingle, percent))
    firsts = sets.select("set_id", F.col("doc_id").alias("node")).join(groups, "node", "left")
    firsts = written(firsts.select("set_id", F.coalesce("component", "node").alias("component_id")), "set-groups")
    grouped = some.join(firsts, "set_id").select("doc_id", "n_shingles", "component_id")
    alone = table.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_copies(read(spark, base_dir, "documents"), shingle=3, percent=85)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without(docs, near_copies(docs).where(~F.col("kept")))
