"""Remove passages that an earlier document already has.

A passage counts from 50 words on.  Documents are indexed by their
non-overlapping blocks of 25 words: every window of 50 words holds one of them
whole.  Each rolling window of 25 words of each document probes that index;
blocks met more than once are the anchors.  Only the 50-word windows around an
anchor can repeat, and only those are compared across documents.  Each hit is
extended as far as its neighbours repeat as well, to a maximal repeat.

The index travels as a bitmap of fixed size.  Its false hits cost work, never
results: windows are compared by 64-bit hashes of all their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackfold.llm.bitmap import Bitmap
from trackfold.llm.storage import read
from trackfold.llm.words import Words, mix, text_slices, windows

WINDOW = 50


def _hashes(docs: DataFrame, find: Callable[[Words], np.ndarray]) -> DataFrame:
    """The hashes that ``find`` picks from the words of all texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(find(words).view(np.int64))], ["hash"])

    return docs.select("text").mapInArrow(scan, "hash bigint")


def repeated_windows(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Per document, where the windows begin (``firsts``: indices of words) that also start in a document with a smaller ``doc_id``."""
    block = (length + 1) // 2
    spark = docs.sparkSession.sparkContext

    def own_blocks(words: Words) -> np.ndarray:
        hashes, _, place = windows(words, block)
        return hashes[place % block == 0]

    index = spark.broadcast(Bitmap(_hashes(docs, own_blocks)))

    def probes(words: Words) -> np.ndarray:
        hashes = windows(words, block)[0]
        return hashes[index.value.has(hashes)]

    anchors = spark.broadcast(Bitmap(_hashes(docs, probes).groupBy("hash").count().where("count > 1")))

    def around_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows, words in text_slices(batch, "text"):
                hashes, text, place = windows(words, length)
                blocks, block_text, _ = windows(words, block)
                met = np.concatenate(([0], np.cumsum(anchors.value.has(blocks))))
                # the first block of each window, and how many anchors follow within the window
                begin = np.searchsorted(block_text, np.arange(len(rows)))[text] + place
                near = met[begin + length - block + 1] > met[begin]
                ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
                found.append((hashes[near], ids[text[near]], place[near].astype(np.int32)))
            if found:
                yield _settled(*(np.concatenate(c) for c in zip(*found)))

    places = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(around_anchors, "hash bigint, doc_id bigint, first int, settled array<int>")
    source = F.min(F.when(F.col("first").isNotNull(), F.col("doc_id"))).over(Window.partitionBy("hash"))
    repeated = places.withColumn("source", source).where("settled is not null or doc_id > source")
    firsts = F.concat(F.collect_list("first"), F.flatten(F.collect_list("settled")))
    return repeated.groupBy("doc_id").agg(firsts.alias("firsts"))


def _settled(hashes: np.ndarray, ids: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Settle what a batch of documents can by itself, so that a passage in very many documents becomes few rows.

    A window that a smaller ``doc_id`` of the batch has as well is a repeat.
    Such windows make one row per document (``settled``), and only the others
    go on to be compared with all documents.
    """
    order = np.lexsort((ids, hashes))
    hashes, ids, place = hashes[order], ids[order], place[order]
    begins = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1]))) if len(hashes) else np.zeros(0, int)
    done = ids > np.repeat(ids[begins], np.diff(np.append(begins, len(ids))))
    by_doc = np.argsort(ids[done], kind="stable")
    docs, starts = np.unique(ids[done][by_doc], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, done.sum()), pa.int32()), pa.array(place[done][by_doc], pa.int32()))
    rest, n = int((~done).sum()), len(docs)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate((hashes[~done], mix(docs.astype(np.uint64)))).view(np.int64)),
            pa.array(np.concatenate((ids[~done], docs)).astype(np.int64)),
            pa.concat_arrays([pa.array(place[~done], pa.int32()), pa.nulls(n, pa.int32())]),
            pa.concat_arrays([pa.nulls(rest, lists.type), lists]),
        ],
        ["hash", "doc_id", "first", "settled"],
    )


def without_repeats(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Documents less the passages that an earlier one has.

    Adds to the columns of ``docs`` the counts ``n_words`` and ``n_removed`` and
    ``kept_sha256``, of the kept words joined by one blank.  White space between
    kept words stays as it is in ``text``.  A null text stays null and has no
    words.  Rows without ``doc_id`` are kept whole; repeated rows lose the same.
    """
    spans = repeated_windows(docs, length).withColumnRenamed("firsts", "_firsts")
    fields = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed", "kept_sha256")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "n_words bigint", "n_removed bigint", "kept_sha256 string"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in text_slices(batch, "text"):
                kept, counts = [], []
                for i, (text, firsts) in enumerate(zip(rows.column("text"), rows.column("_firsts"))):
                    a, b = words.bounds[i], words.bounds[i + 1]
                    if not firsts.is_valid:
                        kept.append(text.as_py())
                        counts.append((b - a, 0, hashlib.sha256(b" ".join((kept[-1] or "").encode().split())).hexdigest()))
                        continue
                    edges = np.zeros(b - a + 1, np.int64)
                    first = np.unique(firsts.values.to_numpy())
                    first = first[first + length <= b - a]
                    edges[first] += 1
                    edges[first + length] -= 1
                    stays = np.cumsum(edges[:-1]) == 0
                    # each kept word goes with the white space after it
                    until = np.append(words.starts[a + 1 : b], words.ends[b - 1] if b > a else 0)
                    runs = np.flatnonzero(np.diff(np.concatenate(([0], stays, [0])))).reshape(-1, 2)
                    parts = [words.data[words.starts[a + s] : until[e - 1]].tobytes() for s, e in runs]
                    kept.append(b"".join(parts).strip().decode())
                    counts.append((b - a, int((~stays).sum()), hashlib.sha256(b" ".join(b"".join(parts).split())).hexdigest()))
                columns = [pa.array(kept, pa.string()) if f.name == "text" else rows.column(f.name) for f in fields]
                added = [pa.array(list(c), k) for c, k in zip(zip(*counts), (pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([*columns, *added], [*(f.name for f in fields), "n_words", "n_removed", "kept_sha256"])

    return docs.select([f.name for f in fields]).join(spans, "doc_id", "left").select(*[f.name for f in fields], "_firsts").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses to earlier ones."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def drop_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    return without_repeats(docs).where("n_removed = 0 or n_removed < n_words").select(docs.columns)
