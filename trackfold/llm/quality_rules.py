"""Quality rules: per-text checks, and removal of lines that too many documents of a host share.

Menus, notices and other boilerplate stand in many documents of one host.  Lines
are normalised (trimmed, A-Z lower-cased, every digit as 0) and hashed, and the
different documents that hold each line are counted per host.  Lines above the
limits are removed, and a document that loses most of its words is rejected.
Copies of one text count as one document, so copying a text does not condemn it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.storage import read, written
from trackfold.llm.words import WHITE_SPACE, Rolling, Words, mix, text_slices, windows

#: A line is removed if it stands in more documents of a host than this number and this share of them.
MOST_DOCUMENTS, MOST_SHARE = 10, 0.01
#: A document that loses more than this share of its words is rejected.
MOST_LOST = 0.5

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NORMAL = np.arange(256)
_NORMAL[ord("A") : ord("Z") + 1] += 32
_NORMAL[ord("0") : ord("9") + 1] = ord("0")
_NORMAL_VALUES = mix((_NORMAL + 1).astype(np.uint64)) | np.uint64(1)

PROFILE = (
    "doc_id bigint, host string, text_id binary, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, lines array<bigint>, line_words array<int>"
)


def _of_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


class Lines:
    """The lines with a word of some texts: their text, bounds in bytes, number of words and normalised hash."""

    def __init__(self, words: Words, offsets: np.ndarray):
        breaks = np.flatnonzero(words.data == ord("\n"))
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
        after = np.searchsorted(breaks, words.starts)
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (after[1:] != after[:-1])
        first = np.flatnonzero(new)
        self.text, after = owner[first], after[first]
        self.words = np.diff(np.append(first, len(owner)))
        self.starts = np.maximum(offsets[self.text], np.concatenate(([0], breaks + 1))[after])
        self.ends = np.minimum(offsets[self.text + 1], np.append(breaks, len(words.data))[after])
        last_word = first + self.words - 1
        self.hashes = Rolling(_NORMAL_VALUES[words.data])(words.starts[first], words.ends[last_word])


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text begins and ends among the bytes of all."""
    return np.concatenate(([0], np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)))).astype(np.int64)


def repeated_words(words: Words, length: int = 3) -> np.ndarray:
    """Per text, the words that stand in a run of ``length`` words found twice or more in it."""
    hashes, text, place = windows(words, length)
    _, which, counts = np.unique(_of_text(text, hashes), return_inverse=True, return_counts=True)
    first = (words.bounds[:-1][text] + place)[counts[which] > 1]
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    for i in range(length):
        covered[first + i + 1] = 1
    return np.diff(np.cumsum(covered)[words.bounds])


def profiles(docs: DataFrame) -> DataFrame:
    """Per document: counts for the rules, and its distinct lines with the words they take up."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in text_slices(batch, "text"):
                offsets = text_offsets(rows.column("text"))
                of_texts = lambda marked: np.diff(np.concatenate(([0], np.cumsum(marked)))[offsets])
                lines = Lines(words, offsets)
                different = np.unique(_of_text(lines.text, words.of_bytes(lines.starts, lines.ends)), return_index=True)[1]
                _, one, which = np.unique(_of_text(lines.text, lines.hashes), return_index=True, return_inverse=True)
                order = np.argsort(lines.text[one], kind="stable")
                size = np.bincount(which, lines.words, len(one)).astype(np.int32)[order]
                bounds = pa.array(np.searchsorted(lines.text[one][order], np.arange(len(rows) + 1)), pa.int32())
                counts = (
                    np.diff(words.bounds),
                    of_texts(~WHITE_SPACE[words.data] & (words.data & 0xC0 != 0x80)),
                    of_texts(SYMBOLS[words.data]),
                    np.bincount(lines.text, minlength=len(rows)) - np.bincount(lines.text[different], minlength=len(rows)),
                    repeated_words(words),
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(c) for c in ("doc_id", "host", "text_id")), *(pa.array(c, pa.int64()) for c in counts),
                        pa.ListArray.from_arrays(bounds, pa.array(lines.hashes[one][order].view(np.int64))),
                        pa.ListArray.from_arrays(bounds, pa.array(size)),
                    ],
                    [f.split()[0] for f in PROFILE.split(", ")],
                )

    return docs.select("doc_id", *_host_and_text(), "text").mapInArrow(profile, PROFILE)


def _host_and_text():
    return F.coalesce("source", F.lit("")).alias("host"), F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("text_id")


def boilerplate(table: DataFrame, most_documents: int = MOST_DOCUMENTS, most_share: float = MOST_SHARE) -> DataFrame:
    """Per host and text of ``profiles`` that has any: the ``frequent`` lines to remove, and the words ``lost`` with them."""
    texts = written(table.groupBy("host", "text_id").agg(F.first("n_words").alias("n_words"), F.first("lines").alias("lines"), F.first("line_words").alias("line_words")), "texts")
    lines = texts.select("host", "text_id", "n_words", F.explode(F.arrays_zip("lines", "line_words")).alias("line"))
    lines = lines.select("host", "text_id", "n_words", F.col("line.lines").alias("line"), F.col("line.line_words").alias("words"))
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > most_documents)
    limits = texts.groupBy("host").agg((F.count("*") * most_share).alias("most"))
    # written, so that joins know its size, and split hosts and lines that very many documents have
    frequent = written(counts.join(limits, "host").where("documents > most").select("host", "line"), "frequent-lines")
    return lines.join(frequent, ["host", "line"]).groupBy("host", "text_id").agg(
        F.collect_list("line").alias("frequent"), F.sum("words").alias("lost"), F.first("n_words").alias("n_words")
    )


def judged(docs: DataFrame, most_documents: int = MOST_DOCUMENTS, most_share: float = MOST_SHARE, most_lost: float = MOST_LOST) -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    runs of three.  ``kept``: not so, and not depleted of its words by the
    removal of frequent lines.  A null text has no words.  Documents without
    ``source`` are a host of their own.  Repeated rows share their verdict.
    """
    table = written(profiles(docs), "profiles")
    depleted = boilerplate(table, most_documents, most_share).where(F.col("lost") > most_lost * F.col("n_words"))
    depleted = written(depleted.select("host", "text_id", F.lit(True).alias("depleted")), "depleted")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return table.join(depleted, ["host", "text_id"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("depleted").isNull()).alias("kept"),
    )


def cleaned(docs: DataFrame, most_documents: int = MOST_DOCUMENTS, most_share: float = MOST_SHARE, most_lost: float = MOST_LOST) -> DataFrame:
    """``docs`` without frequent lines, and without the documents that these made up for the most part."""
    found = boilerplate(profiles(docs), most_documents, most_share)
    depleted = F.col("lost") > most_lost * F.col("n_words")
    own = found.select(F.col("host").alias("_host"), F.col("text_id").alias("_text_id"), F.col("frequent").alias("_frequent"), depleted.alias("_depleted"))
    host, text_id = _host_and_text()
    keyed = docs.withColumns({"_host": host, "_text_id": text_id})
    both = keyed.join(written(own, "boilerplate"), ["_host", "_text_id"], "left")
    fields = docs.schema.fields

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in text_slices(batch, "text"):
                offsets, texts = text_offsets(rows.column("text")), rows.column("text").to_pylist()
                lines, data = Lines(words, offsets), words.data.tobytes()
                bounds = np.searchsorted(lines.text, np.arange(len(rows) + 1))
                for i, frequent in enumerate(rows.column("_frequent").to_pylist()):
                    if frequent:
                        own = slice(bounds[i], bounds[i + 1])
                        parts, at = [], int(offsets[i])
                        for k in np.flatnonzero(np.isin(lines.hashes[own].view(np.int64), frequent)) + bounds[i]:
                            parts.append(data[at : lines.starts[k]])
                            at = min(int(lines.ends[k]) + 1, int(offsets[i + 1]))  # with its line end
                        texts[i] = b"".join([*parts, data[at : offsets[i + 1]]]).decode()
                columns = [pa.array(texts, pa.string()) if f.name == "text" else rows.column(f.name) for f in fields]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    kept = both.where("_depleted is null or not _depleted").select(*docs.columns, "_frequent")
    return kept.mapInArrow(cut, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document of the corpus."""
    return judged(read(spark, base_dir, "documents"))
