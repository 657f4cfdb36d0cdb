"""Pack tokenised documents into sequences of a fixed length by the sum-of-squares rule.

A document goes into the open sequence for which the squared counts of open
sequences per residual gap sum to the least.  That keeps gaps of every size at
hand, so that nearly every sequence ends full.  Documents are dealt out to
groups of bounded size that are packed side by side; a group leaves a few
sequences partly filled at most, which is little against its thousands.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfold.llm.storage import read, written

SEQUENCE = 2048
#: Token that ends every document.
END = 0
#: Pieces packed together in one task.
GROUP = 100_000
#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The one special token that texts may hold.
SPECIAL = "<|endoftext|>"
#: Words whose ids a worker remembers.
REMEMBERED = 600_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordIds(dict):
    """Token ids, as little-endian 32-bit integers, of a word with the blank before it; each word is encoded once.

    White space has none, as its ids depend on what follows.
    """

    def __init__(self, encode):
        self._encode = encode

    def __missing__(self, word: str) -> bytes | None:
        ids = self._encode(" " + word) if word and not word.isspace() else None
        if len(word) <= 100:
            self[word] = ids
        return ids


class Encoder:
    """Token ids of whole texts, put together from those of their blank-separated words.

    The vocabulary never joins what stands before a blank with what follows,
    and a blank belongs to the word after it.  Only where blanks meet other
    white space is that not so; such texts are encoded as a whole.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self._words = WordIds(self._plain)

    def _plain(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if SPECIAL in text:
            return np.array(self._encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        if len(self._words) > REMEMBERED:
            self._words.clear()
        first, *rest = text.split(" ")
        try:
            return self._plain(first) + b"".join(map(self._words.__getitem__, rest))
        except TypeError:  # a part without ids
            return self._plain(text)


@lru_cache(maxsize=1)
def _encoder(folder: str) -> Encoder:
    return Encoder(folder)


def piece_bounds(length: int, limit: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all of them full, but for the first."""
    first = length % limit or min(length, limit)
    return [(0, first), *((s, limit) for s in range(first, length, limit))]


def pieces(docs: DataFrame, tokenizer_dir: str | None = None, limit: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``limit``; a null or empty text is its end token alone.

    ``with_ids`` adds the token ids themselves.  ``tokenizer_dir`` is looked up
    in the environment variable TOKENIZER_DIR of the executors by default.
    """
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                ids = memoryview(encode(text) + end)
                for k, (start, length) in enumerate(piece_bounds(len(ids) // 4, limit)):
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, k, start, length, zlib.crc32(part)) + ((np.frombuffer(part, "<i4"),) if with_ids else ()))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = zip(*rows) if rows else [[] for _ in range(5 + with_ids)]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names[: 5 + with_ids])

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def sum_of_squares(lengths: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, placed from longest to shortest."""
    open_at: list[list[int]] = [[] for _ in range(limit + 1)]  # by gap
    count = np.zeros(limit + 1)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        change = count[: limit - size + 1] - count[size:]  # half the change of the sum, less one, for gaps from size on
        change[0] -= 0.5
        change[count[size:] == 0] = np.inf
        best = int(np.argmin(change))
        fresh = count[limit - size] - 0.5
        if change[best] <= fresh:
            gap = size + best
            sequence[i] = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, sequence[i], used = limit, used, used + 1
        offset[i] = limit - gap
        if gap > size:
            open_at[gap - size].append(sequence[i])
            count[gap - size] += 1
    return sequence, offset


def packed(parts: DataFrame, limit: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, none longer than ``limit``."""
    parts = written(parts, "pieces")
    groups = max(1, math.ceil(parts.count() / GROUP))
    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = sum_of_squares(table.column("length").to_numpy(), limit)
        group = table.column("_group")[0].as_py()
        table = table.drop_columns(["_group"])
        for field, values in zip(schema, (sequence * groups + group, offset)):
            table = table.append_column(field, pa.array(values))
        return table

    dealt = parts.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    out = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema) + ", sequence_id bigint, offset bigint"
    return dealt.groupBy("_group").applyInArrow(place, out)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of the corpus goes."""
    return packed(pieces(read(spark, base_dir, "documents")))


def pack_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what earlier stages kept."""
    return packed(pieces(docs))
