"""Word hashes of whole texts, computed over Arrow buffers with numpy.

A word is a run of bytes that are not separators.  Its 64-bit hash is a
polynomial over per-byte random values modulo 2**64, so the hashes of all words
of a batch come from one running sum.  They depend on the bytes alone and are
the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once, apart from a single longer text.
SLICE_BYTES = 1 << 18

_RANDOM = np.random.Generator(np.random.PCG64(20260105)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))

#: White space: blank and the control characters from tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything but ASCII letters and bytes of non-ASCII characters.
NON_LETTERS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of a base modulo 2**64, grown as needed."""

    def __init__(self, base: np.uint64):
        self._base, self._known = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self._known) < n:
            steps = np.full(max(n, 1 << 16), self._base, np.uint64)
            steps[0] = 1
            self._known = np.multiply.accumulate(steps)
        return self._known[:n]


_POWERS, _INVERSES = Powers(_BASE), Powers(_INVERSE)


class Rolling:
    """Order-dependent 64-bit hashes of any runs of ``values``."""

    def __init__(self, values: np.ndarray):
        self._total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _POWERS.upto(len(values)), out=self._total[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._total[ends] - self._total[starts]) * _INVERSES.upto(len(self._total))[starts])


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``values[start:end]`` for every pair of bounds."""
    return Rolling(values)(starts, ends)


class Words:
    """The words of a few texts: ``hashes`` of all, and where each text's words begin (``bounds``)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool):
        offsets = offsets - offsets[0]
        inside = ~separators[data]
        begins, last = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        begins[edges] = inside[edges]  # a word never runs on into the next text
        last[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(last) + 1
        self.data = data
        #: Hashes any runs of bytes, such as the beginnings of words.
        self.of_bytes = Rolling((_RANDOM[_LOWER] if lower else _RANDOM)[data])
        self.hashes = self.of_bytes(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)


def text_slices(batch: pa.RecordBatch, column: str, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Split a batch into runs of rows of bounded text size, each with its words; a null text has none."""
    begin = 0
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(begin, end - begin), Words(data[offsets[begin] : offsets[end]], offsets[begin : end + 1], separators, lower)
        begin = end


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of ``length`` words within one text, with the text's index and the first word's index in it."""
    counts = np.maximum(np.diff(words.bounds) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    first = words.bounds[:-1][text] + place
    return rolling(words.hashes, first, first + length), text, place
