"""A filter of fixed size for hashes, small enough to send to every executor."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The bitmap has 2**28 bits, 32 MB, whatever is added to it.
BITS = 28


class Bitmap:
    """A set of 64-bit hashes by their highest bits: all that were added are in it, and a few others."""

    def __init__(self, hashes: DataFrame):
        """Collects at most 2**22 rows of 64 bits from the column ``hash``."""
        place = F.shiftrightunsigned("hash", 64 - BITS)
        cell, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(63).cast("int"))
        cells = hashes.select(cell.alias("cell"), bit.alias("bit"))
        table = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
        self._cells = np.zeros(1 << (BITS - 6), np.uint64)
        self._cells[table.column("cell").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        bits = hashes >> np.uint64(64 - BITS)
        return (self._cells[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)
