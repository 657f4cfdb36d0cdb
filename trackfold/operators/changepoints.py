"""Steady stretches of metric series: where a curve jumped, epochs slowed down or the learning rate dropped.

The best division of a series weighs the squared distance of its values from
the mean of their stretch against a penalty for each stretch.  It is found
exactly in one pass over the series in order: for every possible level of the
current stretch, only the best place where that stretch may have begun is kept
(functional pruning).  Few places stay in question at any time, so a pass holds
those and the stretches before them, however long the series is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfold.functions import columns as C

STRETCHES = "run_id string, key string, stretch int, from_step bigint, to_step bigint, n_points bigint, level double"

# Share of the penalty that a further stretch must gain, so that rounding never adds one.
ROUNDING = 1e-9


class Cut:
    """A place where a stretch may begin: what lies before it, and the cut before that."""

    __slots__ = ("points", "total", "squares", "cost", "before", "last_step", "next_step")

    def __init__(self, points: int, total: float, squares: float, cost: float, before: Cut | None, last_step: int | None):
        self.points, self.total, self.squares, self.cost = points, total, squares, cost
        self.before, self.last_step, self.next_step = before, last_step, None


class Division:
    """The best division of the values so far, which come in order and should lie around 0."""

    def __init__(self, penalty: float):
        self.penalty = penalty * (1 + ROUNDING)
        self.points, self.total, self.squares = 0, 0.0, 0.0
        self.best = Cut(0, 0.0, 0.0, 0.0, None, None)
        #: Levels from ``low`` to ``high``, in order, with the cut after which a stretch of that level costs least.
        self.pieces: list[tuple[float, float, Cut]] = [(-math.inf, math.inf, self.best)]

    def add(self, value: float, step: int) -> None:
        if self.best.next_step is None:
            self.best.next_step = step
        self.points, self.total, self.squares = self.points + 1, self.total + value, self.squares + value * value
        least, start = math.inf, None
        costs = []
        for low, high, cut in self.pieces:
            n, total = self.points - cut.points, self.total - cut.total
            fixed = self.squares - cut.squares + cut.cost + self.penalty
            level = min(max(total / n, low), high)
            cost = fixed + level * (n * level - 2 * total)
            costs.append((n, total, fixed))
            if cost < least:
                least, start = cost, cut
        self.best = Cut(self.points, self.total, self.squares, least, start, step)
        limit, pieces = least + self.penalty, []
        for (low, high, cut), (n, total, fixed) in zip(self.pieces, costs):
            under = total * total - n * (fixed - limit)
            reach = math.sqrt(under) / n if under > 0 else -1.0
            left, right = max(low, total / n - reach), min(high, total / n + reach)
            parts = [(low, left, self.best), (left, right, cut), (right, high, self.best)] if left < right else [(low, high, self.best)]
            for part in parts:
                if part[0] < part[1]:
                    if pieces and pieces[-1][2] is part[2]:
                        pieces[-1] = pieces[-1][0], part[1], part[2]
                    else:
                        pieces.append(part)
        self.pieces = pieces

    def stretches(self) -> list[tuple[int, int, int, float]]:
        """First step, last step, number of points and mean of every stretch."""
        out, cut = [], self.best
        while cut.before:
            n = cut.points - cut.before.points
            out.append((cut.before.next_step, cut.last_step, n, (cut.total - cut.before.total) / n))
            cut = cut.before
        return out[::-1]


def metric_change_points(metrics: DataFrame, weight: float = 3.0) -> DataFrame:
    """Every series divided into stretches of steady level.

    The penalty for a stretch is ``weight`` times the noise (half the mean
    squared difference of neighbours) times the logarithm of the number of
    points.  Values that are not finite are left out, and repeated points count once.
    """
    points = metrics.where(C.is_finite("value")).select("run_id", "key", C.step_or_zero().alias("step"), "ts", "value").distinct()
    series, order = ("run_id", "key"), ("step", "ts", "value")
    whole = Window.partitionBy(*series)
    change = F.col("value") - F.lag("value").over(whole.orderBy(*order))
    points = points.withColumn("change", change)
    noise = F.coalesce(F.avg(F.col("change") * F.col("change")).over(whole) / 2, F.lit(0.0))
    points = points.select(*series, *order, F.avg("value").over(whole).alias("centre"), (noise * F.log(F.count("*").over(whole)) * weight).alias("penalty"))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([
            ("run_id", pa.string()), ("key", pa.string()), ("stretch", pa.int32()), ("from_step", pa.int64()),
            ("to_step", pa.int64()), ("n_points", pa.int64()), ("level", pa.float64()),
        ])
        name, division, centre, rows = None, None, 0.0, []

        def finish() -> None:
            for i, (first, last, n, level) in enumerate(division.stretches(), 1):
                rows.append((*name, i, first, last, n, centre + level))

        for batch in batches:
            for run_id, key, step, value, middle, penalty in zip(*(c.to_pylist() for c in batch.columns)):
                if (run_id, key) != name:
                    if division:
                        finish()
                    # without noise all values are equal, and any penalty keeps them in one stretch
                    name, centre, division = (run_id, key), middle, Division(penalty or 1.0)
                division.add(value - centre, step)
            if len(rows) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)
                rows.clear()
        if division:
            finish()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.types)], schema=kinds)

    ordered = points.sortWithinPartitions(*series, *order)
    return ordered.select(*series, "step", "value", "centre", "penalty").mapInArrow(divide, STRETCHES)
