"""Calibration curves: the share of label 1 that each score of a model stands for.

A curve is the non-decreasing function of the score with the least squared
distance from the labels (isotonic regression).  Labelled requests are dealt
out in ranges of scores chosen from the data, and each range pools neighbouring
scores that fall.  Pooling what the ranges leave gives the same curve as
pooling everything in order, so a model that has most of the requests needs no
large task; the last step sees only the pools, of which there are far fewer
than requests.  Scoring goes back over such ranges, each with its own stretch
of the curve.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.functions import columns as C
from trackfold.plans.storage import reliable_checkpoint

RANGE = "_range"
POOL = "model_name string, low double, high double, n bigint, positives bigint"
CURVE = "model_name string, score double, calibrated double"


def pooled(low: list[float], high: list[float], n: list[int], positives: list[int]) -> tuple[list, list, list, list]:
    """Merge neighbouring groups of scores until the share of positives rises from each to the next."""
    out: tuple[list, list, list, list] = ([], [], [], [])
    lows, highs, counts, hits = out
    for a, b, k, p in zip(low, high, n, positives):
        while counts and hits[-1] * k >= p * counts[-1]:
            a, k, p = lows.pop(), k + counts.pop(), p + hits.pop()
            highs.pop()
        for column, value in zip(out, (a, b, k, p)):
            column.append(value)
    return out


def _pools(model_name: str, pools: tuple[list, list, list, list]) -> pa.Table:
    low, high, n, positives = pools
    kinds = (pa.float64(), pa.float64(), pa.int64(), pa.int64())
    columns = [pa.array([model_name] * len(n), pa.string()), *(pa.array(c, k) for c, k in zip((low, high, n, positives), kinds))]
    return pa.Table.from_arrays(columns, names=[f.split()[0] for f in POOL.split(", ")])


def in_score_ranges(df: DataFrame) -> DataFrame:
    """Deal rows out by model and score; ``_range`` names the range.  Written, so that all readers see the same ranges."""
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reliable_checkpoint(df.repartitionByRange(width, "model_name", "score").withColumn(RANGE, F.spark_partition_id()))


def calibration_curves(labeled: DataFrame) -> DataFrame:
    """The bends of each model's curve, fitted to ``model_name``, ``score`` and ``label``; scores that are not finite are left out."""

    def pool_range(key: tuple, rows: pa.Table) -> pa.Table:
        scores, positive = rows.column("score").to_numpy(), rows.column("label").to_numpy() == 1
        different, which = np.unique(scores, return_inverse=True)
        hits = np.bincount(which, positive, len(different)).astype(np.int64).tolist()
        return _pools(key[0].as_py(), pooled(different.tolist(), different.tolist(), np.bincount(which).tolist(), hits))

    def pool_model(key: tuple, rows: pa.Table) -> pa.Table:
        pools = rows.sort_by("low").to_pydict()
        low, high, n, positives = pooled(*(pools[c] for c in ("low", "high", "n", "positives")))
        bends = [(x, p / k) for a, b, k, p in zip(low, high, n, positives) for x in dict.fromkeys((a, b))]
        scores, shares = zip(*bends)
        return pa.table({"model_name": pa.array([key[0].as_py()] * len(bends), pa.string()), "score": scores, "calibrated": shares})

    usable = labeled.where(C.is_finite("score") & F.col("label").isNotNull())
    ranges = in_score_ranges(usable.select("model_name", (F.col("score") + 0.0).alias("score"), "label"))
    return ranges.groupBy("model_name", RANGE).applyInArrow(pool_range, POOL).groupBy("model_name").applyInArrow(pool_model, CURVE)


def calibrated(requests: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``calibrated``, the curve of the request's model at its score.

    Between bends the curve is straight, outside of them level.  The value is
    null for a score that is not finite and for a model without a curve.
    """
    ranges = in_score_ranges(requests.drop("calibrated"))
    names, schema = requests.drop("calibrated").columns, requests.drop("calibrated").schema.add("calibrated", "double")
    spans = ranges.where(C.is_finite("score")).groupBy("model_name", RANGE).agg(F.min("score").alias("low"), F.max("score").alias("high"))

    def stretches(key: tuple, curve: pa.Table, spans: pa.Table) -> pa.Table:
        """Each range's part of the curve: its own bends and the nearest on either side."""
        curve = curve.sort_by("score")
        x, y = (curve.column(c).to_numpy() for c in ("score", "calibrated"))
        parts = [
            slice(max(0, np.searchsorted(x, a, "right") - 1), np.searchsorted(x, b) + 1)
            for a, b in zip(spans.column("low").to_numpy(), spans.column("high").to_numpy())
        ]
        return pa.table({
            "model_name": pa.array([key[0].as_py()] * len(spans), pa.string()), RANGE: spans.column(RANGE),
            "x": pa.array([x[p] for p in parts], pa.list_(pa.float64())), "y": pa.array([y[p] for p in parts], pa.list_(pa.float64())),
        })

    own = curves.groupBy("model_name").cogroup(spans.groupBy("model_name")).applyInArrow(stretches, f"model_name string, {RANGE} int, x array<double>, y array<double>")

    def look_up(rows: pa.Table, stretch: pa.Table) -> pa.Table:
        scores = rows.column("score").to_numpy()
        value, known = np.zeros(len(scores)), np.isfinite(scores)
        x, y = (stretch.column(c).combine_chunks().flatten().to_numpy() for c in ("x", "y")) if len(stretch) else ((), ())
        if len(x):
            value[known] = np.interp(scores[known], x, y)
        return rows.select(names).append_column("calibrated", pa.array(value, mask=~known | (len(x) == 0)))

    return ranges.groupBy("model_name", RANGE).cogroup(own.groupBy("model_name", RANGE)).applyInArrow(look_up, schema)
