"""One classifier per segment, all fitted side by side, next to one that all segments share.

Every model is a regularised logistic regression over the eight features, with
missing elements at the segment's own mean.  A pass over the examples sums up
gradient and curvature of all models at once, grouped by segment, and Newton's
method needs only a few passes.  So the work does not grow with the number of
segments, and a large segment is summed up by many tasks.  Only those sums, a
row for each segment, come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfold.functions import columns as C
from trackfold.functions.ranking import auc_exact
from trackfold.operators.datasets import split_side
from trackfold.operators.serving import N_FEATURES
from trackfold.operators.training import FEATURES, training_frame

# Name of the model that all segments share; segments are upper-case.
SHARED = "all segments"
# Penalty on squared coefficients of standardised features, a share of the total weight.
RIDGE = 0.001
# A fit has converged when no slope exceeds this share of the total weight.
TOLERANCE = 1e-8
MAX_PASSES = 60

MODEL = "segment string, intercept double, " + ", ".join(f"mean_{c} double, coefficient_{c} double" for c in FEATURES)

# Coefficients of a model, the intercept first.
SIZE = N_FEATURES + 1


def segment_examples(examples: DataFrame, seed: int = 42) -> DataFrame:
    """Labelled train and validation examples with their segment; elements that are not finite count as missing."""
    data = training_frame(examples, split_side(seed=seed), C.segment_or_unknown("segment").alias("segment"))
    return data.where(F.col("split") != "test").withColumns({c: C.finite_or_null(c) for c in FEATURES})


def _linear() -> Column:
    """Sum of intercept and weighted features; a missing feature is at its mean and adds nothing."""
    parts = [F.coalesce((F.col(c) - F.col(f"mean_{c}")) * F.col(f"coefficient_{c}"), F.lit(0.0)) for c in FEATURES]
    return sum(parts, F.col("intercept"))


def _table(df: DataFrame, centres: dict, fits: dict) -> DataFrame:
    """Coefficients on the features' own scale, a row for each segment."""
    rows = []
    for segment, fit in fits.items():
        means, scales = centres[segment]
        rows.append((segment, float(fit[0]), *(float(x) for m, s, b in zip(means, scales, fit[1:]) for x in (m, b / s))))
    return df.sparkSession.createDataFrame(rows, MODEL)


def _sums(train: DataFrame, centres: dict, fits: dict) -> dict[str, np.ndarray]:
    """Per segment, loss, slope and curvature of its model over all examples, in one row of numbers.

    Tasks add up their own examples, so a row for each segment and task is all that moves.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {s: np.zeros(1 + SIZE + SIZE**2) for s in fits}
        for batch in batches:
            segments = batch.column("segment").to_numpy(zero_copy_only=False)
            label, weight, *features = (batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("label", "weight", *FEATURES))
            for segment in set(segments) & fits.keys():
                own, (means, scales) = segments == segment, centres[segment]
                x = np.column_stack([np.ones(own.sum()), *(np.nan_to_num((f[own] - m) / s) for f, m, s in zip(features, means, scales))])
                z, y, w = x @ fits[segment], label[own], weight[own]
                p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
                loss = w @ np.logaddexp(0, np.where(y == 1, -z, z))
                total[segment] += np.concatenate(([loss], x.T @ (w * (p - y)), ((x.T * (w * p * (1 - p))) @ x).ravel()))
        names, places = list(total), np.arange(1 + SIZE + SIZE**2)
        columns = [np.repeat(names, len(places)), np.tile(places, len(names)), np.concatenate([total[s] for s in names])]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int32(), pa.float64()))], ["segment", "place", "value"])

    parts = train.select("segment", "label", "weight", *FEATURES).mapInArrow(add_up, "segment string, place int, value double")
    out = {s: np.zeros(1 + SIZE + SIZE**2) for s in fits}
    for segment, place, value in parts.groupBy("segment", "place").agg(F.sum("value")).collect():
        out[segment][place] = value
    return out


def fitted_models(train: DataFrame) -> DataFrame:
    """Coefficients of every segment's model; a segment whose examples lack a class has none."""
    stats = train.groupBy("segment").agg(
        F.sum("weight").alias("weight"), F.count_distinct(F.when(F.col("weight") > 0, F.col("label"))).alias("classes"),
        *[F.struct(F.avg(c), F.stddev_pop(c)).alias(c) for c in FEATURES],
    ).where("classes = 2").collect()
    total = {r.segment: r.weight for r in stats}
    centres = {r.segment: ([r[c][0] or 0.0 for c in FEATURES], [r[c][1] or 1.0 for c in FEATURES]) for r in stats}
    fits = {s: np.zeros(SIZE) for s in total}
    moving, best = dict(fits), {}
    ridge = np.diag([0.0] + [RIDGE] * N_FEATURES)
    for _ in range(MAX_PASSES):
        if not moving:
            return _table(train, centres, fits)
        for segment, sums in _sums(train, centres, moving).items():
            fit, sums = moving[segment], sums / total[segment]
            loss = sums[0] + fit @ ridge @ fit / 2
            if segment in best and loss > best[segment][0] + 1e-12:
                moving[segment] = (fit + best[segment][1]) / 2  # the step went too far
                continue
            best[segment] = loss, fit
            slope = sums[1 : 1 + SIZE] + ridge @ fit
            if np.abs(slope).max() <= TOLERANCE:
                fits[segment] = moving.pop(segment)
            else:
                moving[segment] = fit - np.linalg.solve(sums[1 + SIZE :].reshape(SIZE, SIZE) + ridge + 1e-12 * np.eye(SIZE), slope)
    raise RuntimeError(f"models of {sorted(moving)} still change after {MAX_PASSES} passes")


def scores(examples: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``score``, the chance of label 1 by the model of the example's segment; null without one."""
    keep = [c for c in examples.columns if c != "score"]
    return examples.join(models, "segment", "left").select(*keep, (1 / (1 + F.exp(-_linear()))).alias("score"))


def segment_report(data: DataFrame, own: DataFrame, shared: DataFrame) -> DataFrame:
    """Per segment: examples on either side, and the AUC of both models on its validation examples."""
    sizes = data.groupBy("segment").agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "validation").alias("n_validation")
    )
    valid = data.where(F.col("split") == "validation")
    for name, models in (("own_auc", own), ("shared_auc", shared)):
        scored = scores(valid, models).where("score is not null")
        sizes = sizes.join(auc_exact(scored, ["segment"]).select("segment", F.col("auc").alias(name)), "segment", "left")
    return sizes.withColumn("use_own", F.coalesce(F.col("own_auc") > F.col("shared_auc"), F.lit(False)))


def for_all_segments(model: DataFrame, data: DataFrame) -> DataFrame:
    """The shared model under the name of every segment in ``data``."""
    shared = model.first()
    values = [F.lit(shared[c] if shared else None).cast("double").alias(c) for c in model.columns if c != "segment"]
    return data.select("segment").distinct().select("segment", *values)
