"""Champion against challenger, read every day without raising the risk of a false alarm.

Each version's accuracy gets an interval that holds for all days at once (a
confidence sequence from a uniform mixture over accuracies), so looking daily
costs nothing.  Requests are counted by day on Spark; intervals are then
computed for each model and day.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfold.functions import columns as C
from trackfold.operators.registry import model_stage_current

# Each interval may miss the true accuracy, on any day at all, with this probability.
RISK = 1 / 40
SIDES = ("champion", "challenger")
ENDS = [f"{side}_{end}" for side in SIDES for end in ("low", "high")]


def accuracy_interval(correct: np.ndarray, n: np.ndarray, risk: float = RISK) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the set of p with (n + 1) * C(n, correct) * p^correct * (1 - p)^(n - correct) >= risk."""
    fixed = np.array([lgamma(k + 2) - lgamma(s + 1) - lgamma(k - s + 1) for s, k in zip(correct.tolist(), n.tolist())]) - np.log(risk)

    def inside(p: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            hits, misses = np.where(correct > 0, correct * np.log(p), 0), np.where(n > correct, (n - correct) * np.log1p(-p), 0)
        return fixed + hits + misses >= 0

    peak = np.where(n > 0, correct / np.maximum(n, 1), 0.5)
    ends = []
    for edge in (0.0, 1.0):
        outer, inner = np.full(len(n), edge), peak.copy()
        inner = np.where(inside(outer), outer, inner)
        for _ in range(80):
            middle = (outer + inner) / 2
            within = inside(middle)
            inner, outer = np.where(within, middle, inner), np.where(within, outer, middle)
        ends.append(inner)
    return ends[0], ends[1]


def challenger_sequential_test(labeled: DataFrame, model_versions: DataFrame, stage_changes: DataFrame) -> DataFrame:
    """Per model and day with new labels: both versions' accuracy intervals, and the verdict once these have parted.

    The champion is the highest version in Production, the challenger the
    highest in Staging.  A request counts from the day its final label was seen.
    """
    stages = model_stage_current(model_versions, stage_changes)
    roles = stages.groupBy("model_name").agg(*[
        F.max(F.when(F.col("stage") == stage, F.col("version"))).alias(side) for side, stage in zip(SIDES, ("Production", "Staging"))
    ]).where("champion is not null and challenger is not null")
    requests = labeled.select("model_name", "model_version", C.day_of("observed_at").alias("day"), ((F.col("score") >= 0.5) == (F.col("label") == 1)).alias("correct"))
    joined = requests.join(roles, "model_name").where("model_version in (champion, challenger)")
    counts = [
        F.count_if(condition & (F.col("model_version") == F.col(side))).alias(f"{side}_{name}")
        for side in SIDES for name, condition in (("n", F.lit(True)), ("s", F.col("correct")))
    ]
    days = Window.partitionBy("model_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    so_far = joined.groupBy("model_name", "day", *SIDES).agg(*counts)
    so_far = so_far.select("model_name", "day", *SIDES, *[F.sum(f"{side}_{x}").over(days).alias(f"{side}_{x}") for side in SIDES for x in ("n", "s")])

    def intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [e for side in SIDES for e in accuracy_interval(*(batch.column(f"{side}_{x}").to_numpy() for x in ("s", "n")))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *map(pa.array, ends)], ["model_name", "day", *SIDES, *ENDS])

    daily = so_far.mapInArrow(intervals, "model_name string, day date, champion bigint, challenger bigint, " + ", ".join(f"{e} double" for e in ENDS))
    parted = F.when(F.col("challenger_low") > F.col("champion_high"), "better").when(F.col("challenger_high") < F.col("champion_low"), "worse")
    return daily.withColumn("verdict", F.coalesce(F.first(parted, ignorenulls=True).over(days), F.lit("open")))
