"""Successive halving, replayed on finished history: which runs would have been stopped early, and at what gain.

Runs of an experiment meet at steps 1, 3, 9, 27 and so on, and only the best
third goes on each time.  Who competes at one rung depends on all rungs before,
so the rungs are taken in turn, for all experiments at once, over one row per
run.  Each rung leaves a third of its field, and ranks come from range
partitions, so an experiment with most of the runs is not sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.functions import columns as C
from trackfold.functions import series
from trackfold.functions.ranking import join_on
from trackfold.operators.runs import current_runs
from trackfold.plans.storage import scratch_table

# At each rung one run in FACTOR goes on; the next rung is FACTOR times as far.
FACTOR = 3
RUNGS = [FACTOR**k for k in range(40) if FACTOR**k < 2**63]


def best_by_rung(metrics: DataFrame, key: str) -> DataFrame:
    """Per run: best value, last step, and the best value (``best``) of each stretch between rungs (``rung``)."""
    stretch = F.size(F.filter(F.array(*[F.lit(r).cast("bigint") for r in RUNGS]), lambda r: r < C.step_or_zero()))
    points = metrics.where((F.col("key") == key) & C.is_finite("value"))
    parts = points.groupBy("run_id", stretch.alias("rung")).agg(F.min("value").alias("best"), F.max(C.step_or_zero()).alias("last"))
    return parts.groupBy("run_id").agg(
        F.min("best").alias("best_value"), F.max("last").alias("last_step"), F.collect_list(F.struct("rung", "best")).alias("stretches")
    )


def successive_halving_replay(runs: DataFrame, metrics: DataFrame, key: str = "val_loss") -> DataFrame:
    """Per run: where it would have been stopped, the steps saved, and whether it is its experiment's best (lower is better)."""
    table = scratch_table(current_runs(runs, ["experiment_id"]).join(best_by_rung(metrics, key), "run_id"), "runs-by-rung")
    going, stopped = table.select("run_id", "experiment_id", "last_step", "stretches"), []
    for k, rung in enumerate(RUNGS):
        if (going.agg(F.max("last_step")).first()[0] or 0) < rung:
            break
        so_far = F.array_min(F.transform(F.filter("stretches", lambda s: s["rung"] <= k), lambda s: s["best"]))
        field = going.where(F.col("last_step") >= rung).withColumn("so_far", so_far)
        placed = series.positions(field, ["experiment_id"], [F.col("so_far").asc_nulls_last(), F.col("run_id").asc()])
        sizes = placed.groupBy("experiment_id").agg(F.max(series.POS).alias("size"))
        places = F.ceil(F.col("size") / FACTOR)
        goes_on, alone = F.col(series.POS) <= places, places == 1
        placed = join_on(placed, sizes, ["experiment_id"]).select(*going.columns, goes_on.alias("goes_on"), alone.alias("alone"))
        placed = scratch_table(placed, "rung")
        stopped.append(placed.where("not goes_on").select("run_id", F.lit(rung).cast("bigint").alias("stopped_at")))
        going = placed.where("goes_on and not alone").drop("goes_on", "alone")  # nothing stops a run that is alone
    best = table.groupBy("experiment_id").agg(F.min(F.struct("best_value", "run_id"))["run_id"].alias("best_run"))
    out = join_on(table, best, ["experiment_id"])
    out = out.join(reduce(DataFrame.union, stopped), "run_id", "left") if stopped else out.withColumn("stopped_at", F.lit(None).cast("bigint"))
    return out.select(
        "experiment_id", "run_id", "best_value", "last_step", "stopped_at",
        F.coalesce(F.col("last_step") - F.col("stopped_at"), F.lit(0).cast("bigint")).alias("steps_saved"),
        (F.col("run_id") == F.col("best_run")).alias("is_best"),
    )
