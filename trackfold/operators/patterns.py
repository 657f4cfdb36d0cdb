"""Combinations of parameter values that failed runs share.

Sets of values grow by one at a time, over all runs at once.  A set is only
extended while enough failed runs share it and while each of its values sets
some ended run apart; a value that changes nothing would only repeat smaller
sets.  Each run extends its own sets, so the work follows what occurs and not
what could be combined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.functions import columns as C
from trackfold.operators.runs import current_runs
from trackfold.plans.storage import scratch_table


def param_items(params: DataFrame) -> DataFrame:
    """``run_id`` and ``item`` (key=value); values of a key that read as one number take the spelling that sorts first."""
    values = params.select("run_id", "key", C.strip("value").alias("value")).distinct()
    values = values.withColumn("number", C.parse_number("value") + 0.0)
    spellings = values.where("number is not null").groupBy("key", "number").agg(F.min("value").alias("spelling"))
    named = values.join(spellings, ["key", "number"], "left").select("run_id", F.concat("key", F.lit("="), F.coalesce("spelling", "value")).alias("item"))
    return named.distinct()


def failure_patterns(runs: DataFrame, params: DataFrame, least_runs: int = 5, least_share: float = 0.01) -> DataFrame:
    """Sets of parameter values shared by at least ``least_runs`` and ``least_share`` of all failed runs, with their failure rate.

    A set is left out if one of its values could be dropped without any
    further ended run sharing the rest.
    """
    ended = current_runs(runs, ["status"]).where(C.is_ended("status")).select("run_id", (F.col("status") == "FAILED").cast("int").alias("failed"))
    ended = scratch_table(ended, "ended-runs")
    n_ended, n_failed = ended.agg(F.count("*"), F.coalesce(F.sum("failed"), F.lit(0))).first()
    least = max(least_runs, least_share * n_failed)
    counts = [F.sum("failed").alias("n_failed"), F.count("*").alias("n_ended")]

    # a set is an array of items in ascending order; ``rest`` is all but its last
    sets = ended.join(param_items(params), "run_id").select("run_id", "failed", F.array("item").alias("items"))
    smaller = ended.sparkSession.createDataFrame([([], n_ended)], "part array<string>, part_ended bigint")
    found = []
    while True:
        sets = scratch_table(sets, "sets")
        kept = sets.groupBy("items").agg(*counts).where(F.col("n_failed") >= least)
        parts = kept.select("*", F.explode(F.transform("items", lambda x: F.filter("items", lambda y: y != x))).alias("part"))
        kept = parts.join(smaller, "part").groupBy("items", "n_failed", "n_ended").agg(F.count("*").alias("parts"), F.min("part_ended").alias("part_ended"))
        kept = scratch_table(kept.where((F.col("parts") == F.size("items")) & (F.col("part_ended") > F.col("n_ended"))).select("items", "n_failed", "n_ended"), "patterns")
        found.append(kept)
        if kept.isEmpty():
            break
        smaller = kept.select(F.col("items").alias("part"), F.col("n_ended").alias("part_ended"))
        own = sets.join(kept.select("items"), "items").select("run_id", "failed", "items", F.slice("items", 1, F.size("items") - 1).alias("rest"), F.element_at("items", -1).alias("last"))
        other = own.select("run_id", "rest", F.col("last").alias("next"))
        sets = own.join(other, ["run_id", "rest"]).where("last < next").select("run_id", "failed", F.concat("items", F.array("next")).alias("items"))
    rate = F.col("n_failed") / F.col("n_ended")
    return reduce(DataFrame.union, found).select("items", "n_failed", "n_ended", rate.alias("failure_rate"), (rate / F.lit(n_failed / max(n_ended, 1))).alias("lift"))
