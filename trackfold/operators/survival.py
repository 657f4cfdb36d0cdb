"""Survival of runs: the chance to get through a running time without failing.

Runs that still go, or ended for another reason, count as long as they were
seen and then drop out (the product-limit estimate).  Runs are first counted by
whole seconds of running time, so the running products range over distinct
times and not over runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfold.functions import columns as C
from trackfold.operators.runs import CURRENT_RUNS_SQL, current_runs


def run_survival(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per source type and time at which a run failed: runs at risk, failures, and the share that survives."""
    current = current_runs(runs, ["status", "start_time", "end_time", "source_type"])
    going = current.where("end_time is null").select("run_id")
    seen = metrics.select("run_id", "ts").join(going, "run_id", "left_semi").groupBy("run_id").agg(F.max("ts").alias("last_seen"))
    timed = current.join(seen, "run_id", "left").withColumn("seconds", C.whole_seconds_between("start_time", F.coalesce("end_time", "last_seen")))
    timed = timed.where(F.coalesce("end_time", "last_seen") >= F.col("start_time"))
    counts = timed.groupBy(F.upper(C.strip("source_type")).alias("source_type"), "seconds").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "FAILED").alias("failed")
    )
    times = Window.partitionBy("source_type").orderBy("seconds")
    later = times.rowsBetween(0, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum("runs").over(later)).where("failed > 0")
    so_far = times.rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select(
        "source_type", "seconds", "at_risk", "failed", F.product(1 - F.col("failed") / F.col("at_risk")).over(so_far).alias("survival")
    )


# Reference SQL (DuckDB).
RUN_SURVIVAL_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}), seen AS (SELECT run_id, max(ts) AS last_seen FROM metrics GROUP BY 1),
t AS (SELECT upper(trim(source_type, ' ' || chr(9) || chr(10) || chr(13))) AS source_type, status,
             epoch_us(coalesce(end_time, last_seen)) - epoch_us(start_time) AS us
      FROM cur LEFT JOIN seen USING (run_id)),
s AS (SELECT source_type, status, us // 1000000 AS seconds FROM t WHERE us >= 0),
f AS (SELECT source_type, seconds, count(*) AS failed FROM s WHERE status = 'FAILED' GROUP BY 1, 2),
r AS (SELECT f.source_type, f.seconds, f.failed, count(*) AS at_risk
      FROM f JOIN s ON s.source_type = f.source_type AND s.seconds >= f.seconds GROUP BY 1, 2, 3)
SELECT a.source_type, a.seconds, any_value(a.at_risk) AS at_risk, any_value(a.failed) AS failed,
       product(1 - b.failed / b.at_risk) AS survival
FROM r a JOIN r b ON b.source_type = a.source_type AND b.seconds <= a.seconds GROUP BY 1, 2
"""
