"""Run state: the current snapshot of every run, and run-level reports.

A run is exported several times (one snapshot while RUNNING, one after it
ends, sometimes a stale RUNNING copy after the final one).  The current state
is the latest snapshot by ``exported_at``, except that an ended status never
reverts to RUNNING.  That choice is a maximum over a total order, so it is
computed as ``max(struct(...))`` in one hash-partitioned aggregate with a
map-side partial step; merging snapshots in any order or in several batches
gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfold.functions import columns as C
from trackfold.functions import series

RUN_COLUMNS = (
    "run_id",
    "experiment_id",
    "run_name",
    "user_name",
    "status",
    "start_time",
    "end_time",
    "lifecycle_stage",
    "source_type",
    "parent_run_id",
    "artifact_uri",
    "exported_at",
)


def current_runs(runs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per run_id: its current snapshot, status trimmed and upper-cased.

    Among snapshots the ended ones win, then the latest ``exported_at``, then
    the greater status text; the remaining columns only break exact ties so
    the result is deterministic.  With ``columns``, only run_id and those
    columns are returned, and only they are read and shuffled: the snapshot
    is one struct, which column pruning cannot see into.
    """
    keep = list(RUN_COLUMNS) if columns is None else ["run_id", *[c for c in columns if c != "run_id"]]
    status = C.norm_status("status")
    others = [c for c in RUN_COLUMNS if c not in ("run_id", "status", "exported_at") and c in keep]
    snapshot = F.struct(
        C.is_ended(status).alias("_ended"),
        F.col("exported_at"),
        status.alias("status"),
        *[F.col(c) for c in others],
    )
    return (
        runs.groupBy("run_id")
        .agg(F.max(snapshot).alias("s"))
        .select(*[F.col(f"s.{c}").alias(c) if c != "run_id" else F.col("run_id") for c in keep])
    )


def merge_runs(current: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge new snapshots into a current-runs table; order-insensitive and idempotent."""
    return current_runs(current.select(*RUN_COLUMNS).unionByName(snapshots.select(*RUN_COLUMNS)))


def run_status_history(runs: DataFrame) -> DataFrame:
    """Dated status history: one row per run and period of unchanged status.

    RUNNING snapshots exported after the run's first ended snapshot are stale
    and ignored.  The window is per run over its few snapshots.
    """
    snaps = runs.select("run_id", C.norm_status("status").alias("status"), "exported_at").distinct()
    first_end = (
        snaps.filter(C.is_ended("status"))
        .groupBy("run_id")
        .agg(F.min("exported_at").alias("first_end"))
    )
    kept = snaps.join(first_end, "run_id", "left").filter(
        (F.col("status") != "RUNNING")
        | F.col("first_end").isNull()
        | (F.col("exported_at") <= F.col("first_end"))
    )
    # Of snapshots of one instant, the one that is the run's current state counts.
    kept = kept.groupBy("run_id", "exported_at").agg(
        F.max(F.struct(C.is_ended("status").alias("ended"), "status"))["status"].alias("status")
    )
    w = Window.partitionBy("run_id").orderBy("exported_at")
    periods = (
        kept.withColumn("prev", F.lag("status").over(w))
        .filter(F.col("prev").isNull() | (F.col("prev") != F.col("status")))
        .withColumn("valid_to", F.lead("exported_at").over(w))
    )
    return periods.select(
        "run_id",
        "status",
        F.col("exported_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def experiment_summary(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Per experiment: runs by status, distinct users, activity span, total run time."""
    cur = current_runs(runs)
    ended_with_end = C.is_ended("status") & F.col("end_time").isNotNull()
    per_exp = cur.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("status") == "FINISHED").alias("n_finished"),
        F.count_if(F.col("status") == "FAILED").alias("n_failed"),
        F.count_if(F.col("status") == "KILLED").alias("n_killed"),
        F.count_if(F.col("status") == "RUNNING").alias("n_running"),
        F.count_distinct("user_name").alias("n_users"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        F.sum(F.when(ended_with_end, C.whole_seconds_between("start_time", "end_time"))).alias(
            "run_seconds"
        ),
    )
    exps = experiments.select(
        "experiment_id", C.strip("name").alias("name"), "lifecycle_stage"
    )
    out = exps.join(per_exp, "experiment_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "experiment_id",
        "name",
        "lifecycle_stage",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_runs", "n_finished", "n_failed", "n_killed", "n_running", "n_users")],
        "first_start",
        "last_end",
        "run_seconds",
    )


def user_compute_usage(runs: DataFrame) -> DataFrame:
    """Per user and month of start: runs started, failures, and run hours."""
    cur = current_runs(runs)
    return (
        cur.select(
            F.coalesce("user_name", F.lit("unknown")).alias("user_name"),
            C.month_start("start_time").alias("month"),
            "status",
            F.when(F.col("end_time").isNotNull(), C.hours_between("start_time", "end_time")).alias("hours"),
        )
        .groupBy("user_name", "month")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.coalesce(F.sum("hours"), F.lit(0.0)).alias("run_hours"),
        )
    )


def daily_failure_rate(runs: DataFrame) -> DataFrame:
    """Per experiment and day of end_time: ended runs and the share failed or killed."""
    cur = current_runs(runs).filter(C.is_ended("status") & F.col("end_time").isNotNull())
    return (
        cur.groupBy("experiment_id", C.day_of("end_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("ended"),
            F.count_if(F.col("status") == "FAILED").alias("failed"),
            F.count_if(F.col("status") == "KILLED").alias("killed"),
        )
        .withColumn("failure_rate", (F.col("failed") + F.col("killed")) / F.col("ended"))
    )


def run_ancestry(runs: DataFrame, materialize=None) -> DataFrame:
    """Top-level ancestor and depth of every run, by pointer jumping.

    Each round replaces a run's pointer with its pointer's pointer, so a chain
    of length d resolves in about log2(d) rounds of one join each.  A parent
    missing from runs ends the chain; runs on (or leading into) a cycle never
    reach a root and get nulls.  ``materialize`` cuts the lineage between
    rounds (a reliable checkpoint); without it the plan is kept lazy.
    """
    cur = current_runs(runs, ["parent_run_id"])
    ids = cur.select(F.col("run_id").alias("pid"))
    # A parent that is not a known run ends the chain at the child.
    links = cur.join(ids, cur.parent_run_id == ids.pid, "left").select(
        "run_id", F.when(F.col("pid").isNotNull(), F.col("parent_run_id")).alias("parent")
    )
    state = links.select(
        "run_id",
        F.coalesce("parent", "run_id").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
        F.col("parent").isNull().alias("done"),
    )
    if materialize is not None:
        state = materialize(state)
    total = state.count()
    rounds = 0
    while True:
        pending = state.filter(~F.col("done")).count()
        if pending == 0 or (1 << rounds) > total:
            break
        nxt = state.select(
            F.col("run_id").alias("n_id"),
            F.col("anc").alias("n_anc"),
            F.col("depth").alias("n_depth"),
            F.col("done").alias("n_done"),
        )
        state = state.join(nxt, state.anc == nxt.n_id, "left").select(
            "run_id",
            F.when(F.col("done"), F.col("anc")).otherwise(F.col("n_anc")).alias("anc"),
            F.when(F.col("done"), F.col("depth")).otherwise(F.col("depth") + F.col("n_depth")).alias("depth"),
            (F.col("done") | F.col("n_done")).alias("done"),
        )
        if materialize is not None:
            state = materialize(state)
        rounds += 1
    return state.select(
        "run_id",
        F.when(F.col("done"), F.col("anc")).alias("root_run_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
    )


def run_concurrency(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per day: active runs, the most at one instant and when that first was, and the run hours used.

    A run is active from its start up to its end, or up to its last metric
    point while it has no end.  Starts and ends are net changes per instant,
    summed up along each day in bounded chunks.
    """
    last = metrics.groupBy("run_id").agg(F.max("ts").alias("_last"))
    cur = current_runs(runs, ["start_time", "end_time"]).join(last, "run_id", "left")
    spans = cur.select("run_id", F.col("start_time").alias("start"), F.coalesce("end_time", "_last").alias("end")).filter("start < end")
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"))
    days = spans.select("*", F.explode(F.sequence(F.to_date("start"), last_day)).alias("day"))
    midnight = lambda shift: F.date_add("day", shift).cast("timestamp_ntz")
    days = days.select("day", F.greatest("start", midnight(0)).alias("start"), F.least("end", midnight(1)).alias("end"))
    used = days.groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"), (F.sum(C.micros_between("start", "end")) / F.lit(C.MICROS_PER_HOUR)).alias("run_hours")
    )
    change = lambda at, by: days.select("day", F.col(at).alias("at"), F.lit(by).alias("change"))
    net = change("start", 1).unionByName(change("end", -1)).groupBy("day", "at").agg(F.sum("change").alias("change"))
    active = series.running(series.number(net, ["day"], ["at"]), ["day"], [("active", "sum", F.col("change"))])
    peaks = active.groupBy("day").agg(F.min(F.struct((-F.col("active")).alias("less"), "at")).alias("p"))
    return used.join(peaks, "day").select("day", "runs", (-F.col("p.less")).alias("peak"), F.col("p.at").alias("peak_at"), "run_hours")


# Reference SQL (DuckDB) for the current state of each run.
CURRENT_RUNS_SQL = """
SELECT run_id, experiment_id, run_name, user_name, status, start_time, end_time,
       lifecycle_stage, source_type, parent_run_id, artifact_uri, exported_at
FROM (
  SELECT r.* REPLACE (upper(trim(r.status, ' ' || chr(9) || chr(10) || chr(13))) AS status),
         row_number() OVER (
           PARTITION BY r.run_id
           ORDER BY upper(trim(r.status, ' ' || chr(9) || chr(10) || chr(13))) IN ('FINISHED','FAILED','KILLED') DESC,
                    r.exported_at DESC,
                    upper(trim(r.status, ' ' || chr(9) || chr(10) || chr(13))) DESC) AS rn
  FROM runs r)
WHERE rn = 1
"""

EXPERIMENT_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}),
agg AS (
  SELECT experiment_id, count(*) AS n_runs,
         count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
         count(*) FILTER (WHERE status = 'FAILED') AS n_failed,
         count(*) FILTER (WHERE status = 'KILLED') AS n_killed,
         count(*) FILTER (WHERE status = 'RUNNING') AS n_running,
         count(DISTINCT user_name) AS n_users,
         min(start_time) AS first_start, max(end_time) AS last_end,
         sum(CASE WHEN status IN ('FINISHED','FAILED','KILLED') AND end_time IS NOT NULL
                  THEN floor((epoch_us(end_time) - epoch_us(start_time)) / 1000000) END)::BIGINT AS run_seconds
  FROM cur GROUP BY experiment_id)
SELECT e.experiment_id, trim(e.name, ' ' || chr(9) || chr(10) || chr(13)) AS name, e.lifecycle_stage,
       coalesce(n_runs, 0) AS n_runs, coalesce(n_finished, 0) AS n_finished,
       coalesce(n_failed, 0) AS n_failed, coalesce(n_killed, 0) AS n_killed,
       coalesce(n_running, 0) AS n_running, coalesce(n_users, 0) AS n_users,
       first_start, last_end, run_seconds
FROM experiments e LEFT JOIN agg USING (experiment_id)
"""

UPSERT_RUNS_SQL = CURRENT_RUNS_SQL

RUN_STATUS_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT run_id, upper(trim(status, ' ' || chr(9) || chr(10) || chr(13))) AS status, exported_at FROM runs),
fe AS (SELECT run_id, min(exported_at) AS first_end FROM s WHERE status IN ('FINISHED','FAILED','KILLED') GROUP BY run_id),
k AS (SELECT s.* FROM s LEFT JOIN fe USING (run_id)
      WHERE s.status <> 'RUNNING' OR fe.first_end IS NULL OR s.exported_at <= fe.first_end),
p AS (SELECT *, lag(status) OVER (PARTITION BY run_id ORDER BY exported_at, status) AS prev FROM k),
q AS (SELECT run_id, status, exported_at FROM p WHERE prev IS NULL OR prev <> status)
SELECT run_id, status, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY run_id ORDER BY exported_at, status) AS valid_to,
       lead(exported_at) OVER (PARTITION BY run_id ORDER BY exported_at, status) IS NULL AS is_current
FROM q
"""

USER_COMPUTE_USAGE_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL})
SELECT coalesce(user_name, 'unknown') AS user_name, CAST(date_trunc('month', start_time) AS DATE) AS month,
       count(*) AS runs, count(*) FILTER (WHERE status = 'FAILED') AS failed,
       coalesce(sum(CASE WHEN end_time IS NOT NULL THEN (epoch_us(end_time) - epoch_us(start_time)) / 3600000000.0 END), 0.0) AS run_hours
FROM cur GROUP BY 1, 2
"""

DAILY_FAILURE_RATE_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL})
SELECT experiment_id, CAST(end_time AS DATE) AS day, count(*) AS ended,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'KILLED') AS killed,
       (count(*) FILTER (WHERE status = 'FAILED') + count(*) FILTER (WHERE status = 'KILLED')) / count(*) AS failure_rate
FROM cur WHERE status IN ('FINISHED','FAILED','KILLED') AND end_time IS NOT NULL
GROUP BY 1, 2
"""

RUN_ANCESTRY_SQL = f"""
WITH RECURSIVE cur AS ({CURRENT_RUNS_SQL}),
links AS (
  SELECT c.run_id, CASE WHEN p.run_id IS NOT NULL THEN c.parent_run_id END AS parent
  FROM cur c LEFT JOIN cur p ON c.parent_run_id = p.run_id),
walk(run_id, node, depth) AS (
  SELECT run_id, run_id, 0 FROM links
  UNION ALL
  SELECT w.run_id, l.parent, w.depth + 1
  FROM walk w JOIN links l ON l.run_id = w.node
  WHERE l.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM links)),
ends AS (
  SELECT w.run_id, w.node, w.depth FROM walk w JOIN links l ON l.run_id = w.node WHERE l.parent IS NULL)
SELECT l.run_id, e.node AS root_run_id, CAST(e.depth AS INTEGER) AS depth
FROM links l LEFT JOIN ends e USING (run_id)
"""

RUN_CONCURRENCY_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}),
l AS (SELECT run_id, max(ts) AS last_ts FROM metrics GROUP BY 1),
s AS (SELECT run_id, start_time AS s, coalesce(end_time, last_ts) AS e FROM cur LEFT JOIN l USING (run_id)
      WHERE start_time < coalesce(end_time, last_ts)),
x AS (SELECT run_id, s, e, unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS d FROM s),
d AS (SELECT run_id, d, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e FROM x),
c AS (SELECT a.d, a.s AS instant, count(*) AS active FROM (SELECT DISTINCT d, s FROM d) a JOIN d b ON b.d = a.d AND b.s <= a.s AND a.s < b.e GROUP BY 1, 2),
p AS (SELECT d, max(active) AS peak, arg_min(instant, (-active, instant)) AS peak_at FROM c GROUP BY 1)
SELECT CAST(d.d AS DATE) AS day, count(*) AS runs, any_value(p.peak) AS peak, any_value(p.peak_at) AS peak_at,
       sum(epoch_us(d.e) - epoch_us(d.s)) / 3600000000.0 AS run_hours
FROM d JOIN p USING (d) GROUP BY 1
"""
