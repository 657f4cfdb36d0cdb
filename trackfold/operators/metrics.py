"""Metric history: latest values, summaries and cross-run comparisons.

The metric log is the largest table and one run can hold a tenth of it or
more, so every operator here aggregates with map-side partial aggregation
(``max(struct)`` for "latest", plain aggregates for summaries) and joins only
run-level results, which are orders of magnitude smaller than the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfold.functions import columns as C
from trackfold.functions import series
from trackfold.operators.runs import CURRENT_RUNS_SQL, current_runs

POINT_KEY = ("run_id", "key", "step", "ts", "value")


def metric_points(metrics: DataFrame) -> DataFrame:
    """Distinct metric points with their earliest arrival and number of copies.

    A point is (run_id, key, step with null as 0, ts, value); Spark groups NaN
    with NaN, so client retries of a diverged value collapse too.
    """
    return (
        metrics.select("run_id", "key", C.step_or_zero().alias("step"), "ts", "value", "received_at")
        .groupBy(*POINT_KEY)
        .agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))
    )


def _latest_struct():
    # Series order: greatest step (null as 0), then latest ts, then greatest value (NaN highest).
    return F.struct(C.step_or_zero().alias("step"), F.col("ts"), F.col("value"))


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Latest value of every key in every run: one row per (run_id, key)."""
    return (
        metrics.groupBy("run_id", "key")
        .agg(F.max(_latest_struct()).alias("p"))
        .select("run_id", "key", "p.value", "p.step", "p.ts")
    )


def latest_values_wide(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per run with one column per key holding its latest value.

    Filters the log to the requested keys at the scan, then resolves all keys
    in a single aggregate keyed by run_id.
    """
    keys = list(keys)
    m = metrics.filter(F.col("key").isin(*keys))
    aggs = [F.max(F.when(F.col("key") == k, _latest_struct())).alias(f"_l{i}") for i, k in enumerate(keys)]
    return m.groupBy("run_id").agg(*aggs).select(
        "run_id", *[F.col(f"_l{i}.value").alias(k) for i, k in enumerate(keys)]
    )


def metric_summary(metrics: DataFrame) -> DataFrame:
    """Per (run_id, key): counts of points, NaN and infinities, and finite-value moments."""
    pts = metric_points(metrics)
    fin = C.finite_or_null("value")
    return pts.groupBy("run_id", "key").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.count_if(C.is_infinite("value")).alias("n_inf"),
        F.min(fin).alias("min_value"),
        F.max(fin).alias("max_value"),
        F.avg(fin).alias("mean_value"),
        F.stddev_samp(fin).alias("stddev_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


DEFAULT_COMPARE_KEYS = ("val_loss", "val_accuracy", "val_auc", "val_rmse")


def compare_runs(runs: DataFrame, metrics: DataFrame, keys: Sequence[str] = DEFAULT_COMPARE_KEYS) -> DataFrame:
    """Active runs side by side, one column per chosen key's latest value."""
    cur = current_runs(runs, ["experiment_id", "run_name", "status", "lifecycle_stage"]).filter(
        F.col("lifecycle_stage") == "active"
    )
    wide = latest_values_wide(metrics, keys)
    return cur.select("run_id", "experiment_id", "run_name", "status").join(wide, "run_id", "left")


def _eligible_finished(runs: DataFrame) -> DataFrame:
    return current_runs(runs, ["experiment_id", "status", "lifecycle_stage"]).filter(
        (F.col("lifecycle_stage") == "active") & (F.col("status") == "FINISHED")
    )


def best_runs(
    runs: DataFrame, metrics: DataFrame, key: str = "val_auc", k: int = 5, maximise: bool = True
) -> DataFrame:
    """Top k active FINISHED runs per experiment by a key's finite latest value.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the exchange, so each task ships at most k rows per experiment.
    """
    lv = latest_values_wide(metrics, [key]).withColumnRenamed(key, "value")
    cand = _eligible_finished(runs).select("run_id", "experiment_id").join(lv, "run_id").filter(C.is_finite("value"))
    order = F.col("value").desc() if maximise else F.col("value").asc()
    w = Window.partitionBy("experiment_id").orderBy(order, F.col("run_id").asc())
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("experiment_id", F.col("rank").cast("int"), "run_id", "value")
    )


def search_runs(
    runs: DataFrame,
    params: DataFrame,
    metrics: DataFrame,
    metric: str = "val_auc",
    threshold: float = 0.8,
    param_key: str = "optimizer",
    param_value: str = "adam",
) -> DataFrame:
    """Active runs with latest ``metric`` > threshold and parameter ``param_key`` = value.

    Parameter values compare trimmed and case-sensitively; NaN never matches.
    Rows are numbered by descending metric, ties by run_id, with a balanced
    positional ranking rather than one global sort task.
    """
    cur = current_runs(runs, ["experiment_id", "lifecycle_stage"]).filter(F.col("lifecycle_stage") == "active").select("run_id", "experiment_id")
    lv = latest_values_wide(metrics, [metric])
    hits = lv.filter((F.col(metric) > F.lit(threshold)) & ~F.isnan(metric))
    p = (
        params.filter(F.col("key") == param_key)
        .select("run_id", C.strip("value").alias(param_key))
        .filter(F.col(param_key) == param_value)
        .distinct()
    )
    matched = cur.join(hits, "run_id").join(p, "run_id")
    ranked = series.positions(matched, [], [F.col(metric).desc(), F.col("run_id").asc()]).withColumnRenamed(series.POS, "position")
    return ranked.select("run_id", "experiment_id", metric, param_key, "position")


def param_summary(runs: DataFrame, params: DataFrame, metrics: DataFrame, metric: str = "val_auc") -> DataFrame:
    """Per parameter (key, trimmed value): finished runs using it and their scores."""
    counted = _eligible_finished(runs).select("run_id")
    p = params.select("run_id", "key", C.strip("value").alias("value")).distinct()
    lv = latest_values_wide(metrics, [metric]).select("run_id", C.finite_or_null(metric).alias("_m"))
    used = p.join(counted, "run_id", "left_semi").join(lv, "run_id", "left")
    return used.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count("_m").alias("n_scored"),
        F.avg("_m").alias("mean_metric"),
        F.max("_m").alias("max_metric"),
    )


def overfit_gap(metrics: DataFrame, train_key: str = "loss", val_key: str = "val_loss") -> DataFrame:
    """Per run logging both losses: latest train and validation loss, gap and ratio."""
    wide = latest_values_wide(metrics, [train_key, val_key]).filter(
        F.col(train_key).isNotNull() & F.col(val_key).isNotNull()
    )
    both = C.is_finite(train_key) & C.is_finite(val_key)
    return wide.select(
        "run_id",
        F.col(train_key).alias("train_loss"),
        F.col(val_key).alias("val_loss"),
        F.when(both, F.col(val_key) - F.col(train_key)).alias("gap"),
        F.when(both & (F.col(train_key) != 0), F.col(val_key) / F.col(train_key)).alias("ratio"),
    )


def retry_duplicates(metrics: DataFrame) -> DataFrame:
    """Per run with repeated points: rows, distinct points, repeats and the most copies of one point."""
    pts = metric_points(metrics)
    return (
        pts.groupBy("run_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("points"),
            F.max("copies").alias("max_copies"),
        )
        .withColumn("repeated_rows", F.col("rows") - F.col("points"))
        .filter(F.col("repeated_rows") > 0)
        .select("run_id", "rows", "points", "repeated_rows", "max_copies")
    )


def ingest_lateness(metrics: DataFrame, late_after_s: float = 3600.0) -> DataFrame:
    """Per day of arrival: points, late points (over an hour), share, worst delay, early points."""
    delay = C.seconds_between("ts", "received_at")
    return (
        metrics.select(C.day_of("received_at").alias("day"), delay.alias("d"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.count_if(F.col("d") > late_after_s).alias("late_points"),
            F.max("d").alias("max_delay_s"),
            F.count_if(F.col("d") < 0).alias("early_points"),
        )
        .withColumn("late_share", F.col("late_points") / F.col("points"))
        .select("day", "points", "late_points", "late_share", "max_delay_s", "early_points")
    )


def metric_volume_heavy_hitters(metrics: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Runs holding at least ``min_share`` of all metric rows.

    Counting rows per run is one partially aggregated pass, so the counts are
    exact (well inside the allowed error) and the total is their sum.
    """
    per_run = metrics.groupBy("run_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return _heavy_hitters(per_run, min_share)


def _heavy_hitters(per_run: DataFrame, min_share: float) -> DataFrame:
    # The grand total is a scalar subquery: computed once and inlined, so
    # the per-run counts are never gathered into one partition.
    total = per_run.agg(F.sum("approx_rows")).scalar()
    with_total = per_run.withColumn("_n", total)
    return with_total.filter(F.col("approx_rows") >= F.col("_n") * F.lit(min_share)).select(
        "run_id", "approx_rows", (F.col("approx_rows") / F.col("_n")).alias("share")
    )


def metric_series_sizes(metrics: DataFrame) -> DataFrame:
    """Per run and key: logged rows, distinct points, share of the whole log and chunks needed.

    Shows where the metric log is skewed and how many bounded chunks the
    series statistics cut each series into.  The log total is a scalar
    subquery, so the per-series rows are never gathered in one partition.
    """
    from trackfold.functions.series import CHUNK_ROWS

    rows = metrics.groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("rows"))
    points = metric_points(metrics).groupBy("run_id", "key").agg(F.count(F.lit(1)).alias("points"))
    total = metrics.agg(F.count(F.lit(1))).scalar()
    return rows.join(points, ["run_id", "key"]).select(
        "run_id",
        "key",
        "rows",
        "points",
        (F.col("rows") / total).alias("share_of_log"),
        F.ceil(F.col("points") / F.lit(CHUNK_ROWS)).cast("bigint").alias("chunks"),
    )


def approx_metric_quantiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per key: exact count of finite values and p50/p90/p99 within 1/accuracy rank error."""
    fin = metrics.filter(C.is_finite("value"))
    return fin.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select("key", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def stale_running_runs(
    runs: DataFrame, metrics: DataFrame, as_of: str = "2026-07-04 00:00:00", idle_hours: float = 6.0
) -> DataFrame:
    """Active runs still RUNNING whose last activity is over ``idle_hours`` before ``as_of``."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    cur = current_runs(runs).filter(
        (F.col("status") == "RUNNING") & (F.col("lifecycle_stage") == "active") & (F.col("start_time") <= as_of_ts)
    )
    last = (
        metrics.filter(F.col("received_at") <= as_of_ts)
        .groupBy("run_id")
        .agg(F.max("received_at").alias("_last"))
    )
    j = cur.join(last, "run_id", "left").withColumn("last_activity", F.coalesce("_last", "start_time"))
    j = j.withColumn("idle_hours", C.hours_between("last_activity", as_of_ts))
    return j.filter(F.col("idle_hours") > idle_hours).select(
        "run_id", "experiment_id", "user_name", "last_activity", "idle_hours"
    )


def sweep_rollup(runs: DataFrame, metrics: DataFrame, key: str = "val_loss", maximise: bool = False) -> DataFrame:
    """Per parent run: children, finished children and the best child by a key's latest value."""
    cur = current_runs(runs).filter(F.col("parent_run_id").isNotNull())
    lv = latest_values_wide(metrics, [key]).select("run_id", C.finite_or_null(key).alias("_v"))
    kids = cur.select("run_id", "parent_run_id", "status").join(lv, "run_id", "left")
    ordered = -F.col("_v") if maximise else F.col("_v")
    best = F.min(F.when(F.col("_v").isNotNull(), F.struct(ordered.alias("o"), F.col("run_id"), F.col("_v"))))
    return kids.groupBy("parent_run_id").agg(
        F.count(F.lit(1)).alias("n_children"),
        F.count_if(F.col("status") == "FINISHED").alias("n_finished"),
        best.alias("_b"),
    ).select(
        "parent_run_id", "n_children", "n_finished",
        F.col("_b.run_id").alias("best_child_run_id"), F.col("_b._v").alias("best_value"),
    )


def repeated_configs(runs: DataFrame, params: DataFrame, metrics: DataFrame, metric: str = "val_auc", ignore_key: str = "seed") -> DataFrame:
    """Runs of one experiment sharing a configuration apart from the seed, with metric spread."""
    active = current_runs(runs, ["experiment_id", "lifecycle_stage"]).filter(F.col("lifecycle_stage") == "active").select("run_id", "experiment_id")
    pairs = params.filter(F.col("key") != ignore_key).select("run_id", "key", C.strip("value").alias("value"))
    config = pairs.groupBy("run_id").agg(
        F.array_sort(F.collect_set(F.struct("key", "value"))).alias("config")
    )
    lv = latest_values_wide(metrics, [metric]).select("run_id", C.finite_or_null(metric).alias("_m"))
    j = active.join(config, "run_id").join(lv, "run_id", "left")
    return (
        j.groupBy("experiment_id", "config")
        .agg(
            F.array_sort(F.collect_list("run_id")).alias("run_ids"),
            F.count(F.lit(1)).alias("n_runs"),
            F.count("_m").alias("n_scored"),
            F.avg("_m").alias("mean_val_auc"),
            F.stddev_samp("_m").alias("stddev_val_auc"),
        )
        .filter(F.col("n_runs") >= 2)
        .select("experiment_id", "run_ids", "n_runs", "n_scored", "mean_val_auc", "stddev_val_auc")
    )


def param_metric_correlation(runs: DataFrame, params: DataFrame, metrics: DataFrame, metric: str = "val_auc") -> DataFrame:
    """Per experiment and numeric parameter: Pearson correlation with the metric across finished runs."""
    fin = _eligible_finished(runs).select("run_id", "experiment_id")
    nums = (
        params.select("run_id", "key", C.parse_number(C.strip("value")).alias("x"))
        .filter(F.col("x").isNotNull() & C.is_finite("x"))
        .distinct()
    )
    lv = latest_values_wide(metrics, [metric]).select("run_id", C.finite_or_null(metric).alias("y")).filter(F.col("y").isNotNull())
    j = fin.join(nums, "run_id").join(lv, "run_id")
    agg = j.groupBy("experiment_id", "key").agg(
        F.count(F.lit(1)).alias("n"),
        C.pearson("x", "y").alias("_r"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
    )
    ok = (F.col("n") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("experiment_id", "key", "n", F.when(ok, F.col("_r")).alias("pearson"))


def pareto_front(runs: DataFrame, metrics: DataFrame, gain: str = "val_auc", cost: str = "epoch_time_s") -> DataFrame:
    """Per experiment, candidates not dominated on (higher gain, lower cost).

    Instead of comparing all pairs, candidates are reduced to the best cost
    per distinct gain, and a running minimum over descending gains (computed
    in bounded chunks, so a huge experiment is not sorted in one task) gives
    the best cost among strictly better gains; a run is on the front when its cost
    beats that and equals the best cost at its own gain.
    """
    lv = latest_values_wide(metrics, [gain, cost])
    cand = (
        _eligible_finished(runs).select("run_id", "experiment_id")
        .join(lv, "run_id")
        .filter(C.is_finite(gain) & C.is_finite(cost))
    )
    at_gain = cand.groupBy("experiment_id", gain).agg(F.min(cost).alias("_best_cost"))
    # Running minimum over descending gains, in bounded chunks per experiment.
    ordered = series.number(at_gain, ["experiment_id"], [F.col(gain).desc()])
    at_gain = series.running(
        ordered, ["experiment_id"], [("_better_cost", "min", F.col("_best_cost"))], inclusive=False
    ).drop(series.POS, series.CHUNK, series.HALO)
    j = cand.join(at_gain, ["experiment_id", gain])
    keep = (F.col(cost) == F.col("_best_cost")) & (
        F.col("_better_cost").isNull() | (F.col("_better_cost") > F.col(cost))
    )
    return j.filter(keep).select("experiment_id", "run_id", gain, cost)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

LATEST_METRIC_POINT_SQL = """
SELECT run_id, key, value, step, ts FROM (
  SELECT run_id, key, value, coalesce(step, 0) AS step, ts,
         row_number() OVER (PARTITION BY run_id, key ORDER BY coalesce(step, 0) DESC, ts DESC, value DESC) AS rn
  FROM metrics) WHERE rn = 1
"""

LATEST_METRICS_SQL = LATEST_METRIC_POINT_SQL

METRIC_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT run_id, key, coalesce(step, 0) AS step, ts, value FROM metrics),
f AS (SELECT *, CASE WHEN isfinite(value) THEN value END AS fv FROM p)
SELECT run_id, key, count(*) AS n_points,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       count(*) FILTER (WHERE isinf(value)) AS n_inf,
       min(fv) AS min_value, max(fv) AS max_value, avg(fv) AS mean_value,
       stddev_samp(fv) AS stddev_value, min(ts) AS first_ts, max(ts) AS last_ts
FROM f GROUP BY run_id, key
"""

COMPARE_RUNS_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}), lv AS ({LATEST_METRIC_POINT_SQL})
SELECT c.run_id, c.experiment_id, c.run_name, c.status,
       (SELECT value FROM lv WHERE lv.run_id = c.run_id AND lv.key = 'val_loss') AS val_loss,
       (SELECT value FROM lv WHERE lv.run_id = c.run_id AND lv.key = 'val_accuracy') AS val_accuracy,
       (SELECT value FROM lv WHERE lv.run_id = c.run_id AND lv.key = 'val_auc') AS val_auc,
       (SELECT value FROM lv WHERE lv.run_id = c.run_id AND lv.key = 'val_rmse') AS val_rmse
FROM cur c WHERE c.lifecycle_stage = 'active'
"""

BEST_RUNS_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}), lv AS ({LATEST_METRIC_POINT_SQL}),
c AS (SELECT cur.experiment_id, cur.run_id, lv.value FROM cur JOIN lv ON lv.run_id = cur.run_id AND lv.key = 'val_auc'
      WHERE cur.lifecycle_stage = 'active' AND cur.status = 'FINISHED' AND isfinite(lv.value)),
r AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY value DESC, run_id ASC) AS rank FROM c)
SELECT experiment_id, CAST(rank AS INTEGER) AS rank, run_id, value FROM r WHERE rank <= 5
"""

SEARCH_RUNS_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}), lv AS ({LATEST_METRIC_POINT_SQL}),
p AS (SELECT DISTINCT run_id, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS optimizer FROM params WHERE key = 'optimizer'),
m AS (SELECT cur.run_id, cur.experiment_id, lv.value AS val_auc, p.optimizer
      FROM cur JOIN lv ON lv.run_id = cur.run_id AND lv.key = 'val_auc'
      JOIN p ON p.run_id = cur.run_id
      WHERE cur.lifecycle_stage = 'active' AND lv.value > 0.8 AND NOT isnan(lv.value) AND p.optimizer = 'adam')
SELECT run_id, experiment_id, val_auc, optimizer,
       row_number() OVER (ORDER BY val_auc DESC, run_id ASC) AS position
FROM m
"""

PARAM_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}), lv AS ({LATEST_METRIC_POINT_SQL}),
p AS (SELECT DISTINCT run_id, key, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS value FROM params),
u AS (SELECT p.key, p.value, CASE WHEN isfinite(lv.value) THEN lv.value END AS m
      FROM p JOIN cur ON cur.run_id = p.run_id AND cur.lifecycle_stage = 'active' AND cur.status = 'FINISHED'
      LEFT JOIN lv ON lv.run_id = p.run_id AND lv.key = 'val_auc')
SELECT key, value, count(*) AS n_runs, count(m) AS n_scored, avg(m) AS mean_metric, max(m) AS max_metric
FROM u GROUP BY key, value
"""

OVERFIT_GAP_SQL = f"""
WITH lv AS ({LATEST_METRIC_POINT_SQL}),
w AS (SELECT a.run_id, a.value AS train_loss, b.value AS val_loss
      FROM lv a JOIN lv b ON a.run_id = b.run_id AND a.key = 'loss' AND b.key = 'val_loss')
SELECT run_id, train_loss, val_loss,
       CASE WHEN isfinite(train_loss) AND isfinite(val_loss) THEN val_loss - train_loss END AS gap,
       CASE WHEN isfinite(train_loss) AND isfinite(val_loss) AND train_loss <> 0 THEN val_loss / train_loss END AS ratio
FROM w
"""

RETRY_DUPLICATES_SQL = """
WITH p AS (SELECT run_id, key, coalesce(step, 0) AS step, ts, value, count(*) AS copies
           FROM metrics GROUP BY run_id, key, coalesce(step, 0), ts, value)
SELECT run_id, sum(copies)::BIGINT AS rows, count(*) AS points, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       max(copies) AS max_copies
FROM p GROUP BY run_id HAVING sum(copies) > count(*)
"""

INGEST_LATENESS_SQL = """
WITH d AS (SELECT CAST(received_at AS DATE) AS day, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS d FROM metrics)
SELECT day, count(*) AS points, count(*) FILTER (WHERE d > 3600) AS late_points,
       count(*) FILTER (WHERE d > 3600) / count(*) AS late_share,
       max(d) AS max_delay_s, count(*) FILTER (WHERE d < 0) AS early_points
FROM d GROUP BY day
"""

STALE_RUNNING_RUNS_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}),
l AS (SELECT run_id, max(received_at) AS last FROM metrics WHERE received_at <= TIMESTAMP '2026-07-04 00:00:00' GROUP BY run_id),
j AS (SELECT c.run_id, c.experiment_id, c.user_name, coalesce(l.last, c.start_time) AS last_activity
      FROM cur c LEFT JOIN l USING (run_id)
      WHERE c.status = 'RUNNING' AND c.lifecycle_stage = 'active' AND c.start_time <= TIMESTAMP '2026-07-04 00:00:00')
SELECT run_id, experiment_id, user_name, last_activity,
       (epoch_us(TIMESTAMP '2026-07-04 00:00:00') - epoch_us(last_activity)) / 3600000000.0 AS idle_hours
FROM j WHERE (epoch_us(TIMESTAMP '2026-07-04 00:00:00') - epoch_us(last_activity)) / 3600000000.0 > 6
"""

SWEEP_ROLLUP_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}), lv AS ({LATEST_METRIC_POINT_SQL}),
k AS (SELECT c.run_id, c.parent_run_id, c.status, CASE WHEN isfinite(lv.value) THEN lv.value END AS v
      FROM cur c LEFT JOIN lv ON lv.run_id = c.run_id AND lv.key = 'val_loss' WHERE c.parent_run_id IS NOT NULL),
b AS (SELECT parent_run_id, run_id, v, row_number() OVER (PARTITION BY parent_run_id ORDER BY v ASC, run_id ASC) AS rn
      FROM k WHERE v IS NOT NULL)
SELECT k.parent_run_id, count(*) AS n_children, count(*) FILTER (WHERE status = 'FINISHED') AS n_finished,
       any_value(b.run_id) AS best_child_run_id, any_value(b.v) AS best_value
FROM k LEFT JOIN b ON b.parent_run_id = k.parent_run_id AND b.rn = 1
GROUP BY k.parent_run_id
"""

REPEATED_CONFIGS_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}), lv AS ({LATEST_METRIC_POINT_SQL}),
p AS (SELECT DISTINCT run_id, key, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS value FROM params WHERE key <> 'seed'),
cfg AS (SELECT run_id, list_sort(list({{'key': key, 'value': value}})) AS config FROM p GROUP BY run_id),
j AS (SELECT c.experiment_id, c.run_id, cfg.config, CASE WHEN isfinite(lv.value) THEN lv.value END AS m
      FROM cur c JOIN cfg USING (run_id) LEFT JOIN lv ON lv.run_id = c.run_id AND lv.key = 'val_auc'
      WHERE c.lifecycle_stage = 'active')
SELECT experiment_id, list_sort(list(run_id)) AS run_ids, count(*) AS n_runs, count(m) AS n_scored,
       avg(m) AS mean_val_auc, stddev_samp(m) AS stddev_val_auc
FROM j GROUP BY experiment_id, config HAVING count(*) >= 2
"""

PARETO_FRONT_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}), lv AS ({LATEST_METRIC_POINT_SQL}),
c AS (SELECT cur.experiment_id, cur.run_id, a.value AS val_auc, t.value AS epoch_time_s
      FROM cur JOIN lv a ON a.run_id = cur.run_id AND a.key = 'val_auc'
      JOIN lv t ON t.run_id = cur.run_id AND t.key = 'epoch_time_s'
      WHERE cur.lifecycle_stage = 'active' AND cur.status = 'FINISHED' AND isfinite(a.value) AND isfinite(t.value))
SELECT x.experiment_id, x.run_id, x.val_auc, x.epoch_time_s FROM c x
WHERE NOT EXISTS (SELECT 1 FROM c y WHERE y.experiment_id = x.experiment_id
                  AND y.val_auc >= x.val_auc AND y.epoch_time_s <= x.epoch_time_s
                  AND (y.val_auc > x.val_auc OR y.epoch_time_s < x.epoch_time_s))
"""

HEAVY_HITTERS_SQL = """
WITH c AS (SELECT run_id, count(*) AS approx_rows FROM metrics GROUP BY run_id),
t AS (SELECT sum(approx_rows) AS n FROM c)
SELECT run_id, approx_rows, approx_rows / n AS share FROM c, t WHERE approx_rows >= 0.01 * n
"""

PARAM_METRIC_CORRELATION_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}), lv AS ({LATEST_METRIC_POINT_SQL}),
n AS (SELECT DISTINCT run_id, key, CAST(trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) AS x FROM params
      WHERE regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(13)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')),
j AS (SELECT cur.experiment_id, n.key, n.x, lv.value AS y FROM cur JOIN n USING (run_id)
      JOIN lv ON lv.run_id = cur.run_id AND lv.key = 'val_auc'
      WHERE cur.lifecycle_stage = 'active' AND cur.status = 'FINISHED' AND isfinite(lv.value) AND isfinite(n.x))
SELECT experiment_id, key, count(*) AS n,
       CASE WHEN count(*) >= 3 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS pearson
FROM j GROUP BY experiment_id, key
"""

METRIC_SERIES_SIZES_SQL = """
WITH r AS (SELECT run_id, key, count(*) AS rows FROM metrics GROUP BY 1, 2),
p AS (SELECT run_id, key, count(*) AS points
      FROM (SELECT DISTINCT run_id, key, coalesce(step, 0) AS step, ts, value FROM metrics) GROUP BY 1, 2)
SELECT r.run_id, r.key, r.rows, p.points, r.rows / (SELECT count(*) FROM metrics) AS share_of_log,
       CAST(ceil(p.points / 1000000) AS BIGINT) AS chunks
FROM r JOIN p USING (run_id, key)
"""
