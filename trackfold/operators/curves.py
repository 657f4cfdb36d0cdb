"""Training-curve analysis over metric series.

A series is one run's distinct points for one key, ordered by step (null as
0), then ts, then value.  Order-dependent statistics (trailing means,
running bests, gaps, smoothing) never sort a whole series in one task: points
are numbered along their series from range-partitioned buckets and windows
run inside bounded chunks of positions (``trackfold.functions.series``).
Reductions that only need a series' extreme or first point (time to best,
first divergence) are plain aggregates over ``struct`` orderings, which keep
the map-side partial step.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from trackfold.functions import columns as C
from trackfold.functions import series as S
from trackfold.functions.ranking import join_on
from trackfold.operators.metrics import metric_points

SERIES = ("run_id", "key")
ORDER = ("step", "ts", "value")


def _points(metrics: DataFrame) -> DataFrame:
    return metric_points(metrics).select(*SERIES, *ORDER)


def _numbered(metrics: DataFrame, build=None, group=SERIES, order=ORDER, halo: int = 0) -> DataFrame:
    """Points built from ``metrics`` (distinct points by default) numbered along their series."""
    return S.number((build or _points)(metrics), group, order, halo)


def learning_curve(metrics: DataFrame, width: int = 5) -> DataFrame:
    """Every point with the trailing mean of finite values over ``width`` points and the best so far."""
    fin = C.finite_or_null("value")
    low = C.lower_is_better("key")
    d = _numbered(metrics, halo=width - 1)
    d = d.withColumn("trailing_mean", F.avg(fin).over(S.chunk_window(SERIES).rowsBetween(-(width - 1), 0)))
    d = d.filter(~F.col(S.HALO))
    d = S.running(d, SERIES, [("_lo", "min", F.when(low, fin)), ("_hi", "max", F.when(~low, fin))])
    return d.select(
        *SERIES, *ORDER, "trailing_mean", F.when(low, F.col("_lo")).otherwise(F.col("_hi")).alias("best_so_far")
    )


def _finite_points_by_run(metrics: DataFrame) -> DataFrame:
    return _points(metrics).filter(C.is_finite("value")).drop("key")


def early_stopping_candidates(metrics: DataFrame, key: str = "val_loss", patience: int = 10) -> DataFrame:
    """Runs whose ``key`` (lower is better) went ``patience`` finite points without improving.

    A point improves when it is strictly below every earlier finite value.
    The stretch since the last improvement is a difference of positions, so
    the first point where it reaches ``patience`` marks where patience ran out.
    """
    d = _numbered(metrics.filter(F.col("key") == key), _finite_points_by_run, group=("run_id",))
    d = S.running(d, ["run_id"], [("_prev_min", "min", F.col("value"))], inclusive=False)
    d = d.withColumn("_imp", F.col("_prev_min").isNull() | (F.col("value") < F.col("_prev_min")))
    last = F.when(F.col("_imp"), F.struct(F.col(S.POS).alias("rn"), "step", "value"))
    d = S.running(d, ["run_id"], [("_last", "max", last)])
    stops = d.filter(F.col(S.POS) - F.col("_last.rn") == patience)
    first = stops.groupBy("run_id").agg(
        F.min(F.struct(S.POS, F.col("_last.step").alias("best_step"), F.col("_last.value").alias("best_value"), F.col("step").alias("stop_step"))).alias("s")
    )
    return first.select("run_id", "s.best_step", "s.best_value", "s.stop_step")


def divergence_points(metrics: DataFrame, blow_up_factor: float = 10.0) -> DataFrame:
    """First point per series that is NaN/infinite, or a loss above 10x its earlier finite minimum.

    Only losses need their order.  Copies of a point change neither a minimum
    nor which point is first, so they are not removed.
    """
    raw = metrics.select(*SERIES, C.step_or_zero().alias("step"), "ts", "value")
    loss = F.coalesce(F.col("key").contains("loss"), F.lit(False))
    d = S.running(_numbered(raw.filter(loss), lambda m: m), SERIES, [("_prev_min", "min", C.finite_or_null("value"))], inclusive=False)
    prev_min = F.col("_prev_min")
    reason = F.when(~C.is_finite("value"), F.lit("non_finite")).when(
        (prev_min > 0) & (F.col("value") > F.lit(blow_up_factor) * prev_min),
        F.lit("blow_up"),
    )
    others = raw.filter(~loss & ~C.is_finite("value")).withColumn("reason", F.lit("non_finite"))
    flagged = d.select(*SERIES, *ORDER, reason.alias("reason")).filter(F.col("reason").isNotNull()).unionByName(others)
    first = flagged.groupBy(*SERIES).agg(F.min(F.struct(*ORDER, "reason")).alias("p"))
    return first.select(*SERIES, "p.step", "p.ts", "p.value", "p.reason")


def step_gaps(metrics: DataFrame) -> DataFrame:
    """Ranges of steps never logged between consecutive logged steps of each series.

    A step that was logged twice follows itself without a gap, so copies may stay.
    """
    d = _numbered(
        metrics.filter(F.col("step").isNotNull()),
        lambda m: m.select(*SERIES, "step"),
        order=("step",),
        halo=1,
    )
    d = d.withColumn("_prev", F.lag("step").over(S.chunk_window(SERIES))).filter(~F.col(S.HALO))
    g = d.filter(F.col("step") - F.col("_prev") > 1)
    return g.select(
        *SERIES,
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("step") - 1).alias("gap_end"),
        (F.col("step") - F.col("_prev") - 1).alias("missing"),
    )


def time_to_best(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Per series with a finite value: best value, where it was first reached, and how long it took.

    Points are put in order over range partitions, so that a long series spans
    several.  Each partition tells for each of its series how many points it
    has and which is the best; only those few rows are put together.  Points are
    shuffled before copies are dropped, as a large split of the log would hold
    all its distinct points in memory.
    """
    part, row = F.col("_part"), F.col("_row")
    points = metrics.select(*SERIES, C.step_or_zero().alias("step"), "ts", "value").repartition(*SERIES, "step", "ts").distinct()
    ranged = points.repartitionByRange(*SERIES, *ORDER).withColumn("_part", F.spark_partition_id())
    d = ranged.sortWithinPartitions(*SERIES, part, *ORDER).withColumn("_row", F.monotonically_increasing_id())
    # the lower the better for every key; of equal values the first in order
    score = F.when(C.lower_is_better("key"), F.col("value")).otherwise(-F.col("value")).alias("score")
    parts = d.groupBy(*SERIES, "_part").agg(
        F.min(row).alias("_first"), F.count(F.lit(1)).alias("_n"), F.min(F.when(C.is_finite("value"), F.struct(score, "_row", "value", "step", "ts"))).alias("p")
    )
    earlier = F.sum("_n").over(Window.partitionBy(*SERIES).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    placed = parts.withColumn("_before", F.coalesce(earlier, F.lit(0)) + F.col("p._row") - F.col("_first")).filter(F.col("p").isNotNull())
    best = placed.groupBy(*SERIES).agg(F.min(F.struct("p", "_before")).alias("b")).select(
        *SERIES, F.col("b.p.value").alias("best_value"), F.col("b.p.step").alias("best_step"), F.col("b.p.ts").alias("best_ts"), F.col("b._before").alias("points_to_best")
    )
    start = runs.groupBy("run_id").agg(F.max(F.struct("exported_at", "start_time")).alias("s")).select(
        "run_id", F.col("s.start_time").alias("_start")
    )
    out = best.join(start, "run_id", "left")
    return out.select(
        *SERIES,
        "best_value",
        "best_step",
        "best_ts",
        C.whole_seconds_between("_start", "best_ts").alias("seconds_to_best"),
        F.col("points_to_best").cast("bigint").alias("points_to_best"),
    )


def _smoothed_in_chunks(points: DataFrame, weight: float) -> DataFrame:
    """Add ``_local``: the smoothed value that each chunk would give if all before it were zero."""

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = 0.0
        for batch in batches:
            out = []
            for value, position, place in zip(*(batch.column(c).to_pylist() for c in ("value", S.POS, "_place"))):
                own = value if position == 1 else (1.0 - weight) * value
                last = own if place == 0 else weight * last + own
                out.append(last)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.float64())], [*batch.schema.names, "_local"])

    placed = points.withColumn("_place", F.pmod(F.col(S.POS) - 1, F.lit(S.CHUNK_ROWS)))
    placed = placed.repartition(*SERIES, S.CHUNK).sortWithinPartitions(*SERIES, S.CHUNK, S.POS)
    return placed.mapInArrow(smooth, StructType([*placed.schema.fields, StructField("_local", DoubleType())]))


def smoothed_history(metrics: DataFrame, weight: float = 0.6) -> DataFrame:
    """Exponentially smoothed value of every point; non-finite points get null.

    s = a * s_prev + (1 - a) * v over finite points.  Chunks of a series are
    smoothed side by side, each from zero.  What the chunks before would have
    added decays by ``a`` per point, so it is carried over from one chunk's end
    to the next and added to every point.
    """
    a = F.lit(float(weight))
    pts = _points(metrics)
    local = _smoothed_in_chunks(_numbered(metrics, lambda m: _points(m).filter(C.is_finite("value"))), weight)
    ends = local.groupBy(*SERIES, S.CHUNK).agg(F.max_by("_local", S.POS).alias("end"), F.count(F.lit(1)).alias("n"))
    chunks = ends.groupBy(*SERIES).agg(F.sort_array(F.collect_list(F.struct(S.CHUNK, "end", "n"))).alias("_chunks"))
    # Carried into each chunk: a fold over the chunks before it, of which even a very long series has few.
    carried = F.aggregate(
        F.filter("_chunks", lambda c: c[S.CHUNK] < F.col("_before")), F.lit(0.0), lambda s, c: c["end"] + s * F.pow(a, c["n"])
    )
    each = chunks.select(*SERIES, "_chunks", F.explode(F.transform("_chunks", lambda c: c[S.CHUNK])).alias("_before"))
    carry = each.select(*SERIES, F.col("_before").alias(S.CHUNK), carried.alias("_carry"))
    smoothed = F.col("_local") + F.col("_carry") * F.pow(a, F.col("_place") + 1)
    done = join_on(local, carry, [*SERIES, S.CHUNK]).select(*SERIES, *ORDER, smoothed.alias("smoothed"))
    rest = pts.filter(~C.is_finite("value")).select(*SERIES, *ORDER, F.lit(None).cast("double").alias("smoothed"))
    return done.unionByName(rest)


def metric_anomalies(metrics: DataFrame, lookback: int = 20, z_limit: float = 4.0) -> DataFrame:
    """Finite points more than ``z_limit`` standard deviations from their previous ``lookback`` finite points."""
    d = _numbered(metrics, lambda m: _points(m).filter(C.is_finite("value")), halo=lookback)
    w = S.chunk_window(SERIES).rowsBetween(-lookback, -1)
    j = d.select(
        *SERIES,
        *ORDER,
        S.HALO,
        F.count("value").over(w).alias("_n"),
        F.avg("value").over(w).alias("mean_prev"),
        F.stddev_samp("value").over(w).alias("std_prev"),
    ).filter(~F.col(S.HALO))
    j = j.filter((F.col("_n") == lookback) & (F.col("std_prev") > 0)).withColumn(
        "z", (F.col("value") - F.col("mean_prev")) / F.col("std_prev")
    )
    return j.filter(F.abs("z") > z_limit).select(*SERIES, *ORDER, "mean_prev", "std_prev", "z")


def _latest_per_step(metrics: DataFrame) -> DataFrame:
    """One point per series and step (null as 0): the latest ts, then greatest value."""
    return (
        metrics.groupBy(*SERIES, C.step_or_zero().alias("step"))
        .agg(F.max(F.struct("ts", "value")).alias("p"))
        .select(*SERIES, "step", "p.ts", "p.value")
    )


def downsampled_history(metrics: DataFrame, max_points: int = 100) -> DataFrame:
    """At most ``max_points`` evenly spread steps per series, first and last included.

    The j-th of n distinct steps is kept when j - 1 = floor(i * (n - 1) / (m - 1))
    for some i; the smallest candidate i is ceil((j - 1)(m - 1) / (n - 1)), so
    membership is integer arithmetic per row.
    """
    numbered = _numbered(metrics, _latest_per_step, order=("step",))
    sizes = numbered.groupBy(*SERIES).agg(F.max(S.POS).alias("_n"))
    d = join_on(numbered, sizes, list(SERIES))
    d = d.withColumnRenamed(S.POS, "_j")
    m1 = max_points - 1
    jm1 = F.col("_j") - 1
    n1 = F.col("_n") - 1
    i_min = F.floor((jm1 * m1 + n1 - 1) / n1)
    hit = (F.floor(i_min * n1 / m1) == jm1) & (i_min <= m1)
    return d.filter((F.col("_n") <= max_points) | hit).select(*SERIES, "step", "ts", "value")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

_POINTS_SQL = "SELECT DISTINCT run_id, key, coalesce(step, 0) AS step, ts, value FROM metrics"

LEARNING_CURVE_SQL = f"""
WITH p AS ({_POINTS_SQL}),
f AS (SELECT *, CASE WHEN isfinite(value) THEN value END AS fv,
             (key LIKE '%loss%' OR key LIKE '%rmse%' OR key LIKE '%mae%') AS low FROM p)
SELECT run_id, key, step, ts, value,
       avg(fv) OVER (PARTITION BY run_id, key ORDER BY step, ts, value ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS trailing_mean,
       CASE WHEN low THEN min(fv) OVER (PARTITION BY run_id, key ORDER BY step, ts, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            ELSE max(fv) OVER (PARTITION BY run_id, key ORDER BY step, ts, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS best_so_far
FROM f
"""

DIVERGENCE_POINTS_SQL = f"""
WITH p AS ({_POINTS_SQL}),
f AS (SELECT *, min(CASE WHEN isfinite(value) THEN value END) OVER (
                  PARTITION BY run_id, key ORDER BY step, ts, value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM p),
r AS (SELECT *, CASE WHEN NOT isfinite(value) THEN 'non_finite'
                     WHEN key LIKE '%loss%' AND pm > 0 AND value > 10 * pm THEN 'blow_up' END AS reason FROM f),
o AS (SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY step, ts, value) AS rn FROM r WHERE reason IS NOT NULL)
SELECT run_id, key, step, ts, value, reason FROM o WHERE rn = 1
"""

STEP_GAPS_SQL = """
WITH s AS (SELECT DISTINCT run_id, key, step FROM metrics WHERE step IS NOT NULL),
l AS (SELECT *, lag(step) OVER (PARTITION BY run_id, key ORDER BY step) AS prev FROM s)
SELECT run_id, key, prev + 1 AS gap_start, step - 1 AS gap_end, step - prev - 1 AS missing
FROM l WHERE step - prev > 1
"""

TIME_TO_BEST_SQL = f"""
WITH p AS ({_POINTS_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY step, ts, value) - 1 AS before,
             (key LIKE '%loss%' OR key LIKE '%rmse%' OR key LIKE '%mae%') AS low FROM p),
b AS (SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY CASE WHEN low THEN value ELSE -value END, step, ts) AS rn
      FROM o WHERE isfinite(value)),
s AS (SELECT run_id, arg_max(start_time, exported_at) AS st FROM runs GROUP BY run_id)
SELECT b.run_id, b.key, b.value AS best_value, b.step AS best_step, b.ts AS best_ts,
       CAST(floor((epoch_us(b.ts) - epoch_us(s.st)) / 1000000) AS BIGINT) AS seconds_to_best, b.before AS points_to_best
FROM b LEFT JOIN s USING (run_id) WHERE b.rn = 1
"""

METRIC_ANOMALIES_SQL = f"""
WITH p AS ({_POINTS_SQL}),
f AS (SELECT * FROM p WHERE isfinite(value)),
w AS (SELECT *, count(value) OVER x AS n, avg(value) OVER x AS mean_prev, stddev_samp(value) OVER x AS std_prev
      FROM f WINDOW x AS (PARTITION BY run_id, key ORDER BY step, ts, value ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT run_id, key, step, ts, value, mean_prev, std_prev, (value - mean_prev) / std_prev AS z
FROM w WHERE n = 20 AND std_prev > 0 AND abs((value - mean_prev) / std_prev) > 4
"""

DOWNSAMPLED_HISTORY_SQL = """
WITH s AS (SELECT run_id, key, coalesce(step, 0) AS step, ts, value,
                  row_number() OVER (PARTITION BY run_id, key, coalesce(step, 0) ORDER BY ts DESC, value DESC) AS rn
           FROM metrics),
d AS (SELECT run_id, key, step, ts, value,
             count(*) OVER (PARTITION BY run_id, key) AS n,
             row_number() OVER (PARTITION BY run_id, key ORDER BY step) AS j
      FROM s WHERE rn = 1)
SELECT run_id, key, step, ts, value FROM d
WHERE n <= 100 OR (j - 1) IN (SELECT floor(i * (n - 1) / 99) FROM range(0, 100) t(i))
"""

EARLY_STOPPING_CANDIDATES_SQL = f"""
WITH p AS ({_POINTS_SQL}),
f AS (SELECT run_id, step, ts, value FROM p WHERE key = 'val_loss' AND isfinite(value)),
o AS (SELECT *, row_number() OVER w AS rn,
             min(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM f WINDOW w AS (PARTITION BY run_id ORDER BY step, ts, value)),
i AS (SELECT *, pm IS NULL OR value < pm AS imp FROM o),
l AS (SELECT *, max(CASE WHEN imp THEN rn END) OVER (PARTITION BY run_id ORDER BY step, ts, value
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp FROM i),
s AS (SELECT l.run_id, l.rn, l.step AS stop_step, l.last_imp FROM l WHERE l.rn - l.last_imp = 10),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY rn) AS k FROM s) WHERE k = 1)
SELECT first.run_id, i.step AS best_step, i.value AS best_value, first.stop_step
FROM first JOIN i ON i.run_id = first.run_id AND i.rn = first.last_imp
"""

# The exact recurrence, one position per step of the recursion.
SMOOTHED_HISTORY_SQL = f"""
WITH RECURSIVE p AS ({_POINTS_SQL}),
f AS (SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY step, ts, value) AS rn
      FROM p WHERE isfinite(value)),
s(run_id, key, rn, step, ts, value, smoothed) AS (
  SELECT run_id, key, rn, step, ts, value, value FROM f WHERE rn = 1
  UNION ALL
  SELECT f.run_id, f.key, f.rn, f.step, f.ts, f.value, s.smoothed * 0.6 + f.value * (1 - 0.6)
  FROM s JOIN f ON f.run_id = s.run_id AND f.key = s.key AND f.rn = s.rn + 1)
SELECT run_id, key, step, ts, value, smoothed FROM s
UNION ALL
SELECT run_id, key, step, ts, value, CAST(NULL AS DOUBLE) AS smoothed FROM p WHERE NOT isfinite(value)
"""
