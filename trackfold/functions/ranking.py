"""Exact rank statistics that stay balanced when one group is huge.

A plain window ``partitionBy(group).orderBy(score)`` sorts a whole group in a
single task; if one model or run holds a third of all rows that task is the
job.  The helpers here split each group by a monotone bucket of the ordering
value first.  Per-bucket counts are tiny (groups x buckets rows), so a prefix
sum over them gives every bucket's starting rank; the remaining ordering work
happens inside (group, bucket) partitions, which are small.  All results are
exact: buckets only decide where the work runs, never the answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackfold.functions.columns import col

# Bucket resolution for values spread evenly over [0, 1] (hashes).
UNIT_BUCKETS = 4096
# Buckets per halving of a score's distance from 0 or 1, so that scores crowded near an end still spread.
PER_HALVING = 1 << 16
# Buckets per doubling for values of unknown range (delays, latencies).
PER_OCTAVE = 1 << 14


def unit_bucket(c: str | Column, buckets: int = UNIT_BUCKETS, descending: bool = False) -> Column:
    """Monotone bucket of a value expected in [0, 1]; outliers and NaN go to the ends."""
    v = col(c)
    b = F.least(F.greatest(F.floor(v * F.lit(float(buckets))), F.lit(0)), F.lit(buckets - 1))
    b = F.when(F.isnan(v), F.lit(buckets - 1)).otherwise(b).cast("int")
    return (F.lit(buckets - 1) - b) if descending else b


def score_bucket(c: str | Column, per_halving: int = PER_HALVING) -> Column:
    """Monotone bucket of a score in [0, 1], finer the nearer it is to 0 or 1; outliers and NaN go to the ends."""
    v, end = col(c), F.lit(60 * per_halving)
    depth = lambda distance: F.log2(distance * 2.0) * F.lit(float(per_halving))
    return (
        F.when(F.isnan(v) | (v >= 1), end)
        .when(v <= 0, -end)
        .when(v <= 0.5, F.greatest(F.floor(depth(v)), -end))
        .when(v > 0.5, F.least(-F.ceil(depth(1.0 - v)), end))
        .cast("int")
    )


def log_bucket(c: str | Column, per_octave: int = PER_OCTAVE, descending: bool = False) -> Column:
    """Monotone bucket of any double: sign(v) * floor(log2(1 + |v|) * per_octave)."""
    v = col(c).cast("double")
    top = 1100 * per_octave
    mag = F.floor(F.log2(F.lit(1.0) + F.abs(v)) * F.lit(float(per_octave)))
    b = (
        F.when(F.isnan(v) | (v == F.lit(float("inf"))), F.lit(top))
        .when(v == F.lit(float("-inf")), F.lit(-top))
        .otherwise(F.signum(v) * mag)
        .cast("int")
    )
    return -b if descending else b


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key")
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _prefix_window(group_cols: Sequence[str], order: str) -> Window:
    return Window.partitionBy(*group_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def ordered_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    name: str = "position",
) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    ``bucket`` must be non-decreasing along ``order`` (use unit_bucket or
    log_bucket of the leading ordering value, with the same direction).
    Without group columns the whole table is one group.
    """
    g = list(group_cols)
    if not g:
        return ordered_positions(df.withColumn("_all", F.lit(0)), ["_all"], order, bucket, name).drop("_all")
    d = df.withColumn("_b", bucket)
    counts = d.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        *g, "_b", F.coalesce(F.sum("_n").over(_prefix_window(g, "_b")), F.lit(0)).alias("_off")
    )
    within = Window.partitionBy(*g, "_b").orderBy(*order)
    ranked = d.withColumn("_r", F.row_number().over(within))
    return (
        join_on(ranked, offsets, [*g, "_b"])
        .withColumn(name, (F.col("_off") + F.col("_r")).cast("bigint"))
        .drop("_b", "_r", "_off")
    )


def auc_exact(
    df: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    label: str = "label",
    bucket=score_bucket,
) -> DataFrame:
    """Exact ROC AUC per group: P(positive scores above negative), ties one half.

    Returns group columns, n, positives and auc (null when a class is absent).
    Scores are first collapsed to distinct values per group with positive and
    negative counts, so the sort runs over distinct scores, bucket by bucket.
    """
    g = list(group_cols)
    cells = df.groupBy(*g, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )
    cells = cells.withColumn("_b", bucket("_s"))
    per_bucket = cells.groupBy(*g, "_b").agg(F.sum("_neg").alias("_bneg"))
    offsets = per_bucket.select(
        *g, "_b", F.coalesce(F.sum("_bneg").over(_prefix_window(g, "_b")), F.lit(0)).alias("_neg_before_bucket")
    )
    w = Window.partitionBy(*g, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(w), F.lit(0)))
    joined = join_on(cells, offsets, [*g, "_b"])
    contrib = F.col("_pos").cast("double") * (
        F.col("_neg_before_bucket") + F.col("_neg_before") + F.col("_neg") * F.lit(0.5)
    )
    totals = joined.groupBy(*g).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("_negatives"),
        F.sum(contrib).alias("_s"),
    )
    return totals.select(
        *g,
        (F.col("positives") + F.col("_negatives")).alias("n"),
        F.col("positives").cast("bigint").alias("positives"),
        F.when(
            (F.col("positives") > 0) & (F.col("_negatives") > 0),
            F.col("_s") / (F.col("positives").cast("double") * F.col("_negatives").cast("double")),
        ).alias("auc"),
    )


def nearest_rank_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    bucket=log_bucket,
    exact_buckets: bool = False,
) -> DataFrame:
    """Nearest-rank quantiles per group: the smallest value with at least q*n values at or below it.

    With ``exact_buckets`` the bucket is the value itself (small integer
    domains such as latency in ms) and the answer comes from the counts alone.
    Returns group columns, n and one column per quantile name.
    """
    g = list(group_cols)
    if not g:
        raise ValueError("nearest_rank_quantiles needs at least one group column")
    d = df.select(*g, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    d = d.withColumn("_b", F.col("_v") if exact_buckets else bucket("_v"))
    counts = d.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*g)
    counts = counts.select(
        *g,
        "_b",
        "_n",
        F.coalesce(F.sum("_n").over(_prefix_window(g, "_b")), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias("_total"),
    )
    qs = F.array(
        *[F.struct(F.lit(k).alias("q_name"), F.lit(Decimal(str(q))).cast("decimal(12,9)").alias("q")) for k, q in quantiles.items()]
    )
    wanted = counts.select("*", F.explode(qs).alias("_q")).select(
        *g,
        "_b",
        "_before",
        "_n",
        "_total",
        F.col("_q.q_name").alias("q_name"),
        F.greatest(F.ceil(F.col("_q.q") * F.col("_total")), F.lit(1)).cast("bigint").alias("_rank"),
    )
    wanted = wanted.filter((F.col("_before") < F.col("_rank")) & (F.col("_rank") <= F.col("_before") + F.col("_n")))
    totals = counts.groupBy(*g).agg(F.max("_total").alias("n"))
    if exact_buckets:
        picked = wanted.select(*g, "q_name", F.col("_b").alias("_v"))
    else:
        target = wanted.select(*g, "_b", "q_name", (F.col("_rank") - F.col("_before")).alias("_local"))
        rows = join_on(d, target.select(*g, "_b").distinct(), [*g, "_b"])
        within = Window.partitionBy(*g, "_b").orderBy("_v")
        rows = rows.withColumn("_r", F.row_number().over(within))
        picked = join_on(rows, target, [*g, "_b"]).filter(F.col("_r") == F.col("_local")).select(*g, "q_name", "_v")
    wide = picked.groupBy(*g).agg(
        *[F.max(F.when(F.col("q_name") == k, F.col("_v"))).alias(k) for k in quantiles]
    )
    return join_on(totals, wide, g, "left")
