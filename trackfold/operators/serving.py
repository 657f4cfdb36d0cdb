"""Serving log: request cleaning, delayed labels and live model evaluation.

Client retries log a request again, so the serving log is first reduced to
one row per request (its first serving) with a ``min(struct)`` aggregate
keyed by request_id; outcomes are reduced the same way to the final label.
Both results are hash-partitioned by request_id, so joining them needs no
further exchange.  Evaluation metrics are aggregates over the labelled table;
AUC and rank-based cuts use the balanced helpers in ``functions.ranking``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackfold.functions import columns as C
from trackfold.functions import series
from trackfold.functions.ranking import (
    auc_exact,
    join_on,
    log_bucket,
    nearest_rank_quantiles,
)

N_FEATURES = 8

REQUEST_COLUMNS = ("request_id", "model_name", "model_version", "served_at", "segment", "features", "score", "latency_ms")


def first_servings(inference_log: DataFrame) -> DataFrame:
    """One row per request_id from its earliest serving (ties: lower latency, then lower score).

    ``retries`` counts the further rows logged for the request.
    """
    first = F.struct(
        "served_at", "latency_ms", "score", "model_name", "model_version", "segment", "features"
    )
    return (
        inference_log.groupBy("request_id")
        .agg(F.min(first).alias("f"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "request_id",
            "f.model_name",
            "f.model_version",
            "f.served_at",
            "f.segment",
            "f.features",
            "f.score",
            "f.latency_ms",
            (F.col("_rows") - 1).alias("retries"),
        )
    )


def request_problem(features: str = "features", score: str = "score"):
    """Reason a first serving is invalid, or null when it is valid."""
    return (
        F.when(F.size(features) != N_FEATURES, F.lit("feature_count"))
        .when(F.isnan(score), F.lit("score_nan"))
        .when((F.col(score) < 0) | (F.col(score) > 1), F.lit("score_out_of_range"))
    )


def clean_requests(inference_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split first servings into (valid requests, quarantine with a reason)."""
    first = first_servings(inference_log).withColumn("_problem", request_problem())
    cols = [c if c != "segment" else C.norm_segment("segment").alias("segment") for c in REQUEST_COLUMNS]
    clean = first.filter(F.col("_problem").isNull()).select(*cols, "retries")
    quarantine = first.filter(F.col("_problem").isNotNull()).select(
        *REQUEST_COLUMNS, "retries", F.col("_problem").alias("reason")
    )
    return clean, quarantine


def ingest_inference_requests(inference_log: DataFrame) -> DataFrame:
    return clean_requests(inference_log)[0]


def final_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per request: final label (latest observed_at, ties the greater label), first observation, label count."""
    return outcomes.groupBy("request_id").agg(
        F.max(F.struct("observed_at", "label")).alias("o"),
        F.min("observed_at").alias("first_observed_at"),
        F.count_distinct("label").alias("n_labels"),
    ).select(
        "request_id",
        F.col("o.label").alias("label"),
        F.col("o.observed_at").alias("observed_at"),
        "first_observed_at",
        "n_labels",
    )


def labeled_inference(inference_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each request with at least one outcome: first serving joined with its final label."""
    req = first_servings(inference_log)
    out = final_outcomes(outcomes)
    j = req.join(out, "request_id")
    return j.select(
        "request_id",
        "model_name",
        "model_version",
        "served_at",
        C.norm_segment("segment").alias("segment"),
        "score",
        "label",
        "observed_at",
        C.whole_seconds_between("served_at", "first_observed_at").alias("label_delay_s"),
    )


def _confusion(score: str = "score", label: str = "label", threshold: float = 0.5):
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    return [
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & ~pos).alias("tn"),
        F.count_if(~pred & pos).alias("fn"),
    ]


def _ratios():
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return [
        C.safe_ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        C.safe_ratio(tp, tp + fp).alias("precision"),
        C.safe_ratio(tp, tp + fn).alias("recall"),
        C.safe_ratio(tp * 2, tp * 2 + fp + fn).alias("f1"),
    ]


def classification_report(labeled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and ratios per model, version and segment (null segment as UNKNOWN)."""
    g = labeled.groupBy("model_name", "model_version", C.segment_or_unknown("segment").alias("segment")).agg(
        *_confusion(threshold=threshold)
    )
    return g.select("model_name", "model_version", "segment", "tp", "fp", "tn", "fn", *_ratios())


def score_bin(score: str = "score", bins: int = 10):
    """Equal-width bin of a score; lower ones fall into the first bin, and 1, higher ones and NaN into the last."""
    s = F.col(score)
    return F.when(F.isnan(s) | (s >= 1), F.lit(bins - 1)).when(s <= 0, F.lit(0)).otherwise(F.floor(s * F.lit(float(bins)))).cast("int")


def roc_auc_binned(labeled: DataFrame, bins: int = 100) -> DataFrame:
    """AUC per model and version after replacing each score by its bin (ties in a bin count half)."""
    b = labeled.withColumn("_bin", score_bin("score", bins))
    return auc_exact(
        b, ["model_name", "model_version"], "_bin", "label", bucket=lambda c: F.col(c)
    ).select("model_name", "model_version", "n", "positives", "auc")


def roc_auc_exact(labeled: DataFrame) -> DataFrame:
    """Exact AUC per model and version over every labelled request."""
    return auc_exact(labeled, ["model_name", "model_version"], "score", "label").select(
        "model_name", "model_version", "n", "positives", "auc"
    )


def daily_confusion(labeled: DataFrame, threshold: float = 0.5) -> DataFrame:
    g = labeled.groupBy("model_name", C.day_of("served_at").alias("day")).agg(
        *_confusion(threshold=threshold),
        F.avg(F.when(F.col("label") == 1, 1.0).otherwise(0.0)).alias("positive_rate"),
        F.avg(F.when(F.col("score") >= threshold, 1.0).otherwise(0.0)).alias("predicted_rate"),
    )
    return g


def calibration_table(labeled: DataFrame, bins: int = 10) -> DataFrame:
    """Mean score against the share of positives, per model and bin; scores that are no probability share a null bin."""
    valid = F.col("score").between(0, 1)
    g = labeled.groupBy("model_name", F.when(valid, score_bin("score", bins)).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(valid, F.col("score"))).alias("mean_score"),
        F.avg(F.when(F.col("label") == 1, 1.0).otherwise(0.0)).alias("positive_rate"),
    )
    return g.withColumn("gap", F.col("positive_rate") - F.col("mean_score"))


# Decision thresholds evaluated by threshold_sweep: 0.05, 0.10, ..., 0.95.
SWEEP_THRESHOLDS = tuple(round(0.05 * k, 2) for k in range(1, 20))


def threshold_sweep(labeled: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Precision, recall and F1 per model at each threshold, best threshold marked.

    Each request is reduced to the number of thresholds its score reaches, so
    the big table is aggregated once into (model, label, level) counts and the
    per-threshold counts are cumulative sums over at most 20 levels.
    """
    ts = list(thresholds)
    level = sum((F.when(F.col("score") >= F.lit(t), 1).otherwise(0) for t in ts), F.lit(0))
    cells = labeled.groupBy("model_name", level.alias("_lvl")).agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") != 1).alias("_neg")
    )
    grid = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("k"), F.lit(t).alias("threshold")) for i, t in enumerate(ts)]))
    per_t = cells.select("*", grid.alias("_t")).groupBy("model_name", F.col("_t.threshold").alias("threshold")).agg(
        F.sum(F.when(F.col("_lvl") >= F.col("_t.k"), F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col("_lvl") >= F.col("_t.k"), F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("_lvl") < F.col("_t.k"), F.col("_pos")).otherwise(0)).alias("fn"),
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    m = per_t.select(
        "model_name",
        "threshold",
        C.safe_ratio(tp, tp + fp).alias("precision"),
        C.safe_ratio(tp, tp + fn).alias("recall"),
        C.safe_ratio(tp * 2, tp * 2 + fp + fn).alias("f1"),
    )
    w = Window.partitionBy("model_name").orderBy(F.col("f1").desc_nulls_last(), F.col("threshold").asc())
    return m.withColumn("_r", F.row_number().over(w)).select(
        "model_name", "threshold", "precision", "recall", "f1",
        ((F.col("_r") == 1) & F.col("f1").isNotNull()).alias("is_best"),
    )


def lift_by_decile(labeled: DataFrame, deciles: int = 10) -> DataFrame:
    """Positives by score decile per model (decile 1 = highest scores) and lift over the base rate."""
    ranked = series.positions(
        labeled.select("model_name", "request_id", "score", "label"), ["model_name"], [F.col("score").desc(), F.col("request_id").asc()]
    ).withColumnRenamed(series.POS, "_p")
    sizes = labeled.groupBy("model_name").agg(F.count(F.lit(1)).alias("_n"))
    ranked = join_on(ranked, sizes, ["model_name"])
    q = F.floor(F.col("_n") / deciles)
    r = F.col("_n") - q * deciles
    big = r * (q + 1)
    decile = F.when(F.col("_p") <= big, F.ceil(F.col("_p") / (q + 1))).otherwise(
        r + F.ceil((F.col("_p") - big) / q)
    ).cast("int")
    d = ranked.withColumn("decile", decile).groupBy("model_name", "decile").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives")
    )
    base = F.sum("positives").over(Window.partitionBy("model_name")) / F.sum("n").over(Window.partitionBy("model_name"))
    d = d.withColumn("rate", F.col("positives") / F.col("n")).withColumn("_base", base)
    return d.select(
        "model_name", "decile", "n", "positives", "rate",
        F.when(F.col("_base") != 0, F.col("rate") / F.col("_base")).alias("lift"),
    )


def underperforming_segments(labeled: DataFrame, min_size: int = 200, margin: float = 0.05) -> DataFrame:
    """Segments whose AUC falls more than ``margin`` below their model's overall AUC."""
    l2 = labeled.withColumn("segment", C.segment_or_unknown("segment"))
    seg = auc_exact(l2, ["model_name", "segment"])
    overall = auc_exact(l2, ["model_name"]).select("model_name", F.col("auc").alias("overall_auc"))
    j = seg.join(overall, "model_name").filter(
        (F.col("n") >= min_size) & F.col("auc").isNotNull() & (F.col("auc") < F.col("overall_auc") - margin)
    )
    return j.select("model_name", "segment", "n", "auc", "overall_auc", (F.col("overall_auc") - F.col("auc")).alias("shortfall"))


def label_delay(inference_log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per model: share of requests labelled, delay percentiles (hours) and corrected labels."""
    req = first_servings(inference_log).select("request_id", "model_name", "served_at")
    out = final_outcomes(outcomes).select("request_id", "first_observed_at", "n_labels")
    j = req.join(out, "request_id", "left").withColumn(
        "delay_h", C.hours_between("served_at", "first_observed_at")
    )
    counts = j.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("first_observed_at").alias("labelled"),
        F.count_if(F.col("n_labels") > 1).alias("corrected"),
    )
    q = nearest_rank_quantiles(
        j.filter(F.col("delay_h").isNotNull()), ["model_name"], "delay_h", {"p50_hours": 0.5, "p90_hours": 0.9}, bucket=log_bucket
    ).drop("n")
    return counts.join(q, "model_name", "left").select(
        "model_name", "requests", "labelled", (F.col("labelled") / F.col("requests")).alias("labelled_share"),
        "p50_hours", "p90_hours", "corrected",
    )


def latency_percentiles(inference_log: DataFrame) -> DataFrame:
    """Exact nearest-rank latency percentiles per model, version and hour (all rows count)."""
    d = inference_log.select("model_name", "model_version", C.hour_start("served_at").alias("hour"), "latency_ms")
    g = ["model_name", "model_version", "hour"]
    q = nearest_rank_quantiles(d, g, "latency_ms", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, exact_buckets=True)
    mx = d.groupBy(*g).agg(F.max("latency_ms").alias("max_ms"))
    return join_on(q, mx, g).select(
        *g, "n", *[F.col(c).cast("int").alias(c) for c in ("p50", "p95", "p99")], "max_ms"
    )


def approx_latency_percentiles(inference_log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily latency percentiles per model from a mergeable quantile sketch."""
    return inference_log.groupBy("model_name", C.day_of("served_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    ).select("model_name", "day", "n", *[F.col("_q")[i].cast("int").alias(c) for i, c in enumerate(("p50", "p95", "p99"))])


def approx_distinct_requests(inference_log: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Rows and distinct request count per model and day, from a mergeable sketch that is exact for small groups."""
    return inference_log.groupBy("model_name", C.day_of("served_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.least(F.hll_sketch_estimate(F.hll_sketch_agg("request_id", log2_registers)), F.count(F.lit(1))).alias("approx_requests"),
    )


def _weekly_psi(binned: DataFrame, groups: list[str], bins: int, floor: float) -> DataFrame:
    """PSI of each group's weekly bin shares against the group's first week: groups, week_start, n, psi.

    ``binned`` has the group columns, week_start and bin.  Bin counts are one
    partial aggregate; the weekly grid, baseline and sum run over the small
    (group, week, bin) table.
    """
    counts = binned.groupBy(*groups, "week_start", "bin").agg(F.count(F.lit(1)).alias("c"))
    weeks = counts.groupBy(*groups, "week_start").agg(F.sum("c").alias("n"))
    grid = weeks.select(*groups, "week_start", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = join_on(grid, counts, [*groups, "week_start", "bin"], "left").withColumn(
        "p", F.greatest(F.coalesce("c", F.lit(0)) / F.col("n"), F.lit(floor))
    )
    full = full.withColumn("_first", F.min("week_start").over(Window.partitionBy(*groups)))
    base = full.filter(F.col("week_start") == F.col("_first")).select(*groups, "bin", F.col("p").alias("b"))
    psi = join_on(full, base, [*groups, "bin"]).groupBy(*groups, "week_start", "n").agg(
        F.sum((F.col("p") - F.col("b")) * F.log(F.col("p") / F.col("b"))).alias("psi")
    )
    return psi.select(*groups, "week_start", "n", "psi")


def score_drift_psi(inference_log: DataFrame, bins: int = 10, floor: float = 0.0001) -> DataFrame:
    """Weekly population stability index of each model's score distribution against its first week."""
    req = first_servings(inference_log).select(
        "model_name", C.week_start("served_at").alias("week_start"), score_bin("score", bins).alias("bin")
    )
    return _weekly_psi(req, ["model_name"], bins, floor)


# PSI levels commonly read as stable (below 0.1), moderate shift and major shift (0.25 and above).
PSI_MODERATE = 0.1
PSI_MAJOR = 0.25


def segment_drift(inference_log: DataFrame, bins: int = 10, floor: float = 0.0001) -> DataFrame:
    """Weekly score PSI per model and segment against the segment's own first week, with a drift level.

    Requests are first servings; segments are trimmed and upper-cased, null
    becoming UNKNOWN.  A model's traffic can look stable overall while one
    segment shifts; this report shows which.
    """
    req = first_servings(inference_log).select(
        "model_name", C.segment_or_unknown("segment").alias("segment"),
        C.week_start("served_at").alias("week_start"), score_bin("score", bins).alias("bin"),
    )
    psi = _weekly_psi(req, ["model_name", "segment"], bins, floor)
    level = (
        F.when(F.col("psi") >= PSI_MAJOR, F.lit("major"))
        .when(F.col("psi") >= PSI_MODERATE, F.lit("moderate"))
        .otherwise(F.lit("stable"))
    )
    return psi.withColumn("level", level)


def feature_columns(features: str = "features", n: int = N_FEATURES):
    """The first ``n`` feature elements as columns; missing elements read as null."""
    return [F.try_element_at(F.col(features), F.lit(i + 1)).cast("double").alias(f"f{i}") for i in range(n)]


def _stack_features(df: DataFrame, keys: list[str]) -> DataFrame:
    pairs = ", ".join(f"{i}, f{i}" for i in range(N_FEATURES))
    return df.selectExpr(*keys, f"stack({N_FEATURES}, {pairs}) AS (feature, x)")


def feature_drift(inference_log: DataFrame, examples: DataFrame) -> DataFrame:
    """Weekly served feature mean/stddev per feature and its shift in training standard deviations."""
    ex = _stack_features(examples.select(*feature_columns()), [])
    base = ex.filter(F.col("x").isNotNull() & ~F.isnan("x")).groupBy("feature").agg(
        F.avg("x").alias("_bm"), F.stddev_samp("x").alias("_bs")
    )
    req = first_servings(inference_log).select(C.week_start("served_at").alias("week_start"), *feature_columns())
    st = _stack_features(req, ["week_start"]).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    wk = st.groupBy("week_start", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev")
    )
    return wk.join(base, "feature", "left").select(
        "week_start", F.col("feature").cast("int"), "n", "mean", "stddev",
        F.try_divide(F.col("mean") - F.col("_bm"), F.col("_bs")).alias("shift"),
    )


def feature_key(features: str = "features"):
    """Exact text key of a feature vector: null and zero signs normalised, floats in shortest form."""
    return F.array_join(
        F.transform(
            F.col(features),
            lambda x: F.when(x.isNull(), F.lit("null")).when(x == 0, F.lit("0")).otherwise(x.cast("string")),
        ),
        ",",
    )


def unfamiliar_requests(inference_log: DataFrame, examples: DataFrame, share: float = 0.99) -> DataFrame:
    """Requests whose features lie farther from the training data than ``share`` of the training data itself.

    The distance is Mahalanobis': in standard deviations, with correlations
    taken into account.  Missing and non-finite elements count as average.
    """
    names = [f"f{i}" for i in range(N_FEATURES)]
    whole = F.size("features") == N_FEATURES
    known = examples.filter(whole).select(*[C.finite_or_null(c).alias(n) for c, n in zip(feature_columns(), names)])
    means = known.agg(*[F.avg(n) for n in names]).first()
    centred = lambda df, *keep: df.select(*keep, *[F.coalesce(F.col(n) - F.lit(m), F.lit(0.0)).alias(n) for n, m in zip(names, means)])
    known = centred(known)
    pairs = [(i, j) for i in range(N_FEATURES) for j in range(i, N_FEATURES)]
    spread = np.zeros((N_FEATURES, N_FEATURES))
    for (i, j), c in zip(pairs, known.agg(*[F.covar_samp(names[i], names[j]) for i, j in pairs]).first()):
        spread[i, j] = spread[j, i] = np.nan if c is None else c
    requests = first_servings(inference_log)
    columns = ["request_id", "model_name", "served_at"]
    if not np.isfinite(spread).all() or np.linalg.matrix_rank(spread) < N_FEATURES:
        return requests.select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(None).cast("boolean").alias("unfamiliar"))
    inverse = np.linalg.inv(spread)
    square = sum((F.col(names[i]) * F.col(names[j]) * F.lit(float(inverse[i, j] * (1 if i == j else 2))) for i, j in pairs), F.lit(0.0))
    distance = F.sqrt(F.greatest(square, F.lit(0.0)))
    own = known.select(F.lit(0).alias("g"), distance.alias("distance"))
    limit = nearest_rank_quantiles(own, ["g"], "distance", {"limit": share}).first()["limit"]
    parts = requests.select(*columns, whole.alias("whole"), *[C.finite_or_null(c).alias(n) for c, n in zip(feature_columns(), names)])
    far = centred(parts, *columns, "whole").select(*columns, F.when(F.col("whole"), distance).alias("distance"))
    return far.withColumn("unfamiliar", F.col("distance") > limit)


def train_serve_overlap(inference_log: DataFrame, examples: DataFrame) -> DataFrame:
    """Per model: requests whose feature vector equals some training example's, element by element."""
    req = first_servings(inference_log).select("model_name", "request_id", feature_key().alias("_k"))
    ex = examples.select(feature_key().alias("_k")).distinct().withColumn("_hit", F.lit(True))
    j = req.join(ex, "_k", "left")
    return j.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count("_hit").alias("overlapping")
    ).withColumn("overlap_share", F.col("overlapping") / F.col("requests"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

_TRIM = "trim({}, ' ' || chr(9) || chr(10) || chr(13))"

FIRST_SERVINGS_SQL = """
SELECT * EXCLUDE (rn, n_rows) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY served_at, latency_ms, score) AS rn,
         count(*) OVER (PARTITION BY request_id) AS n_rows
  FROM inference_log) WHERE rn = 1
"""

# NaN is tested on the text form: a Parquet file's min/max statistics leave NaN out,
# and DuckDB folds isnan() or range tests on the raw column by those statistics.
INGEST_INFERENCE_REQUESTS_SQL = f"""
SELECT request_id, model_name, model_version, served_at, upper({_TRIM.format('segment')}) AS segment,
       features, score, latency_ms, n_rows - 1 AS retries
FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY served_at, latency_ms, score) AS rn,
         count(*) OVER (PARTITION BY request_id) AS n_rows
  FROM inference_log) WHERE rn = 1 AND len(features) = 8 AND CAST(score AS VARCHAR) <> 'nan' AND score >= 0 AND score <= 1
"""

LABELED_INFERENCE_SQL = f"""
WITH r AS ({FIRST_SERVINGS_SQL}),
o AS (SELECT request_id, label, observed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY observed_at DESC, label DESC) AS rn FROM outcomes)
      WHERE rn = 1),
f AS (SELECT request_id, min(observed_at) AS first_obs FROM outcomes GROUP BY request_id)
SELECT r.request_id, r.model_name, r.model_version, r.served_at, upper({_TRIM.format('r.segment')}) AS segment,
       r.score, o.label, o.observed_at,
       CAST(floor((epoch_us(f.first_obs) - epoch_us(r.served_at)) / 1000000) AS BIGINT) AS label_delay_s
FROM r JOIN o USING (request_id) JOIN f USING (request_id)
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH l AS ({LABELED_INFERENCE_SQL}),
c AS (SELECT model_name, model_version, coalesce(segment, 'UNKNOWN') AS segment,
             count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
             count(*) FILTER (WHERE NOT (score >= 0.5) AND label <> 1) AS tn,
             count(*) FILTER (WHERE NOT (score >= 0.5) AND label = 1) AS fn
      FROM l GROUP BY 1, 2, 3)
SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM c
"""


def auc_by_group_sql(source: str, groups: str, score: str) -> str:
    return f"""
WITH s AS ({source}),
cells AS (SELECT {groups}, {score} AS sc, count(*) FILTER (WHERE label = 1) AS pos,
                 count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY {groups}, {score}),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {groups} ORDER BY sc
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM cells)
SELECT {groups}, CAST(sum(pos + neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS positives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (nb + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY {groups}
"""


# NaN (ordered above every number) and scores of 1 or more fall in the last bin, negative ones in the first.
_BIN_SQL = "CAST(greatest(least(floor({s} * {b}), {b} - 1), 0) AS INTEGER)"

ROC_AUC_EXACT_SQL = auc_by_group_sql(LABELED_INFERENCE_SQL, "model_name, model_version", "score")
ROC_AUC_BINNED_SQL = auc_by_group_sql(LABELED_INFERENCE_SQL, "model_name, model_version", _BIN_SQL.format(s="score", b=100))

DAILY_CONFUSION_SQL = f"""
WITH l AS ({LABELED_INFERENCE_SQL})
SELECT model_name, CAST(served_at AS DATE) AS day,
       count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
       count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
       count(*) FILTER (WHERE NOT (score >= 0.5) AND label <> 1) AS tn,
       count(*) FILTER (WHERE NOT (score >= 0.5) AND label = 1) AS fn,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate,
       avg(CASE WHEN score >= 0.5 THEN 1.0 ELSE 0.0 END) AS predicted_rate
FROM l GROUP BY 1, 2
"""

CALIBRATION_TABLE_SQL = f"""
WITH l AS ({LABELED_INFERENCE_SQL}),
v AS (SELECT model_name, label, CASE WHEN CAST(score AS VARCHAR) <> 'nan' AND score >= 0 AND score <= 1 THEN score END AS score FROM l)
SELECT model_name, CASE WHEN score IS NOT NULL THEN {_BIN_SQL.format(s="score", b=10)} END AS bin, count(*) AS n, avg(score) AS mean_score,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) - avg(score) AS gap
FROM v GROUP BY 1, 2
"""

THRESHOLD_SWEEP_SQL = f"""
WITH l AS ({LABELED_INFERENCE_SQL}),
t AS (SELECT CAST(round(k * 0.05, 2) AS DOUBLE) AS threshold FROM range(1, 20) r(k)),
c AS (SELECT model_name, threshold,
             count(*) FILTER (WHERE score >= threshold AND label = 1) AS tp,
             count(*) FILTER (WHERE score >= threshold AND label <> 1) AS fp,
             count(*) FILTER (WHERE NOT (score >= threshold) AND label = 1) AS fn
      FROM l, t GROUP BY 1, 2),
m AS (SELECT model_name, threshold, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
             2 * tp / nullif(2 * tp + fp + fn, 0) AS f1 FROM c)
SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC NULLS LAST, threshold) = 1 AND f1 IS NOT NULL) AS is_best
FROM m
"""

LIFT_BY_DECILE_SQL = f"""
WITH l AS ({LABELED_INFERENCE_SQL}),
d AS (SELECT model_name, label, ntile(10) OVER (PARTITION BY model_name ORDER BY score DESC, request_id ASC) AS decile FROM l),
g AS (SELECT model_name, CAST(decile AS INTEGER) AS decile, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives
      FROM d GROUP BY 1, 2),
b AS (SELECT model_name, sum(positives) / sum(n) AS base FROM g GROUP BY 1)
SELECT g.model_name, decile, n, positives, positives / n AS rate,
       CASE WHEN base <> 0 THEN (positives / n) / base END AS lift
FROM g JOIN b USING (model_name)
"""

UNDERPERFORMING_SEGMENTS_SQL = f"""
WITH seg AS ({auc_by_group_sql(f"SELECT model_name, coalesce(segment, 'UNKNOWN') AS segment, score, label FROM ({LABELED_INFERENCE_SQL})", "model_name, segment", "score")}),
overall AS ({auc_by_group_sql(LABELED_INFERENCE_SQL, "model_name", "score")})
SELECT seg.model_name, seg.segment, seg.n, seg.auc, overall.auc AS overall_auc, overall.auc - seg.auc AS shortfall
FROM seg JOIN overall USING (model_name)
WHERE seg.n >= 200 AND seg.auc IS NOT NULL AND seg.auc < overall.auc - 0.05
"""

LATENCY_PERCENTILES_SQL = """
WITH d AS (SELECT model_name, model_version, date_trunc('hour', served_at) AS hour, latency_ms,
                  row_number() OVER (PARTITION BY model_name, model_version, date_trunc('hour', served_at) ORDER BY latency_ms) AS rn,
                  count(*) OVER (PARTITION BY model_name, model_version, date_trunc('hour', served_at)) AS n
           FROM inference_log)
SELECT model_name, model_version, hour, any_value(n) AS n,
       max(CASE WHEN rn = greatest(ceil(0.5 * n), 1) THEN latency_ms END) AS p50,
       max(CASE WHEN rn = greatest(ceil(0.95 * n), 1) THEN latency_ms END) AS p95,
       max(CASE WHEN rn = greatest(ceil(0.99 * n), 1) THEN latency_ms END) AS p99,
       max(latency_ms) AS max_ms
FROM d GROUP BY 1, 2, 3
"""

LABEL_DELAY_SQL = f"""
WITH r AS ({FIRST_SERVINGS_SQL}),
o AS (SELECT request_id, min(observed_at) AS first_obs, count(DISTINCT label) AS n_labels FROM outcomes GROUP BY 1),
j AS (SELECT r.model_name, o.first_obs, o.n_labels,
             (epoch_us(o.first_obs) - epoch_us(r.served_at)) / 3600000000.0 AS h
      FROM r LEFT JOIN o USING (request_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY h) AS rn,
             count(h) OVER (PARTITION BY model_name) AS nl FROM j WHERE h IS NOT NULL),
q AS (SELECT model_name, max(CASE WHEN rn = greatest(ceil(0.5 * nl), 1) THEN h END) AS p50_hours,
             max(CASE WHEN rn = greatest(ceil(0.9 * nl), 1) THEN h END) AS p90_hours FROM k GROUP BY 1),
c AS (SELECT model_name, count(*) AS requests, count(first_obs) AS labelled,
             count(*) FILTER (WHERE n_labels > 1) AS corrected FROM j GROUP BY 1)
SELECT c.model_name, requests, labelled, labelled / requests AS labelled_share, p50_hours, p90_hours, corrected
FROM c LEFT JOIN q USING (model_name)
"""

SCORE_DRIFT_PSI_SQL = f"""
WITH r AS ({FIRST_SERVINGS_SQL}),
b AS (SELECT model_name, CAST(date_trunc('week', served_at) AS DATE) AS week_start,
             {_BIN_SQL.format(s="score", b=10)} AS bin FROM r),
c AS (SELECT model_name, week_start, bin, count(*) AS c FROM b GROUP BY 1, 2, 3),
w AS (SELECT model_name, week_start, sum(c) AS n FROM c GROUP BY 1, 2),
g AS (SELECT w.model_name, w.week_start, w.n, w.bin,
             greatest(coalesce(c.c, 0) / w.n, 0.0001) AS p,
             min(w.week_start) OVER (PARTITION BY w.model_name) AS first_week
      FROM (SELECT *, unnest(range(10)) AS bin FROM w) w
      LEFT JOIN c ON c.model_name = w.model_name AND c.week_start = w.week_start AND c.bin = w.bin),
base AS (SELECT model_name, bin, p AS b FROM g WHERE week_start = first_week)
SELECT g.model_name, g.week_start, CAST(any_value(g.n) AS BIGINT) AS n, sum((g.p - base.b) * ln(g.p / base.b)) AS psi
FROM g JOIN base USING (model_name, bin) GROUP BY 1, 2
"""

FEATURE_DRIFT_SQL = f"""
WITH r AS ({FIRST_SERVINGS_SQL}), idx AS (SELECT range AS i FROM range(8)),
ex AS (SELECT idx.i, CAST(e.features[idx.i + 1] AS DOUBLE) AS x FROM examples e, idx WHERE len(e.features) > idx.i),
base AS (SELECT i, avg(x) AS bm, stddev_samp(x) AS bs FROM ex WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY i),
rq AS (SELECT CAST(date_trunc('week', r.served_at) AS DATE) AS week_start, idx.i,
              CAST(r.features[idx.i + 1] AS DOUBLE) AS x FROM r, idx WHERE len(r.features) > idx.i),
wk AS (SELECT week_start, i, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev
       FROM rq WHERE x IS NOT NULL AND NOT isnan(x) GROUP BY 1, 2)
SELECT week_start, CAST(wk.i AS INTEGER) AS feature, n, mean, stddev, (mean - bm) / nullif(bs, 0) AS shift
FROM wk LEFT JOIN base USING (i)
"""

TRAIN_SERVE_OVERLAP_SQL = f"""
WITH r AS ({FIRST_SERVINGS_SQL}),
k AS (SELECT model_name, list_transform(features, lambda x: CASE WHEN x IS NULL THEN 'null' WHEN x = 0 THEN '0'
                                                    ELSE CAST(x AS VARCHAR) END) AS fk FROM r),
e AS (SELECT DISTINCT list_transform(features, lambda x: CASE WHEN x IS NULL THEN 'null' WHEN x = 0 THEN '0'
                                                    ELSE CAST(x AS VARCHAR) END) AS fk FROM examples)
SELECT model_name, count(*) AS requests, count(*) FILTER (WHERE fk IN (SELECT fk FROM e)) AS overlapping,
       (count(*) FILTER (WHERE fk IN (SELECT fk FROM e))) / count(*) AS overlap_share
FROM k GROUP BY 1
"""

SEGMENT_DRIFT_SQL = f"""
WITH r AS ({FIRST_SERVINGS_SQL}),
b AS (SELECT model_name, coalesce(upper({_TRIM.format('segment')}), 'UNKNOWN') AS segment,
             CAST(date_trunc('week', served_at) AS DATE) AS week_start,
             {_BIN_SQL.format(s="score", b=10)} AS bin FROM r),
c AS (SELECT model_name, segment, week_start, bin, count(*) AS c FROM b GROUP BY 1, 2, 3, 4),
w AS (SELECT model_name, segment, week_start, sum(c) AS n FROM c GROUP BY 1, 2, 3),
g AS (SELECT w.model_name, w.segment, w.week_start, w.n, w.bin,
             greatest(coalesce(c.c, 0) / w.n, 0.0001) AS p,
             min(w.week_start) OVER (PARTITION BY w.model_name, w.segment) AS first_week
      FROM (SELECT *, unnest(range(10)) AS bin FROM w) w
      LEFT JOIN c ON c.model_name = w.model_name AND c.segment = w.segment AND c.week_start = w.week_start
                 AND c.bin = w.bin),
base AS (SELECT model_name, segment, bin, p AS b FROM g WHERE week_start = first_week),
s AS (SELECT g.model_name, g.segment, g.week_start, CAST(any_value(g.n) AS BIGINT) AS n,
             sum((g.p - base.b) * ln(g.p / base.b)) AS psi
      FROM g JOIN base USING (model_name, segment, bin) GROUP BY 1, 2, 3)
SELECT *, CASE WHEN psi >= 0.25 THEN 'major' WHEN psi >= 0.1 THEN 'moderate' ELSE 'stable' END AS level FROM s
"""
