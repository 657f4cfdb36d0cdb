"""Laws for the queries whose result SQL cannot state: splits, folds, sketches, intervals."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trackfold.functions import columns as C
from trackfold.operators import metrics, serving
from trackfold.operators.bootstrap import bootstrap_auc_interval
from trackfold.sources import Tables


def test_approx_metric_quantiles_rank_bound(spark):
    m = Tables(spark, data_dir("sf0.01")).metrics
    approx = {r.key: r for r in metrics.approx_metric_quantiles(m).collect()}
    values = {}
    for r in m.filter(C.is_finite("value")).select("key", "value").collect():
        values.setdefault(r.key, []).append(r.value)
    for key, vs in values.items():
        vs = np.sort(np.array(vs))
        n = len(vs)
        assert approx[key].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = approx[key][name]
            lo, hi = np.searchsorted(vs, v, "left") + 1, np.searchsorted(vs, v, "right")
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (key, name)


def test_approx_distinct_requests_bound(spark):
    log = Tables(spark, data_dir("sf0.1")).inference_log
    got = serving.approx_distinct_requests(log)
    exact = log.groupBy("model_name", C.day_of("served_at").alias("day")).agg(F.countDistinct("request_id").alias("d"))
    for r in got.join(exact, ["model_name", "day"]).collect():
        assert r.approx_requests <= r.rows
        assert abs(r.approx_requests - r.d) <= 0.05 * r.d


def test_approx_latency_percentiles_rank_bound(spark):
    log = Tables(spark, data_dir("sf0.01")).inference_log
    got = {(r.model_name, r.day): r for r in serving.approx_latency_percentiles(log).collect()}
    groups = {}
    for r in log.select("model_name", C.day_of("served_at").alias("day"), "latency_ms").collect():
        groups.setdefault((r.model_name, r.day), []).append(r.latency_ms)
    for k, vs in groups.items():
        vs = np.sort(np.array(vs))
        n = len(vs)
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = got[k][name]
            lo, hi = np.searchsorted(vs, v, "left") + 1, np.searchsorted(vs, v, "right")
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def _delong_se(pos: np.ndarray, neg: np.ndarray) -> float:
    m, n = len(pos), len(neg)
    v10 = np.array([((p > neg).sum() + 0.5 * (p == neg).sum()) / n for p in pos])
    v01 = np.array([((pos > q).sum() + 0.5 * (pos == q).sum()) / m for q in neg])
    return math.sqrt(v10.var(ddof=1) / m + v01.var(ddof=1) / n)


def test_bootstrap_interval_against_delong(spark):
    t = Tables(spark, data_dir("sf0.1"))
    lab = serving.labeled_inference(t.inference_log, t.outcomes)
    got = bootstrap_auc_interval(lab).collect()
    rows = lab.select("model_name", "score", "label").collect()
    for r in got:
        assert r.ci_low <= r.auc <= r.ci_high
        if r.n >= 1000:
            s = np.array([x.score for x in rows if x.model_name == r.model_name])
            y = np.array([x.label for x in rows if x.model_name == r.model_name])
            se = _delong_se(s[y == 1], s[y == 0])
            assert abs(r.ci_low - (r.auc - 1.96 * se)) <= 0.01
            assert abs(r.ci_high - (r.auc + 1.96 * se)) <= 0.01


def test_heavy_hitters_are_exact(spark):
    m = Tables(spark, data_dir("sf0.01")).metrics
    got = {r.run_id: r.approx_rows for r in metrics.metric_volume_heavy_hitters(m).collect()}
    counts = {r.run_id: r["count"] for r in m.groupBy("run_id").count().collect()}
    n = sum(counts.values())
    assert got == {k: v for k, v in counts.items() if v >= 0.01 * n}
