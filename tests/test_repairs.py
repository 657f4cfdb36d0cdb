"""Cases that the exported tables rarely or never hold: ties, copies, unreadable files, other time zones, extreme values."""

from __future__ import annotations

import datetime as dt
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trackfold.operators import bootstrap, catalog, curves, registry, runs, serving
from trackfold.plans import  reports
from trackfold.sources import Tables
from trackfold.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, 12)
HOUR = dt.timedelta(hours=1)


def frame(spark, table, rows):
    """Rows given as dictionaries; columns left out are null."""
    names = [c.split()[0] for c in SCHEMAS[table].split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_a_change_logged_by_two_users_counts_as_one_stay(spark):
    versions = frame(spark, "model_versions", [{"model_name": "m", "version": 1, "status": "READY", "created_at": T0}])
    change = {"model_name": "m", "version": 1, "to_stage": "Staging", "changed_at": T0 + HOUR, "archive_existing": False}
    changes = frame(spark, "stage_changes", [change | {"changed_by": u} for u in ("a", "b")])
    assert registry.model_stage_current(versions, changes).count() == 1
    assert registry.registry_stage_timeline(versions, changes).count() == 2


def test_two_statuses_of_one_instant_end_in_the_current_one(spark):
    rows = [{"run_id": "a", "status": s, "exported_at": T0} for s in ("RUNNING", "FINISHED")]
    got = [(r.status, r.is_current) for r in runs.run_status_history(frame(spark, "runs", rows)).collect()]
    assert got == [("FINISHED", True)]


def test_tags_match_whatever_their_case(spark):
    tags = frame(spark, "tags", [{"run_id": "a", "key": "team", "value": "STRASSE ", "set_at": T0}])
    assert catalog.tag_search(tags, value="straße").count() == 1


def test_smoothing_never_forgets_a_large_value(spark):
    rows = [{"run_id": "a", "key": "loss", "value": 1e30 if i == 0 else 1.0, "step": i, "ts": T0} for i in range(101)]
    last = curves.smoothed_history(frame(spark, "metrics", rows)).where("step = 100").first().smoothed
    expected = 1e30
    for _ in range(100):
        expected = 0.6 * expected + 0.4
    assert last == pytest.approx(expected, rel=1e-9)


def test_bootstrap_interval_of_close_scores_holds_the_auc(spark):
    rng = np.random.default_rng(0)
    rows = [("m", float(1e-5 * (1 + y + rng.normal())), int(y)) for y in rng.integers(0, 2, 2000)]
    got = bootstrap.bootstrap_auc_interval(spark.createDataFrame(rows, "model_name string, score double, label int")).first()
    assert got.ci_low < got.auc < got.ci_high and got.ci_high - got.ci_low < 0.1


@pytest.mark.parametrize("size", [1, 200, 10_001, 60_000])
def test_distinct_requests_stay_within_five_percent(spark, size):
    log = spark.range(2 * size).select(
        F.concat(F.lit("r"), F.col("id") % size).alias("request_id"), F.lit("m").alias("model_name"), F.lit(T0).cast("timestamp_ntz").alias("served_at")
    )
    got = serving.approx_distinct_requests(log).agg(F.sum("approx_requests")).first()[0]
    assert abs(got - size) <= 0.05 * size


def test_familiar_and_unfamiliar_requests(spark):
    path = data_dir("sf0.01")
    got = {r.request_id: (r.distance, r.unfamiliar) for r in reports.unfamiliar_requests(spark, path).collect()}
    t = Tables(spark, path)
    matrix = lambda rows: np.array([[np.nan if x is None else x for x in r.features] for r in rows if len(r.features) == 8], float)
    known = matrix(t.examples.select("features").collect())
    requests = [r for r in serving.first_servings(t.inference_log).collect()]
    mean = np.nanmean(np.where(np.isfinite(known), known, np.nan), axis=0)
    filled = lambda x: np.where(np.isfinite(x), x, mean) - mean
    inverse = np.linalg.inv(np.cov(filled(known).T))
    distance = lambda x: np.sqrt(np.einsum("ij,jk,ik->i", filled(x), inverse, filled(x)))
    own = np.sort(distance(known))
    limit = own[int(np.ceil(0.99 * len(own))) - 1]
    whole = [r for r in requests if len(r.features) == 8]
    for r, d in zip(whole, distance(matrix(whole))):
        assert got[r.request_id][0] == pytest.approx(d, rel=1e-6)
        assert got[r.request_id][1] == (d > limit) or d == pytest.approx(limit, rel=1e-9)
    assert len(got) == len(requests) and all(got[r.request_id] == (None, None) for r in requests if len(r.features) != 8)


@pytest.mark.parametrize("job", ["roc_auc_binned", "score_drift_psi", "calibration_table"])
def test_scores_outside_the_unit_interval(spark, job):
    """Made-up scores: negative ones share the first bin, high ones and NaN the last, and only valid ones are calibrated."""
    import datetime as dt
    import math

    from trackfold.operators import serving
    from trackfold.sources.tables import SCHEMAS

    scores = [(-0.3, 1), (-0.05, 0), (-math.inf, 0), (0.0, 1), (1.0, 1), (1.2, 0), (math.inf, 1), (math.nan, 0)]
    if job == "score_drift_psi":
        same = [0.05, 0.05, 0.05, 0.05, 0.95, 0.95, 0.95, 0.95]
        rows = [(f"{w}-{i}", "m", 1, dt.datetime(2026, 1, 5 + 7 * w), "DE", [0.0] * 8, s, 5) for w, own in enumerate((same, [s for s, _ in scores])) for i, s in enumerate(own)]
        got = serving.score_drift_psi(spark.createDataFrame(rows, SCHEMAS["inference_log"])).collect()
        assert len(got) == 2 and all(r.psi == 0 for r in got)
        return
    labeled = spark.createDataFrame([("m", 1, s, y) for s, y in scores], "model_name string, model_version bigint, score double, label int")
    if job == "roc_auc_binned":
        assert serving.roc_auc_binned(labeled).first().auc == 0.5
    else:
        got = {r.bin: (r.n, r.mean_score, r.positive_rate, r.gap) for r in serving.calibration_table(labeled).collect()}
        assert got == {0: (1, 0.0, 1.0, 1.0), 9: (1, 1.0, 1.0, 0.0), None: (6, None, 2 / 6, None)}


def test_names_collide_whatever_white_space_surrounds_them(spark):
    from trackfold.operators.catalog import experiment_name_conflicts
    from trackfold.sources.tables import SCHEMAS

    rows = [(i, name, "", "active", None, None) for i, name in enumerate(["b", "B\f", "\v b\u00a0", "b c"])]
    assert [(r.normalized_name, r.experiment_ids) for r in experiment_name_conflicts(spark.createDataFrame(rows, SCHEMAS["experiments"])).collect()] == [("b", [0, 1, 2])]
