"""Hand-built cases: ties, NaN, nulls, single points, empty input, cycles and boundaries.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_rows_equal
from trackfold.operators import catalog, curves, metrics, registry, runs, serving
from trackfold.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def t(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def metric_df(spark, rows):
    """rows: (run_id, key, value, step, ts_minutes[, received_minutes])"""
    full = [(r[0], r[1], r[2], r[3], t(r[4]), t(r[5] if len(r) > 5 else r[4] + 1)) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["metrics"])


def run_df(spark, rows):
    """rows: (run_id, experiment_id, status, exported_minutes, lifecycle, parent, user, start_min, end_min)"""
    full = []
    for r in rows:
        run_id, exp, status, exported, stage = r[:5]
        parent = r[5] if len(r) > 5 else None
        user = r[6] if len(r) > 6 else "u"
        start = t(r[7]) if len(r) > 7 else t(0)
        end = t(r[8]) if len(r) > 8 and r[8] is not None else None
        full.append((run_id, exp, f"name-{run_id}", user, status, start, end, stage, "JOB", parent, f"s3://a/{run_id}", t(exported)))
    return spark.createDataFrame(full, SCHEMAS["runs"])


NAN = float("nan")
INF = float("inf")


def test_latest_metrics_ties_nan_and_null_step(spark):
    m = metric_df(spark, [
        ("r1", "loss", 0.5, None, 10),      # null step reads as 0
        ("r1", "loss", 0.4, 0, 10),         # same step and ts: greater value wins
        ("r1", "loss", NAN, 0, 10),         # NaN counts above every number
        ("r2", "acc", 0.1, 3, 5),
        ("r2", "acc", 0.2, 3, 6),           # later ts wins at equal step
        ("r2", "acc", 0.9, 2, 50),          # smaller step loses despite later ts
        ("r3", "Loss", 1.0, None, 1),       # keys are case-sensitive
        ("r3", "loss", INF, 1, 1),
    ])
    got = metrics.latest_metrics(m).collect()
    assert_rows_equal(got, [
        ("r1", "loss", NAN, 0, t(10)),
        ("r2", "acc", 0.2, 3, t(6)),
        ("r3", "Loss", 1.0, 0, t(1)),
        ("r3", "loss", INF, 1, t(1)),
    ])


def test_metric_summary_counts_retries_once(spark):
    m = metric_df(spark, [
        ("r1", "loss", 1.0, 1, 1, 2),
        ("r1", "loss", 1.0, 1, 1, 7),   # retry of the same point
        ("r1", "loss", 3.0, 2, 2),
        ("r1", "loss", NAN, 3, 3),
        ("r1", "loss", NAN, 3, 3, 9),   # NaN retry collapses too
        ("r1", "loss", -INF, 4, 4),
        ("r2", "loss", 5.0, 1, 1),      # single finite value: no deviation
        ("r3", "loss", NAN, 1, 1),      # nothing finite
    ])
    got = {r["run_id"]: r for r in metrics.metric_summary(m).collect()}
    r1 = got["r1"]
    assert (r1.n_points, r1.n_nan, r1.n_inf) == (4, 1, 1)
    assert (r1.min_value, r1.max_value, r1.mean_value) == (1.0, 3.0, 2.0)
    assert math.isclose(r1.stddev_value, math.sqrt(2.0))
    assert got["r2"].stddev_value is None and got["r2"].mean_value == 5.0
    assert got["r3"].min_value is None and got["r3"].mean_value is None


def test_empty_metric_log(spark):
    m = spark.createDataFrame([], SCHEMAS["metrics"])
    assert metrics.latest_metrics(m).count() == 0
    assert metrics.metric_summary(m).count() == 0
    assert curves.learning_curve(m).count() == 0
    assert curves.divergence_points(m).count() == 0


def test_current_runs_never_revert_to_running(spark):
    r = run_df(spark, [
        ("a", 1, "RUNNING", 1, "active"),
        ("a", 1, " finished ", 5, "active"),
        ("a", 1, "RUNNING", 9, "active"),       # stale snapshot exported after the end
        ("b", 1, "running", 3, "active"),
        ("b", 1, "running", 3, "active"),       # exact repeat
        ("c", 1, "FAILED", 4, "active"),
        ("c", 1, "KILLED", 4, "deleted"),       # tie on exported_at: greater status text wins
    ])
    got = {x.run_id: (x.status, x.lifecycle_stage) for x in runs.current_runs(r).collect()}
    assert got == {"a": ("FINISHED", "active"), "b": ("RUNNING", "active"), "c": ("KILLED", "deleted")}
    hist = runs.run_status_history(r).filter("run_id = 'a'").orderBy("valid_from").collect()
    assert [(h.status, h.is_current) for h in hist] == [("RUNNING", False), ("FINISHED", True)]


def test_merge_runs_is_order_insensitive(spark):
    snaps = run_df(spark, [
        ("a", 1, "RUNNING", 1, "active"), ("a", 1, "FINISHED", 5, "active"), ("a", 1, "RUNNING", 9, "active"),
        ("b", 2, "RUNNING", 2, "active"), ("b", 2, "KILLED", 3, "deleted"),
    ])
    first, second = snaps.filter("exported_at > '2026-01-05 12:04:00'"), snaps.filter("exported_at <= '2026-01-05 12:04:00'")
    one_go = runs.current_runs(snaps).collect()
    batched = runs.merge_runs(runs.current_runs(first), second).collect()
    reverse = runs.merge_runs(runs.current_runs(second), first).collect()
    twice = runs.merge_runs(runs.current_runs(snaps), snaps).collect()
    for other in (batched, reverse, twice):
        assert_rows_equal(other, one_go)


def test_run_ancestry_depth_missing_parent_and_cycle(spark):
    r = run_df(spark, [
        ("root", 1, "FINISHED", 1, "active"),
        ("child", 1, "FINISHED", 1, "active", "root"),
        ("grand", 1, "FINISHED", 1, "active", "child"),
        ("orphan", 1, "FINISHED", 1, "active", "gone"),   # parent not in runs
        ("x", 1, "FINISHED", 1, "active", "y"),
        ("y", 1, "FINISHED", 1, "active", "x"),           # a cycle
    ])
    got = runs.run_ancestry(r).collect()
    assert_rows_equal(got, [
        ("root", "root", 0), ("child", "root", 1), ("grand", "root", 2),
        ("orphan", "orphan", 0), ("x", None, None), ("y", None, None),
    ])


def test_params_conflicts_and_numbers(spark):
    p = spark.createDataFrame([
        ("r1", "lr", " 0.01 "), ("r1", "lr", "0.01"), ("r1", "opt", "Adam "),
        ("r2", "lr", "1e-02"), ("r2", "lr", ".0100 "), ("r3", "lr", ".0100"), ("r3", "x", ""),
        ("r3", "y", "nan"), ("r3", "z", "inf"), ("r3", "w", "-2.5E+1"),
    ], SCHEMAS["params"])
    clean, quarantine = catalog.clean_params(p)
    got = {(r.run_id, r.key): (r.value, r.num_value) for r in clean.collect()}
    assert got[("r1", "lr")] == ("0.01", 0.01)
    assert got[("r1", "opt")] == ("Adam", None)
    assert got[("r3", "lr")] == (".0100", 0.01)
    assert got[("r3", "x")] == ("", None) and got[("r3", "y")][1] is None and got[("r3", "z")][1] is None
    assert got[("r3", "w")] == ("-2.5E+1", -25.0)
    assert [(r.run_id, r.key) for r in quarantine.collect()] == [("r2", "lr")]


def test_current_tags_tie_on_set_at_takes_greatest_value(spark):
    tg = spark.createDataFrame([
        ("r1", "team", "b", t(1)), ("r1", "team", "a", t(1)), ("r1", "team", "z", t(0)),
        ("r2", "team", " Platform ", t(2)),
    ], SCHEMAS["tags"])
    got = {r.run_id: r.value for r in catalog.current_tags(tg).collect()}
    assert got == {"r1": "b", "r2": " Platform "}
    assert [r.run_id for r in catalog.tag_search(tg).collect()] == ["r2"]


def test_auc_one_class_and_ties(spark):
    rows = [("m", 1, "q1", 0.5, 1), ("m", 1, "q2", 0.5, 0), ("m", 1, "q3", 0.9, 1), ("m", 1, "q4", 0.1, 0),
            ("m", None, "q5", 0.3, 1), ("m", None, "q6", 0.7, 1)]
    lab = spark.createDataFrame(rows, "model_name string, model_version bigint, request_id string, score double, label int")
    got = {r.model_version: (r.n, r.positives, r.auc) for r in serving.roc_auc_exact(lab).collect()}
    # pairs: (0.5 vs 0.5) half, (0.5 vs 0.1) win, (0.9 vs 0.5) win, (0.9 vs 0.1) win -> 3.5 / 4
    assert got[1] == (4, 2, 0.875)
    assert got[None] == (2, 2, None)


def test_scores_at_zero_one_and_threshold(spark):
    rows = [("m", 1, "a", 0.0, 0, "us "), ("m", 1, "b", 1.0, 1, None), ("m", 1, "c", 0.5, 0, "US"), ("m", 1, "d", 0.4999, 1, "us")]
    lab = spark.createDataFrame(rows, "model_name string, model_version bigint, request_id string, score double, label int, segment string")
    rep = {r.segment: r for r in serving.classification_report(lab).collect()}
    assert set(rep) == {"US", "UNKNOWN"}
    us = rep["US"]
    assert (us.tp, us.fp, us.tn, us.fn) == (0, 1, 1, 1)
    assert us.precision == 0.0 and us.recall == 0.0 and us.f1 == 0.0
    unk = rep["UNKNOWN"]
    assert (unk.tp, unk.fp, unk.tn, unk.fn) == (1, 0, 0, 0)
    cal = {r.bin: r.n for r in serving.calibration_table(lab).collect()}
    assert cal == {0: 1, 9: 1, 5: 1, 4: 1}


def test_no_predicted_positives_gives_null_precision(spark):
    rows = [("m", 1, "a", 0.01, 1, "X"), ("m", 1, "b", 0.02, 0, "X")]
    lab = spark.createDataFrame(rows, "model_name string, model_version bigint, request_id string, score double, label int, segment string")
    r = serving.classification_report(lab).first()
    assert r.precision is None and r.recall == 0.0
    sweep = serving.threshold_sweep(lab).collect()
    assert len(sweep) == 19
    # f1 is 0 (the positive is missed), so the smallest threshold is the one best
    assert [s.threshold for s in sweep if s.is_best] == [0.05]
    negatives_only = spark.createDataFrame([("m", 1, "a", 0.01, 0, "X"), ("m", 1, "b", 0.02, 0, "X")], lab.schema)
    swept = serving.threshold_sweep(negatives_only).collect()
    assert all(s.f1 is None for s in swept) and not any(s.is_best for s in swept)


def _brute_ema(values, a):
    out, s = [], None
    for v in values:
        if v is None or math.isnan(v) or math.isinf(v):
            out.append(None)
            continue
        s = v if s is None else a * s + (1 - a) * v
        out.append(s)
    return out


def test_smoothed_history_matches_sequential_recurrence(spark):
    vals = [1.0, 2.0, NAN, 4.0, INF] + [float(i % 7) for i in range(300)]
    m = metric_df(spark, [("r", "loss", v, i, i) for i, v in enumerate(vals)])
    got = curves.smoothed_history(m, 0.6).orderBy("step").collect()
    want = _brute_ema(vals, 0.6)
    for g, w in zip(got, want):
        if w is None:
            assert g.smoothed is None
        else:
            assert math.isclose(g.smoothed, w, rel_tol=1e-12, abs_tol=1e-12)


def test_early_stopping_brute_force(spark):
    vals = [5, 4, 4.5, 3, 3.2, 3.1, NAN, 3.3, 3.05, 3.4, 3.5, 3.6, 3.7, 3.8, 3.9, 4.0, 2.0]
    m = metric_df(spark, [("r", "val_loss", float(v), i, i) for i, v in enumerate(vals)])
    got = curves.early_stopping_candidates(m, patience=10).collect()
    # finite points after the improvement at step 3 (value 3): steps 4, 5, 7, ..., 14 are ten
    assert [(g.best_step, g.best_value, g.stop_step) for g in got] == [(3, 3.0, 14)]


def test_downsampling_keeps_first_last_and_at_most_100(spark):
    m = metric_df(spark, [("r", "loss", float(i), i * 3, i) for i in range(257)])
    got = [r.step for r in curves.downsampled_history(m).orderBy("step").collect()]
    n = 257
    want = sorted({3 * (1 + (i * (n - 1)) // 99 - 1) for i in range(100)})
    assert got == want and len(got) == 100 and got[0] == 0 and got[-1] == 3 * 256


def test_divergence_blow_up_and_non_finite(spark):
    m = metric_df(spark, [
        ("r", "loss", 2.0, 1, 1), ("r", "loss", 1.0, 2, 2), ("r", "loss", 10.5, 3, 3), ("r", "loss", NAN, 4, 4),
        ("r", "acc", 0.1, 1, 1), ("r", "acc", 50.0, 2, 2), ("r", "acc", INF, 3, 3),
        ("s", "loss", -1.0, 1, 1), ("s", "loss", 100.0, 2, 2),   # smallest earlier value not positive
    ])
    got = curves.divergence_points(m).collect()
    assert_rows_equal(got, [("r", "loss", 3, t(3), 10.5, "blow_up"), ("r", "acc", 3, t(3), INF, "non_finite")])


def test_step_gaps(spark):
    m = metric_df(spark, [("r", "k", 0.0, s, s) for s in (3, 4, 8, 8, 10)] + [("r", "k", 0.0, None, 0)])
    got = curves.step_gaps(m).collect()
    assert_rows_equal(got, [("r", "k", 5, 7, 3), ("r", "k", 9, 9, 1)])


def test_pareto_front_keeps_identical_pairs(spark):
    r = run_df(spark, [(f"r{i}", 1, "FINISHED", 1, "active") for i in range(5)])
    m = metric_df(spark, [
        ("r0", "val_auc", 0.9, 1, 1), ("r0", "epoch_time_s", 10.0, 1, 1),
        ("r1", "val_auc", 0.9, 1, 1), ("r1", "epoch_time_s", 10.0, 1, 1),   # identical to r0
        ("r2", "val_auc", 0.8, 1, 1), ("r2", "epoch_time_s", 5.0, 1, 1),
        ("r3", "val_auc", 0.8, 1, 1), ("r3", "epoch_time_s", 6.0, 1, 1),    # dominated by r2
        ("r4", "val_auc", 0.7, 1, 1), ("r4", "epoch_time_s", 20.0, 1, 1),   # dominated by all
    ])
    got = sorted(x.run_id for x in metrics.pareto_front(r, m).collect())
    assert got == ["r0", "r1", "r2"]


def test_registry_archive_existing_and_stage_order(spark):
    mv = spark.createDataFrame([
        ("m", v, None, f"s{v}", "READY", t(0), None) for v in (1, 2, 3, 4)
    ], SCHEMAS["model_versions"])
    sc = spark.createDataFrame([
        ("m", 1, "production", t(10), "a", False),
        ("m", 2, "Staging", t(20), "a", False),
        ("m", 2, " Production", t(30), "a", True),     # archives version 1
        ("m", 3, "Production", t(40), "a", False),     # both 2 and 3 in Production
        ("m", 3, "Production", t(40), "a", False),     # exact repeat
        ("m", 4, "Archived", t(50), "a", False),
        ("m", 4, "Staging", t(50), "a", False),        # same instant: Staging applies before Archived
    ], SCHEMAS["stage_changes"])
    cur = {r.version: (r.stage, r.stage_since, r.n_changes) for r in registry.model_stage_current(mv, sc).collect()}
    assert cur == {1: ("Archived", t(30), 1), 2: ("Production", t(30), 2), 3: ("Production", t(40), 1), 4: ("Archived", t(50), 2)}
    dwell = {(r.version, r.stage): (r.entries, r.seconds) for r in registry.stage_dwell_times(mv, sc, as_of="2026-01-05 13:00:00").collect()}
    assert dwell[(1, "None")] == (1, 600) and dwell[(1, "Production")] == (1, 1200) and dwell[(1, "Archived")] == (1, 1800)
    assert dwell[(4, "Staging")] == (1, 0)
    log = spark.createDataFrame([
        ("r1", "m", 1, t(15), "US", [0.0] * 8, 0.5, 10), ("r2", "m", 2, t(35), "US", [0.0] * 8, 0.5, 10),
        ("r3", "m", 2, t(45), "US", [0.0] * 8, 0.5, 10), ("r4", "m", 1, t(5), "US", [0.0] * 8, 0.5, 10),
    ], SCHEMAS["inference_log"])
    pv = {r.request_id: r.production_version for r in registry.production_version_as_of(log, mv, sc).collect()}
    assert pv == {"r1": 1, "r2": 2, "r3": 3, "r4": None}


@pytest.mark.parametrize("q", [0.5, 0.95, 0.99])
def test_nearest_rank_quantile_brute_force(spark, q):
    from trackfold.functions.ranking import nearest_rank_quantiles

    vals = [float((i * 37) % 101) / 7.0 for i in range(333)] + [0.0, 1e9]
    df = spark.createDataFrame([("g", v) for v in vals], "g string, v double")
    got = nearest_rank_quantiles(df, ["g"], "v", {"p": q}).first()
    s = sorted(vals)
    want = s[max(math.ceil(q * len(s)), 1) - 1]
    assert got.p == want and got.n == len(vals)


def test_ordered_positions_brute_force(spark):
    from trackfold.functions.ranking import ordered_positions, unit_bucket

    rows = [("a" if i % 4 else "b", f"id{i:04d}", ((i * 7919) % 1000) / 1000.0) for i in range(500)]
    rows += [("a", "dup1", 0.5), ("a", "dup0", 0.5), ("a", "top", 1.0), ("a", "nan", NAN)]
    df = spark.createDataFrame(rows, "g string, id string, s double")
    got = {(r.g, r.id): r.position for r in ordered_positions(df, ["g"], [F.col("s").desc(), F.col("id")], unit_bucket("s", descending=True)).collect()}
    for g in ("a", "b"):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-(math.inf if math.isnan(r[2]) else r[2]), r[1]))
        for pos, r in enumerate(members, start=1):
            assert got[(g, r[1])] == pos
