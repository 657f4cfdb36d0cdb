"""Series statistics stay exact when series are cut into many small chunks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, assert_rows_equal, data_dir
from trackfold.functions import series
from trackfold.operators import curves
from trackfold.plans import reports
from trackfold.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 1, 5)

CASES = {
    "learning_curve": (reports.learning_curve, curves.LEARNING_CURVE_SQL),
    "early_stopping_candidates": (reports.early_stopping_candidates, curves.EARLY_STOPPING_CANDIDATES_SQL),
    "divergence_points": (reports.divergence_points, curves.DIVERGENCE_POINTS_SQL),
    "step_gaps": (reports.step_gaps, curves.STEP_GAPS_SQL),
    "metric_anomalies": (reports.metric_anomalies, curves.METRIC_ANOMALIES_SQL),
    "downsampled_history": (reports.downsampled_history, curves.DOWNSAMPLED_HISTORY_SQL),
    "time_to_best": (reports.time_to_best, curves.TIME_TO_BEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_chunks_match_sql(spark, monkeypatch, name):
    # Chunks of 37 rows put halo copies and chunk prefixes on almost every series.
    monkeypatch.setattr(series, "CHUNK_ROWS", 37)
    job, sql = CASES[name]
    path = data_dir("sf0.001")
    assert_matches_sql(job(spark, path), sql, path)


def test_best_points_of_a_series_over_many_partitions(spark):
    """Made-up series with ties, copies and NaN; its points must not be written and read back on the way."""
    rows = [("r", key, float("nan") if i % 50 == 7 else float((i * 37) % 101 - 50), i, DAY + dt.timedelta(seconds=i), DAY) for key in ("loss", "auc") for i in range(400)]
    metrics = spark.createDataFrame(rows + rows[::3], SCHEMAS["metrics"])
    runs = spark.createDataFrame([("r", DAY, DAY)], "run_id string, exported_at timestamp_ntz, start_time timestamp_ntz")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        best = curves.time_to_best(metrics, runs)
        got = {r.key: (r.best_value, r.best_step, r.seconds_to_best, r.points_to_best) for r in best.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    for key, pick in (("loss", min), ("auc", max)):
        value = pick(r[2] for r in rows if r[1] == key and r[2] == r[2])
        step = next(r[3] for r in rows if r[1] == key and r[2] == value)
        assert got[key] == (value, step, step, step)
    path = data_dir("sf0.001")
    assert "ExistingRDD" not in reports.time_to_best(spark, path)._jdf.queryExecution().toString()


def test_smoothing_is_the_same_with_small_chunks(spark, monkeypatch):
    path = data_dir("sf0.001")
    whole = [tuple(r) for r in reports.smoothed_history(spark, path).collect()]
    monkeypatch.setattr(series, "CHUNK_ROWS", 90)
    small = [tuple(r) for r in reports.smoothed_history(spark, path).collect()]
    assert_rows_equal(small, whole)


def test_positions_are_a_permutation_under_any_partitioning(spark):
    rows = [("a", i % 7, float(i)) for i in range(200)] + [("b", 3, 1.0), ("b", 1, 2.0)]
    df = spark.createDataFrame(rows, "g string, step int, v double").dropDuplicates()
    for parts in (1, 3, 16):
        got = series.positions(df, ["g"], ["step", "v"], partitions=parts).select("g", "step", "v", series.POS)
        expected = sorted(set(rows))
        want, seen = [], {}
        for g, step, v in expected:
            seen[g] = seen.get(g, 0) + 1
            want.append((g, step, v, seen[g]))
        assert_rows_equal([tuple(r) for r in got.collect()], want)


def test_running_min_skips_nulls_and_respects_exclusion(spark, monkeypatch):
    monkeypatch.setattr(series, "CHUNK_ROWS", 3)
    vals = [5.0, None, 3.0, 4.0, None, 1.0, 2.0]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(vals)], "g string, i int, v double")
    d = series.chunked(series.positions(df, ["g"], ["i"]), ["g"], 0)
    d = series.running(d, ["g"], [("before", "min", F.col("v"))], inclusive=False)
    got = sorted((r.i, r.before) for r in d.collect())
    want, lo = [], None
    for i, v in enumerate(vals):
        want.append((i, lo))
        if v is not None:
            lo = v if lo is None else min(lo, v)
    assert got == want
