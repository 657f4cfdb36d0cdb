"""Calibration curves against a plain sequential fit, and saved curves against their labels."""

import math
import random

import numpy as np
import pytest

from tests.conftest import data_dir
from trackfold.operators.calibration import calibrated, calibration_curves
from trackfold.plans.publish import recalibrate_scores


def sequential_fit(pairs):
    """Pool neighbours that fall, one score after the other; returns the value at every score."""
    blocks = []
    for score in sorted({s for s, _ in pairs}):
        labels = [y for s, y in pairs if s == score]
        blocks.append([[score], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            scores, hits, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + scores, blocks[-1][1] + hits, blocks[-1][2] + n]
    return {s: hits / n for scores, hits, n in blocks for s in scores}


@pytest.mark.parametrize("width", ["1", "13"])
def test_curves_equal_a_sequential_fit(spark, width):
    """Made-up scores: one model with most requests, one with a single label, ties, and scores that are not finite."""
    rng = random.Random(2)
    rows = [("big", round(rng.random(), 3), None) for _ in range(3000)]
    rows = [(m, s, int(rng.random() < s**2)) for m, s, _ in rows]
    rows += [("small", 0.4, 1), ("odd", math.nan, 1), ("odd", math.inf, 0), ("falling", 0.1, 1), ("falling", 0.9, 0), ("signed", -0.0, 1), ("signed", 0.0, 0)]
    asked = [(m, s) for m in ("big", "small", "odd", "falling", "new") for s in (-1.0, 0.0, 0.1234, 0.5, 0.7777, 1.0, 7.0, math.nan, -math.inf)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", width)
    try:
        curves = calibration_curves(spark.createDataFrame(rows, "model_name string, score double, label int"))
        requests = spark.createDataFrame([(i, m, s, 1.0) for i, (m, s) in enumerate(asked + [r[:2] for r in rows])], "id int, model_name string, score double, calibrated double")
        got = calibrated(requests, curves)
        assert got.columns == requests.columns
        got = {r.id: r.calibrated for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    fits = {m: sequential_fit([(s, y) for n, s, y in rows if n == m and math.isfinite(s)]) for m in ("big", "small", "odd", "falling", "new", "signed")}
    for i, (m, s) in enumerate(asked + [r[:2] for r in rows]):
        x = sorted(fits[m])
        if not x or not math.isfinite(s):
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(np.interp(s, x, [fits[m][v] for v in x]), abs=1e-12), (m, s)


def test_saved_curves(spark, tmp_path):
    target = f"file:{tmp_path}/curves"
    got = recalibrate_scores(spark, data_dir("sf0.01"), target).toPandas()
    assert not got.request_id.duplicated().any()
    for _, own in got.dropna().groupby("model_name"):
        assert own.sort_values("score").calibrated.is_monotonic_increasing
    saved = spark.read.parquet(target)
    assert saved.columns == ["model_name", "score", "calibrated"]
    again = calibrated(spark.createDataFrame(got[["request_id", "model_name", "score"]]), saved).toPandas()
    assert again.set_index("request_id").calibrated.sort_index().equals(got.set_index("request_id").calibrated.sort_index())


def test_no_requests(spark):
    none = spark.createDataFrame([], "model_name string, score double, label int")
    assert calibration_curves(none).count() == calibrated(none, calibration_curves(none)).count() == 0
