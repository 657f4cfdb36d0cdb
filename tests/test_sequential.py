"""Accuracy intervals against their definition, false alarms on equal versions, and daily verdicts."""

import datetime as dt
import math

import numpy as np
import pytest

from trackfold.operators.sequential import accuracy_interval, challenger_sequential_test
from trackfold.sources.tables import SCHEMAS


def test_interval_ends():
    cases = [(s, n) for n in (0, 1, 2, 7, 400) for s in {0, n // 3, n}]
    weight = lambda p, s, n: (n + 1) * math.comb(n, s) * p**s * (1 - p) ** (n - s)
    for (s, n), low, high in zip(cases, *accuracy_interval(*np.array(cases).T)):
        for end, outside in ((low, low - 1e-6), (high, high + 1e-6)):
            assert weight(end, s, n) >= 1 / 40 * (1 - 1e-9)
            assert not 0 <= outside <= 1 or weight(outside, s, n) < 1 / 40


def test_equal_versions_rarely_part():
    rng = np.random.default_rng(2)
    alarms = 0
    for _ in range(300):
        counts = [np.cumsum(rng.binomial(20, 0.8, 60)) for _ in range(2)]
        (a_low, a_high), (b_low, b_high) = (accuracy_interval(c, np.arange(20, 1220, 20)) for c in counts)
        alarms += bool(((a_low > b_high) | (b_low > a_high)).any())
    assert alarms <= 15


def test_verdicts(spark):
    """Made-up labels: the challenger is right, the champion wrong for two days and right afterwards."""
    start = dt.datetime(2026, 3, 1)
    versions = spark.createDataFrame([(m, v, None, "s", "READY", start, None) for m in ("m", "alone") for v in (1, 2)], SCHEMAS["model_versions"])
    changes = [("m", 1, "Production", start, "", False), ("m", 2, "Staging", start, "", False), ("alone", 1, "Production", start, "", False)]
    rows = [("m", v, math.nan if v == 2 else 0.9, int(v == 2 or day > 1), start + dt.timedelta(days=day)) for day in (0, 1, 3, 9) for v in (1, 2) for _ in range(4 if day < 1 else 300)]
    rows += [("m", 3, 0.9, 1, start + dt.timedelta(days=5)), ("alone", 1, 0.9, 1, start), ("m", None, 0.9, 1, start + dt.timedelta(days=6))]
    labeled = spark.createDataFrame(rows, "model_name string, model_version bigint, score double, label int, observed_at timestamp_ntz")
    got = challenger_sequential_test(labeled, versions, spark.createDataFrame(changes, SCHEMAS["stage_changes"])).orderBy("day").collect()
    assert [(r.day.day, r.champion, r.challenger, r.verdict) for r in got] == [(1, 1, 2, "open"), (2, 1, 2, "better"), (4, 1, 2, "better"), (10, 1, 2, "better")]
    assert got[0].challenger_high == 1 and got[0].champion_low == 0 and got[0].champion_high == pytest.approx(1 - 0.005 ** 0.25)
