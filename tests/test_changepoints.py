"""Steady stretches against a search over all divisions, and planted jumps."""

import datetime as dt
import math
import random

import pytest

from trackfold.operators.changepoints import metric_change_points
from trackfold.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 1, 5)


def divided(values):
    """Least total and fewest stretches over all divisions."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0.0
    penalty = 3 * noise * math.log(n)
    best = [(0.0, 0)]
    for end in range(1, n + 1):
        options, total, squares = [], 0.0, 0.0
        for start in range(end - 1, -1, -1):
            total, squares = total + values[start], squares + values[start] ** 2
            options.append((round(best[start][0] + penalty + squares - total * total / (end - start), 9), best[start][1] + 1))
        best.append(min(options))
    return best[-1], penalty


def test_totals_equal_a_full_search(spark):
    """Made-up series: noise, jumps, ramps, constants, two levels, and points out of order and repeated."""
    rng = random.Random(5)
    kinds = [
        lambda i: rng.gauss(0, 1), lambda i: rng.gauss(5 * (i > 20), 1), lambda i: i / 3 + rng.gauss(0, 0.1), lambda i: 2.5,
        lambda i: float(i % 2), lambda i: 1e6 + rng.gauss(3 * (i // 15), 0.5), lambda i: float(i >= 7),
    ]
    series = {f"r{k}-{n}": [kind(i) for i in range(n)] for k, kind in enumerate(kinds) for n in (1, 2, 3, 40, 90)}
    rows = [(r, "loss", v, i or None, DAY, DAY) for r, values in series.items() for i, v in enumerate(values)]
    rows += rows[::7] + [("r0-40", "loss", math.nan, 5, DAY, DAY), ("gone", "loss", math.inf, 5, DAY, DAY)]
    rng.shuffle(rows)
    got = {}
    for r in metric_change_points(spark.createDataFrame(rows, SCHEMAS["metrics"])).collect():
        got.setdefault(r.run_id, []).append(r)
    assert got.keys() == series.keys()
    for run_id, values in series.items():
        found = sorted(got[run_id], key=lambda r: r.stretch)
        (least, fewest), penalty = divided([v - values[0] for v in values])  # near 0, where sums of squares are exact enough
        total, at = 0.0, 0
        for i, r in enumerate(found, 1):
            own = values[at : at + r.n_points]
            assert (r.stretch, r.from_step, r.to_step) == (i, at, at + len(own) - 1)
            assert r.level == pytest.approx(sum(own) / len(own))
            total, at = total + penalty + sum((v - r.level) ** 2 for v in own), at + len(own)
        assert at == len(values)
        assert total == pytest.approx(least, abs=1e-6), run_id
        assert len(found) == fewest, run_id


def test_planted_jumps_are_found(spark):
    rng = random.Random(8)
    values = [rng.gauss(level, 0.2) for level in (0, 3, 1, 4) for _ in range(500)]
    rows = [("a", "epoch_time_s", v, i, DAY, DAY) for i, v in enumerate(values)]
    got = metric_change_points(spark.createDataFrame(rows, SCHEMAS["metrics"])).orderBy("stretch").collect()
    assert [r.from_step for r in got] == [0, 500, 1000, 1500]
    assert metric_change_points(spark.createDataFrame([], SCHEMAS["metrics"])).count() == 0
