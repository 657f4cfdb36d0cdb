"""Gaps and divergences come out right with copies of points, which are not removed first."""

import datetime as dt
import math

import pytest

from trackfold.functions import series
from trackfold.operators import curves
from trackfold.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1)


@pytest.fixture
def numbered(monkeypatch):
    """The rows that get a position, in chunks of three rows."""
    seen, number = [], series.number
    monkeypatch.setattr(series, "CHUNK_ROWS", 3)
    monkeypatch.setattr(series, "number", lambda df, *args: seen.append(df) or number(df, *args))
    return seen


def points(spark, *rows):
    """Each point three times, as if sent again."""
    return spark.createDataFrame([("r", key, value, step, T0, T0) for key, step, value in rows] * 3, SCHEMAS["metrics"])


def grouped(df) -> bool:
    return "Aggregate" in df._jdf.queryExecution().optimizedPlan().toString()


def test_step_gaps(spark, numbered):
    found = curves.step_gaps(points(spark, ("a", 1, 0.0), ("a", 2, 0.0), ("a", 5, 0.0), ("a", 6, 0.0), ("a", 9, 0.0), ("b", 4, 0.0)))
    assert sorted(map(tuple, found.collect())) == [("r", "a", 3, 4, 2), ("r", "a", 7, 8, 2)]
    assert not grouped(numbered[0])


def test_divergence_points(spark, numbered):
    rows = [("loss", 1, 2.0), ("loss", 2, 1.0), ("loss", None, 9.0), ("loss", 3, 10.5), ("loss", 4, math.nan)]
    rows += [("auc", 1, 0.1), ("auc", 2, 9.0), ("auc", 4, math.inf), ("auc", 3, -math.inf), ("my_loss", 1, math.inf), ("rmse", 1, 1.0)]
    found = curves.divergence_points(points(spark, *rows))
    expected = [("r", "auc", 3, T0, -math.inf, "non_finite"), ("r", "loss", 3, T0, 10.5, "blow_up"), ("r", "my_loss", 1, T0, math.inf, "non_finite")]
    assert sorted(map(tuple, found.collect())) == expected
    assert not grouped(numbered[0]) and {r.key for r in numbered[0].select("key").distinct().collect()} == {"loss", "my_loss"}
