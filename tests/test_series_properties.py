"""Chunked series statistics equal direct computation for random series and chunk sizes."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trackfold.functions import series

values = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
frames = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), values), min_size=1, max_size=60
)


def _direct(rows, halo):
    """Per group in order: trailing sum over halo + 1 rows, running min before the row."""
    out = {}
    by_group = {}
    for g, i, v in sorted(set(rows), key=lambda r: (r[0], r[1], r[2] is not None, r[2] or 0.0)):
        by_group.setdefault(g, []).append((i, v))
    for g, pts in by_group.items():
        lo = None
        for n, (i, v) in enumerate(pts):
            window = [x for _, x in pts[max(0, n - halo): n + 1] if x is not None]
            out[(g, i, v)] = (sum(window) if window else None, lo)
            if v is not None:
                lo = v if lo is None else min(lo, v)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=frames, chunk=st.integers(2, 9), halo=st.integers(0, 3))
def test_chunked_windows_match_direct(spark, monkeypatch, rows, chunk, halo):
    halo = min(halo, chunk - 1)
    monkeypatch.setattr(series, "CHUNK_ROWS", chunk)
    df = spark.createDataFrame(sorted(set(rows), key=repr), "g string, i int, v double")
    d = series.number(df, ["g"], ["i", "v"], halo)
    d = d.withColumn("_sum", F.sum("v").over(series.chunk_window(["g"]).rowsBetween(-halo, 0)))
    d = d.filter(~F.col(series.HALO))
    d = series.running(d, ["g"], [("_lo", "min", F.col("v"))], inclusive=False)
    got = {(r.g, r.i, r.v): (r._sum, r._lo) for r in d.collect()}
    want = _direct(rows, halo)
    assert got.keys() == want.keys()
    for k, (s, lo) in want.items():
        gs, glo = got[k]
        assert (s is None and gs is None) or math.isclose(gs, s, rel_tol=1e-9, abs_tol=1e-6), (k, gs, s)
        assert glo == lo, (k, glo, lo)
