"""Registry jobs against a direct replay of the stage rules, written plainly in Python."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_rows_equal, data_dir
from trackfold.functions import series
from trackfold.plans import reports

STAGES = ("Staging", "Production", "Archived")
AS_OF = dt.datetime(2026, 7, 4)


def _table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _changes(folder: str) -> dict[str, list[tuple]]:
    seen, per_model = set(), {}
    for r in _table(folder, "stage_changes"):
        stage = r["to_stage"].strip().capitalize()
        row = (r["model_name"], r["version"], stage, r["changed_at"], r["changed_by"], r["archive_existing"])
        if row in seen:
            continue
        seen.add(row)
        rank = STAGES.index(stage) if stage in STAGES else len(STAGES)
        per_model.setdefault(r["model_name"], []).append((r["changed_at"], rank, r["version"], r["archive_existing"], stage))
    return {m: sorted(c) for m, c in per_model.items()}


def _replay(changes: list[tuple], upto=None) -> dict[int, str]:
    stage: dict[int, str] = {}
    for t, _, v, archive, to in changes:
        if upto is not None and t > upto:
            break
        stage[v] = to
        if archive and to != "Archived":
            for u, s in stage.items():
                if u != v and s == to:
                    stage[u] = "Archived"
    return stage


def test_production_version_as_of_brute_force(spark):
    folder = data_dir("sf0.01")
    changes = _changes(folder)
    first = {}
    for r in _table(folder, "inference_log"):
        k = (r["served_at"], r["latency_ms"], r["score"])
        if r["request_id"] not in first or k < first[r["request_id"]][0]:
            first[r["request_id"]] = (k, r)
    expected = []
    for rid, (_, r) in first.items():
        st = _replay(changes.get(r["model_name"], []), upto=r["served_at"])
        prod = [v for v, s in st.items() if s == "Production"]
        expected.append((rid, r["model_name"], r["model_version"], max(prod) if prod else None))
    got = [tuple(x) for x in reports.production_version_as_of(spark, folder).collect()]
    assert_rows_equal(got, expected)


def _stays(folder: str) -> list[tuple]:
    """(model, version, stage, entered, left or None) for every stay, by direct replay."""
    changes = _changes(folder)
    created = {(r["model_name"], r["version"]): r["created_at"] for r in _table(folder, "model_versions")}
    out = []
    for m in {k[0] for k in created}:
        enter = {v: ("None", c) for (mm, v), c in created.items() if mm == m}
        for t, _, v, archive, to in changes.get(m, []):
            moved = [v]
            if archive and to != "Archived":
                moved += [u for u, (s, _) in enter.items() if u != v and s == to]
            for u in moved:
                if u in enter:
                    out.append((m, u, *enter[u], t))
                enter[u] = (to if u == v else "Archived", t)
        for u, (s, start) in enter.items():
            out.append((m, u, s, start, None))
    return out


@pytest.mark.parametrize("chunk_rows", [None, 2])
def test_stage_timeline_brute_force(spark, monkeypatch, chunk_rows):
    if chunk_rows:
        # Two-row chunks send the archiving lookup through chunk prefixes.
        monkeypatch.setattr(series, "CHUNK_ROWS", chunk_rows)
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        got = [tuple(x) for x in reports.registry_stage_timeline(spark, folder).collect()]
        assert_rows_equal(got, _stays(folder))


def test_stage_dwell_times_brute_force(spark):
    folder = data_dir("sf0.01")
    totals: dict[tuple, list] = {}
    for m, v, s, start, end in _stays(folder):
        end = min(end or AS_OF, AS_OF)
        e = totals.setdefault((m, v, s), [0, 0])
        e[0] += 1
        e[1] += max((end - start) // dt.timedelta(microseconds=1), 0)
    expected = [(m, v, s, n, micros // 1_000_000) for (m, v, s), (n, micros) in totals.items()]
    got = [tuple(x) for x in reports.stage_dwell_times(spark, folder).collect()]
    assert_rows_equal(got, expected)
