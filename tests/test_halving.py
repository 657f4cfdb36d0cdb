"""Successive halving against a plain replay, rung by rung."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from trackfold.operators.halving import successive_halving_replay
from trackfold.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 1, 5)


def tables(spark, experiments):
    """Made-up runs: ``experiments`` maps an experiment to its runs, each a list of (step, value)."""
    runs = [(f"{e}-{i:03}", e) for e, own in experiments.items() for i in range(len(own))] + [("unlogged", 1)]
    points = [(f"{e}-{i:03}", "val_loss", v, s, DAY, DAY) for e, own in experiments.items() for i, run in enumerate(own) for s, v in run]
    points += [("unknown", "val_loss", 0.1, 5, DAY, DAY), (runs[0][0], "loss", 0.0, 999, DAY, DAY)]
    table = spark.createDataFrame(runs, "run_id string, experiment_id bigint")
    columns = [f.strip().split()[0] for f in SCHEMAS["runs"].split(",")]
    given = {"status": F.lit("FINISHED"), "start_time": F.lit(str(DAY)).cast("timestamp_ntz"), "exported_at": F.lit(str(DAY)).cast("timestamp_ntz")}
    table = table.select(*[F.col(c) if c in table.columns else given.get(c, F.lit(None).cast("timestamp_ntz" if c == "end_time" else "string")).alias(c) for c in columns])
    return table, spark.createDataFrame(points, SCHEMAS["metrics"])


def replay(runs):
    runs = {r: [(s or 0, v) for s, v in points if math.isfinite(v)] for r, points in runs.items()}
    runs = {r: points for r, points in runs.items() if points}
    last = {r: max(s for s, _ in points) for r, points in runs.items()}
    stopped, rung = {}, 1
    while runs and rung <= max(last.values()):
        field = [r for r in runs if r not in stopped and last[r] >= rung]
        field.sort(key=lambda r: (min((v for s, v in runs[r] if s <= rung), default=math.inf), r))
        stopped.update(dict.fromkeys(field[-(-len(field) // 3) :], rung))
        rung *= 3
    best = {r: min(v for _, v in points) for r, points in runs.items()}
    winner = min(best, key=lambda r: (best[r], r), default=None)
    return {(r, best[r], last[r], stopped.get(r), last[r] - stopped.get(r, last[r]), r == winner) for r in runs}


def test_equals_a_plain_replay(spark):
    rng = random.Random(9)
    run = lambda: [(rng.choice([None, rng.randrange(0, 100)]), rng.choice([math.nan, math.inf, *(round(rng.random(), 1) for _ in range(8))])) for _ in range(rng.randrange(1, 9))]
    experiments = {1: [run() for _ in range(60)], 2: [run() for _ in range(4)], 3: [[(81, 0.5)]], 4: [[(2, 0.1)], [(2, 0.1)]] * 2, 5: [[(None, 0.3)], [(0, 0.3)]], 6: [[(3, math.nan)]]}
    experiments[1][5] *= 2
    got = {}
    for r in successive_halving_replay(*tables(spark, experiments)).collect():
        got.setdefault(r.experiment_id, set()).add(tuple(r)[1:])
    expected = {e: replay({f"{e}-{i:03}": points for i, points in enumerate(own)}) for e, own in experiments.items()}
    assert got == {e: rows for e, rows in expected.items() if rows}


def test_without_values(spark):
    runs, metrics = tables(spark, {1: [[(1, math.nan)]]})
    assert successive_halving_replay(runs, metrics).count() == 0
