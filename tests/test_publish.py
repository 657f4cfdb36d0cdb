"""Published tables: idempotent reruns, incremental appends, merges, purges and registry appends."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trackfold.plans import  publish
from trackfold.sources.tables import read_table

SMALL = "sf0.001"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_metric_history_is_partitioned_by_run_bucket(spark, tmp_path):
    publish.publish_metric_history(spark, data_dir(SMALL), str(tmp_path))
    parts = [d for d in os.listdir(tmp_path / "metric_history") if d.startswith("run_bucket=")]
    assert parts
    assert os.path.isdir(tmp_path / "quarantine")


def test_purge_removes_only_purged_runs(spark, tmp_path):
    base = data_dir(SMALL)
    report = publish.purge_deleted_runs(spark, base, str(tmp_path))
    purged = {r.run_id for r in report.select("run_id").collect()}
    assert purged
    for name in ("runs", "params", "tags", "metrics"):
        before = read_table(spark, base, name)
        after = read_table(spark, str(tmp_path), name)
        assert after.filter(F.col("run_id").isin(list(purged))).count() == 0
        kept = before.filter(~F.col("run_id").isin(list(purged)))
        assert after.count() == kept.count()
        assert after.exceptAll(kept).count() == 0


def test_register_best_model_appends_ready_versions(spark, tmp_path):
    base = data_dir(SMALL)
    winners = publish.register_best_model(spark, base, str(tmp_path))
    reg = publish.registered_versions(spark, str(tmp_path))
    original = read_table(spark, base, "model_versions")
    assert reg.count() == original.count() + winners.count()
    new = reg.exceptAll(original)
    assert {r.status for r in new.collect()} == {"READY"}
    assert sorted(r.version for r in new.collect()) == sorted(r.new_version for r in winners.collect())
