"""Jobs that publish the clean tracking, serving and registry tables.

Each job reads the raw exports from ``base_dir``, writes its table (and its
quarantine, where rows can be rejected) under ``target_dir`` — by default a
new folder under the session's checkpoint folder — and returns the published
table read back from storage, so what a caller sees is exactly what was
written.  The writers themselves live in ``trackfold.plans.ingest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfold.operators import calibration, registry, serving
from trackfold.plans import ingest
from trackfold.plans.storage import read_existing, scratch_path
from trackfold.sources import Tables
from trackfold.sources.tables import SCHEMAS

METRIC_HISTORY_COLUMNS = ["run_id", "key", "step", "ts", "value", "is_nan", "received_at"]
PARAMS_COLUMNS = ["run_id", "key", "value", "num_value"]
REQUEST_COLUMNS = [
    "request_id", "model_name", "model_version", "served_at", "segment", "features", "score", "latency_ms", "retries",
]
LABELED_COLUMNS = [
    "request_id", "model_name", "model_version", "served_at", "segment", "score", "label", "observed_at", "label_delay_s",
]
STATUS_HISTORY_COLUMNS = ["run_id", "status", "valid_from", "valid_to", "is_current"]


def _target(spark: SparkSession, name: str, target_dir: str | None) -> str:
    return (target_dir or scratch_path(spark, name)).rstrip("/")


def publish_metric_history(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean metric history, written partitioned by run bucket; invalid rows go to ``quarantine``.

    Rerunning on the same files rewrites the same table; new files are added
    with ``ingest.append_metric_history`` on the same folders.
    """
    root = _target(spark, "metric_history", target_dir)
    t = Tables(spark, base_dir)
    ingest.write_metric_history(spark, t.metrics, t.runs, f"{root}/metric_history", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/metric_history").select(*METRIC_HISTORY_COLUMNS)


def publish_params(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Params keyed by (run_id, key) with parsed numbers; conflicting values go to ``quarantine``."""
    root = _target(spark, "params", target_dir)
    ingest.write_params(spark, Tables(spark, base_dir).params, f"{root}/params", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/params").select(*PARAMS_COLUMNS)


def publish_requests(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """One clean row per scoring request, partitioned by served date; invalid ones go to ``quarantine``."""
    root = _target(spark, "requests", target_dir)
    ingest.write_requests(spark, Tables(spark, base_dir).inference_log, f"{root}/requests", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/requests").select(*REQUEST_COLUMNS)


def publish_labeled(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """The labelled serving table keyed by request_id, rebuilt so label corrections replace older labels."""
    root = _target(spark, "labeled", target_dir)
    t = Tables(spark, base_dir)
    ingest.write_labeled(spark, t.inference_log, t.outcomes, f"{root}/labeled")
    return spark.read.parquet(f"{root}/labeled").select(*LABELED_COLUMNS)


def publish_current_runs(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge every run snapshot into a runs table keyed by run_id (order-insensitive and idempotent)."""
    root = _target(spark, "current_runs", target_dir)
    ingest.merge_runs_table(spark, Tables(spark, base_dir).runs, f"{root}/runs")
    cols = [c.split()[0] for c in SCHEMAS["runs"].split(", ")]
    return spark.read.parquet(f"{root}/runs").select(*cols)


def publish_status_history(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Dated status history keyed by (run_id, valid_from)."""
    root = _target(spark, "status_history", target_dir)
    ingest.write_status_history(spark, Tables(spark, base_dir).runs, f"{root}/status_history")
    return spark.read.parquet(f"{root}/status_history").select(*STATUS_HISTORY_COLUMNS)


def purge_deleted_runs(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the tracking tables without purged runs under ``target_dir``; return the purge report.

    The report is computed from the tables before the purge and written next
    to them, so it stays readable once the rows it counts are gone.
    """
    root = _target(spark, "purge", target_dir)
    t = Tables(spark, base_dir)
    report = ingest.purge_runs(spark, t.experiments, t.runs, t.params, t.tags, t.metrics, root)
    report.write.mode("overwrite").parquet(f"{root}/purge_report")
    return spark.read.parquet(f"{root}/purge_report")


def register_best_model(
    spark: SparkSession, base_dir: str, registry_dir: str | None = None, model_name: str = "churn_classifier"
) -> DataFrame:
    """Register each experiment's best finished run as a new READY version of ``model_name``.

    The registry table starts as a copy of the exported ``model_versions``
    (when ``registry_dir`` is new) and the winners are appended to it.
    """
    root = _target(spark, "registry", registry_dir)
    target = f"{root}/model_versions"
    t = Tables(spark, base_dir)
    existing = read_existing(spark, target, SCHEMAS["model_versions"])
    if existing is None:
        t.model_versions.write.mode("overwrite").parquet(target)
        existing = spark.read.schema(SCHEMAS["model_versions"]).parquet(target)
    winners = registry.register_best_model(t.runs, t.metrics, existing, model_name=model_name)
    winners.write.mode("overwrite").parquet(f"{root}/registered")
    written = spark.read.parquet(f"{root}/registered")
    ingest.append_registered_versions(spark, written, model_name, target)
    return written.select("experiment_id", "run_id", "value", "source", "new_version")


def registered_versions(spark: SparkSession, registry_dir: str) -> DataFrame:
    """The model_versions table of a registry folder written by ``register_best_model``."""
    return spark.read.schema(SCHEMAS["model_versions"]).parquet(f"{registry_dir.rstrip('/')}/model_versions")



def recalibrate_scores(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Fit and save each model's calibration curve, and read every served score off the saved curves.

    The curves are bends ``(model_name, score, calibrated)``;
    ``calibration.calibrated`` applies them to later requests.
    """
    t = Tables(spark, base_dir)
    target = _target(spark, "calibration_curves", target_dir)
    calibration.calibration_curves(serving.labeled_inference(t.inference_log, t.outcomes)).write.mode("overwrite").parquet(target)
    requests = serving.first_servings(t.inference_log).select("request_id", "model_name", "score")
    return calibration.calibrated(requests, spark.read.parquet(target))
