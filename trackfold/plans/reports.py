"""Report jobs over the exported tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` with their declared schemas and returns the report as a lazy
DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfold.operators import catalog as cat
from trackfold.operators import changepoints, curves, datasets, halving, metrics, patterns, registry, runs, sequential, serving, similarity, survival
from trackfold.sources import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# --- runs --------------------------------------------------------------------

def experiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return runs.experiment_summary(t.experiments, t.runs)


def user_compute_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.user_compute_usage(_t(spark, base_dir).runs)


def daily_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.daily_failure_rate(_t(spark, base_dir).runs)


def run_ancestry(spark: SparkSession, base_dir: str) -> DataFrame:
    from trackfold.plans.storage import reliable_checkpoint

    return runs.run_ancestry(_t(spark, base_dir).runs, materialize=reliable_checkpoint)


def run_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return survival.run_survival(t.runs, t.metrics)


def failure_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return patterns.failure_patterns(t.runs, t.params)


# --- metrics -----------------------------------------------------------------

def latest_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.latest_metrics(_t(spark, base_dir).metrics)


def metric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.metric_summary(_t(spark, base_dir).metrics)


def compare_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return metrics.compare_runs(t.runs, t.metrics)


def best_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return metrics.best_runs(t.runs, t.metrics)


def search_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return metrics.search_runs(t.runs, t.params, t.metrics)


def param_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return metrics.param_summary(t.runs, t.params, t.metrics)


def overfit_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.overfit_gap(_t(spark, base_dir).metrics)


def retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.retry_duplicates(_t(spark, base_dir).metrics)


def ingest_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.ingest_lateness(_t(spark, base_dir).metrics)


def metric_volume_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.metric_volume_heavy_hitters(_t(spark, base_dir).metrics)


def metric_series_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.metric_series_sizes(_t(spark, base_dir).metrics)


def approx_metric_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.approx_metric_quantiles(_t(spark, base_dir).metrics)


def stale_running_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return metrics.stale_running_runs(t.runs, t.metrics)


def sweep_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return metrics.sweep_rollup(t.runs, t.metrics)


def repeated_configs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return metrics.repeated_configs(t.runs, t.params, t.metrics)


def param_metric_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return metrics.param_metric_correlation(t.runs, t.params, t.metrics)


def pareto_front(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return metrics.pareto_front(t.runs, t.metrics)


# --- curves ------------------------------------------------------------------

def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.learning_curve(_t(spark, base_dir).metrics)


def early_stopping_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.early_stopping_candidates(_t(spark, base_dir).metrics)


def divergence_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.divergence_points(_t(spark, base_dir).metrics)


def step_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.step_gaps(_t(spark, base_dir).metrics)


def time_to_best(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return curves.time_to_best(t.metrics, t.runs)


def smoothed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.smoothed_history(_t(spark, base_dir).metrics)


def metric_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.metric_anomalies(_t(spark, base_dir).metrics)


def downsampled_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return curves.downsampled_history(_t(spark, base_dir).metrics)


def successive_halving_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return halving.successive_halving_replay(t.runs, t.metrics)


def metric_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return changepoints.metric_change_points(_t(spark, base_dir).metrics)


def similar_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return similarity.similar_curves(_t(spark, base_dir).metrics)


# --- params, tags, experiments ---------------------------------------------

def current_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.current_tags(_t(spark, base_dir).tags)


def first_runs_param_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parameters in which the two runs with the smallest ids differ."""
    params = _t(spark, base_dir).params
    ids = [r.run_id for r in params.select("run_id").distinct().orderBy("run_id").limit(2).collect()]
    return cat.param_diff(params, ids[0], ids[-1])


def tag_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.tag_search(_t(spark, base_dir).tags)


def experiment_runs_view(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cat.experiment_runs_view(t.experiments, t.runs, t.params, t.tags, t.metrics)


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cat.orphan_references(
        t.experiments, t.runs, t.params, t.tags, t.metrics, t.model_versions, t.stage_changes, t.inference_log, t.outcomes
    )


def experiment_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cat.experiment_name_conflicts(_t(spark, base_dir).experiments)


def model_version_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cat.model_version_lineage(t.model_versions, t.runs, t.experiments, t.params, t.metrics)


# --- serving -----------------------------------------------------------------

def _labeled(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return serving.labeled_inference(t.inference_log, t.outcomes)


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.classification_report(_labeled(spark, base_dir))


def roc_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.roc_auc_binned(_labeled(spark, base_dir))


def roc_auc_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.roc_auc_exact(_labeled(spark, base_dir))


def daily_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.daily_confusion(_labeled(spark, base_dir))


def calibration_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.calibration_table(_labeled(spark, base_dir))


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.threshold_sweep(_labeled(spark, base_dir))


def lift_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.lift_by_decile(_labeled(spark, base_dir))


def underperforming_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.underperforming_segments(_labeled(spark, base_dir))


def label_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return serving.label_delay(t.inference_log, t.outcomes)


def latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.latency_percentiles(_t(spark, base_dir).inference_log)


def approx_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.approx_latency_percentiles(_t(spark, base_dir).inference_log)


def approx_distinct_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.approx_distinct_requests(_t(spark, base_dir).inference_log)


def score_drift_psi(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.score_drift_psi(_t(spark, base_dir).inference_log)


def segment_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return serving.segment_drift(_t(spark, base_dir).inference_log)


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return serving.feature_drift(t.inference_log, t.examples)


def train_serve_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return serving.train_serve_overlap(t.inference_log, t.examples)


# --- examples ------------------------------------------------------------------

def split_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.split_dataset(_t(spark, base_dir).examples)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.stratified_split(_t(spark, base_dir).examples)


def kfold_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.kfold_assignment(_t(spark, base_dir).examples)


def feature_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.feature_stats(_t(spark, base_dir).examples)


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.feature_correlation(_t(spark, base_dir).examples)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.class_balance(_t(spark, base_dir).examples)


def dedupe_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    return datasets.dedupe_examples(_t(spark, base_dir).examples)


# --- registry ------------------------------------------------------------------

def model_stage_current(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return registry.model_stage_current(t.model_versions, t.stage_changes)


def registry_stage_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return registry.registry_stage_timeline(t.model_versions, t.stage_changes)


def stage_dwell_times(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return registry.stage_dwell_times(t.model_versions, t.stage_changes)


def production_version_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return registry.production_version_as_of(t.inference_log, t.model_versions, t.stage_changes)


def served_version_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return registry.served_version_audit(t.inference_log, t.model_versions, t.stage_changes)


def champion_challenger(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return registry.champion_challenger(_labeled(spark, base_dir), t.model_versions, t.stage_changes)


def challenger_sequential_test(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return sequential.challenger_sequential_test(_labeled(spark, base_dir), t.model_versions, t.stage_changes)


def run_artifact_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return cat.run_artifact_inventory(t.experiments, t.runs)


def run_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return runs.run_concurrency(t.runs, t.metrics)


def dataset_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return registry.dataset_impact(t.tags, t.model_versions, t.inference_log)


def unfamiliar_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return serving.unfamiliar_requests(t.inference_log, t.examples)
