"""Declared schemas and readers for the exported tables.

Tables are read with their declared schema rather than an inferred one, so a
file that drifts (a renamed column, a widened type) fails loudly at read time
instead of silently changing query results.  Timestamps are wall-clock UTC
without a zone, hence ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "experiments": (
        "experiment_id bigint, name string, artifact_location string, "
        "lifecycle_stage string, created_at timestamp_ntz, last_update_time timestamp_ntz"
    ),
    "runs": (
        "run_id string, experiment_id bigint, run_name string, user_name string, "
        "status string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "lifecycle_stage string, source_type string, parent_run_id string, "
        "artifact_uri string, exported_at timestamp_ntz"
    ),
    "params": "run_id string, key string, value string",
    "tags": "run_id string, key string, value string, set_at timestamp_ntz",
    "metrics": (
        "run_id string, key string, value double, step bigint, ts timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "model_versions": (
        "model_name string, version bigint, run_id string, source string, status string, "
        "created_at timestamp_ntz, description string"
    ),
    "stage_changes": (
        "model_name string, version bigint, to_stage string, changed_at timestamp_ntz, "
        "changed_by string, archive_existing boolean"
    ),
    "inference_log": (
        "request_id string, model_name string, model_version bigint, served_at timestamp_ntz, "
        "segment string, features array<float>, score double, latency_ms int"
    ),
    "outcomes": "request_id string, label int, observed_at timestamp_ntz, source string",
    "examples": (
        "example_id bigint, segment string, features array<float>, label int, "
        "weight double, created_at timestamp_ntz"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (a file or a folder of files)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).metrics`` reads ``metrics`` on use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
