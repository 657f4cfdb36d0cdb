"""Parameters, tags and experiments: cleaning, lookup and integrity checks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trackfold.functions import columns as C
from trackfold.operators.metrics import LATEST_METRIC_POINT_SQL
from trackfold.operators.runs import CURRENT_RUNS_SQL, current_runs


def clean_params(params: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split params into (clean, quarantine).

    Clean: one row per (run_id, key) whose trimmed values agree, with the
    value parsed as a number where the whole text is one.  Quarantine: runs
    and keys logged with two different trimmed values, with a reason.
    """
    p = params.select("run_id", "key", C.strip("value").alias("value")).distinct()
    per_key = p.groupBy("run_id", "key").agg(
        F.count(F.lit(1)).alias("_values"), F.min("value").alias("value"), F.collect_set("value").alias("values")
    )
    clean = per_key.filter(F.col("_values") == 1).select(
        "run_id", "key", "value", C.parse_number("value").alias("num_value")
    )
    quarantine = per_key.filter(F.col("_values") > 1).select(
        "run_id", "key", "values", F.lit("conflicting_values").alias("reason")
    )
    return clean, quarantine


def ingest_params(params: DataFrame) -> DataFrame:
    return clean_params(params)[0]


def current_tags(tags: DataFrame) -> DataFrame:
    """Current value of every (run_id, key): latest set_at, ties the greatest value."""
    return (
        tags.groupBy("run_id", "key")
        .agg(F.max(F.struct("set_at", "value")).alias("t"))
        .select("run_id", "key", "t.value", "t.set_at")
    )


def tag_search(tags: DataFrame, key: str = "team", value: str = "platform") -> DataFrame:
    """Runs whose current tag ``key`` equals ``value`` ignoring case and surrounding blanks."""
    want = C.case_folded(F.lit(value.strip(C.BLANKS)))
    cur = current_tags(tags.filter(F.col("key") == key))
    return cur.filter(C.case_folded(C.strip("value")) == want).select("run_id", "value", "set_at")


def param_diff(params: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Keys whose trimmed values differ between runs a and b, or that only one logged."""
    p = params.filter(F.col("run_id").isin(run_a, run_b)).select(
        "run_id", "key", C.strip("value").alias("value")
    ).distinct()
    a = p.filter(F.col("run_id") == run_a).select("key", F.col("value").alias("value_a"))
    b = p.filter(F.col("run_id") == run_b).select("key", F.col("value").alias("value_b"))
    j = a.join(b, "key", "full_outer")
    return j.filter(~F.col("value_a").eqNullSafe(F.col("value_b"))).select("key", "value_a", "value_b")


def _param_map(params: DataFrame) -> DataFrame:
    # One value per key even when a run logged conflicting values: the greatest trimmed text.
    p = params.select("run_id", "key", C.strip("value").alias("value")).groupBy("run_id", "key").agg(
        F.max("value").alias("value")
    )
    return p.groupBy("run_id").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("params"))


def _empty_map(key_type: str, value_type: str):
    return F.create_map().cast(f"map<{key_type},{value_type}>")


def experiment_runs_view(
    experiments: DataFrame, runs: DataFrame, params: DataFrame, tags: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Active runs of active experiments with params, current tags and latest metrics as maps."""
    active_exps = experiments.filter(F.col("lifecycle_stage") == "active").select("experiment_id")
    cur = current_runs(runs).filter(F.col("lifecycle_stage") == "active").join(active_exps, "experiment_id", "left_semi")
    tag_map = current_tags(tags).groupBy("run_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("tags")
    )
    lm = (
        metrics.groupBy("run_id", "key")
        .agg(F.max(F.struct(C.step_or_zero().alias("step"), "ts", "value")).alias("p"))
        .groupBy("run_id")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", F.col("p.value").alias("value"))))).alias("metrics"))
    )
    j = cur.join(_param_map(params), "run_id", "left").join(tag_map, "run_id", "left").join(lm, "run_id", "left")
    return j.select(
        "experiment_id",
        "run_id",
        "run_name",
        "user_name",
        "status",
        "start_time",
        "end_time",
        F.coalesce("params", _empty_map("string", "string")).alias("params"),
        F.coalesce("tags", _empty_map("string", "string")).alias("tags"),
        F.coalesce("metrics", _empty_map("string", "double")).alias("metrics"),
    )


def purge_candidates(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs due for permanent deletion, with the reason."""
    cur = current_runs(runs, ["experiment_id", "lifecycle_stage"])
    exps = experiments.select("experiment_id", F.col("lifecycle_stage").alias("_exp_stage"))
    j = cur.join(exps, "experiment_id", "left")
    reason = F.when(F.col("lifecycle_stage") == "deleted", F.lit("run_deleted")).when(
        F.col("_exp_stage") == "deleted", F.lit("experiment_deleted")
    )
    return j.select("run_id", "experiment_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def purge_deleted_runs(
    experiments: DataFrame, runs: DataFrame, params: DataFrame, tags: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Purge report: per purged run, how many params, tags and metric rows will be deleted."""
    purged = purge_candidates(experiments, runs)
    n_params = params.distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("n_params"))
    n_tags = tags.distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("n_tags"))
    n_metrics = metrics.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_metric_rows"))
    j = purged.join(n_params, "run_id", "left").join(n_tags, "run_id", "left").join(n_metrics, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "run_id",
        "experiment_id",
        "reason",
        F.coalesce("n_params", zero).alias("n_params"),
        F.coalesce("n_tags", zero).alias("n_tags"),
        F.coalesce("n_metric_rows", zero).alias("n_metric_rows"),
    )


def orphan_references(
    experiments: DataFrame,
    runs: DataFrame,
    params: DataFrame,
    tags: DataFrame,
    metrics: DataFrame,
    model_versions: DataFrame,
    stage_changes: DataFrame,
    inference_log: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Nine referential checks: rows with a non-null reference and those matching nothing."""
    run_ids = runs.select(F.col("run_id").alias("_k0")).distinct()
    exp_ids = experiments.select(F.col("experiment_id").alias("_k0")).distinct()
    versions = model_versions.select(F.col("model_name").alias("_k0"), F.col("version").alias("_k1")).distinct()
    requests = inference_log.select(F.col("request_id").alias("_k0")).distinct()

    def check(table: str, df: DataFrame, cols: list[str], target: DataFrame) -> DataFrame:
        refs = df.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)]).dropna()
        keys = [f"_k{i}" for i in range(len(cols))]
        marked = refs.join(target.withColumn("_hit", F.lit(True)), keys, "left")
        return marked.agg(
            F.count(F.lit(1)).alias("checked_rows"), F.count_if(F.col("_hit").isNull()).alias("orphan_rows")
        ).select(F.lit(table).alias("table_name"), F.lit(cols[-1]).alias("column_name"), "checked_rows", "orphan_rows")

    parts = [
        check("runs", runs, ["experiment_id"], exp_ids),
        check("runs", runs, ["parent_run_id"], run_ids),
        check("params", params, ["run_id"], run_ids),
        check("tags", tags, ["run_id"], run_ids),
        check("metrics", metrics, ["run_id"], run_ids),
        check("model_versions", model_versions, ["run_id"], run_ids),
        check("stage_changes", stage_changes, ["model_name", "version"], versions),
        check("inference_log", inference_log, ["model_name", "model_version"], versions),
        check("outcomes", outcomes, ["request_id"], requests),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@F.pandas_udf(StringType())
def _nfc_casefold(names: pd.Series) -> pd.Series:
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower()
    )


def run_artifact_inventory(experiments: DataFrame, runs: DataFrame) -> DataFrame:
    """Per experiment, the runs whose artifacts lie outside its artifact location; one row without a run if there are none."""
    home, uri = (F.rtrim(F.col(c), F.lit("/")) for c in ("artifact_location", "artifact_uri"))
    inside = F.coalesce((uri == home) | uri.startswith(F.concat(home, F.lit("/"))), F.lit(False))
    each = experiments.select("experiment_id", "artifact_location").distinct()
    placed = current_runs(runs, ["experiment_id", "artifact_uri"]).join(each, "experiment_id").withColumn("_outside", ~inside)
    counts = placed.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("n_runs"), F.count_if("_outside").alias("n_outside"))
    outside = placed.filter("_outside").select("experiment_id", "run_id", "artifact_uri")
    count = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return each.join(counts, "experiment_id", "left").join(outside, "experiment_id", "left").select(
        "experiment_id", "artifact_location", count("n_runs"), count("n_outside"), "run_id", "artifact_uri"
    )


def experiment_name_conflicts(experiments: DataFrame) -> DataFrame:
    """Experiment names that collide after NFC normalisation, trimming and lower-casing."""
    named = experiments.select("experiment_id", _nfc_casefold("name").alias("normalized_name"))
    return (
        named.groupBy("normalized_name")
        .agg(F.count(F.lit(1)).alias("n_experiments"), F.array_sort(F.collect_list("experiment_id")).alias("experiment_ids"))
        .filter(F.col("n_experiments") >= 2)
    )


def model_version_lineage(
    model_versions: DataFrame, runs: DataFrame, experiments: DataFrame, params: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Each registered version with its source run, experiment, params and validation metrics."""
    mv = model_versions.select("model_name", "version", "run_id").distinct()
    cur = current_runs(runs, ["experiment_id", "user_name", "status"]).select(
        "run_id", "experiment_id", F.col("user_name").alias("run_user"), F.col("status").alias("run_status")
    )
    exps = experiments.select("experiment_id", C.strip("name").alias("experiment_name"))
    val = (
        metrics.filter(F.col("key").startswith("val_"))
        .groupBy("run_id", "key")
        .agg(F.max(F.struct(C.step_or_zero().alias("step"), "ts", "value")).alias("p"))
        .groupBy("run_id")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", F.col("p.value").alias("value"))))).alias("_vm"))
    )
    runs_needed = mv.select("run_id").filter(F.col("run_id").isNotNull()).distinct()
    pm = _param_map(params.join(runs_needed, "run_id", "left_semi"))
    j = (
        mv.join(cur, "run_id", "left")
        .join(exps, "experiment_id", "left")
        .join(pm, "run_id", "left")
        .join(val, "run_id", "left")
    )
    has_run = F.col("run_id").isNotNull()
    return j.select(
        "model_name",
        "version",
        "run_id",
        "experiment_id",
        "experiment_name",
        "run_user",
        "run_status",
        F.when(has_run, F.coalesce("params", _empty_map("string", "string"))).alias("params"),
        F.when(has_run, F.coalesce("_vm", _empty_map("string", "double"))).alias("val_metrics"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.

_TRIM = "trim({}, ' ' || chr(9) || chr(10) || chr(13))"

INGEST_PARAMS_SQL = f"""
WITH p AS (SELECT DISTINCT run_id, key, {_TRIM.format('value')} AS value FROM params),
g AS (SELECT run_id, key, count(*) AS n, min(value) AS value FROM p GROUP BY run_id, key)
SELECT run_id, key, value,
       CASE WHEN regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END AS num_value
FROM g WHERE n = 1
"""

CURRENT_TAGS_SQL = """
SELECT run_id, key, value, set_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY set_at DESC, value DESC) AS rn FROM tags)
WHERE rn = 1
"""

TAG_SEARCH_SQL = f"""
SELECT run_id, value, set_at FROM ({CURRENT_TAGS_SQL})
WHERE key = 'team' AND lower({_TRIM.format('value')}) = 'platform'
"""

PURGE_DELETED_RUNS_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}),
c AS (SELECT cur.run_id, cur.experiment_id,
             CASE WHEN cur.lifecycle_stage = 'deleted' THEN 'run_deleted'
                  WHEN e.lifecycle_stage = 'deleted' THEN 'experiment_deleted' END AS reason
      FROM cur LEFT JOIN experiments e USING (experiment_id)),
np AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT * FROM params) GROUP BY run_id),
nt AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT * FROM tags) GROUP BY run_id),
nm AS (SELECT run_id, count(*) AS n FROM metrics GROUP BY run_id)
SELECT c.run_id, c.experiment_id, c.reason, coalesce(np.n, 0) AS n_params, coalesce(nt.n, 0) AS n_tags,
       coalesce(nm.n, 0) AS n_metric_rows
FROM c LEFT JOIN np USING (run_id) LEFT JOIN nt USING (run_id) LEFT JOIN nm USING (run_id)
WHERE c.reason IS NOT NULL
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'runs' AS table_name, 'experiment_id' AS column_name, count(*) AS checked_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM experiments e WHERE e.experiment_id = r.experiment_id)) AS orphan_rows
FROM runs r WHERE experiment_id IS NOT NULL
UNION ALL
SELECT 'runs', 'parent_run_id', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM runs x WHERE x.run_id = r.parent_run_id))
FROM runs r WHERE parent_run_id IS NOT NULL
UNION ALL
SELECT 'params', 'run_id', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM runs x WHERE x.run_id = p.run_id))
FROM params p WHERE run_id IS NOT NULL
UNION ALL
SELECT 'tags', 'run_id', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM runs x WHERE x.run_id = t.run_id))
FROM tags t WHERE run_id IS NOT NULL
UNION ALL
SELECT 'metrics', 'run_id', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM runs x WHERE x.run_id = m.run_id))
FROM metrics m WHERE run_id IS NOT NULL
UNION ALL
SELECT 'model_versions', 'run_id', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM runs x WHERE x.run_id = v.run_id))
FROM model_versions v WHERE run_id IS NOT NULL
UNION ALL
SELECT 'stage_changes', 'version', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM model_versions v WHERE v.model_name = s.model_name AND v.version = s.version))
FROM stage_changes s WHERE model_name IS NOT NULL AND version IS NOT NULL
UNION ALL
SELECT 'inference_log', 'model_version', count(*), count(*) FILTER (WHERE NOT EXISTS (
  SELECT 1 FROM model_versions v WHERE v.model_name = i.model_name AND v.version = i.model_version))
FROM inference_log i WHERE model_name IS NOT NULL AND model_version IS NOT NULL
UNION ALL
SELECT 'outcomes', 'request_id', count(*), count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM inference_log i WHERE i.request_id = o.request_id))
FROM outcomes o WHERE request_id IS NOT NULL
"""

EXPERIMENT_NAME_CONFLICTS_SQL = f"""
SELECT lower(trim(nfc_normalize(name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS normalized_name, count(*) AS n_experiments,
       list_sort(list(experiment_id)) AS experiment_ids
FROM experiments GROUP BY 1 HAVING count(*) >= 2
"""

# Maps are built from key and value lists; an empty typed map stands for "nothing logged".
_PARAM_MAP_SQL = f"""
SELECT run_id, map(list(key ORDER BY key), list(value ORDER BY key)) AS params
FROM (SELECT run_id, key, max({_TRIM.format('value')}) AS value FROM params GROUP BY run_id, key)
GROUP BY run_id
"""

EXPERIMENT_RUNS_VIEW_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}),
p AS ({_PARAM_MAP_SQL}),
t AS (SELECT run_id, map(list(key ORDER BY key), list(value ORDER BY key)) AS tags FROM ({CURRENT_TAGS_SQL}) GROUP BY run_id),
m AS (SELECT run_id, map(list(key ORDER BY key), list(value ORDER BY key)) AS metrics FROM ({LATEST_METRIC_POINT_SQL}) GROUP BY run_id)
SELECT cur.experiment_id, cur.run_id, cur.run_name, cur.user_name, cur.status, cur.start_time, cur.end_time,
       coalesce(p.params, map([]::VARCHAR[], []::VARCHAR[])) AS params,
       coalesce(t.tags, map([]::VARCHAR[], []::VARCHAR[])) AS tags,
       coalesce(m.metrics, map([]::VARCHAR[], []::DOUBLE[])) AS metrics
FROM cur
JOIN experiments e ON e.experiment_id = cur.experiment_id AND e.lifecycle_stage = 'active'
LEFT JOIN p ON p.run_id = cur.run_id
LEFT JOIN t ON t.run_id = cur.run_id
LEFT JOIN m ON m.run_id = cur.run_id
WHERE cur.lifecycle_stage = 'active'
"""

MODEL_VERSION_LINEAGE_SQL = f"""
WITH mv AS (SELECT DISTINCT model_name, version, run_id FROM model_versions),
cur AS ({CURRENT_RUNS_SQL}),
p AS ({_PARAM_MAP_SQL}),
v AS (SELECT run_id, map(list(key ORDER BY key), list(value ORDER BY key)) AS vm FROM ({LATEST_METRIC_POINT_SQL})
      WHERE starts_with(key, 'val_') GROUP BY run_id)
SELECT mv.model_name, mv.version, mv.run_id, cur.experiment_id, {_TRIM.format('e.name')} AS experiment_name,
       cur.user_name AS run_user, cur.status AS run_status,
       CASE WHEN mv.run_id IS NOT NULL THEN coalesce(p.params, map([]::VARCHAR[], []::VARCHAR[])) END AS params,
       CASE WHEN mv.run_id IS NOT NULL THEN coalesce(v.vm, map([]::VARCHAR[], []::DOUBLE[])) END AS val_metrics
FROM mv
LEFT JOIN cur ON cur.run_id = mv.run_id
LEFT JOIN experiments e ON e.experiment_id = cur.experiment_id
LEFT JOIN p ON p.run_id = mv.run_id
LEFT JOIN v ON v.run_id = mv.run_id
"""

RUN_ARTIFACT_INVENTORY_SQL = f"""
WITH cur AS ({CURRENT_RUNS_SQL}),
e AS (SELECT DISTINCT experiment_id, artifact_location FROM experiments),
j AS (SELECT e.experiment_id, c.run_id, c.artifact_uri,
             NOT coalesce(starts_with(rtrim(c.artifact_uri, '/') || '/', rtrim(e.artifact_location, '/') || '/'), false) AS outside
      FROM e JOIN cur c USING (experiment_id)),
n AS (SELECT experiment_id, count(*) AS n_runs, count(*) FILTER (WHERE outside) AS n_outside FROM j GROUP BY 1)
SELECT e.experiment_id, e.artifact_location, coalesce(n.n_runs, 0) AS n_runs, coalesce(n.n_outside, 0) AS n_outside,
       o.run_id, o.artifact_uri
FROM e LEFT JOIN n USING (experiment_id) LEFT JOIN (SELECT * FROM j WHERE outside) o USING (experiment_id)
"""

# Of the two runs with the smallest ids.
PARAM_DIFF_SQL = """
WITH ids AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS k FROM (SELECT DISTINCT run_id FROM params)),
a AS (SELECT DISTINCT key, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS value_a FROM params WHERE run_id = (SELECT run_id FROM ids WHERE k = 1)),
b AS (SELECT DISTINCT key, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS value_b FROM params WHERE run_id = (SELECT run_id FROM ids WHERE k = 2))
SELECT coalesce(a.key, b.key) AS key, value_a, value_b
FROM a FULL OUTER JOIN b ON a.key = b.key
WHERE value_a IS DISTINCT FROM value_b
"""

