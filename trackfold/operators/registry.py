"""Model registry: version stages, dwell times and Production as of any instant.

Stage changes apply in order (changed_at, then Staging, Production,
Archived): a change moves its version, and with ``archive_existing`` also
archives the model's other versions then in the target stage.  That side
effect looks sequential, but it has a closed form that needs no replay:

* after its own change into stage S, a version stays in S until the earlier
  of its next own change and the first later archiving change into S;
* when the archiving change comes first, it sits in Archived from then until
  its next own change (archiving into Archived changes nothing).

The "first later archiving change into S" is a running minimum along the
model's changes to S in descending order, computed in bounded chunks
(``trackfold.functions.series``), so a model with most of the registry
traffic is never gathered into one task.  The result is a table of stays
(version, stage, entered, left) from which the current stage, dwell times,
Production per request and champion/challenger follow by joins and
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.functions import columns as C
from trackfold.functions.ranking import auc_exact
from trackfold.operators.catalog import current_tags
from trackfold.operators.serving import FIRST_SERVINGS_SQL, LABELED_INFERENCE_SQL, auc_by_group_sql, first_servings

def normalized_changes(stage_changes: DataFrame) -> DataFrame:
    """Stage changes with stages capitalised and exact repeats removed."""
    return stage_changes.select(
        "model_name", "version", C.norm_stage("to_stage").alias("to_stage"), "changed_at", "changed_by", "archive_existing"
    ).distinct()


def _change_key() -> F.Column:
    """Order of changes within a model: instant, stage order, version, archiving last."""
    return F.struct("changed_at", "rank", "version", "archive_existing")


def registry_stays(model_versions: DataFrame, stage_changes: DataFrame) -> DataFrame:
    """Every stay of every version in a stage: model_name, version, stage, entered, left_at (null while open)."""
    from pyspark.sql import Window

    from trackfold.functions import series

    # A change logged twice, by two users say, moves its version once; it archives if either entry does.
    once = normalized_changes(stage_changes).groupBy("model_name", "version", "to_stage", "changed_at").agg(
        F.max("archive_existing").alias("archive_existing")
    )
    ch = once.withColumn("rank", C.stage_rank("to_stage")).withColumn("_k", _change_key())
    # Each version's own changes with the next one (a version logs few changes).
    per_version = Window.partitionBy("model_name", "version").orderBy("_k")
    own = ch.select(
        "model_name", "version", F.col("to_stage").alias("stage"), "changed_at", "_k",
        F.lead("_k").over(per_version).alias("_next_k"),
    )
    # For each own change into S, the first later archiving change into S:
    # an exclusive running minimum over the model's changes to S, descending.
    sweeps = ch.filter(F.col("archive_existing") & (F.col("to_stage") != "Archived")).select(
        "model_name", F.col("to_stage").alias("stage"), "_k", F.lit(1).alias("_kind")
    )
    asks = own.select("model_name", "stage", "_k", F.lit(0).alias("_kind"))
    both = asks.unionByName(sweeps)
    group = ["model_name", "stage"]
    numbered = series.number(both, group, [F.col("_k").desc(), F.col("_kind").asc()])
    nearest = series.running(
        numbered, group, [("_sweep_k", "min", F.when(F.col("_kind") == 1, F.col("_k")))],
        inclusive=False,
    ).filter(F.col("_kind") == 0).select("model_name", "stage", "_k", "_sweep_k")
    own = own.join(nearest, ["model_name", "stage", "_k"], "left")
    swept = F.col("_sweep_k").isNotNull() & (F.col("_next_k").isNull() | (F.col("_sweep_k") < F.col("_next_k")))
    own = own.withColumn("_swept", swept)
    stays_in_target = own.select(
        "model_name", "version", "stage", F.col("changed_at").alias("entered"),
        F.when(F.col("_swept"), F.col("_sweep_k.changed_at")).otherwise(F.col("_next_k.changed_at")).alias("left_at"),
    )
    archived = own.filter(F.col("_swept")).select(
        "model_name", "version", F.lit("Archived").alias("stage"), F.col("_sweep_k.changed_at").alias("entered"),
        F.col("_next_k.changed_at").alias("left_at"),
    )
    first = own.groupBy("model_name", "version").agg(F.min("_k").alias("_first"))
    created = model_versions.select("model_name", "version", "created_at").distinct()
    in_none = created.join(first, ["model_name", "version"], "left").select(
        "model_name", "version", F.lit("None").alias("stage"), F.col("created_at").alias("entered"),
        F.col("_first.changed_at").alias("left_at"),
    )
    return stays_in_target.unionByName(archived).unionByName(in_none)


def registry_stage_timeline(model_versions: DataFrame, stage_changes: DataFrame) -> DataFrame:
    """One row per stay of a version in a stage: entered_at and left_at (null while it lasts).

    Every version starts in None at its creation; the other stays follow
    from its own changes and the archiving changes of other versions.
    """
    stays = registry_stays(model_versions, stage_changes)
    return stays.select("model_name", "version", "stage", F.col("entered").alias("entered_at"), "left_at")


def model_stage_current(model_versions: DataFrame, stage_changes: DataFrame) -> DataFrame:
    """Every registered version's stage after all changes, when it entered it, and its change count."""
    stays = registry_stays(model_versions, stage_changes).filter(F.col("left_at").isNull())
    n_changes = normalized_changes(stage_changes).groupBy("model_name", "version").agg(
        F.count(F.lit(1)).alias("n_changes")
    )
    mv = model_versions.select("model_name", "version", "status").distinct()
    j = mv.join(stays, ["model_name", "version"], "left").join(n_changes, ["model_name", "version"], "left")
    return j.select(
        "model_name",
        "version",
        "status",
        F.coalesce("stage", F.lit("None")).alias("stage"),
        F.when(F.col("stage") != "None", F.col("entered")).alias("stage_since"),
        F.coalesce("n_changes", F.lit(0).cast("bigint")).alias("n_changes"),
    )


def stage_dwell_times(model_versions: DataFrame, stage_changes: DataFrame, as_of: str = "2026-07-04 00:00:00") -> DataFrame:
    """Per version and stage ever held: times entered and whole seconds spent (open stays up to as_of)."""
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    stays = registry_stays(model_versions, stage_changes)
    mv = model_versions.select("model_name", "version").distinct()
    stays = stays.join(mv, ["model_name", "version"], "left_semi")
    end = F.coalesce("left_at", as_of_ts)
    end = F.when(end > as_of_ts, as_of_ts).otherwise(end)
    micros = F.greatest(C.micros_between("entered", end), F.lit(0))
    return stays.groupBy("model_name", "version", "stage").agg(
        F.count(F.lit(1)).alias("entries"),
        F.floor(F.sum(micros) / F.lit(C.MICROS_PER_SECOND)).cast("bigint").alias("seconds"),
    )


def production_stays(model_versions: DataFrame, stage_changes: DataFrame) -> DataFrame:
    """Intervals [start, end) during which a version was in Production (end null while it is)."""
    stays = registry_stays(model_versions, stage_changes).filter(
        (F.col("stage") == "Production") & (F.col("left_at").isNull() | (F.col("left_at") > F.col("entered")))
    )
    return stays.select("model_name", "version", F.col("entered").alias("start"), F.col("left_at").alias("end"))


def _requests_with_production(inference_log: DataFrame, model_versions: DataFrame, stage_changes: DataFrame) -> DataFrame:
    """First servings with the day and the model's highest Production version at serving time.

    An interval join done as an equi-join on (model, day): each Production
    stay is repeated for the days it covers (stays are few), the request
    meets the stays containing its instant, and the highest version wins.
    """
    req = first_servings(inference_log).select(
        "request_id", "model_name", F.col("model_version").alias("served_version"), "served_at"
    )
    # Open stays are expanded up to the last serving day: a scalar subquery over
    # the raw log (a bound is enough; the join conditions are exact).
    last_day = inference_log.agg(F.max(C.day_of("served_at"))).scalar()
    seg = production_stays(model_versions, stage_changes)
    end_day = F.coalesce(F.to_date("end"), last_day, F.to_date("start"))
    seg = seg.withColumn(
        "day", F.explode(F.sequence(F.to_date("start"), F.greatest(end_day, F.to_date("start"))))
    )
    req = req.withColumn("day", C.day_of("served_at"))
    j = req.join(seg, (req.model_name == seg.model_name) & (req.day == seg.day)
                 & (seg.start <= req.served_at) & (seg.end.isNull() | (req.served_at < seg.end)), "left")
    return j.groupBy("request_id", req.model_name, "served_version", req.day).agg(F.max("version").alias("production_version"))


def production_version_as_of(inference_log: DataFrame, model_versions: DataFrame, stage_changes: DataFrame) -> DataFrame:
    """For each request (first serving), the model's highest Production version at serving time."""
    return _requests_with_production(inference_log, model_versions, stage_changes).drop("day")


def served_version_audit(inference_log: DataFrame, model_versions: DataFrame, stage_changes: DataFrame) -> DataFrame:
    """Per model and day: requests served by a version that was not in Production then."""
    pv = _requests_with_production(inference_log, model_versions, stage_changes)
    off = F.col("served_version").isNull() | F.col("production_version").isNull() | (
        F.col("served_version") != F.col("production_version")
    )
    return pv.groupBy("model_name", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(off).alias("off_production")
    ).withColumn("share", F.col("off_production") / F.col("requests"))


def dataset_impact(tags: DataFrame, model_versions: DataFrame, inference_log: DataFrame) -> DataFrame:
    """Per model and training dataset: versions built on it and the requests they served.

    The dataset is null where the trail breaks off: no tag, no run, or a
    request served by an unregistered version.
    """
    named = current_tags(tags.filter(F.col("key") == "dataset_version"))
    named = named.select("run_id", F.nullif(F.lower(C.strip("value")), F.lit("")).alias("dataset_version"))
    versions = model_versions.select("model_name", "version", "run_id").join(named, "run_id", "left")
    trail = versions.groupBy("model_name", F.col("version").alias("model_version")).agg(F.max("dataset_version").alias("dataset_version"))
    served = first_servings(inference_log).groupBy("model_name", "model_version").agg(
        F.count(F.lit(1)).alias("n_requests"), F.min("served_at").alias("first_served_at"), F.max("served_at").alias("last_served_at")
    )
    both = versions.select("model_name", "dataset_version", F.lit(1).alias("n_versions")).unionByName(
        served.join(trail, ["model_name", "model_version"], "left").drop("model_version"), allowMissingColumns=True
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return both.groupBy("model_name", "dataset_version").agg(
        total("n_versions"), total("n_requests"), F.min("first_served_at").alias("first_served_at"), F.max("last_served_at").alias("last_served_at")
    )


def champion_challenger(labeled: DataFrame, model_versions: DataFrame, stage_changes: DataFrame) -> DataFrame:
    """Highest Production (champion) and highest Staging (challenger) version on labelled traffic."""
    cur = model_stage_current(model_versions, stage_changes)
    roles = cur.filter(F.col("stage").isin("Production", "Staging")).groupBy("model_name").agg(
        F.max(F.when(F.col("stage") == "Production", F.col("version"))).alias("champion"),
        F.max(F.when(F.col("stage") == "Staging", F.col("version"))).alias("challenger"),
    )
    roles = roles.select(
        "model_name",
        F.explode(F.array(
            F.struct(F.lit("champion").alias("role"), F.col("champion").alias("version")),
            F.struct(F.lit("challenger").alias("role"), F.col("challenger").alias("version")),
        )).alias("r"),
    ).select("model_name", "r.role", "r.version").filter(F.col("version").isNotNull())
    lab = labeled.select("model_name", F.col("model_version").alias("version"), "score", "label")
    lab = lab.join(roles.select("model_name", "version").distinct(), ["model_name", "version"], "left_semi")
    acc = lab.groupBy("model_name", "version").agg(
        F.count(F.lit(1)).alias("n_labeled"),
        F.avg(F.when((F.col("score") >= 0.5) == (F.col("label") == 1), 1.0).otherwise(0.0)).alias("accuracy"),
    )
    auc = auc_exact(lab, ["model_name", "version"]).select("model_name", "version", "auc")
    j = roles.join(acc, ["model_name", "version"], "left").join(auc, ["model_name", "version"], "left")
    return j.select(
        "model_name", "role", "version", F.coalesce("n_labeled", F.lit(0).cast("bigint")).alias("n_labeled"), "accuracy", "auc"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  It states the current stage without replaying the
# log: a version sits where its last own change put it, unless a later change
# of another version to that stage archived the existing ones.

_STAGE_SQL = "upper(substr(trim(to_stage), 1, 1)) || lower(substr(trim(to_stage), 2))"

MODEL_STAGE_CURRENT_SQL = f"""
WITH ch AS (SELECT DISTINCT model_name, version, {_STAGE_SQL} AS stage, changed_at, changed_by, archive_existing
            FROM stage_changes),
r AS (SELECT *, CASE stage WHEN 'Staging' THEN 0 WHEN 'Production' THEN 1 ELSE 2 END AS rk FROM ch),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_name, version
                        ORDER BY changed_at DESC, rk DESC, archive_existing DESC) AS rn FROM r) WHERE rn = 1),
arch AS (SELECT l.model_name, l.version, min(a.changed_at) AS archived_at
         FROM last l JOIN r a ON a.model_name = l.model_name AND a.stage = l.stage AND a.archive_existing
              AND a.version <> l.version AND l.stage <> 'Archived'
              AND (a.changed_at > l.changed_at OR (a.changed_at = l.changed_at AND a.rk > l.rk)
                   OR (a.changed_at = l.changed_at AND a.rk = l.rk AND a.version > l.version))
         GROUP BY 1, 2),
n AS (SELECT model_name, version, count(*) AS n_changes FROM ch GROUP BY 1, 2),
mv AS (SELECT DISTINCT model_name, version, status FROM model_versions)
SELECT mv.model_name, mv.version, mv.status,
       CASE WHEN arch.archived_at IS NOT NULL THEN 'Archived' ELSE coalesce(last.stage, 'None') END AS stage,
       coalesce(arch.archived_at, last.changed_at) AS stage_since,
       coalesce(n.n_changes, 0) AS n_changes
FROM mv LEFT JOIN last USING (model_name, version) LEFT JOIN arch USING (model_name, version)
LEFT JOIN n USING (model_name, version)
"""


# Production as of each request's serving instant, stated without a replay:
# a version is in Production at T when its last own change at or before T
# moved it there and no archiving change of another version to Production
# came after that change (in change order) and at or before T.
PRODUCTION_VERSION_AS_OF_SQL = f"""
WITH ch AS (SELECT DISTINCT model_name, version, {_STAGE_SQL} AS stage, changed_at, changed_by, archive_existing
            FROM stage_changes),
r AS (SELECT *, CASE stage WHEN 'Staging' THEN 0 WHEN 'Production' THEN 1 ELSE 2 END AS rk FROM ch),
q AS (SELECT request_id, model_name, model_version, served_at FROM ({FIRST_SERVINGS_SQL})),
own AS (SELECT * FROM (
          SELECT q.request_id, q.served_at, r.*,
                 row_number() OVER (PARTITION BY q.request_id, r.version
                                    ORDER BY r.changed_at DESC, r.rk DESC, r.archive_existing DESC) AS rn
          FROM q JOIN r ON r.model_name = q.model_name AND r.changed_at <= q.served_at)
        WHERE rn = 1 AND stage = 'Production'),
live AS (SELECT o.* FROM own o WHERE NOT EXISTS (
           SELECT 1 FROM r a WHERE a.model_name = o.model_name AND a.stage = 'Production' AND a.archive_existing
             AND a.version <> o.version AND a.changed_at <= o.served_at
             AND (a.changed_at > o.changed_at OR (a.changed_at = o.changed_at AND a.rk > o.rk)
                  OR (a.changed_at = o.changed_at AND a.rk = o.rk AND a.version > o.version))))
SELECT q.request_id, q.model_name, q.model_version AS served_version, max(live.version) AS production_version
FROM q LEFT JOIN live ON live.request_id = q.request_id
GROUP BY q.request_id, q.model_name, q.model_version
"""

SERVED_VERSION_AUDIT_SQL = f"""
WITH p AS ({PRODUCTION_VERSION_AS_OF_SQL}),
d AS (SELECT request_id, CAST(served_at AS DATE) AS day FROM ({FIRST_SERVINGS_SQL}))
SELECT p.model_name, d.day, count(*) AS requests,
       count(*) FILTER (WHERE p.served_version IS NULL OR p.production_version IS NULL
                        OR p.served_version <> p.production_version) AS off_production,
       count(*) FILTER (WHERE p.served_version IS NULL OR p.production_version IS NULL
                        OR p.served_version <> p.production_version) / count(*) AS share
FROM p JOIN d USING (request_id)
GROUP BY p.model_name, d.day
"""


# Champion (highest Production version) and challenger (highest Staging
# version) after all changes, evaluated on labelled live traffic.
CHAMPION_CHALLENGER_SQL = f"""
WITH cur AS ({MODEL_STAGE_CURRENT_SQL}),
roles AS (SELECT model_name, 'champion' AS role, max(version) AS version FROM cur WHERE stage = 'Production' GROUP BY 1
          UNION ALL
          SELECT model_name, 'challenger' AS role, max(version) AS version FROM cur WHERE stage = 'Staging' GROUP BY 1),
l AS ({LABELED_INFERENCE_SQL}),
lab AS (SELECT l.model_name, l.model_version AS version, l.score, l.label
        FROM l JOIN (SELECT DISTINCT model_name, version FROM roles) r
          ON r.model_name = l.model_name AND r.version = l.model_version),
acc AS (SELECT model_name, version, count(*) AS n_labeled,
               avg(CASE WHEN (score >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
        FROM lab GROUP BY 1, 2),
auc AS ({auc_by_group_sql("SELECT * FROM lab", "model_name, version", "score")})
SELECT roles.model_name, roles.role, roles.version, coalesce(acc.n_labeled, 0) AS n_labeled, acc.accuracy, auc.auc
FROM roles
LEFT JOIN acc ON acc.model_name = roles.model_name AND acc.version = roles.version
LEFT JOIN auc ON auc.model_name = roles.model_name AND auc.version = roles.version
"""


# Stays by the closed form: changes numbered in model order; a version leaves
# its stage at its next own change or at the first later archiving change into
# that stage, whichever comes first, and in the second case sits in Archived
# until its next own change.
REGISTRY_STAGE_TIMELINE_SQL = f"""
WITH ch AS (SELECT DISTINCT model_name, version, {_STAGE_SQL} AS stage, changed_at, changed_by, archive_existing
            FROM stage_changes),
o AS (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY changed_at,
               CASE stage WHEN 'Staging' THEN 0 WHEN 'Production' THEN 1 ELSE 2 END, version, archive_existing) AS ord
      FROM ch),
own AS (SELECT *, lead(ord) OVER w AS next_ord, lead(changed_at) OVER w AS next_at
        FROM o WINDOW w AS (PARTITION BY model_name, version ORDER BY ord)),
sw AS (SELECT own.*, (SELECT min(a.ord) FROM o a WHERE a.model_name = own.model_name AND a.stage = own.stage
                        AND a.archive_existing AND a.stage <> 'Archived' AND a.ord > own.ord) AS sweep_ord
       FROM own),
s AS (SELECT sw.*, sweep_ord IS NOT NULL AND (next_ord IS NULL OR sweep_ord < next_ord) AS swept,
             (SELECT a.changed_at FROM o a WHERE a.model_name = sw.model_name AND a.ord = sw.sweep_ord) AS sweep_at
      FROM sw),
mv AS (SELECT DISTINCT model_name, version, created_at FROM model_versions),
first AS (SELECT model_name, version, min(changed_at) AS first_at FROM ch GROUP BY 1, 2)
SELECT model_name, version, stage, changed_at AS entered_at, CASE WHEN swept THEN sweep_at ELSE next_at END AS left_at
FROM s
UNION ALL
SELECT model_name, version, 'Archived', sweep_at, next_at FROM s WHERE swept
UNION ALL
SELECT mv.model_name, mv.version, 'None', mv.created_at, first.first_at
FROM mv LEFT JOIN first ON first.model_name = mv.model_name AND first.version = mv.version
"""

STAGE_DWELL_TIMES_SQL = f"""
WITH t AS ({REGISTRY_STAGE_TIMELINE_SQL}),
k AS (SELECT t.* FROM t JOIN (SELECT DISTINCT model_name, version FROM model_versions) mv
        ON mv.model_name = t.model_name AND mv.version = t.version)
SELECT model_name, version, stage, count(*) AS entries,
       CAST(floor(sum(greatest(epoch_us(least(coalesce(left_at, TIMESTAMP '2026-07-04 00:00:00'),
                                             TIMESTAMP '2026-07-04 00:00:00')) - epoch_us(entered_at), 0))
                  / 1000000) AS BIGINT) AS seconds
FROM k GROUP BY 1, 2, 3
"""


def register_best_model(
    runs: DataFrame,
    metrics: DataFrame,
    model_versions: DataFrame,
    key: str = "val_auc",
    maximise: bool = True,
    model_name: str = "churn_classifier",
) -> DataFrame:
    """Each experiment's best finished run by ``key``, numbered as new versions of ``model_name``."""
    from pyspark.sql import Window

    from trackfold.operators.metrics import latest_values_wide
    from trackfold.operators.runs import current_runs

    cur = current_runs(runs, ["experiment_id", "status", "lifecycle_stage", "artifact_uri"]).filter(
        (F.col("lifecycle_stage") == "active") & (F.col("status") == "FINISHED")
    )
    lv = latest_values_wide(metrics, [key]).withColumnRenamed(key, "value").filter(C.is_finite("value"))
    cand = cur.select("run_id", "experiment_id", "artifact_uri").join(lv, "run_id")
    order = -F.col("value") if maximise else F.col("value")
    best = cand.groupBy("experiment_id").agg(
        F.min(F.struct(order.alias("o"), "run_id", "value", "artifact_uri")).alias("b")
    ).select("experiment_id", "b.run_id", "b.value", F.concat(F.col("b.artifact_uri"), F.lit("/model")).alias("source"))
    top = model_versions.filter(F.col("model_name") == model_name).agg(
        F.coalesce(F.max("version"), F.lit(0).cast("bigint"))
    ).scalar()
    # One row per experiment with an eligible run: experiments are a small table,
    # so numbering them in one ordered window is cheap.
    numbered = best.withColumn("_k", F.row_number().over(Window.orderBy("experiment_id")))
    return numbered.select(
        "experiment_id", "run_id", "value", "source",
        (top + F.col("_k")).cast("bigint").alias("new_version"),
    )


REGISTER_BEST_MODEL_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT r.* REPLACE (upper(trim(r.status, ' ' || chr(9) || chr(10) || chr(13))) AS status),
           row_number() OVER (PARTITION BY r.run_id
             ORDER BY upper(trim(r.status, ' ' || chr(9) || chr(10) || chr(13))) IN ('FINISHED','FAILED','KILLED') DESC,
                      r.exported_at DESC, upper(trim(r.status, ' ' || chr(9) || chr(10) || chr(13))) DESC) AS rn
    FROM runs r) WHERE rn = 1),
lv AS (SELECT run_id, value FROM (
  SELECT run_id, value, row_number() OVER (PARTITION BY run_id ORDER BY coalesce(step, 0) DESC, ts DESC, value DESC) AS rn
  FROM metrics WHERE key = 'val_auc') WHERE rn = 1),
c AS (SELECT cur.experiment_id, cur.run_id, lv.value, cur.artifact_uri || '/model' AS source,
             row_number() OVER (PARTITION BY cur.experiment_id ORDER BY lv.value DESC, cur.run_id) AS rn
      FROM cur JOIN lv USING (run_id)
      WHERE cur.lifecycle_stage = 'active' AND cur.status = 'FINISHED' AND isfinite(lv.value)),
top AS (SELECT coalesce(max(version), 0) AS v FROM model_versions WHERE model_name = 'churn_classifier')
SELECT experiment_id, run_id, value, source,
       CAST(top.v + row_number() OVER (ORDER BY experiment_id) AS BIGINT) AS new_version
FROM c, top WHERE rn = 1
"""

DATASET_IMPACT_SQL = f"""
WITH f AS ({FIRST_SERVINGS_SQL}),
t AS (SELECT run_id, nullif(lower(trim(value, ' ' || chr(9) || chr(10) || chr(13))), '') AS ds FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY set_at DESC, value DESC) AS rn
        FROM tags WHERE key = 'dataset_version') WHERE rn = 1),
v AS (SELECT m.model_name, m.version, t.ds FROM model_versions m LEFT JOIN t USING (run_id)),
k AS (SELECT model_name, version, max(ds) AS ds FROM v GROUP BY 1, 2),
b AS (SELECT model_name, ds, 1 AS v, 0 AS r, CAST(NULL AS TIMESTAMP) AS served FROM v
      UNION ALL
      SELECT f.model_name, k.ds, 0, 1, f.served_at FROM f LEFT JOIN k ON k.model_name = f.model_name AND k.version = f.model_version)
SELECT model_name, ds AS dataset_version, CAST(sum(v) AS BIGINT) AS n_versions, CAST(sum(r) AS BIGINT) AS n_requests,
       min(served) AS first_served_at, max(served) AS last_served_at
FROM b GROUP BY 1, 2
"""
