"""DuckDB SQL for runs, rankings and the model registry, which is rebuilt by replaying the log."""

from modelkiln.queries.evaluation_sql import BINARY_METRICS

_RUNS = """calls AS (SELECT DISTINCT * FROM tracking_log),
runs AS (
    SELECT DISTINCT ON (run_id) run_id, experiment, time_ms AS start_ms, text_value AS run_name,
        make_timestamp(time_ms * 1000) AS started,
        NOT EXISTS (FROM calls d WHERE d.action = 'delete_run' AND d.run_id = s.run_id) AS active
    FROM calls s WHERE action = 'start_run' AND run_id IS NOT NULL ORDER BY time_ms, call_id
),
params AS (
    SELECT DISTINCT ON (run_id, name) run_id, name, text_value FROM calls
    WHERE action = 'log_param' AND name IS NOT NULL ORDER BY time_ms, call_id
),
tags AS (
    SELECT DISTINCT ON (run_id, name) run_id, name, text_value FROM calls
    WHERE action = 'set_tag' AND name IS NOT NULL ORDER BY time_ms DESC, call_id DESC
),
metrics AS (
    SELECT DISTINCT ON (run_id, name) run_id, name, num_value AS value FROM calls
    WHERE action = 'log_metric' AND name IS NOT NULL AND NOT isnan(num_value)
    ORDER BY coalesce(step, 0) DESC, time_ms DESC, call_id DESC
)"""


def _metric(name: str) -> str:
    return f"(SELECT value FROM metrics m WHERE m.run_id = runs.run_id AND name = '{name}')"


def _text(table: str, name: str) -> str:
    return f"(SELECT text_value FROM {table} t WHERE t.run_id = runs.run_id AND name = '{name}')"


STORE_CONTENTS = f"""
WITH {_RUNS}
SELECT run_id, kind, name, experiment, active, text_value, num_value
FROM runs JOIN (
    SELECT run_id, 'param' AS kind, name, text_value, NULL AS num_value FROM params
    UNION ALL SELECT run_id, 'tag', name, text_value, NULL FROM tags
    UNION ALL SELECT run_id, 'metric', name, NULL, value FROM metrics
    UNION ALL SELECT run_id, 'run', 'run_name',
        coalesce(run_name, strftime(started, 'run_%Y%m%d_%H%M%S')), NULL FROM runs
) USING (run_id)"""

BEST_RUNS = f"""
WITH {_RUNS},
short_tags AS (
    SELECT DISTINCT ON (run_id, short) run_id, split_part(name, '.', -1) AS short, text_value
    FROM calls WHERE action = 'set_tag' AND name IS NOT NULL AND text_value IS NOT NULL
    ORDER BY name DESC, time_ms DESC, call_id DESC
),
tag_lists AS (
    SELECT run_id, list_sort(list(short || '=' || text_value)) AS listed FROM short_tags GROUP BY 1
)
SELECT experiment, name AS metric,
    row_number() OVER (
        PARTITION BY experiment, name
        ORDER BY if(name = 'accuracy', -value, value), start_ms DESC, run_id
    )::INT AS rank,
    run_id, value, strftime(started, '%Y-%m-%d %H:%M:%S') AS start_time, coalesce(listed, []) tags
FROM runs JOIN metrics USING (run_id) LEFT JOIN tag_lists USING (run_id)
WHERE active AND experiment IS NOT NULL AND name IN ('accuracy', 'val_loss')
QUALIFY rank <= 5"""

BEST_RUN_METRICS = f"""
WITH {_RUNS}
SELECT experiment, run_id, name, metrics.value
FROM ({BEST_RUNS}) JOIN metrics USING (run_id) WHERE metric = 'accuracy' AND rank = 1"""

RUN_COMPARISON = f"""
WITH {_RUNS}
SELECT run_id, strftime(started, '%Y-%m-%d %H:%M:%S') AS start_time,
    coalesce({_text("tags", "model_type")}, 'Unknown') AS model_type,
    {_metric("accuracy")} AS metric_accuracy,
    {_metric("f1")} AS metric_f1,
    {_metric("roc_auc")} AS metric_roc_auc,
    {_metric("val_loss")} AS metric_val_loss,
    {_text("params", "batch_size")} AS param_batch_size,
    {_text("params", "feature_names")} AS param_feature_names,
    {_text("params", "hidden_size")} AS param_hidden_size,
    {_text("params", "learning_rate")} AS param_learning_rate,
    {_text("params", "max_depth")} AS param_max_depth,
    {_text("params", "min_samples_leaf")} AS param_min_samples_leaf,
    {_text("params", "n_estimators")} AS param_n_estimators
FROM runs"""

DAILY_BEST_RUNS = f"""
WITH {_RUNS},
candidates AS (
    SELECT DISTINCT ON (experiment, day, run_name) experiment, started::DATE AS day, run_name,
        run_id, value AS f1, {_metric("accuracy")} AS accuracy
    FROM runs JOIN metrics USING (run_id) WHERE active AND name = 'f1'
    ORDER BY start_ms DESC, run_id
)
SELECT experiment, day, w.run_name AS model_type, w.run_id, w.f1, w.accuracy,
    l.run_id AS loser_run_id
FROM candidates w JOIN candidates l USING (experiment, day)
WHERE w.run_name = 'random_forest' AND l.run_name = 'gradient_boosting' AND w.f1 > l.f1
    OR w.run_name = 'gradient_boosting' AND l.run_name = 'random_forest' AND w.f1 >= l.f1"""

ETL_WAITS = f"""
WITH {_RUNS}
SELECT DISTINCT ON (runs.run_id) runs.run_id, runs.experiment,
    CASE WHEN call_id IS NULL THEN 'timed_out' WHEN text_value = 'completed' THEN 'ready'
        ELSE 'blocked' END AS outcome,
    if(call_id IS NULL, 3600000, greatest(time_ms - start_ms, 0)) AS waited_ms
FROM runs LEFT JOIN calls ON action = 'etl_status' AND calls.experiment = runs.experiment
    AND text_value IN ('completed', 'failed', 'skipped')
    AND make_timestamp(time_ms * 1000)::DATE = started::DATE AND time_ms <= start_ms + 3600000
ORDER BY time_ms > start_ms, abs(time_ms - start_ms), if(time_ms > start_ms, call_id, -call_id)"""

METRICS_WITH_EVALUATIONS = f"""
WITH {_RUNS},
evaluated AS (
    SELECT run_id, 'eval_' || unnest(['accuracy', 'precision', 'recall', 'f1']) AS name,
        unnest([accuracy, precision, recall, f1]) AS value
    FROM ({BINARY_METRICS})
)
FROM (
    SELECT *, 'evaluated' AS source FROM evaluated
    UNION ALL SELECT *, 'tracked' FROM metrics ANTI JOIN evaluated USING (run_id, name)
) SEMI JOIN runs USING (run_id)"""

_REGISTRY = """ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY time_ms, call_id) AS i
    FROM (SELECT DISTINCT * FROM tracking_log)
    WHERE action IN ('register', 'transition') AND model_name IS NOT NULL
),
states(model_name, version, run_id, registered_ms, i, call_id, from_stage, stage, updated_ms) AS (
    SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY i)::INT, run_id, time_ms,
        i, call_id, NULL::VARCHAR, 'None', time_ms
    FROM ordered WHERE action = 'register'
    UNION ALL
    SELECT model_name, version, run_id, registered_ms, i, call_id, stage, coalesce(target, stage),
        if(target IS NULL, updated_ms, time_ms)
    FROM (
        SELECT s.* EXCLUDE (i, call_id), c.i, c.call_id, c.time_ms, CASE
            WHEN c.action = 'register' OR NOT coalesce(c.model_version BETWEEN 1 AND c.known, false)
                THEN NULL
            WHEN c.model_version = s.version
                THEN if(c.stage IN ('None', 'Staging', 'Production', 'Archived'), c.stage, NULL)
            WHEN c.stage = s.stage AND c.stage IN ('Staging', 'Production')
                AND coalesce(c.archive_existing, true) THEN 'Archived' END AS target
        FROM states s JOIN (
            SELECT *, count(*) FILTER (action = 'register')
                OVER (PARTITION BY model_name ORDER BY i) AS known
            FROM ordered
        ) c ON c.model_name = s.model_name AND c.i = s.i + 1
    )
),
versions AS (
    SELECT DISTINCT ON (model_name, version) model_name, version, run_id, stage, registered_ms,
        updated_ms
    FROM states ORDER BY i DESC
)"""

MODEL_VERSIONS = f"WITH RECURSIVE {_REGISTRY} FROM versions"

STAGE_HISTORY = f"""
WITH RECURSIVE {_REGISTRY}
SELECT model_name, version, updated_ms AS time_ms, call_id, from_stage, stage AS to_stage
FROM states WHERE from_stage IS DISTINCT FROM stage"""

RESOLVED_STAGES = f"""
WITH RECURSIVE {_REGISTRY}
SELECT model_name, stage, count(v.version) AS n_in_stage, max(v.version) AS version,
    arg_max_null(v.run_id, v.version) AS run_id,
    'runs:/' || arg_max_null(v.run_id, v.version) || '/model' AS artifact_uri
FROM (SELECT DISTINCT model_name, unnest(['Production', 'Staging']) AS stage FROM versions)
LEFT JOIN versions v USING (model_name, stage)
GROUP BY model_name, stage"""

PROMOTIONS = f"""
WITH RECURSIVE {_REGISTRY}, {_RUNS},
scored AS (
    SELECT *, arg_max(version, (f1, version)) FILTER (f1 IS NOT NULL)
        OVER (PARTITION BY model_name) AS best
    FROM versions
    LEFT JOIN (SELECT run_id, {_metric("f1")} AS f1 FROM runs WHERE active) USING (run_id)
)
SELECT model_name, version, run_id, f1, coalesce(version = best, false) AS chosen,
    stage AS stage_before,
    CASE WHEN chosen THEN 'Production'
        WHEN best IS NOT NULL AND stage = 'Production' THEN 'Archived' ELSE stage END AS stage_after
FROM scored"""
