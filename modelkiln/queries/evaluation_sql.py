"""DuckDB SQL for evaluation metrics, curves and model quality gates."""

_CLASSIFIED = (
    "used AS (FROM test_predictions WHERE y_true IS NOT NULL AND y_pred IS NOT NULL)"
)

_CLASSES = f"""{_CLASSIFIED},
classes AS (SELECT run_id, y_true AS c FROM used UNION SELECT run_id, y_pred FROM used)"""

_CLASS_SCORES = f"""{_CLASSES},
counts AS (
    SELECT run_id, c, count(*) FILTER (y_true = c) AS support,
        count(*) FILTER (y_pred = c) AS predicted, count(*) FILTER (y_true = c AND y_pred = c) hits
    FROM classes JOIN used USING (run_id) GROUP BY ALL
),
scores AS (
    SELECT *, coalesce(hits / nullif(predicted, 0), 0) AS p,
        coalesce(hits / nullif(support, 0), 0) AS r, 2 * hits / (support + predicted) AS f
    FROM counts
)"""

_SCORED = """scored AS (
    SELECT run_id, y_true = 1 AS positive, y_prob FROM test_predictions
    WHERE y_true IS NOT NULL AND NOT isnan(y_prob)
)"""

_THRESHOLDS = f"""{_SCORED},
points AS (
    SELECT DISTINCT run_id, y_prob AS threshold,
        count(*) FILTER (positive) OVER above AS tp, count(*) FILTER (NOT positive) OVER above fp,
        count(*) FILTER (positive) OVER run AS p, count(*) FILTER (NOT positive) OVER run AS n
    FROM scored
    WINDOW run AS (PARTITION BY run_id), above AS (PARTITION BY run_id ORDER BY y_prob DESC)
)"""

BINARY_METRICS = f"""
WITH {_CLASSIFIED}
SELECT run_id, count(*) AS n_rows, count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp,
    count(*) FILTER (y_true != 1 AND y_pred = 1) AS fp,
    count(*) FILTER (y_true = 1 AND y_pred != 1) AS fn, n_rows - tp - fp - fn AS tn,
    avg((y_true = y_pred)::INT) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM used GROUP BY run_id"""

CONFUSION_MATRIX = f"""
WITH {_CLASSES}
SELECT a.run_id, a.c AS y_true, b.c AS y_pred,
    (SELECT count(*) FROM used u WHERE (u.run_id, u.y_true, u.y_pred) = (a.run_id, a.c, b.c)) AS n
FROM classes a JOIN classes b USING (run_id)"""

CLASSIFICATION_REPORT = f"""
WITH {_CLASS_SCORES}
SELECT run_id, c::VARCHAR AS label, p AS precision, r AS recall, f AS f1_score, support FROM scores
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores GROUP BY 1
UNION ALL
SELECT run_id, 'weighted avg', wavg(p, support), wavg(r, support), wavg(f, support),
    sum(support)::BIGINT
FROM scores GROUP BY 1
UNION ALL
SELECT run_id, 'accuracy', avg((y_true = y_pred)::INT) AS a, a, a, count(*) FROM used GROUP BY 1"""

RUN_APPROVALS = f"""
WITH {_CLASS_SCORES}
SELECT run_id, sum(support)::BIGINT AS n_rows, sum(hits) / n_rows AS accuracy,
    wavg(f, support) AS weighted_f1, round(weighted_f1, 9) >= 0.75 AS approved
FROM scores GROUP BY run_id"""

RANKING_METRICS = f"""
WITH {_THRESHOLDS},
steps AS (
    SELECT *, lag(tp, 1, 0) OVER down AS tp0, lag(fp, 1, 0) OVER down AS fp0 FROM points
    WINDOW down AS (PARTITION BY run_id ORDER BY threshold DESC)
)
SELECT run_id, p AS n_positive, n AS n_negative,
    sum((fp - fp0) * (tp + tp0) / 2) / nullif(p * n, 0) AS roc_auc,
    sum((tp - tp0) * tp / (tp + fp)) / nullif(p, 0) AS average_precision
FROM steps GROUP BY run_id, p, n"""

ROC_CURVE = f"""
WITH {_THRESHOLDS}, mixed AS (FROM points WHERE p > 0 AND n > 0)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS point_no,
    threshold, fp / n AS fpr, tp / p AS tpr
FROM mixed
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0, 0 FROM mixed"""

PRECISION_RECALL_CURVE = f"""
WITH {_THRESHOLDS}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold) - 1 AS point_no,
    threshold, tp / (tp + fp) AS precision, tp / p AS recall
FROM points WHERE p > 0
UNION ALL SELECT run_id, count(*), NULL, 1, 0 FROM points WHERE p > 0 GROUP BY run_id"""

THRESHOLD_SWEEP = f"""
WITH {_SCORED},
counts AS (
    SELECT run_id, tenths::INT AS tenths, tenths / 10 AS threshold,
        count(*) FILTER (positive AND y_prob >= tenths / 10) AS tp,
        count(*) FILTER (y_prob >= tenths / 10) AS predicted, count(*) FILTER (positive) AS actual
    FROM (SELECT *, unnest(range(1, 10)) AS tenths FROM scored) GROUP BY ALL
)
SELECT run_id, tenths, threshold, coalesce(tp / nullif(predicted, 0), 0) AS precision,
    coalesce(tp / nullif(actual, 0), 0) AS recall,
    coalesce(2 * tp / nullif(predicted + actual, 0), 0) AS f1_score
FROM counts"""

_MODEL_FILES = """model_files AS (
    SELECT split_part(path, '/', 2) AS model, path[length(model) + 9:] AS name,
        try_cast(try(decode(content)) AS JSON) AS parsed,
        if(json_type(parsed) = 'OBJECT', parsed, NULL) AS document,
        if(json_type(document, '$.metrics.accuracy') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
            try_cast(document ->> '$.metrics.accuracy' AS DOUBLE), NULL) AS claimed
    FROM stored_files WHERE regexp_full_match(path, 'models/[^/]+/.+')
)"""

MODEL_APPROVALS = f"""
WITH {_MODEL_FILES}, approvals AS ({RUN_APPROVALS})
SELECT model, document ->> 'run_id' AS run_id, document ->> 'model_type' AS model_type,
    weighted_f1 AS metric_value, approved IS TRUE AS approved,
    if(approved, '1.0.0', NULL) AS version, if(approved, claimed, NULL) AS accuracy
FROM model_files LEFT JOIN approvals ON approvals.run_id = (document ->> 'run_id')
WHERE name = 'model_metadata.json' AND document IS NOT NULL"""

RELEASE_VALIDATIONS = f"""
WITH {_MODEL_FILES},
latencies AS (
    SELECT service AS model, avg(duration_ms) AS latency
    FROM (SELECT DISTINCT ON (request_id) * FROM predict_requests)
    WHERE NOT isnan(duration_ms) GROUP BY ALL
),
chosen AS (
    SELECT DISTINCT ON (model) * FROM model_files
    WHERE name IN ('package_metadata.json', 'model_metadata.json')
    ORDER BY name = 'model_metadata.json'
),
checked AS (
    SELECT model, coalesce(document ->> 'version', '1.0.0') AS version,
        coalesce(claimed, 0) AS accuracy, latency AS latency_ms,
        if(accuracy >= 0.8, [], ['accuracy'])
            || if(round(latency, 9) <= 100, [], ['latency_ms']) AS failed
    FROM chosen LEFT JOIN latencies USING (model) WHERE document IS NOT NULL
)
SELECT model, name AS source,
    CASE WHEN failed IS NULL THEN 'error' WHEN failed = [] THEN 'valid' ELSE 'invalid' END status,
    version, accuracy, latency_ms, failed
FROM (SELECT DISTINCT model FROM model_files)
LEFT JOIN chosen USING (model) LEFT JOIN checked USING (model)"""
