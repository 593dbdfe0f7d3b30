"""DuckDB SQL for model request errors and latency."""

_REQUESTS = "requests AS (SELECT DISTINCT ON (request_id) * FROM predict_requests)"

EJECTIONS = f"""
WITH {_REQUESTS},
answers AS (
    SELECT *, status BETWEEN 500 AND 599 AS failed,
        row_number() OVER (PARTITION BY pod ORDER BY ts, request_id) AS i
    FROM requests WHERE pod IS NOT NULL AND status IS NOT NULL
),
failures AS (
    SELECT *, i - row_number() OVER (PARTITION BY pod ORDER BY i) AS streak
    FROM answers WHERE failed
)
SELECT pod, arg_min(request_id, i) AS first_request_id, count(*) AS n_errors,
    min(ts) AS started_at, max(ts) AS ended_at, list(ts ORDER BY i)[5] AS ejected_at,
    ejected_at + INTERVAL 30 SECONDS AS ejected_until
FROM failures GROUP BY pod, streak HAVING n_errors >= 5"""

LATENCY_PER_PREDICTION = f"""
WITH {_REQUESTS},
bodies AS (
    SELECT *, json_type(try_cast(body AS JSON), '$.data[*]') AS kinds FROM requests
    WHERE status = 200 AND service IS NOT NULL AND starts_with(uri, '/v1/models/')
        AND NOT isnan(duration_ms)
)
SELECT service, count(*) AS n_requests, sum(len(kinds))::BIGINT AS n_predictions,
    sum(duration_ms) / 1000 AS total_seconds, sum(duration_ms) / n_requests AS ms_per_request,
    sum(duration_ms) / n_predictions AS ms_per_prediction
FROM bodies WHERE list_distinct(kinds) = ['ARRAY'] GROUP BY service"""

REQUEST_STATS = f"""
WITH {_REQUESTS}
SELECT coalesce(service, '') AS service, to_timestamp(step * 15) AS t, count(*) AS n_requests,
    n_requests / 300 AS requests_per_second,
    count(*) FILTER (status BETWEEN 500 AND 599) AS n_errors,
    100 * n_errors / n_requests AS error_percent,
    avg(duration_ms) FILTER (NOT isnan(duration_ms)) AS mean_latency_ms
FROM (
    SELECT *, epoch_us(ts) // 15000000 + unnest(range(1, 21)) AS step
    FROM requests WHERE starts_with(uri, '/v1/models/')
)
GROUP BY 1, 2"""
