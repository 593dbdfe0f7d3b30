"""DuckDB SQL for rates, panels, alerts and scrape targets, with explicitly expanded windows."""

_LABEL_TEXT = """coalesce(array_to_string(list_transform(
    list_sort(list_filter(map_entries(labels), lambda e: e.value != '')),
    lambda e: e.key || '=' || e.value), ','), '')"""


def _windows(predicate: str) -> str:
    """Build a subquery of sliding-window aggregates per matching series and evaluation time."""
    return f"""(
    SELECT metric, instance, labels, label_map, to_timestamp(step * 15) AS t, len(v) AS n_samples,
        v[-1] AS latest, list_sum(rises) AS increase,
        increase / ((us[-1] - us[1]) / 1e6) AS rate, rises[-1] / ((us[-1] - us[-2]) / 1e6) AS irate
    FROM (
        SELECT *, list_transform(
            range(2, len(v) + 1), lambda i: if(v[i] < v[i - 1], v[i], v[i] - v[i - 1])) AS rises
        FROM (
            SELECT metric, instance, labels, any_value(label_map) AS label_map, step,
                list(value ORDER BY micros) AS v, list(micros ORDER BY micros) AS us
            FROM (
                SELECT *, micros // 15000000 + unnest(range(1, 21)) AS step
                FROM (
                    SELECT metric, instance, {_LABEL_TEXT} AS labels, epoch_us(ts) AS micros,
                        any_value(s.labels) AS label_map, max(value) AS value
                    FROM metric_samples s WHERE isfinite(value) AND ({predicate})
                    GROUP BY 1, 2, 3, 4
                )
            )
            GROUP BY metric, instance, labels, step
        )
    ))"""


def _metric(name: str, predicate: str = "true") -> str:
    return _windows(f"metric = '{name}' AND {predicate}")


def _label(name: str, table_prefix: str = "") -> str:
    return f"coalesce({table_prefix}label_map['{name}'], '') AS {name}"


def _predictor_filter(label: str) -> str:
    return f"labels['namespace'] = 'kubeflow' AND contains(labels['{label}'], '-predictor-')"


def _service_rates(metric: str) -> str:
    return f"""SELECT {_label("service")}, t, sum(rate) AS value
    FROM {_metric(metric)} WHERE n_samples > 1 GROUP BY ALL"""


COUNTER_RATES = f"""
SELECT metric, instance, labels, t, n_samples, increase, rate, irate
FROM {_windows("regexp_matches(metric, '_(total|sum|count)$')")} WHERE n_samples > 1"""

PREDICTION_COUNTER_RATES = f"""
SELECT metric, instance, labels, t, n_samples, rate
FROM {_windows("starts_with(metric, 'model_prediction_')")} WHERE n_samples > 1"""

PREDICTION_LATENCY = f"""
SELECT instance, labels, t, {_label("service", "a.")}, a.rate / nullif(b.rate, 0) AS value
FROM {_metric("model_prediction_duration_seconds_sum")} a
JOIN {_metric("model_prediction_duration_seconds_count")} b USING (instance, labels, t)
WHERE a.n_samples > 1 AND b.n_samples > 1"""

REQUEST_RATE = _service_rates("model_prediction_requests_total")
_ERROR_RATE = _service_rates("model_prediction_errors_total")

ERROR_PERCENT = f"""
SELECT service, t, 100 * a.value / nullif(b.value, 0) AS value
FROM ({_ERROR_RATE}) a JOIN ({REQUEST_RATE}) b USING (service, t)"""

PREDICTOR_RESOURCES = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, {_label("resource")}, t, sum(latest) AS value
    FROM {_metric("kube_pod_container_resource_" + kind, _predictor_filter("container"))} GROUP BY ALL"""
    for kind in ("requests", "limits")
)

CPU_PERCENT = f"""
SELECT instance, t, 100 * (1 - avg(irate)) AS value
FROM {_metric("node_cpu_seconds_total", "labels['mode'] = 'idle'")}
WHERE n_samples > 1 GROUP BY ALL"""

MEMORY_PERCENT = f"""
SELECT instance, labels, t, 100 * (1 - a.latest / nullif(b.latest, 0)) AS value
FROM {_metric("node_memory_MemAvailable_bytes")} a
JOIN {_metric("node_memory_MemTotal_bytes")} b USING (instance, labels, t)"""

DISK_PERCENT = f"""
SELECT instance, labels, t, {_label("mountpoint", "a.")},
    100 * (1 - a.latest / nullif(b.latest, 0)) AS value
FROM {_metric("node_filesystem_free_bytes", "labels['fstype'] IS DISTINCT FROM 'tmpfs'")} a
JOIN {_metric("node_filesystem_size_bytes")} b USING (instance, labels, t)"""

RUNNING_CONTAINERS = f"""
SELECT {_label("namespace")}, t, sum(latest) AS value
FROM {_metric("kube_pod_container_status_running")} GROUP BY ALL"""

RECENT_DASHBOARD_POINTS = f"""
FROM (
    SELECT 'prediction_latency' AS panel, service AS legend, t, value FROM ({PREDICTION_LATENCY})
    UNION ALL SELECT 'request_rate', service, t, value FROM ({REQUEST_RATE})
    UNION ALL SELECT 'error_percent', service, t, value FROM ({ERROR_PERCENT})
    UNION ALL SELECT 'predictor_resources',
        if(kind = 'limits', 'Limits - ', 'Requests - ') || resource, t, value
        FROM ({PREDICTOR_RESOURCES})
    UNION ALL SELECT 'cpu_percent', instance, t, value FROM ({CPU_PERCENT})
    UNION ALL SELECT 'memory_percent', instance, t, value FROM ({MEMORY_PERCENT})
    UNION ALL SELECT 'disk_percent', instance || ' - ' || mountpoint, t, value FROM ({DISK_PERCENT})
    UNION ALL SELECT 'running_containers', namespace, t, value FROM ({RUNNING_CONTAINERS})
)
WHERE value IS NOT NULL AND t BETWEEN '2025-03-16 03:00:00+00' AND '2025-03-16 06:00:00+00'"""

_GLOBAL_SERIES_COLUMNS = "'' AS instance, '' AS labels, t"
_ERROR_RATIO = f"""
SELECT {_GLOBAL_SERIES_COLUMNS}, a.value / nullif(b.value, 0) AS value
FROM (SELECT t, sum(value) AS value FROM ({_ERROR_RATE}) GROUP BY t) a
JOIN (SELECT t, sum(value) AS value FROM ({REQUEST_RATE}) GROUP BY t) b USING (t)"""
_REPLICAS = f"""
SELECT {_GLOBAL_SERIES_COLUMNS}, sum(latest) AS value
FROM {_metric("kube_deployment_spec_replicas", _predictor_filter("deployment"))} GROUP BY t"""
_GPU = f"SELECT {_GLOBAL_SERIES_COLUMNS}, avg(latest) AS value FROM {_metric('nvidia_gpu_duty_cycle')} GROUP BY t"


def _alert_periods(points_sql: str, breach_condition: str, pending_minutes: int) -> str:
    peak_agg = "max" if breach_condition.startswith(">") else "min"
    return f"""(
    SELECT instance, labels, min(t) AS pending_at, max(t) AS last_at,
        list(t ORDER BY t)[{pending_minutes * 4 + 1}] AS firing_at, {peak_agg}(value) AS peak,
        list(value ORDER BY t)[{pending_minutes * 4 + 1}] AS firing_value
    FROM (
        SELECT *, epoch(t) - 15 * row_number() OVER (PARTITION BY instance, labels ORDER BY t) run
        FROM ({points_sql}) WHERE round(value, 9) {breach_condition}
    )
    GROUP BY instance, labels, run)"""


_LATENCY_PERIODS = _alert_periods(PREDICTION_LATENCY, "> 0.5", 5)
_ERROR_PERIODS = _alert_periods(_ERROR_RATIO, "> 0.05", 5)
_REPLICA_PERIODS = _alert_periods(_REPLICAS, "> 5", 10)
_GPU_PERIODS = _alert_periods(_GPU, "< 30", 30)
_CPU_PERIODS = _alert_periods(f"SELECT *, '' AS labels FROM ({CPU_PERCENT})", "> 80", 5)
_MEMORY_PERIODS = _alert_periods(MEMORY_PERCENT, "> 85", 5)
_DISK_PERIODS = _alert_periods(DISK_PERCENT, "> 85", 5)

_PERIOD_COLUMNS = "pending_at, last_at, firing_at, peak"
HIGH_LATENCY_PERIODS = (
    f"SELECT instance, labels, {_PERIOD_COLUMNS} FROM {_LATENCY_PERIODS}"
)
HIGH_ERROR_RATE_PERIODS = f"SELECT {_PERIOD_COLUMNS} FROM {_ERROR_PERIODS}"
HIGH_REPLICA_PERIODS = f"SELECT {_PERIOD_COLUMNS} FROM {_REPLICA_PERIODS}"
LOW_GPU_PERIODS = f"SELECT {_PERIOD_COLUMNS} FROM {_GPU_PERIODS}"
HIGH_CPU_PERIODS = f"SELECT instance, {_PERIOD_COLUMNS} FROM {_CPU_PERIODS}"
HIGH_MEMORY_PERIODS = (
    f"SELECT instance, labels, {_PERIOD_COLUMNS} FROM {_MEMORY_PERIODS}"
)
FULL_DISK_PERIODS = f"SELECT instance, labels, {_PERIOD_COLUMNS} FROM {_DISK_PERIODS}"

_ALL_PERIODS = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, '{alert_name}' AS alert, '{severity}' AS severity, * FROM {periods_sql}"
    for rule, alert_name, severity, periods_sql in (
        (
            "alert_prediction_latency",
            "ModelPredictionLatencyHigh",
            "warning",
            _LATENCY_PERIODS,
        ),
        ("alert_error_rate", "ModelPredictionErrorRateHigh", "warning", _ERROR_PERIODS),
        ("alert_replica_count", "ModelReplicaCountHigh", "info", _REPLICA_PERIODS),
        ("alert_gpu_low", "GPUUtilizationLow", "info", _GPU_PERIODS),
        ("alert_node_cpu", "NodeCPUUsageHigh", "warning", _CPU_PERIODS),
        ("alert_node_memory", "NodeMemoryUsageHigh", "warning", _MEMORY_PERIODS),
        ("alert_disk_usage", "DiskUsageHigh", "warning", _DISK_PERIODS),
    )
)

ALERT_FIRINGS = f"""
SELECT alert, instance, labels, firing_at, last_at + INTERVAL 15 SECONDS AS resolved_at, severity,
    firing_value AS value
FROM ({_ALL_PERIODS}) WHERE firing_at IS NOT NULL"""

ALERT_STATE_CHANGES = f"""
FROM (
    SELECT rule, instance, labels,
        unnest([pending_at, firing_at, last_at + INTERVAL 15 SECONDS]) AS changed_at,
        unnest(['pending', 'firing', if(firing_at IS NULL, 'cancelled', 'resolved')]) AS state
    FROM ({_ALL_PERIODS})
) WHERE changed_at IS NOT NULL"""

RETENTION_REPORT = """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) FILTER (NOT kept) AS n_expired,
    count(*) FILTER (kept) AS n_kept, min(ts) FILTER (kept) AS oldest_kept
FROM (SELECT ts, ts >= '2025-03-01 06:00:00+00' AS kept FROM metric_samples) GROUP BY day"""

STORED_SERIES_DAYS = f"""
SELECT metric, instance, {_LABEL_TEXT} AS labels, (ts AT TIME ZONE 'UTC')::DATE AS day,
    count(DISTINCT ts) AS n_samples, min(ts) AS first_ts, max(ts) AS last_ts,
    arg_max(value, (ts, value)) AS last_value
FROM (
    SELECT * REPLACE (map_concat(
        labels, MAP {{'monitor': coalesce(nullif(labels['monitor'], ''), 'main')}}) AS labels)
    FROM metric_samples WHERE isfinite(value)
)
GROUP BY 1, 2, 3, 4"""


def _meta(name: str) -> str:
    return f"nullif(labels['__meta_kubernetes_{name}'], '')"


def _annotation(kind: str, name: str) -> str:
    return _meta(f"{kind}_annotation_prometheus_io_{name}")


def _address(kind: str) -> str:
    address = "nullif(labels['__address__'], '')"
    port = _annotation(kind, "port")
    return f"""if(regexp_full_match({address}, '[^:]+(:[0-9]+)?')
        AND regexp_full_match({port}, '[0-9]+'), split_part({address}, ':', 1) || ':' || {port},
        {address})"""


def _public_labels(kind: str | None, **source_labels: str) -> str:
    """Build the SQL expression for a target's labels, excluding internal (``__``) labels.

    If ``kind`` is set, first copy that Kubernetes object's labels and set each key in
    ``source_labels`` from the meta label it maps to.
    """
    prefix = f"__meta_kubernetes_{kind}_label_"
    label_maps = ["labels"]
    if kind:
        label_maps.append(
            f"""map_from_entries(list_transform(list_filter(map_entries(labels),
            lambda e: starts_with(e.key, '{prefix}') AND e.key != '{prefix}' AND e.value != ''),
            lambda e: (e.key[{len(prefix) + 1}:], e.value)))"""
        )
    label_maps += [
        f"MAP {{'{name}': {_meta(source)}}}" for name, source in source_labels.items()
    ]
    merged_labels = f"map_concat({', '.join(label_maps)})" if kind else "labels"
    return f"""map_from_entries(
        list_filter(map_entries({merged_labels}), lambda e: NOT starts_with(e.key, '__'))) AS labels"""


def _targets(relabel_sql: str) -> str:
    return f"SELECT DISTINCT * REPLACE ({_LABEL_TEXT} AS labels) FROM ({relabel_sql})"


_SERVICE_LABELS = _public_labels(
    "service", kubernetes_namespace="namespace", kubernetes_service_name="service_name"
)
SERVICE_TARGETS = _targets(
    f"""
SELECT target_id, job, {_address("service")} AS address,
    if(job = 'endpoints' AND {_annotation("service", "scheme")} = 'https', 'https', 'http') scheme,
    coalesce(if(job = 'endpoints', {_annotation("service", "path")}, NULL), '/metrics')
        AS metrics_path,
    {_SERVICE_LABELS}
FROM scrape_targets
WHERE {_annotation("service", "scrape")} = 'true'
    AND (job = 'endpoints' OR job = 'services' AND {_meta("namespace")} = 'kubeflow')"""
)

_INFERENCE_SERVICE_LABEL = "pod_label_serving_kubeflow_org_inferenceservice"
_POD_LABELS = _public_labels(
    "pod",
    kubernetes_namespace="namespace",
    kubernetes_pod_name="pod_name",
    inferenceservice=_INFERENCE_SERVICE_LABEL,
)
INFERENCE_TARGETS = _targets(f"""
SELECT target_id, job, {_address("pod")} AS address, 'http' AS scheme,
    coalesce({_annotation("pod", "path")}, '/metrics') AS metrics_path, {_POD_LABELS}
FROM scrape_targets
WHERE job = 'inference' AND {_annotation("pod", "scrape")} = 'true'
    AND {_meta(_INFERENCE_SERVICE_LABEL)} IS NOT NULL""")

CLUSTER_TARGETS = _targets(
    f"""
SELECT target_id, job, 'kubernetes.default.svc:443' AS address, 'http' AS scheme,
    coalesce('/api/v1/nodes/' || {_meta("node_name")} || '/proxy/metrics', '/metrics') metrics_path,
    {_public_labels("node")}
FROM scrape_targets WHERE job = 'nodes'
UNION ALL
SELECT target_id, job, nullif(labels['__address__'], ''), 'https', '/metrics',
    {_public_labels(None)}
FROM scrape_targets
WHERE job = 'apiservers' AND {_meta("namespace")} = 'default'
    AND {_meta("service_name")} = 'kubernetes' AND {_meta("endpoint_port_name")} = 'https'"""
)
