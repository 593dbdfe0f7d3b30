"""Small synthetic tables sampled from a few boundary values to produce many ties and edge cases."""

import math
import random
from datetime import UTC, datetime, timedelta

NAN, INF = math.nan, math.inf
META_LABEL_PREFIX = "__meta_kubernetes_"

SERIES = {
    "model_prediction_requests_total": "service",
    "model_prediction_errors_total": "service",
    "model_prediction_duration_seconds_sum": "service",
    "model_prediction_duration_seconds_count": "service",
    "node_cpu_seconds_total": "mode",
    "node_memory_MemAvailable_bytes": "job",
    "node_memory_MemTotal_bytes": "job",
    "node_filesystem_free_bytes": "fstype",
    "node_filesystem_size_bytes": "fstype",
    "nvidia_gpu_duty_cycle": "job",
    "kube_deployment_spec_replicas": "namespace deployment",
    "kube_pod_container_status_running": "namespace",
    "kube_pod_container_resource_requests": "namespace container resource",
    "kube_pod_container_resource_limits": "namespace container resource",
}
LABEL_VALUES = {
    "service": ["a", "A,b=é", ""],
    "mode": ["idle", "Idle", "idle"],
    "job": ["x", "y", None],
    "fstype": ["ext4", "tmpfs", ""],
    "namespace": ["kubeflow", "kubeflow", None],
    "deployment": ["-predictor-", "a-predictor", "a-predictor-b"],
    "container": ["a-predictor-b", "a\n-predictor-", "-predictor-"],
    "resource": ["cpu", None, "cpu"],
}
# Deliberately includes truncated documents and values of the wrong type.
DOCUMENTS = [
    '{"run_id": "r0", "model_type": "xgboost", "metrics": {"accuracy": 0.8}, "version": "2"}',
    '{"run_id": "perfect", "metrics": {"accuracy": "0.9"}, "version": null}',
    '{"run_id": "perfect", "model_type": "é", "metrics": {"accuracy": 1}}',
    '{"run_id": null, "metrics": [0.9]}',
    '{"run_id": "perfect", "metrics": {"accuracy": true}}',
    '{"run_id": "perfect"',
    '[{"run_id": "perfect"}]',
    "{}",
    "",
]


def _rows(rng: random.Random, n: int, key: str | None, **choices) -> list[dict]:
    rows = [
        {name: rng.choice(values) for name, values in choices.items()} for _ in range(n)
    ]
    return [{**row, key: index} for index, row in enumerate(rows)] if key else rows


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)


def _generate_sales(rng: random.Random) -> dict:
    start = datetime(2025, 2, 14, tzinfo=UTC)
    keys = [None, 1, 2, 3, 4]
    dates = [
        start + timedelta(day, 0, micros)
        for day in (-99, 0, 1, 29, 30)
        for micros in (-1, 0)
    ]
    categories = [None, "", "a", "A", " a", "a.b", "a b", "é", "￮", "😀", "`x'"]
    raw_values = [
        None,
        "",
        "NA",
        "nan",
        " 1.5 ",
        "-.5e1",
        "7.",
        "1e999",
        "1f",
        "0x1",
        "Infinity",
    ]
    return {
        "sales_data": _rows(
            rng,
            90,
            "sale_id",
            customer_id=keys,
            product_id=keys,
            purchase_date=[None, *dates],
            amount=[None, NAN, -3.0, -0.0, 0.0, 1e15, *range(5)],
            discount=[None, NAN, 0.1],
            age=[None, -1, 30, 31, 999],
            is_returned=[None, 0, 1],
            **dict.fromkeys(["gender", "location", "category"], categories),
        ),
        "customer_demographics": _rows(rng, 6, None, customer_id=keys, age=raw_values),
        "product_features": _rows(
            rng, 5, None, product_id=keys, rating=raw_values, weight_kg=raw_values
        ),
    }


def _generate_predictions(rng: random.Random) -> list[dict]:
    scores = [None, NAN, -0.0, 0.0, 0.1 + 0.2, 0.3, 0.7, 0.5, 1.0]
    run_ids = [f"r{index}" for index in range(25)] + ["r0"] * 12
    classes = [None, -1, 0, 1, 1, 10]
    rows = _rows(
        rng,
        120,
        "row_id",
        run_id=run_ids,
        y_true=classes,
        y_pred=classes,
        y_prob=scores,
    )
    return _with_duplicates(rng, rows) + [
        {"run_id": "perfect", "row_id": 0, "y_true": 1, "y_pred": 1}
    ]


def _generate_batches(rng: random.Random) -> list[tuple]:
    plateau_losses = [1 - n / 30_000 for n in range(9)]
    losses = [[1.0], [NAN, INF, 2.0], plateau_losses, [-1.0, -0.99995, 0.0, NAN]]
    rows = [
        (
            f"r{run}",
            epoch,
            batch,
            phase,
            rng.choice(values),
            rng.randrange(2),
            rng.choice([0, 3]),
        )
        for run, values in enumerate(losses * 2)
        for epoch in rng.sample(range(4070, 4130), rng.choice([8, 9, 50]))
        for phase in rng.sample(["train", "val", "Val"], 2)
        for batch in rng.sample([0, 3, 4, 9, 20_479, 20_484], rng.choice([1, 1, 4]))
    ]
    return _with_duplicates(rng, rows)


def _generate_calls(rng: random.Random) -> list[dict]:
    hours = [0, 1, 2, 23, 24, 25]
    times = [
        1_741_996_800_000 + 3_600_000 * hour + offset
        for hour in hours
        for offset in (0, 1)
    ]
    common = {"time_ms": times, "run_id": [None, *(f"r{index}" for index in range(30))]}
    experiments = [None, "e", "E"]
    models = [None, "m", "m", "M"]
    names = [None, "model_type", "a.x", "b.x", "x", "x.", "max_depth"]
    model_types = [None, "random_forest", "gradient_boosting"]
    actions = {
        "start_run": (45, {"experiment": experiments, "text_value": model_types}),
        "delete_run": (3, {}),
        "log_param": (60, {"name": names, "text_value": [None, "", "1", "2"]}),
        "set_tag": (150, {"name": names, "text_value": [None, "", "é", "z"]}),
        "log_metric": (
            500,
            {
                "name": [None, "f1", "f1", "accuracy", "val_loss", "eval_f1"],
                "num_value": [None, NAN, INF, 0.0, 0.5, 0.5, -1.0],
                "step": [None, -1, 0, 1],
            },
        ),
        "register": (25, {"model_name": models}),
        "transition": (
            90,
            {
                "model_name": models,
                "model_version": [None, *range(8)],
                "stage": [
                    None,
                    "None",
                    "Archived",
                    "production",
                    *["Staging", "Production"] * 3,
                ],
                "archive_existing": [None, True, False, False],
            },
        ),
        "etl_status": (
            12,
            {"experiment": experiments, "text_value": ["completed", "failed", "x"]},
        ),
    }
    calls = [
        {"action": action, **row}
        for action, (n, choices) in actions.items()
        for row in _rows(rng, n, None, **common, **choices)
    ]
    rng.shuffle(calls)
    return _with_duplicates(
        rng, [{"call_id": index, **call} for index, call in enumerate(calls)]
    )


def _generate_samples(rng: random.Random) -> list[tuple]:
    rows = []
    for metric, label_names in SERIES.items():
        for variant in range(3):
            ts = datetime(2025, 3, *rng.choice([(16, 2), (15, 23)]), 50, tzinfo=UTC)
            value = 0.0
            for _ in range(70):
                ts += timedelta(
                    seconds=rng.choice([0, 1e-6, 5, 15, 15, 15, 30, 285, 300])
                )
                value = rng.choice([value, value + 1, value + 0.1, value + 7, 0.0, 2.0])
                labels = [
                    (name, LABEL_VALUES[name][variant]) for name in label_names.split()
                ]
                labels += [("a-b", "1"), ("a", "2"), ("unset", rng.choice([None, ""]))]
                sample_value = rng.choice([None, NAN, INF, -INF, 1e18, *[value] * 25])
                rows.append(
                    (ts, metric, "i", rng.sample(labels, len(labels)), sample_value)
                )
    return _with_duplicates(rng, rows)


def _targets(rng: random.Random) -> list[tuple]:
    choices = {
        "namespace": ["kubeflow", "default", ""],
        "service_name": ["kubernetes", None],
        "endpoint_port_name": ["https", "https\n"],
        "node_name": ["n$1", ""],
        "pod_name": ["p%s", None],
        "pod_label_serving_kubeflow_org_inferenceservice": ["a\nb", "m", ""],
    }
    annotations = {
        "scrape": ["true", "true", "True"],
        "scheme": ["https", "httpsx", None],
        "path": ["/a;b", ""],
        "port": ["80", "8x", "٣", None],
    }
    for role in ("service", "pod", "node"):
        choices |= {
            f"{role}_annotation_prometheus_io_{k}": v for k, v in annotations.items()
        }
        mapped_labels = ("app", "kubernetes_namespace", "__address__", "job", "")
        choices |= {
            f"{role}_label_{name}": ["copy", "", None] for name in mapped_labels
        }
    target_labels = {
        "__address__": ["h", "h:1", "h:x", "[::1]:2", ":1"],
        "app": ["own", None],
    }
    label_sets = _rows(
        rng,
        200,
        None,
        **{META_LABEL_PREFIX + name: v for name, v in choices.items()},
        **target_labels,
    )
    jobs = ["endpoints", "services", "inference", "nodes", "apiservers", "other"]
    return _with_duplicates(
        rng, [(i, rng.choice(jobs), labels) for i, labels in enumerate(label_sets)]
    )


def _generate_requests(rng: random.Random) -> list[dict]:
    start = datetime(2025, 3, 15, 23, 59, tzinfo=UTC)
    # Deliberately includes malformed request bodies.
    payloads = ["[[]]", '[[1], ["x", null, [2]]]']
    payloads += ["[]", "[1]", "[[1], null]", '["[1]"]', "[[1]", "null"]
    rows = _rows(
        rng,
        2000,
        "request_id",
        ts=[
            start + timedelta(seconds=seconds)
            for seconds in (0, 15 - 1e-6, 15, 60, 300, 9000)
        ],
        service=[None, "", "m0", "M0", "m1", "m2"],
        pod=[None, "p", "p", "P"],
        uri=["/v1/models/a", "/v1/models/", "/v1/models", "/V1/models/a"],
        headers=[
            None,
            {},
            {"X-Canary": "true"},
            {"x-canary": "True"},
            {"x-canary": None},
        ],
        status=[None, 200, 200, 499, 600, *[500, 599] * 5],
        duration_ms=[None, NAN, 99.9, 100.0, 100.1],
        body=[None, "", "[[1]]", *(f'{{"data": {payload}}}' for payload in payloads)],
    )
    return _with_duplicates(rng, rows)


def _generate_model_files(rng: random.Random) -> list[tuple]:
    names = ["model_metadata.json", "package_metadata.json", "old/model_metadata.json"]
    return [
        (f"models/m{index}/{name}", rng.choice(DOCUMENTS).encode())
        for index in range(30)
        for name in rng.sample(names, rng.choice([1, 2]))
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for each input table that has a declared schema."""
    rng = random.Random(seed)
    return {
        **_generate_sales(rng),
        "test_predictions": _generate_predictions(rng),
        "batch_history": _generate_batches(rng),
        "tracking_log": _generate_calls(rng),
        "metric_samples": _generate_samples(rng),
        "scrape_targets": _targets(rng),
        "predict_requests": _generate_requests(rng),
        "stored_files": _generate_model_files(rng),
    }
