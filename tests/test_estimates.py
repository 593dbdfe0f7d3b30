"""Tests for approximate and randomized queries, checked against bounds instead of exact values."""

import math

import numpy as np
import pandas as pd
import pytest

from modelkiln.operators.traffic import assign_variants
from modelkiln.queries import evaluation, traffic
from tests.support import make_input_df, read_input


def test_approximate_roc_auc_is_within_error_bound(spark, data_dir):
    predictions = pd.read_parquet(f"{data_dir}/test_predictions.parquet")
    estimates = {
        row.run_id: row for row in evaluation.roc_auc_approx(spark, data_dir).collect()
    }
    for run_id, run in predictions.dropna(subset=["y_true", "y_prob"]).groupby(
        "run_id"
    ):
        is_positive = run.y_true == 1
        diffs = np.subtract.outer(
            run.y_prob[is_positive].values, run.y_prob[~is_positive].values
        )
        if diffs.size:
            row = estimates.pop(run_id)
            assert (
                row.n_positive,
                row.n_negative,
            ) == diffs.shape and 0 <= row.roc_auc <= 1
            assert (
                abs(row.roc_auc - (np.sign(diffs).mean() + 1) / 2)
                <= row.max_error + 1e-9
            )
            assert row.max_error <= (abs(diffs) <= 0.001).mean() / 2 + 1e-9
    assert not estimates


def test_requests_are_routed_by_path_header_and_weight(spark, data_dir):
    requests = {
        row["request_id"]: row for row in read_input(data_dir, "predict_requests")
    }
    assignments = traffic.canary_assignment(spark, data_dir).collect()
    variants_by_service = {}
    assert sorted(row.request_id for row in assignments) == sorted(requests)
    for request_id, route, variant in assignments:
        request = requests[request_id]
        headers = [(name.lower(), value) for name, value in request["headers"] or []]
        if not request["uri"].startswith("/v1/models/"):
            assert (route, variant) == ("unrouted", None)
        elif ("x-canary", "true") in headers:
            assert (route, variant) == ("header", "v2")
        else:
            assert route == "weight" and variant in ("v1", "v2")
            variants_by_service.setdefault(request["service"], []).append(variant)
    for variants in (
        *variants_by_service.values(),
        sum(variants_by_service.values(), []),
    ):
        assert (
            abs(variants.count("v2") - len(variants) / 10)
            <= 2 * math.sqrt(len(variants)) + 3
        )
    subset_df = make_input_df(spark, "predict_requests", list(requests.values())[::7])
    assert set(assign_variants(subset_df).collect()) <= set(assignments)
