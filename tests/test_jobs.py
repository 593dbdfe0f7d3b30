"""Tests for batch job outputs and idempotency."""

import json
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F
from modelkiln.operators import registry as registry_ops
from modelkiln.plans import monitoring, registry, release, reports, tracking
from modelkiln.queries import monitoring_sql
from modelkiln.queries.monitoring import NOW
from modelkiln.sources.tables import read_table, table_location
from modelkiln.streaming.monitoring import ingest_samples
from modelkiln.streaming.runs import follow_call_log
from tests.support import (
    add_file,
    assert_rows_equal,
    assert_tables_equal,
    read_published_rows,
    published_folder,
    run_sql,
)


def read_json_lines(spark, output_dir) -> list[dict]:
    files = published_folder(spark, output_dir).glob("part-*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def test_pruning_preserves_newer_partitions_and_is_idempotent(spark, small, tmp_path):
    before_df = monitoring.store_samples(
        spark, table_location(small, "metric_samples"), str(tmp_path)
    )
    report_pdf = monitoring.prune_samples(spark, str(tmp_path), NOW).toPandas()
    after_df = read_table(spark, str(tmp_path))
    assert (
        report_pdf.n_expired.sum() > 0 and after_df.count() == report_pdf.n_kept.sum()
    )
    newer_files = {
        file for file in before_df.inputFiles() if file.split("day=")[1] >= "2025-03-02"
    }
    assert newer_files and newer_files <= set(after_df.inputFiles())
    assert (
        monitoring.prune_samples(spark, str(tmp_path), NOW)
        .where("n_expired > 0")
        .isEmpty()
    )
    expired_df = spark.read.parquet(
        *(row["folder"] for row in read_published_rows(spark, tmp_path / "_expired"))
    )
    assert expired_df.count() == report_pdf.n_expired.sum()
    assert expired_df.where(F.col("ts") >= NOW - timedelta(15)).isEmpty()


def test_alerts_are_recorded_once_with_descriptions(spark, small, tmp_path):
    samples_path = table_location(small, "metric_samples")
    for _ in range(2):
        history_df = monitoring.raise_alerts(spark, samples_path, str(tmp_path))
    assert_tables_equal(
        history_df.drop("description"), run_sql(monitoring_sql.ALERT_FIRINGS, small)
    )
    for row in history_df.where("alert = 'NodeMemoryUsageHigh'").collect():
        assert all(
            part in row.description
            for part in (row.instance, f"{row.value:.2f}%", "85%")
        )


def test_dashboard_refresh_reads_ingested_samples_and_overwrites_view(
    spark, tiny, tmp_path
):
    ingest_samples(spark, table_location(tiny, "metric_samples"), str(tmp_path))
    assert {
        row["reason"] for row in read_published_rows(spark, tmp_path / "rejected")
    } >= {"no value"}
    store_path = str(tmp_path / "samples")
    assert (
        monitoring.prune_samples(spark, store_path, NOW, days=1)
        .agg(F.sum("n_expired"))
        .first()[0]
    )
    for hours in (9, 3):
        view_df = monitoring.refresh_dashboards(
            spark, store_path, str(tmp_path), NOW, hours
        )
    assert_tables_equal(view_df, run_sql(monitoring_sql.RECENT_DASHBOARD_POINTS, tiny))


def test_promotion_is_stored_with_history_and_is_idempotent(spark, small, tmp_path):
    log_path = table_location(small, "tracking_log")
    model_registry = registry.Registry(spark, str(tmp_path))
    n_replayed = registry_ops.replay(spark.read.parquet(log_path)).history.count()
    promotions_df = registry.promote_best(spark, log_path, str(tmp_path))
    n_changed = promotions_df.where("stage_before != stage_after").count()
    rerun_df = registry.promote_best(spark, log_path, str(tmp_path))
    assert n_changed and rerun_df.where("stage_before != stage_after").isEmpty()
    expected_stages = promotions_df.select(
        "model_name", "version", "stage_after"
    ).collect()
    assert_rows_equal(
        model_registry.versions.read().select("model_name", "version", "stage"),
        expected_stages,
    )
    assert model_registry.history.read().count() == n_replayed + n_changed


def test_tracking_calls_are_buffered_until_run_starts(spark, tmp_path):
    metric_call = {
        "action": "log_metric",
        "run_id": "r",
        "name": "loss",
        "num_value": 1.0,
        "time_ms": 5,
    }
    start_call = {"action": "start_run", "run_id": "r", "experiment": "e", "time_ms": 9}
    early_calls = [{**metric_call, "call_id": step, "step": step} for step in (1, 2, 2)]
    store_path, row_counts = tmp_path / "store", []
    for batch in (
        early_calls,
        [{**start_call, "call_id": 3}, {**start_call, "call_id": 4}],
        early_calls,
    ):
        follow_call_log(
            spark, add_file(tmp_path, "tracking_log", batch), str(store_path)
        )
        tables = ("held", "metric_history", "experiments")
        row_counts.append(
            [len(read_published_rows(spark, store_path / name)) for name in tables]
        )
    assert row_counts == [[2, 0, 0], [0, 2, 1], [0, 2, 1]]


def test_daily_best_tag_moves_to_better_run_on_same_day(spark, tmp_path):
    def make_run_calls(run_number, model_type, f1):
        base_call = {
            "run_id": str(run_number),
            "time_ms": run_number,
            "experiment": "e",
        }
        return [
            {
                **base_call,
                "call_id": run_number,
                "action": "start_run",
                "text_value": model_type,
            },
            {
                **base_call,
                "call_id": -run_number,
                "action": "log_metric",
                "name": "f1",
                "num_value": f1,
            },
        ]

    tied_run_calls = make_run_calls(1, "random_forest", 0.5) + make_run_calls(
        2, "gradient_boosting", 0.5
    )
    for calls, best_run_id in (
        (tied_run_calls, "2"),
        (make_run_calls(3, "random_forest", 0.6), "3"),
    ):
        log_path = add_file(tmp_path, "tracking_log", calls)
        tracking.record_daily_winners(spark, log_path, str(tmp_path))
        assert [
            tag["run_id"] for tag in read_published_rows(spark, tmp_path / "tags")
        ] == [best_run_id]
        (record,) = read_published_rows(spark, tmp_path / "best_models")
        assert (record["day"], record["run_id"]) == (date(1970, 1, 1), best_run_id)


def test_evaluation_logging_is_idempotent_and_reports_unknown_runs(spark, tmp_path):
    start_call = {"call_id": 1, "time_ms": 1, "action": "start_run", "run_id": "known"}
    rows = [("known", 1, 1, 1, 0.9), ("known", 2, 0, 1, 0.6), ("stray", 1, 1, 1, 0.9)]
    predictions_path = add_file(tmp_path, "test_predictions", rows)
    log_path = add_file(tmp_path, "tracking_log", [start_call])
    for _ in range(2):
        assert (
            tracking.log_evaluations(
                spark, predictions_path, log_path, str(tmp_path)
            ).count()
            == 4
        )
        tables = ("confusion_matrices", "classification_reports", "roc_points")
        assert [
            len(read_published_rows(spark, tmp_path / name)) for name in tables
        ] == [4, 5, 3]
    assert read_published_rows(spark, tmp_path / "unknown_runs") == [
        {"run_id": "stray", "n_predictions": 1}
    ]


def test_writes_one_classification_report_per_run(spark, tiny, tmp_path):
    predictions_path = table_location(tiny, "test_predictions")
    report_df = reports.write_classification_reports(
        spark, predictions_path, str(tmp_path)
    )
    written_rows = [
        (document["run_id"], label, *scores.values())
        for document in read_json_lines(spark, tmp_path / "classification_reports")
        for label, scores in document["classification_report"].items()
    ]
    assert_rows_equal(report_df, written_rows)


def test_packages_include_metadata_version_and_evaluation(spark, small, tmp_path):
    input_paths = [
        table_location(small, name) for name in ("stored_files", "test_predictions")
    ]
    models_df = release.package_models(
        spark, *input_paths, str(tmp_path), "3.1", "f1-score"
    )
    approved = {row.model: row for row in models_df.where("approved").collect()}
    records = read_json_lines(spark, tmp_path / "packages")
    packages = {record["model"]: record["package"] for record in records}
    assert approved and packages.keys() == approved.keys()
    for model, package in packages.items():
        assert (package["version"], package["run_id"]) == (
            "3.1",
            approved[model].run_id,
        )
        assert package["evaluation"]["metric_value"] == approved[model].metric_value
        assert {"hyperparameters", "packaging_date"} < package.keys()
    release.package_models(spark, *input_paths, str(tmp_path), threshold=2)
    assert not read_json_lines(spark, tmp_path / "packages")


def test_only_valid_models_get_a_deployment_record(spark, small, tmp_path):
    input_paths = [
        table_location(small, name) for name in ("stored_files", "predict_requests")
    ]
    limits = '{"accuracy": 0.85}'
    models = release.validate_for_release(
        spark, *input_paths, str(tmp_path), limits
    ).collect()
    recorded_limits = [
        record["limits"] for record in read_json_lines(spark, tmp_path / "validations")
    ]
    assert recorded_limits == [{"accuracy": 0.85, "latency_ms": 100}] * len(models)
    valid_models = {row.model for row in models if row.status == "valid"}
    deployed_models = {
        record["model"] for record in read_json_lines(spark, tmp_path / "deployments")
    }
    assert valid_models and deployed_models == valid_models
    for row in (row for row in models if row.status == "invalid"):
        assert [reason.split()[0] for reason in row.message.split("; ")] == row.failed
