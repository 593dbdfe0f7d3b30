"""Jobs that package approved models and validate models for release."""

import logging
import time
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.frames import (
    run_concurrently,
    prepare_for_skew_join,
    create_small_df,
    materialize,
)
from modelkiln.models.trees import TreeModel
from modelkiln.operators import evaluation, gates, traffic
from modelkiln.plans.model_scoring import model_metadata
from modelkiln.plans.tree_training import train_and_package
from modelkiln.sources.documents import write_document
from modelkiln.sources.files import read_files
from modelkiln.sources.published import publish
from modelkiln.sources.tables import read_table

logger = logging.getLogger(__name__)

_RELEASE_SCHEMA = """status string, accuracy double, n_timed bigint, latency_ms double,
    failed array<string>, deployment string"""


def package_models(
    spark: SparkSession,
    files: str,
    predictions: str,
    output: str,
    version: str = gates.DEFAULT_VERSION,
    gate_metric: str = "f1_score",
    threshold: float = gates.APPROVAL_THRESHOLD,
) -> DataFrame:
    """Evaluate each stored model on its run's predictions and package those that pass the gate.

    Writes one JSON document per evaluated model to ``output/evaluations`` and one per approved
    model to ``output/packages``. A package is the model metadata plus version, date and evaluation.
    """
    gates.gate_score(gate_metric)
    predictions_df = read_table(spark, predictions, "test_predictions")
    outcomes_df = materialize(evaluation.count_outcomes(predictions_df))
    reports_df = evaluation.report_documents(
        evaluation.classification_report(outcomes_df)
    )
    summary = F.struct(
        F.lit(gate_metric).alias("evaluation_metric"),
        "metric_value",
        F.lit(threshold).alias("threshold"),
        "approved",
        "classification_report",
    )
    evaluations_df = gates.approvals(outcomes_df, gate_metric, threshold).join(
        reports_df, "run_id"
    )
    evaluations_df = evaluations_df.select("run_id", summary.alias("evaluation"))
    models_df = materialize(
        gates.model_documents(read_files(spark, files, "models"))
        .withColumn("run_id", F.col("document")["run_id"].cast("string"))
        .join(prepare_for_skew_join(evaluations_df), "run_id", "left")
    )

    package_fields = {
        "version": F.lit(version).cast("variant"),
        "packaging_date": F.lit(datetime.now(UTC).isoformat()).cast("variant"),
        "evaluation": F.to_variant_object("evaluation"),
    }
    package = F.map_concat(
        F.map_filter("document", lambda key, _: ~key.isin(*package_fields)),
        F.map_from_arrays(
            F.lit(list(package_fields)), F.array(*package_fields.values())
        ),
    )
    summaries_df = models_df.filter("evaluation IS NOT NULL").select(
        "model", "run_id", "evaluation.*"
    )
    packages_df = models_df.filter("evaluation.approved").select(
        "model", package.alias("package")
    )
    run_concurrently(
        spark,
        lambda: publish(summaries_df, f"{output}/evaluations", "json"),
        lambda: publish(packages_df, f"{output}/packages", "json"),
    )
    is_approved = F.expr("evaluation.approved IS TRUE")
    return models_df.select(
        "model",
        "run_id",
        F.col("document")["model_type"].cast("string").alias("model_type"),
        "evaluation.metric_value",
        is_approved.alias("approved"),
        F.when(is_approved, version).alias("version"),
        F.when(is_approved, gates.claimed_accuracy()).alias("accuracy"),
    )


def validate_for_release(
    spark: SparkSession, files: str, requests: str, output: str, limits: str = "{}"
) -> DataFrame:
    """Validate each stored model's accuracy and measured latency against the release limits.

    ``limits`` is JSON such as ``{"accuracy": 0.8, "latency_ms": 100}``. Writes one JSON document
    per model to ``output/validations`` and one dry-run record per valid model to
    ``output/deployments``.
    """
    release_limits = gates.ReleaseLimits.from_json(limits)
    latencies_df = traffic.mean_latencies(
        read_table(spark, requests, "predict_requests")
    )
    models_df = gates.validate_models(
        read_files(spark, files, "models"), latencies_df, release_limits
    )
    models_df = materialize(models_df)
    limits_struct = F.struct(
        *(F.lit(limit).alias(name) for name, limit in asdict(release_limits).items())
    )
    validations_df = models_df.withColumn("limits", limits_struct).withColumnRenamed(
        "document", "metadata"
    )
    deployments_df = models_df.filter("status = 'valid'").selectExpr(
        "model",
        "version",
        "true AS dry_run",
        "false AS deployed",
        "now() AS recorded_at",
    )
    run_concurrently(
        spark,
        lambda: publish(validations_df, f"{output}/validations", "json"),
        lambda: publish(deployments_df, f"{output}/deployments", "json"),
    )
    return models_df.drop("document")


def _time_predictions(
    spark: SparkSession, model: TreeModel, n_rows: int
) -> tuple[int, float]:
    """Benchmark the model on random features and return the row count and milliseconds per row."""
    feature_cols = [
        F.rand(seed).alias(name) for seed, name in enumerate(model.fill_values)
    ]
    benchmark_df = materialize(
        spark.range(n_rows, numPartitions=1).select(feature_cols)
    )
    start_time = time.perf_counter()
    n_timed = (
        model.predict(model.prepare(benchmark_df)).agg(F.count("y_prob")).first()[0]
    )
    return n_timed, 1000 * (time.perf_counter() - start_time) / n_timed


def release_package(
    spark: SparkSession,
    package: str,
    model_name: str,
    output: str,
    limits: str = "{}",
    timed_rows: int = 1000,
) -> DataFrame:
    """Validate the accuracy and benchmarked latency of a packaged model with no serving history.

    ``limits`` is JSON as in ``validate_for_release``. Writes ``validation.json`` to
    ``output/MODEL_NAME/VERSION``, plus a dry-run ``deployment.json`` only if the model is valid.
    """
    release_limits = asdict(gates.ReleaseLimits.from_json(limits))
    metadata = model_metadata(spark, package)
    n_timed, latency_ms = _time_predictions(
        spark, TreeModel.load(spark, package), timed_rows
    )
    accuracy = metadata.get("metrics", {}).get("accuracy") or 0.0
    metrics = {"accuracy": accuracy, "latency_ms": latency_ms}
    check_results = {
        "accuracy": accuracy >= release_limits["accuracy"],
        "latency_ms": latency_ms <= release_limits["latency_ms"],
    }
    failed_checks = [name for name in check_results if not check_results[name]]
    reasons = [
        f"{name} {metrics[name]:.4g}, limit {release_limits[name]:g}"
        for name in failed_checks
    ]

    model_info = {
        "model": model_name,
        "version": metadata.get("version", gates.DEFAULT_VERSION),
    }
    release_dir = f"{output}/{model_name}/{model_info['version']}"
    validation = {
        "values": metrics,
        "limits": release_limits,
        "passed": check_results,
        "reasons": reasons,
    }
    write_document(
        spark,
        f"{release_dir}/validation.json",
        model_info | validation | {"metadata": metadata},
    )
    if failed_checks:
        logger.warning("%s may not be released: %s", model_name, "; ".join(reasons))
        release_result = {"status": "invalid"}
    else:
        deployment = dict(
            package=package, dry_run=True, deployed=False, recorded_at=datetime.now(UTC)
        )
        write_document(spark, f"{release_dir}/deployment.json", model_info | deployment)
        release_result = {"status": "valid", "deployment": "dry_run"}
    return create_small_df(
        spark,
        [dict(n_timed=n_timed, failed=failed_checks) | metrics | release_result],
        _RELEASE_SCHEMA,
    )


def train_and_release(
    spark: SparkSession,
    examples: str,
    model_name: str,
    output: str,
    model_type: str = "random_forest",
    hyperparameters: str = "{}",
    limits: str = "{}",
    threshold: float = gates.APPROVAL_THRESHOLD,
) -> DataFrame:
    """Train a model and, if it is approved, package it and validate it for release."""
    model_args = (model_type, hyperparameters)
    train_result = train_and_package(
        spark, examples, output, *model_args, threshold=threshold
    ).first()
    release_result = {"status": "not_approved", "accuracy": None}
    if train_result.approved:
        release_df = release_package(
            spark, train_result.package, model_name, f"{output}/releases", limits
        )
        release_result = release_df.first().asDict()
    schema = f"num_samples bigint, weighted_f1 double, approved boolean, version string, {_RELEASE_SCHEMA}"
    return create_small_df(spark, [train_result.asDict() | release_result], schema)
