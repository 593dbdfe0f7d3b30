"""Evaluation metrics for each run's held-out predictions, and model quality gates."""

from pyspark.sql import DataFrame, SparkSession

from modelkiln.operators import curves, evaluation
from modelkiln.plans import release, reports
from modelkiln.session import new_scratch_dir
from modelkiln.sources.tables import load, table_location
from modelkiln.streaming.runs import follow_evaluations

_PREDICTIONS_TABLE = "test_predictions"


def binary_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for each run."""
    return evaluation.binary_metrics(
        evaluation.count_outcomes(load(spark, data_dir, _PREDICTIONS_TABLE))
    )


def ranking_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for each run."""
    return curves.ranking_metrics(
        curves.rank_scores(load(spark, data_dir, _PREDICTIONS_TABLE))
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC in a single pass, with an error bound."""
    return curves.estimate_roc_auc(load(spark, data_dir, _PREDICTIONS_TABLE))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's confusion matrix, with one row per cell."""
    output_dir = new_scratch_dir(spark, "confusion")
    return reports.write_confusion_matrices(
        spark, table_location(data_dir, _PREDICTIONS_TABLE), output_dir
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics and their averages for each run."""
    predictions_path = table_location(data_dir, _PREDICTIONS_TABLE)
    output_dir = new_scratch_dir(spark, "report")
    return reports.write_classification_reports(spark, predictions_path, output_dir)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's ROC curve."""
    output_dir = new_scratch_dir(spark, "roc")
    return reports.write_roc_curves(
        spark, table_location(data_dir, _PREDICTIONS_TABLE), output_dir
    )


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points on each run's precision-recall curve."""
    return curves.precision_recall_curve(
        curves.rank_scores(load(spark, data_dir, _PREDICTIONS_TABLE))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and F1 at nine decision thresholds."""
    output_dir = new_scratch_dir(spark, "thresholds")
    return reports.write_threshold_tables(
        spark, table_location(data_dir, _PREDICTIONS_TABLE), output_dir
    )


def stream_evaluation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's metrics and approval status from a stream of predictions."""
    output_dir = new_scratch_dir(spark, "evaluation-stream")
    return follow_evaluations(
        spark, table_location(data_dir, _PREDICTIONS_TABLE), output_dir
    )


def package_approved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package approved models and return the approval status of every stored model."""
    return release.package_models(
        spark,
        table_location(data_dir, "stored_files"),
        table_location(data_dir, _PREDICTIONS_TABLE),
        new_scratch_dir(spark, "packages"),
    )


def validate_models_for_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stored models against the accuracy and latency thresholds for release."""
    return release.validate_for_release(
        spark,
        table_location(data_dir, "stored_files"),
        table_location(data_dir, "predict_requests"),
        new_scratch_dir(spark, "release"),
    )
