"""Jobs that publish evaluation reports for all runs as tables, JSON or CSV."""

from pyspark.sql import DataFrame, SparkSession

from modelkiln.frames import materialize
from modelkiln.operators import curves, evaluation
from modelkiln.sources.published import publish
from modelkiln.sources.tables import read_table


def _read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "test_predictions")


def write_confusion_matrices(
    spark: SparkSession, predictions: str, output: str
) -> DataFrame:
    """Publish every run's confusion matrix as a table."""
    outcomes_df = materialize(
        evaluation.count_outcomes(_read_predictions(spark, predictions))
    )
    return publish(
        evaluation.confusion_matrix(outcomes_df), f"{output}/confusion_matrices"
    ).read()


def write_classification_reports(
    spark: SparkSession, predictions: str, output: str
) -> DataFrame:
    """Publish the per-class metrics as one JSON document per run."""
    outcomes_df = evaluation.count_outcomes(_read_predictions(spark, predictions))
    report_df = materialize(evaluation.classification_report(outcomes_df))
    publish(
        evaluation.report_documents(report_df),
        f"{output}/classification_reports",
        "json",
    )
    return report_df


def write_roc_curves(spark: SparkSession, predictions: str, output: str) -> DataFrame:
    """Publish all points of every run's ROC curve as CSV."""
    points_df = curves.roc_curve(
        curves.rank_scores(_read_predictions(spark, predictions))
    )
    publish(points_df, f"{output}/roc_points", "csv")
    return points_df


def write_threshold_tables(
    spark: SparkSession, predictions: str, output: str
) -> DataFrame:
    """Publish every run's metrics at nine decision thresholds as CSV."""
    metrics_df = materialize(
        curves.threshold_sweep(_read_predictions(spark, predictions))
    )
    publish(metrics_df, f"{output}/thresholds", "csv")
    return metrics_df
