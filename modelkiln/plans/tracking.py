"""Jobs that build persisted tables from the tracker's call log."""

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.frames import cached, run_concurrently, materialize
from modelkiln.functions.times import format_utc_millis
from modelkiln.operators import curves, evaluation
from modelkiln.operators import tracking as ops
from modelkiln.sources.ledgers import KeyedTable, everything, range_scope, matching
from modelkiln.sources.published import publish
from modelkiln.sources.tables import read_table

_RUN_ACTIONS = ("start_run", "delete_run", "log_param", "set_tag", "log_metric")
_EVALUATION_METRICS = ("accuracy", "precision", "recall", "f1")


class TrackingStore:
    """Tables of experiments, runs, parameters, tags and metrics under one base path.

    ``metrics`` stores each metric's current value and ``metric_history`` all its values. ``held``
    buffers calls whose run has no ``start_run`` call yet.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.experiments = KeyedTable(spark, f"{path}/experiments", ["experiment"])
        self.runs = KeyedTable(spark, f"{path}/runs", ["run_id"])
        self.params = KeyedTable(spark, f"{path}/params", ops.RUN_ENTRY_KEY_COLUMNS)
        self.tags = KeyedTable(spark, f"{path}/tags", ops.RUN_ENTRY_KEY_COLUMNS)
        self.metrics = KeyedTable(spark, f"{path}/metrics", ops.RUN_ENTRY_KEY_COLUMNS)
        self.metric_history = KeyedTable(spark, f"{path}/metric_history", ["call_id"])
        self.held = KeyedTable(spark, f"{path}/held", ["call_id"])

    def merge(self, batch_df: DataFrame) -> None:
        """Merge a batch of calls. Batches may overlap and arrive out of order.

        Each table's merge is idempotent and buffered calls are removed from ``held`` last, so an
        interrupted batch is safe to retry.
        """
        calls_df = batch_df.filter(
            F.col("run_id").isNotNull() & F.col("action").isin(*_RUN_ACTIONS)
        )
        if self.held.exists():
            calls_df = calls_df.unionByName(self.held.read())
        with cached(calls_df):
            self.runs.merge(ops.run_calls(calls_df), ops.current_runs)
            started_runs_df = self.runs.read().select("run_id")
            matched_df = calls_df.join(started_runs_df, "run_id", "left_semi")
            call_id_scope = (
                range_scope(matched_df, "call_id")
                if self.metric_history.exists()
                else everything
            )
            run_concurrently(
                batch_df.sparkSession,
                partial(
                    self.experiments.merge,
                    ops.experiment_calls(calls_df),
                    ops.first_uses,
                ),
                partial(
                    self.params.merge, ops.param_calls(matched_df), ops.current_params
                ),
                partial(self.tags.merge, ops.tag_calls(matched_df), ops.current_tags),
                partial(
                    self.metrics.merge,
                    ops.metric_calls(matched_df),
                    ops.current_metrics,
                ),
                partial(
                    self.metric_history.upsert,
                    ops.metric_calls(matched_df).distinct(),
                    call_id_scope,
                ),
            )
            self.held.restate(
                calls_df.join(started_runs_df, "run_id", "left_anti").distinct()
            )

    def contents(self) -> DataFrame:
        """Return each run's name, parameters, tags and metrics in long format, one per row."""
        runs_df = self.runs.read()
        start_time = F.translate(format_utc_millis(F.col("start_ms")), " -:", "_")
        names_df = runs_df.select(
            "run_id",
            F.lit("run").alias("kind"),
            F.lit("run_name").alias("name"),
            "experiment",
            "active",
            F.coalesce("run_name", F.concat(F.lit("run_"), start_time)).alias(
                "text_value"
            ),
            F.lit(None).cast("double").alias("num_value"),
        )
        values_df = (
            self.params.read()
            .selectExpr(
                *ops.RUN_ENTRY_KEY_COLUMNS,
                "'param' AS kind",
                "text_value",
                "NULL AS num_value",
            )
            .union(
                self.tags.read().selectExpr(
                    *ops.RUN_ENTRY_KEY_COLUMNS, "'tag'", "text_value", "NULL"
                )
            )
            .union(
                self.metrics.read().selectExpr(
                    *ops.RUN_ENTRY_KEY_COLUMNS, "'metric'", "NULL", "num_value"
                )
            )
        )
        return names_df.union(
            values_df.join(runs_df, "run_id").select(*names_df.columns)
        )


def best_runs(
    spark: SparkSession,
    log: str,
    highest: Sequence[str] = (),
    lowest: Sequence[str] = (),
    top: int = 1,
) -> DataFrame:
    """Find each experiment's best active runs by the given metrics to maximise or minimise."""
    return ops.best_runs(read_table(spark, log, "tracking_log"), highest, lowest, top)


def compare_runs(
    spark: SparkSession,
    log: str,
    runs: Sequence[str] | None = None,
    metrics: Sequence[str] | None = None,
    params: Sequence[str] | None = None,
    max_names: int = ops.MAX_COMPARED_NAMES,
) -> DataFrame:
    """Pivot metrics and parameters by run. An omitted list defaults to everything in the log.

    Each name becomes a column, so the job fails if it finds more than ``max_names`` metric names
    or parameter names.
    """
    calls_df = read_table(spark, log, "tracking_log")
    return ops.compare_runs(calls_df, runs, metrics, params, max_names)


def record_daily_winners(spark: SparkSession, log: str, store: str) -> DataFrame:
    """Select the best model per experiment and day, tag its run and record it.

    Existing records for the same days in ``store/best_models`` are replaced, and the tag is removed
    from any run that is no longer the best of its day.
    """
    best_runs_df = materialize(
        ops.select_daily_best_runs(read_table(spark, log, "tracking_log"))
    )
    best_models_table = KeyedTable(spark, f"{store}/best_models", ["experiment", "day"])
    day_scope = matching(best_runs_df.select("day").distinct())
    affected_runs_df = best_runs_df.select("run_id")
    if best_models_table.exists():
        affected_runs_df = affected_runs_df.union(
            best_models_table.read(day_scope).select("run_id")
        )
    tags_df = best_runs_df.selectExpr(
        "run_id",
        "'best_model' AS name",
        f"{time.time_ns() // 1_000_000}L AS time_ms",
        "0L AS call_id",
        "'true' AS text_value",
    )
    tag_keys_df = affected_runs_df.withColumn("name", F.lit("best_model"))
    TrackingStore(spark, store).tags.restate(tags_df, matching(tag_keys_df))
    best_models_table.restate(best_runs_df, day_scope)
    return best_runs_df


def log_evaluations(
    spark: SparkSession, predictions: str, log: str, output: str
) -> DataFrame:
    """Evaluate each tracked run's predictions and add the scores to its metrics as ``eval_*``.

    Writes ``run_metrics``, ``confusion_matrices``, ``classification_reports`` and ``roc_points``
    for each run under ``output``. Prediction counts for runs missing from the log are written to
    ``unknown_runs``.
    """
    calls_df = read_table(spark, log, "tracking_log")
    predictions_df = read_table(spark, predictions, "test_predictions")
    started_runs_df, outcomes_df, ranked_scores = run_concurrently(
        spark,
        lambda: materialize(ops.runs(calls_df).select("run_id")),
        lambda: materialize(evaluation.count_outcomes(predictions_df)),
        lambda: curves.rank_scores(predictions_df),
    )

    def filter_tracked_runs(df: DataFrame) -> DataFrame:
        return df.join(started_runs_df, "run_id", "left_semi")

    eval_metrics_df = evaluation.binary_metrics(outcomes_df).unpivot(
        "run_id", _EVALUATION_METRICS, "name", "value"
    )
    merged_df = (
        eval_metrics_df.selectExpr(
            "run_id", "concat('eval_', name) name", "value", "'evaluated' source"
        )
        .union(ops.metrics(calls_df).selectExpr("*", "'tracked'"))
        .groupBy(*ops.RUN_ENTRY_KEY_COLUMNS)
        .agg(F.expr("max_by(struct(value, source), source = 'evaluated') AS chosen"))
        .select(*ops.RUN_ENTRY_KEY_COLUMNS, "chosen.*")
    )
    run_metrics_table = KeyedTable(
        spark, f"{output}/run_metrics", ops.RUN_ENTRY_KEY_COLUMNS
    )
    prediction_counts_df = predictions_df.groupBy("run_id").agg(
        F.count("*").alias("n_predictions")
    )
    report_specs = {
        "confusion_matrices": (
            evaluation.confusion_matrix(outcomes_df),
            ["y_true", "y_pred"],
        ),
        "classification_reports": (
            evaluation.classification_report(outcomes_df),
            ["label"],
        ),
        "roc_points": (curves.roc_curve(ranked_scores), ["threshold"]),
    }

    def write_report(name: str, df: DataFrame, key_cols: list[str]) -> None:
        table = KeyedTable(spark, f"{output}/{name}", ["run_id", *key_cols])
        table.restate(
            filter_tracked_runs(df), matching(prediction_counts_df.select("run_id"))
        )

    run_concurrently(
        spark,
        lambda: run_metrics_table.upsert(filter_tracked_runs(merged_df)),
        lambda: publish(
            prediction_counts_df.join(started_runs_df, "run_id", "left_anti"),
            f"{output}/unknown_runs",
        ),
        *(partial(write_report, name, *spec) for name, spec in report_specs.items()),
    )
    return run_metrics_table.read()
