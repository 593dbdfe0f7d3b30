"""Streaming jobs for training runs: training logs, predictions and tracking calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.frames import cached
from modelkiln.operators import evaluation, gates, history
from modelkiln.operators.registry import registry_calls
from modelkiln.plans.registry import Registry
from modelkiln.plans.tracking import TrackingStore
from modelkiln.sources.ledgers import KeyedTable, Ledger, matching
from modelkiln.sources.tables import read_stream
from modelkiln.streaming.runner import run_batches

# Log lines are hash-partitioned by run, so a batch with few runs reads only a few buckets.
_RUN_BUCKETS = 32


def follow_epochs(
    spark: SparkSession, log: str, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update ``output/epochs`` with the loss and accuracy of active training runs.

    Duplicate log lines can arrive arbitrarily late, so lines are stored in ``output/lines`` rather
    than in streaming state. Each batch recomputes only the epochs it affects.
    """
    log_lines = Ledger(spark, f"{output}/lines", ["bucket"])
    epochs = KeyedTable(spark, f"{output}/epochs", ["run_id", "epoch"])

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            log_lines.append(batch)
            buckets = [
                row.bucket for row in batch.select("bucket").distinct().collect()
            ]
            affected_scope = matching(batch.select(epochs.keys).distinct())
            affected_lines = log_lines.read(affected_scope).filter(
                F.col("bucket").isin(buckets)
            )
            epochs.restate(history.epoch_metrics(affected_lines), affected_scope)

    bucket = F.pmod(F.hash("run_id"), F.lit(_RUN_BUCKETS))
    stream = read_stream(spark, log, "batch_history").withColumn("bucket", bucket)
    run_batches(stream, process_batch, output, every)
    return epochs.read()


def follow_evaluations(
    spark: SparkSession, predictions: str, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update ``output/scores`` with each run's accuracy, weighted F1 and approval.

    The only streaming state is a count per run, true class and predicted class.
    """
    outcomes = KeyedTable(spark, f"{output}/outcomes", ["run_id", "y_true", "y_pred"])
    scores = KeyedTable(spark, f"{output}/scores", ["run_id"])

    def process_batch(updated_counts: DataFrame) -> None:
        with cached(updated_counts):
            outcomes.upsert(updated_counts)
            affected_scope = matching(updated_counts.select("run_id"))
            approvals = gates.approvals(outcomes.read(affected_scope))
            scores.restate(
                approvals.withColumnRenamed("metric_value", "weighted_f1"),
                affected_scope,
            )

    counts = evaluation.count_outcomes(
        read_stream(spark, predictions, "test_predictions")
    )
    run_batches(counts, process_batch, output, every, "update")
    return scores.read()


def follow_call_log(
    spark: SparkSession, log: str, store: str, every: str | None = None
) -> DataFrame:
    """Merge new call log files into the tracking store, one micro-batch at a time."""
    tracking_store = TrackingStore(spark, store)
    run_batches(
        read_stream(spark, log, "tracking_log"), tracking_store.merge, store, every
    )
    return tracking_store.contents()


def follow_registry(
    spark: SparkSession, log: str, registry: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the model registry, handling late and duplicate calls."""
    model_registry = Registry(spark, registry)
    calls = registry_calls(read_stream(spark, log, "tracking_log"))
    run_batches(calls, model_registry.apply, registry, every)
    return model_registry.versions.read()
