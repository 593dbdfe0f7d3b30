"""Streaming jobs for scraped monitoring samples: ingestion, counter rates and alert states."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.config import load_monitoring_config
from modelkiln.frames import run_concurrently, repartition_by_key_range
from modelkiln.functions.columns import any_of
from modelkiln.functions.labels import format_label_key, label_key
from modelkiln.operators import alerts, timeseries
from modelkiln.operators.timeseries import SERIES_KEY_COLUMNS
from modelkiln.sources.ledgers import KeyedTable, everything
from modelkiln.sources.sample_store import PARTITION_COLUMNS, add_partition_columns
from modelkiln.sources.tables import read_stream
from modelkiln.streaming.runner import run_batches
from modelkiln.streaming.windows import maintain_windows, time_proximity_scope

EXTERNAL_LABELS = {"monitor": "main"}

_REJECTION_REASON = """CASE WHEN value IS NULL THEN 'no value' WHEN isnan(value) THEN 'not a number'
    WHEN abs(value) = double('inf') THEN 'infinite' END"""


def ingest_samples(
    spark: SparkSession,
    samples: str,
    output: str,
    external_labels: Mapping[str, str] = EXTERNAL_LABELS,
    every: str | None = None,
) -> DataFrame:
    """Merge incoming samples into ``output/samples``, deduplicated by series and timestamp.

    The store is partitioned by day and hour, and the alerting, dashboard and retention jobs can
    read it. Samples without a finite value go to ``output/rejected``. Returns a summary of the
    store by series and day.
    """
    key_columns = [*SERIES_KEY_COLUMNS, "ts", *PARTITION_COLUMNS]
    store = KeyedTable(spark, f"{output}/samples", key_columns, PARTITION_COLUMNS)
    rejected = KeyedTable(spark, f"{output}/rejected", [*key_columns, "value"], ["day"])

    def process_batch(batch: DataFrame) -> None:
        def deduplicate(df: DataFrame) -> DataFrame:
            # Range partitioning by time co-locates duplicates and gives each task few output
            # partitions, so one shuffle serves both deduplication and the write. The row estimate
            # is doubled because each incoming sample may pull in a stored one.
            partitioned = repartition_by_key_range(
                df.drop(*PARTITION_COLUMNS),
                ["ts", *SERIES_KEY_COLUMNS],
                2 * batch.count(),
            )
            return add_partition_columns(timeseries.deduplicate_samples(partitioned))

        scope = time_proximity_scope(batch) if store.exists() else everything
        invalid = batch.withColumn("reason", F.expr(_REJECTION_REASON)).filter(
            "reason IS NOT NULL"
        )
        run_concurrently(
            spark,
            lambda: store.merge(
                add_key_columns(batch), deduplicate, scope, clustered=True
            ),
            lambda: rejected.merge(
                add_key_columns(invalid), lambda df: df.distinct(), scope
            ),
        )

    def add_key_columns(df: DataFrame) -> DataFrame:
        key = label_key(F.col("labels"), external_labels)
        return add_partition_columns(df.withColumn("label_key", key).drop("labels"))

    run_batches(
        read_stream(spark, samples, "metric_samples"), process_batch, output, every
    )
    return (
        store.read()
        .groupBy(*SERIES_KEY_COLUMNS, "day")
        .agg(
            F.count("*").alias("n_samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("value", "ts").alias("last_value"),
        )
        .withColumn("label_key", format_label_key("label_key"))
        .withColumnRenamed("label_key", "labels")
    )


def follow_rates(
    spark: SparkSession,
    samples: str,
    output: str,
    prefix: str = "model_prediction_",
    config: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``output/rates`` for counters whose names start with ``prefix``."""
    grid = load_monitoring_config(spark, config).grid
    stream = read_stream(spark, samples, "metric_samples").filter(
        F.col("metric").startswith(prefix)
    )

    def compute_rates(df: DataFrame) -> DataFrame:
        rates = timeseries.compute_window_rates(df, grid).drop("increase", "irate")
        return timeseries.format_for_display(rates, grid)

    return maintain_windows(
        timeseries.select_valid_samples(stream),
        compute_rates,
        output,
        "rates",
        time_column="t",
        identity=["metric", "instance", "labels"],
        reach_seconds=grid.window_seconds,
        keys=["metric", "instance"],
        every=every,
    )


def follow_alerts(
    spark: SparkSession,
    samples: str,
    output: str,
    config: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``output/changes`` with alert transitions (pending, firing, resolved).

    A transition depends only on the samples for the preceding hold duration, so no other state
    has to survive a restart. If a series stops reporting, its alert ends when the last sample
    leaves the window; that end time advances as long as new samples arrive.
    """
    monitoring = load_monitoring_config(spark, config)
    grid, rules = monitoring.grid, monitoring.alerts
    stream = read_stream(spark, samples, "metric_samples")
    matched_samples = stream.filter(
        any_of(rule.signal.selects(stream) for rule in rules)
    )
    max_hold_seconds = max(rule.hold_seconds for rule in rules)
    return maintain_windows(
        timeseries.select_valid_samples(matched_samples),
        lambda df: alerts.build_state_changes(
            alerts.find_alert_periods(df, rules, grid)
        ),
        output,
        "changes",
        time_column="changed_at",
        identity=["rule", "instance", "labels", "state"],
        reach_seconds=grid.window_seconds + max_hold_seconds + 2 * grid.step_seconds,
        every=every,
    )
