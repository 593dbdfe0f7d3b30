"""Monitoring: counter rates, dashboard panels, alerts, the sample store and scrape targets."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.config import load_monitoring_config, load_relabel_rules
from modelkiln.functions.columns import any_of
from modelkiln.functions.labels import get_label_value, format_label_key
from modelkiln.operators import timeseries
from modelkiln.operators.alerts import find_alert_periods
from modelkiln.operators.relabel import relabel
from modelkiln.operators.signals import evaluate
from modelkiln.plans import monitoring as jobs
from modelkiln.session import new_scratch_dir
from modelkiln.sources.tables import load, table_location
from modelkiln.streaming.monitoring import follow_alerts, follow_rates, ingest_samples

NOW = datetime(2025, 3, 16, 6, tzinfo=UTC)
_SAMPLES_TABLE = "metric_samples"


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute increase and rates per counter series, adjusting for resets."""
    is_counter = any_of(
        F.col("metric").endswith(suffix) for suffix in timeseries.COUNTER_SUFFIXES
    )
    rates_df = timeseries.compute_window_rates(
        load(spark, data_dir, _SAMPLES_TABLE).filter(is_counter)
    )
    return timeseries.format_for_display(rates_df)


def _label(name: str) -> Column:
    return get_label_value(F.col("label_key"), name).alias(name)


def _compute_panel_points(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    config = load_monitoring_config(spark)
    signals = {name: config.signals[name] for name in names}
    points_df = evaluate(load(spark, data_dir, _SAMPLES_TABLE), signals, config.grid)
    return points_df.withColumns(
        {"labels": format_label_key("label_key"), "t": config.grid.time("step")}
    )


def panel_prediction_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling five-minute mean prediction latency in seconds per serving target."""
    points_df = _compute_panel_points(spark, data_dir, "prediction_latency")
    return points_df.select("instance", "labels", "t", _label("service"), "value")


def panel_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction requests per second for each service."""
    return _compute_panel_points(spark, data_dir, "request_rate").select(
        _label("service"), "t", "value"
    )


def panel_error_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of failed predictions for each service."""
    return _compute_panel_points(spark, data_dir, "error_percent").select(
        _label("service"), "t", "value"
    )


def panel_predictor_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total resource requests and limits of the model-serving containers."""
    points_df = _compute_panel_points(
        spark, data_dir, "resource_requests", "resource_limits"
    )
    kind = F.substring_index("signal", "_", -1).alias("kind")
    return points_df.select(kind, _label("resource"), "t", "value")


def panel_cpu_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's CPU usage percentage from the instant rate of its idle-time counters."""
    return _compute_panel_points(spark, data_dir, "cpu_percent").select(
        "instance", "t", "value"
    )


def panel_memory_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's memory usage percentage."""
    return _compute_panel_points(spark, data_dir, "memory_percent").select(
        "instance", "labels", "t", "value"
    )


def panel_disk_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file system's disk usage percentage, excluding tmpfs."""
    points_df = _compute_panel_points(spark, data_dir, "disk_percent")
    return points_df.select("instance", "labels", "t", _label("mountpoint"), "value")


def panel_running_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of running containers in each namespace."""
    return _compute_panel_points(spark, data_dir, "running_containers").select(
        _label("namespace"), "t", "value"
    )


def dashboards_recent_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three hours of data points for all panels, with their legends."""
    output_dir = new_scratch_dir(spark, "dashboards")
    return jobs.refresh_dashboards(
        spark, table_location(data_dir, _SAMPLES_TABLE), output_dir, NOW
    )


def _compute_alert_periods(
    spark: SparkSession, data_dir: str, name: str, *subject: str
) -> DataFrame:
    config = load_monitoring_config(spark)
    rules = [rule for rule in config.alerts if rule.name == name]
    periods_df = find_alert_periods(
        load(spark, data_dir, _SAMPLES_TABLE), rules, config.grid
    )
    return periods_df.select(*subject, "pending_at", "last_at", "firing_at", "peak")


def alert_prediction_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when a serving target's mean prediction latency exceeds 0.5 seconds."""
    return _compute_alert_periods(
        spark, data_dir, "alert_prediction_latency", "instance", "labels"
    )


def alert_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when the overall prediction error rate exceeds 5%."""
    return _compute_alert_periods(spark, data_dir, "alert_error_rate")


def alert_replica_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when the desired model-serving replica count exceeds five."""
    return _compute_alert_periods(spark, data_dir, "alert_replica_count")


def alert_gpu_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when mean GPU utilization is below 30%."""
    return _compute_alert_periods(spark, data_dir, "alert_gpu_low")


def alert_node_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when a node's CPU usage exceeds 80%."""
    return _compute_alert_periods(spark, data_dir, "alert_node_cpu", "instance")


def alert_node_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when a node's memory usage exceeds 85%."""
    return _compute_alert_periods(
        spark, data_dir, "alert_node_memory", "instance", "labels"
    )


def alert_disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when a file system's disk usage exceeds 85%."""
    return _compute_alert_periods(
        spark, data_dir, "alert_disk_usage", "instance", "labels"
    )


def alert_rules_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all alert rules and return a notification for each alert that fires."""
    output_dir = new_scratch_dir(spark, "alerts")
    return jobs.raise_alerts(
        spark, table_location(data_dir, _SAMPLES_TABLE), output_dir
    )


def metric_retention_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 15-day retention policy and report expired and retained samples per day."""
    store_dir = new_scratch_dir(spark, "sample-store")
    jobs.store_samples(spark, table_location(data_dir, _SAMPLES_TABLE), store_dir)
    return jobs.prune_samples(spark, store_dir, NOW)


def stream_metric_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream samples into the store and return a daily summary of each series."""
    output_dir = new_scratch_dir(spark, "sample-stream")
    return ingest_samples(spark, table_location(data_dir, _SAMPLES_TABLE), output_dir)


def stream_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update prediction counter rates from a stream of samples."""
    output_dir = new_scratch_dir(spark, "rate-stream")
    return follow_rates(spark, table_location(data_dir, _SAMPLES_TABLE), output_dir)


def stream_alert_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each alert's state transitions from a stream of samples."""
    output_dir = new_scratch_dir(spark, "alert-stream")
    return follow_alerts(spark, table_location(data_dir, _SAMPLES_TABLE), output_dir)


def _targets(spark: SparkSession, data_dir: str, *job_names: str) -> DataFrame:
    rules = load_relabel_rules(spark)
    return relabel(
        load(spark, data_dir, "scrape_targets"), {job: rules[job] for job in job_names}
    )


def relabel_service_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service and endpoint scrape targets with rewritten addresses and labels."""
    return _targets(spark, data_dir, "endpoints", "services")


def relabel_inference_pods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model-serving pod scrape targets with rewritten addresses and labels."""
    return _targets(spark, data_dir, "inference")


def relabel_cluster_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scrape targets for nodes (via the API server proxy) and API server endpoints."""
    return _targets(spark, data_dir, "nodes", "apiservers")
