"""Queries for model request routing, errors and latency."""

from pyspark.sql import DataFrame, SparkSession

from modelkiln.operators import traffic
from modelkiln.session import new_scratch_dir
from modelkiln.sources.tables import load, table_location
from modelkiln.streaming.traffic import follow_ejections, follow_request_stats

_REQUESTS_TABLE = "predict_requests"


def canary_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request a version using a 90/10 traffic split, unless it asks for the canary."""
    return traffic.assign_variants(load(spark, data_dir, _REQUESTS_TABLE))


def error_streak_ejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of five or more consecutive server errors that would eject a pod."""
    return traffic.ejections(
        traffic.pod_responses(load(spark, data_dir, _REQUESTS_TABLE))
    )


def latency_per_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's mean latency per request and per predicted row."""
    return traffic.latency_per_prediction(load(spark, data_dir, _REQUESTS_TABLE))


def stream_error_ejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pod ejections incrementally from the request stream."""
    output_dir = new_scratch_dir(spark, "ejection-stream")
    return follow_ejections(
        spark, table_location(data_dir, _REQUESTS_TABLE), output_dir
    )


def stream_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each service's request rate, errors and latency over five-minute sliding windows."""
    output_dir = new_scratch_dir(spark, "request-stream")
    return follow_request_stats(
        spark, table_location(data_dir, _REQUESTS_TABLE), output_dir
    )
