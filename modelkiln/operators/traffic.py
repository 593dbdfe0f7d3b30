"""Queries over the gateway request log, which may contain duplicate requests.

Deduplication runs after column pruning, so request bodies are not shuffled.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkiln.functions.columns import let
from modelkiln.functions.json import parse_strict
from modelkiln.functions.numbers import draw, nan_to_null
from modelkiln.operators.ordering import RunningAggregate, running
from modelkiln.operators.timeseries import EvaluationGrid

MODEL_PATH = "/v1/models/"
SERVER_ERROR_CONDITION = "status BETWEEN 500 AND 599"
CANARY_WEIGHTS = {"v1": 90, "v2": 10}


def filter_model_requests(requests: DataFrame) -> DataFrame:
    """Return the requests sent to a model endpoint."""
    return requests.filter(F.col("uri").startswith(MODEL_PATH))


def assign_variants(
    requests: DataFrame,
    weights: Mapping[str, int] = CANARY_WEIGHTS,
    canary: str = "v2",
    header: str = "x-canary",
    seed: int = 42,
) -> DataFrame:
    """Route each model request by weight, or to the canary if its ``header`` is ``true``."""
    has_canary_header = F.exists(
        F.map_entries("headers"),
        lambda entry: (F.lower(entry["key"]) == header.lower())
        & (entry["value"] == "true"),
    )
    route = (
        F.when(~F.col("uri").startswith(MODEL_PATH), "unrouted")
        .when(has_canary_header, "header")
        .otherwise("weight")
    )
    hash_bucket = F.pmod(draw(seed, "request_id"), sum(weights.values()))
    upper_bounds = zip(weights, accumulate(weights.values()))
    weighted_variant = F.coalesce(
        *(F.when(hash_bucket < bound, name) for name, bound in upper_bounds)
    )
    variant = F.when(F.col("route") == "header", canary).when(
        F.col("route") == "weight", weighted_variant
    )
    routed_df = requests.select("request_id", route.alias("route")).distinct()
    return routed_df.withColumn("variant", variant)


def pod_responses(requests: DataFrame) -> DataFrame:
    """Select responses from known pods, flagging server errors as ``failed``."""
    responses = requests.filter("pod IS NOT NULL AND status IS NOT NULL")
    return responses.selectExpr(
        "pod", "ts", "request_id", f"{SERVER_ERROR_CONDITION} AS failed"
    )


def ejections(
    responses: DataFrame, min_failures: int = 5, ejection_seconds: int = 30
) -> DataFrame:
    """Find each pod's streaks of at least ``min_failures`` failures and when it would be ejected.

    Consecutive failures share the same running count of successes, which serves as the streak ID.
    """
    order_columns = ["ts", "request_id"]
    success_count = RunningAggregate("sum", F.expr("int(NOT failed)"))
    failures = running(
        responses.distinct(), ["pod"], order_columns, successes=success_count
    ).filter("failed")
    streak_keys = ["pod", "successes"]
    streak_stats = (
        failures.groupBy(*streak_keys)
        .agg(F.count("*").alias("n_errors"), F.max("ts").alias("ended_at"))
        .filter(F.col("n_errors") >= min_failures)
    )
    # Spark also applies this limit before the shuffle, so a long outage does not skew one task.
    streak_starts = (
        failures.withColumn(
            "nth",
            F.row_number().over(
                Window.partitionBy(*streak_keys).orderBy(*order_columns)
            ),
        )
        .filter(F.col("nth") <= min_failures)
        .groupBy(*streak_keys)
        .agg(
            F.min_by("request_id", "nth").alias("first_request_id"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ejected_at"),
        )
    )
    return streak_stats.join(streak_starts, streak_keys).select(
        "pod",
        "first_request_id",
        "n_errors",
        "started_at",
        "ended_at",
        "ejected_at",
        F.expr(f"ejected_at + INTERVAL {ejection_seconds:d} SECONDS AS ejected_until"),
    )


def _filter_timed_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(
        "service IS NOT NULL AND nanvl(duration_ms, NULL) IS NOT NULL"
    )


def mean_latencies(requests: DataFrame) -> DataFrame:
    """Compute each service's mean ``latency_ms`` over requests with a recorded duration."""
    durations = (
        _filter_timed_requests(requests)
        .select("request_id", "service", "duration_ms")
        .distinct()
    )
    return durations.groupBy("service").agg(F.avg("duration_ms").alias("latency_ms"))


def latency_per_prediction(requests: DataFrame) -> DataFrame:
    """Compute each service's latency per successful request and per input row in those requests."""

    def count_rows(element_type: str) -> Column:
        data = parse_strict(
            F.col("body"), f"struct<data: array<array<{element_type}>>>"
        )["data"]
        return let(
            data, lambda rows: F.when(F.forall(rows, F.isnotnull), F.array_size(rows))
        )

    # Any value parses as a string, but the usual numeric payloads parse much faster as doubles.
    n_rows = F.coalesce(count_rows("double"), count_rows("string"))
    return (
        _filter_timed_requests(filter_model_requests(requests))
        .filter("status = 200")
        .groupBy("request_id", "service", "duration_ms")
        .agg(F.max(n_rows).alias("n_rows"))
        .filter("n_rows > 0")
        .groupBy("service")
        .agg(
            F.expr("count(*) AS n_requests"),
            F.expr("sum(n_rows) AS n_predictions"),
            F.expr("sum(duration_ms) / 1000 AS total_seconds"),
            F.expr("sum(duration_ms) / count(*) AS ms_per_request"),
            F.expr("sum(duration_ms) / sum(n_rows) AS ms_per_prediction"),
        )
    )


def service_calls(requests: DataFrame) -> DataFrame:
    """Select the model request columns that ``request_stats`` requires."""
    return filter_model_requests(requests).select(
        "request_id",
        "ts",
        F.expr("coalesce(service, '') AS service"),
        F.expr(f"{SERVER_ERROR_CONDITION} AS failed"),
        nan_to_null("duration_ms").alias("duration_ms"),
    )


def request_stats(
    calls: DataFrame, grid: EvaluationGrid = EvaluationGrid()
) -> DataFrame:
    """Compute request rate, error percentage and mean latency per service and sliding window.

    Requests are pre-aggregated by step, so only the totals are replicated to overlapping windows.
    """
    return (
        calls.distinct()
        .groupBy("service", grid.first_step("ts").alias("first_step"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(failed) AS errors"),
            F.expr("count(duration_ms) AS timed"),
            F.expr("sum(duration_ms) AS ms"),
        )
        .withColumn(
            "step", F.expr(f"explode(sequence(first_step, first_step + {grid.reach}))")
        )
        .groupBy("service", grid.time("step").alias("t"))
        .agg(
            F.expr("sum(n) AS n_requests"),
            F.expr(f"sum(n) / {grid.window_seconds} AS requests_per_second"),
            F.expr("sum(errors) AS n_errors"),
            F.expr("100D * sum(errors) / sum(n) AS error_percent"),
            F.expr("try_divide(sum(ms), sum(timed)) AS mean_latency_ms"),
        )
    )
