"""Streaming jobs for the gateway request log: service statistics and pod ejections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.frames import cached, prepare_for_skew_join
from modelkiln.functions.columns import any_of
from modelkiln.functions.times import to_period_index, to_utc_date
from modelkiln.operators import traffic
from modelkiln.operators.timeseries import EvaluationGrid
from modelkiln.sources.ledgers import KeyedTable, Ledger, Scope
from modelkiln.sources.tables import read_stream
from modelkiln.streaming.runner import run_batches
from modelkiln.streaming.windows import maintain_windows

# Each day's responses are hash-partitioned by pod, so reading a pod's history avoids a full scan.
_POD_BUCKETS = 16


def follow_request_stats(
    spark: SparkSession,
    requests: str,
    output: str,
    step_seconds: int = 15,
    window_seconds: int = 300,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``output/windows`` with per-service request rate, errors and latency."""
    grid = EvaluationGrid(step_seconds, window_seconds)
    return maintain_windows(
        traffic.service_calls(read_stream(spark, requests, "predict_requests")),
        lambda calls: traffic.request_stats(calls, grid),
        output,
        "windows",
        time_column="t",
        identity=["service"],
        reach_seconds=window_seconds,
        keys=["service"],
        every=every,
    )


def _hourly_last_successes(responses: DataFrame) -> DataFrame:
    return responses.groupBy(
        "pod", "day", to_period_index("ts", 3600).alias("hour")
    ).agg(F.expr("max(if(failed, NULL, struct(ts, request_id))) AS last_success"))


def _find_anchors(batch: DataFrame, success_index: DataFrame) -> DataFrame:
    """Find each pod's anchor: its latest indexed success before all its responses in the batch.

    No failure streak can span an anchor. ``from_day`` is the anchor's day, or the day of the pod's
    first response if it has no anchor.
    """
    earliest = batch.groupBy("pod").agg(F.min("ts").alias("earliest"))
    return (
        success_index.join(earliest, "pod")
        .groupBy("pod")
        .agg(
            F.expr("max(if(last_success.ts < earliest, last_success, NULL)) AS anchor"),
            F.expr(
                "coalesce(max(if(last_success.ts < earliest, day, NULL)), min(day)) from_day"
            ),
        )
    )


def _bucket() -> Column:
    return F.pmod(F.hash("pod"), F.lit(_POD_BUCKETS))


def _partition_filter_since(anchors: DataFrame) -> Column:
    """Build a partition filter that reads each anchor bucket from its earliest ``from_day``."""
    start_days = anchors.groupBy(_bucket()).agg(F.min("from_day")).collect()
    return any_of(
        (F.col("bucket") == bucket) & (F.col("day") >= day)
        for bucket, day in start_days
    )


def _after_anchor_scope(anchors: DataFrame, ts_col: str, request_id_col: str) -> Scope:
    predicate = f"anchor IS NULL OR struct({ts_col} AS ts, {request_id_col} AS request_id) > anchor"
    return (
        lambda df: df.join(prepare_for_skew_join(anchors), "pod")
        .filter(predicate)
        .select(df.columns)
    )


def follow_ejections(
    spark: SparkSession, requests: str, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update ``output/ejections`` with pods that had five consecutive failures.

    A late response can extend, merge or split failure streaks, but only after the pod's preceding
    success, so each batch recomputes its pods' streaks from that point. A small index of each
    pod's last success per hour avoids scanning all responses, and a pod that has been failing
    for days extends the lookback only for its own bucket.
    """
    partition_cols = {"day": to_utc_date("ts"), "bucket": _bucket()}
    responses = Ledger(spark, f"{output}/answers", partition_by=list(partition_cols))
    success_index = Ledger(spark, f"{output}/marks")
    ejections = KeyedTable(
        spark, f"{output}/ejections", ["pod", "started_at", "first_request_id"]
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            responses.append(batch)
            success_index.append(_hourly_last_successes(batch))
            if not ejections.exists():
                ejections.restate(
                    traffic.ejections(responses.read().drop(*partition_cols))
                )
                return
            with cached(_find_anchors(batch, success_index.read())) as anchors:
                recent = (
                    responses.read()
                    .filter(_partition_filter_since(anchors))
                    .drop(*partition_cols)
                )
                recomputed = traffic.ejections(
                    _after_anchor_scope(anchors, "ts", "request_id")(recent)
                )
                ejections.restate(
                    recomputed,
                    _after_anchor_scope(anchors, "started_at", "first_request_id"),
                )

    stream = traffic.pod_responses(read_stream(spark, requests, "predict_requests"))
    run_batches(stream.withColumns(partition_cols), process_batch, output, every)
    return ejections.read()
