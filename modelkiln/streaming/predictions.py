"""Streaming inference over prediction endpoint requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.functions.times import to_utc_date
from modelkiln.models.nets import DENSE
from modelkiln.operators.scoring import PREDICTION, score_vectors
from modelkiln.operators.traffic import filter_model_requests
from modelkiln.sources.ledgers import Ledger
from modelkiln.sources.saved_nets import MAX_WEIGHTS, load_net
from modelkiln.sources.tables import read_stream
from modelkiln.sources.vectors import request_vectors
from modelkiln.streaming.runner import run_batches
from modelkiln.streaming.windows import time_proximity_scope


def follow_predictions(
    spark: SparkSession,
    nets: str,
    net: str,
    requests: str,
    output: str,
    every: str | None = None,
    max_weights: int = MAX_WEIGHTS,
) -> DataFrame:
    """Score each incoming model request once and append the results to ``output/predictions``.

    Invalid requests are stored with ``ok`` set to false, a ``reason`` and their ``body``. A
    duplicate has the same timestamp as its original, so however late it arrives, deduplication
    only scans the stored rows around that time and the stream itself stays stateless.
    """
    model = load_net(spark, nets, net, DENSE, max_weights)
    table = Ledger(spark, f"{output}/predictions", partition_by=["day", "ok"])

    def process_batch(batch: DataFrame) -> None:
        new_requests = batch.distinct()
        if table.exists():
            stored = table.read(time_proximity_scope(batch))
            new_requests = new_requests.join(
                stored.filter("row_no <= 0"), "request_id", "left_anti"
            )
        vectors = request_vectors(new_requests, model.config["input_size"])
        scored = score_vectors(vectors, model, F.col("features"))
        results = scored.select(
            "request_id", "row_no", *PREDICTION, "ts", "service", "reason", "body"
        )
        table.append(
            results.withColumns({"day": to_utc_date("ts"), "ok": F.isnull("reason")})
        )

    stream = filter_model_requests(read_stream(spark, requests, "predict_requests"))
    run_batches(
        stream.select("request_id", "ts", "service", "body"),
        process_batch,
        output,
        every,
    )
    return table.read()
