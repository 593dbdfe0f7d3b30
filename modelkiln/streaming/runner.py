"""Run streaming queries with checkpoints stored alongside their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from modelkiln.sources.documents import find_last_file


def run_writer(
    writer: DataStreamWriter, output: str, trigger_interval: str | None
) -> None:
    """Run a streaming query, resuming from its checkpoint.

    With a ``trigger_interval`` such as ``"15 seconds"``, the query polls for new data until it is
    stopped. Otherwise, it processes all available data and returns.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    output: str,
    trigger_interval: str | None,
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch; the last one may be replayed after a restart.

    If no data has ever arrived, it is called with an empty batch so that its tables are readable.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch, _: process_batch(batch)
    )
    run_writer(writer, output, trigger_interval)
    spark = stream.sparkSession
    if find_last_file(spark, f"{output}/progress/commits", "[0-9]*") is None:
        process_batch(spark.createDataFrame([], stream.schema).limit(0))
