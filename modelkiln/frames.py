"""Helpers for persisting, partitioning, broadcasting and collecting DataFrames safely."""

import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelkiln.session import new_scratch_dir, setting, ensure_checkpoint_dir

MAX_CONCURRENT_ACTIONS = 8

# Maximum number of narrow rows per sort or aggregation task, when the row count is known.
ROWS_PER_TASK = 200_000

# Maximum number of open output files per task. Each writer holds buffers and compressed rows.
MAX_OPEN_FILES = 64

# Skipping the shuffle before a write may increase the output file count by at most this factor.
MAX_FILE_FACTOR = 10


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so they are computed once and survive executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet so that later reads can prune columns and partitions."""
    staging_dir = new_scratch_dir(rows.sparkSession, "stage")
    rows.write.parquet(staging_dir, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def compute_num_partitions(
    spark: SparkSession, n_rows: int, fewest: int, most: int
) -> int:
    """Return a partition count for rows that are expensive to process.

    Targets one partition per core, adjusted to hold ``fewest`` to ``most`` rows each.
    """
    parallelism = spark.sparkContext.defaultParallelism
    return max(1, min(parallelism, n_rows // fewest), math.ceil(n_rows / most))


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Hash-partition about ``n_rows`` rows by ``keys`` if needed to bound task size when grouping.

    Spark sizes tasks by compressed bytes, up to a configured partition count. Rows with long
    repeated strings can be tens of times larger in memory.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows
    return rows.repartition(
        compute_num_partitions(rows.sparkSession, n_rows, 1, ROWS_PER_TASK), *keys
    )


def repartition_by_key_range(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Like ``repartition_by_keys``, but range-partition by ``keys``, which costs an extra pass."""
    return rows.repartitionByRange(max(1, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager:
    """Temporarily let tasks keep one writer open per output partition instead of sorting rows.

    A task that reaches ``MAX_OPEN_FILES`` partitions falls back to sorting its remaining rows.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)


def bounded_scans(spark: SparkSession, n_rows: int) -> AbstractContextManager:
    """Temporarily size file scan partitions for ``n_rows`` rows as ``repartition_by_keys`` does."""
    n_partitions = compute_num_partitions(spark, n_rows, 1, ROWS_PER_TASK)
    return setting(spark, "spark.sql.files.minPartitionNum", n_partitions)


def is_clustered(rows: DataFrame, partition_cols: Sequence[str]) -> bool:
    """Check whether ``rows`` are clustered enough by ``partition_cols`` to write without a shuffle.

    No task may fall back to sorting, and the total file count must stay within ``MAX_FILE_FACTOR``
    times that of a shuffled write: about one file per output partition plus one per task.
    """
    files_df = rows.select(
        F.spark_partition_id().alias("_task"), *partition_cols
    ).distinct()
    counts_df = files_df.withColumn(
        "_n_open", F.count("*").over(Window.partitionBy("_task"))
    )
    n_baseline_files = F.count_distinct(F.struct(*partition_cols)) + F.count_distinct(
        "_task"
    )
    within_limits = (F.max("_n_open") < MAX_OPEN_FILES) & (
        F.count("*") <= MAX_FILE_FACTOR * n_baseline_files
    )
    return bool(counts_df.agg(within_limits).first()[0])


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to skewed data on its grouping keys.

    Spark splits a skewed partition only if both join sides come directly from a shuffle. Otherwise
    the join would reuse the aggregate's partitioning, and a hot key would go to a single task.
    """
    return aggregated_df.hint("rebalance")


def broadcast_if_small(rows: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Broadcast narrow ``rows`` if within ``max_rows``; otherwise checkpoint for a shuffle join."""
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(rows)
    return F.broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def collect_at_most(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect values that determine a schema or a set of jobs; raise if over ``max_rows``."""
    head = rows.limit(max_rows + 1).collect()
    if len(head) > max_rows:
        raise ValueError(f"Found more than {max_rows} {description}")
    return head


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, e.g. log entries or fitted values."""
    records = F.from_json(
        F.lit(json.dumps(rows, default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def to_arrow_table(rows: Sequence[Mapping], schema: str) -> pa.Table:
    """Convert a few records to an Arrow table that matches the given Spark schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
