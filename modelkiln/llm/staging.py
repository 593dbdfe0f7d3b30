"""Helpers for staging intermediate tables, broadcasting, and limiting Arrow batch sizes."""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.session import new_scratch_dir

MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_to_staging(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and read them back, truncating the lineage.

    The staged table survives executor loss. Its upstream shuffle files are no longer needed, so
    Spark is configured to remove them immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_dir(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(staging_dir, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(staging_dir)


def broadcast_staged_if_small(
    staged_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast join hint to a narrow staged table if it has at most ``max_rows`` rows."""
    return F.broadcast(staged_df) if staged_df.count() <= max_rows else staged_df


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a table that grows with the corpus.

    Spark estimates a staged table's size from its compressed files, so it could otherwise broadcast
    a table whose in-memory size is thirty times the broadcast threshold.
    """
    return rows.hint("merge")


class _SelfContainedPickle:
    """Unpickles to the wrapped value, even on an executor that lacks this package."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object whose size does not depend on the data; each worker loads it once."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def sort_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Sort globally by id, nesting all columns in a ``row`` struct and adding ``run`` and ``mark``.

    ``run`` is the partition id. ``mark`` is a sequence id that increases in sort order and is
    consecutive within a partition. Null ids sort first, and ties are broken by row hash.
    """
    # Including the source partition id keeps heavily duplicated rows from skewing a single task.
    sort_keys = ["id", "content", "origin"]
    partitioned_df = rows.select(
        F.col(id_column).alias("id"),
        F.xxhash64(F.struct("*").cast("string")).alias("content"),
        F.spark_partition_id().alias("origin"),
        F.struct("*").alias("row"),
    ).repartitionByRange(*sort_keys)
    return partitioned_df.sortWithinPartitions(*sort_keys).select(
        "row",
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("mark"),
    )


def slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``column``, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
