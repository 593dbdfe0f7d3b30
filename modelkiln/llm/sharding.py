"""Deterministic shuffling into shards of equal row counts, using a Feistel permutation.

Rows are numbered from 0 in id order. A keyed permutation maps each row number to its shuffled
position, and positions are assigned to shards round-robin. The mapping between row numbers and
(shard, slot) pairs can therefore be computed in either direction without reading the data.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkiln.llm.staging import sort_by_id, write_to_staging

_ROUNDS = 8


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class ShardPermutation:
    """Invertible mapping from ``n_rows`` row numbers to slots in ``n_shards`` shards."""

    n_rows: int
    n_shards: int
    seed: int

    def locate(self, row_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shards and slots for the given row numbers."""
        slots, shards = np.divmod(self._walk(row_numbers, self._encrypt), self.n_shards)
        return shards, slots

    def rows_at(self, shards: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the row numbers at the given shards and slots."""
        return self._walk(np.asarray(slots) * self.n_shards + shards, self._decrypt)

    def _walk(self, values: np.ndarray, cipher: Callable) -> np.ndarray:
        """Use cycle walking to restrict the cipher's power-of-four domain to ``[0, n_rows)``."""
        values = np.array(values, np.int64).view(np.uint64)
        if (values >= self.n_rows).any():
            raise ValueError(f"There are only {self.n_rows} rows")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.n_rows]
        return values.view(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        return self._feistel(values, self._round_keys())

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        return self._feistel(values, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        key = _splitmix64(np.array([self.seed % 2**64], np.uint64))
        return _splitmix64(key + np.arange(_ROUNDS, dtype=np.uint64))

    def _feistel(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.n_rows - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (_splitmix64(right ^ key) & mask)
        return (right << half_bits) | left


def _shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int, id_column: str
) -> tuple[DataFrame, ShardPermutation]:
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sorted_df = write_to_staging(sort_by_id(df, id_column))
    # Collecting one row per partition is enough to convert ``mark`` into a global row number.
    partition_stats = sorted_df.groupBy("run").agg(
        F.min("mark").alias("first"), F.count("*").alias("size")
    )
    partition_stats = partition_stats.toArrow().sort_by("run")
    first_seq_ids = partition_stats["first"].to_numpy()
    row_counts = partition_stats["size"].to_numpy()
    offsets = np.cumsum(row_counts) - row_counts - first_seq_ids
    permutation = ShardPermutation(int(row_counts.sum()), n_shards, seed)

    @F.arrow_udf("shard int, slot bigint")
    def assign_shard_slot(batch: pa.Array) -> pa.Array:
        seq_ids = batch.to_numpy()
        shards, slots = permutation.locate(
            seq_ids + offsets[first_seq_ids.searchsorted(seq_ids, "right") - 1]
        )
        fields = [pa.array(shards, pa.int32()), pa.array(slots)]
        return pa.StructArray.from_arrays(fields, ["shard", "slot"])

    data_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    sharded_df = sorted_df.select("row", assign_shard_slot("mark").alias("place"))
    return (
        sharded_df.select(
            *(F.col("row")[name].alias(name) for name in data_columns), "place.*"
        ),
        permutation,
    )


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 42, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position in the shard), replacing any columns with those names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on
    the rows and the seed, not on input order or partitioning. Null ids are numbered first, ties are
    broken by row hash, and each duplicate row gets its own slot. Text is passed through unchanged,
    whether null, empty or long. An empty input gives an empty result.
    """
    return _shuffle_into_shards(df, n_shards, seed, id_column)[0]


def write_shards(
    df: DataFrame,
    output_dir: str,
    n_shards: int,
    seed: int = 42,
    id_column: str = "doc_id",
) -> DataFrame:
    """Write the result of ``assign_shards`` as Parquet partitioned by ``shard``, and read it back.

    Each shard is written by as many tasks as the session's shuffle partitions allow. Reading its
    files in name order yields its rows in slot order. ``output_dir`` must not already exist.
    """
    spark = df.sparkSession
    sharded_df, permutation = _shuffle_into_shards(df, n_shards, seed, id_column)
    files_per_shard = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / n_shards
    )
    slots_per_file = permutation.n_rows // (n_shards * files_per_shard) + 1
    file_id = F.col("shard") * files_per_shard + F.expr(
        f"slot DIV {slots_per_file}"
    ).cast("int")
    partitioned_df = sharded_df.repartitionById(n_shards * files_per_shard, file_id)
    sorted_df = partitioned_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(output_dir, partitionBy="shard", compression="zstd")
    return (
        spark.read.schema(sharded_df.schema)
        .parquet(output_dir)
        .to(sharded_df.schema.toNullable())
    )
