"""Append-only Parquet tables for streaming and other incremental jobs.

A load appends only new or changed rows and never rewrites files, so write cost scales with the
size of the load. An interrupted load may be partially visible until it is rerun. Concurrent writers
are not supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelkiln.frames import repartition_by_keys
from modelkiln.functions.columns import all_of
from modelkiln.sources import documents

_METADATA_FILE = "_ledger.json"

# Tasks commit their own files, so a job cannot commit leftover output from an interrupted one.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
}

# A filter that selects a subset of a table's rows.
Scope = Callable[[DataFrame], DataFrame]


def everything(rows: DataFrame) -> DataFrame:
    """Return all rows unfiltered. This is the default scope."""
    return rows


def _null_safe_join_condition(join_keys: Sequence[str]) -> Column:
    return all_of(F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in join_keys)


def _add_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"_other_{name}" for name in rows.columns))


def matching(keys_df: DataFrame) -> Scope:
    """Return a scope that applies a null-safe semi join on all columns of ``keys_df``."""
    return lambda rows: rows.join(
        _add_other_prefix(keys_df),
        _null_safe_join_condition(keys_df.columns),
        "left_semi",
    )


def range_scope(reference_df: DataFrame, column: str) -> Scope:
    """Return a scope for rows where ``column`` is null or within its range in ``reference_df``.

    Parquet stores min/max statistics for each file, so if the column increases from load to load,
    files from other loads are skipped.
    """
    low, high = reference_df.agg(F.min(column), F.max(column)).first()
    return lambda rows: rows.filter(
        F.col(column).isNull() | F.col(column).between(low, high)
    )


class Ledger:
    """An append-only table. With ``keys``, it is the change log of a ``KeyedTable``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Sequence[str] = (),
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._partition_by = list(partition_by)
        self._layout_file = f"{self.location}/{_METADATA_FILE}"
        self._keys = list(keys)

    def exists(self) -> bool:
        """Return whether the initial load has started, even if it had no rows."""
        return documents.exists(self.spark, self._layout_file)

    def read(self, scope: Scope = everything) -> DataFrame:
        """Return a snapshot of the rows; later loads do not affect the DataFrame."""
        metadata = documents.read_document(self.spark, self._layout_file)
        schema = StructType.fromJson(metadata["schema"])
        return scope(
            self.spark.read.schema(schema).parquet(self.location).select(schema.names)
        )

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Append ``rows``, rebalancing by the partition columns unless already ``clustered``."""
        if not self.exists():
            metadata = {"keys": self._keys, "schema": rows.schema.jsonValue()}
            documents.write_document(self.spark, self._layout_file, metadata, new=True)
        if self._partition_by and not clustered:
            rows = rows.hint("rebalance", *self._partition_by)
        writer = rows.write.partitionBy(*self._partition_by).options(**_WRITE_OPTIONS)
        writer.parquet(self.location, mode="append")


class KeyedTable:
    """A table with one row per key, stored as an append-only change log.

    Each entry has a ``revision`` that increments per key and a ``removed`` tombstone flag.
    The current row for a key is its entry with the highest revision.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.keys = list(keys)
        self.entries = Ledger(spark, location, partition_by, self.keys)

    def exists(self) -> bool:
        """Return whether the initial load has started, even if it had no rows."""
        return self.entries.exists()

    def read(self, scope: Scope = everything) -> DataFrame:
        """Return the current rows. ``scope`` must filter on key columns only."""
        return self._latest(scope).filter("NOT removed").drop("revision", "removed")

    def restate(
        self, rows: DataFrame, scope: Scope = everything, clustered: bool = False
    ) -> None:
        """Replace the contents of ``scope`` with ``rows``, appending only the changes.

        All ``rows`` must fall within ``scope``. The initial load is written without a shuffle if
        the rows are already ``clustered`` by the partition columns.
        """
        if not self.exists():
            entries_df = rows.selectExpr("*", "1L AS revision", "false AS removed")
            self.entries.append(entries_df, clustered)
            return
        value_types = {
            name: dtype for name, dtype in rows.dtypes if name not in self.keys
        }

        def to_comparable(name: str, prefix: str = "") -> Column:
            return F.col(prefix + name).cast(
                "string" if "map<" in value_types[name] else value_types[name]
            )

        is_removed = F.isnull("_stated")
        was_removed = F.expr("_other_removed IS NOT FALSE")
        is_unchanged = all_of(
            to_comparable(name).eqNullSafe(to_comparable(name, "_other_"))
            for name in value_types
        )
        self.entries.append(
            rows.withColumn("_stated", F.lit(True))
            .join(
                _add_other_prefix(self._latest(scope)),
                _null_safe_join_condition(self.keys),
                "full",
            )
            .filter((is_removed != was_removed) | ~(is_removed | is_unchanged))
            .withColumns(
                {name: F.coalesce(name, f"_other_{name}") for name in self.keys}
            )
            .withColumns(
                {"revision": F.zeroifnull("_other_revision") + 1, "removed": is_removed}
            )
            .select(*rows.columns, "revision", "removed")
        )

    def upsert(self, rows: DataFrame, scope: Scope = everything) -> None:
        """Insert or update ``rows`` by key. Matching stored rows must fall within ``scope``."""
        key_scope = matching(rows.select(self.keys))
        self.restate(rows, lambda stored_df: key_scope(scope(stored_df)))

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        scope: Scope = everything,
        clustered: bool = False,
    ) -> None:
        """Apply ``combine`` to ``rows`` plus stored rows with the same keys, and upsert the result.

        ``scope`` limits the lookup of stored rows, typically to a few partitions.
        Set ``clustered`` if the output of ``combine`` is clustered by the partition columns.
        """
        key_scope = matching(rows.select(self.keys).distinct())

        def filter_affected_rows(stored_df: DataFrame) -> DataFrame:
            return key_scope(scope(stored_df))

        input_df = (
            rows.unionByName(self.read(filter_affected_rows)) if self.exists() else rows
        )
        self.restate(combine(input_df), filter_affected_rows, clustered)

    def _latest(self, scope: Scope) -> DataFrame:
        entries_df = self.entries.read(scope)
        if scope is everything:
            entries_df = repartition_by_keys(entries_df, self.keys, entries_df.count())
        values = F.struct(
            *(name for name in entries_df.columns if name not in self.keys)
        )
        latest_df = entries_df.groupBy(self.keys).agg(
            F.max_by(values, "revision").alias("_latest")
        )
        return latest_df.select(*self.keys, "_latest.*").select(entries_df.columns)


def find_ledger(spark: SparkSession, location: str) -> Ledger | KeyedTable | None:
    """Open the ledger or keyed table at ``location`` for reading, or return None if absent."""
    ledger = Ledger(spark, location)
    if not ledger.exists():
        return None
    keys = documents.read_document(spark, f"{ledger.location}/{_METADATA_FILE}")["keys"]
    return KeyedTable(spark, location, keys) if keys else ledger
