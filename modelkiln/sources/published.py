"""Atomic publishing of job outputs.

Spark's overwrite mode clears a directory before writing to it, so an interrupted job loses data.
Instead, each run uses Spark's standard writer on a new directory and writes a commit marker last::

    OUTPUT/run-000002/split=train/part-....parquet
    OUTPUT/run-000002/_published.json

The latest directory with a marker is the current output, and any tool can read it. Nothing is
deleted; the other run directories can be removed entirely once their readers have finished.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelkiln.functions.columns import quoted
from modelkiln.sources import documents

_COMMIT_MARKER = "_published.json"
_RUN_GLOB = "run-[0-9]*"

_FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"ignoreNullFields": "false"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Without a custom nullValue, the CSV reader parses a quoted empty string as null.
_NULL_SENTINEL = "\x00"


@dataclass(frozen=True)
class PublishedRun:
    """A committed run: its output ``folder`` and the ``notes`` metadata published with it."""

    spark: SparkSession
    folder: str
    file_format: str
    schema: dict
    notes: dict

    def read(self) -> DataFrame:
        """Read this run's output, which is unaffected by later runs."""
        schema = StructType.fromJson(self.schema)
        options = {**_FORMAT_OPTIONS[self.file_format], "nullValue": _NULL_SENTINEL}
        df = self.spark.read.load(self.folder, self.file_format, schema, **options)
        return df.select(*map(quoted, schema.names))


def _next_run_location(spark: SparkSession, location: str) -> str:
    location = location.rstrip("/")
    last_run = documents.find_last_file(spark, location, _RUN_GLOB)
    return (
        f"{location}/run-{int(last_run.rpartition('-')[2]) + 1 if last_run else 1:06d}"
    )


def _commit_run(
    df: DataFrame, run_dir: str, file_format: str, notes: Mapping
) -> PublishedRun:
    marker = {
        "file_format": file_format,
        "schema": df.schema.jsonValue(),
        "notes": dict(notes),
    }
    documents.write_document(
        df.sparkSession, f"{run_dir}/{_COMMIT_MARKER}", marker, new=True
    )
    return PublishedRun(df.sparkSession, run_dir, **marker)


def publish(
    df: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] = {},
    notes: Mapping = {},
) -> PublishedRun:
    """Publish ``df`` as the current output at ``location``. Concurrent writers are unsupported."""
    run_dir = _next_run_location(df.sparkSession, location)
    write_options = {**_FORMAT_OPTIONS[file_format], **options}
    df.write.partitionBy(*partition_by).save(run_dir, file_format, **write_options)
    return _commit_run(df, run_dir, file_format, notes)


def publish_partitions(
    partitions: Mapping[str, DataFrame],
    location: str,
    column: str,
    options: Mapping[str, str] = {},
) -> PublishedRun:
    """Publish Parquet partitioned by ``column``, given one DataFrame per path-safe value.

    This avoids the sort in ``partitionBy``, which would spill wide rows to disk a second time.
    """
    first_df = next(iter(partitions.values()))
    run_dir = _next_run_location(first_df.sparkSession, location)
    write_options = {**_FORMAT_OPTIONS["parquet"], **options}
    for value, df in partitions.items():
        df.drop(column).write.save(
            f"{run_dir}/{column}={value}", "parquet", **write_options
        )
    return _commit_run(first_df, run_dir, "parquet", {})


def find_published(spark: SparkSession, location: str) -> PublishedRun | None:
    """Return the latest committed run at ``location``, or None if there is none."""
    marker = documents.find_last_file(
        spark, location.rstrip("/"), f"{_RUN_GLOB}/{_COMMIT_MARKER}"
    )
    if marker is None:
        return None
    return PublishedRun(
        spark, marker.rpartition("/")[0], **documents.read_document(spark, marker)
    )


def get_latest_published(spark: SparkSession, location: str) -> PublishedRun:
    """Return the latest committed run at ``location``, or raise ``FileNotFoundError``."""
    run = find_published(spark, location)
    if run is None:
        raise FileNotFoundError(f"Nothing has been published at {location}")
    return run
