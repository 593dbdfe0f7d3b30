"""Read file stores: either a directory tree or a ``.parquet`` table of paths and contents.

Directory trees are listed and read on executors using PyArrow file systems. Spark's ``binaryFile``
source would collect the listing on the driver, and it skips empty files and names starting with
``_``.
"""

import io
import math
from collections.abc import Iterable, Iterator
from functools import cache, partial, reduce
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.frames import create_small_df, materialize, compute_num_partitions
from modelkiln.sources.documents import qualify_location
from modelkiln.sources.tables import read_table

_FILES_PER_TASK = 4096
_BYTES_PER_TASK = 128 * 2**20

# Directories have a null size.
_LISTING_SCHEMA = "path string, size bigint"


def file_system(location: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a URL from ``qualify_location``. Safe on executors."""
    return FileSystem.from_uri(location.replace("s3a://", "s3://"))


def open_file(url: str) -> BinaryIO:
    """Open a file for random-access reads. Safe on executors."""
    fs, path = file_system(url)
    return io.BufferedReader(fs.open_input_file(path))


def _is_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def content_handle(spark: SparkSession, location: str) -> Column:
    """Build the struct that ``fetch_contents`` uses to load the content of a ``read_files`` row.

    For a directory tree it holds only the file location, so joins and shuffles do not move the
    file contents.
    """
    if _is_table(location):
        return F.struct("content")
    return F.struct(F.lit(qualify_location(spark, location)).alias("root"), "path")


def fetch_contents(handles: Iterable[dict]) -> Iterator[bytes]:
    """Lazily yield the file content for each ``content_handle`` value. Safe on executors."""
    get_cached_fs = cache(file_system)
    for handle in handles:
        if "content" in handle:
            yield handle["content"]
            continue
        fs, base_path = get_cached_fs(handle["root"])
        with fs.open_input_file(f"{base_path}/{handle['path']}") as file:
            yield file.read()


def split_into_chunks(files_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode a file listing into one row per chunk (``piece`` of ``n_pieces``) and repartition."""
    counted_df = files_df.withColumn("n_pieces", F.ceil(F.col("size") / chunk_bytes))
    chunks_df = counted_df.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))
    )
    chunks_per_task = max(1, _BYTES_PER_TASK // chunk_bytes)
    return chunks_df.repartition(
        compute_num_partitions(
            files_df.sparkSession, chunks_df.count(), 1, chunks_per_task
        )
    )


def _list_directories(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = file_system(root)
    for batch in batches:
        for directory in batch["path"].to_pylist():
            file_infos = fs.get_file_info(FileSelector(f"{base_path}/{directory}"))
            file_infos = [
                info
                for info in file_infos
                if info.type in (FileType.File, FileType.Directory)
            ]
            for offset in range(0, len(file_infos), _FILES_PER_TASK):
                batch_infos = file_infos[offset : offset + _FILES_PER_TASK]
                entries = [
                    {"path": info.path[len(base_path) + 1 :], "size": info.size}
                    for info in batch_infos
                ]
                yield pa.RecordBatch.from_pylist(entries, batch.schema)


def _list_tree(spark: SparkSession, root: str, directory: str) -> DataFrame:
    """List files breadth-first, repartitioning each level so no task lists an entire subtree."""
    dirs_df = create_small_df(spark, [{"path": directory}], _LISTING_SCHEMA)
    level_dfs = []
    while True:
        level_dfs.append(
            materialize(
                dirs_df.mapInArrow(partial(_list_directories, root), _LISTING_SCHEMA)
            )
        )
        dirs_df = level_dfs[-1].filter("size IS NULL")
        if not (n_dirs := dirs_df.count()):
            return reduce(lambda acc, df: acc.union(df), level_dfs).filter(
                "size IS NOT NULL"
            )
        dirs_df = dirs_df.repartition(
            compute_num_partitions(spark, n_dirs, 1, _FILES_PER_TASK)
        )


def _read_tree(spark: SparkSession, root: str, directory: str) -> DataFrame:
    @F.arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        handles = ({"root": root, "path": path} for path in paths.to_pylist())
        return pa.array(list(fetch_contents(handles)), pa.binary())

    listing_df = _list_tree(spark, root, directory)
    n_files, n_bytes = listing_df.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    min_partitions = compute_num_partitions(spark, n_files, 1, _FILES_PER_TASK)
    n_partitions = max(min_partitions, math.ceil(n_bytes / _BYTES_PER_TASK))
    encoded_path = F.expr("replace(replace(url_encode(path), '+', '%20'), '%2F', '/')")
    url = F.concat(F.lit(f"{root}/"), encoded_path)
    return listing_df.repartition(n_partitions).withColumns(
        {"content": read_content("path"), "url": url}
    )


def read_files(spark: SparkSession, location: str, directory: str) -> DataFrame:
    """Return the ``path`` and ``content`` of each file under a top-level directory of a store.

    Paths are relative to the store, and contents are read lazily. Files in a directory tree also
    have ``size`` and ``url`` columns, so large files can be read in chunks.
    """
    if _is_table(location):
        files_df = read_table(spark, location, "stored_files")
        return files_df.filter(F.col("path").startswith(f"{directory}/"))
    return _read_tree(spark, qualify_location(spark, location), directory)
