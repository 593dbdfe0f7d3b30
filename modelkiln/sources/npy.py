"""Feature matrices in the NPY format, whose targets lie in a companion file ``X_targets.npy``."""

import io
import math
import re
from collections.abc import Iterator, Sequence
from tokenize import TokenError
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.frames import compute_num_partitions
from modelkiln.sources.documents import exists, qualify_location
from modelkiln.sources.files import split_into_chunks, open_file

COMPANION_SUFFIX = "_targets.npy"

# Large files are read in row ranges of roughly this many elements.
NUMBERS_PER_RANGE = 2**20
_RANGES_PER_TASK = 32

_PARSED = """path string, piece bigint, reason string, has_target boolean,
    features array<array<float>>, targets array<double>"""

_RecordBatches = Iterator[pa.RecordBatch]


class _ArrayFile:
    """An NPY file reader that validates the header against the file size."""

    def __init__(self, stream: BinaryIO, ndim: int, file_kind: str):
        npy = np.lib.format
        try:
            is_v1 = npy.read_magic(stream) == (1, 0)
            read_header = (
                npy.read_array_header_1_0 if is_v1 else npy.read_array_header_2_0
            )
            shape, self._by_column, self._dtype = read_header(stream)
        except (ValueError, TypeError, SyntaxError, TokenError):
            raise ValueError(f"the {file_kind} file has no NPY header") from None
        if len(shape) != ndim or min(shape) < 0 or self._dtype.kind not in "iuf":
            raise ValueError(
                f"the {file_kind} file is no {ndim}-dimensional array of numbers"
            )
        self._stream, self._start = stream, stream.tell()
        self.height = shape[0]
        self.width = math.prod(shape[1:])
        if (
            stream.seek(0, io.SEEK_END)
            < self._start + math.prod(shape) * self._dtype.itemsize
        ):
            raise ValueError(f"the {file_kind} file is cut off")

    def _numbers(self, offset: int, count: int) -> np.ndarray:
        self._stream.seek(self._start + offset * self._dtype.itemsize)
        return np.frombuffer(
            self._stream.read(count * self._dtype.itemsize), self._dtype
        )

    def rows(self, start: int, count: int) -> np.ndarray:
        if self._by_column and self.width:
            offsets = (column * self.height + start for column in range(self.width))
            return np.stack([self._numbers(offset, count) for offset in offsets], 1)
        return self._numbers(start * self.width, count * self.width).reshape(
            count, self.width
        )


class _Dataset:
    """A feature file and its optional companion targets file."""

    def __init__(
        self, features_stream: BinaryIO, targets_stream: BinaryIO | None = None
    ):
        self.features = _ArrayFile(features_stream, 2, "data")
        self.targets = (
            None if targets_stream is None else _ArrayFile(targets_stream, 1, "target")
        )
        if self.targets and self.targets.height != self.features.height:
            raise ValueError("not one target per row")

    def rows(
        self, start: int = 0, count: float = math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        count = min(count, self.features.height - start)
        targets = (
            self.targets.rows(start, count).ravel() if self.targets else np.zeros(count)
        )
        return self.features.rows(start, count).astype(np.float32), targets.astype(
            np.float64
        )


def _to_list_array(values: pa.Array, lengths: Sequence[int]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.insert(np.cumsum(lengths, dtype=np.int32), 0, 0), values
    )


def _to_feature_vectors(matrices: Sequence[np.ndarray]) -> pa.Array:
    row_counts, widths = zip(*(matrix.shape for matrix in matrices))
    nan_as_null = pa.array(np.concatenate(matrices, axis=None), from_pandas=True)
    return _to_list_array(nan_as_null, np.repeat(widths, row_counts))


def _parse_chunk(
    path: str, piece: int, n_pieces: int, streams: Sequence[BinaryIO]
) -> tuple:
    try:
        dataset = _Dataset(*streams)
        start, end = (
            dataset.features.height * i // n_pieces for i in (piece, piece + 1)
        )
        return path, piece, None, len(streams) > 1, *dataset.rows(start, end - start)
    except ValueError as error:
        return (
            path,
            piece,
            str(error),
            len(streams) > 1,
            np.empty((0, 0), np.float32),
            np.empty(0),
        )


def _to_record_batch(parsed_chunks: Sequence[tuple]) -> pa.RecordBatch:
    paths, pieces, reasons, has_target, matrices, targets = zip(*parsed_chunks)
    row_counts = list(map(len, matrices))
    return pa.record_batch(
        {
            "path": paths,
            "piece": pieces,
            "reason": pa.array(reasons, pa.string()),
            "has_target": has_target,
            "features": _to_list_array(_to_feature_vectors(matrices), row_counts),
            "targets": _to_list_array(pa.array(np.concatenate(targets)), row_counts),
        }
    )


def _parse_whole_files(batches: _RecordBatches) -> _RecordBatches:
    for batch in batches:
        files = zip(batch["path"].to_pylist(), batch["sources"].to_pylist())
        yield _to_record_batch(
            [_parse_chunk(path, 0, 1, [*map(io.BytesIO, pair)]) for path, pair in files]
        )


def _parse_chunks(batches: _RecordBatches) -> _RecordBatches:
    for row in (row for batch in batches for row in batch.to_pylist()):
        streams = [*map(open_file, row["sources"])]
        yield _to_record_batch(
            [_parse_chunk(row["path"], row["piece"], row["n_pieces"], streams)]
        )


def data_path() -> Column:
    """Return ``path``, mapping each companion file to the path of its data file."""
    return F.regexp_replace("path", re.escape(COMPANION_SUFFIX) + r"\z", ".npy")


def _pair_with_companions(
    files: DataFrame, source_col: str, *extra_aggs: Column
) -> DataFrame:
    """Group each data file with any companion, collecting their contents or URLs in ``sources``."""
    is_companion = F.col("path").endswith(COMPANION_SUFFIX)
    data, companion = (
        F.max(F.when(cond, F.col(source_col))) for cond in (~is_companion, is_companion)
    )
    sources = F.when(data.isNotNull(), F.array_compact(F.array(data, companion)))
    grouped = files.where(F.col("path").endswith(".npy")).groupBy(
        data_path().alias("path")
    )
    return grouped.agg(sources.alias("sources"), *extra_aggs).where(
        "sources IS NOT NULL"
    )


def parse_array_files(files: DataFrame) -> DataFrame:
    """Parse each data file in a store into one row with its contents or a rejection ``reason``."""
    return _pair_with_companions(files, "content").mapInArrow(
        _parse_whole_files, _PARSED
    )


def parse_array_chunks(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Parse the data files in a directory tree into one row per chunk of about ``piece_bytes``."""
    paired = _pair_with_companions(files, "url", F.max("size").alias("size"))
    return split_into_chunks(paired, piece_bytes).mapInArrow(_parse_chunks, _PARSED)


def read_array(spark: SparkSession, location: str) -> DataFrame:
    """Read a data file of any size as ``row_no``, ``features``, ``target`` and ``has_target``.

    Each task reads its own row ranges through PyArrow's filesystem API.
    """
    companion = location.removesuffix(".npy") + COMPANION_SUFFIX
    files = [location, companion] if exists(spark, companion) else [location]
    locations = [qualify_location(spark, file) for file in files]
    matrix = _Dataset(*map(open_file, locations)).features
    rows_per_range = max(1, NUMBERS_PER_RANGE // max(1, matrix.width))

    def read_ranges(batches: _RecordBatches) -> _RecordBatches:
        dataset = _Dataset(*map(open_file, locations))
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            features, targets = dataset.rows(start, rows_per_range)
            columns = [
                start + np.arange(len(features)),
                _to_feature_vectors([features]),
                targets,
            ]
            yield pa.record_batch(columns, ["row_no", "features", "target"])

    num_partitions = compute_num_partitions(
        spark, math.ceil(matrix.height / rows_per_range), 1, _RANGES_PER_TASK
    )
    range_starts = spark.range(0, matrix.height, rows_per_range, num_partitions)
    df = range_starts.mapInArrow(
        read_ranges, "row_no bigint, features array<float>, target double"
    )
    return df.withColumn("has_target", F.lit(companion in files))
