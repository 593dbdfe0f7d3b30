"""Parse CSV, JSON and NPY dataset files into feature vectors and targets.

A file is accepted or rejected as a whole, so it is validated as a single row, or one row per chunk,
before being exploded. Small CSV and JSON files are parsed in the scan stage. NPY files require a
shuffle to pair them with the companion files that hold their targets.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkiln.frames import stage
from modelkiln.functions.columns import let
from modelkiln.functions.json import parse_strict, try_decode_utf8
from modelkiln.functions.numbers import DECIMAL_PATTERN
from modelkiln.sources.files import split_into_chunks, open_file
from modelkiln.sources.npy import data_path, parse_array_files, parse_array_chunks

FORMATS = ("csv", "json", "npy")
CHUNK_BYTES = 2**23

# CSV values treated as null, in addition to empty cells.
NULL_MARKERS = ("NA", "N/A", "nan", "NaN", "NULL", "null")

_HEADER_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?[^,\n]*+'
_COMPLETE_HEADER_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_COMPLETE_HEADER_PATTERN = rb"(?:\xef\xbb\xbf)?+(?:\r?\n)*+%b(?:,%b)*+\n" % (
    _COMPLETE_HEADER_FIELD_PATTERN,
    _COMPLETE_HEADER_FIELD_PATTERN,
)
_VALUE_PATTERN = f"(?:{DECIMAL_PATTERN}|{'|'.join(NULL_MARKERS)}|)"
_INVALID_CELL_PATTERN = (
    rf'[,\n](?!(?:{_VALUE_PATTERN}|"{_VALUE_PATTERN}")(?:[,\n]|\z))([^,\n]*)'
)

_PARSED_SCHEMA = "reason string, has_target boolean, features array<array<float>>, targets array<double>"


def _accepted_result(
    features: Column, targets: Column, has_target: Column | bool = True
) -> Column:
    return F.struct(F.lit(None), F.lit(has_target), features, targets).cast(
        f"struct<{_PARSED_SCHEMA}>"
    )


def _rejected_result(reason: Column | str) -> Column:
    return F.struct(F.lit(reason), *[F.lit(None)] * 3).cast(f"struct<{_PARSED_SCHEMA}>")


def _all_have_size(arrays: Column, size: Column) -> Column:
    return F.forall(
        arrays, lambda items: items.isNotNull() & (F.array_size(items) == size)
    )


def _split_features_and_targets(
    column_names: Column, matrix: Column, target: str, features: Sequence[str] | None
) -> Column:
    """Split a numeric matrix into features and targets by column name."""
    target_index = F.array_position(column_names, target).cast("int") - 1
    if features is None:
        feature_indexes = F.array_remove(
            F.transform(column_names, lambda _, index: index), target_index
        )
    else:
        feature_indexes = F.array(
            *(F.array_position(column_names, name).cast("int") - 1 for name in features)
        )

    def select_columns(indexes: Column) -> Column:
        vectors = F.transform(
            matrix, lambda row: F.transform(indexes, lambda index: row[index])
        )
        targets = let(
            target_index,
            lambda index: F.transform(matrix, lambda row: F.get(row, index)),
        )
        has_missing_feature = F.array_contains(indexes, -1)
        return F.when(
            has_missing_feature, _rejected_result("a feature column is missing")
        ).otherwise(_accepted_result(vectors, targets, target_index >= 0))

    return let(feature_indexes, select_columns)


def _parse_csv(text: Column, target: str, features: Sequence[str] | None) -> Column:
    def unquote(name: Column) -> Column:
        unescaped = F.regexp_replace(F.substr(name, F.lit(2)), '"("?)', "$1")
        return F.when(name.startswith('"'), unescaped).otherwise(name)

    def parse_numbers(line: Column) -> Column:
        return F.transform(F.split(line, ","), lambda cell: cell.try_cast("double"))

    def validate_and_split(
        column_names: Column, invalid_cell: Column, matrix: Column
    ) -> Column:
        return (
            F.when(
                ~F.array_contains(column_names, target),
                _rejected_result(f"no column named {target}"),
            )
            .when(
                invalid_cell != "",
                _rejected_result(F.format_string("not a number: %s", invalid_cell)),
            )
            .when(
                ~_all_have_size(matrix, F.size(column_names)),
                _rejected_result("lines of uneven length"),
            )
            .otherwise(
                _split_features_and_targets(column_names, matrix, target, features)
            )
        )

    def parse(header: Column, body: Column) -> Column:
        header_fields = F.regexp_extract_all(
            F.concat(header, F.lit(",")), F.lit(f"({_HEADER_FIELD_PATTERN}),")
        )
        strip_pattern = "|".join(['"', *NULL_MARKERS])
        lines = F.array_remove(F.split(body, "\n"), "")
        matrix = F.transform(
            lines, lambda line: parse_numbers(F.regexp_replace(line, strip_pattern, ""))
        )
        invalid_cell = F.regexp_extract(body, _INVALID_CELL_PATTERN, 1)
        return let(
            [F.transform(header_fields, unquote), invalid_cell, matrix],
            validate_and_split,
        )

    text = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    header_pattern = (
        rf"\A\ufeff?\n*+({_HEADER_FIELD_PATTERN}(?:,{_HEADER_FIELD_PATTERN})*+)"
    )
    return let(
        [
            F.regexp_extract(text, header_pattern, 1),
            F.regexp_replace(text, header_pattern, ""),
        ],
        parse,
    )


def _parse_json(text: Column, target: str, features: Sequence[str] | None) -> Column:
    malformed_result = _rejected_result(
        "malformed, of an unknown shape, or with values other than numbers"
    )

    def parse_arrays(data: Column, targets: Column) -> Column:
        is_ragged = ~_all_have_size(data, F.array_size(F.get(data, 0)))
        return (
            F.when(data.isNull(), malformed_result)
            .when(is_ragged, _rejected_result("rows of uneven length"))
            .when(
                F.array_size(targets) != F.size(data),
                _rejected_result("not one target per row"),
            )
            .otherwise(
                _accepted_result(
                    data, F.coalesce(targets, F.array()), targets.isNotNull()
                )
            )
        )

    def parse_object(obj: Column) -> Column:
        result = parse_arrays(obj["data"], obj["target"])
        return F.when(obj["target"].isNull(), malformed_result).otherwise(result)

    def parse_records(records: Column) -> Column:
        def align_and_split(column_names: Column) -> Column:
            def to_row(record: Column) -> Column:
                when_aligned = F.when(
                    F.map_keys(record) == column_names, F.map_values(record)
                )
                return when_aligned.otherwise(
                    F.transform(column_names, lambda name: record[name])
                )

            matrix = F.transform(records, to_row)
            return let(
                matrix,
                lambda rows: _split_features_and_targets(
                    column_names, rows, target, features
                ),
            )

        column_names = F.array_distinct(F.flatten(F.transform(records, F.map_keys)))
        return F.when(
            F.forall(records, F.isnotnull), let(column_names, align_and_split)
        ).otherwise(malformed_result)

    json_object = parse_strict(
        text, "struct<data: array<array<double>>, target: array<double>>"
    )
    json_arrays = parse_strict(text, "array<array<double>>")
    null_targets = F.lit(None).cast("array<double>")
    return (
        F.when(text.rlike(r"\A\s*\{"), let(json_object, parse_object))
        .when(
            text.rlike(r"\A\s*\[\s*\["), let([json_arrays, null_targets], parse_arrays)
        )
        .otherwise(let(parse_strict(text, "array<map<string, double>>"), parse_records))
    )


def _parse_text_files(
    files_df: DataFrame,
    formats: Sequence[str] | None,
    target: str,
    features: Sequence[str] | None,
) -> DataFrame:
    suffix = F.substring_index("path", ".", -1)
    text_files_df = files_df.filter(suffix != "npy")
    if formats is not None:
        text_files_df = text_files_df.filter(suffix.isin(list(formats)))
    file_format = F.when(suffix.isin(*FORMATS), suffix)

    def parse(text: Column) -> Column:
        parsed = F.when(
            file_format.isNull(), _rejected_result("unsupported file suffix")
        )
        parsed = parsed.when(text.isNull(), _rejected_result("not UTF-8 text"))
        for name, parser in (("csv", _parse_csv), ("json", _parse_json)):
            if formats is None or name in formats:
                parsed = parsed.when(
                    file_format == name, parser(text, target, features)
                )
        return parsed

    parsed = let(try_decode_utf8(F.col("content")), parse)
    return text_files_df.select(
        "path", "piece", file_format.alias("format"), F.inline(F.array(parsed))
    )


def _read_csv_chunk(url: str, chunk_index: int, piece_bytes: int) -> bytes:
    """Return a standalone CSV with the header and the lines starting in the chunk's byte range."""

    def seek_line_start(offset: int) -> int:
        file.seek(max(offset, len(header)) - 1)
        file.readline()
        return file.tell()

    with open_file(url) as file:
        header = b""
        for line in file:
            header += line
            if re.fullmatch(_COMPLETE_HEADER_PATTERN, header):
                break
        end = seek_line_start((chunk_index + 1) * piece_bytes)
        start = seek_line_start(chunk_index * piece_bytes)
        return header + file.read(end - start)


def _read_csv_chunks(files_df: DataFrame, piece_bytes: int) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            content = _read_csv_chunk(row.pop("url"), row["piece"], piece_bytes)
            yield pa.RecordBatch.from_pylist([{**row, "content": content}])

    chunks_df = split_into_chunks(
        files_df.select("path", "url", "size"), piece_bytes
    ).drop("size", "n_pieces")
    return chunks_df.mapInArrow(
        read_partition, "path string, piece bigint, content binary"
    )


def _reconcile_file_chunks(chunks_df: DataFrame) -> DataFrame:
    """Add row offsets and totals, and apply each file's first rejection reason to all its chunks."""
    chunks_df = stage(chunks_df)
    file_window = Window.partitionBy("path")
    row_count = F.zeroifnull(F.array_size("features"))
    summary_df = chunks_df.select(
        "path",
        "piece",
        F.min_by("reason", F.expr("nvl2(reason, piece, NULL)"))
        .over(file_window)
        .alias("reason"),
        (F.sum(row_count).over(file_window.orderBy("piece")) - row_count).alias(
            "first_row"
        ),
        F.sum(row_count).over(file_window).alias("n_rows"),
    )
    joined_df = chunks_df.drop("reason").join(summary_df, ["path", "piece"])
    masked_columns = {
        name: F.expr(f"nvl2(reason, NULL, {name})") for name in ("features", "targets")
    }
    return joined_df.withColumns(masked_columns)


def parse_files(
    files_df: DataFrame,
    formats: Sequence[str] | None = None,
    target: str = "target",
    features: Sequence[str] | None = None,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per file chunk with ``features`` and ``targets``, or a rejection ``reason``.

    CSV and NPY files in a directory tree are read in parallel, in chunks of ``piece_bytes``
    indexed by ``piece``. Other files have a single chunk with index 0. ``first_row`` is the chunk's
    offset within the file's ``n_rows``, and a rejection reason applies to the whole file.

    The file suffix determines the ``format``. Files with unknown suffixes are included unless
    ``formats`` is given. ``target`` and ``features`` name CSV columns or JSON record fields;
    by default, every column except the target is a feature.
    """
    requested_formats = set(FORMATS if formats is None else formats)
    if not requested_formats or not requested_formats <= set(FORMATS):
        raise ValueError(f"Choose formats among {FORMATS}, not {formats}")

    def parse_and_union(text_df: DataFrame, npy_df: DataFrame) -> DataFrame:
        parsed_dfs = (
            [_parse_text_files(text_df, formats, target, features)]
            if requested_formats != {"npy"}
            else []
        )
        if "npy" in requested_formats:
            parsed_dfs.append(npy_df.withColumn("format", F.lit("npy")))
        return reduce(DataFrame.unionByName, parsed_dfs)

    def parse_whole_files(df: DataFrame) -> DataFrame:
        parsed_df = parse_and_union(
            df.selectExpr("*", "0L AS piece"), parse_array_files(df)
        )
        return parsed_df.selectExpr(
            "*", "0L AS first_row", "bigint(array_size(features)) AS n_rows"
        )

    if "url" not in files_df.columns:
        return parse_whole_files(files_df)
    should_split = (F.col("size") > piece_bytes) & F.col("path").rlike(r"\.(csv|npy)\z")
    large_paths_df = files_df.filter(should_split).select(data_path().alias("large"))
    large_df, small_df = (
        files_df.join(large_paths_df, data_path() == large_paths_df.large, how)
        for how in ("semi", "anti")
    )
    csv_chunks_df = _read_csv_chunks(
        large_df.filter(F.col("path").endswith(".csv")), piece_bytes
    )
    chunks_df = _reconcile_file_chunks(
        parse_and_union(csv_chunks_df, parse_array_chunks(large_df, piece_bytes))
    )
    return parse_whole_files(small_df.filter(~should_split)).unionByName(chunks_df)
