"""Unoptimized reference dataset readers used to verify the production readers."""

import csv
import io
import json
import re

import numpy as np

NULL_MARKERS = {"", "NA", "N/A", "nan", "NaN", "NULL", "null"}
NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def npy(array, version=None) -> bytes:
    buffer = io.BytesIO()
    np.lib.format.write_array(buffer, np.asanyarray(array), version)
    return buffer.getvalue()


def _require(condition) -> None:
    if not condition:
        raise ValueError


def _read_csv(content: bytes):
    lines = [
        line
        for line in csv.reader(io.StringIO(content.decode("utf-8-sig"), ""))
        if line
    ]
    header, *body = lines
    target_index, rows = header.index("target"), []
    for line in body:
        _require(len(line) == len(header))
        _require(
            all(cell in NULL_MARKERS or NUMBER_PATTERN.fullmatch(cell) for cell in line)
        )
        values = [None if cell in NULL_MARKERS else float(cell) for cell in line]
        rows.append(
            (values[:target_index] + values[target_index + 1 :], values[target_index])
        )
    return rows, True


def _read_json(content: bytes):
    document = json.loads(content.decode(), parse_constant=str)
    if isinstance(document, dict):
        data, targets = document["data"], document["target"]
        _require(isinstance(data, list) and isinstance(targets, list))
    elif isinstance(document, list) and all(
        isinstance(item, dict) for item in document
    ):
        columns = list(dict.fromkeys(name for item in document for name in item))
        data = [
            [item.get(name) for name in columns if name != "target"]
            for item in document
        ]
        targets = (
            [item.get("target") for item in document] if "target" in columns else None
        )
    else:
        _require(isinstance(document, list))
        data, targets = document, None
    _require(all(isinstance(row, list) and len(row) == len(data[0]) for row in data))
    rows = list(zip(data, [0] * len(data) if targets is None else targets, strict=True))
    values = [value for features, target in rows for value in (*features, target)]
    _require(all(value is None or type(value) in (int, float) for value in values))
    return rows, targets is not None


def _read_npy(content: bytes, sidecar: bytes | None):
    data = np.load(io.BytesIO(content))
    _require(data.ndim == 2 and data.dtype.kind in "iuf")
    targets = np.zeros(len(data)) if sidecar is None else np.load(io.BytesIO(sidecar))
    _require(targets.shape == (len(data),) and targets.dtype.kind in "iuf")
    features = [
        [None if value != value else value for value in row] for row in data.tolist()
    ]
    return list(zip(features, targets.tolist())), sidecar is not None


def _to_float32(value):
    return None if value is None else float(np.float32(value))


def read_datasets(files: dict[str, bytes]) -> dict[str, list[tuple]]:
    """Map each valid file's path to its (path, row_no, features, target, has_target) rows."""
    rows_by_path = {}
    for path, content in files.items():
        try:
            if path.endswith(".csv"):
                rows, has_target = _read_csv(content)
            elif path.endswith(".json"):
                rows, has_target = _read_json(content)
            else:
                _require(path.endswith(".npy") and not path.endswith("_targets.npy"))
                rows, has_target = _read_npy(
                    content, files.get(path[:-4] + "_targets.npy")
                )
        except (ValueError, KeyError, EOFError):
            continue
        rows_by_path[path] = [
            (
                path,
                row_no,
                list(map(_to_float32, row)),
                None if y is None else float(y),
                has_target,
            )
            for row_no, (row, y) in enumerate(rows)
        ]
    return rows_by_path
