"""Read and write small files, such as configs and checkpoints, on any file system Spark supports."""

import json
import re
import tomllib
import uuid
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URL of ``location``, which resolves the same on every executor."""
    fs, path = _get_filesystem_and_path(spark, location)
    scheme, _, rest = fs.makeQualified(path).toString().partition(":")
    return f"{scheme}:{quote(rest, safe='/:@')}"


def _escape_glob(location: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def find_last_file(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the last file, by name, in ``directory`` that matches a glob pattern, or None."""
    fs, path = _get_filesystem_and_path(spark, f"{_escape_glob(directory)}/{pattern}")
    matches = fs.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a file as bytes."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        # Transferring a string from the JVM is much faster than transferring a byte array.
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "ISO-8859-1")
        return text.encode("iso-8859-1")
    finally:
        stream.close()


def write_bytes(
    spark: SparkSession, location: str, content: bytes, *, new: bool = False
) -> None:
    """Write a file atomically. If ``new`` is set, fail if the file already exists."""
    directory, filename = location.rsplit("/", 1)
    fs, temp_path = _get_filesystem_and_path(
        spark, f"{directory}/.{filename}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = (
        hadoop.Options.Rename.NONE if new else hadoop.Options.Rename.OVERWRITE
    )
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop.Path(location), rename_options)


def read_document(spark: SparkSession, location: str) -> Any:
    """Parse a file as JSON, TOML or YAML based on its suffix. YAML requires PyYAML."""
    text = read_bytes(spark, location).decode()
    if location.endswith(".toml"):
        return tomllib.loads(text)
    if location.endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as error:
            raise RuntimeError(f"Install PyYAML to read {location}") from error
        return yaml.safe_load(text)
    return json.loads(text)


def write_document(
    spark: SparkSession, location: str, value: Any, *, new: bool = False
) -> None:
    """Write a value as a JSON file."""
    text = json.dumps(value, indent=2, ensure_ascii=False, default=str)
    write_bytes(spark, location, text.encode(), new=new)
