"""Queries that read and catalog dataset files and build their training splits."""

from pyspark.sql import DataFrame, SparkSession

from modelkiln.plans.datasets import build_loaders, catalog_datasets, load_datasets
from modelkiln.session import new_scratch_dir
from modelkiln.sources.tables import table_location

_FILES_TABLE = "stored_files"


def _rows(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    output_dir = new_scratch_dir(spark, f"{file_format}-datasets")
    return load_datasets(
        spark, table_location(data_dir, _FILES_TABLE), output_dir, [file_format]
    )


def read_csv_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feature vectors and targets from all valid CSV files that have a target column."""
    return _rows(spark, data_dir, "csv")


def read_npy_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rows from all valid NumPy files, with class labels from their companion files."""
    return _rows(spark, data_dir, "npy")


def read_json_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all JSON files that contain records, plain lists, or ``data`` and ``target`` keys."""
    return _rows(spark, data_dir, "json")


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format, status and size of each dataset file."""
    return catalog_datasets(spark, table_location(data_dir, _FILES_TABLE))


def build_data_loaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of every dataset to a split and mini-batch."""
    output_dir = new_scratch_dir(spark, "loaders")
    return build_loaders(
        spark, table_location(data_dir, _FILES_TABLE), output_dir
    ).drop("features")
