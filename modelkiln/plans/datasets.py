"""Batch jobs that load and catalog dataset files and prepare training splits."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from modelkiln.frames import run_concurrently, stage
from modelkiln.operators import datasets as ops
from modelkiln.sources.datasets import parse_files
from modelkiln.sources.files import read_files
from modelkiln.sources.published import publish

DATASETS_FOLDER = "datasets"


def load_datasets(
    spark: SparkSession,
    files: str,
    output: str,
    formats: Sequence[str] | None = None,
    target: str = "target",
    features: Sequence[str] | None = None,
    folder: str = DATASETS_FOLDER,
) -> DataFrame:
    """Load the dataset files in a file store as feature vectors and targets.

    Files that fail to load are listed with their rejection reasons in ``output/rejected``.
    """
    parsed_df = stage(
        parse_files(read_files(spark, files, folder), formats, target, features)
    )
    publish(ops.rejections(parsed_df), f"{output}/rejected", "json")
    return ops.dataset_rows(parsed_df)


def catalog_datasets(
    spark: SparkSession, files: str, folder: str = DATASETS_FOLDER
) -> DataFrame:
    """Validate every dataset file in a file store and count its samples, features and classes."""
    return ops.catalog(parse_files(read_files(spark, files, folder)))


def build_loaders(
    spark: SparkSession,
    files: str,
    output: str,
    batch_size: int = 32,
    val_size: float = 0.2,
    test_size: float = 0.1,
    seed: int = 42,
    target: str = "target",
    features: Sequence[str] | None = None,
    folder: str = DATASETS_FOLDER,
    transform: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Publish every dataset as train, validation and test splits with mini-batch indices.

    A dataset's own ``val`` and ``test`` files are used if both exist; otherwise its ``train`` file
    is split. ``transform`` is applied to the feature vector and may be a column function or a UDF.
    Rejected and ignored files are listed in ``output/skipped``.
    """
    parsed_df = stage(
        parse_files(read_files(spark, files, folder), None, target, features)
    )
    splits_df = ops.build_batched_splits(
        parsed_df, batch_size, val_size, test_size, seed
    )
    if transform:
        splits_df = splits_df.withColumn("features", transform(splits_df["features"]))
    unused_files = ops.select_split_files(parsed_df).filter("NOT used")
    ignored_files = unused_files.selectExpr(
        "path", "'ignored'", "'train, val and test are not all there'"
    )
    published_splits, _ = run_concurrently(
        spark,
        lambda: publish(splits_df, f"{output}/splits", partition_by=["split"]),
        lambda: publish(
            ops.rejections(parsed_df).union(ignored_files), f"{output}/skipped", "json"
        ),
    )
    return published_splits.read()
