"""Jobs that prepare a numeric training table: scaling and splitting."""

from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.frames import run_concurrently, materialize
from modelkiln.operators import splits
from modelkiln.operators.datasets import dataset_rows, rejections
from modelkiln.operators.examples import (
    ROW_ID,
    TARGET,
    as_examples,
    feature_names,
    from_vectors,
    filter_labelled,
)
from modelkiln.operators.features import FeatureScale, fit_scales, standardize
from modelkiln.sources.datasets import parse_files
from modelkiln.sources.documents import write_document
from modelkiln.sources.npy import read_array
from modelkiln.sources.published import publish
from modelkiln.sources.tables import read_table


class StandardizedExamples(NamedTuple):
    """Standardised labelled examples, with the fitted ``scales`` and the row count."""

    rows: DataFrame
    scales: list[FeatureScale]
    n_rows: int


def _read_json_rows(spark: SparkSession, path: str, target: str) -> DataFrame:
    file_df = spark.read.load(path, "binaryFile").select("path", "content")
    parsed_df = materialize(parse_files(file_df, ["json"], target))
    if rejection := rejections(parsed_df).first():
        raise ValueError(f"Cannot read {path}: {rejection.reason}")
    return dataset_rows(parsed_df)


def read_examples(
    spark: SparkSession, path: str, target: str | None = TARGET
) -> DataFrame:
    """Read examples from a numeric table or from a ``.npy`` or ``.json`` dataset file.

    A table must contain the ``target`` column unless ``target`` is None.
    """
    if path.endswith(".npy"):
        return from_vectors(read_array(spark, path))
    if path.endswith(".json"):
        return from_vectors(_read_json_rows(spark, path, target or TARGET))
    df = read_table(spark, path)
    if target is None and TARGET not in df.columns:
        df = df.withColumn(TARGET, F.lit(None))
    return as_examples(df, target or TARGET)


def fit_scaler(examples: DataFrame, output: str) -> StandardizedExamples:
    """Standardise the labelled examples, leaving ``scaler.json`` and ``features.json`` behind."""
    spark = examples.sparkSession
    feature_cols = feature_names(examples)
    labelled_df = filter_labelled(examples)
    fit_result, n_total = run_concurrently(
        spark, lambda: fit_scales(labelled_df, feature_cols), examples.count
    )
    scales, n_rows = fit_result
    summary = {
        "features": feature_cols,
        "num_samples": n_rows,
        "num_features": len(feature_cols),
        "num_dropped": n_total - n_rows,
    }
    write_document(spark, f"{output}/scaler.json", [asdict(scale) for scale in scales])
    write_document(spark, f"{output}/features.json", summary)
    return StandardizedExamples(standardize(labelled_df, scales), scales, n_rows)


def standardize_table(
    spark: SparkSession, examples: str, output: str, target: str = TARGET
) -> DataFrame:
    """Mean-impute and standardise the labelled examples, and save the scaler."""
    return fit_scaler(read_examples(spark, examples, target), output).rows


def publish_splits(df: DataFrame, output: str) -> DataFrame:
    """Publish all columns to ``output/splits``, partitioned by ``split``."""
    return publish(df, f"{output}/splits", partition_by=["split"]).read()


def split_stratified(
    spark: SparkSession,
    examples: str,
    output: str,
    test_size: float = 0.2,
    seed: int = 42,
    target: str = TARGET,
) -> DataFrame:
    """Publish the labelled examples as train and test partitions with exact class proportions."""
    df = filter_labelled(read_examples(spark, examples, target))
    return publish_splits(
        splits.stratified_split(df, [ROW_ID], TARGET, test_size, seed), output
    )


def split_three_ways(
    spark: SparkSession,
    examples: str,
    output: str,
    val_size: float = 0.2,
    test_size: float = 0.1,
    seed: int = 42,
    target: str = TARGET,
) -> DataFrame:
    """Publish all examples as train, validation and test partitions of exact sizes."""
    df = read_examples(spark, examples, target)
    return publish_splits(
        splits.three_way_split(df, [ROW_ID], val_size, test_size, seed), output
    )
