"""Scaling, splitting and batching of the numeric training table."""

from pyspark.sql import DataFrame, SparkSession

from modelkiln.operators import examples as ops
from modelkiln.operators import splits
from modelkiln.operators.examples import ROW_ID, TARGET
from modelkiln.plans import examples as jobs
from modelkiln.session import new_scratch_dir
from modelkiln.sources.tables import table_location

_EXAMPLES_TABLE = "raw_examples"


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_examples(spark, table_location(data_dir, _EXAMPLES_TABLE))


def example_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and the number of examples with missing values."""
    return ops.compute_class_balance(_read_examples(spark, data_dir))


def standardize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each labelled example's features to per-column z-scores."""
    output_dir = new_scratch_dir(spark, "scaler")
    scaled_df = jobs.standardize_table(
        spark, table_location(data_dir, _EXAMPLES_TABLE), output_dir
    )
    return scaled_df.select(ROW_ID, ops.feature_vector(scaled_df), TARGET)


def stratified_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled examples 80/20 with exact stratification by class."""
    output_dir = new_scratch_dir(spark, "stratified-split")
    split_df = jobs.split_stratified(
        spark, table_location(data_dir, _EXAMPLES_TABLE), output_dir
    )
    return split_df.select(ROW_ID, TARGET, "split")


def stratified_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled examples roughly 80/20; adding rows never changes existing assignments."""
    labelled_df = ops.filter_labelled(_read_examples(spark, data_dir)).select(
        ROW_ID, TARGET
    )
    return splits.stable_split(labelled_df, [ROW_ID])


def random_split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split examples in exact 70/20/10 proportions."""
    output_dir = new_scratch_dir(spark, "three-way-split")
    split_df = jobs.split_three_ways(
        spark, table_location(data_dir, _EXAMPLES_TABLE), output_dir
    )
    return split_df.select(ROW_ID, "split")


def ordered_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group examples into numbered mini-batches of 16, preserving file order."""
    return ops.build_minibatches(_read_examples(spark, data_dir), batch_size=16)


def epoch_shuffles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle labelled examples for three epochs, assigning positions and mini-batches of 32."""
    labelled_df = ops.filter_labelled(_read_examples(spark, data_dir)).select(ROW_ID)
    shuffled_df = splits.shuffle_epochs(labelled_df, [ROW_ID], epochs=3, batch_size=32)
    return shuffled_df.select("epoch", ROW_ID, "position", "batch")
