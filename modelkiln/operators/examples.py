"""Numeric training tables: a ``row_id``, a ``target``, and features in all other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkiln.frames import materialize
from modelkiln.functions.columns import quoted
from modelkiln.operators.features import cast_to_double
from modelkiln.operators.splits import with_batch

ROW_ID = "row_id"
TARGET = "target"


def feature_names(examples: DataFrame) -> list[str]:
    """Return the feature column names in schema order."""
    return [name for name in examples.columns if name not in (ROW_ID, TARGET, "split")]


def with_row_id(df: DataFrame) -> DataFrame:
    """Add row IDs if missing. Generated IDs are checkpointed to keep them stable across retries."""
    if ROW_ID in df.columns:
        return df.withColumn(ROW_ID, F.col(ROW_ID).cast("bigint"))
    return materialize(df.withColumn(ROW_ID, F.monotonically_increasing_id()))


def as_examples(df: DataFrame, target_col: str = TARGET) -> DataFrame:
    """Convert a raw table to examples: finite double or null features and an integer ``target``."""
    numeric = cast_to_double(df, [target_col, *feature_names(df)])
    renamed = numeric.withColumnRenamed(target_col, TARGET)
    return with_row_id(renamed.withColumn(TARGET, F.col(TARGET).cast("int")))


def from_vectors(df: DataFrame) -> DataFrame:
    """Convert one dataset file's rows to examples, with one column per feature vector element."""
    size_row = df.select(F.size("features")).first()
    feature_exprs = [
        f"features[{i}] AS f{i}" for i in range(size_row[0] if size_row else 0)
    ]
    target_sql = f"if(has_target, target, NULL) AS {TARGET}"
    return as_examples(df.selectExpr(f"row_no AS {ROW_ID}", *feature_exprs, target_sql))


def filter_labelled(examples: DataFrame) -> DataFrame:
    """Return the examples with a non-null target."""
    return examples.filter(F.col(TARGET).isNotNull())


def feature_vector(examples: DataFrame) -> Column:
    """Assemble all features into one array column, filling nulls with 0."""
    feature_exprs = [
        f"coalesce({quoted(name)}, 0D)" for name in feature_names(examples)
    ]
    return F.expr(f"array({', '.join(feature_exprs)}) AS features")


def build_minibatches(examples: DataFrame, batch_size: int) -> DataFrame:
    """Group consecutive examples into one row per ``batch``, with ``row_ids`` and ``targets``."""
    return (
        with_batch(examples.select(ROW_ID, TARGET), [ROW_ID], batch_size)
        .groupBy("batch")
        .agg(F.sort_array(F.collect_list(F.struct(ROW_ID, TARGET))).alias("members"))
        .selectExpr(
            "batch", f"members.{ROW_ID} AS row_ids", f"members.{TARGET} AS targets"
        )
    )


def compute_class_balance(examples: DataFrame) -> DataFrame:
    """Count the total rows and the rows with any null feature for each target class."""
    has_nulls = " OR ".join(
        f"{quoted(name)} IS NULL" for name in feature_names(examples)
    )
    counts = F.count("*").alias("n_rows"), F.expr(
        f"count_if({has_nulls}) AS n_incomplete"
    )
    return examples.groupBy(TARGET).agg(*counts)
