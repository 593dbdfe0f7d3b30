"""Build rows, a file catalog and batched training splits from parsed dataset files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkiln.functions.columns import switch
from modelkiln.functions.numbers import draw
from modelkiln.operators.ordering import with_position
from modelkiln.operators.splits import get_split_for_position, compute_holdout_sizes

GREY_LEVELS = 255

_SPLIT_FILE_PATTERN = r"\A[^/]+/([^/]+)/(train|val|test)\.[a-z]+\z"


def dataset_rows(parsed: DataFrame) -> DataFrame:
    """Explode accepted files into rows numbered from 0. The target is 0 if a file has none."""
    exploded = parsed.selectExpr(
        "path",
        "has_target",
        "first_row",
        "posexplode(arrays_zip(features, targets)) AS (nth, row)",
    )
    return exploded.selectExpr(
        "path",
        "first_row + nth AS row_no",
        "row.features",
        "if(has_target, row.targets, 0D) AS target",
        "has_target",
    )


def normalize_pixels(features: Column | str) -> Column:
    """Scale greyscale values from [0, 255] to doubles in [0, 1]."""
    return F.transform(features, lambda value: value.cast("double") / GREY_LEVELS)


def _status() -> Column:
    return F.expr(
        "nvl2(format, nvl2(reason, 'rejected', 'ok'), 'unsupported') AS status"
    )


def rejections(parsed: DataFrame) -> DataFrame:
    """Return unsupported and rejected files, with the reason each produced no rows."""
    return parsed.filter("reason IS NOT NULL AND piece = 0").select(
        "path", _status(), "reason"
    )


def catalog(parsed: DataFrame) -> DataFrame:
    """Return each file's status, plus sample, feature and class counts for accepted files."""
    classes_sql = (
        "array_distinct(transform(array_compact(targets), target -> target + 0D))"
    )
    counts = {
        "n_samples": "max(n_rows)",
        "n_features": "max(width)",
        "n_classes": "count(DISTINCT class)",
    }
    agg_exprs = [
        F.expr(f"nvl2(reason, NULL, {sql}) AS {name}") for name, sql in counts.items()
    ]
    return (
        parsed.withColumn("width", F.expr("array_size(get(features, 0))"))
        .withColumn(
            "class", F.expr(f"explode_outer(if(has_target, {classes_sql}, NULL))")
        )
        .groupBy("path", "format", "reason")
        .agg(*agg_exprs)
        .select("path", "format", _status(), *counts, "reason")
    )


def select_split_files(parsed: DataFrame) -> DataFrame:
    """Return each dataset's accepted ``train``, ``val`` and ``test`` files with a ``used`` flag.

    ``given_split`` is true if a dataset has all three. Otherwise only ``train`` is used.
    """
    accepted = parsed.filter("reason IS NULL AND piece = 0")
    split_files = accepted.filter(F.col("path").rlike(_SPLIT_FILE_PATTERN)).select(
        "path",
        "n_rows",
        F.regexp_extract("path", _SPLIT_FILE_PATTERN, 1).alias("dataset"),
        F.regexp_extract("path", _SPLIT_FILE_PATTERN, 2).alias("role"),
    )
    has_all_splits = (
        "size(collect_set(role) OVER (PARTITION BY dataset)) = 3 AS given_split"
    )
    return split_files.selectExpr("*", has_all_splits).selectExpr(
        "*", "given_split OR role = 'train' AS used"
    )


def build_batched_splits(
    parsed: DataFrame,
    batch_size: int = 32,
    val_size: float = 0.2,
    test_size: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Assign a ``split`` and ``batch`` to each dataset's rows, shuffling the training rows."""
    used_files = select_split_files(parsed).filter("used")
    random_key = F.when(F.col("role") == "train", draw(seed, "path", "row_no"))
    samples = (
        dataset_rows(parsed).join(used_files, "path").withColumn("turn", random_key)
    )
    numbered = with_position(samples, ["turn", "row_no"], ["path"])
    position = F.col("position")
    sizes = compute_holdout_sizes(F.col("n_rows"), val_size, test_size)
    random_split = get_split_for_position(position, sizes)
    offset = switch(
        random_split,
        {"val": 0, "test": sizes["val"], "train": sizes["val"] + sizes["test"]},
    )
    position_in_split = F.when(F.col("given_split"), position).otherwise(
        position - offset
    )
    return numbered.select(
        "path",
        "row_no",
        "dataset",
        "given_split",
        "features",
        "target",
        F.when(F.col("given_split"), F.col("role"))
        .otherwise(random_split)
        .alias("split"),
        F.floor(position_in_split / batch_size).alias("batch"),
    )
