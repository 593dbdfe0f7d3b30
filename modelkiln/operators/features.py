"""Feature preprocessing. Fitting produces a small set of parameters, applied as a projection."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkiln.functions.columns import quoted
from modelkiln.functions.numbers import finite_or_null, parse_decimal
from modelkiln.operators.ordering import with_position
from modelkiln.sources.tables import require_columns


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double.

    Non-numeric strings, missing-value markers, NaN and infinities become null.
    """
    require_columns(df, columns)
    dtypes = dict(df.dtypes)

    def cast_column(name: str) -> Column:
        column = F.col(quoted(name))
        if dtypes[name] == "string":
            return parse_decimal(column)
        return finite_or_null(column.cast("double"))

    return df.withColumns({name: cast_column(name) for name in columns})


def join_attributes(
    facts: DataFrame,
    attributes: DataFrame,
    key: str,
    suffix: str,
    null_safe: bool = False,
) -> DataFrame:
    """Left-join attributes onto facts, appending ``suffix`` to conflicting attribute names.

    No join hint is set: Spark broadcasts the attributes if they are small enough, and otherwise
    splits skewed partitions.
    """
    conflicts = (set(attributes.columns) & set(facts.columns)) - {key}
    renamed = attributes.withColumnsRenamed(
        {key: "_key", **{c: c + suffix for c in conflicts}}
    )
    join_condition = (
        F.col(key).eqNullSafe(F.col("_key"))
        if null_safe
        else F.col(key) == F.col("_key")
    )
    return facts.join(renamed, join_condition, "left").drop("_key")


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``column_name`` and categorical ``level``, ignoring null and empty values."""
    return (
        df.unpivot([], list(columns), "column_name", "level")
        .filter("level != ''")
        .groupBy("column_name", "level")
        .agg(F.count("*").alias("n_rows"))
    )


def dummy_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return sorted levels for one-hot encoding, with a ``dummy`` name for all but the first."""
    return with_position(
        count_levels(df, columns), ["level"], ["column_name"]
    ).selectExpr(
        "column_name",
        "level",
        "n_rows",
        "int(position) AS position",
        "if(position > 0, concat(column_name, '_', level), NULL) AS dummy",
    )


@dataclass(frozen=True)
class FeatureScale:
    """A feature's mean and its population standard deviation after mean imputation."""

    name: str
    mean: float
    deviation: float

    def standardized(self) -> Column:
        """Return the feature's z-score, or 0 if the value is null or the feature is constant."""
        if self.deviation == 0:
            return F.lit(0.0)
        return F.coalesce(
            (F.col(quoted(self.name)) - self.mean) / self.deviation, F.lit(0.0)
        )


def fit_scales(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[FeatureScale], int]:
    """Compute each feature's scale and the row count in one pass. Missing values must be null."""
    agg_exprs = [
        f"struct(count({x}), avg({x}), var_pop({x}), min({x}) < max({x}))"
        for x in map(quoted, features)
    ]
    n_rows, *stats = df.selectExpr("count(*)", *agg_exprs).first()
    scales = [
        FeatureScale(
            name, mean or 0.0, math.sqrt(variance * count / n_rows) if varies else 0.0
        )
        for name, (count, mean, variance, varies) in zip(features, stats)
    ]
    return scales, n_rows


def standardize(df: DataFrame, scales: Sequence[FeatureScale]) -> DataFrame:
    """Replace the feature columns with their mean-imputed, standardised values."""
    return df.withColumns({scale.name: scale.standardized() for scale in scales})
