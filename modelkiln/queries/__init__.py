"""Every job with its default settings, exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables as ``NAME.parquet``. Jobs that publish output write it to a
new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent DuckDB SQL
queries, which the tests use as reference results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "sales",
    "examples",
    "datasets",
    "images",
    "evaluation",
    "tracking",
    "monitoring",
    "traffic",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    return {
        name: function
        for topic in TOPICS
        for name, function in vars(import_module(f"{__name__}.{topic}")).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
