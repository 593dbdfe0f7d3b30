"""Storage layout for monitoring samples: UTC day and hour partitions with a retention cutoff."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkiln.functions.times import to_period_index, to_utc_date
from modelkiln.sources.published import find_published

PARTITION_COLUMNS = ("day", "hour")


def add_partition_columns(samples: DataFrame) -> DataFrame:
    """Add the ``day`` and ``hour`` partition columns."""
    hour = F.pmod(to_period_index("ts", 3600), F.lit(24)).cast("int")
    return samples.withColumns({"day": to_utc_date("ts"), "hour": hour})


def expired_partitions_location(store_path: str) -> str:
    """Return the location of a store's expired partition list, which store readers skip."""
    return f"{store_path.rstrip('/')}/_expired"


def get_retention_cutoff(spark: SparkSession, store_path: str) -> datetime | None:
    """Return the time before which samples have expired, or None if the store was never pruned."""
    retention_run = find_published(spark, expired_partitions_location(store_path))
    return retention_run and datetime.fromisoformat(retention_run.notes["limit"])


def is_retained(cutoff: datetime) -> Column:
    """Match samples at or after ``cutoff``, with a ``day`` predicate for partition pruning."""
    return (F.col("day") >= cutoff.date()) & (F.col("ts") >= cutoff)
