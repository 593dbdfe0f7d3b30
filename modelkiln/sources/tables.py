"""Declared schemas and batch and streaming readers for the input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from modelkiln.functions.columns import quoted
from modelkiln.functions.times import parse_utc
from modelkiln.sources import documents
from modelkiln.sources.ledgers import find_ledger
from modelkiln.sources.published import find_published
from modelkiln.sources.sample_store import is_retained, get_retention_cutoff

SCHEMAS = {
    "sales_data": """sale_id bigint, customer_id bigint, product_id bigint,
        purchase_date timestamp, amount double, discount double, age int, gender string,
        location string, category string, is_returned int""",
    "customer_demographics": """customer_id bigint, age string, household_size string,
        annual_income string, tenure_months string""",
    "product_features": "product_id bigint, list_price string, weight_kg string, rating string",
    "stored_files": "path string, content binary",
    "saved_nets": """net string, config string, class_mapping string,
        tensors array<struct<name string, shape array<int>, data array<float>>>""",
    "test_predictions": "run_id string, row_id bigint, y_true int, y_pred int, y_prob double",
    "batch_history": """run_id string, epoch int, batch int, phase string, loss double,
        correct int, total int""",
    "tracking_log": """call_id bigint, time_ms bigint, action string, experiment string,
        run_id string, name string, text_value string, num_value double, step bigint,
        model_name string, model_version int, stage string, archive_existing boolean""",
    "metric_samples": """ts timestamp, metric string, instance string,
        labels map<string, string>, value double""",
    "scrape_targets": "target_id bigint, job string, labels map<string, string>",
    "predict_requests": """request_id bigint, ts timestamp, service string, pod string,
        uri string, headers map<string, string>, status int, duration_ms double, body string""",
}

# Maximum micro-batch size, so that little work is lost if a stream stops during a backlog.
BATCH_BYTES = 2**38

_FORMATS = {".csv": "csv", ".json": "json", ".jsonl": "json", ".orc": "orc"}
_TEXT_OPTIONS = {"header": "true", "escape": '"', "timeZone": "UTC"}


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_table(spark, table_location(data_dir, name), name)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns {missing}; found {df.columns}")


def _infer_format(location: str) -> str:
    name = location.rstrip("/").removesuffix(".gz")
    return next(
        (fmt for suffix, fmt in _FORMATS.items() if name.endswith(suffix)), "parquet"
    )


def is_columnar(location: str) -> bool:
    """Return whether the table uses a columnar format, which makes single-column reads cheap."""
    return not location.startswith("jdbc:") and _infer_format(location) in (
        "parquet",
        "orc",
    )


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the declared columns by name; values that fail to cast become null."""
    fields = StructType.fromDDL(schema)
    require_columns(df, fields.names)

    def cast_field(field: StructField) -> Column:
        column = F.col(quoted(field.name))
        if field.dataType == TimestampType() and (field.name, "string") in df.dtypes:
            return parse_utc(column)
        return column.try_cast(field.dataType)

    return df.select([cast_field(field).alias(field.name) for field in fields])


def read_table(
    spark: SparkSession, location: str, name: str | None = None
) -> DataFrame:
    """Read a job output, a ``jdbc:`` table, or files whose format is inferred from the extension.

    ``name`` selects a declared schema and, for JDBC, the table. Without a declared schema, the
    files' own columns are used and CSV columns are strings. Timestamps without a time zone are
    treated as UTC. For a sample store, expired samples are filtered out.
    """
    schema = SCHEMAS.get(name)
    if location.startswith("jdbc:"):
        partition_column = StructType.fromDDL(SCHEMAS[name]).names[0]
        return _conform_to_schema(
            read_database(spark, location, name, partition_column), schema
        )
    if output := find_published(spark, location) or find_ledger(spark, location):
        cutoff = get_retention_cutoff(spark, location)
        return output.read().filter(is_retained(cutoff)) if cutoff else output.read()
    reader = spark.read.format(_infer_format(location)).options(**_TEXT_OPTIONS)
    if schema is None:
        return reader.load(location)
    if _infer_format(location) == "csv":
        return _conform_to_schema(reader.load(location), schema)
    return reader.schema(schema).load(location)


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = 32,
    options: Mapping[str, str] = {},
) -> DataFrame:
    """Read a JDBC table over parallel connections, range-partitioned on a numeric column.

    Filters and projections on the result are pushed down to the database.
    """

    def build_reader():
        return (
            spark.read.format("jdbc")
            .options(url=url, fetchsize=10_000)
            .options(**options)
        )

    bounds_query = f"SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {table}"
    low, high = build_reader().option("query", bounds_query).load().first()
    return build_reader().load(
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=low or 0,
        upperBound=high or 0,
        numPartitions=num_partitions,
    )


def read_stream(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a file or directory as a stream, using the declared schema for ``name``."""
    if not documents.exists(spark, location):
        raise FileNotFoundError(f"There is nothing to follow at {location}")
    reader = spark.readStream.schema(SCHEMAS[name]).format(_infer_format(location))
    reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # The file source rejects a literal path to a single file, but accepts a glob matching it.
    parent, slash, basename = location.rstrip("/").rpartition("/")
    return reader.load(f"{parent}{slash}{{{basename}}}", **_TEXT_OPTIONS)
