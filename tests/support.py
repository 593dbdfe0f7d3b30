"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelkiln.sources.published import get_latest_published
from modelkiln.sources.tables import SCHEMAS, read_table


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            conn.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def make_arrow_table(
    name: str, rows: Iterable[dict | tuple], schema: str | None = None
) -> pa.Table:
    """Build an Arrow table from input rows, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema or SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def add_file(data_dir: Path, name: str, rows: pa.Table | Iterable[dict | tuple]) -> str:
    """Append a Parquet part file to a table in ``data_dir`` and return the table path."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )
    return str(table_dir)


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, round(float(f"{value:.9g}"), 7))
    return (0, 0) if value is None else (2, value)


def _close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    if isinstance(actual, DataFrame):
        actual = [tuple(row.values()) for row in to_records(actual)]
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert [t.id for t in actual_table.schema.types] == [
        t.id for t in expected_table.schema.types
    ]
    assert_rows_equal(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual_table, expected_table)
        )
    )


def read_input(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def stored_files(data_dir: str, folder: str) -> dict[str, bytes]:
    """Return the contents of the stored files under ``folder``, keyed by path."""
    files = {
        row["path"]: row["content"] for row in read_input(data_dir, "stored_files")
    }
    return {
        path: content
        for path, content in files.items()
        if path.startswith(f"{folder}/")
    }


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def read_published_rows(spark: SparkSession, output_path: str | Path) -> list[dict]:
    """Read the rows of a job's current output."""
    return to_records(read_table(spark, str(output_path)))


def published_folder(spark: SparkSession, output_path: str | Path) -> Path:
    """Return the directory of the latest published run."""
    return Path(
        get_latest_published(spark, str(output_path)).folder.removeprefix("file:")
    )


def with_cores(spark: SparkSession, cores: int, monkeypatch) -> SparkSession:
    """Return a session that plans scans and shuffles as if it had the given number of cores."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    session = spark.newSession()
    for name in (
        "shuffle.partitions",
        "leafNodeDefaultParallelism",
        "files.minPartitionNum",
    ):
        session.conf.set(f"spark.sql.{name}", cores)
    return session
