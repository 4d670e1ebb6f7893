"""Test helpers for building inputs, comparing results, and running SQL definitions in DuckDB."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavepool.sources.tables import SCHEMAS, table_path

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Simulate a large archive by disabling broadcast joins and shuffle partition coalescing.
NO_BROADCAST_SETTINGS = {
    "spark.wavepool.broadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def get_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def spark_only(path: Path | str) -> str:
    """Convert a local path to a ViewFS URI that only Spark can access."""
    return f"viewfs://elsewhere/disk{path}"


def get_modification_times(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of every path under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def create_arrow_table(table_name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Create an Arrow input table from dicts or tuples in schema order. Omitted columns are null."""
    fields = dict(field.split() for field in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in fields.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from rows, using the schema of the named input table."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_inputs(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(folder), table_name),
        )
    return str(folder)


def read_input_rows(input_dir: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(table_path(input_dir, table_name)).to_pylist()


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{table_path(input_dir, table_name)}'"
        )
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected)


def assert_matches_sql(actual: DataFrame, sql: str, input_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    with connect_duckdb(input_dir) as connection:
        columns = connection.sql(f"DESCRIBE {sql}").fetchall()
        expected = connection.sql(sql).fetchall()
    assert actual.dtypes == [
        (name, SPARK_TYPES[data_type]) for name, data_type, *_ in columns
    ]
    assert_rows_equal(actual, expected)
    return len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
