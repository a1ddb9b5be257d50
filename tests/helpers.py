"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import date, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmill.sources.schemas import INPUT_SCHEMAS

AS_OF = date(2024, 10, 31)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN[]": "array<boolean>",
}


def day(text):
    """Parse ``MM-DD`` as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def at(text):
    """Parse ``MM-DD hh:mm`` as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def create_dataframe(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, schema, rows):
    """Create a Spark DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        create_dataframe(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def write_inputs(folder, **tables):
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_dataframe(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_consent_rows(messages, first_seq=1):
    """Build ``consent_events`` rows from dicts (serialized as JSON) or raw strings."""
    payloads = [
        json.dumps(body) if isinstance(body, dict) else body for body in messages
    ]
    return list(enumerate(payloads, start=first_seq))


@contextmanager
def setting(spark, name, value):
    """Temporarily set a Spark config value, restoring the previous one on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
        if previous_value is not None:
            spark.conf.set(name, previous_value)


def inject_task_failure(df, condition):
    """Return the same rows, but fail any task that evaluates a row matching ``condition``."""
    return df.where(assert_true(~condition, lit("made-up failure")).isNull())


def inject_write_failure(table, method, at_batch=None, afterwards=False):
    """Make a table's next write, or that of ``at_batch``, raise once before or after writing."""
    original_write = getattr(table, method)

    def failing_write(batch_id, *args):
        if at_batch not in (None, batch_id):
            return original_write(batch_id, *args)
        setattr(table, method, original_write)
        if afterwards:
            original_write(batch_id, *args)
        raise RuntimeError("made-up stop")

    setattr(table, method, failing_write)


def get_file_mtimes(folder):
    """Map each file under ``folder``, recursively, to its modification time."""
    mtimes = {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }
    assert mtimes
    return mtimes


def rows_of(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def count_rows_per_task(df):
    """Return the row count of each non-empty partition in a DataFrame's final stage."""
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def sort_rows(rows):
    """Sort rows deterministically with nulls last, ignoring small floating-point differences."""

    def sort_key(value):
        if isinstance(value, list):
            return (False, [sort_key(item) for item in value])
        if isinstance(value, float) and math.isnan(value):
            return (False, math.inf)
        return (
            value is None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def run_duckdb_sql(sql, input_dir):
    """Run a SQL statement in DuckDB against the Parquet tables in ``input_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table_path in input_dir.glob("*.parquet"):
        if table_path.stem in sql:
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql)


def assert_same_rows(actual, expected):
    """Assert that two lists of rows are equal, ignoring order and floating-point error."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, input_dir):
    """Assert that a DataFrame's column names, types and rows match a DuckDB query's result."""
    expected = run_duckdb_sql(sql, input_dir)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(rows_of(df), expected.fetchall())


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return left == pytest.approx(right, rel=1e-9, abs=1e-12, nan_ok=True)
    return left == right
