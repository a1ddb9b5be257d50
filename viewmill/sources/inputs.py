"""Readers that validate raw input tables against their declared schemas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmill.session import run_in_parallel
from viewmill.sources.schemas import INPUT_SCHEMAS, check_schema
from viewmill.sources.tables import is_folder, read_table


def read_validated_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read a table's declared columns, failing fast if any is missing or has the wrong type.

    Passing the schema to Spark's reader is not enough, as it fills missing columns with nulls.
    """
    expected_schema = StructType.fromDDL(schema)
    df = read_table(spark, table)
    check_schema(table, df.schema, expected_schema)
    return df.select(*expected_schema.names)


def get_input_address(location: str, name: str) -> str:
    """Return an input's path (``location/name.parquet``) or table name (``location.name``)."""
    return (
        f"{location}/{name}.parquet"
        if is_folder(str(location))
        else f"{location}.{name}"
    )


def read_input(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an input table from ``location`` and validate it against its declared schema."""
    return read_validated_table(
        spark, get_input_address(location, name), INPUT_SCHEMAS[name]
    )


def read_inputs(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """Read multiple inputs from ``location``, listing files and validating schemas in parallel."""
    return run_in_parallel(
        spark, [partial(read_input, spark, location, name) for name in names]
    )
