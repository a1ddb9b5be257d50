"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, map_from_arrays, struct
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals; ``createDataFrame`` would start Python workers."""
    struct_type = StructType.fromDDL(schema)
    structs = [struct(*map(_to_literal, row)).cast(struct_type) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def listed(spark: SparkSession, col_name: str, values: Sequence[str]) -> DataFrame:
    """Create one row per string value, for reports that need a row even when there is no data."""
    return create_literal_df(
        spark, [(value,) for value in values], f"{col_name} string"
    )


def with_column_computed_once(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, so that it is evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter that references it. A
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return df.select("*", explode(array(value)).alias(col_name))


def _to_literal(value: object) -> Column:
    if isinstance(value, Mapping):
        return map_from_arrays(lit(list(value)), lit(list(value.values())))
    # Pass datetimes as strings to avoid conversion from the system to the session time zone.
    return lit(value.isoformat() if isinstance(value, datetime) else value)
