"""Exact descriptive statistics of whole tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType

from viewmill.functions.text import is_empty_or_untrimmed
from viewmill.operators.frames import listed, union_by_name
from viewmill.operators.running import sum_before, with_running_aggregates
from viewmill.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def check_key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``total_rows`` and ``distinct_<key>``, equal for a unique, non-null key."""
    return df.agg(
        count("*").alias("total_rows"), count_distinct(key).alias(f"distinct_{key}")
    )


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``occurrences`` of each ``value`` per key and materialize the result."""
    grouped = df.groupBy(*keys, col(value_col).alias("value"))
    return materialize(grouped.agg(count("*").alias("occurrences")))


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per non-null key from :func:`value_counts`.

    Null values are ignored. Spark's ``percentile`` holds a group's distinct values in the memory of
    one task. This ranks them in parallel instead and gathers only the values at the required ranks.
    """
    counts = counts.filter(col("value").isNotNull())
    group_sizes = counts.groupBy(*keys).agg(F.sum("occurrences").alias("n"))
    grouped = (
        _with_first_rank(counts, keys).join(group_sizes, list(keys)).groupBy(*keys)
    )
    return grouped.agg(
        *[_interpolate_quantile(q).alias(name) for name, q in quantiles.items()]
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles per numeric column.

    Nulls and NaNs are ignored. A column with no values still gets a row, with ``n`` set to 0.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    if not numeric_cols:
        raise ValueError("the table has no numeric column")
    unpivoted = _unpivot_columns(df, numeric_cols, "double").dropna(subset="value")
    counts = value_counts(unpivoted, ["column_name"], "value")

    value = col("value")
    weight = col("occurrences")
    # One row per column, so it can always be broadcast.
    means = counts.groupBy("column_name").agg(
        F.sum(weight).alias("n"), (F.sum(value * weight) / F.sum(weight)).alias("mean")
    )
    # Centring on the mean before squaring preserves precision for large values with low variance.
    sum_of_squares = F.sum((value - col("mean")) ** 2 * weight)
    summaries = (
        _with_first_rank(counts, ["column_name"])
        .join(broadcast(means), "column_name")
        .groupBy("column_name", "n", "mean")
        .agg(
            sqrt(try_divide(sum_of_squares, col("n") - 1)).alias("std"),
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            *[_interpolate_quantile(q).alias(name) for name, q in QUARTILES.items()],
        )
    )
    return (
        listed(df.sparkSession, "column_name", numeric_cols)
        .join(summaries, "column_name", "left")
        .fillna({"n": 0})
        .select("column_name", "n", "mean", "std", "min", *QUARTILES, "max")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the rows, nulls, distinct values and occurrences of the mode for each column.

    For string columns, also count the values that are empty or untrimmed.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    counts = (
        _unpivot_columns(df, df.columns, "string")
        .groupBy("column_name", "value")
        .count()
    )
    value = col("value")

    def count_where(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    all_columns = listed(df.sparkSession, "column_name", df.columns)
    return (
        union_by_name([counts, all_columns.withColumn("count", lit(0))])
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(count_where(value.isNull())).alias("n_null"),
            count(value).alias("n_distinct"),
            F.max(count_where(value.isNotNull())).alias("top_count"),
            when(
                col("column_name").isin(string_cols),
                F.sum(count_where(is_empty_or_untrimmed(value))),
            ).alias("n_untidy"),
        )
    )


def _with_first_rank(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_running_aggregates(
        counts, keys, ["value"], first_rank=sum_before(col("occurrences"))
    )


def _interpolate_quantile(quantile: float) -> Column:
    """Build an aggregate that interpolates a quantile from a group's ``n`` ranked values."""

    def value_at(rank: Column) -> Column:
        return F.max(when(col("first_rank") <= rank, col("value")))

    position = (col("n") - 1) * quantile
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str
) -> DataFrame:
    cast_df = df.select(*[col(f"`{name}`").cast(data_type) for name in columns])
    return cast_df.unpivot([], None, "column_name", "value")
