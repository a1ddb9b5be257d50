"""Running aggregates over ordered groups of any size.

A Spark window sorts each group in one task, so only normal-sized groups use a single window. An
oversized group is range-partitioned into slices that are aggregated in parallel, and each slice is
then combined with the aggregate of the preceding slices. Both paths give the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from viewmill.operators.frames import union_by_name
from viewmill.operators.keyed import SortOrder
from viewmill.operators.skew import estimate_salt_buckets, get_shuffle_partitions
from viewmill.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of ``value`` over the rows strictly before, or strictly after, each row."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False
    without_rows: int | None = None


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the group's preceding rows; 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: left + right, without_rows=0
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the group's preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column) -> RunningAggregate:
    """Define a running minimum over the group's preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least)


def min_after(value: Column) -> RunningAggregate:
    """Define a running minimum over the group's following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Null keys are grouped like any other value, and without keys all rows form one group. Ties in
    ``order_by`` are broken arbitrarily. ``rows`` is read more than once, so materialize it first if
    it is expensive to compute.

    With a struct that begins with the sort columns, :func:`max_before` acts like ``lag`` and
    :func:`min_after` like ``lead``.
    """
    sort_exprs = {
        f"_order_{i}": col(c) if isinstance(c, str) else c
        for i, c in enumerate(order_by)
    }
    staged = rows.withColumns(
        {**sort_exprs, **{name: spec.value for name, spec in columns.items()}}
    )
    if not keys:
        results = [_aggregate_over_slices(staged, keys, list(sort_exprs), columns)]
    elif (salt_buckets := estimate_salt_buckets(rows, keys)) is None:
        results = [_aggregate_over_window(staged, keys, list(sort_exprs), columns)]
    else:
        results = [
            _aggregate_over_slices(
                staged.filter(salt_buckets > 1), keys, list(sort_exprs), columns
            ),
            _aggregate_over_window(
                staged.filter(salt_buckets == 1), keys, list(sort_exprs), columns
            ),
        ]
    return union_by_name(results).select(*rows.columns, *columns)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based ``bigint`` row number within each group."""
    numbered = with_running_aggregates(
        rows, keys, order_by, **{output_col: sum_before(lit(1))}
    )
    return numbered.withColumn(output_col, col(output_col) + 1)


def _aggregate_over_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Replace each value column with its running aggregate, using one window per group."""

    def build_window_expr(name: str, spec: RunningAggregate) -> Column:
        # Spark evaluates a growing frame in linear time, but a shrinking one in quadratic time.
        direction = desc if spec.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        value = spec.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            value
            if spec.without_rows is None
            else coalesce(value, lit(spec.without_rows))
        )

    return rows.withColumns(
        {name: build_window_expr(name, spec) for name, spec in columns.items()}
    )


def _aggregate_over_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Compute the same result as :func:`_aggregate_over_window`, splitting groups across tasks."""
    # The ID lets even exact duplicates be split across slices. IDs and slice boundaries are
    # non-deterministic, so each is materialized before anything depends on it.
    order_by = [*order_by, "_id"]
    with_ids = materialize(rows.withColumn("_id", monotonically_increasing_id()))
    partitioned = with_ids.repartitionByRange(
        4 * get_shuffle_partitions(rows), *keys, *order_by
    )
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))

    slice_key = struct(*keys, "_slice").alias("_piece")
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *[spec.aggregate(name).alias(name) for name, spec in columns.items()]
    )
    carryover = _aggregate_over_window(slice_totals, keys, ["_slice"], columns)
    carryover = carryover.select(slice_key, struct(*columns).alias("_carried"))

    # Safe to broadcast: at most one row per slice plus one per hot key, or eight per shuffle
    # partition.
    local_aggs = _aggregate_over_window(
        sliced, [*keys, "_slice"], order_by, columns
    ).select("*", slice_key)
    joined = local_aggs.join(broadcast(carryover), "_piece")
    combined_exprs = {
        name: spec.combine(col(name), col("_carried")[name])
        for name, spec in columns.items()
    }
    return joined.withColumns(combined_exprs).select(*rows.columns)
