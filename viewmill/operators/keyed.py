"""Deduplication, semi/anti joins and diffs by key. All key comparisons are null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

SortOrder = Sequence[str | Column]


def nulls_last(column: str) -> list[Column]:
    """Return sort expressions that order a column ascending with nulls last."""
    return [col(column).isNull(), col(column)]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order_by``.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    return _select_row_per_key(min_by, df, keys, order_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the last row per key, sorted ascending by ``order_by``; see :func:`first_per_key`."""
    return _select_row_per_key(max_by, df, keys, order_by)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns."""
    return _filter_by_join(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``; the complement of :func:`semi_join`."""
    return _filter_by_join(df, keys_df, "left_anti")


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row-level changes between two versions of a keyed table.

    Returns one row per changed key, with its new values and a ``change_type`` of ``'insert'``,
    ``'update'`` or ``'delete'``. For an update, ``changed_columns`` is the sorted array of the
    columns that differ.
    """
    value_cols = [name for name in new_df.columns if name not in keys]
    before = old_df.withColumn("_found", lit(True)).alias("old")
    after = new_df.withColumn("_found", lit(True)).alias("new")
    change_type = (
        when(col("old._found").isNull(), "insert")
        .when(col("new._found").isNull(), "delete")
        .otherwise("update")
    )
    sorted_cols = sorted(value_cols)
    changed_cols = [
        when(~is_equal, name)
        for name, is_equal in zip(
            sorted_cols, _null_safe_key_conditions("old", "new", sorted_cols)
        )
    ]
    diff = after.join(
        before, _null_safe_key_conditions("old", "new", keys), "full"
    ).select(
        *[coalesce(f"new.{key}", f"old.{key}").alias(key) for key in keys],
        *[f"new.{name}" for name in value_cols],
        change_type.alias("change_type"),
        when(change_type == "update", array_compact(array(*changed_cols))).alias(
            "changed_columns"
        ),
    )
    return diff.filter(coalesce(array_size("changed_columns") > 0, lit(True)))


def _filter_by_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    conditions = _null_safe_key_conditions("kept", "listed", keys_df.columns)
    return df.alias("kept").join(keys_df.alias("listed"), conditions, how)


def _null_safe_key_conditions(
    left: str, right: str, keys: Sequence[str]
) -> list[Column]:
    return [col(f"{left}.{key}").eqNullSafe(col(f"{right}.{key}")) for key in keys]


def _select_row_per_key(
    agg_func: Callable, df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )
