"""Aggregates that estimate distinct counts in a fixed amount of memory."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2^14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
LOG_BUCKETS = 14


def distinct_sketch(column: str) -> Column:
    """Build a storable, mergeable HyperLogLog sketch of a column's non-null values."""
    # Values are hashed first because the sketch itself would skip the empty string.
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), LOG_BUCKETS)


def estimate_distinct_from_sketches(sketch_column: str) -> Column:
    """Merge a column of sketches and estimate the overall distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_column))


def estimate_distinct(column: str) -> Column:
    """Estimate the number of distinct non-null values in a column."""
    return hll_sketch_estimate(distinct_sketch(column))
