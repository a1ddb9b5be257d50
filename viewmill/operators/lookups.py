"""Lookup joins for large tables whose join keys are often null or skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from viewmill.operators.skew import (
    join_with_salt_buckets,
    salt_buckets_by_size,
    salted_join,
    get_shuffle_partitions,
)
from viewmill.sources.scratch import materialize


def join_lookups(df: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Left-join ``df`` to each lookup on that lookup's first column.

    A lookup known to fit under the session's broadcast threshold is joined directly, and Spark
    broadcasts it. The others are joined to the distinct key combinations only, and the result is
    joined back to ``df`` in a single join that salts every hot combination. ``df`` is therefore
    shuffled at most once, and evenly, regardless of the session's settings.
    """
    output_cols = [
        *df.columns,
        *(name for lookup in lookups for name in lookup.columns[1:]),
    ]
    small_lookups, large_lookups = _split_by_broadcast_size(lookups)
    if large_lookups:
        key_counts = df.groupBy(
            struct(*_get_join_keys(large_lookups)).alias("_keys")
        ).count()
        df, _ = _join_via_key_combinations(df, key_counts, large_lookups)
    for lookup in small_lookups:
        df = df.join(lookup, lookup.columns[0], "left")
    return df.select(*output_cols)


def join_lookups_with_totals(
    df: DataFrame, totals: DataFrame, *lookups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply :func:`join_lookups` to both ``df`` and its pre-aggregated ``totals``.

    ``totals`` must contain every combination of lookup keys found in ``df``, plus additive measures
    that include the row ``count``. A combination may repeat. Large lookups are joined once for both
    results, using only ``totals``, which avoids an extra scan of ``df``.
    """
    small_lookups, large_lookups = _split_by_broadcast_size(lookups)
    df = join_lookups(df, *small_lookups)
    if large_lookups:
        keys = _get_join_keys(lookups)
        measure_cols = totals.drop(*keys).columns
        sums = [F.sum(name).alias(name) for name in measure_cols]
        key_counts = totals.groupBy(struct(*keys).alias("_keys")).agg(*sums)
        df, totals = _join_via_key_combinations(
            df, key_counts, large_lookups, measure_cols
        )
    return df, join_lookups(totals, *small_lookups)


def _get_join_keys(lookups: Sequence[DataFrame]) -> list[str]:
    return list(dict.fromkeys(lookup.columns[0] for lookup in lookups))


def _split_by_broadcast_size(
    lookups: Sequence[DataFrame],
) -> tuple[list[DataFrame], list[DataFrame]]:
    sized_lookups = [
        lookup if _is_broadcastable(lookup) else materialize(lookup)
        for lookup in lookups
    ]
    small_lookups = [lookup for lookup in sized_lookups if _is_broadcastable(lookup)]
    return small_lookups, [
        lookup for lookup in sized_lookups if not _is_broadcastable(lookup)
    ]


def _is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the auto-broadcast threshold."""
    size_bytes = lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = lookup.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= conf.autoBroadcastJoinThreshold()


def _join_via_key_combinations(
    df: DataFrame,
    key_counts: DataFrame,
    lookups: list[DataFrame],
    measure_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add the lookup columns to ``df`` and to the per-``_keys`` measures in ``key_counts``."""
    keys = key_counts.select("_keys.*").columns
    keyed_df = df.withColumn("_keys", struct(*keys))
    key_hash = xxhash64("_keys")
    combinations = materialize(key_counts)
    max_buckets, (total_rows,) = (
        8 * get_shuffle_partitions(df),
        combinations.agg(F.sum("count")).first(),
    )
    bucket_size = max(1, (total_rows or 0) / max_buckets)
    # Safe to collect: fewer than ``max_buckets`` combinations can exceed ``bucket_size``.
    hot_keys = (
        combinations.filter(col("count") > bucket_size)
        .groupBy(key_hash)
        .max("count")
        .collect()
    )

    def join_lookup(acc: DataFrame, lookup: DataFrame) -> DataFrame:
        return materialize(salted_join(acc, lookup, lookup.columns[:1], "left"))

    enriched_keys = reduce(
        join_lookup, lookups, combinations.select("_keys", "_keys.*", *measure_cols)
    )
    lookup_values = enriched_keys.select(
        "_keys", *(name for lookup in lookups for name in lookup.columns[1:])
    )
    salt_buckets = salt_buckets_by_size(
        key_hash, dict(hot_keys), bucket_size, max_buckets
    )
    joined = join_with_salt_buckets(
        keyed_df, lookup_values, ["_keys"], salt_buckets, "left"
    )
    return joined.drop("_keys"), enriched_keys.drop("_keys")
