"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Session config: the row count at which a key is considered hot and split across tasks.
HOT_KEY_ROWS_CONF = "spark.viewmill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_salt_buckets(
    df: DataFrame, keys: Sequence[str], other: DataFrame | None = None
) -> Column | None:
    """Estimate the salt bucket count for each key (1 unless hot), or ``None`` if no key is hot.

    Key sizes are estimated from a sample, in a separate Spark job. With ``other``, a row counts
    once per matching row in it. The estimate only affects partitioning and never changes a result.
    Only the largest keys are treated as hot, at most four per shuffle partition; any remaining key
    is then smaller than a quarter of an average partition.
    """
    hot_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_threshold)
    limit = 4 * get_shuffle_partitions(df)
    key_hash = xxhash64(*keys)

    def count_by_key(input_df: DataFrame, count_col: str) -> DataFrame:
        return input_df.groupBy(key_hash.alias("fingerprint")).agg(
            count("*").alias(count_col)
        )

    key_sizes = count_by_key(df.select(*keys).sample(fraction, seed=0), "size")
    if other is not None:
        key_sizes = key_sizes.join(
            count_by_key(other, "partners"), "fingerprint", "left"
        )
        key_sizes = key_sizes.withColumn(
            "size", col("size") * coalesce("partners", lit(1))
        )
    candidates = key_sizes.select("fingerprint", "size").filter(
        col("size") >= hot_threshold * fraction
    )
    hot_keys = candidates.orderBy(desc("size")).take(limit)
    return (
        salt_buckets_by_size(key_hash, dict(hot_keys), hot_threshold * fraction, limit)
        if hot_keys
        else None
    )


def salt_buckets_by_size(
    key_hash: Column, key_sizes: Mapping[int, int], bucket_size: float, max_buckets: int
) -> Column:
    """Return the bucket count needed per listed key, up to ``max_buckets``, and 1 for the rest."""
    # Rounding up to powers of four keeps the expression small: one IN list per bucket count.
    tiers = defaultdict(list)
    for key, size in key_sizes.items():
        tiers[min(4 ** (1 + int(math.log(size / bucket_size, 4))), max_buckets)].append(
            key
        )
    cases = [
        when(key_hash.isin(hashes), num_buckets)
        for num_buckets, hashes in tiers.items()
    ]
    return coalesce(*cases, lit(1))


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fans_out: bool = False,
) -> DataFrame:
    """Perform an inner or left join, salting each hot key of ``df`` according to its size.

    The rows of ``other`` are replicated for those keys only. Set ``fans_out`` if a key may also
    have many rows in ``other``; keys are then sized by their join output.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    unsalted = df.join(other, list(keys), how)
    salt_buckets = estimate_salt_buckets(df, keys, other if fans_out else None)
    if salt_buckets is None:
        return unsalted
    return join_with_salt_buckets(df, other, keys, salt_buckets, how, fans_out).select(
        *unsalted.columns
    )


def join_with_salt_buckets(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_buckets: Column,
    how: str,
    fans_out: bool = False,
) -> DataFrame:
    """Perform a salted join, splitting each key into the given number of ``salt_buckets``."""

    def add_salted_key(input_df: DataFrame, salt: Column) -> DataFrame:
        keyed_df = input_df.withColumn("_salt", salt).withColumn(
            "_salted_key", struct(*keys, "_salt")
        )
        return keyed_df.drop("_salt")

    # Unlike a random salt, a hash is stable on task retry. The partition ID spreads duplicate rows.
    salted = add_salted_key(
        df, pmod(F.hash(*df.columns, spark_partition_id()), salt_buckets)
    )
    replicated = add_salted_key(
        other.dropna(subset=list(keys)), explode(sequence(lit(0), salt_buckets - 1))
    )
    if fans_out:
        # Spark plans by input size. It would coalesce a small key with high fan-out into one
        # partition, or broadcast the other side without accounting for its replication.
        salted = salted.repartition(get_shuffle_partitions(df), "_salted_key").hint(
            "merge"
        )
    return salted.join(replicated.drop(*keys), "_salted_key", how).drop("_salted_key")
