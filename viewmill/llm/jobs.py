"""Shared Spark helpers for the corpus operators: materialization, text columns and partitioning."""

import math
import os
from collections.abc import Callable, Sequence
from functools import wraps
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from viewmill.session import overriding
from viewmill.sources.scratch import (
    ScratchSlot,
    materialize,
    create_scratch_folder,
    scratch_scope,
)

_STAGE_WRITE_CONFIG = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, compressed, to shared storage and clean up its shuffle files."""
    with overriding(df.sparkSession, _STAGE_WRITE_CONFIG):
        return materialize(df)


def keeping_only_the_result(
    compute: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(compute)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = f"{create_scratch_folder(spark, 'rows')}/data"
        with scratch_scope():
            result = compute(df, *args, **kwargs)
            with overriding(spark, _STAGE_WRITE_CONFIG):
                result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def run_stages(
    df: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run stages in sequence, materializing each output and retaining only the last.

    A stage's input and intermediate tables are deleted once its output is written, so at most two
    outputs exist at a time.
    """
    output_slot = ScratchSlot()
    for stage in stages:
        with scratch_scope(), overriding(df.sparkSession, _STAGE_WRITE_CONFIG):
            df = output_slot.replace(stage(df))
    return df


def expose_package(spark: SparkSession) -> None:
    """Add the checkout to the workers' PYTHONPATH, in case this package is not installed."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string, substituting replacement characters for invalid UTF-8 bytes."""
    return make_valid_utf8(col(column).cast("string"))


def text_or_empty() -> Column:
    """Return ``text`` cleaned by :func:`sanitize_utf8`, with nulls replaced by empty strings."""
    return coalesce(sanitize_utf8(), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, ready for processing in Python workers."""
    expose_package(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars`` if that column is present."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("long"), col("n_chars"))
    )


def compute_num_partitions(total_size: int | None, target_size: int) -> int:
    """Return the number of partitions needed for an average size of at most ``target_size``."""
    return max(1, math.ceil((total_size or 0) / target_size))


def assign_partition(key: str, num_partitions: Column) -> Column:
    """Hash a key to a zero-based partition id."""
    return pmod(xxhash64(key), num_partitions).cast("long")


def explode_partition_ids(num_partitions: Column) -> Column:
    """Generate one row for each zero-based partition id."""
    return explode(sequence(lit(0).cast("long"), num_partitions - 1))


def range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort texts by ``doc_id``, nulls first, with a deterministic tiebreak."""
    # The source partition id acts as a salt, so heavily duplicated rows can still be split up.
    texts = select_texts(docs).withColumn("origin", spark_partition_id())
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    return (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )


def add_global_offsets(
    df: DataFrame, group_cols: Sequence[str], size: Column, position_col: str
) -> DataFrame:
    """Convert ``position_col`` from a per-group to a global position, in ascending group order.

    The rows are not shuffled. One total per group is broadcast, so the number of groups per
    shuffle partition must be bounded.
    """
    preceding = Window.orderBy(*group_cols).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*group_cols).agg(F.sum(size).alias("total"))
    offsets = totals.select(
        *group_cols, coalesce(F.sum("total").over(preceding), lit(0)).alias("base")
    )
    global_position = col(position_col) + col("base")
    return (
        df.join(broadcast(offsets), list(group_cols))
        .withColumn(position_col, global_position)
        .drop("base")
    )
