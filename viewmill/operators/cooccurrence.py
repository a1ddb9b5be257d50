"""Exact pairwise item co-occurrence counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, explode, lit, sequence, size, transform

from viewmill.operators.skew import get_shuffle_partitions
from viewmill.sources.scratch import materialize


def count_cooccurrences(
    df: DataFrame, basket_key: str, item_col: str, block_items: int = 512
) -> DataFrame:
    """Count the baskets containing both ``item`` and ``other`` as ``shared``, omitting zero counts.

    Each item is also paired with itself, which gives its own basket count. Items must come from a
    bounded set, such as a catalogue; there is no limit on the number of baskets or rows.

    A self-join would shuffle k^2 rows for a basket of k items. Instead, each basket becomes a row
    of a sparse binary matrix, each task multiplies its part of the matrix by its transpose, and
    Spark sums the partial products. Baskets larger than ``block_items`` are split across tasks.
    """

    # Nested so that it is pickled by value and executors do not need the package installed.
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                batch[side].flatten().dictionary_encode() for side in ("left", "right")
            )
            left_codes = left.indices.to_numpy()
            right_codes = right.indices.to_numpy()
            sizes = batch["right"].value_lengths().to_numpy().astype(np.int64)
            starts = np.cumsum(sizes) - sizes
            left_row_ids = np.repeat(
                np.arange(len(batch)), batch["left"].value_lengths().to_numpy()
            )
            row_ids_by_item = np.split(
                left_row_ids[np.argsort(left_codes)],
                np.cumsum(np.bincount(left_codes))[:-1],
            )
            for item, row_ids in zip(left.dictionary, row_ids_by_item):
                offsets = np.repeat(
                    starts[row_ids] - (np.cumsum(sizes[row_ids]) - sizes[row_ids]),
                    sizes[row_ids],
                )
                counts = np.bincount(right_codes[offsets + np.arange(len(offsets))])
                nonzero_codes = np.flatnonzero(counts)
                columns = [
                    pa.repeat(item, len(nonzero_codes)),
                    right.dictionary.take(nonzero_codes),
                    counts[nonzero_codes],
                ]
                yield pa.record_batch(columns, ["item", "other", "shared"])

    item_type = df.schema[item_col].dataType.simpleString()
    block_pairs_df = build_basket_block_pairs(df, basket_key, item_col, block_items)
    partial_counts_df = block_pairs_df.mapInArrow(
        compute_partial_counts, f"item {item_type}, other {item_type}, shared bigint"
    )
    return partial_counts_df.groupBy("item", "other").agg(
        F.sum("shared").alias("shared")
    )


def build_basket_block_pairs(
    df: DataFrame, basket_key: str, item_col: str, block_items: int
) -> DataFrame:
    """Split each basket's distinct items into blocks and return every ``left``/``right`` pair."""
    distinct_df = df.select(basket_key, item_col).distinct()
    baskets_df = materialize(
        distinct_df.groupBy(basket_key).agg(collect_list(item_col).alias("basket"))
    )
    starts = sequence(lit(1), size("basket"), lit(block_items))
    blocks = transform(starts, lambda start: F.slice("basket", start, block_items))

    def explode_block_pairs(subset_df: DataFrame) -> DataFrame:
        left_blocks_df = subset_df.select("basket", explode(blocks).alias("left"))
        return left_blocks_df.select("left", explode(blocks).alias("right"))

    is_large = size("basket") > block_items
    large_basket_pairs_df = explode_block_pairs(
        baskets_df.filter(is_large)
    ).repartition(get_shuffle_partitions(df))
    return explode_block_pairs(baskets_df.filter(~is_large)).union(
        large_basket_pairs_df
    )
