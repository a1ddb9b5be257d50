"""Exact top-k search by inner product, using tiled matrix multiplication and a tree merge.

Inputs have ``vec_id`` and ``embedding`` columns. A row is dropped if its id or vector is null, or
if any component is null or non-finite. Vectors of different lengths are zero-padded.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)
from pyspark.sql.types import IntegralType

from viewmill.llm.arrays import lengths_to_offsets, in_one_piece, find_run_starts
from viewmill.llm.jobs import (
    explode_partition_ids,
    expose_package,
    compute_num_partitions,
    assign_partition,
    store,
)

TILE_ROWS, FAN_IN = 8_192, 32

_MAX_SCORES_PER_BATCH = 1 << 21
_INT64_LIMITS = np.iinfo(np.int64)

Products = Callable[[slice, np.ndarray, np.ndarray], np.ndarray]


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tile_rows: int = TILE_ROWS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller ``vec_id``, and candidates with the query's own id are excluded.
    Duplicate candidates count separately; queries are deduplicated by id, keeping the minimum
    vector. Integer vectors give exact scores clamped to the int64 range; others give doubles.

    Both sides are partitioned into blocks of about ``tile_rows``, so either can be any size. Each
    task multiplies a query block by a candidate shard and keeps ``k`` results per query. Partial
    results are merged ``fan_in`` at a time. Neither setting affects the output.
    """
    queries = prepare_queries(queries)
    candidates = prepare_candidates(candidates)
    return search_in_tiles(queries, candidates, k, tile_rows, fan_in)


def search_in_tiles(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int, fan_in: int
) -> DataFrame:
    """Run :func:`exact_top_k` on queries and candidates already prepared and materialized."""
    num_blocks, num_shards = (
        compute_num_partitions(df.count(), tile_rows) for df in (queries, candidates)
    )
    query_df = queries.withColumn("block", assign_partition("vec_id", lit(num_blocks)))
    query_df = query_df.withColumn("shard", explode_partition_ids(lit(num_shards)))
    candidate_df = candidates.withColumn(
        "shard", assign_partition("row", lit(num_shards))
    )
    candidate_df = candidate_df.withColumn(
        "block", explode_partition_ids(lit(num_blocks))
    )
    tiles = query_df.groupBy("shard", "block").cogroup(
        candidate_df.groupBy("shard", "block")
    )
    score_type = (
        "long" if _is_integral(queries) and _is_integral(candidates) else "double"
    )
    partial_top_k = tiles.applyInArrow(
        lambda block, shard: compute_shard_top_k(block, shard, k),
        top_k_schema(score_type),
    )
    return merge_top_k(partial_top_k, k, num_shards, fan_in)


def prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and cast vector components to long or double."""
    expose_package(df.sparkSession)
    embedding = col("embedding").cast(
        "array<long>" if _is_integral(df) else "array<double>"
    )
    vectors = df.select(col("vec_id").cast("long"), embedding).toDF(
        "vec_id", "embedding"
    )
    return vectors.dropna().filter(
        forall("embedding", lambda x: F.abs(x * 1.0) < float("inf"))
    )


def prepare_queries(df: DataFrame) -> DataFrame:
    """Deduplicate valid vectors by id and materialize the result."""
    return store(
        prepare_vectors(df).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def prepare_candidates(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Materialize valid vectors with a unique ``row`` id that spreads duplicates across shards."""
    numbered = prepare_vectors(df).withColumns(
        {"row": monotonically_increasing_id(), **extra_columns}
    )
    return store(numbered)


def top_k_schema(score_type: str) -> str:
    """Return the output schema of :func:`compute_shard_top_k` for the given score type."""
    return f"query_id long, shard long, best array<struct<score: {score_type}, vec_id: long>>"


def compute_shard_top_k(
    queries: pa.Table, shard: pa.Table, k: int, score_fn: Products | None = None
) -> pa.Table:
    """Return each query's top ``k`` candidates within a shard, in the ``best`` column.

    Rounding in a matrix product depends on its shape, so the product is only used to shortlist:
    every candidate within the error bound of the k-th best is rescored exactly, one component at a
    time. ``score_fn`` can replace the default product and exclude a pair by returning ``-inf``.
    """
    query_matrix, shard_matrix = to_padded_matrices(
        queries["embedding"], shard["embedding"]
    )
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    query_floats = query_matrix.astype(np.float64)
    shard_floats = shard_matrix.astype(np.float64)
    score_bounds = np.abs(query_floats) @ np.abs(shard_floats).max(axis=0, initial=0)
    error_bounds = score_bounds * (
        4 * (query_matrix.shape[1] + 2) * np.finfo(np.float64).eps
    )
    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.result_type(query_matrix, shard_matrix)),
            vec_ids[:0],
        )
    ]

    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(1, len(shard_matrix)))
    is_redundant = _find_redundant_duplicates(shard_matrix, vec_ids, k)
    for start in range(0, len(query_matrix) if len(shard_matrix) else 0, batch_size):
        batch_slice = slice(start, start + batch_size)
        block = query_floats[batch_slice]
        approx_scores = (
            score_fn(batch_slice, block, shard_floats)
            if score_fn
            else block @ shard_floats.T
        )
        approx_scores[(query_ids[batch_slice, None] == vec_ids) | is_redundant] = (
            -np.inf
        )
        kth_scores = np.partition(approx_scores, -min(k, len(shard_matrix)), axis=1)[
            :, -min(k, len(shard_matrix))
        ]
        rows, columns = np.nonzero(
            (approx_scores >= (kth_scores - error_bounds[batch_slice])[:, None])
            & (approx_scores > -np.inf)
        )
        scores = _inner_products(
            query_matrix,
            rows + start,
            shard_matrix,
            columns,
            score_bounds[batch_slice].max(),
        )
        order = np.lexsort((~vec_ids[columns], scores, ~rows))[::-1]
        top_indices = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append(
            (
                rows[top_indices] + start,
                scores[top_indices],
                vec_ids[columns[top_indices]],
            )
        )

    rows, scores, ids = map(np.concatenate, zip(*results))
    entries = pa.StructArray.from_arrays([scores, ids], ["score", "vec_id"])
    top_k = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=len(query_matrix))), entries
    )
    return pa.table(
        {"query_id": queries["vec_id"], "shard": queries["shard"], "best": top_k}
    )


def merge_top_k(
    partial_top_k: DataFrame, k: int, num_shards: int, fan_in: int
) -> DataFrame:
    """Tree-merge each query's top-k lists, at most ``fan_in`` per group, and rank the results."""
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")

    def compare_entries(left: Column, right: Column) -> Column:
        by_score = when(left.score > right.score, -1).when(left.score < right.score, 1)
        by_id = when(left.vec_id < right.vec_id, -1).when(left.vec_id > right.vec_id, 1)
        return coalesce(by_score, by_id, lit(0))

    merged = F.slice(array_sort(flatten(collect_list("best")), compare_entries), 1, k)
    while num_shards > 1:
        parent = floor(col("shard") / fan_in).alias("shard")
        partial_top_k = partial_top_k.groupBy("query_id", parent).agg(
            merged.alias("best")
        )
        num_shards = compute_num_partitions(num_shards, fan_in)
    ranked = partial_top_k.select(
        "query_id", posexplode("best").alias("place", "entry")
    )
    rank = (col("place") + 1).alias("rank")
    return ranked.select("query_id", rank, "entry.vec_id", "entry.score")


def to_padded_matrices(
    *columns: pa.Array | pa.ChunkedArray, width: int = 1
) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width of at least ``width``."""
    columns = list(map(in_one_piece, columns))
    lengths = [column.value_lengths().to_numpy() for column in columns]
    positions = np.arange(
        max(row_lengths.max(initial=width) for row_lengths in lengths)
    )
    matrices = []
    for column, row_lengths in zip(columns, lengths):
        values = column.flatten().to_numpy()
        matrices.append(np.zeros((len(column), len(positions)), values.dtype))
        matrices[-1][positions < row_lengths[:, None]] = values
    return matrices


def _is_integral(df: DataFrame) -> bool:
    element_type = getattr(df.schema["embedding"].dataType, "elementType", None)
    return isinstance(element_type, IntegralType)


def _find_redundant_duplicates(
    vectors: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Flag rows that cannot be in any top ``k`` because over ``k`` smaller ids share the vector."""
    group_ids = np.unique(
        vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    group_starts = find_run_starts(group_ids[order])
    id_changes = np.cumsum(ids[order] != np.roll(ids[order], 1))
    dense_ranks = id_changes - np.repeat(
        id_changes[group_starts], np.diff(group_starts, append=len(ids))
    )
    is_redundant = np.empty(len(ids), bool)
    is_redundant[order] = dense_ranks > k
    return is_redundant


def _inner_products(
    query_matrix: np.ndarray,
    rows: np.ndarray,
    shard_matrix: np.ndarray,
    columns: np.ndarray,
    score_bound: float,
) -> np.ndarray:
    """Compute inner products in component order, using Python integers if int64 may overflow."""
    dtype = np.result_type(query_matrix, shard_matrix)
    may_overflow = dtype == np.int64 and score_bound > _INT64_LIMITS.max / 2
    scores = np.zeros(len(rows), object if may_overflow else dtype)
    for component in range(query_matrix.shape[1]):
        scores += (
            query_matrix[rows, component].astype(scores.dtype)
            * shard_matrix[columns, component]
        )
    return (
        scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max).astype(dtype)
        if may_overflow
        else scores
    )
