"""Approximate top-k search by inner product over a k-means tree, with calibrated recall.

Input rows are filtered as in :mod:`viewmill.llm.exact_search`, and zero vectors are also dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    exists,
    lit,
    pmod,
    xxhash64,
)

from viewmill.llm.arrays import lengths_to_offsets, runs
from viewmill.llm.exact_search import (
    FAN_IN,
    TILE_ROWS,
    to_padded_matrices,
    top_k_schema,
    merge_top_k,
    prepare_candidates,
    search_in_tiles,
    compute_shard_top_k,
    prepare_queries,
    prepare_vectors,
)
from viewmill.llm.jobs import (
    explode_partition_ids,
    compute_num_partitions,
    assign_partition,
    store,
)
from viewmill.llm.kmeans_tree import KMeansTree
from viewmill.operators.skew import get_shuffle_partitions
from viewmill.sources.scratch import scratch_scope

_PROBE_GROWTH_FACTOR = 1.1
_QUERY_BATCH_SIZE = 256
_MIN_SHARD_ROWS = 512


@dataclass(frozen=True)
class Calibration:
    """Leaves probed per query (``visits``), total non-empty ``leaves``, and measured ``recall``."""

    visits: int
    leaves: int
    recall: float


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """A k-means tree, its row count per node, and the materialized rows with their ``leaf``."""

    tree: KMeansTree
    sizes: np.ndarray
    rows: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_rows: int = 30_000,
        branching: int = 16,
        leaf_size: int = 32,
    ) -> "VectorIndex":
        """Fit the tree on at most ``sample_rows`` vectors, sampled by hash, and index every row.

        The sample size also bounds the size of the tree, which is the only object broadcast. The
        rows are materialized once.
        """
        df = _drop_zero_vectors(vectors)
        sample = _sample_by_hash(prepare_vectors(df), sample_rows).toArrow()
        tree = KMeansTree.fit(
            to_padded_matrices(sample["embedding"])[0], branching, leaf_size
        )
        tree_bc = df.sparkSession.sparkContext.broadcast(tree)

        @arrow_udf("long")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            return pa.array(
                tree_bc.value.leaves_of(
                    *to_padded_matrices(batch, width=tree_bc.value.width)
                )
            )

        df = prepare_candidates(df, leaf=assign_leaf("embedding"))
        counts = df.groupBy("leaf").count().toArrow()
        sizes = np.zeros(len(tree.centres), int)
        sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        return cls(tree, sizes, df)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        sample_queries: int = 400,
    ) -> Calibration:
        """Increase the probe count until a sample of queries reaches the target ``recall``.

        The measured recall must exceed the target by two standard errors, so that it generalizes
        to queries outside the sample.
        """
        with scratch_scope():
            sample = store(
                _sample_by_hash(
                    prepare_queries(_drop_zero_vectors(queries)), sample_queries
                )
            )
            ground_truth = store(
                search_in_tiles(sample, self.rows, k, TILE_ROWS, FAN_IN)
            )
            neighbours = self.rows.join(ground_truth, "vec_id", "left_semi")
            neighbour_leaves = neighbours.groupBy("vec_id").agg(
                F.min("leaf").alias("leaf")
            )
            target_leaves = (
                ground_truth.join(neighbour_leaves, "vec_id")
                .groupBy("query_id")
                .agg(collect_list("leaf"))
            )
            eval_set = sample.join(
                target_leaves.toDF("vec_id", "leaves"), "vec_id"
            ).toArrow()

        probe_ranks, (vectors,) = [], to_padded_matrices(
            eval_set["embedding"], width=self.tree.width
        )
        for query, leaves in zip(vectors, eval_set["leaves"].to_pylist()):
            nonempty_leaves = (
                leaf for leaf in self.tree.best_bins(query) if self.sizes[leaf]
            )
            rank_by_leaf = {leaf: rank for rank, leaf in enumerate(nonempty_leaves)}
            probe_ranks.append(np.array([rank_by_leaf[leaf] for leaf in leaves]))
        num_probes, num_leaves = 1, int(np.count_nonzero(self.sizes))
        while probe_ranks and num_probes < num_leaves:
            recalls = np.array([np.mean(ranks < num_probes) for ranks in probe_ranks])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                return Calibration(num_probes, num_leaves, float(recalls.mean()))
            num_probes = math.ceil(num_probes * _PROBE_GROWTH_FACTOR)
        return Calibration(num_leaves, num_leaves, 1.0)

    def search(
        self,
        queries: DataFrame,
        k: int,
        num_probes: int,
        tile_rows: int = TILE_ROWS,
        fan_in: int = FAN_IN,
    ) -> DataFrame:
        """Return the top ``k`` rows from each query's probed leaves, ranked as in exact search.

        Scores are exact inner products in double precision. A query probes beyond ``num_probes``
        leaves until it has more than ``k`` candidates. Small leaves share a shard of at most
        ``tile_rows`` rows, large leaves span several, and each shard's queries are split into
        blocks of that size.
        """
        balanced_shard_rows = max(
            _MIN_SHARD_ROWS,
            compute_num_partitions(self.sizes.sum(), get_shuffle_partitions(queries)),
        )
        layout = _ShardLayout(
            self.tree,
            self.sizes,
            lengths_to_offsets(self.sizes),
            min(tile_rows, balanced_shard_rows),
        )
        layout_bc = self.rows.sparkSession.sparkContext.broadcast(layout)

        @arrow_udf("long")
        def assign_shard(leaves: pa.Array, hashes: pa.Array) -> pa.Array:
            return pa.array(
                layout_bc.value.shard_of(leaves.to_numpy(), hashes.to_numpy())
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    yield layout_bc.value.probes(
                        batch.slice(start, _QUERY_BATCH_SIZE), num_probes, k
                    )

        schema = "vec_id long, embedding array<double>, shard long, leaves array<int>"
        # Queries are small but compute-heavy, so file size is a poor guide to parallelism.
        queries = prepare_queries(_drop_zero_vectors(queries)).repartition(
            get_shuffle_partitions(queries), "vec_id"
        )
        probes = store(queries.mapInArrow(route_queries, schema))
        block_counts = store(
            probes.groupBy("shard").agg(ceil(count("*") / tile_rows).alias("blocks"))
        )
        query_df = probes.join(block_counts, "shard")
        query_df = query_df.withColumn(
            "block", assign_partition("vec_id", col("blocks"))
        ).drop("blocks")
        candidate_df = self.rows.withColumn(
            "shard", assign_shard("leaf", xxhash64("row"))
        )
        candidate_df = candidate_df.join(block_counts, "shard").withColumn(
            "block", explode_partition_ids(col("blocks"))
        )
        tiles = query_df.groupBy("shard", "block").cogroup(
            candidate_df.groupBy("shard", "block")
        )
        partial_top_k = tiles.applyInArrow(
            lambda block, shard: _search_leaves(block, shard, k), top_k_schema("double")
        )
        return merge_top_k(partial_top_k, k, layout.shards, fan_in)


def approximate_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, recall: float = 0.95
) -> DataFrame:
    """Index the candidates, calibrate for ``recall``, and search for every query.

    Output columns, tie-breaking and duplicate id handling match
    :func:`viewmill.llm.exact_search.exact_top_k`.
    """
    index = VectorIndex.build(candidates)
    return index.search(queries, k, index.calibrate(queries, k, recall).visits)


@dataclass(frozen=True, eq=False)
class _ShardLayout:
    """Partitioning of the rows, ordered by leaf, into shards of ``shard_rows`` rows."""

    tree: KMeansTree
    sizes: np.ndarray
    bounds: np.ndarray
    shard_rows: int

    @property
    def shards(self) -> int:
        return math.ceil(self.bounds[-1] / self.shard_rows)

    def shard_of(self, leaves: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (self.bounds[leaves] + hashes % self.sizes[leaves]) // self.shard_rows

    def probes(
        self, queries: pa.RecordBatch, num_probes: int, k: int
    ) -> pa.RecordBatch:
        """Return one row per query and probed shard, with the ``leaves`` to probe in that shard."""
        sizes, routes = self.sizes.tolist(), {}
        first_shards = (self.bounds[:-1] // self.shard_rows).tolist()
        last_shards = ((self.bounds[1:] - 1) // self.shard_rows).tolist()
        for row, query in enumerate(
            *to_padded_matrices(queries["embedding"], width=self.tree.width)
        ):
            num_candidates = 0
            nonempty_leaves = (
                leaf for leaf in self.tree.best_bins(query) if sizes[leaf]
            )
            for rank, leaf in enumerate(nonempty_leaves):
                if rank >= num_probes and num_candidates > k:
                    break
                num_candidates += sizes[leaf]
                for shard in range(first_shards[leaf], last_shards[leaf] + 1):
                    routes.setdefault((row, shard), []).append(leaf)
        rows, shards = np.array(list(routes), np.int64).reshape(-1, 2).T
        leaves = pa.array(list(routes.values()), pa.list_(pa.int32()))
        probes = queries.take(rows).append_column("shard", pa.array(shards))
        return probes.append_column("leaves", leaves)


def _search_leaves(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Compute a shard's top ``k``, scoring each leaf against only the queries that probe it."""
    shard = shard.sort_by("leaf")
    leaf_ids = shard["leaf"].to_numpy()
    columns_by_leaf = {leaf_ids[columns.start]: columns for columns in runs(leaf_ids)}

    def score_leaves(
        batch_slice: slice, query_matrix: np.ndarray, shard_matrix: np.ndarray
    ) -> np.ndarray:
        probed_leaves = queries["leaves"][batch_slice].combine_chunks()
        order = np.argsort(probed_leaves.flatten().to_numpy(), kind="stable")
        leaves = probed_leaves.flatten().to_numpy()[order]
        query_rows = np.repeat(
            np.arange(len(query_matrix)), probed_leaves.value_lengths().to_numpy()
        )[order]
        scores = np.full((len(query_matrix), len(shard_matrix)), -np.inf)
        for run in runs(leaves):
            if columns := columns_by_leaf.get(leaves[run.start]):
                scores[query_rows[run], columns] = (
                    query_matrix[query_rows[run]] @ shard_matrix[columns].T
                )
        return scores

    return compute_shard_top_k(queries, shard, k, score_leaves)


def _drop_zero_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        "vec_id", col("embedding").cast("array<double>").alias("embedding")
    )
    return vectors.filter(exists("embedding", lambda component: component != 0))


def _sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, pre-filtering to keep the final sort small."""
    row_hash = xxhash64("vec_id", "embedding")
    sampled = df.filter(pmod(row_hash, lit(max(1, df.count()))) < max_rows)
    return (
        sampled.select("vec_id", "embedding")
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )
