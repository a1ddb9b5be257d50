"""Near-duplicate detection using weighted MinHash LSH, verified by weighted Jaccard similarity.

Exact duplicates are merged first, so all later steps operate on distinct texts. LSH buckets are
never expanded into all pairs. Each text is first compared with one leader, which resolves a large
cluster of near-duplicates in linear time. Only texts left in different groups are then compared
with each other, in bounded tiles that emit only the edges that merge two groups. No edge that could
change a cluster is skipped. The number of these pairs is quadratic in cluster size, so a matrix
product prunes those that cannot reach the threshold, and only the rest are verified individually.
Joins on digest, bucket, comparison set (``contest``) or cluster are salted, since any of these keys
can be heavily skewed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from viewmill.llm.arrays import (
    BATCH_BYTES,
    HashLookup,
    pack,
    rebatch,
    find_run_starts,
    runs,
    unpack,
)
from viewmill.llm.jobs import (
    explode_partition_ids,
    keeping_only_the_result,
    compute_num_partitions,
    assign_partition,
    store,
    select_texts,
    text_or_empty,
)
from viewmill.llm.weighted_minhash import (
    WeightedMinHash,
    WeightedSet,
    compute_overlap_upper_bounds,
    weighted_jaccard,
)
from viewmill.operators.graph import find_component_roots
from viewmill.operators.skew import salted_join

_SHINGLE_COUNT_SCHEMA = "block long, slot long, hashes binary, counts binary"
_CANDIDATE_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "text": pa.string(),
        "size": pa.int64(),
        "holders": pa.binary(),
        "buckets": pa.list_(pa.int64()),
        "sketch": pa.binary(),
    }
)
_EDGE_COLUMNS = ["text_id", "challenger"]
_TEXTS_PER_BLOCK = 512
_PAIRS_PER_TEXT_THRESHOLD = 4
_FLOAT_TOLERANCE = 1e-9


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: WeightedMinHash = WeightedMinHash(),
    block_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum ``doc_id`` in its cluster.

    Two texts share an edge if their weighted Jaccard similarity meets the threshold, and clusters
    are the connected components. Null, empty and blank texts form a single cluster. ``class_id`` is
    null only if every ``doc_id`` in the cluster is null. ``block_bytes`` controls how much text a
    task holds in memory at once and does not affect the result.
    """
    doc_digests = store(
        select_texts(docs).select("doc_id", _text_digest().alias("digest"))
    )
    clusters = _cluster_by_digest(docs, minhash, block_bytes)
    return salted_join(doc_digests, clusters, ["digest"]).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, minhash: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Keep exactly one unchanged row per cluster, choosing one with the minimum ``doc_id``."""
    clusters = _cluster_by_digest(docs, minhash, BATCH_BYTES)
    canonical_keys = clusters.where("is_first").select(
        struct("class_id", "digest").alias("key")
    )
    key = struct(
        col("doc_id").cast("long").alias("class_id"), _text_digest().alias("digest")
    )
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return keyed_docs.join(canonical_keys, "key", "left_semi").select("row.*")


def _text_digest() -> Column:
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


@keeping_only_the_result
def _cluster_by_digest(
    docs: DataFrame, minhash: WeightedMinHash, block_bytes: int
) -> DataFrame:
    """Return ``digest`` and ``class_id`` per distinct text; ``is_first`` flags canonical texts."""
    texts = _deduplicate_texts(docs, block_bytes)
    total, total_bytes = texts.agg(count("*"), F.sum("size")).first()
    shared_shingles = _count_shared_shingles(
        texts, minhash, compute_num_partitions(total_bytes, 2 * block_bytes)
    )
    candidates = _select_candidates(texts, shared_shingles, minhash, total)

    def find_edges(contests: DataFrame) -> DataFrame:
        return _links(store(contests), candidates, minhash, total, block_bytes)

    members = _get_bucket_members(candidates)
    leader_edges = find_edges(_plan_leader_comparisons(members))
    cross_group_edges = find_edges(_plan_remaining_comparisons(members, leader_edges))
    roots = store(find_component_roots(leader_edges.union(cross_group_edges))).toDF(
        "text_id", "root"
    )

    sort_key = struct(col("doc_id").isNull().alias("is_null"), "doc_id", "digest")
    assignments = texts.select("text_id", sort_key.alias("own")).join(
        roots, "text_id", "left"
    )
    assignments = store(
        assignments.select("own", coalesce("root", "text_id").alias("root"))
    )
    canonical_keys = store(assignments.groupBy("root").agg(F.min("own").alias("first")))
    return salted_join(assignments, canonical_keys, ["root"]).select(
        "own.digest",
        col("first.doc_id").alias("class_id"),
        (col("own.digest") == col("first.digest")).alias("is_first"),
    )


def _deduplicate_texts(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return distinct texts with their minimum ``doc_id``, a ``text_id`` and a bounded ``block``."""

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            rebatch(batches, "text", block_bytes), first_block_id
        ):
            yield batch.append_column("block", pa.array(np.full(len(batch), block_id)))

    by_digest = select_texts(docs).groupBy(_text_digest().alias("digest"))
    texts = by_digest.agg(F.min("doc_id").alias("doc_id"), first("text").alias("text"))
    blocks = texts.mapInArrow(
        assign_block_ids, "digest binary, doc_id long, text string, block long"
    )
    size = octet_length("text").cast("long") + 1
    return store(
        blocks.withColumns({"size": size, "text_id": monotonically_increasing_id()})
    )


def _count_shared_shingles(
    texts: DataFrame, minhash: WeightedMinHash, num_slots: int
) -> DataFrame:
    """Return each block's shingles that occur in multiple texts, with exact document frequencies.

    Counts are pre-aggregated, so even the most frequent shingle is shuffled only once per block.
    They are packed into one row per block and hash range (``slot``).
    """

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in runs(batch["block"].to_numpy()):
                hashes_per_text = [
                    hashes for hashes, _ in minhash.shingles(batch["text"][rows])
                ]
                hashes, counts = np.unique(
                    np.concatenate(hashes_per_text), return_counts=True
                )
                slot_ids = (hashes >> np.uint64(33)).view(np.int64) * num_slots >> 31
                offsets = np.append(find_run_starts(slot_ids), len(hashes))
                yield pa.record_batch(
                    {
                        "block": pa.repeat(
                            batch["block"][rows.start], len(offsets) - 1
                        ),
                        "slot": slot_ids[offsets[:-1]],
                        "hashes": pack(hashes, offsets),
                        "counts": pack(counts.astype(np.int32), offsets),
                    }
                )

    def merge_counts(slot: pa.Table) -> pa.Table:
        hashes, offsets = unpack(slot["hashes"], "u8")
        block_counts = unpack(slot["counts"], "i4")[0]
        sorted_hashes = np.sort(hashes)
        cross_block_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        shared_hashes = np.sort(
            np.concatenate([cross_block_hashes, hashes[block_counts > 1]])
        )
        shared_indices, shingle_ids = HashLookup(
            shared_hashes[find_run_starts(shared_hashes)]
        ).find(hashes)
        counts = np.bincount(shingle_ids, block_counts[shared_indices]).astype(np.int64)
        offsets = np.searchsorted(shared_indices, offsets)
        columns = [
            pack(hashes[shared_indices], offsets),
            pack(counts[shingle_ids], offsets),
        ]
        result = pa.table([slot["block"], slot["slot"], *columns], slot.column_names)
        return result.filter(np.diff(offsets) > 0)

    partial_counts = texts.select("block", "text").mapInArrow(
        count_per_block, _SHINGLE_COUNT_SCHEMA
    )
    return store(
        partial_counts.groupBy("slot").applyInArrow(merge_counts, _SHINGLE_COUNT_SCHEMA)
    )


def _select_candidates(
    texts: DataFrame, shared_shingles: DataFrame, minhash: WeightedMinHash, total: int
) -> DataFrame:
    """Select possible near-duplicates, with shingle document frequencies (``holders``) and buckets.

    A text's similarity to any other is bounded by the fraction of its weight in shared shingles.
    """

    def compute_signatures(block: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        hashes, indices = np.unique(
            unpack(shingle_counts["hashes"], "u8")[0], return_index=True
        )
        counts = unpack(shingle_counts["counts"], "i8")[0][indices]
        rows = []
        if not len(hashes):
            return _CANDIDATE_SCHEMA.empty_table()
        lookup = HashLookup(hashes)
        threshold = minhash.threshold - _FLOAT_TOLERANCE
        for row, (text_hashes, term_freqs) in enumerate(
            minhash.shingles(block["text"])
        ):
            shared_indices, indices = lookup.find(text_hashes)
            # One occurrence of a shared shingle never outweighs a shingle unique to this text.
            max_shared_weight = term_freqs[shared_indices].sum()
            if max_shared_weight < threshold * (
                max_shared_weight + len(text_hashes) - len(shared_indices)
            ):
                continue
            doc_freqs = np.ones(len(text_hashes), np.int64)
            doc_freqs[shared_indices] = counts[indices]
            weights = minhash.weights(term_freqs, doc_freqs, total)
            if weights[shared_indices].sum() >= threshold * weights.sum():
                signature = minhash.signature(text_hashes, weights)
                rows.append(
                    {
                        **block.slice(row, 1).to_pylist()[0],
                        "holders": doc_freqs.tobytes(),
                        "buckets": minhash.buckets(signature),
                        "sketch": minhash.sketch(signature).tobytes(),
                    }
                )
        return pa.Table.from_pylist(rows, _CANDIDATE_SCHEMA)

    blocks = texts.select("block", "text_id", "text", "size").groupBy("block")
    cogrouped = blocks.cogroup(shared_shingles.groupBy("block"))
    return store(
        cogrouped.applyInArrow(compute_signatures, from_arrow_schema(_CANDIDATE_SCHEMA))
    )


def _get_bucket_members(contenders: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple texts, along with the bucket size (``crowd``)."""
    entries = contenders.select("text_id", "size", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("crowd"))
    return store(
        salted_join(entries, store(bucket_sizes.where(col("crowd") > 1)), ["bucket"])
    )


def _plan_leader_comparisons(members: DataFrame) -> DataFrame:
    """Pair each text with a leader: the member of its buckets with the largest total bucket size."""
    scores = members.groupBy("text_id").agg(F.sum("crowd").alias("standing"))
    leader = F.max(struct("standing", "text_id", "size")).alias("claim")
    bucket_leaders = store(
        members.join(scores, "text_id").groupBy("bucket").agg(leader)
    )
    text_leaders = salted_join(members, bucket_leaders, ["bucket"]).groupBy(
        "text_id", "size"
    )
    text_leaders = text_leaders.agg(F.max("claim").alias("claim")).where(
        "text_id <> claim.text_id"
    )
    pair = array(struct("text_id", "size"), struct("claim.text_id", "claim.size"))
    comparisons = text_leaders.select(
        col("claim.text_id").alias("contest"), inline(pair)
    ).distinct()
    return comparisons.withColumns(
        {"group": col("text_id"), "challenges": col("text_id") == col("contest")}
    )


def _plan_remaining_comparisons(
    members: DataFrame, leader_edges: DataFrame
) -> DataFrame:
    """Plan comparisons of texts outside a bucket's largest group with the rest of the bucket.

    The largest group is never compared with itself. Buckets with the same largest group are merged
    into one comparison set, so a cluster's texts are not shuffled once per band.
    """
    assignments = members.join(leader_edges.toDF("text_id", "group"), "text_id", "left")
    assignments = store(assignments.withColumn("group", coalesce("group", "text_id")))
    group_sizes = assignments.groupBy("bucket", "group").count().groupBy("bucket")
    largest_group = F.max(struct("count", "group"))["group"].alias("contest")
    mixed_buckets = store(
        group_sizes.agg(largest_group, count("*").alias("groups")).where(
            col("groups") > 1
        )
    )
    comparisons = salted_join(assignments, mixed_buckets, ["bucket"]).select(
        "contest", "text_id", "size", "group"
    )
    return comparisons.distinct().withColumn(
        "challenges", col("group") != col("contest")
    )


def _links(
    contests: DataFrame,
    contenders: DataFrame,
    minhash: WeightedMinHash,
    total: int,
    block_bytes: int,
) -> DataFrame:
    """Return verified edges (``text_id``, ``challenger``) between groups in each comparison set.

    Within a set (``contest``), rows flagged by ``challenges`` are queries and all rows are targets.
    Large sets are split into cells of one query block and one target block, and small cells are
    combined into tiles of that size.
    """
    effective_size = greatest("size", lit(block_bytes // _TEXTS_PER_BLOCK))
    grid_sizes = contests.groupBy("contest").agg(
        ceil(F.sum(when(col("challenges"), effective_size)) / block_bytes).alias(
            "rows"
        ),
        ceil(F.sum(effective_size) / block_bytes).alias("columns"),
    )
    comparisons = salted_join(contests, store(grid_sizes), ["contest"])

    def assign_cells(
        df: DataFrame, partition_axis: str, replication_axis: str
    ) -> DataFrame:
        partitioned = df.withColumn(
            partition_axis, assign_partition("text_id", col(partition_axis))
        )
        return partitioned.withColumn(
            replication_axis, explode_partition_ids(col(replication_axis))
        )

    queries = assign_cells(comparisons.where("challenges"), "rows", "columns")
    targets = assign_cells(
        comparisons.withColumn("challenges", lit(False)), "columns", "rows"
    )
    cell = xxhash64("contest", "rows", "columns").alias("cell")
    assignments = queries.unionByName(targets)
    assignments = store(
        assignments.select(
            cell, "text_id", "group", "challenges", effective_size.alias("load")
        )
    )
    num_tiles = compute_num_partitions(
        assignments.agg(F.sum("load")).first()[0], block_bytes
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = _find_tile_edges(tile.sort_by("cell"), minhash, total)
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), _EDGE_COLUMNS
        )

    tiled = assignments.join(contenders, "text_id").withColumn(
        "tile", pmod("cell", lit(num_tiles))
    )
    return store(
        tiled.groupBy("tile").applyInArrow(verify_tile, "text_id long, challenger long")
    )


def _find_tile_edges(
    tile: pa.Table, minhash: WeightedMinHash, total: int
) -> Iterator[tuple[int, int]]:
    """Yield verified edges, trying the closest sketches first and skipping already merged pairs."""
    counts, offsets = unpack(tile["holders"], "i8")
    shingles = minhash.shingles(tile["text"])
    doc_freqs_per_text = np.split(counts, offsets[1:-1])
    weighted_sets = [
        (hashes, minhash.weights(term_freqs, doc_freqs, total))
        for (hashes, term_freqs), doc_freqs in zip(shingles, doc_freqs_per_text)
    ]
    ids = tile["text_id"].to_numpy()
    is_query = tile["challenges"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    sketches = unpack(tile["sketch"], "u1")[0].reshape(len(tile), -1)
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )

    for cell in runs(tile["cell"].to_numpy()):
        indices = np.arange(cell.start, cell.stop)
        sides = indices[is_query[cell]], indices[~is_query[cell]]
        for query, targets in _prune_candidate_pairs(
            *sides, weighted_sets, doc_freqs_per_text, minhash.threshold
        ):
            targets = targets[groups[targets] != groups[query]]
            targets = targets[(buckets[targets] == buckets[query]).any(axis=1)]
            hamming_distances = (sketches[targets] != sketches[query]).sum(axis=1)
            num_candidates = np.count_nonzero(
                hamming_distances <= minhash.max_disagreements
            )
            for target in targets[
                np.argsort(hamming_distances, kind="stable")[:num_candidates]
            ]:
                if groups[target] == groups[query]:
                    continue
                if (
                    weighted_jaccard(weighted_sets[query], weighted_sets[target])
                    >= minhash.threshold - _FLOAT_TOLERANCE
                ):
                    groups[indices[groups[cell] == groups[target]]] = groups[query]
                    yield ids[target], ids[query]


def _prune_candidate_pairs(
    queries: np.ndarray,
    targets: np.ndarray,
    weighted_sets: list[WeightedSet],
    holders: list[np.ndarray],
    threshold: float,
) -> list[tuple[int, np.ndarray]]:
    """Pair each query with its targets, pruning those that cannot reach the threshold."""
    sides = queries, targets
    if len(queries) * len(targets) <= _PAIRS_PER_TEXT_THRESHOLD * sum(map(len, sides)):
        return [(query, targets) for query in queries]

    def get_shared_shingles(index: int) -> WeightedSet:
        (hashes, weights), is_shared = weighted_sets[index], holders[index] > 1
        return hashes[is_shared], weights[is_shared]

    max_overlaps = compute_overlap_upper_bounds(
        *([get_shared_shingles(i) for i in side] for side in sides)
    )
    total_weights = np.add.outer(
        *([weighted_sets[i][1].sum() for i in side] for side in sides)
    )
    is_candidate = max_overlaps >= (threshold - 2 * _FLOAT_TOLERANCE) * (
        total_weights - max_overlaps
    )
    return [
        (query, targets[mask])
        for query, mask in zip(queries, is_candidate)
        if mask.any()
    ]
