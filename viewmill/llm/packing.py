"""Pack documents into training sequences by power-of-two decomposition.

A document of 4,096 + 1,024 + 5 tokens becomes sequences of 4,096, 1,024, 4 and 1 tokens. Sequences
are bucketed by length and full batches are sampled from a bucket, so there is no padding and no
sequence spans documents (Pouransari et al., "Dataset decomposition", NeurIPS 2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from viewmill.llm.arrays import lengths_to_offsets, pack, rebatch, unpack
from viewmill.llm.jobs import add_global_offsets, range_partition_by_id, store
from viewmill.llm.tokens import TOKEN_ID_DTYPE, DocumentTokenizer

_PIECE_SCHEMA = "sequence_id long, doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_sequences(
    docs: DataFrame, tokenizer: DocumentTokenizer, max_length: int = 4096
) -> DataFrame:
    """Split each document into sequences with power-of-two lengths, longest first.

    Returns one row per sequence: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, and its token ``ids`` as little-endian 32-bit integers. ``sequence_id`` is
    zero-based and ordered by ``length``, ``doc_id`` and ``start``, so each bucket is a contiguous
    range of ids.

    A null or empty text produces one sequence containing the end token. Duplicate rows are packed
    separately, and a null ``doc_id`` sorts first. Tokens are never shuffled between partitions,
    regardless of bucket size.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    lengths = max_length >> np.arange(max_length.bit_length())

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(len(lengths), np.int64)
        for batch in rebatch(batches, "text"):
            token_ids, doc_offsets = unpack(
                tokenizer.encode(batch["text"]), TOKEN_ID_DTYPE
            )
            doc_tokens = np.diff(doc_offsets)
            seq_counts = doc_tokens[:, None] // lengths
            seq_counts[:, 1:] %= 2
            rows, buckets = np.divmod(
                np.repeat(np.arange(seq_counts.size), seq_counts.ravel()), len(lengths)
            )
            seq_offsets = lengths_to_offsets(lengths[buckets])
            local_ids = np.empty(len(rows), np.int64)
            for bucket, count in enumerate(seq_counts.sum(axis=0)):
                local_ids[buckets == bucket] = bucket_counts[bucket] + np.arange(count)
                bucket_counts[bucket] += count
            yield pa.record_batch(
                {
                    "sequence_id": local_ids,
                    "doc_id": batch["doc_id"].take(rows),
                    "start": seq_offsets[:-1] - doc_offsets[rows],
                    "length": lengths[buckets],
                    "doc_tokens": doc_tokens[rows],
                    "ids": pack(token_ids, seq_offsets),
                }
            )

    sequences = range_partition_by_id(docs).mapInArrow(decompose, _PIECE_SCHEMA)
    materialized = store(sequences.withColumn("part", spark_partition_id()))
    return add_global_offsets(
        materialized, ["length", "part"], lit(1), "sequence_id"
    ).select(*sequences.columns)
