"""SentencePiece encoding and decoding. Large documents are encoded in parallel across tasks.

See :mod:`viewmill.llm.piece_lattice` for the transfer matrices and the max-plus scan.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    crc32,
    flatten,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from viewmill.llm.arrays import lengths_to_offsets, rebatch
from viewmill.llm.jobs import expose_package, store, select_texts
from viewmill.llm.piece_lattice import find_best_path, load_model
from viewmill.operators.skew import get_shuffle_partitions

_DECODE_BATCH_SIZE = 256
_CHUNK_TEXT_COLUMNS = ("before", "body", "after")
_DOCUMENT_KEY_SCHEMA = "doc_id long, text_crc32 long"


def encode_pieces(
    docs: DataFrame, model_path: str, chunk_chars: int = 16_384
) -> DataFrame:
    """Tokenize texts, returning ``doc_id``, ``text_crc32`` and token ``ids`` for each input row.

    The checksum lets callers verify decoding. Null and empty texts have no token ids, and duplicate
    rows or document ids are encoded separately. A single-chunk text has only one state at each end,
    so it is encoded in its input partition; only longer texts are shuffled. ``chunk_chars`` does
    not affect the resulting ids.
    """
    model_bytes = _broadcast_model(docs.sparkSession, model_path)

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = load_model(model_bytes.value)
        for batch in rebatch(batches, "text"):
            normalized_texts = map(model.normalize, batch["text"].to_pylist())
            ids = _to_id_list_array(
                [model.trace("", text, "", 0, 0) for text in normalized_texts]
            )
            yield batch.drop_columns("text").append_column("ids", ids)

    texts = select_texts(docs).withColumn(
        "text_crc32", crc32(col("text").cast("binary"))
    )
    is_long = length("text") > chunk_chars
    encoded_short = texts.filter(~is_long).mapInArrow(
        encode_short_texts, f"{_DOCUMENT_KEY_SCHEMA}, ids array<int>"
    )
    return encoded_short.unionByName(
        _encode_in_chunks(texts.filter(is_long), model_bytes, chunk_chars)
    )


def decode_pieces(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """Decode a column of token id arrays to text, preserving nulls.

    This is the inverse of :func:`encode_pieces` except for the model's normalization, which causes
    the character U+2581 to decode as a space.
    """
    model_bytes = _broadcast_model(spark, model_path)

    @arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        model = load_model(model_bytes.value)
        starts = range(0, len(batch), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [model.decode(batch.slice(start, _DECODE_BATCH_SIZE)) for start in starts]
        )

    return decode_batch(ids)


def _encode_in_chunks(
    texts: DataFrame, model_bytes: Broadcast, chunk_chars: int
) -> DataFrame:
    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = load_model(model_bytes.value)
        for batch in rebatch(batches, "text"):
            chunks = [
                (row_index, chunk_index, *chunk)
                for row_index, text in enumerate(batch["text"].to_pylist())
                for chunk_index, chunk in enumerate(model.chunks(text, chunk_chars))
            ]
            row_indices, *columns = map(pa.array, zip(*chunks))
            doc_keys = batch.drop_columns("text").take(row_indices)
            names = [*doc_keys.schema.names, "chunk", *_CHUNK_TEXT_COLUMNS]
            yield pa.record_batch([*doc_keys.columns, *columns], names)

    @arrow_udf("array<array<double>>")
    def compute_transfer_matrices(chunks: pa.Array) -> pa.Array:
        model = load_model(model_bytes.value)
        matrices = [list(model.transfer_matrix(**chunk.as_py())) for chunk in chunks]
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    def find_boundary_states(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("chunk")
        arrow_matrices = (matrix.values for matrix in chunks["matrix"])
        states = find_best_path(
            [m.flatten().to_numpy().reshape(len(m), -1) for m in arrow_matrices]
        )
        state_columns = {"left": states[:-1], "right": states[1:]}
        return pa.table(
            {"row": chunks["row"], "chunk": chunks["chunk"], **state_columns}
        )

    @arrow_udf("array<int>")
    def encode_chunks(chunks: pa.Array) -> pa.Array:
        return _to_id_list_array(
            [load_model(model_bytes.value).trace(**chunk.as_py()) for chunk in chunks]
        )

    # Row ids are nondeterministic across recomputations, so materialize them before any shuffle.
    texts_with_row_id = texts.withColumn("row", monotonically_increasing_id())
    schema = f"{_DOCUMENT_KEY_SCHEMA}, row long, chunk long, before string, body string, after string"
    chunks = store(texts_with_row_id.mapInArrow(split_into_chunks, schema))
    chunks = chunks.repartition(get_shuffle_partitions(texts), "row", "chunk")

    matrix = compute_transfer_matrices(struct(*_CHUNK_TEXT_COLUMNS)).alias("matrix")
    matrices = chunks.select("row", "chunk", matrix).groupBy("row")
    states = store(
        matrices.applyInArrow(
            find_boundary_states, "row long, chunk long, left long, right long"
        )
    )

    ids = encode_chunks(struct(*_CHUNK_TEXT_COLUMNS, "left", "right"))
    encoded_chunks = chunks.join(states, ["row", "chunk"]).withColumn("ids", ids)
    merged_ids = flatten(sort_array(collect_list(struct("chunk", "ids")))["ids"]).alias(
        "ids"
    )
    return (
        encoded_chunks.groupBy("row", "doc_id", "text_crc32")
        .agg(merged_ids)
        .drop("row")
    )


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    expose_package(spark)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def _to_id_list_array(rows: Sequence[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(ids) for ids in rows])
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows, dtype=np.int32))
