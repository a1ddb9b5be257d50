"""A compact binary format for a tokenized corpus.

Token ids are replaced by their frequency rank, most frequent first, so that most take one byte in
:mod:`viewmill.llm.varbyte`. All numbers are little-endian. The output directory contains:

``ranking.u32``
    The token id for each rank.
``tokens-<start>-<attempt>.svb``
    Frames of whole documents in ascending ``doc_id`` order. A frame has a header (:data:`_HEADER`),
    then each document's id (8 bytes), token count (4) and null-id flag (1) in columnar layout,
    followed by the control bytes and the data bytes.
``frames.parquet``
    A manifest with the ``file``, byte ``offset``, byte ``size`` and first token ``start`` per frame.

Each task attempt writes its own files, and Spark commits the manifest last. Readers only load
frames listed in the manifest, so orphaned files from a lost executor are never read.
"""

import struct
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from viewmill.llm import varbyte
from viewmill.llm.arrays import lengths_to_offsets, pack, rebatch, runs, unpack
from viewmill.llm.jobs import (
    add_global_offsets,
    expose_package,
    range_partition_by_id,
    store,
)
from viewmill.llm.tokens import TOKEN_ID_DTYPE, DocumentTokenizer
from viewmill.operators.skew import get_shuffle_partitions
from viewmill.sources.filesystem import qualify_path
from viewmill.sources.scratch import scratch_scope
from viewmill.sources.tables import require_absent

# Magic bytes, global token offset, document count, CRC32 of the frame body.
_HEADER = struct.Struct("<8sQII")
_MAGIC = b"SVBTOK01"
_RANKING = "ranking.u32"
_FRAMES = "frames.parquet"
_TOKENIZED_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame, tokenizer: DocumentTokenizer, output_dir: str
) -> None:
    """Tokenize documents once and write them to a new directory accessible to all executors.

    Null or empty text yields only the end-of-document token. Duplicate rows are preserved, and a
    null ``doc_id`` sorts first. Empty input produces a valid directory with no frames.
    """
    spark = docs.sparkSession
    require_absent(spark, output_dir)
    uri = qualify_path(spark, output_dir)
    with scratch_scope():
        tokenized = _tokenize_in_order(docs, tokenizer)
        ranking = _rank_ids_by_frequency(tokenized)
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{_RANKING}") as file:
            file.write(ranking.tobytes())
        manifest = add_global_offsets(
            tokenized, ["part"], col("n_tokens"), "start"
        ).mapInArrow(
            lambda batches: _write_frames(batches, uri, ranking),
            "file string, offset long, size long, start long",
        )
        manifest.write.parquet(f"{output_dir}/{_FRAMES}")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of packed 32-bit integers. A corrupt frame fails the read.
    """
    expose_package(spark)
    uri = qualify_path(spark, input_dir)

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        with fs.open_input_stream(f"{path}/{_RANKING}") as file:
            ranking = np.frombuffer(file.read(), TOKEN_ID_DTYPE)
        for batch in batches:
            for frame in batch.to_pylist():
                with fs.open_input_file(f"{path}/{frame['file']}") as file:
                    yield decode_frame(
                        file.read_at(frame["size"], frame["offset"]), ranking
                    )

    manifest = spark.read.parquet(f"{input_dir}/{_FRAMES}")
    return manifest.repartition(get_shuffle_partitions(manifest)).mapInArrow(
        read_frames, _TOKENIZED_DOCUMENT_SCHEMA
    )


def decode_frame(frame: bytes, ranking: np.ndarray) -> pa.RecordBatch:
    """Decode a frame into documents. A data loader can call this without a Spark session."""
    magic, start, num_docs, checksum = _HEADER.unpack_from(frame)
    body = np.frombuffer(frame, np.uint8, offset=_HEADER.size)
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a frame of a token file is damaged")
    doc_ids, lengths, is_null, encoded = np.split(
        body, [8 * num_docs, 12 * num_docs, 13 * num_docs]
    )
    offsets = lengths_to_offsets(lengths.view("<u4"))
    control, data = np.split(encoded, [(offsets[-1] + 3) // 4])
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pack(
                ranking.take(varbyte.decode(control, data, offsets[-1])), offsets
            ),
        }
    )


def _encode_frame(documents: pa.RecordBatch, rank_by_id: np.ndarray) -> bytes:
    ids, offsets = unpack(documents["ids"], TOKEN_ID_DTYPE)
    columns = [
        documents["doc_id"].fill_null(0).to_numpy().astype("<i8"),
        np.diff(offsets).astype("<u4"),
        documents["doc_id"].is_null().to_numpy(zero_copy_only=False),
        *varbyte.encode(rank_by_id.take(ids)),
    ]
    body = b"".join(column.tobytes() for column in columns)
    start = documents["start"][0].as_py()
    return _HEADER.pack(_MAGIC, start, len(documents), zlib.crc32(body)) + body


def _tokenize_in_order(docs: DataFrame, tokenizer: DocumentTokenizer) -> DataFrame:
    """Tokenize and materialize range-partitioned documents, with ``start`` relative to ``part``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in rebatch(batches, "text"):
            ids = tokenizer.encode(batch["text"])
            offsets = start + unpack(ids, TOKEN_ID_DTYPE)[1]
            start = offsets[-1]
            columns = {"start": offsets[:-1], "n_tokens": np.diff(offsets), "ids": ids}
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    tokenized = range_partition_by_id(docs).mapInArrow(
        tokenize, _TOKENIZED_DOCUMENT_SCHEMA
    )
    return store(tokenized.withColumn("part", spark_partition_id()))


def _rank_ids_by_frequency(tokenized: DataFrame) -> np.ndarray:
    """Collect used ids by descending frequency, then ascending id. Bounded by vocabulary size."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in rebatch(batches, "ids"):
            batch_counts = np.bincount(
                unpack(batch["ids"], TOKEN_ID_DTYPE)[0], minlength=len(counts)
            )
            counts = batch_counts + np.pad(counts, (0, len(batch_counts) - len(counts)))
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partition_counts = tokenized.select("ids").mapInArrow(
        count_ids, "id long, count long"
    )
    totals = partition_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ranked = totals.sort_by([("count", "descending"), ("id", "ascending")])
    return ranked["id"].to_numpy().astype(TOKEN_ID_DTYPE)


def _write_frames(
    batches: Iterator[pa.RecordBatch], uri: str, ranking: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Write one file per contiguous token range in the partition and yield manifest entries."""
    fs, path = FileSystem.from_uri(uri)
    rank_by_id = np.zeros(int(ranking.max(initial=0)) + 1, np.uint32)
    rank_by_id[ranking] = np.arange(len(ranking))
    expected_start = None
    with ExitStack() as stack:
        for documents in _split_contiguous_batches(batches):
            start = documents["start"][0].as_py()
            if start != expected_start:
                stack.close()
                name, offset = f"tokens-{start:020d}-{uuid4().hex[:12]}.svb", 0
                file = stack.enter_context(fs.open_output_stream(f"{path}/{name}"))
            size = file.write(_encode_frame(documents, rank_by_id))
            entry = {"file": name, "offset": offset, "size": size, "start": start}
            yield pa.RecordBatch.from_pylist([entry])
            offset, expected_start = (
                offset + size,
                start + documents["n_tokens"].to_numpy().sum(),
            )


def _split_contiguous_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield frame-sized batches of documents with contiguous token offsets."""
    for batch in rebatch(batches, "ids"):
        base_offsets = (
            batch["start"].to_numpy()
            - lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1]
        )
        for rows in runs(base_offsets):
            yield batch[rows]
