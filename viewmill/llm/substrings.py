"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so the corpus is
sharded by content. The *anchor* of a word window is its minimum n-gram hash, so identical windows
have identical anchors (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Consecutive windows with
the same anchor form a *passage*. Passages are sharded by anchor, and dropped if no other document
has that anchor. Each shard indexes its distinct passages, queries the index with them, and reports
where their matching statistics against earlier documents reach the window length.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    struct,
    xxhash64,
)

from viewmill.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    slice_by_size,
    hash_words,
    join_runs,
    ranges,
    rebatch,
    mix64,
    split_words,
)
from viewmill.llm.fm_index import FmIndex
from viewmill.llm.jobs import (
    keeping_only_the_result,
    compute_num_partitions,
    store,
    select_texts,
    sanitize_utf8,
    text_or_empty,
    replace_text,
)
from viewmill.operators.frames import with_column_computed_once
from viewmill.operators.skew import salted_join, get_shuffle_partitions

# Hot anchors are tracked in a fixed number of hash buckets to bound the broadcast size.
_NUM_ANCHOR_BUCKETS = 1 << 22
_DOCUMENT = ["doc_id", "text_hash"]
_PASSAGE = ["anchor", "digest"]
_MIN_SHARD_WORDS = 20_000
_PASSAGE_BATCH_SIZE = 8_192
_WHITESPACE = " \t\n\v\f\r"
_WORD_AND_SPACE_PATTERN = re.compile(f"[^{_WHITESPACE}]+[{_WHITESPACE}]*")


@keeping_only_the_result
def repeated_spans(
    docs: DataFrame, window: int = 50, shard_words: int = 500_000
) -> DataFrame:
    """Find word ``spans`` (start, end) covered by windows that also occur in a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Returns one row per
    ``doc_id`` and ``text_hash`` with at least one span; spans may overlap. Repeats within a single
    ``doc_id`` and rows with a null ``doc_id`` are ignored. ``shard_words`` bounds the mean index
    size and does not affect the result.
    """
    texts = (
        select_texts(docs)
        .dropna(subset="doc_id")
        .withColumn("text_hash", xxhash64("text"))
    )
    occurrences, passages = _find_shared_passages(texts, window)
    (total_words,) = passages.agg(F.sum("length")).first()
    shard_words = min(
        shard_words,
        max(
            _MIN_SHARD_WORDS,
            compute_num_partitions(total_words, get_shuffle_partitions(docs)),
        ),
    )

    hot_buckets = _find_hot_buckets(passages, shard_words // 2)
    if len(bucket_ids := hot_buckets.toArrow()["slot"].to_numpy()):
        window_occurrences, windows = _find_shared_passages(texts, window, bucket_ids)
        occurrences = _exclude_buckets(occurrences, hot_buckets).unionByName(
            window_occurrences
        )
        passages = _exclude_buckets(passages, hot_buckets).unionByName(windows)
        (total_words,) = passages.agg(F.sum("length")).first()

    num_shards = compute_num_partitions(total_words, shard_words)
    sharded = _with_words(passages, texts).withColumn(
        "shard", pmod("anchor", lit(num_shards))
    )
    matches = sharded.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, window),
        "anchor long, digest long, first_doc long, is_first boolean, begin long, end long",
    )

    applies_to_doc = col("is_first") == (col("doc_id") == col("first_doc"))
    matched = salted_join(occurrences, store(matches), _PASSAGE).filter(applies_to_doc)
    start = col("start") + col("begin")
    end = col("start") + col("end")
    spans = collect_set(struct(start.alias("start"), end.alias("end"))).alias("spans")
    return store(matched).groupBy(*_DOCUMENT).agg(spans)


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, shard_words: int = 500_000
) -> DataFrame:
    """Return the full ``document``, ``n_words``, ``n_removed`` and ``kept_text`` per input row.

    Words in :func:`repeated_spans` are removed along with their trailing whitespace. Text with no
    repeated spans is unchanged; null text stays null and has a word count of zero.
    """
    keyed = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
        struct("*").alias("document"),
    )
    with_spans = keyed.join(
        repeated_spans(docs, window, shard_words), _DOCUMENT, "left"
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    )
    removal_result = remove_spans_udf(sanitize_utf8("document.text"), "spans")
    return with_column_computed_once(with_spans, "cut", removal_result).select(
        "document", "cut.*"
    )


def deduplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Apply :func:`remove_repeated_spans`, keeping input columns and dropping fully removed docs."""
    deduplicated = remove_repeated_spans(docs, window)
    retained = deduplicated.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    updated = retained.select(
        col("document").withField("text", col("kept_text")).alias("row")
    )
    return replace_text(updated.select("row.*"), col("text"))


def _find_shared_passages(
    texts: DataFrame, window: int, hot_buckets: np.ndarray | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return passage occurrences and distinct passages for anchors found in multiple documents.

    A distinct passage is represented by its first occurrence and its ``last_doc``, so it takes one
    row regardless of how many documents contain it.
    """
    broadcast_buckets = texts.sparkSession.sparkContext.broadcast(hot_buckets)
    all_occurrences = store(
        texts.mapInArrow(
            lambda batches: _split_passages(batches, window, broadcast_buckets.value),
            "doc_id long, text_hash long, start int, length int, anchor long, digest long",
        )
    )
    doc_id_ranges = all_occurrences.groupBy("anchor").agg(
        F.min("doc_id").alias("anchor_doc"), F.max("doc_id").alias("latest")
    )
    shared_anchors = store(
        doc_id_ranges.filter(col("anchor_doc") < col("latest")).drop("latest")
    )
    occurrences = store(salted_join(all_occurrences, shared_anchors, ["anchor"]))
    passages = occurrences.groupBy(*_PASSAGE).agg(
        F.min(struct(*_DOCUMENT, "start", "length", "anchor_doc")).alias("first"),
        F.max("doc_id").alias("last_doc"),
    )
    return occurrences, store(passages.select(*_PASSAGE, "first.*", "last_doc"))


def _find_hot_buckets(passages: DataFrame, max_words: int) -> DataFrame:
    """Find buckets of anchors with too many distinct passages for a shard, e.g. common phrases."""
    sizes = passages.groupBy("anchor").agg(F.sum("length").alias("words"))
    return store(
        sizes.filter(col("words") > max_words)
        .select(_anchor_bucket().alias("slot"))
        .distinct()
    )


def _exclude_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Drop rows whose anchor falls in any of the given buckets."""
    return rows.join(broadcast(buckets), _anchor_bucket() == col("slot"), "left_anti")


def _anchor_bucket() -> Column:
    return pmod("anchor", lit(_NUM_ANCHOR_BUCKETS))


def _split_passages(
    batches: Iterator[pa.RecordBatch], window: int, hot_buckets: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages, or emit only ``hot_buckets`` windows, anchored by window hash."""
    anchor_words = (window + 2) // 3
    for batch in rebatch(batches, "text"):
        words, offsets = split_words(batch["text"])
        windows = ranges(offsets[:-1], np.maximum(0, np.diff(offsets) - window + 1))
        if not len(windows):
            continue
        hashes = hash_words(words)
        rolling_hash = RollingHash(hashes)
        positions = np.arange(len(words) - anchor_words + 1)
        ngram_hashes = rolling_hash(positions, positions + anchor_words)
        anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[windows]
        if hot_buckets is not None:
            buckets = anchors.view(np.int64) % _NUM_ANCHOR_BUCKETS
            if not len(windows := windows[np.isin(buckets, hot_buckets, kind="table")]):
                continue
            anchors = rolling_hash(windows, windows + window)

        start_indices = _find_passage_starts(anchors, windows, window)
        starts = windows[start_indices]
        lengths = np.diff(start_indices, append=len(windows)) + window - 1
        doc_indices = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in _DOCUMENT},
                "start": (starts - offsets[doc_indices]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors[start_indices].view(np.int64),
                "digest": RollingHash(mix64(hashes))(starts, starts + lengths).view(
                    np.int64
                ),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _find_passage_starts(
    anchors: np.ndarray, windows: np.ndarray, max_windows: int
) -> np.ndarray:
    """Find anchor or text boundaries, also splitting every ``max_windows`` to cap periodic text."""
    is_boundary = np.concatenate(
        [[True], (anchors[1:] != anchors[:-1]) | (np.diff(windows) != 1)]
    )
    run_starts = np.flatnonzero(is_boundary)
    passage_counts = (
        np.diff(run_starts, append=len(windows)) + max_windows - 1
    ) // max_windows
    return np.repeat(run_starts, passage_counts) + max_windows * ranges(
        np.zeros_like(passage_counts), passage_counts
    )


def _with_words(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the ``words`` of each distinct passage from the first document that contains it."""
    fields = [*_PASSAGE, "doc_id", "last_doc", "anchor_doc"]

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text"):
            words, offsets = split_words(batch["text"])
            requested = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            doc_offsets = np.repeat(
                offsets[:-1], batch["wanted"].value_lengths().to_numpy()
            )
            starts = doc_offsets + requested["start"].to_numpy()
            lengths = requested["length"].to_numpy()
            for chunk_start in range(0, len(requested), _PASSAGE_BATCH_SIZE):
                chunk = slice(chunk_start, chunk_start + _PASSAGE_BATCH_SIZE)
                passage_words = words.take(ranges(starts[chunk], lengths[chunk]))
                passage_texts = join_runs(
                    passage_words, lengths_to_offsets(lengths[chunk]), " "
                )
                yield requested.select(fields)[chunk].append_column(
                    "words", passage_texts
                )

    passage_list = collect_list(struct(*fields, "start", "length")).alias("wanted")
    passages_by_doc = passages.groupBy(*_DOCUMENT).agg(passage_list)
    source_docs = texts.dropDuplicates(_DOCUMENT).join(passages_by_doc, _DOCUMENT)
    schema = ", ".join([*(f"{name} long" for name in fields), "words string"])
    return source_docs.select("text", "wanted").mapInArrow(extract_passages, schema)


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find intervals of at least ``window`` words in each passage that match earlier documents.

    Each passage is queried once for its first document and once for all later documents combined.
    An anchor's first document is skipped because it has no earlier document to match.
    """
    words, offsets = split_words(shard["words"])
    symbols = words.dictionary_encode().indices.to_numpy() + 1
    docs = np.stack(
        [shard[name].to_numpy() for name in ("anchor_doc", "doc_id", "last_doc")]
    )
    doc_ranks = np.unique(docs, return_inverse=True)[1].reshape(docs.shape)
    index = FmIndex(symbols, offsets, doc_ranks[1])

    is_later, query_rows = np.nonzero(doc_ranks[1:] > doc_ranks[:-1])
    lengths = np.diff(offsets)[query_rows]
    patterns = symbols[ranges(offsets[query_rows], lengths)]
    pattern_offsets = lengths_to_offsets(lengths)
    match_lengths = index.matching_statistics(
        patterns, pattern_offsets, doc_ranks[is_later + 1, query_rows]
    )

    starts = np.flatnonzero(match_lengths >= window)
    ends = starts + match_lengths[starts]
    is_maximal = np.diff(ends, prepend=-1) > 0
    starts = starts[is_maximal]
    ends = ends[is_maximal]
    pattern_indices = np.searchsorted(pattern_offsets, starts, "right") - 1
    return pa.table(
        {
            **{
                name: shard[name].take(query_rows[pattern_indices]) for name in _PASSAGE
            },
            "first_doc": docs[1, query_rows[pattern_indices]],
            "is_first": is_later[pattern_indices] == 0,
            "begin": starts - pattern_offsets[pattern_indices],
            "end": ends - pattern_offsets[pattern_indices],
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    n_words = np.concatenate(
        [np.diff(split_words(texts[rows])[1]) for rows in slice_by_size(texts)]
    )
    n_removed = np.zeros(len(texts), np.int64)
    cleaned_texts = []
    for row in pc.indices_nonzero(spans.is_valid()).to_pylist():
        coverage_deltas = np.zeros(n_words[row] + 1, np.int64)
        for positions, delta in zip(spans[row].values.flatten(), (1, -1)):
            np.add.at(coverage_deltas, positions.to_numpy(), delta)
        kept_indices = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0).tolist()
        words = (
            _WORD_AND_SPACE_PATTERN.findall(texts[row].as_py()) if kept_indices else []
        )
        cleaned_texts.append(
            "".join(words[index] for index in kept_indices).rstrip(_WHITESPACE)
        )
        n_removed[row] = n_words[row] - len(kept_indices)
    kept_texts = pc.replace_with_mask(
        texts, spans.is_valid(), pa.array(cleaned_texts, texts.type)
    )
    return pa.StructArray.from_arrays(
        [n_words, n_removed, kept_texts], ["n_words", "n_removed", "kept_text"]
    )
