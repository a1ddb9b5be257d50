"""Named corpus queries, each applying one operator to a full input table and reporting the result.

Queries read ``documents`` (doc_id, text, lang, ...) and ``embeddings`` (vec_id, embedding) from a
folder or a database. Large outputs are replaced with checksums to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from viewmill.llm.approximate_search import approximate_top_k
from viewmill.llm.exact_search import exact_top_k, prepare_vectors
from viewmill.llm.language import identify_languages, train_language_model
from viewmill.llm.licenses import find_licenses
from viewmill.llm.near_duplicates import cluster_near_duplicates
from viewmill.llm.packing import pack_sequences
from viewmill.llm.secret_samples import build_labelled_samples
from viewmill.llm.secret_scan import (
    PATTERNS,
    RANDOM_KIND,
    find_secrets,
    train_secret_model,
)
from viewmill.llm.sentence_pieces import decode_pieces, encode_pieces
from viewmill.llm.substrings import remove_repeated_spans
from viewmill.llm.token_files import read_token_files, write_token_files
from viewmill.llm.tokens import DocumentTokenizer, get_tokenizer_path
from viewmill.sources.scratch import create_scratch_folder
from viewmill.sources.tables import is_folder, read_table

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, location: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a corpus table."""
    location = str(location)
    table = (
        f"{location}/{name}.parquet" if is_folder(location) else f"{location}.{name}"
    )
    return read_table(spark, table)


def load_tokenizer(spark: SparkSession, path: str | None = None) -> DocumentTokenizer:
    """Load the tokenizer for training sequences, by default from ``TOKENIZER_DIR``."""
    return DocumentTokenizer.load(
        spark, path or get_tokenizer_path(WORD_TOKENIZER), END_ID
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_corpus(spark, location)
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def approximate_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th id, at a calibrated recall of 0.95."""
    vectors = read_corpus(spark, location, "embeddings")
    return approximate_top_k(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def sentence_piece_ids(
    spark: SparkSession, location: str, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    model = model or get_tokenizer_path(PIECE_MODEL)
    encoded = encode_pieces(read_corpus(spark, location), model)
    decoded = decode_pieces(spark, col("ids"), model)
    round_trip = (crc32(decoded.cast("binary")) == col("text_crc32")).alias(
        "round_trip"
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), round_trip, "ids"
    )


def token_file_index(
    spark: SparkSession, location: str, tokenizer: str | None = None
) -> DataFrame:
    """Write the corpus as token files in a scratch folder and return an index of their contents."""
    folder = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    write_token_files(
        read_corpus(spark, location), load_tokenizer(spark, tokenizer), folder
    )
    tokenized_docs = read_token_files(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the pattern matches."""
    docs = read_corpus(spark, location)
    findings = find_secrets(docs, train_secret_model(build_labelled_samples(docs)))

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_spans = F.filter("spans", lambda span: span.kind != RANDOM_KIND)
    return findings.select(
        "doc_id",
        *(count_spans(pattern.kind).alias(f"n_{pattern.kind}") for pattern in PATTERNS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, location: str, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    sequences = pack_sequences(
        read_corpus(spark, location), load_tokenizer(spark, tokenizer)
    )
    return add_sequence_checksums(sequences).drop("ids")


def add_sequence_checksums(sequences: DataFrame) -> DataFrame:
    """Add a checksum to packed sequences. Each chunk fills its sequence, so ``offset`` is 0."""
    checksum = crc32("ids").alias("ids_crc32")
    offset = lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
    )


def license_findings(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's license labels. ``score`` is their highest priority, from 0 to 1."""
    base_detections = F.filter("detections", lambda d: d.is_base)
    active_detections = F.filter("detections", lambda d: d.is_base | ~d.is_suppressed)

    def format_labels(detections: Column) -> Column:
        return array_join(sort_array(array_distinct(detections["label"])), ",")

    return find_licenses(read_corpus(spark, location)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(active_detections).alias("labels"),
        coalesce(array_max(active_detections["priority"]) / 100, lit(0.0)).alias(
            "score"
        ),
    )


def duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, labelling clusters by minimum ``doc_id``."""
    return cluster_near_duplicates(read_corpus(spark, location))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return word counts and a hash of the rest."""
    kept_text = coalesce("kept_text", lit(""))
    normalized_text = trim(
        regexp_replace(kept_text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_spans(
        read_corpus(spark, location).select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def exact_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Find the top 10 inner products for every 100th id, quantizing vectors in steps of 1/1024."""
    vectors = prepare_vectors(read_corpus(spark, location, "embeddings"))
    quantized_embedding = transform(
        "embedding", lambda x: floor(x.cast("double") * 1024)
    )
    quantized = vectors.withColumn("embedding", quantized_embedding)
    return exact_top_k(quantized.filter(col("vec_id") % 100 == 0), quantized, k=10)


NAMED_QUERIES = (
    document_languages,
    duplicate_classes,
    repeated_passages,
    secret_findings,
    license_findings,
    sentence_piece_ids,
    token_file_index,
    packed_sequences,
    exact_neighbours,
    approximate_neighbours,
)
