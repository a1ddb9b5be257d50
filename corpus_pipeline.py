"""Build training sequences from raw documents: filter by language, deduplicate, redact and pack.

Every stage takes the session, the output of the previous stage, and the input location.
All but the last preserve the input schema, including any extra columns, and empty input
produces empty output. Models and corpus statistics are fitted on each stage's own input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewmill.llm.jobs import run_stages
from viewmill.llm.language import filter_by_language_score, train_language_model
from viewmill.llm.near_duplicates import drop_near_duplicates
from viewmill.llm.packing import pack_sequences
from viewmill.llm.queries import add_sequence_checksums, read_corpus, load_tokenizer
from viewmill.llm.secret_samples import build_labelled_samples
from viewmill.llm.secret_scan import redact_secrets, train_secret_model
from viewmill.llm.substrings import deduplicate_substrings
from viewmill.session import build_session
from viewmill.sources.tables import replace_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or score too low for every labelled language."""
    return filter_by_language_score(docs, train_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ``doc_id`` per cluster."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that also occur under a lower ``doc_id``; drop texts left empty."""
    return deduplicate_substrings(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, preserving all rows and all other text."""
    return redact_secrets(docs, train_secret_model(build_labelled_samples(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ``ids`` per training sequence. Empty text yields only the EOS id."""
    return add_sequence_checksums(pack_sequences(docs, load_tokenizer(spark)))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_stages(read_corpus(spark, sf_dir), stages)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--inputs", required=True, help="folder or database with the documents"
    )
    parser.add_argument(
        "--output", required=True, help="table to replace by the sequences"
    )
    args = parser.parse_args()
    replace_table(run(build_session("corpus pipeline"), args.inputs), args.output)


if __name__ == "__main__":
    main()
