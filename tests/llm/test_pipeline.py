"""Test the corpus pipeline end to end, and the named queries against SQL and on empty tables."""

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, unhex, when

import corpus_pipeline
from tests.helpers import assert_matches_sql, frame, rows_of
from tests.llm.corpora import documents, generate_text
from tests.llm.test_tokens import ids_of
from viewmill.llm import queries, statements
from viewmill.llm.__main__ import main
from viewmill.llm.jobs import store
from viewmill.sources import scratch
from viewmill.sources.tables import read_table


def test_each_stage_processes_previous_stage_output(spark):
    passage = generate_text(60, "passage")
    clean = [generate_text(150, index) for index in range(6)]
    # The token below is a fake credential.
    rows = [
        (1, f"{clean[0]} {passage}", "en"),
        (2, f"{clean[1]} {passage}", "en"),
        (3, clean[2], "en"),
        (3, clean[2], "en"),
        (4, f"{clean[2]} thing", "en"),
        (5, f"{clean[3]} token={'a1' * 12} thing", None),
        (6, generate_text(150, 6, "de"), "de"),
        (7, "12 34 !!", "en"),
        (8, None, None),
        (None, clean[4], "en"),
    ]
    docs, doc_ids_by_stage = documents(spark, rows), []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows_of(docs, "doc_id")])
    assert doc_ids_by_stage == [
        [1, 2, 3, 3, 4, 5, 6, None],
        *[[1, 2, 3, 5, 6, None]] * 3,
    ]

    tokens_by_doc = {}
    for doc_id, _, ids in rows_of(
        corpus_pipeline.pack(spark, docs, ""), "doc_id", "start", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    texts = [
        rows[0][1],
        clean[1],
        clean[2],
        f"{clean[3]} [REDACTED] thing",
        rows[6][1],
        clean[4],
    ]
    assert tokens_by_doc == dict(zip(doc_ids_by_stage[-1], map(ids_of, texts)))


def test_run_cleans_up_intermediate_scratch_tables(spark, tmp_path, monkeypatch):
    texts = [generate_text(150, index) for index in (0, 1, 0)]
    docs = documents(spark, [(*row, "en") for row in enumerate(texts)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path / "shared"))
    sequences = corpus_pipeline.run(spark, str(tmp_path))
    assert len(list((tmp_path / "shared").iterdir())) == 1
    token_counts = rows_of(sequences.groupBy("doc_id").sum("length"))
    assert token_counts == [(doc_id, len(ids_of(texts[doc_id]))) for doc_id in (0, 1)]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.exact_neighbours, statements.EXACT_NEIGHBOURS_SQL),
    ],
    ids=["repeated_passages", "exact_neighbours"],
)
def test_queries_match_reference_sql(spark, sample, query, statement):
    assert_matches_sql(query(spark, sample), statement, sample)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty_corpus")
    documents(spark, []).write.parquet(str(input_dir / "documents.parquet"))
    vectors = frame(spark, "vec_id long, embedding array<float>", [])
    vectors.write.parquet(str(input_dir / "embeddings.parquet"))
    return str(input_dir)


@pytest.mark.parametrize("query", [*queries.NAMED_QUERIES, corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.fixture(scope="module")
def extreme_corpus(spark, tmp_path_factory):
    """Write a corpus of duplicated 1 MB texts and one text that is deliberately invalid UTF-8."""
    input_dir = tmp_path_factory.mktemp("extreme_corpus")
    texts = [generate_text(170_000, 0), "z" * 1_000_000, "cc by " * 170_000]
    docs = documents(spark, [(*row, "en") for row in enumerate([*texts, *texts, ""])])
    invalid_utf8 = when(col("doc_id") == 6, unhex(lit("61FF20C3")).cast("string"))
    docs = docs.withColumn("text", coalesce(invalid_utf8, "text"))
    docs.write.parquet(str(input_dir / "documents.parquet"))
    return str(input_dir)


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (queries.document_languages, "lang_pred", ["en"] * 7),
        (queries.sentence_piece_ids, "round_trip", [True] * 7),
        (queries.token_file_index, "n_tokens > 100000", [True] * 6 + [False]),
        (queries.secret_findings, "spans", [""] * 7),
        (queries.license_findings, "n_base", [0, 0, 170_000] * 2 + [0]),
        (queries.duplicate_classes, "class_id", [0, 1, 2, 0, 1, 2, 6]),
        (queries.repeated_passages, "n_removed", [0, 0, 0, 170_000, 0, 340_000, 0]),
    ],
)
def test_handles_very_long_texts_and_invalid_utf8(
    spark, extreme_corpus, query, column, expected
):
    result = query(spark, extreme_corpus).selectExpr("doc_id", column)
    assert rows_of(result) == list(enumerate(expected))


def test_cli_writes_query_result_to_table(spark, data_root, tmp_path):
    main(
        f"exact_neighbours --inputs {data_root}/sf0.001 --output {tmp_path}/found".split()
    )
    assert read_table(spark, f"{tmp_path}/found").count() == 50
