"""Test language identification against a reference naive Bayes, held-out texts and edge cases."""

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.helpers import rows_of
from tests.llm.corpora import SYLLABLES, documents, generate_text
from viewmill.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from viewmill.llm.queries import document_languages, read_corpus

LABELLED_ROWS = [
    (index, generate_text(60, index, lang), lang)
    for index, lang in enumerate([*SYLLABLES, "en"] * 8)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_ROWS), bits=22)


def ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    ]


def test_scores_match_reference_naive_bayes(model):
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in LABELLED_ROWS:
        counts[lang].update(ngrams(text))
    vocab = set().union(*counts.values())
    doc_counts = Counter(lang for *_, lang in LABELLED_ROWS)

    def joint_score(text, lang):
        total = counts[lang].total() + 0.1 * len(vocab)
        log_probs = (
            math.log((counts[lang][g] + 0.1) / total)
            for g in ngrams(text)
            if g in vocab
        )
        return math.exp(sum(log_probs) / 3) * doc_counts[lang]

    texts = ["e", "Er, 12 an!", "AS ein", "n"]
    for text, result in zip(texts, model.classify(pa.array(texts)).to_pylist()):
        scores = {lang: joint_score(text, lang) for lang in SYLLABLES}
        assert result["lang"] == max(scores, key=scores.get)
        assert result["score"] == pytest.approx(
            max(scores.values()) / sum(scores.values()), 1e-4
        )


def test_long_text_is_classified_without_truncation(model):
    text = generate_text(30_000, 1, "de") + " " + generate_text(90_000, 2, "es")
    assert model.classify(pa.array(["the", text, "sch"])).field("lang").to_pylist() == [
        "en",
        "es",
        "de",
    ]


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ! ́"),
        (None, "thing"),
        (4, "ción"),
        (4, "ción"),
    ]
    result = identify_languages(documents(spark, rows), model)
    assert rows_of(result, "doc_id", "lang_pred", result.score > 0) == [
        *[(doc_id, "und", False) for doc_id in (1, 2, 3)],
        *[(4, "es", True)] * 2,
        (None, "en", True),
    ]


def test_filter_drops_unknown_scripts_and_keeps_valid_rows_unchanged(spark, model):
    docs = documents(
        spark,
        [(1, generate_text(40, "new", "de")), (2, "Совсем другой язык"), (3, None)],
    )
    assert rows_of(filter_by_language_score(docs, model)) == rows_of(
        docs.filter("doc_id = 1")
    )


def test_unknown_script_scores_zero_when_all_hash_buckets_are_used(spark):
    saturated_model = train_language_model(documents(spark, LABELLED_ROWS), bits=6)
    assert saturated_model.log_likelihoods[:, :-1].all()
    texts = pa.array(["Совсем другой язык", generate_text(400, "new", "de")])
    unknown_score, known_score = (
        saturated_model.classify(texts).field("score").to_pylist()
    )
    assert unknown_score == 0 and known_score > 0.9


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same", "fr"), (2, "same", "de")])
    result = identify_languages(docs, train_language_model(docs))
    assert rows_of(result) == [(1, "de", 0.5), (2, "de", 0.5)]


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "123")])
    empty_model = train_language_model(docs)
    assert rows_of(identify_languages(docs, empty_model)) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert rows_of(filter_by_language_score(docs, empty_model), "doc_id") == [(1,)]


def test_held_out_accuracy(spark, sample):
    rows = (
        document_languages(spark, sample)
        .join(read_corpus(spark, sample), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(correct) / len(correct) > 0.95 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "xx" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else lang)
        for doc_id, text, lang in LABELLED_ROWS
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert {row.lang_pred for row in document_languages(spark, tmp_path).collect()} == {
        *SYLLABLES
    }
