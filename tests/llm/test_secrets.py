"""Test secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import frame, rows_of
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words
from viewmill.llm.queries import read_corpus, secret_findings
from viewmill.llm.secret_samples import build_labelled_samples
from viewmill.llm.secret_scan import find_secrets, redact_secrets, train_secret_model

FAKE_API_KEY = "q7Zr2Xk9Lm4Vb8Tn1Wc6Yh3Jd5"


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [(index, generate_text(200, index)) for index in range(50)])
    return train_secret_model(build_labelled_samples(docs))


def find_pattern_spans(text):
    assign_re = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assign_re, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@settings(max_examples=300, deadline=None)
@given(
    parts=st.lists(
        st.sampled_from(
            [
                *"=: \"'\n🙂",
                "token=",
                "toKen",
                "API_Key",
                "AKIA",
                "0123abcd",
                "XYZ1234",
                "é",
            ]
        ),
        max_size=25,
    )
)
def test_pattern_spans_match_reference_regexes(model, parts):
    (spans,) = model.spans(pa.array(["".join(parts)]))
    assert [span for span in spans if span[0] != "random"] == find_pattern_spans(
        "".join(parts)
    )


def test_model_distinguishes_held_out_keys_from_identifiers(model):
    rng = random.Random(5)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(200)
    ]
    names = ["_".join(words(5, f"unseen {index}")) for index in range(200)]
    names += [
        "AbstractSingletonProxyFactoryBean",
        "MAXIMUM_RETRY_INTERVAL_SECONDS",
        "-" * 40,
    ]
    names += [
        "usr/local/share/applications",
        "internationalization",
        "annual-report-2021-final",
    ]
    assert (model.randomness(pa.array(keys)) > model.threshold).mean() > 0.98
    assert (model.randomness(pa.array(names)) < model.threshold).all()


def test_randomness_score_is_learned_from_labels(spark):
    rows = [("abababab", True), ("aabbaabb", False)] * 50 + [
        (None, True),
        ("ab", None),
        ("", True),
    ]
    trained_model = train_secret_model(
        frame(spark, "sample string, is_random boolean", rows)
    )
    scores = trained_model.randomness(pa.array(["ab" * 12, "aabb" * 6, ""]))
    assert scores[0] > 1 and scores[1] < -1 and scores[2] == 0


def test_spans_use_code_point_offsets_and_are_empty_for_clean_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (50, f"🙂 é {FAKE_API_KEY} secret: '{FAKE_API_KEY}'"),
    ]
    actual = rows_of(find_secrets(documents(spark, rows), model))
    assert len(actual) == len(rows)
    assert [row for row in actual if row[1]] == [
        (50, [("random", 4, 30), ("assign", 31, 66)])
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    rows = [*make_edge_case_rows(), (50, f"a token={'0f' * 10} b {FAKE_API_KEY}.")]
    expected = documents(
        spark, [*make_edge_case_rows(), (50, "a [REDACTED] b [REDACTED].")]
    )
    assert rows_of(redact_secrets(documents(spark, rows), model)) == rows_of(expected)


def test_secret_findings_match_reference_on_sample_data(spark, sample):
    expected = []
    for doc_id, text in rows_of(read_corpus(spark, sample), "doc_id", "text"):
        spans = find_pattern_spans(text)
        span_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(span_str.encode()).hexdigest(), span_str)
        )
    assert rows_of(secret_findings(spark, sample)) == expected
