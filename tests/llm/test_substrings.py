"""Tests for the FM-index and substring deduplication against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import sort_rows, rows_of
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words
from viewmill.llm import substrings
from viewmill.llm.arrays import lengths_to_offsets
from viewmill.llm.fm_index import FmIndex, WaveletTree
from viewmill.llm.substrings import remove_repeated_spans, deduplicate_substrings


def passages_strategy(max_symbol):
    symbols = st.lists(st.integers(1, max_symbol), min_size=1, max_size=20)
    return st.lists(st.tuples(symbols, st.integers(0, 3)), min_size=1, max_size=6)


def as_arrays(passages):
    sequences, order_keys = zip(*passages)
    return (
        np.concatenate(sequences),
        lengths_to_offsets(list(map(len, sequences))),
        np.array(order_keys),
    )


def brute_force_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for pos in range(len(tokens) - window + 1):
            first_doc_by_ngram.setdefault(tuple(tokens[pos : pos + window]), doc_id)
    for doc_id, tokens in tokenized:
        removed_positions = set()
        for pos in range(0 if doc_id is None else len(tokens) - window + 1):
            if first_doc_by_ngram[tuple(tokens[pos : pos + window])] < doc_id:
                removed_positions.update(range(pos, pos + window))
        kept_tokens = [
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        ]
        yield doc_id, len(tokens), len(removed_positions), kept_tokens


def run_substring_dedup(spark, rows, *dedup_args):
    deduped_df = remove_repeated_spans(documents(spark, rows), *dedup_args)
    results = rows_of(
        deduped_df, "document.doc_id", "n_words", "n_removed", "kept_text"
    )
    return sort_rows((*row[:3], (row[3] or "").encode().split()) for row in results)


@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_ranks(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols) + 1)
    for symbol in {symbols[0], max(symbols), 0}:
        ranks = tree.rank(np.full(len(positions), symbol), positions)
        assert ranks.tolist() == [symbols[:pos].count(symbol) for pos in positions]


@settings(max_examples=200, deadline=None)
@given(indexed=passages_strategy(3), patterns=passages_strategy(4))
def test_matching_statistics(indexed, patterns):
    def longest_match_length(suffix, order_key):
        earlier_texts = [bytes(symbols) for symbols, key in indexed if key < order_key]
        prefixes = (bytes(suffix[: size + 1]) for size in range(len(suffix)))
        return sum(any(prefix in text for text in earlier_texts) for prefix in prefixes)

    actual = FmIndex(*as_arrays(indexed)).matching_statistics(*as_arrays(patterns))
    assert actual.tolist() == [
        longest_match_length(p[pos:], key)
        for p, key in patterns
        for pos in range(len(p))
    ]


@pytest.mark.parametrize("window, shard_words", [(1, 500), (9, 100_000), (9, 300)])
def test_dedup_matches_brute_force_on_small_vocabulary(spark, window, shard_words):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(40)]
    rows = [(rng.randint(0, 30), text) for text in texts + ["a " * 300, "a b " * 150]]
    assert run_substring_dedup(spark, rows, window, shard_words) == sort_rows(
        brute_force_dedup(rows, window)
    )


def test_dedup_handles_window_boundaries_and_edge_cases(spark):
    shared = words(120, "shared")
    rows = [
        *make_edge_case_rows(),
        (20, " ".join(shared + shared)),
        (21, " ".join(["one", *shared[:49], "short"])),
        (22, "\t\n".join(["just", *shared[30:80], "enough"])),
        (23, " ".join([*shared[:55], "edit", *shared[56:]])),
        (24, " ".join(shared).upper()),
        (25, generate_text(9_000, "long")),
        (None, " ".join(shared)),
    ]
    actual = run_substring_dedup(spark, rows)
    assert actual == sort_rows(brute_force_dedup(rows, 50))
    assert {row[0]: row[2] for row in actual if row[2]} == {22: 50, 23: 119, 25: 9_000}


def test_passage_repeated_in_many_contexts_does_not_skew_shards(spark, monkeypatch):
    rows = [
        (
            n,
            f"{generate_text(40, n)} {generate_text(55, 'common')} {generate_text(40, -n - 1)}",
        )
        for n in range(300)
    ]
    original_with_words = substrings._with_words
    sizes = []

    def spy_with_words(distinct_df, texts_df):
        sizes.extend(
            total for _, total in distinct_df.groupBy("anchor").sum("length").collect()
        )
        return original_with_words(distinct_df, texts_df)

    monkeypatch.setattr(substrings, "_with_words", spy_with_words)
    assert run_substring_dedup(spark, rows, 50, 4_000) == sort_rows(
        brute_force_dedup(rows, 50)
    )
    assert max(sizes) <= 2_000


def test_dedup_preserves_columns_and_whitespace(spark):
    passage = generate_text(50, "passage")
    rows = [
        (1, f" {passage}\n"),
        (2, f"Before.\n\n{passage} After,\nend"),
        (3, passage),
        (4, None),
    ]
    expected = [rows[0], (2, "Before.\n\nAfter,\nend"), rows[3]]
    assert rows_of(deduplicate_substrings(documents(spark, rows))) == rows_of(
        documents(spark, expected)
    )
