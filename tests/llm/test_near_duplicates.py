"""Test near-duplicate detection against brute-force pairwise weighted Jaccard similarity."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tests.helpers import sort_rows, rows_of
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words
from viewmill.llm import near_duplicates
from viewmill.llm.arrays import hash_words
from viewmill.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from viewmill.llm.queries import duplicate_classes, read_corpus
from viewmill.llm.weighted_minhash import (
    WeightedMinHash,
    compute_overlap_upper_bounds,
    weighted_jaccard,
)


def brute_force_clusters(rows):
    def count_shingles(text):
        tokens = text.lower().encode().split()
        return Counter(tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4)))

    term_freqs = {text or "": count_shingles(text or "") for _, text in rows}
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    idf = {
        s: math.log(1 + 1 / ((n - 1) / len(term_freqs) + 0.1))
        for s, n in doc_freqs.items()
    }
    sets = {
        t: {s: (1 + math.log(n)) * idf[s] for s, n in c.items()}
        for t, c in term_freqs.items()
    }
    totals = {t: sum(w.values()) for t, w in sets.items()}
    clusters = {t: {t} for t in sets}
    for left, right in itertools.combinations(sets, 2):
        overlap = sum(
            min(sets[left][s], sets[right][s]) for s in sets[left].keys() & sets[right]
        )
        if overlap / (totals[left] + totals[right] - overlap) >= 0.8:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))

    def get_cluster_id(text):
        ids = (
            i
            for i, other in rows
            if i is not None and (other or "") in clusters[text or ""]
        )
        return min(ids, default=None)

    return sort_rows((doc_id, get_cluster_id(text)) for doc_id, text in rows)


def apply_random_edits(tokens, num_edits, seed):
    rng, edited = random.Random(seed), list(tokens)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    minhash = WeightedMinHash(bands=800)
    hashes = np.sort(rng.integers(0, 2**64, 900, np.uint64))
    left = hashes[:700], rng.uniform(0.2, 6, 700)
    for right in [
        (hashes[200:], rng.uniform(0.2, 6, 700)),
        (left[0], left[1] * 0.8),
        left,
    ]:
        match_rate = np.mean(minhash.signature(*left) == minhash.signature(*right))
        assert match_rate == pytest.approx(weighted_jaccard(left, right), abs=0.025)


def test_clusters_match_brute_force(spark, low_hot_key_threshold):
    texts = [generate_text(80, index) for index in range(150)]
    texts += [
        " ".join(apply_random_edits(words(200, f"f{n % 8}"), n % 6, n))
        for n in range(80)
    ]
    texts += [" ".join(words(900, "chain")[i : i + 200]) for i in range(0, 700, 12)]
    texts += [
        f"{generate_text(90, 'boilerplate')} {generate_text(n, f'own{n}')}"
        for n in range(1, 40)
    ]
    texts += [texts[0].upper(), texts[1].replace(" ", "\n "), "two words", "Two  words"]
    random.Random(0).shuffle(texts)
    rows = [*make_edge_case_rows(), *enumerate(texts + [texts[3]] * 150, start=100)]
    result = cluster_near_duplicates(documents(spark, rows), block_bytes=20_000)
    assert rows_of(result) == brute_force_clusters(rows)


def test_large_cluster_needs_linear_number_of_comparisons(spark, monkeypatch):
    variants = [
        " ".join(apply_random_edits(words(300, "family"), min(n, 2), n))
        for n in range(400)
    ]
    rows = list(enumerate(variants + [generate_text(30, n) for n in range(800)]))
    original_links = near_duplicates._links
    pair_counts = []

    def links_spy(candidates, *args):
        counts_df = candidates.groupBy("contest").agg(
            count_if("challenges") * F.count("*")
        )
        pair_counts.extend(count for _, count in counts_df.collect())
        return original_links(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    actual = rows_of(cluster_near_duplicates(documents(spark, rows)))
    assert actual == [(doc_id, 0 if doc_id < 400 else doc_id) for doc_id, _ in rows]
    assert sum(pair_counts) < 3 * len(variants)


def test_candidates_just_below_threshold_skip_pairwise_verification(monkeypatch):
    minhash, num_texts = WeightedMinHash(), 100_000
    texts = [
        " ".join(apply_random_edits(words(300, "family"), 6, n)) for n in range(150)
    ]
    texts += [f"{text} more" for text in texts[:5]]
    shingles = list(minhash.shingles(pa.array(texts)))
    counts = Counter(shingle for hashes, _ in shingles for shingle in hashes)
    sets, rows, similarities = [], [], []
    for text_id, (hashes, term_freqs) in enumerate(shingles):
        doc_freqs = np.array([counts[shingle] for shingle in hashes], np.int64)
        sets.append((hashes, minhash.weights(term_freqs, doc_freqs, num_texts)))
        signature = minhash.signature(*sets[-1])
        row = {"cell": 0, "text_id": text_id, "group": text_id, "text": texts[text_id]}
        row |= {"holders": doc_freqs.tobytes(), "buckets": minhash.buckets(signature)}
        row |= {"sketch": minhash.sketch(signature).tobytes()}
        rows += [{**row, "challenges": side} for side in (True, False)]

    def jaccard_spy(left, right):
        similarities.append(weighted_jaccard(left, right))
        return similarities[-1]

    monkeypatch.setattr(near_duplicates, "weighted_jaccard", jaccard_spy)
    edges = list(
        near_duplicates._find_tile_edges(pa.Table.from_pylist(rows), minhash, num_texts)
    )
    pairs = itertools.combinations(range(len(texts)), 2)
    expected = [[a, b] for a, b in pairs if weighted_jaccard(sets[a], sets[b]) >= 0.8]
    assert sorted(map(sorted, edges)) == expected and len(expected) >= 5
    assert len(similarities) < len(texts)


def test_overlap_bounds_never_underestimate_and_are_exact_for_equal_weights():
    rng = np.random.default_rng(0)
    hashes = np.sort(rng.integers(0, 2**64, 2_000, np.uint64))
    weights = rng.uniform(1, 6, 2_000)
    equal_weights = weights * (rng.random((8, 2_000)) < np.linspace(0, 1, 8)[:, None])
    matrix = np.vstack(
        [equal_weights, equal_weights * rng.integers(1, 4, equal_weights.shape)]
    )
    sets = [(hashes[row > 0], row[row > 0]) for row in matrix]
    bounds = compute_overlap_upper_bounds(sets, sets[:12])
    overlaps = np.minimum(matrix[:, None], matrix[:12]).sum(2)
    assert (bounds >= overlaps - 1e-9).all() and bounds[:8, :8] == pytest.approx(
        overlaps[:8, :8]
    )
    assert compute_overlap_upper_bounds(sets[:1], sets).tolist() == [[0] * len(sets)]


def test_word_hash_uses_all_bytes_and_ignores_adjacent_words():
    variants = itertools.product(range(20), ["", "b", "\0", "é"], range(20))
    vocab = pa.array(
        sorted({"a" * left + infix + "a" * right for left, infix, right in variants})
    )
    hashes = hash_words(vocab).tolist()
    assert len(set(hashes)) == len(vocab) and not len(hash_words(vocab[:0]))
    assert [hash_words(vocab[i : i + 1])[0] for i in range(len(vocab))] == hashes


def test_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(200, 1)
    other_text = generate_text(200, 2)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (3, text),
        (None, text),
    ]
    rows += [(None, other_text), (None, other_text), (8, None), (9, "")]
    deduplicated = rows_of(drop_near_duplicates(documents(spark, rows)))
    assert [row[0] for row in deduplicated] == [3, 8, None]
    assert set(deduplicated) <= set(rows_of(documents(spark, rows)))


def test_duplicate_classes_match_brute_force_on_sample_data(spark, data_root):
    rows = rows_of(read_corpus(spark, data_root / "sf0.001"), "doc_id", "text")
    assert rows_of(
        duplicate_classes(spark, data_root / "sf0.001")
    ) == brute_force_clusters(rows)
