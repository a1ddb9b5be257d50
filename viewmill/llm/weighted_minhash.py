"""TF-IDF weighted shingling, consistent weighted sampling and weighted Jaccard similarity."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewmill.llm.arrays import (
    HashLookup,
    RollingHash,
    lengths_to_offsets,
    hash_words,
    ranges,
    find_run_starts,
    mix64,
    split_words,
)

_DRAW_BITS = 16
_SHINGLE_BATCH_SIZE = 512

WeightedSet = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WeightedMinHash:
    """Weighted MinHash parameters and sketching for near-duplicate detection.

    A shingle is ``shingle_words`` consecutive lowercased words, or all words of a shorter text.
    Given term frequency tf and document frequency df over N distinct texts, its weight is
    ``(1 + ln tf) * ln(1 + 1 / ((df - 1) / N + smoothing))``, which downweights boilerplate. The
    smoothing is a fraction of the corpus, so that shingles shared by a few thousand near duplicates
    are not treated as boilerplate and outweighed by the edits that distinguish those texts.

    With the default bands, a pair at the threshold collides in some band with probability 0.9999.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_samples: int = 5
    smoothing: float = 0.1

    @property
    def samples(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_samples

    @cached_property
    def max_disagreements(self) -> int:
        """The sample mismatch count that a pair at the threshold exceeds with probability < 1e-5."""
        num_samples = self.samples
        mismatch_prob = 1 - self.threshold
        tail_prob = 0.0
        for count in range(num_samples, 0, -1):
            tail_prob += (
                math.comb(num_samples, count)
                * mismatch_prob**count
                * self.threshold ** (num_samples - count)
            )
            if tail_prob >= 1e-5:
                return count
        return 0

    def shingles(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted distinct shingle hashes and their counts for each text."""
        words, word_offsets = split_words(pc.utf8_lower(texts))
        widths = np.minimum(np.diff(word_offsets), self.shingle_words)
        counts = np.diff(word_offsets) - widths + 1
        starts = ranges(word_offsets[:-1], counts)
        hashes = RollingHash(hash_words(words))(
            starts, starts + np.repeat(widths, counts)
        )
        shingle_offsets = lengths_to_offsets(counts).tolist()
        for start, end in zip(shingle_offsets, shingle_offsets[1:]):
            yield np.unique(hashes[start:end], return_counts=True)

    def weights(
        self, term_freqs: np.ndarray, doc_freqs: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Compute TF-IDF shingle weights from term and document frequencies."""
        return (1 + np.log(term_freqs)) * np.log1p(
            1 / ((doc_freqs - 1) / num_texts + self.smoothing)
        )

    def signature(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute samples whose collision probability equals the weighted Jaccard similarity.

        Uses improved consistent weighted sampling (Ioffe, ICDM 2010). A shingle's random draws
        for each sample are looked up by hash in a precomputed table instead of being regenerated.
        """
        multipliers, rates, log_scales, phases = _generate_sampling_tables(self.samples)
        min_keys = np.full(self.samples, np.inf)
        samples = np.zeros(self.samples, np.uint64)
        rows = np.arange(self.samples)
        log_weights = np.log(weights).astype(np.float32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            chunk = slice(start, start + _SHINGLE_BATCH_SIZE)
            mixed_hashes = multipliers[:, None] * hashes[chunk]
            draws = (mixed_hashes >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
            rate = rates.take(draws)
            phase = phases.take(draws)
            steps = np.floor(log_weights[chunk] / rate + phase)
            keys = log_scales.take(draws) - rate * (steps - phase + 1)
            min_indices = keys.argmin(axis=1)
            candidates = hashes[chunk][min_indices] + steps[rows, min_indices].astype(
                np.int64
            ).view(np.uint64)
            samples = np.where(keys[rows, min_indices] < min_keys, candidates, samples)
            min_keys = np.minimum(min_keys, keys[rows, min_indices])
        return mix64(samples ^ multipliers)

    def buckets(self, signature: np.ndarray) -> np.ndarray:
        """Return the LSH bucket hash for each band of a signature."""
        return signature.reshape(self.bands, -1).sum(axis=1).view(np.int64)

    def sketch(self, signature: np.ndarray) -> np.ndarray:
        """Truncate each sample to one byte, which is enough to detect nearly all mismatches."""
        return signature.astype(np.uint8)


def weighted_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the weighted Jaccard similarity of two sets. Hashes must be sorted ascending."""
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    positions = np.searchsorted(right_hashes[:-1], left_hashes)
    intersection = np.minimum(left_weights, right_weights[positions])[
        right_hashes[positions] == left_hashes
    ].sum()
    return intersection / (left_weights.sum() + right_weights.sum() - intersection)


def compute_overlap_upper_bounds(
    left_sets: Sequence[WeightedSet], right_sets: Sequence[WeightedSet]
) -> np.ndarray:
    """Compute an upper bound on the intersection weight of every (left, right) pair of sets.

    The minimum of two weights is at most their geometric mean, and the sums of those means form a
    matrix product. The bound is exact unless two sets weight a shared shingle differently.
    """
    left_hashes = np.sort(np.concatenate([hashes for hashes, _ in left_sets]))
    left_lookup = HashLookup(left_hashes[find_run_starts(left_hashes)])
    match_counts = np.bincount(
        left_lookup.find(np.concatenate([hashes for hashes, _ in right_sets]))[1]
    )
    shared_lookup = HashLookup(left_lookup.hashes[np.flatnonzero(match_counts)])

    def iter_column_blocks(sets: Sequence[WeightedSet]) -> Iterator[np.ndarray]:
        hashes, weights = map(np.concatenate, zip(*sets))
        set_indices = np.repeat(
            np.arange(len(sets)), [len(set_hashes) for set_hashes, _ in sets]
        )
        entries, positions = shared_lookup.find(hashes)
        block_ids, columns = np.divmod(positions, _SHINGLE_BATCH_SIZE)
        order = np.argsort(block_ids, kind="stable")
        for chunk in np.split(order, find_run_starts(block_ids[order])[1:]):
            block = np.zeros((len(sets), _SHINGLE_BATCH_SIZE))
            block[set_indices[entries[chunk]], columns[chunk]] = np.sqrt(
                weights[entries[chunk]]
            )
            yield block

    return sum(
        left @ right.T
        for left, right in zip(
            iter_column_blocks(left_sets), iter_column_blocks(right_sets)
        )
    )


@cache
def _generate_sampling_tables(samples: int) -> tuple[np.ndarray, ...]:
    """Generate an odd multiplier per sample and tables of r, ln c and β, with r, c ~ Gamma(2)."""
    size = 1 << _DRAW_BITS
    bits = mix64(mix64(np.arange(1, 5 * size + samples + 1, dtype=np.uint64)))
    uniform = (((bits[: 5 * size] >> np.uint64(12)) + 0.5) / 2**52).reshape(5, size)
    rates = -np.log(uniform[0] * uniform[1])
    scales = -np.log(uniform[2] * uniform[3])
    tables = np.array([rates, np.log(scales), uniform[4]], np.float32)
    return bits[5 * size :] | np.uint64(1), *tables
