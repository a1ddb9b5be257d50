"""Detect credentials in text using regex patterns and a randomness score.

Patterns match secrets with a known format. Any other long run of key characters is scored with two
character-level Markov models, one for random strings and one for ordinary identifiers, and is
reported if the log-likelihood ratio favours the random model.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from viewmill.llm.arrays import slice_by_size, rebatch, unpack
from viewmill.llm.jobs import expose_package, select_texts, sanitize_utf8, replace_text

KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
RANDOM_KIND = "random"

# Two symbols are reserved: one for any non-key character and one for start-of-string padding.
_OTHER = len(KEY_CHARACTERS)
_BEFORE = len(KEY_CHARACTERS) + 1
_SYMBOLS = len(KEY_CHARACTERS) + 2
_BYTE_TO_SYMBOL = np.full(256, _OTHER, np.uint8)
_BYTE_TO_SYMBOL[list(KEY_CHARACTERS.encode())] = np.arange(len(KEY_CHARACTERS))

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretPattern:
    """A rule reporting leftmost ``regex`` matches whose last group is at least ``min_length`` long.

    Texts are prefiltered on ``hint`` using Arrow's much faster regex engine.
    """

    kind: str
    regex: re.Pattern
    min_length: int
    hint: str

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, str]]:
        """Yield the row index, start offset and matched text of each match."""
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.hint)
        ).to_pylist():
            for match in self.regex.finditer(texts[row].as_py()):
                if len(match[self.regex.groups]) >= self.min_length:
                    yield row, match.start(), match[0]


_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_ASSIGNMENT_PATTERN = (
    rf"""({_SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = (
    SecretPattern(
        "assign",
        re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
        12,
        f"(?i){_SECRET_NAME_PATTERN}",
    ),
    SecretPattern("access", re.compile("AKIA[A-Z0-9]+"), 18, "AKIA"),
    SecretPattern("hex", re.compile("[0-9a-f]{16,}"), 16, "[0-9a-f]{16}"),
)


@dataclass(frozen=True, eq=False)
class SecretModel:
    """A trigram model holding the log-likelihood ratio of each symbol given the previous two.

    A run of at least ``min_length`` key characters, at least ``min_distinct`` of them distinct, is
    a secret if its mean log-likelihood ratio, in nats per character, exceeds ``threshold``.
    """

    log_ratios: np.ndarray
    min_length: int = 20
    min_distinct: int = 8
    threshold: float = 0.5

    def randomness(self, strings: pa.Array) -> np.ndarray:
        """Return each string's log-likelihood ratio per character; positive indicates random."""
        means = np.zeros(len(strings))
        for rows in slice_by_size(strings):
            trigrams, offsets = _encode_trigrams(strings[rows])
            sums = np.add.reduceat(
                np.append(self.log_ratios[trigrams], 0.0), offsets[:-1]
            )
            np.divide(
                sums, np.diff(offsets), out=means[rows], where=np.diff(offsets) > 0
            )
        return means

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans of each text, ordered by start and then by kind."""
        spans_by_row = [[] for _ in range(len(texts))]
        for pattern in PATTERNS:
            for row, start, secret in pattern.find(texts):
                spans_by_row[row].append((pattern.kind, start, start + len(secret)))
        regex = f"[{KEY_CHARACTERS}]{{{self.min_length},}}"
        candidates = list(
            SecretPattern(RANDOM_KIND, re.compile(regex), self.min_length, regex).find(
                texts
            )
        )
        scores = self.randomness(
            pa.array([candidate for _, _, candidate in candidates], pa.string())
        )
        for (row, start, candidate), score in zip(candidates, scores):
            if score > self.threshold and len(set(candidate)) >= self.min_distinct:
                spans_by_row[row].append((RANDOM_KIND, start, start + len(candidate)))
        return [list(_drop_covered_random_spans(spans)) for spans in spans_by_row]


def train_secret_model(samples: DataFrame, prior_weight: float = 20.0) -> SecretModel:
    """Fit both second-order Markov models on all (``sample``, ``is_random``) rows.

    Each order is smoothed towards the next lower order with ``prior_weight`` pseudocounts. Rows
    containing a null are ignored, and a class with no samples gets a uniform distribution.
    """
    expose_package(samples.sparkSession)
    num_trigrams = _SYMBOLS**3

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_trigrams, np.int64)
        for batch in rebatch(batches, "sample"):
            trigrams, offsets = _encode_trigrams(batch["sample"])
            labels = batch["is_random"].to_numpy(zero_copy_only=False)
            np.add.at(
                counts, np.repeat(labels * num_trigrams, np.diff(offsets)) + trigrams, 1
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    valid_samples = samples.select("sample", "is_random").dropna()
    partition_counts = valid_samples.mapInArrow(count_trigrams, "cell long, count long")
    totals = (
        partition_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((2, _SYMBOLS, _SYMBOLS, _SYMBOLS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    p_ordinary, p_random = (
        _compute_smoothed_probabilities(class_counts, prior_weight)
        for class_counts in counts
    )
    return SecretModel(np.log(p_random / p_ordinary).astype(np.float32).ravel())


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` (kind, start, end) for each input row.

    Offsets are in code points and the end is exclusive. Spans are ordered by start, then by kind in
    :data:`PATTERNS` order, and may overlap. A ``random`` span contained in a pattern match is
    dropped. Null and empty texts have no spans. No shuffle is required.
    """
    texts = select_texts(docs)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secret_spans(batch: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.spans(batch), pa.list_(_SPAN_TYPE))

    return texts.select("doc_id", find_secret_spans("text").alias("spans"))


def redact_secrets(
    docs: DataFrame, model: SecretModel, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret with ``marker``, keeping all rows and columns. Null text stays null."""
    expose_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = broadcast_model.value.spans(texts)
        redacted = [
            _redact(text.as_py(), spans, marker)
            for text, spans in zip(texts, spans_by_row)
            if spans
        ]
        return pc.replace_with_mask(
            texts, pa.array(map(bool, spans_by_row)), pa.array(redacted, texts.type)
        )

    return replace_text(docs, redact_batch(sanitize_utf8()))


def _encode_trigrams(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the trigram ending at each byte, along with the string offsets."""
    data, offsets = unpack(strings, "u1")
    symbols = _BYTE_TO_SYMBOL[data]
    starts = offsets[offsets < len(data)]
    trigrams = symbols.astype(np.int32)
    for weight in (_SYMBOLS, _SYMBOLS**2):
        symbols = np.roll(symbols, 1)
        symbols[starts] = _BEFORE
        trigrams += symbols * np.int32(weight)
    return trigrams, offsets


def _compute_smoothed_probabilities(
    counts: np.ndarray, prior_weight: float
) -> np.ndarray:
    """Return smoothed probabilities over the last axis, conditioned on the preceding axes."""
    prior = (
        _compute_smoothed_probabilities(counts.sum(axis=0), prior_weight)
        if counts.ndim > 1
        else 1 / _SYMBOLS
    )
    return (counts + prior_weight * prior) / (
        counts.sum(axis=-1, keepdims=True) + prior_weight
    )


def _drop_covered_random_spans(spans: Sequence[Span]) -> Iterator[Span]:
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _redact(text: str, spans: Sequence[Span], marker: str) -> str:
    parts, max_end = [], 0
    for _, start, end in spans:
        if start >= max_end:
            parts += [text[max_end:start], marker]
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]
