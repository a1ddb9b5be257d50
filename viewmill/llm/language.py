"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from viewmill.llm.arrays import lengths_to_offsets, slice_by_size, rebatch, unpack
from viewmill.llm.jobs import expose_package, select_texts, text_or_empty

UNDETERMINED = "und"

# The matrix is broadcast, so its size is capped: more languages means fewer hash buckets.
_MAX_CELLS = 1 << 24
_CODE_POINTS = sys.maxunicode + 1
_SLICE_CHARS = 1 << 18
_SPACE = ord(" ")
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class CharNgrams:
    """Character n-grams of length 1 to ``longest``, hashed into ``2 ** bits`` buckets.

    Texts are lowercased, and each run of non-letter characters is collapsed to one space.
    """

    longest: int
    bits: int

    @property
    def width(self) -> int:
        """The number of buckets, including a final one for n-grams that cross a text boundary."""
        return (1 << self.bits) + 1

    def sparse_rows(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the text-by-bucket count matrix of normalized texts in bounded sparse-row blocks.

        Each block has a slice of the texts, their offsets in the block, and one bucket per n-gram.
        """
        chars = np.concatenate([chars, np.zeros(self.longest, np.uint32)])
        for start in range(0, offsets[-1], _SLICE_CHARS):
            end = min(start + _SLICE_CHARS, offsets[-1])
            first = np.searchsorted(offsets, start, "right") - 1
            last = np.searchsorted(offsets, end)
            block_offsets = offsets[first : last + 1] - start
            hashes = np.zeros(end - start, np.uint32)
            boundary_indices = []
            for shift in range(self.longest):
                hashes = (hashes + chars[start + shift : end + shift]) * np.uint32(
                    0x9E3779B1
                )
                buckets = (hashes >> np.uint32(32 - self.bits)).astype(np.intp)
                for indices in boundary_indices:
                    buckets[indices] = self.width - 1
                yield slice(first, last), block_offsets.clip(0, end - start), buckets
                indices = block_offsets[1:] - shift - 1
                boundary_indices.append(
                    indices[(indices >= 0) & (indices < end - start)]
                )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log priors and per-bucket log likelihoods for each language. Unseen buckets are zero.

    ``alphabet`` is a mask of the letters seen in training. It cannot be inferred from the buckets,
    because a large corpus fills all of them.
    """

    languages: list[str]
    ngrams: CharNgrams
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    alphabet: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its score for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            label_ids, scores[has_letters] = self._likeliest(texts.filter(has_letters))
            labels[has_letters] = np.array(self.languages, object)[label_ids]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    def _likeliest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_log_likelihoods = np.zeros((len(self.languages), len(texts)))
        chars, offsets = _to_code_points(texts)
        for rows, block_offsets, buckets in self.ngrams.sparse_rows(chars, offsets):
            for language, weights in enumerate(self.log_likelihoods):
                terms = weights.take(buckets)
                text_log_likelihoods[language, rows] += np.add.reduceat(
                    terms, block_offsets[:-1], dtype=np.float64
                )
        num_known, num_letters = (
            np.add.reduceat(mask, offsets[:-1], dtype=np.int64)
            for mask in (self.alphabet[chars], chars != _SPACE)
        )
        # Each character is counted once per n-gram length, so rescale to avoid overconfidence.
        log_joint = (
            text_log_likelihoods / self.ngrams.longest + self.log_priors[:, None]
        )
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return log_joint.argmax(axis=0), posterior * num_known / np.maximum(
            num_letters, 1
        )


def train_language_model(
    docs: DataFrame,
    max_ngram_length: int = 3,
    bits: int = 18,
    smoothing: float = 0.1,
    max_languages: int = 65_536,
) -> LanguageModel:
    """Train on the full ``text`` of every document with a non-null ``lang``.

    Each task builds a local count matrix and Spark sums them, so model size is independent of
    corpus size. Duplicate rows are counted each time, and null texts are treated as empty. Raises
    ``ValueError`` if ``lang`` has more than ``max_languages`` distinct values; the default far
    exceeds the number of real languages.
    """
    expose_package(docs.sparkSession)
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    labelled = labelled.dropna(subset="lang")
    docs_per_language = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values, so it does not name languages"
        )
    languages = list(docs_per_language)
    max_bits = (_MAX_CELLS // max(1, len(languages))).bit_length() - 1
    ngrams = CharNgrams(max_ngram_length, min(bits, max_bits))
    shape = (len(languages), ngrams.width)
    # Flat layout: one cell per code point, followed by the language-by-bucket matrix.
    num_cells = _CODE_POINTS + len(languages) * ngrams.width

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        labels = pa.array(languages, pa.string())
        matrix = counts[_CODE_POINTS:]
        for batch in rebatch(batches, "text"):
            row_starts = pc.index_in(batch["lang"], labels).to_numpy() * np.intp(
                ngrams.width
            )
            chars, offsets = _to_code_points(batch["text"])
            counts[chars] = 1
            for rows, block_offsets, buckets in ngrams.sparse_rows(chars, offsets):
                np.add.at(
                    matrix,
                    np.repeat(row_starts[rows], np.diff(block_offsets)) + buckets,
                    1,
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, count long")
    cells = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(num_cells)
    totals[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    alphabet = totals[:_CODE_POINTS] > 0
    counts = totals[_CODE_POINTS:].reshape(shape)
    alphabet[_SPACE], counts[:, -1] = False, 0

    seen = counts.any(axis=0)
    log_likelihoods = np.zeros(shape, np.float32)
    smoothed = counts[:, seen] + smoothing
    log_likelihoods[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    doc_counts = np.array(list(docs_per_language.values()), np.float64)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(languages, ngrams, log_priors, log_likelihoods, alphabet)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its ``score`` for each row.

    The score is the language's posterior probability times the fraction of the text's letters seen
    in training, so it is low for an unknown script. Ties go to the language that sorts first.
    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model
    has no languages.
    """
    predictions = select_texts(docs).select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("found")
    )
    return predictions.select(
        "doc_id", col("found.lang").alias("lang_pred"), "found.score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, whose text has a letter and a language score above ``min_score``.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(_LETTER_PATTERN))
    return docs.filter(_predict_language(docs.sparkSession, model)["score"] > min_score)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    expose_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def classify_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.classify(texts[rows])
                for rows in slice_by_size(texts)
            ]
        )

    return classify_texts(text_or_empty())


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as lowercase, space-padded words, plus text offsets."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    joined = str(unpack(padded, "u1")[0].data, "utf-8")
    chars = _build_letter_lookup().take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    )
    is_space = chars == _SPACE
    is_extra_space = np.concatenate([[False], is_space[1:] & is_space[:-1]])
    is_extra_space[offsets[:-1]] = False
    return chars[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


@cache
def _build_letter_lookup() -> np.ndarray:
    code_points = range(_CODE_POINTS)
    normalized = (
        code if unicodedata.category(chr(code))[0] in "LM" else _SPACE
        for code in code_points
    )
    return np.fromiter(normalized, np.uint32)
