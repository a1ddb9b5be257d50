"""NumPy and Arrow helpers for batches of variable-length sequences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

BATCH_BYTES = 4 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def runs(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    starts = find_run_starts(values).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def in_one_piece(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single array, combining chunks if needed."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def slice_by_size(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of a string or binary array, each of at most ``max_bytes``.

    A value that exceeds the limit gets its own slice.
    """
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rebatch(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the byte size of ``column`` in each."""
    for batch in batches:
        for rows in slice_by_size(batch[column], max_bytes):
            yield batch[rows]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each numeric segment into a binary, which Spark transfers far faster than an array."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def unpack(
    binaries: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string values into a flat ``dtype`` array and row offsets."""
    if not len(binaries):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    large_binaries = in_one_piece(binaries.cast(pa.large_binary()))
    _, offset_buffer, data = large_binaries.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_binaries) + 1, 8 * large_binaries.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def join_runs(
    values: pa.Array, offsets: np.ndarray, separator: str | bytes
) -> pa.Array:
    """Join the string or binary values in each segment with ``separator``."""
    lists = pa.LargeListArray.from_arrays(offsets, values)
    return pc.binary_join(lists, pa.scalar(separator, values.type))


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and row offsets."""
    tokens = pc.ascii_split_whitespace(in_one_piece(texts).fill_null(""))
    words = tokens.flatten()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, offsets
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word.

    Words of up to 16 bytes take a vectorized path that mixes them as two 64-bit integers.
    """
    data, offsets = unpack(words, "u1")
    starts, lengths = offsets[:-1], np.diff(offsets)
    windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    heads = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(heads + lengths.view(np.uint64) * _HASH_MULTIPLIER)
    over_8_bytes = np.flatnonzero(lengths > 8)
    tails = windows[starts[over_8_bytes] + 8] & _LOW_BYTE_MASKS.take(
        lengths[over_8_bytes] - 8, mode="clip"
    )
    hashes[over_8_bytes] = mix64(hashes[over_8_bytes] + tails)
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    long_words = (
        words.take(over_16_bytes).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes[over_16_bytes] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(over_16_bytes)
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class HashLookup:
    """Lookup over sorted, distinct hashes, with a prefix bitmap that filters out most misses."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 4
        self.hashes = hashes
        self._shift = np.uint64(64 - prefix_bits)
        self._is_taken = np.zeros(1 << prefix_bits, bool)
        self._is_taken[(hashes >> self._shift).view(np.int64)] = True

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``query_hashes`` and in the stored hashes."""
        candidates = self._is_taken[
            (query_hashes >> self._shift).view(np.int64)
        ].nonzero()[0]
        positions = self.hashes[:-1].searchsorted(query_hashes[candidates])
        is_match = self.hashes[positions] == query_hashes[candidates]
        return candidates[is_match], positions[is_match]


class RollingHash:
    """Polynomial rolling hash over a sequence of hashes, with constant time per short window."""

    def __init__(self, hashes: np.ndarray):
        inverse = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 64))
        terms = hashes * np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self._shifts = np.cumprod(np.full(len(hashes) + 1, inverse))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])
