"""Byte-aligned variable-length encoding of 32-bit integers, with separate control bytes.

Each value takes one to four data bytes. A control byte stores the lengths of four values, two bits
each starting from the low bits, so decoding uses branch-free table lookups (Lemire, Kurz and
Rupp, "Stream VByte", 2018).
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Lookup tables indexed by control byte: the lengths, offsets and bit masks of its four values.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_TOTALS = _LENGTHS.sum(axis=1)
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_USED_BYTES = _MASKS.view(np.uint8) > 0


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.pad(values.astype("<u4"), (0, -len(values) % 4)).reshape(-1, 4)
    length_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        length_codes[:, index] << shift for index, shift in enumerate(_SHIFTS)
    )
    byte_mask = _USED_BYTES.take(control, axis=0)
    return control, groups.view(np.uint8).ravel().compress(byte_mask.ravel())


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values."""
    group_sizes = _TOTALS.take(control)
    starts = (
        _STARTS.take(control, axis=0) + (np.cumsum(group_sizes) - group_sizes)[:, None]
    )
    unaligned_words = np.ndarray(len(data), "<u4", np.pad(data, (0, 4)), strides=(1,))
    return (unaligned_words.take(starts) & _MASKS.take(control, axis=0)).ravel()[:count]
