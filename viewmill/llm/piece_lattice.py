"""SentencePiece segmentation as a max-plus scan over the chunks of a text.

Normalized text is split into fixed-size chunks. The *state* of a chunk boundary is the piece that
covers the first character after it. A chunk's *transfer matrix* holds the score of the pieces
between each pair of left and right states. Max-plus matrix multiplication is associative, so a tree
scan finds the state of every boundary on the best path. Each chunk is then encoded independently
between its two states.

For a unigram model, that path is the Viterbi segmentation. A BPE model has no such objective, but
its segmentation is the only one in which every contiguous run of pieces re-encodes to itself
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Transitions that fail this check
score negative infinity, so the scan returns exactly the ids SentencePiece gives for the full text.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from viewmill.llm.arrays import lengths_to_offsets, join_runs

# Later protobuf fields override earlier ones. When appended to a model, this normalizer message
# clears the character map and disables the dummy prefix and extra whitespace removal.
_NO_NORMALIZER_PROTO = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"
_SPACE_MARK, _REPLACEMENT = "▁", "�"

State = tuple[int, int]


def max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product: ``out[i, j] = max(left[i, :] + right[:, j])``."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state of each boundary on the best path that starts and ends in state 0.

    The up-sweep multiplies adjacent matrices pairwise. The down-sweep uses the outer states of each
    pair to choose the state between them.
    """
    if len(matrices) == 1:
        if not np.isfinite(matrices[0][0, 0]):
            raise ValueError("the model allows no segmentation of a text")
        return [0, 0]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    outer_states = find_best_path(
        [max_plus_matmul(*pair) for pair in pairs] + list(matrices[2 * len(pairs) :])
    )
    states = []
    for (left, right), start_state, end_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [start_state, int(np.argmax(left[start_state] + right[:, end_state]))]
    return states + outer_states[len(pairs) :]


class PieceModel:
    """A BPE or unigram model with byte fallback that supports chunked encoding.

    A chunk is a ``body`` plus a margin of context ``before`` and ``after`` it. The context is empty
    at the ends of the document. A state is a piece's start and end offset in the concatenation of
    those three strings.
    """

    def __init__(self, definition: bytes):
        self._whole = processor = SentencePieceProcessor(model_proto=definition)
        self._bare = SentencePieceProcessor(
            model_proto=definition + _NO_NORMALIZER_PROTO
        )
        pieces = [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError("a model without byte fallback cannot encode every text")
        self._scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(pieces))]
        )
        self._ids, piece_bytes, unknown_score = {}, [], self._scores.min() - 10
        for piece_id, piece in enumerate(pieces):
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                self._scores[piece_id] = (
                    0 if 0x80 <= piece_bytes[-1][0] < 0xC0 else unknown_score
                )
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(None)
            else:
                piece_bytes.append(piece.replace(_SPACE_MARK, " ").encode())
                self._ids[piece] = piece_id
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._inner_pairs = {p[i : i + 2] for p in self._ids for i in range(len(p) - 1)}
        self._has_prefix = self.normalize("a").startswith(_SPACE_MARK)
        self._opens_word = [piece.startswith(_SPACE_MARK) for piece in pieces]
        self._is_unigram = _supports_nbest(processor)
        self.margin = max(map(len, self._ids))
        # Text with no safe split point is usually periodic, so its halves often hit the cache.
        self.transfer_matrix = lru_cache(maxsize=256)(self._transfer_matrix)

    def normalize(self, text: str) -> str:
        """Apply the model's text normalization."""
        return self._whole.normalize(text)

    def chunks(self, text: str, size: int) -> Iterator[tuple[str, str, str]]:
        """Normalize and chunk a text, increasing ``size`` if boundary states could overlap."""
        text = self.normalize(text)
        size = max(size, 2 * self.margin)
        for start in range(0, max(1, len(text)), size):
            before = text[max(0, start - self.margin) : start]
            end = start + size
            yield before, text[start:end], text[end : end + self.margin]

    def trace(
        self, before: str, body: str, after: str, left: int, right: int
    ) -> np.ndarray:
        """Return the ids from the left state (inclusive) to the right state (exclusive)."""
        text, left_states, right_states = self._boundaries(before, body, after)
        return self._between(text, left_states[left], right_states[right])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text using a lookup table."""
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        row_bytes = join_runs(
            self._spellings.take(ids.flatten()), offsets, b""
        ).to_pylist()
        return pa.array(
            map(self._text, (row.values for row in ids), row_bytes), pa.string()
        )

    def _text(self, ids: pa.Array | None, raw_bytes: bytes | None) -> str | None:
        """Decode a row; fall back to SentencePiece on control ids, bad UTF-8 or prefix mismatch."""
        if ids is None or not len(ids):
            return None if ids is None else ""
        text = raw_bytes.decode(errors="replace") if raw_bytes else _REPLACEMENT
        if _REPLACEMENT in text or self._opens_word[ids[0].as_py()] != self._has_prefix:
            return self._whole.decode(ids.drop_null().to_pylist()) or ""
        return text[self._has_prefix :]

    def _transfer_matrix(self, before: str, body: str, after: str) -> np.ndarray:
        """Compute the score from each left state to each right state, up to a constant."""
        text, left_states, right_states = self._boundaries(before, body, after)
        interior = range(
            max(end for _, end in left_states),
            min(start for start, _ in right_states) + 1,
        )
        if (first_split := self._first_cut(text, interior)) is not None:
            # All paths agree between the first and last split points, which no piece can span.
            last_split = self._first_cut(text, interior[::-1])
            return self._scored(text, left_states, [first_split]) + self._scored(
                text, [last_split], right_states
            )
        if len(body) < 4 * self.margin:
            return self._scored(text, left_states, right_states)
        head = body[: len(body) // 2]
        tail = body[len(body) // 2 :]
        return max_plus_matmul(
            self.transfer_matrix(before, head, tail[: self.margin]),
            self.transfer_matrix(head[-self.margin :], tail, after),
        )

    def _boundaries(self, before: str, body: str, after: str) -> tuple[str, list, list]:
        text = before + body + after
        left_states = self._states(text, len(before)) if before else [(0, 0)]
        right_states = (
            self._states(text, len(text) - len(after))
            if after
            else [(len(text), len(text))]
        )
        return text, left_states, right_states

    def _states(self, text: str, position: int) -> list[State]:
        return [
            (start, end)
            for start in range(max(0, position - self.margin + 1), position + 1)
            for end in range(position + 1, min(len(text), start + self.margin) + 1)
            if end - start == 1 or text[start:end] in self._ids
        ]

    def _first_cut(self, text: str, positions: range) -> State | None:
        candidates = (i for i in positions if 0 < i < len(text))
        split_points = (
            (i, i) for i in candidates if text[i - 1 : i + 1] not in self._inner_pairs
        )
        return next(split_points, None)

    def _scored(
        self, text: str, left_states: Sequence[State], right_states: Sequence[State]
    ) -> np.ndarray:
        paths = (
            self._between(text, left, right)
            for left in left_states
            for right in right_states
        )
        scores = [-np.inf if ids is None else self._scores[ids].sum() for ids in paths]
        return np.reshape(scores, (len(left_states), len(right_states)))

    def _between(self, text: str, left: State, right: State) -> np.ndarray | None:
        left_ids, right_ids = (
            self._piece_ids(text[start:end]) for start, end in (left, right)
        )
        if self._is_unigram:
            inner_ids = self._bare.encode_as_numpy(text[left[1] : right[0]])
            return np.concatenate([np.array(left_ids, inner_ids.dtype), inner_ids])
        ids = self._bare.encode_as_numpy(text[left[0] : right[1]])
        end = max(0, len(ids) - len(right_ids))
        boundaries_match = (
            ids[: len(left_ids)].tolist() == left_ids
            and ids[end:].tolist() == right_ids
        )
        return ids[:end] if boundaries_match else None

    def _piece_ids(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        return [self._whole.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]


@lru_cache(maxsize=1)
def load_model(definition: bytes) -> PieceModel:
    """Load a model from its serialized bytes, caching it per process."""
    return PieceModel(definition)


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
