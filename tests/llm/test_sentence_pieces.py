"""Tests that chunked encoding matches the SentencePiece library's token IDs for the full text."""

import itertools
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tests.helpers import sort_rows, rows_of
from tests.llm.corpora import documents, make_edge_case_rows
from viewmill.llm.piece_lattice import PieceModel, find_best_path
from viewmill.llm.queries import PIECE_MODEL, sentence_piece_ids
from viewmill.llm.sentence_pieces import decode_pieces, encode_pieces
from viewmill.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())


def encode_chunked(model, text, chunk_size):
    chunks = list(model.chunks(text, chunk_size))
    states = find_best_path([model.transfer_matrix(*chunk) for chunk in chunks])
    ids_per_chunk = map(model.trace, *zip(*chunks), states, states[1:])
    return np.concatenate(list(ids_per_chunk)).tolist()


@pytest.mark.parametrize("inner", range(6))
def test_find_best_path_matches_brute_force(inner):
    rng = np.random.default_rng(inner)
    sizes = [1, *rng.integers(1, 5, inner), 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]
    paths = itertools.product(*map(range, sizes))
    best_path = max(
        paths, key=lambda p: sum(m[a, b] for m, a, b in zip(matrices, p, p[1:]))
    )
    assert find_best_path(matrices) == list(best_path)


@settings(max_examples=100, deadline=None)
@given(
    parts=st.lists(
        st.sampled_from([*"aetn -\n1é🙂", "tion", "international", "  "]), max_size=120
    ),
    size=st.integers(32, 150),
)
def test_chunked_encoding_matches_library_for_any_chunk_size(
    model, library, parts, size
):
    assert encode_chunked(model, "".join(parts), size) == library.encode("".join(parts))


@pytest.mark.parametrize("unit", ["a", " ", "ab", "acgt"])
def test_chunked_encoding_handles_text_without_safe_split_points(model, library, unit):
    text = "".join(random.Random(0).choices(unit, k=2_049))
    assert encode_chunked(model, text, 512) == library.encode(text)


def test_unigram_encoding_follows_viterbi_path():
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    proto = model_pb2.ModelProto()
    rng = random.Random(0)
    proto.ParseFromString(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece in proto.pieces[259:]:
        piece.score = -rng.uniform(2, 9)
    unigram = SentencePieceProcessor(model_proto=proto.SerializeToString())
    text = "".join(
        rng.choices(["inter", "nation", "al", " ", "the", "🧿", "restore"], k=200)
    )
    assert encode_chunked(
        PieceModel(proto.SerializeToString()), text, 37
    ) == unigram.encode(text)


@settings(max_examples=200, deadline=None)
@given(
    ids=st.lists(
        st.one_of(st.integers(0, 300), st.integers(0, 31_999), st.just(28_705))
    )
)
def test_decode_matches_library(model, library, ids):
    decoded = model.decode(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) or "", None]


def test_edge_case_rows_match_library_and_round_trip(spark, library):
    path = get_tokenizer_path(PIECE_MODEL)
    rows = make_edge_case_rows()
    encoded_df = encode_pieces(documents(spark, rows), path, chunk_chars=40)
    decoded_col = decode_pieces(spark, col("ids"), path)
    expected = [
        (doc_id, library.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert rows_of(encoded_df, "doc_id", "ids", decoded_col) == sort_rows(expected)


def test_all_sample_texts_round_trip(spark, sample):
    assert rows_of(sentence_piece_ids(spark, sample), "round_trip") == [(True,)] * 1_000
