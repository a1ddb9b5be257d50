"""Tests for tokenization, token files and packing against `tokenizers` output on full texts."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.helpers import sort_rows, rows_of, setting
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from viewmill.llm import varbyte
from viewmill.llm.packing import pack_sequences
from viewmill.llm.queries import (
    WORD_TOKENIZER,
    packed_sequences,
    read_corpus,
    token_file_index,
    load_tokenizer,
)
from viewmill.llm.token_files import read_token_files, write_token_files
from viewmill.llm.tokens import DocumentTokenizer, get_tokenizer_path
from viewmill.sources.tables import TableExistsError

ROWS = make_edge_case_rows() + [
    (100 - index, generate_text(index, index)) for index in range(60)
]


@cache
def library(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def ids_of(text, name=WORD_TOKENIZER):
    return library(name).encode(text or "", add_special_tokens=False).ids + [2]


def as_list(ids):
    return np.frombuffer(ids, "<u4").tolist()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture
def several_parts(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text() | st.text("aAsétT'.,!?%)<|>1 \ń "), min_size=1))
def test_per_word_encoding_matches_library(tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts)).to_pylist()
    assert list(map(as_list, encoded)) == list(map(ids_of, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    name = "byte_bpe_50k.json"
    texts = EDGE_CASE_TEXTS[1:]
    encoded = DocumentTokenizer.load(spark, get_tokenizer_path(name), 2).encode(
        pa.array(texts)
    )
    assert list(map(as_list, encoded.to_pylist())) == [
        ids_of(text, name) for text in texts
    ]


def test_encoding_respects_added_tokens(spark, tmp_path):
    extended = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    extended.add_tokens(["view mill"])
    extended.save(str(tmp_path / "extended.json"))
    loaded = DocumentTokenizer.load(spark, str(tmp_path / "extended.json"), 2)
    assert as_list(loaded.encode(pa.array(["view mill"]))[0].as_py()) == [49_408, 2]


def test_varbyte_encodes_control_and_data_bytes():
    control, data = varbyte.encode(np.array([7, 0x1234, 0x010000, 0xAABBCCDD, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes().hex(" ") == "07 34 12 00 00 01 dd cc bb aa ff 00 00 00"


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_varbyte_round_trip(numbers):
    encoded = varbyte.encode(np.array(numbers, np.uint32))
    assert varbyte.decode(*encoded, len(numbers)).tolist() == numbers


def test_token_files_store_all_rows_in_order(spark, tokenizer, several_parts, tmp_path):
    output_dir = tmp_path / "token files"
    write_token_files(documents(spark, ROWS), tokenizer, str(output_dir))
    files = sorted(output_dir.glob("*.svb"))
    (output_dir / "tokens-0-lost.svb").write_bytes(b"made-up remains of a lost task")
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    expected = sort_rows((doc_id, ids_of(text)) for doc_id, text in ROWS)
    assert (
        sort_rows((row.doc_id, as_list(row.ids)) for row in actual) == expected
        and len(files) > 1
    )
    assert [row.doc_id for row in actual] == [None] + [
        doc_id for doc_id, _ in expected[:-1]
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    counts = Counter(token for _, ids in expected for token in ids)
    ranking = as_list((output_dir / "ranking.u32").read_bytes())
    assert ranking == sorted(counts, key=lambda token: (-counts[token], token))
    assert sum(file.stat().st_size for file in files) < 1.7 * counts.total()

    with pytest.raises(TableExistsError):
        write_token_files(documents(spark, ROWS), tokenizer, str(output_dir))
    # Simulate file corruption.
    files[0].write_bytes(files[0].read_bytes()[:-3] + b"bad")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(output_dir)).collect()


def test_packing_splits_documents_by_binary_decomposition(
    spark, tokenizer, several_parts
):
    expected = []
    for doc_id, text in ROWS:
        ids, start = ids_of(text), 0
        while start < len(ids):
            length = min(64, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (doc_id, start, length, len(ids), ids[start : start + length])
            )
            start += length
    packed = rows_of(pack_sequences(documents(spark, ROWS), tokenizer, max_length=64))
    assert sort_rows((*row[1:-1], as_list(row[-1])) for row in packed) == sort_rows(
        expected
    )
    assert [row[0] for row in packed] == list(range(len(expected)))
    sort_keys = [
        (length, doc_id is not None, doc_id or 0) for _, doc_id, _, length, *_ in packed
    ]
    assert sort_keys == sorted(sort_keys)


def test_packing_rejects_non_power_of_two_max_length(spark, tokenizer):
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(documents(spark, []), tokenizer, max_length=3_000)


def test_token_index_and_packing_queries_on_sample_data(spark, data_root):
    location = data_root / "sf0.001"
    texts = rows_of(read_corpus(spark, location), "doc_id", "text")
    corpus = {doc_id: ids_of(text) for doc_id, text in texts}
    starts = np.cumsum([0, *map(len, corpus.values())])
    assert rows_of(token_file_index(spark, location)) == [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(corpus.items(), starts)
    ]
    tokens_seen = defaultdict(int)
    for doc_id, start, length, crc, total, _, offset in rows_of(
        packed_sequences(spark, location)
    ):
        assert (start, total, offset, 4096 % length) == (
            tokens_seen[doc_id],
            len(corpus[doc_id]),
            0,
            0,
        )
        assert crc == checksum(corpus[doc_id][start : start + length])
        tokens_seen[doc_id] += length
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in corpus.items()}
