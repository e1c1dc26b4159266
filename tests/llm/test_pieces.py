import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, every

from formline.llm.double_array import DoubleArray
from formline.llm.pieces import PieceModel, encode_documents
from formline.llm.queries import PIECE_TOKENIZER, sentence_pieces
from formline.llm.tokens import resolve_tokenizer_path
from tests.llm.made_up import (
    LANGUAGES,
    documents,
    to_sorted_tuples,
    odd_rows,
    make_prose,
)

# Piece type enum values in the SentencePiece model protobuf.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.from_file(resolve_tokenizer_path(PIECE_TOKENIZER))


@pytest.fixture(scope="module")
def unigram_file(model, tmp_path_factory) -> str:
    """Write the model's pieces and scores as a unigram model file, so sentencepiece runs its own Viterbi on them."""
    processor = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_TOKENIZER)
    )

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece_id: int) -> bytes:
        type_predicates = {
            UNKNOWN: processor.is_unknown,
            CONTROL: processor.is_control,
            BYTE: processor.is_byte,
        }
        piece_type = next(
            (
                candidate
                for candidate, predicate in type_predicates.items()
                if predicate(piece_id)
            ),
            NORMAL,
        )
        score_and_type = struct.pack(
            "<BfBB", 0x15, model.scores[piece_id], 0x18, piece_type
        )
        return encode_field(
            1,
            encode_field(1, processor.id_to_piece(piece_id).encode()) + score_and_type,
        )

    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    preserve_whitespace = encode_field(3, b"\x20\x00")
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(
        b"".join(map(encode_piece, range(len(processor))))
        + unigram_with_byte_fallback
        + preserve_whitespace
    )
    return str(path)


@given(
    st.sets(
        st.binary(min_size=1, max_size=3)
        | st.text("ab", min_size=1, max_size=5).map(str.encode)
    ),
    st.data(),
)
def test_double_array_finds_all_key_occurrences(keys, data):
    entries = {key: i for i, key in enumerate(keys)}
    text = b"".join(
        data.draw(
            st.lists(
                st.sampled_from([*sorted(keys), b"a", b"\xff", b"\x00"]), max_size=10
            )
        )
    )
    matches = DoubleArray.of(entries).find_all(
        np.frombuffer(text, np.uint8), np.full(len(text), len(text))
    )
    assert {
        (start, length, value)
        for length, starts, values in matches
        for start, value in zip(starts, values)
    } == {
        (start, len(key), value)
        for key, value in entries.items()
        for start in range(len(text))
        if text.startswith(key, start)
    }


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" a▁\n😀é"), min_size=1, max_size=4))
def test_encode_decode_round_trip(model, texts):
    assert model.decode_chunk(model.encode_chunk(pa.array(texts))).to_pylist() == texts


def test_segmentation_matches_sentencepiece_library(unigram_file):
    texts = [
        make_prose(15, seed, lang) for seed in range(100) for lang in LANGUAGES
    ] + ["", " a  b\t🦜 漢字\u0001", "Hello, world!"]
    expected = sentencepiece.SentencePieceProcessor(model_file=unigram_file).encode(
        texts
    )
    model = PieceModel.from_file(unigram_file)
    actual = model.encode_chunk(pa.array(texts)).to_pylist()
    # Ties between equal-scoring segmentations, such as the same pieces reordered, may be broken differently.
    assert [model.scores[ids].sum() for ids in actual] == pytest.approx(
        [model.scores[ids].sum() for ids in expected], abs=1e-3
    )
    assert sum(
        actual_ids == expected_ids for actual_ids, expected_ids in zip(actual, expected)
    ) > 0.97 * len(texts)


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    hello_ids = model.encode_chunk(pa.array(["Hello"]))[0].as_py()
    rows = [
        (None,),
        ([],),
        ([1, *hello_ids, None, 10**6, -1, 2],),
        ([int(model.byte_ids[0xFF])],),
    ]
    decoded = spark.createDataFrame(rows, "ids array<int>").select(
        model.decode(col("ids"))
    )
    assert [row[0] for row in decoded.collect()] == ["", "", "Hello", "�"]


def test_edge_case_rows_and_empty_table(spark, model):
    rows = odd_rows()
    actual = encode_documents(documents(spark, rows), model).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.n_pieces > 0, row.round_trip) for row in actual
    ) == to_sorted_tuples((doc_id, bool(text), True) for doc_id, text in rows)
    assert encode_documents(documents(spark, []), model).collect() == []


def test_sentence_pieces_query_round_trips_all_documents(spark, small_tables):
    assert sentence_pieces(spark, small_tables).agg(every("round_trip")).first()[0]
