"""Test sequence packing and token files against a reference tokenizer that encodes each full text separately."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from formline.llm import queries, simple8b, tokens
from formline.llm.packing import pack, explode_pieces
from formline.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from formline.llm.tokens import (
    Encoder,
    TokenStream,
    sort_in_stream_order,
    resolve_tokenizer_path,
)
from tests.llm.made_up import documents, odd_rows, make_prose

END = 7
TOKEN_ID_RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8)


@pytest.fixture(scope="module")
def stream() -> TokenStream:
    return TokenStream.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER), END)


@pytest.fixture(scope="module")
def ids_of(stream):
    tokenizer = Tokenizer.from_str(stream.definition)
    return lambda text, eos_id=END: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoder_and_model(request):
    definition = TokenStream.from_file(
        resolve_tokenizer_path(request.param), END
    ).definition
    return Encoder(definition), Tokenizer.from_str(definition)


@pytest.fixture
def corpus(spark, configure, ids_of):
    """Return edge-case and regular documents in several partitions, and (doc_id, token ids) pairs in stream order."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = odd_rows() + [(100 + seed, make_prose(seed * 7, seed)) for seed in range(40)]
    ordered = sort_in_stream_order(documents(spark, rows)).collect()
    assert [row.doc_id for row in ordered] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    return documents(spark, rows[::-1], 5), [
        (row.doc_id, ids_of(row.text)) for row in ordered
    ]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("aΣB1's \n\x0b\x1c\x85\xa0́.<|>"), min_size=1, max_size=4
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder_and_model, texts):
    encoder, tokenizer = encoder_and_model
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoding_is_correct_after_word_cache_reset(stream, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_WORD_CACHE_BYTES", 2000)
    encoder = Encoder(stream.definition)
    for text in (make_prose(60, seed) for seed in range(10)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1]


def test_pack_splits_token_stream_into_fixed_length_sequences(stream, corpus):
    docs, expected = corpus
    all_tokens = [token for _, ids in expected for token in ids]
    sequences = pack(docs, stream, length=100, pad_id=9)
    actual = sorted(sequences.collect())
    assert [row.sequence_id for row in actual] == list(
        range(-(-len(all_tokens) // 100))
    )
    assert [
        token for row in actual for token in unpack_token_ids(row.ids)[: row.n_tokens]
    ] == all_tokens
    assert all(
        [piece.offset for piece in row.pieces]
        == [0, *accumulate(p.length for p in row.pieces)][:-1]
        for row in actual
    )

    rebuilt = []
    for piece in sorted(
        explode_pieces(sequences).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    ):
        if piece.start == 0:
            rebuilt.append((piece.doc_id, []))
        assert (piece.start, piece.doc_tokens) == (
            len(rebuilt[-1][1]),
            len(expected[len(rebuilt) - 1][1]),
        )
        rebuilt[-1][1].extend(unpack_token_ids(piece.ids))
    assert rebuilt == expected


@pytest.mark.parametrize(
    ("count", "sizes"), [(0, []), (16, [16]), (20, [16, 4]), (21, [16, 16])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, stream, count, sizes
):
    actual = sorted(
        pack(
            documents(spark, [(doc_id, "") for doc_id in range(count)]),
            stream,
            16,
            pad_id=9,
        ).collect()
    )
    assert [len(row.ids) // 4 for row in actual] == sizes
    assert [token for row in actual for token in unpack_token_ids(row.ids)] == [
        END
    ] * count + [9] * (sum(sizes) - count)


@settings(deadline=None)
@given(
    TOKEN_ID_RUNS, st.sampled_from([1, 15, 20, 60]), st.floats(0, 1), st.floats(0, 1)
)
def test_simple8b_round_trips_arbitrary_ranges(
    runs, escape_bits, fraction_a, fraction_b
):
    rng = np.random.default_rng(1)
    ids = np.concatenate(
        [[2**32 - 1], *(rng.integers(0, 2**bits, count) for bits, count in runs)]
    ).astype(np.uint32)
    encoded = simple8b.encode(ids, escape_bits)
    start, end = sorted((int(fraction_a * len(ids)), int(fraction_b * len(ids))))
    assert simple8b.decode(encoded, 0, len(ids)).tolist() == ids.tolist()
    assert simple8b.decode(encoded, start, end).tolist() == ids[start:end].tolist()


def test_simple8b_word_layout_matches_documented_format():
    encoded = simple8b.encode(np.array([0] * 60 + [9000, 40_000, 2, 3], np.uint32))
    assert encoded.words.tolist() == [
        2 << 60 | 2**60 - 1,
        12 << 60 | 4 << 45 | 3 << 30 | 9001,
    ]
    assert [field.tolist() for field in encoded[1:]] == [[40_000], [0, 2], [0, 1]]


def test_token_files_support_full_and_range_reads(spark, stream, corpus, tmp_path):
    (docs, expected), output_dir = corpus, str(tmp_path)
    write_token_files(docs, stream, output_dir)
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(ids) for _, ids in expected)
    )
    all_tokens = [token for _, ids in expected for token in ids]
    for start, end in [
        (0, 1),
        (300, len(all_tokens) - 2000),
        (50_000, 50_000),
        (len(all_tokens) - 1, len(all_tokens) + 5),
    ]:
        chunks = sorted(read_token_range(spark, output_dir, start, end).collect())
        assert [
            token for chunk in chunks for token in unpack_token_ids(chunk.ids)
        ] == all_tokens[start:end]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, stream, output_dir)


def test_token_files_round_trip_empty_table(spark, stream, tmp_path):
    write_token_files(documents(spark, []), stream, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_file_and_packed_piece_checksums(spark, small_tables, ids_of):
    def checksum(ids: list[int]) -> int:
        return zlib.crc32(np.array(ids, "<u4").tobytes())

    texts = dict(
        queries.read_documents(spark, small_tables).select("doc_id", "text").collect()
    )
    token_file_rows = queries.token_file_contents(spark, small_tables).collect()
    assert {row.doc_id: row.ids_crc32 for row in token_file_rows} == {
        doc_id: checksum(ids_of(text, 2)) for doc_id, text in texts.items()
    }
    packed_rows = queries.packed_pieces(spark, small_tables).collect()
    assert sum(row.length for row in packed_rows) == sum(
        row.n_tokens for row in token_file_rows
    )
    assert all(
        row.ids_crc32
        == checksum(ids_of(texts[row.doc_id], 1)[row.start :][: row.length])
        for row in packed_rows
    )
