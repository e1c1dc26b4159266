import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, concat_ws, size

from formline.llm import fingerprints
from formline.llm.fingerprints import (
    containment,
    fingerprint_documents,
    estimate_jaccard,
    sketch,
)
from formline.llm.words import build_shingle_sets, hash_words
from tests.llm import plain
from tests.llm.made_up import documents, to_sorted_tuples, odd_rows, make_prose

TEXTS = st.lists(
    st.text("aAb é\n\t\x00", max_size=40) | st.text("ab", max_size=40),
    min_size=1,
    max_size=5,
)


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(texts))
    words_per_text = [plain.split_lowercase_words(text) for text in texts]
    assert np.diff(offsets).tolist() == [len(words) for words in words_per_text]
    all_words = [word for words in words_per_text for word in words]
    assert (
        len(set(zip(all_words, hashes.tolist())))
        == len(set(all_words))
        == len(set(hashes.tolist()))
    )


@given(TEXTS, st.integers(1, 5))
def test_shingle_set_overlap_matches_reference(texts, shingle_size):
    hashes, offsets = build_shingle_sets(pa.array(texts), shingle_size)
    actual = np.split(hashes, offsets[1:-1])
    expected = [plain.shingles(text, shingle_size) for text in texts]
    assert [len(shingles) for shingles in actual] == [
        len(shingles) for shingles in expected
    ]
    assert [len(np.intersect1d(actual[0], shingles)) for shingles in actual] == [
        len(expected[0] & shingles) for shingles in expected
    ]


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    excerpt = make_prose(600, 1)
    unrelated = make_prose(600, 2)
    filler = make_prose(40_000, 3)
    texts_df = spark.createDataFrame(
        [(excerpt, f"{excerpt} {unrelated}", unrelated, f"{filler} {excerpt}")],
        ["a", "b", "c", "book"],
    )
    sketches_df = texts_df.select(
        *(sketch(name).alias(name) for name in texts_df.columns)
    )
    book = col("book")
    estimates_df = sketches_df.select(
        *(containment(col(name), book) for name in "abc"),
        estimate_jaccard(col("a"), book),
        size(book),
    )
    assert tuple(estimates_df.first()) == (
        1.0,
        pytest.approx(0.5, abs=0.12),
        0.0,
        pytest.approx(0.015, abs=0.01),
        pytest.approx(5075, rel=0.06),
    )


def test_merged_and_downsampled_sketches_match_sketches_built_from_text(spark):
    texts_df = spark.createDataFrame(
        [(make_prose(500, 1), make_prose(500, 2))], ["a", "b"]
    )
    combined_text = concat_ws(" ", "a", "b")
    row = texts_df.select(
        fingerprints.merge(sketch("a", 4, 1), sketch("b", 4, 1)).alias("merged"),
        sketch(combined_text, 4, 1).alias("together"),
        fingerprints.downsample_sketch(sketch("a", 2), 16).alias("coarsened"),
        sketch("a", 16).alias("coarse"),
    ).first()
    assert row.merged == row.together and row.coarsened == row.coarse and row.coarse


def test_containment_in_merged_corpus_sketch(spark):
    corpus_sketches_df = fingerprint_documents(
        documents(spark, [(doc_id, make_prose(400, doc_id)) for doc_id in range(5)])
    )
    query_rows = [
        (1, make_prose(400, 1)),
        (2, make_prose(400, 2) + " " + make_prose(400, 99)),
        (3, make_prose(400, 98)),
        (4, None),
    ]
    containment_df = fingerprints.estimate_containment(
        fingerprint_documents(documents(spark, query_rows)),
        fingerprints.merge_sketches_by_group(corpus_sketches_df),
    )
    assert dict(containment_df.collect()) == {
        1: 1.0,
        2: pytest.approx(0.5, abs=0.15),
        3: 0.0,
        4: 0.0,
    }


def test_edge_case_rows(spark):
    rows = odd_rows()
    sketches_df = fingerprint_documents(documents(spark, rows), scale=1)
    assert to_sorted_tuples(
        sketches_df.select("doc_id", size("sketch")).collect()
    ) == to_sorted_tuples(
        (doc_id, len(plain.shingles(text, 5))) for doc_id, text in rows
    )
    doc_sketch = col("sketch")
    empty_sketch = array().cast("array<bigint>")
    for row in sketches_df.select(
        size(doc_sketch),
        containment(doc_sketch, doc_sketch),
        estimate_jaccard(doc_sketch, doc_sketch),
        containment(empty_sketch, doc_sketch),
    ).collect():
        assert tuple(row[1:]) == (1.0, 1.0, float(row[0] == 0))


def test_empty_table(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
