"""Test that the Bloom filter has no false negatives and that joins using it return exact results."""

import pytest

from formline.operators import sieve
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    ("words", "key_type"), [(1 << 19, "bigint"), (2, "bigint"), (1 << 19, "int")]
)
def test_joins_handle_nulls_duplicates_saturated_filter_and_mixed_key_types(
    spark, monkeypatch, words, key_type
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 700, 7) AS key", "id")
    keys_df = spark.range(100).selectExpr(
        f"CAST(nullif(id % 50 * 7, 14) AS {key_type}) AS key"
    )
    assert_same_rows(
        sieve.matches(df, keys_df, ["key"]), df.join(keys_df, "key", "left_semi")
    )
    assert_same_rows(
        sieve.bloom_anti_join(df, keys_df, ["key"]),
        df.join(keys_df, "key", "left_anti"),
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    assert (
        1000
        <= sieve.apply_bloom_filter(
            spark.range(100_000), spark.range(1000), ["id"]
        ).count()
        < 1100
    )
