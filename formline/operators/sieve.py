"""Bloom filter joins that look up keys in a large table without shuffling the whole table.

The lookup keys grow with the data, so they cannot be broadcast. Their Bloom filter, a bounded table of 64-bit
words, is broadcast instead. It has no false negatives, and only the rows that pass it reach the exact join.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_WORDS = 1 << 19


def _bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, key: list[str], how: str
) -> DataFrame:
    # Equal values of different types hash differently, so columns with mismatched types are left to the exact join.
    key_hash = xxhash64(
        lit(0),
        *(name for name in key if dict(rows.dtypes)[name] == dict(lookup.dtypes)[name])
    )
    word_index = pmod(shiftright(key_hash, 18), lit(_WORDS))
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Return all ``rows`` whose ``key`` is in ``lookup``, plus any false positives, without shuffling ``rows``."""
    return _bloom_filter_join(rows, lookup, key, "left_semi")


def matches(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Semi join ``rows`` with ``lookup``. Scans ``lookup`` twice."""
    return apply_bloom_filter(rows, lookup, key).join(
        lookup.select(*key).distinct(), key, "left_semi"
    )


def bloom_left_join(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Left join ``rows`` with a ``lookup`` that matches few of their keys. Both inputs should be cheap to rescan."""
    joined_candidates = apply_bloom_filter(rows, lookup, key).join(lookup, key, "left")
    return joined_candidates.unionByName(
        _bloom_filter_join(rows, lookup, key, "left_anti"), allowMissingColumns=True
    )


def bloom_anti_join(rows: DataFrame, lookup: DataFrame, key: list[str]) -> DataFrame:
    """Anti join ``rows`` with ``lookup``. Both inputs should be cheap to rescan."""
    false_positives = apply_bloom_filter(rows, lookup, key).join(
        lookup, key, "left_anti"
    )
    return false_positives.unionByName(
        _bloom_filter_join(rows, lookup, key, "left_anti")
    )
