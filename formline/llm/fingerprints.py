"""Scaled MinHash (FracMinHash) sketches, which keep every shingle hash in the lowest fraction of the hash range.

Unlike a fixed-size sketch, a scaled sketch grows with its text, and a given shingle is consistently kept or
dropped across all texts. This allows estimating the containment of a short text in a long one, and makes the
sketch of a collection the union of its members' sketches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    avg,
    coalesce,
    concat,
    explode,
    explode_outer,
    lit,
    lower,
    size,
    sort_array,
    transform,
    try_divide,
)

from formline.llm.arrays import to_list_array
from formline.llm.runtime import select_id_and_text, map_column, text_or_empty
from formline.llm.words import build_shingle_sets

SCALE = 8
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sorted hashes of about one in ``scale`` of the text's distinct word shingles.

    The sketch is empty if the text is null or has no words, and may also be empty for very short text.
    """

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, shingle_words)
        hashes = (hashes >> 1).view(np.int64)
        sampled_indices = np.flatnonzero(hashes <= _MAX_HASH // scale)
        return to_list_array(
            hashes[sampled_indices], np.searchsorted(sampled_indices, offsets)
        )

    return map_column(text_or_empty(text), sketch_chunk, "array<bigint>")


def fingerprint_documents(
    docs: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``sketch`` for every row, including duplicates and null ids. Does not shuffle."""
    return select_id_and_text(docs).select(
        "doc_id", sketch("text", scale, shingle_words).alias("sketch")
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    If ``query`` is empty, the result is 1 when ``reference`` is also empty and 0 otherwise.
    """
    intersection_size = size(array_intersect(query, reference))
    return coalesce(
        try_divide(intersection_size, size(query)),
        (size(reference) == 0).cast("double"),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both sketches are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(array_union(left, right))), lit(1.0)
    )


def merge(left: Column, right: Column) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return sort_array(array_union(left, right))


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale`` without rereading the text."""
    return F.filter(hashes, lambda value: value <= _MAX_HASH // scale)


def format_sketch(hashes: Column) -> Column:
    """Format a sketch as a bracketed string of hexadecimal hashes."""
    return concat(
        lit("["),
        lower(array_join(transform(hashes, lambda value: F.hex(value)), " ")),
        lit("]"),
    )


def merge_sketches_by_group(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge each group's ``sketch`` values. Returns one row per ``hash``, as a group may be too large for one row."""
    return sketches.select(*keys, explode("sketch").alias("hash")).distinct()


def estimate_containment(sketches: DataFrame, reference: DataFrame) -> DataFrame:
    """Estimate the fraction of each ``doc_id``'s shingles in a ``merge_sketches_by_group`` result (0 for an empty sketch)."""
    hashes = sketches.select("doc_id", explode_outer("sketch").alias("hash"))
    reference_hashes = reference.select("hash").distinct().withColumn("found", lit(1.0))
    joined = hashes.join(reference_hashes.hint("rebalance"), "hash", "left")
    return joined.groupBy("doc_id").agg(
        avg(coalesce("found", lit(0.0))).alias("containment")
    )
