"""Sequence packing: concatenate all documents and split them into fixed-length training sequences.

The first pass encodes each partition and materializes its token ids with their running total. Prefix sums of
the partition totals then give each token its global offset, and the second pass splits at multiples of the
sequence length. Only the few sequences that span two stored runs are shuffled and merged.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from formline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_list_array,
    to_struct_array,
)
from formline.llm.runtime import map_batches, stored
from formline.llm.tokens import (
    ID_TYPE,
    RUN_COLUMNS,
    TokenStream,
    compute_partition_offsets,
    with_stream_offset,
)

SEQUENCE_LENGTH = 2048

_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    "pieces array<struct<offset: bigint, length: bigint, doc_id: bigint, start: bigint, doc_tokens: bigint>>"
)


def _split_run(
    run: pa.StructScalar, length: int, stored_type: np.dtype
) -> pa.RecordBatch:
    """Split a run at sequence boundaries, returning one fragment per sequence it overlaps."""
    start = run["start"].as_py()
    ids = np.frombuffer(run["ids"].as_buffer(), stored_type)
    doc_tokens = run["doc_tokens"].values.to_numpy()
    doc_offsets = lengths_to_offsets(doc_tokens)
    sequence_offsets = np.union1d(
        np.arange(-start % length, len(ids), length), [0, len(ids)]
    )
    piece_offsets = np.union1d(sequence_offsets, doc_offsets)
    doc_idx = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
    pieces = to_struct_array(
        offset=(start + piece_offsets[:-1]) % length,
        length=np.diff(piece_offsets),
        doc_id=run["doc_ids"].values.take(doc_idx),
        start=piece_offsets[:-1] - doc_offsets[doc_idx],
        doc_tokens=doc_tokens[doc_idx],
    )
    return pa.record_batch(
        {
            "sequence_id": (start + sequence_offsets[:-1]) // length,
            "n_tokens": np.diff(sequence_offsets),
            "ids": to_binary_array(ids.astype(ID_TYPE), sequence_offsets),
            "pieces": to_list_array(
                pieces, np.searchsorted(piece_offsets, sequence_offsets)
            ),
        }
    )


def _split_runs(
    batches: Iterable[pa.RecordBatch], length: int, stored_type: np.dtype, full: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch.to_struct_array():
            fragments = _split_run(run, length, stored_type)
            yield fragments.filter((fragments["n_tokens"].to_numpy() == length) == full)


def _merge_partial_sequences(
    fragments_df: DataFrame, length: int, pad_id: int
) -> DataFrame:
    """Merge the fragments at run boundaries into sequences. A sequence has at most ``length`` fragments."""
    fragment = struct(col("pieces")[0]["offset"].alias("offset"), "ids", "pieces")
    grouped_df = fragments_df.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        sort_array(collect_list(fragment)).alias("shares"),
    )
    ids = aggregate("shares.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        ids, ID_TYPE.itemsize * length, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        flatten("shares.pieces").alias("pieces"),
    )


def pack(
    docs_df: DataFrame,
    stream: TokenStream,
    length: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence: zero-based ``sequence_id``, ``n_tokens`` excluding padding, ``ids`` and ``pieces``.

    ``ids`` holds little-endian unsigned 32-bit integers. ``pieces`` records the document boundaries: each
    document span has its ``offset`` and ``length`` in the sequence, the ``doc_id``, its ``start`` in that
    document, and the document's ``doc_tokens``. Only the last sequence can be short. It is padded with
    ``pad_id`` unless its length is a power of two.

    Null or empty text produces only the end token. Every row is packed, including duplicates and null ids, in
    an order that does not depend on the partitioning. Empty input produces no sequences.
    """
    stored_type = np.min_scalar_type(stream.largest_id()).newbyteorder("<")
    runs_df = stored(
        stream.encode(
            docs_df,
            lambda ids: {"ids": ids.astype(stored_type)},
            f"{RUN_COLUMNS}, ids binary",
        )
    )
    positioned_df = with_stream_offset(
        runs_df, compute_partition_offsets(runs_df)
    ).select("start", "doc_ids", "doc_tokens", "ids")
    split_fn = partial(_split_runs, length=length, stored_type=stored_type)
    full_df, fragments_df = (
        map_batches(positioned_df, partial(split_fn, full=full), _SEQUENCES_SCHEMA)
        for full in (True, False)
    )
    return full_df.unionByName(_merge_partial_sequences(fragments_df, length, pad_id))


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per document span, with its ``sequence_id`` and the ``ids`` that it covers."""
    pieces_df = sequences_df.select("sequence_id", "ids", inline("pieces"))
    byte_start = col("offset") * ID_TYPE.itemsize + 1
    byte_length = col("length") * ID_TYPE.itemsize
    return pieces_df.withColumn(
        "ids", substring("ids", byte_start.cast("int"), byte_length.cast("int"))
    )
