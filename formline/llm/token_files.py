"""Read and write a corpus's token ids as Simple-8b encoded files.

``<folder>/runs`` holds one file per ``doc_id`` range. Each record is a run of complete documents: their ids
and lengths, followed by the encoded words, escapes and per-block offsets as little-endian bytes. Records are
stored in uncompressed Parquet so that Spark can commit the files safely on any storage and split them for
reading. ``<folder>/parts`` holds each file's start offset in the token stream. It is written last, so its
presence marks the output as complete.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from formline.llm import simple8b
from formline.llm.arrays import to_binary_array, lengths_to_offsets
from formline.llm.runtime import map_batches
from formline.llm.tokens import (
    ID_TYPE,
    RUN_COLUMNS,
    TokenStream,
    compute_partition_offsets,
    with_stream_offset,
)

_RUNS_SCHEMA = ", ".join(
    [RUN_COLUMNS, *(f"{name} binary" for name in simple8b.EncodedBlocks._fields)]
)
_PARTITIONS_SCHEMA = "part int, part_start bigint"


def write_token_files(
    docs: DataFrame,
    stream: TokenStream,
    folder: str,
    escape_bits: int = simple8b.ESCAPE_BITS,
) -> None:
    """Tokenize and write all documents in ascending ``doc_id`` order. Fail if token files already exist.

    Null or empty text produces only the end-of-document id. Rows are not deduplicated, and null ids sort
    first. An empty table produces a folder that reads back as empty.
    """
    encoded = stream.encode(
        docs, lambda ids: simple8b.encode(ids, escape_bits)._asdict(), _RUNS_SCHEMA
    )
    encoded.write.parquet(f"{folder}/runs", compression="none")
    runs = docs.sparkSession.read.schema(_RUNS_SCHEMA).parquet(f"{folder}/runs")
    compute_partition_offsets(runs).coalesce(1).write.parquet(f"{folder}/parts")


def _read_runs_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    runs = spark.read.schema(_RUNS_SCHEMA).parquet(f"{folder}/runs")
    return with_stream_offset(
        runs, spark.read.schema(_PARTITIONS_SCHEMA).parquet(f"{folder}/parts")
    )


def _iter_encoded_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, simple8b.EncodedBlocks]]:
    for batch in batches:
        for run in batch.to_struct_array():
            dtypes = simple8b.STORAGE_DTYPES._asdict().items()
            yield run, simple8b.EncodedBlocks(
                *(np.frombuffer(run[name].as_buffer(), dtype) for name, dtype in dtypes)
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start``, ``n_tokens``, and ``ids`` as little-endian uint32."""

    def decode_documents(batches):
        for run, encoded in _iter_encoded_runs(batches):
            offsets = lengths_to_offsets(run["doc_tokens"].values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": run["doc_ids"].values,
                    "start": run["start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        simple8b.decode(encoded, 0, offsets[-1]).astype(
                            ID_TYPE, copy=False
                        ),
                        offsets,
                    ),
                }
            )

    return map_batches(
        _read_runs_with_offsets(spark, folder),
        decode_documents,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Read the tokens in ``[start, end)`` as rows of ``start`` and ``ids``, decoding only overlapping blocks."""

    def decode_range(batches):
        for run, encoded in _iter_encoded_runs(batches):
            run_start = run["start"].as_py()
            run_length = run["n_tokens"].as_py()
            ids = simple8b.decode(
                encoded, max(start - run_start, 0), min(end - run_start, run_length)
            )
            yield pa.record_batch(
                {
                    "start": [max(start, run_start)],
                    "ids": [ids.astype(ID_TYPE).tobytes()],
                }
            )

    overlaps_range = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(end)
    )
    return map_batches(
        _read_runs_with_offsets(spark, folder).filter(overlaps_range),
        decode_range,
        "start bigint, ids binary",
    )
