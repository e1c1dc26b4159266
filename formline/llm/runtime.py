"""Cluster runtime helpers: ship code to executors, bound batch sizes and materialize intermediate results."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    make_valid_utf8,
)

from formline.llm.arrays import find_run_offsets
from formline.session import limit_batches
from formline.sources.scratch import ScratchTable, scratch_scope
from formline.sources.shipping import ship_library

CHUNK_BYTES = 1 << 20
# Added to every row's size so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64

_STEP_SETTINGS = {
    # A materialized step is never recomputed, so its shuffle files can be deleted once it is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# State that a Python worker reuses across consecutive tasks of the same type.
worker_cache: dict = {}


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any step settings that are not already set on the session."""
    unset_keys = [key for key in _STEP_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STEP_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stored(rows: DataFrame, table: ScratchTable | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage so they survive executor loss, overwriting ``table`` if given."""
    with _apply_step_settings(rows.sparkSession):
        return (table or ScratchTable()).update(rows)


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stored, compute())


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with the Unicode replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that every operator reads, plus ``extra_columns``."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().alias("text"),
        *aliased
    )


def literal_map(entries: dict, map_type: str) -> Column:
    return create_map(
        *(lit(value) for entry in entries.items() for value in entry)
    ).cast(map_type)


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices of about ``chunk_size`` text bytes or list items each. Rows are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    lengths = lengths.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets((np.cumsum(lengths) - lengths) // chunk_size)
        )
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_size`` bytes of ``text`` to bound a task's memory usage."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_size):
            yield batch[row_slice]


def _release_memory() -> None:
    """Release unused memory to the OS. Idle workers stay alive and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@contextmanager
def lean_worker(keeps_cache: bool = False) -> Iterator[None]:
    """Clear the worker cache before a task unless ``keeps_cache`` is set, and release unused memory afterwards."""
    if worker_cache and not keeps_cache:
        worker_cache.clear()
        _release_memory()
    yield
    _release_memory()


def map_batches(
    rows: DataFrame, func: Callable, schema: str, keeps_cache: bool = False
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package to the executors and limiting batch sizes."""
    ship_library(rows.sparkSession)
    limit_batches(rows.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with lean_worker(keeps_cache):
            yield from func(batches)

    return rows.mapInArrow(process_partition, schema)


def map_column(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a string or array column, one bounded chunk at a time."""
    ship_library(SparkSession.active())
    limit_batches(SparkSession.active())

    @arrow_udf(return_type)
    def apply_in_chunks(batch: pa.Array) -> pa.Array:
        with lean_worker():
            return pa.concat_arrays(
                [
                    func(batch[row_slice])
                    for row_slice in chunk_slices(batch, chunk_size)
                ]
            )

    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in every filter on its result.
    return apply_in_chunks.asNondeterministic()(column)
