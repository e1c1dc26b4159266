"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formline.sources.filesystem import FileSystem

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_callbacks: ContextVar[list[Callable[[], None]]] = ContextVar(
    "scratch_removals"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="formline-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables written inside the block. Required for long-running jobs."""
    token = _cleanup_callbacks.set(callbacks := [])
    try:
        yield
    finally:
        _cleanup_callbacks.reset(token)
        for cleanup in callbacks:
            cleanup()


class ScratchTable:
    """A Parquet table in its own temporary directory, deleted when its ``scratch_scope`` or the application exits."""

    def __init__(self):
        self._remove_previous = lambda: None

    def update(self, rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
        """Write ``rows``, which may derive from the previous version, then delete that version and read the new one."""
        spark = rows.sparkSession
        shared_dir = get_shared_folder(spark)
        temp_dir, cleanup = FileSystem(spark, shared_dir).make_temporary(shared_dir)
        _cleanup_callbacks.get([]).append(cleanup)
        rows.write.parquet(temp_dir, mode="append")
        self._remove_previous()
        self._remove_previous = cleanup
        return spark.read.schema(read_as or rows.schema).parquet(temp_dir)


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet and reading it back.

    Downstream reads benefit from column pruning, and Spark plans joins using the actual data size.
    """
    return ScratchTable().update(rows, read_as)


def materialize_and_clean_shuffle(
    rows: DataFrame, table: ScratchTable | None = None
) -> DataFrame:
    """``materialize`` a large result with shuffle file cleanup enabled, unless the session already configures it.

    The shuffle files are never read again, but would otherwise remain until garbage collection.
    If ``table`` is given, it is overwritten with ``rows``.
    """
    conf = rows.sparkSession.conf
    materialize_fn = table.update if table else materialize
    if conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        return materialize_fn(rows)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_fn(rows)
    finally:
        conf.unset(SHUFFLE_CLEANUP_SETTING)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage like ``materialize``, but preserve partitioning and row order.

    Do not use this for iterative joins: it retains Spark's size estimate, which each join multiplies.
    """
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
