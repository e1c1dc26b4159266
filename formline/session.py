"""Spark session configuration tuned for these jobs. They also run on any other session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_STEPS = 8
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 2 << 20

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job uses several hundred generated classes, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column expression makes plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("formline").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_batches(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches that carry text to Python, unless the session already sets a limit.

    Both the JVM and the worker hold several copies of a batch, and Spark's default limit is 64 MB.
    The setting is not restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, MAX_BATCH_BYTES)


def run_in_parallel[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently so that their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
