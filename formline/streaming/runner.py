"""Shared streaming utilities: an exactly-once sink and replay of stored tables as streams."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from formline.operators.ordering import split_into_batches
from formline.session import run_in_parallel
from formline.sources.scratch import materialize, scratch_scope, new_work_folder
from formline.sources.store import Load, Store
from formline.sources.tables import SCHEMAS, Tables

# Callback that applies one micro-batch to the tables in a load.
type Apply = Callable[[DataFrame, Load], None]

# The column that defines arrival order for each table.
ARRIVAL_COLUMNS = {
    "page_fetches": "fetched_at",
    "result_files": "file_id",
    "quali_results": "scraped_at",
    "race_results": "scraped_at",
    "race_tips": "issued_at",
}

# RocksDB keeps state on disk instead of the heap; changelog checkpointing uploads only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession,
    table_name: str,
    source_dir: str,
    max_batch_bytes: int = 64 * 2**30,
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(source_dir)
    )


def build_store_writer(
    stream: DataFrame,
    store: Store,
    process_batch: Apply,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch as one load. No other stream may write to the store.

    The batch ID is committed atomically with the data. After a restart, a committed batch is skipped,
    and an uncommitted one has left no partial writes. Each batch cleans up its own scratch tables.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.load() as load:
            batch = prepare(batch)
            if batch_id > load.marks.get("last_batch", -1):
                process_batch(batch, load)
                load.marks["last_batch"] = batch_id

    return stream.writeStream.option(
        "checkpointLocation", f"{store.folder}/_progress"
    ).foreachBatch(commit_batch)


def build_update_writer(
    aggregated: DataFrame, store: Store, process_batch: Apply
) -> DataStreamWriter:
    """Wrap ``build_store_writer`` in update mode for an aggregation, so batches contain only changed keys.

    Each batch is materialized exactly once, even if skipped, because Spark saves state only on evaluation.
    Keys never expire, so state is stored in RocksDB unless the session already configures a provider.
    """
    for config_key, value in STATE_SETTINGS.items():
        if aggregated.sparkSession.conf.get(config_key, None) is None:
            aggregated.sparkSession.conf.set(config_key, value)
    return build_store_writer(
        aggregated, store, process_batch, prepare=materialize
    ).outputMode("update")


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a query or resume it from its checkpoint, process all available data, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    tables: Tables,
    table_names: list[str],
    job: Callable[..., DataStreamWriter],
    num_batches: int = 2,
) -> None:
    """Replay whole tables through a job in arrival order, restarting from the checkpoint between batches."""
    spark = tables.spark
    landing_dirs = {
        name: new_work_folder(spark, f"landing-{name}") for name in table_names
    }
    batches = {
        name: split_into_batches(tables.read(name), ARRIVAL_COLUMNS[name], num_batches)
        for name in table_names
    }
    for batch_index in range(num_batches):
        write_tasks = (
            partial(
                batches[name][batch_index].write.parquet, landing_dirs[name], "append"
            )
            for name in table_names
        )
        run_in_parallel(spark, write_tasks)
        run_available_now(
            job(
                *(
                    read_table_stream(spark, name, landing_dirs[name])
                    for name in table_names
                )
            )
        )
