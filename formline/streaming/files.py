"""Streaming ingestion of result files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from formline.operators.lines import judged_lines, loaded_rows, refused_lines
from formline.plans.files import LINE_REJECTS
from formline.rules import KINDS
from formline.session import run_in_parallel
from formline.sources.scratch import materialize
from formline.sources.store import Load, Snapshot, Store
from formline.sources.tables import Tables
from formline.streaming.runner import build_store_writer, replay

RECEIVED_FILES = "received_files"


def file_loads_job(files: DataFrame, store: Store) -> DataStreamWriter:
    """Append each file's lines to ``quali``, ``race`` or ``line_rejects``, and record it in ``received_files``."""

    def process_batch(batch: DataFrame, load: Load) -> None:
        lines = materialize(judged_lines(batch))
        rows_by_table = {
            RECEIVED_FILES: batch.select("file_id", "site_id", "kind"),
            LINE_REJECTS: refused_lines(lines),
            **{kind: loaded_rows(lines, kind) for kind in KINDS},
        }
        run_in_parallel(
            store.spark,
            (
                partial(load.append, table, rows)
                for table, rows in rows_by_table.items()
            ),
        )

    return build_store_writer(
        files.filter(col("kind").isin(*KINDS)), store, process_batch
    )


def build_load_log(snapshot: Snapshot) -> DataFrame:
    """Return one row per received file, with loaded and rejected counts computed from the stored tables."""
    loaded_dfs = (
        snapshot.read(kind).select("file_id", lit(None).cast("string").alias("reason"))
        for kind in KINDS
    )
    counts = (
        reduce(
            DataFrame.union,
            loaded_dfs,
            snapshot.read(LINE_REJECTS).select("file_id", "reason"),
        )
        .groupBy("file_id")
        .agg(
            (count_if(col("reason") == "bad_header") == 0).alias("header_ok"),
            count_if(col("reason").isNull()).alias("rows_loaded"),
            count("reason").alias("rows_rejected"),
        )
    )
    header_only_defaults = {"header_ok": True, "rows_loaded": 0, "rows_rejected": 0}
    return (
        snapshot.read(RECEIVED_FILES)
        .join(counts, "file_id", "left")
        .fillna(header_only_defaults)
    )


def stream_file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all archived files as a stream and return the load log."""
    store = Store.fresh(spark, "file-loads")
    replay(
        Tables(spark, tables_dir),
        ["result_files"],
        partial(file_loads_job, store=store),
    )
    return build_load_log(store.snapshot())
