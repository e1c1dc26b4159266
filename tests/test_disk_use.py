"""Test that shuffle files are deleted as soon as their result is persisted. All rows are synthetic."""

import time
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from formline.models import solver, sparse_sums
from formline.plans.model_inputs import build_design
from formline.sources.scratch import SHUFFLE_CLEANUP_SETTING
from formline.sources.tables import Tables
from tests.test_update_costs import FIELD_SIZE, generate_synthetic_rows


@pytest.fixture
def new_shuffle_files(spark):
    """Return a function that lists the shuffle files on disk created since the test started."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    return lambda: list_shuffle_files() - initial_files


def fit_weights(spark, num_passes: int, after_pass=lambda: None) -> dict:
    def should_stop(progress: solver.SolverProgress) -> bool:
        after_pass()
        return len(progress.losses) >= num_passes

    training_df = spark.range(600).selectExpr(
        "id div 3 AS driver", "300 + (id + 1) div 4 AS team", "id * id % 97 AS label"
    )
    problem = solver.OptimizationProblem(
        sparse_sums.squared_error,
        col("label"),
        lit(1),
        [],
        ["driver", "team"],
        [],
        [],
        1e-3,
    )
    return dict(
        solver.minimise(training_df, 600, 500, problem, should_stop).weights.collect()
    )


def test_solver_pass_cleans_up_shuffle_files(spark, new_shuffle_files):
    files_per_pass = []
    fit_weights(spark, 6, lambda: files_per_pass.append(new_shuffle_files()))
    assert len(files_per_pass) >= 6
    assert all(files <= files_per_pass[0] for files in files_per_pass)


def test_evicted_shards_are_recomputed_after_shuffle_cleanup(spark, monkeypatch):
    expected = fit_weights(spark, 14)
    original_accept = solver._PassRunner.accept
    accepted = []

    def accept_and_evict(runner, current, candidate) -> None:
        original_accept(runner, current, candidate)
        accepted.append(candidate)
        if len(accepted) in (3, 12):
            candidate.shards.unpersist(blocking=True).persist(
                StorageLevel.MEMORY_AND_DISK
            )

    monkeypatch.setattr(solver._PassRunner, "accept", accept_and_evict)
    assert fit_weights(spark, 14) == expected


def test_build_design_cleans_up_entry_shuffle_files(spark, tmp_path, new_shuffle_files):
    def is_cleaned_up() -> bool:
        # Shuffling the entries writes over 20 bytes per row. Files are deleted asynchronously.
        with suppress(FileNotFoundError):
            return (
                sum(file.stat().st_size for file in new_shuffle_files())
                < 10 * num_entries
            )
        return False

    num_entries = 2000 * FIELD_SIZE
    driver_id = col("row_id") % 200
    name_columns = {
        "race": expr("string(row_id div 200)"),
        "driver": driver_id.cast("string"),
        "team": F.hex(driver_id % 100),
    }
    for table in ("quali_results", "race_results"):
        generate_synthetic_rows(spark, table, 0, 2000).withColumns(
            name_columns
        ).write.parquet(f"{tmp_path}/{table}.parquet")
    spark.sql("SELECT '1' AS raw_name, '0' AS standard_name").write.parquet(
        f"{tmp_path}/team_aliases.parquet"
    )
    design = build_design(Tables(spark, str(tmp_path)))
    deadline = time.monotonic() + 3
    while not is_cleaned_up():
        assert time.monotonic() < deadline
        time.sleep(0.1)
    assert design.rows.count() == num_entries
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
