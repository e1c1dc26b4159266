"""Test that the solver shuffles little data per iteration and cleans up its files. All data is synthetic."""

import pickle
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark import RDD
from pyspark.sql.functions import col, lit, spark_partition_id

from formline.models import solver, sparse_sums


def test_removes_stale_checkpoint_and_shuffle_files(spark, monkeypatch):
    checkpointed_rdds = []
    original_checkpoint = RDD.checkpoint
    usage_history = []
    monkeypatch.setattr(
        RDD,
        "checkpoint",
        lambda rdd: (checkpointed_rdds.append(rdd), original_checkpoint(rdd)),
    )
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_ids() -> set[str]:
        return {
            file.name.split("_")[1]
            for directory in local_dirs
            for file in Path(directory).glob("*/shuffle_*.index")
        }

    def count_checkpoints() -> int:
        return sum(
            Path(urlparse(rdd.getCheckpointFile()).path).exists()
            for rdd in checkpointed_rdds
        )

    def should_stop(progress: solver.SolverProgress) -> bool:
        usage_history.append(
            (count_checkpoints(), len(get_shuffle_ids() - initial_shuffle_ids))
        )
        return len(progress.losses) > 22

    initial_shuffle_ids = get_shuffle_ids()
    df = spark.range(600).selectExpr(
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
    solver.minimise(df, 600, 500, problem, should_stop)
    assert len(checkpointed_rdds) >= 2
    assert max(num_checkpoints for num_checkpoints, _ in usage_history) == 1
    assert usage_history[-1][1] < 20
    assert count_checkpoints() == 0


def test_races_with_the_same_drivers_share_a_block(spark):
    # Fifty championships of ten drivers each, with their races interleaved in slot order.
    df = spark.range(10_000).selectExpr(
        "id div 10 % 50 * 10 + id % 10 AS driver", "1000 + id div 10 AS race"
    )
    assignments = (
        solver._partition_into_blocks(df, ["driver", "race"], 10)
        .select(spark_partition_id(), "driver")
        .collect()
    )
    assert len(assignments) == 10_000
    assert len(set(assignments)) <= 500 + 9 * 10


def test_evaluate_emits_curvature_only_when_requested():
    block = sparse_sums.Block(
        np.ones(2), np.ones(2), np.ones((1, 2)), np.array([4, 7]), np.array([[1, 2]])
    )
    messages = [
        (0, (sparse_sums._ROWS, pickle.dumps(block))),
        (0, (0, np.array([2.0, 5.0]))),
    ]

    def get_payload(with_curvature: bool) -> list:
        return next(
            sparse_sums.evaluate(
                sparse_sums.squared_error, np.zeros(1), 10, with_curvature, 0, messages
            )
        )[1][1].tolist()

    assert get_payload(with_curvature=True) == [[1, 4], [1, 1], [1, 1]]
    assert get_payload(with_curvature=False) == [[1, 4]]
