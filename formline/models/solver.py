"""Solver for all linear models: preconditioned L-BFGS over a few dense features and any number of sparse slots.

Rows are packed once into blocks, one per task, and the slot weights are sharded. In each pass, a shard sends
each block only the weights it needs and receives partial sums for those slots. No process ever holds all
weights: the next step is a linear combination of shard-local vectors, computed from a small matrix of inner
products. Cached blocks and shards are never shuffled. Only the last checkpoint and current pass stay on disk.

MLlib is unsuitable here. It broadcasts every weight to every task, and it standardises the features, so under a
plain L2 penalty a rare name or near-constant feature makes the problem ill-conditioned and stalls the fit. Passes
use RDDs because only they can co-locate a cached block with its weights without shuffling the block.
"""

import math
import warnings
from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from operator import attrgetter, methodcaller
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from formline.models import sparse_sums
from formline.models.sparse_sums import FULL_DATASET, Loss, Move, Report, Shard, Subset
from formline.operators.groups import hint_hash_join
from formline.sources.filesystem import FileSystem
from formline.sources.scratch import materialize, get_shared_folder
from formline.sources.shipping import ship_library

BLOCK_ROWS_SETTING = "spark.formline.blockRows"
MAX_PASSES = 10_000

_BLOCK_ROWS = 40_000
_MAX_BLOCK_ROWS = 250_000
_LBFGS_HISTORY_SIZE = 15
_PASSES_PER_CHECKPOINT = 10
_REDUCE_FAN_IN = 16
_LOSS_PRECISION = 1e-13


class ConvergenceWarning(RuntimeWarning):
    """A fit reached its pass limit before meeting the convergence tolerance."""


@dataclass(frozen=True)
class OptimizationProblem:
    """An L2-regularised objective: the summed ``error`` plus ``penalty * weight**2 / 2`` for each weight."""

    error: Loss
    label: Column
    repeats: Column
    dense: Sequence[Column]
    slots: Sequence[str]
    dense_start: Sequence[float]
    dense_penalties: Sequence[float]
    slot_penalty: float
    subset: Subset = FULL_DATASET


class SolverProgress(NamedTuple):
    """Convergence metrics for a stopping criterion. ``losses`` holds the penalised loss after each accepted step.

    ``dense_distance`` estimates the largest remaining change in a dense weight from the next step and the gradient.
    """

    losses: list[float]
    gradient_norm: float
    largest_slot_gradient: float
    dense_distance: float


class Solution(NamedTuple):
    """The fitted dense weights, a DataFrame of each used ``slot`` and its ``weight``, and the task count per pass."""

    dense: np.ndarray
    weights: DataFrame
    tasks: int
    converged: bool


@dataclass(frozen=True)
class _Iterate:
    """Solver state at one set of weights: the shard RDD and the corresponding state for the dense features."""

    shards: RDD
    report: Report | None
    loss: float
    weights: np.ndarray
    steps: np.ndarray
    slopes: np.ndarray
    hessian: np.ndarray
    remove_checkpoint: Callable[[], None] | None = None

    @property
    def steps_by_slopes(self) -> np.ndarray:
        return self.report.steps_by_slopes + self.steps @ self.slopes.T


def _partition_into_blocks(
    examples_df: DataFrame, slot_cols: Sequence[str], count: int
) -> DataFrame:
    """Range-partition rows so that each block's rows share slots, reducing the shuffle size of every pass.

    Slots of the last field are ordered by a MinHash of their co-occurring slots, which co-locates races with the
    same drivers. The full-row hash acts as a salt that splits a skewed slot across partitions.
    """
    sort_keys = [*slot_cols[::-1], xxhash64(*examples_df.columns)]
    if count == 1 or len(slot_cols) == 1:
        return examples_df.repartitionByRange(count, *sort_keys)
    keyed_df = examples_df.withColumn("_anchor", coalesce(*slot_cols[::-1]))
    minhash_df = materialize(
        keyed_df.groupBy("_anchor").agg(
            F.min(F.hash(coalesce(*slot_cols))).alias("_circle")
        )
    )
    partitioned_df = keyed_df.join(
        hint_hash_join(minhash_df), "_anchor", "left"
    ).repartitionByRange(count, "_circle", *sort_keys)
    return partitioned_df.select(*examples_df.columns)


class TrainingBlocks:
    """Packed, cached training data, shared by fits that differ only in penalty or ``Subset``."""

    def __init__(
        self,
        rows: DataFrame,
        count: int,
        problem: OptimizationProblem,
        period_col: str | None = None,
    ):
        self.spark = spark = rows.sparkSession
        ship_library(spark)
        self.size = int(spark.conf.get(BLOCK_ROWS_SETTING, str(_BLOCK_ROWS)))
        # Task startup overhead dominates for small blocks, so increase the block size once every core has one.
        max_block_rows = int(spark.conf.get(BLOCK_ROWS_SETTING, str(_MAX_BLOCK_ROWS)))
        block_rows = min(
            max(math.ceil(count / spark.sparkContext.defaultParallelism), self.size),
            max_block_rows,
        )
        period = col(period_col) if period_col else lit(0)
        numeric_cols = (
            column.cast("double")
            for column in (problem.label, problem.repeats, period, *problem.dense)
        )
        slot_cols = (col(name).cast("long").alias(name) for name in problem.slots)
        examples_df = rows.select(
            *(column.alias(f"_{i}") for i, column in enumerate(numeric_cols)),
            *slot_cols,
        )
        partitioned_df = _partition_into_blocks(
            examples_df, problem.slots, math.ceil(count / block_rows)
        )
        packed_rdd = partitioned_df.mapInArrow(
            partial(sparse_sums.pack, len(problem.dense)), "block binary"
        ).rdd
        self.count = packed_rdd.getNumPartitions()
        keyed_rdd = packed_rdd.mapPartitionsWithIndex(sparse_sums.address_block)
        self.cached = keyed_rdd.partitionBy(self.count, int).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def close(self) -> None:
        self.cached.unpersist().cleanShuffleDependencies(blocking=True)


class _PassRunner:
    """Runs the passes of a single fit over the training blocks."""

    def __init__(
        self, blocks: TrainingBlocks, width: int, problem: OptimizationProblem
    ):
        self.problem = problem
        self.size = blocks.size
        self.shard_count = math.ceil(width / blocks.size)
        self.blocks = blocks.cached
        self.block_count = blocks.count
        self._files = FileSystem(blocks.spark, get_shared_folder(blocks.spark))
        self._remove_checkpoint = lambda: None

    def start(self) -> _Iterate:
        n_dense = len(self.problem.dense)
        slot_usage = self.blocks.flatMap(
            partial(sparse_sums.announce, self.size)
        ).partitionBy(self.shard_count, int)
        shards = slot_usage.mapPartitionsWithIndex(
            partial(Shard.of, n_dense), preservesPartitioning=True
        )
        initial = _Iterate(
            shards,
            None,
            math.inf,
            np.zeros(n_dense),
            np.zeros((0, n_dense)),
            np.zeros((1, n_dense)),
            np.eye(n_dense),
        )
        return self.run(
            initial,
            Move(
                np.array(self.problem.dense_start),
                np.zeros(1 + n_dense),
                np.zeros(0),
                [],
            ),
        )

    def run(
        self, current: _Iterate, update: Move, cut_lineage: bool = False
    ) -> _Iterate:
        penalty = self.problem.slot_penalty
        n_fields = len(self.problem.slots)
        weights = current.weights + update.dense
        weight_messages = current.shards.flatMap(
            methodcaller("send", update)
        ).partitionBy(self.block_count, int)
        # Squared error has a constant Hessian, so the shards reuse the one from the first pass.
        needs_hessian = (
            current.report is None
            or self.problem.error is not sparse_sums.squared_error
        )
        loss_fn = self.problem.error
        subset = self.problem.subset
        evaluate = partial(
            sparse_sums.evaluate,
            loss_fn,
            weights,
            self.size,
            needs_hessian,
            subset=subset,
        )
        receive = partial(Shard.receive, update, penalty, n_fields, needs_hessian)
        # Both sides of these unions are co-partitioned, so they run in one task where the block or shard is cached.
        partial_sums = (
            self.blocks.union(weight_messages)
            .mapPartitionsWithIndex(evaluate)
            .partitionBy(self.shard_count, int)
        )
        shards = current.shards.union(partial_sums).mapPartitions(
            receive, preservesPartitioning=True
        )
        shards.persist(StorageLevel.MEMORY_AND_DISK)
        remove_checkpoint = self._files.make_checkpoint(shards) if cut_lineage else None
        tree_depth = max(math.ceil(math.log(self.shard_count, _REDUCE_FAN_IN)), 1)
        report = shards.map(attrgetter("report")).treeReduce(Report.plus, tree_depth)
        # The shuffle files are redundant once the shards are cached. Spark recomputes a lost shard from lineage.
        partial_sums.cleanShuffleDependencies(blocking=True)

        dense_penalties = np.array(self.problem.dense_penalties)
        dense_sums = report.dense_sums[:-1].reshape(len(weights) + 2, -1)
        gradient = dense_sums[0] + dense_penalties * weights
        return _Iterate(
            shards,
            report,
            loss=report.dense_sums[-1]
            + (dense_penalties @ weights**2 + penalty * report.squared_weights) / 2,
            weights=weights,
            steps=np.vstack([current.steps[update.kept], update.dense]),
            slopes=np.vstack(
                [current.slopes[update.kept], gradient - current.slopes[-1], gradient]
            ),
            hessian=dense_sums[2:] + np.diag(dense_penalties),
            remove_checkpoint=remove_checkpoint,
        )

    def reject(self, candidate: _Iterate) -> None:
        candidate.shards.unpersist()
        if candidate.remove_checkpoint:
            candidate.remove_checkpoint()

    def accept(self, current: _Iterate, candidate: _Iterate) -> None:
        """Unpersist the old shards. The last checkpoint is kept until replaced, to recompute any lost shard."""
        current.shards.unpersist()
        if candidate.remove_checkpoint:
            self._remove_checkpoint()
            self._remove_checkpoint = candidate.remove_checkpoint

    def end(self, current: _Iterate) -> None:
        self._remove_checkpoint()
        current.shards.unpersist()


def _compute_lbfgs_step(current: _Iterate, remember: int) -> Move:
    """Run the vector-free L-BFGS two-loop recursion, which operates on coefficients rather than full vectors.

    The preconditioner is the inverse of the Hessian with its slot-by-slot block replaced by a diagonal.
    """
    s_dot_y = current.steps_by_slopes
    scaled_gram = current.report.slopes_by_slopes
    n_grads = len(current.slopes)
    history = [
        i
        for i in range(max(len(s_dot_y) - remember, 0), len(s_dot_y))
        if s_dot_y[i, i] > 0
    ]
    scales = np.sqrt(np.outer(current.hessian.diagonal(), current.hessian.diagonal()))
    eigenvalues, eigenvectors = np.linalg.eigh(
        (current.hessian - scaled_gram[n_grads:, n_grads:]) / scales
    )
    schur_inverse = (
        eigenvectors
        / np.where(eigenvalues > 1e-12, eigenvalues, np.inf)
        @ eigenvectors.T
        / scales
    )
    reduced_grads = current.slopes - scaled_gram[:n_grads, n_grads:]
    precond_gram = (
        scaled_gram[:n_grads, :n_grads]
        + reduced_grads @ schur_inverse @ reduced_grads.T
    )

    grad_coefs = -np.eye(n_grads)[-1]
    step_coefs = np.zeros(len(s_dot_y))
    alphas = {}
    for i in reversed(history):
        alphas[i] = s_dot_y[i] @ grad_coefs / s_dot_y[i, i]
        grad_coefs[i] -= alphas[i]
    if history:
        grad_coefs *= (
            s_dot_y[history[-1], history[-1]] / precond_gram[history[-1], history[-1]]
        )
    for i in history:
        step_coefs[i] = (
            alphas[i]
            - (precond_gram[i] @ grad_coefs + step_coefs @ s_dot_y[:, i])
            / s_dot_y[i, i]
        )
    dense_direction = grad_coefs @ reduced_grads @ schur_inverse
    return Move(
        dense_direction + step_coefs @ current.steps,
        np.r_[grad_coefs, -dense_direction],
        step_coefs,
        history,
    )


def _loss_increased(current: _Iterate, candidate: _Iterate) -> bool:
    """Check whether the last step increased the loss, using directional derivatives if rounding hides the change."""
    curvature, slope = candidate.steps_by_slopes[-1, -2:]
    if math.isclose(current.loss, candidate.loss, rel_tol=_LOSS_PRECISION):
        return slope > abs(slope - curvature)
    return candidate.loss > current.loss and slope > 0


def _measure_progress(
    current: _Iterate, update: Move, losses: list[float]
) -> SolverProgress:
    gradient = current.slopes[-1]
    # An outlier can temporarily shrink the steps, so also check the gradient relative to the intercept's curvature.
    distances = np.r_[update.dense, 100 * gradient / current.hessian.diagonal()[:1]]
    gradient_norm = math.sqrt(current.report.squared_gradient + gradient @ gradient)
    return SolverProgress(
        losses,
        gradient_norm,
        current.report.largest_gradient,
        np.abs(distances).max(initial=0),
    )


def minimise(
    rows: DataFrame,
    count: int,
    width: int,
    problem: OptimizationProblem,
    has_converged: Callable[[SolverProgress], bool],
    max_passes: int = MAX_PASSES,
) -> Solution:
    """Fit ``count`` rows with slot indices below ``width``. Warn unless ``has_converged`` holds within ``max_passes``."""
    with closing(TrainingBlocks(rows, count, problem)) as blocks:
        return minimise_blocks(blocks, width, problem, has_converged, max_passes)


def minimise_blocks(
    blocks: TrainingBlocks,
    width: int,
    problem: OptimizationProblem,
    has_converged: Callable[[SolverProgress], bool],
    max_passes: int = MAX_PASSES,
) -> Solution:
    """Like ``minimise``, but for rows already packed into blocks."""
    runner = _PassRunner(blocks, width, problem)
    current = runner.start()
    update, losses, converged = (
        _compute_lbfgs_step(current, remember=0),
        [current.loss],
        False,
    )
    for _ in range(1, max_passes):
        if converged := has_converged(_measure_progress(current, update, losses)):
            break
        candidate = runner.run(
            current, update, cut_lineage=len(losses) % _PASSES_PER_CHECKPOINT == 0
        )
        if _loss_increased(current, candidate):
            runner.reject(candidate)
            update = update.halved()
            continue
        runner.accept(current, candidate)
        # The L-BFGS history goes stale when the curvature shifts, as it does while fitting an outlier.
        is_hessian_stable = np.allclose(
            candidate.hessian.diagonal(), current.hessian.diagonal(), rtol=0.3
        )
        current, update = candidate, _compute_lbfgs_step(
            candidate, remember=_LBFGS_HISTORY_SIZE if is_hessian_stable else 0
        )
        losses.append(current.loss)
    else:
        warnings.warn(
            f"The model has not converged in {max_passes} passes.",
            ConvergenceWarning,
            stacklevel=4,
        )
    weights_rdd = current.shards.flatMap(
        lambda shard: zip(shard.slots.tolist(), shard.weights_after(update).tolist())
    )
    weights_df = materialize(
        blocks.spark.createDataFrame(weights_rdd, "slot bigint, weight double")
    )
    runner.end(current)
    return Solution(
        current.weights + update.dense, weights_df, runner.block_count, bool(converged)
    )
