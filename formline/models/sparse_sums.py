"""Executor-side operations on row blocks and weight shards for ``formline.models.solver``."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

# Maps margins and labels to the per-row loss and its first and second derivatives with respect to the margin.
type Loss = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

# A message (``letter``) is (destination partition, (sender, payload)). These sentinel sender ids tag
# a block's partial sums for the dense weights and a block's packed rows, respectively.
_DENSE, _ROWS = -1, -2


def squared_error(
    margin: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (margin - label) ** 2 / 2, margin - label, np.ones(len(label))


def logistic_loss(
    margin: np.ndarray, label: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    odds = np.exp(-np.abs(margin))
    loss = np.maximum(margin, 0) - margin * label + np.log1p(odds)
    return (
        loss,
        np.where(margin > 0, 1, odds) / (1 + odds) - label,
        odds / (1 + odds) ** 2,
    )


class Subset(NamedTuple):
    """A per-fit filter on shared blocks: use rows ``before`` a period and mask the features at the given indices."""

    before: float = math.inf
    blank_dense: tuple[int, ...] = ()
    blank_fields: tuple[int, ...] = ()


FULL_DATASET = Subset()


class Block(NamedTuple):
    """A partition of rows as NumPy arrays. ``places`` are 1-based indices into the sorted ``slots``; 0 means none."""

    label: np.ndarray
    repeats: np.ndarray
    dense: np.ndarray
    slots: np.ndarray
    places: np.ndarray
    period: np.ndarray | float = 0.0

    def within(self, subset: Subset) -> "Block":
        if subset == FULL_DATASET:
            return self
        dense = self.dense.copy()
        slot_indices = self.places.copy()
        dense[list(subset.blank_dense)], slot_indices[list(subset.blank_fields)] = 0, 0
        return self._replace(
            repeats=self.repeats * (self.period < subset.before),
            dense=dense,
            places=slot_indices,
        )

    def by_shard(
        self, values: np.ndarray, shard_slots: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Split ``values``, whose last axis aligns with ``slots``, into (shard id, values) pairs."""
        shard_ids, starts = np.unique(self.slots // shard_slots, return_index=True)
        return zip(shard_ids.tolist(), np.split(values, starts[1:], axis=-1))


def pack(
    dense_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialise a partition (label, repeats, period, dense, slots) as one ``block`` to avoid per-pass row conversion."""
    if batches := list(batches):
        label, repeats, period, *features = pa.Table.from_batches(batches).columns
        dense = np.array(
            [column.to_numpy() for column in features[:dense_count]]
        ).reshape(dense_count, len(label))
        row_slots = np.array(
            [column.fill_null(-1).to_numpy() for column in features[dense_count:]]
        )
        slots = np.unique(row_slots[row_slots >= 0])
        slot_indices = np.searchsorted(slots, row_slots, side="right").astype(
            np.min_scalar_type(len(slots))
        )
        block = Block(
            label.to_numpy(),
            repeats.to_numpy(),
            dense,
            slots,
            slot_indices,
            period.to_numpy(),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def address_block(number: int, packed: Iterable[Row]) -> Iterator[tuple]:
    return ((number, (_ROWS, row.block)) for row in packed)


def announce(shard_slots: int, letter: tuple) -> Iterator[tuple]:
    """Emit messages telling each shard which of its slots a block uses."""
    block_id = letter[0]
    block = pickle.loads(letter[1][1])
    return (
        (shard_id, (block_id, slots))
        for shard_id, slots in block.by_shard(block.slots, shard_slots)
    )


def evaluate(
    error: Loss,
    dense_weights: np.ndarray,
    shard_slots: int,
    curved: bool,
    number: int,
    letters: Iterable[tuple],
    subset: Subset = FULL_DATASET,
) -> Iterator[tuple]:
    """Evaluate a block at the received weights, yielding per-shard gradient sums and, if ``curved``, Hessian sums."""
    payloads = dict(message for _, message in letters)
    if _ROWS not in payloads:
        return
    block = pickle.loads(payloads.pop(_ROWS)).within(subset)
    weights = np.concatenate(
        [[0.0], *(payloads[shard_id] for shard_id in sorted(payloads))]
    )
    slot_indices = block.places.astype(np.intp)
    margin = (dense_weights[:, None] * block.dense).sum(axis=0) + weights[
        slot_indices
    ].sum(axis=0)
    loss, gradient, curvature = (
        values * block.repeats for values in error(margin, block.label)
    )
    row_terms = np.vstack([gradient, curvature, block.dense * curvature])
    slot_terms = row_terms if curved else row_terms[:1]
    sums = np.array(
        [
            sum(np.bincount(indices, term, len(weights)) for indices in slot_indices)
            for term in slot_terms
        ]
    )
    yield from (
        (shard_id, (number, shard_sums))
        for shard_id, shard_sums in block.by_shard(sums[:, 1:], shard_slots)
    )
    yield number, (
        _DENSE,
        np.append(np.einsum("ir,jr->ij", row_terms, block.dense), loss.sum()),
    )


class Move(NamedTuple):
    """A weight update as a linear combination of shard-local vectors. ``kept`` indexes the history to retain."""

    dense: np.ndarray
    of_slopes: np.ndarray
    of_steps: np.ndarray
    kept: list[int]

    def halved(self) -> "Move":
        return Move(self.dense / 2, self.of_slopes / 2, self.of_steps / 2, self.kept)


class Report(NamedTuple):
    """Inner products of the shard vectors, aggregated to compute the next ``Move``."""

    dense_sums: np.ndarray
    squared_weights: float
    squared_gradient: float
    steps_by_slopes: np.ndarray
    slopes_by_slopes: np.ndarray
    largest_gradient: float

    def plus(self, other: "Report") -> "Report":
        sums = (left + right for left, right in zip(self[:-1], other))
        return Report(*sums, max(self.largest_gradient, other.largest_gradient))


class Shard(NamedTuple):
    """The weights and L-BFGS history for a range of slots.

    The rows of ``slopes`` are the gradient difference for each of the ``steps``, then the gradient, then the
    Hessian cross terms between slots and dense features. ``users`` maps each block id to the slot indices it needs.
    """

    number: int
    slots: np.ndarray
    users: dict[int, np.ndarray]
    weights: np.ndarray
    steps: np.ndarray
    slopes: np.ndarray
    diagonal: np.ndarray
    report: Report | None = None

    @classmethod
    def of(
        cls, dense_count: int, number: int, messages: Iterable[tuple]
    ) -> Iterator["Shard"]:
        slots_by_block = dict(message for _, message in messages)
        slots = np.unique(
            np.concatenate([np.empty(0, np.int64), *slots_by_block.values()])
        )
        indices_by_block = {
            block_id: np.searchsorted(slots, block_slots)
            for block_id, block_slots in slots_by_block.items()
        }
        zeros = np.zeros((1 + dense_count, len(slots)))
        yield cls(
            number,
            slots,
            indices_by_block,
            weights=zeros[0],
            steps=zeros[:0],
            slopes=zeros,
            diagonal=np.ones(len(slots)),
        )

    def _step(self, update: Move) -> np.ndarray:
        return (
            update.of_slopes @ self.slopes / self.diagonal
            + update.of_steps @ self.steps
        )

    def weights_after(self, update: Move) -> np.ndarray:
        return self.weights + self._step(update)

    def send(self, update: Move) -> Iterator[tuple]:
        weights = self.weights_after(update)
        return (
            (block_id, (self.number, weights[indices]))
            for block_id, indices in self.users.items()
        )

    @staticmethod
    def receive(
        update: Move,
        penalty: float,
        n_fields: int,
        curved: bool,
        partition: Iterable[tuple],
    ) -> Iterator["Shard"]:
        """Yield the updated shard. ``partition`` holds the shard first, then the blocks' sums at the new weights."""
        shard, *messages = partition
        partial_sums = sorted(
            (message for _, message in messages),
            key=lambda item: (item[0], item[1].flat[-1]),
        )
        yield shard._moved(update, partial_sums, penalty, n_fields, curved)

    def _moved(
        self,
        update: Move,
        partial_sums: list[tuple],
        penalty: float,
        n_fields: int,
        curved: bool,
    ) -> "Shard":
        history_size = len(self.steps)
        step = self._step(update)
        sums = np.zeros((len(self.slopes) - history_size + 1, len(self.slots)))
        dense_sums = 0.0
        for sender, block_sums in partial_sums:
            if sender == _DENSE:
                dense_sums = dense_sums + block_sums
            else:
                sums[: len(block_sums), self.users[sender]] += block_sums
        weights = self.weights + step
        gradient = sums[0] + penalty * weights
        steps = np.vstack([self.steps[update.kept], step])
        cross_hessian = sums[2:] if curved else self.slopes[history_size + 1 :]
        slopes = np.vstack(
            [
                self.slopes[update.kept],
                gradient - self.slopes[history_size],
                gradient,
                cross_hessian,
            ]
        )
        # A row sets one slot per field, so this diagonal is an upper bound on the slot-by-slot Hessian block.
        diagonal = n_fields * sums[1] + penalty if curved else self.diagonal
        inner_products = (
            steps @ slopes[: len(steps) + 1].T,
            slopes / diagonal @ slopes.T,
        )
        report = Report(
            dense_sums,
            weights @ weights,
            gradient @ gradient,
            *inner_products,
            np.abs(gradient).max(initial=0),
        )
        return self._replace(
            weights=weights,
            steps=steps,
            slopes=slopes,
            diagonal=diagonal,
            report=report,
        )
