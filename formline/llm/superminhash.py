"""SuperMinHash signatures (Ertl, 2017), LSH band keys, and parity bitmaps that bound set similarity."""

import numpy as np

from formline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_row_indices,
)

_FRACTION_BITS = 32
_BITS_PER_ELEMENT = 4


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature per set of 64-bit hashes. The fraction of matching slots estimates Jaccard similarity.

    Each element generates its own permutation of the slots, and its candidate value for the slot of rank j is
    j plus a random fraction. Each slot keeps the minimum. Because an element ranks only one slot first, variance
    is lower than with independent hashes. A set stops early once all slots are filled, as later ranks are larger.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    signatures = np.full((len(offsets) - 1, num_slots), empty_sentinel, np.uint64)
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    states = elements.copy()
    row_starts = num_slots * np.arange(len(elements))
    set_ids = offsets_to_row_indices(offsets)
    has_empty_slots = np.diff(offsets) > 0
    for rank in range(num_slots):
        states += GOLDEN_GAMMA
        draws = mix64(states)
        swap_indices = (
            row_starts
            + rank
            + ((draws >> _FRACTION_BITS) * (num_slots - rank) >> _FRACTION_BITS).view(
                np.int64
            )
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[row_starts + rank]
        candidates = (rank << _FRACTION_BITS) | draws & ((1 << _FRACTION_BITS) - 1)
        np.minimum.at(signatures.ravel(), num_slots * set_ids + slots, candidates)

        has_empty_slots[has_empty_slots] = (
            signatures[has_empty_slots].max(axis=1) == empty_sentinel
        )
        is_active = has_empty_slots[set_ids]
        states = states[is_active]
        row_starts = row_starts[is_active]
        set_ids = set_ids[is_active]
        if not len(set_ids):
            break
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one LSH key per signature and band. Signatures share a key if all slots in that band match."""
    keys = np.tile(
        np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA,
        (len(signatures), 1),
    )
    for values in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + values)
    return keys.view(np.int64)


def build_parity_bitmaps(
    elements: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a bitmap per set in which each element flips one bit. Return the 64-bit words and per-set offsets.

    Each bitmap's word count is a power of two. Shared elements cancel out, so the Hamming distance between
    two bitmaps never exceeds the size of their sets' symmetric difference.
    """
    min_words = np.maximum(np.diff(offsets) * _BITS_PER_ELEMENT / 64, 1)
    lengths = 1 << np.ceil(np.log2(min_words)).astype(np.int64)
    word_offsets = lengths_to_offsets(lengths)
    set_ids = offsets_to_row_indices(offsets)
    words = np.zeros(word_offsets[-1], np.uint64)
    word_indices = word_offsets[set_ids] + (
        (elements >> 6).view(np.int64) & (lengths[set_ids] - 1)
    )
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (elements & 63))
    return words, word_offsets


def symmetric_difference_lower_bounds(
    left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for every pair of ``left`` and ``right`` bitmaps.

    The longer bitmaps are XOR-folded to the length of the shorter ones.
    """
    length = min(left.shape[1], right.shape[1])
    left, right = (
        np.bitwise_xor.reduce(rows.reshape(len(rows), -1, length), axis=1)
        for rows in (left, right)
    )
    return np.array(
        [np.bitwise_count(right ^ row).sum(axis=1, dtype=np.int64) for row in left]
    )
