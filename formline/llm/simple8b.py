"""Simple-8b codec: each 64-bit word holds a 4-bit selector and as many equal-width values as fit in 60 bits.

Each slot stores id + 1. A slot of 0 is an escape marker: its id is the next entry in a list of 32-bit exceptions,
so one large id does not widen neighbouring slots. Every block of ``BLOCK_SIZE`` ids starts a new word and has
its offsets recorded, so encoding is vectorized across blocks and each block can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from formline.llm.arrays import lengths_to_offsets, offsets_to_row_indices

BLOCK_SIZE = 1024
ESCAPE_BITS = 15

# Values per word and bits per value for selectors 0 to 15.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)

_PAYLOAD_BITS = 60
# A block's last word may extend past its end, so blocks are zero-padded during processing.
_PADDED_BLOCK_SIZE = BLOCK_SIZE + int(SELECTOR_COUNTS[0])


class EncodedBlocks(NamedTuple):
    """Encoded ids. ``word_offsets`` and ``escape_offsets`` hold each block's start, plus the end of the last block."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


STORAGE_DTYPES = EncodedBlocks(
    words="<u8", escapes="<u4", word_offsets="<u4", escape_offsets="<u4"
)


def _find_densest_selectors(slots: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position."""
    max_widths = np.frexp(slots.astype(np.float64))[1].astype(np.uint8)
    selectors = np.full(len(slots), len(SELECTOR_COUNTS) - 1, np.uint8)
    window_size = 1
    for count, width in zip(SELECTOR_COUNTS[-2::-1], SELECTOR_WIDTHS[-2::-1]):
        step, window_size = count - window_size, count
        max_widths[:-step] = np.maximum(max_widths[:-step], max_widths[step:])
        selectors -= max_widths <= width
    return selectors


def _find_word_starts(selectors: np.ndarray, block_sizes: np.ndarray) -> np.ndarray:
    """Return each word's start position under greedy packing, vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = _PADDED_BLOCK_SIZE * np.arange(len(block_sizes))
    ends = positions + block_sizes
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)


def _group_by_selector(selectors: np.ndarray):
    """Yield (word indices, slot count, bit width) for each selector in use that has a nonzero width."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_WIDTHS)) * SELECTOR_WIDTHS
    ):
        yield np.flatnonzero(selectors == selector), int(
            SELECTOR_COUNTS[selector]
        ), int(SELECTOR_WIDTHS[selector])


def encode(ids: np.ndarray, escape_bits: int = ESCAPE_BITS) -> EncodedBlocks:
    """Encode unsigned 32-bit ids, escaping any whose slot would need more than ``escape_bits`` bits."""
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_SIZE), len(ids))
    num_blocks = len(block_offsets) - 1
    escape_indices = np.flatnonzero(ids >= (1 << min(escape_bits, 32)) - 1)
    values = np.zeros(num_blocks * BLOCK_SIZE, np.uint32)
    values[: len(ids)] = ids.astype(np.uint32) + 1
    values[escape_indices] = 0
    slots = np.pad(
        values.reshape(num_blocks, BLOCK_SIZE),
        ((0, 0), (0, _PADDED_BLOCK_SIZE - BLOCK_SIZE)),
    ).ravel()

    densest_selectors = _find_densest_selectors(slots)
    word_starts = _find_word_starts(densest_selectors, np.diff(block_offsets))
    selectors = densest_selectors[word_starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for word_indices, count, width in _group_by_selector(selectors):
        positions = word_starts[word_indices]
        words[word_indices] |= sum(
            slots[positions + slot].astype(np.uint64) << slot * width
            for slot in range(count)
        )
    word_offsets = np.searchsorted(
        word_starts, _PADDED_BLOCK_SIZE * np.arange(num_blocks + 1)
    )
    arrays = (
        words,
        ids[escape_indices],
        word_offsets,
        np.searchsorted(escape_indices, block_offsets),
    )
    return EncodedBlocks(
        *(array.astype(dtype) for array, dtype in zip(arrays, STORAGE_DTYPES))
    )


def decode(encoded: EncodedBlocks, start: int, end: int) -> np.ndarray:
    """Decode the ids at positions ``[start, end)``, reading only the blocks that contain them."""
    start_block = start // BLOCK_SIZE
    end_block = -(-end // BLOCK_SIZE)
    offsets = encoded.word_offsets[start_block : end_block + 1].astype(np.int64)
    words = encoded.words[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    slot_offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    word_starts = (
        slot_offsets[:-1]
        + (
            _PADDED_BLOCK_SIZE * np.arange(end_block - start_block)
            - slot_offsets[offsets[:-1]]
        )[offsets_to_row_indices(offsets)]
    )

    slots = np.zeros((end_block - start_block) * _PADDED_BLOCK_SIZE, np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        packed = words[word_indices]
        positions = word_starts[word_indices]
        for slot in range(count):
            slots[positions + slot] = (packed >> slot * width) & ((1 << width) - 1)
    values = slots.reshape(-1, _PADDED_BLOCK_SIZE)[:, :BLOCK_SIZE].ravel()[
        : end - start_block * BLOCK_SIZE
    ]
    ids = values - 1
    escape_indices = np.flatnonzero(values == 0)
    ids[escape_indices] = encoded.escapes[encoded.escape_offsets[start_block] :][
        : len(escape_indices)
    ]
    return ids[start - start_block * BLOCK_SIZE :]
