"""Tokenize chunks of text into words and word shingles, represented as NumPy arrays."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formline.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_offsets,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _append_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, pa.scalar(suffix, texts.type), pa.scalar("", texts.type)
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of true values. The last element must be false."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return edges[::2], edges[1::2] - edges[::2]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets. Splits on ASCII whitespace and lowercases only A-Z."""
    data, text_offsets = get_bytes_and_offsets(
        _append_suffix(pc.ascii_lower(texts), " " * 8)
    )
    starts, lengths = _find_true_runs(
        (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )
    uint64_windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = (
        mix64(uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )

    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, tail_counts)
    byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = (
        uint64_windows[starts[word_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    hashes[long_words] += row_sums(
        mix64(mix64(tail_blocks) + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(tail_counts),
    )
    return mix64(hashes), np.searchsorted(starts, text_offsets)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes of ``shingle_size`` consecutive words, and per-text offsets.

    A shorter text produces a single shingle of all its words, and a text with no words produces none.
    """
    word_hashes, word_offsets = hash_words(texts)
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    # Zero-pad every text so that short texts still fill one shingle.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], shingle_size), 0)
    window_hashes = np.zeros(len(padded), np.uint64)
    for shift in range(shingle_size):
        window_hashes[: len(padded) - shift] += padded[shift:]
        window_hashes = mix64(window_hashes)
    hashes = window_hashes[
        concat_ranges(
            word_offsets[:-1] + shingle_size * np.arange(len(word_counts)),
            shingle_counts,
        )
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_idx = find_run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    return hashes[unique_idx], np.searchsorted(unique_idx, offsets)


@cache
def _word_character_mask() -> np.ndarray:
    """Build a lookup table, indexed by code point, that flags letters and combining marks."""
    table = is_letter(np.arange(sys.maxunicode + 1, dtype="<u4"))
    table[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = True
    return table


def is_letter(codes: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(codes.view("<U1"))


def lower_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased texts, each followed by a space, and per-text offsets."""
    lowered = _append_suffix(pc.utf8_lower(texts), " ").to_pylist()
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets([len(text) for text in lowered])


@dataclass(frozen=True)
class LetterWords:
    """Dictionary-encoded tokens for a chunk of texts. A token is a run of letters in any script."""

    starts: np.ndarray  # code point offset of each token
    word: np.ndarray  # vocabulary index of each token
    bounds: np.ndarray  # per-text offsets into the tokens
    letters: np.ndarray  # concatenated code points of the vocabulary
    letter_bounds: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, text_offsets: np.ndarray) -> "LetterWords":
        is_word_char = _word_character_mask()[codes]
        starts, lengths = _find_true_runs(is_word_char)
        encoded = to_binary_array(
            codes[is_word_char], lengths_to_offsets(lengths)
        ).dictionary_encode()
        data, byte_offsets = get_bytes_and_offsets(encoded.dictionary)
        token_offsets = np.searchsorted(starts, text_offsets)
        return cls(
            starts,
            encoded.indices.to_numpy(),
            token_offsets,
            data.view("<u4"),
            byte_offsets // 4,
        )

    def spellings(self) -> pa.Array:
        """Return the distinct words as strings."""
        delimited = np.insert(self.letters, self.letter_bounds[1:], ord(" "))
        return pa.array(
            delimited.tobytes().decode("utf-32-le").split(" ")[:-1], pa.string()
        )
