"""SentencePiece unigram encoding and decoding, using the segmentation with the highest total log score.

Text is not normalised, so encoding is lossless. A character that no piece covers falls back to one piece per
UTF-8 byte. That includes a literal whitespace marker, which would otherwise decode to a space.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size

from formline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
    concat_ranges,
    find_run_offsets,
    take_rows,
)
from formline.llm.double_array import DoubleArray
from formline.llm.runtime import select_id_and_text, map_column, text_or_empty

WORD_BOUNDARY_MARKER = "▁"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_FALLBACK = -1
_SPACE = ord(" ")
_DECODE_CHUNK_IDS = 1 << 19


def _to_log_scores(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged. BPE models only have ranks, so convert those using Zipf's law."""
    if not np.array_equal(scores, scores.round()):
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.log(weights / weights.sum())


def _viterbi_decode(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return the edges of the highest-scoring path through a lattice over ``n_bytes`` bytes, in order.

    A position that no edge spans lies on every path. The segments between these cut points are independent, so
    they are processed together, one offset at a time. Ties go to the path with the longer last piece.
    """
    span_counts = np.cumsum(
        np.bincount(starts + 1, minlength=n_bytes + 1)
        - np.bincount(ends, minlength=n_bytes + 1)
    )
    cut_points = np.flatnonzero(span_counts == 0)
    offsets = starts - np.repeat(cut_points[:-1], np.diff(cut_points))[starts]
    order = np.argsort(
        offsets.astype(np.min_scalar_type(offsets.max(initial=0))), kind="stable"
    )
    best_scores = np.full(n_bytes + 1, -np.inf)
    backpointers = np.zeros(n_bytes + 1, np.int64)
    for lo, hi in pairwise(find_run_offsets(offsets[order]).tolist()):
        edges = order[lo:hi]
        path_scores = scores[edges] + (best_scores[starts[edges]] if lo else 0.0)
        is_better = path_scores > best_scores[ends[edges]]
        edges = edges[is_better]
        best_scores[ends[edges]], backpointers[ends[edges]] = (
            path_scores[is_better],
            edges,
        )

    on_path = np.zeros(n_bytes + 1, bool)
    positions = cut_points[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[span_counts[positions] > 0]
    return backpointers[on_path]


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. The trie stores the whitespace marker as a plain space."""

    trie: DoubleArray
    scores: np.ndarray  # indexed by id, with the fallback score last
    byte_ids: np.ndarray
    surfaces: np.ndarray  # the bytes that each id decodes to
    surface_bounds: np.ndarray
    within_words: bool  # true if no piece crosses a word boundary

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        """Load the pieces and scores of a SentencePiece model. The model must have byte fallback."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id in range(len(model)):
            piece, surface = model.id_to_piece(piece_id), b""
            if model.is_byte(piece_id):
                surface = bytes([int(piece[1:-1], 16)])
                byte_ids[surface[0]] = piece_id
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surface = piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
                pieces[surface] = piece_id
            surfaces.append(surface)
        if len(byte_ids) < 256:
            raise ValueError(f"{path} has no byte fallback.")
        piece_ids = list(pieces.values())
        scores = np.zeros(len(model) + 1)
        scores[piece_ids] = _to_log_scores(np.array(model.get_score(piece_ids)))
        scores[_FALLBACK] = scores.min() - _FALLBACK_PENALTY
        return cls(
            trie=DoubleArray.of(pieces),
            scores=scores,
            byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
            surfaces=np.frombuffer(b"".join(surfaces), np.uint8),
            surface_bounds=lengths_to_offsets([len(surface) for surface in surfaces]),
            within_words=not any(b" " in piece.lstrip(b" ") for piece in pieces),
        )

    def _segment(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each span of UTF-8 bytes, returning the ids and their per-span offsets."""
        matches = list(
            self.trie.find_all(data, np.repeat(offsets[1:], np.diff(offsets)))
        )
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        oov_lengths = np.zeros(len(data), np.int64)
        oov_lengths[char_starts] = np.diff(char_starts, append=len(data))
        for length, starts, _ in matches:
            oov_lengths[starts[oov_lengths[starts] == length]] = 0
        oov_starts = np.flatnonzero(oov_lengths)
        edges = [(starts, starts + length, ids) for length, starts, ids in matches]
        edges.append(
            (
                oov_starts,
                oov_starts + oov_lengths[oov_starts],
                np.full(len(oov_starts), _FALLBACK, np.int32),
            )
        )
        starts, ends, ids = (np.concatenate(column) for column in zip(*edges))

        path = _viterbi_decode(starts, ends, self.scores[ids], len(data))
        counts = np.where(ids[path] == _FALLBACK, ends[path] - starts[path], 1)
        positions, ids = concat_ranges(starts[path], counts), np.repeat(
            ids[path], counts
        )
        return np.where(
            ids == _FALLBACK, self.byte_ids[data[positions]], ids
        ), np.searchsorted(positions, offsets)

    def encode_chunk(self, texts: pa.Array) -> pa.Array:
        """Encode a chunk of texts, segmenting each distinct word (with its leading spaces) only once."""
        data, offsets = get_bytes_and_offsets(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], _SPACE)
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.within_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = take_rows(
            *self._segment(*get_bytes_and_offsets(words.dictionary)),
            words.indices.to_numpy(),
        )
        return to_list_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def decode_chunk(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(self.surface_bounds) - 1)
        data, id_offsets = take_rows(self.surfaces, self.surface_bounds, ids[is_valid])
        offsets = id_offsets[
            lengths_to_offsets(is_valid)[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ]
        ]
        texts = (
            data[start:end].tobytes().removeprefix(b" ")
            for start, end in pairwise(offsets.tolist())
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids after prepending one whitespace marker. Null or empty text produces no ids."""
        return map_column(text_or_empty(text), self.encode_chunk, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text. Null, control and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        return map_column(
            ids.cast("array<int>"), self.decode_chunk, "string", _DECODE_CHUNK_IDS
        )


def encode_documents(docs_df: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, ``ids``, ``n_pieces`` and whether the text round-trips.

    Null text is treated as empty. Duplicate rows and null ids are encoded like any other. No shuffle is needed.
    """
    encoded_df = select_id_and_text(docs_df).withColumn("ids", model.encode("text"))
    round_trip = (model.decode(col("ids")) == col("text")).alias("round_trip")
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("bigint").alias("n_pieces"), round_trip
    )
