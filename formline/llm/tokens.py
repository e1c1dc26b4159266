"""Tokenize a corpus into a single stream of token ids, in ascending ``doc_id`` order."""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64
from tokenizers import Tokenizer

from formline.llm.arrays import lengths_to_offsets, to_list_array, take_rows
from formline.llm.runtime import (
    select_id_and_text,
    map_batches,
    iter_text_chunks,
    worker_cache,
)

ID_TYPE = np.dtype("<u4")
# Metadata columns stored alongside each run's token ids.
RUN_COLUMNS = "part int, start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>"

_RUN_TEXT_BYTES = 4 << 20
_WORD_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 1000
_SPACING_PROBE = " Two  words,\tit's\n1 2\r\n\x0bÉté\x0c. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes text with a ``tokenizers`` model, without added special tokens, padding or truncation.

    If the model discards whitespace, encoding a text is equivalent to encoding its words separately. In that
    case each distinct word is tokenized once and cached. The cache is cleared when it exceeds its size limit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        full_text_ids = self._encode_texts([_SPACING_PROBE])[0]
        per_word_ids = self._encode_texts(_SPACING_PROBE.split())[0]
        self._by_word = np.array_equal(full_text_ids, per_word_ids)
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.empty(0, ID_TYPE),
            lengths_to_offsets([]),
        )

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            )
            for text in texts
        ]
        return np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])

    def _learn(self, words: pa.Array) -> None:
        ids = [self._ids]
        lengths = [np.diff(self._bounds)]
        for word_batch in batched(
            words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )

    def _cache_places(self, distinct_words: pa.Array) -> np.ndarray:
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            return self._encode_texts(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._cache_places(words.dictionary)
        ids, word_offsets = take_rows(
            *take_rows(self._ids, self._bounds, cache_indices), words.indices.to_numpy()
        )
        return ids, word_offsets[word_lists.offsets.to_numpy()]


def _get_cached_encoder(tokenizer_json: str) -> Encoder:
    """Return this Python worker's encoder, reusing it and its word cache across consecutive encoding tasks."""
    if tokenizer_json not in worker_cache:
        worker_cache.clear()
        worker_cache[tokenizer_json] = Encoder(tokenizer_json)
    return worker_cache[tokenizer_json]


@dataclass(frozen=True)
class TokenRun:
    """The concatenated token ids of consecutive documents in one partition."""

    part: int
    start_in_part: int
    doc_ids: pa.Array
    doc_tokens: np.ndarray
    ids: np.ndarray

    def as_row(self, **payload: np.ndarray) -> pa.RecordBatch:
        """Return a single-row batch of ``RUN_COLUMNS``, plus one binary column per ``payload`` array."""
        list_offsets = lengths_to_offsets([len(self.doc_ids)])
        metadata = {
            "part": pa.array([self.part], pa.int32()),
            "start_in_part": pa.array([self.start_in_part], pa.int64()),
            "n_tokens": pa.array([len(self.ids)], pa.int64()),
            "doc_ids": to_list_array(self.doc_ids, list_offsets),
            "doc_tokens": to_list_array(self.doc_tokens, list_offsets),
        }
        return pa.record_batch(
            metadata
            | {name: pa.array([values.tobytes()]) for name, values in payload.items()}
        )


@dataclass(frozen=True)
class TokenStream:
    """Tokenizes documents using a ``tokenizers`` JSON definition and an end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "TokenStream":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        return max(
            chain(
                Tokenizer.from_str(self.definition).get_vocab().values(), [self.end_id]
            )
        )

    def encode(
        self,
        docs: DataFrame,
        payload: Callable[[np.ndarray], dict[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Tokenize documents into one row per run: ``RUN_COLUMNS`` plus binary columns from ``payload(ids)``."""

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (run.as_row(**payload(run.ids)) for run in self._runs(batches))

        return map_batches(
            sort_in_stream_order(docs), encode_partition, schema, keeps_cache=True
        )

    def _runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[TokenRun]:
        """Encode one partition of ``sort_in_stream_order`` output, tracking the running token offset."""
        encoder = _get_cached_encoder(self.definition)
        partition_id = TaskContext.get().partitionId()
        start = 0
        for chunk in iter_text_chunks(batches, _RUN_TEXT_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            run = TokenRun(
                partition_id,
                start,
                chunk["doc_id"],
                np.diff(offsets) + 1,
                np.insert(ids, offsets[1:], self.end_id),
            )
            start += len(run.ids)
            yield run


def sort_in_stream_order(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents by ``doc_id``, nulls first, breaking ties by a hash of the text."""
    sort_keys = "doc_id", xxhash64("text")
    return (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def compute_partition_offsets(runs: DataFrame) -> DataFrame:
    """Return each ``part`` with its ``part_start``, the exclusive prefix sum of per-partition token counts."""
    totals = sorted(runs.groupBy("part").agg(F.sum("n_tokens")).collect())
    offsets = list(accumulate((total for _, total in totals), initial=0))[:-1]
    columns = {
        "part": pa.array([part for part, _ in totals], pa.int32()),
        "part_start": pa.array(offsets, pa.int64()),
    }
    return runs.sparkSession.createDataFrame(pa.table(columns))


def with_stream_offset(runs: DataFrame, partition_offsets: DataFrame) -> DataFrame:
    """Add each run's global stream offset as ``start``. ``partition_offsets`` has one row per partition."""
    return runs.join(broadcast(partition_offsets), "part").withColumn(
        "start", col("part_start") + col("start_in_part")
    )
