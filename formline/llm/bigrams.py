"""Encode a corpus as bigrams of word codes and partition them into shards of bounded size."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from formline.llm.arrays import (
    lengths_to_offsets,
    factorize,
    mix64,
    offsets_to_row_indices,
    find_run_offsets,
)
from formline.llm.parcels import Route
from formline.llm.runtime import map_batches, stored, iter_text_chunks
from formline.llm.words import hash_words

# Marks the start of a text when used as the context, and the end when used as the word.
BOUNDARY_CODE = 0

_MIN_SHARDS = 8
_BIGRAM_SHARDS_PER_WORD_SHARD = 4
# Minimum occurrences within a block for a word to become a candidate for a short code.
_COMMON_WORD_BLOCK_THRESHOLD = 4


@dataclass(frozen=True)
class ShardingConfig:
    """Block and shard sizing. A task holds one block or shard in memory at a time, at about 100 bytes per token."""

    block_tokens: int = 2_000_000
    shard_tokens: int = 2_000_000
    short_codes: int = 65_535
    fan_out: int = 1024


@dataclass(frozen=True)
class ShardLayout:
    """Assigns words and bigrams to shards. A word's code is its 1-based index in ``common``, or else its 64-bit hash.

    Bigrams are partitioned by context. To avoid skew, bigrams with a hot context (code at most ``last_hot``)
    are spread across all shards instead.
    """

    sizes: ShardingConfig
    common: np.ndarray
    last_hot: int
    shards: int

    @property
    def word_shards(self) -> int:
        return ceil(self.shards / _BIGRAM_SHARDS_PER_WORD_SHARD)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        indices = (
            pc.index_in(pa.array(hashes), pa.array(self.common))
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(
            indices < 0,
            np.maximum(hashes, len(self.common) + 1),
            (indices + 1).astype(np.uint64),
        )

    def shard_of(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        return (
            mix64(mix64(contexts) + words * (contexts <= self.last_hot)) % self.shards
        ).view(np.int64)

    def word_shard_of(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.where(codes <= len(self.common), mix64(codes), codes)
        return ((hashes >> 32) * self.word_shards >> 32).view(np.int64)

    def to_shards(self, kind: str, replicas: int = 1) -> Route:
        return Route(kind, self.shards * replicas, self.sizes.fan_out)

    def to_word_shards(self, kind: str) -> Route:
        return Route(kind, self.word_shards, self.sizes.fan_out)


@dataclass(frozen=True)
class Block:
    """Consecutive documents from one partition, with their tokens sorted by bigram."""

    number: int
    documents: pa.Table  # doc_id, trains and n_words
    contexts: np.ndarray
    words: np.ndarray
    rows: np.ndarray  # row index of each token's document
    trains: np.ndarray  # whether that document is in the training set
    bigram_bounds: np.ndarray


def _iter_hashed_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    documents, hashes, n_tokens = [], [], 0
    for chunk in iter_text_chunks(batches, block_tokens):
        word_hashes, offsets = hash_words(chunk["text"])
        # take() copies the rows, so the text buffers can be freed.
        metadata = chunk.drop_columns("text").take(np.arange(len(chunk)))
        documents.append(metadata.append_column("n_words", pa.array(np.diff(offsets))))
        hashes.append(word_hashes)
        n_tokens += len(word_hashes) + len(chunk)
        if n_tokens >= block_tokens:
            yield pa.Table.from_batches(documents), np.concatenate(hashes)
            documents, hashes, n_tokens = [], [], 0
    if documents:
        yield pa.Table.from_batches(documents), np.concatenate(hashes)


def blocks(batches: Iterable[pa.RecordBatch], layout: ShardLayout) -> Iterator[Block]:
    """Split a partition of ``doc_id``, ``text`` and ``trains`` into blocks, appending an end token to each text."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, (documents, hashes) in enumerate(
        _iter_hashed_blocks(batches, layout.sizes.block_tokens), first_block_id
    ):
        n_words = documents["n_words"].to_numpy()
        codes, words = factorize(
            np.insert(layout.codes(hashes), np.cumsum(n_words), BOUNDARY_CODE)
        )
        contexts = np.roll(words, 1)
        order = np.argsort(contexts * np.int64(len(codes)) + words)
        contexts = contexts[order]
        words = words[order]
        doc_indices = offsets_to_row_indices(lengths_to_offsets(n_words + 1))[
            order
        ].astype(np.int32)
        is_training = documents["trains"].to_numpy()[doc_indices]
        yield Block(
            block_id,
            documents,
            codes[contexts],
            codes[words],
            doc_indices,
            is_training,
            find_run_offsets(contexts, words),
        )


def plan_shard_layout(texts: DataFrame, config: ShardingConfig) -> ShardLayout:
    """Plan shards from the corpus size and its most frequent words. The layout affects partitioning, never counts."""

    def count_common_words(batches):
        for documents, hashes in _iter_hashed_blocks(batches, config.block_tokens):
            hashes.sort()
            offsets = find_run_offsets(hashes)
            counts = np.diff(offsets)
            word_counts = pa.record_batch(
                {"word": hashes[offsets[:-1]].view(np.int64), "count": counts}
            )
            yield word_counts.filter(counts >= _COMMON_WORD_BLOCK_THRESHOLD)
            yield pa.record_batch(
                {
                    "word": pa.nulls(1, pa.int64()),
                    "count": [len(hashes) + len(documents)],
                }
            )

    block_counts = map_batches(
        texts.select("text", "trains"), count_common_words, "word bigint, count bigint"
    )
    totals = block_counts.groupBy("word").agg(F.sum("count").alias("count"))
    # The row with a null word holds the total token count, so it sorts first.
    top_words = (
        stored(totals)
        .orderBy(desc("count"), "word")
        .limit(config.short_codes + 1)
        .toArrow()
    )
    counts = top_words["count"].to_numpy()
    common_hashes = top_words["word"].drop_null().to_numpy().view(np.uint64)
    n_hot_words = int((counts[1:] > config.shard_tokens / 16).sum())
    last_hot_code = (
        n_hot_words if n_hot_words < config.short_codes else np.iinfo(np.uint64).max
    )
    n_shards = max(ceil(counts.max(initial=0) / config.shard_tokens), _MIN_SHARDS)
    return ShardLayout(config, common_hashes, last_hot_code, n_shards)
