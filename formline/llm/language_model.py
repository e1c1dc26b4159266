"""Score documents with a hierarchical Pitman-Yor language model trained on the same corpus.

The model is never collected or broadcast. Tokens are shuffled to the shards that own their bigrams, joined
with word statistics there, and reduced to one partial sum per document and shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, xxhash64

from formline.llm import pitman_yor
from formline.llm.arrays import factorize, mix64
from formline.llm.bigrams import ShardLayout, ShardingConfig, blocks, plan_shard_layout
from formline.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    process_messages,
    filter_by_kind,
    build_message,
)
from formline.llm.pitman_yor import SamplerConfig, FranchiseState, Model
from formline.llm.runtime import select_id_and_text, literal_map, map_batches, stored

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_SCORES_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class _Scorer:
    """Stages of the scoring pipeline. Replica r of a shard has the address ``shard + r * shards``."""

    layout: ShardLayout
    franchises: list[FranchiseState]
    train_tokens: int
    replicas: dict[int, int]

    @property
    def token_route(self):
        return self.layout.to_shards("tokens", max(self.replicas.values(), default=1))

    def _home(self, block_ids: np.ndarray) -> np.ndarray:
        return (mix64(block_ids.view(np.uint64)) % self.layout.shards).view(np.int64)

    def send_tokens(self, batches) -> Iterator[pa.RecordBatch]:
        """Route tokens to shards. A bigram repeated within a block is on every replica, so any replica can score it."""
        layout = self.layout
        replica_counts = np.ones(self.layout.shards, np.int64)
        replica_counts[list(self.replicas)] = list(self.replicas.values())
        for block in blocks(batches, layout):
            bigram_starts = block.bigram_bounds[:-1]
            bigram_counts = np.diff(block.bigram_bounds)
            shard = layout.shard_of(
                block.contexts[bigram_starts], block.words[bigram_starts]
            )
            block_id = np.array([block.number])
            replica = (
                (mix64(block_id.view(np.uint64)) >> 32).view(np.int64)
                % replica_counts[shard]
                * (bigram_counts > 1)
            )
            yield from self.token_route.send(
                np.repeat(shard + replica * layout.shards, bigram_counts),
                context=block.contexts,
                word=block.words,
                block=np.broadcast_to(block_id, len(block.rows)),
                row_and_trains=2 * block.rows + block.trains,
            )
            documents = block.documents
            yield build_message(
                "documents",
                self._home(block_id).item(),
                block=np.repeat(block_id, len(documents)),
                doc_id=documents["doc_id"].fill_null(0).to_numpy().view(np.uint64),
                no_id=documents["doc_id"].is_null().to_numpy(),
                trains=documents["trains"].to_numpy(),
                n_words=documents["n_words"].to_numpy(),
            )

    def describe_words(self, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        word_refs, word_stats = inbox.read("users"), inbox.read("vocabulary")
        for sample in range(len(self.franchises)):
            word_stats |= {
                f"{name}{sample}": values
                for name, values in inbox.read(f"seating{sample}").items()
            }
        downcast_stats = {
            name: values.astype(np.min_scalar_type(values.max()))
            for name, values in word_stats.items()
        }
        payload = {
            name: values[word_refs["word"]] for name, values in downcast_stats.items()
        }
        yield from self.layout.to_shards("figures").send(
            word_refs["shard"], place=word_refs["place"], **payload
        )

    def _log_chances(
        self, inbox: Inbox, keys: np.ndarray, bigram_counts: np.ndarray, vocab_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and log10 of the sample-averaged probability for each bigram in a shard."""
        word_stats = inbox.read("figures")
        repeated = inbox.read("repeated")
        context, word = np.argsort(word_stats["place"]).astype(np.int32)[
            np.array(np.divmod(keys, vocab_size))
        ]
        repeated_keys = repeated["context"] * vocab_size + repeated["word"]
        key_indices = np.minimum(np.searchsorted(keys, repeated_keys), len(keys) - 1)
        is_match = keys[key_indices] == repeated_keys
        bigram_counts[key_indices[is_match]] = repeated["count"][is_match]

        word_count = word_stats["count"].astype(np.int64)
        prob_sums = np.zeros(len(keys))
        for sample, franchise in enumerate(self.franchises):
            tables = bigram_counts.copy()
            tables[key_indices[is_match]] = inbox.read(f"tables{sample}")["tables"][
                is_match
            ]
            parent_customers = word_count - word_stats[f"joined_as_word{sample}"]
            parent_probs = franchise.parent_chance(
                parent_customers, word_stats[f"parent_tables{sample}"]
            )[word]
            total_tables = word_count - word_stats[f"joined_after{sample}"]
            prob_sums += franchise.context_prior.predict(
                bigram_counts,
                tables,
                word_count[context],
                total_tables[context],
                parent_probs,
            )
        return word_count[word], np.log10(prob_sums / len(self.franchises))

    def score_tokens(self, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        """Emit partial scores per document. A bigram not in ``repeated`` has all its tokens here, so it is counted locally."""
        if not (tokens := inbox.read("tokens")):
            return
        rows, trains = np.divmod(tokens.pop("row_and_trains"), 2)
        all_codes = inbox.read("codes").values()
        codes, code_indices = factorize(
            np.concatenate([tokens.pop("context"), tokens.pop("word"), *all_codes])
        )
        contexts, words = code_indices[: 2 * len(rows)].reshape(2, -1)
        keys, bigram_indices = np.unique(
            contexts * np.int64(len(codes)) + words, return_inverse=True
        )
        word_count, log_probs = self._log_chances(
            inbox, keys, np.bincount(bigram_indices, trains), len(codes)
        )
        base_total = self.train_tokens + BASE_SMOOTHING * (
            self.franchises[0].vocabulary + 1
        )

        block_ids, block = factorize(tokens.pop("block"))
        doc_keys, doc_indices = factorize(block.astype(np.int64) << 32 | rows)
        bigram_metrics = (
            word_count > 0,
            np.log10((word_count + BASE_SMOOTHING) / base_total),
            log_probs,
        )
        n_known, base_score, score = (
            np.bincount(doc_indices, values[bigram_indices])
            for values in bigram_metrics
        )
        block = block_ids[doc_keys >> 32]
        row = doc_keys.astype(np.int32)
        partial_sums = {
            "n_known": n_known.astype(np.int32),
            "base_score": base_score,
            "score": score.astype(np.float32),
        }
        yield from self.layout.to_shards("scores").send(
            self._home(block), block=block, row=row, **partial_sums
        )


def _aggregate_scores(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    documents = inbox.read("documents")
    scores = inbox.read("scores")
    block_ids, block_starts = np.unique(documents["block"], return_index=True)
    doc_indices = (
        block_starts[np.searchsorted(block_ids, scores["block"])] + scores["row"]
    )
    n_known, base_score, score = (
        np.bincount(doc_indices, scores[name])
        for name in ("n_known", "base_score", "score")
    )
    yield pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].view(np.int64), mask=documents["no_id"]
            ),
            "held_out": ~documents["trains"],
            "n_tokens": documents["n_words"] + 1,
            "n_known": n_known.astype(np.int64),
            "base_score": base_score,
            "score": score,
        }
    )


def _iter_sample_messages(model: Model, kind: str) -> Iterator[DataFrame]:
    """Yield each sample's messages of the given kind, with the sample index appended to the kind."""
    for sample, (_, state) in enumerate(model.samples):
        yield filter_by_kind(state, kind).withColumn("kind", lit(f"{kind}{sample}"))


def _replicate_messages(messages: DataFrame, model: Model) -> DataFrame:
    replica_counts = literal_map(model.replicas, "map<bigint, bigint>")
    address = col("address")
    n_shards = lit(model.layout.shards).cast("bigint")
    last_address = address + n_shards * (coalesce(replica_counts[address], lit(1)) - 1)
    return messages.withColumn(
        "address", explode(sequence(address, last_address, n_shards))
    )


def _score_texts(texts: DataFrame, model: Model) -> DataFrame:
    layout = model.layout
    scorer = _Scorer(
        layout,
        [franchise for franchise, _ in model.samples],
        model.train_tokens,
        model.replicas,
    )
    word_messages = filter_by_kind(
        model.counts, "users", "vocabulary"
    ), *_iter_sample_messages(model, "seating")
    word_stats = layout.to_shards("figures").arrived(
        process_messages(scorer.describe_words, *word_messages)
    )
    model_messages = (
        word_stats,
        filter_by_kind(model.counts, "repeated", "codes"),
        *_iter_sample_messages(model, "tables"),
    )
    # Sort so that a retried task produces the same blocks.
    sorted_texts = texts.sortWithinPartitions(xxhash64("doc_id", "text", "trains"))
    tokens = scorer.token_route.arrived(
        map_batches(sorted_texts, scorer.send_tokens, MESSAGE_SCHEMA)
    )
    replicated = (_replicate_messages(messages, model) for messages in model_messages)
    scores = process_messages(
        scorer.score_tokens, tokens, *replicated, pass_on=["documents"]
    )
    return stored(
        process_messages(
            _aggregate_scores,
            layout.to_shards("scores").arrived(scores),
            schema=_SCORES_SCHEMA,
        )
    )


def score_documents(
    docs: DataFrame,
    trains: Column,
    sampler_config: SamplerConfig = SamplerConfig(),
    sharding_config: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Fit the model to the rows where ``trains`` is true, and score every row.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, two log10
    probabilities of the text (``base_score`` from smoothed word frequencies and ``score`` from the model)
    and the model's ``perplexity``. To train on one corpus and score another, pass their union.

    Null text is treated as empty and has only the end-of-text token. A null in ``trains`` is treated as false.
    Duplicate rows and null ids get no special handling in training or scoring. With no training rows, every
    token is the unknown word, with probability 1. Empty input returns no rows.
    """
    texts = select_id_and_text(docs, trains=coalesce(trains, lit(False)))
    if texts.isEmpty():
        scores = docs.sparkSession.createDataFrame([], _SCORES_SCHEMA)
        train_tokens = 0
    else:
        model = pitman_yor.fit(
            texts, plan_shard_layout(texts, sharding_config), sampler_config
        )
        scores = _score_texts(texts, model)
        train_tokens = model.train_tokens
    return scores.select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        *("base_score", "score"),
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )
