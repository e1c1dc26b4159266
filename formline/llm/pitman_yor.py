"""Fit a hierarchical Pitman-Yor bigram model (Teh, 2006) to a corpus of any size by Gibbs sampling.

In Chinese restaurant process terms, each context word is a restaurant whose customers are the tokens that follow
it. Each of its tables sends one customer to a shared parent restaurant, whose base distribution is uniform over the
vocabulary plus one unknown word. Bigram shards sample the context table counts. Word shards hold per-word totals
and sample the parent table counts. Only fixed-size likelihood sums are collected to the driver.

A bigram seen once always has exactly one table, so the sweeps only visit repeated bigrams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formline.llm import seating
from formline.llm.arrays import factorize, row_sums
from formline.llm.bigrams import ShardLayout, blocks
from formline.llm.parcels import (
    MESSAGE_SCHEMA,
    Inbox,
    Records,
    process_messages,
    filter_by_kind,
    build_message,
    sum_payloads,
    unpack,
)
from formline.llm.runtime import map_batches, stored
from formline.llm.seating import Prior
from formline.sources.scratch import ScratchTable

_INITIAL_PRIORS = Prior(0.9, 100.0), Prior(0.7, 100.0)


@dataclass(frozen=True)
class SamplerConfig:
    """Gibbs sampler settings. Predictions are averaged over the ``samples`` sweeps that follow ``burn_in``."""

    burn_in: int = 5
    samples: int = 3
    seed: int = 1


class FranchiseState(NamedTuple):
    """Global state of the Chinese restaurant franchise for one seating arrangement, shared by all shards."""

    context_prior: Prior
    parent_prior: Prior
    parent_customers: int
    parent_tables: int
    vocabulary: int

    def parent_chance(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        base_prob = 1 / (self.vocabulary + 1)
        return self.parent_prior.predict(
            customers, tables, self.parent_customers, self.parent_tables, base_prob
        )


@dataclass(frozen=True)
class Model:
    """A fitted model, stored as materialized messages.

    For each bigram shard, ``counts`` holds the ``repeated`` bigrams as indices into the shard's sorted word
    codes. For each word shard, it holds the ``vocabulary`` and ``users``, which maps each word to the bigram
    shards that use it and its index there. ``movers`` is the subset of ``users`` whose words take part in the
    sweeps. Each sample holds the ``tables`` of the repeated bigrams and the ``seating`` of the words.
    ``replicas`` maps skewed shards, which a very frequent bigram makes too large to score in one task, to the
    number of tasks they need.
    """

    layout: ShardLayout
    counts: DataFrame
    samples: list[tuple[FranchiseState, DataFrame]]
    train_tokens: int
    replicas: dict[int, int]


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _send_bigrams(batches, layout: ShardLayout) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, layout):
        offsets = block.bigram_bounds
        context = block.contexts[offsets[:-1]]
        word = block.words[offsets[:-1]]
        count = row_sums(block.trains.astype(np.int32), offsets)
        held_out_count = np.diff(offsets).astype(np.int32) - count
        records = {
            "context": context,
            "word": word,
            "count": count,
            "untrained": held_out_count,
        }
        yield from layout.to_shards("bigrams").send(
            layout.shard_of(context, word), **records
        )


def _count_bigrams(inbox: Inbox, layout: ShardLayout) -> Iterator[pa.RecordBatch]:
    records = inbox.read("bigrams")
    codes, code_idx = factorize(
        np.concatenate([records.pop("context"), records.pop("word")])
    )
    contexts, words = code_idx.reshape(2, -1)
    keys, bigram_idx = np.unique(
        contexts * np.int64(len(codes)) + words, return_inverse=True
    )
    count, held_out_count = (
        _sum_by_index(bigram_idx, records[name], len(keys))
        for name in ("count", "untrained")
    )
    context, word = np.divmod(keys, len(codes))
    is_repeated = count + held_out_count > 1
    yield build_message(
        "repeated",
        inbox.address,
        context=context[is_repeated],
        word=word[is_repeated],
        count=count[is_repeated],
    )

    if (replicas := (count + held_out_count).sum() // layout.sizes.shard_tokens) > 1:
        yield build_message("codes", inbox.address, code=codes)
        yield build_message("replicas", inbox.address, replicas=np.array([replicas]))
    is_active = np.zeros(len(codes), np.uint8)
    is_active[context[count > 1]] = is_active[word[count > 1]] = 1
    yield from layout.to_word_shards("words").send(
        layout.word_shard_of(codes),
        code=codes,
        count=_sum_by_index(word, count, len(codes)),
        shard=np.full(len(codes), inbox.address, np.int32),
        place=np.arange(len(codes), dtype=np.int32),
        moves=is_active,
    )


def _emit_seating_state(
    address: int, count: np.ndarray, state: Records
) -> Iterator[pa.RecordBatch]:
    """Emit a word shard's seating state and the partial sums used to sample the next ``FranchiseState``.

    For each word, ``joined_as_word`` and ``joined_after`` count the customers who joined an occupied table with
    that word as their dish or their context, respectively, and ``parent_tables`` counts its tables in the parent.
    A word's ``count`` is also its count as a context, since every start marker and every token except the end
    marker has a successor.
    """
    parent_customers = count - state["joined_as_word"]
    yield build_message("seating", address, **state)
    yield build_message(
        "sums",
        address,
        context_evidence=seating.restaurant_log_likelihood(
            count, count - state["joined_after"]
        ),
        parent_evidence=seating.dish_log_likelihood(
            parent_customers, state["parent_tables"]
        ),
        totals=np.array(
            [
                parent_customers.sum(),
                state["parent_tables"].sum(),
                np.count_nonzero(count),
            ]
        ),
    )


def _count_words(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Aggregate word counts across bigram shards and initialize each context with one table per customer."""
    records = inbox.read("words")
    codes, word_idx = factorize(records["code"])
    count = _sum_by_index(word_idx, records["count"], len(codes))
    word_refs = {"word": word_idx, "shard": records["shard"], "place": records["place"]}
    is_active = records["moves"] > 0
    yield build_message("vocabulary", inbox.address, count=count)
    yield build_message("users", inbox.address, **word_refs)
    yield build_message(
        "movers",
        inbox.address,
        **{name: values[is_active] for name, values in word_refs.items()},
    )
    zeros = np.zeros_like(count)
    state = {
        "joined_as_word": zeros,
        "joined_after": zeros,
        "parent_tables": np.minimum(count, 1),
    }
    yield from _emit_seating_state(inbox.address, count, state)


@dataclass(frozen=True)
class _GibbsSweep:
    """The three steps of a Gibbs sweep. Their random numbers depend only on the seed, the step and the shard."""

    layout: ShardLayout
    franchise: FranchiseState
    parent_appetite: float
    seed: tuple[int, int]

    def _random(self, step: int, inbox: Inbox) -> np.random.Generator:
        return np.random.default_rng([*self.seed, step, inbox.address])

    def draw_rates(self, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        """Sample each context's new-table rate and each word's parent probability for the shards that use them."""
        active_refs = inbox.read("movers")
        state = inbox.read("seating")
        rng = self._random(0, inbox)
        active_words, word_idx = np.unique(active_refs["word"], return_inverse=True)
        count = inbox.read("vocabulary")["count"][active_words]
        tables = state["parent_tables"][active_words]
        table_rate = self.franchise.context_prior.draw_appetites(
            count - state["joined_after"][active_words], rng
        )
        # Sample from a Dirichlet. Its normaliser, a sum over all words, is closely approximated by its mean.
        concentration = (
            self.franchise.parent_prior.strength + self.franchise.parent_customers
        )
        mean = self.franchise.parent_chance(
            count - state["joined_as_word"][active_words], tables
        )
        parent_prob = rng.gamma(concentration * mean) / concentration
        rates = {
            "appetite": table_rate[word_idx].astype(np.float32),
            "chance": parent_prob[word_idx].astype(np.float32),
        }
        yield from self.layout.to_shards("rates").send(
            active_refs["shard"],
            place=active_refs["place"],
            home=np.full(len(word_idx), inbox.address),
            word=active_refs["word"],
            **rates,
        )

    def seat_contexts(self, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        bigrams = inbox.read("repeated")
        rates = inbox.read("rates")
        tables = bigrams["count"].copy()
        if rates:
            active = np.flatnonzero(tables > 1)
            prior = self.franchise.context_prior
            rate_idx = np.zeros(rates["place"].max() + 1, np.int64)
            rate_idx[rates["place"]] = np.arange(len(rates["place"]))
            context = rate_idx[bigrams["context"][active]]
            word = rate_idx[bigrams["word"][active]]
            count = tables[active]
            rate = rates["appetite"][context].astype(float) * rates["chance"][word]
            tables[active] = sampled_tables = seating.sample_table_counts(
                count, rate, prior.discount, self._random(1, inbox)
            )
            as_word, as_context = (
                _sum_by_index(indices, count - sampled_tables, len(rates["word"]))
                for indices in (word, context)
            )
            route = self.layout.to_word_shards("joined")
            yield from route.send(
                rates["home"],
                word=rates["word"],
                joined_as_word=as_word,
                joined_after=as_context,
            )
            yield build_message(
                "sums",
                inbox.address,
                context_evidence=seating.dish_log_likelihood(count, sampled_tables),
            )
        yield build_message("tables", inbox.address, tables=tables)

    def seat_parent(self, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        count = inbox.read("vocabulary")["count"]
        joined_counts = inbox.read("joined")
        state = {
            name: (
                _sum_by_index(joined_counts["word"], joined_counts[name], len(count))
                if joined_counts
                else np.zeros_like(count)
            )
            for name in ("joined_as_word", "joined_after")
        }
        rate = np.full(
            len(count), self.parent_appetite / (self.franchise.vocabulary + 1)
        )
        discount = self.franchise.parent_prior.discount
        rng = self._random(2, inbox)
        state["parent_tables"] = seating.sample_table_counts(
            count - state["joined_as_word"], rate, discount, rng
        )
        yield from _emit_seating_state(inbox.address, count, state)

    def run(self, counts_df: DataFrame, state_df: DataFrame) -> DataFrame:
        rates_df = process_messages(
            self.draw_rates,
            filter_by_kind(counts_df, "vocabulary", "movers"),
            filter_by_kind(state_df, "seating"),
        )
        seated_df = process_messages(
            self.seat_contexts,
            filter_by_kind(counts_df, "repeated"),
            self.layout.to_shards("rates").arrived(rates_df),
        )
        routed_df = self.layout.to_word_shards("joined").arrived(seated_df)
        return process_messages(
            self.seat_parent,
            filter_by_kind(counts_df, "vocabulary"),
            routed_df,
            pass_on=["tables", "sums"],
        )


def _sample_franchise_state(
    state_df: DataFrame, rng: np.random.Generator
) -> FranchiseState:
    sums = sum_payloads(filter_by_kind(state_df, "sums"))
    customers, tables, vocab_size = sums["totals"].tolist()
    parent_log_lik = sums["parent_evidence"] + seating.restaurant_log_likelihood(
        np.array([customers]), np.array([tables])
    )
    priors = (
        seating.sample_prior(log_lik, rng)
        for log_lik in (sums["context_evidence"], parent_log_lik)
    )
    return FranchiseState(*priors, customers, tables, vocab_size)


def fit(texts_df: DataFrame, layout: ShardLayout, config: SamplerConfig) -> Model:
    """Fit on the rows flagged ``trains`` and index the words needed to score the rest. The input must not be empty."""
    bigrams_df = layout.to_shards("bigrams").arrived(
        map_batches(texts_df, partial(_send_bigrams, layout=layout), MESSAGE_SCHEMA)
    )
    words_df = layout.to_word_shards("words").arrived(
        process_messages(partial(_count_bigrams, layout=layout), bigrams_df)
    )
    counts_df = state_df = stored(
        process_messages(
            _count_words, words_df, pass_on=["repeated", "codes", "replicas"]
        )
    )
    replicas = {
        row.address: unpack(row.payload)["replicas"].item()
        for row in filter_by_kind(counts_df, "replicas").collect()
    }

    franchise = FranchiseState(
        *_INITIAL_PRIORS,
        *sum_payloads(filter_by_kind(counts_df, "sums"))["totals"].tolist(),
    )
    model = Model(layout, counts_df, [], franchise.parent_customers, replicas)
    rng = np.random.default_rng(config.seed)
    burn_in_table = ScratchTable()
    for iteration in range(config.burn_in + config.samples):
        table_rate = franchise.parent_prior.draw_appetites(franchise.parent_tables, rng)
        sweep = _GibbsSweep(layout, franchise, table_rate, (config.seed, iteration))
        is_sample = iteration >= config.burn_in
        state_df = stored(
            sweep.run(counts_df, state_df), None if is_sample else burn_in_table
        )
        franchise = _sample_franchise_state(state_df, rng)
        if is_sample:
            model.samples.append((franchise, state_df))
    return model
