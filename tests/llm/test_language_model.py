import random
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from formline.llm import parcels, pitman_yor, seating
from formline.llm.bigrams import ShardingConfig, plan_shard_layout
from formline.llm.language_model import score_documents
from formline.llm.pitman_yor import SamplerConfig
from formline.llm.runtime import select_id_and_text
from tests.llm import plain
from tests.llm.made_up import documents, to_sorted_tuples, odd_rows

SHORT_CHAIN = SamplerConfig(burn_in=1, samples=1)
VOCABULARY = [f"w{i}" for i in range(30)]


def make_markov_text(num_words: int, seed: int) -> str:
    """Generate text from a Markov chain in which each word has two high-probability successors."""
    rng, word_ids = random.Random(seed), [seed % 30]
    while len(word_ids) < num_words:
        word_ids.append(
            rng.randrange(30)
            if rng.random() < 0.2
            else (word_ids[-1] * 7 + rng.randrange(2)) % 30
        )
    return " ".join(VOCABULARY[word_id] for word_id in word_ids)


def reference_base_scores(rows: list[tuple], is_training) -> list[tuple]:
    tokens_per_doc = [[*plain.split_lowercase_words(text), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokens_per_doc)
        if is_training(doc_id)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            not is_training(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            round(
                sum(log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
                4,
            )
            + 0.0,
        )
        for (doc_id, _), tokens in zip(rows, tokens_per_doc)
    ]


def extract_base_scores(scored_rows: list) -> list[tuple]:
    return to_sorted_tuples(
        (*row[:5], round(row.base_score, 4) + 0.0) for row in scored_rows
    )


def simulate_chinese_restaurant_process(
    customers: int, prior: seating.Prior, rng: random.Random
) -> list[int]:
    sizes = []
    for _ in range(customers):
        weights = [
            *(size - prior.discount for size in sizes),
            prior.strength + prior.discount * len(sizes),
        ]
        table = rng.choices(range(len(weights)), weights)[0]
        sizes = (
            [*sizes, 1]
            if table == len(sizes)
            else [size + (i == table) for i, size in enumerate(sizes)]
        )
    return sizes


def test_gibbs_samples_match_chinese_restaurant_process_distribution():
    prior = seating.Prior(0.6, 1.5)
    parent_prob = 0.3
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    histogram = np.bincount(
        [
            len(simulate_chinese_restaurant_process(8, prior, rng))
            for _ in range(40_000)
        ],
        minlength=9,
    )
    expected = histogram * parent_prob ** np.arange(9)
    customers = tables = np.full(20_000, 8)
    for _ in range(15):
        tables = seating.sample_table_counts(
            customers,
            prior.draw_appetites(tables, np_rng) * parent_prob,
            prior.discount,
            np_rng,
        )
    assert np.bincount(tables, minlength=9) / len(tables) == pytest.approx(
        expected / expected.sum(), abs=0.03
    )


@pytest.mark.parametrize("rate", [0.05, 3.0, 40.0, 900.0])
@pytest.mark.parametrize("discount", [0.3, 0.9])
def test_sampled_table_counts_approximate_exact_mean_for_large_customer_counts(
    rate, discount
):
    log_weights = seating.log_stirling_table(discount, 600)[600] + np.log(
        rate
    ) * np.arange(601)
    exact_mean = np.average(
        np.arange(601), weights=np.exp(log_weights - log_weights.max())
    )
    samples = seating.sample_table_counts(
        np.full(4000, 600), np.full(4000, rate), discount, np.random.default_rng(1)
    )
    assert samples.mean() == pytest.approx(exact_mean, rel=0.06)


def test_recovers_prior_from_simulated_seating_arrangements():
    rng = random.Random(2)
    restaurants = [
        simulate_chinese_restaurant_process(customers, seating.Prior(0.7, 10.0), rng)
        for customers in [40] * 150 + [500] * 15
    ]
    customers, tables = np.array([(sum(sizes), len(sizes)) for sizes in restaurants]).T
    sizes = np.concatenate(restaurants)
    log_likelihood = seating.restaurant_log_likelihood(
        customers, tables
    ) + seating.dish_log_likelihood(sizes, np.ones_like(sizes))
    assert seating.sample_prior(log_likelihood, np.random.default_rng(1)) == (
        pytest.approx(0.7, abs=0.03),
        pytest.approx(10),
    )


def test_pack_unpack_round_trip():
    records = {
        "a": np.array([0, 2**64 - 1], np.uint64),
        "b": np.array([3, 300]),
        "c": np.array([-0.5]),
        "d": np.array([], bool),
    }
    unpacked = parcels.unpack(parcels.pack(records))
    assert {
        name: (values.dtype, values.tolist()) for name, values in unpacked.items()
    } == {name: (values.dtype, values.tolist()) for name, values in records.items()}


def test_sums_payloads_beyond_single_process_limit(spark):
    messages = pa.Table.from_batches(
        [parcels.build_message("sums", i, total=np.array([1, i])) for i in range(2500)]
    )
    assert parcels.sum_payloads(spark.createDataFrame(messages.combine_chunks()))[
        "total"
    ].tolist() == [2500, 2500 * 2499 // 2]


def test_held_out_scores_match_smoothed_bigram_model_and_beat_unigram_baseline(spark):
    rows = [(seed, make_markov_text(100, seed)) for seed in range(220)]
    scores_by_id = {
        row.doc_id: row
        for row in score_documents(
            documents(spark, rows), col("doc_id") < 200
        ).collect()
    }

    held_out = [scores_by_id[doc_id] for doc_id in range(200, 220)]
    bigram_counts = Counter(
        bigram
        for _, text in rows[:200]
        for bigram in pairwise([None, *text.split(), None])
    )
    context_counts = Counter(context for context, _ in bigram_counts.elements())
    held_out_bigrams = [
        bigram
        for _, text in rows[200:220]
        for bigram in pairwise([None, *text.split(), None])
    ]
    smoothed_score = sum(
        log10((bigram_counts[bigram] + 1) / (context_counts[bigram[0]] + 32))
        for bigram in held_out_bigrams
    )
    assert sum(row.score for row in held_out) == pytest.approx(smoothed_score, rel=0.03)
    assert all(row.score > row.base_score for row in held_out)
    # The Markov chain's true perplexity is 5.3, and slightly higher once document boundaries are included.
    assert np.mean([row.perplexity for row in held_out]) == pytest.approx(5.9, abs=0.5)


def test_next_word_probabilities_sum_to_one():
    prior = seating.Prior(0.8, 2.0)
    customers = np.array([9, 1, 0, 0])
    tables = np.array([3, 1, 0, 0])
    franchise = pitman_yor.FranchiseState(
        prior,
        seating.Prior(0.5, 7.0),
        parent_customers=12,
        parent_tables=5,
        vocabulary=3,
    )
    parent_probs = franchise.parent_chance(
        np.array([6, 2, 4, 0]), np.array([2, 1, 2, 0])
    )
    assert (
        parent_probs.sum()
        == pytest.approx(1)
        == prior.predict(customers, tables, 10, 4, parent_probs).sum()
    )


def test_skewed_bigram_and_relayed_messages_preserve_counts(spark):
    rows = [(seed, make_markov_text(60, seed) + " ha" * 40) for seed in range(120)]
    docs_df = documents(spark, rows)
    is_training = col("doc_id") % 10 != 0
    small_shard_config = ShardingConfig(
        block_tokens=1500, shard_tokens=1000, short_codes=10, fan_out=4
    )
    texts_df = select_id_and_text(docs_df, trains=is_training)
    assert (
        max(
            pitman_yor.fit(
                texts_df,
                plan_shard_layout(texts_df, small_shard_config),
                SamplerConfig(0, 0),
            ).replicas.values()
        )
        >= 4
    )
    actual, baseline = (
        sorted(score_documents(docs_df, is_training, SHORT_CHAIN, config).collect())
        for config in (small_shard_config, ShardingConfig())
    )
    assert extract_base_scores(actual) == to_sorted_tuples(
        reference_base_scores(rows, lambda doc_id: doc_id % 10 != 0)
    )
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in baseline], rel=0.05
    )


@pytest.mark.parametrize("least_trained", [5, 2**63 - 1])
def test_edge_case_rows_with_and_without_training_data(spark, least_trained):
    rows = odd_rows()
    scored_rows = score_documents(
        documents(spark, rows), col("doc_id") >= least_trained, SHORT_CHAIN
    ).collect()
    assert extract_base_scores(scored_rows) == to_sorted_tuples(
        reference_base_scores(
            rows, lambda doc_id: doc_id is not None and doc_id >= least_trained
        )
    )
    assert all(-1e7 < row.score <= 0 and row.perplexity >= 1 for row in scored_rows)


def test_empty_table(spark):
    scores_df = score_documents(documents(spark, []), lit(True))
    assert scores_df.collect() == [] and scores_df.columns[-3:] == [
        "base_score",
        "score",
        "perplexity",
    ]
