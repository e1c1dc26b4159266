import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formline.llm import superminhash
from formline.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64
from formline.llm.components import connected_components, union_find
from formline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import plain
from tests.llm.made_up import documents, to_sorted_tuples, odd_rows, make_prose, words

HASH_SETS = st.lists(
    st.sets(st.integers(0, 2**64 - 1) | st.integers(0, 300), min_size=1, max_size=80),
    min_size=2,
    max_size=4,
)


def to_ragged_array(sets) -> tuple[np.ndarray, np.ndarray]:
    return np.array(
        [value for hashes in sets for value in hashes], np.uint64
    ), lengths_to_offsets([len(hashes) for hashes in sets])


def full_signature(elements: set[int], size: int) -> list[int]:
    """Compute a reference SuperMinHash signature from each element's full permutation, without early termination."""
    signature = [2**64] * size
    for element in elements:
        slots = list(range(size))
        for rank, random_bits in enumerate(
            mix64(
                element + GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64)
            ).tolist()
        ):
            swap_index = rank + ((random_bits >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | random_bits & 2**32 - 1
            )
    return signature


def apply_random_edits(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(tokens)
    ]


@settings(deadline=None)
@given(HASH_SETS)
def test_early_termination_preserves_signatures(sets):
    assert superminhash.compute_signatures(*to_ragged_array(sets), 12).tolist() == [
        full_signature(hashes, 12) for hashes in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(0, 2**63, (600, 40)).astype(np.uint64)
    left, right = (
        superminhash.compute_signatures(*to_ragged_array(subset), 160)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.7 * 0.25 / 160
    )


@given(HASH_SETS)
def test_parity_bitmaps_give_lower_bound_on_symmetric_difference(sets):
    bitmaps, offsets = superminhash.build_parity_bitmaps(*to_ragged_array(sets))
    left, right, *_ = np.split(bitmaps, offsets[1:-1])
    assert superminhash.symmetric_difference_lower_bounds(
        left[None], right[None]
    ).item() <= len(sets[0] ^ sets[1])


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_union_find(edges):
    nodes, roots = union_find(*np.array(edges).T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == plain.find_connected_components(
        {n for edge in edges for n in edge}, edges
    )


def test_connected_components_merges_long_chains_and_stars_across_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    path = random.Random(1).sample(range(1000), 1000)
    edges = [
        *zip(path, path[1:]),
        *((9999, leaf) for leaf in range(2000, 3000)),
        (5000, 5001),
        (5001, 5000),
        (7000, 7000),
    ]
    random.Random(2).shuffle(edges)
    expected = plain.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_groups_match_all_pairs_reference(spark):
    """Cover copies above and below the similarity threshold, chained edits, and dissimilar texts sharing a passage."""
    rng, texts = random.Random(1), []
    texts += [
        apply_random_edits(words(120, 1), rng.randint(0, 5), rng) for _ in range(150)
    ]
    texts += [
        apply_random_edits(words(size, size), rng.randint(0, 1 + size // 25), rng)
        for size in (9, 30, 66, 133, 900)
        for _ in range(12)
    ]
    texts += [
        words(200, 2) + words(rng.randint(15, 45), 100 + seed) for seed in range(60)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    texts += [
        ["a"],
        ["A"],
        ["a", "b"],
        words(14, 3),
        words(14, 3)[:12],
        words(14, 3)[:9],
        [],
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts)))
    expected = plain.near_duplicate_groups(texts, 5)
    actual = group_near_duplicates(
        documents(spark, list(texts.items())), SimilarityConfig(tile_side=16)
    ).collect()
    assert 60 < len(set(expected.values())) < 250
    assert sorted(actual) == [
        (n, len(plain.shingles(texts[n], 5)), expected[n], expected[n] == n)
        for n in texts
    ]


def test_edge_case_rows(spark):
    rows = [
        *odd_rows(),
        (20, make_prose(60, 8).upper()),
        (21, make_prose(70, 7, "south") + " more"),
        (22, ""),
    ]
    docs = documents(spark, rows)
    duplicate_groups = {20: None, 21: 6}
    assert to_sorted_tuples(group_near_duplicates(docs).collect()) == to_sorted_tuples(
        (
            doc_id,
            len(plain.shingles(text, 5)),
            duplicate_groups.get(doc_id, doc_id),
            doc_id not in duplicate_groups,
        )
        for doc_id, text in rows
    )
    assert to_sorted_tuples(drop_near_duplicates(docs).collect()) == to_sorted_tuples(
        {row for row in docs.collect() if row.doc_id not in duplicate_groups}
    )


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
