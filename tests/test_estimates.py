"""Test queries that return estimates or suggestions against ground truth."""

from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest
from pyspark.sql.functions import xxhash64

from formline.operators.aliases import resolve_alias_chains
from formline.operators.intervals import with_proportion_interval
from formline.plans.teams import suggest_aliases
from formline.plans.teams_sql import TEAM_NAME_COVERAGE
from formline.plans.tips_sql import TIP_HIT_RATES
from formline.sources.tables import Tables
from tests.compare import assert_same_rows, to_row_tuples, run_sql


def test_approx_distinct_counts_are_close_to_exact_counts(result_of, medium_tables):
    exact_counts_sql = """
    SELECT scope, count(*), count(DISTINCT driver), count(DISTINCT coalesce(standard_name, team)), count(DISTINCT race)
    FROM (SELECT *, unnest([season::TEXT, if(season < 2021, 'train', 'test'), 'all']) AS scope FROM race_results)
    LEFT JOIN team_aliases ON team = raw_name GROUP BY scope ORDER BY scope"""
    estimates = sorted(to_row_tuples(result_of("approx_level_counts", medium_tables)))
    for estimated, exact in zip(
        estimates, to_row_tuples(run_sql(exact_counts_sql, medium_tables)), strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.02)


def exact_bootstrap_interval(hits: int, trials: int) -> tuple[float, float]:
    weights = (
        comb(trials, k) * hits**k * (trials - hits) ** (trials - k)
        for k in range(trials + 1)
    )
    cumulative_weights = list(accumulate(weights))
    return tuple(
        bisect_left(
            cumulative_weights, Fraction(numerator, 40) * cumulative_weights[-1]
        )
        / trials
        for numerator in (1, 39)
    )


def test_proportion_intervals_match_binomial_quantiles(spark):
    counts = [(0, 1), (1, 1), (1, 2), (0, 50), (49, 50), (1, 900), (1200, 3000)]
    intervals = with_proportion_interval(
        spark.createDataFrame(counts, "hits long, trials long"), "hits", "trials"
    )
    assert_same_rows(
        intervals, [(*pair, *exact_bootstrap_interval(*pair)) for pair in counts]
    )


def test_suggestions_recover_held_out_aliases(spark, medium_tables):
    tables = Tables(spark, medium_tables)
    is_held_out = xxhash64("raw_name") % 5 == 0
    known_aliases = tables.aliases.where(~is_held_out)
    suggestions = suggest_aliases(tables.race, known_aliases).where("rank = 1")
    top_suggestions = dict(suggestions.select("raw_name", "suggested_name").collect())
    standard_names = {row.standard_name for row in known_aliases.collect()}
    observed_names = set(tables.race.toArrow()["team"].to_pylist())
    recoverable = [
        (raw, standard)
        for raw, standard in tables.aliases.where(is_held_out).collect()
        if raw in observed_names - standard_names and standard in standard_names
    ]
    assert len(recoverable) >= 20
    assert sum(
        top_suggestions.get(raw) == standard for raw, standard in recoverable
    ) >= 0.85 * len(recoverable)


def test_every_unknown_team_name_gets_ranked_candidates_or_null(
    result_of, medium_tables
):
    candidates = (
        result_of("team_alias_candidates", medium_tables)
        .to_pandas()
        .sort_values("rank")
    )
    unknown_names = run_sql(
        f"SELECT raw_name, result_rows FROM ({TEAM_NAME_COVERAGE}) WHERE coverage = 'unknown'",
        medium_tables,
    )
    assert_same_rows(
        candidates.query("rank == 1")[["raw_name", "result_rows"]].values.tolist(),
        unknown_names,
    )
    for _, group in candidates.groupby("raw_name"):
        assert (
            list(group["rank"]) == list(range(1, len(group) + 1))
            and group.score.is_monotonic_decreasing
        )
        assert group.suggested_name.notna().all() or (
            len(group),
            group.score.sum(),
        ) == (1, 0)


def test_resolves_long_alias_chains_and_cycles(spark):
    chain = [(f"chain {step}", f"chain {step + 1}") for step in range(70)]
    cycle = [
        (f"loop {step * 7 % 37}", f"loop {(step + 1) * 7 % 37}") for step in range(37)
    ]
    path_to_cycle = [
        (f"a way {step}", f"a way {step - 1}" if step else "loop 9")
        for step in range(50)
    ]
    resolved = resolve_alias_chains(
        spark.createDataFrame(
            chain + cycle + path_to_cycle, "raw_name string, standard_name string"
        )
    )
    expected = [
        (raw, "chain 70", 70 - step, False) for step, (raw, _) in enumerate(chain)
    ]
    assert_same_rows(
        resolved,
        expected + [(raw, "loop 0", None, True) for raw, _ in cycle + path_to_cycle],
    )
