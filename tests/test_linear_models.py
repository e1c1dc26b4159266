"""Test the least-squares and logistic regression queries against exact solutions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from formline.models.solver import BLOCK_ROWS_SETTING
from formline.models.weights import chance
from formline.operators.encoding import NUMERIC_INPUTS, SLOT_COLUMNS
from formline.plans.features_sql import BUILD_FEATURES
from formline.plans.standings import fit_ratings
from formline.sources.scratch import checkpoint
from formline.stages.modelling_sql import SELECT_FEATURES
from tests import exact_models as exact
from tests.compare import run_sql


@pytest.fixture(scope="module")
def tables(small_tables) -> str:
    return small_tables


@pytest.fixture(scope="module")
def rows(tables) -> pd.DataFrame:
    return exact.design(tables)


@pytest.fixture(scope="module")
def train(rows) -> pd.DataFrame:
    return rows[rows.split == "train"]


@pytest.fixture(scope="module")
def held_out(rows) -> pd.DataFrame:
    return rows[rows.split == "test"]


def assert_picks_lowest(
    scored_pdf: pd.DataFrame, scores: pd.Series, event_keys: list[str]
) -> None:
    expected_ids = (
        scored_pdf.assign(order=scores)
        .sort_values(["order", "row_id"])
        .groupby(event_keys)
        .row_id.first()
    )
    assert sorted(scored_pdf.row_id[scored_pdf.is_pick]) == sorted(expected_ids)


def assert_trial_matches_reference(
    metrics, train_pdf: pd.DataFrame, test_pdf: pd.DataFrame, c: float = 1.0
) -> None:
    probabilities = exact.predict_win_probabilities(
        test_pdf, exact.fit_logistic_weights(train_pdf, c)
    )
    assert metrics.log_loss == pytest.approx(
        exact.log_loss(test_pdf, probabilities), rel=1e-3
    )
    assert metrics.hits in exact.hit_range(test_pdf, probabilities)


def assert_ratings_match_reference(
    ratings: pd.DataFrame, entries: pd.DataFrame, tolerance: float
) -> None:
    design_matrix = pd.get_dummies(entries[["driver", "team"]], dtype=float)
    mean = entries.position_race.mean()
    indicators = design_matrix.to_numpy()
    regularized_gram = indicators.T @ indicators + np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(
        regularized_gram, indicators.T @ (entries.position_race - mean)
    )
    assert list(ratings.kind + "_" + ratings.name) == list(design_matrix.columns)
    assert list(ratings.entries) == list(design_matrix.sum())
    assert np.allclose(
        ratings.mean_position * ratings.entries, indicators.T @ entries.position_race
    )
    assert np.allclose(ratings.rating, mean + effects, atol=tolerance, rtol=0)


def test_ratings_match_reference_with_large_outliers_across_partitions(
    spark, tables, configure
):
    configure({BLOCK_ROWS_SETTING: "20"})
    entries = run_sql(BUILD_FEATURES, tables).to_pandas()[
        ["driver", "team", "position_race"]
    ]
    entries.loc[[5, 500, 1500], "position_race"] = 999_999_999
    ratings = (
        fit_ratings(spark.createDataFrame(pa.Table.from_pandas(entries)))
        .orderBy("kind", "name")
        .toPandas()
    )
    assert_ratings_match_reference(ratings, entries, 0.01)


@pytest.fixture
def examples() -> pd.DataFrame:
    """Generate synthetic encoded rows with a constant qualifying gap and an unused feature slot."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        {name: rng.integers(1, 20, 300).astype(float) for name in NUMERIC_INPUTS}
    )
    pdf = pdf.assign(
        quali_delta_z=0.25,
        width=9,
        win=(rng.random(300) < 1 / pdf.position_quali).astype(int),
    )
    pdf["position_race"] = pdf.position_quali + rng.integers(0, 9, 300)
    for name, slots in zip(SLOT_COLUMNS, ([None, 4, 5], [None, 6], [None, 8])):
        pdf[name] = pd.array(rng.choice(slots, 300), "Int32")
    return pdf
