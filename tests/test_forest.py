"""Test the random forest against a recursive reference implementation, and model comparison on held-out seasons."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from formline.operators.encoding import NUMERIC_INPUTS, SLOT_COLUMNS
from formline.plans.features_sql import BUILD_FEATURES
from tests import exact_models as exact
from tests.compare import run_sql


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Generate data where one team has a third of the rows and categorical features matter as much as numeric ones."""
    rng, num_rows = np.random.default_rng(5), 1500
    pdf = pd.DataFrame(
        {name: rng.integers(0, 50, num_rows) / 2 for name in NUMERIC_INPUTS}
    )
    slot_choices = (
        [None, *range(4, 30)],
        [None, *[30] * 5, *range(31, 40)],
        [None, *range(40, 45)],
    )
    for name, slots in zip(SLOT_COLUMNS, slot_choices):
        pdf[name] = pd.array(rng.choice(slots, num_rows), "Int32")
    effects = (
        25 * pdf.driver_slot.isin([7])
        + 6 * pdf.team_slot.isin([30])
        + 5 * pdf.race_slot.isin([41])
    )
    positions = pdf.position_quali // 3 + effects + rng.integers(0, 5, num_rows)
    return pdf.assign(row_id=np.arange(num_rows), position_race=positions.astype(int))


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows))


def test_all_models_outperform_random_baseline(result_of, medium_tables):
    models = result_of("compare_models", medium_tables).to_pandas()
    design_pdf = exact.design(medium_tables)
    test_pdf = design_pdf[design_pdf.split == "test"]
    race_numbers = test_pdf.race_number
    expected_sizes = [
        len(design_pdf) - len(test_pdf),
        len(test_pdf),
        race_numbers.nunique(),
        np.ptp(race_numbers) + 1,
    ]
    assert sorted(models.model) == [
        "linear_regression",
        "logistic_regression",
        "random_forest",
    ]
    assert (
        models[["train_rows", "test_rows", "events", "event_span"]] == expected_sizes
    ).all(axis=None)
    assert (models.hits > 2 * test_pdf.groupby("race_number").win.mean().sum()).all()
    assert (models.hit_rate == models.hits / models.event_span).all()


def test_untimed_entry_is_imputed_with_max_event_gap(result_of, small_tables):
    features = run_sql(
        f"SELECT * FROM ({BUILD_FEATURES}) ORDER BY row_id", small_tables
    ).to_pandas()
    observed_gaps = features.quali_delta.where(features.best_time < 6e6)
    gaps = observed_gaps.fillna(
        observed_gaps.groupby(features.race_number).transform("max")
    ).fillna(0)
    train_pdf = (
        exact.design(small_tables)
        .assign(quali_delta_z=(gaps - gaps.mean()) / gaps.std(ddof=0))
        .query("split == 'train'")
    )
    models = (
        result_of("rescaled_gap_hit_rates", small_tables).to_pandas().set_index("model")
    )
    assert np.allclose(
        models[["untimed_rows", "gap_mean", "gap_deviation"]],
        [[observed_gaps.isna().sum(), gaps.mean(), gaps.std(ddof=0)]] * 3,
    )
    assert models.gap_weight.dropna().to_dict() == {
        "logistic_regression": pytest.approx(
            exact.fit_logistic_weights(train_pdf)[2], abs=0.01
        )
    }
