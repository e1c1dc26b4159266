"""Test random forest performance optimizations and verify that they do not change the fitted trees."""

import threading
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from formline.operators.encoding import NUMERIC_INPUTS, SLOT_COLUMNS
from formline.plans import training


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Generate rare categories and repeated labels to produce deep, unbalanced trees with many tied splits."""
    rng, num_rows = np.random.default_rng(8), 900
    pdf = pd.DataFrame(
        {name: rng.integers(0, 2, num_rows).astype(float) for name in NUMERIC_INPUTS}
    )
    for name, slots in zip(
        SLOT_COLUMNS, (range(4, 250), range(250, 400), range(400, 500))
    ):
        pdf[name] = pd.array(rng.choice([None, *slots], num_rows), "Int32")
    positions = 40 * pdf.position_quali + np.where(
        rng.random(num_rows) < 0.2, 26, rng.integers(1, 3, num_rows)
    )
    return pdf.assign(row_id=np.arange(num_rows), position_race=positions.astype(int))


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows)).coalesce(2)


def test_rescaled_logistic_fit_runs_once_in_separate_thread(
    spark, small_tables, monkeypatch
):
    threads = []
    monkeypatch.setattr(training, "three_models", dict)
    monkeypatch.setattr(
        training, "fit_logistic", lambda *_: threads.append(threading.current_thread())
    )
    training.rescaled_gap_hit_rates(spark, small_tables)
    assert len(threads) == 1 and threads[0] is not threading.current_thread()
