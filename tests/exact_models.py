"""Exact reference solutions for the linear models, using dense NumPy algebra on the SQL-defined design matrix."""

from functools import cache

import numpy as np
import pandas as pd

from formline.operators.encoding import NAME_FIELDS, NUMERIC_INPUTS, SLOT_COLUMNS
from formline.plans.features_sql import BUILD_FEATURES, UPCOMING_RACE_FEATURES
from formline.plans.model_inputs_sql import DESIGN_MATRIX, INDICATOR_LEVELS
from tests.compare import run_sql


@cache
def design(tables_dir: str) -> pd.DataFrame:
    features_sql = f"SELECT row_id, season, quali_delta FROM ({BUILD_FEATURES})"
    statement = f"SELECT * FROM ({DESIGN_MATRIX}) JOIN ({features_sql}) USING (row_id) ORDER BY row_id"
    return run_sql(statement, tables_dir).to_pandas()


def dense(df: pd.DataFrame) -> np.ndarray:
    """Build a dense design matrix with one column per feature slot and a trailing intercept column."""
    matrix = np.zeros((len(df), df.width.iloc[0] + 1))
    matrix[:, : len(NUMERIC_INPUTS)], matrix[:, -1] = df[NUMERIC_INPUTS], 1
    for slot_column in SLOT_COLUMNS:
        matrix[
            np.flatnonzero(df[slot_column].notna()),
            df[slot_column].dropna().astype(int),
        ] = 1
    return matrix


def predict_win_probabilities(df: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(dense(df) @ weights / 2)) / 2


def fit_logistic_weights(df: pd.DataFrame, c: float = 1.0) -> np.ndarray:
    matrix = dense(df)
    weights = np.zeros(matrix.shape[1])
    penalty = np.r_[np.full(matrix.shape[1] - 1, 1 / c), 0]
    for _ in range(100):
        probs = predict_win_probabilities(df, weights)
        gradient = matrix.T @ (probs - df.win.to_numpy()) + penalty * weights
        if np.abs(gradient).max() < 1e-7:
            return weights
        weights -= np.linalg.solve(
            matrix.T * (probs * (1 - probs)) @ matrix + np.diag(penalty), gradient
        )
    raise ArithmeticError("Newton's method did not converge")


def least_squares_mse(df: pd.DataFrame) -> float:
    matrix = dense(df)
    label = df.position_race.to_numpy()
    return np.mean((matrix @ np.linalg.lstsq(matrix, label)[0] - label) ** 2)


def log_loss(df: pd.DataFrame, probs: np.ndarray) -> float:
    return -np.mean(np.log(np.where(df.win == 1, probs, 1 - probs)))


def hit_range(df: pd.DataFrame, probs: np.ndarray, tolerance: float = 0.002) -> range:
    """Return the possible counts of correctly predicted winners when near-ties are broken either way."""
    df = df.assign(chance=probs)
    wins = (
        df[df.chance >= df.groupby("race_number").chance.transform("max") - tolerance]
        .groupby("race_number")
        .win
    )
    return range(wins.min().sum(), wins.max().sum() + 1)


def predict_upcoming_probabilities(tables_dir: str) -> pd.DataFrame:
    train_df = design(tables_dir)
    upcoming_df = run_sql(
        f"SELECT * FROM ({UPCOMING_RACE_FEATURES}) ORDER BY row_id", tables_dir
    ).to_pandas()
    levels_df = run_sql(INDICATOR_LEVELS, tables_dir).to_pandas()
    for field, slot_column in zip(NAME_FIELDS, SLOT_COLUMNS):
        upcoming_df[slot_column] = upcoming_df[field].map(
            levels_df[levels_df.field == field].set_index("level").slot
        )
    upcoming_df["quali_delta_z"] = (
        upcoming_df.quali_delta - train_df.quali_delta.mean()
    ) / train_df.quali_delta.std(ddof=0)
    upcoming_df["width"] = train_df.width.iloc[0]
    return upcoming_df.assign(
        chance=predict_win_probabilities(upcoming_df, fit_logistic_weights(train_df))
    )
