"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

A seating arrangement is represented by the table count of each dish. With discount d and strength s, the
weighted number of ways to seat a dish's c customers at t tables is the generalised Stirling number S(c, t).
A restaurant with T tables contributes the factor s (s + d) ... (s + (T - 1) d), which couples its dishes.
That factor is a moment of a gamma-distributed auxiliary variable (see ``Prior.draw_appetites``). Given this
variable and each dish's parent probability, the table counts are conditionally independent with weights
S(c, t) (auxiliary * probability)^t, so all dishes can be resampled at once.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

# Grid of candidate discounts and strengths, with a uniform prior.
DISCOUNTS = np.concatenate(
    [np.arange(0.1, 0.59, 0.1), np.arange(0.6, 0.99, 0.02), [0.99]]
).round(2)
STRENGTHS = np.geomspace(0.1, 1e5, 19)
# Stirling numbers are tabulated up to this customer count. Larger counts use a saddle-point approximation.
MAX_TABULATED_COUNT = 256


class Prior(NamedTuple):
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def draw_appetites(
        self, tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def predict(self, customers, tables, total_customers, total_tables, parent_prob):
        """Return a dish's predictive probability, summed over its existing tables and a new draw from the parent."""
        new_table_weight = self.strength + self.discount * total_tables
        return (customers - self.discount * tables + new_table_weight * parent_prob) / (
            self.strength + total_customers
        )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Approximate log-gamma with Stirling's series, shifting the argument by 4 for accuracy."""
    shifted = values + 4.0
    series = (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + 0.5 * np.log(2 * np.pi)
        + 1 / (12 * shifted)
        - 1 / (360 * shifted**3)
    )
    return series - np.log(values * (values + 1.0) * (values + 2.0) * (values + 3.0))


@cache
def log_stirling_table(discount: float, size: int = MAX_TABULATED_COUNT) -> np.ndarray:
    """Tabulate log S(c, t) using the recurrence S(c + 1, t) = S(c, t - 1) + (c - d t) S(c, t)."""
    log_stirling = np.full((size + 1, size + 1), -np.inf)
    log_stirling[0, 0] = 0.0
    for c in range(size):
        existing_table_term = log_stirling[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_stirling[c + 1, 1 : c + 2] = np.logaddexp(
            log_stirling[c, : c + 1], np.append(existing_table_term, -np.inf)
        )
    return log_stirling


def _solve_tilt(is_too_large, shape: tuple[int, ...]) -> np.ndarray:
    """Bisect for the saddle point z of the single-table generating function (1 - (1 - z)^d) / d; return -log(1 - z)."""
    log_tilt, step = np.full(shape, -12.0), 9.0
    for _ in range(24):
        log_tilt += np.where(is_too_large(np.exp(log_tilt)), -step, step)
        step /= 2
    return np.exp(log_tilt)


def _mean_table_size(tilt: np.ndarray, discount) -> np.ndarray:
    """Return the mean number of customers per table."""
    return discount * np.expm1(tilt) / np.expm1(discount * tilt)


def _log_stirling_large(
    customers: np.ndarray, tables: np.ndarray, discounts: np.ndarray
) -> np.ndarray:
    """Return the saddle-point approximation of log S(c, t), omitting terms nearly independent of the discount."""
    tilt = _solve_tilt(
        lambda tilt: _mean_table_size(tilt, discounts) * tables > customers,
        (len(discounts), len(tables)),
    )
    return tables * np.log(
        -np.expm1(-discounts * tilt) / discounts
    ) - customers * np.log(-np.expm1(-tilt))


def sample_table_counts(
    customers: np.ndarray, rates: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each dish's table count t with probability proportional to S(c, t) * rate^t."""
    tables = np.minimum(customers, 1)
    rates = np.maximum(rates, 1e-300)
    log_stirling = log_stirling_table(discount)
    upper = 1
    while upper < MAX_TABULATED_COUNT:
        lower, upper = upper, 2 * upper
        bucket = np.flatnonzero((customers > lower) & (customers <= upper))
        for dishes in np.array_split(bucket, 1 + len(bucket) * upper // 2**19):
            log_weights = log_stirling[customers[dishes], 1 : upper + 1] + np.log(
                rates[dishes, None]
            ) * np.arange(upper)
            cum_weights = np.exp(
                log_weights - log_weights.max(axis=1, keepdims=True)
            ).cumsum(axis=1)
            tables[dishes] += (
                cum_weights < rng.random((len(dishes), 1)) * cum_weights[:, -1:]
            ).sum(axis=1)

    dishes = np.flatnonzero(customers > MAX_TABULATED_COUNT)
    counts, rate = customers[dishes], rates[dishes]
    tilt = _solve_tilt(
        lambda tilt: rate * np.expm1(tilt) * np.exp(-discount * tilt) > counts,
        counts.shape,
    )
    tables[dishes] += rng.binomial(
        counts - 1,
        np.minimum(-rate * np.expm1(-discount * tilt) / discount / counts, 1),
    )
    return tables


def _count_pairs(
    customers: np.ndarray, tables: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (customers, tables) pairs with their counts, deduplicating only those in the tabulated range."""
    is_small = customers <= MAX_TABULATED_COUNT
    counts = np.bincount(
        customers[is_small] * (MAX_TABULATED_COUNT + 1) + tables[is_small]
    )
    pair_keys = np.flatnonzero(counts)
    small_pairs = *np.divmod(pair_keys, MAX_TABULATED_COUNT + 1), counts[pair_keys]
    large_pairs = (
        customers[~is_small],
        tables[~is_small],
        np.ones_like(tables[~is_small]),
    )
    return tuple(np.concatenate(parts) for parts in zip(small_pairs, large_pairs))


def dish_log_likelihood(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the log-likelihood contribution of per-dish counts for each (discount, strength) pair."""
    customers, tables, counts = _count_pairs(customers, tables)
    is_small = customers <= MAX_TABULATED_COUNT
    exact = [
        log_stirling_table(discount)[customers[is_small], tables[is_small]]
        for discount in DISCOUNTS.tolist()
    ]
    approx = _log_stirling_large(
        customers[~is_small], tables[~is_small], DISCOUNTS[:, None]
    )
    return np.repeat(
        np.array(exact) @ counts[is_small] + approx @ counts[~is_small], len(STRENGTHS)
    )


def restaurant_log_likelihood(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Return the log-likelihood contribution of per-restaurant totals for each (discount, strength) pair."""
    customers, tables, counts = _count_pairs(customers, tables)
    strengths = STRENGTHS[:, None]

    def sum_log_rising_factorials(start: np.ndarray, steps: np.ndarray) -> np.ndarray:
        return (_log_gamma(start + steps) - _log_gamma(start)) @ counts

    customer_terms = sum_log_rising_factorials(strengths, customers)
    table_terms = [
        np.log(d) * (tables @ counts) + sum_log_rising_factorials(strengths / d, tables)
        for d in DISCOUNTS
    ]
    return (np.array(table_terms) - customer_terms).ravel()


def sample_prior(log_likelihood: np.ndarray, rng: np.random.Generator) -> Prior:
    """Sample a discount and strength given the total log-likelihood of a level's dishes and restaurants."""
    discount_idx, strength_idx = divmod(
        np.argmax(log_likelihood + rng.gumbel(size=len(log_likelihood))), len(STRENGTHS)
    )
    return Prior(float(DISCOUNTS[discount_idx]), float(STRENGTHS[strength_idx]))
