"""Bootstrap confidence intervals for a proportion, computed exactly instead of by resampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

# Outcomes beyond this many standard deviations (plus as many successes) from the mean have negligible probability.
_REACH = 8


def with_proportion_interval(
    counts: DataFrame,
    successes_column: str,
    trials_column: str,
    confidence: float = 0.95,
) -> DataFrame:
    """Add the confidence bounds ``low`` and ``high`` to ``counts``, whose rows must be distinct.

    Resampling n trials with replacement gives a binomial number of successes, so the bounds are
    binomial quantiles. Each row needs only the O(sqrt(n)) outcomes near its mean.
    """
    successes = col(successes_column)
    n = col(trials_column)
    k = col("_outcome")
    has_variance = (successes > 0) & (successes < n)
    radius = when(
        has_variance, ceil(_REACH * (sqrt(successes * (1 - successes / n)) + 1))
    ).otherwise(0)
    outcomes = sequence(
        greatest(successes - radius, lit(0)), least(successes + radius, n)
    )
    # The ratio P(k) / P(k - 1) gives the binomial PMF up to a constant factor, which cancels on normalization.
    log_ratio = when(
        has_variance & (k > 0), log((n - k + 1) / k * successes / (n - successes))
    ).otherwise(0.0)
    row_window = Window.partitionBy(*counts.columns)
    cumulative_window = row_window.orderBy(k)
    tail_probability = (1 - confidence) / 2
    quantiles = {"low": tail_probability, "high": 1 - tail_probability}
    return (
        counts.withColumn("_outcome", explode(outcomes))
        .withColumn("_chance", exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn(
            "_at_most",
            F.sum("_chance").over(cumulative_window)
            / F.sum("_chance").over(row_window),
        )
        .groupBy(*counts.columns)
        .agg(
            *(
                (F.min(when(col("_at_most") >= q, k)) / n).alias(name)
                for name, q in quantiles.items()
            )
        )
    )
