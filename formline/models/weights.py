"""A fitted linear model. Its indicator weights grow with the data, so they are a table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, lit, log1p

from formline.operators.encoding import SLOT_COLUMNS
from formline.operators.groups import hint_hash_join
from formline.sources.store import Load, Snapshot


@dataclass(frozen=True)
class LinearModel:
    """An intercept, a weight per ``numeric`` column, and a table of each used indicator's ``slot`` and ``weight``."""

    intercept: float
    numeric: dict[str, float]
    weights: DataFrame
    converged: bool = True

    def with_margin(
        self, rows: DataFrame, slots: Sequence[str] = SLOT_COLUMNS
    ) -> DataFrame:
        """Add ``margin``: the predicted value, or for a logistic model the log-odds of a win."""
        margin = sum(
            (col(name) * weight for name, weight in self.numeric.items()),
            lit(self.intercept),
        )
        # One running sum goes through the joins, so inputs that the caller does not keep are left behind.
        rows = rows.withColumn("margin", margin)
        for slot in slots:
            weights = hint_hash_join(
                self.weights.selectExpr(f"slot AS {slot}", "weight AS _weight")
            )
            margin = col("margin") + coalesce("_weight", lit(0.0))
            rows = (
                rows.join(weights, slot, "left")
                .withColumn("margin", margin)
                .drop("_weight")
            )
        return rows

    def save(self, load: Load) -> None:
        load.replace("weights", self.weights)
        load.marks.update(intercept=self.intercept, numeric_weights=self.numeric)

    @staticmethod
    def is_saved(saved: Snapshot) -> bool:
        return saved.has("weights")

    @classmethod
    def load(cls, saved: Snapshot) -> "LinearModel":
        return cls(
            saved.marks["intercept"],
            saved.marks["numeric_weights"],
            saved.read("weights"),
        )


def chance(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def log_loss(log_odds: Column, outcome: Column) -> Column:
    """Minus the log of the chance given to the 0/1 outcome, in a form that cannot overflow."""
    return (
        greatest(log_odds, lit(0.0)) - log_odds * outcome + log1p(exp(-F.abs(log_odds)))
    )
