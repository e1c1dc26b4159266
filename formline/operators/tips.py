"""Pre-race scores from external tipsters. A lower score means a driver is more likely to win."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan

from formline.operators.groups import last_per_key
from formline.rules import START_KEY


def get_latest_tips(tips: DataFrame, key: Sequence[str] = START_KEY) -> DataFrame:
    """Return the latest tip with a valid score per tipster and ``key``, breaking ties by lowest score."""
    valid_tips = tips.filter(col("score").isNotNull() & ~isnan("score"))
    return last_per_key(valid_tips, ["tipster", *key], "issued_at", -col("score"))
