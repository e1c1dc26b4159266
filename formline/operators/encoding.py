"""Encode features as model inputs: standardize the qualifying gap and one-hot encode categorical columns.

The vocabulary grows with the data, so it is joined as a lookup table rather than held in memory
as in MLlib's indexer. Each row stores its three active slot indices instead of a wide vector.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat_ws,
    count,
    lit,
    posexplode,
    size,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import StructField, StructType

from formline.functions.values import flag
from formline.operators.aliases import with_standard_team
from formline.operators.groups import hint_hash_join
from formline.operators.ordering import with_row_number
from formline.rules import EVENT_KEY, FIRST_TEST_SEASON
from formline.session import run_in_parallel
from formline.sources.scratch import materialize
from formline.sources.store import Load, Snapshot

# These columns fill the first vector slots; the one-hot slots follow, grouped by field.
NUMERIC_INPUTS = ["position_quali", "recent_form", "quali_delta_z", "team_season_dnf"]
NAME_FIELDS = ["driver", "team", "race"]
SLOT_COLUMNS = [f"{field}_slot" for field in NAME_FIELDS]
LABELS = ["position_race", "win"]


def is_training(first_test_season: int = FIRST_TEST_SEASON) -> Column:
    return col("season") < first_test_season


def train_test_label(first_test_season: int = FIRST_TEST_SEASON) -> Column:
    return when(is_training(first_test_season), "train").otherwise("test")


@dataclass(frozen=True)
class Scaling:
    """Z-score scaling of ``quali_delta`` by population standard deviation. A no-op if all fitted gaps were 0."""

    mean: float
    deviation: float

    @classmethod
    def fit(cls, entries: DataFrame) -> "Scaling":
        """Fit on the ``best_time`` of complete events. Deriving the gap moments from per-event moments avoids a join."""
        return cls.of_events(entries.groupBy(*EVENT_KEY).agg(*cls.event_moments()))

    @staticmethod
    def event_moments() -> list[Column]:
        """Return the per-event aggregate expressions required by ``of_events``."""
        best_time = col("best_time")
        return [
            count("*").alias("size"),
            (avg(best_time) - F.min(best_time)).alias("mean"),
            var_pop(best_time).alias("variance"),
            (F.min(best_time) < F.max(best_time)).alias("varies"),
        ]

    @classmethod
    def of_events(cls, events: DataFrame) -> "Scaling":
        has_variance, mean, mean_square = events.selectExpr(
            "any(varies)",
            "sum(size * mean) / sum(size)",
            "sum(size * (variance + mean * mean)) / sum(size)",
        ).first()
        return (
            cls(mean, math.sqrt(mean_square - mean**2))
            if has_variance
            else cls(0.0, 1.0)
        )

    def apply(self, features: DataFrame) -> DataFrame:
        return features.withColumn(
            "quali_delta_z", (col("quali_delta") - self.mean) / self.deviation
        )


def _count_category_levels(entries: DataFrame, *aggregates: Column) -> DataFrame:
    exploded = entries.select(
        "*", posexplode(array(*NAME_FIELDS)).alias("field_no", "level")
    )
    return exploded.groupBy("field_no", "level").agg(
        count("*").alias("rows"), *aggregates
    )


@dataclass(frozen=True)
class Vocabulary:
    """``levels`` maps each ``field`` and ``level`` to a ``slot``. A field's first (reference) level has no slot."""

    levels: DataFrame
    indicators: dict[str, int]

    @classmethod
    def fit(cls, entries: DataFrame, *aggregates: Column) -> "Vocabulary":
        """Assign slots to the categories in ``entries`` in code point order, and add ``aggregates`` to ``levels``."""
        return cls._of_counts(_count_category_levels(entries, *aggregates))

    @classmethod
    def fit_renamed(cls, entries: DataFrame, aliases: DataFrame) -> "Vocabulary":
        """Like ``fit``, with standardized team names. Aliases are applied after counting to avoid shuffling entries."""
        counts = materialize(_count_category_levels(entries))
        is_team = col("field_no") == NAME_FIELDS.index("team")
        teams = with_standard_team(
            counts.filter(is_team).withColumnRenamed("level", "team"), aliases
        )
        team_counts = teams.groupBy("field_no", col("team").alias("level")).agg(
            F.sum("rows").alias("rows")
        )
        return cls._of_counts(counts.filter(~is_team).unionByName(team_counts))

    @classmethod
    def _of_counts(cls, counts: DataFrame) -> "Vocabulary":
        numbered = with_row_number(counts, ["field_no", "level"], "number")
        cardinalities = dict(numbered.groupBy("field_no").count().collect())
        first_row_numbers = [
            1 + sum(cardinalities[i] for i in range(field_no))
            for field_no in cardinalities
        ]
        slot = len(NUMERIC_INPUTS) + (col("number") - 1) - (col("field_no") + 1)
        levels = numbered.withColumns(
            {
                "field": lit(NAME_FIELDS)[col("field_no")],
                "slot": when(~col("number").isin(first_row_numbers), slot),
            }
        )
        indicators = {
            field: cardinalities.get(field_no, 1) - 1
            for field_no, field in enumerate(NAME_FIELDS)
        }
        return cls(levels.drop("field_no", "number"), indicators)

    @property
    def width(self) -> int:
        return len(NUMERIC_INPUTS) + sum(self.indicators.values())

    def apply(
        self, features: DataFrame, fields: Sequence[str] = NAME_FIELDS
    ) -> DataFrame:
        """Add the ``SLOT_COLUMNS`` for ``fields``, and ``unseen``, each row's count of out-of-vocabulary values."""
        encoded = features.withColumn("unseen", lit(0))
        for field in fields:
            lookup = self.levels.filter(col("field") == field).selectExpr(
                f"level AS {field}", f"slot AS {field}_slot", "true AS _known"
            )
            unseen = col("unseen") + flag(col("_known").isNull())
            encoded = (
                encoded.join(hint_hash_join(lookup), field, "left")
                .withColumn("unseen", unseen)
                .drop("_known")
            )
        return encoded

    def terms(self) -> DataFrame:
        """Return one row per slot with its ``term``, such as ``recent_form`` or ``team=Alpine``."""
        numeric = self.levels.sparkSession.tvf.posexplode(lit(NUMERIC_INPUTS)).toDF(
            "slot", "term"
        )
        one_hot = self.levels.filter(col("slot").isNotNull()).withColumn(
            "term", concat_ws("=", "field", "level")
        )
        return numeric.withColumn("field", lit("numeric")).unionByName(
            one_hot, allowMissingColumns=True
        )


@dataclass(frozen=True)
class Encoding:
    """The scaling and vocabulary fitted on one set of entries, reusable to encode any feature table."""

    scaling: Scaling
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, entries: DataFrame, aliases: DataFrame) -> "Encoding":
        """Fit on the output of ``build_timed_entries``. History features are not required."""
        steps = [
            lambda: Scaling.fit(entries),
            lambda: Vocabulary.fit_renamed(entries, aliases),
        ]
        return cls(*run_in_parallel(entries.sparkSession, steps))

    def apply(
        self, features: DataFrame, fields: Sequence[str] = NAME_FIELDS
    ) -> DataFrame:
        return self.vocabulary.apply(self.scaling.apply(features), fields)

    def save(self, load: Load) -> None:
        load.replace("levels", self.vocabulary.levels)
        load.marks.update(
            scaling=asdict(self.scaling), indicators=self.vocabulary.indicators
        )

    @classmethod
    def load(cls, snapshot: Snapshot) -> "Encoding":
        return cls(
            Scaling(**snapshot.marks["scaling"]),
            Vocabulary(snapshot.read("levels"), snapshot.marks["indicators"]),
        )


def with_int32_slots(df: DataFrame) -> DataFrame:
    """Cast slot columns to the 32-bit integers used by reports and MLlib. They are 64-bit internally."""
    return df.withColumns(
        {
            name: col(name).cast("int")
            for name in ("slot", *SLOT_COLUMNS)
            if name in df.columns
        }
    )


def with_vector_fields(df: DataFrame, width: int) -> tuple[DataFrame, StructType]:
    """Return the encoded rows with ``inputs``, and the schema to read it back from Parquet as sparse MLlib vectors.

    No built-in function creates a sparse vector, but Parquet stores one as a plain struct. Writing that
    struct directly keeps the work in the JVM.
    """
    indices = array_compact(
        array(*map(lit, range(len(NUMERIC_INPUTS))), *SLOT_COLUMNS)
    ).cast("array<int>")
    values = F.slice(
        array(*NUMERIC_INPUTS, *(lit(1.0) for _ in SLOT_COLUMNS)), 1, size(indices)
    )
    sparse_vector = struct(
        lit(0).cast("byte").alias("type"),
        lit(width).cast("int").alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return df.withColumn("inputs", sparse_vector), StructType(
        [*df.schema, StructField("inputs", VectorUDT())]
    )
