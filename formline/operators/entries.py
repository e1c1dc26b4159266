"""Build entries from raw qualifying and race rows: one validated row per start.

Rows are ordered chronologically by ``row_id``, which may be of any sortable type. Deduplication keeps
a start's first qualifying row, which determines event order, and its last race row, because results
are amended after the race.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from formline.functions import values
from formline.operators.groups import (
    Groups,
    first_per_key,
    last_per_key,
    aggregate_by_key,
)
from formline.operators.sieve import apply_bloom_filter
from formline.rules import EVENT_KEY, QUALI, RACE, START_KEY
from formline.sources.scratch import materialize

SESSIONS = ["q1", "q2", "q3"]
OUTCOME_COLUMNS = ["position_quali", "position_race", "win", "race_dnf", "points"]
INVALID_REASONS = ("bad_position", "bad_time")


class InvalidResultError(ValueError):
    """A result row contains a position or lap time that cannot be parsed."""


def has_required_names() -> Column:
    return col("race").isNotNull() & col("driver").isNotNull() & col("team").isNotNull()


def collect_seasons(df: DataFrame) -> list[int]:
    return sorted(row.season for row in df.select("season").distinct().collect())


def has_valid_sessions() -> Column:
    return reduce(
        and_, (values.is_valid_session_result(col(name)) for name in SESSIONS)
    )


def get_first_qualifying_rows(quali: DataFrame, *columns: str) -> DataFrame:
    """Return the first qualifying row for each start, with ``row_id`` and ``columns``."""
    return first_per_key(
        quali.filter(has_required_names()).select(*START_KEY, "row_id", *columns),
        START_KEY,
        "row_id",
    )


def get_current_race_rows(race: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest race row for each start, with ``row_id`` and ``columns``."""
    return last_per_key(
        race.filter(has_required_names()).select(*START_KEY, "row_id", *columns),
        START_KEY,
        "row_id",
    )


def aggregate_by_start(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per start. Batch input is first counted by race to detect skew; streams cannot be.

    All seasons of a race are co-located. They share most names, so they compress and combine well at any table size.
    """
    if df.isStreaming:
        return aggregate_by_key(df, START_KEY, *aggregates)
    return Groups.of(df, "race").reduce(df, START_KEY, *aggregates)


def pair_starts(
    quali: DataFrame,
    race: DataFrame,
    use_amended: bool = True,
    laps: dict[str, Column] | None = None,
) -> DataFrame:
    """Combine each start's deduplicated qualifying and race rows into one row; ``is_entry`` flags valid pairs.

    Deduplication and pairing share one aggregation, so this needs a single shuffle and supports streaming.
    If ``use_amended`` is false, the first published race result is kept. If given, ``laps`` expressions
    replace the raw session strings before the shuffle, and positions are also parsed before the shuffle.
    With an empty ``laps``, no lap times are shuffled.
    """
    sessions = (
        {name: col(name) for name in SESSIONS}
        if laps is None
        else laps | {"legible": has_valid_sessions()}
    )
    has_valid_times = has_valid_sessions() if laps is None else col("legible")
    outcome = {
        "race_dnf": values.retirement_flag(col("race_time")),
        "points": col("points"),
    }
    common_columns = ["row_id", "team", "car_number", "pos"]
    is_grid = col("is_grid")

    def get_position(column: str, parse: bool) -> Column:
        return values.position(col(column)) if parse else col(column)

    def prepare_source(df: DataFrame, **extra_columns: Column) -> DataFrame:
        prepared = df.filter(has_required_names()).withColumns(
            extra_columns | {"pos": get_position("pos", parse=laps is not None)}
        )
        return prepared.select(*START_KEY, *common_columns, *extra_columns)

    grid = prepare_source(quali, is_grid=lit(True), **sessions)
    finish = prepare_source(race, is_grid=lit(False), **outcome)
    # Flat rows compress better than structs, especially when columns that rarely change are adjacent.
    shuffle_columns = [
        "is_grid",
        *EVENT_KEY,
        *outcome,
        "pos",
        "row_id",
        "car_number",
        *sessions,
        "team",
        "driver",
    ]
    paired = aggregate_by_start(
        grid.unionByName(finish, allowMissingColumns=True).select(*shuffle_columns),
        F.min(when(is_grid, struct(*common_columns, *sessions))).alias("grid"),
        (F.max if use_amended else F.min)(
            when(~is_grid, struct(*common_columns, *outcome))
        ).alias("finish"),
        count("*").alias("raw_rows"),
    )
    starts = paired.select(
        "grid.row_id",
        col("finish.row_id").alias("race_row_id"),
        *START_KEY,
        "grid.team",
        get_position("grid.pos", parse=laps is None).alias("position_quali"),
        get_position("finish.pos", parse=laps is None).alias("position_race"),
        "finish.race_dnf",
        "finish.points",
        *(f"grid.{name}" for name in sessions),
        expr(
            "grid.team <=> finish.team AND grid.car_number <=> finish.car_number"
        ).alias("same_car"),
        "raw_rows",
    )
    has_positions = col("position_quali").isNotNull() & col("position_race").isNotNull()
    return starts.withColumns(
        {
            "win": values.win_flag(col("position_race")),
            "is_entry": col("same_car") & has_positions & has_valid_times,
        }
    ).drop("same_car", "legible")


def filter_entries(starts: DataFrame) -> DataFrame:
    return starts.filter("is_entry").drop("is_entry", "raw_rows")


def build_entries(
    quali: DataFrame,
    race: DataFrame,
    use_amended: bool = True,
    laps: dict[str, Column] | None = None,
) -> DataFrame:
    return filter_entries(pair_starts(quali, race, use_amended, laps))


def union_results(quali: DataFrame, race: DataFrame) -> DataFrame:
    """Union qualifying and race rows, tagging the source in ``kind``. Duplicates are kept."""
    return quali.select(lit(QUALI).alias("kind"), "*").unionByName(
        race.select(lit(RACE).alias("kind"), "*"), allowMissingColumns=True
    )


def get_rejected_rows(
    quali: DataFrame, race: DataFrame, starts: DataFrame
) -> DataFrame:
    """Return every raw row not used in an entry, with its ``kind`` and the first matching rejection ``reason``."""
    # Nearly all starts are valid entries with exactly two raw rows, so only look up the few that are not.
    flagged_starts = starts.filter("NOT is_entry OR raw_rows > 2").selectExpr(
        *START_KEY, "row_id AS quali_row_id", "race_row_id", "is_entry"
    )
    selected_row_id = when(col("kind") == QUALI, col("quali_row_id")).otherwise(
        col("race_row_id")
    )
    failure_reason = (
        when(values.position(col("pos")).isNull(), "bad_position")
        .when(~has_valid_sessions(), "bad_time")
        .otherwise("no_partner")
    )
    is_duplicate = col("row_id") != selected_row_id
    reason = when(is_duplicate, "repeat").when(~col("is_entry"), failure_reason)
    results = union_results(quali, race)
    flagged_starts = materialize(flagged_starts)
    candidates = apply_bloom_filter(
        results.filter(has_required_names()), flagged_starts, START_KEY
    )
    classified = candidates.join(flagged_starts, START_KEY).select(
        *results.columns, reason.alias("reason")
    )
    null_key_rows = results.filter(~has_required_names()).withColumn(
        "reason", lit("null_key")
    )
    return classified.filter(col("reason").isNotNull()).union(null_key_rows)


def require_valid(rejected: DataFrame) -> None:
    """Raise on the first row from ``get_rejected_rows`` whose position or lap times cannot be parsed."""
    row = (
        rejected.filter(col("reason").isin(*INVALID_REASONS))
        .orderBy("kind", "row_id")
        .first()
    )
    if row:
        invalid_value = (
            row.pos
            if row.reason == "bad_position"
            else [row[name] for name in SESSIONS]
        )
        raise InvalidResultError(
            f"{row.reason} {invalid_value!r} in {row.kind} row {row.row_id}: {row.driver}, {row.race} {row.season}"
        )
