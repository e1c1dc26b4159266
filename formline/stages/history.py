"""Feature engineering stages that aggregate or apply window functions across entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.operators import features
from formline.operators.entries import build_entries
from formline.operators.groups import Groups
from formline.plans.entries import get_numbered_entries
from formline.rules import EVENT_KEY, START_KEY
from formline.sources.scratch import materialize
from formline.sources.tables import Tables


def event_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number events sequentially across seasons, in order of first appearance."""
    tables = Tables(spark, tables_dir)
    return features.build_numbered_events(build_entries(tables.quali, tables.race))


def group_event_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count DNFs by event and raw team name."""
    entries = get_numbered_entries(Tables(spark, tables_dir), "team", "race_dnf")
    return entries.groupBy("season", "race_number", "team").agg(
        F.sum("race_dnf").alias("race_dnf")
    )


def group_prior_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return DNF counts by event and raw team name, with the total from the season's prior events."""
    team_event_dnfs = materialize(group_event_sum(spark, tables_dir))
    return features.with_team_retirements(
        team_event_dnfs, Groups.of(team_event_dnfs, "team", "season")
    )


def join_group_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the team's prior DNF count for the season to each entry. Teammates share the same value."""
    entries = get_numbered_entries(Tables(spark, tables_dir), "team", "race_dnf")
    return features.with_team_retirements(
        entries, Groups.of(entries, "team", "season")
    ).select("row_id", "race_number", "driver", "team", "team_season_dnf")


def entity_prior_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each entry's points and the driver's cumulative season points before that event."""
    entries = get_numbered_entries(Tables(spark, tables_dir), "points")
    entries_with_totals = features.with_season_points(
        entries, Groups.of(entries, "driver")
    )
    return entries_with_totals.select(
        "driver", "season", "race_number", "points", "season_points"
    )


def trailing_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each finishing position with the driver's rolling mean over up to six prior finishes."""
    entries_with_form = _with_form(Tables(spark, tables_dir))
    return entries_with_form.select(
        "driver", "season", "race_number", "position_race", "recent_form"
    )


def join_entity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the driver's recent form to each entry, using a window function instead of a join."""
    return _with_form(Tables(spark, tables_dir)).select(
        "row_id", *START_KEY, "position_quali", "recent_form"
    )


def _with_form(tables: Tables) -> DataFrame:
    entries = get_numbered_entries(tables, "position_quali", "position_race")
    return features.with_recent_form(entries, Groups.of(entries, "driver"))


def event_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each entry's best qualifying time and the best time in its event."""
    tables = Tables(spark, tables_dir)
    timed_entries = features.with_event_best_time(
        features.build_timed_entries(tables.quali, tables.race)
    )
    return timed_entries.select("row_id", *EVENT_KEY, "best_time", "event_best_time")


def gap_to_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each entry's gap to the event's best time. A missing time produces a very large gap."""
    return features.with_quali_delta(event_best(spark, tables_dir)).select(
        "row_id", *EVENT_KEY, "quali_delta"
    )
