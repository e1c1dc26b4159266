"""Streaming jobs that maintain entries, driver form and team DNFs, handling duplicate and amended results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from formline.functions import values
from formline.operators.entries import (
    OUTCOME_COLUMNS,
    SESSIONS,
    has_required_names,
    filter_entries,
    pair_starts,
)
from formline.operators.features import get_latest_career_rows
from formline.operators.merge import add_to_counts
from formline.plans.race_table import CURRENT_RESULTS, merge_results
from formline.rules import START_KEY
from formline.sources.scratch import materialize
from formline.sources.store import Load, Store
from formline.sources.tables import Tables
from formline.streaming.runner import build_update_writer, build_store_writer, replay


def entries_job(quali: DataFrame, race: DataFrame, store: Store) -> DataStreamWriter:
    """Keep ``entries`` consistent with the batch job's output. Unmatched rows wait in the state store."""
    output_columns = ["row_id", "race_row_id", *START_KEY, "team", *OUTCOME_COLUMNS]
    # Only unparseable lap times matter here, so null out valid ones to reduce shuffle and state size.
    invalid_times = {
        session: when(~values.is_valid_session_result(col(session)), col(session))
        for session in SESSIONS
    }
    starts = pair_starts(quali.withColumns(invalid_times), race).select(
        *output_columns, "is_entry"
    )

    def process_batch(updates: DataFrame, load: Load) -> None:
        load.replace_keys(
            "entries",
            START_KEY,
            filter_entries(updates),
            clear=updates.filter("NOT is_entry"),
        )

    return build_update_writer(starts, store, process_batch)


def driver_form_job(race: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each driver's features for their next race in ``driver_form``.

    All starts are retained because a late row can fall anywhere in a driver's history. Each batch
    rereads the history only for drivers whose starts it changed.
    """
    finish_position = values.position(col("pos")).alias("place")
    results = race.filter(has_required_names()).select(
        *START_KEY, "row_id", finish_position, "points"
    )

    def process_batch(batch: DataFrame, load: Load) -> None:
        affected_drivers = merge_results(load, batch).select("driver").distinct()
        driver_history = materialize(
            load.read(CURRENT_RESULTS).join(affected_drivers, "driver", "left_semi")
        )
        load.replace_keys(
            "driver_form",
            ["driver"],
            materialize(compute_next_race_form(driver_history)),
        )

    return build_store_writer(
        results.filter(col("place").isNotNull()), store, process_batch
    )


def compute_next_race_form(starts: DataFrame) -> DataFrame:
    """Compute each driver's start count, latest race, points in that season and mean recent finishing position."""
    order_columns = ["season", "first_row_id"]
    season_totals = starts.groupBy("driver", "season").agg(
        count("*").alias("starts"), F.sum("points").alias("points")
    )
    career_stats = season_totals.groupBy("driver").agg(
        F.sum("starts").alias("starts"),
        F.max("season").alias("last_season"),
        coalesce(max_by("points", "season"), lit(0.0)).alias("season_points"),
    )
    recent_form = (
        get_latest_career_rows(starts, order_columns)
        .groupBy("driver")
        .agg(
            max_by("race", struct(*order_columns)).alias("last_race"),
            avg("place").alias("next_form"),
        )
    )
    output_columns = [
        "driver",
        "starts",
        "last_season",
        "last_race",
        "season_points",
        "next_form",
    ]
    return career_stats.join(recent_form, "driver").select(*output_columns)


def team_dnfs_job(race: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain DNF counts by season and raw team name in ``team_dnfs``.

    An amendment can move a start to another team, so a changed start's previous counts are retracted.
    """
    dnf_flag = values.retirement_flag(col("race_time")).alias("race_dnf")

    def process_batch(batch: DataFrame, load: Load) -> None:
        updates = merge_results(load, batch)
        retractions = updates.dropna(subset="old").selectExpr(
            "season", "old.team", "1 AS starts", "old.race_dnf AS dnfs"
        )
        additions = updates.selectExpr(
            "season", "team", "1 AS starts", "race_dnf AS dnfs"
        )
        add_to_counts(
            load,
            "team_dnfs",
            ["season", "team"],
            retractions,
            additions,
            dnf_rate=try_divide("dnfs", "starts"),
        )

    return build_store_writer(
        race.filter(has_required_names()).select(
            *START_KEY, "row_id", "team", dnf_flag
        ),
        store,
        process_batch,
    )


def stream_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the qualifying and race results as streams and return the final entries."""
    store = Store.fresh(spark, "entry-stream")
    replay(
        Tables(spark, tables_dir),
        ["quali_results", "race_results"],
        partial(entries_job, store=store),
    )
    return store.read("entries")


def stream_driver_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the race results as a stream and return each driver's form and season points."""
    store = Store.fresh(spark, "form-stream")
    replay(
        Tables(spark, tables_dir),
        ["race_results"],
        partial(driver_form_job, store=store),
    )
    return store.read("driver_form")


def stream_team_dnfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the race results as a stream and return each team's DNFs per season."""
    store = Store.fresh(spark, "dnf-stream")
    replay(
        Tables(spark, tables_dir), ["race_results"], partial(team_dnfs_job, store=store)
    )
    return store.read("team_dnfs")
