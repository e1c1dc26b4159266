"""Pre-race features for each entry: qualifying pace, form and reliability."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, least, row_number, when

from formline.functions import values
from formline.operators.aliases import with_standard_team
from formline.operators.entries import OUTCOME_COLUMNS, SESSIONS, build_entries
from formline.operators.groups import Groups, hint_hash_join
from formline.operators.ordering import with_row_number
from formline.rules import EVENT_KEY, FORM_LENGTH, START_KEY
from formline.session import run_in_parallel
from formline.sources.scratch import materialize, materialize_and_clean_shuffle

ENTRY_COLUMNS = ["row_id", *START_KEY, "team", "race_number", *OUTCOME_COLUMNS]
HISTORY_COLUMNS = ["team_season_dnf", "season_points", "recent_form"]
PACE_COLUMNS = ["q3", "best_time", "event_best_time", "quali_delta"]
FEATURE_COLUMNS = [*ENTRY_COLUMNS, *HISTORY_COLUMNS, *PACE_COLUMNS]

# Sort order of a driver's entries. An event scraped months late has a high race number but sorts within its season.
CAREER_ORDER = ["season", "race_number"]


def parse_lap_times() -> dict[str, Column]:
    """Return expressions parsing session strings into ``q3`` (last session reached) and ``best_time``, in seconds."""
    q1, q2, q3 = (col(name) for name in SESSIONS)
    last_time = values.session_seconds(values.forward_fill_sessions(q1, q2, q3)[-1])
    best_time = least(values.session_seconds(q1), values.session_seconds(q2), last_time)
    return {"q3": last_time, "best_time": best_time}


def with_lap_times(df: DataFrame) -> DataFrame:
    """Replace the raw session strings with the columns from ``parse_lap_times``."""
    return df.withColumns(parse_lap_times()).drop("q1", "q2")


def build_timed_entries(
    quali: DataFrame, race: DataFrame, use_amended: bool = True
) -> DataFrame:
    """Build entries with lap times in seconds, and materialize them for cheap reuse."""
    return materialize_and_clean_shuffle(
        build_entries(quali, race, use_amended, parse_lap_times()).drop("race_row_id")
    )


def event_best_time() -> Column:
    return F.min("best_time").alias("event_best_time")


def with_quali_delta(df: DataFrame) -> DataFrame:
    return df.withColumn("quali_delta", col("best_time") - col("event_best_time"))


def with_event_best_time(df: DataFrame) -> DataFrame:
    """Add the event's minimum ``best_time`` to each row. Reads ``df`` twice."""
    # Spark can split a skewed join key only if the other side no longer has its aggregation's partitioning.
    return df.join(
        materialize(df.groupBy(*EVENT_KEY).agg(event_best_time())), EVENT_KEY
    )


def build_numbered_events(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per event with ``aggregates`` and a 1-based ``race_number`` in scrape order."""
    events = entries.groupBy(*EVENT_KEY).agg(
        F.min("row_id").alias("_first_row"), *aggregates
    )
    return with_row_number(events, ["_first_row"], "race_number").drop("_first_row")


def join_events(entries: DataFrame, events: DataFrame) -> DataFrame:
    """Join entries to one row per event. Shuffles by race only, as its seasons share names and compress well together."""
    lookup = hint_hash_join(
        events.withColumnsRenamed({"season": "_season", "race": "_race"})
    )
    join_condition = (col("race") == col("_race")) & col("season").between(
        col("_season"), col("_season")
    )
    non_key_columns = (
        name for name in [*entries.columns, *events.columns] if name not in EVENT_KEY
    )
    return entries.join(lookup, join_condition).select(*EVENT_KEY, *non_key_columns)


def with_race_number(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Add the event's ``race_number`` and ``aggregates`` to each entry. Reads ``entries`` twice."""
    return join_events(entries, build_numbered_events(entries, *aggregates))


def rolling_mean_finish(window: WindowSpec, length: int = FORM_LENGTH) -> Column:
    """Return the mean finishing position over up to ``length`` previous entries, or null on a debut."""
    return avg("position_race").over(window.rowsBetween(-length, -1))


def with_recent_form(
    entries: DataFrame, careers: Groups, length: int = FORM_LENGTH
) -> DataFrame:
    """Add ``recent_form``, the rolling mean finishing position. It spans seasons and is 0 on a debut."""
    df = careers.look_back(
        entries,
        CAREER_ORDER,
        length,
        lambda window: {"recent_form": rolling_mean_finish(window, length)},
    )
    return df.fillna(0.0, "recent_form")


def with_season_points(entries: DataFrame, careers: Groups) -> DataFrame:
    """Add ``season_points`` scored before this race. It is null where this race's ``points`` is null."""
    df = careers.by("season").prior_sums(
        entries, ["race_number"], {"season_points": col("points")}
    )
    return df.withColumn(
        "season_points", when(col("points").isNotNull(), col("season_points"))
    )


def with_career_history(entries: DataFrame, careers: Groups) -> DataFrame:
    """Add ``recent_form`` and ``season_points``. Their windows share one shuffle and one sort."""
    return with_season_points(
        careers.settled(with_recent_form(careers.settled(entries), careers)), careers
    )


def with_team_retirements(
    entries: DataFrame, team_seasons: Groups, lookup: DataFrame | None = None
) -> DataFrame:
    """Add ``team_season_dnf`` from earlier races only, excluding a teammate's retirement in the current race."""
    sums = {"team_season_dnf": col("race_dnf")}
    return team_seasons.prior_sums(
        entries, ["race_number"], sums, tied=True, lookup=lookup
    )


def get_latest_career_rows(
    df: DataFrame, order_by: list[str], length: int = FORM_LENGTH
) -> DataFrame:
    """Return the latest ``length`` rows per driver. Spark applies a per-group limit before the shuffle."""
    recency_rank = row_number().over(
        Window.partitionBy("driver").orderBy(*map(desc, order_by))
    )
    return (
        df.withColumn("_age", recency_rank).filter(col("_age") <= length).drop("_age")
    )


@dataclass(frozen=True)
class Lookups:
    """Lookup data for building features: one row per event, a ``raw_team`` to ``team`` mapping, and the hot groups.

    Both tables are joined when the entries are already partitioned by the join key, so a column added to either
    reaches the features without another shuffle of the entries.
    """

    events: DataFrame
    teams: DataFrame
    careers: Groups
    team_seasons: Groups

    @classmethod
    def of(cls, entries: DataFrame, aliases: DataFrame) -> "Lookups":
        team_names = (
            entries.select("team").distinct().withColumn("raw_team", col("team"))
        )
        steps = [
            lambda: build_numbered_events(entries, event_best_time()),
            lambda: materialize(with_standard_team(team_names, aliases)),
            lambda: Groups.of(entries, "driver"),
            lambda: Groups.of(entries, "team").by("season"),
        ]
        return cls(*run_in_parallel(entries.sparkSession, steps))

    def features(
        self, entries: DataFrame, prior_finishes: DataFrame | None = None
    ) -> DataFrame:
        """Add pace and history features to the entries, with one shuffle each by race, team and driver."""
        entries_with_pace = with_quali_delta(join_events(entries, self.events))
        team_lookup = self.teams.withColumnRenamed(
            "team", "_standard"
        ).withColumnRenamed("raw_team", "team")
        df = with_team_retirements(entries_with_pace, self.team_seasons, team_lookup)
        df = df.drop("team").withColumnRenamed("_standard", "team")
        if prior_finishes is None:
            return with_career_history(df, self.careers)
        df = df.unionByName(prior_finishes, allowMissingColumns=True)
        # This filter keeps ``row_id`` in every shuffle, even if the caller does not select it.
        return with_career_history(df, self.careers).filter(col("row_id").isNotNull())


def _mask_prior_seasons(entries: DataFrame, season: int) -> DataFrame:
    """Null out all but the start key, team and finishing position before ``season``. Only form spans seasons."""
    masked_columns = (
        name
        for name in entries.columns
        if name not in (*START_KEY, "team", "position_race")
    )
    return entries.withColumns(
        {name: when(col("season") >= season, col(name)) for name in masked_columns}
    )


def build_entry_features(
    entries: DataFrame,
    aliases: DataFrame,
    prior_finishes: DataFrame | None = None,
    since: int | None = None,
    before: int | None = None,
) -> DataFrame:
    """Build unscaled features from the output of ``build_timed_entries``.

    ``since`` (inclusive) and ``before`` (exclusive) optionally limit the seasons returned. Team names are
    standardized last, so each raw name has its own history. ``prior_finishes`` are entries from earlier
    seasons that contribute to ``recent_form`` but are excluded from the output.
    """
    lookups = Lookups.of(entries, aliases)
    if before is not None:
        # No history window looks ahead, but Spark cannot infer that, so filter early. Numbering still covers all events.
        entries = entries.filter(col("season") < before)
    if since is None:
        return lookups.features(entries, prior_finishes).select(*FEATURE_COLUMNS)
    features = lookups.features(_mask_prior_seasons(entries, since), prior_finishes)
    return features.filter(col("season") >= since).select(*FEATURE_COLUMNS)


def build_first_n_features(
    entries: DataFrame, aliases: DataFrame, num_rows: int
) -> DataFrame:
    """Return the first ``num_rows`` rows of ``build_entry_features``, ordered by ``row_id``.

    History is computed for every entry. Columns it does not need bypass its shuffles and are joined afterwards.
    """
    lookups = Lookups.of(entries, aliases)
    history = lookups.features(entries).select(
        "row_id", "race_number", "driver", "team", *HISTORY_COLUMNS
    )
    first_n = lookups.events.join(
        broadcast(materialize(history.orderBy("row_id").limit(num_rows))), "race_number"
    )
    joined = entries.drop("row_id", "team").join(broadcast(first_n), START_KEY)
    return (
        with_quali_delta(joined)
        .select(*FEATURE_COLUMNS)
        .orderBy("row_id")
        .limit(num_rows)
    )
