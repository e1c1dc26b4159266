"""Driver and team performance: season totals, reliability, teammate head-to-heads and ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from formline.functions import values
from formline.models.least_squares import fit_effects
from formline.operators.aliases import with_standard_team
from formline.operators.entries import get_current_race_rows, build_entries
from formline.operators.groups import Groups
from formline.operators.ordering import with_row_number
from formline.rules import EVENT_KEY, NO_TEAM
from formline.sources.scratch import materialize
from formline.sources.tables import Tables

# Larger lineups are split into chunks of about this size, so each pair of chunks can be compared in its own task.
_LINEUP_CHUNK_SIZE = 500


def _get_current_results(tables: Tables) -> DataFrame:
    """Return the current race row for each start; ``place`` is null for non-numeric positions."""
    dnf_flag = values.retirement_flag(col("race_time")).alias("race_dnf")
    results = get_current_race_rows(tables.race, "team", "pos", "points", dnf_flag)
    return results.withColumn("place", values.parse_unsigned_int(col("pos")))


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("starts"),
        count_if(col("place") == 1).alias("wins"),
        F.sum("race_dnf").alias("dnfs"),
        coalesce(F.sum("points"), lit(0.0)).alias("points"),
    ]


def driver_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each driver's season totals, ranked by points and then wins across all championships."""
    podiums = count_if(col("place").between(1, 3))
    best_finish = F.min("place")
    totals = materialize(
        _get_current_results(Tables(spark, tables_dir))
        .groupBy("season", "driver")
        .agg(
            *_total_aggregates(),
            podiums.alias("podiums"),
            best_finish.alias("best_finish"),
        )
        .withColumns({"points_behind": -col("points"), "wins_behind": -col("wins")})
    )
    ranked = Groups.of(totals, "season").prior_sums(
        totals, ["points_behind", "wins_behind"], {"ahead": lit(1)}, tied=True
    )
    output_columns = [
        "season",
        "driver",
        "starts",
        "wins",
        "podiums",
        "best_finish",
        "dnfs",
        "points",
    ]
    return ranked.select(*output_columns, (col("ahead") + 1).alias("season_rank"))


def team_season_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute season totals by standard team name, combining engine and sponsor name variants."""
    tables = Tables(spark, tables_dir)
    distinct_columns = {"events": "race", "drivers": "driver", "raw_names": "raw_name"}
    return (
        with_standard_team(
            _get_current_results(tables).withColumn("raw_name", col("team")),
            tables.aliases,
        )
        .groupBy("season", "team")
        .agg(
            *_total_aggregates(),
            *(
                count_distinct(column).alias(name)
                for name, column in distinct_columns.items()
            ),
        )
        .select("season", "team", "starts", *distinct_columns, "wins", "dnfs", "points")
    )


def team_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute season-to-date DNFs before each race, by standard team name so that counts survive a rename."""
    tables = Tables(spark, tables_dir)
    events = materialize(
        tables.race.groupBy(*EVENT_KEY).agg(F.min("row_id").alias("first_row"))
    )
    team_event_totals = materialize(
        with_standard_team(_get_current_results(tables), tables.aliases)
        .groupBy(*EVENT_KEY, "team")
        .agg(count("*").alias("starts"), F.sum("race_dnf").alias("dnfs"))
        .join(events, EVENT_KEY)
    )
    return (
        Groups.of(team_event_totals, "team", "season")
        .prior_sums(
            team_event_totals,
            ["first_row"],
            {"prior_starts": col("starts"), "prior_dnfs": col("dnfs")},
        )
        .select(*EVENT_KEY, "team", "starts", "dnfs", "prior_starts", "prior_dnfs")
        .withColumn("prior_dnf_rate", try_divide("prior_dnfs", "prior_starts"))
    )


def compute_teammate_duels(
    entries: DataFrame, chunk_size: int = _LINEUP_CHUNK_SIZE
) -> DataFrame:
    """Count qualifying and race head-to-head wins for each season and pair of teammates.

    Every pair is in the output, so the work is inherently quadratic in lineup size. To mitigate skew,
    the self-join is salted: oversized lineups are hashed into chunks that are joined pairwise.
    """
    lineup_key = [*EVENT_KEY, "team"]
    member = struct(
        "driver",
        col("position_quali").alias("quali"),
        col("position_race").alias("race"),
    )
    members = materialize(
        entries.filter(col("team") != NO_TEAM).select(
            *lineup_key, member.alias("member")
        )
    )
    lineup_sizes = members.groupBy(*lineup_key).count().filter(col("count") > 1)
    chunk_counts = materialize(
        lineup_sizes.select(
            *lineup_key, ceil(col("count") / chunk_size).alias("pieces")
        )
    )
    salted_members = members.join(chunk_counts, lineup_key).select(
        *lineup_key,
        "member",
        pmod(xxhash64("member.driver"), "pieces").alias("own"),
        explode(sequence(lit(0), col("pieces") - 1)).alias("other"),
    )
    pairs = salted_members.withColumnRenamed("member", "a").join(
        salted_members.selectExpr(
            *lineup_key, "member AS b", "other AS own", "own AS other"
        ),
        [*lineup_key, "own", "other"],
    )
    win_counts = (
        count_if(col(f"{side}.{session}") < col(f"{other_side}.{session}")).alias(
            f"{session}_{side}"
        )
        for session in ("quali", "race")
        for side, other_side in ("ab", "ba")
    )
    return (
        pairs.filter("a.driver < b.driver")
        .groupBy(
            "season",
            col("a.driver").alias("driver_a"),
            col("b.driver").alias("driver_b"),
        )
        .agg(count("*").alias("duels"), *win_counts)
    )


def teammate_duels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare teammates head to head to separate driver performance from car performance."""
    tables = Tables(spark, tables_dir)
    return compute_teammate_duels(build_entries(tables.quali, tables.race))


def with_effect_slots(pairings: DataFrame, levels: DataFrame) -> DataFrame:
    """Join ``driver_slot`` and ``team_slot`` from ``levels`` onto each driver-team pairing."""
    for kind in ("driver", "team"):
        slots = levels.filter(col("kind") == kind).selectExpr(
            f"name AS {kind}", f"slot AS {kind}_slot"
        )
        pairings = pairings.join(slots, kind)
    return pairings


def fit_ratings(entries: DataFrame) -> DataFrame:
    """Fit ratings jointly with a ridge regression of finishing position on driver and team effects.

    Entries with the same driver and team have identical features, so the fit uses one weighted row per pairing.
    """
    aggregates = [
        F.sum("entries").alias("entries"),
        F.sum("positions").alias("positions"),
    ]
    observations = entries.select(
        "driver",
        "team",
        lit(1).alias("entries"),
        col("position_race").alias("positions"),
    )
    pairings = materialize(observations.groupBy("driver", "team").agg(*aggregates))
    unpivoted = pairings.unpivot(
        ["entries", "positions"], ["driver", "team"], "kind", "name"
    )
    levels = with_row_number(
        unpivoted.groupBy("kind", "name").agg(*aggregates), ["kind", "name"], "slot"
    )
    num_levels, global_mean = levels.agg(
        count("*"), F.sum("positions") / F.sum("entries")
    ).first()
    mean_position = col("positions") / col("entries")
    output_columns = ["kind", "name", "entries", mean_position.alias("mean_position")]
    if not num_levels:
        return levels.select(*output_columns, mean_position.alias("rating"))

    examples = materialize(with_effect_slots(pairings, levels))
    effects = fit_effects(
        examples,
        num_levels + 1,
        mean_position - global_mean,
        col("entries"),
        ["driver_slot", "team_slot"],
    )
    return levels.join(effects.weights, "slot").select(
        *output_columns, (col("weight") + global_mean).alias("rating")
    )


def driver_team_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate all drivers and teams, with each driver's rating controlling for the teams they drove for."""
    tables = Tables(spark, tables_dir)
    return fit_ratings(
        with_standard_team(
            build_entries(tables.quali, tables.race, laps={}), tables.aliases
        )
    )
