"""Join and validate the qualifying and race results, and report rejected and unmatched rows."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from formline.operators.entries import (
    SESSIONS,
    build_entries,
    filter_entries,
    pair_starts,
    get_rejected_rows,
    require_valid,
    union_results,
)
from formline.operators.features import (
    ENTRY_COLUMNS,
    build_numbered_events,
    with_race_number,
)
from formline.operators.picks import min_by_score
from formline.rules import KINDS, QUALI, RACE, START_KEY
from formline.sources.scratch import materialize
from formline.sources.store import Snapshot, Store
from formline.sources.tables import Tables

QUARANTINE = "quarantine"

# Raw rows are joined on these columns using null-safe equality.
JOIN_KEY = [*START_KEY, "team", "car_number"]
PREVIEW_ROWS = {QUALI: 5, RACE: 25, "joined": 50}


def run_cleaning(quali: DataFrame, race: DataFrame, store: Store) -> Snapshot:
    """Publish ``entries`` and a ``quarantine`` table of the raw rows not used in any entry."""
    starts = materialize(pair_starts(quali, race, laps={}))
    entries = with_race_number(filter_entries(starts)).select(*ENTRY_COLUMNS)
    return store.publish(
        entries=entries, quarantine=get_rejected_rows(quali, race, starts)
    )


def run_validation(
    quali: DataFrame, race: DataFrame, store: Store, strict: bool = False
) -> DataFrame:
    """Publish only ``quarantine``. If ``strict``, raise after publishing when a position or lap time is invalid."""
    rejected_rows = store.publish(
        quarantine=get_rejected_rows(quali, race, pair_starts(quali, race))
    ).read(QUARANTINE)
    if strict:
        require_valid(rejected_rows)
    return rejected_rows


def get_numbered_entries(tables: Tables, *columns: str) -> DataFrame:
    """Return entries with their key, ``race_number`` and ``columns``. The entries are materialized for cheap reuse."""
    return with_race_number(
        materialize(
            build_entries(tables.quali, tables.race).select(
                "row_id", *START_KEY, *columns
            )
        )
    )


def join_raw_results(quali: DataFrame, race: DataFrame) -> DataFrame:
    """Inner join the raw results without validation. Duplicate keys fan out into multiple rows."""
    join_condition = [
        col(f"quali.{name}").eqNullSafe(col(f"result.{name}")) for name in JOIN_KEY
    ]
    return (
        quali.alias("quali")
        .join(race.alias("result"), join_condition)
        .selectExpr(
            "quali.row_id AS quali_row_id",
            "result.row_id AS race_row_id",
            "quali.race",
            "quali.season",
            "quali.driver",
            "quali.team",
            "quali.pos AS pos_quali",
            *SESSIONS,
            "quali.laps AS laps_quali",
            "result.pos AS pos_race",
            "result.laps AS laps_race",
            "race_time",
            "points",
        )
    )


def clean_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return validated entries with numeric positions, win and retirement flags and a sequential event number."""
    tables = Tables(spark, tables_dir)
    return run_cleaning(tables.quali, tables.race, Store.fresh(spark, "entries")).read(
        "entries"
    )


def validate_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every result row excluded from the feature table, with its rejection reason."""
    tables = Tables(spark, tables_dir)
    rejected_rows = run_validation(
        tables.quali, tables.race, Store.fresh(spark, "validation")
    )
    return rejected_rows.select("kind", "row_id", *START_KEY, "reason")


def join_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each raw qualifying result to its raw race result."""
    tables = Tables(spark, tables_dir)
    return join_raw_results(tables.quali, tables.race)


def unmatched_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rows dropped by the raw join, with the mismatched part of the key and a flag for race winners."""
    tables = Tables(spark, tables_dir)

    def key_prefix(length: int):
        """Return the first ``length`` join key columns as a struct, so that nulls compare as equal."""
        return struct(*JOIN_KEY[:length])

    results = union_results(tables.quali, tables.race).withColumn(
        "side", when(col("kind") == QUALI, 1).otherwise(2)
    )
    side_mask = bit_or("side").alias("side")
    in_both = col("side") == 3
    key_sides = materialize(results.groupBy(*JOIN_KEY).agg(side_mask))
    unmatched_keys = key_sides.filter(~in_both).select(
        *JOIN_KEY, lit("car_differs").alias("reason")
    )
    # A mismatch on a shorter key prefix is more informative, so it is applied later and takes precedence.
    for length, reason in ((4, "team_differs"), (3, "no_driver"), (2, "no_event")):
        unmatched_prefixes = (
            key_sides.groupBy(*JOIN_KEY[:length])
            .agg(side_mask)
            .filter(~in_both)
            .select(key_prefix(length).alias("key"))
        )
        unmatched_keys = unmatched_keys.join(
            unmatched_prefixes, key_prefix(length) == col("key"), "left"
        ).select(
            *JOIN_KEY,
            when(col("key").isNull(), col("reason")).otherwise(reason).alias("reason"),
        )
    full_key = key_prefix(len(JOIN_KEY))
    is_race_winner = (col("kind") == RACE) & col("pos").eqNullSafe("1")
    return results.join(
        unmatched_keys.select(full_key.alias("key"), "reason"), full_key == col("key")
    ).select(
        "kind",
        "row_id",
        *START_KEY,
        "team",
        "reason",
        is_race_winner.alias("lost_winner"),
    )


def preview_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first rows of both result tables and of their join, in scrape order."""
    tables = Tables(spark, tables_dir)
    sources = {
        kind: df.withColumnsRenamed({"row_id": f"{kind}_row_id", "pos": f"pos_{kind}"})
        for kind, df in zip(KINDS, (tables.quali, tables.race))
    }
    # The first joined rows come from the first qualifying rows that have a match, so only those are joined.
    key = struct(*JOIN_KEY)
    matched_quali = tables.quali.join(
        tables.race.select(key.alias("key")).distinct(), key == col("key"), "left_semi"
    )
    first_matches = matched_quali.orderBy("row_id").limit(PREVIEW_ROWS["joined"])
    sources["joined"] = join_raw_results(broadcast(first_matches), tables.race)
    preview_columns = [
        "quali_row_id",
        "race_row_id",
        *START_KEY,
        "team",
        "pos_quali",
        "pos_race",
    ]

    def build_preview(kind: str) -> DataFrame:
        columns = [name for name in preview_columns if name in sources[kind].columns]
        sort_columns = [name for name in columns if name.endswith("_row_id")]
        first_rows = sources[kind].orderBy(*sort_columns).limit(PREVIEW_ROWS[kind])
        numbered_rows = first_rows.select(
            posexplode(sort_array(collect_list(struct(*columns)))).alias("place", "row")
        )
        return numbered_rows.select(
            lit(kind).alias("kind"), (col("place") + 1).alias("place"), "row.*"
        )

    previews = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(build_preview, sources),
    )
    return previews.select("kind", "place", *preview_columns)


def event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each event with its sequence number, entry count, best qualifier and winner."""
    tables = Tables(spark, tables_dir)
    winner_row_id = when(col("win") == 1, col("row_id"))
    summary = {
        "entries": count("*"),
        "dnfs": F.sum("race_dnf"),
        "pole_driver": min_by_score("position_quali", "driver")["driver"],
        "winners": F.sum("win"),
        "winner": min_by("driver", winner_row_id),
        "winner_position_quali": min_by("position_quali", winner_row_id),
    }
    aggregates = (expr.alias(name) for name, expr in summary.items())
    events = build_numbered_events(
        build_entries(tables.quali, tables.race), *aggregates
    )
    return events.select("race_number", "season", "race", *summary)
