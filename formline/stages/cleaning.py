"""Cleaning stages that parse individual raw values. Unparseable values become null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formline.functions import values
from formline.operators.aliases import with_standard_team
from formline.operators.entries import SESSIONS, has_valid_sessions, union_results
from formline.operators.features import with_lap_times
from formline.sources.tables import Tables


def rank_codes_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse qualifying and race positions as integers."""
    tables = Tables(spark, tables_dir)
    results = union_results(tables.quali, tables.race)
    return results.select(
        "kind", "row_id", "pos", values.position(col("pos")).alias("position")
    )


def win_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each race row that is a win."""
    win = values.win_flag(values.position(col("pos")))
    return Tables(spark, tables_dir).race.select("row_id", "pos", win.alias("win"))


def dnf_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each race row that is a retirement."""
    retired = values.retirement_flag(col("race_time"))
    return Tables(spark, tables_dir).race.select(
        "row_id", "race_time", retired.alias("race_dnf")
    )


def cascade_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-fill each qualifying row's missing sessions from the previous session."""
    filled_cols = values.forward_fill_sessions(*map(col, SESSIONS))
    return (
        Tables(spark, tables_dir)
        .quali.select("row_id", *filled_cols)
        .toDF("row_id", *SESSIONS)
    )


def parse_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the non-null qualifying session values and parse lap times into seconds."""
    times = (
        Tables(spark, tables_dir)
        .quali.unpivot("row_id", SESSIONS, "session", "text")
        .dropna(subset="text")
    )
    return times.withColumn("seconds", values.lap_seconds(col("text")))


def missing_time_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each valid qualifying row's session times to seconds, using the sentinel where no lap was set."""
    valid_df = Tables(spark, tables_dir).quali.filter(has_valid_sessions())
    return valid_df.select(
        "row_id", *(values.session_seconds(col(name)).alias(name) for name in SESSIONS)
    )


def row_minimum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the best and last lap time of each valid qualifying row."""
    valid_df = Tables(spark, tables_dir).quali.filter(has_valid_sessions())
    return with_lap_times(valid_df).select("row_id", "best_time", "q3")


def canonical_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw and standard team name of each race row."""
    tables = Tables(spark, tables_dir)
    return with_standard_team(
        tables.race.select("row_id", col("team").alias("raw_name"), "team"),
        tables.aliases,
    )
