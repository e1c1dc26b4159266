"""Evaluate external tipsters with the same metrics as the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from formline.operators.entries import build_entries
from formline.operators.features import build_numbered_events
from formline.operators.intervals import with_proportion_interval
from formline.operators.picks import min_by_score, hit_rates, is_hit
from formline.operators.tips import get_latest_tips
from formline.rules import EVENT_KEY, START_KEY
from formline.sources.scratch import materialize
from formline.sources.tables import Tables


def get_tipster_picks(tables: Tables) -> DataFrame:
    """Return each tipster's pick per tipped event, with the best qualifier's finish as ``pole_result``."""
    entries = build_entries(tables.quali, tables.race).select(
        "row_id", *START_KEY, "position_quali", "position_race"
    )
    entries = materialize(entries)
    pole_result = min_by_score("position_quali", "position_race")[
        "position_race"
    ].alias("pole_result")
    return (
        get_latest_tips(tables.tips)
        .join(entries, START_KEY)
        .groupBy("race", "season", "tipster")
        .agg(
            count("*").alias("scored"),
            min_by_score("score", "driver", "score", "position_race").alias("pick"),
        )
        .join(build_numbered_events(entries, pole_result), EVENT_KEY)
        .select("tipster", *EVENT_KEY, "race_number", "scored", "pick.*", "pole_result")
    )


def tip_top_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each tipster's predicted winner per race and whether it was correct."""
    return (
        get_tipster_picks(Tables(spark, tables_dir))
        .drop("pole_result")
        .withColumn("correct", is_hit())
    )


def tip_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each tipster's hit rate, with the best qualifier's win count in the same races as a baseline."""
    pole_hits = count_if(col("pole_result") == 1).alias("pole_hits")
    rates = hit_rates(
        get_tipster_picks(Tables(spark, tables_dir)), ["tipster"], pole_hits
    )
    return rates.select(
        "tipster", "events", "event_span", "hits", "hit_rate", "hit_share", "pole_hits"
    )


def hit_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each tipster's proportion of correct picks."""
    rates = tip_hit_rates(spark, tables_dir).select(
        "tipster", "events", "hits", "hit_share"
    )
    return with_proportion_interval(rates, "hits", "events")
