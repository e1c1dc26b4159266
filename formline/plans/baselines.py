"""Baseline rules for picking winners, which any model should outperform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
)

from formline.operators.encoding import is_training
from formline.operators.entries import build_entries
from formline.operators.features import (
    CAREER_ORDER,
    rolling_mean_finish,
    build_numbered_events,
)
from formline.operators.groups import Groups
from formline.operators.picks import min_by_score, hit_rates
from formline.plans.entries import get_numbered_entries
from formline.plans.features import unscaled_features
from formline.rules import FIRST_TEST_SEASON
from formline.sources.tables import Tables

FORM_LENGTHS = range(1, 11)


def pole_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the best qualifier's win rate per season."""
    tables = Tables(spark, tables_dir)
    pole_result = min_by_score("position_quali", "position_race")[
        "position_race"
    ].alias("position_race")
    return hit_rates(
        build_numbered_events(build_entries(tables.quali, tables.race), pole_result),
        ["season"],
    )


def baseline_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the hit rate of each single-feature baseline on the test seasons."""
    scores = {
        name: col(name)
        for name in ("position_quali", "quali_delta", "recent_form", "team_season_dnf")
    }
    scores["season_points"] = struct(
        col("season_points").isNull(), -col("season_points")
    )
    picks = (
        unscaled_features(Tables(spark, tables_dir), since=FIRST_TEST_SEASON)
        .groupBy("race_number")
        .agg(
            *(
                min_by_score(score, "position_race")["position_race"].alias(rule)
                for rule, score in scores.items()
            )
        )
        .unpivot("race_number", list(scores), "rule", "position_race")
    )
    return hit_rates(picks, ["rule"]).drop("hit_share")


def form_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate how well recent form predicts results in the training seasons, for each window length.

    All lengths share a single sort of each driver's history, and are exploded only after aggregating by event.
    """
    entries = get_numbered_entries(Tables(spark, tables_dir), "position_race").filter(
        is_training()
    )
    entries_with_form = Groups.of(entries, "driver").look_back(
        entries,
        CAREER_ORDER,
        FORM_LENGTHS[-1],
        lambda window: {
            f"form_{length}": rolling_mean_finish(window, length)
            for length in FORM_LENGTHS
        },
    )

    def build_metrics(length: int):
        prediction = col(f"form_{length}")
        return struct(
            lit(length).alias("form_length"),
            count(prediction).alias("scored"),
            F.sum(F.abs(prediction - col("position_race"))).alias("error"),
            min_by_score(coalesce(prediction, lit(0.0)), "position_race")[
                "position_race"
            ].alias("position_race"),
        )

    events = entries_with_form.groupBy("race_number").agg(
        array(*map(build_metrics, FORM_LENGTHS)).alias("lengths")
    )
    return hit_rates(
        events.select("race_number", inline("lengths")),
        ["form_length"],
        F.sum("scored").alias("scored"),
        try_divide(F.sum("error"), F.sum("scored")).alias("mean_abs_error"),
    ).select(
        "form_length", "scored", "mean_abs_error", "hits", "event_span", "hit_rate"
    )
