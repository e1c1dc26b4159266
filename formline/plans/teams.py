"""Team alias table maintenance: coverage, lineage resolution and alias suggestions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    row_number,
    when,
)

from formline.operators.aliases import resolve_alias_chains
from formline.operators.entries import union_results
from formline.sources.scratch import materialize
from formline.sources.tables import Tables

# Weight of shared name tokens in a suggestion's score; shared seats get the remaining weight.
NAME_SIMILARITY_WEIGHT = 0.6


def with_coverage(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the standardized ``team`` and the ``coverage`` status (alias, standard or unknown) for each ``raw_name``."""
    standard_names = aliases.select(
        col("standard_name").alias("raw_name"), lit(True).alias("is_standard")
    ).distinct()
    coverage = (
        when(col("standard_name").isNotNull(), "alias")
        .when(col("is_standard"), "standard")
        .otherwise("unknown")
    )
    return (
        names.join(aliases, "raw_name", "left")
        .join(standard_names, "raw_name", "left")
        .select(
            *names.columns,
            coalesce("standard_name", "raw_name").alias("team"),
            coverage.alias("coverage"),
        )
    )


def suggest_aliases(
    results: DataFrame, aliases: DataFrame, min_score: float = 0.0
) -> DataFrame:
    """Rank candidate standard names for teams in ``results`` that are missing from the alias table.

    Voting avoids pairwise name comparison. Each match key, either a name token or a seat (driver, car
    number and season), maps to the team with a weighted majority of its occurrences, if any, so engine
    makers and common words map to no team. Each unknown name is then scored by the votes of its match keys.
    A name with no suggestion scoring at least ``min_score`` gets a single row with a null ``suggested_name``.
    """
    occurrences = materialize(
        results.filter(col("team").isNotNull())
        .groupBy(col("team").alias("raw_name"), "driver", "car_number", "season")
        .agg(count("*").alias("rows"))
    )
    alias_table_names = aliases.select(
        explode(array("raw_name", "standard_name")).alias("raw_name"), lit(0)
    )
    by_name = (
        occurrences.select("raw_name", "rows")
        .union(alias_table_names)
        .groupBy("raw_name")
    )
    names = materialize(
        with_coverage(
            by_name.agg(F.sum("rows").alias("result_rows")), aliases
        ).withColumn("listed", col("coverage") != "unknown")
    )
    tokens = array_distinct(
        regexp_extract_all(lower("raw_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    name_tokens = names.withColumns(
        {"word": explode(tokens), "weight": col("result_rows") + 1}
    )
    seats = occurrences.dropna(subset=["driver", "car_number"]).join(names, "raw_name")
    # Names usually change between seasons, so a seat also counts toward adjacent seasons at a lower weight.
    expanded_seats = seats.withColumn("shift", explode(lit([-1, 0, 1]))).withColumns(
        {
            "season": col("season") + col("shift"),
            "weight": col("rows") / (1 + 3 * F.abs("shift")),
        }
    )
    token_votes = _count_votes(
        name_tokens, name_tokens, ["word"], "words", count_undecided=False
    )
    seat_votes = _count_votes(
        seats,
        expanded_seats,
        ["driver", "car_number", "season"],
        "seats",
        count_undecided=True,
    )
    score = NAME_SIMILARITY_WEIGHT * col("words_share") + (
        1 - NAME_SIMILARITY_WEIGHT
    ) * col("seats_share")
    rank_window = Window.partitionBy("raw_name").orderBy(
        desc("score"), "suggested_name"
    )
    suggestions = (
        token_votes.join(
            seat_votes, ["raw_name", "suggested_name", "in_dictionary"], "full"
        )
        .fillna(0)
        .withColumn("score", score)
        .filter(
            (col("score") >= min_score) & (col("suggested_name") != col("raw_name"))
        )
    )
    metric_columns = ["shared_words", "shared_seats", "score"]
    candidates = (
        names.filter(~col("listed"))
        .join(suggestions, "raw_name", "left")
        .fillna(0, metric_columns)
    )
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select(
        "raw_name",
        "result_rows",
        rank,
        "suggested_name",
        "in_dictionary",
        *metric_columns,
    )


def _count_votes(
    name_keys: DataFrame,
    occurrences: DataFrame,
    match_key: list[str],
    metric_name: str,
    count_undecided: bool,
) -> DataFrame:
    """Return the count and share of each unknown name's match keys that map to each team.

    A team missing from the alias table, such as the usual spelling of a misspelled name, can only
    receive votes from match keys that no team in the alias table has.
    """
    key_to_team = materialize(
        occurrences.groupBy(*match_key, "listed", "team")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*match_key, "listed")
        .agg(
            when(F.max("weight") * 2 > F.sum("weight"), max_by("team", "weight")).alias(
                "team"
            )
        )
        .groupBy(*match_key)
        .agg(
            max_by("team", "listed").alias("suggested_name"),
            F.max("listed").alias("in_dictionary"),
        )
    )
    has_majority = col("suggested_name").isNotNull()
    votes = (
        name_keys.filter(~col("listed"))
        .join(key_to_team, match_key)
        .filter(has_majority | lit(count_undecided))
    )
    vote_counts = materialize(
        votes.groupBy("raw_name", "suggested_name", "in_dictionary").count()
    )
    totals = vote_counts.groupBy("raw_name").agg(F.sum("count").alias("total"))
    return (
        vote_counts.filter(has_majority)
        .join(totals, "raw_name")
        .withColumns(
            {
                f"shared_{metric_name}": col("count"),
                f"{metric_name}_share": col("count") / col("total"),
            }
        )
        .drop("count", "total")
    )


def team_name_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each raw team name's standard name, alias table coverage and usage statistics."""
    tables = Tables(spark, tables_dir)
    usage_aggregates = {
        "result_rows": count("*"),
        "drivers": count_distinct("driver"),
        "first_season": F.min("season"),
        "last_season": F.max("season"),
    }
    names = (
        union_results(tables.quali, tables.race)
        .filter(col("team").isNotNull())
        .groupBy(col("team").alias("raw_name"))
        .agg(*(expr.alias(name) for name, expr in usage_aggregates.items()))
    )
    return with_coverage(names, tables.aliases).select(
        "raw_name", "team", "coverage", *usage_aggregates
    )


def team_lineages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each alias through all rebrands to its final name, flagging cycles."""
    resolved_aliases = resolve_alias_chains(Tables(spark, tables_dir).aliases)
    lineage_sizes = materialize(
        resolved_aliases.groupBy("final_name").agg(count("*").alias("family_size"))
    )
    return resolved_aliases.join(lineage_sizes, "final_name").select(
        *resolved_aliases.columns, "family_size"
    )


def team_alias_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest standard names for unknown raw names based on shared name tokens, drivers and car numbers."""
    tables = Tables(spark, tables_dir)
    return suggest_aliases(union_results(tables.quali, tables.race), tables.aliases)
