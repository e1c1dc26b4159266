"""Training stages: feature preparation, model fitting and prediction evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, avg, col, count, inline, unwrap_udt
from pyspark.sql.types import StructType

from formline.models.weights import log_loss
from formline.operators import picks
from formline.operators.aliases import with_standard_team
from formline.operators.encoding import (
    NAME_FIELDS,
    SLOT_COLUMNS,
    Scaling,
    Vocabulary,
    train_test_label,
    with_int32_slots,
    with_vector_fields,
)
from formline.operators.entries import build_entries
from formline.operators.features import with_quali_delta
from formline.operators.tips import get_latest_tips
from formline.plans.entries import get_numbered_entries
from formline.plans.model_inputs import build_design
from formline.plans.training import (
    Scorer,
    score_by_forest,
    score_by_least_squares,
    score_by_logistic,
)
from formline.rules import START_KEY
from formline.sources.scratch import materialize
from formline.sources.tables import Tables
from formline.stages.history import event_best, event_ordinal


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each entry's qualifying gap and its z-score."""
    gaps = with_quali_delta(event_best(spark, tables_dir))
    return (
        Scaling.fit(gaps).apply(gaps).select("row_id", "quali_delta", "quali_delta_z")
    )


def _get_entry_names(tables: Tables) -> DataFrame:
    return with_standard_team(
        build_entries(tables.quali, tables.race), tables.aliases
    ).select("row_id", *NAME_FIELDS)


def one_hot_drop_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map driver, team and race to one-hot indices, dropping the first category of each field."""
    names = materialize(_get_entry_names(Tables(spark, tables_dir)))
    return with_int32_slots(Vocabulary.fit(names).apply(names)).select(
        *names.columns, *SLOT_COLUMNS
    )


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the feature name for each vector index."""
    return with_int32_slots(
        Vocabulary.fit(_get_entry_names(Tables(spark, tables_dir))).terms()
    ).select("slot", "term")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble each entry's sparse feature vector and explode it into one row per stored index."""
    design = build_design(Tables(spark, tables_dir))
    rows, schema = with_vector_fields(design.rows, design.width)
    assembled = materialize(
        rows.select("row_id", "inputs"),
        StructType([schema["row_id"], schema["inputs"]]),
    )
    vectors = assembled.select("row_id", unwrap_udt("inputs").alias("vector"))
    exploded = vectors.select(
        "row_id", inline(arrays_zip("vector.indices", "vector.values"))
    )
    return exploded.toDF("row_id", "slot", "value")


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each entry to the train or test split by season."""
    tables = Tables(spark, tables_dir)
    return build_entries(tables.quali, tables.race).select(
        "row_id", "season", train_test_label().alias("split")
    )


def _error_by_season(tables: Tables, scorer: Scorer, error_metric: Column) -> DataFrame:
    design = build_design(tables)
    scores_by_season = scorer(design, design.rows).groupBy(
        "season", train_test_label().alias("split")
    )
    return scores_by_season.agg(count("*").alias("entries"), error_metric)


def _mean_squared_error() -> Column:
    return avg((col("score") - col("position_race")) ** 2).alias("mean_squared_error")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the random forest's MSE per season. A jump at the first test season indicates overfitting."""
    return _error_by_season(
        Tables(spark, tables_dir), score_by_forest, _mean_squared_error()
    )


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the least-squares model's MSE per season."""
    return _error_by_season(
        Tables(spark, tables_dir), score_by_least_squares, _mean_squared_error()
    )


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the logistic model's log loss per season."""
    mean_log_loss = avg(log_loss(col("margin"), col("win"))).alias("log_loss")
    return _error_by_season(Tables(spark, tables_dir), score_by_logistic, mean_log_loss)


def loss_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each test entry's log-odds of winning, with the probability of not winning as its score."""
    design = build_design(Tables(spark, tables_dir))
    return score_by_logistic(design, design.test).select(
        "row_id", col("margin").alias("log_odds"), "score"
    )


def attach_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the latest tip scores to the actual finishing positions."""
    tables = Tables(spark, tables_dir)
    tips_with_results = get_latest_tips(tables.tips).join(
        get_numbered_entries(tables, "position_race"), START_KEY
    )
    return tips_with_results.select(
        "tipster", "row_id", "race_number", "position_race", "score"
    )


def _score_by_grid_position(tables: Tables) -> DataFrame:
    """Use each entry's qualifying position as a baseline score."""
    entries = get_numbered_entries(tables, "position_quali", "position_race")
    return entries.select(
        "row_id",
        "race_number",
        train_test_label().alias("split"),
        "position_race",
        col("position_quali").alias("score"),
    )


def top_pick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each entry is its event's predicted winner under the grid position baseline."""
    return picks.with_pick_flag(_score_by_grid_position(Tables(spark, tables_dir)))


def correct_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top qualifiers who won their race."""
    top_picks = picks.get_top_picks(_score_by_grid_position(Tables(spark, tables_dir)))
    return top_picks.filter(picks.is_hit()).select("race_number", "row_id")


def event_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each split's event count and event number span. The span is the hit rate denominator."""
    events_by_split = event_ordinal(spark, tables_dir).groupBy(
        train_test_label().alias("split")
    )
    return events_by_split.agg(
        count("*").alias("events"), picks.event_span().alias("event_span")
    )


def winner_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the top qualifier's hit rate per split, directly comparable with the model hit rates."""
    return picks.hit_rates(
        picks.get_top_picks(
            _score_by_grid_position(Tables(spark, tables_dir)), "score", ["split"]
        ),
        ["split"],
    )
