"""Train the three models, compare their hit rates, and predict upcoming races."""

from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    stddev_pop,
    struct,
    when,
)

from formline.models.forest import DEFAULT_FOREST, Forest, ForestSettings
from formline.models.least_squares import fit_least_squares
from formline.models.logistic import fit_logistic
from formline.models.weights import LinearModel, chance
from formline.operators.encoding import (
    NUMERIC_INPUTS,
    SLOT_COLUMNS,
    Encoding,
    Scaling,
    Vocabulary,
    train_test_label,
)
from formline.operators.features import build_timed_entries
from formline.operators.lines import LINE_KEY
from formline.operators.pages import DEFAULT_MARKUP, SiteMarkup
from formline.operators.picks import (
    min_by_score,
    hit_rates,
    get_top_picks,
    with_pick_flag,
)
from formline.operators.upcoming import finished_events, upcoming_features, waiting_grid
from formline.plans.features import (
    ingest_typed_results,
    unscaled_features,
    with_quarantine,
)
from formline.plans.files import run_file_load, unpack_files
from formline.plans.model_inputs import Design, build_design
from formline.rules import EVENT_KEY, FIRST_TEST_SEASON, KINDS, SEASONS, START_KEY
from formline.session import run_in_parallel
from formline.sources.scratch import materialize
from formline.sources.store import Snapshot, Store
from formline.sources.tables import Tables

HIT_RATES = "hit_rates"
FOREST = "random_forest"
LINEAR = "linear_regression"
LOGISTIC = "logistic_regression"

# A best time at or above this threshold, in seconds, is the sentinel for a missing time.
UNTIMED_FROM = 6_000_000

# Fits a model on a design's training rows and adds its ``score`` to the given rows.
type Scorer = Callable[[Design, DataFrame], DataFrame]


def score_by_forest(
    design: Design, rows: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Score ``rows`` with the race position predicted by a random forest."""
    forest = Forest.of(design.train, rows, settings)
    return forest.scores() if forest else empty_scores(rows, "score")


def score_by_least_squares(design: Design, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with the race position predicted by linear regression."""
    return with_margin(
        fit_least_squares(design.train, design.width), rows
    ).withColumnRenamed("margin", "score")


def score_by_logistic(design: Design, rows: DataFrame) -> DataFrame:
    """Score ``rows`` with the probability of not winning, as predicted by logistic regression."""
    return with_loss_probability(fit_logistic(design.train, design.width), rows)


def with_loss_probability(model: LinearModel | None, rows: DataFrame) -> DataFrame:
    return with_margin(model, rows).withColumn("score", chance(-col("margin")))


def with_margin(model: LinearModel | None, rows: DataFrame) -> DataFrame:
    return model.with_margin(rows) if model else empty_scores(rows, "margin")


def empty_scores(rows: DataFrame, score_col: str) -> DataFrame:
    """Return an empty DataFrame with the scored schema, for use when no model could be fitted."""
    return rows.limit(0).withColumn(score_col, lit(None).cast("double"))


def three_models(forest_settings: ForestSettings = DEFAULT_FOREST) -> dict[str, Scorer]:
    return {
        FOREST: partial(score_by_forest, settings=forest_settings),
        LINEAR: score_by_least_squares,
        LOGISTIC: score_by_logistic,
    }


def compute_model_scores(
    design: Design, rows: DataFrame, scorers: dict[str, Scorer]
) -> DataFrame:
    """Score ``rows`` once per ``model``. The result is empty unless the training set contains both classes."""
    has_both_classes = design.train.agg(F.min("win") < F.max("win")).first()[0]

    def score(model: str) -> DataFrame:
        scored = (
            scorers[model](design, rows)
            if has_both_classes
            else empty_scores(rows, "score")
        )
        return scored.select(lit(model).alias("model"), *rows.columns, "score")

    return reduce(
        DataFrame.union,
        run_in_parallel(
            rows.sparkSession, (partial(score, model) for model in scorers)
        ),
    )


def compute_model_hit_rates(design: Design, test_scores: DataFrame) -> DataFrame:
    """Compute each model's hit rate from the ``compute_model_scores`` output for the test set."""
    rates = hit_rates(
        get_top_picks(test_scores, by=["model"]),
        ["model"],
        F.sum("scored").alias("test_rows"),
    )
    return rates.withColumn(
        "train_rows", lit(design.train.count()).cast("long")
    ).select(
        "model", "train_rows", "test_rows", "events", "event_span", "hits", "hit_rate"
    )


def run_training(
    quali: DataFrame,
    race: DataFrame,
    aliases: DataFrame,
    store: Store,
    first_test_season: int = FIRST_TEST_SEASON,
    forest_settings: ForestSettings = DEFAULT_FOREST,
) -> Snapshot:
    """Publish each model's ``hit_rates`` and a ``quarantine`` table of the rows excluded from modelling."""

    def evaluate_models(entries: DataFrame) -> None:
        design = Design.of(entries, aliases, first_test_season)
        load.replace(
            HIT_RATES,
            compute_model_hit_rates(
                design,
                compute_model_scores(
                    design, design.test, three_models(forest_settings)
                ),
            ),
        )

    with store.load() as load:
        with_quarantine(quali, race, load, evaluate_models)
    return store.snapshot()


def run_file_analysis(
    input_dir: str,
    aliases: DataFrame,
    store: Store,
    first_test_season: int = FIRST_TEST_SEASON,
    forest_settings: ForestSettings = DEFAULT_FOREST,
) -> Snapshot:
    """Load a directory of result files and run the training job, using source line order as the row order."""
    snapshot = run_file_load(input_dir, store)
    quali, race = (
        snapshot.read(kind).withColumn("row_id", struct(*LINE_KEY)).drop(*LINE_KEY)
        for kind in KINDS
    )
    return run_training(quali, race, aliases, store, first_test_season, forest_settings)


def run_page_analysis(
    sites: DataFrame,
    fetches: DataFrame,
    aliases: DataFrame,
    store: Store,
    first_test_season: int = FIRST_TEST_SEASON,
    forest_settings: ForestSettings = DEFAULT_FOREST,
    seasons: range = SEASONS,
    markup: SiteMarkup = DEFAULT_MARKUP,
) -> Snapshot:
    """Ingest stored pages, then publish each model's ``hit_rates`` and its ``picks`` for test and upcoming races."""
    quali, race = ingest_typed_results(sites, fetches, store, seasons, markup)

    def predict_and_evaluate(entries: DataFrame) -> None:
        steps = [
            lambda: Design.of(entries, aliases, first_test_season),
            lambda: upcoming_features(
                waiting_grid(quali, finished_events(race)), entries, aliases
            ),
        ]
        design, upcoming = run_in_parallel(store.spark, steps)
        test_df = design.test.join(entries.select("row_id", "race", "driver"), "row_id")
        inference_df = design.encoding.apply(upcoming).select(
            "row_id", *START_KEY, *NUMERIC_INPUTS, *SLOT_COLUMNS
        )
        df = test_df.unionByName(inference_df, allowMissingColumns=True).withColumn(
            "upcoming", isnull("race_number")
        )
        scored = materialize(
            compute_model_scores(design, materialize(df), three_models(forest_settings))
        )
        top_pick = min_by_score("score", "driver", "score", "position_race").alias(
            "pick"
        )
        picks = scored.groupBy("model", *EVENT_KEY, "upcoming").agg(
            count("*").alias("entrants"), top_pick
        )
        load.replace("picks", picks.select("*", "pick.*").drop("pick"))
        load.replace(
            HIT_RATES, compute_model_hit_rates(design, scored.filter("NOT upcoming"))
        )

    with store.load() as load:
        with_quarantine(quali, race, load, predict_and_evaluate)
    return store.snapshot()


def run_winner_model(entries: DataFrame, aliases: DataFrame, store: Store) -> Snapshot:
    """Fit the logistic model on the full ``build_timed_entries`` output and save it with its encoding.

    Nothing is saved unless the data contains both winners and non-winners.
    """
    design = Design.of(entries, aliases)
    model = fit_logistic(design.rows, design.width)
    if model:
        with store.load() as load:
            design.encoding.save(load)
            model.save(load)
    return store.snapshot()


def with_win_probability(features: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Score unscaled features with a saved winner model. Unseen categories do not contribute to the score."""
    if not LinearModel.is_saved(snapshot):
        return empty_scores(features, "win_probability")
    scored = LinearModel.load(snapshot).with_margin(
        Encoding.load(snapshot).apply(features)
    )
    return scored.select(
        *features.columns, chance(col("margin")).alias("win_probability")
    )


def run_prediction(
    quali: DataFrame, race: DataFrame, aliases: DataFrame, store: Store
) -> Snapshot:
    """Train and save a winner model, then publish its ``predictions`` for upcoming races."""
    entries = build_timed_entries(quali, race)
    snapshot, upcoming = run_in_parallel(
        store.spark,
        [
            lambda: run_winner_model(entries, aliases, store),
            lambda: upcoming_features(
                waiting_grid(quali, finished_events(race)), entries, aliases
            ),
        ],
    )
    scored = materialize(
        with_win_probability(upcoming, snapshot).select(
            "row_id", *START_KEY, "win_probability"
        )
    )
    return store.publish(
        predictions=with_pick_flag(scored, -col("win_probability"), EVENT_KEY)
    )


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the hit rates of the random forest, linear and logistic models on the test seasons."""
    tables = Tables(spark, tables_dir)
    return run_training(
        tables.quali, tables.race, tables.aliases, Store.fresh(spark, "training")
    ).read(HIT_RATES)


def files_to_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the models' hit rates, using the archived CSV files as input."""
    tables = Tables(spark, tables_dir)
    return run_file_analysis(
        unpack_files(tables), tables.aliases, Store.fresh(spark, "analysis")
    ).read(HIT_RATES)


def pages_to_winner_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each model's predicted winner of every test and upcoming race, using the stored pages as input."""
    tables = Tables(spark, tables_dir)
    return run_page_analysis(
        tables.sites, tables.fetches, tables.aliases, Store.fresh(spark, "analysis")
    ).read("picks")


def rescaled_gap_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the models after imputing each untimed entry's gap with the largest observed gap in its event.

    Otherwise the sentinel time dominates scaling and compresses all real gaps into a millionth of a standard deviation.
    """
    features = materialize(unscaled_features(Tables(spark, tables_dir)))
    is_timed = col("best_time") < UNTIMED_FROM
    max_gaps = materialize(
        features.filter(is_timed)
        .groupBy(*EVENT_KEY)
        .agg(F.max("quali_delta").alias("largest"))
    )
    imputed_gap = coalesce(when(is_timed, col("quali_delta")), "largest", lit(0.0))
    features = features.join(max_gaps, EVENT_KEY, "left").withColumn(
        "quali_delta", imputed_gap
    )
    agg_exprs = count_if(~is_timed), avg("quali_delta"), stddev_pop("quali_delta")
    untimed_count, mean, stddev = features.agg(*agg_exprs).first()
    design = Design.encoded(
        Encoding(Scaling(mean or 0.0, stddev or 1.0), Vocabulary.fit(features)),
        features,
    )
    get_logistic_model = cache(partial(fit_logistic, design.train, design.width))
    scorers = three_models() | {
        LOGISTIC: lambda _, rows: with_loss_probability(get_logistic_model(), rows)
    }
    scores = compute_model_scores(design, design.test, scorers)
    model = get_logistic_model()
    gap_weight = when(
        col("model") == LOGISTIC, model.numeric["quali_delta_z"] if model else 0.0
    )
    return compute_model_hit_rates(design, scores).select(
        *("model", "train_rows", "test_rows"),
        lit(untimed_count).cast("long").alias("untimed_rows"),
        lit(mean).cast("double").alias("gap_mean"),
        lit(stddev).cast("double").alias("gap_deviation"),
        gap_weight.alias("gap_weight"),
        *("events", "event_span", "hits", "hit_rate"),
    )


def forest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each test entry's position with the random forest and flag the pick in each race."""
    design = build_design(Tables(spark, tables_dir))
    return _with_picks(score_by_forest(design, design.test))


def linear_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each training and test entry's position by least squares and flag the pick in each race."""
    design = build_design(Tables(spark, tables_dir))
    return _with_picks(
        score_by_least_squares(design, design.rows).withColumn(
            "split", train_test_label()
        ),
        "split",
    )


def logistic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each test entry's probability of not winning and flag the pick in each race."""
    design = build_design(Tables(spark, tables_dir))
    return _with_picks(score_by_logistic(design, design.test))


def _with_picks(scored: DataFrame, *extra_cols: str) -> DataFrame:
    return with_pick_flag(
        materialize(
            scored.select(
                "row_id", "race_number", *extra_cols, "position_race", "score"
            )
        )
    )


def predict_upcoming_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each qualifier's win probability in upcoming races and flag the pick in each race."""
    tables = Tables(spark, tables_dir)
    store = Store.fresh(spark, "prediction")
    return run_prediction(tables.quali, tables.race, tables.aliases, store).read(
        "predictions"
    )
