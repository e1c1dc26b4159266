"""Test that small key lookups avoid a full-table shuffle, even with automatic broadcast joins disabled."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, expr, lit, when

from formline.catalog import discover_queries
from formline.models.weights import LinearModel
from formline.operators.encoding import Encoding
from formline.operators.features import (
    Lookups,
    build_entry_features,
    build_timed_entries,
)
from formline.operators.groups import MAX_GROUP_ROWS_SETTING, Groups
from formline.operators.picks import with_pick_flag
from formline.plans.entries import run_cleaning, run_validation
from formline.plans.ingest_updates import run_crawl_merge
from formline.plans.model_inputs import Design
from formline.plans.race_table import CURRENT_RESULTS, run_upsert
from formline.plans.standings import driver_team_effects
from formline.sources.scratch import materialize
from formline.sources.tables import Tables
from formline.streaming.results import entries_job
from formline.streaming.runner import run_available_now, read_table_stream
from tests.test_update_costs import (
    FIELD_SIZE,
    generate_synthetic_rows,
    count_rows_written,
)

NUM_EVENTS = 300
NUM_STARTS = NUM_EVENTS * FIELD_SIZE


@pytest.fixture
def results(spark):
    return [
        generate_synthetic_rows(spark, f"{kind}_results", 0, NUM_EVENTS)
        for kind in ("quali", "race")
    ]


@pytest.fixture
def rows_shuffled(configure, monkeypatch):
    """Return a function that runs a job and counts the rows shuffled across all of its table writes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    counts = []

    def count_shuffle_records(plan) -> int:
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    def instrument_write(original_write):
        def wrapper(writer, *args, **kwargs):
            df = writer._df.select("*")
            df.collect()
            counts.append(
                count_shuffle_records(df._jdf.queryExecution().executedPlan())
            )
            original_write(writer, *args, **kwargs)

        return wrapper

    def measure(job) -> int:
        counts.clear()
        with monkeypatch.context() as patch:
            for name in ("parquet", "save"):
                patch.setattr(
                    DataFrameWriter,
                    name,
                    instrument_write(getattr(DataFrameWriter, name)),
                )
            job()
        return sum(counts)

    return measure


def test_validation_shuffles_valid_rows_only_once(results, store, rows_shuffled):
    quali_df, race_df = results
    assert (
        0
        < rows_shuffled(
            lambda: run_validation(quali_df, race_df.filter(col("row_id") > 2), store)
        )
        < 2.5 * NUM_STARTS
    )
    assert [row.reason for row in store.read("quarantine").collect()] == [
        "no_partner"
    ] * 3


def test_upsert_shuffles_only_events_in_batch(results, store, rows_shuffled):
    race_df = results[1]
    run_upsert(race_df.filter("row_id > 0"), store)
    assert (
        0
        < rows_shuffled(lambda: run_upsert(race_df.filter("row_id < 2"), store))
        < 3 * FIELD_SIZE
    )
    assert store.read(CURRENT_RESULTS).count() == NUM_STARTS


def test_streaming_writes_one_row_per_entry(spark, store, tmp_path):
    def ingest_event(event_id: int) -> None:
        tables = ["quali_results", "race_results"]
        for table in tables:
            generate_synthetic_rows(spark, table, event_id, 1).write.parquet(
                str(tmp_path / table), "append"
            )
        run_available_now(
            entries_job(
                *(
                    read_table_stream(spark, table, str(tmp_path / table))
                    for table in tables
                ),
                store,
            )
        )

    ingest_event(0)
    assert count_rows_written(store, lambda: ingest_event(1)) == FIELD_SIZE


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    """Create one long synthetic championship, so that name cardinality is low relative to the entry count."""
    directory = tmp_path_factory.mktemp("championship")
    entrant_index = col("row_id") % FIELD_SIZE
    overrides = {
        "driver": entrant_index.cast("string"),
        "team": (entrant_index % 10).cast("string"),
        "q1": lit("1:20.500"),
    }
    for table in ("quali_results", "race_results"):
        df = generate_synthetic_rows(spark, table, 0, NUM_EVENTS).withColumns(overrides)
        season = when(col("row_id") < NUM_STARTS / 2, 2020).otherwise(2024)
        df.withColumn("season", season).write.parquet(f"{directory}/{table}.parquet")
    spark.sql("SELECT '1' AS raw_name, '0' AS standard_name").write.parquet(
        f"{directory}/team_aliases.parquet"
    )
    return Tables(spark, str(directory))


@pytest.fixture(scope="module")
def entries(tables):
    return build_timed_entries(tables.quali, tables.race)


def test_name_lookups_reuse_history_shuffles(tables, entries, rows_shuffled):
    assert (
        0 < rows_shuffled(lambda: Design.of(entries, tables.aliases)) < 5 * NUM_STARTS
    )


@pytest.fixture
def shuffled_schemas(configure, monkeypatch):
    """Return a function that runs a job and lists the schema of each shuffle in its scratch table writes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    schemas = []
    original_write = DataFrameWriter.parquet

    def record_shuffle_schemas(plan) -> None:
        if plan.nodeName() == "Exchange":
            schemas.append(plan.schema().catalogString())
        for i in range(plan.children().size()):
            record_shuffle_schemas(plan.children().apply(i))

    def record_and_write(writer, *args, **kwargs):
        record_shuffle_schemas(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, *args, **kwargs)

    def capture_schemas(job) -> list[str]:
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", record_and_write)
            job()
        assert schemas
        return schemas

    return capture_schemas


def test_scoring_shuffles_margin_instead_of_features(spark, shuffled_schemas):
    model = LinearModel(
        1.0,
        {"recent_form": 2.0},
        spark.range(2).selectExpr("id AS slot", "0.5d AS weight"),
    )
    features_df = spark.range(3).selectExpr(
        "id AS driver_slot", "double(id) AS recent_form"
    )
    margins_df = model.with_margin(features_df, ["driver_slot"]).select("margin")
    assert not any(
        "recent_form" in schema
        for schema in shuffled_schemas(lambda: materialize(margins_df))
    )
    assert sorted(margin for (margin,) in margins_df.collect()) == [1.5, 3.5, 5.0]


def test_lap_times_are_parsed_before_pairing(tables, entries, shuffled_schemas):
    assert not any(
        "q1" in schema
        for schema in shuffled_schemas(
            lambda: build_timed_entries(tables.quali, tables.race)
        )
    )
    assert entries.select("q3", "best_time").distinct().collect() == [(80.5, 80.5)]


def test_encoding_fits_standard_team_names_without_shuffling_entries(
    tables, entries, rows_shuffled, monkeypatch
):
    monkeypatch.setattr("formline.operators.ordering.checkpoint", materialize)
    encodings = []
    assert (
        0
        < rows_shuffled(lambda: encodings.append(Encoding.fit(entries, tables.aliases)))
        < NUM_STARTS / 2
    )
    team_counts = dict(
        encodings[0]
        .vocabulary.levels.filter("field = 'team'")
        .select("level", "rows")
        .collect()
    )
    assert team_counts == {"0": 4 * NUM_EVENTS} | {
        str(team): 2 * NUM_EVENTS for team in range(2, 10)
    }


def test_hot_key_detection_counts_only_keys_in_oversized_buckets(
    spark, configure, rows_shuffled
):
    configure({MAX_GROUP_ROWS_SETTING: "100"})
    df = spark.range(NUM_STARTS).selectExpr(
        "if(id < 101, -1, if(id < 201, -2, id)) AS key"
    )
    groups = []
    assert 0 < rows_shuffled(lambda: groups.append(Groups.of(df, "key"))) < 100
    assert groups[0].hot_keys.collect() == [(-1,)]


def test_with_pick_flag_avoids_full_shuffle(spark, store, rows_shuffled):
    scored_df = spark.range(NUM_STARTS).selectExpr(
        "id AS row_id", f"id div {FIELD_SIZE} AS race_number", "-id AS score"
    )
    assert (
        0
        < rows_shuffled(lambda: store.publish(flagged=with_pick_flag(scored_df)))
        < NUM_STARTS / 2
    )
    flags = store.read("flagged").select("row_id", "is_pick").collect()
    assert sorted(flags) == [
        (row_id, row_id % FIELD_SIZE == FIELD_SIZE - 1) for row_id in range(NUM_STARTS)
    ]


def test_ratings_do_not_shuffle_lap_times(spark, tables, shuffled_schemas):
    assert not any(
        "q3" in schema
        for schema in shuffled_schemas(
            lambda: driver_team_effects(spark, tables.folder)
        )
    )


def test_cleaning_does_not_shuffle_lap_times(tables, store, shuffled_schemas):
    schemas = shuffled_schemas(lambda: run_cleaning(tables.quali, tables.race, store))
    assert not any("q3" in schema for schema in schemas)
    assert store.read("entries").count() == NUM_STARTS


@pytest.mark.parametrize("listed_keys", [0, 1000])
def test_team_skew_handling_preserves_features_without_repeated_shuffles(
    tables, entries, store, configure, monkeypatch, rows_shuffled, listed_keys
):
    skewed_df = materialize(
        entries.withColumn("team", expr("if(team < '3', '1', team)"))
    )
    expected = build_entry_features(skewed_df, tables.aliases).collect()
    configure({MAX_GROUP_ROWS_SETTING: str(2 * NUM_EVENTS)})
    monkeypatch.setattr(
        "formline.operators.groups._MAX_LISTED_KEYS", listed_keys, raising=False
    )
    num_shuffled = rows_shuffled(
        lambda: store.publish(features=build_entry_features(skewed_df, tables.aliases))
    )
    assert sorted(store.read("features").collect()) == sorted(expected)
    assert not listed_keys or 0 < num_shuffled < 4.5 * NUM_STARTS


def test_initial_crawl_shuffles_cells_only_to_select_and_pair_pages(
    spark, store, small_tables, shuffled_schemas
):
    source_tables = Tables(spark, small_tables)
    schemas = shuffled_schemas(
        lambda: run_crawl_merge(source_tables.sites, source_tables.fetches, store)
    )
    assert 0 < sum("cells" in schema for schema in schemas) <= 4


@pytest.mark.parametrize(
    "name, copies",
    [
        ("assemble_features", 6),
        ("preview", 5.5),
        ("baseline_hit_rates", 5.5),
    ],
)
def test_features_require_three_shuffles_after_pairing(
    spark, tables, rows_shuffled, name, copies
):
    assert (
        0
        < rows_shuffled(
            lambda: materialize(discover_queries()[name](spark, tables.folder))
        )
        < copies * NUM_STARTS
    )


def test_pairing_shuffles_flat_rows_with_numeric_positions(tables, shuffled_schemas):
    (schema,) = shuffled_schemas(lambda: build_timed_entries(tables.quali, tables.race))
    assert "pos:int" in schema and schema.count("struct<") == 1


def test_feature_vectors_are_materialized_without_source_columns(
    spark, tables, monkeypatch
):
    materialized_columns = []
    monkeypatch.setattr(
        "formline.stages.modelling.materialize",
        lambda df, schema: materialized_columns.extend(df.columns)
        or materialize(df, schema),
    )
    assert (
        discover_queries()["assemble_features"](spark, tables.folder)
        .filter("slot = 0")
        .count()
        == NUM_STARTS
    )
    assert materialized_columns == ["row_id", "inputs"]


def test_preview_excludes_lap_times_from_history_shuffles(
    spark, tables, entries, shuffled_schemas
):
    previews = []
    schemas = shuffled_schemas(
        lambda: previews.append(
            materialize(discover_queries()["preview"](spark, tables.folder))
        )
    )
    assert not any(
        "best_time" in schema for schema in schemas if "position_race" in schema
    )
    expected_df = (
        build_entry_features(entries, tables.aliases).orderBy("row_id").limit(50)
    )
    assert (previews[0].dtypes, previews[0].collect()) == (
        expected_df.dtypes,
        expected_df.collect(),
    )


@pytest.fixture
def history_input(spark, tables, monkeypatch):
    """Return a function that captures the entries a query shuffles to compute its history features."""
    captured_dfs = []
    original_features = Lookups.features
    monkeypatch.setattr(
        Lookups,
        "features",
        lambda self, df, *args: captured_dfs.append(df)
        or original_features(self, df, *args),
    )

    def capture_input(query_name: str):
        discover_queries()[query_name](spark, tables.folder)
        return captured_dfs[-1]

    return capture_input


def test_baselines_shuffle_only_finish_positions_for_training_seasons(
    tables, entries, history_input
):
    non_null_counts = (
        history_input("baseline_hit_rates")
        .agg(*map(count, ["position_race", "best_time", "points"]))
        .first()
    )
    assert non_null_counts == (NUM_STARTS, NUM_STARTS / 2, NUM_STARTS / 2)
    expected = (
        build_entry_features(entries, tables.aliases).filter("season >= 2021").collect()
    )
    assert sorted(
        build_entry_features(entries, tables.aliases, since=2021).collect()
    ) == sorted(expected)
