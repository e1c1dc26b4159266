"""Model input preparation: scaling, encoding, vector assembly and a train/test split by season."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from formline.operators.aliases import with_standard_team
from formline.operators.encoding import (
    LABELS,
    NAME_FIELDS,
    NUMERIC_INPUTS,
    SLOT_COLUMNS,
    Encoding,
    Vocabulary,
    is_training,
    train_test_label,
    with_int32_slots,
    with_vector_fields,
)
from formline.operators.entries import build_entries
from formline.operators.features import (
    Lookups,
    build_timed_entries,
    with_event_best_time,
    with_quali_delta,
)
from formline.rules import FIRST_TEST_SEASON
from formline.session import run_in_parallel
from formline.sources.scratch import materialize, materialize_and_clean_shuffle
from formline.sources.store import Snapshot, Store
from formline.sources.tables import Tables

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15


@dataclass(frozen=True)
class Design:
    """A design matrix of encoded entries, materialized for reuse across model fits.

    Only inputs, labels and keys are kept, to prevent target leakage from other race outcome columns.
    """

    rows: DataFrame
    encoding: Encoding
    first_test_season: int

    @classmethod
    def of(
        cls,
        entries: DataFrame,
        aliases: DataFrame,
        first_test_season: int = FIRST_TEST_SEASON,
    ) -> "Design":
        """Build the design matrix from the output of ``build_timed_entries``, fitting the encoding on all seasons.

        The event and team lookups are encoded first, so entries can drop each name column right after its join.
        """
        tasks = [
            lambda: Encoding.fit(entries, aliases),
            lambda: Lookups.of(entries, aliases),
        ]
        encoding, lookups = run_in_parallel(entries.sparkSession, tasks)

        def with_slot(lookup: DataFrame, field: str) -> DataFrame:
            return materialize(
                encoding.vocabulary.apply(lookup, [field]).drop("unseen")
            )

        tasks = [
            partial(with_slot, lookups.events, "race"),
            partial(with_slot, lookups.teams, "team"),
        ]
        events, teams = run_in_parallel(entries.sparkSession, tasks)
        return cls.encoded(
            encoding,
            replace(lookups, events=events, teams=teams).features(entries),
            first_test_season,
        )

    @classmethod
    def encoded(
        cls,
        encoding: Encoding,
        features: DataFrame,
        first_test_season: int = FIRST_TEST_SEASON,
    ) -> "Design":
        """Build the design matrix by scaling the features and adding any missing slot columns."""
        output_columns = [
            "row_id",
            "season",
            "race_number",
            *LABELS,
            *NUMERIC_INPUTS,
            *SLOT_COLUMNS,
        ]
        unencoded_fields = [
            field
            for field, slot in zip(NAME_FIELDS, SLOT_COLUMNS)
            if slot not in features.columns
        ]
        return cls(
            materialize_and_clean_shuffle(
                encoding.apply(features, unencoded_fields).select(*output_columns)
            ),
            encoding,
            first_test_season,
        )

    @property
    def width(self) -> int:
        return self.encoding.vocabulary.width

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(is_training(self.first_test_season))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(~is_training(self.first_test_season))


def build_design(tables: Tables) -> Design:
    return Design.of(build_timed_entries(tables.quali, tables.race), tables.aliases)


def run_design_export(design: Design, store: Store) -> Snapshot:
    """Publish ``train`` and ``test``, with one MLlib ``inputs`` vector per row, along with ``slot_names``."""

    def export_split(table: str, df: DataFrame) -> None:
        assembled, schema = with_vector_fields(with_int32_slots(df), design.width)
        load.declare(table, schema)
        load.append(table, assembled)

    slot_names = with_int32_slots(design.encoding.vocabulary.terms()).select(
        "slot", "term"
    )
    with store.load() as load:
        writes = [
            partial(export_split, "train", design.train),
            partial(export_split, "test", design.test),
        ]
        run_in_parallel(
            store.spark, [*writes, partial(load.replace, "slot_names", slot_names)]
        )
    return store.snapshot()


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the train and test sets, then read back each entry's labels, numeric inputs and indicator slots."""
    design = build_design(Tables(spark, tables_dir))
    snapshot = run_design_export(design, Store.fresh(spark, "design"))
    return (
        snapshot.read("train")
        .unionByName(snapshot.read("test"))
        .select(
            "row_id",
            "race_number",
            train_test_label().alias("split"),
            *LABELS,
            *NUMERIC_INPUTS,
            *SLOT_COLUMNS,
        )
        .withColumn("width", lit(design.width))
    )


def train_fitted_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the test set with a saved encoding fitted only on the training seasons."""
    tables = Tables(spark, tables_dir)
    store = Store.fresh(spark, "encoding")
    entries = build_timed_entries(tables.quali, tables.race)
    train_entries = entries.filter(is_training())
    with store.load() as load:
        Encoding.fit(train_entries, tables.aliases).save(load)
    encoding = Encoding.load(store.snapshot())
    test_entries = (
        entries.limit(0) if train_entries.isEmpty() else entries.filter(~is_training())
    )
    test_entries = with_standard_team(
        with_quali_delta(with_event_best_time(test_entries)), tables.aliases
    )
    return with_int32_slots(encoding.apply(test_entries)).select(
        "row_id",
        "quali_delta_z",
        *SLOT_COLUMNS,
        "unseen",
        lit(encoding.vocabulary.width).alias("width"),
    )


def indicator_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each categorical level in the vocabulary with its slot and its train and test support counts."""
    support_counts = {
        "train_rows": count_if(is_training()),
        "test_rows": count_if(~is_training()),
        "train_wins": count_if(is_training() & (col("win") == 1)),
    }
    tables = Tables(spark, tables_dir)
    entries = with_standard_team(
        build_entries(tables.quali, tables.race), tables.aliases
    )
    vocabulary = Vocabulary.fit(
        entries, *(count.alias(name) for name, count in support_counts.items())
    )
    return with_int32_slots(vocabulary.levels).select(
        "field", "level", "slot", *support_counts
    )


def approx_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each categorical field's cardinality per season, per split and overall, to size the encoding.

    HyperLogLog sketches are built once per season and merged for the per-split and overall counts.
    """
    tables = Tables(spark, tables_dir)
    hashes = {
        field: when(col(field).isNotNull(), xxhash64(field)) for field in NAME_FIELDS
    }
    sketches = (
        hll_sketch_agg(hashed, _SKETCH_BITS).alias(field)
        for field, hashed in hashes.items()
    )
    scopes = array(col("season").cast("string"), train_test_label(), lit("all"))
    return (
        with_standard_team(tables.race, tables.aliases)
        .groupBy("season")
        .agg(F.count("*").alias("result_rows"), *sketches)
        .withColumn("scope", explode(scopes))
        .groupBy("scope")
        .agg(
            F.sum("result_rows").alias("result_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(field)).alias(f"{field}s")
                for field in NAME_FIELDS
            ),
        )
    )
