"""Tables derived from the race table: upserted current results and a sorted export of driver careers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, first, lit, max_by, struct

from formline.operators.entries import has_required_names, aggregate_by_start
from formline.operators.groups import Groups
from formline.operators.ordering import split_into_batches, with_row_number
from formline.plans.entries import QUARANTINE
from formline.rules import EVENT_KEY, START_KEY
from formline.session import run_in_parallel
from formline.sources.scratch import materialize, scratch_scope
from formline.sources.store import Load, Store
from formline.sources.tables import Tables

CURRENT_RESULTS = "current_results"
RESULT_VALUE_COLUMNS = ["pos", "car_number", "team", "laps", "race_time", "points"]


def merge_results(load: Load, batch: DataFrame) -> DataFrame:
    """Upsert race rows into ``current_results`` and return the changed starts with their ``old`` values, if any.

    For each start, values come from the row with the highest ``row_id``, and ``first_row_id`` tracks the
    lowest. The merge is independent of batch order and idempotent: replaying a batch writes nothing.
    """
    value_struct = struct(
        *(name for name in batch.columns if name not in (*START_KEY, "row_id"))
    )
    incoming_rows = batch.withColumn("first_row_id", col("row_id"))
    id_struct = struct("row_id", "first_row_id")
    # Stored starts that are absent from the batch come out unchanged, so no join is needed to exclude them.
    stored_rows = (
        load.read_around(CURRENT_RESULTS, batch, EVENT_KEY)
        if load.has(CURRENT_RESULTS)
        else incoming_rows.limit(0)
    )
    existing_rows = stored_rows.dropna(subset=START_KEY).withColumns(
        {"old": value_struct, "old_ids": id_struct}
    )
    merged_rows = aggregate_by_start(
        existing_rows.unionByName(incoming_rows, allowMissingColumns=True),
        F.max("row_id").alias("row_id"),
        F.min("first_row_id").alias("first_row_id"),
        max_by(value_struct, "row_id").alias("latest"),
        *(first(name, ignorenulls=True).alias(name) for name in ("old", "old_ids")),
    )
    changed_rows = merged_rows.filter(~id_struct.eqNullSafe(col("old_ids")))
    changed_rows = materialize(
        changed_rows.select(*START_KEY, "row_id", "first_row_id", "latest.*", "old")
    )
    load.replace_keys(CURRENT_RESULTS, START_KEY, changed_rows.drop("old"))
    return changed_rows


def run_upsert(batch: DataFrame, store: Store) -> None:
    """Upsert a batch of race rows into ``current_results``; rows missing a required name go to ``quarantine``."""
    valid_rows = batch.filter(has_required_names()).select(
        *START_KEY, "row_id", *RESULT_VALUE_COLUMNS
    )
    invalid_rows = batch.filter(~has_required_names())
    with scratch_scope(), store.load() as load:
        writes = [
            lambda: merge_results(load, valid_rows),
            lambda: load.replace_keys(QUARANTINE, ["row_id"], invalid_rows),
        ]
        run_in_parallel(store.spark, writes)


def run_career_export(race: DataFrame, store: Store) -> DataFrame:
    """Publish all race rows to ``careers``, in files sorted by driver, season and ``row_id``."""
    results = race.select("row_id", "driver", "season", "race", "pos")
    driver_results = results.filter(col("driver").isNotNull())
    with_prior_counts = Groups.of(driver_results, "driver").prior_sums(
        driver_results, ["season", "row_id"], {"earlier_rows": lit(1)}
    )
    all_results = with_prior_counts.unionByName(
        results.filter(col("driver").isNull()), allowMissingColumns=True
    )
    sorted_results = with_row_number(
        all_results, [asc_nulls_last("driver"), "season", "row_id"], "sort_no"
    )
    careers = sorted_results.select(
        *results.columns, "sort_no", (col("earlier_rows") + 1).alias("career_no")
    )
    return store.publish(careers=careers).read("careers")


def upsert_race_results(
    spark: SparkSession, tables_dir: str, num_batches: int = 3
) -> DataFrame:
    """Upsert the race table in batches, replay the first batch, and return the stored results."""
    store = Store.fresh(spark, "upsert")
    batches = split_into_batches(Tables(spark, tables_dir).race, "row_id", num_batches)
    for batch in [*batches, batches[0]]:
        run_upsert(batch, store)
    return store.read(CURRENT_RESULTS)


def sorted_driver_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number all race rows globally and within each career, ordered by driver, season and ``row_id``."""
    return run_career_export(
        Tables(spark, tables_dir).race, Store.fresh(spark, "careers")
    )
