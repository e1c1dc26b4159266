"""Table stages that leave values unchanged: CSV reads and writes, union, projection and sorting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from formline.operators.entries import union_results
from formline.operators.features import build_first_n_features, build_timed_entries
from formline.operators.ordering import split_into_batches, with_row_number
from formline.plans.entries import PREVIEW_ROWS, join_results
from formline.plans.files import (
    append_csv_rows,
    create_csv_tables,
    run_file_load,
    unpack_files,
)
from formline.rules import KINDS, QUALI, RACE, START_KEY
from formline.sources.store import Store
from formline.sources.tables import Tables


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all archived files into typed rows, decoding Windows-1252 and parsing null markers as null."""
    loaded_tables = run_file_load(
        unpack_files(Tables(spark, tables_dir)), Store.fresh(spark, "file-load")
    )
    return union_results(*map(loaded_tables.read, KINDS))


def csv_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the qualifying rows to a new CSV table and read them back."""
    quali = Tables(spark, tables_dir).quali
    store = Store.fresh(spark, "csv-table")
    create_csv_tables(store, quali=quali)
    append_csv_rows(store, quali=quali)
    return store.read(QUALI)


def csv_append(spark: SparkSession, tables_dir: str, num_batches: int = 3) -> DataFrame:
    """Append batches of race rows to a CSV table in scrape order and read them back."""
    race = Tables(spark, tables_dir).race
    store = Store.fresh(spark, "csv-table")
    create_csv_tables(store, race=race)
    for batch in split_into_batches(race, "row_id", num_batches):
        append_csv_rows(store, race=batch)
    return store.read(RACE)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union all scraped qualifying and race results, keeping duplicates."""
    tables = Tables(spark, tables_dir)
    return union_results(tables.quali, tables.race)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the key and position columns of the joined results. Other columns are pruned from the scan."""
    return join_results(spark, tables_dir).select(*START_KEY, "pos_quali", "pos_race")


def multi_key_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number the qualifying rows by driver (nulls last), season and scrape order."""
    rows = Tables(spark, tables_dir).quali.select("driver", "season", "row_id")
    return with_row_number(
        rows, [asc_nulls_last("driver"), "season", "row_id"], "sort_no"
    )


def preview(
    spark: SparkSession, tables_dir: str, num_rows: int = PREVIEW_ROWS["joined"]
) -> DataFrame:
    """Return the first ``num_rows`` rows of the feature table, in scrape order."""
    tables = Tables(spark, tables_dir)
    return build_first_n_features(
        build_timed_entries(tables.quali, tables.race), tables.aliases, num_rows
    )
