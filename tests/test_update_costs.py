"""Test that update write volume scales with the size of the change, not the size of the table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, floor, lit

from formline.operators.features import build_timed_entries
from formline.plans.ingest_updates import run_crawl_merge
from formline.plans.race_table import run_upsert
from formline.sources.store import Store
from formline.sources.tables import SCHEMAS, Tables

FIELD_SIZE = 20
PAGE_HTML = "<table class='res-table res-table-filled wide'>" + "<p>cell</p>" * 14


def generate_synthetic_rows(
    spark, table_name: str, first_event: int, num_events: int
) -> DataFrame:
    """Generate rows for the given table, with ten events, twenty entrants and ten teams per championship."""
    event_id = expr(f"id div {FIELD_SIZE}")
    entrant_index = col("id") % FIELD_SIZE
    championship_id = floor(event_id / 10)
    column_exprs = {
        **dict.fromkeys(["row_id", "fetch_id"], col("id")),
        **dict.fromkeys(["pos", "points", "score"], entrant_index + 1),
        **dict.fromkeys(["scraped_at", "issued_at", "fetched_at"], lit("2024-01-01")),
        "season": lit(2024),
        "race": event_id,
        "driver": championship_id * FIELD_SIZE + entrant_index,
        "team": championship_id * FIELD_SIZE + entrant_index % 10,
        "url": concat("id", lit("/race-result")),
        "http_status": lit(200),
        "html": lit(PAGE_HTML),
    }
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    ids_df = spark.range(
        first_event * FIELD_SIZE,
        (first_event + num_events) * FIELD_SIZE,
        numPartitions=2,
    )
    return ids_df.select(
        *(
            column_exprs.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in fields
        )
    )


def count_rows_written(store: Store, update_fn) -> int:
    existing_files = set(Path(store.folder).rglob("*.parquet"))
    update_fn()
    return sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(store.folder).rglob("*.parquet")) - existing_files
    )


def test_upsert_writes_only_changed_rows_and_is_idempotent(spark, store):
    run_upsert(generate_synthetic_rows(spark, "race_results", 0, 100), store)
    batch_df = generate_synthetic_rows(spark, "race_results", 99, 2)
    assert [
        count_rows_written(store, lambda: run_upsert(batch_df, store)) for _ in range(2)
    ] == [FIELD_SIZE, 0]


def test_refetched_page_rewrites_only_its_event(spark, store, small_tables):
    tables = Tables(spark, small_tables)
    full_load_count = count_rows_written(
        store, lambda: run_crawl_merge(tables.sites, tables.fetches, store)
    )
    url = (
        store.read("calendar")
        .join(store.read("events"), ["site_id", "season", "race"])
        .agg(F.min("race_url"))
        .first()[0]
    )
    overrides = {
        "url": lit(url),
        "fetch_id": lit(-1).cast("long"),
        "fetched_at": lit("2030-01-01").cast("timestamp_ntz"),
    }
    refetch_df = (
        generate_synthetic_rows(spark, "page_fetches", 0, 1)
        .limit(1)
        .withColumns(overrides)
    )
    assert (
        3
        < count_rows_written(
            store, lambda: run_crawl_merge(tables.sites, refetch_df, store)
        )
        < full_load_count / 10
    )
