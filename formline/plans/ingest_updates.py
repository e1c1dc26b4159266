"""Incremental ingestion: a resumable backfill and a merge job for new crawls."""

from collections.abc import Callable
from contextlib import suppress
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    size,
    to_json,
    when,
)

from formline.operators import pages as page_ops
from formline.operators.merge import (
    apply_differences,
    differences,
    stored_matches,
    stored_or_empty,
)
from formline.operators.pages import (
    CELL_FIELDS,
    DEFAULT_MARKUP,
    LINK_FIELDS,
    SiteMarkup,
)
from formline.operators.sieve import matches
from formline.plans.ingest import ingested_rows
from formline.rules import FIRST_TEST_SEASON, KINDS, QUALI, RESULT_FIELDS, SEASONS
from formline.session import run_in_parallel
from formline.sources.scratch import materialize
from formline.sources.store import Load, Snapshot, Store
from formline.sources.tables import Tables

SITE_EVENT_KEY = ["site_id", "season", "race"]
SECOND_CRAWL_START = "2025-01-20 00:00:00"


class BackfillStopped(Exception):
    """Raised by an ``on_write`` callback to stop a backfill."""


def run_backfill(
    sites: DataFrame,
    fetches: DataFrame,
    store: Store,
    seasons: range = SEASONS,
    markup: SiteMarkup = DEFAULT_MARKUP,
    seasons_per_load: int = 5,
    on_write: Callable[[tuple[int, ...], str], None] = lambda seasons, kind: None,
) -> Snapshot:
    """Append missing seasons to the store's ``quali`` and ``race`` CSV tables, oldest first.

    Each load commits both writes atomically with its completion marker, so an interrupted load is
    never visible and is retried on restart. Parsed pages are staged in ``pending_events`` so that a
    restart can skip parsing. ``on_write`` is called with the seasons and the kind after every write.
    """
    marks = store.snapshot().marks
    missing_seasons = [
        season for season in seasons if season not in marks.get("loaded_seasons", [])
    ]
    if not set(missing_seasons) <= set(marks.get("parsed_seasons", [])):
        pages = page_ops.parse_current_pages(
            page_ops.filter_season_fetches(fetches, missing_seasons),
            CELL_FIELDS + LINK_FIELDS,
            markup,
        )
        complete_events = page_ops.get_complete_events(
            page_ops.calendar(sites, pages, missing_seasons), pages
        )
        with store.load() as load:
            load.replace("pending_events", complete_events, partition_by="season")
            load.marks["parsed_seasons"] = missing_seasons
            for kind in KINDS:
                if not load.has(kind):
                    load.declare(
                        kind,
                        page_ops.extract_result_rows(
                            load.read("pending_events"), kind
                        ).schema,
                        None,
                        "csv",
                    )
    for season_batch in batched(missing_seasons, seasons_per_load):
        with store.load() as load:
            events = load.read("pending_events", season_batch)
            for kind in KINDS:
                load.append(kind, page_ops.extract_result_rows(events, kind))
                on_write(season_batch, kind)
            load.marks.setdefault("loaded_seasons", []).extend(season_batch)
    return store.snapshot()


def run_crawl_merge(
    sites: DataFrame,
    new_fetches: DataFrame,
    store: Store,
    seasons: range = SEASONS,
    markup: SiteMarkup = DEFAULT_MARKUP,
) -> DataFrame:
    """Merge a crawl into the ``quali`` and ``race`` tables and return each event's change type.

    Only new fetches are parsed: the store keeps each URL's cells in ``pages``, each season's links
    in ``calendar``, and a digest of each event's rows in ``events``. An event is reprocessed only if its
    page or index was newly fetched, and is fully replaced if its digest or ``event_seq`` changed.
    """
    updated_pages = page_ops.parse_current_pages(
        new_fetches, CELL_FIELDS + LINK_FIELDS, markup
    )
    with store.load() as load:
        if load.has("pages"):
            updated_pages = materialize(
                page_ops.get_newer_pages(
                    updated_pages, stored_matches(load, "pages", updated_pages, ["url"])
                )
            )
        load.replace_keys("pages", ["url"], updated_pages)
        reindexed_keys = _update_calendar(load, sites, seasons)
        refetched_events = page_ops.explode_event_urls(load.read("calendar")).join(
            updated_pages, "url", "left_semi"
        )
        affected_keys = materialize(
            reindexed_keys.union(refetched_events.select(*SITE_EVENT_KEY)).distinct()
        )

        affected_events = materialize(
            load.read("calendar").join(affected_keys, SITE_EVENT_KEY, "left_semi")
        )
        pages = (
            load.read_around(
                "pages", affected_events.selectExpr(f"{kind}_url AS url"), ["url"]
            )
            for kind in KINDS
        )
        events = materialize(
            _with_digest(page_ops.get_complete_events(affected_events, *pages))
        )
        summary = events.select(*SITE_EVENT_KEY, "event_seq", "rows", "digest")
        stored_summary = stored_or_empty(load, "events", summary)
        changes = materialize(
            _compare_events(
                stored_summary.join(affected_keys, SITE_EVENT_KEY, "left_semi"), summary
            )
        )
        outdated_events = changes.filter("outdated")
        events_to_upsert = (
            matches(events, outdated_events, SITE_EVENT_KEY)
            if load.has("events")
            else events
        )
        tables = {
            kind: page_ops.extract_result_rows(events_to_upsert, kind) for kind in KINDS
        }
        tables["events"] = events_to_upsert.select(*summary.columns)
        writes = (
            partial(load.replace_keys, table, SITE_EVENT_KEY, df, outdated_events)
            for table, df in tables.items()
        )
        run_in_parallel(store.spark, writes)
    unaffected_events = stored_summary.join(
        affected_keys, SITE_EVENT_KEY, "left_anti"
    ).select(*SITE_EVENT_KEY, lit("same"), "rows")
    return changes.drop("outdated").union(unaffected_events)


def _update_calendar(load: Load, sites: DataFrame, seasons: range) -> DataFrame:
    """Apply added, refetched and removed season indexes to ``calendar`` and return their old and new event keys."""
    index_key = ["site_id", "season"]
    index_fetches = page_ops.filter_index_fetches(load.read("pages")).select(
        col("url").alias("index_url"), "fetch_id"
    )
    current_indexes = page_ops.build_season_indexes(
        sites.select("site_id", "base_url"), seasons
    ).join(index_fetches, "index_url")
    index_changes = differences(
        stored_or_empty(load, "indexes", current_indexes), current_indexes, index_key
    )
    apply_differences(load, "indexes", index_key, index_changes)
    new_events = materialize(
        page_ops.extract_listed_events(
            index_changes.select("new.*"), load.read("pages")
        )
    )
    old_events = stored_or_empty(load, "calendar", new_events).join(
        index_changes, index_key, "left_semi"
    )
    load.replace_keys("calendar", index_key, new_events, clear=index_changes)
    return new_events.unionByName(old_events).select(*SITE_EVENT_KEY)


def _with_digest(events: DataFrame) -> DataFrame:
    """Add each event's row count and a digest of the cells to be stored, dropping events with no rows."""
    row_counts, normalized_cells = [], []
    for kind in KINDS:
        cells = col(f"{kind}_cells")
        width = len(RESULT_FIELDS[kind])
        row_counts.append(page_ops.data_row_count(size(cells), width))
        complete_row_cells = F.slice(
            page_ops.drop_header_cells(cells, width), 1, row_counts[-1] * width
        )
        normalized_cells.append(page_ops.normalize_cells(complete_row_cells, width))
    summary_columns = {
        "rows": sum(row_counts).cast("long"),
        "digest": sha2(to_json(array(*normalized_cells)), 256),
    }
    return events.withColumns(summary_columns).filter(col("rows") > 0)


def _compare_events(before: DataFrame, after: DataFrame) -> DataFrame:
    change_type = (
        when(col("before.digest").isNull(), "added")
        .when(col("after.digest").isNull(), "removed")
        .when(col("before.digest") == col("after.digest"), "same")
        .otherwise("changed")
    )
    is_reordered = col("before.event_seq") != col("after.event_seq")
    return (
        before.alias("before")
        .join(after.alias("after"), SITE_EVENT_KEY, "full")
        .select(
            *SITE_EVENT_KEY,
            change_type.alias("change"),
            coalesce("before.rows", lit(0)).alias("rows_before"),
            ((change_type != "same") | is_reordered).alias("outdated"),
        )
    )


def ingest_resume(
    spark: SparkSession, tables_dir: str, stop_season: int = FIRST_TEST_SEASON
) -> DataFrame:
    """Simulate failure recovery: interrupt a backfill between a load's two writes, resume, and count rows per event."""
    tables = Tables(spark, tables_dir)
    store = Store.fresh(spark, "backfill")

    def stop_after_quali_write(seasons: tuple[int, ...], kind: str) -> None:
        if stop_season in seasons and kind == QUALI:
            raise BackfillStopped

    with suppress(BackfillStopped):
        run_backfill(
            tables.sites, tables.fetches, store, on_write=stop_after_quali_write
        )
    return (
        ingested_rows(run_backfill(tables.sites, tables.fetches, store))
        .groupBy(*SITE_EVENT_KEY, "event_seq")
        .agg(*(count_if(col("kind") == kind).alias(f"{kind}_rows") for kind in KINDS))
    )


def refresh_ingested_results(
    spark: SparkSession, tables_dir: str, second_crawl_start: str = SECOND_CRAWL_START
) -> DataFrame:
    """Load the first crawl, merge fetches from ``second_crawl_start`` onward, and report the changes per event."""
    tables = Tables(spark, tables_dir)
    store = Store.fresh(spark, "crawl-merge")
    is_first_crawl = col("fetched_at") < lit(second_crawl_start).cast("timestamp_ntz")
    run_crawl_merge(tables.sites, tables.fetches.filter(is_first_crawl), store)
    changes = run_crawl_merge(
        tables.sites, tables.fetches.filter(~is_first_crawl), store
    )
    row_counts = (
        ingested_rows(store.snapshot())
        .groupBy(*SITE_EVENT_KEY)
        .agg(count("*").alias("rows_after"))
    )
    return changes.join(row_counts, SITE_EVENT_KEY, "left").fillna(0, "rows_after")
