"""Streaming jobs that extract race rows and health metrics from a running crawl."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, hour, timestamp_add, when
from pyspark.sql.streaming import DataStreamWriter

from formline.functions.urls import RACE_PAGE
from formline.operators import pages as page_ops
from formline.operators.merge import stored_matches
from formline.operators.pages import (
    CELL_FIELDS,
    DEFAULT_MARKUP,
    FETCH_ORDER,
    SiteMarkup,
)
from formline.rules import RACE, RESULT_FIELDS
from formline.session import run_in_parallel
from formline.sources.scratch import materialize
from formline.sources.store import Load, Store
from formline.sources.tables import Tables
from formline.streaming.runner import build_update_writer, build_store_writer, replay

THROTTLED_STATUS = 429


def race_pages_job(
    fetches: DataFrame, store: Store, markup: SiteMarkup = DEFAULT_MARKUP
) -> DataStreamWriter:
    """Maintain ``race_rows`` with the rows from each race page's latest accepted fetch.

    ``page_versions`` tracks that fetch per URL, so older fetches that arrive late are ignored.
    Failed fetches and pages without a results table are written to ``page_rejects``.
    """

    def upsert_race_rows(parsed: DataFrame, load: Load) -> None:
        accepted = parsed.filter(page_ops.is_accepted()).select(
            "url", *FETCH_ORDER, "cells"
        )
        stored_versions = stored_matches(
            load, "page_versions", accepted.select("url", *FETCH_ORDER), ["url"]
        )
        newer_pages = materialize(page_ops.get_newer_pages(accepted, stored_versions))
        rows = page_ops.result_rows(newer_pages, "cells", RACE, ["url", "fetch_id"])
        load.replace_keys("race_rows", ["url"], rows, clear=newer_pages)
        load.replace_keys(
            "page_versions", ["url"], newer_pages.select(*stored_versions.columns)
        )

    def upsert_rejects(parsed: DataFrame, load: Load) -> None:
        reason = (
            when(page_ops.is_accepted(), "no_table")
            .otherwise("bad_status")
            .alias("reason")
        )
        rejects = (
            parsed.filter(~col("has_table"))
            .select("url", *FETCH_ORDER, "http_status", reason)
            .distinct()
        )
        load.replace_keys("page_rejects", ["fetch_id"], rejects)

    def process_batch(batch: DataFrame, load: Load) -> None:
        parsed = materialize(page_ops.parse_fetches(batch, CELL_FIELDS, markup))
        run_in_parallel(
            store.spark,
            [
                partial(upsert_race_rows, parsed, load),
                partial(upsert_rejects, parsed, load),
            ],
        )

    return build_store_writer(
        fetches.filter(col("url").contains(RACE_PAGE)), store, process_batch
    )


def fetch_health_job(fetches: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain outcome counts per host and hour in ``fetch_health``, deduplicating by ``fetch_id``."""
    status = col("http_status")
    fetched_at = col("fetched_at")
    # Avoid date_trunc: it converts through the session time zone, where DST can skip an hour.
    hour_start = timestamp_add(
        "HOUR", hour(fetched_at), fetched_at.cast("date").cast("timestamp_ntz")
    )
    counts = (
        fetches.select("fetch_id", "host_name", hour_start.alias("hour_start"), status)
        .dropDuplicates(["fetch_id"])
        .groupBy("host_name", "hour_start")
        .agg(
            count("*").alias("fetches"),
            count_if(page_ops.is_accepted()).alias("accepted"),
            count_if(status == THROTTLED_STATUS).alias("throttled"),
            count_if(status.isNull()).alias("unanswered"),
            count_if(~status.isin(page_ops.ACCEPTED_STATUS, THROTTLED_STATUS)).alias(
                "failed"
            ),
        )
    )

    def process_batch(updates: DataFrame, load: Load) -> None:
        load.replace_keys("fetch_health", ["host_name", "hour_start"], updates)

    return build_update_writer(counts, store, process_batch)


def stream_race_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all fetches as a stream and return the final race rows."""
    store = Store.fresh(spark, "race-pages")
    replay(
        Tables(spark, tables_dir),
        ["page_fetches"],
        partial(race_pages_job, store=store),
    )
    return store.read("race_rows").select(
        "url", "row_no", "fetch_id", *RESULT_FIELDS[RACE]
    )


def stream_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all fetches as a stream and return the outcome counts per host and hour."""
    store = Store.fresh(spark, "fetch-health")
    replay(
        Tables(spark, tables_dir),
        ["page_fetches"],
        partial(fetch_health_job, store=store),
    )
    return store.read("fetch_health")
