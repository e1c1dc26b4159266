"""Ingestion stages: build page URLs, extract links and table cells, and assemble result rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, posexplode

from formline.functions import text, urls
from formline.operators import pages as page_ops
from formline.operators.pages import (
    CALENDAR_COLUMNS,
    CELL_FIELDS,
    LINK_FIELDS,
    ROW_WIDTH_FIELDS,
)
from formline.plans.ingest import season_calendar
from formline.rules import ALL_SEASONS, RACE, SEASONS
from formline.sources.tables import Tables


def _parse_latest_pages(fetches: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    return page_ops.get_latest_accepted_fetches(page_ops.parse_fetches(fetches, fields))


def _parse_race_pages(tables: Tables) -> DataFrame:
    return _parse_latest_pages(
        tables.fetches.filter(col("url").contains(urls.RACE_PAGE)), CELL_FIELDS
    )


def season_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the index page URL to ingest for each site and season."""
    return page_ops.build_season_indexes(Tables(spark, tables_dir).sites, SEASONS).drop(
        "base_url"
    )


def era_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the expected qualifying page name and column count for each site and season."""
    seasons = page_ops.build_season_indexes(
        Tables(spark, tables_dir).sites, ALL_SEASONS
    )
    return seasons.withColumn("era", urls.get_quali_layout(col("season"))).select(
        "site_id", "season", "era.*"
    )


def page_status_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each fetch as accepted only if its HTTP status is 200."""
    fetches = Tables(spark, tables_dir).fetches
    return fetches.select(
        "fetch_id", "url", "http_status", page_ops.is_accepted().alias("accepted")
    ).distinct()


def html_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether the latest version of each page has a results table, and the table's row count."""
    pages = _parse_latest_pages(Tables(spark, tables_dir).fetches, ROW_WIDTH_FIELDS)
    return pages.select(
        "url", "fetch_id", "has_table", array_size("row_widths").alias("table_rows")
    )


def html_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the raw event links from the latest version of each index page."""
    return page_ops.explode_page_links(
        _parse_latest_pages(
            page_ops.filter_index_fetches(Tables(spark, tables_dir).fetches),
            LINK_FIELDS,
        ),
        ["url"],
    )


def trim_link_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the race name by trimming whitespace from each link's text."""
    return html_links(spark, tables_dir).select(
        "url", "place", "text", text.stripped(col("text")).alias("race")
    )


def dedupe_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate links by index page and name, keeping the last href and the first position."""
    return page_ops.get_deduplicated_links(
        _parse_latest_pages(
            page_ops.filter_index_fetches(Tables(spark, tables_dir).fetches),
            LINK_FIELDS,
        ),
        ["url"],
    )


def build_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the full race URL from each index link's href."""
    seasons = page_ops.build_season_indexes(
        Tables(spark, tables_dir).sites, ALL_SEASONS
    )
    race_url = urls.build_season_url(col("base_url"), col("season"), col("href")).alias(
        "race_url"
    )
    links = seasons.join(html_links(spark, tables_dir), col("index_url") == col("url"))
    return links.select("site_id", "season", "place", "href", race_url)


def sibling_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each race page URL with the corresponding qualifying page URL."""
    return season_calendar(spark, tables_dir).select("race_url", "quali_url").distinct()


def join_links_to_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join each event's race and qualifying URLs to their stored fetches, with nulls if unmatched."""
    tables = Tables(spark, tables_dir)
    pages = page_ops.parse_current_pages(tables.fetches, LINK_FIELDS)
    event_pages = page_ops.explode_event_urls(
        page_ops.calendar(tables.sites, pages, SEASONS)
    ).join(pages, "url", "left")
    return event_pages.select(*CALENDAR_COLUMNS, "kind", "url", "fetch_id", "has_table")


def html_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the cells from the latest version of each page, indexed from 0 in document order."""
    return _parse_latest_pages(Tables(spark, tables_dir).fetches, CELL_FIELDS).select(
        "url", posexplode("cells").alias("place", "cell")
    )


def normalize_nbsp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a copy of each cell with non-breaking spaces replaced by regular spaces."""
    return html_cells(spark, tables_dir).withColumn(
        "plain", text.plain_spaces(col("cell"))
    )


def skip_header_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the header cells from each race page."""
    pages = _parse_race_pages(Tables(spark, tables_dir)).filter("has_table")
    return pages.select(
        "url",
        page_ops.drop_header_cells("cells", urls.RACE_COLUMN_COUNT).alias("cells"),
    )


def cells_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the raw cells of each race page into rows."""
    return page_ops.split_cells_into_rows(
        _parse_race_pages(Tables(spark, tables_dir)),
        "cells",
        urls.RACE_COLUMN_COUNT,
        ["url"],
    )


def strip_code_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip the three-letter code from the driver name in each race row."""
    driver_cell = col("cells")[page_ops.DRIVER_CELL_INDEX]
    rows = cells_to_rows(spark, tables_dir)
    return rows.select(
        "url",
        "row_no",
        driver_cell.alias("cell"),
        text.without_name_code(driver_cell).alias("name"),
    )


def tag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag the rows of each linked race page with their event, even if the qualifying page is missing."""
    tables = Tables(spark, tables_dir)
    pages = page_ops.parse_current_pages(tables.fetches, CELL_FIELDS + LINK_FIELDS)
    events = page_ops.calendar(tables.sites, pages, SEASONS)
    return page_ops.extract_result_rows(
        page_ops.with_page_cells(events, pages, RACE), RACE
    )
