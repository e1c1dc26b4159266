"""Parse stored fetches into current pages, season calendars and result rows.

Pages are parsed in the tasks that read them, so only the extracted fields are shuffled, never the HTML.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
)

from formline.functions import text, urls
from formline.functions.markup import Each, Selector, extract_fields
from formline.operators.groups import last_per_key
from formline.rules import QUALI, RACE, RESULT_FIELDS
from formline.sources.scratch import materialize
from formline.sources.tables import repartition_for_parsing

ACCEPTED_STATUS = 200
FETCH_ORDER = ["fetched_at", "fetch_id"]
CALENDAR_COLUMNS = ["site_id", "season", "event_seq", "race"]

# Fields that can be extracted from a results table.
CELL_FIELDS = ("cells",)
LINK_FIELDS = ("link_texts", "hrefs")
ROW_WIDTH_FIELDS = ("row_widths",)

DRIVER_CELL_INDEX = RESULT_FIELDS[RACE].index("driver")


@dataclass(frozen=True)
class SiteMarkup:
    """CSS classes that identify a site's results table and its event links."""

    table_class: str = "res-table res-table-filled wide"
    link_class: str = "event-link plain hover:accent"

    def results_table(self, html: Column, field_names: tuple[str, ...]) -> Column:
        """Extract ``field_names`` from a page's results table as a struct, or null if there is no table."""
        field_specs = {
            "cells": Each(Selector("p")),
            "row_widths": Each(Selector("tr"), count="p"),
            **build_link_fields(Selector("a", self.link_class)),
        }
        return extract_fields(
            html,
            Selector("table", self.table_class),
            **{name: field_specs[name] for name in field_names},
        )


DEFAULT_MARKUP = SiteMarkup()
# CSS classes used on the results pages of the grand-prix world championship.
GRAND_PRIX_MARKUP = SiteMarkup(
    table_class="f1-table f1-table-with-data w-full",
    link_class="underline underline-offset-normal decoration-1 decoration-greyLight hover:decoration-brand-primary",
)
MARKUP_PRESETS = {"default": DEFAULT_MARKUP, "grand-prix": GRAND_PRIX_MARKUP}


def build_link_fields(link_selector: Selector) -> dict[str, Each]:
    return {
        "link_texts": Each(link_selector),
        "hrefs": Each(link_selector, attribute="href"),
    }


def is_accepted() -> Column:
    return col("http_status").eqNullSafe(ACCEPTED_STATUS)


def parse_fetches(
    fetches: DataFrame,
    field_names: tuple[str, ...],
    markup: SiteMarkup = DEFAULT_MARKUP,
) -> DataFrame:
    """Replace each fetch's HTML with ``has_table`` and the requested table fields (null for failed fetches)."""
    table = markup.results_table(when(is_accepted(), col("html")), field_names)
    metadata_columns = ["url", *FETCH_ORDER, "http_status"]
    return (
        repartition_for_parsing(fetches)
        .select(*metadata_columns, table.alias("table"))
        .select(
            *metadata_columns, col("table").isNotNull().alias("has_table"), "table.*"
        )
    )


def get_latest_accepted_fetches(parsed_fetches: DataFrame) -> DataFrame:
    """Return the latest accepted fetch for each URL, ignoring any later failed fetches."""
    return last_per_key(parsed_fetches.filter(is_accepted()), ["url"], *FETCH_ORDER)


def get_newer_pages(accepted_fetches: DataFrame, known_fetches: DataFrame) -> DataFrame:
    """Return the latest accepted fetch for each URL, unless ``known_fetches`` has the same or a later one."""
    known_keys = known_fetches.select("url", *FETCH_ORDER, lit(True).alias("is_known"))
    latest = last_per_key(
        accepted_fetches.unionByName(known_keys, allowMissingColumns=True),
        ["url"],
        *FETCH_ORDER,
        "is_known",
    )
    return latest.filter(col("is_known").isNull()).drop("is_known")


def parse_current_pages(
    fetches: DataFrame,
    field_names: tuple[str, ...],
    markup: SiteMarkup = DEFAULT_MARKUP,
) -> DataFrame:
    """Return the parsed current page for each URL, materialized to avoid reparsing on reuse."""
    return materialize(
        get_latest_accepted_fetches(
            parse_fetches(fetches.filter(is_accepted()), field_names, markup)
        )
    )


def filter_index_fetches(fetches: DataFrame) -> DataFrame:
    """Filter to fetches whose URL looks like a season index."""
    return fetches.filter(col("url").endswith(f"/{urls.INDEX_PAGE}"))


def filter_season_fetches(fetches: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Filter to fetches with one of ``seasons`` as a URL path segment, to avoid parsing other pages."""
    return fetches.filter(col("url").rlike(f"/(?:{'|'.join(map(str, seasons))})/"))


def build_season_indexes(sites: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Build the index page URL for every site and season."""
    site_seasons = sites.withColumn(
        "season", explode(lit(list(seasons)).cast("array<int>"))
    )
    return site_seasons.withColumn(
        "index_url", urls.index_url(col("base_url"), col("season"))
    )


def explode_page_links(pages: DataFrame, page_key: list[str]) -> DataFrame:
    """Explode the ``LINK_FIELDS`` arrays into one row per link, with its zero-based position in ``place``."""
    links = pages.select(
        *page_key, posexplode(arrays_zip(*LINK_FIELDS)).alias("place", "link")
    )
    return links.select(
        *page_key,
        "place",
        col("link.link_texts").alias("text"),
        col("link.hrefs").alias("href"),
    )


def get_deduplicated_links(pages: DataFrame, page_key: list[str]) -> DataFrame:
    """Deduplicate links by page and link text, keeping the first position and the last href."""
    return (
        explode_page_links(pages, page_key)
        .withColumn("link_text", text.stripped(col("text")))
        .filter(col("href").isNotNull() & (col("link_text") != ""))
        .groupBy(*page_key, "link_text")
        .agg(F.min("place").alias("first_place"), max_by("href", "place").alias("href"))
        .withColumn(
            "link_no",
            row_number().over(Window.partitionBy(*page_key).orderBy("first_place")),
        )
        .select(*page_key, "link_no", "link_text", "href")
    )


def calendar(sites: DataFrame, pages: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Return the events listed on each season's current index page, with their sequence numbers and page URLs."""
    return extract_listed_events(build_season_indexes(sites, seasons), pages)


def extract_listed_events(indexes: DataFrame, pages: DataFrame) -> DataFrame:
    """Build the ``calendar`` for a subset of the rows from ``build_season_indexes``."""
    indexes = indexes.join(
        filter_index_fetches(pages).select(col("url").alias("index_url"), *LINK_FIELDS),
        "index_url",
    )
    race_url = urls.build_season_url(col("base_url"), col("season"), col("href"))
    return get_deduplicated_links(indexes, ["site_id", "base_url", "season"]).select(
        "site_id",
        "season",
        col("link_text").alias("race"),
        col("link_no").alias("event_seq"),
        race_url.alias("race_url"),
        urls.quali_url(race_url, col("season")).alias("quali_url"),
    )


def explode_event_urls(events: DataFrame) -> DataFrame:
    """Unpivot a calendar into one row per page, with ``kind`` and ``url`` columns."""
    return events.selectExpr(
        *CALENDAR_COLUMNS,
        f"stack(2, '{QUALI}', quali_url, '{RACE}', race_url) AS (kind, url)",
    )


def with_page_cells(events: DataFrame, pages: DataFrame, kind: str) -> DataFrame:
    """Add ``<kind>_cells``, dropping events whose page of this kind is missing or has no results table."""
    url_column = f"{kind}_url"
    page_cells = pages.filter("has_table").select(
        col("url").alias(url_column), col("cells").alias(f"{kind}_cells")
    )
    # Force a sort-merge join: pages compress so well that Spark might otherwise broadcast them.
    return events.join(page_cells.hint("merge"), url_column).drop(url_column)


def get_complete_events(
    events: DataFrame, pages: DataFrame, race_pages: DataFrame | None = None
) -> DataFrame:
    """Return the events with both a qualifying and a race table, so that none appears in only one result table.

    Pass ``race_pages`` separately where possible to avoid shuffling every page in both joins.
    """
    return with_page_cells(
        with_page_cells(events, pages, QUALI),
        pages if race_pages is None else race_pages,
        RACE,
    )


def drop_header_cells(cells: Column | str, width: Column | int) -> Column:
    """Return the cells after the header row."""
    return F.slice(cells, width + 1, size(cells))


def data_row_count(cell_count: Column, width: Column | int) -> Column:
    """Return the number of complete rows after the header."""
    return greatest(floor(cell_count / width).cast("int") - 1, lit(0))


def split_cells_into_rows(
    pages: DataFrame, cells_column: str, width: Column | int, keep_columns: list[str]
) -> DataFrame:
    """Split the cells after the header into rows of ``width`` cells, as ``row_no`` and ``cells``.

    An incomplete last row is dropped. Rows are split by cell count alone, so a missing cell shifts every later value.
    """
    row_count = data_row_count(size(cells_column), width)
    rows = transform(
        sequence(lit(1), row_count),
        lambda row_no: F.slice(cells_column, row_no * width + 1, width),
    )
    exploded = pages.select(
        *keep_columns, posexplode(when(row_count > 0, rows)).alias("row_no", "cells")
    )
    return exploded.withColumn("row_no", col("row_no") + 1)


def normalize_cells(cells: Column, width: Column | int) -> Column:
    """Normalize spaces and strip the code from driver names. ``cells`` must hold complete rows."""

    def normalize_cell(cell: Column, index: Column) -> Column:
        return text.plain_spaces(
            when(
                index % width == DRIVER_CELL_INDEX, text.without_name_code(cell)
            ).otherwise(cell)
        )

    return transform(cells, normalize_cell)


def result_rows(
    pages: DataFrame, cells_column: str, kind: str, keep_columns: list[str]
) -> DataFrame:
    """Return result rows of one kind as named columns, normalized as in ``normalize_cells``. Empty cells are null."""
    fields = RESULT_FIELDS[kind]
    values = [col("cells")[index] for index in range(len(fields))]
    values[DRIVER_CELL_INDEX] = text.without_name_code(values[DRIVER_CELL_INDEX])
    columns = (
        when(cell != "", text.plain_spaces(cell)).alias(name)
        for name, cell in zip(fields, values)
    )
    return split_cells_into_rows(pages, cells_column, len(fields), keep_columns).select(
        *keep_columns, "row_no", *columns
    )


def extract_result_rows(events: DataFrame, kind: str) -> DataFrame:
    """Extract the result table of one kind from the output of ``get_complete_events``."""
    return result_rows(events, f"{kind}_cells", kind, CALENDAR_COLUMNS)


def find_unusable_pages(
    indexes: DataFrame, events: DataFrame, fetches: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return every unusable page from ``build_season_indexes`` and its ``calendar``, with the reason."""
    page_key = ["site_id", "season", "kind", "url"]
    indexes = indexes.withColumns({"kind": lit("index"), "url": col("index_url")})
    required_pages = indexes.select(*page_key).unionByName(
        explode_event_urls(events).select(*page_key).distinct()
    )
    fetch_stats = (
        fetches.select("url", *FETCH_ORDER, "http_status")
        .distinct()
        .unionByName(pages.select("url", "has_table"), allowMissingColumns=True)
        .groupBy("url")
        .agg(
            count("fetch_id").alias("attempts"),
            max_by("http_status", struct(*FETCH_ORDER)).alias("last_status"),
            F.max("has_table").alias("has_table"),
        )
    )
    reason = (
        when(col("attempts").isNull(), "not_fetched")
        .when(col("has_table").isNull(), "bad_status")
        .otherwise("no_table")
    )
    return (
        required_pages.join(fetch_stats, "url", "left")
        .filter("has_table IS NOT TRUE")
        .select(
            *page_key,
            reason.alias("reason"),
            coalesce("attempts", lit(0)).alias("attempts"),
            "last_status",
        )
    )
