"""Page store jobs: cell parsing, layout validation, revision history and generic web page extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    count,
    desc,
    lag,
    lit,
    nullif,
    posexplode,
    sha2,
    size,
    to_json,
    transform,
    unhex,
    when,
)

from formline.functions import text, urls, values
from formline.functions.markup import Each, Selector, extract_fields
from formline.operators import pages as page_ops
from formline.operators.groups import Groups
from formline.operators.pages import (
    CELL_FIELDS,
    DEFAULT_MARKUP,
    FETCH_ORDER,
    LINK_FIELDS,
    ROW_WIDTH_FIELDS,
    SiteMarkup,
)
from formline.rules import ALL_SEASONS, RACE
from formline.sources.scratch import materialize
from formline.sources.store import Store
from formline.sources.tables import Tables, repartition_for_parsing


def run_page_parse(
    fetches: DataFrame, store: Store, markup: SiteMarkup = DEFAULT_MARKUP
) -> DataFrame:
    """Publish the raw cells from each URL's latest accepted fetch to ``page_cells``."""
    parsed = page_ops.parse_fetches(
        fetches.filter(page_ops.is_accepted()), CELL_FIELDS, markup
    )
    pages = page_ops.get_latest_accepted_fetches(parsed).select(
        "url", "fetch_id", "has_table", "cells"
    )
    return store.publish(page_cells=pages).read("page_cells")


def result_page_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every stored page once so that downstream jobs do not need the HTML."""
    return run_page_parse(
        Tables(spark, tables_dir).fetches, Store.fresh(spark, "page-cells")
    )


def page_layout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each result page's table rows against the column count that positional parsing expects."""
    tables = Tables(spark, tables_dir)
    parsed = page_ops.parse_fetches(
        tables.fetches.filter(page_ops.is_accepted()),
        CELL_FIELDS + LINK_FIELDS + ROW_WIDTH_FIELDS,
    )
    pages = materialize(
        page_ops.get_latest_accepted_fetches(
            parsed.withColumn("cell_count", size("cells")).drop("cells")
        )
    )
    expected_width = when(col("kind") == RACE, urls.RACE_COLUMN_COUNT).otherwise(
        urls.get_quali_layout(col("season"))["width"]
    )
    mismatch_flags = transform(
        "row_widths", lambda row_width: row_width != col("width")
    )
    return (
        page_ops.explode_event_urls(page_ops.calendar(tables.sites, pages, ALL_SEASONS))
        .join(pages.filter("has_table"), "url")
        .withColumn("width", expected_width)
        .select(
            "site_id",
            "season",
            "race",
            "kind",
            "width",
            "cell_count",
            page_ops.data_row_count(col("cell_count"), col("width")).alias("data_rows"),
            (col("cell_count") % col("width")).alias("leftover_cells"),
            size(array_remove(mismatch_flags, False)).alias("odd_rows"),
            nullif(array_position(mismatch_flags, True), lit(0))
            .cast("int")
            .alias("first_odd_row"),
        )
    )


def page_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the version history (SCD Type 2) of each page's results, ignoring markup-only changes."""
    parsed = page_ops.parse_fetches(
        Tables(spark, tables_dir).fetches.filter(page_ops.is_accepted()), CELL_FIELDS
    )
    digest = unhex(sha2(to_json("cells"), 256))
    fetches = materialize(
        parsed.filter("has_table")
        .select(
            "url",
            *FETCH_ORDER,
            digest.alias("digest"),
            size("cells").alias("cell_count")
        )
        .distinct()
    )
    by_url = Groups.of(fetches, "url")
    flagged_fetches = by_url.look_back(
        fetches,
        FETCH_ORDER,
        1,
        lambda window: {
            "is_new": values.flag(~lag("digest").over(window).eqNullSafe(col("digest")))
        },
    )
    versions = (
        by_url.prior_sums(
            by_url.settled(flagged_fetches),
            FETCH_ORDER,
            {"earlier_versions": col("is_new")},
        )
        .groupBy(
            "url",
            (col("earlier_versions") + col("is_new")).cast("int").alias("version_no"),
        )
        .agg(
            F.min("fetched_at").alias("valid_from"),
            count("*").alias("fetches"),
            F.min("cell_count").alias("cell_count"),
        )
    )
    version_history = by_url.look_back(
        by_url.settled(versions),
        [desc("version_no")],
        1,
        lambda window: {"valid_to": lag("valid_from").over(window)},
    )
    return version_history.select(
        "url", "version_no", "valid_from", "valid_to", "fetches", "cell_count"
    )


def web_page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the links with anchor text from each web page's first ``nav`` element, in document order."""
    nav_fields = extract_fields(
        col("html"), Selector("nav"), **page_ops.build_link_fields(Selector("a"))
    )
    pages = repartition_for_parsing(Tables(spark, tables_dir).web_pages).select(
        "page_id", nav_fields.alias("nav")
    )
    return page_ops.get_deduplicated_links(
        pages.select("page_id", "nav.*"), ["page_id"]
    )


def web_page_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the text of every paragraph in each web page's first ``article`` element."""
    article_fields = extract_fields(
        col("html"), Selector("article"), paragraphs=Each(Selector("p"))
    )
    return (
        repartition_for_parsing(Tables(spark, tables_dir).web_pages)
        .select("page_id", article_fields.alias("article"))
        .select("page_id", posexplode("article.paragraphs").alias("place", "text"))
        .select(
            "page_id",
            (col("place") + 1).alias("paragraph_no"),
            text.plain_spaces(col("text")).alias("paragraph"),
        )
    )
