"""Line-level deduplication: lines found on many distinct sites are removed from all documents as boilerplate.

Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches merge during aggregation, so even
the most frequent line costs one bounded sketch per task. Exact counts are computed only for lines whose estimate
is too close to the threshold to be reliable. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from formline.llm.runtime import stored

MIN_SITES = 10
SKETCH_BITS = 12

# Estimates at least this many standard errors from the threshold need no exact count.
_SKETCH_MARGIN_STD_ERRORS = 6
_TRIM_CHARS = " \t\r\x0b\x0c"


def _text_key(text: Column) -> Column:
    return unhex(md5(text))


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return ``text_key``, ``site``, ``place`` (0-based index) and ``line_hash`` (after trimming) per non-blank line."""
    texts = docs.select(
        _text_key(col("text")).alias("text_key"),
        col(site_col).cast("string").alias("site"),
        "text",
    )
    lines = texts.select(
        "text_key", "site", posexplode(split("text", "\n")).alias("place", "line")
    )
    trimmed = btrim("line", lit(_TRIM_CHARS))
    return lines.filter(trimmed != "").select(
        "text_key", "site", "place", xxhash64(trimmed).alias("line_hash")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` found on at least ``min_sites`` sites, its ``sites`` count and an ``exact`` flag."""
    margin = max(
        1.0, min_sites * _SKETCH_MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    )
    line_sites = lines.filter(col("site").isNotNull()).select("line_hash", "site")
    # Hash the site first because the sketch ignores empty strings.
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    n_sites = col("sites")
    candidates = stored(
        line_sites.groupBy("line_hash")
        .agg(estimate.alias("sites"))
        .filter(n_sites >= min_sites - margin)
    )

    borderline = line_sites.join(
        candidates.filter(n_sites < min_sites + margin), "line_hash", "semi"
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        count_distinct("site").alias("sites")
    )
    above_margin = candidates.filter(n_sites >= min_sites + margin).withColumn(
        "exact", lit(False)
    )
    return above_margin.unionByName(
        exact_counts.filter(n_sites >= min_sites).withColumn("exact", lit(True))
    )


def _strip_boilerplate_lines(
    docs: DataFrame, min_sites: int, site_col: str, sketch_bits: int
) -> DataFrame:
    """Return each input ``row`` as a struct, with its cleaned ``text``, ``n_lines`` and ``n_removed_lines``."""
    lines = stored(hash_lines(docs, site_col))
    boilerplate_hashes = stored(find_boilerplate_lines(lines, min_sites, sketch_bits))
    boilerplate_lines = lines.join(boilerplate_hashes, "line_hash", "semi")
    indices_to_remove = stored(
        boilerplate_lines.groupBy("text_key").agg(collect_set("place").alias("places"))
    )

    keyed_docs = docs.select(
        struct("*").alias("row"), _text_key(col("text")).alias("text_key")
    )
    joined = keyed_docs.join(indices_to_remove, "text_key", "left").withColumn(
        "lines", split("row.text", "\n")
    )
    indices_to_keep = array_except(sequence(lit(0), array_size("lines") - 1), "places")
    cleaned_text = array_join(
        transform(indices_to_keep, lambda index: col("lines")[index]), "\n"
    )
    return joined.select(
        "row",
        when(col("places").isNull(), col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("bigint").alias("n_lines"),
        coalesce(array_size("places"), lit(0)).cast("bigint").alias("n_removed_lines"),
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites. Return ``doc_id``, the cleaned ``text`` and line counts.

    ``n_lines`` is the original line count and ``n_removed_lines`` the number removed. Lines are split on LF and
    trimmed for comparison. Blank lines are kept, and repeats within a site count only once. Null text stays null
    and has zero lines. Null sites are excluded from site counts, but their documents are still cleaned.
    Duplicate rows and rows with null ids are kept and cleaned like any other. Empty input returns no rows.
    """
    return _strip_boilerplate_lines(docs, min_sites, site_col, sketch_bits).select(
        "row.doc_id", "text", "n_lines", "n_removed_lines"
    )


def drop_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Clean ``docs`` as in ``remove_boilerplate`` and drop rows that become blank as a result.

    ``n_chars`` is recomputed if present. All other columns are unchanged.
    """
    # Pass rows through a generator so Spark does not recompute the cleaned text for the filter.
    cleaned = _strip_boilerplate_lines(docs, min_sites, site_col, sketch_bits).select(
        inline(array(struct("*")))
    )
    filtered = cleaned.filter((col("n_removed_lines") == 0) | col("text").rlike(r"\S"))
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return filtered.select(
        *(updated_cols.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )
