"""Pick each event's predicted winner by score and compute hit rates."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, struct, try_divide

from formline.operators.sieve import bloom_left_join
from formline.sources.scratch import materialize
from formline.sources.shipping import ship_library


def min_by_score(score: Column | str, *columns: str) -> Column:
    """Aggregate to a struct of ``columns`` from the lowest-scoring row, breaking ties by lowest ``row_id``."""
    return min_by(struct(*columns), struct(score, "row_id"))


def get_top_picks(
    scored_entries: DataFrame,
    score: Column | str = "score",
    by: Sequence[str] = (),
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per event and ``by`` group, with the entry count (``scored``) and the top pick's result."""
    pick = min_by_score(score, "row_id", "position_race").alias("pick")
    events = scored_entries.groupBy("race_number", *by).agg(
        count("*").alias("scored"), pick, *extra_aggs
    )
    return events.select("*", "pick.*").drop("pick")


def _compute_running_picks(event: pa.RecordBatch, first_tree: int) -> pa.RecordBatch:
    """For each tree, return the event's first entry with the lowest running mean and the event's total squared error."""
    predictions = event["predictions"].flatten().to_numpy().reshape(len(event), -1)
    running_sums = np.column_stack([event["earlier"].to_numpy(), predictions]).cumsum(
        axis=1
    )[:, 1:]
    tree_ids = first_tree + np.arange(running_sums.shape[1])
    scores = running_sums / (tree_ids + 1)
    pick_indices = running_sums.argmin(axis=0)
    squared_errors = ((scores - event["position_race"].to_numpy()[:, None]) ** 2).sum(
        axis=0
    )
    metrics = {
        "tree": tree_ids,
        "score": scores.min(axis=0),
        "rows": np.full(len(tree_ids), len(event)),
        "error": squared_errors,
    }
    return pa.record_batch(
        {name: event[name].take(pick_indices) for name in event.column_names[:-2]}
        | metrics
    )


def get_running_mean_picks(tree_predictions: DataFrame, first_tree: int) -> DataFrame:
    """Like ``get_top_picks``, but per ``tree``, scored by the running mean of ``predictions``, with ``squared_error``.

    The predictions start at ``first_tree``, and ``earlier`` holds the sum of the preceding trees' predictions.
    Each batch emits only its best entry per event and tree, so individual scores are never exploded into rows.
    The predictions are not shuffled; this is most efficient when an event's entries are already co-located.
    """

    def compute_batch_picks(batches):
        for unsorted_batch in batches:
            batch = unsorted_batch.sort_by(
                [("race_number", "ascending"), ("row_id", "ascending")]
            )
            _, event_offsets = np.unique(
                batch["race_number"].to_numpy(), return_index=True
            )
            for start, end in pairwise([*event_offsets, len(batch)]):
                yield _compute_running_picks(batch[start:end], first_tree)

    ship_library(tree_predictions.sparkSession)
    entry_schema = tree_predictions.select(
        "race_number", "row_id", "position_race"
    ).schema
    entries = tree_predictions.select(*entry_schema.names, "earlier", "predictions")
    batch_picks = entries.mapInArrow(
        compute_batch_picks,
        f"{entry_schema.toDDL()}, tree bigint, score double, rows bigint, error double",
    )
    totals = F.sum("rows").alias("scored"), F.sum("error").alias("squared_error")
    pick = min_by_score("score", "position_race")["position_race"].alias(
        "position_race"
    )
    return batch_picks.groupBy("race_number", "tree").agg(*totals, pick)


def with_pick_flag(
    scored_entries: DataFrame,
    score: Column | str = "score",
    event_key: Sequence[str] = ("race_number",),
) -> DataFrame:
    """Add ``is_pick``, which is true for one row per event. Scans ``scored_entries`` three times."""
    picks = scored_entries.groupBy(*event_key).agg(
        min_by_score(score, "row_id").alias("pick")
    )
    flags = materialize(picks.select("pick.row_id", lit(True).alias("is_pick")))
    return bloom_left_join(scored_entries, flags, ["row_id"]).fillna(False, "is_pick")


def is_hit() -> Column:
    return col("position_race") == 1


def event_span() -> Column:
    """Aggregate to the number of events from the first to the last, including skipped events."""
    return F.max("race_number") - F.min("race_number") + 1


def hit_rates(picks: DataFrame, by: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Aggregate picks. ``hit_rate`` counts skipped events within the span as misses; ``hit_share`` excludes them."""
    counts = picks.groupBy(*by).agg(
        count("*").alias("events"),
        event_span().alias("event_span"),
        count_if(is_hit()).alias("hits"),
        *extra_aggs,
    )
    return counts.withColumns(
        {
            "hit_rate": try_divide("hits", "event_span"),
            "hit_share": try_divide("hits", "events"),
        }
    )
