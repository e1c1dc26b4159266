"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets are first collapsed into one node. Nodes that share a band go into the same
bucket. Candidate pairs are generated in three passes, each followed by verification and regrouping:

1. each node with its buckets' leaders (minimum node ids), which connects a duplicate group with one edge per member;
2. in buckets that still span multiple groups, each node with its best candidate in another group;
3. all remaining cross-group pairs in each bucket.

Passes 2 and 3 run on bounded tiles and prune pairs using a bound with no false negatives. As a result, no bucket
is truncated or collected into a single task, and pairs within a group are never enumerated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from formline.llm import superminhash
from formline.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    matrix_to_list_array,
    mix64,
    row_sums,
    to_struct_array,
)
from formline.llm.components import connected_components
from formline.llm.runtime import (
    select_id_and_text,
    map_batches,
    map_column,
    stored,
    materialize_and_clean_up,
    iter_text_chunks,
    text_or_empty,
)
from formline.llm.words import build_shingle_sets

_SKETCH_SCHEMA = (
    "digest binary, n_shingles bigint, buckets array<bigint>, bitmap binary"
)
_EDGES_SCHEMA = "node bigint, partner bigint"
# A node occupies one slot in a tile, plus one more per this many shingles.
_SHINGLES_PER_PLACE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Two documents match if their word shingles have a Jaccard similarity of at least ``percent``.

    With the default bands, the probability that a pair shares no bucket is three in a million at exactly 80%
    similarity, and under one in a hundred million at 85%. ``tile_side`` only limits per-task memory.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    tile_side: int = 512

    def reached(self, total_sizes: np.ndarray, diff_sizes: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their summed sizes and symmetric difference size."""
        return 100 * (total_sizes - diff_sizes) >= self.percent * (
            total_sizes + diff_sizes
        )


def _compute_sketches(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    shingles, offsets = build_shingle_sets(texts, likeness.shingle_words)
    signatures = superminhash.compute_signatures(
        shingles, offsets, likeness.bands * likeness.band_rows
    )
    digests = np.column_stack(
        [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)]
    )
    return to_struct_array(
        digest=to_binary_array(digests.ravel(), 2 * np.arange(len(offsets))),
        n_shingles=np.diff(offsets),
        buckets=matrix_to_list_array(
            superminhash.compute_band_keys(signatures, likeness.bands)
        ),
        bitmap=to_binary_array(*superminhash.build_parity_bitmaps(shingles, offsets)),
    )


def _verify_pair_batches(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = (
            build_shingle_sets(chunk[name], likeness.shingle_words)
            for name in ("text", "partner_text")
        )
        pairs = list(
            zip(
                *(
                    np.split(shingles, offsets[1:-1])
                    for shingles, offsets in shingle_sets
                )
            )
        )
        total_sizes = np.array([len(left) + len(right) for left, right in pairs])
        diff_sizes = np.array(
            [len(np.setxor1d(left, right, assume_unique=True)) for left, right in pairs]
        )
        yield chunk.select(["node", "partner"]).filter(
            likeness.reached(total_sizes, diff_sizes)
        )


def _group_bitmaps_by_length(
    bitmaps: pa.Array, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group the bitmaps selected by ``mask`` by length, yielding each group's indices and its bitmaps as a uint64 matrix."""
    data, offsets = get_bytes_and_offsets(bitmaps)
    lengths = np.diff(offsets)
    for length in set(lengths[mask].tolist()):
        indices = np.flatnonzero(mask & (lengths == length))
        yield indices, np.stack(
            [data[start : start + length] for start in offsets[indices]]
        ).view(np.uint64)


def _find_tile_candidates(
    members: pa.StructArray, likeness: SimilarityConfig, best_only: bool
) -> Iterator[np.ndarray]:
    """Yield cross-group pairs of a query (``seeking``) member and a target member that pass the bitmap filter."""
    nodes, groups, sizes, is_query = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "group", "n_shingles", "seeking")
    )
    bitmap_groups = (
        _group_bitmaps_by_length(members.field("bitmap"), mask)
        for mask in (is_query, ~is_query)
    )
    for (queries, query_bitmaps), (targets, target_bitmaps) in product(*bitmap_groups):
        total_sizes = sizes[queries, None] + sizes[targets]
        size_gaps = np.abs(sizes[queries, None] - sizes[targets])
        is_candidate = (groups[queries, None] != groups[targets]) & likeness.reached(
            total_sizes, size_gaps
        )
        if not is_candidate.any():
            continue
        min_diff_sizes = superminhash.symmetric_difference_lower_bounds(
            query_bitmaps, target_bitmaps
        )
        is_candidate &= likeness.reached(total_sizes, min_diff_sizes)
        if best_only:
            best_indices = np.where(
                is_candidate, min_diff_sizes / total_sizes, np.inf
            ).argmin(axis=1)
            is_candidate &= np.arange(len(targets)) == best_indices[:, None]
        rows, columns = np.nonzero(is_candidate)
        yield np.stack([nodes[queries[rows]], nodes[targets[columns]]])


def _search_tiles(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig, best_only: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tile in batch["members"]:
            for pairs in _find_tile_candidates(tile.values, likeness, best_only):
                if pairs.size:
                    yield pa.record_batch(
                        {"node": pairs.max(axis=0), "partner": pairs.min(axis=0)}
                    )


def _pair_with_leaders(memberships: DataFrame) -> DataFrame:
    """Pair each node with the most frequent leader and the lowest-id leader among its buckets."""
    leader_counts = (
        memberships.filter(col("node") != col("leader"))
        .groupBy("node", "leader")
        .count()
    )
    leaders = array(max_by("leader", struct("count", -col("leader"))), F.min("leader"))
    selected_leaders = leader_counts.groupBy("node").agg(
        array_distinct(leaders).alias("leaders")
    )
    return selected_leaders.select("node", explode("leaders").alias("partner"))


def _build_unresolved_tiles(
    candidates: DataFrame, roots: DataFrame, tile_side: int
) -> DataFrame:
    """Split buckets that span multiple groups into tiles and return each tile's ``members``.

    Every node in a bucket is a target, but only nodes outside its largest group are queries.
    """
    grouped = candidates.join(roots, "node", "left").withColumn(
        "group", coalesce("root", "node")
    )
    members = grouped.select(
        "node", "group", "n_shingles", "bitmap", explode("buckets").alias("bucket")
    )
    group_slots = members.groupBy("bucket", "group").agg(
        F.sum(1 + floor(col("n_shingles") / _SHINGLES_PER_PLACE)).alias("places")
    )
    grids = group_slots.groupBy("bucket").agg(
        max_by("group", struct("places", "group")).alias("largest"),
        ceil((F.sum("places") - F.max("places")) / tile_side).alias("rows"),
        ceil(F.sum("places") / tile_side).alias("columns"),
    )
    members = members.join(stored(grids.filter(col("rows") > 0)), "bucket")

    def build_tile(row: Column, column: Column, is_query: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_query).alias("seeking")
        )

    n_rows = col("rows")
    n_columns = col("columns")
    node_row = pmod(xxhash64("node"), n_rows)
    node_column = pmod(xxhash64("node"), n_columns)
    target_tiles = transform(
        sequence(lit(0), n_rows - 1), lambda row: build_tile(row, node_column, False)
    )
    query_tiles = transform(
        sequence(lit(0), n_columns - 1),
        lambda column: build_tile(node_row, column, True),
    )
    tiles = when(col("group") == col("largest"), target_tiles).otherwise(
        concat(target_tiles, query_tiles)
    )
    member = struct("node", "group", "n_shingles", "bitmap", "seeking")
    assignments = members.select("*", inline(tiles)).select(
        "bucket", "row", "column", member.alias("member")
    )
    return (
        assignments.groupBy("bucket", "row", "column")
        .agg(collect_list("member").alias("members"))
        .select("members")
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    partners = candidates.select(
        col("node").alias("partner"), col("text").alias("partner_text")
    )
    texts = pairs.join(candidates.select("node", "text"), "node").join(
        partners, "partner"
    )
    return map_batches(
        texts, partial(_verify_pair_batches, likeness=likeness), _EDGES_SCHEMA
    )


def _row_key() -> Column:
    """Build a composite key of id and text hash that distinguishes rows with null or duplicate ids."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``root`` of each ``node`` that is connected, directly or transitively, to a node with a lower id."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    memberships = stored(
        node_buckets.join(
            stored(buckets.filter(col("size") > 1).drop("size")), "bucket"
        )
    )

    # Only the nodes that share a bucket need their text from here on.
    shared_buckets = memberships.groupBy("node").agg(
        collect_list("bucket").alias("buckets")
    )
    texts = docs.select(_row_key().alias("first_row"), text_or_empty().alias("text"))
    candidates = shared_buckets.join(nodes.drop("buckets", "digest"), "node").join(
        texts, "first_row"
    )
    candidates = stored(candidates.drop("first_row").dropDuplicates(["node"]))

    roots = connected_components(
        _verify_pairs(_pair_with_leaders(memberships), candidates, likeness)
    )
    for best_only in (True, False):
        search = partial(_search_tiles, likeness=likeness, best_only=best_only)
        pairs = stored(
            map_batches(
                _build_unresolved_tiles(candidates, roots, likeness.tile_side),
                search,
                _EDGES_SCHEMA,
            ).distinct()
        )
        if not pairs.count():
            break
        edges = stored(_verify_pairs(pairs, candidates, likeness))
        if edges.count():
            roots = connected_components(roots.union(edges))
    return roots


def _assign_duplicate_groups(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's key as ``row``, its ``n_shingles``, and the minimum key in its group as ``first_row``."""
    sketch = map_column(
        col("text"), partial(_compute_sketches, likeness=likeness), _SKETCH_SCHEMA
    )
    sketched = select_id_and_text(docs).select(
        _row_key().alias("row"), sketch.alias("sketch")
    )
    sketches = stored(sketched.select("row", "sketch.*"))
    sketch_aggs = (
        first(name).alias(name) for name in ("n_shingles", "buckets", "bitmap")
    )
    unique_sketches = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("row").alias("first_row"), *sketch_aggs)
    )
    # Sort so that a retried task assigns the same node ids.
    nodes = stored(
        unique_sketches.sortWithinPartitions("digest").withColumn(
            "node", monotonically_increasing_id()
        )
    )

    nodes_with_roots = nodes.join(
        _find_component_roots(docs, nodes, likeness), "node", "left"
    )
    grouped = stored(
        nodes_with_roots.select(
            "digest", "first_row", coalesce("root", "node").alias("group")
        )
    )
    canonical_keys = stored(
        grouped.groupBy("group").agg(F.min("first_row").alias("first_row"))
    )
    canonical_by_digest = stored(
        grouped.drop("first_row").join(canonical_keys, "group").drop("group")
    )
    joined = sketches.join(canonical_by_digest, "digest", "left")
    return joined.select(
        "row", "n_shingles", coalesce("first_row", "row").alias("first_row")
    )


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept`` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle forms a single shingle.
    Text that is null or has no words has no shingles and matches nothing. ``kept`` is true where ``doc_id``
    equals ``component_id``. Duplicate rows are all returned, rows that share an id are matched only by text,
    and null ids sort first. Empty input returns no rows.
    """
    doc_id = col("row.doc_id")
    component_id = col("first_row.doc_id")
    return _assign_duplicate_groups(docs, likeness).select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` group, choosing the lowest id and preserving all columns."""
    canonical_keys = materialize_and_clean_up(
        lambda: _assign_duplicate_groups(docs, likeness)
        .select(col("first_row").alias("row"))
        .distinct()
    )
    unique_rows = docs.select(
        _row_key().alias("row"), struct("*").alias("columns")
    ).dropDuplicates(["row"])
    return unique_rows.join(canonical_keys, "row", "semi").select("columns.*")
