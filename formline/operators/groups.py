"""Skew-aware aggregations and window functions.

A window function sends each group to a single task. That is the cheapest plan for regular groups
but a bottleneck for a hot key, such as the pseudo-team of all private entrants. ``Groups`` detects
hot keys once, runs plain windows over the regular groups, and splits the hot ones into ordered
slices that carry over only the state the next slice needs. Both paths produce the same results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from formline.operators.ordering import (
    POSITION_COLUMN,
    SLICE_COLUMN,
    range_partition_sorted,
    with_row_number,
)
from formline.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.formline.maxGroupRows"
MAX_BROADCAST_KEYS = 100_000

_NUM_COUNT_BUCKETS = 1 << 14
_MAX_LISTED_KEYS = 1_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, "50000"))


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the large side. Use on the side with one narrow row per key."""
    return df.hint("shuffle_hash")


def _broadcast_if_small(df: DataFrame, num_keys: int) -> DataFrame:
    return broadcast(df) if num_keys <= MAX_BROADCAST_KEYS else df


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` for struct or string aggregates, which use sort-based aggregation.

    Prefixing the keys with their hash lets the sort compare one number instead of several strings.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the last row per key by ``order_by``. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, agg_fn: Callable
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    return aggregate_by_key(
        df, keys, agg_fn(payload, struct(*order_by)).alias("_row")
    ).select(*keys, "_row.*")


@dataclass(frozen=True)
class Groups:
    """A table's grouping ``keys`` and its detected hot keys. Key and ordering columns must be non-null."""

    keys: list[str]
    limit: int
    hot_keys: DataFrame | None
    hot_count: int = 0
    is_hot: Column | None = None

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "Groups":
        """Detect hot keys by row count. The result can be reused for tables derived from ``df`` that are no larger.

        In a large table each task sees most keys only once, so counting every key would shuffle nearly every row.
        Hash buckets are counted first, since a hot key can only be in a bucket that itself exceeds the limit.
        """
        limit = get_max_group_rows(df.sparkSession)
        bucketed = df.select(
            *keys, pmod(xxhash64(*keys), lit(_NUM_COUNT_BUCKETS)).alias("_bucket")
        )
        hot_buckets = (
            bucketed.groupBy("_bucket").count().filter(col("count") > limit).collect()
        )
        if not hot_buckets:
            return cls(list(keys), limit, None)
        candidates = bucketed.filter(
            f"_bucket IN ({', '.join(str(bucket) for bucket, _ in hot_buckets)})"
        )
        hot_keys = materialize(
            candidates.groupBy(*keys).count().filter(col("count") > limit).drop("count")
        )
        hot_count = hot_keys.count()
        if not hot_count:
            return cls(list(keys), limit, None)
        is_hot = None
        if hot_count <= _MAX_LISTED_KEYS:
            # Hash collisions are harmless: a regular group takes the slower hot-key path and gets the same result.
            is_hot = xxhash64(*keys).isin(
                [key_hash for (key_hash,) in hot_keys.select(xxhash64(*keys)).collect()]
            )
        return cls(
            list(keys),
            limit,
            _broadcast_if_small(hot_keys, hot_count),
            hot_count,
            is_hot,
        )

    def by(self, *extra_keys: str) -> "Groups":
        """Add grouping keys without recounting, since only subgroups of a hot group can be hot."""
        return replace(self, keys=[*self.keys, *extra_keys])

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive ``df`` if there are hot keys, since the methods below then read it twice."""
        return df if self.hot_keys is None else materialize(df)

    def reduce(
        self, df: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Like ``aggregate_by_key``, for ``keys`` that subdivide the groups and have few duplicates.

        Sorting such rows before the shuffle barely reduces them, spills, and separates rows that compress well
        together. Regular groups are therefore shuffled without partial aggregation and stay co-located in the result.
        """

        def process_regular(subset: DataFrame) -> DataFrame:
            sort_key = shiftleft(xxhash64(*self.keys), 24).bitwiseOR(
                shiftrightunsigned(xxhash64(*keys), 40)
            )
            return (
                subset.repartition(*self.keys)
                .groupBy(sort_key.alias("_hash"), *keys)
                .agg(*aggregates)
                .drop("_hash")
            )

        return self._apply(
            df,
            process_regular,
            lambda subset: aggregate_by_key(subset, keys, *aggregates),
        )

    def prior_sums(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        sums: dict[str, Column],
        tied: bool = False,
        lookup: DataFrame | None = None,
    ) -> DataFrame:
        """Add each of ``sums`` as a running total over the strictly preceding rows of the group.

        Nulls are skipped and an empty sum is 0. Set ``tied`` (integer sums only) if ``order_by`` can have
        ties; tied rows are then excluded from each other's sums. An optional ``lookup`` table, keyed by the
        columns used for hot-key detection, is left-joined to the result without another shuffle of ``df``.
        """

        def process_regular(subset: DataFrame) -> DataFrame:
            window = Window.partitionBy(*self.keys).orderBy(*order_by)
            sum_fn = _sum_before_peers if tied else _sum_before
            return subset.withColumns(
                {name: sum_fn(value, window) for name, value in sums.items()}
            )

        def process_hot(subset: DataFrame) -> DataFrame:
            if not tied:
                return self._sliced_prior_sums(
                    subset.withColumns(sums), order_by, list(sums)
                )
            peer_keys = [*self.keys, *order_by]
            peer_totals = subset.groupBy(*peer_keys).agg(
                *(F.sum(value).alias(name) for name, value in sums.items())
            )
            return subset.join(
                self._sliced_prior_sums(peer_totals, order_by, list(sums)), peer_keys
            )

        return (
            self._apply(df, process_regular, process_hot)
            if lookup is None
            else self._apply_and_join(df, process_regular, process_hot, lookup)
        )

    def look_back(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        max_lookback: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns that read at most ``max_lookback`` preceding rows. ``order_by`` must have no ties."""

        def process_regular(subset: DataFrame) -> DataFrame:
            return subset.withColumns(
                build_columns(Window.partitionBy(*self.keys).orderBy(*order_by))
            )

        def process_hot(subset: DataFrame) -> DataFrame:
            # Blocks overlap: the last ``max_lookback`` rows of each block are copied into the next one.
            block_size = max(self.limit, max_lookback)
            primary_block = expr(f"_number div {block_size}")
            blocks = sequence(
                primary_block, expr(f"(_number + {max_lookback}) div {block_size}")
            )
            return (
                with_row_number(subset, [*self.keys, *order_by], "_number")
                .withColumn("_block", explode(blocks))
                .withColumns(
                    build_columns(
                        Window.partitionBy(*self.keys, "_block").orderBy("_number")
                    )
                )
                .filter(col("_block") == primary_block)
                .drop("_number", "_block")
            )

        return self._apply(df, process_regular, process_hot)

    def _apply(
        self, df: DataFrame, process_regular: Callable, process_hot: Callable
    ) -> DataFrame:
        if self.hot_keys is None:
            return process_regular(df)
        regular_rows, hot_rows = self._divide(df)
        return process_regular(regular_rows).unionByName(process_hot(hot_rows))

    def _divide(self, df: DataFrame) -> list[DataFrame]:
        """Split into regular and hot rows. Spark pushes filters below earlier shuffles, so no shuffle work is repeated."""
        if self.is_hot is not None:
            return [df.filter(~self.is_hot), df.filter(self.is_hot)]
        return [
            df.join(self.hot_keys, self.hot_keys.columns, how).select(*df.columns)
            for how in ("anti", "semi")
        ]

    def _apply_and_join(
        self,
        df: DataFrame,
        process_regular: Callable,
        process_hot: Callable,
        lookup: DataFrame,
    ) -> DataFrame:
        join_keys = [name for name in self.keys if name in lookup.columns]

        def process_and_join_regular(subset: DataFrame) -> DataFrame:
            return process_regular(subset.repartition(*join_keys)).join(
                hint_hash_join(lookup), join_keys, "left"
            )

        def process_and_join_hot(subset: DataFrame) -> DataFrame:
            _, hot_lookup = self._divide(lookup)
            return process_hot(subset).join(
                _broadcast_if_small(hot_lookup, self.hot_count), join_keys, "left"
            )

        return self._apply(df, process_and_join_regular, process_and_join_hot)

    def _sliced_prior_sums(
        self, df: DataFrame, order_by: Sequence[str], columns: list[str]
    ) -> DataFrame:
        """Replace ``columns`` with exclusive running totals: earlier slices plus preceding rows in the current slice."""
        sliced = range_partition_sorted(df, [*self.keys, *order_by])
        slice_keys = [*self.keys, SLICE_COLUMN]
        slice_totals = sliced.groupBy(*slice_keys).agg(
            *(F.sum(name).alias(name) for name in columns)
        )
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        # Prepend an offset row to each slice of a group, holding the totals of its earlier slices.
        offset_rows = slice_totals.withColumns(
            {
                POSITION_COLUMN: lit(-1),
                **{name: _sum_before(col(name), group_window) for name in columns},
            }
        )
        slice_window = Window.partitionBy(*slice_keys).orderBy(POSITION_COLUMN)
        return (
            sliced.unionByName(offset_rows, allowMissingColumns=True)
            .withColumns(
                {name: _sum_before(col(name), slice_window) for name in columns}
            )
            .filter(col(POSITION_COLUMN) >= 0)
            .drop(SLICE_COLUMN, POSITION_COLUMN)
        )


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _sum_before_peers(value: Column, window: WindowSpec) -> Column:
    peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    total = F.sum(coalesce(value, lit(0)))
    return total.over(window) - total.over(peer_window)
