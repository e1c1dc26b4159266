"""Global ordering of a table without moving it to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from formline.sources.scratch import checkpoint

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_place"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def range_partition_sorted(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` into sorted slices of similar size.

    Adds the partition ID as ``SLICE_COLUMN`` and the row index within it as ``POSITION_COLUMN``, both 0-based.
    Spark picks the boundaries by sampling, so the result is checkpointed to keep them stable across reads.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return checkpoint(
        partitioned.withColumns(
            {SLICE_COLUMN: spark_partition_id(), POSITION_COLUMN: position}
        )
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number by ``order_by``, which must have no ties. The result stays sorted.

    Only one row count per slice is collected to the Spark driver.
    """
    sliced = range_partition_sorted(df, order_by)
    slice_sizes = dict(sliced.groupBy(SLICE_COLUMN).count().collect())
    counts = (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0)))
    offsets = lit(list(accumulate(counts, initial=1)))
    return sliced.withColumn(
        name, offsets[col(SLICE_COLUMN)] + col(POSITION_COLUMN)
    ).drop(SLICE_COLUMN, POSITION_COLUMN)


def split_into_batches(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into batches of roughly equal size by consecutive ranges of a non-null ``column``."""
    if num_batches == 1:
        return [df]
    quantiles = [index / num_batches for index in range(1, num_batches)]
    # Collect the split points as strings to avoid time zone conversion of timestamps.
    split_points = df.agg(
        percentile_approx(column, quantiles, 100).cast("array<string>")
    ).first()[0]
    if not split_points:
        return [df] * num_batches
    value = col(column)
    bounds = [lit(point).cast(df.schema[column].dataType) for point in split_points]
    lower_filters = [lit(True), *(value > bound for bound in bounds)]
    upper_filters = [*(value <= bound for bound in bounds), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
