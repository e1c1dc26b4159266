"""Map raw team names, which include engine and sponsor names, to standard names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, when

from formline.sources.scratch import materialize


def with_standard_team(df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Replace ``team`` with its standard name using one exact-match lookup. Unmatched names are unchanged.

    The alias table grows with the data, so Spark chooses the join strategy from its measured size.
    """
    lookup_df = aliases_df.select(
        col("raw_name").alias("team"), col("standard_name").alias("_standard")
    )
    renamed_df = df.join(lookup_df, "team", "left").withColumn(
        "team", coalesce("_standard", "team")
    )
    return renamed_df.select(*df.columns)


def resolve_alias_chains(aliases_df: DataFrame) -> DataFrame:
    """Resolve each alias to its ``final_name`` and count the ``hops``. A cycle resolves to its smallest name.

    Uses pointer jumping: each iteration joins a path to the path starting at its endpoint, doubling its length,
    so a chain of n names takes log n iterations. A cycle's smallest name is found when both halves of a path
    have it as their minimum. Resolved paths are not extended further and serve only as lookups.
    """
    paths_df = aliases_df.select(
        "raw_name",
        col("standard_name").alias("reached"),
        col("standard_name").alias("lowest"),
        (col("raw_name") != col("standard_name")).cast("long").alias("hops"),
        when(col("raw_name") == col("standard_name"), lit(False)).alias("loops"),
    )
    is_pending = col("loops").isNull()
    resolved_df = paths_df.filter(~is_pending)
    pending_df = paths_df.filter(is_pending)
    while not pending_df.isEmpty():
        paths_df = materialize(
            _double_paths(pending_df, resolved_df.unionByName(pending_df))
        )
        resolved_df = resolved_df.unionByName(paths_df.filter(~is_pending))
        pending_df = paths_df.filter(is_pending)
    hops = when(~col("loops"), col("hops").cast("int"))
    return resolved_df.select(
        "raw_name", col("reached").alias("final_name"), hops.alias("hops"), "loops"
    )


def _double_paths(pending_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Extend each pending path. ``loops`` stays null until the path terminates or a cycle is detected."""
    is_terminal = col("next.raw_name").isNull()
    is_cycle = col("next.loops").isNull() & (col("own.lowest") == col("next.lowest"))
    return (
        pending_df.alias("own")
        .join(
            paths_df.alias("next"), col("own.reached") == col("next.raw_name"), "left"
        )
        .select(
            "own.raw_name",
            when(is_cycle, col("own.lowest"))
            .otherwise(coalesce("next.reached", "own.reached"))
            .alias("reached"),
            least("own.lowest", "next.lowest").alias("lowest"),
            (col("own.hops") + coalesce("next.hops", lit(0))).alias("hops"),
            when(is_terminal, False)
            .when(is_cycle, True)
            .otherwise(col("next.loops"))
            .alias("loops"),
        )
    )
