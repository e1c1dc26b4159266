"""Test that pairing results colocates each normal event and distributes skewed events across partitions."""

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    spark_partition_id,
    when,
)

from formline.operators.entries import build_entries
from formline.operators.features import with_race_number
from formline.operators.groups import MAX_GROUP_ROWS_SETTING
from formline.sources.scratch import checkpoint
from tests.test_update_costs import FIELD_SIZE, generate_synthetic_rows


def test_only_skewed_events_are_split_across_partitions(spark, configure):
    configure(
        {
            MAX_GROUP_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    overrides = {
        "race": when(col("row_id") < 10 * FIELD_SIZE, "hot").otherwise(col("race")),
        "driver": F.hex("row_id"),
    }
    quali_df, race_df = (
        generate_synthetic_rows(spark, f"{kind}_results", 0, 30).withColumns(overrides)
        for kind in ("quali", "race")
    )
    entries_df = checkpoint(build_entries(quali_df, race_df)).withColumn(
        "task", spark_partition_id()
    )
    counts = (
        entries_df.groupBy("race").agg(count("*"), count_distinct("task")).collect()
    )
    counts_by_event = {
        name: (num_rows, num_partitions) for name, num_rows, num_partitions in counts
    }
    assert counts_by_event.pop("hot") == (10 * FIELD_SIZE, 8)
    assert list(counts_by_event.values()) == [(FIELD_SIZE, 1)] * 20


def test_seasons_of_unskewed_race_share_a_partition(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    event_id = col("race").cast("int")
    overrides = {
        "season": 2000 + event_id % 10,
        "race": floor(event_id / 10).cast("string"),
    }
    quali_df, race_df = (
        generate_synthetic_rows(spark, f"{kind}_results", 0, 30).withColumns(overrides)
        for kind in ("quali", "race")
    )
    entries_df = checkpoint(build_entries(quali_df, race_df)).withColumn(
        "task", spark_partition_id()
    )
    assert [
        row["count"] for row in entries_df.groupBy("race", "task").count().collect()
    ] == [10 * FIELD_SIZE] * 3


def test_with_race_number_colocates_seasons_of_each_race(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    entries_df = spark.range(30).selectExpr(
        "id AS row_id", "int(2000 + id div 3) AS season", "string(id % 3) AS race"
    )
    rows = (
        checkpoint(with_race_number(entries_df))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.row_id, row.race_number) for row in rows) == [
        (row_id, row_id + 1) for row_id in range(30)
    ]
    assert len({(row.race, row.task) for row in rows}) == 3
