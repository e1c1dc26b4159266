"""Test that skew handling distributes hot keys across tasks without changing results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, spark_partition_id
from formline.models.weights import LinearModel
from formline.operators.aliases import with_standard_team
from formline.operators.encoding import Vocabulary
from formline.operators.features import with_event_best_time
from formline.operators.groups import MAX_GROUP_ROWS_SETTING, Groups
from formline.operators.ordering import split_into_batches, with_row_number
from formline.plans.standings import with_effect_slots
from formline.plans.standings_sql import TEAMMATE_DUELS
from formline.sources.scratch import checkpoint, materialize
from tests.compare import assert_same_rows

NUM_ROWS = 6000


@pytest.fixture(autouse=True)
def tiny_tasks(configure):
    configure(
        {
            MAX_GROUP_ROWS_SETTING: "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 1500) AS key",
        "xxhash64(id) AS time",
        "id % 70 AS day",
        "if(id % 11 = 0, null, id % 17) AS amount",
    )


def largest_task_share(df) -> float:
    """Return the largest partition's row count as a fraction of NUM_ROWS.

    Checkpoint first, as Spark would otherwise optimize away work that the count does not need.
    """
    return (
        checkpoint(df)
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        / NUM_ROWS
    )


def test_prior_sums(skewed):
    result_df = Groups.of(skewed, "key").prior_sums(
        skewed, ["time"], {"before": col("amount")}
    )
    window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        result_df,
        skewed.withColumn("before", F.sum("amount").over(window)).fillna(0, "before"),
    )
    assert largest_task_share(result_df) < 0.2


def test_prior_sums_exclude_tied_rows(skewed):
    result_df = Groups.of(skewed, "key").prior_sums(
        skewed, ["day"], {"before": col("amount")}, tied=True
    )
    window = (
        Window.partitionBy("key")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        result_df,
        skewed.withColumn("before", F.sum("amount").over(window)).fillna(0, "before"),
    )
    assert largest_task_share(result_df) < 0.2


@pytest.mark.parametrize("reach", [1, 4, 9])
def test_look_back(skewed, reach):
    def build_columns(window):
        return {
            "mean": avg("amount").over(window.rowsBetween(-reach, -1)),
            "far": lag("time", reach).over(window),
        }

    result_df = Groups.of(skewed, "key").look_back(
        skewed, ["time"], reach, build_columns
    )
    assert_same_rows(
        result_df,
        skewed.withColumns(build_columns(Window.partitionBy("key").orderBy("time"))),
    )
    assert largest_task_share(result_df) < 0.2


def test_row_numbers_follow_global_sort_order(skewed):
    numbered_df = with_row_number(skewed, ["key", "time"], "number")
    rows = numbered_df.collect()
    assert [row.number for row in rows] == list(range(1, NUM_ROWS + 1))
    assert rows == sorted(rows)
    assert largest_task_share(numbered_df) < 0.2


def test_batches_contain_each_row_exactly_once(skewed):
    batches = [batch_df.collect() for batch_df in split_into_batches(skewed, "key", 4)]
    assert_same_rows(sum(batches, []), skewed)


def test_non_broadcast_lookups_split_skewed_partitions(spark, skewed, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = skewed.selectExpr(
        "2020 AS season",
        "string(key) AS race",
        "string(key) AS team",
        "time AS best_time",
    )
    aliases_df = spark.range(-1, 1500).selectExpr(
        "string(id) AS raw_name", "'Team' AS standard_name"
    )
    for joined_df in (with_event_best_time(df), with_standard_team(df, aliases_df)):
        assert largest_task_share(joined_df) < 0.2

    names_df = skewed.selectExpr(
        "string(time) AS driver", "string(key) AS team", "string(-time) AS race"
    )
    slots_df = skewed.selectExpr(
        "time AS driver_slot", "key AS team_slot", "-time AS race_slot"
    )
    weights_df = materialize(
        spark.range(-1, 1500).selectExpr("id AS slot", "1d AS weight")
    )
    effect_slots_df = with_row_number(
        names_df.unpivot([], ["driver", "team"], "kind", "name").distinct(),
        ["kind", "name"],
        "slot",
    )
    for joined_df in (
        Vocabulary.fit(names_df).apply(names_df),
        LinearModel(0.0, {}, weights_df).with_margin(slots_df),
        with_effect_slots(names_df, effect_slots_df),
    ):
        assert len(joined_df.collect()) == NUM_ROWS
        assert re.search(
            r"Join\(skew=true\) \[team",
            joined_df._jdf.queryExecution().executedPlan().toString(),
        )
