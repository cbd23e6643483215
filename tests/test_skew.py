"""Tests that skew operators match standard Spark results and spread hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockscope.operators import skew
from tests.tables import to_multiset, get_physical_plan

NUM_ROWS = 30_000


def make_skewed_df(spark) -> DataFrame:
    """Return a DataFrame in which two thirds of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, F.col("id") % 500).otherwise(0)
    return spark.range(NUM_ROWS, numPartitions=12).select("id", key.alias("key"))


def get_max_partition_rows(df: DataFrame) -> int:
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_sizes.agg(F.max("count")).first()[0]


def without_broadcast_or_coalescing(settings) -> None:
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.shuffle.partitions", 24)


def test_running_total_matches_plain_window_without_partition_skew(spark, settings):
    without_broadcast_or_coalescing(settings)
    skewed_df = make_skewed_df(spark)
    value = F.col("id") % 7 - 2

    actual = skew.with_running_total(skewed_df, ["key"], [F.desc("id")], value)

    key_window = Window.partitionBy("key")
    running_window = key_window.orderBy(F.desc("id"))
    expected = skewed_df.select(
        "*", F.sum(value).over(running_window), F.sum(value).over(key_window)
    )
    assert to_multiset(actual) == to_multiset(expected)
    assert get_max_partition_rows(actual) < NUM_ROWS / 4


@pytest.mark.parametrize(("parents", "components"), [(5_000, 200), (2, 500_000)])
def test_fan_out_join_distributes_hot_key_across_partitions(
    spark, settings, parents, components
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 32)

    def make_join_input(num_hot_rows: int, id_column: str) -> DataFrame:
        return spark.range(-3, num_hot_rows).selectExpr(
            "least(id, 0) AS key", f"id AS {id_column}"
        )

    left = make_join_input(parents, "parent")
    right = make_join_input(components, "component")
    joined = skew.fan_out_join(left, right, ["key"])

    count_and_checksum = F.count("*"), F.sum(F.hash("key", "parent", "component"))
    assert (
        joined.select(*count_and_checksum).first()
        == left.join(right, "key").select(*count_and_checksum).first()
    )
    assert get_max_partition_rows(joined) < parents * components / 4


def test_salted_join_matches_plain_join_without_partition_skew(spark, settings):
    without_broadcast_or_coalescing(settings)
    skewed_df = make_skewed_df(spark)
    lookup = spark.range(400).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )

    joined = skew.salted_join(skewed_df, lookup, ["key"], F.col("id") % 50)

    assert to_multiset(joined) == to_multiset(skewed_df.join(lookup, "key"))
    assert get_max_partition_rows(joined) < NUM_ROWS / 4


def test_aqe_splits_skewed_partition_when_joining_to_aggregate(spark, settings):
    without_broadcast_or_coalescing(settings)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = make_skewed_df(spark)

    joined = skew.null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )

    assert len(joined.collect()) == NUM_ROWS
    assert "skew=true" in get_physical_plan(joined)


def test_repeat_rows_distributes_large_counts_across_partitions(spark, settings):
    settings("spark.sql.shuffle.partitions", 24)
    counts = {"hot": NUM_ROWS + 1, "even": 200, "once": 1, "never": 0}
    counts_df = spark.createDataFrame(counts.items(), "key string, copies long")

    repeated = skew.repeat_rows(counts_df, "copies", chunk=100)

    assert to_multiset(repeated) == to_multiset(
        (key,) for key, copies in counts.items() for _ in range(copies)
    )
    assert get_max_partition_rows(repeated) < NUM_ROWS / 4


def test_broadcasts_lookup_only_below_size_threshold(spark):
    skewed_df = make_skewed_df(spark)
    lookup = spark.range(100).withColumnRenamed("id", "key")
    assert "Broadcast" in get_physical_plan(
        skewed_df.join(skew.broadcast_if_small(lookup), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        skewed_df.join(skew.broadcast_if_small(lookup, 500), "key")
    )
