"""Roll up locations to campuses.

The campus map is maintained manually: locations may be missing, duplicated, or on two campuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.functions.keys import fill_missing_key_part
from stockscope.operators.skew import broadcast_if_small, null_safe_join


def build_lookup(campus_map: DataFrame) -> DataFrame:
    """Build a lookup table of distinct ``location`` and ``campus`` pairs, broadcast if small."""
    return broadcast_if_small(campus_map.select("location", "campus")).distinct()


def with_campus(
    df: DataFrame, location_col: str, campus_lookup: DataFrame
) -> DataFrame:
    """Left join the ``build_lookup`` table: one row per matching campus, or a null campus."""
    renamed_lookup = campus_lookup.withColumnRenamed("location", location_col)
    return null_safe_join(df, renamed_lookup, [location_col], "left")


def rollup(fg_tiers: DataFrame, campus_map: DataFrame) -> DataFrame:
    """Count live finished goods per location, per campus and overall, for each week.

    A location mapped to two campuses counts under both, but only once in the total.
    """
    first_campus = F.min("campus").over(Window.partitionBy("location"))
    campus_lookup = (
        build_lookup(campus_map.withColumn("campus", fill_missing_key_part("campus")))
        .filter(F.col("location").isNotNull())
        .withColumn("is_further_campus", F.col("campus") != first_campus)
    )
    joined = fg_tiers.join(campus_lookup, "location", "left").withColumn(
        "campus", fill_missing_key_part("campus")
    )

    is_total = F.grouping("campus") == 1
    counts_in_total = ~F.col("is_further_campus").eqNullSafe(True)

    def count_keys(condition: Column) -> Column:
        return F.when(is_total, F.count_if(condition & counts_in_total)).otherwise(
            F.count_if(condition)
        )

    group_cols = ("snapshot_date", "campus", "location")
    level = (
        F.when(is_total, "total")
        .when(F.grouping("location") == 1, "campus")
        .otherwise("location")
    )
    counts = joined.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        level.alias("level"),
        count_keys(F.lit(True)).alias("live_keys"),
        F.count_distinct("item").alias("distinct_items"),
        count_keys(F.col("has_stock")).alias("stocked_keys"),
    )
    return counts.select(
        "snapshot_date",
        "level",
        *group_cols[1:],
        "live_keys",
        "distinct_items",
        "stocked_keys",
    )
