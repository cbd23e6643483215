"""Check that approximations and samples stay within their error bounds against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockscope.operators import estimates
from stockscope.plans import estimates as jobs
from stockscope.plans.lists_sql import FG_ON_HAND
from stockscope.plans.sql_terms import (
    BALANCE,
    FORECAST_ITEM,
    LOT_SITE,
    canonical_id_sql,
    na,
)
from tests.tables import to_multiset, query_duckdb_rows, week


@pytest.fixture(params=["medium_dir", "dirty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_small_distinct_counts_are_exact(spark, data_dir):
    exact_sql = f"""
        SELECT location, snapshot_date, count(*), count(DISTINCT {FORECAST_ITEM}),
          count(DISTINCT customer_id)
        FROM (SELECT *, {na(canonical_id_sql("location_no"))} AS location FROM forecast)
        GROUP BY location, ROLLUP (snapshot_date)"""
    assert to_multiset(jobs.approx_distinct_items(spark, data_dir)) == to_multiset(
        query_duckdb_rows(data_dir, exact_sql)
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(150_000).select(
        F.lit(week(0)).alias("snapshot_date"),
        F.lit("10").alias("location_no"),
        F.col("id").cast("string").alias("product_label_sku_code"),
        F.lit(None).cast("long").alias("customer_id"),
    )

    def get_distinct_counts(forecast_df):
        counts_df = estimates.distinct_items_and_customers(forecast_df)
        return set(to_multiset(counts_df, "distinct_items", "distinct_customers"))

    ((item_count, customer_count),) = get_distinct_counts(df.coalesce(1))
    assert item_count == pytest.approx(150_000, rel=0.03)
    assert customer_count == 0
    assert get_distinct_counts(df.union(df).repartition(7)) == {
        (item_count, customer_count)
    }


def test_quantiles_are_observed_balances_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT snapshot_date, sheet, {LOT_SITE}, list_sort(list(CAST({BALANCE} AS DOUBLE)))
        FROM stock_lots WHERE sheet IN ('FG', 'RM') AND {BALANCE} IS NOT NULL GROUP BY ALL"""
    balances = {row[:3]: row[3] for row in query_duckdb_rows(data_dir, exact_sql)}

    actual = jobs.approx_balance_quantiles(spark, data_dir).collect()

    assert {row[:3]: row.lot_rows for row in actual} == {
        k: len(v) for k, v in balances.items()
    }
    for row in actual:
        sorted_balances = balances[row[:3]]
        tolerance = 0.01 * row.lot_rows + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(sorted_balances, row[name]) + 1
            max_rank = bisect_right(sorted_balances, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.lot_rows <= max_rank + tolerance
            )


def test_heavy_hitters_match_exact_counts_above_threshold(spark, data_dir):
    exact_sql = """
        SELECT dimension, code, count(*), (SELECT count(*) FROM forecast) AS total
        FROM (UNPIVOT (SELECT * REPLACE (customer_id::VARCHAR AS customer_id) FROM forecast)
              ON location_no, product_label_sku_code, customer_id INTO NAME dimension VALUE code)
        GROUP BY 1, 2 HAVING count(*) >= 0.005 * total"""
    assert to_multiset(jobs.approx_heavy_forecast_keys(spark, data_dir)) == to_multiset(
        query_duckdb_rows(data_dir, exact_sql)
    )


def test_heavy_hitter_is_detected_among_many_rare_codes(spark):
    code = F.when(F.col("id") < 200, -1).otherwise(F.col("id"))
    df = spark.range(40_000, numPartitions=3).select(
        *(code.alias(dimension) for dimension in estimates.FORECAST_DIMENSIONS)
    )
    assert to_multiset(estimates.forecast_heavy_hitters(df)) == to_multiset(
        (dimension, "-1", 200, 40_000) for dimension in estimates.FORECAST_DIMENSIONS
    )


def test_stratified_sample_selects_five_percent_without_bias(spark, medium_dir):
    items_by_group = defaultdict(list)
    for snapshot_date, location, item, _ in sorted(
        query_duckdb_rows(medium_dir, FG_ON_HAND)
    ):
        items_by_group[snapshot_date, location].append(item)

    sample = jobs.stock_count_sample(spark, medium_dir).collect()

    assert len(set(sample)) == len(sample) >= 400
    assert Counter((*row[:2], row.group_keys) for row in sample) == {
        (*group, len(items)): math.ceil(len(items) / 20)
        for group, items in items_by_group.items()
    }
    relative_ranks = [
        (items_by_group[row[:2]].index(row.item) + 0.5) / row.group_keys
        for row in sample
    ]
    assert 0.44 < sum(relative_ranks) / len(relative_ranks) < 0.56


def test_sample_ignores_row_order_and_differs_between_weeks(spark):
    keys_df = spark.range(2_000).select(
        F.explode(F.lit([week(0), week(1)])).alias("snapshot_date"),
        F.lit("10").alias("location"),
        F.col("id").cast("string").alias("item"),
    )
    sample = to_multiset(estimates.sample_for_stock_count(keys_df))

    assert (
        to_multiset(
            estimates.sample_for_stock_count(
                keys_df.repartition(5).sortWithinPartitions("item")
            )
        )
        == sample
    )
    assert len(sample) == 200
    assert len({item for _, _, item, _ in sample}) > 180
