"""Approximate aggregations and sampling for queries that don't need a full shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.functions.keys import fill_missing_key_part, sku_to_item
from stockscope.functions.numbers import canonical_id, to_double
from stockscope.operators import finished_goods, lots
from stockscope.operators.skew import task_count, with_running_total
from stockscope.sources.quantities import BALANCE_COLUMN

# A sketch of 2^14 hashes is exact up to that cardinality, with a 0.8% standard error above it.
SKETCH_BITS = 14
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
FORECAST_DIMENSIONS = ("location_no", "product_label_sku_code", "customer_id")
# A code is a heavy hitter if it appears in at least 1 / HEAVY_HITTER_ONE_IN of the rows.
HEAVY_HITTER_ONE_IN = 200
SAMPLE_ONE_IN = 20


def distinct_items_and_customers(forecast: DataFrame) -> DataFrame:
    """Estimate distinct items and customers per location, weekly and overall (null date).

    Theta sketches keep the smallest hashes, so row order and duplicates don't affect estimates.
    The overall estimate merges the weekly sketches to avoid a second scan.
    """

    def build_sketch(value: Column) -> Column:
        return F.theta_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )

    def estimate_distinct(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, SKETCH_BITS))

    weekly = forecast.groupBy("location_no", F.col("snapshot_date").alias("week")).agg(
        F.count("*").alias("rows"),
        build_sketch(sku_to_item("product_label_sku_code")).alias("items"),
        build_sketch(F.col("customer_id")).alias("customers"),
    )
    return (
        weekly.withColumn("snapshot_date", F.explode(F.array("week", F.lit(None))))
        .groupBy(
            fill_missing_key_part(canonical_id("location_no")).alias("location"),
            "snapshot_date",
        )
        .agg(
            F.sum("rows").alias("row_count"),
            estimate_distinct("items").alias("distinct_items"),
            estimate_distinct("customers").alias("distinct_customers"),
        )
    )


def balance_quantiles(stock_lots: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of parseable lot balances at each site."""
    site_key = ("snapshot_date", "sheet", "site")
    estimates = F.percentile_approx(
        "balance", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lots.with_site(stock_lots)
        .withColumn("balance", to_double(BALANCE_COLUMN))
        .groupBy(*site_key)
        .agg(F.count("balance").alias("lot_rows"), estimates.alias("estimates"))
        .filter(F.col("lot_rows") > 0)
        .select(
            *site_key,
            "lot_rows",
            *(
                F.get("estimates", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def forecast_heavy_hitters(
    forecast: DataFrame, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find locations, SKUs and customers that appear in at least ``1 / one_in`` of forecast rows.

    A frequent-items sketch yields a few hundred candidates per column, with no false negatives. A
    second scan counts only those candidates, so shuffle size doesn't grow with cardinality.
    """
    # Limit the partition count, since a single task merges all per-partition sketches.
    coalesced = forecast.coalesce(task_count(forecast))
    candidates = coalesced.freqItems(
        list(FORECAST_DIMENSIONS), 1 / (2 * one_in)
    ).first()
    map_entries = []
    for dimension, codes in zip(FORECAST_DIMENSIONS, candidates):
        is_candidate = F.col(dimension).isin(
            [code for code in codes or () if code is not None]
        )
        map_entries += [
            F.lit(dimension),
            F.when(is_candidate, F.col(dimension).cast("string")),
        ]

    total_rows = forecast.count()
    return (
        forecast.select(
            F.explode(F.create_map(*map_entries)).alias("dimension", "code")
        )
        .filter(F.col("code").isNotNull())
        .groupBy("dimension", "code")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") * one_in >= total_rows)
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )


def sample_for_stock_count(
    stocked: DataFrame, one_in: int = SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in`` of the stocked keys, rounded up, stratified by week and location.

    Keys are selected in hash order, so the sample is deterministic for a given input and seed.
    """
    key_cols = finished_goods.KEY
    hashed = stocked.select(
        *key_cols, F.xxhash64(F.lit(seed), *key_cols).alias("ticket")
    )
    ranked = with_running_total(
        hashed, ["snapshot_date", "location"], ["ticket", "item"], F.lit(1)
    )
    return ranked.filter(
        (F.col("running_total") - 1) * one_in < F.col("group_total")
    ).select(*key_cols, F.col("group_total").alias("group_keys"))
