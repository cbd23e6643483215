"""Joins, running totals and row expansion that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.sources import scratch

BROADCAST_LIMIT_BYTES = 8 * 2**20
COPIES_PER_CHUNK = 100_000
ROWS_PER_TILE = 20_000


def broadcast_if_small(
    lookup: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Measure ``lookup`` and hint a broadcast join if it fits the limit, else a sort-merge join.

    A broadcast lookup is also coalesced to one partition so it can be aggregated without a shuffle.
    """
    (size,) = lookup.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (
        F.broadcast(lookup.coalesce(1))
        if (size or 0) <= limit_bytes
        else lookup.hint("merge")
    )


def null_safe_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``key`` columns using null-safe equality.

    Null-safe keys also force a shuffle directly before the join on both sides, even when the
    lookup was just aggregated by the same key. Adaptive query execution (AQE) only splits skewed
    partitions in joins with that plan shape.
    """
    aliases = {name: f"lookup_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], salt: Column
) -> DataFrame:
    """Inner join, distributing each key's rows across tasks by ``salt``, a function of the row.

    Lookup rows are replicated only for the salts present for their key, so small keys are cheap.
    ``df`` is scanned twice, the first time only for the key and the salt. Both sides grow with the
    data, so neither is broadcast.
    """
    salted = df.withColumn("salt", salt)
    replicated = salted.select(*key, "salt").distinct().join(lookup, list(key))
    return salted.join(replicated.hint("merge"), [*key, "salt"]).drop("salt")


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    tile_rows: int = ROWS_PER_TILE,
) -> DataFrame:
    """Run a many-to-many inner join whose output may be far larger than its input.

    AQE detects skew by input size and misses this fan-out, so output rows are counted per key
    first. Each hot key is split into a grid of tiles: a left row is replicated across one grid row
    and a right row across one grid column, so each pair is joined in exactly one tile.
    """
    num_tasks = task_count(left)
    tagged_keys = left.select(*key, F.lit(True).alias("is_left")).union(
        right.select(*key, F.lit(False))
    )
    left_count = F.count_if("is_left").cast("double")
    right_count = F.count_if(~F.col("is_left"))
    num_tiles = F.least(
        F.ceil(left_count * right_count / tile_rows), F.lit(8 * num_tasks)
    )
    grid_height = F.least(
        num_tiles, F.ceil(F.sqrt(F.try_divide(num_tiles * left_count, right_count)))
    )
    grids = tagged_keys.groupBy(*key).agg(
        num_tiles.alias("tiles"), grid_height.alias("lines")
    )
    hot_keys, hot_key_count = scratch.save_and_count(grids.filter(F.col("tiles") > 1))
    if not hot_key_count:
        return left.join(right, list(key))

    grid_dims = {
        "line": F.col("lines"),
        "column": F.ceil(F.col("tiles") / F.col("lines")),
    }

    def assign_tiles(df: DataFrame, hashed_dim: str, replicated_dim: str) -> DataFrame:
        with_grid = null_safe_join(df, hot_keys, key, "left").fillna(
            1, ["tiles", "lines"]
        )
        return with_grid.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), grid_dims[hashed_dim]).alias(hashed_dim),
            F.explode(F.sequence(F.lit(0), grid_dims[replicated_dim] - 1)).alias(
                replicated_dim
            ),
        ).repartition(num_tasks, *key, *grid_dims)

    tiled_right = assign_tiles(right, "column", "line").hint("merge")
    return (
        assign_tiles(left, "line", "column")
        .join(tiled_right, [*key, *grid_dims])
        .drop(*grid_dims)
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add ``running_total`` (including the current row) and ``group_total``.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned
    evenly, and each partition is summed independently and offset by the totals of earlier ones.
    The checkpoint pins the range boundaries, which Spark chooses by sampling. ``group_cols`` must
    be non-null, and ``order_cols`` must have no ties within a group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    blocks = scratch.checkpoint(partitioned.withColumn("block", F.spark_partition_id()))
    block_key = [*group_cols, "block"]

    group_window = Window.partitionBy(*group_cols)
    cumulative_total = F.sum("block_total").over(group_window.orderBy("block"))
    offsets = (
        blocks.groupBy(*block_key)
        .agg(F.sum(value).alias("block_total"))
        .select(
            *block_key,
            (cumulative_total - F.col("block_total")).alias("offset"),
            F.sum("block_total").over(group_window).alias("group_total"),
        )
    )

    block_window = (
        Window.partitionBy(*block_key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks.join(offsets, block_key).select(
        *df.columns,
        (F.col("offset") + F.sum(value).over(block_window)).alias("running_total"),
        "group_total",
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Large counts are split into chunks and repartitioned across all tasks before being exploded.
    """
    other_cols = [name for name in df.columns if name != count_col]
    remaining = F.sequence(F.col(count_col), F.lit(1), F.lit(-chunk))
    chunks = df.filter(F.col(count_col) > 0).select(
        *other_cols, F.explode(remaining).alias("remaining")
    )
    repartitioned = chunks.repartition(task_count(df), *chunks.columns)
    copies = F.array_repeat(F.lit(0), F.least("remaining", F.lit(chunk)).cast("int"))
    return repartitioned.select(*other_cols, F.explode(copies)).select(*other_cols)


def task_count(df: DataFrame) -> int:
    """Return a task count that uses the whole cluster, for work that is heavy for its input size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)
