"""Shuffle a corpus uniformly at random into shards of exact sizes, using only Spark SQL.

Rows are first hashed into blocks. The number of rows each block sends to each shard is sampled up
front as a matrix, using the hypergeometric distribution those counts follow under a uniform
permutation (Gustedt, 2003). Each block is permuted and split according to its matrix row, the
splits are exchanged, and each shard is permuted again. Every ordering is then equally likely.

A shard may be far too large for one task, so the second permutation is sorted in segments. Segment
sizes are precomputed without the text data.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.llm.tables import nest_columns, release, stage
from stockscope.operators.skew import task_count
from stockscope.sources import scratch
from stockscope.sources.files import Folder

BLOCK_ROWS = 256
MATRIX_CELLS = 2**21

_ROW_HASH_COLUMNS = ("draw", "tie")


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, the row's zero-based position in its shard.

    Shard row counts differ by at most one, with larger shards first. The result depends on the
    rows, ``seed`` and ``block_rows``, but not on the cluster or the input partitioning.

    Every row gets a unique position, regardless of nulls or text length. Duplicate texts are
    shuffled like any other rows, as are fully identical rows, although those start in the same
    block. The input is read twice and must return the same rows both times.

    Only the matrix is sampled on the driver and broadcast. Blocks grow beyond ``block_rows`` if
    the matrix would otherwise exceed ``MATRIX_CELLS`` cells.
    """
    if not 1 <= shards <= MATRIX_CELLS or block_rows < 1:
        raise ValueError(
            f"there must be 1 to {MATRIX_CELLS} shards, and a row to a block"
        )
    nested_df = nest_columns(documents, "shard", "slot")
    nested_df = nested_df.select("document", *_row_hashes(nested_df, seed))
    hashes_df = stage(nested_df.select(*_ROW_HASH_COLUMNS))
    num_blocks = max(
        1, min(math.ceil(hashes_df.count() / block_rows), MATRIX_CELLS // shards)
    )
    block_id = F.pmod(F.xxhash64(F.lit("block"), *_ROW_HASH_COLUMNS), num_blocks)
    boundaries = _sample_shard_boundaries(
        hashes_df.groupBy(block_id).count(), shards, seed
    )

    def assign_shards(df: DataFrame) -> DataFrame:
        ranked_df = _permute_blocks(df.withColumn("block", block_id)).join(
            F.broadcast(boundaries), "block"
        )
        sort_key = F.xxhash64(F.lit("shard"), *_ROW_HASH_COLUMNS, "copy")
        segment = F.pmod(sort_key, math.ceil(num_blocks / shards))
        return ranked_df.withColumns(
            {"shard": _shard_for_rank(shards), "again": sort_key, "segment": segment}
        )

    shard_window = Window.partitionBy("shard").orderBy("segment")
    segment_offset = (F.sum("count").over(shard_window) - F.col("count")).alias(
        "earlier"
    )
    segments = assign_shards(hashes_df).groupBy("shard", "segment").count()
    segments = stage(segments.select("shard", "segment", segment_offset))
    release(hashes_df)

    segment_window = Window.partitionBy("shard", "segment").orderBy(
        "again", "block", "rank"
    )
    return (
        assign_shards(nested_df)
        .repartition(task_count(nested_df), "shard", "segment")
        .withColumn("place", F.row_number().over(segment_window) - 1)
        .join(F.broadcast(segments), ["shard", "segment"])
        .select(
            "document.*", "shard", (F.col("earlier") + F.col("place")).alias("slot")
        )
    )


def write_shards(documents: DataFrame, output_dir: str, shards: int, **options) -> None:
    """Shuffle and write to a new Parquet directory partitioned by ``shard``, files in ``slot`` order."""
    shuffled_df = shuffle_into_shards(documents, shards, **options)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def communication_matrix(
    block_sizes: np.ndarray, shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each block sends to each of ``shards`` evenly sized shards."""
    base_size, remainder = divmod(int(block_sizes.sum()), shards)
    matrix = np.zeros((len(block_sizes), shards), np.int64)
    unassigned = block_sizes.astype(np.int64)
    for shard in range(shards):
        matrix[:, shard] = _sample_hypergeometric(
            unassigned, base_size + (shard < remainder), rng
        )
        unassigned -= matrix[:, shard]
    return matrix


def _sample_hypergeometric(
    population: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the count per category in a sample of ``size`` items drawn without replacement.

    NumPy's sampler is limited to a billion items. This uses Bernoulli sampling to pick a uniform
    subset of roughly the target size. An oversized subset is subsampled, and an undersized one is
    topped up from the remaining items. Each iteration reduces the error to about its square root.
    """
    counts = np.zeros_like(population)
    while size:
        sample = rng.binomial(population, size / population.sum())
        if sample.sum() > size:
            population = sample
        else:
            counts = counts + sample
            population = population - sample
            size = size - int(sample.sum())
    return counts


def _row_hashes(df: DataFrame, seed: int) -> list[Column]:
    """Return two hashes that identify distinct rows, keeping order deterministic on task retry."""
    hash_inputs = [F.lit(seed)]
    for field in df.schema["document"].dataType:
        value = F.col("document").getField(field.name)
        type_name = field.dataType.simpleString()
        is_hashable = "map<" not in type_name and "variant" not in type_name
        hash_inputs += [value.isNull(), value if is_hashable else value.cast("string")]
    return [F.xxhash64(*hash_inputs).alias("draw"), F.hash(*hash_inputs).alias("tie")]


def _sample_shard_boundaries(
    block_sizes: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Sample ``cuts`` for each ``block``: the exclusive end rank of its split for each shard."""
    spark = block_sizes.sparkSession
    block_ids, counts = (
        np.array(sorted(block_sizes.collect()), np.int64).reshape(-1, 2).T
    )
    matrix = communication_matrix(counts, shards, np.random.default_rng(seed % 2**64))
    boundaries = zip(block_ids.tolist(), matrix.cumsum(axis=1).tolist())
    folder = Folder(spark, scratch.new_scratch_dir(spark, "matrix"))
    folder.write_text(
        "cuts", "\n".join(json.dumps({"block": b, "cuts": c}) for b, c in boundaries)
    )
    return spark.read.schema("block long, cuts array<long>").json(folder / "cuts")


def _permute_blocks(df: DataFrame) -> DataFrame:
    """Add ``copy`` to distinguish duplicate rows, and a random ``rank`` within each block."""
    duplicate_window = Window.partitionBy("block", *_ROW_HASH_COLUMNS).orderBy("draw")
    sort_key = F.xxhash64(F.lit("rank"), *_ROW_HASH_COLUMNS, "copy")
    block_window = Window.partitionBy("block").orderBy(
        sort_key, *_ROW_HASH_COLUMNS, "copy"
    )
    return (
        df.repartition(task_count(df), "block")
        .withColumn("copy", F.row_number().over(duplicate_window))
        .withColumn("rank", F.row_number().over(block_window) - 1)
    )


def _shard_for_rank(shards: int) -> Column:
    """Find the shard index, the number of ``cuts`` at or before ``rank``, by binary search."""

    def search_step(index: Column, step: Column) -> Column:
        can_advance = F.get("cuts", index + step - 1) <= F.col("rank")
        return F.when(can_advance, index + step).otherwise(index)

    steps = [2**power for power in reversed(range(shards.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), search_step)
