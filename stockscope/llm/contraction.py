"""Subtree aggregation over a forest using parallel tree contraction (Miller and Reif, 1985).

Each round rakes leaves into their parents, then compresses chains by splicing out non-adjacent
single-child nodes. A removed node's values are added to its parent, preserving the invariant that a
subtree's total is its root's partial sum plus the totals of the root's remaining children. After
contraction, spliced nodes are restored in reverse order, and each adds its child's total.

Each round removes a constant fraction of the nodes, so the number of rounds is logarithmic in the
size of the forest regardless of depth, and the total work is linear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockscope.llm.tables import stage_and_count

_NUMBER_BITS = 48
_ORDERLY_BITS = 10


def subtree_totals(forest: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``n_children`` and its subtree's ``n_leaves`` and value sums.

    ``forest`` has one row per node, with integer ``node`` and ``parent`` columns (``parent`` is
    null for roots). A subtree includes its root, and null values count as 0. Chains contract
    fastest when their node IDs are consecutive. Raises ``ValueError`` if the parent links form a
    cycle.
    """
    sums = [f"sum_{index}" for index in range(len(value_cols) + 1)]
    # XOR the child IDs so that the value equals the child's ID once only one child remains.
    children_df = forest.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.bit_xor("node").alias("child")
    )
    n_children = F.coalesce("n_children", F.lit(0))
    initial_values = [
        (n_children == 0).cast("long"),
        *(F.coalesce(name, F.lit(0)) for name in value_cols),
    ]
    nodes = _shuffle_join(forest, children_df, "node").select(
        "node",
        "parent",
        n_children.alias("n_children"),
        n_children.alias("remaining"),
        "child",
        *(value.alias(name) for value, name in zip(initial_values, sums)),
    )

    rounds, internal_count = [], None
    is_active = ~F.col("raked") & ~F.col("spliced")
    while internal_count != 0:
        contracted_df = _compress(_rake(nodes, sums), sums, len(rounds))
        contracted_df, new_internal_count = stage_and_count(
            contracted_df, is_active & (F.col("remaining") > 0)
        )
        if new_internal_count == internal_count:
            raise ValueError("the parents form a loop")
        rounds.append(contracted_df)
        nodes = contracted_df.filter(is_active)
        internal_count = new_internal_count

    totals_df = nodes
    for contracted_df in reversed(rounds):
        totals_df = _expand(contracted_df, totals_df, sums)
    return totals_df.toDF("node", "n_children", "n_leaves", *value_cols)


def _rake(nodes: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Mark leaves as ``raked`` and add their partial sums to their parents."""
    nodes = nodes.withColumn("raked", F.col("remaining") == 0)
    parent_delta = _node_delta("parent", sums, 1, F.col("node"))
    return _apply_deltas(
        nodes, nodes.filter("raked").select(F.inline(F.array(parent_delta))), sums
    )


def _compress(nodes: DataFrame, sums: Sequence[str], round_number: int) -> DataFrame:
    """Mark non-root nodes as ``spliced`` if their selection bit is set and their only child's isn't.

    Each round uses the next bit of the node ID, which halves a chain of consecutive IDs every time.
    The bit is XORed with a hash of the high-order bits, making selection pseudorandom for other
    IDs.
    """

    def has_selection_bit(column: str) -> Column:
        shifted_id = F.shiftright(
            F.col(column).cast("long"), round_number % _NUMBER_BITS
        )
        high_bits_hash = F.xxhash64(
            F.shiftright(shifted_id, _ORDERLY_BITS), F.lit(round_number)
        )
        return shifted_id.bitwiseXOR(high_bits_hash).bitwiseAND(1) == 1

    is_chain_node = (F.col("remaining") == 1) & F.col("parent").isNotNull()
    nodes = nodes.withColumn(
        "spliced",
        is_chain_node & has_selection_bit("node") & ~has_selection_bit("child"),
    )
    parent_delta = _node_delta(
        "parent", sums, 0, F.col("node").bitwiseXOR(F.col("child"))
    )
    child_delta = _node_delta(
        "child", [F.lit(None).alias(name) for name in sums], 0, F.lit(0), "parent"
    )
    return _apply_deltas(
        nodes,
        nodes.filter("spliced").select(F.inline(F.array(parent_delta, child_delta))),
        sums,
    )


def _node_delta(
    target_col: str,
    sums: Sequence,
    removed_count: int,
    child_xor: Column,
    new_parent: str | None = None,
) -> Column:
    """Build a node update: sum increments, removed child count, child ID XOR and any new parent."""
    return F.struct(
        F.col(target_col).alias("node"),
        *sums,
        F.lit(removed_count).alias("lost"),
        child_xor.alias("toggled"),
        (F.col(new_parent) if new_parent else F.lit(None)).alias("new_parent"),
    )


def _apply_deltas(
    nodes: DataFrame, deltas_df: DataFrame, sums: Sequence[str]
) -> DataFrame:
    """Apply deltas to nodes, pre-aggregating to avoid skew when one parent gets most of them."""
    aggregated_df = deltas_df.groupBy("node").agg(
        *(F.sum(name).alias(f"more_{name}") for name in sums),
        F.sum("lost").alias("lost"),
        F.bit_xor("toggled").alias("toggled"),
        F.max("new_parent").alias("new_parent"),
    )
    updated_cols = {
        **{name: F.col(name) + F.zeroifnull(f"more_{name}") for name in sums},
        "remaining": F.col("remaining") - F.zeroifnull("lost"),
        "child": F.col("child").bitwiseXOR(F.zeroifnull("toggled")),
        "parent": F.coalesce("new_parent", "parent"),
    }
    return (
        _shuffle_join(nodes, aggregated_df, "node")
        .withColumns(updated_cols)
        .select(*nodes.columns)
    )


def _expand(
    contracted_df: DataFrame, next_totals_df: DataFrame, sums: Sequence[str]
) -> DataFrame:
    """Compute totals for all nodes in a round from the totals of the nodes remaining after it."""
    lookup_df = next_totals_df.select(
        F.col("node").alias("heir"), F.struct(*sums).alias("below")
    )
    join_key = F.when(F.col("spliced"), F.col("child")).otherwise(F.col("node"))

    def compute_total(name: str) -> Column:
        partial_sum = F.when(F.col("raked") | F.col("spliced"), F.col(name)).otherwise(
            0
        )
        return (partial_sum + F.zeroifnull(F.col("below")[name])).alias(name)

    joined_df = _shuffle_join(
        contracted_df.withColumn("heir", join_key), lookup_df, "heir"
    )
    return joined_df.select("node", "n_children", *map(compute_total, sums))


def _shuffle_join(nodes: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Left join with sort-merge, not broadcast: both sides grow with the forest and have no skew."""
    return nodes.join(right_df.hint("merge"), key, "left")
