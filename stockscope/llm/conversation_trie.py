"""Build a trie of conversations to find shared prefixes and the bytes saved by sharing them.

A conversation prefix is identified by the sum of the 96-bit hashes of its turns, each hashed with
its depth. Sums can be computed in chunks, so no conversation has to fit in a single task. Texts are
hashed map-side, and are shuffled only for turns with duplicate turn numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockscope.llm.batches import map_rows, batch_by_size
from stockscope.llm.contraction import subtree_totals
from stockscope.llm.tables import digest, stage_with_row_ids, release, stage
from stockscope.operators.skew import null_safe_join

ROOT = -1
TURNS_PER_PART = 1024

_HASH_PART_DIGITS = 12
_DIGEST_SCHEMA = pa.schema({"node": pa.int64(), "ends_sha256": pa.string()})


class Trie(NamedTuple):
    nodes: DataFrame
    """One row per distinct conversation prefix; see ``build_trie``."""
    ends: DataFrame
    """Maps each ``conv_id`` to the ``node`` where the conversation ends."""


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return ``conv_id``, 1-based ``depth``, ``content`` and ``n_bytes`` for each turn.

    The input needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are
    ordered by ``turn``, nulls first, with ties broken by role and text. A null role or text is
    treated as empty, a duplicate row as an additional turn, and a null ``conv_id`` as one more
    conversation. ``content`` is a digest of role and text, and ``n_bytes`` is the text's UTF-8 size.
    """
    turn_key = ("conv_id", "turn")
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    content = digest(F.concat(F.octet_length(role), F.lit(":"), role, text)).alias(
        "content"
    )
    message = F.struct(role.alias("role"), text.alias("text")).alias("said")
    rows = conversations.select(
        *turn_key, content, F.octet_length(text).alias("n_bytes"), message
    )
    turns, sort_cols = rows.drop("said"), ["turn"]
    duplicate_keys = (
        turns.groupBy(*turn_key).count().filter(F.col("count") > 1).drop("count")
    )
    if not duplicate_keys.isEmpty():
        tied = null_safe_join(rows, duplicate_keys, turn_key, "left_semi")
        untied = null_safe_join(turns, duplicate_keys, turn_key, "left_anti")
        turns = tied.unionByName(untied, allowMissingColumns=True)
        sort_cols = ["turn", "said"]
    ordered = turns.repartitionByRange("conv_id", *sort_cols).sortWithinPartitions(
        "conv_id", *sort_cols
    )
    position_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    ordered = stage(ordered.withColumns(position_cols).drop(*sort_cols))
    numbered = _with_running_sum(ordered, "place", F.lit(1), "depth")
    return numbered.select("conv_id", "depth", "content", "n_bytes")


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    part_turns: int = TURNS_PER_PART,
) -> Trie:
    """Build the conversation trie from turns in the format returned by ``number_turns``.

    A node is a distinct prefix of ``depth`` turns, and its members are the ``n_convs`` conversations
    with that prefix. ``node`` is its id and ``conv_id`` is its smallest member; ``parent`` and
    ``parent_conv_id`` are the same values for the prefix one turn shorter. Besides ``n_children``,
    it has two totals over its subtree, itself included: ``n_leaves``, the number of leaf nodes, and
    ``saved_bytes``, the size of each node's last text multiplied by ``n_convs - 1``.

    The root has depth 0, the id ``ROOT`` and no parent. ``conv_ids`` may list conversations with or
    without turns; those without end at the root. If there are no conversations, there are no nodes.
    A node's ``conv_id`` is null only if it has no other member. A task processes ``part_turns``
    turns of one conversation at a time.
    """
    hashed = turns.withColumns(
        {"hash": _turn_hash(), "part": F.floor(F.col("depth") / part_turns)}
    )
    summed = _with_running_sum(hashed.drop("content"), "depth", F.col("hash"), "prefix")
    # The turns are sorted at this point, so nodes along a chain get consecutive ids.
    prefixes = stage_with_row_ids(
        summed.select("conv_id", "depth", "n_bytes", "hash", "prefix"), "row"
    )
    min_ids = F.min("row").alias("node"), F.min("conv_id").alias("conv_id")
    parent_prefix = (F.col("prefix") - F.col("hash")).alias("shorter")
    grouped = prefixes.groupBy("prefix", parent_prefix, "depth", "n_bytes")
    non_root_nodes = grouped.agg(*min_ids, F.count("*").alias("n_convs"))

    end_prefixes = prefixes.select("conv_id", "depth", "prefix")
    root_cols = F.lit(0).cast("long").alias("depth"), F.lit(0).alias("prefix")
    if conv_ids is not None:
        end_prefixes = end_prefixes.union(conv_ids.select("conv_id", *root_cols))
    end_prefixes = stage(
        end_prefixes.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    )
    root = end_prefixes.agg(min_ids[1], F.count("*").alias("n_convs")).filter(
        F.col("n_convs") > 0
    )
    root = root.select("*", *root_cols, F.lit(ROOT).alias("node"))
    nodes = non_root_nodes.unionByName(root, allowMissingColumns=True)

    parents = nodes.select("prefix", "node", "conv_id").toDF(
        "shorter", "parent", "parent_conv_id"
    )
    linked = stage(null_safe_join(nodes, parents, ["shorter"], "left").drop("shorter"))
    release(prefixes)
    saved_bytes = ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes")
    totals = subtree_totals(
        linked.select("node", "parent", saved_bytes), ["saved_bytes"]
    )
    ends = null_safe_join(
        end_prefixes, linked.select("prefix", "node"), ["prefix"]
    ).drop("prefix")
    return Trie(linked.drop("prefix", "n_bytes").join(totals, "node"), ends)


def describe_nodes(trie: Trie) -> DataFrame:
    """Return a per-node report, counting bytes as tokens.

    ``ends_sha256`` hashes the ids of the conversations that end at the node, sorted ascending and
    comma-separated, with null as an empty string. SHA-256 can't be partially aggregated, so each
    node's ids are streamed through it without being held in memory.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node, members in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for index, (_, conv_id) in enumerate(members):
                hasher.update(f"{',' if index else ''}{conv_id or ''}".encode())
            yield node, hasher.hexdigest()

    def batch_digests(rows: Iterator[tuple]) -> Iterator:
        return (zip(*batch) for batch in batch_by_size(compute_digests(rows)))

    ordered = trie.ends.repartition("node").sortWithinPartitions("node", "conv_id")
    digests = map_rows(
        ordered.select("node", F.col("conv_id").cast("string")),
        _DIGEST_SCHEMA,
        batch_digests,
    )
    return trie.nodes.join(digests, "node", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _turn_hash() -> Column:
    """Return a 96-bit hash of a turn and its depth. The sum of a billion fits in 38 digits."""
    hex_digest = F.sha2(
        F.concat("content", F.col("depth").cast("string").cast("binary")), 256
    )
    high, low = (
        F.conv(F.substring(hex_digest, start, _HASH_PART_DIGITS), 16, 10).cast("long")
        for start in (1, 1 + _HASH_PART_DIGITS)
    )
    return (high.cast("decimal(15)") * 16**_HASH_PART_DIGITS + low).cast("decimal(29)")


def _with_running_sum(
    turns: DataFrame, order_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the running sum of ``value`` within each conversation.

    Each ``part`` of a conversation is summed independently. The total of the preceding parts is
    added as an extra offset row, which sorts first because its ``order_col`` is null.
    """
    part_key = ("conv_id", "part")
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    offset = F.sum("total").over(conv_window.rowsBetween(Window.unboundedPreceding, -1))
    offset_rows = turns.groupBy(*part_key).agg(F.sum(value).alias("total"))
    offset_rows = offset_rows.select(*part_key, offset.alias("term")).dropna(
        subset="term"
    )
    terms = turns.withColumn("term", value).unionByName(
        offset_rows, allowMissingColumns=True
    )
    part_window = (
        Window.partitionBy(*part_key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return terms.withColumn(output_col, F.sum("term").over(part_window)).dropna(
        subset=order_col
    )
