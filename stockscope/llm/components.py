"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.llm.tables import stage, stage_and_count
from stockscope.operators.skew import null_safe_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the endpoints of the edges (``left``, ``right``).

    Each component is labelled with one of its node IDs. Each round maps every node to the minimum
    of itself and its neighbours, then relabels the edges. Ordering by node ID collapses a star or
    clique immediately. Every third round orders by hash instead, which shortens any chain by a
    constant factor, so the number of rounds is logarithmic in the component size.
    """
    edges, edge_count = stage_and_count(_simplify_edges(edges))
    rounds = []
    while edge_count:
        endpoint_cols = [
            ("left", "right"),
            ("right", "left"),
            ("left", "left"),
            ("right", "right"),
        ]
        pairs = (
            F.struct(F.col(src).alias("node"), F.col(dst).alias("near"))
            for src, dst in endpoint_cols
        )
        sort_key = (
            F.xxhash64("near", F.lit(len(rounds)))
            if len(rounds) % 3 == 2
            else F.col("near")
        )
        neighbours = edges.select(F.inline(F.array(*pairs))).groupBy("node")
        labels_df = stage(neighbours.agg(F.min_by("near", sort_key).alias("component")))
        rounds.append(labels_df)
        edges = relabel(relabel(edges, "left", labels_df), "right", labels_df)
        edges, edge_count = stage_and_count(_simplify_edges(edges))

    components = rounds.pop() if rounds else edges.toDF("node", "component")
    while rounds:
        components = stage(relabel(rounds.pop(), "component", components))
    return components


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node IDs in ``column`` with component labels, leaving unmatched IDs unchanged."""
    lookup_df = components.select(
        F.col("node").alias(column), F.col("component").alias("new_label")
    )
    labelled_df = null_safe_join(df, lookup_df, [column], "left")
    return labelled_df.withColumn(column, F.coalesce("new_label", column)).drop(
        "new_label"
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    endpoints = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return edges.filter(F.col("left") != F.col("right")).select(*endpoints).distinct()
