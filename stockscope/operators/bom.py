"""Graph operations on the bill of materials (BOM), with weekly parent-to-component edges.

Real BOMs contain cycles, and no maximum depth is assumed. Each iteration writes its result to the
shared scratch directory and uses a count collected along the way to check for convergence.
All weeks are processed together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockscope.operators.relational import append
from stockscope.operators.skew import fan_out_join, null_safe_join
from stockscope.sources.scratch import save_and_count, stage

WEEK = "snapshot_date"
PARENT = "parent_ref"
COMPONENT = "comp_ref"
LINK = (WEEK, PARENT, COMPONENT)


def links(bom_demand: DataFrame) -> DataFrame:
    """Return the distinct parent-component edges for each week."""
    return bom_demand.select(*LINK).dropna().distinct()


def weighted_links(bom_demand: DataFrame) -> DataFrame:
    """Return edges with a finite, positive ``quantity`` per parent, keeping the max per edge."""
    quantity = F.col("quantity_per")
    valid_edges = bom_demand.dropna(subset=LINK).filter(
        (quantity > 0) & (quantity < float("inf"))
    )
    return valid_edges.groupBy(*LINK).agg(F.max(quantity).alias("quantity"))


def _distinct_refs(rows: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column`` per week, aliased as ``ref``."""
    return rows.select(WEEK, F.col(column).alias("ref")).distinct()


def _join_refs(
    rows: DataFrame, column: str, refs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``refs`` on week and ``column`` = ``ref``."""
    return null_safe_join(
        rows, refs.withColumnRenamed("ref", column), [WEEK, column], how
    )


def _with_ref_flag(
    rows: DataFrame, column: str, refs: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``column`` appears in ``refs``."""
    joined = _join_refs(rows, column, refs.withColumn(name, F.lit(True)), "left")
    return joined.withColumn(name, F.col(name).isNotNull())


def _prune_layers(graph: DataFrame, end: str) -> list[DataFrame]:
    """Iteratively prune the graph from one end and return the remaining edges at each step.

    An edge is removed when no edge continues beyond its ``end``. The last step holds the edges that
    can't be pruned: downstream of a cycle when pruning parents, upstream when pruning components.
    """
    other_end = COMPONENT if end == PARENT else PARENT
    graph, edge_count = save_and_count(graph)
    steps = [graph]
    while edge_count:
        remaining = _join_refs(
            graph, end, _distinct_refs(graph, other_end), "left_semi"
        )
        graph, new_edge_count = save_and_count(remaining.select(*LINK))
        if new_edge_count == edge_count:
            break
        steps.append(graph)
        edge_count = new_edge_count
    return steps


def _extend_paths(heads: DataFrame, tails: DataFrame) -> DataFrame:
    """Extend each path in ``heads`` with every path in ``tails`` that starts at its end node."""
    heads = heads.withColumnRenamed(COMPONENT, "via")
    tails = tails.select(
        WEEK, F.col(PARENT).alias("via"), COMPONENT, F.col("depth").alias("rest")
    )
    depth = (F.col("depth") + F.col("rest")).alias("depth")
    return fan_out_join(heads, tails, [WEEK, "via"]).select(*LINK, "is_top", depth)


def _keep_min_depth(*paths: DataFrame) -> DataFrame:
    """Union the paths and keep the minimum ``depth`` for each parent-component pair."""
    return append(*paths).groupBy(*LINK, "is_top").agg(F.min("depth").alias("depth"))


def _shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths from edges of depth 1.

    Each iteration doubles the depth covered: a longer shortest path is a path of exactly the
    current maximum depth followed by a known path. Each iteration saves only the new pairs.
    """
    max_depth = 1
    new_paths, frontier_size = save_and_count(edges)
    paths = new_paths
    while frontier_size:
        extended = _extend_paths(
            new_paths.filter(F.col("depth") == max_depth),
            paths.filter(~F.col("is_top")),
        )
        new_paths, frontier_size = save_and_count(
            _keep_min_depth(paths, extended).filter(F.col("depth") > max_depth),
            F.col("depth") == 2 * max_depth,
        )
        paths = append(paths, new_paths)
        max_depth *= 2
    return paths


def where_used(graph: DataFrame) -> DataFrame:
    """Return each component's ancestors and the shortest path length to each.

    Most edges end in a purchased material, which is a leaf. Only assembly edges are traversed
    iteratively; leaves are joined once, to the completed paths that end at their parents.
    """
    graph = stage(graph)
    is_assembly = F.col("is_assembly")
    graph = stage(
        _with_ref_flag(graph, COMPONENT, _distinct_refs(graph, PARENT), "is_assembly")
    )
    graph = _with_ref_flag(
        graph,
        PARENT,
        _distinct_refs(graph.filter(is_assembly), COMPONENT),
        "is_component",
    )
    is_top = (~F.col("is_component")).alias("is_top")
    edges = stage(graph.select(*LINK, is_assembly, is_top, F.lit(1).alias("depth")))

    assembly_paths = _shortest_paths(edges.filter(is_assembly).drop("is_assembly"))
    leaf_edges = edges.filter(~is_assembly).drop("is_assembly")
    leaf_paths = _keep_min_depth(
        leaf_edges, _extend_paths(assembly_paths, leaf_edges.filter(~F.col("is_top")))
    )
    return append(assembly_paths, leaf_paths).select(
        WEEK, COMPONENT, F.col(PARENT).alias("used_in_ref"), "depth", "is_top"
    )


def _min_reachable_refs(graph: DataFrame) -> DataFrame:
    """Return each ref's minimum ancestor (``above``) and descendant (``below``), self included."""

    def directed_edges(side: str, source: str, target: str) -> DataFrame:
        return graph.select(
            WEEK,
            F.lit(side).alias("side"),
            F.col(source).alias("ref"),
            F.col(target).alias("to"),
        )

    edges = append(
        directed_edges("above", PARENT, COMPONENT),
        directed_edges("below", COMPONENT, PARENT),
    )
    node_key = [WEEK, "side", "ref"]
    labels = edges.select(*node_key).distinct()
    labels = labels.withColumns({"least": F.col("ref"), "improved": F.lit(True)})
    changed = True
    while changed:
        messages = null_safe_join(edges, labels.filter("improved"), node_key).select(
            WEEK, "side", F.col("to").alias("ref"), F.col("least").alias("offer")
        )
        candidate_label = F.min("offer")
        current_label = F.min("least")
        labels, changed = save_and_count(
            append(labels, messages)
            .groupBy(*node_key)
            .agg(
                F.least(current_label, candidate_label).alias("least"),
                (candidate_label < current_label).alias("improved"),
            ),
            F.col("improved"),
            save=stage,
        )
    return labels.groupBy(WEEK, "ref").agg(
        *(
            F.min(F.when(F.col("side") == side, F.col("least"))).alias(side)
            for side in ("above", "below")
        )
    )


def _find_cycle_links(pruned_graph: DataFrame) -> DataFrame:
    """Return the edges on a cycle, given a graph already pruned from the parent end.

    Refs on the same cycle share their minimum ancestor and descendant labels. If both labels are
    the same ref, they all lie on cycles through it. Edges between differently labeled refs are on
    no cycle. Unresolved edges only occur with cycles downstream of others, and are searched again.
    """
    cycle_edges = []
    while True:
        core = _prune_layers(pruned_graph, COMPONENT)[-1]
        labels = _min_reachable_refs(core)
        component_labels = labels.withColumnsRenamed(
            {"above": "its_above", "below": "its_below"}
        )
        candidates = _join_refs(
            _join_refs(core, PARENT, labels), COMPONENT, component_labels
        ).filter(
            (F.col("above") == F.col("its_above"))
            & (F.col("below") == F.col("its_below"))
        )
        is_resolved = F.col("above") == F.col("below")
        candidates, unresolved_count = save_and_count(candidates, ~is_resolved)
        cycle_edges.append(
            candidates.filter(is_resolved).select(
                *LINK, F.col("above").alias("loop_ref")
            )
        )
        if not unresolved_count:
            return append(*cycle_edges)
        pruned_graph = _prune_layers(
            candidates.filter(~is_resolved).select(*LINK), PARENT
        )[-1]


def find_cycle_links(graph: DataFrame) -> DataFrame:
    """Return cycle edges, with their strongly connected component's minimum ref as ``loop_ref``."""
    return _find_cycle_links(_prune_layers(graph, PARENT)[-1])


def low_level_codes(graph: DataFrame) -> DataFrame:
    """Return each ref's low-level code (longest path from a root), or why it is undefined."""
    steps = _prune_layers(graph, PARENT)
    pruned_graph = steps[-1]

    def tag_refs(rows: DataFrame, end: str, name: str, value: int | bool) -> DataFrame:
        return rows.select(WEEK, F.col(end).alias("ref"), F.lit(value).alias(name))

    tagged_refs = append(
        tag_refs(steps[0], PARENT, "chain", 0),
        *(
            tag_refs(step, COMPONENT, "chain", depth)
            for depth, step in enumerate(steps, 1)
        ),
        tag_refs(pruned_graph, COMPONENT, "below_loop", True),
        tag_refs(_find_cycle_links(pruned_graph), COMPONENT, "on_loop", True),
    )
    state = (
        F.when(F.bool_or("on_loop"), "on_loop")
        .when(F.bool_or("below_loop"), "below_loop")
        .otherwise("ok")
    )
    return tagged_refs.groupBy(WEEK, "ref").agg(
        state.alias("state"), F.when(state == "ok", F.max("chain")).alias("level")
    )


@dataclass(frozen=True)
class FlattenedBom:
    """A BOM flattened to top-level products and purchased materials."""

    totals: DataFrame
    """Per-unit ``quantity`` and path count (``chains``) for each top-level product and leaf."""
    looping_tops: DataFrame
    """Top-level products excluded from the totals because their BOM contains a cycle."""


def _aggregate_paths(paths: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum ``quantity`` and ``chains`` for each parent-component pair."""
    totals = (F.sum(name).alias(name) for name in ("quantity", "chains"))
    return paths.groupBy(*LINK, *extra_group_cols).agg(*totals)


def flatten(weighted_graph: DataFrame) -> FlattenedBom:
    """Multiply quantities along every path from a top-level product to a purchased material.

    Each iteration expands every sub-assembly into its current BOM, doubling the depth covered.
    Paths between two refs are aggregated within the iteration, so they are never fully enumerated.
    Paths that end in a purchased material are complete and are not rewritten by later iterations.
    """
    steps = _prune_layers(weighted_graph, COMPONENT)
    graph = steps[0]
    cycle_ancestors = _distinct_refs(steps[-1], PARENT)
    acyclic_edges = _join_refs(graph, PARENT, cycle_ancestors, "left_anti").withColumn(
        "chains", F.lit(1).cast("long")
    )
    is_assembly = F.col("is_assembly")
    new_paths, frontier_size = save_and_count(
        _with_ref_flag(
            acyclic_edges, COMPONENT, _distinct_refs(graph, PARENT), "is_assembly"
        ),
        is_assembly,
    )
    leaf_paths = []
    while frontier_size:
        paths = append(*leaf_paths, new_paths)
        frontier = new_paths.filter(is_assembly).select(
            WEEK,
            PARENT,
            F.col(COMPONENT).alias("via"),
            F.col("quantity").alias("units"),
            F.col("chains").alias("ways"),
        )
        expanded = fan_out_join(
            frontier, paths.withColumnRenamed(PARENT, "via"), [WEEK, "via"]
        ).select(
            *LINK,
            is_assembly,
            (F.col("units") * F.col("quantity")).alias("quantity"),
            (F.col("ways") * F.col("chains")).alias("chains"),
        )
        leaf_paths.append(new_paths.filter(~is_assembly))
        new_paths, frontier_size = save_and_count(
            _aggregate_paths(expanded, "is_assembly"), is_assembly
        )

    components = _distinct_refs(graph, COMPONENT)
    root_paths = _join_refs(
        append(*leaf_paths, new_paths), PARENT, components, "left_anti"
    )
    totals = _aggregate_paths(root_paths).withColumnsRenamed(
        {PARENT: "top_ref", COMPONENT: "leaf_ref"}
    )
    cyclic_roots = _join_refs(cycle_ancestors, "ref", components, "left_anti")
    return FlattenedBom(totals, cyclic_roots.withColumnRenamed("ref", "top_ref"))


def materials_without_live_product(
    graph: DataFrame, fg_list: DataFrame, rm_list: DataFrame
) -> DataFrame:
    """Return live materials no live finished good uses at any level, with an ``in_bom`` flag."""
    reached = F.col("reached")
    live_items = _distinct_refs(fg_list, "item")
    parent_item = F.get(F.split(PARENT, "-", 2), 1)
    initial_edges = _with_ref_flag(
        graph.withColumn("product", parent_item), "product", live_items, "reached"
    )
    graph, newly_reached = save_and_count(initial_edges.drop("product"), reached)

    bfs_steps = [graph]
    while newly_reached:
        frontier = _distinct_refs(bfs_steps[-1].filter(reached), COMPONENT)
        unreached = bfs_steps[-1].filter(~reached).select(*LINK)
        step, newly_reached = save_and_count(
            _with_ref_flag(unreached, PARENT, frontier, "reached"), reached, save=stage
        )
        bfs_steps.append(step)

    components = (
        append(*bfs_steps)
        .groupBy(WEEK, COMPONENT)
        .agg(F.bool_or(reached).alias("in_use"))
    )
    return (
        rm_list.withColumn(COMPONENT, F.concat_ws("-", "location", "item"))
        .join(components, [WEEK, COMPONENT], "left")
        .filter(~F.col("in_use").eqNullSafe(True))
        .select(WEEK, "location", "item", F.col("in_use").isNotNull().alias("in_bom"))
    )
