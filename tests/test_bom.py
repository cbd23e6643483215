"""Tests on bills of materials (BOMs) that are deeper, wider and more complex than real ones."""

from __future__ import annotations

from itertools import pairwise

from stockscope.operators import bom, finished_goods, raw_materials
from stockscope.plans.bom import bom_total_quantities
from stockscope.sources.store import TableStore
from tests.tables import to_multiset, make_feeds, link, make_lot_row, write_tables


def chains(*paths: str) -> list[dict]:
    """Build BOM links from path strings in which each character is a ref."""
    return [
        link(parent, component)
        for path in paths
        for parent, component in pairwise(path)
    ]


def make_bom_edges(spark, links: list[dict]):
    return bom.links(make_feeds(spark, bom_demand=links)["bom_demand"])


def test_where_used_finds_shortest_path_without_depth_limit(spark):
    cycle_links = [link(str(n), str((n + 1) % 70)) for n in range(70)]
    where_used_df = bom.where_used(
        make_bom_edges(spark, [*cycle_links, link("top", "0"), link("top", "60")])
    )

    depths = {
        (row.used_in_ref, row.comp_ref): (row.depth, row.is_top)
        for row in where_used_df.collect()
    }

    assert len(depths) == 71 * 70
    assert depths["5", "5"] == (70, False)
    assert depths["top", "59"] == (60, True)
    assert depths["top", "61"] == (2, True)


def test_where_used_joins_purchased_materials_once_regardless_of_depth(
    spark, monkeypatch
):
    joined_counts = []
    original_join = bom.fan_out_join

    def count_and_join(left_df, right_df, key):
        joined_counts.append(right_df.filter("comp_ref LIKE 'bought%'").count())
        return original_join(left_df, right_df, key)

    monkeypatch.setattr(bom, "fan_out_join", count_and_join)
    links = [*chains("abcd"), *(link("d", f"bought{n}") for n in range(50))]
    where_used_df = bom.where_used(make_bom_edges(spark, links)).filter(
        "comp_ref LIKE 'bought%'"
    )

    ancestors = [("a", 4, True), ("b", 3, False), ("c", 2, False), ("d", 1, False)]
    assert to_multiset(where_used_df, "used_in_ref", "depth", "is_top") == to_multiset(
        ancestors * 50
    )
    assert sum(joined_counts) == 50


def test_low_level_codes_distinguish_cycle_members_from_descendants(spark):
    links = chains("tuvw", "tw", "uaba", "bmxyzx", "zcc", "cn", "xpqp")

    actual = {
        row.ref: (row.state, row.level)
        for row in bom.low_level_codes(make_bom_edges(spark, links)).collect()
    }

    assert actual == {
        **{ref: ("ok", level) for level, ref in enumerate("tuvw")},
        **dict.fromkeys("abxyzcpq", ("on_loop", None)),
        **dict.fromkeys("mn", ("below_loop", None)),
    }


def test_cycle_links_are_grouped_by_strongly_connected_component(spark):
    cycle_links_df = bom.find_cycle_links(
        make_bom_edges(spark, chains("bcb", "cdc", "da", "aa"))
    )
    assert to_multiset(
        cycle_links_df, "parent_ref", "comp_ref", "loop_ref"
    ) == to_multiset(["bcb", "cbb", "cdb", "dcb", "aaa"])


def test_sums_quantities_over_all_paths_and_records_roots_with_cycles(
    spark, tmp_path, output_dir
):
    diamond_links = [
        edge
        for n in range(5)
        for side, quantity in (("left", 1.0), ("right", 2.0))
        for edge in (
            link(f"{n}", f"{side}{n}", quantity),
            link(f"{side}{n}", f"{n + 1}"),
        )
    ]
    ignored_links = [
        link("0", "left0", 0.5),
        link("5", "0", 0.0),
        link("5", "0", float("nan")),
    ]
    data_dir = write_tables(
        tmp_path, bom_demand=diamond_links + ignored_links + chains("txyx", "t5")
    )

    totals_df = bom_total_quantities(spark, data_dir, output_dir)

    assert to_multiset(totals_df.drop("snapshot_date")) == to_multiset(
        [("0", "5", 3.0**5, 2**5)]
    )
    assert to_multiset(
        TableStore(spark, output_dir).read("looping_tops"), "top_ref"
    ) == to_multiset(["t"])


def test_flatten_aggregates_paths_from_different_iterations_into_one_row(spark):
    direct_links = [link(parent, "z", 10.0) for parent in "abcdefghi"]
    feeds = make_feeds(spark, bom_demand=chains("abcdefghi") + direct_links)

    totals_df = bom.flatten(bom.weighted_links(feeds["bom_demand"])).totals

    assert to_multiset(totals_df.drop("snapshot_date")) == to_multiset(
        [("a", "z", 90.0, 9)]
    )


def test_materials_are_unused_unless_reachable_from_live_product(spark):
    live_path = ["1-1A", *(f"1-{n}" for n in range(100, 130))]
    paths = [live_path, ["1-7", "1-8", "1-7"], ["1-2A", "1-9"]]
    feeds = make_feeds(
        spark,
        bom_demand=[
            link(*edge, demand=(1.0,) * 6) for path in paths for edge in pairwise(path)
        ],
        stock_lots=[
            make_lot_row("10", "1A", "1"),
            make_lot_row("1", "5", "1", sheet="RM"),
        ],
    )
    unused_df = bom.materials_without_live_product(
        bom.links(feeds["bom_demand"]),
        finished_goods.universe(feeds),
        raw_materials.universe(feeds),
    )
    assert to_multiset(unused_df, "item", "in_bom") == to_multiset(
        [("5", False), *((item, True) for item in "789")]
    )
