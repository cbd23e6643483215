"""Tests for list inclusion rules against hand-computed results."""

from __future__ import annotations

from datetime import date

from stockscope.operators import finished_goods, health, live_lists, raw_materials
from stockscope.operators.relational import with_ref
from stockscope.sources.quantities import (
    HEALTH_FORECAST_COLUMNS,
    HEALTH_ORDER_COLUMNS,
    HEALTH_STOCK_COLUMNS,
)
from tests.tables import (
    to_multiset,
    make_feeds,
    forecast,
    label,
    link,
    make_listing_row,
    make_lot_row,
    order,
    collect_sorted_refs,
    status,
)


def make_health_row(
    ref, stock=("0", "0", "0"), orders=("0", "0"), forecasts=("0", "0")
) -> dict:
    columns = HEALTH_STOCK_COLUMNS + HEALTH_ORDER_COLUMNS + HEALTH_FORECAST_COLUMNS
    return {"ref": ref, "item_2": ref, **dict(zip(columns, stock + orders + forecasts))}


def test_stock_rule_requires_all_balances_numeric_and_positive_total(spark):
    lots = [
        *(make_lot_row("10", "1A", balance) for balance in ("5", "-4.999999")),
        *(make_lot_row("10", "2A", balance) for balance in ("5", None)),
        *(make_lot_row("10", "3A", balance) for balance in ("0.1", "0.2", "-0.3")),
        *(
            make_lot_row(site, "4A", balance)
            for site, balance in ((None, "2"), ("NA", "-1"))
        ),
        make_lot_row("10", "5", "9", sheet="RM"),
    ]
    assert collect_sorted_refs(
        finished_goods.universe(make_feeds(spark, stock_lots=lots))
    ) == ["10_1A", "NA_4A"]


def test_order_rule_treats_nulls_as_zero_and_has_no_date_limit(spark):
    orders = [
        order("10", "1-A", None, "4", due_date=date(2030, 1, 1)),
        order("10", "2-A", None, "n/a"),
        order("10", "3-A", "4"),
        order("10", "3A", None, "-4"),
    ]
    assert collect_sorted_refs(
        finished_goods.universe(make_feeds(spark, open_orders=orders))
    ) == ["10_1A"]


def test_forecast_horizon_is_twelve_months_from_end_of_march(spark):
    rows = [
        forecast(month, "010", f"{month}-A", "1", snapshot_date=date(2024, 3, 31))
        for month in ("202402", "202403", "202413", "202502", "202503", "TBD")
    ]
    live_items = finished_goods.universe(make_feeds(spark, forecast=rows))
    assert collect_sorted_refs(live_items) == ["10_202403A", "10_202413A", "10_202502A"]


def test_assigns_tier_from_first_matching_rule(spark):
    feeds = make_feeds(
        spark,
        stock_lots=[make_lot_row("10", "1A", "1")],
        open_orders=[order("10", sku, "1") for sku in ("1-A", "2-A")],
        forecast=[forecast("202502", "10", sku, "1") for sku in ("2-A", "3-A")],
        item_listing=[
            make_listing_row("10", item) for item in ("3A", "4A", "4A", "5", "A6")
        ],
    )
    assert to_multiset(
        finished_goods.tiers(feeds).drop("snapshot_date", "location")
    ) == to_multiset(
        [
            ("1A", True, True, False, False, "stock"),
            ("2A", False, True, True, False, "orders"),
            ("3A", False, False, True, True, "forecast"),
            ("4A", False, False, False, True, "listed"),
        ]
    )


def test_material_stock_is_netted_by_raw_code_before_normalization(spark):
    balances = [
        ("007", "5"),
        ("7", "-5"),
        ("08", "1"),
        ("8.0", "1"),
        ("1e5", "1"),
        ("X9", "1"),
    ]
    feeds = make_feeds(
        spark,
        stock_lots=[make_lot_row("010", *entry, sheet="RM") for entry in balances],
    )
    stocked = with_ref(raw_materials.stocked(feeds["stock_rm"]), "campus")
    assert collect_sorted_refs(stocked) == [
        "10_100000",
        "10_7",
        "10_8",
        "10_8",
        "10_NA",
    ]


def test_label_and_demand_rules_are_evaluated_per_row(spark):
    feeds = make_feeds(
        spark,
        label_stock=[
            label("10", "05", "5"),
            label("10", "05", "-5"),
            label("10", "6", "5", "PKG"),
        ],
        bom_demand=[
            link("p", "100-7", demand=(9.0, None, 0.0, 0.0, 0.0, 0.0)),
            link("p", "100-008-X", demand=(1.0,) * 6),
            link("p", "100-008-X", demand=(-9.0,) * 6),
        ],
        campus_map=[{"location": "10", "campus": "0100"}],
    )
    assert collect_sorted_refs(raw_materials.universe(feeds)) == ["100_008", "100_5"]


def test_listed_materials_map_to_every_campus_of_their_location(spark):
    campuses = [("10", "100"), ("10", "100"), ("10", "101"), (None, "990")]
    feeds = make_feeds(
        spark,
        item_listing=[
            make_listing_row("10", "5", "PKG"),
            make_listing_row("99", "6", "ING"),
            make_listing_row(None, "7", "LBL"),
            make_listing_row("10", "8", "MRO"),
        ],
        campus_map=[{"location": site, "campus": campus} for site, campus in campuses],
    )
    assert collect_sorted_refs(raw_materials.universe(feeds)) == [
        "100_5",
        "101_5",
        "990_7",
        "NA_6",
    ]


def test_colliding_legacy_keys_are_not_deduplicated(spark):
    feeds = make_feeds(
        spark,
        stock_lots=[
            make_lot_row("10", "123-AB", "1"),
            make_lot_row("10", "123-CD", "1"),
        ],
    )
    legacy_refs = live_lists.with_legacy_keys(live_lists.live_refs(feeds))
    assert to_multiset(legacy_refs, "source_ref", "ref") == to_multiset(
        [("10_123-AB", "10_123"), ("10_123-CD", "10_123")]
    )


def test_health_rules_overlap_and_exclude_negative_or_null_stock(spark):
    health_fg = make_feeds(
        spark,
        health_fg=[
            make_health_row("held", stock=("0", "2", "0")),
            make_health_row("both", orders=("3", "0"), forecasts=("9", None)),
            make_health_row("zero", orders=("0.0", "0")),
            make_health_row("negative", ("-1", "0", "0"), ("3", "0"), ("9", "9")),
            make_health_row("unreadable", ("5", None, "0"), ("3", "0"), ("9", "9")),
        ],
    )["health_fg"]

    def collect_items(rule):
        return [row.item_2 for row in health.fg_items(health_fg, rule).collect()]

    assert collect_items(health.has_stock()) == ["held"]
    assert (
        collect_items(health.has_orders_only())
        == collect_items(health.has_forecast_only())
        == ["both"]
    )


def test_active_status_join_fans_out_on_duplicate_keys(spark):
    feeds = make_feeds(
        spark,
        health_fg=[
            make_health_row(ref)
            for ref in ("10-1A", "10_1A", "10-1A", "10-3A", None, None)
        ],
        item_status=[
            *[
                status(ref, "ACTIVE")
                for ref in ("10-1A", "10-1A", "10-2A", "10-2A", None)
            ],
            status("10-3A", "Active"),
        ],
    )
    active = health.active_status_rows(feeds["health_fg"], "ref", feeds["status_fg"])
    assert collect_sorted_refs(active) == [None] * 2 + ["10_1A"] * 6 + ["10_2A"] * 2


def test_legacy_lists_have_null_refs_for_health_rule_matches(spark):
    feeds = make_feeds(
        spark,
        health_fg=[make_health_row("10-1A", stock=("5", "0", "0"))],
        item_status=[status("10-2A", "ACTIVE")],
    )
    assert collect_sorted_refs(health.both_lists(feeds)) == ["10_1A", "10_2A"]
    assert collect_sorted_refs(health.legacy_lists(feeds)) == [None, "10_2A"]
