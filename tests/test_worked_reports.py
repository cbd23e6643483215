"""Tests for audit and planning reports, using small tables with hand-calculated expected results."""

from __future__ import annotations

from datetime import timedelta

from tests.tables import (
    arrival_time,
    to_multiset,
    forecast,
    label,
    link,
    make_listing_row,
    make_lot_row,
    order,
    status,
    week,
)

RUN_DATE = week(0)


def make_campus_rows(*pairs: tuple) -> list[dict]:
    return [{"location": location, "campus": campus} for location, campus in pairs]


def due(days: int) -> dict:
    return {"due_date": RUN_DATE + timedelta(days)}


def test_method_reconciliation_compares_by_kind_and_ref(run_job):
    lots = [
        make_lot_row("10", "1A", "1"),
        make_lot_row("10", "2A", "1"),
        make_lot_row("1", "7", "1", "RM"),
    ]
    statuses = [status(ref, "ACTIVE") for ref in ("10-1A", "1-7", None)]
    assert run_job(
        "method_reconciliation", stock_lots=lots, item_status=statuses
    ) == to_multiset(
        [
            (RUN_DATE, "FG", "10_2A", "feeds"),
            (RUN_DATE, "FG", "1_7", "health"),
            (RUN_DATE, "RM", "1_7", "feeds"),
        ]
    )


def test_stock_reconciliation_compares_lots_with_health_sheet(run_job):
    balances = [
        ("1A", "0.1"),
        ("1A", "0.2"),
        ("2A", "5"),
        ("2A", "n/a"),
        ("3A", "4"),
        (None, "1"),
    ]
    health_balances = [
        ("1A", "0.3", None),
        ("2A", "3", "4"),
        ("4A", "2", "?"),
        ("5A", "0", "0"),
    ]
    actual = run_job(
        "stock_reconciliation",
        stock_lots=[make_lot_row("10", *entry) for entry in balances],
        health_fg=[
            {"loc": "10", "item_2": item, "usable": usable, "soft_hold": soft_hold}
            for item, usable, soft_hold in health_balances
        ],
    )
    assert actual == to_multiset(
        [
            (RUN_DATE, "10", "2A", 5, 7, -2),
            (RUN_DATE, "10", "3A", 4, None, 4),
            (RUN_DATE, "10", "4A", None, 2, -2),
        ]
    )


def test_reports_live_keys_without_active_status(run_job):
    statuses = [
        status("10-1A", "ACTIVE"),
        status("10-1A", "NEW"),
        status("10-3A", "ACTIVE", "RM"),
    ]
    statuses += [status("10-2_A", value) for value in ("PHASE OUT", "Active", None)]
    actual = run_job(
        "live_but_not_active",
        stock_lots=[make_lot_row("10", "1A", "1"), make_lot_row("10", "2-A", "1")],
        open_orders=[order("10", "3-A", "1")],
        item_listing=[make_listing_row("10", "4A")],
        item_status=statuses,
    )
    assert actual == to_multiset(
        [
            (RUN_DATE, "FG", "10", "2-A", "stock", 3, "Active"),
            (RUN_DATE, "FG", "10", "3A", "orders", 0, None),
        ]
    )


def test_reports_keys_excluded_only_by_blank_balances(run_job):
    lots = [make_lot_row("10", "1A", balance) for balance in ("2", "2", None, "1,200")]
    lots += [
        make_lot_row("10", *entry)
        for entry in [("2A", "-1"), ("2A", ""), ("3A", "5"), ("4A", None)]
    ]
    lots += [
        make_lot_row(None, "7", "0.5", "RM"),
        make_lot_row("NA", "7", "#N/A", "RM"),
    ]
    assert run_job("keys_lost_to_blanks", stock_lots=lots) == to_multiset(
        [(RUN_DATE, "FG", "10", "1A", 4, 2, 4), (RUN_DATE, "RM", "NA", "7", 2, 1, 0.5)]
    )


def test_campus_lookup_audit_classifies_mapping_errors(run_job):
    campus_map = make_campus_rows(
        ("1", "a"), ("2", "a"), ("2", None), ("3", None), (None, "a"), (None, "a")
    )
    actual = run_job(
        "campus_lookup_audit",
        label_stock=[label(location, "7", "1") for location in ("1", "2", "2", "9")],
        item_listing=[make_listing_row("3", "7"), make_listing_row(None, "7")],
        campus_map=campus_map,
    )
    assert actual == to_multiset(
        [
            (RUN_DATE, "label_stock", "2", "ambiguous", 2, 2),
            (RUN_DATE, "label_stock", "9", "unmapped", 0, 1),
            (RUN_DATE, "item_listing", "3", "blank_campus", 1, 1),
            (RUN_DATE, "item_listing", None, "repeated", 2, 1),
        ]
    )


def test_number_profile_assigns_each_quantity_to_one_category(run_job):
    balances = (None, "", "NaN", "-2.5", "0.0000004", " 12 ", "1e3")
    actual = run_job(
        "number_profile",
        stock_lots=[make_lot_row("10", "1A", balance) for balance in balances],
        open_orders=[order("10", "1-A", "3")],
    )
    assert actual == to_multiset(
        [
            (RUN_DATE, "current_inventory_balance", 1, 2, 1, 1, 2, -2.5, 1000, 1009.5),
            (RUN_DATE, "oo_cases", 0, 0, 0, 0, 1, 3, 3, 3),
            (RUN_DATE, "b_t_open_order_cases", 1, 0, 0, 0, 0, None, None, None),
        ]
    )


def test_reports_conflicting_statuses(run_job):
    rows = [status("1-A", "Active"), status("1_A", "ACTIVE"), status("1-A", "ACTIVE")]
    rows += [status("2-A", "NEW"), status("2-A", None), status("2-A", "OBSOLETE", "RM")]
    rows += [
        status("3-A", "ON HOLD"),
        status("3-A", "NEW"),
        status(None, "NEW"),
        status(None, "X"),
    ]
    assert run_job("status_conflicts", item_status=rows) == to_multiset(
        [
            (RUN_DATE, "FG", "1_A", "ACTIVE|Active", 3, True),
            (RUN_DATE, "FG", "3_A", "NEW|ON HOLD", 2, False),
        ]
    )


def test_reports_missing_and_late_exports(run_job):
    arrivals = [
        ("10", 0, 23),
        ("10", 0, 24),
        ("20", 0, 72),
        ("10", 1, 160),
        ("99", 1, 170),
    ]
    lots = [
        make_lot_row(
            location, "1A", "1", snapshot_date=week(n), loaded_at=arrival_time(hours)
        )
        for location, n, hours in arrivals
    ]
    campus_map = make_campus_rows(("10", "1"), ("10", "1"), ("20", "1"), ("30", "1"))
    assert run_job(
        "feed_arrival_gaps", stock_lots=lots, campus_map=campus_map
    ) == to_multiset(
        [
            (RUN_DATE, "stock_lots", "10", 2, 1, 1, "partly_late"),
            (RUN_DATE, "stock_lots", "20", 1, 1, 3, "late"),
            (week(1), "stock_lots", "10", 1, 0, -1, "on_time"),
            (week(1), "stock_lots", "20", 0, 0, None, "missing"),
        ]
    )


def test_reports_item_code_spelling_variants(run_job):
    actual = run_job(
        "key_spelling_variants",
        stock_lots=[
            make_lot_row("10", item, "1") for item in ("1a", "007", "2B", "0", "00")
        ],
        open_orders=[order("10", "1-A", "1"), order("10", "2-B", "1")],
        forecast=[forecast("202501", "10", "1-A", "1")],
        label_stock=[label("10", "7", "1")],
    )
    assert actual == to_multiset(
        [
            ("1A", "1A", 2, True),
            ("1a", "1A", 1, False),
            ("007", "7", 1, True),
            ("7", "7", 1, False),
        ]
    )


def test_reports_orders_due_within_30_days_without_stock(run_job):
    order_lines = [
        order("10", "1-A", "2", **due(30)),
        order("10", "1-A", None, "3", **due(-9)),
    ]
    order_lines += [order("10", "1-A", "50", **due(31)), order("10", "1-A", "50")]
    order_lines += [order("10", sku, "1", **due(0)) for sku in ("2-A", "3-A")]
    lots = [
        make_lot_row("10", "2A", "-4"),
        make_lot_row("10", "3A", "1"),
        make_lot_row("10", "3A", None),
    ]
    assert run_job(
        "fg_zero_stock_orders_30_days", open_orders=order_lines, stock_lots=lots
    ) == to_multiset(
        [
            (RUN_DATE, "10", "1A", 0, 5, 2, RUN_DATE - timedelta(9)),
            (RUN_DATE, "10", "2A", -4, 1, 1, RUN_DATE),
        ]
    )


def test_reports_keys_live_only_due_to_stale_orders(run_job):
    order_lines = [
        order("10", f"{number}-A", "2", **due(-31)) for number in range(1, 6)
    ]
    order_lines += [
        order("10", "1-A", "3", **due(-90)),
        order("10", "2-A", "1", **due(-30)),
    ]
    actual = run_job(
        "fg_live_by_stale_orders",
        open_orders=order_lines,
        stock_lots=[make_lot_row("10", "3A", "1")],
        forecast=[forecast("202501", "10", "4-A", "1")],
        item_listing=[make_listing_row("10", "5A")],
    )
    assert actual == to_multiset(
        [
            (RUN_DATE, "10", "1A", 5, 2, RUN_DATE - timedelta(90), False),
            (RUN_DATE, "10", "5A", 2, 1, RUN_DATE - timedelta(31), True),
        ]
    )


def test_shortfall_accumulates_across_months(run_job):
    actual = run_job(
        "rm_shortfall_by_month",
        bom_demand=[
            link("a", "1-7", demand=(4, 4, 0, 0, 0, 0)),
            link("b", "01-007", demand=(0, 2, 1, None, 3, -9)),
        ],
        stock_lots=[
            make_lot_row("1", "007", "6", "RM"),
            make_lot_row("1", "7", "n/a", "RM"),
        ],
        label_stock=[label("10", "7", "4"), label("10", "7", "99", "PKG")],
        campus_map=make_campus_rows(("10", "1"), ("10", "01")),
    )
    assert actual == to_multiset(
        [
            (RUN_DATE, "1", "7", 3, 1, 10, 1),
            (RUN_DATE, "1", "7", 4, 0, 10, 1),
            (RUN_DATE, "1", "7", 5, 3, 10, 4),
        ]
    )


def test_stock_is_split_by_lot_status(run_job):
    status_balances = [("Usable", "4"), (" soft HOLD ", "1"), (None, "3")]
    status_balances += [("Hard Hold", "2"), ("Hard Hold", "?")]
    lots = [
        make_lot_row("10", "1A", balance, lot_status=lot_status)
        for lot_status, balance in status_balances
    ]
    lots.append(make_lot_row("10", "2A", "0", lot_status="Usable"))
    actual = run_job("stock_hold_shares", stock_lots=lots)
    assert actual == to_multiset([(RUN_DATE, "FG", "10", "1A", 4, 1, 2, 3, 0.3)])


def test_reports_long_holds_only_when_they_keep_a_key_live(run_job):
    def make_lot_history(lot_id: int, item: str, status_codes: str) -> list[dict]:
        status_by_code = {"u": "Usable", "s": "Soft Hold", "h": "Hard Hold"}
        return [
            make_lot_row(
                "10",
                item,
                "5",
                lot_id=lot_id,
                lot_status=status_by_code[code],
                snapshot_date=week(week_index),
            )
            for week_index, code in enumerate(status_codes)
            if code in status_by_code
        ]

    lots = [
        *make_lot_history(1, "28 days", "usss-h"),
        *make_lot_history(2, "21 days", "uussss"),
        *make_lot_history(3, "released", "sssssu"),
        *make_lot_history(4, "held anew", "ssusss"),
        *make_lot_history(5, "gone", "sssss-"),
        *make_lot_history(6, "unreadable sibling", "ssssss"),
        *make_lot_history(7, "negative net", "ssssss"),
        make_lot_row(
            "10", "unreadable sibling", "#N/A", lot_id=8, snapshot_date=week(5)
        ),
        make_lot_row("10", "negative net", "-6", snapshot_date=week(5)),
    ]
    assert run_job("lots_on_long_hold", stock_lots=lots) == to_multiset(
        [(week(5), "FG", "10", "28 days", 1, True, 5, week(1), 28)]
    )


def test_transfer_candidate_is_same_campus_location_with_largest_surplus(run_job):
    stock = [("10", "1A", "2"), ("20", "1A", "9"), ("30", "1A", "7")]
    stock += [("40", "1A", "99"), ("40", "2A", "9")]
    actual = run_job(
        "campus_transfer_candidates",
        stock_lots=[make_lot_row(*entry) for entry in stock],
        open_orders=[
            order("10", "1-A", "5"),
            order("20", "1-A", None, "2"),
            order("10", "2-A", "1"),
        ],
        campus_map=make_campus_rows(
            ("10", "1"), ("20", "1"), ("30", "1"), ("40", "01")
        ),
    )
    assert actual == to_multiset([(RUN_DATE, "10", "1A", 3, "20", 7)])


def test_needed_stock_is_capped_at_demand_and_stock_without_demand_is_idle(run_job):
    lots = [make_lot_row("10", item, "10") for item in ("1A", "2A", "3A", "4A")] + [
        make_lot_row("10", "4A", None)
    ]
    lots += [
        make_lot_row("01", "007", "6", "RM"),
        make_lot_row("1", "8", "2", "RM"),
        make_lot_row("1", "x", "9", "RM"),
    ]
    actual = run_job(
        "stock_health_by_site",
        stock_lots=lots,
        open_orders=[
            order("10", "1-A", "4"),
            order("10", "2-A", "50"),
            order("10", "3-A", "-1"),
        ],
        forecast=[forecast("202501", "10", "1-A", "5")],
        label_stock=[label("10", "7", "2")],
        bom_demand=[link("a", "1-7", demand=(1, 1, None, 0, 0, 0.5))],
        campus_map=make_campus_rows(("10", "1")),
    )
    assert actual == to_multiset(
        [
            (RUN_DATE, "FG", "10", 3, 30, 15, 5, 10, 0.5),
            (RUN_DATE, "RM", "1", 2, 10, 2.5, 5.5, 2, 0.25),
        ]
    )
