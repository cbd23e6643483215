"""Check the stock ledger, forecast accuracy and shortage impact against hand-computed results."""

from __future__ import annotations

from datetime import date

from tests.tables import to_multiset, forecast, link, make_lot_row, order, week


def test_ledger_tracks_lots_across_missing_snapshot(run_job):
    def make_lot_snapshot(
        run_index: int, item: str, balance: str | None, lot_id: int | None
    ) -> dict:
        return make_lot_row(
            "10", item, balance, lot_id=lot_id, snapshot_date=week(run_index)
        )

    opening_lots = [
        ("A", "10", 1),
        ("A", "5", 2),
        ("A", "x", 3),
        ("A", "1", None),
        ("B", "4", 5),
    ]
    closing_lots = [
        ("A", "3", 1),
        ("A", "3", 1),
        ("A", "8", 3),
        ("A", "0.5", None),
        ("A", "7", 4),
    ]
    rows = [
        *(make_lot_snapshot(0, *row) for row in opening_lots),
        *(make_lot_snapshot(2, *row) for row in closing_lots),
    ]
    rows += [
        make_lot_row("10", None, "2", "RM", lot_id=9, snapshot_date=week(n))
        for n in (1, 2)
    ]
    assert run_job("stock_movement_ledger", stock_lots=rows) == to_multiset(
        [
            (week(2), "FG", "10", "A", week(0), 16.0, 7.0, 9.0, 7.5, 21.5),
            (week(2), "FG", "10", "B", week(0), 4.0, 0.0, 4.0, 0.0, 0.0),
            (week(2), "RM", "10", "NA", week(1), 2.0, 0.0, 0.0, 0.0, 2.0),
        ]
    )


def test_forecast_accuracy_uses_latest_order_state_in_complete_months(run_job):
    first_snapshot = date(2025, 1, 1)
    last_snapshot = date(2025, 2, 27)
    default_due_date = date(2025, 1, 20)

    def make_order_line(
        line_id: int | None,
        sku: str,
        cases: str,
        snapshot_date: date = last_snapshot,
        due_date: date = default_due_date,
    ):
        return order(
            "010",
            sku,
            cases,
            order_line_id=line_id,
            snapshot_date=snapshot_date,
            due_date=due_date,
        )

    orders = [
        make_order_line(1, "1-A", "99", first_snapshot),
        make_order_line(1, "1-A", "6"),
        make_order_line(1, "1-A", "x"),
    ]
    orders += [
        make_order_line(2, "2A", "4"),
        make_order_line(None, "2A", "50"),
        make_order_line(3, "2A", "7", due_date=last_snapshot),
    ]
    forecasts = [forecast("202501.0", "10", "1A", "5")] * 2 + [
        forecast("202501", None, "1A", "3")
    ]
    forecasts += [forecast("202502", "10", "1A", "1", snapshot_date=week(1))]
    forecasts += [forecast("202501", "10", "1A", "1", snapshot_date=week(4))]
    assert run_job(
        "forecast_accuracy", open_orders=orders, forecast=forecasts
    ) == to_multiset(
        [
            (week(0), 202501, "10", 10.0, 10.0, 8.0, 0.8),
            (week(0), 202501, "NA", 3.0, 0.0, 3.0, None),
            (week(1), 202501, "10", 0.0, 10.0, 10.0, 1.0),
        ]
    )


def test_shortage_impact_counts_each_ordered_key_once(run_job):
    monthly_demand = (2.0, 2.0, 2.0, 0.0, 0.0, 0.0)
    links = [
        link("1-50", "1-7", demand=monthly_demand),
        link("1-5-A", "01-007"),
        link("1-5-A", "1-50"),
    ]
    links += [
        link("1-50", "1-5-A"),
        link("6A", "1-7"),
        link("1-9A", "1-8", demand=monthly_demand),
    ]
    orders = [
        order("10", "5-A", "4", customer_id=1, due_date=week(3)),
        order("20", "5A", "1", "2", customer_id=1, due_date=week(2)),
        order("20", "5A", "x", customer_id=2),
        order("30", "5A", "-1", customer_id=3, due_date=week(0)),
        order("10", "6A", "9", customer_id=4),
    ]
    tables = {
        "bom_demand": links,
        "open_orders": orders,
        "stock_lots": [make_lot_row("1", "7", "3", "RM")],
    }
    assert run_job("shortage_impact_on_orders", **tables) == to_multiset(
        [
            (week(0), "1", "7", 2, 1.0, 1, 7.0, 2, week(2)),
            (week(0), "1", "8", 1, 2.0, 0, 0.0, 0, None),
        ]
    )
