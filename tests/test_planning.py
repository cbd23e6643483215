"""Tests for planning reports and spelling checks against hand-computed or brute-force results."""

from __future__ import annotations

from itertools import product

from stockscope.operators import finished_goods, planning, spelling
from tests.tables import (
    to_multiset,
    make_feeds,
    forecast,
    make_lot_row,
    order,
    get_physical_plan,
    week,
)


def test_allocates_stock_by_due_date_with_nulls_last(spark):
    order_lines = [
        (1, None, "4"),
        (2, week(2), "4"),
        (3, week(1), "3"),
        (3, None, "2"),
        (4, week(0), "-1"),
    ]
    feeds = make_feeds(
        spark,
        stock_lots=[make_lot_row("10", "1A", "7.5"), make_lot_row("10", "1A", "n/a")],
        open_orders=[
            order("10", "1-A", cases, order_line_id=line_id, due_date=due_date)
            for line_id, due_date, cases in order_lines
        ],
    )
    allocations = planning.allocate_stock(feeds["stock_fg"], feeds["open_orders"])
    assert to_multiset(
        allocations, "order_line_id", "allocated", "unfilled"
    ) == to_multiset([(3, 5, 0), (2, 2.5, 1.5), (1, 0, 4)])


def test_runout_is_first_month_cumulative_forecast_exceeds_stock(spark):
    cases_by_month = {"202501": "6", "202502": "4", "202503": "1", "202504": "-6"}
    feeds = make_feeds(
        spark,
        stock_lots=[make_lot_row("10", "1A", "10")],
        forecast=[
            forecast(month, "10", "1-A", cases)
            for month, cases in cases_by_month.items()
        ],
    )
    runout = planning.runout_month(feeds["stock_fg"], feeds["forecast"])
    assert to_multiset(runout, "cover_months", "runout_month") == to_multiset(
        [(24, 202503)]
    )


def test_forecast_revisions_compare_only_consecutive_snapshots(spark):
    exports = [(0, "1-A", "5"), (1, "2-A", "5"), (2, "1-A", "9"), (2, "2-A", "3")]
    rows = [
        forecast("202506", "10", sku, cases, snapshot_date=week(week_index))
        for week_index, sku, cases in exports
    ]
    revisions = planning.forecast_revisions(
        make_feeds(spark, forecast=rows)["forecast"]
    )
    assert to_multiset(revisions) == to_multiset([(week(2), "10", "2A", 1, 5, -2, 2)])


def test_idle_stock_applies_top_n_before_shuffle_and_shares_use_full_total(spark):
    balances = {"1A": "2", "2A": "6", "3A": "2", "4A": "99"}
    feeds = make_feeds(
        spark,
        stock_lots=[
            make_lot_row("10", item, balance) for item, balance in balances.items()
        ],
        open_orders=[order("10", "4-A", "1")],
    )
    top_idle = planning.largest_idle_stock(
        finished_goods.stock_and_demand(feeds), places=2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_idle)
    assert to_multiset(top_idle, "place", "item", "idle_share") == to_multiset(
        [(1, "2A", 0.6), (2, "1A", 0.2)]
    )


def test_finds_all_code_pairs_at_edit_distance_one(spark):
    alphabet = "1A😀"
    codes = {
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    }
    codes |= {"1" * 2_000 + suffix for suffix in ("", "1", "A", "AA")}

    def generate_single_edits(code: str) -> set[str]:
        edits = product(range(len(code) + 1), ("", *alphabet), (0, 1))
        return {
            code[:pos] + inserted + code[pos + num_deleted :]
            for pos, inserted, num_deleted in edits
        } - {code}

    items = spark.createDataFrame([(code,) for code in codes], "item string")
    pairs = spelling.one_edit_pairs(items, items.toDF("candidate"))

    assert to_multiset(pairs) == to_multiset(
        (code, candidate)
        for code in codes
        for candidate in generate_single_edits(code) & codes
    )


def test_detects_runout_at_fractional_month_id_despite_later_reversal(spark):
    monthly_cases = [
        ("202502", "4"),
        ("202503.000001", "7"),
        ("202503.000002", "-7"),
        ("202504.5", "8"),
    ]
    stock = {"1": "10.999999", "2": "11", "3": "12"}
    feeds = make_feeds(
        spark,
        stock_lots=[
            make_lot_row("10", f"{base}A", balance) for base, balance in stock.items()
        ],
        forecast=[
            forecast(month, "10", f"{base}-A", cases)
            for base, (month, cases) in product(stock, monthly_cases)
        ],
    )
    runout = planning.runout_month(feeds["stock_fg"], feeds["forecast"])
    assert to_multiset(runout, "item", "forecast_cases", "runout_month") == to_multiset(
        [("1A", 12, 202503), ("2A", 12, 202504), ("3A", 12, None)]
    )


def test_runout_groups_month_ids_numerically_and_handles_malformed_rows(spark):
    forecasts_by_sku = {
        "1-A": [
            ("202502", "9"),
            ("202502.0", "-9"),
            (" 2.02503e5", "3"),
            ("202504", "3"),
        ],
        "2-A": [
            ("202502", "3"),
            ("202502.001", "3"),
            ("202502.002", "-3"),
            ("202503", "1"),
        ],
        "3-A": [
            ("202502", "4"),
            ("202502", "4"),
            (None, "9"),
            ("n/a", "9"),
            ("202503", None),
        ],
        None: [("202501", None), ("202502.5", "2")],
    }
    feeds = make_feeds(
        spark,
        stock_lots=[
            *(make_lot_row("10", f"{base}A", "5") for base in "123"),
            make_lot_row("10", None, "-1"),
        ],
        forecast=[
            forecast(month, "10", sku, cases)
            for sku in forecasts_by_sku
            for month, cases in forecasts_by_sku[sku]
        ],
    )
    runout = planning.runout_month(feeds["stock_fg"], feeds["forecast"])
    assert to_multiset(runout, "item", "forecast_cases", "runout_month") == to_multiset(
        [("1A", 6, 202504), ("2A", 4, 202502), ("3A", 8, 202502), ("NA", 2, 202501)]
    )


def test_integer_month_ids_avoid_window_and_extra_shuffles(spark):
    rows = [
        forecast(month, "10", "1-A", "1") for month in ("202502", "202503", "202504.0")
    ]
    feeds = make_feeds(spark, stock_lots=[make_lot_row("10", "1A", "2")], forecast=rows)
    runout = planning.runout_month(feeds["stock_fg"], feeds["forecast"])
    assert to_multiset(runout.collect()) == to_multiset(
        [(week(0), "10", "1A", 2, 3, 8, 202504)]
    )

    executed_plan = get_physical_plan(runout).partition("== Initial Plan ==")[0]
    assert executed_plan.count("- Window (") == 0
    assert executed_plan.count("- Exchange (") == 2


def test_runout_skips_missing_months_and_orders_non_calendar_ids_numerically(spark):
    forecasts_by_sku = {
        "1-A": [("202505", "1")],
        "2-A": [("202503", "-9"), ("202601", "10")],
        "3-A": [("202512", "3"), ("202513", "3"), ("202601", "3")],
        "4-A": [("202512", "4"), ("202600", "-3"), ("202601", "4")],
        "5-A": [("202599", "6")],
        "6-A": [("202504", None), ("202506", "1"), ("202506", "1")],
    }
    stock = {"1A": "-1", "2A": "-1", "3A": "5", "4A": "5", "6A": "-1", "7A": "5"}
    february_snapshot = {"snapshot_date": week(4)}
    feeds = make_feeds(
        spark,
        stock_lots=[
            make_lot_row(None, item, balance, **february_snapshot)
            for item, balance in stock.items()
        ],
        forecast=[
            forecast(month, None, sku, cases, **february_snapshot)
            for sku in forecasts_by_sku
            for month, cases in forecasts_by_sku[sku]
        ],
    )
    runout = planning.runout_month(feeds["stock_fg"], feeds["forecast"])
    assert to_multiset(runout, "item", "forecast_cases", "runout_month") == to_multiset(
        [
            ("1A", 1, 202505),
            ("2A", 1, 202601),
            ("3A", 9, 202513),
            ("4A", 5, None),
            ("5A", 6, 202599),
            ("6A", 2, 202504),
        ]
    )
